"""Alert entry points: attack waves, timers, traffic spikes and the classifier's alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewatch.operators import incidents, traffic
from lakewatch.operators import metrics as met
from lakewatch.operators import model as mdl
from lakewatch.operators.features import TARGET
from lakewatch.operators.geo import country_pieces, with_country
from lakewatch.plans.lake_cleaning import cleaned_logs
from lakewatch.plans.lake_geo import ADDRESS_COUNTRY_CTE, USABLE_RANGES_CTE, ip_ranges
from lakewatch.plans.lake_model import train_in_work_dir
from lakewatch.plans.lake_sql import CLEANED_LOGS_CTE, ipv4_number_sql
from lakewatch.schemas import POSITIVE_LABEL, TRAFFIC_SERIES
from lakewatch.sources.tables import read_table


def intrusion_incidents(spark: SparkSession, lake_dir: str) -> DataFrame:
    """One row per source and attack wave, with the source's country."""
    attacks = cleaned_logs(spark, lake_dir).where(F.col("label") == POSITIVE_LABEL)
    found = with_country(incidents.attack_incidents(attacks), "source_ip", "source_country",
                         country_pieces(ip_ranges(spark, lake_dir)))
    return found.select("source_ip", "source_country", "started_at", "ended_at", "attack_rows", "targets",
                        "attack_types", "bytes_sent")


INTRUSION_INCIDENTS_SQL = f"""
WITH {CLEANED_LOGS_CTE}, {USABLE_RANGES_CTE}, {ADDRESS_COUNTRY_CTE},
attacks AS (
    SELECT *, "timestamp" - lag("timestamp") OVER (PARTITION BY source_ip ORDER BY "timestamp") AS gap
    FROM cleaned WHERE label = 'attack' AND "timestamp" IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (WHERE gap > INTERVAL 30 MINUTE) OVER (
        PARTITION BY source_ip ORDER BY "timestamp") AS wave FROM attacks),
waves AS (
    SELECT source_ip, min("timestamp") AS started_at, max("timestamp") AS ended_at, count(*) AS attack_rows,
           count(DISTINCT destination_ip) AS targets,
           coalesce(list_sort(list_distinct(list(attack_type))), []) AS attack_types,
           CAST(sum(bytes_sent) AS BIGINT) AS bytes_sent
    FROM numbered GROUP BY source_ip, wave)
SELECT w.source_ip, a.country_code AS source_country, started_at, ended_at, attack_rows, targets, attack_types, bytes_sent
FROM waves w LEFT JOIN address_country a ON a.n = {ipv4_number_sql('w.source_ip')}
"""


def beacon_regularity(spark: SparkSession, lake_dir: str) -> DataFrame:
    """How evenly spaced the contacts of each source with a destination and port are."""
    return incidents.contact_regularity(cleaned_logs(spark, lake_dir))


BEACON_REGULARITY_SQL = f"""
WITH {CLEANED_LOGS_CTE},
gaps AS (
    SELECT source_ip, destination_ip, destination_port, (epoch_us("timestamp") - lag(epoch_us("timestamp")) OVER (
        PARTITION BY source_ip, destination_ip, destination_port ORDER BY "timestamp")) / 1e6 AS gap
    FROM cleaned WHERE "timestamp" IS NOT NULL)
SELECT source_ip, destination_ip, destination_port, count(*) AS contacts, avg(gap) AS mean_gap,
       CASE WHEN avg(gap) > 0 THEN stddev_samp(gap) / avg(gap) END AS variation
FROM gaps GROUP BY source_ip, destination_ip, destination_port HAVING count(*) >= 10
"""


def traffic_anomalies(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Five-minute windows with far more flows than the sensor usually has at that hour."""
    return traffic.traffic_anomalies(read_table(spark, lake_dir, TRAFFIC_SERIES))


TRAFFIC_ANOMALIES_SQL = """
WITH latest AS (
    SELECT sensor_id, window_start, arg_max(struct_pack(f := flows), received_at).f AS flows
    FROM traffic_series GROUP BY sensor_id, window_start),
usual AS (
    SELECT *, median(flows) OVER (PARTITION BY sensor_id, hour(window_start)) AS usual_flows
    FROM latest WHERE flows IS NOT NULL)
SELECT sensor_id, window_start, flows, usual_flows FROM usual WHERE flows > 5 * usual_flows
"""


def explain_alerts(spark: SparkSession, lake_dir: str) -> DataFrame:
    """What each feature adds to the margin of the trained classifier's alerts."""
    run = train_in_work_dir(spark, cleaned_logs(spark, lake_dir))
    classified = spark.read.parquet(run.predictions_path)
    return mdl.explained_margins(mdl.load_model(run.model_path),
                                 classified.where(mdl.positive_probability() > 0.5), ("log_id",))


def alert_threshold_tradeoff(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Attacks caught and false alarms of the trained classifier at each alert threshold."""
    classified = spark.read.parquet(train_in_work_dir(spark, cleaned_logs(spark, lake_dir)).predictions_path)
    return met.threshold_tradeoff(classified.where(F.col(TARGET).isNotNull())
                                  .select(mdl.positive_probability().alias("probability"), TARGET), "probability", TARGET)
