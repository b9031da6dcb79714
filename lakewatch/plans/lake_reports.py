"""Report entry points over the cleaned logs and the landing listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakewatch.operators import profile, reports
from lakewatch.plans.lake_cleaning import cleaned_logs, raw_logs
from lakewatch.plans.lake_sql import CLEANED_LOGS_CTE
from lakewatch.schemas import LANDED_FILES, LOG_SCHEMA, SOURCE_FILE
from lakewatch.sources import landing
from lakewatch.sources.tables import read_table


def count_by_label(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Cleaned rows per label value."""
    return reports.count_by_label(cleaned_logs(spark, lake_dir))


COUNT_BY_LABEL_SQL = f"""
WITH {CLEANED_LOGS_CTE}
SELECT label, count(*) AS "count" FROM cleaned GROUP BY label
"""


def protocol_distribution(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Cleaned rows per protocol text."""
    return reports.protocol_distribution(cleaned_logs(spark, lake_dir))


PROTOCOL_DISTRIBUTION_SQL = f"""
WITH {CLEANED_LOGS_CTE}
SELECT protocol, count(*) AS "count" FROM cleaned GROUP BY protocol
"""


def labels_by_frequency(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Label counts of the cleaned rows, most frequent first."""
    return reports.labels_by_frequency(cleaned_logs(spark, lake_dir))


LABELS_BY_FREQUENCY_SQL = f"""
WITH {CLEANED_LOGS_CTE}
SELECT label, count(*) AS "count" FROM cleaned GROUP BY label
ORDER BY "count" DESC, label ASC NULLS LAST
"""


def top_destination_ports(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The ten busiest destination ports of the cleaned rows."""
    return reports.top_destination_ports(cleaned_logs(spark, lake_dir), k=10)


TOP_DESTINATION_PORTS_SQL = f"""
WITH {CLEANED_LOGS_CTE}
SELECT destination_port, count(*) AS frequency FROM cleaned
GROUP BY destination_port
ORDER BY frequency DESC, destination_port ASC NULLS LAST
LIMIT 10
"""


def top_source_addresses(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The ten busiest source addresses with attack rows and distinct ports."""
    return reports.top_source_addresses(cleaned_logs(spark, lake_dir), k=10)


TOP_SOURCE_ADDRESSES_SQL = f"""
WITH {CLEANED_LOGS_CTE}
SELECT source_ip, count(*) AS rows,
       CAST(count(*) FILTER (WHERE label = 'attack') AS BIGINT) AS attack_rows,
       count(DISTINCT destination_port) AS distinct_ports
FROM cleaned GROUP BY source_ip
ORDER BY rows DESC, source_ip ASC
LIMIT 10
"""


def preview_rows(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The ten cleaned rows with the smallest log_id, in order."""
    return reports.preview_rows(cleaned_logs(spark, lake_dir), n=10)


PREVIEW_ROWS_SQL = f"""
WITH {CLEANED_LOGS_CTE}
SELECT * FROM cleaned
ORDER BY log_id, "timestamp" NULLS LAST, source_ip NULLS LAST, destination_ip NULLS LAST,
         source_port NULLS LAST, destination_port NULLS LAST, protocol NULLS LAST,
         bytes_sent NULLS LAST, bytes_received NULLS LAST, duration NULLS LAST,
         user_agent NULLS LAST, label NULLS LAST, attack_type NULLS LAST
LIMIT 10
"""


def port_scan_suspects(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Source addresses with at least ten destination ports in an hour."""
    return reports.port_scan_suspects(cleaned_logs(spark, lake_dir), min_ports=10)


PORT_SCAN_SUSPECTS_SQL = f"""
WITH {CLEANED_LOGS_CTE},
grouped AS (
    SELECT source_ip, date_trunc('hour', "timestamp") AS hour_start, count(*) AS rows,
           count(DISTINCT destination_port) AS distinct_ports,
           count(*) FILTER (WHERE label = 'attack') AS attack_rows
    FROM cleaned WHERE "timestamp" IS NOT NULL
    GROUP BY source_ip, date_trunc('hour', "timestamp"))
SELECT *, attack_rows / rows AS attack_share FROM grouped WHERE distinct_ports >= 10
"""


def late_arrivals_by_file(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Rows and late rows per landed log file."""
    return reports.late_arrivals_by_file(raw_logs(spark, lake_dir))


LATE_ARRIVALS_BY_FILE_SQL = r"""
WITH dated AS (
    SELECT source_file,
           TRY_CAST(regexp_extract(source_file, '([0-9]{4}-[0-9]{2}-[0-9]{2})\.csv$', 1) AS DATE)
               AS file_date,
           CAST("timestamp" AS DATE) AS event_date
    FROM network_logs)
SELECT source_file, file_date, count(*) AS rows,
       CAST(count(*) FILTER (WHERE event_date < file_date) AS BIGINT) AS late_rows,
       CAST(count(*) FILTER (WHERE event_date IS NULL) AS BIGINT) AS no_time_rows,
       CAST(max(CASE WHEN event_date < file_date THEN date_diff('day', event_date, file_date) END)
            AS INTEGER) AS max_lateness_days
FROM dated GROUP BY source_file, file_date
"""


def describe_all(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Summary statistics of every non-time column of the cleaned rows."""
    return profile.describe_all(cleaned_logs(spark, lake_dir))


def describe_numeric(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Typed summary statistics of the numeric columns of the cleaned rows."""
    return profile.describe_numeric(cleaned_logs(spark, lake_dir))


#: Columns of the cleaned table by kind, for the reference SQL below.
_INTEGER_COLUMNS = ("log_id", "source_port", "destination_port", "bytes_sent", "bytes_received")
_DOUBLE_COLUMNS = ("duration",)
_TEXT_COLUMNS = ("source_ip", "destination_ip", "protocol", "user_agent", "label", "attack_type")
_DESCRIBED_ORDER = ("log_id", "source_ip", "destination_ip", "source_port", "destination_port",
                    "protocol", "bytes_sent", "bytes_received", "duration", "user_agent", "label",
                    "attack_type")


def _describe_select(c: str, typed: bool) -> str:
    """DuckDB statistics of one column; integer moments from exact HUGEINT sums."""
    q = f'"{c}"'
    if c in _INTEGER_COLUMNS:
        s1, s2 = f"sum(CAST({q} AS HUGEINT))", f"sum(CAST({q} AS HUGEINT) * CAST({q} AS HUGEINT))"
        n = f"count({q})"
        mean = f"CASE WHEN {n} > 0 THEN CAST({s1} AS DOUBLE) / {n} END"
        sd = (f"CASE WHEN {n} > 1 THEN sqrt(CAST({n} * {s2} - {s1} * {s1} AS DOUBLE)"
              f" / (CAST({n} AS DOUBLE) * ({n} - 1))) END")
    elif c in _DOUBLE_COLUMNS:
        mean, sd = f"avg({q})", f"stddev_samp({q})"
    else:
        mean = sd = "CAST(NULL AS DOUBLE)"
    if typed:
        lo, hi = f"CAST(min({q}) AS DOUBLE)", f"CAST(max({q}) AS DOUBLE)"
    elif c in _DOUBLE_COLUMNS:
        # Adding 0.0 turns -0.0 into 0.0, which the cleaned table treats as equal.
        lo = f"CASE WHEN isnan(min({q})) THEN 'NaN' ELSE CAST(min({q}) + 0.0 AS VARCHAR) END"
        hi = f"CASE WHEN isnan(max({q})) THEN 'NaN' ELSE CAST(max({q}) + 0.0 AS VARCHAR) END"
    else:
        lo, hi = f"CAST(min({q}) AS VARCHAR)", f"CAST(max({q}) AS VARCHAR)"
    return (f"SELECT '{c}' AS column_name, count({q}) AS n, {mean} AS mean, {sd} AS stddev, "
            f"{lo} AS min_value, {hi} AS max_value FROM cleaned")


DESCRIBE_NUMERIC_SQL = f"WITH {CLEANED_LOGS_CTE} " + " UNION ALL ".join(
    _describe_select(c, typed=True) for c in _DESCRIBED_ORDER
    if c in _INTEGER_COLUMNS + _DOUBLE_COLUMNS)

DESCRIBE_ALL_SQL = f"WITH {CLEANED_LOGS_CTE} " + " UNION ALL ".join(
    _describe_select(c, typed=False) for c in _DESCRIBED_ORDER)


def label_distributions(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Value counts of every label-like raw-log column, one pass."""
    return profile.label_distributions(raw_logs(spark, lake_dir))


LABEL_DISTRIBUTIONS_SQL = """
SELECT 'label' AS column_name, label AS value, count(*) AS n
FROM network_logs GROUP BY label
"""


def select_columns_by_type(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Kind of every raw-log column and whether it is a model feature."""
    return profile.select_columns_by_type(spark, raw_logs(spark, lake_dir).schema)


SELECT_COLUMNS_BY_TYPE_SQL = """
SELECT column_name, CAST(ordinal_position AS INTEGER) AS position,
       CASE WHEN data_type IN ('INTEGER', 'BIGINT', 'FLOAT', 'DOUBLE') THEN 'numeric'
            WHEN data_type = 'VARCHAR' THEN 'categorical' ELSE 'other' END AS kind,
       data_type IN ('INTEGER', 'BIGINT', 'FLOAT', 'DOUBLE')
           AND column_name NOT IN ('label', 'log_id') AS is_feature
FROM information_schema.columns WHERE table_name = 'network_logs'
"""


def resolve_label_column(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The training target column of the raw logs and its attack value."""
    return profile.resolve_label_column(spark, raw_logs(spark, lake_dir))


RESOLVE_LABEL_COLUMN_SQL = "SELECT 'label' AS label_column, 'attack' AS positive_value"


def parity_label(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Demonstration label (log_id modulo two) for every cleaned row."""
    return profile.parity_label(cleaned_logs(spark, lake_dir), "log_id")


PARITY_LABEL_SQL = f"""
WITH {CLEANED_LOGS_CTE}
SELECT log_id, CAST(((log_id % 2) + 2) % 2 AS DOUBLE) AS label_value FROM cleaned
"""


def land_landing_files(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Landing plan of the listed landing folder: zone and target per file.

    Prints the number of files per zone and in total, as a landing run
    reports them.
    """
    routed = landing.route_listing(read_table(spark, lake_dir, LANDED_FILES))
    totals = routed.groupBy("zone").count().collect()
    for row in sorted(totals, key=lambda r: r["zone"]):
        print(f"{row['zone']}: {row['count']} files")
    print(f"total: {sum(r['count'] for r in totals)} files")
    return routed


_ZONE_SQL = """CASE WHEN contains(file_name, 'Network_logs') OR contains(file_name, 'Time-Series')
                 THEN 'logs'
            WHEN contains(file_name, 'dbip-country') OR contains(file_name, 'client_hostname')
                 THEN 'reference-data'
            ELSE 'raw' END"""

_LATEST_ELIGIBLE_SQL = """latest AS (
    SELECT file_name, arg_max(size_bytes, modified_at) AS size_bytes,
           max(modified_at) AS modified_at
    FROM landed_files
    WHERE file_path = 'landing/' || file_name AND suffix(file_name, '.csv')
    GROUP BY file_path, file_name)"""

LAND_LANDING_FILES_SQL = f"""
WITH {_LATEST_ELIGIBLE_SQL}
SELECT file_name, {_ZONE_SQL} AS zone, ({_ZONE_SQL}) || '/' || file_name AS target_path,
       size_bytes, modified_at
FROM latest
"""


def ingest_manifest(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Each routed landing file with its zone, bytes and log rows."""
    return landing.ingest_manifest(read_table(spark, lake_dir, LANDED_FILES),
                                   raw_logs(spark, lake_dir).select(SOURCE_FILE))


INGEST_MANIFEST_SQL = f"""
WITH {_LATEST_ELIGIBLE_SQL},
per_file AS (SELECT source_file, count(*) AS n FROM network_logs GROUP BY source_file)
SELECT file_name, {_ZONE_SQL} AS zone, size_bytes,
       CASE WHEN {_ZONE_SQL} = 'logs' THEN coalesce(n, 0) END AS log_rows
FROM latest LEFT JOIN per_file ON per_file.source_file = latest.file_name
"""

#: Columns of the raw logs, for documentation and checks.
RAW_LOG_COLUMNS = tuple(LOG_SCHEMA.names)
