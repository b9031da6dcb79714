"""Country entry points: validated ranges, enriched logs, country reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakewatch.operators import geo
from lakewatch.plans.lake_cleaning import cleaned_logs
from lakewatch.plans.lake_sql import CLEANED_LOGS_CTE, ipv4_number_sql
from lakewatch.schemas import IP_COUNTRY
from lakewatch.session import work_dir
from lakewatch.sources.tables import read_table


def ip_ranges(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The IP-to-country reference table as landed."""
    return read_table(spark, lake_dir, IP_COUNTRY)


def ip_ranges_validated(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Usable IPv4 ranges as numbers; the quarantine is written aside.

    Rows that are not usable (malformed, IPv6, reversed) go to a quarantine
    Parquet table with their reason under the run's work folder.
    """
    usable, quarantine = geo.validate_ranges(ip_ranges(spark, lake_dir))
    quarantine.write.mode("overwrite").parquet(f"{work_dir(spark, 'ip_ranges')}/quarantine")
    return usable


_START, _END = ipv4_number_sql("ip_start"), ipv4_number_sql("ip_end")

USABLE_RANGES_CTE = f"""usable AS (
    SELECT ip_start, ip_end, {_START} AS start_num, {_END} AS end_num,
           upper(trim(country_code)) AS country_code, country_name
    FROM (SELECT DISTINCT ip_start, ip_end, country_code, country_name FROM ip_country)
    WHERE {_START} IS NOT NULL AND {_END} IS NOT NULL AND {_START} <= {_END})"""

IP_RANGES_VALIDATED_SQL = f"WITH {USABLE_RANGES_CTE} SELECT * FROM usable"

#: Country of every address number seen in the cleaned logs (DuckDB).
ADDRESS_COUNTRY_CTE = f"""addresses AS (
    SELECT {ipv4_number_sql('source_ip')} AS n FROM cleaned
    UNION SELECT {ipv4_number_sql('destination_ip')} FROM cleaned),
matched AS (
    SELECT a.n, u.country_code,
           row_number() OVER (PARTITION BY a.n
                              ORDER BY u.start_num DESC, u.end_num ASC, u.country_code ASC) AS rk
    FROM addresses a JOIN usable u ON a.n BETWEEN u.start_num AND u.end_num),
address_country AS (SELECT n, country_code FROM matched WHERE rk = 1)"""


def map_ips_to_countries(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Cleaned logs with source and destination countries.

    The enriched cleaned table (every column plus both countries) is written
    as Parquet under the run's work folder; the result is read back from it.
    """
    enriched = geo.map_ips_to_countries(cleaned_logs(spark, lake_dir), ip_ranges(spark, lake_dir))
    path = f"{work_dir(spark, 'enriched_logs')}/network_logs_enriched.parquet"
    enriched.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("log_id", "source_country", "destination_country")


MAP_IPS_TO_COUNTRIES_SQL = f"""
WITH {CLEANED_LOGS_CTE}, {USABLE_RANGES_CTE}, {ADDRESS_COUNTRY_CTE}
SELECT c.log_id, s.country_code AS source_country, d.country_code AS destination_country
FROM cleaned c
LEFT JOIN address_country s ON s.n = {ipv4_number_sql('c.source_ip')}
LEFT JOIN address_country d ON d.n = {ipv4_number_sql('c.destination_ip')}
"""


def country_traffic_summary(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Rows, bytes and labelled attacks per destination country."""
    return geo.country_traffic_summary(cleaned_logs(spark, lake_dir), ip_ranges(spark, lake_dir))


COUNTRY_TRAFFIC_SUMMARY_SQL = f"""
WITH {CLEANED_LOGS_CTE}, {USABLE_RANGES_CTE}, {ADDRESS_COUNTRY_CTE}
SELECT d.country_code, count(*) AS rows, CAST(sum(c.bytes_sent) AS BIGINT) AS bytes_sent,
       CAST(count(*) FILTER (WHERE c.label = 'attack') AS BIGINT) AS attack_rows
FROM cleaned c
LEFT JOIN address_country d ON d.n = {ipv4_number_sql('c.destination_ip')}
GROUP BY d.country_code
"""


def attack_sources_by_country(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Labelled attack rows and distinct attackers per source country."""
    return geo.attack_sources_by_country(cleaned_logs(spark, lake_dir), ip_ranges(spark, lake_dir))


ATTACK_SOURCES_BY_COUNTRY_SQL = f"""
WITH {CLEANED_LOGS_CTE}, {USABLE_RANGES_CTE}, {ADDRESS_COUNTRY_CTE}
SELECT s.country_code, count(*) AS attack_rows, count(DISTINCT c.source_ip) AS attackers
FROM cleaned c
LEFT JOIN address_country s ON s.n = {ipv4_number_sql('c.source_ip')}
WHERE c.label = 'attack'
GROUP BY s.country_code
"""


def replace_ips_with_countries(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Cleaned logs with each address replaced by its country code.

    The anonymised form of the cleaned table: every row and column of C,
    with ``source_ip`` and ``destination_ip`` holding the two-letter code
    (NULL for invalid, IPv6 or unmatched addresses).
    """
    return geo.replace_ips_with_countries(cleaned_logs(spark, lake_dir), ip_ranges(spark, lake_dir))


REPLACE_IPS_WITH_COUNTRIES_SQL = f"""
WITH {CLEANED_LOGS_CTE}, {USABLE_RANGES_CTE}, {ADDRESS_COUNTRY_CTE}
SELECT c.log_id, c."timestamp", s.country_code AS source_ip, d.country_code AS destination_ip,
       c.source_port, c.destination_port, c.protocol, c.bytes_sent, c.bytes_received, c.duration,
       c.user_agent, c.label, c.attack_type
FROM cleaned c
LEFT JOIN address_country s ON s.n = {ipv4_number_sql('c.source_ip')}
LEFT JOIN address_country d ON d.n = {ipv4_number_sql('c.destination_ip')}
"""
