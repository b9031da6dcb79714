"""Inventory and sensor entry points: hostnames and traffic counters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakewatch.operators import hosts, traffic
from lakewatch.plans.lake_cleaning import cleaned_logs
from lakewatch.plans.lake_sql import CLEANED_LOGS_CTE
from lakewatch.schemas import CLIENT_HOSTNAMES, TRAFFIC_SERIES
from lakewatch.sources.tables import read_table

#: DuckDB form of the hostname normalisation.
_NORMAL_HOSTNAME = r"regexp_replace(lower(regexp_replace({h}, '^\s+|\s+$', '', 'g')), '\.$', '')"


def client_hostnames_current(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Current normalised hostname per internal address."""
    return hosts.current_hostnames(read_table(spark, lake_dir, CLIENT_HOSTNAMES))


CLIENT_HOSTNAMES_CURRENT_SQL = f"""
WITH records AS (SELECT DISTINCT client_ip, hostname, site, updated_at FROM client_hostnames),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY client_ip ORDER BY updated_at DESC) AS rk,
           count(*) OVER (PARTITION BY client_ip) AS records
    FROM records)
SELECT client_ip, {_NORMAL_HOSTNAME.format(h='hostname')} AS hostname, site, updated_at, records
FROM ranked WHERE rk = 1
"""


def logs_with_hostnames(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Each cleaned row with its source address's hostname at connection time."""
    enriched = hosts.hostname_at_time(cleaned_logs(spark, lake_dir).select(
        "log_id", "source_ip", "timestamp"), read_table(spark, lake_dir, CLIENT_HOSTNAMES))
    return enriched.select("log_id", "source_ip", "source_hostname")


LOGS_WITH_HOSTNAMES_SQL = f"""
WITH {CLEANED_LOGS_CTE},
records AS (SELECT DISTINCT client_ip, hostname, updated_at FROM client_hostnames)
SELECT c.log_id, c.source_ip, {_NORMAL_HOSTNAME.format(h='r.hostname')} AS source_hostname
FROM cleaned c ASOF LEFT JOIN records r
  ON c.source_ip = r.client_ip AND c."timestamp" >= r.updated_at
"""


def merge_traffic_reports(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Latest report per sensor and five-minute window."""
    return traffic.merge_reports(None, read_table(spark, lake_dir, TRAFFIC_SERIES))


LATEST_REPORTS_CTE = """latest AS (
    SELECT sensor_id, window_start, window_seconds, flows, packets, bytes, dropped_packets,
           received_at
    FROM (SELECT *, row_number() OVER (PARTITION BY sensor_id, window_start
                                       ORDER BY received_at DESC) AS rk
          FROM traffic_series)
    WHERE rk = 1)"""

MERGE_TRAFFIC_REPORTS_SQL = f"WITH {LATEST_REPORTS_CTE} SELECT * FROM latest"


def traffic_hourly_rollup(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Hourly traffic per sensor from the latest five-minute reports."""
    latest = traffic.latest_reports(read_table(spark, lake_dir, TRAFFIC_SERIES))
    return traffic.hourly_rollup(latest)


TRAFFIC_HOURLY_ROLLUP_SQL = f"""
WITH {LATEST_REPORTS_CTE}
SELECT sensor_id, date_trunc('hour', window_start) AS hour_start, count(*) AS windows,
       CAST(sum(flows) AS BIGINT) AS flows, CAST(sum(packets) AS BIGINT) AS packets,
       CAST(sum(bytes) AS BIGINT) AS bytes,
       CAST(count(*) FILTER (WHERE flows IS NULL OR packets IS NULL OR bytes IS NULL) AS BIGINT) AS null_reports
FROM latest GROUP BY sensor_id, date_trunc('hour', window_start)
"""


def traffic_missing_windows(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Missing five-minute windows per sensor between its first and last report."""
    return traffic.missing_windows(read_table(spark, lake_dir, TRAFFIC_SERIES))


TRAFFIC_MISSING_WINDOWS_SQL = """
WITH per_sensor AS (
    SELECT sensor_id, min(window_start) AS first_window, max(window_start) AS last_window,
           count(DISTINCT window_start) AS present
    FROM traffic_series GROUP BY sensor_id)
SELECT sensor_id, first_window, last_window,
       CAST(floor(date_diff('second', first_window, last_window) / 300) + 1 AS BIGINT) AS expected,
       present,
       CAST(floor(date_diff('second', first_window, last_window) / 300) + 1 AS BIGINT) - present
           AS missing
FROM per_sensor
"""
