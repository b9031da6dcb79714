"""Cleaning entry points: raw-log profiles, deduplication and the audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewatch.operators import clean
from lakewatch.plans.lake_sql import CLEANED_LOGS_CTE
from lakewatch.schemas import LANDED_TABLES, LOG_SCHEMA, NETWORK_LOGS, SOURCE_FILE
from lakewatch.sources.tables import parquet_scan as scan_path
from lakewatch.sources.tables import read_table, table_path


def raw_logs(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The raw connection logs as landed."""
    return read_table(spark, lake_dir, NETWORK_LOGS)


def cleaned_logs(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The cleaned table C of the lake, derived from all raw logs landed so far.

    The cleaning job's stored output may lack logs that landed later.  To
    report on it, give that table to the operators themselves.
    """
    return clean.clean_records(raw_logs(spark, lake_dir))


def null_profile(spark: SparkSession, lake_dir: str) -> DataFrame:
    """NULL count of every raw-log column, before deduplication."""
    return clean.null_profile(raw_logs(spark, lake_dir))


NULL_PROFILE_SQL = "SELECT " + ", ".join(
    f'CAST(count(*) FILTER (WHERE "{c}" IS NULL) AS BIGINT) AS "{c}"' for c in LOG_SCHEMA.names
) + " FROM network_logs"


def dedup_rows(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Raw-log rows equal in every column (source_file included) kept once."""
    return clean.dedup_rows(raw_logs(spark, lake_dir))


DEDUP_ROWS_SQL = "SELECT DISTINCT * FROM network_logs"


def drop_missing_addresses(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Raw-log rows with both addresses present; repeats kept."""
    return clean.drop_missing_addresses(raw_logs(spark, lake_dir))


DROP_MISSING_ADDRESSES_SQL = """
SELECT * FROM network_logs
WHERE source_ip IS NOT NULL AND destination_ip IS NOT NULL
"""


def cleaning_audit(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Input rows, duplicates removed and rows left, over records."""
    records = raw_logs(spark, lake_dir).drop(SOURCE_FILE)
    return clean.cleaning_audit(records)


CLEANING_AUDIT_SQL = """
WITH records AS (
    SELECT * EXCLUDE (source_file) FROM network_logs),
distinct_records AS (SELECT DISTINCT * FROM records)
SELECT (SELECT count(*) FROM records) AS input_rows,
       (SELECT count(*) FROM records) - (SELECT count(*) FROM distinct_records)
           AS duplicates_removed,
       (SELECT count(*) FROM distinct_records
        WHERE source_ip IS NOT NULL AND destination_ip IS NOT NULL) AS rows_left
"""


def parquet_scan(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The raw-log Parquet dataset read with its stored schema."""
    return scan_path(spark, table_path(lake_dir, NETWORK_LOGS))


PARQUET_SCAN_SQL = "SELECT * FROM network_logs"


def row_count(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Rows of each landed table, repeats and all-NULL rows included.

    The five counts run as one Spark job; Parquet answers a bare count
    from row-group metadata without reading column data.
    """
    counts = [read_table(spark, lake_dir, name).groupBy()
              .agg(F.count(F.lit(1)).alias("n"))
              .select(F.lit(name).alias("table_name"), "n")
              for name in LANDED_TABLES]
    result = counts[0]
    for part in counts[1:]:
        result = result.unionByName(part)
    return result


ROW_COUNT_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS n FROM {name}" for name in LANDED_TABLES)

CLEANED_ROWS_SQL = f"WITH {CLEANED_LOGS_CTE} SELECT * FROM cleaned"
