"""Catalog registration of the lake tables, and SQL over them.

Tables are external: the catalog records a location and a format, and
dropping or recreating an entry never touches the data.  Creation is
idempotent (``IF NOT EXISTS``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewatch.schemas import RAW_LOG_TABLE_DDL


@dataclass
class LakeLocations:
    """Where the four lake tables live."""

    raw_logs_csv: str
    cleaned_logs: str
    classified_logs: str
    ip_ranges_csv: str


def _quote(path: str) -> str:
    return "'" + path.replace("\\", "\\\\").replace("'", "\\'") + "'"


def register_lake_tables(spark: SparkSession, locations: LakeLocations,
                         namespace: str = "intrusion_detection") -> DataFrame:
    """Create the namespace and its four external tables if absent; list them.

    ``network_logs_raw`` and ``ip_country_mapping`` are CSV tables with a
    header and declared columns (a file whose header disagrees raises
    instead of being misread); ``network_logs_cleaned`` and
    ``classified_logs`` take their columns from the Parquet files.
    Returns ``(namespace, table_name)`` for the tables of the namespace.
    """
    ns = f"`{namespace}`"
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {ns}")
    csv_options = "OPTIONS (header 'true', enforceSchema 'false')"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {ns}.network_logs_raw ({RAW_LOG_TABLE_DDL}) "
              f"USING csv {csv_options} LOCATION {_quote(locations.raw_logs_csv)}")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {ns}.network_logs_cleaned USING parquet "
              f"LOCATION {_quote(locations.cleaned_logs)}")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {ns}.classified_logs USING parquet "
              f"LOCATION {_quote(locations.classified_logs)}")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {ns}.ip_country_mapping "
              "(ip_start STRING, ip_end STRING, country_code STRING, country_name STRING) "
              f"USING csv {csv_options} LOCATION {_quote(locations.ip_ranges_csv)}")
    return list_tables(spark, namespace)


def list_tables(spark: SparkSession, namespace: str) -> DataFrame:
    """Permanent tables of a namespace (temporary views excluded)."""
    listed = spark.sql(f"SHOW TABLES IN `{namespace}`")
    return listed.where(~F.col("isTemporary")).select(
        F.lit(namespace).alias("namespace"), F.col("tableName").alias("table_name"))


def sql_query(spark: SparkSession, text: str, tables: dict[str, DataFrame] | None = None) -> DataFrame:
    """Run SQL text in Spark's dialect, after registering ``tables`` as views."""
    for name, df in (tables or {}).items():
        df.createOrReplaceTempView(name)
    return spark.sql(text)
