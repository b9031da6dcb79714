"""Reading the lake's Parquet tables.

A lake folder holds one Parquet dataset per table, ``<lake>/<name>.parquet``.
Parquet keeps its stored schema (timestamps without time zone, microseconds,
NULL, NaN and -0.0 unchanged), and the scan prunes columns and pushes filters
down to row groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(lake_dir: str, name: str) -> str:
    """Location of table ``name`` in the lake folder."""
    return f"{lake_dir.rstrip('/')}/{name}.parquet"


def parquet_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet dataset with its stored schema."""
    return spark.read.parquet(path)


def read_table(spark: SparkSession, lake_dir: str, name: str) -> DataFrame:
    """Read lake table ``name``."""
    return parquet_scan(spark, table_path(lake_dir, name))
