"""Verified Parquet sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakewatch.sources.csv import write_parquet_counted


class RowCountMismatch(RuntimeError):
    """The rows read back differ from the rows written."""


def parquet_sink_verified(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with ``df``, read it back and compare row counts.

    The rows written are counted while writing (one pass); the read-back
    count comes from Parquet metadata.  Raises :class:`RowCountMismatch`
    when they differ.  Returns one row: rows_written, rows_read.
    """
    written = write_parquet_counted(df, path)
    read = spark.read.parquet(path).count()
    if written != read:
        raise RowCountMismatch(f"{path}: wrote {written} rows, read back {read}")
    return spark.createDataFrame([(written, read)], "rows_written bigint, rows_read bigint")
