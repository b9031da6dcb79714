"""Stored tables that micro-batches are merged into, one partition per day.

A batch reads the stored rows of its own days, merges its rows into them and
replaces those days, so the table holds merged rows only and its partitions do
not grow in number with the batches.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakewatch.session import path_exists, remove_own_folder

DAY, BATCH = "merge_day", "merged_batch"


def on_days(column: str, days: Collection[date | None]) -> Column:
    """Whether a date column is one of ``days``; NULL is a day of its own."""
    found = F.col(column).isin([day for day in days if day is not None])
    return found | F.col(column).isNull() if None in days else found


def merge_days(changes: DataFrame, batch_id: int, table_path: str, day: Column,
               merge: Callable[[DataFrame], DataFrame]) -> None:
    """Merge the rows of one micro-batch into the stored table, exactly once.

    ``merge`` turns stored and new rows together into merged rows with the same
    columns, and ``day`` is the date a row is filed under.  The merged rows are
    written whole beside the table before any stored day is replaced, and each
    stored row names the batch that wrote it.  A batch replayed after a failure
    therefore goes on with the merged rows it had written, or finds all its
    days done.
    """
    spark = changes.sparkSession
    rows = changes.withColumn(DAY, day)
    days = {row[0] for row in rows.select(DAY).distinct().collect()}
    columns = T.StructType([*changes.schema.fields, T.StructField(BATCH, T.LongType()), T.StructField(DAY, T.DateType())])
    if path_exists(spark, table_path):
        spark.catalog.refreshByPath(table_path)
        stored = spark.read.schema(columns).parquet(table_path).where(on_days(DAY, days))
        done = {row[0] for row in stored.where(F.col(BATCH) == batch_id).select(DAY).distinct().collect()}
        if done == days:
            return
        rows = rows.unionByName(stored.drop(BATCH))
    staged = f"{table_path.rstrip('/')}-merging/batch-{batch_id}"
    if not path_exists(spark, f"{staged}/_SUCCESS"):
        (merge(rows.drop(DAY)).select(*changes.columns, F.lit(batch_id).cast("long").alias(BATCH), day.alias(DAY))
         .write.mode("overwrite").parquet(staged))
    (spark.read.schema(columns).parquet(staged).hint("rebalance", DAY).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(DAY).parquet(table_path))
    remove_own_folder(spark, staged)


def stored_rows(spark: SparkSession, table_path: str, schema: str) -> DataFrame:
    """The merged rows; none before the first batch."""
    if not path_exists(spark, table_path):
        return spark.createDataFrame([], schema)
    spark.catalog.refreshByPath(table_path)
    return spark.read.schema(schema).parquet(table_path).drop(DAY)
