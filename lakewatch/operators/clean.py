"""Cleaning of raw connection logs.

The cleaned table C is built from the raw logs by dropping the landing
metadata (``source_file``), keeping each distinct record once and removing
records without a source or destination address.  Nothing is imputed,
trimmed or case-folded.

Whole-row equality follows Spark's grouping semantics: NULL equals NULL, NaN
equals NaN and 0.0 equals -0.0 (doubles are normalised before hashing), while
text compares exactly.  Deduplication is one hash aggregation, and the shuffle
key is the whole record, so a hot address or port does not concentrate rows on one
task.  The number of tasks follows the number of rows, so that the records a task
holds in memory do not grow with the table.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewatch.schemas import ADDRESS_COLUMNS, SOURCE_FILE

#: Rows that one task deduplicates.
ROWS_PER_TASK = 250_000
RECORD_HASH = "_record_hash"


def by_record(df: DataFrame) -> DataFrame:
    """``df`` with equal rows in one task, and tasks of about ``ROWS_PER_TASK`` rows.

    The added column ``RECORD_HASH`` is the same for equal rows.  Grouping by it and all
    other columns needs no further shuffle.  The rows are counted first, which Parquet
    answers from its metadata.
    """
    hashed = df.withColumn(RECORD_HASH, F.xxhash64(*df.columns))
    tasks = math.ceil(df.count() / ROWS_PER_TASK)
    if tasks <= 1:
        return hashed
    return hashed.repartition(max(tasks, df.sparkSession.sparkContext.defaultParallelism), RECORD_HASH)


def _all_present(columns: Sequence[str]) -> Column:
    condition = F.lit(True)
    for name in columns:
        condition = condition & F.col(name).isNotNull()
    return condition


def null_profile(df: DataFrame) -> DataFrame:
    """One row: for every column, the number of rows where it is NULL.

    NaN, empty and blank text are values, not NULLs.  All counts come from a
    single aggregation pass.
    """
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])


def dedup_rows(df: DataFrame) -> DataFrame:
    """Each distinct row once (all columns compared)."""
    return by_record(df).dropDuplicates().drop(RECORD_HASH)


def drop_missing_addresses(df: DataFrame,
                           keys: Sequence[str] = ADDRESS_COLUMNS) -> DataFrame:
    """Rows whose ``keys`` are all non-NULL; everything else unchanged.

    Written as ``isNotNull`` filters so the scan can push them down.
    """
    return df.where(_all_present(keys))


def record_columns(df: DataFrame, metadata: Sequence[str] = (SOURCE_FILE,)) -> list[str]:
    """The columns of a log record: all but landing metadata."""
    drop = set(metadata)
    return [c for c in df.columns if c not in drop]


def clean_records(raw: DataFrame, keys: Sequence[str] = ADDRESS_COLUMNS,
                  metadata: Sequence[str] = (SOURCE_FILE,)) -> DataFrame:
    """The cleaned table C: distinct records with both addresses present.

    The address filter is applied before deduplication; the result is the
    same (the filter reads only record columns) and fewer rows are shuffled.
    """
    records = raw.select(*record_columns(raw, metadata))
    return drop_missing_addresses(by_record(records), keys).dropDuplicates().drop(RECORD_HASH)


def cleaning_audit(df: DataFrame, keys: Sequence[str] = ADDRESS_COLUMNS) -> DataFrame:
    """Input rows, duplicates removed and rows left after the address filter.

    Duplicates are counted before the filter, so repeated rows with a missing
    address count as duplicates.  One grouping by the whole row gives all
    three numbers.
    """
    grouped = by_record(df).groupBy(RECORD_HASH, *df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return grouped.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("bigint").alias("input_rows"),
        (F.coalesce(F.sum("_copies"), F.lit(0)) - F.count(F.lit(1)))
        .cast("bigint").alias("duplicates_removed"),
        F.count_if(_all_present(keys)).cast("bigint").alias("rows_left"),
    )
