"""Batch jobs: profile landed inputs, clean the logs, diagnose the cleaned table.

The cleaning job reads the raw rows once and shuffles once.  It groups the
records by every column with a copy count; the NULL profile and the audit are
observed on that grouping while its rows that have both addresses are written
as the cleaned table.  A
naive version recomputes the deduplication for every count it prints.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lakewatch.operators import profile
from lakewatch.operators.clean import record_columns
from lakewatch.schemas import ADDRESS_COLUMNS
from lakewatch.sources.csv import read_csv_inferred
from lakewatch.sources.sinks import parquet_sink_verified


@dataclass
class CleaningRun:
    """Outputs of one cleaning run."""

    cleaned: DataFrame
    null_profile: DataFrame
    audit: DataFrame
    summary: DataFrame
    path: str


def clean_network_logs(spark: SparkSession, raw: DataFrame, output_path: str,
                       keys: Sequence[str] = ADDRESS_COLUMNS, verbose: bool = True) -> CleaningRun:
    """Profile, deduplicate and filter raw logs; overwrite the cleaned table.

    ``raw`` is the landed log rows (declared schema, ``source_file``
    included).  Steps: NULL count per column before deduplication; audit of
    input rows, duplicates removed and rows left; the cleaned rows written
    to ``output_path`` (Parquet, replacing it), read back and checked
    against the audit (raises on a difference); summary statistics of the
    cleaned rows.  Returns the cleaned rows as read back.
    """
    records = raw.select(*record_columns(raw))
    columns = records.columns
    grouped = records.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    has_keys = F.lit(True)
    for k in keys:
        has_keys = has_keys & F.col(k).isNotNull()
    seen = Observation("cleaning")
    grouped = grouped.observe(
        seen,
        *[F.coalesce(F.sum(F.when(F.col(c).isNull(), F.col("_copies"))), F.lit(0))
          .cast("bigint").alias(c) for c in columns],
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("bigint").alias("_input_rows"),
        F.count(F.lit(1)).alias("_distinct"),
        F.count_if(has_keys).alias("_rows_left"))
    check = parquet_sink_verified(spark, grouped.where(has_keys).select(*columns), output_path).first()
    totals = seen.get
    null_profile = spark.createDataFrame(
        [tuple(totals[c] for c in columns)], ", ".join(f"`{c}` bigint" for c in columns))
    audit = spark.createDataFrame(
        [(totals["_input_rows"], totals["_input_rows"] - totals["_distinct"], totals["_rows_left"])],
        "input_rows bigint, duplicates_removed bigint, rows_left bigint")
    if check["rows_written"] != totals["_rows_left"]:
        raise RuntimeError(f"cleaned rows {check['rows_written']} != audit {totals['_rows_left']}")
    cleaned = spark.read.parquet(output_path)
    summary = profile.describe_all(cleaned)
    if verbose:
        null_profile.show(truncate=False)
        audit.show()
        summary.show(truncate=False)
    return CleaningRun(cleaned, null_profile, audit, summary, output_path)


def profile_csv_inputs(spark: SparkSession, paths: Mapping[str, str],
                       describe: Sequence[str] = (), verbose: bool = True) -> DataFrame:
    """Row count and header of each CSV input; a failing input is a row too.

    Each dataset is read with its header and inferred types; its schema and
    a five-row preview are printed, and for the datasets named in
    ``describe`` summary statistics too.  An unreadable path yields a row
    with the error message and NULL counts, and the other paths go on.
    """
    rows = []
    for name, path in paths.items():
        try:
            df = read_csv_inferred(spark, path)
            n = df.count()
            if verbose:
                print(f"== {name}: {n} rows")
                df.printSchema()
                df.show(5, truncate=False)
                if name in describe:
                    profile.describe_all(df).show(truncate=False)
            rows.append((name, n, len(df.columns), ",".join(df.columns), None))
        except Exception as exc:
            message = f"{type(exc).__name__}: {exc}".strip()
            if verbose:
                print(f"== {name}: unreadable: {message}")
            rows.append((name, None, None, None, message))
    return spark.createDataFrame(
        rows, "dataset string, row_count bigint, column_count int, column_names string, error string")


def diagnose_cleaned_logs(cleaned: DataFrame, verbose: bool = True) -> DataFrame:
    """Label-like value counts of the cleaned table, after printing checks.

    Prints the schema, a five-row preview and count, mean, sample stddev,
    minimum and maximum of every numeric column, so that a missing label or
    an empty feature list shows before training.
    """
    if verbose:
        cleaned.printSchema()
        cleaned.show(5, truncate=False)
        numeric = profile.columns_of_kind(cleaned, "numeric")
        if numeric:
            profile.describe_numeric(cleaned).show(truncate=False)
        else:
            print("no numeric columns: training would have no features")
    return profile.label_distributions(cleaned)
