"""Profiles of a table: NULLs, summary statistics, label balance, types.

Statistics for all columns are computed in one aggregation pass and reshaped
into one row per column with ``inline``; a per-column loop would scan the
table once per column.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakewatch.schemas import LABEL_CANDIDATES, POSITIVE_LABEL

NUMERIC_TYPES = (T.IntegerType, T.LongType, T.FloatType, T.DoubleType)
#: Substrings (of the lower-cased column name) that mark a label-like column.
LABEL_HINTS = ("label", "class", "intrusion")


def column_kind(data_type: T.DataType) -> str:
    """``numeric`` for int/bigint/float/double, ``categorical`` for text."""
    if isinstance(data_type, NUMERIC_TYPES):
        return "numeric"
    if isinstance(data_type, T.StringType):
        return "categorical"
    return "other"


def columns_of_kind(df: DataFrame, kind: str, exclude: Sequence[str] = ()) -> list[str]:
    """Names of the columns of ``kind``, in schema order."""
    skip = set(exclude)
    return [f.name for f in df.schema.fields
            if column_kind(f.dataType) == kind and f.name not in skip]


def select_by_type(df: DataFrame, kind: str, exclude: Sequence[str] = ()) -> DataFrame:
    """Project the columns of one kind."""
    return df.select(*columns_of_kind(df, kind, exclude))


def select_columns_by_type(spark: SparkSession, schema: T.StructType,
                           label: str | None = "label",
                           id_columns: Sequence[str] = ("log_id",)) -> DataFrame:
    """One row per column: position, kind and whether it is a model feature.

    Features are numeric columns other than the label and the record id.
    """
    not_features = set(id_columns) | ({label} if label else set())
    rows = []
    for position, field in enumerate(schema.fields, start=1):
        kind = column_kind(field.dataType)
        rows.append((field.name, position, kind,
                     kind == "numeric" and field.name not in not_features))
    return spark.createDataFrame(
        rows, "column_name string, position int, kind string, is_feature boolean")


def resolve_label(columns: Sequence[str], explicit: str | None = None,
                  candidates: Sequence[str] = LABEL_CANDIDATES) -> str:
    """The training target: an explicit existing name, else the first candidate.

    Names match exactly, case included.  Raises when nothing matches.
    """
    if explicit is not None:
        if explicit not in columns:
            raise ValueError(f"label column {explicit!r} not found in {list(columns)}")
        return explicit
    for name in candidates:
        if name in columns:
            return name
    raise ValueError(f"no label column among {list(candidates)} in {list(columns)}")


def resolve_label_column(spark: SparkSession, df: DataFrame, explicit: str | None = None,
                         positive: str = POSITIVE_LABEL) -> DataFrame:
    """One row naming the target column and its positive (attack) value."""
    name = resolve_label(df.columns, explicit)
    return spark.createDataFrame([(name, positive)],
                                 "label_column string, positive_value string")


def parity_label(df: DataFrame, column: str | None = None,
                 output: str = "label_value") -> DataFrame:
    """Opt-in demonstration label: an integer column modulo two, as a double.

    Only for tables with no label at all; it carries no meaning and the
    source column must not be used as a feature next to it.
    """
    column = column or df.columns[0]
    data_type = df.schema[column].dataType
    if not isinstance(data_type, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        raise TypeError(f"parity label needs an integer column, {column} is {data_type}")
    return df.select(column, F.pmod(F.col(column), F.lit(2)).cast("double").alias(output))


def label_like_columns(columns: Sequence[str], hints: Sequence[str] = LABEL_HINTS) -> list[str]:
    """Columns whose lower-cased name contains a label hint."""
    return [c for c in columns if any(h in c.lower() for h in hints)]


def label_distributions(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Row counts per value of every label-like column, in one pass.

    Values are compared as text; NULL is its own group.  The columns are
    unpivoted into (column_name, value) pairs and grouped once.
    """
    columns = list(columns) if columns is not None else label_like_columns(df.columns)
    if not columns:
        spark = df.sparkSession
        return spark.createDataFrame([], "column_name string, value string, n bigint")
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in columns]))
    return (df.select(pairs.alias("p")).select("p.column_name", "p.value")
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")))


INTEGRAL_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
STATS_SCHEMA_TEXT = ("column_name string, n bigint, mean double, stddev double, "
                     "min_value string, max_value string")
STATS_SCHEMA_TYPED = ("column_name string, n bigint, mean double, stddev double, "
                      "min_value double, max_value double")


def _stat_columns(i: int, field: T.StructField, typed: bool) -> list:
    """Aggregates of one column, named ``_<i>_<stat>``."""
    c = F.col(field.name)
    numeric, integral = isinstance(field.dataType, NUMERIC_TYPES), isinstance(field.dataType, INTEGRAL_TYPES)
    out = [F.count(c).alias(f"_{i}_n")]
    if numeric and typed:
        out += [F.min(c.cast("double")).alias(f"_{i}_lo"), F.max(c.cast("double")).alias(f"_{i}_hi")]
    else:
        out += [F.min(c).cast("string").alias(f"_{i}_lo"), F.max(c).cast("string").alias(f"_{i}_hi")]
    if numeric and not integral:
        value = c.cast("double")
        out += [F.avg(value).alias(f"_{i}_mean"), F.stddev_samp(value).alias(f"_{i}_sd")]
    if integral:
        # Exact sums for integers: a mean near 1e13 with a spread of 1e4
        # loses digits in floating-point moment updates.  With
        # x = high * 2**32 + low, all products fit a long, and their decimal
        # sums hold for 10**19 rows.
        x = c.cast("long")
        low = F.shiftright(F.shiftleft(x, 32), 32)
        high = F.shiftright(x, 32) + (low < 0).cast("long")
        for name, part in (("x", x), ("hh", high * high), ("hl", high * low), ("ll", low * low)):
            out.append(F.sum(part.cast("decimal(28,0)")).alias(f"_{i}_{name}"))
    return out


def _exact_moments(n: int, s1: int, s2: int) -> tuple[float | None, float | None]:
    if n == 0:
        return None, None
    mean = Fraction(s1) / n
    if n < 2:
        return float(mean), None
    variance = (Fraction(s2) - Fraction(s1) * Fraction(s1) / n) / (n - 1)
    return float(mean), math.sqrt(float(variance))


def _describe(df: DataFrame, fields: list[T.StructField], typed: bool) -> DataFrame:
    spark = df.sparkSession
    schema = STATS_SCHEMA_TYPED if typed else STATS_SCHEMA_TEXT
    if not fields:
        return spark.createDataFrame([], schema)
    aggregates = [a for i, f in enumerate(fields) for a in _stat_columns(i, f, typed)]
    row = df.agg(*aggregates).first().asDict()
    rows = []
    for i, f in enumerate(fields):
        n = row[f"_{i}_n"]
        mean = row.get(f"_{i}_mean")
        stddev = row.get(f"_{i}_sd")
        if f"_{i}_x" in row:
            sums = [row[f"_{i}_{name}"] for name in ("x", "hh", "hl", "ll")]
            if n and None in sums:
                raise OverflowError(f"the sums of column {f.name} exceed 38 digits")
            s1, hh, hl, ll = (int(s or 0) for s in sums)
            mean, stddev = _exact_moments(n, s1, (hh << 64) + (hl << 33) + ll)
        rows.append((f.name, n, mean, stddev, row[f"_{i}_lo"], row[f"_{i}_hi"]))
    return spark.createDataFrame(rows, schema)


def describe_all(df: DataFrame, exclude_types: Sequence[type] = (T.TimestampNTZType,
                                                                 T.TimestampType,
                                                                 T.DateType)) -> DataFrame:
    """count, mean, sample stddev, min and max of every non-time column.

    Minimum and maximum are text: the decimal text of numbers, code-point
    order for text.  Mean and stddev are NULL for text and stddev is NULL
    below two values.  NaN makes mean and stddev NaN and is the largest
    value.  All columns are aggregated in one pass; integer moments are
    exact.
    """
    fields = [f for f in df.schema.fields if not isinstance(f.dataType, tuple(exclude_types))]
    return _describe(df, fields, typed=False)


def describe_numeric(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """Typed statistics (all doubles) of the numeric columns, one pass."""
    skip = set(exclude)
    fields = [f for f in df.schema.fields
              if isinstance(f.dataType, NUMERIC_TYPES) and f.name not in skip]
    if not fields:
        raise ValueError("no numeric columns to describe")
    return _describe(df, fields, typed=True)
