"""Model inputs: target, split, feature assembly, scaling and encoding.

The split hashes the record id (see :mod:`lakewatch.functions.split`), so it
does not depend on partitioning.  Assembly, scaling and encoding are the
Spark ML stages a pipeline saves and reloads; the array forms here exist for
reports and for exporting to tools that cannot read ML vectors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakewatch.functions.split import is_training_row
from lakewatch.schemas import FEATURE_COLUMNS, POSITIVE_LABEL

TARGET = "target"
SPLIT = "split"


def binary_target(label: Column | str = "label", positive: object = POSITIVE_LABEL) -> Column:
    """1.0 for the positive label, 0.0 for any other label, NULL when unlabelled."""
    label = F.col(label) if isinstance(label, str) else label
    return F.when(label.isNull(), F.lit(None).cast("double")) \
        .when(label == F.lit(positive), F.lit(1.0)).otherwise(F.lit(0.0))


def positive_value(df: DataFrame, label: str) -> object:
    """What marks an intrusion in a label column: ``attack``, or 1 or true, by its type."""
    kind = df.schema[label].dataType
    return POSITIVE_LABEL if isinstance(kind, T.StringType) else True if isinstance(kind, T.BooleanType) else 1


def target_name(columns: Sequence[str]) -> str:
    """A name for the 0/1 target that no column has, in any case of letters."""
    name, taken = TARGET, {c.lower() for c in columns}
    while name in taken:
        name = f"_{name}"
    return name


def with_split(df: DataFrame, key: str = "log_id", seed: int = 42,
               fraction: float = 0.8) -> DataFrame:
    """Add ``split``: ``train`` or ``test`` by the seeded hash of ``key``."""
    return df.withColumn(SPLIT, F.when(is_training_row(key, seed, fraction), F.lit("train"))
                         .otherwise(F.lit("test")))


def train_test_split(df: DataFrame, key: str | None = "log_id", seed: int = 42,
                     fraction: float = 0.8) -> tuple[DataFrame, DataFrame]:
    """The training and test parts; disjoint, together the whole input.

    With a ``key`` the split hashes it and is the same on any partitioning;
    with ``key=None`` it is Spark's ``randomSplit``, which is only repeatable
    for the same partitioning and row order.
    """
    if key is None:
        train, test = df.randomSplit([fraction, 1.0 - fraction], seed)
        return train, test
    flag = is_training_row(key, seed, fraction)
    return df.where(flag), df.where(~flag)


def valid_features(columns: Sequence[str] = FEATURE_COLUMNS) -> Column:
    """True when every feature is non-NULL and not NaN."""
    condition = F.lit(True)
    for c in columns:
        condition = condition & F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double"))
    return condition


def skipped_feature_rows(df: DataFrame, columns: Sequence[str] = FEATURE_COLUMNS) -> int:
    """Rows that assembly skips because a feature is NULL or NaN."""
    return df.where(~valid_features(columns)).count()


def assembler(columns: Sequence[str] = FEATURE_COLUMNS, output: str = "features_raw") -> VectorAssembler:
    """Feature packing that skips rows with a NULL or NaN feature."""
    return VectorAssembler(inputCols=list(columns), outputCol=output, handleInvalid="skip")


def scaler(input_col: str = "features_raw", output: str = "features", center: bool = True) -> StandardScaler:
    """``(x - mean) / sample stddev`` with training statistics; constant -> 0.

    Without ``center`` the mean is not subtracted, so zeros stay zeros and take no room.
    """
    return StandardScaler(inputCol=input_col, outputCol=output, withMean=center, withStd=True)


def assemble_features(df: DataFrame, columns: Sequence[str] = FEATURE_COLUMNS,
                      keep: Sequence[str] = ("log_id",)) -> DataFrame:
    """``keep`` columns and ``features_raw`` (array of doubles) per valid row."""
    packed = assembler(columns).transform(df)
    return packed.select(*keep, vector_to_array("features_raw").alias("features_raw"))


def standardize_features(df: DataFrame, is_train: Column,
                         columns: Sequence[str] = FEATURE_COLUMNS,
                         keep: Sequence[str] = ("log_id",)) -> DataFrame:
    """Scale every valid row with the mean and sample deviation of training rows."""
    packed = assembler(columns).transform(df)
    model = scaler().fit(packed.where(is_train))
    return model.transform(packed).select(*keep, vector_to_array("features").alias("features"))


def encode_categoricals(train: DataFrame, df: DataFrame, column: str = "protocol",
                        output: str | None = None) -> DataFrame:
    """Index a text column by training frequency (ties by value).

    NULL and values absent from training get index K, the number of training
    values; ``categories`` is K + 1.  Values compare exactly.
    """
    output = output or f"{column}_index"
    model = StringIndexer(inputCol=column, outputCol=output, handleInvalid="keep",
                          stringOrderType="frequencyDesc").fit(train)
    categories = len(model.labels) + 1
    return (model.transform(df)
            .withColumn(output, F.col(output).cast("int"))
            .withColumn("categories", F.lit(categories).cast("int")))
