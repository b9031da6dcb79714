"""Model entry points and jobs: split, features, training, scoring.

The training job uses an explicit binary target (1 for ``attack``), numeric
features chosen by type (never the record id), a hash split that does not
depend on partitioning, one scoring pass written to Parquet, and every
metric derived from that written table instead of re-scoring per metric.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lakewatch.functions.split import is_training_row
from lakewatch.operators import features as feat
from lakewatch.operators import metrics as met
from lakewatch.operators import model as mdl
from lakewatch.operators.profile import columns_of_kind, resolve_label
from lakewatch.plans.lake_cleaning import cleaned_logs
from lakewatch.plans.lake_sql import CLEANED_LOGS_CTE
from lakewatch.schemas import FEATURE_COLUMNS
from lakewatch.session import checkpoint_root, work_dir, written

#: DuckDB form of the training-row test.
_IS_TRAIN_SQL = "substr(md5('42:' || CAST(log_id AS VARCHAR)), 1, 8) < 'cccccccd'"
_VALID_FEATURES_SQL = " AND ".join(
    f"{c} IS NOT NULL AND NOT isnan(CAST({c} AS DOUBLE))" for c in FEATURE_COLUMNS)
_FEATURE_LIST_SQL = "[" + ", ".join(f"CAST({c} AS DOUBLE)" for c in FEATURE_COLUMNS) + "]"


def train_test_split(spark: SparkSession, lake_dir: str) -> DataFrame:
    """``(log_id, split)`` for every cleaned row."""
    return feat.with_split(cleaned_logs(spark, lake_dir)).select("log_id", feat.SPLIT)


TRAIN_TEST_SPLIT_SQL = f"""
WITH {CLEANED_LOGS_CTE}
SELECT log_id, CASE WHEN {_IS_TRAIN_SQL} THEN 'train' ELSE 'test' END AS split FROM cleaned
"""


def _feature_rows(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Id and features of the cleaned rows, deduplicated once for all later passes."""
    checkpoint_root(spark)
    return cleaned_logs(spark, lake_dir).select("log_id", *FEATURE_COLUMNS).checkpoint()


def assemble_features(spark: SparkSession, lake_dir: str) -> DataFrame:
    """``(log_id, features_raw)`` for every cleaned row with five valid features."""
    cleaned = _feature_rows(spark, lake_dir)
    print(f"assemble_features: {feat.skipped_feature_rows(cleaned)} rows skipped "
          "for a NULL or NaN feature")
    return feat.assemble_features(cleaned)


ASSEMBLE_FEATURES_SQL = f"""
WITH {CLEANED_LOGS_CTE}
SELECT log_id, {_FEATURE_LIST_SQL} AS features_raw FROM cleaned WHERE {_VALID_FEATURES_SQL}
"""


def standardize_features(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Standardised features of every assembled row, with training statistics."""
    return feat.standardize_features(_feature_rows(spark, lake_dir), is_training_row("log_id"))


STANDARDIZE_FEATURES_SQL = f"""
WITH {CLEANED_LOGS_CTE},
assembled AS (SELECT * FROM cleaned WHERE {_VALID_FEATURES_SQL}),
stats AS (
    SELECT {", ".join(f"avg(CAST({c} AS DOUBLE)) AS m_{c}, stddev_samp(CAST({c} AS DOUBLE)) AS s_{c}"
                      for c in FEATURE_COLUMNS)}
    FROM assembled WHERE {_IS_TRAIN_SQL})
SELECT log_id, [{", ".join(
    f"CASE WHEN (SELECT s_{c} FROM stats) = 0 THEN 0.0 "
    f"ELSE (CAST({c} AS DOUBLE) - (SELECT m_{c} FROM stats)) / (SELECT s_{c} FROM stats) END"
    for c in FEATURE_COLUMNS)}] AS features
FROM assembled
"""


def encode_categoricals(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Protocol index by training frequency for every cleaned row."""
    cleaned = cleaned_logs(spark, lake_dir)
    train, _ = feat.train_test_split(cleaned)
    encoded = feat.encode_categoricals(train, cleaned, "protocol")
    return encoded.select("log_id", "protocol_index", "categories")


ENCODE_CATEGORICALS_SQL = f"""
WITH {CLEANED_LOGS_CTE},
freq AS (SELECT protocol, count(*) AS n FROM cleaned
         WHERE {_IS_TRAIN_SQL} AND protocol IS NOT NULL GROUP BY protocol),
idx AS (SELECT protocol, row_number() OVER (ORDER BY n DESC, protocol ASC) - 1 AS i FROM freq),
k AS (SELECT count(*) AS k FROM freq)
SELECT c.log_id, CAST(coalesce(idx.i, (SELECT k FROM k)) AS INTEGER) AS protocol_index,
       CAST((SELECT k FROM k) + 1 AS INTEGER) AS categories
FROM cleaned c LEFT JOIN idx ON idx.protocol = c.protocol
"""


def fit_logistic(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Intercept and weights of the classifier on standardised training rows.

    Scaling statistics come from every training row with valid features;
    the regression uses the labelled ones.
    """
    rows = (cleaned_logs(spark, lake_dir).where(is_training_row("log_id"))
            .select(*FEATURE_COLUMNS, feat.binary_target("label").alias(feat.TARGET)))
    with written(rows, "training_rows") as stored:
        train = feat.assembler().transform(stored)
        scaled = feat.scaler().fit(train).transform(train.where(F.col(feat.TARGET).isNotNull()))
        lr_model = mdl.logistic().fit(scaled)
    rows = [("intercept", float(lr_model.intercept))]
    rows += [(c, float(w)) for c, w in zip(FEATURE_COLUMNS, lr_model.coefficients.toArray())]
    return spark.createDataFrame(rows, "term string, value double")


@dataclass
class TrainingRun:
    """Where a training run wrote its outputs, its test metrics and what it learned from."""

    model_path: str
    predictions_path: str
    metrics: DataFrame
    label: str
    features: tuple[str, ...]


def run_training(spark: SparkSession, cleaned: DataFrame, model_path: str,
                 predictions_path: str, verbose: bool = True, *, label: str | None = None,
                 features: Sequence[str] | None = None, categorical: Sequence[str] = (),
                 key: str = "log_id", positive: object = None) -> TrainingRun:
    """Train, save the model, write the classified test rows, evaluate.

    The whole test split is scored once and written (all input and model
    columns, vectors included), unlabelled rows with a NULL target; the metrics
    are read from the labelled rows of that Parquet table.

    ``cleaned`` may have any schema.  ``label`` defaults to the first known name of a
    label column, where ``positive`` marks an intrusion (by default ``attack`` in a text
    column, 1 in a numeric one), and ``features`` to all numeric columns but the label and
    ``key``, the record id that decides the split.  Text columns take part when named in
    ``categorical``.  A table without a label or without features is an error.
    """
    label = resolve_label(cleaned.columns, label)
    if features is None:
        features = columns_of_kind(cleaned, "numeric", exclude=(label, key))
    if not features and not categorical:
        raise ValueError("the table has no feature columns")
    target = feat.target_name(cleaned.columns)
    positive = feat.positive_value(cleaned, label) if positive is None else positive
    targeted = cleaned.withColumn(target, feat.binary_target(label, positive))
    train, test = feat.train_test_split(targeted, key)
    known = train.where(F.col(label).isNotNull()).select(*features, *categorical, target)
    with written(known, "training_logs") as stored:
        model = mdl.train_pipeline(stored, features, target, categorical=categorical)
        n_train = stored.where(feat.valid_features(features)).count()
    mdl.save_model(model, model_path)
    mdl.score(model, test).write.mode("overwrite").parquet(predictions_path)
    classified = spark.read.parquet(predictions_path)
    scores = classified.where(F.col(target).isNotNull()).select(mdl.attack_margin().alias("margin"), target, "prediction")
    auc = met.roc_auc(scores, "margin", target)
    counts = met.class_counts(scores, target, "prediction")
    metrics = (met.weighted_metrics(counts, keep=("N",))
               .select(F.lit(n_train).cast("bigint").alias("n_train"),
                       F.col("N").alias("n_test"),
                       *met.METRIC_COLUMNS, F.lit(auc).cast("double").alias("auc")))
    if verbose:
        row = metrics.first()
        for name in (*met.METRIC_COLUMNS, "auc"):
            value = row[name]
            print(f"{name}: {value:.4f}" if value is not None else f"{name}: n/a")
        (classified.orderBy(key).select(label, "prediction", "probability")
         .show(10, truncate=False))
    return TrainingRun(model_path, predictions_path, metrics, label, tuple(features))


def train_in_work_dir(spark: SparkSession, logs: DataFrame, **options) -> TrainingRun:
    """:func:`run_training` with its outputs in a new folder under the checkpoint root."""
    out = work_dir(spark, "training")
    return run_training(spark, logs, f"{out}/models/intrusion_detection_model",
                        f"{out}/processed/classified_logs.parquet", **options)


def inspected_training(spark: SparkSession, logs: DataFrame, key: str) -> DataFrame:
    """Train on a table of which only the record id is known; one row.

    ``label_column`` and ``features`` say what was found in the table.
    """
    run = train_in_work_dir(spark, logs, key=key)
    return run.metrics.select(F.lit(run.label).alias("label_column"), F.array(*map(F.lit, run.features)).alias("features"),
                              "n_train", "n_test", "accuracy", "auc")


def train_intrusion_model(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Train and evaluate the classifier; one row of test metrics."""
    return train_in_work_dir(spark, cleaned_logs(spark, lake_dir)).metrics


def save_model(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Train, overwrite the stored model, and list the stages read back."""
    run = train_in_work_dir(spark, cleaned_logs(spark, lake_dir))
    return mdl.model_stages(spark, mdl.load_model(run.model_path))


def predictions_sink(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The classified test rows as written, vectors included."""
    run = train_in_work_dir(spark, cleaned_logs(spark, lake_dir))
    return spark.read.parquet(run.predictions_path)


def score_logs(spark: SparkSession, model_path: str, logs: DataFrame, output_path: str,
               keep: tuple[str, ...] = ("log_id",)) -> DataFrame:
    """Classify logs with a saved model and write a flat prediction table.

    Rows with a NULL or NaN feature cannot be scored; their number is
    reported.  Needs no label column.
    """
    model = mdl.load_model(model_path)
    skipped = Observation("skipped_rows")
    invalid = F.count_if(~feat.valid_features(mdl.numeric_inputs(model, logs)))
    flat = mdl.flat_scores(mdl.score(model, logs.observe(skipped, invalid.alias("n"))), keep)
    flat.write.mode("overwrite").parquet(output_path)
    print(f"score_logs: {skipped.get['n']} rows skipped for a NULL or NaN feature")
    return spark.read.parquet(output_path)


def score_new_logs(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Probability and prediction for every unlabelled cleaned row."""
    run = train_in_work_dir(spark, cleaned_logs(spark, lake_dir))
    unlabelled = cleaned_logs(spark, lake_dir).where(F.col("label").isNull())
    return score_logs(spark, run.model_path, unlabelled,
                      f"{work_dir(spark, 'scoring')}/predictions.parquet")
