"""Evaluation of binary predictions on labelled, scored rows.

Accuracy and the class-weighted precision, recall and F1 all follow from the
2x2 confusion counts, which one aggregation computes; the rows are not read
again per metric.  For class c with n_c true rows, p_c predicted rows and
tp_c rows both, over N rows:

* accuracy           = sum tp_c / N
* weighted precision = sum (n_c / N) * tp_c / p_c
* weighted recall    = sum (n_c / N) * tp_c / n_c   (always equals accuracy)
* weighted F1        = sum (n_c / N) * 2 tp_c / (n_c + p_c)

with 0 for a zero denominator.  The ROC area comes from MLlib's binary
evaluator, which sorts distinct scores across the cluster; with 0 bins the
area is exact (ties count one half), with ``bins`` > 0 the curve is
down-sampled to about that many points.
"""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakewatch.session import written

METRIC_COLUMNS = ("accuracy", "weighted_precision", "weighted_recall", "weighted_f1")


def confusion_matrix(scored: DataFrame, label: str = "label",
                     prediction: str = "prediction") -> DataFrame:
    """``(label, prediction, n)`` for every pair that occurs."""
    return scored.groupBy(label, prediction).agg(F.count(F.lit(1)).alias("n"))


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den)


def class_counts(scored: DataFrame, truth: str = "y", prediction: str = "prediction") -> DataFrame:
    """One row: N and, per class, true, predicted and correctly predicted rows."""
    y, p = F.col(truth), F.col(prediction)
    return scored.agg(
        F.count(F.lit(1)).alias("N"),
        F.count_if(y == 1).alias("n1"), F.count_if(y == 0).alias("n0"),
        F.count_if(p == 1).alias("p1"), F.count_if(p == 0).alias("p0"),
        F.count_if((y == 1) & (p == 1)).alias("tp1"),
        F.count_if((y == 0) & (p == 0)).alias("tp0"))


def weighted_metrics(counts: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Accuracy and weighted precision, recall and F1 from :func:`class_counts`.

    ``keep`` names count columns (such as ``N``) to carry along.
    """
    N = F.col("N")

    def weighted(per_class) -> Column:
        total = F.lit(0.0)
        for c in ("0", "1"):
            total = total + _ratio(F.col(f"n{c}"), N) * per_class(c)
        return F.when(N > 0, total)

    return counts.select(
        *keep,
        F.when(N > 0, (F.col("tp0") + F.col("tp1")) / N).alias("accuracy"),
        weighted(lambda c: _ratio(F.col(f"tp{c}"), F.col(f"p{c}"))).alias("weighted_precision"),
        weighted(lambda c: _ratio(F.col(f"tp{c}"), F.col(f"n{c}"))).alias("weighted_recall"),
        weighted(lambda c: _ratio(2 * F.col(f"tp{c}"), F.col(f"n{c}") + F.col(f"p{c}")))
        .alias("weighted_f1"))


def roc_auc(scored: DataFrame, score: str, truth: str = "y", bins: int = 0) -> float | None:
    """Area under the ROC curve of ``score`` for the 0/1 column ``truth``.

    ``bins=0`` is exact with ties counting one half; otherwise at most about
    ``bins`` thresholds.  None when either class is empty.
    """
    with written(_scores(scored, score, truth), "scores") as rows:
        return _area(rows, bins)


def _scores(scored: DataFrame, score: str, truth: str, *more: Column) -> DataFrame:
    return scored.select(F.col(score).cast("double").alias("s"), F.col(truth).cast("double").alias("y"), *more)


def _area(rows: DataFrame, bins: int) -> float | None:
    counts = rows.agg(F.count_if(F.col("y") == 1).alias("pos"),
                      F.count_if(F.col("y") == 0).alias("neg")).first()
    if not counts["pos"] or not counts["neg"]:
        return None
    evaluator = BinaryClassificationEvaluator(labelCol="y", rawPredictionCol="s",
                                              metricName="areaUnderROC", numBins=bins)
    return float(evaluator.evaluate(rows))


def auc_frame(spark: SparkSession, value: float | None) -> DataFrame:
    """A one-row ``auc`` DataFrame."""
    return spark.createDataFrame([(value,)], "auc double")


def metrics_report(scored: DataFrame, score: str, truth: str = "y",
                   prediction: str = "prediction", digits: int = 4) -> DataFrame:
    """The five report metrics in one row, rounded half up to ``digits``.

    ``scored`` is computed once; all metrics come from its written scores.
    """
    with written(_scores(scored, score, truth, F.col(prediction).alias("p")), "scores") as rows:
        values = (*weighted_metrics(class_counts(rows, "y", "p")).first(), _area(rows, 0))
    names = (*METRIC_COLUMNS, "auc")
    return (scored.sparkSession.createDataFrame([values], ", ".join(f"{c} double" for c in names))
            .select(*[F.round(c, digits).alias(c) for c in names]))


def attack_quality(scored: DataFrame, score: str, truth: str = "y",
                   prediction: str = "prediction") -> tuple[float | None, float | None, float | None]:
    """Exact ROC area, and precision and recall of the attacks; None without cases."""
    with written(_scores(scored, score, truth, F.col(prediction).alias("p")), "scores") as rows:
        counts = class_counts(rows, "y", "p").first()
        ratio = lambda n: counts["tp1"] / counts[n] if counts[n] else None
        return _area(rows, 0), ratio("p1"), ratio("n1")


def threshold_tradeoff(scored: DataFrame, probability: str, truth: str = "y", steps: int = 20) -> DataFrame:
    """Alerts, attacks caught and false alarms at ``steps - 1`` evenly spaced thresholds.

    A row is an alert when its probability lies above the threshold.  The rows are counted
    once, by the greatest threshold that they exceed; the rest is running totals.
    """
    passed = F.least(F.ceil(F.col(probability) * steps) - 1, F.lit(steps - 1)).alias("step")
    counted = scored.groupBy(passed).agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col(truth) == 1).alias("attacks"))
    above = Window.orderBy(F.desc("step"))
    every = scored.sparkSession.range(-1, steps).toDF("step").join(counted, "step", "left").fillna(0)
    totals = every.select("step", F.sum("rows").over(above).alias("alerts"), F.sum("attacks").over(above).alias("caught"),
                          F.sum("attacks").over(Window.partitionBy(F.lit(1))).alias("attacks"))
    return totals.where((F.col("step") > 0) & (F.col("step") < steps)).select(
        (F.col("step") / steps).alias("threshold"), "alerts", "caught", (F.col("alerts") - F.col("caught")).alias("false_alarms"),
        F.when(F.col("alerts") > 0, F.col("caught") / F.col("alerts")).alias("precision"),
        F.when(F.col("attacks") > 0, F.col("caught") / F.col("attacks")).alias("recall"))
