"""Flat dashboard tables from scored logs: rates, alerts and previews.

Scored rows carry a scalar attack ``probability`` and a 0/1 ``prediction``;
vector columns of the model are flattened before anything is published.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewatch.operators.ranking import global_rank
from lakewatch.operators.reports import total_order

FLAT_COLUMNS = ("log_id", "timestamp", "source_ip", "destination_ip", "destination_port",
                "protocol", "label", "probability", "prediction")
ALERT_COLUMNS = ("log_id", "timestamp", "source_ip", "destination_ip", "destination_port",
                 "probability")


def intrusion_rate(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Scored rows, predicted attacks and their ratio, overall or per group."""
    return (scored.groupBy(*by)
            .agg(F.count(F.lit(1)).alias("scored_rows"),
                 F.count_if(F.col("prediction") == 1).alias("predicted_attacks"))
            .withColumn("rate", F.when(F.col("scored_rows") > 0,
                                       F.col("predicted_attacks") / F.col("scored_rows"))))


def hourly_intrusion_rate(scored: DataFrame, at: str = "timestamp") -> DataFrame:
    """Intrusion rate per event-time hour; rows without a time are left out."""
    timed = scored.where(F.col(at).isNotNull()).withColumn(
        "hour_start", F.date_trunc("hour", F.col(at)))
    return intrusion_rate(timed, by=("hour_start",))


def intrusion_alerts(scored: DataFrame, threshold: float = 0.5, k: int | None = None,
                     columns: Sequence[str] = ALERT_COLUMNS) -> DataFrame:
    """Rows with probability above ``threshold``, ranked most likely first.

    ``alert_rank`` is 1, 2, ... by probability descending, ties by log_id.
    With ``k`` only the first ``k`` alerts are kept.
    """
    alerts = scored.where(F.col("probability") > threshold).select(*columns)
    order = [F.desc("probability"), F.asc("log_id")]
    if k is not None:
        alerts = alerts.orderBy(*order).limit(k)
    ranked = global_rank(alerts, order, "alert_rank")
    return ranked.select("alert_rank", *columns)


def flat_predictions(scored: DataFrame, columns: Sequence[str] = FLAT_COLUMNS) -> DataFrame:
    """Scored rows with scalar columns only, ready for any dashboard tool."""
    return scored.select(*columns)


def prediction_preview(scored: DataFrame, n: int = 10, order_by: str = "log_id") -> DataFrame:
    """Label, prediction and probability of the first ``n`` rows by ``order_by``."""
    shown = scored.select(order_by, "label", "prediction", "probability")
    return shown.orderBy(*total_order(shown, order_by)).limit(n)
