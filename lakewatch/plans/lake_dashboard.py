"""Dashboard publishing: flat predictions, intrusion rate and alerts.

Dashboards and desktop tools cannot read ML vectors, and a Spark output
folder is many files, so everything published here is a flat Parquet table
of scalar columns.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lakewatch.operators import dashboard as dash


@dataclass
class Published:
    """Locations of the published tables."""

    predictions: str
    intrusion_rate: str
    hourly_intrusion_rate: str
    alerts: str


def publish_dashboard(spark: SparkSession, scored: DataFrame, out_dir: str,
                      threshold: float = 0.5) -> Published:
    """Write the flat predictions, then derive rate and alert tables from them.

    ``scored`` needs the flat columns (log_id, timestamp, addresses, port,
    protocol, label) plus a scalar ``probability`` and a 0/1 ``prediction``.
    The predictions are written once; the other tables read that Parquet
    table instead of recomputing the scores.
    """
    out = out_dir.rstrip("/")
    paths = Published(f"{out}/predictions", f"{out}/intrusion_rate",
                      f"{out}/hourly_intrusion_rate", f"{out}/alerts")
    dash.flat_predictions(scored).write.mode("overwrite").parquet(paths.predictions)
    flat = spark.read.parquet(paths.predictions)
    dash.intrusion_rate(flat).write.mode("overwrite").parquet(paths.intrusion_rate)
    dash.hourly_intrusion_rate(flat).write.mode("overwrite").parquet(paths.hourly_intrusion_rate)
    (dash.intrusion_alerts(flat, threshold).orderBy("alert_rank")
     .write.mode("overwrite").parquet(paths.alerts))
    return paths
