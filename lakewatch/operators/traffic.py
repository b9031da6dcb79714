"""Five-minute sensor counters: latest reports, hourly roll-up, gaps.

Reports arrive late, repeated or corrected; for each (sensor, window) the
report with the greatest ``received_at`` wins, even when its counts are
NULL.  "Latest wins" is associative, commutative and idempotent, so merging
batches in any grouping or order, or merging one twice, gives the same
table; the streaming upsert relies on that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

REPORT_KEY = ("sensor_id", "window_start")
REPORT_COLUMNS = ("sensor_id", "window_start", "window_seconds", "flows", "packets",
                  "bytes", "dropped_packets", "received_at")
COUNTERS = ("flows", "packets", "bytes")


def latest_reports(reports: DataFrame) -> DataFrame:
    """One row per (sensor, window): the report with the greatest received_at.

    Reports equal in key and ``received_at`` are copies, so the winner is
    unique.  Partial aggregation keeps one candidate per key per task before
    the shuffle.
    """
    values = [c for c in REPORT_COLUMNS if c not in REPORT_KEY]
    latest = F.max_by(F.struct(*values), "received_at")
    return (reports.groupBy(*REPORT_KEY).agg(latest.alias("r"))
            .select(*REPORT_KEY, *[F.col(f"r.{c}").alias(c) for c in values]))


def merge_reports(stored: DataFrame | None, arriving: DataFrame) -> DataFrame:
    """Upsert: the latest report per key over the stored and arriving rows."""
    arriving = arriving.select(*REPORT_COLUMNS)
    combined = arriving if stored is None else stored.select(*REPORT_COLUMNS).unionByName(arriving)
    return latest_reports(combined)


def hourly_rollup(latest: DataFrame) -> DataFrame:
    """Per sensor and hour: windows, summed counters, reports with a NULL counter."""
    any_null = F.lit(False)
    for c in COUNTERS:
        any_null = any_null | F.col(c).isNull()
    return (latest.groupBy("sensor_id", F.date_trunc("hour", "window_start").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("windows"),
                 *[F.sum(c).cast("bigint").alias(c) for c in COUNTERS],
                 F.count_if(any_null).alias("null_reports")))


def missing_windows(reports: DataFrame, step_seconds: int = 300) -> DataFrame:
    """Per sensor: first and last window, expected, present and missing windows.

    Expected windows are every ``step_seconds`` step from the first to the
    last reported window; repeated and corrected reports count once.  The
    counts come from arithmetic on the span, so no calendar of windows is
    generated.
    """
    per_sensor = (reports.groupBy("sensor_id")
                  .agg(F.min("window_start").alias("first_window"),
                       F.max("window_start").alias("last_window"),
                       F.count_distinct("window_start").alias("present")))
    span = F.timestamp_diff("SECOND", F.col("first_window"), F.col("last_window"))
    expected = (F.floor(span / F.lit(step_seconds)) + 1).cast("bigint")
    return per_sensor.select("sensor_id", "first_window", "last_window",
                             expected.alias("expected"), "present",
                             (expected - F.col("present")).alias("missing"))


def traffic_anomalies(reports: DataFrame, times: float = 5.0) -> DataFrame:
    """Windows with more than ``times`` the flows that their sensor usually has at that hour.

    Usual is the exact median of the sensor's latest reports with the same hour of day,
    on any date.  Reports without flows are left out.  A sensor has twelve windows an
    hour, so each median is over a few values a day, however many sensors there are.
    """
    latest = latest_reports(reports).where(F.col("flows").isNotNull())
    same_hour = Window.partitionBy("sensor_id", F.hour("window_start"))
    return (latest.select("sensor_id", "window_start", "flows",
                          F.percentile("flows", F.lit(0.5)).over(same_hour).alias("usual_flows"))
            .where(F.col("flows") > times * F.col("usual_flows")))
