"""Metric and dashboard operators on small hand-built scored rows."""

from __future__ import annotations

import datetime as dt

import pytest

from lakewatch.operators import dashboard as dash
from lakewatch.operators import metrics as met


@pytest.fixture()
def scored(spark):
    rows = [(1, 1.0, 0.9), (2, 1.0, 0.4), (3, 0.0, 0.4), (4, 0.0, 0.2), (5, 0.0, 0.1)]
    df = spark.createDataFrame(rows, "log_id long, y double, probability double")
    from pyspark.sql import functions as F
    return df.withColumn("prediction", F.when(F.col("probability") > 0.5, 1.0).otherwise(0.0))


def test_confusion_and_weighted_metrics(scored):
    counts = met.class_counts(scored, "y", "prediction").first()
    assert (counts["tp1"], counts["n1"] - counts["tp1"]) == (1, 1)
    assert (counts["p1"] - counts["tp1"], counts["tp0"]) == (0, 3)
    row = met.weighted_metrics(met.class_counts(scored, "y", "prediction")).first()
    assert row["accuracy"] == pytest.approx(0.8)
    assert row["weighted_precision"] == pytest.approx(0.85)
    assert row["weighted_recall"] == pytest.approx(0.8)
    assert row["weighted_f1"] == pytest.approx(82 / 105)


def test_exact_auc_counts_ties_as_half(scored):
    assert met.roc_auc(scored, "probability", "y", bins=0) == pytest.approx(11 / 12)


def test_auc_is_none_for_one_class(spark):
    one_class = spark.createDataFrame([(1.0, 0.3), (1.0, 0.7)], "y double, s double")
    assert met.roc_auc(one_class, "s", "y") is None


def test_empty_input_gives_null_accuracy(spark):
    empty = spark.createDataFrame([], "y double, prediction double")
    assert met.weighted_metrics(met.class_counts(empty, "y", "prediction")).first()["accuracy"] is None


def test_alert_ranks_follow_probability_then_id(spark):
    ts = dt.datetime(2026, 1, 1)
    rows = [(i, ts, "10.0.0.1", "172.16.0.1", 443, p) for i, p in
            [(5, 0.9), (2, 0.9), (7, 0.6), (1, 0.2), (9, 0.99)]]
    df = spark.createDataFrame(rows, "log_id long, timestamp timestamp_ntz, source_ip string, "
                                     "destination_ip string, destination_port int, probability double")
    got = [(r["alert_rank"], r["log_id"]) for r in
           dash.intrusion_alerts(df.repartition(3)).orderBy("alert_rank").collect()]
    assert got == [(1, 9), (2, 2), (3, 5), (4, 7)]
