"""Small hand-built cases for label resolution, ties, scaling and filters."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lakewatch.operators import clean, features, profile, reports


def test_label_resolution_by_candidate_order(spark):
    both = spark.createDataFrame([(1, 0, 1)], "x long, target int, class int")
    assert profile.resolve_label(both.columns) == "class"
    assert profile.resolve_label(both.columns, explicit="target") == "target"
    only_intrusion = spark.createDataFrame([(1, "yes")], "x long, Intrusion string")
    with pytest.raises(ValueError):
        profile.resolve_label(only_intrusion.columns)
    seen = profile.label_distributions(only_intrusion).collect()
    assert [(r["column_name"], r["value"], r["n"]) for r in seen] == [("Intrusion", "yes", 1)]
    with pytest.raises(ValueError):
        profile.resolve_label(["a", "b"], explicit="missing")


def test_parity_label_refuses_text_columns(spark):
    df = spark.createDataFrame([("10.0.0.1", 3)], "source_ip string, n long")
    with pytest.raises(TypeError):
        profile.parity_label(df)
    assert profile.parity_label(df, "n").first()["label_value"] == 1.0


def test_top_ports_break_ties_by_lower_port(spark):
    rows = [(p,) for p in range(20, 32) for _ in range(3)] + [(None,)] * 3 + [(443,)] * 5
    df = spark.createDataFrame(rows, "destination_port int")
    got = [(r["destination_port"], r["frequency"]) for r in
           reports.top_destination_ports(df, k=10).collect()]
    assert got == [(443, 5)] + [(p, 3) for p in range(20, 29)]


def test_standardisation_of_a_constant_column(spark):
    rows = [(i, float(x), 5.0) for i, x in enumerate([1, 2, 3])]
    df = spark.createDataFrame(rows, "log_id long, a double, b double")
    out = features.standardize_features(df, F.lit(True), columns=("a", "b"))
    got = {r["log_id"]: r["features"] for r in out.collect()}
    assert got == {0: [-1.0, 0.0], 1: [0.0, 0.0], 2: [1.0, 0.0]}


def test_missing_address_filter_keeps_empty_text_and_other_nulls(spark):
    rows = [(1, None, "b", 1.0), (2, "a", None, 1.0), (3, "", "b", 1.0), (4, "a", "b", None)]
    df = spark.createDataFrame(rows, "log_id long, source_ip string, destination_ip string, "
                                     "duration double")
    kept = sorted(r["log_id"] for r in clean.drop_missing_addresses(df).collect())
    assert kept == [3, 4]


def test_split_threshold_and_fallback(spark):
    from lakewatch.functions.split import split_threshold
    assert split_threshold(0.8) == "cccccccd"
    df = spark.range(2000).withColumnRenamed("id", "log_id")
    train, test = features.train_test_split(df)
    assert train.count() + test.count() == 2000
    assert train.join(test, "log_id").count() == 0
    assert 1400 < train.count() < 1800
    r_train, r_test = features.train_test_split(df, key=None)
    assert r_train.count() + r_test.count() == 2000


def test_late_arrivals_tolerate_file_names_without_a_valid_date(spark):
    import datetime as dt
    rows = [("Network_logs_c1_2026-01-05.csv", dt.datetime(2026, 1, 3, 1)),
            ("Network_logs_c1_2026-01-05.csv", None),
            ("Network_logs_extra.csv", dt.datetime(2026, 1, 3, 1)),
            ("Network_logs_c1_2026-13-45.csv", dt.datetime(2026, 1, 3, 1))]
    df = spark.createDataFrame(rows, "source_file string, timestamp timestamp_ntz")
    got = {r["source_file"]: (r["file_date"], r["rows"], r["late_rows"], r["no_time_rows"],
                              r["max_lateness_days"]) for r in reports.late_arrivals_by_file(df).collect()}
    assert got["Network_logs_c1_2026-01-05.csv"] == (dt.date(2026, 1, 5), 2, 1, 1, 2)
    assert got["Network_logs_extra.csv"] == (None, 1, 0, 0, None)
    assert got["Network_logs_c1_2026-13-45.csv"] == (None, 1, 0, 0, None)
