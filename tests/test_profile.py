"""Profiles against brute-force computations on rows the tests build."""

from __future__ import annotations

import math
from fractions import Fraction

from lakewatch.operators import clean, profile


def test_integer_moments_are_exact_for_large_values(spark):
    base = 10_007_000_000_000
    values = [base + (k * 7919) % 25000 for k in range(2000)] + [None]
    df = spark.createDataFrame([(v,) for v in values], "log_id long")
    row = profile.describe_numeric(df).first()
    xs = [v for v in values if v is not None]
    mean = Fraction(sum(xs), len(xs))
    exact_sd = math.sqrt(float(sum((Fraction(x) - mean) ** 2 for x in xs) / (len(xs) - 1)))
    assert row["n"] == 2000
    assert row["mean"] == float(mean)
    assert row["stddev"] == exact_sd
    assert (row["min_value"], row["max_value"]) == (float(min(xs)), float(max(xs)))


def test_describe_all_text_nan_and_single_value(spark):
    rows = [("b", 1.0, 5), ("a", float("nan"), None), ("Z", 2.0, None)]
    df = spark.createDataFrame(rows, "s string, d double, i long")
    got = {r["column_name"]: r for r in profile.describe_all(df).collect()}
    assert (got["s"]["min_value"], got["s"]["max_value"]) == ("Z", "b")
    assert got["s"]["mean"] is None and got["s"]["stddev"] is None
    assert math.isnan(got["d"]["mean"]) and got["d"]["max_value"] == "NaN"
    assert got["i"]["n"] == 1 and got["i"]["mean"] == 5.0 and got["i"]["stddev"] is None


def test_null_profile_counts_only_nulls(spark):
    df = spark.createDataFrame([(None, ""), ("x", None), (None, " ")], "a string, b string")
    assert tuple(clean.null_profile(df).first()) == (2, 1)


def test_audit_counts_repeats_with_missing_keys_as_duplicates(spark):
    rows = [(1, None, "d"), (1, None, "d"), (2, "s", "d"), (2, "s", "d"), (3, "s", "d"),
            (4, None, "x")]
    df = spark.createDataFrame(rows, "k long, source_ip string, destination_ip string")
    audit = clean.cleaning_audit(df).first()
    assert tuple(audit) == (6, 2, 2)
    assert audit["rows_left"] <= audit["input_rows"] - audit["duplicates_removed"]


def test_dedup_treats_nan_and_signed_zero_as_equal(spark):
    rows = [(float("nan"),), (float("nan"),), (0.0,), (-0.0,), (None,), (None,)]
    df = spark.createDataFrame(rows, "d double")
    assert clean.dedup_rows(df).count() == 3


def test_integer_moments_are_exact_up_to_the_largest_values(spark):
    values = [2**63 - 1, 2**63 - 3, -2**63, 2**62 + 5, -1, 0] + [2**63 - 1 - k for k in range(50)]
    row = profile.describe_numeric(spark.createDataFrame([(v,) for v in values], "n long")).first()
    mean = Fraction(sum(values), len(values))
    assert row["mean"] == float(mean)
    assert row["stddev"] == math.sqrt(float(sum((x - mean) ** 2 for x in values) / (len(values) - 1)))


def equal_and_other_rows(spark):
    """200 made-up rows, 160 distinct ones; zeros of both signs are equal."""
    rows = [(i % 160, None if i % 2 else "a", None, 0.0 if i < 160 else -0.0) for i in range(200)]
    return spark.createDataFrame(rows, "log_id long, source_ip string, destination_ip string, duration double")


def test_a_task_deduplicates_a_bounded_number_of_rows(spark, monkeypatch):
    monkeypatch.setattr(clean, "ROWS_PER_TASK", 5)
    once = clean.dedup_rows(equal_and_other_rows(spark))
    assert once.columns == ["log_id", "source_ip", "destination_ip", "duration"]
    assert once.rdd.getNumPartitions() == 40 and once.count() == once.distinct().count() == 160
    assert clean.clean_records(equal_and_other_rows(spark), ["source_ip"]).count() == 80


def test_a_task_of_the_audit_counts_a_bounded_number_of_rows(spark, monkeypatch):
    monkeypatch.setattr(clean, "ROWS_PER_TASK", 5)
    sizes = []
    grouped = clean.by_record
    monkeypatch.setattr(clean, "by_record", lambda df: sizes.append(grouped(df)) or sizes[-1])
    assert tuple(clean.cleaning_audit(equal_and_other_rows(spark), ["source_ip"]).first()) == (200, 40, 80)
    assert [df.rdd.getNumPartitions() for df in sizes] == [40]
