"""Strict IPv4 parsing."""

from __future__ import annotations

from lakewatch.functions.net import ipv4_to_number


def test_addresses_with_white_space_are_rejected(spark):
    texts = ["10.0.0.1", "10.0.0.1\n", "10.0.0.1\t", "10.0.0.1 ", " 10.0.0.1", "10.0.0.1\r\n"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(ipv4_to_number("t").alias("n")).collect()
    assert [r["n"] for r in rows] == [167772161, None, None, None, None, None]
