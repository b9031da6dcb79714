"""Incidents, timers, spikes and alert reports against SQL, brute force and their laws."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from lakewatch.operators import incidents, metrics, traffic
from lakewatch.plans import lake_alerts
from tests.compare import assert_same_rows
from tests.conftest import duckdb_over, lake

CASES = [
    ("intrusion_incidents", lake_alerts.intrusion_incidents, lake_alerts.INTRUSION_INCIDENTS_SQL),
    ("beacon_regularity", lake_alerts.beacon_regularity, lake_alerts.BEACON_REGULARITY_SQL),
    ("traffic_anomalies", lake_alerts.traffic_anomalies, lake_alerts.TRAFFIC_ANOMALIES_SQL),
]
START = dt.datetime(2026, 1, 5)


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, table_set, name, query, sql):
    lake_dir = lake(table_set)
    assert_same_rows(query(spark, lake_dir), duckdb_over(lake_dir).execute(sql).fetchall())


def test_gaps_of_exactly_the_limit_join_an_incident(spark):
    minutes = [0, 30, 60.5, 90.5, 121, 121, 500]
    rows = [("a", "b" if i % 2 else "c", START + dt.timedelta(minutes=m), None, "ddos" if i < 2 else None)
            for i, m in enumerate(minutes)] + [("z", "b", None, 5, None)]
    df = spark.createDataFrame(rows, "source_ip string, destination_ip string, timestamp timestamp_ntz, "
                                     "bytes_sent long, attack_type string")
    found = sorted(map(tuple, incidents.attack_incidents(df).select(
        "started_at", "ended_at", "attack_rows", "targets", "attack_types", "bytes_sent").collect()))
    at = lambda m: START + dt.timedelta(minutes=m)
    assert found == [(at(0), at(30), 2, 2, ["ddos"], None), (at(60.5), at(90.5), 2, 2, [], None),
                     (at(121), at(121), 2, 2, [], None), (at(500), at(500), 1, 1, [], None)]


def test_timers_and_chance_contacts(spark):
    rng = random.Random(5)
    rows, shift = [], dt.timedelta(days=3, seconds=17)
    for i in range(200):
        rows.append(("timer", "d", 443, START + dt.timedelta(seconds=600 * i)))
        rows.append(("chance", "d", None, START + dt.timedelta(seconds=rng.random() * 9e5)))
    rows += [("once", "d", 1, START)] * 12 + [("few", "d", 1, START)] * 9 + [("never", "d", 1, None)] * 20
    df = spark.createDataFrame(rows, "source_ip string, destination_ip string, destination_port int, timestamp timestamp_ntz")
    found = {r["source_ip"]: r for r in incidents.contact_regularity(df).collect()}
    assert found.keys() == {"timer", "chance", "once"}
    assert found["timer"]["variation"] < 1e-9 and found["timer"]["mean_gap"] == 600
    assert 0.7 < found["chance"]["variation"] < 1.4 and found["chance"]["contacts"] == 200
    assert found["once"]["mean_gap"] == 0 and found["once"]["variation"] is None
    later = incidents.contact_regularity(df.withColumn("timestamp", F.col("timestamp") + F.lit(shift)))
    for row in later.collect():
        same = found[row["source_ip"]]
        assert math.isclose(row["mean_gap"], same["mean_gap"])
        assert row["variation"] is same["variation"] or math.isclose(row["variation"], same["variation"], abs_tol=1e-9)


def test_repeated_reports_and_other_units_change_no_anomaly(spark):
    reports = spark.read.parquet(f"{lake('sf0.01')}/traffic_series.parquet")
    windows = lambda df: sorted(map(tuple, traffic.traffic_anomalies(df).select("sensor_id", "window_start").collect()))
    found = windows(reports)
    assert found and windows(reports.union(reports)) == found
    assert windows(reports.withColumn("flows", F.col("flows") * 7)) == found


def test_alerts_are_explained(spark):
    rows = lake_alerts.explain_alerts(spark, lake("sf0.01")).collect()
    assert rows and len({r["base"] for r in rows}) == 1
    names = ["source_port", "destination_port", "bytes_sent", "bytes_received", "duration"]
    for r in rows:
        assert r["probability"] > 0.5
        assert math.isclose(r["base"] + sum(r["contributions"]), r["margin"], abs_tol=1e-9)
        assert math.isclose(r["probability"], 1 / (1 + math.exp(-r["margin"])), rel_tol=1e-9)
        assert r["main_feature"] == names[r["contributions"].index(max(r["contributions"]))]


def test_threshold_tradeoff_matches_plain_counts(spark):
    rng = random.Random(9)
    scores = [(rng.choice([rng.random(), 0.0, 1.0, 0.31, 0.949]), float(rng.random() < 0.3)) for _ in range(500)]
    for rows in (scores, [s for s in scores if s[1] == 0 and s[0] < 0.9], []):
        found = metrics.threshold_tradeoff(spark.createDataFrame(rows, "p double, y double"), "p").collect()
        assert [r["threshold"] for r in sorted(found)] == [i / 20 for i in range(1, 20)]
        attacks = sum(y for _, y in rows)
        for r in found:
            alerts = [y for p, y in rows if p > r["threshold"]]
            assert tuple(r)[1:] == (len(alerts), sum(alerts), len(alerts) - sum(alerts),
                                    sum(alerts) / len(alerts) if alerts else None, sum(alerts) / attacks if attacks else None)
