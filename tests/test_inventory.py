"""Hostname lookups and sensor-report merges on rows the tests build."""

from __future__ import annotations

import datetime as dt
import random

from lakewatch.operators import hosts, traffic

T0 = dt.datetime(2026, 1, 1)


def _at(hours):
    return T0 + dt.timedelta(hours=hours)


# Made-up inventory records for the test.
INVENTORY = [
    ("10.0.0.1", " WS-1.corp.example.", "hq", _at(0)),
    ("10.0.0.1", "ws-1b.corp.example", "hq", _at(10)),
    ("10.0.0.1", "ws-1b.corp.example", "hq", _at(10)),     # exact repeat
    ("10.0.0.1", None, "hq", _at(20)),                      # latest has no name
    ("10.0.0.2", "LAPTOP-2.", None, _at(5)),
]


def _brute_force(inventory, ip, ts):
    if ts is None:
        return None
    valid = [r for r in set(inventory) if r[0] == ip and r[3] <= ts]
    if not valid:
        return None
    name = max(valid, key=lambda r: r[3])[1]
    if name is None:
        return None
    name = name.strip().lower()
    return name[:-1] if name.endswith(".") else name


def test_hostname_at_time_matches_brute_force(spark):
    inventory = spark.createDataFrame(INVENTORY, "client_ip string, hostname string, site string, "
                                                 "updated_at timestamp_ntz")
    cases = [("10.0.0.1", _at(h)) for h in (-1, 0, 5, 10, 15, 20, 30)]
    cases += [("10.0.0.2", _at(4)), ("10.0.0.2", _at(5)), ("10.0.0.3", _at(7)),
              ("10.0.0.1", None), (" 10.0.0.1", _at(12))]
    logs = spark.createDataFrame([(i, ip, ts) for i, (ip, ts) in enumerate(cases)],
                                 "log_id long, source_ip string, timestamp timestamp_ntz")
    got = {r["log_id"]: r["source_hostname"] for r in hosts.hostname_at_time(logs, inventory).collect()}
    assert len(got) == len(cases)
    for i, (ip, ts) in enumerate(cases):
        assert got[i] == _brute_force(INVENTORY, ip, ts), (ip, ts)


def test_current_hostname_keeps_a_null_latest_name(spark):
    inventory = spark.createDataFrame(INVENTORY, "client_ip string, hostname string, site string, "
                                                 "updated_at timestamp_ntz")
    got = {r["client_ip"]: (r["hostname"], r["records"]) for r in
           hosts.current_hostnames(inventory).collect()}
    assert got == {"10.0.0.1": (None, 3), "10.0.0.2": ("laptop-2", 1)}


def _reports(rng, n):
    rows = []
    for _ in range(n):
        sensor = f"sensor-{rng.randrange(3)}"
        window = T0 + dt.timedelta(minutes=5 * rng.randrange(12))
        received = window + dt.timedelta(minutes=5, seconds=rng.randrange(100000))
        flows = None if rng.random() < 0.1 else rng.randrange(1000)
        rows.append((sensor, window, 300, flows, rng.randrange(10), rng.randrange(100), None, received))
    return rows


SCHEMA = ("sensor_id string, window_start timestamp_ntz, window_seconds int, flows long, "
          "packets long, bytes long, dropped_packets long, received_at timestamp_ntz")


def test_merge_is_independent_of_batches_and_order(spark):
    rng = random.Random(3)
    rows = _reports(rng, 200)
    rows += rows[:20]                                       # exact repeats
    expected = {}
    for r in rows:
        key = (r[0], r[1])
        if key not in expected or r[7] > expected[key][7]:
            expected[key] = r
    stored = None
    shuffled = rows[:]
    rng.shuffle(shuffled)
    for start in range(0, len(shuffled), 37):
        batch = spark.createDataFrame(shuffled[start:start + 37], SCHEMA)
        # Small test data: the merged table is rebuilt from its rows each batch.
        stored = spark.createDataFrame(traffic.merge_reports(stored, batch).collect(), SCHEMA)
    got = {(r[0], r[1]): tuple(r) for r in stored.collect()}
    assert got == {k: tuple(v) for k, v in expected.items()}
    again = traffic.merge_reports(stored, spark.createDataFrame(rows, SCHEMA))
    assert sorted(map(tuple, again.collect())) == sorted(got.values())


def test_missing_windows_by_brute_force(spark):
    rows = [("s1", T0 + dt.timedelta(minutes=m), 300, 1, 1, 1, None, T0) for m in (0, 5, 5, 20, 25)]
    rows += [("s2", T0, 300, 1, 1, 1, None, T0)]
    got = {r["sensor_id"]: (r["expected"], r["present"], r["missing"]) for r in
           traffic.missing_windows(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {"s1": (6, 4, 2), "s2": (1, 1, 0)}


def test_hostname_lookup_without_broadcast_gives_the_same_rows(spark):
    inventory = spark.createDataFrame(INVENTORY, "client_ip string, hostname string, site string, "
                                                 "updated_at timestamp_ntz")
    cases = [("10.0.0.1", _at(h)) for h in (-1, 0, 5, 10, 15, 20, 30)] + [("10.0.0.2", _at(6))]
    logs = spark.createDataFrame([(i, ip, ts) for i, (ip, ts) in enumerate(cases)],
                                 "log_id long, source_ip string, timestamp timestamp_ntz")
    got = {r["log_id"]: r["source_hostname"] for r in
           hosts.hostname_at_time(logs, inventory, max_broadcast_bytes=0).collect()}
    assert got == {i: _brute_force(INVENTORY, ip, ts) for i, (ip, ts) in enumerate(cases)}
