"""The country join against a brute-force lookup on ranges the tests build."""

from __future__ import annotations

import random

from lakewatch.operators import geo


def _num(text):
    parts = text.split(".") if isinstance(text, str) else []
    if len(parts) != 4 or not all(p.isdigit() and 1 <= len(p) <= 3 for p in parts):
        return None
    values = [int(p) for p in parts]
    if any(v > 255 for v in values):
        return None
    return values[0] << 24 | values[1] << 16 | values[2] << 8 | values[3]


def _text(n):
    return ".".join(str((n >> s) & 255) for s in (24, 16, 8, 0))


def _brute_force(ranges, address):
    n = _num(address) if address is not None and " " not in address and "\t" not in address else None
    if n is None:
        return None
    best = None
    for start, end, code, _ in ranges:
        s, e = _num(start), _num(end)
        if s is None or e is None or s > e or not s <= n <= e:
            continue
        key = (-s, e, code.strip().upper())
        best = key if best is None or key < best else best
    return None if best is None else best[2]


RANGES = [
    ("1.0.0.0", "4.159.10.63", "it", "Italy"),            # spans many /16 buckets
    ("9.0.0.0", "9.255.255.255", "US ", "United States"),
    ("10.0.0.0", "10.255.255.255", "ZZ", None),
    ("10.1.0.0", "10.1.255.255", "FR", "France"),          # nested: larger start wins
    ("10.1.0.0", "10.1.0.255", "DE", "Germany"),           # same start: smaller end wins
    ("10.1.0.0", "10.1.0.255", "AT", "Austria"),           # same range: smaller code wins
    ("20.0.0.10", "20.0.0.5", "XX", "Reversed"),
    ("2001:db8::", "2001:db8::ffff", "V6", "Six"),
    ("abc", "1.2.3.4", "BAD", "Bad"),
    ("9.0.0.0", "9.255.255.255", "US ", "United States"),  # exact repeat
]

ADDRESSES = ["1.0.0.0", "4.159.10.63", "4.159.10.64", "9.0.0.1", "10.0.0.1", "10.1.0.7",
             "10.1.1.7", "10.2.3.4", "20.0.0.7", "256.1.1.1", "abc", None, "2001:db8::1",
             " 10.0.0.1", "10.0.0", "1.2.3.4.5", "", "-", "010.001.000.001", "255.255.255.255"]


def test_country_join_matches_brute_force(spark):
    rng = random.Random(7)
    addresses = ADDRESSES + [_text(rng.randrange(0, 1 << 32)) for _ in range(300)]
    addresses += [_text(rng.randrange(_num("10.0.0.0"), _num("10.2.0.0"))) for _ in range(200)]
    ranges = spark.createDataFrame(RANGES, "ip_start string, ip_end string, "
                                           "country_code string, country_name string")
    logs = spark.createDataFrame([(i, a) for i, a in enumerate(addresses)], "id long, ip string")
    mapped = geo.map_ips_to_countries(logs, ranges, {"ip": "country"})
    got = {r["id"]: r["country"] for r in mapped.collect()}
    assert len(got) == len(addresses) and mapped.count() == len(addresses)
    for i, address in enumerate(addresses):
        assert got[i] == _brute_force(RANGES, address), address


def test_quarantine_gives_reasons(spark):
    ranges = spark.createDataFrame(RANGES, "ip_start string, ip_end string, "
                                           "country_code string, country_name string")
    usable, quarantine = geo.validate_ranges(ranges)
    reasons = {r["country_code"]: r["reason"] for r in quarantine.collect()}
    assert reasons == {"XX": "reversed", "V6": "ipv6", "BAD": "malformed start"}
    assert usable.count() == 6
    assert {r["country_code"] for r in usable.collect()} == {"IT", "US", "ZZ", "FR", "DE", "AT"}


def test_join_keeps_log_rows_without_shuffling_them(spark):
    ranges = spark.createDataFrame(RANGES, "ip_start string, ip_end string, "
                                           "country_code string, country_name string")
    logs = spark.range(1000).selectExpr("id", "concat('10.1.0.', CAST(id % 256 AS STRING)) AS ip")
    mapped = geo.map_ips_to_countries(logs, ranges, {"ip": "country"})
    plan = mapped._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "NestedLoop" not in plan
    assert mapped.where("country = 'AT'").count() == 1000 and mapped.count() == 1000


def test_country_join_without_broadcast_gives_the_same_rows(spark):
    ranges = spark.createDataFrame(RANGES, "ip_start string, ip_end string, "
                                           "country_code string, country_name string")
    logs = spark.createDataFrame([(i, a) for i, a in enumerate(ADDRESSES)], "id long, ip string")
    usable, _ = geo.validate_ranges(ranges)
    pieces = geo.country_pieces(ranges, max_broadcast_bytes=0)
    shuffled = geo.with_country(logs, "ip", "country", pieces)
    got = {r["id"]: r["country"] for r in shuffled.collect()}
    assert got == {i: _brute_force(RANGES, a) for i, a in enumerate(ADDRESSES)}
    assert usable.count() == 6


def test_size_estimate_counts_text_bytes(spark):
    from lakewatch.operators.sizing import ROW_OVERHEAD_BYTES, estimated_bytes
    df = spark.createDataFrame([(1, "abc"), (2, None), (3, "é")], "n long, s string")
    assert estimated_bytes(df) == 3 * (ROW_OVERHEAD_BYTES + 8) + 3 + 2
