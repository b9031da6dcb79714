"""Log files rewritten in place; the files are made up by the tests."""

from __future__ import annotations

import os

from lakewatch.schemas import LOG_SCHEMA
from lakewatch.sources import versions

HEADER = ",".join(LOG_SCHEMA.names)


def put(folder, name, ids, at):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w") as file:
        file.write("\n".join([HEADER, *(f"{i},,2026-01-01 00:00:00,10.0.0.1,10.0.0.2,1,2,TCP,3,4,0.5,,normal," for i in ids)]) + "\n")
    os.utime(path, (at, at))


def load(spark, folder, table, **options):
    report = versions.replace_rewritten_logs(spark, versions.landed_versions(spark, folder), table, **options)
    return sorted((r["source_file"], r["replaced"] is not None) for r in report.collect())


def stored(spark, table):
    return sorted((r["source_file"], r["log_id"]) for r in versions.versioned_logs(spark, table).collect())


def test_newer_versions_replace_and_older_ones_do_not(spark, scratch_dir):
    landing, table = f"{scratch_dir}/landing", f"{scratch_dir}/table"
    a, b, c = "Network_logs a é (1).csv", "Network_logs_b.csv", "Network_logs_c.csv"
    put(landing, a, [1, 1, 2], 1000)
    put(landing, b, [5], 1000)
    put(landing, c, ["x1", 7], 1000)
    put(landing, "other.csv", [9], 1000)
    assert load(spark, landing, table, files_per_batch=2) == [(a, False), (b, False), (c, False)]
    first = [(a, 1), (a, 1), (a, 2), (b, 5), (c, 7)]
    assert stored(spark, table) == first
    assert [r["source_file"] for r in versions.rejected_rows(spark, table).collect()] == [c]
    assert load(spark, landing, table) == [] and stored(spark, table) == first

    put(landing, a, [3], 2000)
    put(landing, b, [], 2000)
    assert load(spark, landing, table) == [(a, True), (b, True)]
    assert stored(spark, table) == [(a, 3), (c, 7)]
    # Older versions that arrive late, one of them of a file that is empty by now.
    put(f"{scratch_dir}/late", a, [1], 1500)
    put(f"{scratch_dir}/late", b, [6], 1500)
    assert load(spark, f"{scratch_dir}/late", table) == [] and stored(spark, table) == [(a, 3), (c, 7)]


def test_the_stored_table_is_listed_once_for_all_batches(spark, scratch_dir, monkeypatch):
    landing, table, listed = f"{scratch_dir}/landing", f"{scratch_dir}/table", []
    names = [f"Network_logs_{i}.csv" for i in range(3)]
    for at in (1000, 2000):
        for name in names:
            put(landing, name, [at], at)
        if at == 2000:
            monkeypatch.setattr(versions, "_stored", lambda *args, read=versions._stored: listed.append(args) or read(*args))
        report = versions.replace_rewritten_logs(spark, versions.landed_versions(spark, landing), table, files_per_batch=1)
        assert [r["replaced"] is not None for r in report.collect()] == [at == 2000] * 3
    assert len(listed) == 1
    assert stored(spark, table) == [(name, 2000) for name in names]
