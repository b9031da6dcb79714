"""Streaming jobs on small landing folders the tests write."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import time

import pytest

from lakewatch.schemas import LOG_SCHEMA
from lakewatch.streaming import logs as streams

HEADER = ",".join(LOG_SCHEMA.names)


def _line(log_id, file, ts, src="10.0.0.1", dur="1.5", bytes_sent="100", label="normal"):
    """One made-up log record for the test, as a CSV line."""
    return (f"{log_id},{file},{ts},{src},172.16.0.5,5000,443,TCP,{bytes_sent},20,{dur},"
            f"\\N,{label},\\N")


def _write(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write("\n".join([HEADER, *lines]) + "\n")


def test_clean_stream_deduplicates_across_files_and_runs(spark, scratch_dir):
    staging, landing = os.path.join(scratch_dir, "staging"), os.path.join(scratch_dir, "landing")
    day1, day2 = "Network_logs_c1_2026-01-01.csv", "Network_logs_c1_2026-01-02.csv"
    _write(staging, day1, [
        _line(1, day1, "2026-01-01 10:00:00.000001"),
        _line(1, day1, "2026-01-01 10:00:00.000001"),          # repeat in the same file
        _line(2, day1, "2026-01-01 11:00:00", dur="-0.0"),
        _line(3, day1, "2026-01-01 12:00:00", dur="NaN"),
        _line(4, day1, "\\N"),                                   # no event time
        _line(5, day1, "2026-01-01 13:00:00", src="\\N"),        # no source address
    ])
    _write(staging, day2, [
        _line(1, day2, "2026-01-01 10:00:00.000001"),          # re-delivered
        _line(2, day2, "2026-01-01 11:00:00", dur="0.0"),      # equal to -0.0
        _line(3, day2, "2026-01-01 12:00:00", dur="NaN"),
        _line(4, day2, "\\N"),
        _line(6, day2, "2025-12-29 09:00:00"),                  # three days late
    ])
    table, ckpt = os.path.join(scratch_dir, "clean"), os.path.join(scratch_dir, "ckpt")
    for name in (day1, day2):
        os.makedirs(landing, exist_ok=True)
        shutil.move(os.path.join(staging, name), os.path.join(landing, name))
        out = streams.stream_clean_logs(spark, landing, table, ckpt, null_value="\\N",
                                        max_files_per_trigger=1)
    ids = sorted(r["log_id"] for r in out.collect())
    assert ids == [1, 2, 3, 4, 6]
    again = streams.stream_clean_logs(spark, landing, table, ckpt, null_value="\\N")
    assert again.count() == 5


def test_ingest_loads_each_file_once(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    a, b = "Network_logs_c1_2026-01-01.csv", "Network_logs_c2_2026-01-01.csv"
    _write(landing, a, [_line(1, a, "2026-01-01 10:00:00"), _line(1, a, "2026-01-01 10:00:00")])
    _write(landing, "Time-Series_Network_logs_c1.csv", [_line(9, "x", "2026-01-01 10:00:00")])
    table, ckpt = os.path.join(scratch_dir, "raw"), os.path.join(scratch_dir, "ckpt")
    first = streams.ingest_new_log_files(spark, landing, table, ckpt, null_value="\\N")
    assert first.count() == 2 and {r["source_file"] for r in first.collect()} == {a}
    assert streams.ingest_new_log_files(spark, landing, table, ckpt, null_value="\\N").count() == 2
    _write(landing, b, [_line(2, b, "2026-01-01 11:00:00")])
    _write(landing, a, [_line(7, a, "2026-01-01 10:00:00")])   # rewritten in place
    third = streams.ingest_new_log_files(spark, landing, table, ckpt, null_value="\\N")
    assert sorted(r["log_id"] for r in third.collect()) == [1, 1, 2]


def test_hourly_counts_include_late_rows_once(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    d1, d4 = "Network_logs_c1_2026-01-01.csv", "Network_logs_c1_2026-01-04.csv"
    _write(landing, d1, [_line(1, d1, "2026-01-01 10:05:00"), _line(2, d1, "2026-01-01 10:55:00",
                                                                       bytes_sent="\\N")])
    table, ckpt = os.path.join(scratch_dir, "hourly"), os.path.join(scratch_dir, "ckpt")
    streams.stream_hourly_protocol_counts(spark, landing, table, ckpt, null_value="\\N")
    _write(landing, d4, [_line(3, d4, "2026-01-01 10:30:00"), _line(1, d4, "2026-01-01 10:05:00")])
    out = streams.stream_hourly_protocol_counts(spark, landing, table, ckpt, null_value="\\N")
    rows = [tuple(r) for r in out.collect()]
    assert len(rows) == 1 and rows[0][1:] == ("TCP", 3, 200)


def test_hourly_counts_forget_records_after_the_lateness(spark, scratch_dir):
    landing, table, ckpt = (os.path.join(scratch_dir, n) for n in ("landing", "hourly", "ckpt"))
    counts = []
    for day, log_id in enumerate((1, 2, 1), start=1):
        name = f"Network_logs_c1_2026-01-0{day}.csv"
        _write(landing, name, [_line(log_id, name, "2026-01-01 10:05:00")])
        out = streams.stream_hourly_protocol_counts(spark, landing, table, ckpt, null_value="\\N",
                                                    lateness=dt.timedelta(milliseconds=2))
        counts.append(out.first()["connections"])
    assert counts == [1, 2, 3]          # the copy in the last file comes too late to be known


def test_hourly_counts_take_many_small_files_at_once_and_keep_state_on_disk(spark, scratch_dir):
    landing, table, ckpt = (os.path.join(scratch_dir, n) for n in ("landing", "hourly", "ckpt"))
    for i in range(510):
        name = f"Network_logs_c{i}_2026-01-01.csv"
        _write(landing, name, [_line(i, name, "2026-01-01 10:05:00")])
    provider = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(provider)
    out = streams.stream_hourly_protocol_counts(spark, landing, table, ckpt, null_value="\\N")
    assert [r["connections"] for r in out.collect()] == [510]
    batches = [n for n in os.listdir(os.path.join(ckpt, "sources", "0")) if n.isdigit()]
    assert batches == ["0"]
    with open(os.path.join(ckpt, "offsets", "0"), encoding="utf-8") as f:
        assert "RocksDBStateStoreProvider" in f.read()
    assert spark.conf.get(provider) == before


def test_new_records_survive_hot_copies_and_recomputation(spark, scratch_dir):
    from pyspark.sql import functions as F

    from lakewatch.schemas import LOG_SCHEMA as SCHEMA

    def batch(rows):
        return spark.createDataFrame(rows, SCHEMA).repartition(4)

    day1, day2 = "Network_logs_c1_2026-01-01.csv", "Network_logs_c1_2026-01-02.csv"
    ts = dt.datetime(2026, 1, 1, 10, 0)

    def rec(i, file):
        return (i, file, ts, "10.0.0.1", "172.16.0.5", 5000, 443, "TCP", 100, 20, 1.5, None,
                "normal", None)

    hot = [rec(1, day1)] * 300                       # one record is a third of the batch
    first = batch(hot + [rec(i, day1) for i in range(2, 602)])
    index = f"{scratch_dir}/index"
    with streams.new_records(first, 0, index) as got:
        assert got.count() == 601 and got.where(F.col("log_id") == 1).count() == 1
    second = batch([rec(1, day2), rec(2, day2), rec(999, day2)])
    for _ in range(2):                               # a replayed batch gives the same answer
        with streams.new_records(second, 1, index) as fresh:
            assert sorted(r["log_id"] for r in fresh.collect()) == [999]


@pytest.mark.parametrize("deliveries", [
    [(4, {"A": "2026-01-01", "B": "2026-01-04"}), (8, {"C": "2026-01-08"}), (9, {"A": "2026-01-01"})],
    [(1, {"A": None}), (5, {"A": None, "B": "2026-01-05"})],
    [(3, {"A": "2026-01-01", "B": "2026-01-03"}), (4, {"C": "2026-01-04", "D": "2030-01-01"}), (5, {"A": "2026-01-01"})],
    [(1, {"A": "2026-01-01"}), (8, {"B": "2026-01-08"})],
], ids=["late copy", "no event time", "one wrong clock", "quiet week"])
def test_a_record_is_written_once_however_late_it_returns(spark, scratch_dir, deliveries):
    landing, table, ckpt = (os.path.join(scratch_dir, n) for n in ("landing", "clean", "ckpt"))
    for day, records in deliveries:
        name = f"Network_logs_c1_2026-01-{day:02d}.csv"
        _write(landing, name, [_line(ord(k), name, f"{date} 10:00:00" if date else "\\N") for k, date in records.items()])
        out = streams.stream_clean_logs(spark, landing, table, ckpt, null_value="\\N")
    expected = sorted({ord(k) for _, records in deliveries for k in records})
    assert sorted(r["log_id"] for r in out.collect()) == expected


def test_a_new_file_with_an_old_modification_time_is_loaded(spark, scratch_dir):
    landing, table, ckpt = (os.path.join(scratch_dir, n) for n in ("landing", "raw", "ckpt"))
    for i, age in enumerate((0, 10)):
        name = f"Network_logs_c{i}_2026-01-01.csv"
        _write(landing, name, [_line(i, name, "2026-01-01 10:00:00")])
        then = time.time() - age * 86_400
        os.utime(os.path.join(landing, name), (then, then))
        out = streams.ingest_new_log_files(spark, landing, table, ckpt, null_value="\\N")
    assert sorted(r["log_id"] for r in out.collect()) == [0, 1]


def test_sensor_reports_are_merged_by_key(spark, scratch_dir):
    from lakewatch.streaming import traffic as report_stream

    landing, table, ckpt = (os.path.join(scratch_dir, n) for n in ("landing", "t", "c"))
    os.makedirs(landing)
    header = "sensor_id,window_start,window_seconds,flows,packets,bytes,dropped_packets,received_at"
    arrivals = [["s1,2026-01-01 00:00:00,300,5,1,1,,2026-01-01 00:05:00", "s2,2026-01-01 00:05:00,300,,1,1,,2026-01-01 00:10:00"],
                ["s1,2026-01-01 00:00:00,300,9,1,1,,2026-01-01 03:00:00"],
                ["s1,2026-01-01 00:00:00,300,7,1,1,,2026-01-01 02:00:00", "s1,2026-01-02 00:00:00,300,1,1,1,,2026-01-02 00:05:00"],
                ["s1,2026-01-01 00:00:00,300,zz,1,1,,2026-01-01 09:00:00"]]     # does not parse
    for i, lines in enumerate(arrivals):
        with open(os.path.join(landing, f"reports_{i}.csv"), "w", encoding="utf-8") as f:
            f.write("\n".join([header, *lines]) + "\n")
        merged = report_stream.merge_report_files(spark, landing, table, ckpt)
    expected = [("s1", 1), ("s1", 9), ("s2", None)]
    assert sorted((r["sensor_id"], r["flows"]) for r in merged.collect()) == expected
    assert spark.read.parquet(table).count() == 3
    assert len([n for n in os.listdir(table) if "=" in n]) == 2     # a partition per day
    rejected = spark.read.parquet(f"{table}-rejects").collect()
    assert [r["source_file"] for r in rejected] == ["reports_3.csv"] and ",zz," in rejected[0]["record"]


def test_a_replayed_batch_is_not_added_twice(spark, scratch_dir):
    from pyspark.sql import functions as F

    from lakewatch.streaming.stored import merge_days, stored_rows

    table = os.path.join(scratch_dir, "sums")
    first, second = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2)

    def add(batch_id, rows):
        merge_days(spark.createDataFrame(rows, "at timestamp_ntz, n long"), batch_id, table, F.to_date("at"),
                   lambda df: df.groupBy("at").agg(F.sum("n").alias("n")))
        return sorted(tuple(r) for r in stored_rows(spark, table, "at timestamp_ntz, n long").collect())

    assert add(0, [(first, 1)]) == [(first, 1)]
    for _ in range(2):
        assert add(1, [(first, 2), (second, 5)]) == [(first, 3), (second, 5)]
    # A run that ended after one of two days: the merged rows it wrote are still there.
    merged = spark.createDataFrame([(first, 4, 2, first.date()), (second, 6, 2, second.date())],
                                   "at timestamp_ntz, n long, merged_batch long, merge_day date")
    merged.write.parquet(f"{table}-merging/batch-2")
    assert add(2, [(first, 1), (second, 1)]) == [(first, 4), (second, 6)]
    assert add(2, [(first, 1), (second, 1)]) == [(first, 4), (second, 6)]


def test_streamed_rows_that_do_not_parse_are_rejected_and_kept(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    name = "Network_logs_c1_2026-01-01.csv"
    _write(landing, name, [_line(1, name, "2026-01-01 10:00:00"), _line(2, name, "2026-01-01 11:00:00", bytes_sent="zz")])
    raw, clean = os.path.join(scratch_dir, "raw"), os.path.join(scratch_dir, "clean")
    rows = streams.ingest_new_log_files(spark, landing, raw, f"{scratch_dir}/c1", null_value="\\N")
    assert [r["log_id"] for r in rows.collect()] == [1] and rows.columns == LOG_SCHEMA.names
    rejected = [tuple(r) for r in streams.rejected_log_rows(spark, raw).collect()]
    assert len(rejected) == 1 and rejected[0][0] == name and ",zz," in rejected[0][1]
    rows = streams.stream_clean_logs(spark, landing, clean, f"{scratch_dir}/c2", null_value="\\N")
    assert [r["log_id"] for r in rows.collect()] == [1]
    kept = spark.read.parquet(f"{scratch_dir}/c2-records-rejects").collect()
    assert len(kept) == 1 and ",zz," in kept[0]["record"]


def test_an_index_of_longer_digests_is_still_known(spark, scratch_dir):
    from pyspark.sql import functions as F

    row = (1, "f", dt.datetime(2026, 1, 1), "10.0.0.1", "10.0.0.2", 1, 2, "TCP", 3, 4, 0.5, None, "normal", None)
    batch, index = spark.createDataFrame([row], LOG_SCHEMA), f"{scratch_dir}/index"
    records = streams.keyed_records(batch)
    assert len(records.first()["record_digest"]) == 16
    whole = streams.record_digest([c for c in records.columns if c not in ("event_date", "record_digest")])
    (records.select(whole.alias("record_digest"), "event_date", F.lit(0).cast("long").alias("batch_id"))
     .write.partitionBy("event_date", "batch_id").parquet(index))
    with streams.new_records(batch, 1, index) as fresh:
        assert fresh.count() == 0


def test_alerts_remember_only_what_raised_one(spark, scratch_dir):
    from pyspark.sql import functions as F

    landing, table, ckpt = (os.path.join(scratch_dir, n) for n in ("landing", "alerts", "ckpt"))
    for day in (1, 2):                                  # the second file repeats the first and adds a record
        name = f"Network_logs_c1_2026-01-0{day}.csv"
        _write(landing, name, [_line(1, name, "2026-01-01 10:00:00", bytes_sent="900"), _line(1, name, "2026-01-01 10:00:00", bytes_sent="900"),
                               *[_line(i, name, "2026-01-01 10:00:00") for i in range(2, 50)],
                               _line(50 + day, name, "\\N", bytes_sent="900"), _line(60, name, "2026-01-01 10:00:00", bytes_sent="zz")])
        out = streams.stream_alerts(spark, landing, table, ckpt, lambda df: df.withColumn("probability", F.col("bytes_sent") / 1000),
                                    null_value="\\N")
    assert sorted(r["log_id"] for r in out.collect()) == [1, 51, 52]
    assert spark.read.parquet(f"{ckpt}-records").count() == 3
    assert spark.read.parquet(f"{ckpt}-records-rejects").count() == 2
