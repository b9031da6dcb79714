"""Sources and sinks on small files the tests write."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from lakewatch.sources import catalog, landing
from lakewatch.sources.csv import land_csv_typed, read_csv_inferred
from lakewatch.sources.sinks import parquet_sink_verified
from lakewatch.plans import lake_jobs
from lakewatch.plans.lake_cleaning import CLEANED_ROWS_SQL, cleaned_logs
from tests.compare import assert_same_rows
from tests.conftest import duckdb_over, lake


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write(text)


def test_landing_routes_by_name(spark, scratch_dir):
    land = os.path.join(scratch_dir, "landing")
    names = ["Network_logs.csv", "Time-Series_x.csv", "dbip-country-x.csv", "client_hostname.csv",
             "other.csv", "network_logs.csv", "client_hostname_Network_logs.csv"]
    for n in names:
        _write(land, n, "a,b\n1,2\n")
    _write(land, "notes.txt", "not csv\n")
    _write(os.path.join(land, "sub"), "a.csv", "a,b\n3,4\n")
    manifest = landing.land_files(spark, land, os.path.join(scratch_dir, "lake"))
    zones = {r["file_name"]: r["zone"] for r in manifest.collect()}
    assert zones == {"Network_logs.csv": "logs", "Time-Series_x.csv": "logs",
                     "dbip-country-x.csv": "reference-data",
                     "client_hostname.csv": "reference-data", "other.csv": "raw",
                     "network_logs.csv": "raw", "client_hostname_Network_logs.csv": "logs"}
    # Landing again replaces files of the same name only, also by an empty one.
    land2, lake_dir = os.path.join(scratch_dir, "landing2"), os.path.join(scratch_dir, "lake")
    large = "a,b\r\n" + "1,2\n" * 3_000_000 + "no line end"
    _write(land2, "other.csv", large)
    _write(land2, "network_logs.csv", "")
    _write(land2, "a b+c é%20.csv", "a,b\n7,8\n")
    again = {r["file_name"]: r["size_bytes"] for r in landing.land_files(spark, land2, lake_dir).collect()}
    assert again == {"other.csv": len(large), "network_logs.csv": 0, "a b+c é%20.csv": 8}
    for name in again:
        with open(os.path.join(land2, name), "rb") as a, open(os.path.join(lake_dir, "raw", name), "rb") as b:
            assert a.read() == b.read()
    assert sorted(n for _, _, names in os.walk(lake_dir) for n in names) == sorted({*zones, *again})


def test_empty_landing_folder(spark, scratch_dir):
    land = os.path.join(scratch_dir, "empty")
    os.makedirs(land)
    assert landing.land_files(spark, land, os.path.join(scratch_dir, "lake")).count() == 0


def test_route_listing_keeps_latest_version(spark):
    import datetime as dt
    t0, t1 = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2)
    listing = spark.createDataFrame([
        ("landing/a (1).csv", "a (1).csv", 10, t0), ("landing/a (1).csv", "a (1).csv", 20, t1),
        ("landing/sub/Network_logs_x.csv", "Network_logs_x.csv", 5, t0),
        ("landing/b.CSV", "b.CSV", 5, t0), ("landing/é Network_logs.csv", "é Network_logs.csv", 7, t0),
    ], "file_path string, file_name string, size_bytes long, modified_at timestamp_ntz")
    got = {r["file_name"]: (r["zone"], r["size_bytes"]) for r in landing.route_listing(listing).collect()}
    assert got == {"a (1).csv": ("raw", 20), "é Network_logs.csv": ("logs", 7)}


def test_typed_csv_reports_rejects_with_line(spark, scratch_dir):
    from pyspark.sql import types as T
    folder = os.path.join(scratch_dir, "typed")
    _write(folder, "one.csv", 'id,port,name\n1,80,"a, b"\n2,zz,x\n3,,\n')
    _write(folder, "two.csv", "id,port,name\n4,22,y\n")
    _write(folder, "skip.txt", "id,port,name\n9,zz,q\n")
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("port", T.IntegerType()),
                           T.StructField("name", T.StringType())])
    landed = land_csv_typed(spark, folder, schema, os.path.join(scratch_dir, "out"))
    assert sorted(tuple(r) for r in landed.rows.collect()) == [(1, 80, "a, b"), (3, None, None),
                                                               (4, 22, "y")]
    assert [tuple(r) for r in landed.rejects.collect()] == [("one.csv", 3, "2,zz,x")]
    # Selecting one column must not change which rows are rejected.
    assert landed.rows.select("id").count() == 3


def test_typed_csv_header_mismatch_raises(spark, scratch_dir):
    from pyspark.sql import types as T
    folder = os.path.join(scratch_dir, "mismatch")
    _write(folder, "a.csv", "id,other\n1,2\n")
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("port", T.IntegerType())])
    with pytest.raises(Exception):
        land_csv_typed(spark, folder, schema, os.path.join(scratch_dir, "out2")).rows.collect()


def test_inferred_csv_keeps_microseconds_and_dotted_names(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "inferred")
    _write(folder, "a.csv", "a.b,ts\n1,2026-01-01 00:00:00.123456\n")
    row = read_csv_inferred(spark, folder).first()
    assert row["a.b"] == 1 and row["ts"].microsecond == 123456


def test_verified_sink_overwrites(spark, scratch_dir):
    df = spark.range(5)
    path = os.path.join(scratch_dir, "sink")
    assert tuple(parquet_sink_verified(spark, df, path).first()) == (5, 5)
    assert tuple(parquet_sink_verified(spark, df, path).first()) == (5, 5)
    assert spark.read.parquet(path).count() == 5


def test_catalog_registration_is_idempotent(spark, scratch_dir):
    spark.range(3).write.parquet(os.path.join(scratch_dir, "p1"))
    spark.range(3).write.parquet(os.path.join(scratch_dir, "p2"))
    _write(os.path.join(scratch_dir, "raw"), "a.csv", "source_ip\n")
    _write(os.path.join(scratch_dir, "ref"), "a.csv", "ip_start,ip_end,country_code,country_name\n")
    locs = catalog.LakeLocations(os.path.join(scratch_dir, "raw"), os.path.join(scratch_dir, "p1"),
                                 os.path.join(scratch_dir, "p2"), os.path.join(scratch_dir, "ref"))
    first = sorted(tuple(r) for r in catalog.register_lake_tables(spark, locs, "idem_ns").collect())
    second = sorted(tuple(r) for r in catalog.register_lake_tables(spark, locs, "idem_ns").collect())
    assert first == second and len(first) == 4
    assert spark.table("idem_ns.network_logs_cleaned").count() == 3


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_cleaning_job_matches_cleaned_rows(spark, table_set):
    lake_dir = lake(table_set)
    expected = duckdb_over(lake_dir).execute(CLEANED_ROWS_SQL).fetchall()
    assert_same_rows(lake_jobs.clean_lake_logs(spark, lake_dir), expected)


def test_cleaning_is_idempotent(spark, scratch_dir):
    from lakewatch.operators.clean import clean_records
    cleaned = cleaned_logs(spark, lake("odd"))
    again = clean_records(cleaned)
    assert cleaned.count() == again.count()
    assert cleaned.exceptAll(again).count() == 0


@pytest.mark.parametrize("name,query,sql", [
    ("parquet_sink_verified", lake_jobs.parquet_sink_verified, lake_jobs.PARQUET_SINK_VERIFIED_SQL),
    ("diagnose_cleaned_logs", lake_jobs.diagnose_cleaned_logs, lake_jobs.DIAGNOSE_CLEANED_LOGS_SQL),
    ("sql_query", lake_jobs.sql_query, lake_jobs.SQL_QUERY_SQL),
])
def test_jobs_match_reference_sql(spark, name, query, sql):
    lake_dir = lake("sf0.01")
    assert_same_rows(query(spark, lake_dir), duckdb_over(lake_dir).execute(sql).fetchall())


def test_reports_cover_logs_that_land_after_a_cleaning_run(spark, scratch_dir):
    from lakewatch.plans import lake_reports
    lake_dir = os.path.join(scratch_dir, "lake")
    raw = spark.read.parquet(os.path.join(lake("sf0.001"), "network_logs.parquet"))
    path = os.path.join(lake_dir, "network_logs.parquet")

    def total():
        return sum(r["count"] for r in lake_reports.count_by_label(spark, lake_dir).collect())

    raw.where("log_id % 2 = 0").write.parquet(path)
    lake_jobs.clean_lake_logs(spark, lake_dir, os.path.join(lake_dir, "network_logs_cleaned.parquet"))
    before = total()
    raw.where("log_id % 2 = 1").write.mode("append").parquet(path)
    assert total() > before


def test_unreadable_inputs_are_reported_with_their_whole_message(spark, scratch_dir):
    from lakewatch.plans.jobs import profile_csv_inputs
    missing = os.path.join(scratch_dir, "/".join(["no_such_folder"] * 100))
    row = profile_csv_inputs(spark, {"missing": missing}, verbose=False).first()
    assert row["row_count"] is None and missing in row["error"]


def test_all_rejected_rows_are_written(spark, scratch_dir):
    from pyspark.sql import types as T
    folder = os.path.join(scratch_dir, "in")
    os.makedirs(folder)
    with open(os.path.join(folder, "bad.csv"), "w", encoding="utf-8") as f:
        f.write("n\n" + "x\n" * 30 + "1\n")
    landed = land_csv_typed(spark, folder, T.StructType([T.StructField("n", T.IntegerType())]), f"{scratch_dir}/out")
    assert landed.write_rejects(f"{scratch_dir}/rejects") == 30
    assert spark.read.parquet(f"{scratch_dir}/rejects").count() == 30 and landed.rows.count() == 1


def test_landing_deals_small_files_to_several_tasks(spark, scratch_dir):
    land = os.path.join(scratch_dir, "many")
    os.makedirs(land)
    for i in range(40):
        with open(os.path.join(land, f"Network_logs_{i}.csv"), "w") as file:
            file.write(f"{i}")
    landed = landing.land_files(spark, land, os.path.join(scratch_dir, "lake"))
    assert landed.count() == 40
    assert landed.select(F.spark_partition_id()).distinct().count() > 1


def test_cleaning_writes_the_records_once(spark, scratch_dir, monkeypatch):
    from pyspark.sql.readwriter import DataFrameWriter

    from lakewatch.plans.jobs import clean_network_logs

    written = []
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, path, *args, write=DataFrameWriter.parquet, **options:
                        written.append(path) or write(self, path, *args, **options))
    raw = spark.createDataFrame([(1, "f", "a", "b"), (1, "g", "a", "b"), (2, "f", None, "b")],
                                "log_id long, source_file string, source_ip string, destination_ip string")
    run = clean_network_logs(spark, raw, f"{scratch_dir}/cleaned", verbose=False)
    assert [tuple(r) for r in run.cleaned.collect()] == [(1, "a", "b")]
    assert tuple(run.audit.first()) == (3, 1, 1) and tuple(run.null_profile.first()) == (0, 1, 0)
    assert written == [f"{scratch_dir}/cleaned"]
