"""Daily landing of CSV files into the lake's zones.

Files are routed by a case-sensitive substring of their name; the first rule
that matches wins:

* ``Network_logs`` or ``Time-Series``   -> ``logs``
* ``dbip-country`` or ``client_hostname`` -> ``reference-data``
* anything else                          -> ``raw``

Only top-level ``*.csv`` files of the landing folder are eligible (the test
is case-sensitive, so ``.CSV`` is not).  A file rewritten in place counts once,
in its latest version.

Two entry points:

* :func:`route_listing` plans a landing run from a file listing (a table of
  path, name, size and modification time).
* :func:`land_files` performs one: each eligible file is copied byte for byte
  by a task to ``<lake>/<zone>/<file name>``, so the copies run on the executors
  in parallel.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewatch.session import checkpoint_root

#: Routing rules: (zone, substrings of the file name), tried in order.
ZONE_RULES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("logs", ("Network_logs", "Time-Series")),
    ("reference-data", ("dbip-country", "client_hostname")),
)
#: Zone of a file no rule matches.
DEFAULT_ZONE = "raw"
#: Prefix of the landing folder in listing paths.
LANDING_PREFIX = "landing/"


def zone_of(file_name: Column | str,
            rules: Sequence[tuple[str, Sequence[str]]] = ZONE_RULES,
            default: str = DEFAULT_ZONE) -> Column:
    """The zone of a file name, first matching rule wins."""
    name = F.col(file_name) if isinstance(file_name, str) else file_name
    zone = None
    for target, needles in rules:
        test = F.lit(False)
        for needle in needles:
            test = test | name.contains(needle)
        zone = F.when(test, F.lit(target)) if zone is None else zone.when(test, F.lit(target))
    return F.lit(default) if zone is None else zone.otherwise(F.lit(default))


def is_eligible(file_path: Column, file_name: Column,
                prefix: str = LANDING_PREFIX) -> Column:
    """A top-level ``.csv`` file of the landing folder (case-sensitive)."""
    return (file_path == F.concat(F.lit(prefix), file_name)) & file_name.endswith(".csv")


def route_listing(listing: DataFrame, prefix: str = LANDING_PREFIX) -> DataFrame:
    """Plan a landing run from a folder listing.

    One row per eligible file, in its latest version: file_name, zone,
    target_path (``zone/file_name``), size_bytes and modified_at.  An empty
    listing gives no rows.
    """
    eligible = listing.where(is_eligible(F.col("file_path"), F.col("file_name"), prefix))
    latest = (eligible.groupBy("file_path", "file_name")
              .agg(F.max_by(F.struct("size_bytes", "modified_at"), "modified_at").alias("v")))
    zone = zone_of("file_name")
    return latest.select(
        "file_name",
        zone.alias("zone"),
        F.concat(zone, F.lit("/"), F.col("file_name")).alias("target_path"),
        F.col("v.size_bytes").alias("size_bytes"),
        F.col("v.modified_at").alias("modified_at"),
    )


def ingest_manifest(listing: DataFrame, logs: DataFrame,
                    prefix: str = LANDING_PREFIX) -> DataFrame:
    """What one landing run delivered: file, zone, bytes and log rows.

    ``log_rows`` counts the log rows that came from the file (repeats
    included), 0 when none, and is NULL for files outside the logs zone.
    Log rows are counted per file before the join, so the join sees one row
    per file on each side.
    """
    routed = route_listing(listing, prefix)
    per_file = (logs.groupBy(F.col("source_file").alias("file_name"))
                .agg(F.count(F.lit(1)).alias("n")))
    joined = routed.join(per_file, "file_name", "left")
    return joined.select(
        "file_name", "zone", "size_bytes",
        F.when(F.col("zone") == "logs", F.coalesce(F.col("n"), F.lit(0)))
        .cast("bigint").alias("log_rows"))


#: Bytes that a landing task holds at a time.
COPY_CHUNK = 8 << 20


def _file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path on it."""
    if path.startswith("file:"):
        path = re.sub("^file:/+", "/", path)
    if "://" not in path:
        return fs.LocalFileSystem(), path
    scheme, rest = path.split("://", 1)
    return fs.FileSystem.from_uri(f"{scheme.replace('s3a', 's3')}://{quote(rest, safe='/:@')}")


def _copy(source: str, target: str) -> int:
    """Copy one file byte for byte; the target appears only when it is whole."""
    source_fs, source_path = _file_system(source)
    target_fs, target_path = _file_system(target)
    folder, name = target_path.rsplit("/", 1)
    target_fs.create_dir(folder, recursive=True)
    partial = f"{folder}/_{name}.{uuid.uuid4().hex}.copying"
    size = 0
    with source_fs.open_input_stream(source_path, compression=None) as read, \
            target_fs.open_output_stream(partial, compression=None) as write:
        while chunk := read.read(COPY_CHUNK):
            write.write(chunk)
            size += len(chunk)
    target_fs.move(partial, target_path)
    return size


def _copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = [_copy(a, b) for a, b in zip(batch.column("source").to_pylist(),
                                             batch.column("target").to_pylist(), strict=True)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("file_name"), batch.column("zone"), batch.column("target_path"), pa.array(sizes, pa.int64())],
            names=["file_name", "zone", "target_path", "size_bytes"])


def land_files(spark: SparkSession, landing_dir: str, lake_dir: str) -> DataFrame:
    """Copy every eligible landing file unchanged into its zone of the lake.

    The folder is listed once and every file goes to a task, which copies it in
    chunks to ``<lake>/<zone>/<file name>``.  A file of the same name is replaced
    once the new copy is complete; a repeated task copies again.  Files in
    sub-folders are skipped.  Both folders must be reachable from the executors.

    Returns the manifest of this run's files (file_name, zone, target_path,
    size_bytes).  An empty landing folder lands nothing and gives an empty
    manifest.
    """
    checkpoint_root(spark)
    # Spark's readers leave out empty files, so the folder is listed directly, in one call.
    landing = _qualified(spark, landing_dir)
    file_system, folder = _file_system(landing)
    listed = spark.createDataFrame([(f"{landing}/{entry.base_name}",) for entry in file_system.get_file_info(fs.FileSelector(folder))
                                    if entry.type == fs.FileType.File], "source string")
    name = F.substring_index("source", "/", -1)
    zone = zone_of(name)
    lake = _qualified(spark, lake_dir)
    plan = (listed.where(name.endswith(".csv"))
            .select("source", name.alias("file_name"), zone.alias("zone"),
                    F.concat(zone, F.lit("/"), name).alias("target_path"))
            .withColumn("target", F.concat(F.lit(f"{lake}/"), "target_path")))
    # The names are few bytes, so without a number of tasks Spark would copy all files in one.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The manifest is written down, so reading it again copies nothing again.
    return (plan.repartition(tasks, "file_name")
            .mapInArrow(_copies, "file_name string, zone string, target_path string, size_bytes bigint")
            .checkpoint(eager=True))


def _qualified(spark: SparkSession, path: str) -> str:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    file_system = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return str(file_system.makeQualified(hpath).toString()).rstrip("/")
