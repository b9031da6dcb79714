"""A raw log table that follows files which are rewritten in place.

The table has one partition per log file, and every row names the version of its
file.  A newer version replaces the partition whole; an older or equal one, however
late it comes, changes nothing.  What is stored tells what is still to do, so a run
that stopped half-way is simply run again.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakewatch.functions.files import source_file_path
from lakewatch.schemas import LOG_SCHEMA, SOURCE_FILE
from lakewatch.session import path_exists
from lakewatch.sources.csv import CORRUPT, typed_reader

LOG_FILE_GLOB = "Network_logs*.csv"
VERSION = "file_modified_at"
#: Marks the row that stands for a version itself, so that a file without rows has one too.
_MARK = "version_mark"
#: Files that one write replaces.
FILES_PER_BATCH = 500

_STORED = T.StructType([*LOG_SCHEMA.fields, T.StructField(CORRUPT, T.StringType()), T.StructField(VERSION, T.TimestampNTZType()),
                        T.StructField(_MARK, T.BooleanType())])


def landed_versions(spark: SparkSession, folder: str, glob: str = LOG_FILE_GLOB) -> DataFrame:
    """``(path, source_file, modified_at)`` of the log files in a landing folder."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(folder)
    return files.select("path", F.substring_index("path", "/", -1).alias(SOURCE_FILE),
                        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"))


def _plain(path: Column) -> Column:
    return F.regexp_replace(path, "^file:/+", "/")


def _stored(spark: SparkSession, table_path: str) -> DataFrame:
    if not path_exists(spark, table_path):
        return spark.createDataFrame([], _STORED)
    spark.catalog.refreshByPath(table_path)
    return spark.read.schema(_STORED).parquet(table_path)


def versioned_logs(spark: SparkSession, table_path: str) -> DataFrame:
    """The rows of each file's newest version, repeats kept, with ``file_modified_at``."""
    rows = _stored(spark, table_path).where(F.col(_MARK).isNull() & F.col(CORRUPT).isNull())
    return rows.select(*LOG_SCHEMA.names, VERSION)


def rejected_rows(spark: SparkSession, table_path: str) -> DataFrame:
    """``(source_file, record)`` of rows with a field that does not parse."""
    return _stored(spark, table_path).where(F.col(CORRUPT).isNotNull()).select(SOURCE_FILE, F.col(CORRUPT).alias("record"))


def _batches(arrived: DataFrame, size: int) -> Iterator[list]:
    """The newest version of each arrived file, some files at a time."""
    newest = arrived.groupBy(SOURCE_FILE).agg(F.max(F.struct("modified_at", _plain(F.col("path")).alias("path"))).alias("v"))
    batch = []
    for row in newest.select(SOURCE_FILE, "v.*").orderBy(SOURCE_FILE).toLocalIterator():
        batch.append(tuple(row))
        if len(batch) == size:
            yield batch
            batch = []
    if batch:
        yield batch


def replace_rewritten_logs(spark: SparkSession, arrived: DataFrame, table_path: str, null_value: str = "",
                           files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Bring the stored raw log table up to the file versions in ``arrived``.

    ``arrived`` lists ``path``, ``source_file`` and ``modified_at``, as :func:`landed_versions`
    does for a folder.  Returns the files that were loaded: ``source_file``, the
    ``replaced`` version (NULL for a new file) and ``file_modified_at``.  Versions that are
    not newer than the stored ones are not read.
    """
    report, columns = [], f"{SOURCE_FILE} string, {VERSION} timestamp_ntz, path string"
    # The table is listed once: no batch replaces files that a later one looks up.
    marks = _stored(spark, table_path).where(_MARK).select(SOURCE_FILE, VERSION)
    for batch in _batches(arrived, files_per_batch):
        stored = dict(marks.where(F.col(SOURCE_FILE).isin([name for name, *_ in batch])).collect())
        due = [row for row in batch if row[0] not in stored or row[1] > stored[row[0]]]
        if not due:
            continue
        versions = spark.createDataFrame(due, columns)
        # One row for each file of the batch.
        rows = (typed_reader(spark, LOG_SCHEMA, "*", null_value).csv([path for *_, path in due]).drop(SOURCE_FILE)
                .withColumn("path", _plain(source_file_path())).join(F.broadcast(versions), "path").drop("path"))
        (rows.unionByName(versions.drop("path").withColumn(_MARK, F.lit(True)), allowMissingColumns=True)
         .select(*_STORED.names).hint("rebalance", SOURCE_FILE).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(SOURCE_FILE).parquet(table_path))
        report += [(name, stored.get(name), at) for name, at, _ in due]
    return spark.createDataFrame(report, f"{SOURCE_FILE} string, replaced timestamp_ntz, {VERSION} timestamp_ntz")
