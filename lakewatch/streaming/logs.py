"""Streaming ingestion, cleaning, alerting and hourly counts of log files."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakewatch.functions.files import source_file_name
from lakewatch.schemas import ADDRESS_COLUMNS, LOG_SCHEMA, SOURCE_FILE
from lakewatch.session import default_settings, path_exists, written
from lakewatch.sources.csv import CORRUPT, TIMESTAMP_FORMAT
from lakewatch.streaming.stored import merge_days, on_days, stored_rows

#: Files the log stream takes: ``Network_logs*.csv``.
LOG_FILE_GLOB = "Network_logs*.csv"
#: Bytes of files per micro-batch: a large backlog is taken in bounded batches.  The
#: bound is on bytes because a batch has a price of its own, however small its files.
BATCH_BYTES = 8 * 1024**3
#: Spark's file source leaves out files this much older than the newest one it
#: has seen.  No log file is too old to load, so the limit is a century; Spark
#: then remembers the name of every loaded file.
MAX_FILE_AGE = "36500d"
#: Files that the records of one event date are spread over in the index.
INDEX_FILES_PER_DATE = 8
#: Bytes of a record's digest that tell it from all others.
DIGEST_BYTES = 16
#: Keeps a stream's state on the executors' disks, so that it may outgrow their memory.
#: A new stream starts with these settings unless the session has its own.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # Counting keys costs a second lookup for each.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
#: How long after its first delivery the hourly counts know a record again.
LATENESS = timedelta(days=4)


def log_file_stream(spark: SparkSession, landing_dir: str, schema: T.StructType = LOG_SCHEMA,
                    glob: str = LOG_FILE_GLOB, null_value: str = "",
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """New log files of ``landing_dir`` as a stream of rows.

    Headers are checked against the declared schema; ``source_file`` is set
    to the name of the file the row came from.  A file rewritten in place
    under a name already taken is not read again, and a new file is read
    however old its modification time is.  A row with a field that does not
    parse carries its text in the column ``CORRUPT``.  A micro-batch takes
    ``max_files_per_trigger`` files or, without that, files of ``BATCH_BYTES``.
    """
    columns = T.StructType([*schema.fields, T.StructField(CORRUPT, T.StringType())])
    reader = (spark.readStream.schema(columns).option("header", True)
              .option("columnNameOfCorruptRecord", CORRUPT)
              .option("enforceSchema", False).option("pathGlobFilter", glob)
              .option("nullValue", null_value).option("maxFileAge", MAX_FILE_AGE)
              .option("timestampFormat", TIMESTAMP_FORMAT)
              .option("timestampNTZFormat", TIMESTAMP_FORMAT))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    rows = reader.csv(landing_dir)
    if SOURCE_FILE in schema.names:
        rows = rows.withColumn(SOURCE_FILE, source_file_name())
    return rows


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def ingest_new_log_files(spark: SparkSession, landing_dir: str, table_path: str,
                         checkpoint: str, null_value: str = "") -> DataFrame:
    """Append the rows of log files not seen before to a Parquet table.

    Repeated rows inside a file stay; loading does not deduplicate.  Returns
    the table as committed so far.  Rows with a field that does not parse are
    left out there; :func:`rejected_log_rows` lists them.
    """
    rows = log_file_stream(spark, landing_dir, null_value=null_value)
    _run(rows.writeStream.format("parquet").option("path", table_path).outputMode("append"),
         checkpoint)
    return _ingested(spark, table_path).where(F.col(CORRUPT).isNull()).drop(CORRUPT)


def _ingested(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.schema(T.StructType([*LOG_SCHEMA.fields, T.StructField(CORRUPT, T.StringType())])).parquet(table_path)


def rejected_log_rows(spark: SparkSession, table_path: str) -> DataFrame:
    """``(source_file, record)`` of ingested rows with a field that does not parse."""
    return _ingested(spark, table_path).where(F.col(CORRUPT).isNotNull()).select(SOURCE_FILE, F.col(CORRUPT).alias("record"))


def _normalized(column: Column, data_type: T.DataType) -> Column:
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return (F.when(F.isnan(column), F.lit(float("nan")).cast(data_type))
                .when(column == 0, F.lit(0.0).cast(data_type)).otherwise(column))
    return column


def record_digest(columns: Sequence[str]) -> Column:
    """SHA-256 of a record's JSON form: a 32-byte key for deduplication.

    Every record has the same schema, so a NULL field (left out of the
    JSON) cannot be confused with any value.  Timestamps are written with
    all six fraction digits and doubles in their shortest exact form.
    """
    options = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
               "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    text = F.to_json(F.struct(*[F.col(c) for c in columns]), options)
    return F.unhex(F.sha2(text, 256))


def keyed_records(rows: DataFrame, keys: Sequence[str] = ADDRESS_COLUMNS) -> DataFrame:
    """Records with both addresses, normalised, with digest and event date.

    Doubles are normalised (-0.0 to 0.0, one NaN) so equal records have
    equal digests.  The event date is that of the event time and NULL without
    one; copies of a record share it, whatever file brings them.
    """
    records = [f for f in rows.schema.fields if f.name not in (SOURCE_FILE, CORRUPT)]
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    shaped = rows.where(present).select(
        *[_normalized(F.col(f.name), f.dataType).alias(f.name) for f in records],
        F.to_date("timestamp").alias("event_date"))
    return shaped.withColumn("record_digest", _short(record_digest([f.name for f in records])))


def _short(digest: Column) -> Column:
    return F.substring(digest, 1, DIGEST_BYTES)


@contextmanager
def new_records(batch: DataFrame, batch_id: int, index_path: str) -> Iterator[DataFrame]:
    """The records of one micro-batch that no earlier batch delivered.

    The batch's files are parsed once, into a scratch folder.  Rows with a field that
    does not parse go to the table ``<index>-rejects``; :func:`first_deliveries` tells
    which of the others are new.
    """
    with written(batch, "landed_records") as landed:
        if CORRUPT in batch.columns:
            write_rejects(landed, batch_id, index_path)
            landed = landed.where(F.col(CORRUPT).isNull())
        with first_deliveries(keyed_records(landed), batch_id, index_path) as records:
            yield records


@contextmanager
def first_deliveries(keyed: DataFrame, batch_id: int, index_path: str) -> Iterator[DataFrame]:
    """The rows of :func:`keyed_records` that no earlier batch brought, each once.

    They are deduplicated by record digest with an ordinary aggregation,
    so copies of a record collapse inside each task before any shuffle,
    however many there are.  The remaining digests are anti-joined with the
    record index of earlier batches.  Copies of a record share their event
    date, so only the dates of the batch are read, however late a copy comes;
    records without an event time have a part of their own.  Nothing is ever
    removed from the index: it takes about 16 bytes a record.

    The new records are written once; the index and the caller's output both come
    from there, and that folder is removed at the end.  A batch reads only batches
    before it and replaces only its own partitions, so replaying it gives the same
    records.
    """
    spark = keyed.sparkSession
    fresh = keyed.dropDuplicates(["record_digest"])
    if path_exists(spark, index_path):
        dates = {row[0] for row in keyed.select("event_date").distinct().collect()}
        # The listing of the index changes between batches.
        spark.catalog.refreshByPath(index_path)
        seen = (spark.read.schema(INDEX_SCHEMA).parquet(index_path)
                .where((F.col("batch_id") < batch_id) & on_days("event_date", dates))
                # An older index may hold longer digests.
                .select(_short(F.col("record_digest")).alias("record_digest")))
        fresh = fresh.join(seen, "record_digest", "left_anti")
    with written(fresh, "new_records") as records:
        (records.select("record_digest", "event_date", F.lit(batch_id).alias("batch_id"))
         .repartition("event_date", F.pmod(F.xxhash64("record_digest"), F.lit(INDEX_FILES_PER_DATE)))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("event_date", "batch_id").parquet(index_path))
        yield records


INDEX_SCHEMA = "record_digest binary, event_date date, batch_id bigint"


def _write_batch_partition(df: DataFrame, batch_id: int, path: str) -> None:
    (df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))


def write_rejects(landed: DataFrame, batch_id: int, path: str) -> None:
    """Keep the text of a batch's rows that do not parse, in the table ``<path>-rejects``."""
    rejects = landed.where(F.col(CORRUPT).isNotNull()).select(SOURCE_FILE, F.col(CORRUPT).alias("record"))
    _write_batch_partition(rejects, batch_id, f"{path.rstrip('/')}-rejects")


def _read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(f"{schema}, batch_id bigint").parquet(path).drop("batch_id")


def _record_schema(rows: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}"
                     for f in rows.schema.fields if f.name not in (SOURCE_FILE, CORRUPT))


def stream_clean_logs(spark: SparkSession, landing_dir: str, table_path: str, checkpoint: str,
                      null_value: str = "",
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Clean arriving log files into an append-only Parquet table.

    The checkpoint records the files taken; the record index next to it
    records the records written, so a record re-delivered in a later file
    or run is not written again.  Each batch appends its own ``batch_id``
    partition.
    """
    rows = log_file_stream(spark, landing_dir, null_value=null_value,
                           max_files_per_trigger=max_files_per_trigger)
    columns = [f.name for f in rows.schema.fields if f.name not in (SOURCE_FILE, CORRUPT)]
    index = f"{checkpoint.rstrip('/')}-records"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with new_records(batch, batch_id, index) as fresh:
            _write_batch_partition(fresh.select(*columns), batch_id, table_path)

    _run(rows.writeStream.foreachBatch(write_batch), checkpoint)
    return _read_batches(spark, table_path, _record_schema(rows))


ALERT_COLUMNS = ("log_id", "timestamp", "source_ip", "destination_ip", "probability")


def stream_alerts(spark: SparkSession, landing_dir: str, table_path: str, checkpoint: str,
                  scorer: Callable[[DataFrame], DataFrame], threshold: float = 0.5,
                      null_value: str = "",
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Append an alert for each new cleaned record scored above ``threshold``.

    ``scorer`` adds a scalar ``probability`` column to a DataFrame of
    cleaned records (for example :func:`model_scorer`) and keeps the others.
    Equal records have equal scores, so only the few above the threshold are
    deduplicated and remembered: a re-delivered record raises no second alert.
    Rows with a field that does not parse go to the table
    ``<checkpoint>-records-rejects``.
    """
    rows = log_file_stream(spark, landing_dir, null_value=null_value,
                           max_files_per_trigger=max_files_per_trigger)
    index = f"{checkpoint.rstrip('/')}-records"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write_rejects(batch, batch_id, index)
        scored = scorer(keyed_records(batch.where(F.col(CORRUPT).isNull())))
        alerts = scored.where(F.col("probability") > threshold).select(*ALERT_COLUMNS, "event_date", "record_digest")
        with written(alerts, "scored_alerts") as raised, first_deliveries(raised, batch_id, index) as fresh:
            _write_batch_partition(fresh.select(*ALERT_COLUMNS), batch_id, table_path)

    _run(rows.writeStream.foreachBatch(write_batch), checkpoint)
    return _read_batches(spark, table_path, "log_id bigint, timestamp timestamp_ntz, "
                                            "source_ip string, destination_ip string, "
                                            "probability double")


def model_scorer(model_path: str) -> Callable[[DataFrame], DataFrame]:
    """A scorer that applies a saved intrusion pipeline (rows with an
    invalid feature are skipped by its assembly stage)."""
    from lakewatch.operators.model import load_model, positive_probability

    model = load_model(model_path)

    def score(df: DataFrame) -> DataFrame:
        return model.transform(df).withColumn("probability", positive_probability())

    return score


def _first_deliveries(rows: DataFrame, lateness: timedelta) -> DataFrame:
    """Complete records and rejected rows of a log stream, without those delivered before.

    Spark's own state holds one digest a record, and every batch goes through all of
    it to find what is old enough to drop.  Time is that of loading, which
    never goes back, so no row is ever too late; a digest leaves the state when it
    is twice the watermark's delay old, hence the half.
    """
    fields = [f for f in rows.schema.fields if f.name != SOURCE_FILE]
    complete = F.lit(True)
    for k in ADDRESS_COLUMNS:
        complete = complete & F.col(k).isNotNull()
    return (rows.where(F.col(CORRUPT).isNotNull() | complete)
            .select(SOURCE_FILE, *[_normalized(F.col(f.name), f.dataType).alias(f.name) for f in fields])
            .select(SOURCE_FILE, CORRUPT, "timestamp", "protocol", "bytes_sent",
                    record_digest([f.name for f in fields]).alias("record_digest"), F.current_timestamp().alias("loaded_at"))
            .withWatermark("loaded_at", f"{lateness // timedelta(milliseconds=2)} milliseconds")
            .dropDuplicatesWithinWatermark(["record_digest"]))


def stream_hourly_protocol_counts(spark: SparkSession, landing_dir: str, table_path: str,
                                  checkpoint: str,
                                  null_value: str = "",
                                  max_files_per_trigger: int | None = None,
                                  lateness: timedelta = LATENESS) -> DataFrame:
    """Keep event-time hourly connection counts per protocol up to date.

    Each micro-batch's new cleaned records are counted per (hour, protocol)
    and added to the stored counts of their days.  A batch replayed after a
    failure adds nothing twice, and late rows count in their own hour whenever
    they arrive.  A record that later files repeat counts once if they are loaded
    within ``lateness`` of its first delivery; nothing about it is kept for longer.
    Rows with a field that does not parse go to the table ``<table>-rejects``.
    """
    rows = log_file_stream(spark, landing_dir, null_value=null_value,
                           max_files_per_trigger=max_files_per_trigger)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with written(batch, "hourly_counts") as fresh:
            write_rejects(fresh, batch_id, table_path)
            partial = (fresh.where(F.col(CORRUPT).isNull() & F.col("timestamp").isNotNull())
                       .groupBy(F.date_trunc("hour", "timestamp").alias("hour_start"), "protocol")
                       .agg(F.count(F.lit(1)).alias("connections"),
                            F.sum("bytes_sent").alias("bytes_sent")))
            merge_days(partial, batch_id, table_path, F.to_date("hour_start"), _summed_counts)

    with default_settings(spark, STATE_ON_DISK):
        _run(_first_deliveries(rows, lateness).writeStream.foreachBatch(write_batch), checkpoint)
    return hourly_protocol_counts(spark, table_path)


def _summed_counts(counts: DataFrame) -> DataFrame:
    return (counts.groupBy("hour_start", "protocol")
            .agg(F.sum("connections").cast("bigint").alias("connections"),
                 F.sum("bytes_sent").cast("bigint").alias("bytes_sent")))


def hourly_protocol_counts(spark: SparkSession, table_path: str) -> DataFrame:
    """The stored hourly counts, one row per hour and protocol."""
    return stored_rows(spark, table_path, "hour_start timestamp_ntz, protocol string, "
                                          "connections bigint, bytes_sent bigint")
