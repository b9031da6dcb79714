"""Streaming upsert of five-minute sensor reports.

Report files arrive in a landing folder.  Each micro-batch is merged into the
stored table by key: of the reports for one (sensor, window) the latest wins.
Because "latest wins" is associative, commutative and idempotent, the result
does not depend on batch boundaries, arrival order or replays.  A row with a
field that does not parse replaces nothing; it goes to a table of rejects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakewatch.functions.files import source_file_name
from lakewatch.operators.traffic import latest_reports
from lakewatch.schemas import SOURCE_FILE, TRAFFIC_SCHEMA
from lakewatch.session import written
from lakewatch.sources.csv import CORRUPT, TIMESTAMP_FORMAT
from lakewatch.streaming.logs import MAX_FILE_AGE, write_rejects
from lakewatch.streaming.stored import merge_days, stored_rows

REPORT_FILE_GLOB = "*.csv"


def report_file_stream(spark: SparkSession, landing_dir: str, null_value: str = "",
                       glob: str = REPORT_FILE_GLOB) -> DataFrame:
    """New sensor report files as a stream of rows with the declared schema.

    ``source_file`` names a row's file, and ``CORRUPT`` holds the text of a row with a
    field that does not parse.
    """
    columns = T.StructType([*TRAFFIC_SCHEMA.fields, T.StructField(CORRUPT, T.StringType())])
    return (spark.readStream.schema(columns).option("header", True)
            .option("columnNameOfCorruptRecord", CORRUPT).option("enforceSchema", False).option("pathGlobFilter", glob)
            .option("nullValue", null_value).option("maxFileAge", MAX_FILE_AGE)
            .option("timestampNTZFormat", TIMESTAMP_FORMAT)
            .csv(landing_dir).withColumn(SOURCE_FILE, source_file_name()))


def stored_reports(spark: SparkSession, table_path: str) -> DataFrame:
    """The stored table: one row, the latest report, per (sensor, window)."""
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in TRAFFIC_SCHEMA.fields)
    return stored_rows(spark, table_path, schema)


def merge_report_files(spark: SparkSession, landing_dir: str, table_path: str,
                       checkpoint: str, null_value: str = "") -> DataFrame:
    """Merge newly arrived report files into the stored table; return it.

    Rows with a field that does not parse go to the table ``<table>-rejects``.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with written(batch, "sensor_reports") as landed:
            write_rejects(landed, batch_id, table_path)
            reports = landed.where(F.col(CORRUPT).isNull()).select(*TRAFFIC_SCHEMA.names)
            merge_days(latest_reports(reports), batch_id, table_path, F.to_date("window_start"), latest_reports)

    query = (report_file_stream(spark, landing_dir, null_value).writeStream
             .foreachBatch(write_batch).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return stored_reports(spark, table_path)
