"""CSV readers and writers for landed files.

Two ways to read:

* :func:`read_csv_inferred` takes names from the header and infers types
  (an extra pass over the data; for profiling unknown inputs).
* :func:`land_csv_typed` reads every ``*.csv`` file of a folder with a
  declared schema, checks each header against the declared names (a
  mismatch raises), and lands the rows in Parquet once.  Rows with a field
  that does not parse as its type are kept apart and reported with their
  file and line.

Spark's CSV parser only parses the columns a query needs, so whether a row
is malformed would depend on the columns a later query selects.  Landing
every declared column once makes the split between good and rejected rows
fixed, and later queries read typed, columnar Parquet instead of text.

Line numbers are computed without moving rows: each task reads consecutive
lines of one file split, so a row's line is the number of rows in earlier
splits of its file plus its position inside its split, plus one for the
header.  Only one row per split takes part in the offset computation.  This
assumes one line per record (no quoted line breaks) and no blank lines.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from lakewatch.functions.files import source_file_name

#: Timestamps are written and read with all six fraction digits.
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"
TIMESTAMP_WRITE_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
CORRUPT = "_corrupt_record"


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV with header names and inferred types.

    Integers become int when every value fits in 32 bits, else bigint;
    empty fields and empty quoted strings read as NULL; microseconds survive.
    """
    return (spark.read.option("header", True).option("inferSchema", True)
            .option("timestampFormat", TIMESTAMP_FORMAT)
            .option("mode", "PERMISSIVE")
            .csv(path))


def write_csv(df: DataFrame, path: str, null_value: str = "",
              partition_by: tuple[str, ...] = (), **options: str) -> None:
    """Write CSV with a header and six-digit timestamps, replacing ``path``.

    With the default ``null_value`` both NULL and empty text become empty
    fields (and read back as NULL); with e.g. ``\\N`` NULL is written as that
    marker and empty text as a quoted empty field, so both survive a round
    trip.  Leading and trailing spaces of values are kept.  With
    ``partition_by`` each value combination gets its own sub-folder.  Further
    ``options`` go to Spark's writer.
    """
    empty = "" if null_value == "" else '""'
    (df.write.mode("overwrite").option("header", True)
     .option("nullValue", null_value).option("emptyValue", empty)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("timestampFormat", TIMESTAMP_WRITE_FORMAT)
     .option("timestampNTZFormat", TIMESTAMP_WRITE_FORMAT)
     .options(**options).partitionBy(*partition_by)
     .csv(path))


@dataclass
class TypedCsv:
    """A typed CSV landing: the good rows and the rejected ones."""

    rows: DataFrame
    rejects: DataFrame
    path: str

    def write_rejects(self, path: str) -> int:
        """Write every rejected row to a Parquet table; how many there are."""
        return write_parquet_counted(self.rejects, path)


def typed_reader(spark: SparkSession, schema: T.StructType, glob: str, null_value: str):
    return (spark.read.schema(T.StructType(schema.fields + [T.StructField(CORRUPT, T.StringType())]))
            .option("header", True).option("enforceSchema", False)
            .option("nullValue", null_value)
            .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT)
            .option("pathGlobFilter", glob)
            .option("timestampFormat", TIMESTAMP_FORMAT)
            .option("timestampNTZFormat", TIMESTAMP_FORMAT))


def land_csv_typed(spark: SparkSession, folder: str, schema: T.StructType, out_path: str,
                   glob: str = "*.csv", null_value: str = "") -> TypedCsv:
    """Read every ``glob`` file of ``folder`` with ``schema`` into Parquet.

    Writes ``out_path`` (replacing it) with the declared columns plus the
    raw text of rejected rows and their file and position; returns the
    good rows (declared columns, repeats kept; with the default
    ``null_value`` empty fields read as NULL) and
    the rejects (file_name, line, record).  A header that does not match the
    declared names raises.
    """
    parsed = (typed_reader(spark, schema, glob, null_value).csv(folder)
              .select("*",
                      source_file_name().alias("_file_name"),
                      F.col("_metadata.file_block_start").alias("_split"),
                      F.monotonically_increasing_id().alias("_pos")))
    parsed.write.mode("overwrite").parquet(out_path)
    landed = spark.read.parquet(out_path)
    rows = landed.where(F.col(CORRUPT).isNull()).select(*schema.names)
    return TypedCsv(rows, rejected_lines(landed), out_path)


def rejected_lines(landed: DataFrame) -> DataFrame:
    """``(file_name, line, record)`` for every rejected row of a landing."""
    splits = (landed.groupBy("_file_name", "_split")
              .agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first")))
    earlier = (Window.partitionBy("_file_name").orderBy("_split")
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = splits.select("_file_name", "_split", "_first",
                            F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    bad = landed.where(F.col(CORRUPT).isNotNull()).select("_file_name", "_split", "_pos", CORRUPT)
    line = F.col("_before") + (F.col("_pos") - F.col("_first")) + 2
    return (bad.join(offsets, ["_file_name", "_split"])
            .select(F.col("_file_name").alias("file_name"), line.cast("bigint").alias("line"),
                    F.col(CORRUPT).alias("record")))


def write_parquet_counted(df: DataFrame, path: str) -> int:
    """Overwrite a Parquet dataset and return the rows written, in one pass."""
    seen = Observation("rows_written")
    df.observe(seen, F.count(F.lit(1)).alias("n")).write.mode("overwrite").parquet(path)
    return int(seen.get["n"])
