"""Traffic reports over the cleaned logs.

Every report is a grouped count with partial (map-side) aggregation, so a hot
key such as one scanner address or port 443 is reduced inside each task before
the shuffle.  Top-k reports end in ``orderBy(...).limit(k)``, which Spark runs
as a per-task top-k followed by one small merge instead of a full sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewatch.schemas import POSITIVE_LABEL


def count_by_label(cleaned: DataFrame, label: str = "label") -> DataFrame:
    """``(label, count)`` per label value; NULL is a group.  Order is free."""
    return cleaned.groupBy(label).agg(F.count(F.lit(1)).alias("count"))


def protocol_distribution(cleaned: DataFrame, protocol: str = "protocol") -> DataFrame:
    """``(protocol, count)`` per protocol text, compared exactly."""
    return cleaned.groupBy(protocol).agg(F.count(F.lit(1)).alias("count"))


def labels_by_frequency(cleaned: DataFrame, label: str = "label") -> DataFrame:
    """Label counts, most frequent first; ties by label with NULL last."""
    return (count_by_label(cleaned, label)
            .orderBy(F.desc("count"), F.asc_nulls_last(label)))


def top_destination_ports(cleaned: DataFrame, k: int = 10,
                          port: str = "destination_port") -> DataFrame:
    """The ``k`` busiest destination ports by row count.

    Ties go to the lower port; the NULL port group sorts after every port.
    """
    return (cleaned.groupBy(port).agg(F.count(F.lit(1)).alias("frequency"))
            .orderBy(F.desc("frequency"), F.asc_nulls_last(port))
            .limit(k))


def top_source_addresses(cleaned: DataFrame, k: int = 10,
                         positive: str = POSITIVE_LABEL) -> DataFrame:
    """The ``k`` source addresses with most rows, their attack rows and ports.

    Addresses are grouped as text, exactly.  The distinct-port count is
    planned by Spark as a two-level aggregation on (address, port) and then
    address, so a scanner touching many ports is still combined per task.
    """
    return (cleaned.groupBy("source_ip")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("label") == positive).alias("attack_rows"),
                 F.count_distinct("destination_port").alias("distinct_ports"))
            .orderBy(F.desc("rows"), F.asc("source_ip"))
            .limit(k))


def total_order(df: DataFrame, first: str) -> list:
    """Sort keys: ``first`` ascending, then every other column (NULLs last).

    Ties on ``first`` are broken by the rest of the row, so the order is the
    same on every run even when ``first`` repeats.
    """
    return [F.asc(first)] + [F.asc_nulls_last(c) for c in df.columns if c != first]


def preview_rows(cleaned: DataFrame, n: int = 10, order_by: str = "log_id") -> DataFrame:
    """A repeatable preview: the ``n`` first rows by ``order_by``."""
    return cleaned.orderBy(*total_order(cleaned, order_by)).limit(n)


#: The file date is the ``yyyy-mm-dd`` text just before ``.csv``.
FILE_DATE_PATTERN = r"([0-9]{4}-[0-9]{2}-[0-9]{2})\.csv$"


def late_arrivals_by_file(raw: DataFrame) -> DataFrame:
    """Per landed file: rows, late rows, rows without time, greatest lateness.

    A row is late when its event date is before the file's date.  Rows are
    first combined per (file, event date), which shrinks every file to a few
    rows before any per-file arithmetic.
    """
    per_day = (raw.groupBy("source_file",
                           F.to_date("timestamp").alias("event_date"))
               .agg(F.count(F.lit(1)).alias("n")))
    date_text = F.regexp_extract("source_file", FILE_DATE_PATTERN, 1)
    file_date = F.try_to_date(date_text, "yyyy-MM-dd")
    with_file_date = per_day.withColumn("file_date", file_date)
    late = F.col("event_date") < F.col("file_date")
    return (with_file_date.groupBy("source_file", "file_date")
            .agg(F.sum("n").cast("bigint").alias("rows"),
                 F.coalesce(F.sum(F.when(late, F.col("n"))), F.lit(0))
                 .cast("bigint").alias("late_rows"),
                 F.coalesce(F.sum(F.when(F.col("event_date").isNull(), F.col("n"))),
                            F.lit(0)).cast("bigint").alias("no_time_rows"),
                 F.max(F.when(late, F.datediff("file_date", "event_date")))
                 .cast("int").alias("max_lateness_days")))


def port_scan_suspects(cleaned: DataFrame, min_ports: int = 10,
                       positive: str = POSITIVE_LABEL) -> DataFrame:
    """Source addresses that touched many destination ports within one hour.

    Per (source_ip, event-time hour): rows, distinct non-NULL destination
    ports, labelled attack rows and their share; only groups with at least
    ``min_ports`` ports are kept.  Rows without an event time are left out.
    Grouping by hour splits even the busiest scanner into many groups, and
    the distinct count is combined per task before the shuffle.
    """
    timed = cleaned.where(F.col("timestamp").isNotNull())
    grouped = (timed.groupBy("source_ip", F.date_trunc("hour", "timestamp").alias("hour_start"))
               .agg(F.count(F.lit(1)).alias("rows"),
                    F.count_distinct("destination_port").alias("distinct_ports"),
                    F.count_if(F.col("label") == positive).alias("attack_rows")))
    return (grouped.where(F.col("distinct_ports") >= min_ports)
            .withColumn("attack_share", F.col("attack_rows") / F.col("rows")))
