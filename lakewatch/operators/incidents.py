"""Attack waves and regular contacts: what follows what, per address.

Both look at neighbouring events of an address, and one busy address may have a
good part of all events.  Events are therefore cut into slices of time first:
neighbours within a slice are found slice by slice, and only the first and last
event of each slice meet those of the next one.  A task never has to hold all
events of an address.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SECOND = 1_000_000
#: Length of the slices that contacts are cut into.
CONTACT_SLICE = 3600 * SECOND
CONTACT_KEY = ("source_ip", "destination_ip", "destination_port")


def _micros(at: str) -> Column:
    """A timestamp as microseconds since 1970."""
    return F.unix_micros(F.col(at).cast("timestamp"))


def attack_incidents(attacks: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """One row per source and attack wave.

    Attack rows of a source belong to one incident as long as each follows the one
    before by at most ``gap_minutes``.  Rows without a timestamp are left out.
    Columns: ``source_ip``, ``started_at``, ``ended_at``, ``attack_rows``, ``targets``
    (distinct destinations), ``attack_types`` (sorted) and ``bytes_sent``.

    Slices are as long as the gap, so the rows of one slice always belong together
    and only one row a slice takes part in finding the gaps.
    """
    gap = gap_minutes * 60 * SECOND
    slices = (attacks.where(F.col("timestamp").isNotNull())
              .groupBy("source_ip", F.floor(_micros("timestamp") / gap).alias("slice"), "destination_ip")
              .agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"),
                   F.count(F.lit(1)).alias("rows"), F.sum("bytes_sent").alias("bytes"),
                   F.collect_set("attack_type").alias("types")))
    in_order = Window.partitionBy("source_ip").orderBy("slice")
    spans = (slices.groupBy("source_ip", "slice").agg(F.min("first").alias("first"), F.max("last").alias("last"))
             .withColumn("before", F.lag("last").over(in_order)))
    begins = F.col("before").isNull() | (_micros("first") - _micros("before") > gap)
    started = (spans.withColumn("started_at", F.last(F.when(begins, F.col("first")), ignorenulls=True).over(in_order))
               .select("source_ip", "slice", "started_at"))
    return (slices.join(started, ["source_ip", "slice"]).groupBy("source_ip", "started_at")
            .agg(F.max("last").alias("ended_at"), F.sum("rows").cast("bigint").alias("attack_rows"),
                 F.count_distinct("destination_ip").alias("targets"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_set("types")))).alias("attack_types"),
                 F.sum("bytes").cast("bigint").alias("bytes_sent")))


def contact_regularity(logs: DataFrame, min_contacts: int = 10) -> DataFrame:
    """How evenly spaced the contacts of each source, destination and port are.

    ``mean_gap`` is the mean number of seconds between neighbouring contacts and
    ``variation`` their sample deviation over that mean: near 0 for a timer, 1 or
    more for chance, NULL when all contacts are at one time.  Groups with fewer than
    ``min_contacts`` rows and rows without a timestamp are left out.
    """
    contacts = logs.where(F.col("timestamp").isNotNull()).select(*CONTACT_KEY, _micros("timestamp").alias("at"))
    contacts = contacts.withColumn("slice", F.floor(F.col("at") / CONTACT_SLICE))
    neighbours = Window.partitionBy(*CONTACT_KEY, "slice").orderBy("at")
    within = contacts.select(*CONTACT_KEY, (F.col("at") - F.lag("at").over(neighbours)).alias("gap"))
    ends = contacts.groupBy(*CONTACT_KEY, "slice").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    between = ends.select(*CONTACT_KEY, (F.col("first") - F.lag("last").over(
        Window.partitionBy(*CONTACT_KEY).orderBy("slice"))).alias("gap"))
    gaps = within.union(between).where(F.col("gap").isNotNull())
    found = gaps.groupBy(*CONTACT_KEY).agg((F.count(F.lit(1)) + 1).alias("contacts"), F.avg("gap").alias("mean"),
                                           F.stddev_samp("gap").alias("deviation"))
    return found.where(F.col("contacts") >= min_contacts).select(
        *CONTACT_KEY, "contacts", (F.col("mean") / SECOND).alias("mean_gap"),
        F.when(F.col("mean") > 0, F.col("deviation") / F.col("mean")).alias("variation"))
