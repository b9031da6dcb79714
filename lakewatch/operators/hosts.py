"""Internal address inventory: current hostnames and as-of lookups.

The inventory holds one record per (address, hostname) validity start; the
latest record of an address is the current one.  For a lookup at a point in
time, each record is turned into a validity interval ``[updated_at, next
updated_at)`` with a window over the records of its address (one to a few
rows each).  The as-of join then becomes an equi-join on the address plus an
interval test that matches at most one record, so log rows never multiply
and need no regrouping afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakewatch.functions.text import normalize_hostname
from lakewatch.operators.sizing import DEFAULT_BROADCAST_BYTES, broadcast_if_small


def current_hostnames(inventory: DataFrame) -> DataFrame:
    """Latest record per address with its normalised hostname.

    Exact repeated rows count once.  Columns: client_ip, hostname (trimmed,
    lower-cased, one trailing dot removed; NULL stays NULL even when an older
    record has a name), site, updated_at and records (distinct records of
    the address).
    """
    records = inventory.select("client_ip", "hostname", "site", "updated_at").dropDuplicates()
    latest = F.max_by(F.struct("hostname", "site", "updated_at"), "updated_at")
    return (records.groupBy("client_ip")
            .agg(latest.alias("r"), F.count(F.lit(1)).alias("records"))
            .select("client_ip", normalize_hostname("r.hostname").alias("hostname"),
                    F.col("r.site").alias("site"), F.col("r.updated_at").alias("updated_at"),
                    "records"))


def hostname_validity(inventory: DataFrame) -> DataFrame:
    """Validity intervals ``(client_ip, valid_from, valid_to, hostname)``.

    ``valid_to`` is the next record's start, NULL for the current record.
    """
    records = inventory.select("client_ip", "hostname", "updated_at").dropDuplicates()
    by_address = Window.partitionBy("client_ip").orderBy("updated_at")
    return records.select(
        "client_ip",
        F.col("updated_at").alias("valid_from"),
        F.lead("updated_at").over(by_address).alias("valid_to"),
        normalize_hostname("hostname").alias("inventory_hostname"))


def hostname_at_time(logs: DataFrame, inventory: DataFrame, address: str = "source_ip",
                     at: str = "timestamp", output: str = "source_hostname",
                     max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Every log row with the hostname its address had at time ``at``.

    The valid record is the one of the same address (exact text) with the
    greatest ``updated_at`` not after ``at``.  NULL when there is none, when
    ``at`` is NULL or when the record has no hostname.  The interval table
    is broadcast when its measured size is within the bound; otherwise the
    join shuffles and adaptive execution splits a hot address.
    """
    intervals = broadcast_if_small(hostname_validity(inventory), max_broadcast_bytes)
    on = ((F.col(address) == F.col("client_ip"))
          & (F.col(at) >= F.col("valid_from"))
          & (F.col("valid_to").isNull() | (F.col(at) < F.col("valid_to"))))
    joined = logs.join(intervals, on, "left")
    return (joined.withColumnRenamed("inventory_hostname", output)
            .drop("client_ip", "valid_from", "valid_to"))
