"""Addresses to countries through the IP range reference table.

The reference table lists inclusive address ranges with a country code.  It
is dirty: malformed or IPv6 bounds, reversed ranges, exact repeats, codes in
lower case or with trailing spaces, and a few overlapping ranges that
disagree.  Bounds compare as numbers, never as text.

The join is planned for a large log table and a small reference table:

1. :func:`validate_ranges` keeps usable IPv4 ranges as numbers and
   quarantines the rest with a reason.
2. :func:`disjoint_ranges` resolves overlaps on the small side.  It cuts the
   address space at every range start, every range end + 1 and every /16
   boundary, and gives each piece the country of the winning covering range
   (largest start, then smallest end, then smallest code).  The pieces are
   disjoint and each lies inside one /16 bucket.
3. :func:`with_country` joins log rows to the pieces on (bucket, start <=
   address <= end).  With a size-checked broadcast this is a hash join with
   no shuffle of the log table, and because pieces are disjoint a row finds
   at most one match, so the row count is preserved and a hot address or
   subnet costs nothing extra.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakewatch.functions.net import ipv4_to_number
from lakewatch.operators.sizing import DEFAULT_BROADCAST_BYTES, broadcast_if_small

#: Bits of an IPv4 number below the bucket key (a /16 bucket).
BUCKET_BITS = 16


def _bucket(number: Column) -> Column:
    return F.shiftright(number, BUCKET_BITS)


def _reason(start: Column, end: Column, start_num: Column, end_num: Column) -> Column:
    """Why a range row is not usable, or NULL when it is."""
    return (F.when(start.isNull() | end.isNull(), F.lit("missing bound"))
            .when(start.contains(":") | end.contains(":"), F.lit("ipv6"))
            .when(start_num.isNull(), F.lit("malformed start"))
            .when(end_num.isNull(), F.lit("malformed end"))
            .when(start_num > end_num, F.lit("reversed")))


def validate_ranges(ranges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the reference table into usable ranges and a quarantine.

    Usable: both bounds strict IPv4 and start <= end; one row per distinct
    input row with ip_start, ip_end, start_num, end_num, country_code
    (trimmed, upper-cased) and country_name.  Quarantine: the other distinct
    rows with a ``reason``.
    """
    start_num = ipv4_to_number("ip_start")
    end_num = ipv4_to_number("ip_end")
    checked = (ranges.select("ip_start", "ip_end", "country_code", "country_name")
               .dropDuplicates()
               .withColumn("start_num", start_num)
               .withColumn("end_num", end_num)
               .withColumn("reason", _reason(F.col("ip_start"), F.col("ip_end"),
                                             F.col("start_num"), F.col("end_num"))))
    usable = checked.where(F.col("reason").isNull()).select(
        "ip_start", "ip_end", "start_num", "end_num",
        F.upper(F.trim("country_code")).alias("country_code"), "country_name")
    quarantine = checked.where(F.col("reason").isNotNull()).select(
        "ip_start", "ip_end", "country_code", "country_name", "reason")
    return usable, quarantine


def disjoint_ranges(usable: DataFrame) -> DataFrame:
    """Disjoint pieces of the usable ranges.

    Columns: range_bucket, range_lo, range_hi and range_country.

    Every piece lies in one /16 bucket and carries the winning country of
    the ranges that cover it; uncovered pieces are dropped.  The address
    space is cut at every range start, every range end + 1 and every bucket
    start, and the pieces of each bucket are numbered.  A range's part in a
    bucket starts and ends exactly on piece boundaries, so two equi-joins
    give the numbers of its first and last piece and ``sequence`` lists the
    pieces it covers: the work follows the actual coverage, with no
    candidate pairs.  Everything here runs on the reference table, whose
    size does not grow with the logs.
    """
    spark = usable.sparkSession
    ranges = usable.select(F.col("start_num").alias("s"), F.col("end_num").alias("e"),
                           F.col("country_code").alias("code"))
    bucket_starts = spark.range(0, 1 << (32 - BUCKET_BITS)).select(
        F.shiftleft(F.col("id"), BUCKET_BITS).alias("p"))
    cuts = (ranges.select(F.col("s").alias("p"))
            .unionByName(ranges.select((F.col("e") + 1).alias("p")))
            .where(F.col("p") < F.lit(1 << 32))
            .unionByName(bucket_starts)
            .distinct()
            .withColumn("bucket", _bucket(F.col("p"))))
    in_bucket = Window.partitionBy("bucket").orderBy("p")
    bucket_end = F.shiftleft(F.col("bucket") + 1, BUCKET_BITS) - 1
    pieces = cuts.select(
        "bucket", F.col("p").alias("lo"),
        F.coalesce(F.lead("p").over(in_bucket) - 1, bucket_end).alias("hi"),
        (F.row_number().over(in_bucket) - 1).alias("idx"))
    # Each range's part in every /16 bucket it touches, clipped to the bucket.
    spans = ranges.select(
        "s", "e", "code",
        F.explode(F.sequence(_bucket(F.col("s")), _bucket(F.col("e")))).alias("bucket"))
    spans = spans.select(
        "bucket", "s", "e", "code",
        F.greatest("s", F.shiftleft(F.col("bucket"), BUCKET_BITS)).alias("first_lo"),
        F.least("e", bucket_end).alias("last_hi"))
    first = pieces.select("bucket", F.col("lo").alias("first_lo"), F.col("idx").alias("first"))
    last = pieces.select("bucket", F.col("hi").alias("last_hi"), F.col("idx").alias("last"))
    located = spans.join(first, ["bucket", "first_lo"]).join(last, ["bucket", "last_hi"])
    covered = located.select("bucket", "s", "e", "code",
                             F.explode(F.sequence("first", "last")).alias("idx"))
    best = F.min(F.struct((-F.col("s")).alias("neg_start"), F.col("e").alias("end"),
                          F.col("code").alias("code")))
    winners = covered.groupBy("bucket", "idx").agg(best.alias("w"))
    return (winners.join(pieces, ["bucket", "idx"])
            .select(F.col("bucket").alias("range_bucket"), F.col("lo").alias("range_lo"),
                    F.col("hi").alias("range_hi"), F.col("w.code").alias("range_country")))


def with_country(df: DataFrame, address: str, output: str, pieces: DataFrame) -> DataFrame:
    """Add ``output``, the country of ``address``, keeping every row of ``df``.

    ``pieces`` comes from :func:`disjoint_ranges` and is expected to be
    broadcast already (see :func:`country_pieces`).
    """
    number = ipv4_to_number(address)
    tmp_num, tmp_bucket = f"_{output}_num", f"_{output}_bucket"
    keyed = df.withColumn(tmp_num, number).withColumn(tmp_bucket, _bucket(F.col(tmp_num)))
    on = ((F.col(tmp_bucket) == F.col("range_bucket"))
          & (F.col(tmp_num) >= F.col("range_lo")) & (F.col(tmp_num) <= F.col("range_hi")))
    joined = keyed.join(pieces, on, "left")
    return (joined.withColumnRenamed("range_country", output)
            .drop(tmp_num, tmp_bucket, "range_bucket", "range_lo", "range_hi"))


def country_pieces(ranges: DataFrame, max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Validated, overlap-free pieces of the reference table, ready to join.

    The pieces are broadcast when their measured size is within the bound;
    otherwise the join falls back to a shuffle on the bucket key.
    """
    usable, _ = validate_ranges(ranges)
    return broadcast_if_small(disjoint_ranges(usable), max_broadcast_bytes)


def map_ips_to_countries(df: DataFrame, ranges: DataFrame,
                         columns: dict[str, str] | None = None) -> DataFrame:
    """Every row of ``df`` with a country column per address column.

    ``columns`` maps address column -> output column; by default source and
    destination addresses get ``source_country`` and
    ``destination_country``.  Invalid, IPv6 or unmatched addresses get NULL.
    """
    columns = columns or {"source_ip": "source_country",
                          "destination_ip": "destination_country"}
    pieces = country_pieces(ranges)
    for address, output in columns.items():
        df = with_country(df, address, output, pieces)
    return df


def replace_ips_with_countries(df: DataFrame, ranges: DataFrame,
                               columns: tuple[str, ...] = ("source_ip", "destination_ip")) -> DataFrame:
    """Overwrite each address column with its country code (NULL if none)."""
    mapped = map_ips_to_countries(df, ranges, {c: f"_{c}_country" for c in columns})
    for c in columns:
        mapped = mapped.withColumn(c, F.col(f"_{c}_country")).drop(f"_{c}_country")
    return mapped


def country_traffic_summary(cleaned: DataFrame, ranges: DataFrame,
                            positive: str = "attack") -> DataFrame:
    """Rows, bytes sent and labelled attacks per destination country."""
    mapped = with_country(cleaned.select("destination_ip", "bytes_sent", "label"),
                          "destination_ip", "country_code", country_pieces(ranges))
    return (mapped.groupBy("country_code")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.sum("bytes_sent").cast("bigint").alias("bytes_sent"),
                 F.count_if(F.col("label") == positive).alias("attack_rows")))


def attack_sources_by_country(cleaned: DataFrame, ranges: DataFrame,
                              positive: str = "attack") -> DataFrame:
    """Labelled attack rows and distinct attacking addresses per source country."""
    attacks = cleaned.where(F.col("label") == positive).select("source_ip")
    mapped = with_country(attacks, "source_ip", "country_code", country_pieces(ranges))
    return (mapped.groupBy("country_code")
            .agg(F.count(F.lit(1)).alias("attack_rows"),
                 F.count_distinct("source_ip").alias("attackers")))
