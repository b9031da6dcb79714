"""A dense 1, 2, 3, ... rank over a global order, computed in parallel.

``row_number()`` over an unpartitioned window moves every row to one task.
Instead the rows are range-partitioned and sorted by the order, each row is
tagged with its partition and position, the table is checkpointed so both
tags stay fixed, and the rank is the row's position plus the number of rows
in earlier partitions.  Only one row per partition reaches the offset
computation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakewatch.session import checkpoint_root


def global_rank(df: DataFrame, order: list[Column], output: str = "rank") -> DataFrame:
    """``df`` with ``output`` = 1-based position in ``order`` (ties broken arbitrarily)."""
    checkpoint_root(df.sparkSession)
    tagged = (df.orderBy(*order)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"),
                                        F.min("_pos").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", "_first",
                           F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    ranked = tagged.join(F.broadcast(offsets), "_part")
    rank = (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).cast("int")
    return ranked.withColumn(output, rank).drop("_part", "_pos", "_first", "_offset")
