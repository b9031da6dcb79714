"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewatch.llm.tables import fixed


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = edges.union(edges.select(F.col("b"), F.col("a"))).toDF("a", "b")
    least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    return (both.where("b > a").join(least, "a")
            .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("least"))
    return (down.join(least, "a").select(F.explode(F.array(
        F.struct(F.col("a").alias("a"), F.col("least").alias("b")),
        F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("e"))
        .select("e.*").where("a != b").distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges`` (two long columns).

    The component is the smallest node id reachable.  Alternating large-star
    and small-star rounds shrink every component to a star around its smallest
    node; each round is written to the checkpoint folder and the rounds end
    when one changes nothing.  Nothing but a count and a checksum reaches the
    driver.  Self-links and repeated links are allowed; an empty edge table
    gives an empty result; links with a NULL end are ignored.
    """
    state = fixed(edges.toDF("a", "b").where("a != b")
                  .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .distinct())
    mark = None
    while True:
        row = state.agg(F.count(F.lit(1)).alias("n"),
                        F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("s")).first()
        if mark == (row["n"], row["s"]) or row["n"] == 0:
            break
        mark = (row["n"], row["s"])
        state = fixed(_small_star(_large_star(state)))
    roots = state.select(F.col("b").alias("node")).distinct()
    return (state.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(roots.select("node", F.col("node").alias("component"))))
