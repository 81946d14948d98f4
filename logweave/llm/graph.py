"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.session import checkpoint_root


def _stars(links: DataFrame, upward: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest node around it.

    ``upward`` rearranges the larger neighbours of a node, otherwise the smaller ones with the node itself.
    Both keep components as they are.
    """
    if upward:
        around = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        around = links
    least = around.groupBy("a").agg(F.min("b").alias("_least")).withColumn("_least", F.least("a", "_least"))
    joined = around.join(least, "a")
    if upward:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("_least").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("_least").alias("b")).union(
            least.select("a", F.col("_least").alias("b")))
    return moved.where("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """The smallest node that every linked node can reach: ``node``, ``component``.

    ``links`` has two columns of node numbers; direction, repeats and loops don't matter, null ends are
    ignored.  Nodes without links are absent.  Large and small stars alternate until nothing changes; every
    round is written to the shared checkpoint folder, so a lost executor costs one round at most.
    """
    checkpoint_root(links.sparkSession)
    one, other = (F.col(f"`{name}`").cast("long") for name in links.columns)
    pairs = links.select(F.greatest(one, other).alias("a"), F.least(one, other).alias("b"),
                         (one.isNotNull() & other.isNotNull() & (one != other)).alias("_real"))
    current = pairs.where("_real").select("a", "b").distinct().checkpoint()
    mark = None
    while True:
        state = current.agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("h")).first()
        if state == mark:
            break
        mark = state
        current = _stars(_stars(current, True), False).checkpoint()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
