"""Mixing sources to target weights by Poisson replication.

Every source gets a repetition rate: the share it should have, times the rows of the whole mixture, over the
rows it has.  Each document is then repeated a Poisson-distributed number of times with that mean.  The number
comes from inverting the distribution at a hash of seed and document id, so a retried task or another
partitioning draws the same copies.  All copies are dealt out in a seeded global random order.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.session import read_table

#: Exponent on source sizes that gives the default target weights: 1 keeps the mixture, 0 makes sources equal.
SIZE_EXPONENT = 0.5
#: Larger rates are split into equal parts of at most this mean, which are drawn independently and added.
LARGEST_PART = 16.0
#: Steps of the distribution function kept for one part; what lies beyond has a probability under 1e-20.
STEPS = 80
#: A rate table is broadcast up to this many bytes; beyond it, Spark joins by shuffling.
BROADCAST_BYTES = 8 << 20


def _unit(hash_value: Column) -> Column:
    return F.shiftrightunsigned(hash_value, 11) / F.lit(float(1 << 53))


def _distribution(mean: Column) -> Column:
    """Probabilities of at most 0, 1, 2, ... events, as an array."""
    chances = F.aggregate(
        F.sequence(F.lit(1), F.lit(STEPS)),
        F.struct(F.array(F.exp(-mean)).alias("sums"), F.exp(-mean).alias("last")),
        lambda state, k: F.struct(
            F.concat(state["sums"], F.array(F.element_at(state["sums"], -1) + state["last"] * mean / k)).alias("sums"),
            (state["last"] * mean / k).alias("last")))
    return chances["sums"]


def repetition_rates(docs: DataFrame, source_col: str = "source", weights: dict[str | None, float] | None = None,
                     total: int | None = None) -> DataFrame:
    """One row per source: ``_source``, ``rows`` and ``rate``, the mean number of copies of its documents.

    ``weights`` gives shares by source name (None: the null source); sources without one are left out of
    the mixture, and weights of absent sources are ignored.  Without ``weights``, shares are proportional to
    source size to the power SIZE_EXPONENT.
    ``total`` is the expected row count of the mixture, by default that of ``docs``.
    """
    sizes = docs.groupBy(F.col(source_col).cast("string").alias("_source")).agg(F.count(F.lit(1)).alias("rows"))
    if weights is None:
        weighted = sizes.withColumn("weight", F.pow(F.col("rows").cast("double"), F.lit(SIZE_EXPONENT)))
    else:
        if any(not (w >= 0 and math.isfinite(w)) for w in weights.values()):
            raise ValueError("weights must be finite and not negative")
        given = docs.sparkSession.createDataFrame(
            [(name, float(weight)) for name, weight in weights.items()], "_source string, weight double")
        weighted = sizes.join(given.withColumnRenamed("_source", "_name"),
                              F.col("_source").eqNullSafe(F.col("_name"))).drop("_name")
    sums = weighted.agg(F.sum("weight").alias("_weights"), F.sum("rows").alias("_rows"))
    target = F.lit(total) if total is not None else F.col("_rows")
    share = F.col("weight") / F.when(F.col("_weights") > 0, F.col("_weights"))
    return weighted.join(F.broadcast(sums)).select(
        "_source", "rows", F.coalesce(share * target / F.col("rows"), F.lit(0.0)).alias("rate"))


def mix(docs: DataFrame, rates: DataFrame, id_col: str = "doc_id", source_col: str = "source",
        seed: int = 0, copy_col: str | None = "copy_no") -> DataFrame:
    """Repeat every document by its source's rate and shuffle all copies globally.

    The result has the columns of ``docs`` and, unless ``copy_col`` is None, the number of the copy from 1, which
    replaces a column of that name.
    Rows with equal ids are repeated equally often.  Null ids and null sources count as values.  Documents
    of a source without a rate are left out.  An empty table stays empty.
    """
    size = rates.agg((F.count(F.lit(1)) * (STEPS * 8 + 64)
                      + F.coalesce(F.sum(F.length("_source")), F.lit(0)) * 4).alias("bytes")).first()["bytes"]
    parts = F.greatest(F.ceil(F.col("rate") / LARGEST_PART), F.lit(1)).cast("int")
    steps = rates.select(F.col("_source"), parts.alias("_parts"), _distribution(F.col("rate") / parts).alias("_steps"))
    if size <= BROADCAST_BYTES:
        steps = F.broadcast(steps)
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"))
    joined = packed.join(steps, F.col("_row")[source_col].cast("string").eqNullSafe(F.col("_source")))
    identity = F.coalesce(F.col("_row")[id_col].cast("string"), F.lit("null"))
    copies = F.aggregate(
        F.sequence(F.lit(1), F.col("_parts")), F.lit(0),
        lambda count, part: count + F.size(F.filter(
            F.col("_steps"), lambda step: step <= _unit(F.xxhash64(F.lit(seed), part, identity)))))
    place = F.xxhash64(F.lit(seed), F.lit("place"), identity, F.col("_copy"))
    mixed = (joined.withColumn("_copies", copies).where(F.col("_copies") > 0)
             .select("_row", F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_copy"))
             .withColumn("_place", place)
             .repartition("_place").sortWithinPartitions("_place"))
    columns = [F.col("_row")[c].alias(c) for c in docs.columns if c != copy_col]
    return mixed.select(*columns, *([F.col("_copy").alias(copy_col)] if copy_col else []))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents mixed with source shares that follow the square root of source size."""
    docs = read_table(spark, folder, "documents")
    return mix(docs, repetition_rates(docs))
