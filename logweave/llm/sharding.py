"""Shards that all hold the same mixture of sources, by proportional stratified interleaving.

Rows of each source are put in a seeded random order.  A row at rank ``r`` of ``n`` gets the fractional
rank ``(r - 0.5) / n``, and all rows are sorted by it.  Any stretch of that order holds every source in
proportion, so cutting it into equal stretches gives shards of equal row counts and equal mixture.

Ranks come from counts per slice of the order instead of one global sort.  Hash values and fractional
ranks are both spread evenly over [0, 1), so equal slices of that range hold about equally many rows,
whatever the share of the largest source.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.session import read_table

SHARDS = 16


def _unit(hash_value: Column) -> Column:
    """A 64-bit hash as an evenly spread double in [0, 1)."""
    return F.shiftrightunsigned(hash_value, 11) / F.lit(float(1 << 53))


def _ranked(rows: DataFrame, group: list[str], position: str, order: list[str], slices: int, rank: str) -> DataFrame:
    """Number rows from 1 within ``group`` by ``order``, whose first column is ``position`` in [0, 1)."""
    sliced = rows.withColumn("_slice", F.least(F.floor(F.col(position) * slices), F.lit(slices - 1)).cast("int"))
    keys = [*group, "_slice"]
    sizes = sliced.groupBy(*keys).agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(*keys, F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"))
    inside = sliced.withColumn("_inside", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
    return (inside.join(starts, keys)
            .withColumn(rank, F.col("_start") + F.col("_inside"))
            .drop("_slice", "_start", "_inside"))


def interleave(rows: DataFrame, id_col: str, source_col: str, shards: int = SHARDS, seed: int = 0) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 within the shard) to every row.

    Shard sizes differ by one row at most.  The counts of a source in two shards differ by fewer rows than there
    are sources.  Null sources form a source of their own; null and repeated ids keep their rows, in an
    arbitrary order among equal ids.  An empty table stays empty.  Columns of ``rows`` keep their names, except
    that ``shard`` and ``slot`` are replaced; they should be few and narrow, since every row is shuffled twice.
    """
    total = rows.count()
    slices = math.isqrt(total) + 1  # as many slices as rows in each, so that neither grows large
    keyed = rows.select(
        F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("_row"),
        F.coalesce(F.xxhash64(F.col(id_col).cast("string")), F.lit(0)).alias("_id"),
        F.xxhash64(F.col(source_col).isNull(), F.col(source_col).cast("string")).alias("_stratum"))
    keyed = keyed.withColumn("_draw", _unit(F.xxhash64(F.lit(seed), F.col("_id"))))
    ranked = _ranked(keyed, ["_stratum"], "_draw", ["_draw", "_id"], slices, "_rank")
    sizes = keyed.groupBy("_stratum").agg(F.count(F.lit(1)).alias("_rows"))
    placed = ranked.join(sizes, "_stratum").withColumn("_fraction", (F.col("_rank") - 0.5) / F.col("_rows"))
    ordered = _ranked(placed, [], "_fraction", ["_fraction", "_stratum", "_id"], slices, "_place")
    place = F.col("_place") - 1
    shard = F.floor(place * shards / F.lit(max(total, 1)))
    first = F.ceil(F.col("_shard") * F.lit(total) / shards)
    return (ordered.select("_row", place.alias("_place"), shard.alias("_shard"))
            .select(*[F.col("_row")[c].alias(c) for c in rows.columns if c not in ("shard", "slot")], F.col("_shard").cast("int").alias("shard"),
                    (F.col("_place") - first).cast("long").alias("slot")))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's size, text checksum, shard and slot, for 16 shards of equal row counts."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = read_table(spark, folder, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    return interleave(rows, "doc_id", "source").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
