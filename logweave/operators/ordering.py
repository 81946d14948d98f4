"""Global positions and running totals over a sort order, without a single-task window.

A window with ``orderBy`` and no ``partitionBy`` moves every row into one task.
These helpers range-partition the rows instead, number or sum them inside each
partition, and add per-partition offsets from a table with one row per
partition (and group), which Spark broadcasts if its size allows.  Hot sort keys are split
across partitions when the caller adds a tiebreak column to the order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.session import checkpoint_root

LOCAL_BITS = 33  # monotonically_increasing_id keeps the row number in its low 33 bits


def _as_cols(cols: Sequence) -> list[Column]:
    return [c if isinstance(c, Column) else F.col(c) for c in cols]


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions") or 200)


def _join_offsets(ranged: DataFrame, offsets: DataFrame, keys: list[str]) -> DataFrame:
    renamed = offsets.select(*[F.col(c).alias(f"_o{c}") if c in keys else F.col(c)
                               for c in offsets.columns])
    cond = [F.col(k).eqNullSafe(F.col(f"_o{k}")) for k in keys]
    return ranged.join(renamed, cond, "inner").drop(*[f"_o{k}" for k in keys])


def with_position(df: DataFrame, order: Sequence, groups: Sequence[str] = (),
                  name: str = "idx", partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 0-based position of each row in ``order`` within its group.

    ``order`` should make rows unique (add a tiebreak column) when equal keys can be
    many, so that a hot key can span partitions.  The range-partitioned rows are
    checkpointed once, so both uses of them see the same partitioning.
    """
    group_cols = list(groups)
    checkpoint_root(df.sparkSession)
    n = _partitions(df, partitions)
    keys = [*_as_cols(group_cols), *_as_cols(order)]
    mid = F.monotonically_increasing_id()
    ranged = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_local", mid.bitwiseAND(F.lit((1 << LOCAL_BITS) - 1)))
        .checkpoint(eager=True)
    )
    stats = ranged.groupBy("_pid", *group_cols).agg(
        F.count(F.lit(1)).alias("_cnt"), F.min("_local").alias("_first"))
    before = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stats.select(
        "_pid", *group_cols, "_first",
        F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_offset"))
    joined = _join_offsets(ranged, offsets, ["_pid", *group_cols])
    return joined.withColumn(name, (F.col("_offset") + F.col("_local") - F.col("_first")).cast("bigint")) \
        .drop("_pid", "_local", "_first", "_offset")


def with_running_total(df: DataFrame, order: Sequence, weight: str, groups: Sequence[str] = (),
                       name: str = "before", partitions: int | None = None, kind: str = "bigint") -> DataFrame:
    """Add ``name``: the sum of ``weight`` over rows strictly earlier in ``order`` within the group, as type ``kind``.

    Rows should be unique in ``order`` (for example one row per distinct key with
    its count), so "strictly earlier" is well defined.
    """
    group_cols = list(groups)
    order_cols = _as_cols(order)
    checkpoint_root(df.sparkSession)
    n = _partitions(df, partitions)
    keys = [*_as_cols(group_cols), *order_cols]
    ranged = (
        df.repartitionByRange(n, *keys)
        .withColumn("_pid", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    local_before = Window.partitionBy("_pid", *group_cols).orderBy(*order_cols) \
        .rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.coalesce(F.sum(weight).over(local_before), F.lit(0)))
    totals = ranged.groupBy("_pid", *group_cols).agg(F.sum(weight).alias("_tot"))
    earlier = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pid", *group_cols,
                            F.coalesce(F.sum("_tot").over(earlier), F.lit(0)).alias("_offset"))
    joined = _join_offsets(local, offsets, ["_pid", *group_cols])
    return joined.withColumn(name, (F.col("_offset") + F.col("_local")).cast(kind)) \
        .drop("_pid", "_local", "_offset")


def with_last_before(df: DataFrame, order: Sequence[str], values: dict[str, Column], backwards: bool = False,
                     partitions: int | None = None) -> DataFrame:
    """Add, for each name in ``values``, the last non-null value among the rows strictly earlier in ``order``.

    This joins every row to the nearest earlier row that has the value, in a global order and without a join on
    it.  Rows are range-partitioned; each partition hands its last values on to the later ones through a table with
    one row per partition.  With ``backwards`` the order is reversed, so that values come from later rows.  Rows
    should be unique in ``order``.
    """
    checkpoint_root(df.sparkSession)
    ranged = (
        df.select("*", *[value.alias(f"_v{name}") for name, value in values.items()])
        .repartitionByRange(_partitions(df, partitions), *order)
        .withColumn("_pid", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    keys = [F.desc(c) if backwards else F.asc(c) for c in order]
    pid = F.desc("_pid") if backwards else F.asc("_pid")
    latest = F.min_by if backwards else F.max_by
    tails = ranged.groupBy("_pid").agg(*[
        latest(f"_v{name}", F.when(F.col(f"_v{name}").isNotNull(), F.struct(*order))).alias(f"_t{name}") for name in values])
    before = Window.orderBy(pid).rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    carried = tails.select("_pid", *[F.last(f"_t{name}", ignorenulls=True).over(before).alias(f"_c{name}") for name in values])
    local = Window.partitionBy("_pid").orderBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    found = ranged.select("*", *[F.last(f"_v{name}", ignorenulls=True).over(local).alias(f"_l{name}") for name in values])
    return _join_offsets(found, carried, ["_pid"]).select(
        *df.columns, *[F.coalesce(f"_l{name}", f"_c{name}").alias(name) for name in values])


def rank_by_key(df: DataFrame, key: str, name: str = "rank", nulls_first: bool = True) -> DataFrame:
    """Add ``name`` = 1 + number of rows whose ``key`` sorts strictly before the row's key.

    Equal keys share a rank.  Counting happens per distinct key (partially
    aggregated before the shuffle, so a hot key costs nothing extra), ranks are a
    running total over the distinct keys, and they are joined back on the key.
    """
    order = F.col(key).asc_nulls_first() if nulls_first else F.col(key).asc_nulls_last()
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    ranks = with_running_total(counts, [order], "_n", name="_before") \
        .select(F.col(key).alias("_rk"), (F.col("_before") + 1).alias(name))
    return df.join(ranks, df[key].eqNullSafe(ranks["_rk"]), "inner").drop("_rk")
