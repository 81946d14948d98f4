"""Quantiles of numeric columns from mergeable sketches that are stored per partition.

A KLL sketch keeps a sample of a column's values whose ranks are accurate within a small error, in memory that
hardly grows with the number of rows.  Sketches of partitions merge into the sketch of all their rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Size of a sketch: ranks are wrong by about 0.1 percentage points, also after merging.
SKETCH_K = 4096


def quantile_sketches(df: DataFrame, columns: Sequence[str], groups: Sequence[str] = ()) -> DataFrame:
    """One sketch per group and whole-number column: ``(*groups, column_name, sketch)``, in one pass over the rows."""
    wide = df.groupBy(*groups).agg(*[F.kll_sketch_agg_bigint(F.col(c).cast("bigint"), SKETCH_K).alias(f"_{i}")
                                     for i, c in enumerate(columns)])
    return wide.select(*groups, F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_{i}").alias("sketch")) for i, c in enumerate(columns)])))


def merge_sketches(sketches: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Roll stored sketches up to larger groups, or to one sketch per column."""
    return sketches.groupBy(*groups, "column_name").agg(F.kll_merge_agg_bigint("sketch", SKETCH_K).alias("sketch"))


def sketch_quantiles(sketches: DataFrame, percents: Sequence[int]) -> DataFrame:
    """The value at each per cent of the ranks, one row per sketch and per cent; columns with only nulls have none."""
    rest = [c for c in sketches.columns if c != "sketch"]
    ranks = F.array(*[F.lit(p / 100) for p in percents])
    filled = sketches.where(F.kll_sketch_get_n_bigint("sketch") > 0)
    found = filled.select(*rest, F.posexplode(F.kll_sketch_get_quantile_bigint("sketch", ranks)).alias("_at", "value"))
    return found.select(*rest, F.element_at(F.array(*map(F.lit, percents)), F.col("_at") + 1).alias("percent"), "value")
