"""Column statistics of any range of days, put together from a few stored statistics.

Day statistics are merged ahead into blocks of 1, 2, 4, 8... days that begin at multiples of their length.  Any
range of n days is covered by at most about 2 * log2(n) such blocks that don't overlap, so answering a range
neither reads the rows again nor merges every day in it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.operators.profile import combine_profiles, with_estimate

LEVELS = 10  # the longest blocks hold 512 days


def day_number(date: Column) -> Column:
    return F.unix_date(date).cast("bigint")


def day_blocks(day_profiles: DataFrame, date_col: str, levels: int = LEVELS) -> DataFrame:
    """Merge day statistics (with sketches) into blocks: ``level``, ``block`` and the statistics per column.

    Block ``b`` of a level holds the days from ``b * 2**level`` (counted from 1970-01-01) on.  Days without
    statistics add nothing.
    """
    placed = day_profiles.select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(levels - 1))).alias("level")).withColumn(
        "block", F.floor(day_number(F.col(date_col)) / F.pow(F.lit(2), F.col("level"))))
    return combine_profiles(placed, ["level", "block"])


def covering_blocks(first: Column, end: Column, levels: int = LEVELS) -> Column:
    """The blocks that make up the days from ``first`` until before ``end`` (day numbers), without overlap.

    Within a level, the whole blocks of the range run from ``low`` to before ``high``.  The outer ones have no
    partner inside the range and are taken; the others belong to whole blocks of the next level.
    """
    def entry(level: int, block: Column) -> Column:
        return F.struct(F.lit(level).alias("level"), block.alias("block"))

    taken = []
    for level in range(levels):
        low, high = F.ceil(first / 2**level), F.floor(end / 2**level)
        if level == levels - 1:
            inner = F.when(low < high, F.sequence(low, high - 1))
            taken.append(F.transform(inner, lambda block: entry(levels - 1, block)))
            continue
        taken += [F.when((low < high) & (F.pmod(low, F.lit(2)) == 1), F.array(entry(level, low))),
                  F.when((low < high) & (F.pmod(high, F.lit(2)) == 1), F.array(entry(level, high - 1)))]
    none = F.array().cast("array<struct<level:int,block:bigint>>")
    return F.flatten(F.array(*[F.coalesce(blocks, none) for blocks in taken]))


def range_profiles(blocks: DataFrame, ranges: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Statistics of every range and column from stored blocks: ``key``, ``column_name`` and the statistics.

    ``ranges`` holds a unique ``key`` and the day numbers ``first_day`` and ``end_day`` (not included).  A range
    without rows has counts and estimates of 0 and nulls otherwise.
    """
    covered = ranges.select(key, F.inline(covering_blocks(F.col("first_day"), F.col("end_day"))))
    merged = with_estimate(combine_profiles(covered.join(blocks, ["level", "block"]), [key]), [key])
    wanted = ranges.select(key, F.explode(F.array(*map(F.lit, columns))).alias("column_name"))
    return wanted.join(merged, [key, "column_name"], "left").fillna(
        0, ["row_count", "null_count", "distinct_estimate"])
