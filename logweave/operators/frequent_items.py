"""Frequent items in bounded memory, with guaranteed bounds on how often each occurs.

A summary tracks a fixed number of items per group, however many different ones there are.  It misses no frequent
item and counts none too low; the most it can count too high is known.  Stored summaries of groups combine into
the summary of all their items.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Items a summary tracks: counts are then too high by at most 0.0054% of all occurrences.
TRACKED = 49_152


def count_error(tracked: int) -> float:
    """Share of all occurrences that a summary of ``tracked`` items can count too high."""
    return 3.5 * 0.75 / tracked


def summarise(items: DataFrame, item: str, groups: Sequence[str], tracked: int = TRACKED) -> DataFrame:
    """One summary per group of the rows' non-null items: ``(*groups, n, summary)``."""
    return items.where(F.col(item).isNotNull()).groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n"), F.expr(f"approx_top_k_accumulate(`{item}`, {tracked})").alias("summary"))


def combine_summaries(summaries: DataFrame, groups: Sequence[str] = (), tracked: int = TRACKED) -> DataFrame:
    """Roll summaries up to larger groups, or to a single one; without summaries there is none."""
    return summaries.groupBy(*groups, F.lit(0).alias("_all")).agg(  # a group of its own, so that no rows give no summary
        F.sum("n").alias("n"), F.expr(f"approx_top_k_combine(summary, {tracked})").alias("summary")).drop("_all")


def frequent_items(summaries: DataFrame, share: float, name: str = "item", tracked: int = TRACKED) -> DataFrame:
    """Items that make up at least ``share`` of their group: ``(*groups, name, lower_count, upper_count)``.

    None is missing; an item slightly below the share, by no more than :func:`count_error`, can be listed too.
    """
    error = count_error(tracked)
    if share <= 2 * error:
        raise ValueError("too few items are tracked for this share")
    groups = [c for c in summaries.columns if c not in ("n", "summary")]
    most = int(1 / (share - error)) + 1  # no more items can reach the share
    found = summaries.select(*groups, "n", F.inline(F.expr(f"approx_top_k_estimate(summary, {most})")))
    lower = F.greatest(F.col("count") - F.floor(F.col("n") * error), F.lit(1)).cast("bigint")
    return found.where(F.col("count") >= F.col("n") * share).select(
        *groups, F.col("item").alias(name), lower.alias("lower_count"), F.col("count").alias("upper_count"))
