"""Searching an ordered word domain with many questions at once: slices between bounds, and nearest entries.

Questions and entries are put into one global order, where each question stands beside its answers.  Neither
operator compares every question with every entry, nor sends the domain to every task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.operators.ordering import with_last_before, with_running_total

BEFORE_EQUALS, ENTRY, AFTER_EQUALS = 0, 1, 2


def slice_requests(domain: DataFrame, requests: DataFrame) -> DataFrame:
    """Answer every request for the entries from ``lower_bound`` to ``upper_bound``, both included, by ``step``.

    ``domain`` holds ``idx``, ``word`` and ``sort_word``.  The requests get ``size`` (entries kept), ``start_idx``
    (number of the first one), ``first_word`` and ``last_word``; an empty slice has size 0 and nulls.  Bounds are
    compared with ``sort_word``.  A step below 1 is taken as 1.
    """
    counts = domain.groupBy(F.col("sort_word").alias("text")).agg(F.count(F.lit(1)).alias("n")) \
        .withColumn("side", F.lit(ENTRY))
    asked = requests.select(F.inline(F.array(
        F.struct(F.col("lower_bound").alias("text"), F.lit(BEFORE_EQUALS).alias("side")),
        F.struct(F.col("upper_bound").alias("text"), F.lit(AFTER_EQUALS).alias("side"))))).distinct()
    # the number of entries before a bound is the number of the first entry behind it
    placed = with_running_total(counts.unionByName(asked.withColumn("n", F.lit(0).cast("bigint"))), ["text", "side"], "n", name="at")
    places = placed.where(F.col("side") != ENTRY).select("text", "side", "at")

    def bound(side: int, name: str, place: str) -> DataFrame:
        return places.where(F.col("side") == side).select(F.col("text").alias(name), F.col("at").alias(place))

    step = F.greatest(F.col("step"), F.lit(1))
    matches = F.greatest(F.col("_end") - F.col("_start"), F.lit(0))
    sized = (requests.join(bound(BEFORE_EQUALS, "lower_bound", "_start"), "lower_bound", "left")
             .join(bound(AFTER_EQUALS, "upper_bound", "_end"), "upper_bound", "left")
             .withColumn("size", F.coalesce(F.ceil(matches / step), F.lit(0)).cast("bigint"))
             .withColumn("start_idx", F.when(F.col("size") > 0, F.col("_start")))
             .withColumn("_last", F.col("start_idx") + (F.col("size") - 1) * step))
    first = domain.select(F.col("idx").alias("start_idx"), F.col("word").alias("first_word"))
    last = domain.select(F.col("idx").alias("_last"), F.col("word").alias("last_word"))
    return (sized.join(first, "start_idx", "left").join(last, "_last", "left")
            .select(*requests.columns, "size", "start_idx", "first_word", "last_word"))


def nearest_entries(words: DataFrame, entries: DataFrame) -> DataFrame:
    """Place every distinct ``word`` among the ``entries`` (also a column ``word``) by UTF-8 bytes.

    Returns ``word``, ``listed`` (whether it is an entry), ``before_word`` (the largest smaller entry) and
    ``after_word`` (the smallest larger one), null where there is none.  Nulls on either side are ignored.
    """
    both = words.select("word", F.lit(True).alias("asked"), F.lit(False).alias("listed")).union(
        entries.select("word", F.lit(False), F.lit(True)))
    distinct = both.where("word is not null").groupBy("word").agg(F.max("asked").alias("asked"), F.max("listed").alias("listed"))
    entry = F.when(F.col("listed"), F.col("word"))
    placed = with_last_before(distinct, ["word"], {"before_word": entry})
    placed = with_last_before(placed, ["word"], {"after_word": entry}, backwards=True)
    return placed.where("asked").select("word", "listed", "before_word", "after_word")
