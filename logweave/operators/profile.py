"""Column statistics of a table, of its partitions, and roll-ups of partition statistics.

One statistics row per column (and partition): rows, nulls, exact distinct
non-null values, minimum and maximum as text, and total and largest length of
strings.  Everything except the distinct counts comes from one aggregation pass;
each distinct count is its own aggregation over one column, so only that
column's values are shuffled (partially de-duplicated first).

Partition profiles also keep a HyperLogLog sketch per column, so whole-table
statistics can be rolled up later without reading the rows again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logweave.functions.timefmt import micros_text

SKETCH_LG_K = 14  # relative standard error about 0.8%
INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
FRACTIONAL = (T.FloatType, T.DoubleType, T.DecimalType)


def _text(value: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return micros_text(value) if isinstance(dtype, T.TimestampType) else \
            F.date_format(value, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return value.cast("string")


def _columns(df: DataFrame, cols) -> list[T.StructField]:
    fields = {f.name: f for f in df.schema.fields}
    chosen = list(cols) if cols else [f.name for f in df.schema.fields]
    unknown = [c for c in chosen if c not in fields]
    if unknown:
        raise ValueError(f"unknown column(s): {', '.join(unknown)}")
    return [fields[c] for c in chosen]


def profile(df: DataFrame, cols=None, groups=(), sketches: bool = False, exact_distinct: bool = True) -> DataFrame:
    """Statistics per column (and group): ``(*groups, column_name, row_count, null_count,
    distinct_count, min_value, max_value, total_length, max_length[, min_int, max_int, min_real, max_real, sketch])``.

    Without ``exact_distinct`` the table is read once and ``distinct_count`` is left out.
    """
    fields = _columns(df, cols)
    group_cols = list(groups)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        c = F.col(f.name)
        aggs += [F.count(c).alias(f"_nn{i}"), F.min(c).alias(f"_min{i}"), F.max(c).alias(f"_max{i}")]
        if isinstance(f.dataType, T.StringType):
            aggs += [F.sum(F.length(c)).cast("bigint").alias(f"_tl{i}"), F.max(F.length(c)).cast("bigint").alias(f"_ml{i}")]
        if sketches:
            aggs.append(F.hll_sketch_agg(c.cast("string"), SKETCH_LG_K).alias(f"_sk{i}"))
    wide = df.groupBy(*group_cols).agg(*aggs)
    structs = []
    for i, f in enumerate(fields):
        is_str = isinstance(f.dataType, T.StringType)
        is_int, is_real = isinstance(f.dataType, INTEGRAL), isinstance(f.dataType, FRACTIONAL)
        parts = [
            F.lit(f.name).alias("column_name"),
            F.col("_rows").alias("row_count"),
            (F.col("_rows") - F.col(f"_nn{i}")).alias("null_count"),
            _text(F.col(f"_min{i}"), f.dataType).alias("min_value"),
            _text(F.col(f"_max{i}"), f.dataType).alias("max_value"),
            (F.col(f"_tl{i}") if is_str else F.lit(None).cast("bigint")).alias("total_length"),
            (F.col(f"_ml{i}") if is_str else F.lit(None).cast("bigint")).alias("max_length"),
        ]
        if sketches:
            parts += [
                (F.col(f"_min{i}").cast("bigint") if is_int else F.lit(None).cast("bigint")).alias("min_int"),
                (F.col(f"_max{i}").cast("bigint") if is_int else F.lit(None).cast("bigint")).alias("max_int"),
                (F.col(f"_min{i}").cast("double") if is_real else F.lit(None).cast("double")).alias("min_real"),
                (F.col(f"_max{i}").cast("double") if is_real else F.lit(None).cast("double")).alias("max_real"),
                F.col(f"_sk{i}").alias("sketch"),
            ]
        structs.append(F.struct(*parts))
    long = wide.select(*group_cols, F.inline(F.array(*structs)))
    if not exact_distinct:
        return long
    distinct = reduce(DataFrame.unionByName, [
        df.groupBy(*group_cols).agg(F.count_distinct(F.col(f.name)).alias("distinct_count"))
        .withColumn("column_name", F.lit(f.name))
        for f in fields
    ])
    keys = [*group_cols, "column_name"]  # group values can be null
    named = distinct.select(*[F.col(k).alias(f"_d{i}") for i, k in enumerate(keys)], "distinct_count")
    matching = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_d{i}")) for i, k in enumerate(keys)])
    out = long.join(named, matching, "left") \
        .withColumn("distinct_count", F.coalesce("distinct_count", F.lit(0)).cast("bigint"))
    order = [*group_cols, "column_name", "row_count", "null_count", "distinct_count", "min_value", "max_value",
             "total_length", "max_length"]
    if sketches:
        order += ["min_int", "max_int", "min_real", "max_real", "sketch"]
    return out.select(*order)


def combine_profiles(profiles: DataFrame, keys=()) -> DataFrame:
    """Merge stored statistics (with sketches) per column and ``keys``; the result can be merged again.

    Sums for counts and lengths, extremes for minimum, maximum and longest length, and a union of the
    distinct-value sketches.  Extremes of numbers are compared as numbers, other values as their text, whose
    order matches (timestamps are zero-padded, strings compare by UTF-8 bytes).
    """
    return profiles.groupBy(*keys, "column_name").agg(
        F.sum("row_count").cast("bigint").alias("row_count"),
        F.sum("null_count").cast("bigint").alias("null_count"),
        F.coalesce(F.min("min_int").cast("string"), F.min_by("min_value", "min_real"), F.min("min_value")).alias("min_value"),
        F.coalesce(F.max("max_int").cast("string"), F.max_by("max_value", "max_real"), F.max("max_value")).alias("max_value"),
        F.sum("total_length").cast("bigint").alias("total_length"),
        F.max("max_length").cast("bigint").alias("max_length"),
        F.min("min_int").alias("min_int"), F.max("max_int").alias("max_int"),
        F.min("min_real").alias("min_real"), F.max("max_real").alias("max_real"),
        F.hll_union_agg("sketch", True).alias("sketch"),
    )


def merge_profiles(partition_profile: DataFrame) -> DataFrame:
    """Roll partition statistics (with sketches) up to whole-table statistics per column, with a ``distinct_estimate``."""
    return with_estimate(combine_profiles(partition_profile))


def with_estimate(profiles: DataFrame, keys=()) -> DataFrame:
    """Stored statistics with the number of distinct values that their sketches estimate."""
    return profiles.select(*keys, "column_name", "row_count", "null_count",
                           F.hll_sketch_estimate("sketch").cast("double").alias("distinct_estimate"),
                           "min_value", "max_value", "total_length", "max_length")
