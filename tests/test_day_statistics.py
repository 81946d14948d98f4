"""Statistics of ranges of days and quantiles, against the rows themselves."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from logweave.operators.day_ranges import covering_blocks


@pytest.mark.parametrize("levels", [1, 3, 6])
def test_blocks_cover_each_day_of_a_range_once(spark, levels):
    ranges = [(first, first + days) for first in range(-9, 24) for days in (0, 1, 2, 7, 28, 40)]
    table = spark.createDataFrame(ranges, "first long, end long")
    for first, end, blocks in table.select("*", covering_blocks(F.col("first"), F.col("end"), levels)).collect():
        days = sorted(d for level, block in blocks for d in range(block << level, (block + 1) << level))
        assert days == list(range(first, end))
        assert levels < 6 or len(blocks) <= 10


def records_by_day(spark, folder):
    days = {}
    for row in spark.read.parquet(f"{folder}/access_records.parquet").collect():
        days.setdefault(row.ts.astimezone(dt.UTC).date() if row.ts.tzinfo else row.ts.date(), []).append(row)
    return days


def as_text(value):
    return value.strftime("%Y-%m-%d %H:%M:%S.%f") if isinstance(value, dt.datetime) else str(value)
