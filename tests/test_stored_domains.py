"""Updates of stored domains against full rebuilds, and frequent items against exact counts."""

import datetime as dt
import random
import re
from collections import Counter

import pytest

from logweave.operators import frequent_items as frequent
from logweave.plans import text


def numbered(words):
    """``(name, word, copies, idx)`` of a domain built from scratch."""
    out = []
    for name in {n for n, _ in words}:
        ordered = sorted((w for n, w in words if n == name), key=str.encode)
        out += [(name, w, c, ordered.index(w)) for w, c in Counter(ordered).items()]
    return sorted(out)


@pytest.mark.parametrize("tracked", [96, 384])
def test_counts_stay_within_their_bounds_when_few_items_are_tracked(spark, tracked):
    draw = random.Random(8)
    rows = [(i % 3, f"often{draw.randint(1, 4)}" if draw.random() < 0.5 else f"rare{draw.randint(1, 9000)}") for i in range(12_000)]
    items = spark.createDataFrame([*rows, (0, None)], "part int, item string").repartition(5)
    days = frequent.summarise(items, "item", ["part"], tracked)
    for summaries, groups in ((days, {0, 1, 2}), (frequent.combine_summaries(days, tracked=tracked), {None})):
        found = [r.asDict() for r in frequent.frequent_items(summaries, 0.08, tracked=tracked).collect()]
        for group in groups:
            counts = Counter(item for part, item in rows if group in (part, None))
            bounds = {r["item"]: (r["lower_count"], r["upper_count"]) for r in found if r.get("part") == group}
            n = counts.total()
            assert {i for i, c in counts.items() if c >= 0.08 * n} <= set(bounds)
            for item, (low, high) in bounds.items():
                assert low <= counts[item] <= high <= low + frequent.count_error(tracked) * n
    assert frequent.frequent_items(frequent.combine_summaries(days.limit(0), tracked=tracked), 0.08, tracked=tracked).count() == 0


def test_frequent_words_of_days_and_corpus(spark, odd_dir):
    counts = {None: Counter()}
    for r in spark.read.parquet(f"{odd_dir}/text_files.parquet").collect():
        words = re.findall(r"[^ \t\n\r\f]+", r.body)
        day = r.modified_at.date() if isinstance(r.modified_at, dt.datetime) else None
        counts.setdefault(day, Counter()).update(words)
        counts[None].update(words)
    found = {}
    for r in text.frequent_words_by_day(spark, odd_dir).collect():
        assert r.lower_count <= counts[r.day][r.word] <= r.upper_count
        assert r.upper_count - r.lower_count <= 0.0001 * counts[r.day].total()
        found.setdefault(r.day, set()).add(r.word)
    for day, words in counts.items():
        n = words.total()
        assert {w for w, c in words.items() if c >= 0.001 * n} <= found.get(day, set())
        assert all(words[w] >= 0.0009 * n for w in found.get(day, ()))
