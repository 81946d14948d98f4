"""Slices, nearest entries, weighted draws and keypad neighbours against brute-force versions."""

import random
import re
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql import functions as F

from logweave.operators.domain_search import nearest_entries, slice_requests
from logweave.operators.expand import KEYPAD, codes_near_words
from logweave.operators.ordering import with_last_before
from logweave.operators.weighted_draws import alias_table, draw_weighted
from logweave.plans import accesslog


def made_up_texts(count: int, seed: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choice("abcé𝄞Z") for _ in range(draw.randint(0, 4))) for _ in range(count)]


def by_bytes(texts):
    return sorted(texts, key=str.encode)


@pytest.mark.parametrize("partitions", [1, 7])
def test_last_value_is_carried_over_partitions(spark, partitions):
    rows = [(i, i if i % 13 == 5 else None) for i in range(100)]
    table = spark.createDataFrame(rows, "at int, mark int")
    for backwards in (False, True):
        found = with_last_before(table, ["at"], {"last": F.col("mark")}, backwards, partitions).collect()
        for r in found:
            marks = [m for i, m in rows if m is not None and (i > r.at if backwards else i < r.at)]
            assert r["last"] == ((min if backwards else max)(marks) if marks else None)
        assert len(found) == 100


def test_nearest_entries_match_brute_force(spark):
    words, entries = made_up_texts(300, 1), made_up_texts(60, 2)
    ordered = by_bytes(set(entries))
    keys = [e.encode() for e in ordered]
    found = nearest_entries(spark.createDataFrame([(w,) for w in [*words, None]], "word string"),
                            spark.createDataFrame([(w,) for w in [*entries, None]], "word string")).collect()
    assert len(found) == len(set(words))
    for r in found:
        low, high = bisect_left(keys, r.word.encode()), bisect_right(keys, r.word.encode())
        assert tuple(r)[1:] == (high > low, ordered[low - 1] if low else None, ordered[high] if high < len(ordered) else None)
    nothing = spark.createDataFrame([], "word string")
    assert nearest_entries(nothing, nothing).count() == 0
    assert [tuple(r) for r in nearest_entries(spark.createDataFrame([("a",)], "word string"), nothing).collect()] == [
        ("a", False, None, None)]


def test_slices_match_brute_force(spark):
    entries = by_bytes(made_up_texts(200, 3))
    bounds = made_up_texts(80, 4)
    requests = [(i, low, high, i % 4) for i, (low, high) in enumerate(zip(bounds[::2], bounds[1::2], strict=True))]
    requests += [(100, "a", "a", 1), (101, "b", "a", 1), (102, None, "b", 1), (103, "", "\U0010ffff", 3)]
    domain = spark.createDataFrame([(i, w, w) for i, w in enumerate(entries)], "idx long, word string, sort_word string")
    found = slice_requests(domain, spark.createDataFrame(requests, "id int, lower_bound string, upper_bound string, step int")).collect()
    assert len(found) == len(requests)
    for r in found:
        low, high = r.lower_bound, r.upper_bound
        kept = [] if low is None else [(i, w) for i, w in enumerate(entries)
                                       if low.encode() <= w.encode() <= high.encode()][::max(r.step, 1)]
        assert (r.size, r.start_idx, r.first_word, r.last_word) == (
            (len(kept), kept[0][0], kept[0][1], kept[-1][1]) if kept else (0, None, None, None))


@pytest.mark.parametrize("weights", [
    [1], [5, 5, 5], [1, 1, 1, 1, 96], [90, 1, 1, 80, 3, 3, 70], [7, 1, 9, 2, 2, 30, 4, 4, 4, 17, 1, 1],
    [random.Random(s).randint(1, 60) ** (1 + s % 3) for s in range(150)]])
def test_alias_table_holds_every_weight_exactly(spark, weights):
    table, words, total = alias_table(spark.createDataFrame([(f"w{i}", n) for i, n in enumerate(weights)], "word string, n long"))
    share = Counter()
    rows = table.collect()
    for r in rows:
        assert 0 <= r.threshold <= total and (r.alias is not None or r.threshold == total)
        share[r.word] += r.threshold
        share[r.alias] += total - r.threshold
    assert sorted(r.bucket for r in rows) == list(range(words)) and total == sum(weights)
    assert +share == {f"w{i}": n * words for i, n in enumerate(weights)}


def test_weighted_draws_repeat_and_follow_the_weights(spark):
    weights = {"often": 700, "now and then": 250, "seldom": 49, "hardly": 1}
    table, words, total = alias_table(spark.createDataFrame(list(weights.items()), "word string, n long"))
    ids = spark.range(20_000).union(spark.range(50))
    found = draw_weighted(ids, "id", table, words, total, 42, "word").collect()
    assert len(found) == 20_050 and len(set(map(tuple, found))) == 20_000
    drawn = Counter(dict(map(tuple, found)).values())
    assert all(abs(drawn[w] - 20 * n) <= 6 * (20 * n) ** 0.5 + 6 for w, n in weights.items())
    again = draw_weighted(ids.repartition(7), "id", table, words, total, 42, "word").collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, found))
    with pytest.raises(ValueError, match="empty"):
        alias_table(spark.createDataFrame([], "word string, n long"))


def test_records_draw_corpus_words_by_frequency(spark, odd_dir):
    counts = Counter(w for r in spark.read.parquet(f"{odd_dir}/text_files.parquet").collect()
                     for w in re.findall(r"[^ \t\n\r\f]+", r.body))
    found = accesslog.random_word_by_frequency(spark, odd_dir).collect()
    records = Counter(r.rec_id for r in spark.read.parquet(f"{odd_dir}/access_records.parquet").select("rec_id").collect())
    assert Counter(r.rec_id for r in found) == records
    drawn = dict(map(tuple, found))
    assert len(set(map(tuple, found))) == len(drawn)
    times, scale = Counter(drawn.values()), len(drawn) / sum(counts.values())
    assert set(times) <= set(counts)
    assert all(abs(times[w] - n * scale) <= 6 * (n * scale) ** 0.5 + 6 for w, n in counts.items())


def one_edit_at_most(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) <= 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_near_keypad_words_match_brute_force(spark):
    draw = random.Random(6)
    words = ["".join(draw.choice("abdgjz") for _ in range(draw.randint(1, 5))) for _ in range(120)] + ["", "Abc", "it's", "é"]
    codes = ["".join(draw.choice("2345-9") for _ in range(draw.randint(0, 6))) for _ in range(80)] + [None, "", "22", "22"]
    digits = {c: d for d, letters in KEYPAD.items() for c in letters}
    expected = []
    for i, code in enumerate(codes):
        for word in {w for w in words if w and set(w) <= set(digits)}:
            spelled = "".join(digits[c] for c in word)
            if code is not None and one_edit_at_most(code, spelled):
                expected.append((i, code, word, int(code != spelled)))
    found = codes_near_words(spark.createDataFrame(list(enumerate(codes)), "code_id int, code string"),
                             spark.createDataFrame([(w,) for w in words], "word string"))
    assert sorted(map(tuple, found.collect())) == sorted(expected)
