from itertools import combinations as py_combinations

import pytest

from logweave.operators.expand import codes_spelling_words, combinations, expand_codes, pair_counts, rejected_codes


def test_combinations_are_true_subsets(spark):
    rows = [(1, i) for i in range(5)] + [(1, 2), (1, None), (2, 7), (3, 1), (3, 9)]
    df = spark.createDataFrame(rows, "g BIGINT, item BIGINT")
    got = sorted(tuple(r) for r in combinations(df, "g", "item", 3).collect())
    assert got == [(1, *c) for c in py_combinations(range(5), 3)]
    pairs = sorted(tuple(r) for r in combinations(df, "g", "item", 2).collect())
    assert pairs == [(1, *c) for c in py_combinations(range(5), 2)] + [(3, 1, 9)]


def test_pair_counts_count_baskets_once(spark):
    rows = [(1, 1), (1, 2), (1, 2), (2, 1), (2, 2), (3, 1)]
    df = spark.createDataFrame(rows, "g BIGINT, item BIGINT")
    assert [tuple(r) for r in pair_counts(df, "g", "item").collect()] == [(1, 2, 2)]


def test_keypad_expansion(spark):
    df = spark.createDataFrame([(1, "23"), (2, ""), (3, "79"), (4, "1"), (5, None), (6, " 2")],
                               "code_id BIGINT, code STRING")
    rows = expand_codes(df).collect()
    by_code = {}
    for r in rows:
        by_code.setdefault(r["code_id"], []).append((r["pos"], r["spelling"]))
    assert [s for _, s in sorted(by_code[1])] == ["ad", "bd", "cd", "ae", "be", "ce", "af", "bf", "cf"]
    assert by_code[2] == [(0, "")]
    assert len(by_code[3]) == 16 and len({s for _, s in by_code[3]}) == 16
    assert set(by_code) == {1, 2, 3}
    assert {r["code_id"] for r in rejected_codes(df).collect()} == {4, 6}


def test_keypad_words_match_brute_force(spark):
    codes = spark.createDataFrame([(1, "4663"), (2, "23"), (3, "")], "code_id BIGINT, code STRING")
    words = spark.createDataFrame([("good",), ("home",), ("gone",), ("be",), ("ad",), ("Good",)], "word STRING")
    got = {(r["code_id"], r["word"]) for r in codes_spelling_words(codes, words).collect()}
    assert got == {(1, "good"), (1, "home"), (1, "gone"), (2, "ad"), (2, "be")}


@pytest.mark.parametrize("k", [1, 2, 4])
def test_combination_counts(spark, k):
    from math import comb
    df = spark.createDataFrame([(1, i) for i in range(7)], "g BIGINT, item BIGINT")
    assert combinations(df, "g", "item", k).count() == comb(7, k)
