"""Spelling variants, nearest neighbours and hard negatives against brute-force versions on made-up rows."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from logweave.llm import negatives, neighbours, spelling

VECTORS = "vec_id long, embedding array<float>, label int, score string, id string, vector string"
NAN, INF = float("nan"), float("inf")


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def variants(counts: dict[str, int]) -> dict[str, tuple]:
    near = {a: [b for b in counts if one_edit_apart(a, b)] for a in counts}
    form = {}
    for word in counts:
        best = min(near[word], key=lambda w: (-counts[w], w), default=None)
        form[word] = best if best and counts[best] >= 10 * counts[word] else None
    out = {}
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        out[word] = (form[word], root, counts[word], len(near[word]), counts.get(form[word]))
    return out


def made_up_words() -> Counter:
    """Families of made-up words with misspellings, repeated letters, accents and a chain of ever rarer forms."""
    draw = random.Random(11)
    words = Counter({"caterpillar": 2500, "caterpilar": 240, "catepilar": 21, "atepilar": 2, "aaaaaaaa": 40, "aaaaaaaaa": 3,
                     "aaaabaaa": 2, "abababab": 30, "babababa": 2, "ababababa": 3, "éclairés": 25, "éclairês": 2, "seventy": 2})
    for _ in range(25):
        base = "".join(draw.choice("abcdeÿ") for _ in range(draw.randint(7, 12)))
        words[base] += draw.choice([2, 30])
        for _ in range(4):
            at = draw.randrange(len(base))
            words[base[:at] + draw.choice(["", "a", "b", base[at] + "c"]) + base[at + 1:]] += 2
    return Counter({w: n for w, n in words.items() if len(w) >= 7})


def test_spelling_variants_match_brute_force(spark):
    words = made_up_words()
    texts = [" ".join([w] * n) for w, n in words.items()] + [None, "", "short words 1234567", "Onlyonce", "CATERPILLAR,caterpillar"]
    words["caterpillar"] += 2
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, word string, n int")
    found = {r.word: tuple(r)[1:] for r in spelling.spelling_variants(docs).select("word", "form", "root", "n", "n_near", "form_n").collect()}
    assert found == variants(words)
    assert found["atepilar"][:2] == ("catepilar", "caterpillar")
    assert spelling.spelling_variants(docs.limit(0)).count() == 0


def test_pivots_are_the_rarest_disjoint_pair():
    assert spelling.pivots([(1, "ab", 3), (2, "bc", 4), (9, "xy", 8)]) == [(1, "ab", 3), (9, "xy", 8)]
    assert spelling.pivots([(1, "aa", 0), (1, "aa", 1), (1, "aa", 2)]) == [(1, "aa", 0), (1, "aa", 2)]


def made_up_vectors(count: int = 400, width: int = 24) -> list[tuple]:
    """Clusters, copies and near copies, with rows that cannot be compared; extra columns have common names."""
    draw = np.random.default_rng(3)
    centres = draw.standard_normal((12, width))
    rows = [(i, (centres[i % 12] + 0.6 * draw.standard_normal(width)).astype(np.float32).tolist(), i % 3) for i in range(count)]
    copy = rows[5][1]
    rows += [(count + i, copy, i % 2) for i in range(60)]  # more copies than neighbours are asked for
    rows += [(1000, None, 1), (1010, [], 1), (1020, [0.0] * width, 1), (1030, [NAN] + [1.0] * (width - 1), 0),
             (1040, [INF] * width, 0), (1050, [None] + [1.0] * (width - 1), 1), (None, copy, 1),
             (1060, [1.0, 2.0], 0), (1070, [1.0, 2.5], 0), (1080, [0.5, 2.0], 1), (1090, copy, None)]
    return [(*r, "extra", "extra", "extra") for r in rows] + [(10, rows[10][1], rows[10][2], "again", "again", "again")]


def comparable(rows: list[tuple]) -> dict[int, np.ndarray]:
    return {r[0]: np.array(r[1], float) for r in rows
            if r[0] is not None and r[1] and None not in r[1] and np.isfinite(r[1]).all() and np.any(r[1])}


def test_nearest_neighbours_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 40)  # lists then consist of several blocks
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 8)
    rows = made_up_vectors()
    vectors = comparable(rows)
    table = spark.createDataFrame(rows, VECTORS)
    found: dict[int, list] = {}
    for r in neighbours.nearest_neighbours(table, F.col("vec_id") % 5 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.score, r.vec_id))
        assert r.rank == len(found[r.query_id])
    asked = [i for i in vectors if i % 5 == 0]
    hits = total = 0
    for query in asked:
        true = sorted((float(np.sqrt(((v - vectors[query])**2).sum())), i) for i, v in vectors.items()
                      if i != query and len(v) == len(vectors[query]))
        got = found.pop(query, [])
        assert got == sorted(got) and len(got) == min(10, len(true))
        for score, other in got:
            assert score == pytest.approx(dict((i, s) for s, i in true)[other], rel=1e-12)
        hits += len({i for _, i in got} & {i for _, i in true[:10]})
        total += min(10, len(true))
    assert not found and hits >= 0.93 * total
    assert neighbours.nearest_neighbours(table.limit(0), F.lit(True)).count() == 0


def test_equal_vectors_are_ranked_by_id(spark):
    rows = [(i, [1.0, 1.0], 0, "", "", "") for i in range(30, 0, -1)]
    found = neighbours.nearest_neighbours(spark.createDataFrame(rows, VECTORS), F.col("vec_id") == 4).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in found] == [(i, 0.0) for i in (1, 2, 3, 5, 6, 7, 8, 9, 10, 11)]


def negatives_of(rows: list[tuple], every: int) -> list[tuple]:
    vectors = {r[0]: (r[2], [int(np.floor(256 * x)) for x in r[1]]) for r in rows
               if r[0] is not None and r[2] is not None and r[1] and None not in r[1] and np.isfinite(r[1]).all()}
    out = []
    for anchor, (label, vector) in vectors.items():
        if anchor % every:
            continue
        ranked = sorted((-sum(a * b for a, b in zip(vector, v, strict=True)), i, own) for i, (own, v) in vectors.items()
                        if i != anchor and len(v) == len(vector))
        for low, positive, _ in [r for r in ranked if r[2] == label][:5]:
            window = [(i, -s) for s, i, own in ranked if own != label and -50 * low <= -100 * s <= -95 * low][:3]
            out += [(anchor, positive, nth, i, -low, s) for nth, (i, s) in enumerate(window, 1)]
    return sorted(out)


def test_hard_negatives_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(negatives, "BLOCK_ROWS", 70)
    monkeypatch.setattr(negatives, "BLOCK_ANCHORS", 9)
    rows = made_up_vectors()
    flat = (0.25, 0.0)  # scores of 0 open a window that holds only 0
    rows += [(2000 + i, [flat[i % 2], flat[(i + 1) % 2]], i % 3, "", "", "") for i in range(12)]
    table = spark.createDataFrame(rows, VECTORS)
    found = sorted(map(tuple, negatives.hard_negatives(table, F.col("vec_id") % 10 == 0).collect()))
    assert found == negatives_of(rows, 10) and len(found) > 100
    assert negatives.hard_negatives(table.limit(0), F.lit(True)).count() == 0


def test_large_components_are_scored_exactly(spark):
    rows = [(0, [3.1e5, 7.1e5], 0), (1, [3.1e5, 7.0e5], 0), (2, [3.0e5, 5.5e5], 1), (3, [1e300, 1.0], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = [tuple(r) for r in negatives.hard_negatives(table, F.col("vec_id") == 0).collect()]
    assert found == negatives_of(rows[:3], 5)
