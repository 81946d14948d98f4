"""Near-duplicates, embeddings, repeated passages and components against brute-force versions."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from logweave.llm import embeddings, graph, links, neardup, passages


def components_of(nodes, pairs):
    """Smallest reachable node by repeated relabelling."""
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(label[a], label[b])
            if (label[a], label[b]) != (low, low):
                label[a] = label[b] = low
                changed = True
    return label


def test_components_of_chains_stars_and_loops(spark):
    pairs = [(i, i + 1) for i in range(40)] + [(100, k) for k in range(101, 130)] + [(7, 7), (200, 201), (201, 200)]
    table = spark.createDataFrame([*pairs, (None, 5)], "x long, y long")
    found = {r.node: r.component for r in graph.components(table).collect()}
    assert found == components_of({n for p in pairs for n in p}, pairs)
    assert graph.components(table.limit(0)).count() == 0


def made_up_documents() -> list[tuple[int, str | None]]:
    draw = random.Random(4)
    words = [f"w{i}" for i in range(400)]
    rows = []
    for family in range(12):
        base = [draw.choice(words) for _ in range(draw.choice([6, 30, 80, 200]))]
        for _ in range(draw.choice([1, 2, 6, 30])):
            text = list(base)
            for _ in range(draw.randint(0, max(1, len(base) // 40))):
                text[draw.randrange(len(text))] = draw.choice(words)
            rows.append((len(rows) * 3 + family % 3, " ".join(text)))
    rows += [(900, None), (901, ""), (902, " \n"), (903, "one two"), (904, "ONE  two"), (905, "one two three")]
    return rows


def shingle_set(text: str | None) -> set[tuple[str, ...]]:
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(neardup, "BLOCK_ROWS", 8)  # groups of 30 then meet in several blocks
    rows = made_up_documents()
    sets = {i: shingle_set(text) for i, text in rows}
    pairs = [(a, b) for a in sets for b in sets
             if a < b and sets[a] and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])]
    label = components_of(sets, pairs)
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows] + [(None, "w1 w2", "x")],
                                 "doc_id long, text string, component_id string").repartition(3)
    found = {r.doc_id: r for r in neardup.near_duplicates(docs).collect()}
    assert set(found) == set(sets)
    assert {i: r.component_id for i, r in found.items()} == label
    assert {i: r.n_links for i, r in found.items()} == {i: sum(i in p for p in pairs) for i in sets}
    assert all(r.kept == (r.component_id == i) for i, r in found.items())


def test_near_duplicates_of_nothing(spark):
    assert neardup.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_prefix_is_the_longest_that_reaches_the_recall():
    length = neardup.matched_prefix(24, 0.8, 0.999)
    assert 1 - (1 - 0.8**length) ** 24 >= 0.999 > 1 - (1 - 0.8**(length + 1)) ** 24


def test_embeddings_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK_ROWS", 16)
    draw = np.random.default_rng(3)
    centres = draw.standard_normal((40, 24))
    vectors = [centres[i % 40 if i % 3 else 0] + draw.standard_normal(24) * 0.1 for i in range(400)]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(500, rows[3][1]), (501, rows[3][1]), (502, [2 * x for x in rows[3][1]]), (503, [1e200 * x for x in rows[3][1]])]
    usable = {i: np.array(v) / np.linalg.norm(np.array(v) / max(map(abs, v))) / max(map(abs, v)) for i, v in rows}
    odd = [(600, None), (601, []), (602, [0.0] * 24), (603, [math.nan] * 24), (604, [None] + [1.0] * 23),
           (605, [math.inf] * 24), (606, rows[3][1][:23])]
    ids = list(usable)
    table = np.stack([usable[i] for i in ids])
    near = table @ table.T >= 0.95
    pairs = [(ids[a], ids[b]) for a, b in zip(*np.nonzero(np.triu(near, 1)), strict=True)]
    label = components_of([*ids, *(i for i, _ in odd)], pairs)
    frame = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>").repartition(3)
    found = {r.vec_id: r for r in embeddings.near_vectors(frame).collect()}
    assert {i: r.component_id for i, r in found.items()} == label
    links_of = {i: 0 for i in label}
    for a, b in pairs:
        links_of[a] += 1
        links_of[b] += 1
    missed = sum(links_of[i] - r.n_links for i, r in found.items())
    assert 0 <= missed <= 0.01 * 2 * len(pairs)
    assert embeddings.near_vectors(frame.limit(0)).count() == 0


def test_blocks_let_every_two_rows_meet_once(spark):
    members = spark.range(60).select(F.col("id").alias("_id"), F.lit(1).alias("group"), F.lit(60).alias("size"))
    met = {}
    for r in links.in_block_pairs(members, "group", "_id", F.col("size"), 7).collect():
        met.setdefault(r._place, []).append(r)
    pairs = [(a._id, b._id) for rows in met.values() for a in rows for b in rows
             if a._id < b._id and (a._sides == 1 or a._side != b._side)]
    assert len(pairs) == len(set(pairs)) == 60 * 59 // 2


def without_repeats(rows):
    """Mark every byte of a 100-byte string that starts earlier, one string at a time."""
    seen, result = set(), {}
    for number, text in sorted(rows):
        raw = (text or "").encode()
        covered = bytearray(len(raw))
        for start in range(len(raw) - 99):
            string = raw[start:start + 100]
            if string in seen:
                covered[start:start + 100] = b"\1" * 100
            seen.add(string)
        result[number] = bytes(byte for byte, mark in zip(raw, covered, strict=True) if not mark)
    return result


def test_repeated_passages_match_brute_force(spark):
    draw = random.Random(3)
    passages_made = ["".join(draw.choice("abcd é\n") for _ in range(draw.choice([50, 120, 150, 400]))) for _ in range(12)]
    pieces = [*passages_made, "x", "yy", "a" * 150, "ab " * 60]
    rows = [(i, "".join(draw.choice(pieces) for _ in range(draw.randint(0, 8)))) for i in range(200)]
    rows += [(1000, None), (1001, ""), (1002, "q" * 99), (1003, "q" * 100), (1004, "q" * 101)]
    docs = spark.createDataFrame([(*r, b"k") for r in rows] + [(None, "a" * 300, b"k")],
                                 "doc_id long, text string, kept binary").repartition(5)
    found = {r.doc_id: r for r in passages.remove_repeats(docs).collect()}
    assert {i: bytes(r.kept) for i, r in found.items()} == without_repeats(rows)
    for r in found.values():
        assert r.n_bytes == len(r.kept) + sum(span.stop - span.start for span in r.removed)
    assert passages.remove_repeats(docs.limit(0)).count() == 0


def test_repeats_in_long_texts_and_equal_ids(spark):
    draw = random.Random(9)
    long = "".join(draw.choices("abcdefgh ", k=2 * passages.STEP_BYTES + 50))  # searched in overlapping pieces
    rows = [(1, long), (2, long[1000:400_000] + "!" + long[:950])]
    found = {r.doc_id: bytes(r.kept) for r in
             passages.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == without_repeats(rows)
    equal = passages.remove_repeats(spark.createDataFrame([(5, long), (5, long)], "doc_id long, text string"))
    assert sorted(len(r.kept) for r in equal.collect()) == [0, len(long)]


def test_merge_orders_runs_and_reports_shared_prefixes():
    draw = random.Random(8)
    runs = [sorted(bytes(draw.choices(b"ab", k=draw.randint(1, 40))) for _ in range(draw.randint(0, 60))) for _ in range(7)]

    def coded(run):
        last = b""
        for word in run:
            yield passages._common(last, word, 0), word
            last = word

    merged = list(passages.merge_runs([coded(run) for run in runs]))
    assert [word for _, word, _ in merged] == sorted(word for run in runs for word in run)
    last = b""
    for shared, word, run in merged:
        assert word in runs[run]
        assert shared == passages._common(last, word, 0)
        last = word

