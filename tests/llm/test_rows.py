"""Mixing, shards, languages, quality and web archives on small rows that the tests make up."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from logweave.llm import language, mixing, quality, sharding, warc
from logweave.llm.files import located
from logweave.session import work_dir


def test_mixture_follows_the_weights(spark):
    docs = spark.range(6000).selectExpr("id as doc_id", "if(id < 4000, 'large', if(id < 5900, 'small', null)) as source",
                                        "'old' as rate")
    rates = mixing.repetition_rates(docs, weights={"large": 1, "small": 3, "absent": 5, None: 0})
    mixed = mixing.mix(docs, rates, seed=3).collect()
    counts = Counter(r.source for r in mixed)
    shares = {"large": 1 / 4, "small": 3 / 4}  # the source that is absent takes no share
    assert set(counts) == set(shares)
    for source, share in shares.items():
        assert abs(counts[source] - 6000 * share) < 5 * math.sqrt(6000 * share)
    per_doc = Counter(r.doc_id for r in mixed if r.source == "small")
    mean = 4500 / 1900
    for times in range(4):
        wanted = 1900 * math.exp(-mean) * mean**times / math.factorial(times)
        seen = sum(n == times for n in per_doc.values()) if times else 1900 - len(per_doc)
        assert abs(seen - wanted) < 5 * math.sqrt(wanted)
    again = mixing.mix(docs.repartition(7), rates, seed=3).collect()
    assert sorted((r.doc_id, r.copy_no) for r in again) == sorted((r.doc_id, r.copy_no) for r in mixed)


def test_large_rates_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "a"), (2, "a"), (None, "a")], "doc_id long, source string")
    mixed = mixing.mix(docs, mixing.repetition_rates(docs, total=4000), copy_col=None)
    assert abs(mixed.count() - 4000) < 5 * math.sqrt(2 * 4000)
    assert mixed.columns == docs.columns
    assert mixing.mix(docs.limit(0), mixing.repetition_rates(docs.limit(0))).count() == 0
    with pytest.raises(ValueError):
        mixing.repetition_rates(docs, weights={"a": -1})


def test_shards_have_equal_counts_and_the_same_mixture(spark):
    rows = [(i, "hot" if i % 3 else f"s{i % 7}", "x") for i in range(2003)] + [(None, None, "x"), (5, "hot", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, _rank string")
    found = sharding.interleave(docs, "doc_id", "source", shards=8).collect()
    assert len(found) == len(rows)
    shards = Counter(r.shard for r in found)
    assert sorted(shards) == list(range(8)) and max(shards.values()) - min(shards.values()) <= 1
    for shard in shards:
        assert sorted(r.slot for r in found if r.shard == shard) == list(range(shards[shard]))
    for source in ("hot", "s0", None):
        held = [sum(r.source == source and r.shard == s for r in found) for s in range(8)]
        assert max(held) - min(held) <= 4  # each cut is off by half the number of sources at most
    assert sharding.interleave(docs.limit(0), "doc_id", "source").count() == 0


# Made-up languages: words are drawn from letters that the two use with different frequencies.
def made_up_text(draw: random.Random, letters: str, words: int) -> str:
    return " ".join("".join(draw.choices(letters, k=draw.randint(2, 8))) for _ in range(words))


def test_languages_and_their_shares(spark):
    draw = random.Random(5)
    kinds = {"aa": "aaeeiioolmnr", "bb": "kkttzzaeioss", "cc": "ббвгдеёжзиоо"}
    rows = [(i, made_up_text(draw, kinds[name], 60), name) for i, name in enumerate([*kinds] * 60)]
    model = language.fit(spark.createDataFrame([*rows, (1, None, "aa"), (2, "text", None)],
                                               "doc_id long, text string, lang string"))
    assert model.languages == ["aa", "bb", "cc"]
    tests = [(i, made_up_text(draw, kinds[name], 40), name) for i, name in enumerate([*kinds] * 30)]
    mixed = made_up_text(draw, kinds["aa"], 70) + " " + made_up_text(draw, kinds["cc"], 30)
    odd = [(900, None, "und"), (901, "", "und"), (902, "12 !? 34", "und"), (903, mixed, "aa")]
    docs = spark.createDataFrame([*tests, *odd], "doc_id long, text string, lang_pred string")
    found = {r.doc_id: r for r in language.identify(docs, model).collect()}
    right = sum(found[i].lang_pred == name for i, _, name in tests)
    assert right >= 0.98 * len(tests)
    assert all(found[i].lang_pred == name for i, _, name in odd)
    assert found[900].score == 0 and found[900].lang_shares == {}
    assert set(found[903].lang_shares) == {"aa", "cc"} and abs(found[903].lang_shares["aa"] - 0.7) < 0.05
    unknown = language.fit(docs.selectExpr("text", "cast(null as string) as lang"))
    assert {r.lang_pred for r in language.identify(docs, unknown).collect()} == {"und"}


def counted(text: str) -> tuple[int, ...]:
    """Word and line counts of a text, one word and one window at a time."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))


def test_text_counts_match_plain_ones():
    draw = random.Random(6)
    pieces = ["a", "b", "c", "é#", " ", "x|y", " ", "\n", "\t", "\v", "\x1c", "中", "\r", " a b c d e "]
    for _ in range(400):
        text = "".join(draw.choice(pieces) for _ in range(draw.randint(0, 60)))
        assert quality.measure(text) == counted(text), repr(text)


def test_viterbi_finds_the_best_labelling():
    draw = np.random.default_rng(1)
    field = quality.LineField(draw.standard_normal((2, 3)), draw.standard_normal((2, 2)))
    counts = np.array([3, 0, 1, 5])
    features = draw.standard_normal((9, 3))
    labels = quality.viterbi(field, features, counts)
    start = 0
    for count in counts.tolist():
        scores = features[start:start + count] @ field.weights.T

        def value(path, scores=scores):
            return sum(scores[i, k] for i, k in enumerate(path)) + sum(field.steps[a, b] for a, b in zip(path, path[1:], strict=False))

        paths = [[(n >> i) & 1 for i in range(count)] for n in range(2**count)]
        assert labels[start:start + count].tolist() == max(paths, key=value)
        start += count


def test_quality_keeps_prose_and_rejects_junk(spark):
    draw = random.Random(7)
    # Made-up documents: plain sentences are good, words with symbols stuck to them are bad.
    good = ["\n".join(made_up_text(draw, "aeiourstln", 12).capitalize() + "." for _ in range(6)) for _ in range(80)]
    bad = ["\n".join(made_up_text(draw, "aeiourstln", 12).replace(" ", "### ") for _ in range(6)) for _ in range(80)]
    rows = [*enumerate(good), *((100 + i, text) for i, text in enumerate(bad))]
    labels = [(i, int(i < 100)) for i, _ in rows if i % 2] + [(1, None), (None, 1)]
    docs = spark.createDataFrame([*rows, (300, None), (301, ""), (302, "short text")], "doc_id long, text string")
    field = quality.fit_on_labels(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
    found = {r.doc_id: r for r in quality.judge(docs, field).collect()}
    assert all(found[i].kept for i in range(80))
    assert not any(found[100 + i].kept for i in range(80))
    assert all(found[i].base_failed and not found[i].kept for i in (300, 301, 302))


def test_archives_round_trip_in_small_splits(spark):
    draw = random.Random(2)
    # Made-up pages; one holds the bytes that begin a gzip member.
    payloads = ["", None, "<p>é</p>", "\x1f\x8b\x08 not a record", *("".join(draw.choices("abc<>", k=draw.randint(0, 4000)))
                                                              for _ in range(60))]
    rows = [(i, f"http://example.org/{i} ü", payloads[i % 50]) for i in range(120)] + [(500, None, "x\r\n\r\ny")]
    pages = spark.createDataFrame([(*r, 1) for r in rows], "page_id long, url string, html string, size int").repartition(4)
    files = warc.write_archives(pages, work_dir(spark, "archive-test"))
    first = {}
    for number, _, html in sorted(rows, key=lambda r: r[0]):
        first.setdefault(html or "", number)
    for split in (700, 1 << 20):
        found = {int(r.record_id): r for r in warc.read_archives(files, split).collect()}
        assert len(found) == len(rows)
        for number, _, html in rows:
            record, payload = found[number], (html or "").encode()
            assert (record.payload_bytes, record.payload_digest) == (len(payload), warc.payload_digest(payload))
            source = first[html or ""]
            if source == number:
                assert (record.record_type, record.refers_to, bytes(record.payload)) == ("response", None, payload)
            else:
                assert (record.record_type, record.refers_to, record.payload) == ("revisit", str(source), None)


def test_small_payloads_are_always_responses(spark):
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abcdef"), (4, "u", "abcdef")],
                                  "page_id long, url string, html string")
    files = warc.write_archives(pages, work_dir(spark, "archive-test"), least_bytes=5)
    assert {r.record_id: r.record_type for r in warc.read_archives(files).collect()} == {
        "1": "response", "2": "response", "3": "response", "4": "revisit"}
    assert warc.read_archives(warc.write_archives(pages.limit(0), work_dir(spark, "archive-test"))).count() == 0


def test_damaged_records_are_passed_over(tmp_path):
    # A made-up archive whose second record is cut off in the middle.
    records = [warc.encode_record(str(i), None, bytes([i]) * 900, None, "2026-01-01T00:00:00Z") for i in range(3)]
    path = tmp_path / "pages.warc.gz"
    path.write_bytes(records[0] + records[1][:60] + records[2])
    system, plain = located(str(path))
    with system.open_input_file(plain) as file:
        found = [warc.decode_record(raw)[0] for raw in warc.split_records(file, 0, 10**9)]
    assert found == ["0", "2"]
