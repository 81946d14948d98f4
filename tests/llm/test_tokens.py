"""Tokenization and token files: equal to the tokenizers library, exact round trips, odd rows."""

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from logweave.llm import bpe, tokenfiles
from logweave.session import work_dir

# Made-up pieces that exercise contractions, white space, digits, marks, special tokens and long words.
PIECES = ["'s", "'re", "'", "  ", "\n", " ", "\t", "a", "don't", "I'll", "''s", "1", "²", "é", "中文", "😀",
          "<|endoftext|>", " ", "́", "\x00", "\x1c", "'S", "!", "...", "_", "we've ", "x" * 70, "ab" * 40,
          " " * 80, "\r\n", " ", "ⅷ", "'t't", "'l", "the ", " Word"]


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.vocabulary_text()


@pytest.fixture(scope="module")
def library(vocabulary):
    return Tokenizer.from_str(vocabulary)


def made_up_texts(count: int) -> list[str]:
    draw = random.Random(1)
    texts = ["".join(draw.choice(PIECES) for _ in range(draw.randint(0, 25))) for _ in range(count)]
    return [*texts, "", "<|endoftext|>", "<|endoftext|><|endoftext|>a", "'s", " ", "long" * 5000]


def test_ids_equal_those_of_the_library(vocabulary, library):
    texts = made_up_texts(1500)
    coder = bpe.BytePairCoder(vocabulary)
    ids, counts = coder.encode(texts)
    ends = np.cumsum(counts)
    for text, end, count in zip(texts, ends, counts, strict=True):
        assert ids[end - count:end].tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)
    assert coder.decode(ids, counts) == texts


def test_no_texts(vocabulary):
    ids, counts = bpe.BytePairCoder(vocabulary).encode([])
    assert len(ids) == len(counts) == 0


def test_round_trip_keeps_odd_rows(spark, vocabulary, library):
    rows = [(1, "Hello there", "x"), (1, "Hello there", "y"), (None, None, None), (3, "", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")  # "ids" clashes with a result column
    found = sorted(bpe.round_trip(docs, vocabulary).collect(), key=lambda r: (r.doc_id or 0, r.decoded))
    hello = library.encode("Hello there", add_special_tokens=False).ids
    assert [(r.doc_id, r.ids, r.decoded) for r in found] == [
        (None, [], ""), (1, hello, "Hello there"), (1, hello, "Hello there"), (3, [], "")]
    packed = np.array(hello, "<u4").tobytes()
    digests = {tuple(r) for r in bpe.digests(bpe.round_trip(docs, vocabulary)).collect()}
    nothing = hashlib.sha256(b"").hexdigest()
    assert digests == {(None, 0, nothing, nothing), (3, 0, nothing, nothing), (
        1, len(hello), hashlib.sha256(packed).hexdigest(), hashlib.sha256(b"Hello there").hexdigest())}
    assert bpe.digests(bpe.round_trip(docs.limit(0), vocabulary)).count() == 0


@pytest.mark.parametrize("ids", [[], [7], [3] * 1001, [5, 6] * 400 + [5] * 31, list(range(500)) * 40])
def test_grammar_round_trip(ids):
    ids = np.array(ids, np.int32)
    symbols, rules, first = tokenfiles.compress(ids)
    assert tokenfiles.expand(symbols, rules, first).tolist() == ids.tolist()
    if len(ids) > 1000:
        assert len(symbols) < len(ids) / 2


def test_block_reads_single_documents():
    draw = np.random.default_rng(2)
    counts = draw.integers(0, 90, 200)
    ids = draw.zipf(1.5, int(counts.sum())).clip(0, 3000).astype(np.int32)
    block = tokenfiles.Block(tokenfiles.pack_block(ids, counts, np.arange(200) * 3))
    assert block.all_ids().tolist() == ids.tolist()
    ends = np.cumsum(counts)
    for number in range(200):
        assert block.document(number).tolist() == ids[ends[number] - counts[number]:ends[number]].tolist()


def test_token_files_keep_order_and_ids(spark, vocabulary, library):
    texts = made_up_texts(300)
    rows = [(i * 7 % 1009, text) for i, text in enumerate(texts)] + [(2000, None), (None, "left out"), (2000, "again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    blocks = tokenfiles.write_token_files(docs, work_dir(spark, "token-test"), vocabulary)
    found = tokenfiles.checksums(tokenfiles.read_token_files(blocks)).collect()
    wanted = {}
    for number, text in rows:
        if number is not None:
            ids = [*library.encode(text or "", add_special_tokens=False).ids, tokenfiles.END_ID]
            wanted.setdefault(number, []).append((len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
    place = 0
    for row in sorted(found, key=lambda r: r.start):
        assert (row.n_tokens, row.ids_crc32) in wanted[row.doc_id]
        assert row.start == place
        place += row.n_tokens
    assert [r.doc_id for r in sorted(found, key=lambda r: r.start)] == sorted(n for n, _ in rows if n is not None)


def test_vocabulary_folder_is_a_parameter(tmp_path):
    (tmp_path / "small.json").write_text("{}", encoding="utf-8")
    assert bpe.vocabulary_text(str(tmp_path), "small.json") == "{}"
    assert bpe.vocabulary_text() == bpe.vocabulary_text(os.environ["TOKENIZER_DIR"])
