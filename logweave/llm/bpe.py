"""Byte-level BPE encoding and decoding of whole texts with a public tokenizer's vocabulary.

Each word is held as a contiguous array of parts with the merge rank of every adjacent pair.  The smallest
rank is found by a scan, its boundary is deleted, and the two neighbouring ranks are refreshed, until no pair
can merge.  The distinct words of a slice of text go through these steps together, one NumPy row per word.
Words of 64 bytes or more would make that scan quadratic, so they use a heap of ranks instead.

The ids equal those of the ``tokenizers`` library for a byte-level file without normalizer or prefix space.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import pre_tokenizers

from logweave.llm.batches import ragged, slices, texts
from logweave.session import read_table

VOCABULARY = "byte_bpe_50k.json"
NO_MERGE = np.int32(2**31 - 1)
LETTER, NUMBER, OTHER, SPACE, UNKNOWN = range(5)


def vocabulary_text(tokenizer_dir: str | None = None, name: str = VOCABULARY) -> str:
    """Content of a tokenizer file; the folder defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def _byte_characters() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies: printable bytes for themselves."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


class BytePairCoder:
    """Encodes and decodes lists of texts at once."""

    def __init__(self, vocabulary: str) -> None:
        spec = json.loads(vocabulary)
        vocab, added = spec["model"]["vocab"], spec.get("added_tokens", [])
        characters = _byte_characters()
        byte_of = {c: b for b, c in enumerate(characters)}
        self.specials = {token["content"]: token["id"] for token in added}
        self.byte_ids = np.array([vocab[c] for c in characters], np.int32)
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        codes = np.array([(vocab[a] << 32) | vocab[b] for a, b in pairs], np.int64)
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int32)
        order = np.argsort(codes, kind="stable")
        self.codes, self.code_ranks = codes[order], order.astype(np.int32)
        everything = np.repeat(self.byte_ids, 256), np.tile(self.byte_ids, 256)
        self.byte_pair_ranks = self.ranks(*everything).reshape(256, 256)
        size = max([*vocab.values(), *self.specials.values()]) + 1
        token_bytes = [b""] * size
        for token, number in vocab.items():
            token_bytes[number] = bytes(byte_of[c] for c in token)
        for token, number in self.specials.items():
            token_bytes[number] = token.encode()
        self.token_lengths = np.array([len(t) for t in token_bytes], np.int64)
        self.token_starts = np.cumsum(self.token_lengths) - self.token_lengths
        self.token_buffer = np.frombuffer(b"".join(token_bytes), np.uint8)
        self._splitter = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)
        self._classes = np.full(0x110000, UNKNOWN, np.uint8)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge ranks of id pairs; NO_MERGE where a pair has none."""
        wanted = (left.astype(np.int64) << 32) | right
        at = np.minimum(np.searchsorted(self.codes, wanted), len(self.codes) - 1)
        return np.where(self.codes[at] == wanted, self.code_ranks[at], NO_MERGE)

    def _character_classes(self, points: np.ndarray) -> np.ndarray:
        """Letter, number, white space or other, as the library's own splitter tells them apart."""
        classes = self._classes[points]
        if (classes == UNKNOWN).any():
            for point in np.unique(points[classes == UNKNOWN]).tolist():
                together = [len(self._splitter.pre_tokenize_str(first + chr(point))) == 1 for first in "a1!"]
                self._classes[point] = together.index(True) if True in together else SPACE
            classes = self._classes[points]
        return classes

    def _word_starts(self, points: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        """Where words begin, given the places where texts begin (``firsts``, all of non-empty texts).

        Letters, digits and other signs form runs that take one leading space along.  White space before
        such a run gives up its last character; a few English contractions are words of their own.
        """
        classes = self._character_classes(points)
        opens = np.zeros(len(points) + 1, bool)
        opens[firsts] = opens[-1] = True
        space = classes == SPACE
        changed = np.ones(len(points), bool)
        changed[1:] = classes[1:] != classes[:-1]
        before_text = np.zeros(len(points), bool)
        before_text[:-1] = space[:-1] & ~space[1:]
        before_text &= ~opens[1:]
        starts = changed | opens[:-1] | before_text
        follows_blank = np.zeros(len(points), bool)
        follows_blank[1:] = (points[:-1] == 0x20) & ~space[1:]
        starts &= ~follows_blank | opens[:-1]
        marks = np.flatnonzero(starts & (points == 0x27))
        if len(marks):
            ends = np.flatnonzero(opens)
            stop = ends[np.searchsorted(ends, marks, side="right")]
            padded = np.concatenate((points, np.zeros(2, points.dtype)))
            one = np.where(marks + 1 < stop, padded[marks + 1], 0)
            two = np.where(marks + 2 < stop, padded[marks + 2], 0)
            short = np.isin(one, [ord(c) for c in "stmd"])
            long = np.zeros(len(marks), bool)
            for pair in ("re", "ve", "ll"):
                long |= (one == ord(pair[0])) & (two == ord(pair[1]))
            found, length = marks[short | long], np.where(short, 2, 3)[short | long]
            starts[found + 1] = False
            after = found + length
            starts[after[after < len(points)]] = True
        return starts

    def _merge_rows(self, parts: np.ndarray, ranks: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Merge every row's parts (padded with -1) to the end; yields (row numbers, final parts)."""
        rows = np.arange(len(parts))
        while len(rows):
            at = ranks.argmin(axis=1) if ranks.shape[1] else np.zeros(len(rows), np.int64)
            best = ranks[np.arange(len(rows)), at] if ranks.shape[1] else np.full(len(rows), NO_MERGE)
            alive = best != NO_MERGE
            if not alive.all():
                yield rows[~alive], parts[~alive]
                rows, parts, ranks, at, best = rows[alive], parts[alive], ranks[alive], at[alive], best[alive]
                if not len(rows):
                    return
            count, width = parts.shape
            lines = np.arange(count)
            parts[lines, at] = self.merged[best]
            keep = np.ones((count, width), bool)
            keep[lines, at + 1] = False
            parts = parts[keep].reshape(count, width - 1)
            keep = np.ones((count, width - 1), bool)
            keep[lines, at] = False
            ranks = ranks[keep].reshape(count, width - 2)
            for shift in (-1, 0):
                place = at + shift
                fits = np.flatnonzero((place >= 0) & (place < width - 2))
                left, right = parts[fits, place[fits]], parts[fits, place[fits] + 1]
                ranks[fits, place[fits]] = np.where(right < 0, NO_MERGE, self.ranks(left, np.maximum(right, 0)))

    def _merge_long(self, word: bytes) -> np.ndarray:
        """The same merges for a long word, with the candidate pairs in a heap."""
        parts = self.byte_ids[np.frombuffer(word, np.uint8)].tolist()
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        first = self.ranks(np.array(parts[:-1], np.int32), np.array(parts[1:], np.int32))
        heap = [(int(first[i]), int(i), parts[i], parts[i + 1]) for i in np.flatnonzero(first != NO_MERGE)]
        heapq.heapify(heap)
        cache: dict[tuple[int, int], int] = {}

        def push(i: int) -> None:
            j = after[i] if i >= 0 else len(parts)
            if i < 0 or j >= len(parts):
                return
            pair = parts[i], parts[j]
            if pair not in cache:
                cache[pair] = int(self.ranks(np.array([pair[0]]), np.array([pair[1]]))[0])
            if cache[pair] != NO_MERGE:
                heapq.heappush(heap, (cache[pair], i, *pair))

        while heap:
            rank, i, left, right = heapq.heappop(heap)
            j = after[i]
            if j >= len(parts) or parts[i] != left or parts[j] != right:
                continue
            parts[i], parts[j] = int(self.merged[rank]), -1
            after[i] = after[j]
            if after[j] < len(parts):
                before[after[j]] = i
            push(before[i])
            push(i)
        return np.array([p for p in parts if p >= 0], np.int32)

    def _distinct(self, padded: np.ndarray, starts: np.ndarray, lengths: np.ndarray, words: int
                  ) -> tuple[np.ndarray, np.ndarray]:
        """First place and group number of equal words that fit ``words`` 8-byte blocks with their length."""
        blocks = np.ndarray((len(padded) - 7,), "<u8", padded, strides=(1,))
        columns = [blocks[starts + 8 * i] for i in range(words - 1)]
        rest = (lengths - 8 * (words - 1)).astype(np.uint64)
        tail = blocks[starts + 8 * (words - 1)] & ((np.uint64(1) << (rest * np.uint64(8))) - np.uint64(1))
        columns.append(tail | (rest << np.uint64(56)))
        factor = 0x9E3779B97F4A7C15
        while True:
            mixed = columns[0]
            for column in columns[1:]:
                mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(factor) + column
            _, first, group = np.unique(mixed, return_index=True, return_inverse=True)
            if all((column == column[first][group]).all() for column in columns):
                return first, group
            factor = (factor * 0xD1342543DE82EF95 + 2) % 2**64 | 1

    def encode(self, documents: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and the number of ids of each text."""
        pieces, owners, special = documents, np.arange(len(documents)), []
        if any(mark in text for mark in self.specials for text in documents):
            pieces, owners, special = self._around_specials(documents)
        joined = "".join(pieces)
        if not joined:
            ids, counts = np.zeros(0, np.int32), np.zeros(len(pieces), np.int64)
        else:
            ids, counts = self._encode_joined(joined, np.array([len(p) for p in pieces]))
        if special:
            ends = np.cumsum(counts)
            places, numbers = zip(*special, strict=True)
            ids = np.insert(ids, ends[np.array(places)], np.array(numbers, np.int32))
            counts[np.array(places)] += 1
        return ids, np.bincount(owners, counts, len(documents)).astype(np.int64)

    def _around_specials(self, documents: list[str]) -> tuple[list[str], np.ndarray, list[tuple[int, int]]]:
        """Texts cut at special tokens: pieces, their texts, and (piece, id) of the tokens that follow pieces."""
        pieces, owners, special = [], [], []
        marks = sorted(self.specials, key=len, reverse=True)
        for number, text in enumerate(documents):
            while found := [(text.find(mark), -len(mark), mark) for mark in marks if mark in text]:
                place, _, mark = min(found)
                special.append((len(pieces), self.specials[mark]))
                pieces.append(text[:place])
                owners.append(number)
                text = text[place + len(mark):]
            pieces.append(text)
            owners.append(number)
        return pieces, np.array(owners), special

    def _encode_joined(self, joined: str, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        ends = np.cumsum(sizes)
        firsts = (ends - sizes)[sizes > 0]
        begin = np.flatnonzero(self._word_starts(points, firsts))
        raw = joined.encode()
        padded = np.frombuffer(raw + bytes(72), np.uint8)
        if len(raw) == len(points):
            places = np.append(begin, len(raw))
        else:
            width = 1 + (points > 0x7F) + (points > 0x7FF).astype(np.int64) + (points > 0xFFFF)
            places = np.append((np.cumsum(width) - width)[begin], len(raw))
        starts, lengths = places[:-1], np.diff(places)
        group = np.empty(len(starts), np.int64)
        found: list[tuple[np.ndarray, np.ndarray]] = []
        total = 0
        blocks = lengths // 8 + 1
        for words in np.unique(np.minimum(blocks, 9)).tolist():
            chosen = np.flatnonzero(blocks == words if words < 9 else blocks >= 9)
            if words < 9:
                first, inverse = self._distinct(padded, starts[chosen], lengths[chosen], words)
                at, size = starts[chosen[first]], lengths[chosen[first]]
                width = int(size.max())
                inside = np.arange(width) < size[:, None]
                letters = padded[at[:, None] + np.arange(width)]
                parts = np.where(inside, self.byte_ids[letters], -1)
                ranks = np.where(inside[:, 1:], self.byte_pair_ranks[letters[:, :-1], letters[:, 1:]], NO_MERGE)
                found += [(rows + total, final) for rows, final in self._merge_rows(parts, ranks)]
                group[chosen], total = inverse + total, total + len(first)
            else:
                known: dict[bytes, int] = {}
                for i in chosen.tolist():
                    word = raw[starts[i]:starts[i] + lengths[i]]
                    if word not in known:
                        known[word] = total
                        found.append((np.array([total]), self._merge_long(word)[None, :]))
                        total += 1
                    group[i] = known[word]
        counts = np.zeros(total, np.int64)
        for rows, final in found:
            counts[rows] = (final >= 0).sum(axis=1)
        offsets = np.cumsum(counts) - counts
        flat = np.empty(int(counts.sum()), np.int32)
        for rows, final in found:
            flat[ragged(offsets[rows], counts[rows])] = final[final >= 0]
        ids = flat[ragged(offsets[group], counts[group])]
        before = np.concatenate(([0], np.cumsum(counts[group])))
        limits = before[np.searchsorted(begin, np.concatenate(([0], ends)))]
        return ids, np.diff(limits)

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[str]:
        """Texts of consecutive runs of ids; bytes that are no UTF-8 become replacement characters."""
        lengths = self.token_lengths[ids]
        raw = self.token_buffer[ragged(self.token_starts[ids], lengths)].tobytes()
        ends = np.concatenate(([0], np.cumsum(lengths)))[np.concatenate(([0], np.cumsum(counts)))].tolist()
        return [raw[a:b].decode("utf-8", "replace") for a, b in zip(ends, ends[1:], strict=False)]


def round_trip(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode and decode every text: id, ``ids`` (array of int), ``packed`` and ``decoded`` (string).

    ``packed`` holds the ids as little-endian unsigned 32-bit integers.  Null and empty texts have no ids and
    decode to the empty string.  Ids of documents may be null or repeat.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    source = docs.select(F.col(id_col).alias("_id"), F.col(text_col).cast("string").alias("_text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = BytePairCoder(shared.value)
        for part in slices(batches, "_text"):
            ids, counts = coder.encode(texts(part, "_text"))
            offsets = np.concatenate(([0], np.cumsum(counts))).astype(np.int32)
            packed = pa.Array.from_buffers(pa.binary(), len(counts), [
                None, pa.py_buffer(offsets * 4), pa.py_buffer(ids.astype("<u4").tobytes())])
            yield pa.RecordBatch.from_arrays(
                [part.column("_id"), pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids)), packed,
                 pa.array(coder.decode(ids, counts), pa.string())], ["_id", "ids", "packed", "decoded"])

    kind = source.schema["_id"].dataType.simpleString()
    return (source.mapInArrow(run, f"_id {kind}, ids array<int>, packed binary, decoded string")
            .withColumnRenamed("_id", id_col))


def digests(coded: DataFrame, id_col: str = "doc_id", keep: Sequence[str] = ()) -> DataFrame:
    """Number of ids, SHA-256 of the ids as little-endian 32-bit integers, and SHA-256 of the decoded text."""
    return coded.select(id_col, *keep, F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2("packed", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def tokenize_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of every document's ids and of its decoded text."""
    return digests(round_trip(read_table(spark, folder, "documents"), vocabulary_text(tokenizer_dir)))
