"""Compressed token files with random access, by Re-Pair grammar compression.

The ids of a block of documents are compressed by replacing frequent pairs of neighbours with new symbols, again
and again.  The block stores each symbol's pair and the number of ids it stands for, so any stretch of ids
can be found and expanded without decoding what precedes it.

A file holds blocks one after the other.  A block is a 4-byte header length, a JSON header with the place of every
array, and the arrays.  Documents never cross blocks.
"""

from __future__ import annotations

import json
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.llm.batches import ragged, slices, texts
from logweave.llm.bpe import BytePairCoder, vocabulary_text
from logweave.llm.files import located, make_folder
from logweave.session import read_table, work_dir

#: A block is closed when it has this many ids.
BLOCK_IDS = 1 << 20
END_ID = 2
#: Pairs are replaced if they occur this often in a block.
LEAST_COUNT = 32
ROUNDS = 10
#: Replacement ends after a round that shortens a block by less than this share.
LEAST_GAIN = 0.01
#: A round replaces pairs down to this part of its most frequent pair's count.
COUNT_RANGE = 16
HASH_BITS = 18
#: Reading tasks at most; each has a block if there are fewer.
LARGEST_SPREAD = 20_000


def _frequent_pairs(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs to replace in this round, most frequent first; their places; and the pair number of each place.

    Counts by hash rule out most places cheaply; only the rest are counted exactly.  Pairs of similar counts are
    ordered at random, so that in a long passage that repeats as a whole every third pair or so can win.
    """
    codes = (symbols[:-1].astype(np.uint64) << np.uint64(32)) | symbols[1:]
    hashes = ((codes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - HASH_BITS)).astype(np.int64)
    rough = np.bincount(hashes, minlength=1 << HASH_BITS)
    least = max(LEAST_COUNT, int(rough.max()) // COUNT_RANGE)
    places = np.flatnonzero((rough >= least)[hashes])
    pairs, number, counts = np.unique(codes[places], return_inverse=True, return_counts=True)
    order = np.lexsort((pairs * np.uint64(0xD6E8FEB86659FD93), -np.log2(counts).astype(np.int64)))
    order = order[counts[order] >= least]
    rank = np.full(len(pairs), -1)
    rank[order] = np.arange(len(order))
    chosen = rank[number] >= 0
    return pairs[order], places[chosen], rank[number[chosen]]


def compress(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Symbols, rules (one pair per new symbol) and the number of the first new symbol."""
    first = int(ids.max(initial=0)) + 1
    symbols, rules, following = ids.astype(np.uint32), [], first
    for _ in range(ROUNDS):
        if len(symbols) < 2:
            break
        pairs, places, rank = _frequent_pairs(symbols)
        if not len(pairs):
            break
        # Of overlapping pairs the more frequent wins; in a run of one repeated symbol, every other pair does.
        touching = np.diff(places) == 1
        before = np.concatenate(([len(pairs)], np.where(touching, rank[:-1], len(pairs))))
        after = np.append(np.where(touching, rank[1:], len(pairs)), len(pairs))
        run = np.maximum.accumulate(np.where(rank != before, places, 0))
        wins = np.flatnonzero((rank <= after) & (rank <= before) & ((places - run) % 2 == 0))
        wins = wins[np.concatenate(([True], np.diff(places[wins]) > 1))]
        symbols[places[wins]] = (following + rank[wins]).astype(np.uint32)
        keep = np.ones(len(symbols), bool)
        keep[places[wins] + 1] = False
        gain = len(wins) / len(symbols)
        symbols = symbols[keep]
        rules.append(np.column_stack((pairs >> np.uint64(32), pairs & np.uint64(0xFFFFFFFF))).astype(np.uint32))
        following += len(pairs)
        if gain < LEAST_GAIN:
            break
    return symbols, np.concatenate(rules) if rules else np.zeros((0, 2), np.uint32), first


def rule_lengths(rules: np.ndarray, first: int) -> np.ndarray:
    """Number of ids that each new symbol stands for; rules only use symbols made before them."""
    lengths = np.zeros(len(rules), np.int64)
    todo = np.arange(len(rules))
    while len(todo):
        pairs = rules[todo].astype(np.int64) - first
        known = np.where(pairs < 0, 1, lengths[np.maximum(pairs, 0)])
        ready = (known > 0).all(axis=1)
        lengths[todo[ready]] = known[ready].sum(axis=1)
        todo = todo[~ready]
    return lengths


def expand(symbols: np.ndarray, rules: np.ndarray, first: int) -> np.ndarray:
    """Ids of a run of symbols."""
    symbols = symbols.astype(np.int64)
    while len(places := np.flatnonzero(symbols >= first)):
        pairs = rules[symbols[places] - first]
        symbols[places] = pairs[:, 0]
        symbols = np.insert(symbols, places + 1, pairs[:, 1])
    return symbols.astype(np.uint32)


def pack_block(ids: np.ndarray, counts: np.ndarray, doc_ids: np.ndarray) -> bytes:
    """A block for documents whose ids lie one after the other in ``ids``."""
    symbols, rules, first = compress(ids)
    lengths = rule_lengths(rules, first)
    narrow = np.uint16 if first + len(rules) <= 1 << 16 else np.uint32
    arrays = {"rules": rules, "lengths": lengths.astype(np.uint32), "symbols": symbols.astype(narrow),
              "counts": counts.astype(np.uint32), "docs": doc_ids.astype(np.int64)}
    header, place = {"first": first}, 0
    for name, array in arrays.items():
        header[name] = [array.dtype.str, place, len(array)]
        place += array.nbytes
    head = json.dumps(header).encode()
    return len(head).to_bytes(4, "little") + head + b"".join(a.tobytes() for a in arrays.values())


class Block:
    """A packed block, from which single documents or all of them can be read."""

    def __init__(self, raw: bytes) -> None:
        size = int.from_bytes(raw[:4], "little")
        header = json.loads(raw[4:4 + size])
        self.first = header.pop("first")
        for name, (kind, place, count) in header.items():
            many = 2 * count if name == "rules" else count
            setattr(self, name, np.frombuffer(raw, kind, many, 4 + size + place))
        self.rules = self.rules.reshape(-1, 2)
        self.counts = self.counts.astype(np.int64)

    def document(self, number: int) -> np.ndarray:
        """Ids of one document, expanding only the symbols that cover it."""
        start = int(self.counts[:number].sum())
        stop = start + int(self.counts[number])
        wide = np.ones(len(self.symbols), np.int64)
        made = self.symbols >= self.first
        wide[made] = self.lengths[self.symbols[made] - self.first]
        ends = np.cumsum(wide)
        low, high = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left") + 1
        skipped = int(ends[low - 1]) if low else 0
        return expand(self.symbols[low:high], self.rules, self.first)[start - skipped:stop - skipped]

    def all_ids(self) -> np.ndarray:
        """Ids of all documents; every rule is expanded once and then copied to its places."""
        wide = np.concatenate((np.ones(self.first, np.int64), self.lengths.astype(np.int64)))
        table = expand(np.arange(self.first + len(self.rules)), self.rules, self.first)
        starts = np.cumsum(wide) - wide
        return table[ragged(starts[self.symbols], wide[self.symbols])]


def write_token_files(docs: DataFrame, folder: str, vocabulary: str, id_col: str = "doc_id", text_col: str = "text",
                      end_id: int = END_ID) -> DataFrame:
    """Tokenize all texts in ascending id order into new files in ``folder``; returns the list of blocks.

    A block row has ``path``, ``offset``, ``size``, and ``start``, the number of ids in all blocks before it.
    Every document ends with ``end_id``; null and empty texts consist of it alone.  Ids must be whole
    numbers; rows with a null id are left out, rows with equal ids stand next to each other.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(vocabulary)
    rows = (docs.select(F.col(id_col).cast("long").alias("_id"), F.col(text_col).cast("string").alias("_text"))
            .where("_id is not null").repartitionByRange("_id").sortWithinPartitions("_id"))
    make_folder(folder)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = BytePairCoder(shared.value)
        part = TaskContext.get().partitionId()
        path = f"{folder}/tokens-{part:05d}-{uuid.uuid4().hex[:12]}.bin"
        system, plain = located(path)
        made: list[tuple] = []
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        before = offset = waiting = 0
        with system.open_output_stream(plain, compression=None) as file:

            def close_block() -> None:
                nonlocal before, offset, waiting, held
                ids, counts, names = (np.concatenate(column) for column in zip(*held, strict=True))
                raw = pack_block(ids, counts, names)
                file.write(raw)
                made.append((part, path, offset, len(raw), before, len(ids)))
                before, offset, waiting, held = before + len(ids), offset + len(raw), 0, []

            for batch in slices(batches, "_text"):
                ids, counts = coder.encode(texts(batch, "_text"))
                ids = np.insert(ids, np.cumsum(counts), end_id)
                held.append((ids, counts + 1, batch.column("_id").to_numpy()))
                waiting += len(ids)
                if waiting >= BLOCK_IDS:
                    close_block()
            if held:
                close_block()
        columns = list(zip(*made, strict=True)) or [[]] * 6
        types = [pa.int32(), pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                         ["part", "path", "offset", "size", "before", "ids"])

    rows.mapInArrow(run, "part int, path string, offset bigint, size bigint, before bigint, ids bigint"
                    ).write.parquet(f"{folder}/list")
    blocks = spark.read.parquet(f"{folder}/list")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = blocks.groupBy("part").agg(F.sum("ids").alias("_ids")).select(
        "part", F.coalesce(F.sum("_ids").over(earlier), F.lit(0)).alias("_start"))
    return blocks.join(totals, "part").select("path", "offset", "size", (F.col("_start") + F.col("before")).alias("start"))


def read_token_files(blocks: DataFrame) -> DataFrame:
    """All documents of the listed blocks: ``doc_id``, ``start`` (ids before it in all files) and ``ids``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, offset, size, start in zip(*(batch.column(i).to_pylist() for i in range(4)), strict=True):
                system, plain = located(path)
                with system.open_input_file(plain) as file:
                    block = Block(file.read_at(size, offset))
                ends = np.concatenate(([0], np.cumsum(block.counts)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(block.docs), pa.array(start + ends[:-1]),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(block.all_ids().view(np.int32)))],
                    ["doc_id", "start", "ids"])

    return blocks.repartition(min(max(blocks.count(), 1), LARGEST_SPREAD)).mapInArrow(run, "doc_id bigint, start bigint, ids array<int>")


def checksums(documents: DataFrame) -> DataFrame:
    """Number of ids and CRC-32 of the ids as little-endian 32-bit integers, for rows of read_token_files."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            values, ends = lists.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False), lists.offsets.to_numpy()
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("start"), pa.array(np.diff(ends), pa.int64()),
                 pa.array([zlib.crc32(values[a:b]) for a, b in zip(ends, ends[1:], strict=False)], pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"])

    return documents.mapInArrow(run, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def stored_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents to token files, read them back, and report place, length and checksum of each."""
    blocks = write_token_files(read_table(spark, folder, "documents"), work_dir(spark, "token-files"),
                               vocabulary_text(tokenizer_dir))
    return checksums(read_token_files(blocks))
