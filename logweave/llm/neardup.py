"""Near-duplicate documents: a Jaccard join on word shingles with a MinHash LSH forest.

A document is a set of shingles of five words.  Each tree of the forest orders documents by a sequence of
minimum hash values, so documents that agree on a prefix share a node of its trie.  A prefix of length k is
shared with probability s^k at similarity s.  The matched prefix is shortened, level by level, until the trees
together find a pair at the threshold with the wanted recall.

Documents that meet in a node form candidate groups.  Inside them every pair is checked exactly, in blocks,
and only counts and spanning links leave a task.  Equal texts are collapsed before all this and count as
links afterwards, so a group of copies costs as much as one document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.batches import slices, texts
from logweave.llm.graph import components
from logweave.llm.links import bounds, in_block_pairs, join_labels, whole_groups
from logweave.session import read_table, work_dir

WORDS = 5
THRESHOLD = 0.8
TREES = 24
RECALL = 0.999
DEEPEST = 16
#: Documents of a candidate group that are compared in one step.
BLOCK_ROWS = 128
#: Shingles that one step of a comparison spreads out.
COLUMNS = 1 << 14

_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 2**64)
_POWERS: dict[str, np.ndarray] = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}
_BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)


def matched_prefix(trees: int = TREES, threshold: float = THRESHOLD, recall: float = RECALL) -> int:
    """Length to which prefixes are shortened: the longest that still finds pairs at the threshold."""
    length = DEEPEST
    while length > 1 and 1 - (1 - threshold**length) ** trees < recall:
        length -= 1
    return length


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_POWERS["up"]) < size:
        for name, factor in (("up", _FACTOR), ("down", _INVERSE)):
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            _POWERS[name] = np.multiply.accumulate(steps)
    return _POWERS["up"], _POWERS["down"]


def normalized(text: str) -> str:
    """Lower-case words with single spaces between them."""
    return " ".join(text.lower().split())


def shingles(documents: list[str], words: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``words`` words of normalized texts, and their number per text.

    A text with fewer words has one shingle of all of them; a text without words has none.
    """
    joined = " ".join(documents).encode() + b" "
    data = np.frombuffer(joined, np.uint8)
    up, down = _powers(len(data) + 1)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTE_CODES[data] * up[:len(data)])))
    lengths = np.array([text.count(" ") + 1 if text else 0 for text in documents], np.int64)
    ends = np.flatnonzero(data == 0x20)
    starts = np.concatenate(([0], ends[:-1] + 1))
    full = ends > starts  # empty texts leave places without a word
    starts, ends = starts[full], ends[full]
    counts = np.where(lengths >= words, lengths - words + 1, np.minimum(lengths, 1))
    first_word = np.cumsum(lengths) - lengths
    before = np.cumsum(counts) - counts
    begin = np.repeat(first_word - before, counts) + np.arange(int(counts.sum()))
    last = begin + np.repeat(np.minimum(lengths, words), counts) - 1
    a, b = starts[begin], ends[last]
    hashes = (sums[b] - sums[a]) * down[a]
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32)), counts


def tree_nodes(hashes: np.ndarray, counts: np.ndarray, trees: int, length: int) -> np.ndarray:
    """For every text with shingles, the trie node of each tree at the matched prefix length."""
    draws = np.random.default_rng(11).integers(0, 2**32, (trees, length, 2), dtype=np.uint32)
    small = (hashes >> np.uint64(32)).astype(np.uint32)
    used = counts[counts > 0]
    starts = np.cumsum(used) - used
    nodes = np.zeros((len(used), trees), np.uint64)
    mixed = np.empty_like(small)
    for tree in range(trees):
        node = np.full(len(used), tree + 1, np.uint64)
        for flip, factor in draws[tree]:
            np.bitwise_xor(small, flip, out=mixed)
            np.multiply(mixed, factor | np.uint32(1), out=mixed)
            node = (node ^ np.minimum.reduceat(mixed, starts)) * np.uint64(_FACTOR)
            node ^= node >> np.uint64(29)
        nodes[:, tree] = node
    return nodes


def _sketches(docs: DataFrame, trees: int, length: int) -> DataFrame:
    """Id, digest of the normalized text, and trie nodes of every document with a word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "_text", 1 << 20):
            documents = [normalized(text) for text in texts(part, "_text")]
            hashes, counts = shingles(documents)
            full = np.flatnonzero(counts)
            if not len(full):
                continue
            nodes = tree_nodes(hashes, counts, trees, length).view(np.int64)
            digests = [hashlib.blake2b(documents[i].encode(), digest_size=16).digest() for i in full.tolist()]
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(full) + 1) * trees, pa.int32()),
                                             pa.array(nodes.ravel()))
            yield pa.RecordBatch.from_arrays([part.column("_id").take(pa.array(full)), pa.array(digests, pa.binary()),
                                              lists], ["_id", "digest", "nodes"])

    return docs.mapInArrow(run, "_id bigint, digest binary, nodes array<bigint>")


def _shingle_sets(docs: DataFrame) -> DataFrame:
    """Replace ``_text`` by the sorted distinct shingles of the text, as packed 64-bit integers."""
    others = [name for name in docs.columns if name != "_text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "_text", 1 << 20):
            hashes, counts = shingles([normalized(text) for text in texts(part, "_text")])
            ends = np.cumsum(counts)
            sets = [np.unique(hashes[end - count:end]).tobytes() for end, count in zip(ends, counts, strict=True)]
            yield pa.RecordBatch.from_arrays([*(part.column(n) for n in others), pa.array(sets, pa.binary())],
                                             [*others, "_set"])

    fields = ", ".join(f"{name} {docs.schema[name].dataType.simpleString()}" for name in others)
    return docs.select(*others, "_text").mapInArrow(run, f"{fields}, _set binary")


def _similar(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """Which sets have a Jaccard similarity of at least ``threshold``, as a square matrix."""
    sizes = np.array([len(s) for s in sets], np.float64)
    rows = np.repeat(np.arange(len(sets)), sizes.astype(np.int64))
    _, columns, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts > 1
    number = np.cumsum(shared) - 1
    rows, columns = rows[shared[columns]], number[columns[shared[columns]]]
    common = np.zeros((len(sets), len(sets)), np.float64)
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    for low in range(0, int(shared.sum()), COLUMNS):
        a, b = np.searchsorted(columns, (low, low + COLUMNS))
        table = np.zeros((len(sets), COLUMNS), np.float32)
        table[rows[a:b], columns[a:b] - low] = 1
        common += table @ table.T
    union = sizes[:, None] + sizes - common
    return common >= threshold * union - 1e-9


def _verify(meetings: DataFrame, threshold: float) -> DataFrame:
    """Links between documents that meet: per document the number of linked ones and one link to a smaller one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches):
            places = table.column("_place").to_numpy()
            ids, copies = table.column("_id").to_numpy(), table.column("copies").to_numpy()
            sides, crossing = table.column("_side").to_numpy(), table.column("_sides").to_numpy() == 2
            sets = [np.frombuffer(s, np.uint64) for s in table.column("_set").to_pylist()]
            edges = bounds(places)
            links, labels = np.zeros(len(ids), np.int64), np.arange(len(ids))
            for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
                if b - a < 2:
                    continue
                near = _similar(sets[a:b], threshold)
                np.fill_diagonal(near, False)
                if crossing[a]:
                    near &= sides[a:b, None] != sides[a:b]
                links[a:b] = near @ copies[a:b]
                one, other = np.nonzero(np.triu(near))
                join_labels(labels, one + a, other + a)
            used = np.flatnonzero(links)
            yield pa.RecordBatch.from_arrays([pa.array(ids[used]), pa.array(links[used]), pa.array(ids[labels[used]])],
                                             ["_id", "links", "linked"])

    return meetings.mapInArrow(run, "_id bigint, links bigint, linked bigint")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    threshold: float = THRESHOLD, trees: int = TREES, recall: float = RECALL) -> DataFrame:
    """Class and number of links of every document: ``id_col``, ``n_links``, ``component_id``, ``kept``.

    Documents are linked if their sets of five-word shingles have a Jaccard similarity of at least
    ``threshold``; a class is all that links connect, named by its smallest id, which alone is ``kept``.
    Null texts and texts without words link with nothing.  Ids must be whole numbers.  Rows with a null id
    are left out; rows with equal ids count as one document.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("_id"), F.col(text_col).cast("string").alias("_text")).where(
        "_id is not null")
    folder = work_dir(spark, "near-duplicates")
    _sketches(rows, trees, matched_prefix(trees, threshold, recall)).write.parquet(f"{folder}/sketches")
    sketches = spark.read.parquet(f"{folder}/sketches")
    (sketches.groupBy("digest").agg(F.min("_id").alias("first"), F.count_distinct("_id").alias("copies"),
                                    F.min("nodes").alias("nodes"))
     .write.parquet(f"{folder}/distinct"))
    distinct = spark.read.parquet(f"{folder}/distinct")

    entries = distinct.select(F.col("first").alias("_id"), F.explode("nodes").alias("node"))
    leaders = entries.groupBy("node").agg(F.min("_id").alias("leader"), F.max("_id").alias("_last")).where(
        "leader < _last").drop("_last")
    groups = components(entries.join(leaders, "node").select("_id", "leader"))
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    members = (groups.join(sizes, "component").withColumnRenamed("node", "_id")
               .join(distinct.select(F.col("first").alias("_id"), "copies", "digest"), "_id"))
    candidates = _shingle_sets(rows.join(members.select("_id", "component", "size", "copies"), "_id"))
    meetings = in_block_pairs(candidates, "component", "_id", F.col("size"), BLOCK_ROWS).drop("size")
    _verify(meetings, threshold).write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")

    classes = components(links.select("_id", "linked"))
    counted = links.groupBy("_id").agg(F.sum("links").alias("links"))
    known = (distinct.select("digest", "first", "copies")
             .join(counted.withColumnRenamed("_id", "first"), "first", "left")
             .join(classes.withColumnRenamed("node", "first"), "first", "left")
             .select("digest", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "first").alias("component_id")))
    found = (sketches.select("_id", "digest").join(known, "digest")
             .groupBy("_id").agg(F.max("n_links").alias("n_links"), F.min("component_id").alias("component_id")))
    everyone = rows.select("_id").distinct().join(found, "_id", "left")
    component = F.coalesce("component_id", "_id")
    return everyone.select(F.col("_id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                           component.alias("component_id"), (component == F.col("_id")).alias("kept"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate classes of all documents."""
    return near_duplicates(read_table(spark, folder, "documents"))
