"""Near-duplicate embeddings with Euclidean p-stable hashing.

Vectors are scaled to length 1.  A hash projects them on a random direction and cuts the line into cells of
equal width; a table joins several hashes into one bucket, and several tables make up for near vectors that a
table separates.  Vectors that share a bucket are compared exactly by cosine in double precision.

A link is counted in the first table where both vectors share a bucket, so no list of pairs is needed: counts
and spanning links are all that leaves a task.  Equal vectors are collapsed first and counted as links
afterwards.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.graph import components
from logweave.llm.links import bounds, in_block_pairs, join_labels, whole_groups
from logweave.session import read_table, work_dir

THRESHOLD = 0.95
CELL = 2.0
#: Share of the pairs exactly at the threshold that at least one table must bring together.
RECALL = 0.998
BLOCK_ROWS = 512
#: Pairs compared in one step.
PAIRS = 1 << 17


def collision_chance(distance: float, cell: float = CELL) -> float:
    """Chance that one hash puts two points at this distance into the same cell."""
    ratio = cell / distance
    tail = math.erfc(ratio / math.sqrt(2))
    return 1 - tail - math.sqrt(2 / math.pi) / ratio * (1 - math.exp(-ratio**2 / 2))


def plan_tables(rows: int, threshold: float = THRESHOLD, recall: float = RECALL) -> tuple[int, int]:
    """Hashes per table, so that unrelated vectors rarely meet, and tables, so that near ones do."""
    near = collision_chance(math.sqrt(2 - 2 * threshold))
    hashes = max(8, math.ceil(math.log(max(rows, 2)) / -math.log(collision_chance(math.sqrt(2)))))
    return hashes, math.ceil(math.log(1 - recall) / math.log(1 - near**hashes))


def _buckets(vectors: np.ndarray, tables: int, hashes: int) -> np.ndarray:
    """Bucket of every unit vector in each table."""
    draws = np.random.default_rng(vectors.shape[1])
    directions = draws.standard_normal((vectors.shape[1], tables * hashes))
    cells = np.floor((vectors @ directions + draws.uniform(0, CELL, tables * hashes)) / CELL).astype(np.int64)
    factors = draws.integers(1, 2**63, (hashes,), dtype=np.uint64) | np.uint64(1)
    mixed = (cells.view(np.uint64).reshape(len(vectors), tables, hashes) * factors).sum(axis=2, dtype=np.uint64)
    mixed = (mixed ^ np.arange(1, tables + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xD6E8FEB86659FD93)
    return (mixed ^ (mixed >> np.uint64(32)) ^ np.uint64(vectors.shape[1])).view(np.int64)


def _units(raw: list[bytes]) -> np.ndarray:
    vectors = np.frombuffer(b"".join(raw), "<f8").reshape(len(raw), -1)
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # keeps squares of extreme values finite
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _by_width(raw: list[bytes]) -> Iterator[np.ndarray]:
    """Positions of vectors of equal length; only those can be compared."""
    widths = np.array([len(r) for r in raw])
    for width in np.unique(widths):
        yield np.flatnonzero(widths == width)


def _usable(vectors: DataFrame) -> DataFrame:
    """Id and packed components of the vectors that can have links."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, packed = [], []
            for number, values in zip(batch.column("_id").to_pylist(), batch.column("_vector"), strict=True):
                if not values.is_valid or values.values.null_count:
                    continue
                array = values.values.to_numpy(zero_copy_only=False).astype("<f8")
                if len(array) and np.isfinite(array).all() and array.any():
                    ids.append(number)
                    packed.append((array + 0.0).tobytes())  # makes -0.0 equal to 0.0
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(packed, pa.binary())], ["_id", "raw"])

    return vectors.mapInArrow(run, "_id bigint, raw binary")


def _entries(distinct: DataFrame, tables: int, hashes: int) -> DataFrame:
    """One row per vector and table: ``_id``, ``bucket``, ``number`` of the table."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                part = batch.slice(start, 1024)
                raw, ids = part.column("raw").to_pylist(), part.column("_id").to_numpy()
                for same in _by_width(raw):
                    buckets = _buckets(_units([raw[i] for i in same]), tables, hashes)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.repeat(ids[same], tables)), pa.array(buckets.ravel()),
                         pa.array(np.tile(np.arange(tables, dtype=np.int32), len(same)))], ["_id", "bucket", "number"])

    return distinct.select("_id", "raw").mapInArrow(run, "_id bigint, bucket bigint, number int")


def _compare(meetings: DataFrame, threshold: float, tables: int, hashes: int) -> DataFrame:
    """Links of vectors that meet, each counted once over all tables."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches):
            raw = table.column("raw").to_pylist()
            places, ids, copies, side, sides, number = (
                table.column(c).to_numpy() for c in ("_place", "_id", "copies", "_side", "_sides", "number"))
            edges = bounds(places)
            partners = np.repeat(edges[1:], np.diff(edges)) - np.arange(len(ids)) - 1
            links, labels = np.zeros(len(ids), np.int64), np.arange(len(ids))
            done = np.cumsum(partners)
            row = 0
            while row < len(ids):
                stop = max(row + 1, int(np.searchsorted(done, (done[row - 1] if row else 0) + PAIRS, "right")))
                count = partners[row:stop]
                one = np.repeat(np.arange(row, stop), count)
                other = one + 1 + np.arange(len(one)) - np.repeat(np.cumsum(count) - count, count)
                row = stop
                meant = (sides[one] == 1) | (side[one] != side[other])
                one, other = one[meant], other[meant]
                if not len(one):
                    continue
                used, at = np.unique(np.concatenate((one, other)), return_inverse=True)
                units = _units([raw[i] for i in used])
                a, b = at[:len(one)], at[len(one):]
                near = np.einsum("ij,ij->i", units[a], units[b]) >= threshold
                one, other, a, b = one[near], other[near], a[near], b[near]
                if not len(one):
                    continue
                linked, at = np.unique(np.concatenate((a, b)), return_inverse=True)
                buckets = _buckets(units[linked], tables, hashes)
                first = np.empty(len(one), np.int64)
                for low in range(0, len(one), 1 << 14):
                    pair = slice(low, low + (1 << 14))
                    first[pair] = (buckets[at[:len(one)][pair]] == buckets[at[len(one):][pair]]).argmax(axis=1)
                fresh = first == number[one]
                one, other = one[fresh], other[fresh]
                np.add.at(links, one, copies[other])
                np.add.at(links, other, copies[one])
                join_labels(labels, one, other)
            used = np.flatnonzero(links)
            yield pa.RecordBatch.from_arrays([pa.array(ids[used]), pa.array(links[used]), pa.array(ids[labels[used]])],
                                             ["_id", "links", "linked"])

    return meetings.mapInArrow(run, "_id bigint, links bigint, linked bigint")


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                 threshold: float = THRESHOLD, recall: float = RECALL) -> DataFrame:
    """Direct links and component of every vector: ``id_col``, ``n_links``, ``component_id``, ``kept``.

    Vectors are linked from a cosine of ``threshold`` on.  Null, empty and zero vectors and those with null or
    non-finite components link with nothing, and so do vectors of different lengths.  Rows with a null id are
    left out; rows with equal ids count as one vector.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).cast("long").alias("_id"), F.col(vector_col).alias("_vector")).where(
        "_id is not null")
    folder = work_dir(spark, "near-vectors")
    _usable(rows).write.parquet(f"{folder}/vectors")
    usable = spark.read.parquet(f"{folder}/vectors").withColumn("digest", F.sha2("raw", 256))
    distinct = usable.groupBy("digest").agg(F.min("_id").alias("_id"), F.count_distinct("_id").alias("copies"),
                                            F.min("raw").alias("raw"))
    distinct.write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")
    hashes, tables = plan_tables(distinct.count(), threshold, recall)
    _entries(distinct, tables, hashes).write.parquet(f"{folder}/entries")
    entries = spark.read.parquet(f"{folder}/entries")
    shared = entries.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    members = entries.join(shared, "bucket").join(distinct.select("_id", "copies", "raw"), "_id")
    meetings = in_block_pairs(members, "bucket", "_id", F.col("size"), BLOCK_ROWS).drop("size")
    _compare(meetings, threshold, tables, hashes).write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")

    classes = components(links.select("_id", "linked"))
    known = (distinct.select("digest", "_id", "copies")
             .join(links.groupBy("_id").agg(F.sum("links").alias("links")), "_id", "left")
             .join(classes.withColumnRenamed("node", "_id"), "_id", "left")
             .select("digest", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "_id").alias("component_id")))
    found = (usable.select("_id", "digest").join(known, "digest")
             .groupBy("_id").agg(F.max("n_links").alias("n_links"), F.min("component_id").alias("component_id")))
    everyone = rows.select("_id").distinct().join(found, "_id", "left")
    component = F.coalesce("component_id", "_id")
    return everyone.select(F.col("_id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                           component.alias("component_id"), (component == F.col("_id")).alias("kept"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of all embeddings."""
    return near_vectors(read_table(spark, folder, "embeddings"))
