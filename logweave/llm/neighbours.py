"""Nearest neighbours of many queries: inverted lists, scanned dimension by dimension with early abandoning.

Vectors are dealt to lists around centres, and a query looks into the lists whose centres are nearest.  Within
a list, vectors are turned by a random rotation and read in blocks of columns.  After each block, the distance
over the columns read so far estimates the whole distance; a hypothesis test drops candidates whose estimate is
too large to be chance.  Only survivors are measured exactly, on the original vectors.

Every query scans its nearest list first.  The distance of the last neighbour found there bounds what the
other lists can add.  How many lists a query needs is measured: a bounded set of trial queries is compared with
all vectors, and the share of lists grows until it holds the wanted share of their true neighbours.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.session import read_table, work_dir

#: Share of the true neighbours of the trial queries that the probed lists must hold.
RECALL = 0.96
#: Vectors that centres are fitted on, and queries that the number of probed lists is measured with, at most (about).
FIT_ROWS, TRIAL_QUERIES = 50_000, 200
MOST_LISTS = 50_000
#: Vectors and queries that meet in one place at most (about).
BLOCK_ROWS, BLOCK_QUERIES = 16_384, 4_096
#: Pairs measured in one step.
PAIRS = 1 << 20
#: Columns read between two tests, and standard errors above the bound at which a candidate is abandoned.
COLUMNS, ERRORS = 16, 2.1

Centres = dict[int, tuple[int, np.ndarray]]  # vector length: number of the first list, centres


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null or zero, without null or non-finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def by_length(vectors: pa.Array | pa.ChunkedArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions and matrix of the vectors of each length; only vectors of one length can be compared."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths == length)
        same = vectors if len(at) == len(vectors) else vectors.take(pa.array(at))
        yield at, same.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(at), length)


def squared_distances(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Squared distance of every row of one matrix to every row of another, up to rounding."""
    product = (one**2).sum(axis=1)[:, None] - 2 * (one @ other.T) + (other**2).sum(axis=1)
    return np.maximum(product, 0, out=product)


@lru_cache(maxsize=4)
def rotation(length: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(length).standard_normal((length, length)))[0]


def _fit(sample: pa.Table, lists: int) -> Centres:
    """Centres by k-means; starting from random rows gives dense regions as many lists as they have rows."""
    centres: Centres = {}
    first = 1  # list 0 takes vectors of lengths that the sample lacks
    for _, rows in by_length(sample.column("vector")):
        count = max(1, min(round(lists * len(rows) / sample.num_rows), len(rows) // 4))
        found = rows[np.random.default_rng(7).choice(len(rows), count, replace=False)]
        for _ in range(8):
            label = np.concatenate([squared_distances(rows[i:i + 4096], found).argmin(axis=1)
                                    for i in range(0, len(rows), 4096)])
            order = np.argsort(label, kind="stable")
            begins = np.searchsorted(label[order], np.arange(count))
            sizes = np.bincount(label, minlength=count)
            held = sizes > 0
            found[held] = np.add.reduceat(rows[order], begins[held]) / sizes[held, None]
        centres[rows.shape[1]] = (first, found)
        first += count
    return centres


def _ranked_lists(rows: np.ndarray, centres: Centres) -> np.ndarray:
    """Numbers of the lists for vectors of one length, nearest centre first."""
    if rows.shape[1] not in centres:
        return np.zeros((len(rows), 1), np.int64)
    first, found = centres[rows.shape[1]]
    return np.argsort(squared_distances(rows, found), axis=1, kind="stable") + first


def _in_lists(distinct: DataFrame, centres: Centres) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number = np.zeros(batch.num_rows, np.int64)
            for at, rows in by_length(batch.column("vector")):
                if rows.shape[1] in centres:
                    first, found = centres[rows.shape[1]]
                    for low in range(0, len(rows), 1024):
                        number[at[low:low + 1024]] = squared_distances(rows[low:low + 1024], found).argmin(axis=1) + first
            yield batch.append_column("list", pa.array(number))

    return distinct.mapInArrow(run, f"{_fields(distinct)}, list bigint")


def _fields(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)


def _needed_share(listed: DataFrame, trials: pa.Table, centres: Centres, k: int, recall: float) -> float:
    """Share of the lists that holds ``recall`` of the true neighbours of the trial queries."""
    groups = list(by_length(trials.column("vector")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number = batch.column("list").to_numpy()
            for at, rows in by_length(batch.column("vector")):
                for queries, asked in groups:
                    if asked.shape[1] != rows.shape[1]:
                        continue
                    squares = squared_distances(asked, rows)
                    best = np.argsort(squares, axis=1)[:, :k + 1]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.repeat(queries, best.shape[1])), pa.array(number[at[best]].ravel()),
                         pa.array(np.take_along_axis(squares, best, axis=1).ravel())], ["query", "list", "square"])

    order = Window.partitionBy("query").orderBy("square", "list")
    found = (listed.select("list", "vector").mapInArrow(run, "query bigint, list bigint, square double")
             .withColumn("place", F.row_number().over(order)).where(F.col("place").between(2, k + 1))  # 1 is the query
             .toPandas())
    shares = []
    for queries, asked in groups:
        lists = _ranked_lists(asked, centres)
        place = {(query, number): rank for query, row in zip(queries, lists, strict=True) for rank, number in enumerate(row, 1)}
        shares += [place[pair] / lists.shape[1] for pair in zip(found["query"], found["list"], strict=True) if pair in place]
    return float(np.quantile(shares, recall, method="higher")) if shares else 1.0


def _probes(asked: DataFrame, centres: Centres, share: float) -> DataFrame:
    """The lists that each query looks into, with their rank from 0."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, rows in by_length(batch.column("vector")):
                for low in range(0, len(rows), 256):
                    lists = _ranked_lists(rows[low:low + 256], centres)
                    lists = lists[:, :max(1, math.ceil(share * lists.shape[1]))]
                    who = batch.take(pa.array(np.repeat(at[low:low + 256], lists.shape[1])))
                    yield who.append_column("list", pa.array(lists.ravel())).append_column(
                        "nth", pa.array(np.tile(np.arange(lists.shape[1]), len(lists))))

    return asked.mapInArrow(run, f"{_fields(asked)}, list bigint, nth bigint")


def scan(rows: np.ndarray, queries: np.ndarray, bounds: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` nearest rows of each query within its bound: positions of query and row, and distance.

    Partial distances over the first columns estimate whole distances; pairs whose estimate exceeds the bound
    by more than chance allows are abandoned after each block of columns.
    """
    width = rows.shape[1]
    turned, asked = rows @ rotation(width), queries @ rotation(width)
    found = []
    for low in range(0, len(queries), max(1, PAIRS // len(rows))):
        part = asked[low:low + max(1, PAIRS // len(rows))]
        limit = bounds[low:low + len(part)] ** 2
        partial = squared_distances(part[:, :COLUMNS], turned[:, :COLUMNS])
        if len(rows) >= k:  # whole distances of the most promising rows tighten the bound
            likely = np.argpartition(partial, k - 1, axis=1)[:, :k]
            whole = ((part[:, None] - turned[likely]) ** 2).sum(axis=2).max(axis=1)
            limit = np.minimum(limit, whole)
        limit = limit * (1 + 1e-9) + 1e-12 * (part**2).sum(axis=1)
        read = min(COLUMNS, width)
        slack = (1 + ERRORS / math.sqrt(read)) ** 2 * read / width if read < width else 1.0
        query, row = np.nonzero(partial <= (limit * slack)[:, None])
        sums = partial[query, row]
        while read < width:
            columns = slice(read, read + COLUMNS)
            sums = sums + ((part[query, columns] - turned[row, columns]) ** 2).sum(axis=1)
            read = min(read + COLUMNS, width)
            slack = (1 + ERRORS / math.sqrt(read)) ** 2 * read / width if read < width else 1.0
            kept = sums <= limit[query] * slack
            query, row, sums = query[kept], row[kept], sums[kept]
        exact = np.sqrt(((queries[low + query] - rows[row]) ** 2).sum(axis=1))
        order = np.lexsort((exact, query))
        query, row, exact = query[order], row[order], exact[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        # rows as far as the k-th stay, so that ties are settled by id later
        last = np.full(len(part), np.inf)
        last[query[place == k - 1]] = exact[place == k - 1]
        kept = exact <= last[query]
        found.append((low + query[kept], row[kept], exact[kept]))
    one, other, score = (np.concatenate(x) for x in zip(*found, strict=True))
    return one, other, score


def _search(listed: DataFrame, probes: DataFrame, k: int) -> DataFrame:
    """Nearest vectors of each query within the lists it probes: ``query``, ``score``, ``ids`` of the vector.

    A list's vectors and queries are dealt out in blocks that meet pairwise, so that no place grows with the data.
    """
    sizes = F.broadcast(  # one row per list, at most MOST_LISTS
        listed.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("parts")).join(
            probes.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / BLOCK_QUERIES).alias("shares")), "list"))

    def each(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))

    def one(count: str, key: str) -> Column:
        return F.pmod(F.xxhash64(key), F.col(count))

    rows = listed.join(sizes, "list").withColumn("part", one("parts", "vector")).withColumn("share", each("shares"))
    asked = probes.join(sizes, "list").withColumn("part", each("parts")).withColumn("share", one("shares", "query"))

    def run(candidates: pa.Table, queries: pa.Table) -> pa.Table:
        out = []
        groups = {rows.shape[1]: (at, rows) for at, rows in by_length(candidates.column("vector"))} if len(candidates) else {}
        for who, wanted in by_length(queries.column("vector")) if groups and len(queries) else ():
            if wanted.shape[1] not in groups:
                continue
            at, rows = groups[wanted.shape[1]]
            bounds = queries.column("bound").to_numpy()[who]
            query, row, score = scan(rows, wanted, bounds, k)
            out.append(pa.table({"query": queries.column("query").take(pa.array(who[query])), "score": score,
                                 "ids": candidates.column("ids").take(pa.array(at[row]))}))
        return pa.concat_tables(out) if out else pa.table(
            {"query": pa.array([], pa.int64()), "score": pa.array([], pa.float64()), "ids": pa.array([], pa.list_(pa.int64()))})

    key = ["list", "part", "share"]
    return (rows.select(*key, "vector", "ids").groupBy(*key)
            .cogroup(asked.select(*key, "query", "vector", "bound").groupBy(*key))
            .applyInArrow(run, "query bigint, score double, ids array<bigint>"))


def _nearest(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest ids of each query, ties to the smaller id: ``query``, ``id``, ``score``, ``place``."""
    order = Window.partitionBy("query").orderBy("score", "id")
    return (found.select("query", "score", F.explode("ids").alias("id"))
            .withColumn("place", F.row_number().over(order)).where(F.col("place") <= k))


def nearest_neighbours(vectors: DataFrame, queries: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                       k: int = 10, recall: float = RECALL) -> DataFrame:
    """The ``k`` nearest other vectors of every row that meets ``queries``: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``score`` is the Euclidean distance in double precision; equal distances are ranked by id.  A query with
    fewer than ``k`` candidates lists them all.  Null and zero vectors, and those with null or non-finite
    components, take no part, nor do rows with a null id; vectors of different lengths are never neighbours.
    Repeated rows count once.  An id with several different vectors is a candidate with each of them and asks
    with the smallest.  Other columns are ignored, and an empty table gives no rows.
    """
    spark = vectors.sparkSession
    folder = work_dir(spark, "nearest-neighbours")
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"),
                          F.coalesce(queries, F.lit(False)).alias("asks")).where(F.col("id").isNotNull() & usable(F.col("vector")))
    # of equal vectors, only the k + 1 smallest ids can be among the neighbours of a query
    copies = F.dense_rank().over(Window.partitionBy("vector").orderBy("id"))
    (rows.select("id", "vector").withColumn("copy", copies).where(F.col("copy") <= k + 1)
     .groupBy("vector").agg(F.array_sort(F.collect_set("id")).alias("ids")).write.parquet(f"{folder}/distinct"))
    distinct = spark.read.parquet(f"{folder}/distinct")
    (rows.where("asks").groupBy("id").agg(F.min("vector").alias("vector")).write.parquet(f"{folder}/queries"))
    askers = spark.read.parquet(f"{folder}/queries")
    asked = askers.groupBy("vector").agg(F.min("id").alias("query"))

    def some(df: DataFrame, wanted: int, total: int) -> pa.Table:
        share = min(1.0, wanted / max(total, 1))
        return df.select("vector").where(F.pmod(F.xxhash64("vector", F.lit("some")), F.lit(1 << 30)) < int(share * (1 << 30))).toArrow()

    total = distinct.count()
    lists = min(MOST_LISTS, max(1, round(2 * math.sqrt(total))))
    centres = _fit(some(distinct, FIT_ROWS, total), lists)
    _in_lists(distinct, centres).write.parquet(f"{folder}/lists")
    listed = spark.read.parquet(f"{folder}/lists")
    share = _needed_share(listed, some(asked, TRIAL_QUERIES, asked.count()), centres, k, recall)
    _probes(asked, centres, share).write.parquet(f"{folder}/probes")
    probes = spark.read.parquet(f"{folder}/probes")

    home = probes.where("nth = 0").withColumn("bound", F.lit(float("inf")))
    _nearest(_search(listed, home, k + 1), k + 1).write.parquet(f"{folder}/home")
    near = spark.read.parquet(f"{folder}/home")
    bounds = near.where(F.col("place") == k + 1).select("query", F.col("score").alias("bound"))
    others = probes.where("nth > 0").join(bounds, "query", "left").fillna(float("inf"), ["bound"])
    found = near.select("query", "score", F.array("id").alias("ids")).unionByName(_search(listed, others, k + 1))
    best = _nearest(found, k + 1).groupBy("query").agg(F.array_sort(F.collect_list(F.struct("score", "id"))).alias("best"))

    own = askers.join(asked, "vector").select("id", "query").join(best, "query")
    others_only = F.slice(F.filter("best", lambda x: x["id"] != F.col("id")), 1, k)
    return (own.select(F.col("id").alias("query_id"), F.posexplode(others_only).alias("at", "hit"))
            .select("query_id", (F.col("at") + 1).cast("int").alias("rank"), F.col("hit.id").alias("vec_id"),
                    F.col("hit.score").alias("score")))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)
