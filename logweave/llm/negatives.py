"""Hard negatives for contrastive training, found by a secondary sort.

Every anchor is scored against every vector by an integer inner product.  Its positives are the nearest vectors
of its own label; a hard negative of a positive has another label and a score in a window below the positive's.

Anchors and vectors meet in blocks.  A block passes on only what can matter: the best positives of each anchor,
and then, once an anchor's windows are known, the best negatives in each window.  These scores are shuffled by
anchor and sorted within partitions by descending score.  One pass over the sorted rows opens the window of each
positive as it comes by and emits the negatives that fall into it, so no anchor's rows are ever held together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.llm.neighbours import by_length
from logweave.session import work_dir

#: Components are scaled by this and rounded down before scoring.
SCALE = 256
POSITIVES, NEGATIVES = 5, 3
#: Least and greatest share of a positive's score that its negatives may have, in per cent.
LEAST, MOST = 50, 95
#: Vectors and anchors that meet in one place at most (about).
BLOCK_ROWS, BLOCK_ANCHORS = 8_192, 32_768
#: Pairs scored in one step.
PAIRS = 1 << 20

PAIR = "anchor bigint, score bigint, negative boolean, id bigint"


def whole_components(vector: Column) -> Column:
    """Components scaled and rounded down; null unless all are finite and every inner product stays below 2**56."""
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE))
    small = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (
        F.abs(x.cast("double")) * SCALE < F.lit(2.0**28) / F.sqrt(F.size(vector))))
    return F.when(small & (F.size(vector) > 0), scaled)


def _scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products; floating point is faster and exact as long as sums stay below 2**53."""
    if np.abs(anchors).max(initial=0) * np.abs(rows).max(initial=0) * rows.shape[1] < 2**53:
        return (anchors @ rows.T).astype(np.int64)
    return anchors.astype(np.int64) @ rows.astype(np.int64).T


def _first(scores: np.ndarray, meant: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``count`` highest meant scores of each row, ties to the smaller column."""
    low = np.iinfo(np.int64).min
    masked = np.where(meant, scores, low)
    if masked.shape[1] > count:
        last = np.partition(masked, masked.shape[1] - count, axis=1)[:, -count]
        meant = meant & (masked >= last[:, None])
    row, column = np.nonzero(meant)
    order = np.lexsort((column, -scores[row, column], row))
    row, column = row[order], column[order]
    kept = np.arange(len(row)) - np.searchsorted(row, row) < count
    return row[kept], column[kept]


def _meet(rows: DataFrame, anchors: DataFrame, pick) -> DataFrame:
    """Score every anchor with every row, block by block, and pass on what ``pick`` chooses.

    ``pick`` gets scores (anchor by row), whether labels are equal, whether both are the same vector, and the
    table of anchors; it yields positions of anchors and rows, and whether they are negatives.
    """
    row_blocks, anchor_blocks = (max(1, -(-df.count() // size)) for df, size in ((rows, BLOCK_ROWS), (anchors, BLOCK_ANCHORS)))

    def each(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    def one(count: int) -> Column:
        return F.pmod(F.xxhash64("id", F.lit("block")), F.lit(count)).cast("int")

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        out = []
        left = left.sort_by("id")  # equal scores are then taken in the order of ids
        groups = {held.shape[1]: (at, held) for at, held in by_length(left.column("vector"))} if len(left) else {}
        for who, asked in by_length(right.column("vector")) if groups and len(right) else ():
            if asked.shape[1] not in groups:
                continue
            at, held = groups[asked.shape[1]]
            ids, labels = (left.column(c).to_numpy()[at] for c in ("id", "label"))
            step = max(1, PAIRS // len(held))
            for low in range(0, len(asked), step):
                part = right.take(pa.array(who[low:low + step]))
                anchor = part.column("id").to_numpy()
                scores = _scores(asked[low:low + step], held)
                same = part.column("label").to_numpy()[:, None] == labels
                for row, column, negative in pick(scores, same, anchor[:, None] == ids, part):
                    out.append(pa.table({"anchor": anchor[row], "score": scores[row, column],
                                         "negative": np.full(len(row), negative), "id": ids[column]}))
        return pa.concat_tables(out) if out else pa.table(
            {"anchor": pa.array([], pa.int64()), "score": pa.array([], pa.int64()),
             "negative": pa.array([], pa.bool_()), "id": pa.array([], pa.int64())})

    key = ["row_block", "anchor_block"]
    dealt = rows.withColumn("row_block", one(row_blocks)).withColumn("anchor_block", each(anchor_blocks))
    asked = anchors.withColumn("row_block", each(row_blocks)).withColumn("anchor_block", one(anchor_blocks))
    return dealt.groupBy(*key).cogroup(asked.groupBy(*key)).applyInArrow(run, PAIR)


def _positives(scores: np.ndarray, same: np.ndarray, itself: np.ndarray, _: pa.Table):
    yield *_first(scores, same & ~itself, POSITIVES), False


def _negatives(scores: np.ndarray, same: np.ndarray, _: np.ndarray, anchors: pa.Table):
    """The best negatives in the window of each of an anchor's positive scores."""
    windows = anchors.column("windows").to_pylist()
    for nth in range(max(map(len, windows), default=0)):
        score = np.array([w[nth] if nth < len(w) else -1 for w in windows])[:, None]  # no window lies below 0
        inside = (LEAST * score <= 100 * scores) & (100 * scores <= MOST * score)
        yield *_first(scores, ~same & inside, NEGATIVES), True


def sorted_by_anchor(pairs: DataFrame) -> DataFrame:
    """Shuffle by anchor and sort each partition by falling score; positives come before negatives of equal score."""
    return pairs.repartition("anchor").sortWithinPartitions("anchor", F.desc("score"), "negative", "id")


def _emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Walk over sorted pairs, holding only the open windows of the current anchor."""
    current, seen, last, windows = None, 0, None, []
    for batch in batches:
        out = []
        for anchor, score, negative, number in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if anchor != current:
                current, seen, last, windows = anchor, 0, None, []
            if (negative, number) == last:
                continue  # the same negative, chosen for several windows
            last = (negative, number)
            if not negative:
                if seen < POSITIVES:
                    seen += 1
                    windows.append([number, score, 0])
                continue
            windows = [w for w in windows if w[2] < NEGATIVES and LEAST * w[1] <= 100 * score]
            for window in windows:
                if 100 * score <= MOST * window[1]:
                    window[2] += 1
                    out.append((anchor, window[0], window[2], number, window[1], score))
        columns = list(zip(*out, strict=True)) or [()] * 6
        types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
        names = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


def hard_negatives(vectors: DataFrame, anchors: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label") -> DataFrame:
    """Hard negatives of the nearest positives of every row that meets ``anchors``.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``.  Scores are inner products of components scaled by 256 and rounded down; equal scores are
    ordered by id.  An anchor has up to 5 positives and each of them up to 3 negatives, whose scores are 50 to 95
    per cent of the positive's.  Rows with a null id, label or vector, with null or non-finite components, or with
    components so large that scores could exceed 2**56 take no part.  Vectors of different lengths never meet.
    Of rows with equal ids, the one with the smallest label and vector counts.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    folder = work_dir(spark, "hard-negatives")
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                          whole_components(F.col(vector_col)).alias("vector"),
                          F.coalesce(anchors, F.lit(False)).alias("asks")).where("id is not null and label is not null and vector is not null")
    rows.groupBy("id").agg(F.min(F.struct("label", "vector", "asks")).alias("row")).select("id", "row.*").write.parquet(f"{folder}/rows")
    asked = spark.read.parquet(f"{folder}/rows").where("asks").select("id", "label", "vector")
    rows = spark.read.parquet(f"{folder}/rows").select("id", "label", "vector")
    nearest = F.row_number().over(Window.partitionBy("anchor").orderBy(F.desc("score"), "id"))
    (_meet(rows, asked, _positives).withColumn("nth", nearest).where(F.col("nth") <= POSITIVES).drop("nth")
     .write.parquet(f"{folder}/positives"))
    best = spark.read.parquet(f"{folder}/positives")
    windows = best.groupBy(F.col("anchor").alias("id")).agg(F.collect_set("score").alias("windows"))
    negatives = _meet(rows, asked.join(windows, "id"), _negatives)
    return sorted_by_anchor(best.unionByName(negatives)).mapInArrow(
        _emit, "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint")
