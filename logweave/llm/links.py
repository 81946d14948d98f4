"""Helpers for linking rows that share a group: blocks of large groups, whole groups in a task, and spanning links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.llm.batches import release_memory


def in_block_pairs(members: DataFrame, group: str, node: str, size: Column, block_rows: int) -> DataFrame:
    """Deal out the rows of every group so that any two of them meet in exactly one place of bounded size.

    A group is cut into blocks of about ``block_rows`` rows, and each block meets each other and itself.
    ``_place`` names the meeting, ``_side`` the block of the row, and ``_sides`` is 2 where two blocks meet.
    Rows come out partitioned and sorted by meeting.
    """
    blocks = F.ceil(size / block_rows)
    dealt = (members.withColumn("_blocks", blocks)
             .withColumn("_side", F.pmod(F.xxhash64(F.lit("block"), node), F.col("_blocks")))
             .withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1))))
    met = (F.least("_side", "_other"), F.greatest("_side", "_other"))
    return (dealt.withColumn("_place", F.xxhash64(group, *met))
            .withColumn("_sides", F.when(F.col("_side") == F.col("_other"), 1).otherwise(2))
            .drop("_blocks", "_other", group)
            .repartition("_place").sortWithinPartitions("_place"))


def whole_groups(batches: Iterator[pa.RecordBatch], least_rows: int = 4096) -> Iterator[pa.Table]:
    """Join sorted batches into tables that hold all rows of every ``_place`` in them."""
    held: list[pa.RecordBatch] = []
    rows = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        rows += batch.num_rows
        places = batch.column("_place").to_numpy()
        begin = int(np.searchsorted(places, places[-1], side="left"))
        if begin and rows >= least_rows:
            yield pa.Table.from_batches([*held[:-1], batch.slice(0, begin)])
            held, rows = [batch.slice(begin)], batch.num_rows - begin
    if held:
        yield pa.Table.from_batches(held)
    held = []
    release_memory()


def bounds(places: np.ndarray) -> np.ndarray:
    """Where runs of equal values begin, and the end of the last one."""
    return np.flatnonzero(np.concatenate(([True], places[1:] != places[:-1], [True])))


def join_labels(labels: np.ndarray, one: np.ndarray, other: np.ndarray) -> None:
    """Give linked entries a common, smaller label in place; ``labels`` holds positions."""
    while len(one):
        low = np.minimum(labels[one], labels[other])
        np.minimum.at(labels, labels[one], low)
        np.minimum.at(labels, labels[other], low)
        while (labels != labels[labels]).any():
            labels[:] = labels[labels]
        apart = labels[one] != labels[other]
        one, other = one[apart], other[apart]
