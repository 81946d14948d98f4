"""Publish tables, each partitioned by its own key columns, and report the partitions as stored.

A partition folder cannot tell an empty text from a null, and readers may guess a number
where a text was stored.  So the key columns stay in the data files unchanged, and the
folders are named by copies of them: ``part_<key>`` holds the key's text after a ``~``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators.partitions import write_partitions
from logweave.session import read_table, work_dir

MARK = "~"
PUBLISHED_KEYS = {
    "lineitem": ["l_returnflag", "l_linestatus", "l_linenumber"],
    "orders": ["o_orderstatus", "o_orderpriority"],
    "events": ["event_type"],
    "baskets": ["qty"],
}


def folder_column(key: str) -> str:
    return f"part_{key}"


def publish(df: DataFrame, path: str, keys: Sequence[str]) -> None:
    """Store every row of ``df`` in a new table at ``path``, partitioned by ``keys``."""
    folders = {folder_column(k): F.concat(F.lit(MARK), F.col(k).cast("string")) for k in keys}
    write_partitions(df.withColumns(folders), path, "errorifexists", keys=list(folders))


def stored_partitions(spark: SparkSession, path: str, id_column: str, keys: Sequence[str]) -> DataFrame:
    """Rows and range of ``id_column`` per stored partition: ``(partition_values, rows, min_id, max_id)``.

    Only ``id_column`` is read from the files; the key values come from the folders.
    """
    folders = [folder_column(k) for k in keys]
    table = spark.read.schema(", ".join([f"`{id_column}` BIGINT", *[f"`{c}` STRING" for c in folders]])).parquet(path)
    values = F.array(*[F.substring(c, len(MARK) + 1, 2**31 - 1) for c in folders])
    return (table.groupBy(*folders)
            .agg(F.count(F.lit(1)).alias("rows"), F.min(id_column).alias("min_id"), F.max(id_column).alias("max_id"))
            .select(values.alias("partition_values"), "rows", "min_id", "max_id"))


def publish_partitioned_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Publish four tables and list their stored partitions: ``(table_name, partition_values, rows, min_id, max_id)``."""
    root = work_dir(spark, "published")
    reports = []
    for name, keys in PUBLISHED_KEYS.items():
        table = read_table(spark, folder, name)
        publish(table, f"{root}/{name}", keys)
        stored = stored_partitions(spark, f"{root}/{name}", table.columns[0], keys)
        reports.append(stored.select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, reports)
