"""Key/value text output: plain, compressed, routed, single-file and hash-split.

A record is written as the UTF-8 line ``key TAB value`` ended by LF, without
escaping.  When one side is null only the other is written (no tab); when both
are null nothing is written.  An empty value still gets the tab.

Writers go through Spark's file commit protocol, so a failed or retried task
leaves no partial output.  Routed output uses Spark's dynamic partition writer
(one folder per route, a null route in its own folder).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.session import work_dir
from logweave.sinks.joined import checksum_file, join_parts

ROUTE_NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"


def kv_line(key: Column, value: Column, sep: str = "\t") -> Column:
    """``key SEP value``; one side when the other is null; null when both are."""
    return F.when(key.isNull() & value.isNull(), F.lit(None).cast("string")) \
        .otherwise(F.concat_ws(sep, key, value))


def kv_lines(df: DataFrame, key: str, value: str, keep: tuple[str, ...] = (), sep: str = "\t") -> DataFrame:
    """``(*keep, line)`` for every record that has a key or a value."""
    return df.select(*keep, kv_line(F.col(key), F.col(value), sep).alias("line")) \
        .where(F.col("line").isNotNull())


def _writer(df: DataFrame, mode: str, compression: str | None):
    writer = df.write.mode(mode)
    if compression and compression != "none":
        writer = writer.option("compression", compression)
    return writer


def write_kv(df: DataFrame, path: str, key: str = "key", value: str = "value",
             compression: str | None = None, mode: str = "overwrite", sep: str = "\t") -> None:
    """Write key/value lines as text files under ``path``.

    ``mode`` is ``overwrite`` (replace the folder), ``errorifexists`` (refuse an
    existing folder) or ``append``.  ``compression`` is a Hadoop codec name such
    as ``gzip``; the codec's extension is added to each file name.
    """
    _writer(kv_lines(df, key, value, sep=sep), mode, compression).text(path)


def write_routed(df: DataFrame, path: str, route: Column, key: str = "key", value: str = "value",
                 compression: str | None = None, mode: str = "overwrite", partitions: int | None = None,
                 sep: str = "\t") -> None:
    """One output folder per route value; lines inside each folder sorted by key.

    Rows are range-partitioned on ``(route, key)``, so a hot route is spread over
    several tasks; each task writes its slice of a route as one file, and the
    files of a route follow the key order in their task order.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions") or 200)
    lines = df.select(route.alias("route"), F.col(key).alias("_key"),
                      kv_line(F.col(key), F.col(value), sep).alias("line")) \
        .where(F.col("line").isNotNull())
    ordered = lines.repartitionByRange(n, F.col("route"), F.col("_key").asc_nulls_first()) \
        .sortWithinPartitions(F.col("route"), F.col("_key").asc_nulls_first()) \
        .drop("_key")
    _writer(ordered, mode, compression).partitionBy("route").text(path)


def read_routed(spark: SparkSession, path: str) -> DataFrame:
    """Read routed output back as ``(route, line)``; the null route folder reads as null."""
    return spark.read.schema("value STRING, route STRING").text(path) \
        .select("route", F.col("value").alias("line"))


def read_lines_back(spark: SparkSession, path: str) -> DataFrame:
    """Read text output back as ``line`` (gzip is decompressed by its extension)."""
    return spark.read.text(path).select(F.col("value").alias("line"))


def hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def part_files(spark: SparkSession, folder: str) -> list[str]:
    """Data files Spark wrote in ``folder`` (not its markers), in name order."""
    fs, hpath = hadoop_fs(spark, folder)
    names = [st.getPath().toString() for st in fs.listStatus(hpath)
             if st.isFile() and st.getPath().getName().startswith("part-")]
    return sorted(names)


def write_single_file(df: DataFrame, folder: str, file_name: str, key: str = "key", value: str = "value",
                      compression: str | None = None, mode: str = "overwrite", sep: str = "\t") -> str:
    """Merge all records into one file ``folder/file_name``, sorted by key (null keys first).

    The records are sorted and written as ordered part files by many tasks.  One more
    task joins their bytes, in order, into the named file; joined gzip files are a
    valid gzip file.  ``mode`` is ``overwrite`` or ``errorifexists``.
    """
    spark = df.sparkSession
    lines = df.select(F.col(key).alias("_key"), kv_line(F.col(key), F.col(value), sep).alias("line")) \
        .where(F.col("line").isNotNull())
    parts = work_dir(spark, "sorted-parts")
    _writer(lines.orderBy(F.col("_key").asc_nulls_first()).drop("_key"), "errorifexists", compression).text(parts)
    suffix = ".gz" if compression == "gzip" and not file_name.endswith(".gz") else ""
    target = f"{folder}/{file_name}{suffix}"
    join_files(spark, part_files(spark, parts), target, replace=mode == "overwrite", gz=compression == "gzip")
    fs, made = hadoop_fs(spark, parts)
    fs.delete(made, True)
    return target


def join_files(spark: SparkSession, sources: list[str], target: str, replace: bool, gz: bool = False) -> None:
    """Write the bytes of ``sources``, in their order, to ``target``; only their names pass through the driver."""
    fs, path = hadoop_fs(spark, target)
    fs.create(path, replace).close()  # refuses an existing file, or empties it together with its checksum
    file = spark.createDataFrame([(target, sources, gz, [checksum_file(target)])],
                                 "target string, parts array<string>, gz boolean, markers array<string>")
    join_parts(file)


def spark_of(df: DataFrame) -> SparkSession:
    return df.sparkSession


def write_hash_sorted(df: DataFrame, path: str, key: str, n: int, line: Column,
                      mode: str = "overwrite", compression: str | None = None) -> None:
    """Hash records by ``key`` into ``n`` files, each sorted by key (nulls first)."""
    out = df.repartition(n, F.col(key)).sortWithinPartitions(F.col(key).asc_nulls_first()) \
        .select(line.alias("value"))
    _writer(out, mode, compression).text(path)
