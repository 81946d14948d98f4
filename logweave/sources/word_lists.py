"""Word lists from files: folders that each hold an XML manifest and one text file per list.

``<root>/load_id=<n>/`` holds the files of load ``n``.  A manifest (``*.xml``) has an entry per
list with its ``name`` as an attribute and the elements ``code``, ``tag``, ``vtype`` and ``case``;
the words of the list ``NAME`` are the lines of ``NAME.txt``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.text import control_trim
from logweave.sources.text import list_files, path_part, read_lines

MANIFEST_ROOT = "DataDictionaries"
MANIFEST_ENTRY = "DataDictionary"
LIST_COLUMNS = ["load_id", "name", "code", "tag", "vtype", "case_flag"]


def read_manifests(spark: SparkSession, root: str) -> DataFrame:
    """Declared lists of every load: ``(load_id, name, code, tag, vtype, case_flag)``.

    Texts keep their blanks; a missing element is null.
    """
    entries = (spark.read.format("xml").option("rowTag", MANIFEST_ENTRY).option("ignoreSurroundingSpaces", "false")
               .option("pathGlobFilter", "*.xml").option("mode", "FAILFAST")
               .schema("_name STRING, code STRING, tag STRING, vtype STRING, `case` STRING, load_id INT").load(root))
    return entries.select("load_id", F.col("_name").alias("name"), "code", "tag", "vtype", F.col("case").alias("case_flag"))


def _list_of(path: Column) -> list[Column]:
    return [F.regexp_extract(path_part(path, -2), "^load_id=(\\d+)$", 1).cast("int").alias("load_id"),
            F.regexp_replace(path_part(path, -1), "\\.txt$", "").alias("name")]


def read_words(spark: SparkSession, root: str) -> DataFrame:
    """Words of every list file: ``(load_id, name, word_no, word)``.

    Words are the non-empty lines without leading and trailing characters up to U+0020,
    numbered from 1; duplicates stay, and a line of blanks gives the empty word.
    """
    lines = read_lines(spark, root, skip_empty=True, pathGlobFilter="*.txt")
    return lines.select(*_list_of(F.col("path")), F.col("line_no").alias("word_no"), control_trim(F.col("line")).alias("word"))


def lists_without_file(spark: SparkSession, root: str) -> DataFrame:
    """Declared lists that have no text file: ``(load_id, name)``."""
    files = list_files(spark, root, pathGlobFilter="*.txt").select(*_list_of(F.col("path")))
    return read_manifests(spark, root).select("load_id", "name").join(files, ["load_id", "name"], "left_anti")


def load_word_lists(spark: SparkSession, root: str, report: str) -> DataFrame:
    """Words of every declared list: ``(load_id, name, code, tag, vtype, case_flag, word_no, word)``.

    Files that their load's manifest does not declare are ignored.  Declared lists without
    a file give no rows and are listed in a new table at ``report``.
    """
    lists_without_file(spark, root).write.parquet(report)
    return read_manifests(spark, root).join(read_words(spark, root), ["load_id", "name"]).select(
        *LIST_COLUMNS, "word_no", "word")
