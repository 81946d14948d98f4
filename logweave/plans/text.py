"""Jobs over text: lines, tokens, word counts and lower-casing.

Each job takes a session and the folder that holds the input tables, and
returns a DataFrame; nothing is collected.  ``text_files`` holds one row per raw
file ``(file_id, path, body, ...)``; its bodies are split into lines here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.text import whitespace_tokens
from logweave.functions.timefmt import utc_date
from logweave.operators.frequent_items import combine_summaries, frequent_items, summarise
from logweave.operators.text import (register_lower_case_function, sum_by_key, tokenize,
                                     with_lower_case, word_count)
from logweave.operators.ordering import with_position
from logweave.session import read_table, work_dir
from logweave.sinks.kv import write_hash_sorted
from logweave.sources.text import lines_of, read_split_lines


def text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every text file: ``(file_id, line_no, line)``."""
    files = read_table(spark, folder, "text_files").select("file_id", "body")
    return lines_of(files)


def text_tokens_space(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every line split at single spaces: ``(file_id, line_no, pos, token)``."""
    return tokenize(text_lines(spark, folder), "line", "space", keep=("file_id", "line_no"))


def text_tokens_whitespace(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every line split at runs of whitespace: ``(file_id, line_no, pos, token)``."""
    return tokenize(text_lines(spark, folder), "line", "whitespace", keep=("file_id", "line_no"))


def word_count_lowercase(spark: SparkSession, folder: str) -> DataFrame:
    """Case-insensitive whitespace word count over all text files: ``(word, count)``."""
    files = read_table(spark, folder, "text_files").select("body")
    return word_count(files, "body", "whitespace", lower=True, whole_text=True)


def word_count_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Whitespace word count over the values of all log records: ``(word, count)``."""
    records = read_table(spark, folder, "access_records").select("log_line")
    return word_count(records, "log_line", "whitespace")


def bytes_by_vhost(spark: SparkSession, folder: str) -> DataFrame:
    """Response bytes and record count per virtual host: ``(vhost, total_bytes, records)``."""
    records = read_table(spark, folder, "access_records").select("vhost", "bytes_out")
    return sum_by_key(records, "vhost", "bytes_out", total="total_bytes", rows="records")


def student_names_lower(spark: SparkSession, folder: str) -> DataFrame:
    """Students with their lower-cased name: ``(id, name, name_lower)``."""
    students = read_table(spark, folder, "students").select("id", "name")
    return with_lower_case(students, "name", "name_lower")


def register_students(spark: SparkSession, folder: str, view: str = "students") -> str:
    """Register the students table in the session catalog and return its name."""
    read_table(spark, folder, "students").createOrReplaceTempView(view)
    return view


def student_names_lower_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Query the catalog's students table with the session SQL function ``to_lower_case``."""
    view = register_students(spark, folder)
    register_lower_case_function(spark)
    return spark.sql(f"SELECT id, to_lower_case(name) AS name_lower FROM {view}")


def student_table_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Scan the catalog's students table: its first column as an integer, and the name."""
    view = register_students(spark, folder)
    table = spark.table(view)
    first = table.columns[0]
    return table.select(F.col(first).cast("int").alias("id"), F.col("name"))


def _count_lines(counts: DataFrame) -> DataFrame:
    return counts.select(F.concat_ws("\t", F.col("word"), F.col("count").cast("string")).alias("value"))


def read_word_counts(spark: SparkSession, out_folder: str) -> DataFrame:
    """Parse ``word TAB count`` lines back; the count follows the last tab (words may hold tabs)."""
    lines = spark.read.text(out_folder)
    parsed = F.regexp_extract(F.col("value"), r"(?s)^(.*)\t([0-9]+)$", 1)
    count = F.regexp_extract(F.col("value"), r"(?s)^(.*)\t([0-9]+)$", 2)
    return lines.select(parsed.alias("word"), count.cast("bigint").alias("count"))


def word_count_folder(spark: SparkSession, in_folder: str, out_folder: str, mode: str = "space",
                      if_exists: str = "overwrite") -> DataFrame:
    """Count the words of every file under ``in_folder`` and write ``word TAB count`` lines.

    Files are read in splits, line by line (LF, CR or CRLF).  ``if_exists`` is
    ``overwrite`` (replace the output folder) or ``errorifexists``.  Returns the
    counts read back from the written files.
    """
    counts = word_count(read_split_lines(spark, in_folder), "line", mode)
    _count_lines(counts).write.mode(if_exists).text(out_folder)
    return read_word_counts(spark, out_folder)


def word_count_folder_sorted(spark: SparkSession, in_folder: str, out_folder: str, n: int = 4,
                             mode: str = "whitespace") -> DataFrame:
    """Count words under ``in_folder`` into ``n`` word-sorted ``word TAB count`` files.

    Each word goes to the file of its hash bucket; an existing output folder is
    an error.  Returns ``(word, count, bucket, pos)`` with ``pos`` the word's
    1-based place in its file.
    """
    counts = word_count(read_split_lines(spark, in_folder), "line", mode)
    write_hash_sorted(counts, out_folder, "word", n,
                      F.concat_ws("\t", F.col("word"), F.col("count").cast("string")), mode="errorifexists")
    bucketed = read_word_counts(spark, out_folder).withColumn(
        "bucket", F.pmod(F.hash(F.col("word")), F.lit(n)).cast("int"))
    placed = with_position(bucketed, [F.col("word")], groups=["bucket"], name="_p")
    return placed.select("word", "count", "bucket", (F.col("_p") + 1).alias("pos"))


def corpus_inverted_index(spark: SparkSession, folder: str) -> DataFrame:
    """Every word with the files that hold it: ``(word, file_id, count, first_line, files)``.

    The postings are stored once; the number of files per word is then counted from them.
    """
    tokens = text_tokens_whitespace(spark, folder)
    path = work_dir(spark, "postings")
    (tokens.groupBy(F.col("token").alias("word"), "file_id")
     .agg(F.count(F.lit(1)).alias("count"), F.min("line_no").cast("long").alias("first_line")).write.parquet(path))
    postings = spark.read.parquet(path)
    return postings.join(postings.groupBy("word").agg(F.count(F.lit(1)).alias("files")), "word")


def frequent_words_by_day(spark: SparkSession, folder: str, share: float = 0.001) -> DataFrame:
    """Words that make up ``share`` of a day's text files, and of all files (null day), with bounds on their counts.

    ``(day, word, lower_count, upper_count)``.  The days' summaries are stored, and the whole corpus is read from them.
    """
    files = read_table(spark, folder, "text_files")
    words = files.select(utc_date(F.col("modified_at")).alias("day"), F.explode(whitespace_tokens(F.col("body"))).alias("word"))
    stored = work_dir(spark, "word-summaries")
    summarise(words, "word", ["day"]).write.parquet(stored)
    days = spark.read.parquet(stored)
    whole = combine_summaries(days).withColumn("day", F.lit(None).cast("date"))
    return frequent_items(days.unionByName(whole), share, "word")
