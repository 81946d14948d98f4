"""Synthetic access-log jobs: seeded columns, rendered lines and whole generation runs.

Generation runs come from a table of job settings (``log_jobs``): total lines,
shard count, format, seed, first timestamp, remainder rule, compression and
output file name.  Every valid job is generated in one distributed plan; jobs
with unusable settings are listed with a reason instead.  Draws depend only on
the seed, the row id and the field, so reruns and retries give equal lines.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions import draws as D
from logweave.functions.logformat import STATUS_MALFORMED, envelope, token_parts
from logweave.functions.timefmt import log_key
from logweave.operators import render as R
from logweave.operators.dictionaries import (build_domain, latest_words, require_lists,
                                             slice_domain)
from logweave.operators.weighted_draws import alias_table, draw_weighted
from logweave.plans.dictionary import corpus_words
from logweave.session import read_table, work_dir
from logweave.sinks.joined import join_parts, write_parts
from logweave.sinks.kv import hadoop_fs, kv_line
from logweave.sources.generate import generate_rows, valid_settings
from logweave.sources.text import list_files, path_part

DEFAULT_SEED = 42
# The access-log format the generator ships with (36 tokens, nickname "combined").
SHIPPED_FORMAT = (
    '"%a %A %B %b %{cookie}C %D %{file.encoding}e %f %h %H \\"%{header}i\\" %k \\"%l\\" '
    '\\"%m\\" \\"%n\\" \\"%o\\" %p %P \\"%q\\" \\"%r\\" \\"%R\\" %>s %{sec}t %{usec}t \\"%t\\" '
    '%{us}T \\"%u\\" %U %v %V %X %I %O \\"%{VARNAME}^ti\\" \\"%{VARNAME}^to\\" \\"%-{format}h\\"" combined'
)
# The combined format of httpd.
COMBINED_FORMAT = '"%h %l %u %t \\"%r\\" %>s %b \\"%{Referer}i\\" \\"%{User-agent}i\\"" combined'
SHIPPED_TOTAL = 2000
SHIPPED_SHARDS = 4
SHIPPED_START = "2026-03-01 00:00:00"
DEFAULT_FILE_NAME = "access.log"


def _records(spark: SparkSession, folder: str, *cols: str) -> DataFrame:
    return read_table(spark, folder, "access_records").select(*cols)


def random_int_column(spark: SparkSession, folder: str) -> DataFrame:
    """A seeded status code from 400 to 417 for every log record: ``(rec_id, value)``."""
    rec = _records(spark, folder, "rec_id")
    return rec.select("rec_id", D.uniform_int(400, 417, DEFAULT_SEED, F.col("rec_id"), "status")
                      .cast("int").alias("value"))


def random_ipv4_column(spark: SparkSession, folder: str) -> DataFrame:
    """A seeded remote address for every log record: ``(rec_id, value)``."""
    rec = _records(spark, folder, "rec_id")
    return rec.select("rec_id", D.uniform_ipv4(*R.REMOTE_ADDRESS, DEFAULT_SEED, F.col("rec_id"), "address")
                      .alias("value"))


def random_choice_column(spark: SparkSession, folder: str) -> DataFrame:
    """A seeded request method for every log record: ``(rec_id, value)``."""
    rec = _records(spark, folder, "rec_id")
    return rec.select("rec_id", D.uniform_choice(R.METHODS, DEFAULT_SEED, F.col("rec_id"), "method")
                      .alias("value"))


def random_string_column(spark: SparkSession, folder: str) -> DataFrame:
    """A seeded cookie value of 1 to 15 capitals for every log record: ``(rec_id, value)``."""
    rec = _records(spark, folder, "rec_id")
    return rec.select("rec_id", D.random_string(D.UPPER_LETTERS, 1, 15, DEFAULT_SEED, F.col("rec_id"), "cookie")
                      .alias("value"))


def draw_words(df: DataFrame, row_id: str, domain: DataFrame, size: int, seed: int, salt: str,
               name: str = "value", broadcast_limit: int = 2_000_000) -> DataFrame:
    """Add a uniformly drawn domain entry per row (``domain`` holds ``idx, word``)."""
    if size <= 0:
        raise ValueError("cannot draw from an empty word list")
    entries = domain.select(F.col("idx").alias("_di"), F.col("word").alias(name))
    if size <= broadcast_limit:
        entries = F.broadcast(entries)
    keyed = df.withColumn("_dk", D.draw(size, seed, F.col(row_id), salt))
    return keyed.join(entries, F.col("_dk") == F.col("_di"), "inner").drop("_dk", "_di")


def random_word_column(spark: SparkSession, folder: str) -> DataFrame:
    """A seeded first name for every log record: ``(rec_id, value)``."""
    words = latest_words(read_table(spark, folder, "dict_lines"))
    domain = build_domain(words, R.FIRSTNAMES, R.MAX_WORD_LENGTH, True, escape_quotes=False)
    size = domain.count()
    return draw_words(_records(spark, folder, "rec_id"), "rec_id", domain, size, DEFAULT_SEED, "firstname") \
        .select("rec_id", "value")


def random_word_from_slice(spark: SparkSession, folder: str) -> DataFrame:
    """A seeded word from the ``b``..``e`` slice of the English word domain: ``(rec_id, value)``."""
    words = latest_words(read_table(spark, folder, "dict_lines"))
    domain = build_domain(words, R.ENGLISH, R.MAX_WORD_LENGTH, case_sensitive=False)
    sliced = slice_domain(domain, "b", "e", 1).select("idx", "word")
    size = sliced.count()
    return draw_words(_records(spark, folder, "rec_id"), "rec_id", sliced, size, DEFAULT_SEED, "slice_word") \
        .select("rec_id", "value")


def random_word_by_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """A seeded word for every log record, as likely as it is frequent in the text corpus: ``(rec_id, value)``."""
    stored = work_dir(spark, "alias-table")
    table, words, total = alias_table(corpus_words(spark, folder).groupBy("word").agg(F.count(F.lit(1)).alias("n")))
    table.write.parquet(stored)
    return draw_weighted(_records(spark, folder, "rec_id"), "rec_id", spark.read.parquet(stored), words, total,
                         DEFAULT_SEED, "frequent_word")


def log_words(spark: SparkSession, folder: str) -> R.WordTable:
    """The word lists log lines draw from, from each list's latest load."""
    return R.word_table(latest_words(read_table(spark, folder, "dict_lines")))


def render_log_combined(spark: SparkSession, folder: str) -> DataFrame:
    """A combined-format log line for every log record, drawn from its id and time: ``(rec_id, value)``."""
    rec = _records(spark, folder, "rec_id", "ts")
    ctx = R.RowContext(seed=F.lit(DEFAULT_SEED), row_id=F.col("rec_id"), ts=F.col("ts"))
    return R.render_literal(rec, COMBINED_FORMAT, ctx, log_words(spark, folder), name="value") \
        .select("rec_id", "value")


# --- format parsing --------------------------------------------------------------------------

def parse_log_formats(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens, nickname and status of every job's format: ``(job_id, tokens, nickname, status)``."""
    jobs = read_table(spark, folder, "log_jobs").select("job_id", "log_format")
    parsed = jobs.select("job_id", envelope(F.col("log_format")).alias("e"))
    return parsed.select("job_id", "e.tokens", "e.nickname", "e.status")


def format_directives(spark: SparkSession, folder: str) -> DataFrame:
    """Every token of every job's format with its directive, argument, modifier and wrapper."""
    jobs = read_table(spark, folder, "log_jobs").select("job_id", "log_format")
    parts = jobs.select("job_id", F.inline(token_parts(envelope(F.col("log_format"))["tokens"])))
    return parts.select("job_id", "pos", "token", "directive", "argument", "modifier", "wrapper", "known")


# --- generation runs -------------------------------------------------------------------------

def job_plans(jobs: DataFrame, words: R.WordTable) -> DataFrame:
    """Jobs with their parsed format, plan and, when unusable, the first setting that is the reason.

    Parsing takes much longer than reading, so the jobs are dealt out to many tasks first.
    """
    n = int(jobs.sparkSession.conf.get("spark.sql.shuffle.partitions") or 200)
    parsed = jobs.repartition(n, "job_id").withColumn("_env", envelope(F.col("log_format")))
    planned = parsed.withColumn("_plan", R.plan_of(F.coalesce(F.col("_env.tokens"), F.array().cast("array<string>"))))
    present = [n for n, size in words.sizes.items() if size > 0]
    lacking = F.array_except(R.format_lists_needed(F.col("_plan")), F.array(*[F.lit(n) for n in present])
                             if present else F.array().cast("array<string>"))
    total, shards = F.col("total"), F.col("shards")
    reason = (F.when(total.isNull() | (total < 0), F.lit("total"))
              .when(shards.isNull() | (shards < 1), F.lit("shards"))
              .when(F.col("start_ts").isNull(), F.lit("start_ts"))
              .when(F.col("_env.status") == STATUS_MALFORMED, F.lit("log_format"))
              .when(F.size(lacking) > 0, F.lit("word_list")))
    return planned.withColumn("reason", reason)


def rejected_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """Jobs that cannot run, with the first reason found: ``(job_id, reason)``."""
    jobs = read_table(spark, folder, "log_jobs")
    return job_plans(jobs, log_words(spark, folder)).where(F.col("reason").isNotNull()).select("job_id", "reason")


def generate_lines(jobs: DataFrame, words: R.WordTable, remainder) -> DataFrame:
    """Lines of every usable job: ``(job_id, row_id, shard, seq, ts, log_key, log_line, ...)``.

    ``remainder`` is ``last``, ``drop`` or a column of them (null meaning ``last``).
    """
    planned = job_plans(jobs, words).where(F.col("reason").isNull())
    max_slots = planned.select(F.max(F.aggregate(F.col("_plan"), F.lit(0), lambda a, t: a + t["slots"]))) \
        .first()[0] or 0
    rows = generate_rows(planned.withColumn("_packed_plan", R.packed_plan(F.col("_plan"), F.col("env"))), remainder)
    rows = rows.withColumn("ts", F.timestamp_seconds(F.unix_seconds(F.col("start_ts")) + F.col("seq")))
    ctx = R.RowContext(seed=F.col("seed"), row_id=F.col("row_id"), ts=F.col("ts"))
    rendered = R.render_planned(rows, F.col("_packed_plan"), ctx, words, int(max_slots))
    return rendered.withColumn("log_key", log_key(F.col("ts")))


LINE_COLUMNS = ("job_id", "row_id", "shard", "seq", "ts", "log_key", "log_line")


def write_job_outputs(lines: DataFrame, jobs: DataFrame, folder: str, mode: str, rejected: DataFrame | None = None) -> None:
    """Write one key-sorted ``log_key TAB log_line`` file per job, named by its ``file_name``.

    Every job has the folder ``job_id=<id>``, whether its file is compressed
    (``compression = 'gzip'``) or not; a job without lines gets an empty file.
    ``mode`` is ``errorifexists`` (refuse an existing output), ``overwrite`` (replace
    the whole output folder) or ``replace_jobs`` (replace only the folders of the jobs
    written, also when a job's codec or file name has changed).  ``rejected`` jobs are
    listed in ``_rejected``.  A new output appears under its name only when it is
    complete, so a run that stopped half-way can be repeated.

    Lines are sorted over all jobs, so the lines of one large job are sorted and
    written by many tasks; another task joins these parts into the job's file.
    """
    spark = lines.sparkSession
    fs, root = hadoop_fs(spark, folder)
    new = mode == "errorifexists"
    if new and fs.exists(root):
        raise FileExistsError(f"output folder already exists: {folder}")
    made = f"{folder}.unfinished-{uuid.uuid4().hex}" if new else folder

    # one marker file per job keeps its folder, also without lines
    n = int(spark.conf.get("spark.sql.shuffle.partitions") or 200)
    parts = work_dir(spark, "job-parts")
    marked = jobs.select("job_id", F.lit(None).cast("string").alias("value")).repartition(n, "job_id")
    if new:
        fs.mkdirs(hadoop_fs(spark, made)[1])
        write_parts(marked.withColumns({"folder": F.concat(F.lit(f"{made}/job_id="), "job_id"), "gz": F.lit(False)})) \
            .write.parquet(f"{parts}/markers")
        markers = spark.read.schema("job_id BIGINT, path STRING").parquet(f"{parts}/markers")
    else:  # Spark's overwrite then replaces the folders of all jobs
        marked.fillna("").write.partitionBy("job_id").mode("overwrite") \
            .option("partitionOverwriteMode", "dynamic" if mode == "replace_jobs" else "static").text(made)
        markers = list_files(spark, made, pathGlobFilter="part-*").select(
            F.regexp_extract(path_part(F.col("path"), -2), r"^job_id=(-?\d+)$", 1).cast("bigint").alias("job_id"),
            F.url_decode(F.replace("path", F.lit("+"), F.lit("%2B"))).alias("path"))
    gz = F.coalesce(F.col("compression"), F.lit("none")) == "gzip"
    order = ["job_id", "log_key", "row_id"]
    prepared = lines.select(*order, gz.alias("gz"), kv_line(F.col("log_key"), F.col("log_line")).alias("value"))
    write_parts(prepared.repartitionByRange(n, *order).sortWithinPartitions(*order).withColumn("folder", F.lit(f"{parts}/lines"))) \
        .write.parquet(f"{parts}/written")
    written = spark.read.schema("job_id BIGINT, path STRING").parquet(f"{parts}/written")

    def files_of_jobs(files: DataFrame, name: str) -> DataFrame:
        return files.groupBy("job_id").agg(F.sort_array(F.collect_list("path")).alias(name))  # in the order of their lines

    name = F.concat(F.coalesce("file_name", F.lit(DEFAULT_FILE_NAME)), F.when(gz, ".gz").otherwise(""))
    targets = jobs.select("job_id", gz.alias("gz"), F.concat(F.lit(f"{made}/job_id="), "job_id", F.lit("/"), name).alias("target"))
    join_parts(targets.join(files_of_jobs(written, "parts"), "job_id", "left")
               .join(files_of_jobs(markers, "markers"), "job_id").repartition(n, "target"))
    if rejected is not None:
        rejected.write.mode("overwrite").json(f"{made}/_rejected")
    if new and not fs.rename(hadoop_fs(spark, made)[1], root):
        raise FileExistsError(f"output folder already exists: {folder}")


def run_generation(spark: SparkSession, folder: str, remainder, out_folder: str, mode: str) -> DataFrame:
    """Run all usable jobs into ``out_folder`` and return their lines.

    Lines are rendered once, into a table that the files and the result are read from.
    Jobs that cannot run are listed with their reason in ``<out_folder>/_rejected``.
    """
    jobs, words = read_table(spark, folder, "log_jobs"), log_words(spark, folder)
    planned = job_plans(jobs, words)
    staged = work_dir(spark, "rendered-lines")
    lines = generate_lines(jobs, words, remainder)
    lines.select(*LINE_COLUMNS, "compression").write.parquet(staged)
    lines = spark.read.parquet(staged)
    write_job_outputs(lines, planned.where(F.col("reason").isNull()), out_folder, mode,
                      planned.where(F.col("reason").isNotNull()).select("job_id", "reason"))
    return lines.select(*LINE_COLUMNS)


def generate_rows_last(spark: SparkSession, folder: str) -> DataFrame:
    """Row skeleton of every job, remainder rows to the last shard: ``(job_id, row_id, shard, seq)``."""
    jobs = read_table(spark, folder, "log_jobs").select("job_id", "total", "shards")
    return generate_rows(jobs, "last").select("job_id", "row_id", "shard", "seq")


def generate_rows_drop(spark: SparkSession, folder: str) -> DataFrame:
    """Row skeleton of every job with equal shards, remainder rows dropped."""
    jobs = read_table(spark, folder, "log_jobs").select("job_id", "total", "shards")
    return generate_rows(jobs, "drop").select("job_id", "row_id", "shard", "seq")


def generate_shipped_workload(spark: SparkSession, folder: str, out_folder: str | None = None) -> DataFrame:
    """The shipped workload: 2,000 lines in 4 shards with the 36-token format.

    ``folder`` supplies the word lists.  The lines are also written, key-sorted, into
    one file named ``access.log`` in ``out_folder``, by default a new work folder.
    """
    from logweave.sinks.kv import write_single_file

    words = log_words(spark, folder)
    need = R.needed_lists(R.literal_plan(SHIPPED_FORMAT))
    missing = [n for n in need if words.sizes.get(n, 0) == 0]
    if missing:
        raise ValueError(f"word list(s) needed by the format are missing: {', '.join(missing)}")
    job = spark.createDataFrame(
        [(0, SHIPPED_TOTAL, SHIPPED_SHARDS)], "job_id BIGINT, total BIGINT, shards INT")
    rows = generate_rows(job, "last").withColumn(
        "ts", F.timestamp_seconds(F.unix_seconds(F.to_timestamp(F.lit(SHIPPED_START + "+00:00"),
                                                                "yyyy-MM-dd HH:mm:ssXXX")) + F.col("seq")))
    ctx = R.RowContext(seed=F.lit(DEFAULT_SEED), row_id=F.col("row_id"), ts=F.col("ts"),
                       env=F.array().cast("array<struct<name:string,value:string>>"))
    out = R.render_literal(rows, SHIPPED_FORMAT, ctx, words) \
        .withColumn("log_key", log_key(F.col("ts"))) \
        .select("row_id", "shard", "seq", "ts", "log_key", "log_line")
    write_single_file(out, out_folder or work_dir(spark, "shipped-workload"), DEFAULT_FILE_NAME,
                      "log_key", "log_line")
    return out


def render_all_directives(spark: SparkSession, folder: str) -> DataFrame:
    """Render every log record with one of the usable job formats: ``(rec_id, job_id, log_line)``.

    Each record gets a job by a seeded draw over the usable jobs (numbered in job
    order), and the line is drawn from the record's id and time with that job's
    seed and environment, so all 33 directives, modifiers, wrappers and arguments
    of the job formats are exercised over the whole table.
    """
    words = log_words(spark, folder)
    jobs = read_table(spark, folder, "log_jobs")
    usable = job_plans(jobs, words).where(F.col("reason").isNull() & (F.col("_env.status") == "ok"))
    from logweave.operators.ordering import with_position
    numbered = with_position(usable.select("job_id", "seed", "_plan", R.packed_plan(F.col("_plan"), F.col("env")).alias("_packed_plan")), [F.col("job_id")], name="_jn")
    n_jobs = numbered.count()
    if n_jobs == 0:
        raise ValueError("no usable job format to render")
    max_slots = numbered.select(F.max(F.aggregate(F.col("_plan"), F.lit(0), lambda a, t: a + t["slots"]))) \
        .first()[0] or 0
    rec = _records(spark, folder, "rec_id", "ts") \
        .withColumn("_jn", D.draw(n_jobs, DEFAULT_SEED, F.col("rec_id"), "job"))
    side = F.broadcast(numbered) if n_jobs <= 100_000 else numbered
    paired = rec.join(side, "_jn", "inner")
    ctx = R.RowContext(seed=F.col("seed"), row_id=F.col("rec_id"), ts=F.col("ts"))
    return R.render_planned(paired, F.col("_packed_plan"), ctx, words, int(max_slots)) \
        .select("rec_id", "job_id", "log_line")


__all__ = ["SHIPPED_FORMAT", "COMBINED_FORMAT", "valid_settings"]


def generate_access_log_drop(spark: SparkSession, folder: str) -> DataFrame:
    """Run every job with equal shards (remainder dropped); refuse to write into an existing output."""
    return run_generation(spark, folder, "drop", work_dir(spark, "access-log-drop"), "errorifexists")


def generate_access_log_last(spark: SparkSession, folder: str) -> DataFrame:
    """Run every job with the remainder in the last shard; replace the whole output folder."""
    return run_generation(spark, folder, "last", work_dir(spark, "access-log-last"), "overwrite")


def generate_access_log_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """Run every job with its own remainder rule, compression and file name; replace each job's output."""
    return run_generation(spark, folder, F.col("remainder"), work_dir(spark, "access-log-jobs"), "replace_jobs")
