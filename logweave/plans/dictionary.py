"""Word-list jobs: loading manifests and lines, building and querying value domains.

Inputs are ``dict_manifest`` (registry entries per load) and ``dict_lines`` (raw
lines of the word-list files per load).  Registry and word tables written by the
replay jobs go under the shared checkpoint folder, one folder per load, so a
rerun after a stop can start from the last written load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.text import double_quotes, whitespace_tokens
from logweave.operators import dictionaries as DD
from logweave.operators.domain_search import nearest_entries, slice_requests
from logweave.operators.expand import spelling_bounds, valid_code
from logweave.operators.stored_domains import moved_entries, read_domains, store_domains, update_domains
from logweave.session import read_table, work_dir

REGISTRY_COLUMNS = ["name", "code", "tag", "vtype", "case_flag"]


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "dict_lines")


def _manifest(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "dict_manifest")


def load_lists(spark: SparkSession, folder: str, load_id: int = 1, out_folder: str | None = None) -> DataFrame:
    """Registry entries and cleaned words of one manifest load.

    One row per word of a declared list: ``(name, code, tag, vtype, case_flag,
    line_no, word)``.  Lines of undeclared lists are ignored; declared lists
    without lines give no rows (see :func:`lists_without_lines`).  With
    ``out_folder`` the registry and the words are written as Parquet tables.
    """
    manifest = _manifest(spark, folder).where(F.col("load_id") == load_id).select(*REGISTRY_COLUMNS)
    words = DD.list_words(_lines(spark, folder).where(F.col("load_id") == load_id))
    joined = manifest.join(words.select("name", "line_no", "word"), "name", "inner")
    if out_folder:
        manifest.write.mode("overwrite").parquet(f"{out_folder}/registry")
        joined.select("name", "line_no", "word").write.mode("overwrite").parquet(f"{out_folder}/words")
        lists_without_lines(manifest, _lines(spark, folder).where(F.col("load_id") == load_id)) \
            .write.mode("overwrite").parquet(f"{out_folder}/lists_without_lines")
    return joined.select(*REGISTRY_COLUMNS, "line_no", "word")


def lists_without_lines(registry: DataFrame, lines: DataFrame) -> DataFrame:
    """Registered names that have no lines at all: ``(name)``."""
    return registry.select("name").distinct().join(
        lines.select(F.col("list_name").alias("name")).distinct(), "name", "left_anti")


def dict_load_lists(spark: SparkSession, folder: str) -> DataFrame:
    """The first manifest load and its words, written as registry and word tables."""
    return load_lists(spark, folder, 1, work_dir(spark, "dict-load"))


def dict_registry_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The registry of load 1 upserted with load 2: ``(name, code, tag, vtype, case_flag, source)``."""
    manifest = _manifest(spark, folder)
    current = manifest.where(F.col("load_id") == 1)
    incoming = manifest.where(F.col("load_id") == 2)
    return DD.upsert_registry(current, incoming).select(*REGISTRY_COLUMNS, "source")


def replay_registry(spark: SparkSession, manifest: DataFrame, out_folder: str,
                    lines: DataFrame | None = None) -> DataFrame:
    """Apply every manifest load in ascending order; the registry is written after each load.

    Result: ``(name, code, tag, vtype, case_flag, first_load, last_load)``.  The
    loop runs once per load (a handful); each step is a distributed job whose
    input is the table the previous step wrote.
    """
    loads = [r[0] for r in manifest.select("load_id").distinct().orderBy("load_id").collect()]
    schema = "name STRING, code STRING, tag STRING, vtype STRING, case_flag STRING, first_load INT, last_load INT"
    registry = spark.createDataFrame([], schema)
    for load in loads:
        incoming = manifest.where(F.col("load_id") == load).select(*REGISTRY_COLUMNS)
        merged = DD.upsert_registry(registry, incoming)
        firsts = registry.select("name", "first_load")
        step = merged.join(firsts, "name", "left").select(
            *REGISTRY_COLUMNS,
            F.coalesce(F.col("first_load"), F.lit(load)).cast("int").alias("first_load"),
            F.when(F.col("source") == "incoming", F.lit(load))
            .otherwise(None).cast("int").alias("_set"),
        )
        lasts = registry.select(F.col("name").alias("_n"), F.col("last_load").alias("_prev"))
        step = step.join(lasts, F.col("name") == F.col("_n"), "left").select(
            *REGISTRY_COLUMNS, "first_load", F.coalesce("_set", "_prev").cast("int").alias("last_load"))
        path = f"{out_folder}/registry/load={load}"
        step.write.mode("overwrite").parquet(path)
        registry = spark.read.parquet(path)
    if lines is not None:
        lists_without_lines(registry, lines).write.mode("overwrite").parquet(f"{out_folder}/lists_without_lines")
    return registry


def dictionary_init_registry(spark: SparkSession, folder: str) -> DataFrame:
    """Registry after replaying every manifest load in order."""
    return replay_registry(spark, _manifest(spark, folder), work_dir(spark, "dict-registry"),
                           _lines(spark, folder))


def replay_words(spark: SparkSession, manifest: DataFrame, lines: DataFrame, out_folder: str,
                 detect: str = "count") -> DataFrame:
    """Replay the word-list loads in order; a sent list replaces the stored words when changed.

    A load sends a list when it has lines for a list registered so far.  With
    ``detect="count"`` only a changed word count replaces the stored words.  The
    words table is written after each load.  Result: ``(name, line_no, word, from_load)``.
    """
    loads = [r[0] for r in manifest.select("load_id").distinct().orderBy("load_id").collect()]
    stored = spark.createDataFrame([], "name STRING, line_no BIGINT, word STRING, from_load INT")
    for load in loads:
        registered = manifest.where(F.col("load_id") <= load).select(F.col("name").alias("list_name")).distinct()
        sent = lines.where(F.col("load_id") == load).join(registered, "list_name", "left_semi")
        step = DD.refresh_words(stored, sent, detect)
        path = f"{out_folder}/words/load={load}"
        step.write.mode("overwrite").parquet(path)
        stored = spark.read.parquet(path)
    return stored


def dictionary_init_words(spark: SparkSession, folder: str) -> DataFrame:
    """Stored words after replaying every load with the count-based change test."""
    return replay_words(spark, _manifest(spark, folder), _lines(spark, folder),
                        work_dir(spark, "dict-words"), "count")


def _refresh(spark: SparkSession, folder: str, detect: str) -> DataFrame:
    lines = _lines(spark, folder)
    current = DD.list_words(lines.where(F.col("load_id") == 1)).select(
        "name", "line_no", "word", F.col("load_id").cast("int").alias("from_load"))
    return DD.refresh_words(current, lines.where(F.col("load_id") == 2), detect) \
        .select("name", "line_no", "word", "from_load")


def dict_words_refresh_count(spark: SparkSession, folder: str) -> DataFrame:
    """Words of load 1 refreshed from load 2 only where a list's word count changed."""
    return _refresh(spark, folder, "count")


def dict_words_refresh_content(spark: SparkSession, folder: str) -> DataFrame:
    """Words of load 1 refreshed from load 2 wherever a list's words changed."""
    return _refresh(spark, folder, "content")


def _domain(spark: SparkSession, folder: str, name: str, max_length: int, case_sensitive: bool) -> DataFrame:
    words = DD.latest_words(_lines(spark, folder))
    return DD.build_domain(words, name, max_length, case_sensitive)


def dict_domain_insensitive(spark: SparkSession, folder: str) -> DataFrame:
    """Case-insensitive domain of ``Languages`` (words up to 12 characters): ``(idx, word)``."""
    return _domain(spark, folder, "Languages", 12, False).select("idx", "word")


def dict_domain_sensitive(spark: SparkSession, folder: str) -> DataFrame:
    """Case-sensitive domain of ``Lastnames``: ``(idx, word)``."""
    return _domain(spark, folder, "Lastnames", 200, True).select("idx", "word")


def dict_domain_englishwords(spark: SparkSession, folder: str) -> DataFrame:
    """Case-insensitive domain of the large ``Englishwords`` list: ``(idx, word)``."""
    return _domain(spark, folder, "Englishwords", 200, False).select("idx", "word")


def dict_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Each ``Languages`` entry with the entries before and after it."""
    domain = _domain(spark, folder, "Languages", 12, False)
    return DD.with_neighbours(domain.select("idx", "word")).select("idx", "word", "prev_word", "next_word")


def dict_slice(spark: SparkSession, folder: str) -> DataFrame:
    """Every third ``Languages`` entry between ``b`` and ``n``: ``(idx, domain_idx, word)``."""
    domain = _domain(spark, folder, "Languages", 12, False)
    return DD.slice_domain(domain, "b", "n", 3, case_sensitive=False)


def dict_head(spark: SparkSession, folder: str) -> DataFrame:
    """The first ten entries of the ``a``..``z`` step-2 slice of ``Colors``: ``(idx, word)``."""
    domain = _domain(spark, folder, "Colors", 200, True)
    return DD.head_values(DD.slice_domain(domain, "a", "z", 2), 10).select("idx", "word")


def dict_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """For every log record, the ``States`` entry at its load batch: ``(rec_id, load_batch, word)``."""
    domain = _domain(spark, folder, "States", 200, False)
    size = domain.count()
    records = read_table(spark, folder, "access_records").select("rec_id", "load_batch")
    return DD.lookup_values(records, F.col("load_batch"), domain, "word",
                            broadcast_domain=size <= 2_000_000).select("rec_id", "load_batch", "word")


def corpus_word_domain(spark: SparkSession, folder: str) -> DataFrame:
    """Case-sensitive domain of the distinct whitespace tokens of all text files (up to 20 characters)."""
    files = read_table(spark, folder, "text_files").select("body")
    distinct = files.select(F.explode(whitespace_tokens(F.col("body"))).alias("word")).distinct()
    words = distinct.select(F.lit("corpus").alias("name"), "word", F.lit(0).cast("bigint").alias("line_no"))
    return DD.build_domains(words, 20, case_sensitive=True).select("idx", "word")


def corpus_words(spark: SparkSession, folder: str) -> DataFrame:
    """Every whitespace-separated word of all text files, one row per occurrence: ``(word)``."""
    return read_table(spark, folder, "text_files").select(F.explode(whitespace_tokens(F.col("body"))).alias("word"))


def dict_slice_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The slice of the lower-case English domain that each keypad code spans, from its first to its last spelling."""
    codes = read_table(spark, folder, "keypad_codes").where(valid_code(F.col("code"), allow_empty=False))
    lower, upper = spelling_bounds(F.col("code"))
    requests = codes.select("code_id", lower.alias("lower_bound"), upper.alias("upper_bound"), F.length("code").alias("step"))
    return slice_requests(_domain(spark, folder, "Englishwords_lower", 200, True), requests)


def corpus_nearest_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each corpus word is in the English word list, and the entries just before and after it."""
    words = DD.latest_words(_lines(spark, folder)).where((F.col("name") == "Englishwords") & (F.col("word") != ""))
    return nearest_entries(corpus_words(spark, folder).distinct(), words)


def dict_domain_update(spark: SparkSession, folder: str) -> DataFrame:
    """Stored domains of the first load after an update by the second: ``(name, idx, word, old_idx)``."""
    words = DD.list_words(_lines(spark, folder)).where(F.length("word") <= 200)
    store = work_dir(spark, "stored-domains")
    store_domains(words.where("load_id = 1"), store)
    update_domains(spark, store, 1, words.where("load_id = 2"))
    moved = moved_entries(read_domains(spark, store, 1), read_domains(spark, store, 2))
    return moved.select("name", "idx", double_quotes(F.col("word")).alias("word"), "old_idx")
