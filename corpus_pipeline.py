"""Pipeline from raw documents to token ids.

Documents without a recognisable language go, one document of each near-duplicate group stays, repeated passages
are cut out, sources are mixed to their target weights, and the texts are tokenized.  Every stage is written to
the shared checkpoint folder and read again, so a failure costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.llm import bpe, language, mixing, neardup, passages
from logweave.session import read_table, work_dir


def recognised_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents whose text has a recognisable language, and fill in missing languages.

    Null and empty texts go.  Null and repeated ids keep their rows, as do equal rows, and all other columns stay.
    """
    rest = [name for name in docs.columns if name not in ("doc_id", "text")]
    packed = docs.select("doc_id", "text", F.struct(*[F.col(f"`{name}`") for name in rest]).alias("_rest"))
    found = language.identify(packed, language.fit_on_documents(docs), keep=["text", "_rest"])
    filled = {"doc_id": F.col("doc_id"), "text": F.col("text")} | {name: F.col("_rest")[name] for name in rest}
    filled["lang"] = F.coalesce(filled["lang"], "lang_pred")
    return (found.where(F.col("lang_pred") != language.UNDETERMINED)
            .select(*[filled[name].alias(name) for name in docs.columns]))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of near-duplicates.

    Rows with equal ids count as copies of one document: the one whose text sorts first stays.  Rows without an id
    go, since nothing tells them apart.
    """
    kept = neardup.near_duplicates(docs).where("kept").select("doc_id")
    copies = Window.partitionBy("doc_id").orderBy("text")
    return (docs.join(kept, "doc_id", "left_semi").withColumn("_copy", F.row_number().over(copies)).where("_copy = 1")
            .select(*docs.columns))


def without_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut out passages that occur earlier in the corpus; documents that consist of nothing else go.

    A cut can split a character at its edge; the rest of such a character is removed too.  Ids are unique here, as
    the stage before leaves them.  ``n_chars`` is counted anew; other columns stay.
    """
    cut = passages.remove_repeats(docs).select("doc_id", "kept", (F.size("removed") > 0).alias("was_cut"))
    # split characters become U+FFFD; those that the text had itself are set aside meanwhile
    split, own = F.lit("\ufffd"), F.lit("\ufdd0")
    whole = F.make_valid_utf8(F.replace(F.col("kept").cast("string"), split, own))
    text = F.replace(F.replace(whole, split, F.lit("")), own, split)
    cleaned = cut.select("doc_id", text.alias("text"), "was_cut").where("not was_cut or text != ''").select("doc_id", "text")
    others = docs.select(*[F.col(f"`{name}`") for name in docs.columns if name not in ("text", "n_chars")])
    return (others.join(cleaned, "doc_id").withColumn("n_chars", F.length("text").cast("long"))
            .select(*[F.col(f"`{name}`") for name in docs.columns]))


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents so that sources get their target weights, in a global random order.

    A null source counts as a source of its own.  Copies are equal rows, so ids repeat from here on.
    """
    return mixing.mix(docs, mixing.repetition_rates(docs), copy_col=None)


def tokenized(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every document, with their number and digests of the ids and of the decoded text.

    Copies of a document have a row each.  Other columns are left out.
    """
    coded = bpe.round_trip(docs, bpe.vocabulary_text())
    return bpe.digests(coded, keep=["ids"])


STAGES = [
    ("language", recognised_language),
    ("near_duplicates", without_near_duplicates),
    ("repeated_passages", without_repeated_passages),
    ("mixture", mixed_sources),
    ("tokens", tokenized),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; returns the last stage's result."""
    root = work_dir(spark, "corpus")
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
