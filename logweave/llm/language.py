"""Language identification by multilingual mixture inference.

Training counts hashed letter trigrams per language.  A document is then a mixture of languages: every word
was written in one of them, with a likelihood given by its trigrams.  Expectation-maximisation estimates the
proportions.  Of the sets made of the 1, 2, 3, ... strongest languages, the one with the best likelihood less
a penalty per language is selected, and its strongest member is the predicted language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.batches import slices, texts
from logweave.session import read_table

#: Training uses about this many labelled documents, drawn by a hash of their id.
TRAINING_DOCUMENTS = 20_000
BUCKETS = 1 << 16
#: Neighbouring trigrams overlap, so their summed log-likelihoods are scaled down to about one letter each.
OVERLAP = 1 / 3
ROUNDS = 8
#: Log-likelihood that another language must add, times the logarithm of the number of words.
PENALTY = 1.5
UNDETERMINED = "und"


@dataclass
class LanguageModel:
    """Languages in order and the scaled log-probability of every trigram bucket in each of them."""

    languages: list[str]
    log_chances: np.ndarray


_LETTERS = np.zeros(0x110000, bool)


def _letter_table() -> np.ndarray:
    """Which code points are letters; made once per process."""
    if not _LETTERS.any():
        _LETTERS[:] = np.fromiter((chr(point).isalpha() for point in range(0x110000)), bool, 0x110000)
    return _LETTERS


def trigram_words(documents: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of the trigrams around every letter, where words start in them, and the words of each text.

    Words are runs of letters without regard to case; a trigram at a word's edge holds a boundary sign.
    """
    lowered = [text.lower() for text in documents]
    points = np.frombuffer(("\0" + "\0".join(lowered) + "\0").encode("utf-32-le"), np.uint32)
    letters = _letter_table()[points]
    signs = np.where(letters, points, 0)
    mixed = signs[:-2] * np.uint32(0x9E3779B1) + signs[1:-1] * np.uint32(0x85EBCA6B) + signs[2:] * np.uint32(0xC2B2AE35)
    mixed ^= mixed >> np.uint32(15)
    mixed *= np.uint32(0x2C1B3C6D)
    inner = np.flatnonzero(letters[1:-1])
    buckets = (mixed[inner] >> np.uint32(16)).astype(np.int32)
    begins = ~letters[inner]  # inner counts from 1, so this looks at the sign before
    ends = np.cumsum([len(text) + 1 for text in lowered])
    words = np.flatnonzero(begins)
    counts = np.diff(np.searchsorted(inner[words], np.concatenate(([0], ends)))) if documents else np.zeros(0, int)
    return buckets, words, counts


def fit(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn trigram probabilities from rows with a text and a language; other rows are ignored.

    Spark sums the counts; the model holds at most BUCKETS numbers per language.  Without any usable row
    the model knows no language, and every prediction is undetermined.
    """
    rows = labelled.select(F.col(text_col).alias("_text"), F.col(lang_col).alias("_lang")).where(
        "_text is not null and _lang is not null")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "_text", 1 << 19):
            names = np.array(part.column("_lang").to_pylist(), object)
            documents = np.array(texts(part, "_text"), object)
            for name in np.unique(names):
                buckets, _, _ = trigram_words(documents[names == name].tolist())
                sums = np.bincount(buckets, minlength=BUCKETS)
                used = np.flatnonzero(sums)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(used), pa.string()), pa.array(used, pa.int64()),
                     pa.array(sums[used], pa.int64())], ["lang", "bucket", "count"])

    sums = (rows.mapInArrow(count, "lang string, bucket bigint, count bigint")
            .groupBy("lang", "bucket").agg(F.sum("count").alias("count")).toPandas())
    languages = sorted(sums["lang"].unique())
    table = np.ones((BUCKETS, len(languages)))
    for column, name in enumerate(languages):
        mine = sums[sums["lang"] == name]
        table[mine["bucket"].to_numpy(), column] += mine["count"].to_numpy()
    return LanguageModel(languages, (np.log(table / table.sum(axis=0)) * OVERLAP).astype(np.float32))


def _mixtures(chances: np.ndarray, words: np.ndarray, starts: np.ndarray, shares: np.ndarray, rounds: int
              ) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation from ``shares``; returns new shares and the log-likelihood of every text."""
    owner = np.repeat(np.arange(len(starts)), words)
    for _ in range(rounds):
        weighted = chances * shares[owner]
        weighted /= weighted.sum(axis=1, keepdims=True)
        shares = np.add.reduceat(weighted, starts, axis=0) / words[:, None]
    likelihood = np.log(np.maximum((chances * shares[owner]).sum(axis=1), 1e-30))
    return shares, np.add.reduceat(likelihood, starts)


def infer(model: LanguageModel, documents: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Language shares of every text (rows sum to 1 over the selected set) and its number of words.

    Texts without letters, and all texts if the model knows no language, have shares of zero.
    """
    buckets, begins, counts = trigram_words(documents)
    result = np.zeros((len(documents), len(model.languages)), np.float32)
    full = np.flatnonzero(counts)
    if not len(full) or not model.languages:
        return result, counts
    logs = np.add.reduceat(model.log_chances[buckets], begins, axis=0)
    chances = np.exp(np.maximum(logs - logs.max(axis=1, keepdims=True), -30))
    words = counts[full]
    starts = np.cumsum(words) - words
    even = np.full((len(full), len(model.languages)), 1 / len(model.languages), np.float32)
    shares, _ = _mixtures(chances, words, starts, even, ROUNDS)
    order = np.argsort(-shares, axis=1, kind="stable")
    best, chosen = np.full(len(full), -np.inf), shares
    for size in range(1, len(model.languages) + 1):
        allowed = np.zeros_like(shares)
        np.put_along_axis(allowed, order[:, :size], np.take_along_axis(shares, order[:, :size], 1) + 1e-6, 1)
        allowed /= allowed.sum(axis=1, keepdims=True)
        refined, likelihood = _mixtures(chances, words, starts, allowed, 1 if size > 1 else 0)
        value = likelihood - PENALTY * size * np.log(words + 1)
        better = value > best
        if not better.any():
            break
        best = np.where(better, value, best)
        chosen = np.where(better[:, None], refined, chosen)
    result[full] = chosen
    return result, counts


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text",
             keep: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred``, ``score`` (its share, 0 to 1) and ``lang_shares`` (selected languages) to every row.

    The result has ``id_col``, the columns in ``keep`` and the three new ones.  Null texts and texts without
    letters get ``und`` with a score of 0 and no shares.  Rows with null or equal ids are treated one by one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = [id_col, *(keep or [])]
    source = docs.select(*[F.col(f"`{name}`").alias(f"_{i}") for i, name in enumerate(names)],
                         F.col(text_col).alias("_text"))
    columns = [f"_{i}" for i in range(len(names))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        labels = np.array([*model.languages, UNDETERMINED], object)
        for part in slices(batches, "_text", 1 << 19):
            shares, _ = infer(model, texts(part, "_text"))
            known = shares.any(axis=1) if len(model.languages) else np.zeros(len(shares), bool)
            top = np.where(known, shares.argmax(axis=1) if len(model.languages) else 0, len(labels) - 1)
            score = np.clip(shares.max(axis=1, initial=0), 0, 1).astype(float)
            found = [{labels[i]: float(row[i]) for i in np.flatnonzero(row > 1e-3)} for row in shares]
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c) for c in columns), pa.array(labels[top], pa.string()), pa.array(score),
                 pa.array([list(x.items()) for x in found], pa.map_(pa.string(), pa.float64()))],
                [*columns, "lang_pred", "score", "lang_shares"])

    fields = ", ".join(f"{c} {source.schema[c].dataType.simpleString()}" for c in columns)
    found = source.mapInArrow(run, f"{fields}, lang_pred string, score double, lang_shares map<string,double>")
    return found.select(*[F.col(c).alias(n) for c, n in zip(columns, names, strict=True)],
                        "lang_pred", "score", "lang_shares")


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document is kept for testing: a third of all, by the checksum of its id as text."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def fit_on_documents(docs: DataFrame, id_col: str = "doc_id", limit: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Train on about ``limit`` documents that have a language and are not held out."""
    usable = docs.where(F.col("lang").isNotNull() & ~held_out(id_col))
    share = limit / max(usable.count(), 1)
    drawn = F.pmod(F.xxhash64(F.lit("training"), F.col(id_col)), F.lit(1 << 20)) < F.lit(int(share * (1 << 20)) + 1)
    return fit(usable.where(drawn))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, with a flag for those not used in training."""
    docs = read_table(spark, folder, "documents")
    found = identify(docs, fit_on_documents(docs))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
