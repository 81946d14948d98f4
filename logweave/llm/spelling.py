"""Spelling variants in a corpus: words one edit apart, found by pivotal bigrams, and the form each one belongs to.

All bigrams are ordered by how many words hold them, rarest first.  The three first bigrams of a word are its
prefix.  Two of them that don't overlap are its pivots; dynamic programming picks the rarest such pair.

One edit cannot touch both the text up to the end of the first pivot and the text from the second pivot on.  So,
if two words are one edit apart, a pivot of the word whose prefix ends earlier in the order also stands in the
prefix of the other, just as far from the start or from the end, and the text on that side is equal.  The edit
lies in the remaining text, of which either the first or the last half is equal as well.  An equality join on
these texts and on the length finds all such pairs, and the edit distance settles them.
"""

from __future__ import annotations

import functools
import math
import operator
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.session import work_dir

#: Words are made of these letters: A to Z, a to z and U+00C0 to U+00FF.
LETTERS = r"A-Za-zÀ-ÿ"
LEAST_LENGTH, LEAST_COUNT = 7, 2
#: A word's form occurs at least this many times as often.
DOMINANCE = 10
#: Bigrams in the prefix of a word: enough that two of them never overlap.
PREFIX = 3


def lower_a_to_z(text: Column) -> Column:
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(F.lower(text) == text, text).otherwise(F.translate(text, upper, upper.lower()))  # translating is slow


def pivots(grams: list[tuple[int, str, int]]) -> list[tuple[int, str, int]]:
    """The rarest two of some ``(frequency, bigram, position)`` that share no character.

    Going through them by position, the best pair that ends at a bigram joins it to the rarest one that ends before.
    """
    best, rarest, waiting = None, None, []
    for gram in sorted(grams, key=lambda g: g[2]):
        while waiting and waiting[0][2] <= gram[2] - 2:
            rarest = min(filter(None, (rarest, waiting.pop(0))))
        if rarest and (best is None or rarest[0] + gram[0] < best[0]):
            best = (rarest[0] + gram[0], [rarest, gram])
        waiting.append(gram)
    return best[1]


def equal_texts(word: str, end: int, length: int) -> list[str]:
    """What a word of ``length`` characters can share with ``word`` if one edit, after ``end``, tells them apart.

    That is the text up to ``end`` with the first or the last half of what follows.
    """
    half = (length - end - 1) // 2
    return [word[:end + half], f"{word[:end]}|{word[-half:]}"] if half > 0 else [word[:end]]


def _texts(words: DataFrame, frequencies: dict[str, int]) -> DataFrame:
    """The texts by which every word finds others (``seeks``) and by which it is found: ``text``, for ``length``.

    A word is found by all bigrams of its prefix, which holds every occurrence of the last one, and seeks with its
    pivots.  ``letters`` has a bit for each letter of the word.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, entries, letters = [], [], []
            for row, word in enumerate(batch.column("word").to_pylist()):
                size, back = len(word), word[::-1]
                grams = sorted((frequencies[word[i:i + 2]], word[i:i + 2], i) for i in range(size - 1))
                (_, _, first), (_, _, second) = pivots(grams[:PREFIX])
                prefix = [at for rank, gram, at in grams if (rank, gram) <= grams[PREFIX - 1][:2]]
                found = {(text, size, False) for at in prefix for text in equal_texts(word, at + 2, size)}
                found |= {("-" + text, size, False) for at in prefix for text in equal_texts(back, size - at, size)}
                for length in (size - 1, size, size + 1):
                    found |= {(text, length, True) for text in equal_texts(word, first + 2, length)}
                    found |= {("-" + text, length, True) for text in equal_texts(back, size - second, length)}
                rows += [row] * len(found)
                letters += [functools.reduce(operator.or_, (1 << ord(c) % 63 for c in word))] * len(found)
                entries += found
            text, length, seeks = zip(*entries, strict=True) if entries else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [*batch.take(pa.array(rows, pa.int64())).columns, pa.array(letters, pa.int64()), pa.array(text, pa.string()),
                 pa.array(length, pa.int32()), pa.array(seeks, pa.bool_())], ["word", "n", "letters", "text", "length", "seeks"])

    found = words.select("word", "n").mapInArrow(
        run, "word string, n bigint, letters bigint, text string, length int, seeks boolean")
    return found.select("word", "n", "letters", F.xxhash64("text", "length").alias("text"), "seeks")


def near_words(words: DataFrame, folder: str) -> DataFrame:
    """All ordered pairs of words that one inserted, deleted or replaced character tells apart.

    ``words`` holds distinct ``word``s of at least four characters, with their count ``n``.  Returns ``word``, ``n``,
    ``other`` and ``other_n``.  ``folder`` takes the texts they are joined by.
    """
    spark = words.sparkSession
    grams = words.select(F.explode(F.array_distinct(F.transform(
        F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.substring(F.col("word"), i, F.lit(2))))).alias("gram"))
    # letters are few: at most 90 * 90 different bigrams
    frequencies = {r["gram"]: r["count"] for r in grams.groupBy("gram").count().collect()}
    _texts(words, frequencies).write.partitionBy("seeks").parquet(f"{folder}/texts")
    fields = "word string, n bigint, letters bigint, text bigint, seeks boolean"  # a folder without words tells none
    held, seeking = (spark.read.schema(fields).parquet(f"{folder}/texts").where(F.col("seeks") == kind) for kind in (False, True))
    seeking = seeking.select("text", F.col("word").alias("other"), F.col("n").alias("other_n"), F.col("letters").alias("other_letters"))
    few_letters_differ = F.bit_count(F.col("letters").bitwiseXOR(F.col("other_letters"))) <= 2  # cheap, and drops most
    one_edit = F.levenshtein("word", "other", 1) == 1
    one_way = F.struct("word", "n", "other", "other_n")
    other_way = F.struct(F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"), F.col("n").alias("other_n"))
    found = held.join(seeking, (held.text == seeking.text) & few_letters_differ & one_edit)
    return found.select(F.inline(F.array(one_way, other_way))).distinct()


def variant_groups(words: DataFrame, folder: str, dominance: int = DOMINANCE) -> DataFrame:
    """The form and root of every word: ``word``, ``form``, ``root``, ``n``, ``n_near``, ``form_n``.

    A word's form is its most frequent near word (ties: the first in code-point order), if that occurs at least
    ``dominance`` times as often.  Following forms leads to the root; a word without a form is its own.
    """
    spark = words.sparkSession
    best = F.min(F.struct((-F.col("other_n")).alias("low"), "other"))
    near = near_words(words, folder).groupBy("word", "n").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    has_form = -F.col("best.low") >= dominance * F.col("n")
    near.select("word", "n_near", F.when(has_form, F.col("best.other")).alias("form"),
                F.when(has_form, -F.col("best.low")).alias("form_n")).write.parquet(f"{folder}/near")
    near = spark.read.parquet(f"{folder}/near")
    # each step multiplies the count, so chains are short; every join doubles the distance covered
    longest = math.log(max(words.agg(F.max("n")).first()[0] or 1, dominance), dominance)
    roots = near.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(longest + 1))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return (words.join(near, "word", "left").join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n",
                    F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"))


def corpus_words(occurrences: DataFrame, least_count: int = LEAST_COUNT) -> DataFrame:
    """Distinct words that occur often enough, from one row per occurrence: ``word``, ``n``."""
    return occurrences.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_count)


def spelling_variants(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Variant groups of all words of a corpus; see :func:`variant_groups`.

    Words are maximal runs of letters with A to Z lower-cased, of at least 7 letters and 2 occurrences.  Null and
    empty texts have none; repeated documents count each time.  Other columns are ignored, and a corpus without
    words gives no rows.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "spelling-variants")
    runs = docs.select(F.explode(F.regexp_extract_all(text_col, F.lit(f"[{LETTERS}]{{{LEAST_LENGTH},}}"), 0)).alias("run"))
    corpus_words(runs.select(lower_a_to_z(F.col("run")).alias("word"))).write.parquet(f"{folder}/words")
    return variant_groups(spark.read.parquet(f"{folder}/words"), folder)
