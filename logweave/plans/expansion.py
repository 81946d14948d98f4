"""Row-expansion jobs over baskets and keypad codes."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators.dictionaries import latest_words
from logweave.operators.expand import (codes_near_words, codes_spelling_words, combinations, expand_codes,
                                       pair_counts, rejected_codes)
from logweave.session import read_table


def basket_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Every 2-item combination of the distinct items of each basket."""
    baskets = read_table(spark, folder, "baskets").select("basket_id", "item_id")
    return combinations(baskets, "basket_id", "item_id", 2)


def basket_triples(spark: SparkSession, folder: str) -> DataFrame:
    """Every 3-item combination of the distinct items of each basket."""
    baskets = read_table(spark, folder, "baskets").select("basket_id", "item_id")
    return combinations(baskets, "basket_id", "item_id", 3)


def basket_pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    """In how many baskets each pair of items is bought together."""
    baskets = read_table(spark, folder, "baskets").select("basket_id", "item_id")
    return pair_counts(baskets, "basket_id", "item_id")


def expand_keypad_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every spelling of every valid keypad code: ``(code_id, code, pos, spelling)``."""
    codes = read_table(spark, folder, "keypad_codes").select("code_id", "code")
    return expand_codes(codes).select("code_id", "code", "pos", "spelling")


def rejected_keypad_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes that hold characters other than the digits 2 to 9: ``(code_id, code)``."""
    codes = read_table(spark, folder, "keypad_codes").select("code_id", "code")
    return rejected_codes(codes)


def keypad_dictionary_words(spark: SparkSession, folder: str) -> DataFrame:
    """Keypad codes whose spellings are words of the lower-case English list: ``(code_id, code, word)``."""
    codes = read_table(spark, folder, "keypad_codes").select("code_id", "code")
    words = latest_words(read_table(spark, folder, "dict_lines")).where(F.col("name") == "Englishwords_lower")
    return codes_spelling_words(codes, words).select("code_id", "code", "word")


def keypad_near_words(spark: SparkSession, folder: str) -> DataFrame:
    """Lower-case English words that each code means if up to one character is wrong: ``(code_id, code, word, edits)``."""
    codes = read_table(spark, folder, "keypad_codes").select("code_id", "code")
    words = latest_words(read_table(spark, folder, "dict_lines")).where(F.col("name") == "Englishwords_lower")
    return codes_near_words(codes, words)


def frequent_item_sets(spark: SparkSession, folder: str, percent: int = 1) -> DataFrame:
    """Sets of two or more items that at least ``percent`` % of all baskets hold completely.

    Baskets without items count as baskets.
    """
    lines = read_table(spark, folder, "baskets").select("basket_id", "item_id")
    baskets = lines.groupBy("basket_id").agg(F.collect_set("item_id").alias("items"))
    total = max(baskets.count(), 1)
    least = max(-(-total * percent // 100), 1)
    # Half a basket less than the least count, so that rounding a fraction cannot shift the limit.
    model = FPGrowth(itemsCol="items", minSupport=(least - 0.5) / total).fit(baskets)
    return model.freqItemsets.where(F.size("items") >= 2).select(
        F.array_sort("items").alias("items"), F.size("items").alias("size"), F.col("freq").alias("baskets"),
        (F.col("freq") / F.lit(total)).alias("support"))
