"""Row expansion: k-item combinations per group, and keypad spellings of digit codes.

Combinations are built by self-joins on the group key with ``item_1 < item_2 <
...``, which emits each subset once and is exact.  The work is the size of the
result, C(n, k) per group; nothing is collected into one task.  A group that is
hot in the input is split by the join's skew handling.

Keypad spellings: each digit stands for 3 or 4 letters; a code of n digits
gives the product of those counts.  Spellings are numbered so that the first
letter varies fastest and are made in spread chunks of positions, so a long
code does not build a huge array in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.sources.generate import expand_rows

# Letters of the phone keys 2 to 9.
KEYPAD = {"2": "abc", "3": "def", "4": "ghi", "5": "jkl", "6": "mno", "7": "pqrs", "8": "tuv", "9": "wxyz"}


def distinct_items(df: DataFrame, group: str, item: str) -> DataFrame:
    """``(group, item)`` pairs with null items and repeated lines removed."""
    return df.where(F.col(item).isNotNull()).select(group, item).distinct()


def combinations(df: DataFrame, group: str, item: str, k: int) -> DataFrame:
    """Every k-element subset of each group's distinct items: ``(group, item_1, ..., item_k)`` ascending."""
    if k < 1:
        raise ValueError("k must be at least 1")
    items = distinct_items(df, group, item)
    out = items.select(F.col(group), F.col(item).alias("item_1"))
    for j in range(2, k + 1):
        nxt = items.select(F.col(group).alias("_g"), F.col(item).alias(f"item_{j}"))
        out = out.join(nxt, (F.col(group) == F.col("_g")) & (F.col(f"item_{j - 1}") < F.col(f"item_{j}")),
                       "inner").drop("_g")
    return out


def pair_counts(df: DataFrame, group: str, item: str) -> DataFrame:
    """How many groups hold each pair of distinct items: ``(item_1, item_2, baskets)``."""
    pairs = combinations(df, group, item, 2)
    return pairs.groupBy("item_1", "item_2").agg(F.count(F.lit(1)).alias("baskets"))


def valid_code(code: Column, allow_empty: bool = True) -> Column:
    pattern = r"^[2-9]*\z" if allow_empty else r"^[2-9]+\z"  # $ would also match before a final line break
    return code.rlike(pattern)


def _letters_map() -> Column:
    return F.create_map(*[x for d, letters in KEYPAD.items() for x in (F.lit(d), F.lit(letters))])


def expand_codes(df: DataFrame, code: str = "code") -> DataFrame:
    """One row per spelling of every valid code: ``(*df columns, pos, spelling)``.

    Null codes give nothing; codes with characters other than 2-9 are left out
    (see :func:`rejected_codes`).  The empty code gives one empty spelling.  Each
    code's letters and place values are computed once, before its spellings are
    made, so a spelling costs one division and one substring per digit.
    """
    ok = df.where(F.col(code).isNotNull() & valid_code(F.col(code)))
    letters = F.transform(F.split(F.col(code), ""), lambda d: F.try_element_at(_letters_map(), d))
    prepared = ok.withColumn("_letters", F.when(F.col(code) == "", F.array().cast("array<string>"))
                             .otherwise(letters))
    sizes = F.transform(F.col("_letters"), lambda s: F.length(s).cast("bigint"))
    prepared = prepared.withColumn("_place", F.transform(
        F.col("_letters"),
        lambda s, i: F.aggregate(F.slice(sizes, 1, i), F.lit(1).cast("bigint"), lambda a, x: a * x)))
    count = F.aggregate(sizes, F.lit(1).cast("bigint"), lambda a, x: a * x)
    rows = expand_rows(prepared, count, name="pos")
    chars = F.transform(F.col("_letters"), lambda s, i: F.substr(
        s, (F.pmod(F.floor(F.col("pos") / F.get(F.col("_place"), i)), F.length(s)) + 1).cast("int"), F.lit(1)))
    return rows.withColumn("spelling", F.array_join(chars, "")).drop("_letters", "_place")


def rejected_codes(df: DataFrame, code: str = "code") -> DataFrame:
    """Non-null codes holding a character other than the digits 2 to 9."""
    return df.where(F.col(code).isNotNull() & ~valid_code(F.col(code)))


def spelling_bounds(code: Column) -> tuple[Column, Column]:
    """The first and the last spelling of a valid code in alphabetical order."""
    digits = "".join(KEYPAD)
    first, last = ("".join(letters[at] for letters in KEYPAD.values()) for at in (0, -1))
    return F.translate(code, digits, first), F.translate(code, digits, last)


def keypad_code_of(word: Column) -> Column:
    """The digit code that spells a lower-case a-z word (null for other words)."""
    digits = "".join(d * len(letters) for d, letters in KEYPAD.items())
    alphabet = "".join(KEYPAD.values())
    return F.when(word.rlike(r"^[a-z]+\z"), F.translate(word, alphabet, digits))


def codes_spelling_words(codes: DataFrame, words: DataFrame, code: str = "code", word: str = "word") -> DataFrame:
    """Codes whose spellings include a word: ``(*codes columns, word)``, one row per distinct word.

    Instead of spelling every code out, each word is turned into its one code
    and the two sides are joined on the code.
    """
    word_codes = words.select(F.col(word).alias("word")).distinct() \
        .select("word", keypad_code_of(F.col("word")).alias("_wc")).where(F.col("_wc").isNotNull())
    ok = codes.where(F.col(code).isNotNull() & valid_code(F.col(code), allow_empty=False))
    return ok.join(word_codes, F.col(code) == F.col("_wc"), "inner").drop("_wc")


def one_shorter(text: Column) -> Column:
    """The text itself and every text made by leaving out one of its characters."""
    shorter = F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.concat(
        F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))
    return F.when(text == "", F.array(text)).otherwise(F.array_distinct(F.concat(F.array(text), shorter)))


def codes_near_words(codes: DataFrame, words: DataFrame, code: str = "code", word: str = "word") -> DataFrame:
    """Words whose digits equal a code or differ from it by one character: ``(*codes columns, word, edits)``.

    Texts one edit apart have a common text in their :func:`one_shorter` sets, so an equality join on those finds
    all pairs.  Only distinct codes and digit strings are joined; a text is shared by few of them.  Words with
    other characters than a to z, and null codes, match nothing.
    """
    spelled = words.select(F.col(word).alias("word")).distinct() \
        .select("word", keypad_code_of(F.col("word")).alias("_digits")).where(F.col("_digits").isNotNull())
    asked = codes.select(F.col(code).alias("_code")).where("_code is not null").distinct()
    one = asked.select("_code", F.explode(one_shorter(F.col("_code"))).alias("_text"))
    other = spelled.select("_digits").distinct().select("_digits", F.explode(one_shorter(F.col("_digits"))).alias("_text"))
    edits = F.levenshtein("_code", "_digits")
    near = one.join(other, "_text").select("_code", "_digits").distinct().withColumn("edits", edits).where("edits <= 1")
    return (codes.join(near, codes[code] == near["_code"]).join(spelled, "_digits")
            .select(*[codes[c] for c in codes.columns], "word", "edits"))
