"""Tokenizers, lower-casing and word counts over text columns.

Two tokenizers are offered:

* ``space``: split each line at every single space; leading and inner empty
  tokens are kept, trailing ones dropped; an empty line is one empty token.
* ``whitespace``: maximal runs of characters other than space, tab, LF, CR and
  form feed; no empty tokens.

Word counts explode tokens and group by word; Spark aggregates partially before
the shuffle, so a very frequent word costs no more than a rare one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.functions.text import (lower_case as lower_expr, space_tokens, split_lines,
                                     whitespace_tokens)

MODES = ("space", "whitespace")


def token_array(line: Column, mode: str) -> Column:
    if mode == "space":
        return space_tokens(line)
    if mode == "whitespace":
        return whitespace_tokens(line)
    raise ValueError(f"unknown tokenizer mode {mode!r}; use one of {MODES}")


def tokenize(lines: DataFrame, col: str = "line", mode: str = "whitespace",
             keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per token: ``(*keep, pos, token)`` with 1-based ``pos`` within the line."""
    return lines.select(*keep, F.posexplode(token_array(F.col(col), mode)).alias("_p", "token")) \
        .select(*keep, (F.col("_p") + 1).cast("int").alias("pos"), "token")


def body_tokens(files: DataFrame, body: str, mode: str) -> Column:
    """All tokens of a whole text body.

    Whitespace tokens never cross a line break, so the body is tokenized at once;
    space tokens need the lines first.
    """
    if mode == "whitespace":
        return whitespace_tokens(F.col(body))
    return F.flatten(F.transform(split_lines(F.col(body)), lambda ln: space_tokens(ln)))


def word_count(df: DataFrame, col: str, mode: str = "whitespace", lower: bool = False,
               whole_text: bool = False) -> DataFrame:
    """``(word, count)`` over the text in ``col``; null text gives no tokens.

    With ``whole_text`` the column holds whole bodies with line breaks; otherwise
    it holds single lines.
    """
    tokens = body_tokens(df, col, mode) if whole_text else token_array(F.col(col), mode)
    words = df.select(F.explode(tokens).alias("word"))
    if lower:
        words = words.select(lower_expr(F.col("word")).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def sum_by_key(df: DataFrame, key: str, value: str, total: str = "total",
               rows: str | None = None) -> DataFrame:
    """Sum ``value`` per ``key`` (null keys form one group; null values are skipped)."""
    aggs = [F.sum(value).cast("bigint").alias(total)]
    if rows:
        aggs.append(F.count(F.lit(1)).alias(rows))
    return df.groupBy(key).agg(*aggs)


def with_lower_case(df: DataFrame, col: str, name: str) -> DataFrame:
    return df.withColumn(name, lower_expr(F.col(col)))


def register_lower_case_function(spark, name: str = "to_lower_case") -> None:
    """Register a session SQL function ``name(s)`` that lower-cases ``s`` (null in, null out).

    It is a SQL function, not a Python UDF, so it runs in the JVM like ``lower``.
    """
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING) RETURNS STRING RETURN lower(s)")
