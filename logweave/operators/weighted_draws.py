"""Drawing words in proportion to their weights with an alias table.

The table has one equally likely bucket per word.  A bucket belongs to its word up to a threshold and to one other
word, the alias, above it.  So a draw looks up one bucket and compares one number, however uneven the weights are.

Words lighter than the average leave room in their buckets, and heavier ones overflow.  Room and overflow are
laid out along one line: a bucket is filled by the heavy word at whose place on the line its room begins.  Where
room reaches past the end of a heavy word's overflow, that word gives up part of its own bucket to the next heavy
word.  Running totals and one ordered pass therefore build the table in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.functions.draws import draw
from logweave.operators.ordering import with_last_before, with_position, with_running_total

EXACT = "decimal(38,0)"  # weight times number of words exceeds 64 bits for large corpora


def alias_table(weights: DataFrame) -> tuple[DataFrame, int, int]:
    """The table ``(bucket, word, threshold, alias)`` for distinct words and positive whole weights ``n``.

    Also returns the number of buckets and the total weight.  A word is drawn by a uniform bucket and a uniform
    number below the total: the bucket's word if the number is below ``threshold``, else its ``alias``.
    """
    size = weights.agg(F.count(F.lit(1)).alias("words"), F.sum("n").alias("total")).first()
    if not size["words"]:
        raise ValueError("cannot draw from an empty word list")
    words, total = size["words"], int(size["total"])
    spare = F.col("n").cast(EXACT) * F.lit(words) - F.lit(total)
    placed = with_position(weights.select("word", "n"), ["word"], name="bucket").select(
        "word", "bucket", (spare > 0).alias("heavy"), F.abs(spare).cast(EXACT).alias("amount"))
    line = with_running_total(placed, ["bucket"], "amount", groups=["heavy"], name="begin", kind=EXACT) \
        .withColumn("rank", F.when(F.col("heavy"), 0).otherwise(1))
    end = F.col("begin") + F.col("amount")
    order = ["begin", "rank", "bucket"]
    line = with_last_before(line, order, {
        "heavy_word": F.when(F.col("heavy"), F.col("word")),
        "room_end": F.when(~F.col("heavy"), end)})
    # what the next heavy word must add to this one's bucket is seen from there
    line = with_last_before(line, order, {
        "next_word": F.when(F.col("heavy"), F.col("word")),
        "lacking": F.when(F.col("heavy"), F.greatest(F.coalesce("room_end", F.lit(0)) - F.col("begin"), F.lit(0)))}, backwards=True)
    lacking = F.when(F.col("heavy"), F.coalesce("lacking", F.lit(0))).otherwise(F.col("amount"))
    table = line.select(
        "bucket", "word", (F.lit(total) - lacking).cast("bigint").alias("threshold"),
        F.when(lacking > 0, F.when(F.col("heavy"), F.col("next_word")).otherwise(F.col("heavy_word"))).alias("alias"))
    return table, words, total


def draw_weighted(df: DataFrame, row_id: str, table: DataFrame, words: int, total: int, seed: int, salt: str,
                  name: str = "value") -> DataFrame:
    """Add a word drawn by its weight to every row; rows with equal ids get equal words."""
    drawn = df.withColumn("_bucket", draw(words, seed, F.col(row_id), salt, "bucket")) \
        .withColumn("_level", draw(total, seed, F.col(row_id), salt, "level"))
    buckets = table.select(F.col("bucket").alias("_bucket"), F.col("word").alias("_word"), "threshold", "alias")
    value = F.when(F.col("_level") < F.col("threshold"), F.col("_word")).otherwise(F.col("alias"))
    return drawn.join(buckets, "_bucket").select(*df.columns, value.alias(name))
