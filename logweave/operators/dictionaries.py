"""Word lists as ordered, numbered value domains, and their registry.

A word list arrives as raw lines ``(load_id, list_name, line_no, raw_line)``.
Its words are the non-empty lines trimmed of leading and trailing characters
up to U+0020; duplicates stay.  A domain keeps the words up to a length, orders
them (by bytes, or by lower-cased bytes then bytes), numbers them from 0 and
doubles every apostrophe.  Numbering is a range-partitioned global position,
so a list of any size is numbered without a single-task window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.functions.text import control_trim, double_quotes
from logweave.operators.ordering import with_position

REGISTRY_FIELDS = ("code", "tag", "vtype", "case_flag")


def parse_case_flag(flag: Column) -> Column:
    """Case sensitivity as written in a manifest (``true``, `` TRUE``...) as a boolean."""
    return F.lower(control_trim(flag)) == "true"


def list_words(lines: DataFrame) -> DataFrame:
    """``(load_id, name, line_no, word)``: non-empty lines, trimmed, duplicates kept."""
    return lines.where(F.col("raw_line") != "").select(
        "load_id",
        F.col("list_name").alias("name"),
        "line_no",
        control_trim(F.col("raw_line")).alias("word"),
    )


def latest_lines(lines: DataFrame) -> DataFrame:
    """Keep, for each list, only the lines of the highest load that has lines for it."""
    latest = lines.groupBy(F.col("list_name").alias("_ln")).agg(F.max("load_id").alias("_latest"))
    return lines.join(latest, (F.col("list_name") == F.col("_ln")) & (F.col("load_id") == F.col("_latest")),
                      "left_semi")


def latest_words(lines: DataFrame) -> DataFrame:
    return list_words(latest_lines(lines))


def require_lists(words: DataFrame, names) -> dict[str, int]:
    """Word counts of the named lists; raises if any of them has no words."""
    wanted = list(dict.fromkeys(names))
    counts = {r["name"]: r["n"] for r in
              words.where(F.col("name").isin(wanted)).groupBy("name").agg(F.count(F.lit(1)).alias("n")).collect()}
    missing = [n for n in wanted if counts.get(n, 0) == 0]
    if missing:
        raise ValueError(f"unknown or empty word list(s): {', '.join(missing)}")
    return counts


def domain_order(case_sensitive: bool) -> list[Column]:
    if case_sensitive:
        return [F.col("word"), F.col("line_no")]
    return [F.lower(F.col("word")), F.col("word"), F.col("line_no")]


def build_domains(words: DataFrame, max_length: int, case_sensitive: bool,
                  escape_quotes: bool = True) -> DataFrame:
    """Number every list in ``words``: ``(name, idx, word, sort_word)``.

    ``sort_word`` is the unescaped word in the domain's comparison form (lower-cased
    when case-insensitive), used for range slices.
    """
    kept = words.where(F.length("word") <= max_length)
    numbered = with_position(kept, domain_order(case_sensitive), groups=["name"], name="idx")
    sort_word = F.col("word") if case_sensitive else F.lower(F.col("word"))
    out_word = double_quotes(F.col("word")) if escape_quotes else F.col("word")
    return numbered.select("name", "idx", out_word.alias("word"), sort_word.alias("sort_word"))


def build_domain(words: DataFrame, name: str, max_length: int, case_sensitive: bool,
                 escape_quotes: bool = True) -> DataFrame:
    """The domain of one list: ``(idx, word, sort_word)``.  An unknown list is an error."""
    require_lists(words, [name])
    return build_domains(words.where(F.col("name") == name), max_length, case_sensitive,
                         escape_quotes).drop("name")


def with_neighbours(domain: DataFrame) -> DataFrame:
    """Add ``prev_word`` and ``next_word``: the entries at ``idx - 1`` and ``idx + 1``."""
    prev = domain.select((F.col("idx") + 1).alias("_pi"), F.col("word").alias("prev_word"))
    nxt = domain.select((F.col("idx") - 1).alias("_ni"), F.col("word").alias("next_word"))
    return (domain.join(prev, F.col("idx") == F.col("_pi"), "left")
            .join(nxt, F.col("idx") == F.col("_ni"), "left")
            .drop("_pi", "_ni"))


def slice_domain(domain: DataFrame, lower: str, upper: str, step: int = 1,
                 case_sensitive: bool = True) -> DataFrame:
    """Entries whose comparison word lies in ``[lower, upper]``, then every ``step``-th from the first.

    Returns ``(idx, domain_idx, word)`` with ``idx`` 0-based within the slice.  The
    range is on the domain's own order key, so the matches are one contiguous run
    and a match's place in the slice is its distance from the first match.  For a
    domain built without regard to case, pass ``case_sensitive=False``: the bounds
    then ignore case too.
    """
    if not case_sensitive:
        lower, upper = lower.lower(), upper.lower()
    if step < 1:
        raise ValueError("step must be at least 1")
    if upper < lower:
        raise ValueError(f"slice bounds are reversed: {lower!r} > {upper!r}")
    matches = domain.where(F.col("sort_word").between(F.lit(lower), F.lit(upper)))
    first = matches.agg(F.min("idx")).first()[0]
    if first is None:
        return matches.select(F.col("idx").alias("idx"), F.col("idx").alias("domain_idx"), "word")
    pos = F.col("idx") - F.lit(first)
    return matches.where(pos % step == 0).select(
        (pos / step).cast("bigint").alias("idx"),
        F.col("idx").alias("domain_idx"),
        "word",
    )


def head_values(sliced: DataFrame, n: int) -> DataFrame:
    """The first ``n`` entries of a slice (fewer when it is smaller)."""
    return sliced.where(F.col("idx") < n)


def lookup_values(df: DataFrame, index: Column, domain: DataFrame, name: str = "word",
                  broadcast_domain: bool = False) -> DataFrame:
    """Add the domain entry at position ``index`` for every row; a missing entry fails the job."""
    entries = domain.select(F.col("idx").alias("_lookup_idx"), F.col("word").alias("_lookup_word"))
    if broadcast_domain:
        entries = F.broadcast(entries)
    joined = df.withColumn("_want", index.cast("bigint")).join(
        entries, F.col("_want") == F.col("_lookup_idx"), "left")
    checked = F.when(
        F.col("_lookup_idx").isNull(),
        F.raise_error(F.concat(F.lit("index outside the domain: "),
                               F.coalesce(F.col("_want").cast("string"), F.lit("null")))),
    ).otherwise(F.col("_lookup_word"))
    return joined.withColumn(name, checked).drop("_want", "_lookup_idx", "_lookup_word")


def upsert_registry(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Insert new names and replace the fields of existing ones; nothing is deleted.

    Both sides hold ``name`` plus the registry fields.  The result adds ``source``:
    ``incoming`` or ``current``.
    """
    fields = ["name", *REGISTRY_FIELDS]
    kept = current.select(*fields).join(incoming.select("name"), "name", "left_anti") \
        .withColumn("source", F.lit("current"))
    return incoming.select(*fields).withColumn("source", F.lit("incoming")).unionByName(kept)


def changed_lists(current: DataFrame, incoming: DataFrame, detect: str) -> DataFrame:
    """Names of the incoming lists whose words differ from the current ones.

    ``detect="count"`` compares word counts only (a list not yet stored has 0);
    ``detect="content"`` compares the multisets of words, ignoring line order.
    """
    keys = {"count": ["name"], "content": ["name", "word"]}.get(detect)
    if keys is None:
        raise ValueError(f"unknown change test: {detect!r}")
    new = incoming.groupBy(*keys).agg(F.count(F.lit(1)).alias("_new"))
    old = current.join(incoming.select("name").distinct(), "name", "left_semi").groupBy(*keys) \
        .agg(F.count(F.lit(1)).alias("_old"))
    return new.join(old, keys, "full_outer").where(~F.col("_new").eqNullSafe(F.col("_old"))).select("name").distinct()


def refresh_words(current: DataFrame, incoming_lines: DataFrame, detect: str = "content") -> DataFrame:
    """Replace a stored list's words by an incoming load's words when the list changed.

    ``current`` is ``(name, line_no, word, from_load)``; ``incoming_lines`` are the raw
    lines of one load.  Lists that it has no words for stay as they are.
    """
    incoming = list_words(incoming_lines).select(
        "name", "line_no", "word", F.col("load_id").cast("int").alias("from_load"))
    changed = changed_lists(current, incoming, detect)
    kept = current.join(changed, "name", "left_anti")
    fresh = incoming.join(changed, "name", "left_semi")
    return kept.unionByName(fresh)
