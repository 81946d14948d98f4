"""Column expressions for lines, tokens and case, built from Spark's own functions.

All of them run inside the JVM and take part in whole-stage code generation;
none calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A line ends at CRLF, CR or LF; CRLF counts as one break.
LINE_BREAK = r"\r\n|\r|\n"
# Whitespace for the second word-count tokenizer: space, tab, LF, CR and form feed.
# Vertical tab (U+000B) is an ordinary character.
WHITESPACE_TOKEN = r"[^ \t\n\r\f]+"
# Leading or trailing characters up to U+0020, as the JVM's String.trim removes them.
EDGE_CONTROL = r"^[\x00-\x20]+|[\x00-\x20]+\z"


def empty_strings() -> Column:
    return F.array().cast("array<string>")


def split_lines(body: Column) -> Column:
    """Lines of a text body: breaks at LF, CR or CRLF; a final break adds no empty line.

    An empty body has no lines; a body of one break has one empty line.
    """
    parts = F.split(body, LINE_BREAK, -1)
    ends_with_break = F.substring(body, -1, 1).isin("\n", "\r")
    return (
        F.when(body == "", empty_strings())
        .when(ends_with_break, F.slice(parts, 1, F.size(parts) - 1))
        .otherwise(parts)
    )


def space_tokens(line: Column) -> Column:
    """Split at each single space, keeping leading and inner empty tokens.

    Trailing empty tokens are dropped, an empty line gives one empty token and an
    all-space line none; tabs and other blanks are ordinary characters.
    """
    right_trimmed = F.rtrim(line)
    return (
        F.when(line == "", F.array(F.lit("")))
        .when(right_trimmed == "", empty_strings())
        .otherwise(F.split(right_trimmed, " ", -1))
    )


def whitespace_tokens(text: Column) -> Column:
    """Maximal runs of characters other than space, tab, LF, CR and form feed."""
    return F.regexp_extract_all(text, F.lit(WHITESPACE_TOKEN), 0)


def control_trim(text: Column) -> Column:
    """Remove leading and trailing characters up to U+0020 (tabs, breaks, controls, spaces)."""
    return F.regexp_replace(text, EDGE_CONTROL, "")


def lower_case(text: Column) -> Column:
    """Unicode lower-casing; null in, null out."""
    return F.lower(text)


def double_quotes(text: Column) -> Column:
    """Double every apostrophe, as stored dictionary values are escaped."""
    return F.replace(text, F.lit("'"), F.lit("''"))
