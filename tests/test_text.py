from pyspark.sql import functions as F

from logweave.functions.text import control_trim, space_tokens, split_lines, whitespace_tokens
from logweave.operators.text import register_lower_case_function, word_count


def _one(spark, expr, value):
    return spark.createDataFrame([(value,)], "s STRING").select(expr(F.col("s")).alias("r")).first()["r"]


SPACE_CASES = [
    ("a b a", ["a", "b", "a"]),
    ("a  b", ["a", "", "b"]),
    (" a ", ["", "a"]),
    ("", [""]),
    ("   ", []),
    ("a\tb", ["a\tb"]),
    ("a\x0bb", ["a\x0bb"]),
    ("A a,", ["A", "a,"]),
]
WHITESPACE_CASES = [
    ("a b a", ["a", "b", "a"]),
    ("a  b", ["a", "b"]),
    (" a ", ["a"]),
    ("", []),
    ("   ", []),
    ("a\tb", ["a", "b"]),
    ("a\x0bb", ["a\x0bb"]),
    ("A a,", ["A", "a,"]),
    ("x\fy\r\nz", ["x", "y", "z"]),
]


def test_space_tokens_follow_single_space_split(spark):
    for line, expected in SPACE_CASES:
        assert _one(spark, space_tokens, line) == expected, line


def test_whitespace_tokens(spark):
    for line, expected in WHITESPACE_CASES:
        assert _one(spark, whitespace_tokens, line) == expected, line


def test_split_lines_handles_all_breaks(spark):
    cases = [
        ("", []),
        ("\n", [""]),
        ("a", ["a"]),
        ("a\n", ["a"]),
        ("a\r\nb\rc\nd", ["a", "b", "c", "d"]),
        ("a\n\n", ["a", ""]),
        ("a\r", ["a"]),
        ("\r\n\r\n", ["", ""]),
        (" \t \n", [" \t "]),
    ]
    for body, expected in cases:
        assert _one(spark, split_lines, body) == expected, repr(body)


def test_control_trim_matches_jvm_trim(spark):
    for raw in ["  a b\t", "\t\x01x\r\n", "   ", "é ", "\x0b\x0cq\x0b"]:
        assert _one(spark, control_trim, raw) == raw.strip("".join(chr(c) for c in range(0x21)))


def test_word_count_matches_brute_force(spark):
    lines = ["a b a", "a  b", " a ", "", "   ", "a\tb", None]
    df = spark.createDataFrame([(x,) for x in lines], "line STRING")
    got = {r["word"]: r["count"] for r in word_count(df, "line", "space").collect()}
    expected = {}
    for line, tokens in zip(lines, [["a", "b", "a"], ["a", "", "b"], ["", "a"], [""], [], ["a\tb"], []]):
        for t in tokens:
            expected[t] = expected.get(t, 0) + 1
    assert got == expected
    got_ws = {r["word"]: r["count"] for r in word_count(df, "line", "whitespace").collect()}
    assert got_ws == {"a": 5, "b": 3}


def test_lower_case_sql_function(spark):
    register_lower_case_function(spark)
    spark.createDataFrame([("AbC",), ("",), (None,)], "s STRING").createOrReplaceTempView("lc_cases")
    rows = spark.sql("SELECT s, to_lower_case(s) AS l FROM lc_cases").collect()
    assert {(r["s"], r["l"]) for r in rows} == {("AbC", "abc"), ("", ""), (None, None)}
