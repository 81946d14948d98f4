import pytest
from pyspark.sql import functions as F

from logweave.operators import dictionaries as DD

# Made-up word list for the tests.
WORDS = ["pear", "Apple", "fig", "o'kra", "Date", "watermelon"]


def _words(spark, words=WORDS, name="Fruit"):
    rows = [(1, name, i + 1, w) for i, w in enumerate(words)]
    lines = spark.createDataFrame(rows, "load_id INT, list_name STRING, line_no BIGINT, raw_line STRING")
    return DD.list_words(lines)


def _list(df, col="word"):
    return [r[col] for r in df.orderBy("idx").collect()]


def test_case_insensitive_domain(spark):
    domain = DD.build_domain(_words(spark), "Fruit", 5, case_sensitive=False)
    assert _list(domain) == ["Apple", "Date", "fig", "o''kra", "pear"]
    assert [r["idx"] for r in domain.orderBy("idx").collect()] == [0, 1, 2, 3, 4]


def test_slice_and_lookup(spark):
    domain = DD.build_domain(_words(spark), "Fruit", 5, case_sensitive=False)
    sliced = DD.slice_domain(domain, "b", "pear", 2)
    assert _list(sliced) == ["Date", "o''kra"]
    assert sliced.count() == 2
    records = spark.createDataFrame([(1, 0), (2, 1)], "id INT, i INT")
    got = DD.lookup_values(records, F.col("i"), sliced.select("idx", "word")).orderBy("id").collect()
    assert [r["word"] for r in got] == ["Date", "o''kra"]
    bad = spark.createDataFrame([(1, 2)], "id INT, i INT")
    with pytest.raises(Exception):
        DD.lookup_values(bad, F.col("i"), sliced.select("idx", "word")).collect()
    assert DD.slice_domain(domain, "x", "z").count() == 0
    with pytest.raises(ValueError):
        DD.slice_domain(domain, "z", "a")


def test_neighbours_and_case_sensitive_slice(spark):
    domain = DD.build_domain(_words(spark), "Fruit", 5, case_sensitive=False)
    nb = {r["word"]: (r["prev_word"], r["next_word"]) for r in DD.with_neighbours(domain).collect()}
    assert nb["Apple"] == (None, "Date")
    sensitive = DD.build_domain(_words(spark), "Fruit", 5, case_sensitive=True)
    assert _list(DD.slice_domain(sensitive, "a", "z")) == ["fig", "o''kra", "pear"]


def test_unknown_list_is_an_error(spark):
    with pytest.raises(ValueError):
        DD.build_domain(_words(spark), "Nope", 5, True)


def test_trimming_and_duplicates(spark):
    words = _words(spark, ["  a\t", "", "   ", "a", "b"]).orderBy("line_no").collect()
    assert [w["word"] for w in words] == ["a", "", "a", "b"]


def test_refresh_count_ignores_equal_size_edits(spark):
    schema = "load_id INT, list_name STRING, line_no BIGINT, raw_line STRING"
    current = DD.list_words(spark.createDataFrame([(1, "L", 1, "a"), (1, "L", 2, "b"), (1, "M", 1, "x")], schema)) \
        .select("name", "line_no", "word", F.col("load_id").cast("int").alias("from_load"))
    incoming = spark.createDataFrame([(2, "L", 1, "a"), (2, "L", 2, "c"), (2, "N", 1, "new")], schema)
    by_count = {(r["name"], r["word"], r["from_load"]) for r in DD.refresh_words(current, incoming, "count").collect()}
    assert by_count == {("L", "a", 1), ("L", "b", 1), ("M", "x", 1), ("N", "new", 2)}
    by_content = {(r["name"], r["word"], r["from_load"]) for r in DD.refresh_words(current, incoming, "content").collect()}
    assert by_content == {("L", "a", 2), ("L", "c", 2), ("M", "x", 1), ("N", "new", 2)}


def test_upsert_never_deletes(spark):
    schema = "name STRING, code STRING, tag STRING, vtype STRING, case_flag STRING"
    current = spark.createDataFrame([("A", "c", "t", "String", "true"), ("B", "c", "t", "String", None)], schema)
    incoming = spark.createDataFrame([("B", "c2", "t2", "Integer", "TRUE"), ("C", "c", "t", "String", "false")], schema)
    got = {r["name"]: (r["code"], r["source"]) for r in DD.upsert_registry(current, incoming).collect()}
    assert got == {"A": ("c", "current"), "B": ("c2", "incoming"), "C": ("c", "incoming")}


@pytest.mark.parametrize("detect", ["count", "content"])
def test_a_list_sent_without_words_keeps_its_words(spark, detect):
    stored = spark.createDataFrame([("a", 1, "x", 1), ("b", 1, "y", 1)], "name string, line_no long, word string, from_load int")
    sent = spark.createDataFrame([(2, "a", 1, ""), (2, "b", 1, "z"), (2, "b", 2, "z")],
                                 "load_id int, list_name string, line_no long, raw_line string")
    found = sorted(map(tuple, DD.refresh_words(stored, sent, detect).collect()))
    assert found == [("a", 1, "x", 1), ("b", 1, "z", 2), ("b", 2, "z", 2)]
