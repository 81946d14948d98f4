"""Typed log lines, visits, item sets, the word index and partition loads, on rows made up for these tests."""

import datetime as dt

import pytest
from logweave.plans import expansion, records, text

GOOD = ('1.2.3.4 Log Name User Name "Mon Mar 16 20:53:58 UTC 2026" "GET /" 200 17Bytes "from" "agent x" www.a.com')


def test_lines_become_typed_fields(spark):
    lines = [GOOD, GOOD.replace("17Bytes", "-").replace("www.a.com", "-"), None, "", GOOD + " more",
             GOOD.replace("Mar 16", "Mar 46"), GOOD + "\n"]
    found = records.parse_lines(spark.createDataFrame(list(enumerate(lines)), "rec_id long, log_line string"))
    rows = {r.rec_id: r for r in found.withColumn("logged_at", found.logged_at.cast("string")).collect()}
    assert [n for n, r in rows.items() if r.readable] == [0, 1]
    assert tuple(rows[0])[1:-1] == ("1.2.3.4", "Log Name", "User Name", "2026-03-16 20:53:58", "GET /", 200, 17,
                                    "from", "agent x", "www.a.com")
    assert (rows[1]["size"], rows[1].host) == (0, None)


def test_a_visit_ends_after_more_than_the_gap(spark):
    start = dt.datetime(2026, 3, 1, 23, 50)
    half, tick = dt.timedelta(minutes=30), dt.timedelta(microseconds=1)
    times = [start, start + half, start + 2 * half + tick, start + 2 * half + tick]
    rows = [("a", t, n) for t, n in zip(times, [1, None, None, None], strict=True)] + [("b", start, 5)]
    found = records.visits(spark.createDataFrame(rows, "client string, ts timestamp, bytes_out long"))
    assert sorted((r.client, r.started_at, r.ended_at, r.requests, r.bytes) for r in found.collect()) == [
        ("a", start, start + half, 2, 1), ("a", times[2], times[2], 2, None), ("b", start, start, 1, 5)]


def test_item_sets_at_exactly_the_limit(spark, tmp_path):
    lines = [(basket, item) for basket in range(7) for item in (3, 1, 2)] + [(7, 1), (7, 2), (7, 2), (7, None)]
    lines += [(basket, None) for basket in range(8, 700)]
    spark.createDataFrame(lines, "basket_id long, item_id long").write.parquet(f"{tmp_path}/baskets.parquet")
    found = {tuple(r["items"]): r.baskets for r in expansion.frequent_item_sets(spark, str(tmp_path)).collect()}
    assert found == {(1, 2): 8, (1, 3): 7, (2, 3): 7, (1, 2, 3): 7}


def test_word_index(spark, tmp_path):
    files = [(1, "b a\r\n\r\na"), (2, "\na"), (3, "")]
    spark.createDataFrame(files, "file_id long, body string").write.parquet(f"{tmp_path}/text_files.parquet")
    found = text.corpus_inverted_index(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, found)) == [("a", 1, 2, 1, 2), ("a", 2, 1, 2, 2), ("b", 1, 1, 1, 1)]
