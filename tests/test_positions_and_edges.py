"""Positions and ranks over several partitions, and single cases whose answers are written out by hand."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from logweave.functions.timefmt import log_key
from logweave.operators import dictionaries as DD
from logweave.operators.expand import expand_codes, rejected_codes
from logweave.operators.ordering import rank_by_key, with_position, with_running_total
from logweave.operators.profile import merge_profiles, profile
from logweave.plans import accesslog, text
from logweave.session import read_table, work_dir
from logweave.sinks.kv import write_single_file


def test_positions_with_a_hot_key_and_null_keys(spark):
    rows = [("hot", i) for i in range(500)] + [(None, 2), (None, 1), ("a", 7), ("z", 9), ("z", 8)]
    table = spark.createDataFrame(rows, "key string, tie int").repartition(6)
    order = [F.col("key").asc_nulls_first(), F.col("tie")]
    found = {(r.key, r.tie): r.idx for r in with_position(table, order, partitions=5).collect()}
    wanted = [(None, 1), (None, 2), ("a", 7), *(("hot", i) for i in range(500)), ("z", 8), ("z", 9)]
    assert found == {row: i for i, row in enumerate(wanted)}
    grouped = {(r.key, r.tie): r.idx for r in with_position(table, ["tie"], groups=["key"], partitions=5).collect()}
    assert grouped[None, 1] == 0 and grouped[None, 2] == 1 and grouped["a", 7] == 0
    assert [grouped["hot", i] for i in range(500)] == list(range(500))


def test_ranks_and_running_totals(spark):
    table = spark.createDataFrame([("b",), ("a",), ("b",), (None,), ("c",)], "key string")
    assert sorted((r.key or "", r["rank"]) for r in rank_by_key(table, "key").collect()) == [
        ("", 1), ("a", 2), ("b", 3), ("b", 3), ("c", 5)]
    sums = with_running_total(spark.range(1, 6), ["id"], "id", partitions=3)
    assert {r.id: r.before for r in sums.collect()} == {1: 0, 2: 1, 3: 3, 4: 6, 5: 10}


def test_codes_with_a_final_line_break_are_rejected(spark):
    codes = spark.createDataFrame([(1, "23\n"), (2, "2"), (3, ""), (4, None), (5, "20")], "code_id int, code string")
    assert sorted(r.code_id for r in rejected_codes(codes).collect()) == [1, 5]
    assert {r.code_id for r in expand_codes(codes).collect()} == {2, 3}


def test_profiles_of_null_groups_and_fractions(spark):
    table = spark.createDataFrame([(None, 9.5), (None, 10.5), ("x", 1.25)], "part string, value double")
    found = profile(table, ["value"], groups=["part"], sketches=True)
    assert {r.part: r.distinct_count for r in found.collect()} == {None: 2, "x": 1}
    whole = merge_profiles(found.where("part is null")).first()
    assert (whole.min_value, whole.max_value) == ("9.5", "10.5")


def test_slice_bounds_ignore_case_where_the_domain_does(spark):
    words = spark.createDataFrame([("L", 1, "beta"), ("L", 2, "Cat"), ("L", 3, "eel")], "name string, line_no long, word string")
    domain = DD.build_domain(words, "L", 20, case_sensitive=False)
    assert [r.word for r in DD.slice_domain(domain, "B", "D", case_sensitive=False).orderBy("idx").collect()] == ["beta", "Cat"]


def test_log_key_when_summer_time_ends(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        moments = spark.sql("select timestamp_seconds(1793514600) as ts, timestamp_micros(-1) as early")
        assert moments.select(log_key(F.col("ts")), log_key(F.col("early"))).first()[:] == (
            "[2026-11-01 06:30:00]", "[1969-12-31 23:59:59]")
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


@pytest.mark.parametrize("compression", [None, "gzip"])
def test_single_file_is_sorted_and_whole(spark, compression):
    rows = [(f"k{i * 37 % 400:03d}", f"v{i}") for i in range(400)] + [(None, "first")]
    table = spark.createDataFrame(rows, "key string, value string").repartition(7)
    path = write_single_file(table, work_dir(spark, "single-test"), "access.log", compression=compression)
    lines = [r.value for r in spark.read.text(path).coalesce(1).collect()]
    assert lines == ["first", *(f"{k}\t{v}" for k, v in sorted(rows[:-1]))]


def test_word_count_of_a_file_larger_than_a_split(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.txt").write_bytes(b"one two\r\none  three\rtwo\n" * 5000)
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        found = text.word_count_folder(spark, str(tmp_path / "in"), str(tmp_path / "out"), mode="space")
        assert {r.word: r["count"] for r in found.collect()} == {"one": 10000, "two": 10000, "three": 5000, "": 5000}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def first_reason(job, filled: set[str]) -> str | None:
    """The first setting that keeps a job from running, found one token at a time."""
    if job.total is None or job.total < 0:
        return "total"
    if job.shards is None or job.shards < 1:
        return "shards"
    if job.start_ts is None:
        return "start_ts"
    form = (job.log_format or "").strip(" ")
    if form.rfind('"') < 2:
        return None
    tokens = form[1:form.rfind('"')].split(" ")
    while tokens and not tokens[-1]:
        tokens.pop()
    names = [(re.findall("[A-Za-z]+", t) or [""])[-1] for t in tokens]
    if any(not t or (n in ("C", "e", "t", "T") and "{" in t and "}" not in t) for t, n in zip(tokens, names, strict=True)):
        return "log_format"
    lists = {"f": ["Englishwords", "Englishwords_lower"], "l": ["Lastnames", "Firstnames"], "u": ["Lastnames", "Firstnames"],
             **{n: ["Sentence"] for n in ("i", "n", "o", "q", "r", "R", "ti", "to")}}
    needed = {x for t, n in zip(tokens, names, strict=True) if "%-" not in t for x in lists.get(n, [])}
    return "word_list" if needed - filled else None


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_rejected_jobs_have_their_first_reason(spark, folder, request):
    path = request.getfixturevalue(folder)
    latest: dict[str, tuple[int, bool]] = {}
    for r in read_table(spark, path, "dict_lines").groupBy("list_name", "load_id").agg(
            F.max(F.length("raw_line") > 0).alias("filled")).collect():
        latest[r.list_name] = max(latest.get(r.list_name, (0, False)), (r.load_id, r.filled))
    filled = {name for name, (_, some) in latest.items() if some}
    wanted = {j.job_id: first_reason(j, filled) for j in read_table(spark, path, "log_jobs").collect()}
    found = {r.job_id: r.reason for r in accesslog.rejected_jobs(spark, path).collect()}
    assert found == {job: reason for job, reason in wanted.items() if reason}
