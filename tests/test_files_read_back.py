"""Files and stored tables that are read back: numbered lines, word lists, published tables, job files."""

import datetime as dt
import gzip
import os
import re

import pytest

from logweave.plans import publish
from logweave.sources import word_lists


def test_word_lists_from_manifest_and_text_files(spark, tmp_path):
    folder = tmp_path / "lists" / "load_id=3"
    folder.mkdir(parents=True)
    (folder / "manifest.xml").write_text(
        '<?xml version="1.0" encoding="UTF-8"?>\n<DataDictionaries>\n'
        '<DataDictionary name="New &amp; old+100%"><code>English</code><vtype>String</vtype><tag></tag>'
        '<case> TRUE</case></DataDictionary>\n'
        '<DataDictionary name="Absent"><code>English</code></DataDictionary>\n'
        '<DataDictionary name="Empty"><code>English</code></DataDictionary>\n</DataDictionaries>\n')
    (folder / "New & old+100%.txt").write_bytes("\r\n b \r\n\t\r\rb\né'\x01".encode())
    (folder / "new & old+100%.txt").write_bytes(b"undeclared\r\n")
    (folder / "Empty.txt").write_bytes(b"")
    report = str(tmp_path / "report")
    rows = word_lists.load_word_lists(spark, str(tmp_path / "lists"), report).orderBy("word_no").collect()
    declared = (3, "New & old+100%", "English", "", "String", " TRUE")
    assert [tuple(r) for r in rows] == [(*declared, i, w) for i, w in enumerate(["b", "", "b", "é'"], 1)]
    assert [tuple(r) for r in spark.read.parquet(report).collect()] == [(3, "Absent")]


def test_published_tables_tell_null_empty_blank_and_case_apart(spark, tmp_path):
    values = [None, "", " ", "a", "A", "a ", "1", "01", "x/y=z%", "__HIVE_DEFAULT_PARTITION__", "a"]
    rows = [(i, v, None if i == 3 else i % 2) for i, v in enumerate(values)]
    table = spark.createDataFrame(rows, "id long, k string, n int")
    path = str(tmp_path / "t")
    publish.publish(table, path, ["k", "n"])
    stored = publish.stored_partitions(spark, path, "id", ["k", "n"]).collect()
    expected = {}
    for i, k, n in rows:
        expected.setdefault((k, None if n is None else str(n)), []).append(i)
    assert {tuple(r.partition_values): (r.rows, r.min_id, r.max_id) for r in stored} == \
        {k: (len(ids), min(ids), max(ids)) for k, ids in expected.items()}
    assert sorted(map(tuple, spark.read.parquet(path).select("id", "k", "n").collect())) == rows


def test_published_tables_keep_maps_and_dotted_names(spark, tmp_path):
    table = spark.createDataFrame([(1, "a", {"x": 1}, 2.5), (2, None, None, None)], "id long, k string, m map<string,int>, `v.w` double")
    path = str(tmp_path / "t")
    publish.publish(table, path, ["k"])
    stored = spark.read.parquet(path).select("id", "k", "m", "`v.w`").orderBy("id").collect()
    assert [tuple(r) for r in stored] == [(1, "a", {"x": 1}, 2.5), (2, None, None, None)]


def well_formed(log_format):
    body = (log_format or "").strip()
    if '"' not in body[2:]:
        return True
    tokens = body[1:body.rindex('"')].split(" ")
    while tokens and not tokens[-1]:
        tokens.pop()
    letters = [(re.findall("[A-Za-z]+", t) or [""])[-1] for t in tokens]
    return all(tokens) and not any("{" in t and "}" not in t and d in ("C", "e", "t", "T") for t, d in zip(tokens, letters))
