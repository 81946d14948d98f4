import gzip
import os

from pyspark.sql import functions as F

from logweave.sinks.kv import read_routed, write_kv, write_routed, write_single_file

ROWS = [("k", "v"), ("k", None), (None, "v"), ("k", ""), (None, None), ("b", "x y")]


def _files(folder):
    out = []
    for root, _, names in os.walk(folder):
        for n in sorted(names):
            if n.startswith("part-") or n == "access.log":
                out.append(os.path.join(root, n))
    return out


def test_kv_bytes_round_trip(spark, tmp_path):
    df = spark.createDataFrame(ROWS, "key STRING, value STRING").coalesce(1)
    out = str(tmp_path / "kv")
    write_kv(df, out)
    data = b"".join(open(f, "rb").read() for f in _files(out))
    assert sorted(data.split(b"\n")[:-1]) == sorted([b"k\tv", b"k", b"v", b"k\t", b"b\tx y"])
    assert data.endswith(b"\n")


def test_kv_gzip(spark, tmp_path):
    df = spark.createDataFrame(ROWS, "key STRING, value STRING")
    out = str(tmp_path / "gz")
    write_kv(df, out, compression="gzip")
    files = _files(out)
    assert files and all(f.endswith(".gz") for f in files)
    lines = [ln for f in files for ln in gzip.open(f).read().split(b"\n")[:-1]]
    assert sorted(lines) == sorted([b"k\tv", b"k", b"v", b"k\t", b"b\tx y"])


def test_routed_output_is_sorted_per_route(spark, tmp_path):
    rows = [(r, f"{i:03d}", "v") for i in range(50) for r in ("x", "y", None)]
    df = spark.createDataFrame(rows, "route STRING, key STRING, value STRING").repartition(7)
    out = str(tmp_path / "routed")
    write_routed(df, out, F.col("route"), partitions=4)
    back = read_routed(spark, out).collect()
    assert len(back) == 150
    assert {r["route"] for r in back} == {"x", "y", None}
    for route_dir in os.listdir(out):
        if not route_dir.startswith("route="):
            continue
        lines = [ln for f in _files(os.path.join(out, route_dir)) for ln in open(f).read().splitlines()]
        assert lines == sorted(lines)


def test_single_file_sorted_with_null_keys_first(spark, tmp_path):
    rows = [(f"k{i % 7}", f"v{i}") for i in range(30)] + [(None, "nokey")]
    df = spark.createDataFrame(rows, "key STRING, value STRING").repartition(5)
    out = str(tmp_path / "single")
    path = write_single_file(df, out, "access.log")
    assert path.endswith("/access.log")
    lines = open(os.path.join(out, "access.log")).read().splitlines()
    assert len(lines) == 31 and lines[0] == "nokey"
    keys = [ln.split("\t")[0] for ln in lines[1:]]
    assert keys == sorted(keys)
    assert [f for f in os.listdir(out) if not f.startswith((".", "_"))] == ["access.log"]
