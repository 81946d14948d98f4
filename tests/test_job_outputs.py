"""Files of generation jobs, opened and compared with the returned lines."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from logweave.plans import accesslog
from logweave.session import work_dir


def job(number: int, total: int, compression: str | None, name: str | None):
    return number, total, 2, "x", compression, name


@pytest.fixture
def jobs(spark):
    def made(*rows):
        return spark.createDataFrame(rows, "job_id long, total int, shards int, reason string, compression string, file_name string")
    return made


def lines_for(spark, jobs):
    return jobs.selectExpr("job_id", "compression", "explode(if(total > 0, sequence(total, 1), array())) as row_id").selectExpr(
        "job_id", "compression", "row_id", "concat('k', 100 + row_id) as log_key", "concat('line ', row_id) as log_line")


def test_one_named_file_per_job_and_codec_changes(spark, jobs):
    out = work_dir(spark, "jobs-test")
    first = jobs(job(1, 3, "gzip", "a.log"), job(2, 2, None, None), job(3, 0, None, "empty"), job(4, 0, "gzip", "none"))
    accesslog.write_job_outputs(lines_for(spark, first), first, out, "replace_jobs")
    read = lambda path: [r.value for r in spark.read.text(f"{out}/{path}").collect()]
    assert read("job_id=1/a.log.gz") == ["k101\tline 1", "k102\tline 2", "k103\tline 3"]
    assert read(f"job_id=2/{accesslog.DEFAULT_FILE_NAME}") == ["k101\tline 1", "k102\tline 2"]
    assert read("job_id=3/empty") == read("job_id=4/none.gz") == []
    again = jobs(job(1, 1, None, "a.log"))
    accesslog.write_job_outputs(lines_for(spark, again), again, out, "replace_jobs")
    assert read("job_id=1") == read("job_id=1/a.log") == ["k101\tline 1"]
    assert len(read("job_id=2")) == 2
    with pytest.raises(FileExistsError):
        accesslog.write_job_outputs(lines_for(spark, again), again, out, "errorifexists")


def test_replaced_jobs_leave_no_file_behind(spark, jobs):
    out = work_dir(spark, "jobs-test")
    first = jobs(job(1, 3, None, "a.log"), job(2, 1, None, "a.log"))
    accesslog.write_job_outputs(lines_for(spark, first), first, out, "replace_jobs")
    again = jobs(job(1, 0, None, "b.log"))
    accesslog.write_job_outputs(lines_for(spark, again), again, out, "replace_jobs")
    held = sorted(p.relative_to(local(out)).as_posix() for p in local(out).rglob("*.log*"))
    assert held == ["job_id=1/b.log", "job_id=2/a.log"]
    accesslog.write_job_outputs(lines_for(spark, again), again, out, "overwrite")
    assert [p.name for p in local(out).rglob("*.log*")] == ["b.log"]


def local(path: str) -> Path:
    return Path(path.removeprefix("file:"))


def test_a_stopped_run_can_be_repeated(spark, jobs, monkeypatch):
    out = work_dir(spark, "jobs-test")
    one = jobs(job(1, 3, None, "a.log"), job(2, 2, "gzip", "b"))
    with monkeypatch.context() as patch:
        patch.setattr(accesslog, "join_parts", lambda files: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            accesslog.write_job_outputs(lines_for(spark, one), one, out, "errorifexists")
    assert not local(out).exists()
    accesslog.write_job_outputs(lines_for(spark, one), one, out, "errorifexists")
    assert spark.read.text(out).count() == 5


def test_a_large_job_is_sorted_by_many_tasks(spark, jobs, monkeypatch):
    joined = []
    write = accesslog.join_parts
    monkeypatch.setattr(accesslog, "join_parts", lambda files: (joined.extend(files.collect()), write(files)))
    out = work_dir(spark, "jobs-test")
    large = jobs(job(7, 800, None, "large.log"), job(8, 1, None, "small.log"))
    accesslog.write_job_outputs(lines_for(spark, large), large, out, "errorifexists")
    assert len({r.job_id: r.parts for r in joined}[7]) >= 4
    written = [r.value for r in spark.read.text(f"{out}/job_id=7/large.log").collect()]
    assert written == sorted((f"k{100 + i}\tline {i}" for i in range(1, 801)), key=lambda line: line.split("\t")[0])


def test_shipped_workload_writes_its_file(spark, small_dir):
    out = work_dir(spark, "shipped-test")
    rows = accesslog.generate_shipped_workload(spark, small_dir, out).collect()
    written = [r.value for r in spark.read.text(f"{out}/{accesslog.DEFAULT_FILE_NAME}").collect()]
    assert len(rows) == len(written) == 2000
    assert written == sorted(written, key=lambda line: line.split("\t")[0])
    assert sorted(written) == sorted(f"{r.log_key}\t{r.log_line}" for r in rows)


def test_rejected_jobs_lie_beside_the_output(spark, small_dir):
    out = work_dir(spark, "run-test")
    lines = accesslog.run_generation(spark, small_dir, "last", out, "errorifexists")
    rejected = {(r.job_id, r.reason) for r in spark.read.json(f"{out}/_rejected").collect()}
    assert rejected == {(r.job_id, r.reason) for r in accesslog.rejected_jobs(spark, small_dir).collect()} != set()
    assert not {r.job_id for r in lines.select("job_id").distinct().collect()} & {job for job, _ in rejected}


def test_folders_of_many_jobs_are_made_by_many_tasks(spark, jobs, monkeypatch):
    joined = []
    write = accesslog.join_parts
    monkeypatch.setattr(accesslog, "join_parts", lambda files: (joined.extend(files.collect()), write(files)))
    many = jobs(*[job(n, n % 2, None, None) for n in range(40)]).coalesce(1)
    accesslog.write_job_outputs(lines_for(spark, many), many, work_dir(spark, "jobs-test"), "errorifexists")
    tasks = {Path(marker).name.split("-")[1] for r in joined for marker in r.markers}
    assert len(joined) == 40 and len(tasks) >= 4


def test_files_of_many_jobs_are_joined_by_many_tasks(spark, jobs, monkeypatch):
    tasks = []
    write = accesslog.join_parts
    monkeypatch.setattr(accesslog, "join_parts", lambda files: (tasks.extend(files.select(F.spark_partition_id()).distinct().collect()), write(files)))
    many = jobs(*[job(n, 2, None, None) for n in range(40)])
    accesslog.write_job_outputs(lines_for(spark, many), many, work_dir(spark, "jobs-test"), "errorifexists")
    assert len(tasks) >= 4
