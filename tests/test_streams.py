"""Streams over files that arrive one by one, on made-up rows."""

import datetime as dt

from gradshard.sources import libsvm as L
from gradshard.sources.store import TableStore

TIME = lambda hour: dt.datetime(2026, 1, 1, hour)


def _versions(spark, out, name):
    return len(TableStore(spark, out)._version_dirs(name))


def test_parsed_lines_are_not_parsed_again_by_filters(spark):
    lines = spark.createDataFrame([("a", 1, "1 2:3"), ("a", 2, "1 3:x")], "file string, line_no int, line string")
    good = L.parse_lines(lines).where("ok")
    assert "regexp" not in good._jdf.queryExecution().optimizedPlan().toString()
    assert [(r.indices, r["values"]) for r in good.collect()] == [([1], [3.0])]


def test_few_lines_are_numbered_by_few_tasks(spark, tmp_path):
    for name in ("a", "b"):
        (tmp_path / name).write_text("1 1:1\n1 2:1\n1 3:1\n")
    sc = spark.sparkContext
    sc.setJobGroup("numbering", "")
    found = sorted(L.read_lines(spark, str(tmp_path)).collect())
    status = sc.statusTracker()
    stages = {s for job in status.getJobIdsForGroup("numbering") for s in status.getJobInfo(job).stageIds}
    sc.setJobGroup("other", "")
    assert [r[:2] for r in found] == [(f, n) for f in ("a", "b") for n in (1, 2, 3)]
    assert sum(info.numTasks for s in stages if (info := status.getStageInfo(s))) <= 16


def test_splits_of_a_file_are_numbered_on(spark, tmp_path):
    (tmp_path / "a").write_text("".join(f"1 {i}:1\n" for i in range(1, 2001)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    try:
        found = L.read_lines(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted((r.line_no, r.line) for r in found) == [(i, f"1 {i}:1") for i in range(1, 2001)]
