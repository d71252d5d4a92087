"""Changes of stored tables are whole or not at all."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tickforge.sources import commits, partitioned
from tickforge.sources.snapshots import publish, read_latest

DAYS = "id long, day string"


def ids(spark, path: str) -> list[int]:
    return sorted(r.id for r in partitioned.read_partitioned(spark, path).collect())


@pytest.fixture(params=["true", "false"])
def markers(spark, request):
    """With and without the Parquet writer's marker files."""
    settings = spark.sparkContext._jsc.hadoopConfiguration()
    settings.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", request.param)
    yield
    settings.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")


@pytest.fixture
def stored_table(spark, tmp_path, markers):
    path = str(tmp_path / "table")
    partitioned.write_partitioned(spark.createDataFrame([(1, "a"), (2, "a"), (3, "b")], DAYS), path, "day")
    return path


@pytest.mark.parametrize("step", ["_write", "commit"])
def test_a_merge_that_dies_loses_nothing(spark, stored_table, monkeypatch, step):
    change = spark.createDataFrame([(9, "a"), (2, "a")], DAYS)
    owner = partitioned if step == "_write" else commits
    real = getattr(owner, step)

    def dies(*args, **kwargs):
        if step == "_write":
            real(*args, **kwargs)
        raise OSError("disk full")

    with monkeypatch.context() as broken:
        broken.setattr(owner, step, dies)
        with pytest.raises(OSError):
            partitioned.merge_into_partitions(change, stored_table, ["id"], "day")
        assert ids(spark, stored_table) == [1, 2, 3]
    for _ in range(2):
        partitioned.merge_into_partitions(change, stored_table, ["id"], "day")
        assert ids(spark, stored_table) == [1, 2, 3, 9]


def test_a_key_may_move_to_another_partition_and_leave_it_empty(spark, stored_table):
    change = spark.createDataFrame([(3, "c"), (1, None)], DAYS)
    partitioned.merge_into_partitions(change, stored_table, ["id"], "day", keys_move=True)
    rows = partitioned.read_partitioned(spark, stored_table).collect()
    assert sorted(map(tuple, rows), key=str) == [(1, None), (2, "a"), (3, "c")]
    assert len(commits.table(spark, stored_table, "rows")["folders"]) == 3


def test_replaced_folders_of_a_run_are_removed_later(spark, stored_table, tmp_path):
    for i in range(5):
        partitioned.replace_partitions(spark.createDataFrame([(i, "a")], DAYS), stored_table, "day")
    assert ids(spark, stored_table) == [3, 4]
    assert len(list((tmp_path / "table" / "rows").glob("*/day=a"))) == 3


def test_tables_change_together(spark, tmp_path, markers, monkeypatch):
    root = str(tmp_path)
    both = lambda n: {name: spark.range(n).withColumn("run", F.lit(n)) for name in ("x", "y")}
    publish(root, both(1))
    early = read_latest(spark, root, "x")
    with monkeypatch.context() as broken:
        broken.setattr(commits, "commit", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            publish(root, both(2))
    assert {read_latest(spark, root, name).first().run for name in "xy"} == {1}
    publish(root, both(3))
    assert {read_latest(spark, root, name).count() for name in "xy"} == {3} and early.count() == 1
    assert read_latest(spark, root, "z") is None


def test_only_one_writer_wins(spark, stored_table, monkeypatch):
    stale = commits._newest(spark, stored_table)
    partitioned.replace_partitions(spark.createDataFrame([(5, "a")], DAYS), stored_table, "day")
    monkeypatch.setattr(commits, "_newest", lambda *_: stale)
    with pytest.raises(RuntimeError, match="another writer"):
        commits.commit(spark, stored_table, {})
