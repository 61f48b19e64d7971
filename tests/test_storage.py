"""Write-once folders: the basis of exactly-once sinks and non-destructive tables."""

import pytest

from scorelane import storage


def test_write_once_keeps_the_first_complete_write(spark, scratch):
    first = spark.createDataFrame([(1,), (2,)], "v int")
    second = spark.createDataFrame([(9,)], "v int")
    target = f"{scratch}/batch=0"
    assert storage.write_once(spark, first, target)
    assert not storage.write_once(spark, second, target)
    assert sorted(r[0] for r in spark.read.parquet(target).collect()) == [1, 2]
    # Staged data lives under a hidden folder, which Spark's readers skip.
    assert sorted(r[0] for r in spark.read.parquet(scratch).select("v").collect()) == [1, 2]
    assert "batch=0" in [n for n, _ in storage.list_dir(spark, scratch)]
    assert storage.list_dir(spark, f"{scratch}/_staging") == []


def test_write_new_refuses_an_existing_folder(spark, scratch):
    df = spark.createDataFrame([(1,)], "v int")
    storage.write_new(spark, df, f"{scratch}/t")
    with pytest.raises(FileExistsError):
        storage.write_new(spark, df, f"{scratch}/t")
    assert spark.read.parquet(f"{scratch}/t").count() == 1


def test_fresh_dirs_are_distinct_and_under_the_shared_folder(spark):
    a, b = storage.fresh_dir(spark, "x"), storage.fresh_dir(spark, "x")
    assert a != b and a.startswith(storage.shared_root(spark))


def test_rows_that_could_not_be_moved_are_an_error(spark, scratch, monkeypatch):
    monkeypatch.setattr(storage, "rename", lambda *a: False)
    with pytest.raises(OSError):
        storage.write_once(spark, spark.range(3), f"{scratch}/batch=0")
