"""Tables updated by key, and the current labels kept in one."""

from __future__ import annotations

import pytest
from chirpflow.session import new_work_dir
from chirpflow.sources import keyed_table
from chirpflow.sources.keyed_table import read_keyed, upsert, versions

COLUMNS = "id long, name string"


def contents(spark, path, version=None):
    return sorted((r.id, r.name) for r in read_keyed(spark, path, version).collect())


def test_upsert_replaces_inserts_and_keeps_earlier_versions(spark):
    path = new_work_dir(spark, "keyed")
    first = [(i, f"n{i}") for i in range(200)]
    assert upsert(spark.createDataFrame(first, COLUMNS), path, "id") == 1
    change = spark.createDataFrame([(3, None), (500, "new"), (4, "n4")], COLUMNS)
    assert upsert(change, path, "id") == 2
    want = sorted([r for r in first if r[0] != 3] + [(3, None), (500, "new")])
    assert contents(spark, path) == want and contents(spark, path, 1) == first
    # Only the buckets of the two changed rows got new files.
    before, after = (keyed_table._buckets(spark, path, v) for v in (1, 2))
    assert 1 <= sum(before[b] != after[b] for b in before) <= 2
    # Repeating it changes nothing, not even the version.
    assert upsert(change, path, "id") == 2 and versions(spark, path) == [1, 2]


def test_stopped_upsert_leaves_the_table_as_it_was(spark, monkeypatch):
    path = new_work_dir(spark, "keyed")
    upsert(spark.createDataFrame([(1, "a")], COLUMNS), path, "id")

    def stop(*args):
        raise InterruptedError("stopped before the version is written")

    with monkeypatch.context() as patch:
        patch.setattr(keyed_table, "write_once", stop)
        with pytest.raises(InterruptedError):
            upsert(spark.createDataFrame([(1, "b")], COLUMNS), path, "id")
    assert contents(spark, path) == [(1, "a")]
    assert upsert(spark.createDataFrame([(1, "b")], COLUMNS), path, "id") == 2
    assert contents(spark, path) == [(1, "b")]


def test_empty_table(spark):
    path = new_work_dir(spark, "keyed")
    assert upsert(spark.createDataFrame([], COLUMNS), path, "id") == 1
    assert contents(spark, path) == []
    assert upsert(spark.createDataFrame([(1, "a")], COLUMNS), path, "id") == 2
    assert contents(spark, path) == [(1, "a")]
    with pytest.raises(ValueError):
        read_keyed(spark, new_work_dir(spark, "keyed"))
