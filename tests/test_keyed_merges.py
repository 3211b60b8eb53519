"""Keyed tables stay right when rows change, move or go, and when a merge stops halfway. All rows are made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from retail_mart.sources import store
from retail_mart.streaming.facts import latest_lines

SCHEMA = "id long, month int, amount double"


def merge(spark, table, rows, gone=()):
    deletes = spark.createDataFrame([(k,) for k in gone], "id long") if gone else None
    updates = spark.createDataFrame(rows, SCHEMA)
    return store.merge_by_key(spark, table, updates, ["id"], "part", F.col("month"), deletes)


def rows_of(spark, table):
    return sorted((r.id, r.month, r.amount) for r in store.read_keyed(spark, table).collect())


def test_changed_moved_and_deleted_rows(spark, scratch):
    table = f"{scratch}/keyed"
    assert store.read_keyed(spark, table) is None
    first = [(1, 1, 1.0), (2, 1, 2.0), (3, 2, 3.0), (4, None, 4.0)]
    merge(spark, table, first)
    assert merge(spark, table, first) == 0  # a replayed merge changes nothing
    assert merge(spark, table, [(2, 3, 2.5)]) == 2  # moves from one partition to another
    assert rows_of(spark, table) == [(1, 1, 1.0), (2, 3, 2.5), (3, 2, 3.0), (4, None, 4.0)]
    assert merge(spark, table, [], gone=[3]) == 1  # the only row of its partition
    assert rows_of(spark, table) == [(1, 1, 1.0), (2, 3, 2.5), (4, None, 4.0)]
    merge(spark, table, [], gone=[1, 2, 4])
    assert rows_of(spark, table) == []
    merge(spark, table, [(5, 1, None)])
    assert rows_of(spark, table) == [(5, 1, None)]


def test_a_merge_that_stops_before_its_last_step_changes_nothing(spark, scratch, monkeypatch):
    table = f"{scratch}/keyed"

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    for rows in ([(1, 1, 1.0)], [(1, 1, 9.0), (2, 2, 2.0)]):
        before = store.read_keyed(spark, table) and rows_of(spark, table)
        with monkeypatch.context() as patch:
            patch.setattr(store, "write_table", stop)
            with pytest.raises(RuntimeError, match="stopped"):
                merge(spark, table, rows)
        assert (store.read_keyed(spark, table) and rows_of(spark, table)) == before
        merge(spark, table, rows)
        assert rows_of(spark, table) == rows


def test_the_version_that_arrived_last_stays(spark):
    lines = spark.createDataFrame([(1, "old", 1), (1, "new", 3), (1, "mid", 2), (2, None, 1)], "id long, status string, arrived int")
    assert sorted(map(tuple, latest_lines(lines).collect())) == [(1, "new"), (2, None)]
