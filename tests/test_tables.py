"""Versioned tables: latest-version lookups across buckets, replays, upserts."""

from __future__ import annotations

import os

import pytest

from cardledger.sinks.tables import PartedTable, VersionedTable, add_counts, replace_rows
from tests.compare import rows_of_spark


class SmallBuckets(VersionedTable):
    BUCKET = 3


def test_latest_version_across_buckets(spark, workdir):
    table = SmallBuckets(spark, f"{workdir}/t")
    assert table.latest_version() is None
    for v in (0, 2, 3, 7, 11):
        table.write(spark.createDataFrame([(v,)], "v int"), v)
    assert table.versions() == [0, 2, 3, 7, 11]
    assert table.latest_version() == 11
    assert table.latest_version(below=11) == 7
    assert table.latest_version(below=7) == 3
    assert table.latest_version(below=3) == 2
    assert table.latest_version(below=0) is None
    assert table.read().first().v == 11
    assert sorted(r.v for r in table.read_all().select("v").collect()) == [0, 2, 3, 7, 11]


def test_update_is_a_function_of_the_previous_version(spark, workdir):
    table = SmallBuckets(spark, f"{workdir}/counts")
    ddl = "city string, n bigint"
    increments = [
        spark.createDataFrame([("Lima", 1), (None, 2)], ddl),
        spark.createDataFrame([("Lima", 3), ("Oslo", 1)], ddl),
    ]
    for version, inc in enumerate(increments):
        table.update(version, lambda cur, inc=inc: add_counts(cur, inc, ["city"], ["n"]))
    table.update(1, lambda cur: add_counts(cur, increments[1], ["city"], ["n"]))  # a replay
    assert rows_of_spark(table.read()) == rows_of_spark(spark.createDataFrame([("Lima", 4), (None, 2), ("Oslo", 1)], ddl))


def test_replace_rows_matches_null_keys(spark):
    ddl = "city string, n bigint"
    current = spark.createDataFrame([("Lima", 1), (None, 2)], ddl)
    updates = spark.createDataFrame([(None, 5)], ddl)
    merged = replace_rows(current, updates, ["city"])
    assert rows_of_spark(merged) == rows_of_spark(spark.createDataFrame([("Lima", 1), (None, 5)], ddl))


def _added(current, changes):
    return add_counts(current, changes, ["city"], ["n"])


def test_parted_table_rewrites_only_the_parts_it_touches(spark, workdir):
    table = PartedTable(spark, f"{workdir}/parted", ["city"], parts=8)
    ddl = "city string, n bigint"
    names = [None, *(f"city {i}" for i in range(40))]
    assert len(table.update(0, spark.createDataFrame([(c, 1) for c in names], ddl), _added)) == 8
    for _ in range(2):  # the second time as a replay
        assert len(table.update(1, spark.createDataFrame([(None, 5)], ddl), _added)) == 1
        assert sorted(table.written_by()) == [0] * 7 + [1]
        assert {r.city: r.n for r in table.read().collect()} == {c: 1 if c else 6 for c in names}
    assert table.update(2, spark.createDataFrame([], ddl), _added) == []
    assert table.read().count() == len(names)
    with pytest.raises(ValueError):
        PartedTable(spark, f"{workdir}/parted", ["city"], parts=4).read()


def test_storage_stops_growing(spark, workdir):
    ddl = "city string, n bigint"
    rows = spark.createDataFrame([(f"city {i}", 1) for i in range(20)], ddl)
    parted, whole = PartedTable(spark, f"{workdir}/parted", ["city"], parts=2, keep=2), VersionedTable(spark, f"{workdir}/whole", keep=2)
    other = VersionedTable(spark, f"{workdir}/whole", keep=2)
    other.write(rows, 0)
    files = []
    for version in range(1, 9):
        parted.update(version, rows, _added)
        whole.update(version, lambda current: _added(current, rows))
        files.append(sum(f.endswith(".parquet") for _, _, names in os.walk(workdir) for f in names))
    assert files[4:] == [files[4]] * 4
    assert whole.versions() == [0, 7, 8]  # version 0 belongs to another writer
    parted.update(8, rows, _added)  # replayed
    assert {r.n for r in parted.read().collect()} == {8}
    assert {r.n for r in whole.read().collect()} == {9}
