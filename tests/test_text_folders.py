"""Text outputs with one folder per value of a column. The texts are made up for these tests."""

from __future__ import annotations

import os

import pytest

from cardledger.sinks.files import write_text_folders


@pytest.mark.parametrize("scheme", ["file", "viewfs"])
def test_folders_are_replaced_one_by_one(spark, workdir, scheme):
    root = f"file://{workdir}"
    if scheme == "viewfs":  # a file system that only Spark reaches
        spark.sparkContext._jsc.hadoopConfiguration().set("fs.viewfs.mounttable.texts.link./held", root)
        root = "viewfs://texts/held"
    write = lambda rows: write_text_folders(spark.createDataFrame(rows, "batch string, value string"), f"{root}/out", "batch")
    write([("1", "a"), ("1", "b"), ("2", "Zoë "), ("2", ""), ("3", "c")])
    write([("1", "d"), ("4", "e")])
    write([])
    found = sorted((str(r.batch), r.value) for r in spark.read.text(f"{root}/out").collect())
    assert found == [("1", "d"), ("2", ""), ("2", "Zoë "), ("3", "c"), ("4", "e")]
    assert sorted(f for f in os.listdir(f"{workdir}/out") if f.startswith("batch")) == [f"batch={n}" for n in range(1, 5)]
    if scheme == "file":  # no other files, each of which would cost a process
        assert all(os.listdir(f"{workdir}/out/batch={n}") == ["lines.txt"] for n in range(1, 5))
