"""Versioned tables: keyed upserts that are exactly-once under replays.

A table is a folder of complete versions (``<path>/bucket=<b>/version=<n>``);
a version is valid once its ``_SUCCESS`` marker exists, and readers take the
highest valid one.  A writer derives version ``n`` from the latest version *below* ``n`` and
overwrites version ``n`` itself, so re-running step ``n`` (a replayed
micro-batch, a retried job) produces the same table instead of applying the
change twice.  Keys compare NULL-safely, so a NULL city is one key.

``VersionedTable`` rewrites the whole table with every version, which suits small
ones.  ``PartedTable`` splits the rows by a hash of their key and rewrites only the
parts whose keys change.

Old versions stay unless ``keep`` says how many to hold.  A table object removes only
versions that it has written itself; those of earlier runs are left alone.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class VersionedTable:
    """Versions live in ``<path>/bucket=<n // 10000>/version=<n>``.

    Grouping versions into buckets keeps every lookup to listing the bucket
    names and one bucket, however many versions a long-running stream writes.
    """

    BUCKET = 10_000

    def __init__(self, spark: SparkSession, path: str, keep: int | None = None):
        if keep is not None and keep < 2:
            raise ValueError("a replayed step needs the version before it: keep 2 at least")
        self.spark = spark
        self.path = path.rstrip("/")
        self.keep = keep
        self._own: list[int] = []

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(self.path)
        return jvm, p, p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def version_path(self, version: int) -> str:
        return f"{self.path}/bucket={version // self.BUCKET}/version={version}"

    @staticmethod
    def _numbered(fs, folder, prefix: str) -> list[int]:
        if not fs.exists(folder):
            return []
        return sorted(
            int(st.getPath().getName()[len(prefix):])
            for st in fs.listStatus(folder)
            if st.getPath().getName().startswith(prefix)
        )

    def _complete(self, jvm, fs, version: int) -> bool:
        return fs.exists(jvm.org.apache.hadoop.fs.Path(self.version_path(version), "_SUCCESS"))

    def versions(self) -> list[int]:
        """Every complete version (lists every bucket: for inspection)."""
        jvm, root, fs = self._fs()
        found = []
        for bucket in self._numbered(fs, root, "bucket="):
            folder = jvm.org.apache.hadoop.fs.Path(root, f"bucket={bucket}")
            found += [v for v in self._numbered(fs, folder, "version=") if self._complete(jvm, fs, v)]
        return found

    def latest_version(self, below: int | None = None) -> int | None:
        jvm, root, fs = self._fs()
        for bucket in reversed(self._numbered(fs, root, "bucket=")):
            if below is not None and bucket * self.BUCKET >= below:
                continue
            folder = jvm.org.apache.hadoop.fs.Path(root, f"bucket={bucket}")
            for v in reversed(self._numbered(fs, folder, "version=")):
                if (below is None or v < below) and self._complete(jvm, fs, v):
                    return v
        return None

    def read(self, version: int | None = None) -> DataFrame:
        version = self.latest_version() if version is None else version
        if version is None:
            raise FileNotFoundError(self.path)
        return self.spark.read.parquet(self.version_path(version))

    def read_all(self) -> DataFrame:
        """Rows of every version together (for append-style tables)."""
        return self.spark.read.option("basePath", self.path).parquet(f"{self.path}/bucket=*/version=*")

    def write(self, df: DataFrame, version: int) -> DataFrame:
        df.write.mode("overwrite").parquet(self.version_path(version))
        self._own = sorted({*self._own, version})
        while self.keep is not None and len(self._own) > self.keep:
            remove_made(self.spark, self.version_path(self._own.pop(0)))
        return self.read(version)

    def update(self, version: int, change: Callable[[DataFrame | None], DataFrame]) -> DataFrame:
        """Write ``version`` as ``change(latest version below it, or None)``."""
        previous = self.latest_version(below=version)
        current = None if previous is None else self.read(previous)
        return self.write(change(current), version)


def remove_made(spark: SparkSession, path: str) -> None:
    """Deletes a folder that the caller has written in this run."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


class PartedTable:
    """A keyed table in ``parts`` pieces by a hash of the ``keys`` columns.

    Version *n* writes its pieces under ``<path>/data/version=<n>``, and one row of
    ``<path>/pieces`` says for each piece which version wrote it last.  A micro-batch
    with few keys therefore reads and writes few pieces, however large the table is.
    The number of parts is fixed when the table is made.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], parts: int = 16, keep: int | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.parts = parts
        self.keep = keep
        self._pieces = VersionedTable(spark, f"{self.path}/pieces", keep)
        self._own: dict[int, list[str]] = {}  # pieces written by this object, by the version that replaced them

    def latest_version(self, below: int | None = None) -> int | None:
        return self._pieces.latest_version(below)

    def written_by(self, version: int | None = None) -> list[int | None]:
        """For each part, the version that wrote it last as of ``version`` (None: it has no rows)."""
        version = self.latest_version() if version is None else version
        if version is None:
            return [None] * self.parts
        row = self._pieces.read(version).first()
        if len(row.versions) != self.parts:
            raise ValueError(f"{self.path} has {len(row.versions)} parts, not {self.parts}")
        return list(row.versions)

    def _piece(self, version: int, part: int) -> str:
        return f"{self.path}/data/version={version}/part={part}"

    def _rows(self, held: Sequence[int | None], parts: Sequence[int]) -> DataFrame | None:
        paths = [self._piece(held[part], part) for part in parts if held[part] is not None]
        return self.spark.read.parquet(*paths) if paths else None

    def read(self) -> DataFrame:
        """The rows of the latest version."""
        version = self.latest_version()
        if version is None:
            raise FileNotFoundError(self.path)
        rows = self._rows(self.written_by(version), range(self.parts))
        if rows is None:
            schema = T.StructType.fromJson(json.loads(self._pieces.read(version).first().schema))
            return self.spark.createDataFrame([], schema)
        return rows

    def update(self, version: int, changes: DataFrame, merge: Callable[[DataFrame | None, DataFrame], DataFrame]) -> list[int]:
        """Writes ``version`` from the latest one below it; returns the parts it rewrote.

        ``merge`` gets the rows of the parts that hold keys of ``changes`` (None if they
        have none yet) and the changes, and returns all rows of these parts: one at least
        for every key it was given.
        """
        part = F.pmod(F.xxhash64(*self.keys), F.lit(self.parts)).cast("int")
        below = self.latest_version(below=version)
        held = [None] * self.parts if below is None else self.written_by(below)
        changes = changes.persist()
        try:
            touched = sorted(r[0] for r in changes.select(part).distinct().collect())
            merged = merge(self._rows(held, touched), changes)
            if touched:
                merged.withColumn("part", part).hint("rebalance", F.col("part")).write.mode("overwrite").partitionBy("part").parquet(f"{self.path}/data/version={version}")
        finally:
            changes.unpersist()
        now = [version if p in touched else v for p, v in enumerate(held)]
        self._pieces.write(self.spark.createDataFrame([(now, merged.schema.json())], "versions array<bigint>, schema string"), version)
        self._forget(version, [self._piece(held[p], p) for p in touched if held[p] is not None])
        return touched

    def _forget(self, version: int, replaced: list[str]) -> None:
        """Removes pieces that no version held back needs any more, if this object wrote them."""
        if self.keep is None:
            return
        made = {self._piece(v, p) for v in self._own for p in range(self.parts)}
        self._own[version] = [path for path in replaced if path in made]
        for old in sorted(self._own)[: -self.keep]:
            for path in self._own[old]:
                remove_made(self.spark, path)
            self._own[old] = []


def _null_safe_on(left: DataFrame, right: DataFrame, keys: Sequence[str]):
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def replace_rows(current: DataFrame | None, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``updates`` plus the rows of ``current`` whose key is not updated."""
    if current is None:
        return updates
    updated_keys = updates.select(*keys)
    kept = current.join(updated_keys, _null_safe_on(current, updated_keys, keys), "left_anti")
    return updates.unionByName(kept)


def add_counts(current: DataFrame | None, increments: DataFrame, keys: Sequence[str],
               measures: Sequence[str]) -> DataFrame:
    """Per key, ``current`` plus ``increments`` for every measure (missing = 0)."""
    types = {f.name: f.dataType for f in increments.schema.fields}
    if current is None:
        combined = increments.select(*keys, *measures)
    else:
        combined = current.select(*keys, *measures).unionByName(increments.select(*keys, *measures))
    return combined.groupBy(*keys).agg(*(F.sum(m).cast(types[m]).alias(m) for m in measures))
