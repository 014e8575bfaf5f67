"""File sinks for the reports.

By default an existing output path is an error (``errorifexists``), so a
report is never silently replaced.  The CSV writer keeps leading and trailing
spaces (Spark trims them by default), because padded city names are data.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable
from itertools import groupby

from pyspark.sql import DataFrame, Row

ERROR_IF_EXISTS = "errorifexists"


def write_csv(df: DataFrame, path: str, *, mode: str = ERROR_IF_EXISTS, header: bool = False) -> None:
    """CSV without header, values quoted only where needed, spaces kept."""
    (
        df.write.mode(mode)
        .option("header", str(header).lower())
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def write_parquet(df: DataFrame, path: str, *, mode: str = ERROR_IF_EXISTS) -> None:
    df.write.mode(mode).parquet(path)


def write_json(df: DataFrame, path: str, *, mode: str = ERROR_IF_EXISTS) -> None:
    """JSON lines: one object per row (NULL fields are omitted)."""
    df.write.mode(mode).json(path)


def write_text(df: DataFrame, path: str, *, mode: str = ERROR_IF_EXISTS, value_col: str | None = None) -> None:
    """One text line per row: ``value_col`` as text, or the row as a JSON object."""
    from pyspark.sql import functions as F

    if value_col is not None:
        value = F.col(value_col).cast("string")
    else:
        value = F.to_json(F.struct(*df.columns))
    df.select(value.alias("value")).write.mode(mode).text(path)


def write_text_folders(df: DataFrame, path: str, folder_col: str) -> None:
    """The texts in column ``value``, in a folder ``<folder_col>=<its value>`` for each value of ``folder_col``.

    A folder written before is replaced, others stay.  On a local or mounted file system
    Spark's own writer starts a process for every file, to set its permissions.  With very
    many small folders that takes nearly all the time, so there the tasks write the files
    themselves.
    """
    spark = df.sparkSession
    # Spread the folders over all cores.
    dealt = df.select("value", folder_col).repartition(spark.sparkContext.defaultParallelism, folder_col)
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.getUri().getScheme() != "file":
        dealt.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(folder_col).text(path)
        return
    files.mkdirs(root)
    local = files.makeQualified(root).toUri().getPath()
    lines = dealt.select(folder_col, dealt["value"].cast("binary")).sortWithinPartitions(folder_col)
    lines.foreachPartition(lambda rows: _write_folders(rows, f"{local}/{folder_col}="))


def _write_folders(rows: Iterable[Row], prefix: str) -> None:
    """Writes each folder's lines to one file, which appears when it is complete."""
    for name, lines in groupby(rows, key=lambda row: row[0]):
        folder = f"{prefix}{name}"
        os.makedirs(folder, exist_ok=True)
        unfinished = f"{folder}/.{uuid.uuid4().hex}"
        with open(unfinished, "wb") as file:
            file.writelines(bytes(line) + b"\n" for _, line in lines)
        os.replace(unfinished, f"{folder}/lines.txt")


def read_back_csv(spark, path: str, schema: str) -> DataFrame:
    """Read a headerless report CSV with its schema, spaces kept."""
    return (
        spark.read.schema(schema)
        .option("header", "false")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
