"""Reading delivered payment files from storage into numbered lines.

Spark's text source splits large files, and a line belongs to exactly one
split.  To recover each line's number inside its file without reading a file
in one task, every row gets its split identity (file path, split start) and a
``monotonically_increasing_id`` that is consecutive inside a split.  The number
of lines in every split is aggregated into a small table (one row per split);
a running sum over the splits of each file gives each split's first line
number, which is joined back.  File planning is deterministic, so a recomputed
split yields the same numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_delivered_files(spark: SparkSession, path: str, *, relative_to: str | None = None,
                         broadcast_splits: int = 2_000_000) -> DataFrame:
    """``(file_name, line_no, line)`` for every line of the text files at ``path``.

    ``line_no`` counts from 1 in each file.  With ``relative_to`` the file
    name is given relative to that folder, as landed tables record it.
    """
    scan = spark.read.option("lineSep", "\n").text(path)
    raw = scan.select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_row"),
    )
    # Strip a carriage return left by CRLF line ends.
    raw = raw.withColumn("line", F.regexp_replace("line", "\r$", ""))

    splits = raw.groupBy("_file", "_split").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first_row"))
    earlier = Window.partitionBy("_file").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_first_line", F.coalesce(F.sum("_n").over(earlier), F.lit(0)) + 1).drop("_n")

    # One row per input split.  Its size is bounded from the file listing alone
    # (no data read): every split lies in one file and one input partition, so
    # there are at most files + partitions of them.  Within the limit the table
    # is broadcast and the lines are never shuffled; beyond it the join
    # shuffles both sides.
    if len(scan.inputFiles()) + scan.rdd.getNumPartitions() <= broadcast_splits:
        splits = F.broadcast(splits)
    numbered = raw.join(splits, on=["_file", "_split"], how="inner").withColumn(
        "line_no", (F.col("_first_line") + F.col("_row") - F.col("_first_row")).cast("bigint")
    )
    file_name = F.col("_file")
    if relative_to is not None:
        # Drop an optional URI scheme and the folder prefix, quoted literally.
        prefix = relative_to.strip("/") + "/"
        file_name = F.regexp_replace(file_name, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?/*\Q" + prefix + r"\E", "")
    return numbered.select(file_name.alias("file_name"), "line_no", "line")


RAW_FIELDS = ("date", "ref", "amount", "card", "name", "city", "account", "channel", "lat", "lon", "description")


def read_payment_csv(spark: SparkSession, path: str) -> DataFrame:
    """Delivered CSV files as eleven string columns plus ``_corrupt_record``.

    Spark's CSV reader with every field as text (quote-aware, nothing trimmed)
    and the malformed-line text kept in ``_corrupt_record``.  The ledger itself
    is built from ``read_delivered_files``, which keeps file and line numbers.
    """
    schema = ", ".join(f"{name} string" for name in RAW_FIELDS) + ", _corrupt_record string"
    return (
        spark.read.schema(schema)
        .option("header", "false")
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "_corrupt_record")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
