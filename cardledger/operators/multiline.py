"""Records of quoted CSV that go on over several lines.

A line break inside double quotes belongs to its field, so where a record ends depends on
all quotes before it.  Ended records hold an even number of quotes; hence a line break
is quoted exactly if the file holds an odd number of quotes up to it.  These numbers are
running totals, which many tasks add up together (``operators.running``), so one large
file needs no single reader and its splits make no difference.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardledger.operators.running import running_totals


def occurrences(text: Column, char: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(char), F.lit("")))


def multiline_records(lines: DataFrame) -> DataFrame:
    """``(file_name, first_line_no, last_line_no, closed, fields, record)`` of records of two lines or more.

    ``record`` joins the lines by line feeds.  A record whose quote is never closed ends with
    its file (``closed`` is false).  ``fields`` counts the fields, commas in quotes aside.
    """
    lines = lines.select("file_name", "line_no", "line").dropDuplicates(["file_name", "line_no"])
    quotes = occurrences(F.col("line"), '"')
    counted = running_totals(lines, [F.col("line_no")], {"quotes": quotes}, group=["file_name"])
    goes_on = F.col("quotes") % 2 == 1
    begins = (F.col("quotes") - quotes) % 2 == 0
    parts = counted.select("file_name", "line_no", "line", begins.alias("begins"), goes_on.alias("goes_on")).filter("goes_on or not begins")
    numbered = running_totals(parts, [F.col("line_no")], {"number": F.col("begins").cast("int")}, group=["file_name"])
    in_order = F.array_sort(F.collect_list(F.struct("line_no", "line")))
    records = numbered.groupBy("file_name", "number").agg(
        F.min("line_no").alias("first_line_no"), F.max("line_no").alias("last_line_no"),
        F.array_join(F.transform(in_order, lambda part: part["line"]), "\n").alias("record"), F.count("*").alias("lines"),
    )
    unquoted = F.regexp_replace("record", r'"[^"]*+(?:"|\z)', "")
    return records.filter("lines > 1").select(
        "file_name", "first_line_no", "last_line_no",
        (occurrences(F.col("record"), '"') % 2 == 0).alias("closed"),
        (occurrences(unquoted, ",") + 1).cast("int").alias("fields"),
        "record",
    )
