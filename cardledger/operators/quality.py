"""Data-quality reports: city spelling variants and re-sent record lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardledger.operators.reports import trim_spaces


def city_spelling_variants(ledger: DataFrame) -> DataFrame:
    """``(city_key, city, txn_count)`` for cities written in several ways.

    ``city_key`` is the city without leading/trailing U+0020 spaces, lower
    cased.  Only keys shared by at least two exact spellings are reported.
    The window runs over per-spelling counts, never over payment rows.
    """
    per_spelling = (
        ledger.filter(F.col("city").isNotNull())
        .groupBy("city")
        .agg(F.count(F.lit(1)).alias("txn_count"))
        .withColumn("city_key", F.lower(trim_spaces(F.col("city"))))
    )
    spellings = F.count(F.lit(1)).over(Window.partitionBy("city_key"))
    return (
        per_spelling.withColumn("_spellings", spellings)
        .filter(F.col("_spellings") >= 2)
        .select("city_key", "city", "txn_count")
    )


def resent_payment_lines(numbered: DataFrame) -> DataFrame:
    """``(line, copies, first_txn_id)`` of record texts held by several lines.

    ``numbered`` holds one row per numbered line (``record_ids``).  The
    grouping pre-aggregates map-side, so a text repeated very often does not
    gather its rows in one task.
    """
    return (
        numbered.groupBy("line")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("txn_id").alias("first_txn_id"))
        .filter(F.col("copies") >= 2)
        .select("line", "copies", "first_txn_id")
    )


# Delivered files sit under a folder named by their delivery day.
DELIVERY_DAY_PATTERN = r"(^|/)([0-9]{4}-[0-9]{2}-[0-9]{2})/"


def delivery_day(file_name):
    """Delivery day of a delivered file, from its ``YYYY-MM-DD`` folder (NULL if none)."""
    return F.to_date(F.nullif(F.regexp_extract(file_name, DELIVERY_DAY_PATTERN, 2), F.lit("")))


def reject_reasons_by_day(rejects: DataFrame) -> DataFrame:
    """``(delivery_day, reason, lines)``: quarantined lines per reason and day."""
    return (
        rejects.groupBy(delivery_day(F.col("file_name")).alias("delivery_day"), "reason")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def late_reported_payments(sourced_ledger: DataFrame) -> DataFrame:
    """``(delivery_day, payments, late_payments, max_days_late)`` per delivery day.

    A payment is reported late when its payment date is before the day its
    file was delivered; payments without a date are counted but never late.
    ``sourced_ledger`` is the ledger with its ``file_name``.
    """
    day = delivery_day(F.col("file_name"))
    days_late = F.datediff(day, F.to_date(F.col("ts")))
    return (
        sourced_ledger.select(day.alias("delivery_day"), days_late.alias("_late"))
        .groupBy("delivery_day")
        .agg(
            F.count(F.lit(1)).alias("payments"),
            F.count(F.when(F.col("_late") > 0, True)).alias("late_payments"),
            F.max(F.when(F.col("_late") > 0, F.col("_late"))).alias("max_days_late"),
        )
    )
