"""Per-micro-batch metrics of the speed layer.

Each metric is the batch report applied per ``batch_start``: nothing carries
over between batches.  They take the stream ledger (``stream_ledger``) and
work the same on one batch or on many, because ``batch_start`` is part of every
grouping key and of every ranking partition.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.functions.categories import categorize, is_leisure, is_rental
from cardledger.functions.dates import local_time
from cardledger.operators.reports import commission, rank_by_count
from cardledger.schema import COMMISSION_RATE, HIGH_VALUE_LIMIT, MONEY, RECENT_CUTOFF

B = "batch_start"


def stream_customers(ledger: DataFrame) -> DataFrame:
    return ledger.select(B, "txn_id", "name", "account", F.lit(0).cast(MONEY).alias("balance"), "card", "city")


def stream_transactions(ledger: DataFrame) -> DataFrame:
    return ledger.select(
        B, "txn_id", "amount", "description", categorize(F.col("description")).alias("category"),
        "card", "city", "ts",
    )


def stream_city_counts(ledger: DataFrame) -> DataFrame:
    """``(batch_start, position, city, txn_count)``, largest first per batch."""
    counts = ledger.groupBy(B, "city").agg(F.count(F.lit(1)).alias("txn_count"))
    return rank_by_count(counts, ["city"], within=[B]).select(B, "position", "city", "txn_count")


def stream_customer_city_counts(ledger: DataFrame) -> DataFrame:
    """``(batch_start, position, name, city, txn_count)`` per batch."""
    counts = ledger.groupBy(B, "name", "city").agg(F.count(F.lit(1)).alias("txn_count"))
    return rank_by_count(counts, ["name", "city"], within=[B]).select(
        B, "position", "name", "city", "txn_count"
    )


def stream_high_value_payments(ledger: DataFrame, limit: Decimal = HIGH_VALUE_LIMIT) -> DataFrame:
    return ledger.filter(F.col("amount") > F.lit(limit).cast("decimal(18,2)")).select(B, "txn_id", "name", "amount")


def stream_leisure_payments(ledger: DataFrame) -> DataFrame:
    return ledger.filter(is_leisure(F.col("description"))).select(B, "txn_id")


def stream_recent_payments(ledger: DataFrame, cutoff: dt.datetime = RECENT_CUTOFF) -> DataFrame:
    return ledger.filter(F.col("ts") > local_time(cutoff)).select(B, "txn_id", "name", "ts")


def stream_card_commissions(ledger: DataFrame, rate: Decimal = COMMISSION_RATE) -> DataFrame:
    return ledger.groupBy(B, "card").agg(commission(F.sum("amount"), rate).alias("commission"))


def stream_renters(ledger: DataFrame) -> DataFrame:
    return ledger.filter(is_rental(F.col("description"))).select(B, "txn_id", "name")


# Outputs of the speed layer: name -> (metric, kind).  Five go to topics, two
# to per-batch text outputs.
TOPIC_OUTPUTS = {
    "stream_city_counts": stream_city_counts,
    "stream_high_value_payments": stream_high_value_payments,
    "stream_customer_city_counts": stream_customer_city_counts,
    "stream_leisure_payments": stream_leisure_payments,
    "stream_recent_payments": stream_recent_payments,
}
TEXT_OUTPUTS = {
    "stream_card_commissions": stream_card_commissions,
    "stream_renters": stream_renters,
}
