"""The batch reports over the ledger: payments per city and per customer,
high-value payments, leisure payments, recent payments, card commissions and
lookups.

Every function is ``ledger DataFrame -> DataFrame`` so batch jobs and the speed
layer share it.  Grouping keys are exact strings (padding and case make
separate groups) and NULL keys form one group, as Spark's ``groupBy`` does.
Counts count ledger rows, so re-sent records count twice.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardledger.functions.categories import is_leisure, is_rental
from cardledger.functions.dates import local_time
from cardledger.operators.running import running_totals
from cardledger.schema import (
    COMMISSION_RATE,
    HIGH_VALUE_LIMIT,
    LEDGER_COLUMNS,
    LOOKUP_CITY,
    PREVIEW_ROWS,
    RECENT_CUTOFF,
)


def trim_spaces(text: Column) -> Column:
    """Strip leading and trailing U+0020 spaces only."""
    return F.btrim(text, F.lit(" "))


def city_payment_counts(ledger: DataFrame, *, trim: bool = False) -> DataFrame:
    """``(txn_count, city)``: payments per city; ``trim`` merges padded spellings."""
    city = trim_spaces(F.col("city")) if trim else F.col("city")
    return (
        ledger.select(city.alias("city"))
        .groupBy("city")
        .agg(F.count(F.lit(1)).alias("txn_count"))
        .select("txn_count", "city")
    )


def customer_city_payment_counts(ledger: DataFrame) -> DataFrame:
    """``(txn_count, name, city)``: payments per exact customer name and city."""
    return (
        ledger.groupBy("name", "city")
        .agg(F.count(F.lit(1)).alias("txn_count"))
        .select("txn_count", "name", "city")
    )


def customers_in_city(ledger: DataFrame, city: str = LOOKUP_CITY) -> DataFrame:
    """``(txn_id, name, city)`` of the payments made exactly in ``city``."""
    return ledger.filter(F.col("city") == F.lit(city)).select("txn_id", "name", "city")


def _above(limit: Decimal) -> Column:
    return F.col("amount") > F.lit(limit).cast("decimal(18,2)")


def high_value_customers(ledger: DataFrame, limit: Decimal = HIGH_VALUE_LIMIT) -> DataFrame:
    """``(txn_id, name)`` for every payment strictly above ``limit``.

    The customer and transaction entities are projections of the same ledger
    row, so pairing them on ``txn_id`` is a filter on the ledger: no join.
    """
    return ledger.filter(_above(limit)).select("txn_id", "name")


def high_value_payments(ledger: DataFrame, limit: Decimal = HIGH_VALUE_LIMIT) -> DataFrame:
    """``(txn_id, name, amount)`` for every payment strictly above ``limit``."""
    return ledger.filter(_above(limit)).select("txn_id", "name", "amount")


def leisure_payments(ledger: DataFrame) -> DataFrame:
    """``(txn_id)`` of payments described exactly as a leisure activity."""
    return ledger.filter(is_leisure(F.col("description"))).select("txn_id")


def recent_payments(
    ledger: DataFrame,
    cutoff: dt.datetime = RECENT_CUTOFF,
    *,
    until: dt.datetime | None = None,
    inclusive: bool = False,
) -> DataFrame:
    """``(txn_id, name, ts)`` of payments later than ``cutoff``.

    Strictly later by default; ``inclusive=True`` also admits ``cutoff``
    itself.  ``until`` is an optional exclusive upper bound.
    """
    start = local_time(cutoff)
    cond = F.col("ts") >= start if inclusive else F.col("ts") > start
    if until is not None:
        cond = cond & (F.col("ts") < local_time(until))
    return ledger.filter(cond).select("txn_id", "name", "ts")


def renters(ledger: DataFrame) -> DataFrame:
    """``(txn_id, name)`` of payments described exactly as leasing."""
    return ledger.filter(is_rental(F.col("description"))).select("txn_id", "name")


def commission(amount_sum: Column, rate: Decimal) -> Column:
    """Exact ``rate * sum`` as DOUBLE (the decimal product is not rounded)."""
    return (amount_sum * F.lit(rate)).cast("double")


def card_commissions(ledger: DataFrame, rate: Decimal = COMMISSION_RATE,
                     keys: Sequence[str] = ()) -> DataFrame:
    """``(*keys, card, commission)``: ``rate`` times the card's summed amounts."""
    return ledger.groupBy(*keys, "card").agg(commission(F.sum("amount"), rate).alias("commission"))


def rank_by_count(counts: DataFrame, keys: Sequence[str], *, count_col: str = "txn_count",
                  within: Sequence[str] = ()) -> DataFrame:
    """Adds ``position``: 1 for the largest count, ties by ``keys`` ascending.

    Positions restart for every value of ``within`` (e.g. a micro-batch), where
    one window per value is bounded by that value's groups.  Over all groups they
    are counted in ranges, so no single task ranks every group.
    """
    order = [F.col(count_col).desc(), *(F.col(k).asc_nulls_first() for k in keys)]
    if within:
        position = F.row_number().over(Window.partitionBy(*within).orderBy(*order))
        return counts.withColumn("position", position.cast("int"))
    ranked = running_totals(counts, order, {"position": F.lit(1)})
    return ranked.withColumn("position", F.col("position").cast("int"))


def rank_cities_by_count(ledger: DataFrame) -> DataFrame:
    """``(position, city, txn_count)`` for every city, largest first."""
    return rank_by_count(city_payment_counts(ledger), ["city"]).select("position", "city", "txn_count")


def preview(ledger: DataFrame, n: int = PREVIEW_ROWS) -> DataFrame:
    """The ``n`` ledger rows with the smallest ``txn_id`` (a top-n, not a scan)."""
    return ledger.orderBy("txn_id").limit(n).select(*LEDGER_COLUMNS)
