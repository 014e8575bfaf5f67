"""Customer-level metrics over the ledger, keyed by account.

Aggregations are written so that Spark pre-aggregates map-side before any
shuffle: a hot account or city (one corporate account may make a tenth of all
payments) collapses to one partial row per task instead of moving its rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.functions.categories import is_leisure, is_rental
from cardledger.functions.dates import local_time
from cardledger.operators.running import running_totals
from cardledger.schema import HIGH_VALUE_LIMIT, MONEY_SUM, RECENT_FROM, RECENT_UNTIL
from cardledger.sinks.tables import VersionedTable


def _total(amount: str = "amount"):
    return F.sum(amount).cast(MONEY_SUM)


def customers_per_city(ledger: DataFrame) -> DataFrame:
    """``(city, customers, payments)``: distinct accounts and payments per city.

    Cities without any non-NULL account are left out.  Written as two
    aggregations: ``(city, account)`` first, then ``city``.
    """
    per_account = ledger.groupBy("city", "account").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_account.groupBy("city")
        .agg(F.count("account").alias("customers"), F.sum("_n").alias("payments"))
        .filter(F.col("customers") > 0)
        .select("city", "customers", F.col("payments").cast("bigint").alias("payments"))
    )


def approx_customers_per_city(ledger: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``(city, approx_customers)`` with HyperLogLog++ (relative error ``rsd``).

    The sketch merge is order-independent, so the estimate does not depend on
    how the ledger is split.
    """
    return (
        ledger.groupBy("city")
        .agg(F.approx_count_distinct("account", rsd).alias("approx_customers"), F.count("account").alias("_n"))
        .filter(F.col("_n") > 0)
        .select("city", F.col("approx_customers").cast("bigint").alias("approx_customers"))
    )


def customer_recent_activity(ledger: DataFrame, start: dt.datetime = RECENT_FROM,
                             until: dt.datetime = RECENT_UNTIL) -> DataFrame:
    """``(account, payments, total_amount, last_ts)`` over ``[start, until)``."""
    ts = F.col("ts")
    window = (ts >= local_time(start)) & (ts < local_time(until))
    return (
        ledger.filter(F.col("account").isNotNull() & window)
        .groupBy("account")
        .agg(F.count(F.lit(1)).alias("payments"), _total().alias("total_amount"), F.max("ts").alias("last_ts"))
    )


def leisure_spend_by_customer(ledger: DataFrame) -> DataFrame:
    """``(account, payments, total_amount)`` of each account's leisure payments."""
    return (
        ledger.filter(F.col("account").isNotNull() & is_leisure(F.col("description")))
        .groupBy("account")
        .agg(F.count(F.lit(1)).alias("payments"), _total().alias("total_amount"))
    )


def renter_customers(ledger: DataFrame) -> DataFrame:
    """``(account, payments)`` of accounts with leasing payments."""
    return (
        ledger.filter(F.col("account").isNotNull() & is_rental(F.col("description")))
        .groupBy("account")
        .agg(F.count(F.lit(1)).alias("payments"))
    )


def high_value_customer_accounts(ledger: DataFrame, limit: Decimal = HIGH_VALUE_LIMIT) -> DataFrame:
    """``(account, payments, max_amount)`` of accounts with payments above ``limit``."""
    return (
        ledger.filter(F.col("account").isNotNull() & (F.col("amount") > F.lit(limit).cast("decimal(18,2)")))
        .groupBy("account")
        .agg(F.count(F.lit(1)).alias("payments"), F.max("amount").alias("max_amount"))
    )


def account_statements(ledger: DataFrame) -> DataFrame:
    """Every account's payments in time order, numbered, with the balance after each.

    Payments without a time come first, payments of equal time by ``txn_id``.  A
    payment without an amount leaves the balance as it was.
    """
    payments = ledger.filter(F.col("account").isNotNull()).select("account", "txn_id", "ts", "description", "amount")
    totals = {"entry": F.lit(1), "balance": F.col("amount")}
    entries = running_totals(payments, [F.col("ts").asc_nulls_first(), F.col("txn_id")], totals, group=["account"])
    return entries.select(
        "account", F.col("entry").cast("bigint").alias("entry"), "txn_id", "ts", "description", "amount",
        F.col("balance").cast(MONEY_SUM).alias("balance"),
    )


def customer_changes(ledger: DataFrame, ties: Sequence[str] = ("txn_id",)) -> DataFrame:
    """What a part of the ledger says about each account, in a form that merges.

    ``latest`` holds the latest payment's ``ts`` (NULL counts as earliest), the
    ``ties`` columns that order payments of equal ``ts``, and name, city and card.
    """
    latest = F.struct(F.col("ts").isNotNull().alias("dated"), "ts", *ties, "name", "city", "card")
    return (
        ledger.filter(F.col("account").isNotNull())
        .groupBy("account")
        .agg(
            F.max(latest).alias("latest"),
            F.count(F.lit(1)).alias("payments"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


def merge_customers(current: DataFrame | None, changes: DataFrame) -> DataFrame:
    """``current`` with ``changes`` of further payments; their order makes no difference."""
    if current is None:
        return changes
    return (
        current.unionByName(changes)
        .groupBy("account")
        .agg(
            F.max("latest").alias("latest"),
            F.sum("payments").alias("payments"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
        )
    )


def current_customers(table: DataFrame) -> DataFrame:
    """The customer dimension as readers see it, from its merged changes."""
    return table.select("account", "latest.name", "latest.city", "latest.card", "payments", "first_ts", "last_ts")


def customer_dimension(ledger: DataFrame) -> DataFrame:
    """One row per account with name, city and card of its latest payment.

    Latest means greatest ``ts`` (NULL counts as earliest), ties by greatest
    ``txn_id``.
    """
    return current_customers(customer_changes(ledger))


def upsert_customers(spark: SparkSession, ledger: DataFrame, table_path: str, load: int) -> DataFrame:
    """Merge the payments of load number ``load`` into the customer table at ``table_path``.

    Loads are numbered upwards; which payments come in which load makes no
    difference.  Each load writes its own version of the table (see
    ``sinks.tables.VersionedTable``), so a failed load leaves the current version
    whole, and a load run again changes nothing.
    """
    table = VersionedTable(spark, table_path)
    latest = table.latest_version()
    if latest is None or load >= latest:
        table.update(load, lambda current: merge_customers(current, customer_changes(ledger)))
    elif load not in table.versions():
        raise ValueError(f"load {load} comes after load {latest}: give it a higher number")
    return read_customer_dimension(spark, table_path)


def read_customer_dimension(spark: SparkSession, table_path: str) -> DataFrame:
    return current_customers(VersionedTable(spark, table_path).read())
