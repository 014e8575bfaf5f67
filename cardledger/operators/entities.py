"""Entity tables derived from the ledger, and their SQL views.

Each entity has one row per payment, keyed by the payment's ``txn_id``:

* customers     -- who paid: name, account, a zero balance, card and city.
* transactions  -- what was paid: amount, description, leisure category, card,
                   city and parsed time.
* geolocations  -- where: coordinates and city; country resolved separately.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.functions.categories import DEFAULT_RULES, categorize
from cardledger.schema import DEFAULT_LABEL, MONEY


def customers(ledger: DataFrame) -> DataFrame:
    """``(txn_id, name, account, balance, card, city)``; balance is always 0."""
    return ledger.select(
        "txn_id", "name", "account", F.lit(0).cast(MONEY).alias("balance"), "card", "city"
    )


def transactions(ledger: DataFrame, rules: Mapping[str, Iterable[str]] = DEFAULT_RULES) -> DataFrame:
    """``(txn_id, amount, description, category, card, city, ts)``."""
    return ledger.select(
        "txn_id",
        "amount",
        "description",
        categorize(F.col("description"), rules).alias("category"),
        "card",
        "city",
        "ts",
    )


def geolocations(ledger: DataFrame) -> DataFrame:
    """``(txn_id, lat, lon, city, country)`` with country not yet resolved."""
    return ledger.select("txn_id", "lat", "lon", "city", F.lit(DEFAULT_LABEL).alias("country"))


def categorize_descriptions(ledger: DataFrame, rules: Mapping[str, Iterable[str]] = DEFAULT_RULES) -> DataFrame:
    """``(description, category)`` for every distinct description, NULL included."""
    return (
        ledger.select("description")
        .distinct()
        .select("description", categorize(F.col("description"), rules).alias("category"))
    )


def register_views(ledger: DataFrame, *, global_views: bool = False,
                   names: tuple[str, str, str] = ("customers", "transactions", "geolocations")) -> dict[str, DataFrame]:
    """Expose the three entities to SQL under ``names``; returns them by name."""
    frames = dict(zip(names, (customers(ledger), transactions(ledger), geolocations(ledger))))
    for name, frame in frames.items():
        if global_views:
            frame.createOrReplaceGlobalTempView(name)
        else:
            frame.createOrReplaceTempView(name)
    return frames
