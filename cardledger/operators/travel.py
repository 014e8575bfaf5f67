"""Fraud screening by place and time: payments too far apart for the time between them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.functions.sphere import distance_km
from cardledger.operators.running import previous_rows
from cardledger.schema import MAX_TRAVEL_KMH


def impossible_travel(ledger: DataFrame, max_speed: float = MAX_TRAVEL_KMH) -> DataFrame:
    """``(txn_id, previous_txn_id, account, minutes, distance_km)`` of payments nobody could have travelled to.

    Each payment is compared with the one before it of the same account, by ``ts`` and
    then ``txn_id``.  Payment times are whole minutes, so up to a minute more than
    ``minutes`` may have passed.  Rows without account, time or coordinates are left out.
    """
    placed = ledger.select("account", "ts", "txn_id", "lat", "lon").dropna()
    pairs = previous_rows(placed, ["ts", "txn_id"], group=["account"]).filter("previous is not null")
    minutes = F.timestamp_diff("MINUTE", F.col("previous.ts"), F.col("ts")).cast("bigint")
    found = pairs.select(
        "txn_id", F.col("previous.txn_id").alias("previous_txn_id"), "account", minutes.alias("minutes"),
        distance_km(F.col("previous.lat"), F.col("previous.lon"), F.col("lat"), F.col("lon")).alias("distance_km"),
    )
    return found.filter(F.col("distance_km") > (F.col("minutes") + 1) * (max_speed / 60))
