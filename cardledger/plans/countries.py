"""Alerts on accounts that pay in a country for the first time.

The delivered files say in which countries an account has paid.  The topic is read as a
stream; of an account's payments in any other country, the first in the order of the
topic raises an alert, whatever the order in which partitions are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.operators.geo import resolve_countries
from cardledger.plans.running import KEPT_VERSIONS, TopicTables
from cardledger.schema import DEFAULT_LABEL
from cardledger.sinks.tables import PartedTable
from cardledger.sinks.topics import FolderPublisher
from cardledger.streaming.decode import accepted_messages

KEY = ["account", "country"]


def _located(payments: DataFrame, shapes: DataFrame, *columns: str) -> DataFrame:
    """``(account, country)`` and ``columns`` of the payments whose account and country are known."""
    points = payments.filter("account is not null").select("account", "lat", "lon", *columns)
    return resolve_countries(points, shapes).filter(F.col("country") != DEFAULT_LABEL).select(*KEY, *columns)


def known_countries(ledger: DataFrame, shapes: DataFrame) -> DataFrame:
    """``(account, country)``: where each account has paid according to the ledger."""
    return _located(ledger, shapes).distinct()


class NewCountryAlerts(TopicTables):
    """Publishes to ``topic`` when an account pays where ``known`` has no payment of it.

    ``known`` is a written table of ``known_countries``.  Accounts without any known
    country raise no alert.  The alerts are kept under ``root``, so each country is
    alerted once, also after a restart.  When a lagging partition brings an earlier
    payment, the alert is published again for it, with a higher revision.
    """

    def __init__(self, spark: SparkSession, root: str, topic: str, known: DataFrame, shapes: DataFrame, *, publisher=None, parts: int = 16):
        super().__init__(spark, root)
        self.topic = topic
        self.known = known
        self.shapes = shapes
        self.publisher = publisher or FolderPublisher(f"{self.root}/topics")
        self.alerts = PartedTable(spark, f"{self.root}/alerts", KEY, parts, keep=KEPT_VERSIONS)

    def handle(self, batch: DataFrame, trigger: int) -> None:
        place = ["timestamp", "partition", "offset", "amount"]
        paid = _located(accepted_messages(batch), self.shapes, *place).groupBy(*KEY).agg(F.min(F.struct(*place)).alias("first"))
        new = paid.join(self.known, KEY, "left_anti").join(self.known, "account", "left_semi")
        earliest = lambda rows: rows.groupBy(*KEY).agg(F.min(F.struct("first", "changed")).alias("kept")).select(*KEY, "kept.*")
        merge = lambda current, found: found if current is None else earliest(current.unionByName(found))
        if self.alerts.update(trigger, new.withColumn("changed", F.lit(trigger).cast("bigint")), merge):
            self.publisher.publish(self._readable(self.alerts.read().filter(F.col("changed") == trigger)), self.topic, trigger)

    @staticmethod
    def _readable(alerts: DataFrame) -> DataFrame:
        return alerts.select(*KEY, "first.partition", "first.offset", F.col("first.timestamp").alias("arrival"), "first.amount")

    def result(self) -> DataFrame:
        """``(account, country, partition, offset, arrival, amount)`` of all alerts."""
        return self._readable(self.alerts.read())
