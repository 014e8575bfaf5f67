"""Payments counted once, and alerts on what accounts spend in a day.

``PaymentsOnce`` keeps the earliest copy of every message value, whatever the order in
which topic partitions are read.  What it knows of each value is the state of its
streaming query, so a stop and restart changes nothing; each micro-batch appends only
the copies it changes.  The state is never dropped: for a long-lived topic, set
``spark.sql.streaming.stateStore.providerClass`` to Spark's RocksDB provider, which
holds it on disk.

``DailyLimitAlerts`` adds up each account's payments of a day in the order of the topic
and reports the first payment that takes the total above a limit.  Totals are kept per
account and day.  Payments that come after all others of their day are added to them.
When a lagging partition brings an earlier one, that account's day is added up again
from its own payments, and the alert is corrected or withdrawn.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.operators.running import running_totals
from cardledger.plans.running import TopicTables
from cardledger.schema import DAILY_LIMIT, MONEY_SUM
from cardledger.sinks.tables import PartedTable
from cardledger.sinks.topics import FolderPublisher
from cardledger.storage import path_exists
from cardledger.streaming.state import first_copies_stream

PAYMENTS = "digest binary, place struct<timestamp: timestamp, partition: int, offset: bigint>, account string, amount decimal(18,2), replaces boolean, day date, trigger bigint"
TOTALS = (
    "account string, day date, last struct<timestamp: timestamp, partition: int, offset: bigint>, payments bigint, total decimal(28,2), "
    "alert struct<partition: int, offset: bigint, arrival: timestamp, payments: bigint, total_amount: decimal(28,2)>, changed bigint"
)


def kept_copies(changes: DataFrame) -> DataFrame:
    """One row per value from the copies kept by and by: the earliest."""
    first = F.min(F.struct("place", "account", "day", "amount")).alias("first")
    return changes.groupBy("digest").agg(first).select("digest", "first.*")


class PaymentsOnce(TopicTables):
    """The accepted payments of a topic without re-sent copies, under ``root``."""

    @property
    def payments(self) -> str:
        return f"{self.root}/payments"

    def start(self, messages: DataFrame, *, available_now: bool = True, processing_seconds: int = 5):
        return super().start(first_copies_stream(messages), available_now=available_now,
                             processing_seconds=processing_seconds, output_mode="update")

    def handle(self, batch: DataFrame, trigger: int) -> None:
        """Takes in the copies that a micro-batch of ``first_copies_stream`` changes."""
        (
            batch.withColumn("trigger", F.lit(trigger)).hint("rebalance", F.col("day"))
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("day", "trigger").parquet(self.payments)
        )

    def changes(self) -> DataFrame:
        """Every copy kept at some time."""
        if not path_exists(self.spark, self.payments):
            return self.spark.createDataFrame([], PAYMENTS)
        return self.spark.read.schema(PAYMENTS).parquet(self.payments)

    def result(self) -> DataFrame:
        """``(partition, offset, account, day, amount)`` of each value's earliest copy."""
        return kept_copies(self.changes()).select("place.partition", "place.offset", "account", "day", "amount")


class DailyLimitAlerts(PaymentsOnce):
    """Publishes to ``topic`` when an account's payments of one day pass ``limit``.

    Messages carry the alert's columns.  A corrected alert is published again with a
    higher revision, and a withdrawn one with NULL in place of its payment, so readers
    keep the newest revision of each account and day.
    """

    def __init__(self, spark: SparkSession, root: str, topic: str, *, limit: Decimal = DAILY_LIMIT, publisher=None, parts: int = 16):
        super().__init__(spark, root)
        self.topic = topic
        self.limit = F.lit(limit).cast(MONEY_SUM)
        self.publisher = publisher or FolderPublisher(f"{self.root}/topics")
        self.totals = PartedTable(spark, f"{self.root}/totals", ["account", "day"], parts)

    def handle(self, batch: DataFrame, trigger: int) -> None:
        super().handle(batch, trigger)
        rows = self.changes().where((F.col("trigger") == trigger) & F.col("account").isNotNull() & F.col("day").isNotNull() & F.col("amount").isNotNull())
        found = rows.groupBy("account", "day").agg(F.min("place").alias("earliest"), F.bool_or("replaces").alias("replaces"))
        if self.totals.update(trigger, found, lambda current, touched: self._added_up(current, touched, rows, trigger)):
            changed = self.totals.read().where(F.col("changed") == trigger)
            self.publisher.publish(changed.select("account", "day", "alert.*"), self.topic, trigger)

    def _added_up(self, current: DataFrame | None, touched: DataFrame, new: DataFrame, trigger: int) -> DataFrame:
        """The totals of the touched parts after the payments of a trigger."""
        key = ["account", "day"]
        current = self.spark.createDataFrame([], TOTALS) if current is None else current
        base = touched.join(current, key, "left")
        # Anything but payments after the last one means adding up the whole day again.
        again = (F.col("replaces") | (F.col("earliest") < F.col("last"))) & F.col("last").isNotNull()
        base = base.withColumn("again", F.coalesce(again, F.lit(False)))
        days = [r.day for r in base.where("again").select("day").distinct().collect()]
        payments = new.join(base.where("not again").select(*key), key, "left_semi").select(*key, "place", "amount")
        if days:
            history = kept_copies(self.changes().where(F.col("day").isin(days) & (F.col("trigger") <= trigger) & F.col("amount").isNotNull()))
            payments = payments.unionByName(history.join(base.where("again").select(*key), key, "left_semi").select(*key, "place", "amount"))
        totals = {"payments": F.lit(1), "total": F.col("amount")}
        summed = running_totals(payments, [F.col("place")], totals, group=key)

        start = base.select(*key, "again", F.col("alert").alias("before"), "changed", *(F.when(~F.col("again"), F.col(c)).alias(f"{c}_before") for c in totals))
        before = lambda c: F.coalesce(F.col(f"{c}_before"), F.lit(0))
        summed = summed.join(start, key).withColumns({"payments": (F.col("payments") + before("payments")).cast("bigint"), "total": (F.col("total") + before("total")).cast(MONEY_SUM)})
        here = F.struct("place.partition", "place.offset", F.col("place.timestamp").alias("arrival"), "payments", F.col("total").alias("total_amount"))
        passing = F.min(F.when(F.col("total") > self.limit, F.struct("place", here.alias("alert"))))
        last = F.max(F.struct("place", "payments", "total"))
        held = F.first("before"), F.first("again"), F.first("changed")
        after = summed.groupBy(*key).agg(last.alias("last"), passing.alias("passing"), *(h.alias(n) for h, n in zip(held, ("before", "again", "changed_before"))))
        alert = F.when(F.col("before").isNotNull() & ~F.col("again"), F.col("before")).otherwise(F.col("passing.alert"))
        after = after.withColumn("alert", alert).select(
            *key, "last.place", "last.payments", "last.total", "alert",
            F.when(F.col("alert").eqNullSafe(F.col("before")), F.col("changed_before")).otherwise(trigger).cast("bigint").alias("changed"),
        ).withColumnRenamed("place", "last")
        return after.unionByName(current.join(touched, key, "left_anti"))

    def result(self) -> DataFrame:
        """``(account, day, partition, offset, arrival, payments, total_amount)``: the alerts that stand."""
        return self.totals.read().where("alert is not null").select("account", "day", "alert.*")
