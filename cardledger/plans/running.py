"""Running totals and customers over the payment topic, kept in versioned tables.

Each trigger of the streaming query merges its micro-batch's increments into the
previous table version and writes the next version (see
``sinks.tables.VersionedTable``).  Offsets live in the query checkpoint, so a
stop and restart resumes with the next trigger and a replayed trigger rewrites
its own version: totals are neither lost nor counted twice.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.operators.customers import customer_changes, merge_customers
from cardledger.functions.dates import local_time
from cardledger.operators.reports import city_payment_counts, commission
from cardledger.schema import COMMISSION_RATE, HANDOVER, MONEY_SUM
from cardledger.sinks.tables import PartedTable, VersionedTable, add_counts
from cardledger.streaming.decode import accepted_messages
from cardledger.streaming.state import commissions_from_sums, daily_city_counts


#: Versions of a table that its writer leaves, for readers that still use an older one.
KEPT_VERSIONS = 10


class TopicTables:
    """Tables under ``root`` that a stream of topic messages keeps up to date."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def handle(self, batch: DataFrame, trigger: int) -> None:
        """Takes in one micro-batch; the same trigger again must change nothing."""
        raise NotImplementedError

    def result(self) -> DataFrame:
        raise NotImplementedError

    def start(self, messages: DataFrame, *, available_now: bool = True, processing_seconds: int = 5,
              output_mode: str = "append"):
        writer = messages.writeStream.outputMode(output_mode).foreachBatch(self.handle).option(
            "checkpointLocation", f"{self.root}/checkpoint"
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
            processingTime=f"{processing_seconds} seconds"
        )
        return writer.start()

    def run_to_end(self, messages: DataFrame) -> DataFrame:
        query = self.start(messages, available_now=True)
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(str(query.exception()))
        return self.result()


class RunningTotals(TopicTables):
    """A keyed table over a stream of topic messages, one version per trigger.

    ``increments`` turns a micro-batch into rows of the table; ``merge`` puts them
    into the current table (None at first).  With ``keys``, the table is split by them
    into ``parts``, and a micro-batch rewrites only the parts of its own keys.
    """

    def __init__(self, spark: SparkSession, root: str, increments: Callable[[DataFrame], DataFrame],
                 merge: Callable[[DataFrame | None, DataFrame], DataFrame], keys: Sequence[str] = (), parts: int = 16):
        super().__init__(spark, root)
        path = f"{self.root}/table"
        self.table = PartedTable(spark, path, keys, parts, keep=KEPT_VERSIONS) if keys else VersionedTable(spark, path, keep=KEPT_VERSIONS)
        self.increments = increments
        self.merge = merge

    def handle(self, batch: DataFrame, trigger: int) -> None:
        delta = self.increments(batch)
        if isinstance(self.table, PartedTable):
            self.table.update(trigger + 1, delta, self.merge)
        else:
            self.table.update(trigger + 1, lambda current: self.merge(current, delta))

    def result(self) -> DataFrame:
        return self.table.read()


def _sums(keys: Sequence[str], measures: Sequence[str]) -> Callable[[DataFrame | None, DataFrame], DataFrame]:
    return lambda current, delta: add_counts(current, delta, keys, measures)


def _city_increments(batch: DataFrame) -> DataFrame:
    return accepted_messages(batch).groupBy("city").agg(F.count(F.lit(1)).alias("txn_count"))


def _card_increments(batch: DataFrame) -> DataFrame:
    return accepted_messages(batch).groupBy("card").agg(F.sum("amount").cast(MONEY_SUM).alias("amount_sum"))


def running_city_counts(spark: SparkSession, root: str) -> RunningTotals:
    """``(city, txn_count)`` over every payment of the stream so far."""
    return RunningTotals(spark, root, _city_increments, _sums(["city"], ["txn_count"]))


def running_card_sums(spark: SparkSession, root: str) -> RunningTotals:
    """``(card, amount_sum)``; commissions are taken on read (exact decimals)."""
    return RunningTotals(spark, root, _card_increments, _sums(["card"], ["amount_sum"]))


def running_daily_city_counts(spark: SparkSession, root: str) -> RunningTotals:
    """``(day, city, txn_count)`` by payment day; late payments count in their own day."""
    return RunningTotals(
        spark, root, lambda batch: daily_city_counts(accepted_messages(batch)), _sums(["day", "city"], ["txn_count"])
    )


def running_customers(spark: SparkSession, root: str, parts: int = 16) -> RunningTotals:
    """Customer changes per account (read them with ``customers.current_customers``).

    Payments of equal time are ordered by batch, then by their place in the topic.  A
    micro-batch rewrites only those of the table's ``parts`` that hold its accounts.
    """
    ties = ("batch_start", "partition", "offset")
    changes = lambda batch: customer_changes(accepted_messages(batch), ties)
    return RunningTotals(spark, root, changes, merge_customers, keys=["account"], parts=parts)


def running_commissions(totals: RunningTotals, rate: Decimal = COMMISSION_RATE) -> DataFrame:
    return commissions_from_sums(totals.result(), rate)


def serving_view(spark: SparkSession, root: str, batch_ledger: DataFrame) -> RunningTotals:
    """Serving table of city counts: version 0 holds the batch layer's counts,
    every stream trigger adds its payments per city as ``stream_count``."""

    def stream_increments(batch: DataFrame) -> DataFrame:
        return _city_increments(batch).select(
            "city", F.lit(0).cast("bigint").alias("batch_count"), F.col("txn_count").alias("stream_count")
        )

    view = RunningTotals(spark, root, stream_increments, _sums(["city"], ["batch_count", "stream_count"]))
    if view.table.latest_version() is None:
        seed = city_payment_counts(batch_ledger).select(
            "city", F.col("txn_count").alias("batch_count"), F.lit(0).cast("bigint").alias("stream_count")
        )
        view.table.write(seed, 0)
    return view


def serving_counts(view: RunningTotals) -> DataFrame:
    t = view.result()
    return t.select("city", "batch_count", "stream_count",
                    (F.col("batch_count") + F.col("stream_count")).alias("total_count"))


class ServingLayer(TopicTables):
    """Payments per city, per customer and city, and per card, from both layers.

    Files count up to the ``handover`` time, the topic from then on, by payment
    time; payments without a time come from the files.  Each view has a table for
    the files' side, replaced by every load, and one for the topic's, which grows
    with every micro-batch.
    """

    VIEWS = {"city": ["city"], "customer_city": ["name", "city"], "card": ["card"]}

    def __init__(self, spark: SparkSession, root: str, handover: dt.datetime = HANDOVER):
        super().__init__(spark, root)
        self.handover = local_time(handover)
        self.files = {view: VersionedTable(spark, f"{self.root}/{view}/files") for view in self.VIEWS}
        self.topic = {view: self._topic_side(view) for view in self.VIEWS}

    def _sums(self, payments: DataFrame, view: str) -> DataFrame:
        amounts = F.sum("amount").cast(MONEY_SUM).alias("amount_sum")
        return payments.groupBy(*self.VIEWS[view]).agg(F.count(F.lit(1)).alias("txn_count"), amounts)

    def _topic_side(self, view: str) -> RunningTotals:
        keys = self.VIEWS[view]
        split_by = keys if view == "customer_city" else ()  # the one view that grows with the customers
        merge = _sums(keys, ["txn_count", "amount_sum"])
        return RunningTotals(self.spark, f"{self.root}/{view}/topic", lambda payments: self._sums(payments, view), merge, split_by)

    def load_files(self, ledger: DataFrame, load: int) -> None:
        """Puts the ledger's payments in the place of those of earlier loads; loads are numbered upwards."""
        early = ledger.filter(F.col("ts").isNull() | (F.col("ts") < self.handover))
        for view, table in self.files.items():
            table.write(self._sums(early, view), load)

    def handle(self, batch: DataFrame, trigger: int) -> None:
        payments = accepted_messages(batch).filter(F.col("ts") >= self.handover).select("name", "city", "card", "amount").persist()
        try:
            for side in self.topic.values():
                side.handle(payments, trigger)
        finally:
            payments.unpersist()

    def view(self, name: str, rate: Decimal = COMMISSION_RATE) -> DataFrame:
        """One view, both sides added up; a side that has no table yet adds nothing."""
        keys, sides = self.VIEWS[name], [self.files[name], self.topic[name].table]
        total = None
        for side in sides:
            if side.latest_version() is not None:
                total = add_counts(total, side.read(), keys, ["txn_count", "amount_sum"])
        if total is None:
            raise FileNotFoundError(self.root)
        column = lambda c: (F.col(c) if c in keys else F.lit(None).cast("string")).alias(c)
        earned = commission(F.col("amount_sum"), rate) if name == "card" else F.lit(None).cast("double")
        return total.select(F.lit(name).alias("view"), *map(column, ("name", "city", "card")), "txn_count", earned.alias("commission"))

    def result(self) -> DataFrame:
        city, customer_city, card = map(self.view, self.VIEWS)
        return city.unionByName(customer_city).unionByName(card)
