"""Metrics that carry state across micro-batches.

Each metric comes in two forms that give the same final answer:

* a *table form* over a static stream ledger (the landed topic, or the rows
  staged so far), used for reports and checks;
* a *streaming form* (``*_stream``) over a streaming DataFrame of topic
  messages, whose state lives in the query's checkpoint and survives restarts.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardledger.operators.reports import city_payment_counts, commission
from cardledger.schema import COMMISSION_RATE, LATE_LIMIT_SECONDS
from cardledger.streaming.decode import accepted_messages

# ---------------------------------------------------------------- running totals


def running_city_counts(ledger: DataFrame) -> DataFrame:
    """``(city, txn_count)`` over every row of the stream so far."""
    return ledger.groupBy("city").agg(F.count(F.lit(1)).alias("txn_count"))


def running_city_counts_stream(messages: DataFrame) -> DataFrame:
    """Streaming form: stateful count per city (use outputMode complete/update)."""
    return running_city_counts(accepted_messages(messages))


def running_commissions(ledger: DataFrame, rate: Decimal = COMMISSION_RATE) -> DataFrame:
    """``(card, commission)`` over every row of the stream so far."""
    return ledger.groupBy("card").agg(commission(F.sum("amount"), rate).alias("commission"))


def running_amounts_stream(messages: DataFrame) -> DataFrame:
    """Streaming form: exact decimal sum per card; commission is taken on read."""
    return accepted_messages(messages).groupBy("card").agg(F.sum("amount").alias("amount_sum"))


def commissions_from_sums(sums: DataFrame, rate: Decimal = COMMISSION_RATE) -> DataFrame:
    return sums.select("card", commission(F.col("amount_sum"), rate).alias("commission"))


# ---------------------------------------------------------------- event-time metrics


def payment_day(ts: Column) -> Column:
    return F.to_date(ts)


def daily_city_counts(ledger: DataFrame) -> DataFrame:
    """``(day, city, txn_count)`` by payment day; late rows count in their day."""
    return (
        ledger.filter(F.col("ts").isNotNull())
        .groupBy(payment_day(F.col("ts")).alias("day"), "city")
        .agg(F.count(F.lit(1)).alias("txn_count"))
    )


def daily_city_counts_stream(messages: DataFrame) -> DataFrame:
    """Streaming form: no watermark, so nothing is dropped for lateness."""
    return daily_city_counts(accepted_messages(messages))


def epoch_seconds_utc(ts: Column) -> Column:
    """Seconds since the epoch of a ``TIMESTAMP_NTZ`` read as UTC."""
    return (
        F.unix_date(F.to_date(ts)).cast("bigint") * 86400
        + F.hour(ts) * 3600
        + F.minute(ts) * 60
        + F.second(ts)
    )


def as_utc_instant(ts: Column) -> Column:
    """``TIMESTAMP_NTZ`` read as UTC, as a ``TIMESTAMP`` instant."""
    return F.timestamp_seconds(epoch_seconds_utc(ts))


def late_payments(checked: DataFrame, limit_seconds: int = LATE_LIMIT_SECONDS) -> DataFrame:
    """``(batch_start, txn_id, ts, arrival, delay_seconds)`` for slow arrivals.

    ``checked`` is ``check_messages`` output (it keeps the broker timestamp).
    The delay is arrival minus payment time, rounded down to whole seconds.
    """
    arrival_seconds = F.floor(F.unix_micros(F.col("timestamp")) / F.lit(1_000_000))
    delay = (arrival_seconds - epoch_seconds_utc(F.col("ts"))).cast("bigint")
    return (
        checked.filter(F.col("reason").isNull() & F.col("ts").isNotNull())
        .select("batch_start", "txn_id", "ts", F.col("timestamp").alias("arrival"), delay.alias("delay_seconds"))
        .filter(F.col("delay_seconds") > F.lit(limit_seconds))
    )


# ---------------------------------------------------------------- de-duplication


def deduplicated_payments(checked: DataFrame) -> DataFrame:
    """Stream ledger rows whose value did not occur in an earlier message.

    Earlier means smaller ``(timestamp, partition, offset)``.  One aggregation
    per value keeps the columns of its first copy (``min_by``); it combines
    map-side, so a value repeated very often never gathers its rows in one
    task, and the ledger is shuffled once.
    """
    kept = F.struct("batch_start", "txn_id", "partition", "offset", "account", "amount")
    first = (
        checked.filter(F.col("reason").isNull())
        .groupBy("value")
        .agg(F.min_by(kept, F.struct("timestamp", "partition", "offset")).alias("_first"))
    )
    return first.select("_first.*")


def first_copies_stream(messages: DataFrame) -> DataFrame:
    """Streaming form (update mode): each micro-batch gives the values whose kept copy it changes.

    Columns: ``digest`` of the value, ``place`` (timestamp, partition, offset) of its
    earliest copy so far, that copy's ``account``, ``day`` and ``amount``, and
    ``replaces``, which says that an earlier copy than the one kept before came late.
    The state is one small row per distinct value, held without a time limit.

    ``current_timestamp()`` is one fixed moment for each micro-batch, also when the batch
    is replayed.  So it marks the copies that a micro-batch has brought.
    """
    payment = accepted_messages(messages)
    place = F.struct("timestamp", "partition", "offset").alias("place")
    read_at = F.current_timestamp().alias("read_at")
    copy = F.struct(place, "account", payment_day(F.col("ts")).alias("day"), "amount", read_at)
    copies = payment.select(F.unhex(F.sha2("value", 256)).alias("digest"), copy.alias("copy"))
    kept = copies.groupBy("digest").agg(F.min("copy").alias("first"), F.min("copy.read_at").alias("first_read"))
    changed = kept.filter(F.col("first.read_at") == F.current_timestamp())
    return changed.select(
        "digest", "first.place", "first.account", "first.day", "first.amount",
        (F.col("first_read") < F.current_timestamp()).alias("replaces"),
    )


# ---------------------------------------------------------------- watermarked windows


def watermarked_city_counts(
    checked: DataFrame,
    *,
    window: str = "1 hour",
    delay_seconds: int = 3600,
) -> DataFrame:
    """Hourly event-time counts per city, dropping records that come too late.

    Event time is the payment time read as UTC.  As in a Structured Streaming
    query triggered once per micro-batch, the watermark used for a batch is
    the largest event time of all earlier batches minus ``delay_seconds``; a
    record is dropped when its window has already ended at that watermark.
    The watermark table has one row per micro-batch, never per payment.
    """
    rows = checked.filter(F.col("reason").isNull() & F.col("ts").isNotNull()).withColumn(
        "event_time", as_utc_instant(F.col("ts"))
    )
    per_batch = rows.groupBy("batch_start").agg(F.max("event_time").alias("_max_event"))
    earlier = Window.orderBy("batch_start").rowsBetween(Window.unboundedPreceding, -1)
    watermarks = per_batch.select(
        "batch_start",
        (F.max("_max_event").over(earlier) - F.make_interval(secs=F.lit(delay_seconds))).alias("_watermark"),
    )
    windowed = rows.withColumn("_w", F.window("event_time", window))
    on_time = windowed.join(watermarks, on="batch_start", how="inner").filter(
        F.col("_watermark").isNull() | (F.col("_w.end") > F.col("_watermark"))
    )
    return on_time.groupBy(
        F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), "city"
    ).agg(F.count(F.lit(1)).alias("txn_count"))


def watermarked_city_counts_stream(messages: DataFrame, *, window: str = "1 hour",
                                   delay: str = "1 hour") -> DataFrame:
    """Streaming form (append mode): a window is emitted once the watermark passes it."""
    rows = accepted_messages(messages).filter(F.col("ts").isNotNull()).withColumn(
        "event_time", as_utc_instant(F.col("ts"))
    )
    return (
        rows.withWatermark("event_time", delay)
        .groupBy(F.window("event_time", window).alias("_w"), "city")
        .agg(F.count(F.lit(1)).alias("txn_count"))
        .select(F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), "city", "txn_count")
    )


# ---------------------------------------------------------------- serving view


def serving_city_counts(batch_ledger: DataFrame, stream_ledger: DataFrame) -> DataFrame:
    """``(city, batch_count, stream_count, total_count)`` of both layers.

    A union of the two per-city counts grouped again by city, so NULL city is
    one group and a city absent from one side counts 0 there.
    """
    batch = city_payment_counts(batch_ledger).select(
        "city", F.col("txn_count").alias("batch_count"), F.lit(0).cast("bigint").alias("stream_count")
    )
    stream = running_city_counts(stream_ledger).select(
        "city", F.lit(0).cast("bigint").alias("batch_count"), F.col("txn_count").alias("stream_count")
    )
    return (
        batch.unionByName(stream)
        .groupBy("city")
        .agg(F.sum("batch_count").alias("batch_count"), F.sum("stream_count").alias("stream_count"))
        .select(
            "city",
            F.col("batch_count").cast("bigint").alias("batch_count"),
            F.col("stream_count").cast("bigint").alias("stream_count"),
            (F.col("batch_count") + F.col("stream_count")).cast("bigint").alias("total_count"),
        )
    )
