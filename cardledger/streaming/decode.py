"""Speed-layer ingest: topic messages -> per-micro-batch typed ledger.

A message's micro-batch is the 5-second tumbling window of its broker
timestamp (UTC) that contains it; ``batch_start`` is the window start.  Batches
are therefore fixed by the data, not by when a trigger fired, and every result
is reproducible after a restart.

Within a batch, messages that carry a record (not empty, not the header) are
numbered from 1 in ``(partition, offset)`` order.  Decoding, checks and typed
values are those of the batch ledger, with one extra check in front: the value
must be valid UTF-8 (reason ``encoding``).

``accepted_messages`` needs no numbering and works on streaming DataFrames
directly; ``check_messages`` numbers and works on static frames (a landed
table, or the frame handed to ``foreachBatch``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardledger.operators.ingest import stage_records, typed_columns
from cardledger.operators.ordinals import number_in_order
from cardledger.schema import HEADER_TEXT, MICRO_BATCH_SECONDS

STREAM_LEDGER_COLUMNS = (
    "batch_start", "txn_id", "partition", "offset",
    "ts", "amount", "card", "name", "city", "account", "lat", "lon", "description",
)
STREAM_REJECT_COLUMNS = ("batch_start", "txn_id", "partition", "offset", "reason")


def batch_start(timestamp: Column, seconds: int = MICRO_BATCH_SECONDS) -> Column:
    """Start of the tumbling window of ``seconds`` that holds ``timestamp``."""
    return F.window(timestamp, f"{seconds} seconds").start


def with_batches(messages: DataFrame, seconds: int = MICRO_BATCH_SECONDS) -> DataFrame:
    return messages.withColumn("batch_start", batch_start(F.col("timestamp"), seconds))


def carries_record(value: Column, header: str = HEADER_TEXT) -> Column:
    """Neither an empty value nor the header line."""
    return (F.length(value) > 0) & (value != F.encode(F.lit(header), "UTF-8"))


def _decode(messages: DataFrame) -> DataFrame:
    text = F.col("value").cast("string")
    with_text = messages.withColumn("_valid", F.is_valid_utf8(text))
    staged = stage_records(with_text, F.when(F.col("_valid"), text), valid=F.col("_valid"))
    # From a generator: filters on the reason stop above it and do not copy the checks into themselves.
    staged = staged.withColumn("reason", F.explode(F.array("reason")))
    return staged.select(*messages.columns, *typed_columns(), "reason")


def accepted_messages(messages: DataFrame, seconds: int = MICRO_BATCH_SECONDS,
                      header: str = HEADER_TEXT) -> DataFrame:
    """Accepted record messages with typed columns, without ids (stream-safe)."""
    records = with_batches(messages, seconds).filter(carries_record(F.col("value"), header))
    return _decode(records).filter(F.col("reason").isNull())


def check_messages(messages: DataFrame, seconds: int = MICRO_BATCH_SECONDS,
                   header: str = HEADER_TEXT) -> DataFrame:
    """Numbered record messages with typed values and reject ``reason``.

    Keeps the broker columns (key, value, timestamp ...) next to the typed
    ones.  A message is identified by (topic, partition, offset); copies of one
    are kept once.
    """
    records = with_batches(messages, seconds).filter(carries_record(F.col("value"), header))
    numbered = number_in_order(records, "partition", "offset", group=["batch_start"], id_col="txn_id")
    return _decode(numbered)


def stream_ledger(checked: DataFrame) -> DataFrame:
    return checked.filter(F.col("reason").isNull()).select(*STREAM_LEDGER_COLUMNS)


def stream_rejects(checked: DataFrame) -> DataFrame:
    return checked.filter(F.col("reason").isNotNull()).select(*STREAM_REJECT_COLUMNS)


def batch_sizes(messages: DataFrame, seconds: int = MICRO_BATCH_SECONDS) -> DataFrame:
    """``(batch_start, messages)``: every message of every non-empty window."""
    return (
        with_batches(messages, seconds)
        .groupBy("batch_start")
        .agg(F.count(F.lit(1)).alias("messages"))
    )
