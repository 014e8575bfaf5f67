"""Decoding of Kafka-shaped message frames and the messages the sinks send."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest

from cardledger.schema import HEADER_TEXT, MESSAGES_SCHEMA
from cardledger.sinks.topics import FolderPublisher, KafkaPublisher, to_messages
from cardledger.streaming import decode, metrics, state

UTC = dt.timezone.utc
T0 = dt.datetime(2009, 1, 21, 10, 0, 0, tzinfo=UTC)

# Made-up broker messages: ordinary records, a re-send, the header line, an
# empty value, bytes that are not UTF-8, a short record and a bad amount.
RECORD_A = b"1/21/09 9:58,R1,7500.005,Visa,Ana,Lima,AC1,POS,-12.05,-77.04,Cinema"
RECORD_B = b'1/21/09 9:59,R2,12,Amex,Bo,"Paris, TX",AC2,POS,33.6,-95.5,leasing'
MESSAGES = [
    (None, RECORD_A, 0, 0, T0),
    (b"AC2", RECORD_B, 1, 0, T0 + dt.timedelta(seconds=1)),
    (None, HEADER_TEXT.encode(), 0, 1, T0 + dt.timedelta(seconds=2)),
    (None, b"", 1, 1, T0 + dt.timedelta(seconds=3)),
    (None, b"\xff\xfe,not text", 0, 2, T0 + dt.timedelta(seconds=4)),
    (None, RECORD_A, 1, 2, T0 + dt.timedelta(seconds=6)),
    (None, b"1/21/09 9:58,R3,10,Visa", 0, 3, T0 + dt.timedelta(seconds=7)),
    (None, b"1/21/09 9:58,R4,1.2.3,Visa,Cy,Oslo,AC3,POS,1,2,Books", 1, 3, T0 + dt.timedelta(seconds=8)),
]


def frame(spark):
    rows = [(k, v, "card-payments", p, o, ts, 0) for k, v, p, o, ts in MESSAGES]
    return spark.createDataFrame(rows, MESSAGES_SCHEMA)


def test_decode_numbers_per_batch_and_quarantines(spark):
    checked = decode.check_messages(frame(spark))
    ledger = {(r.batch_start.replace(tzinfo=None), r.txn_id): r for r in decode.stream_ledger(checked).collect()}
    rejects = {(r.partition, r.offset): r.reason for r in decode.stream_rejects(checked).collect()}
    first, second = dt.datetime(2009, 1, 21, 10, 0, 0), dt.datetime(2009, 1, 21, 10, 0, 5)
    # Batch 10:00:00 holds offsets (0,0), (0,2 bad utf-8), (1,0); header and empty are not numbered.
    assert set(ledger) == {(first, 1), (first, 3), (second, 2)}
    assert ledger[(first, 1)].amount == Decimal("7500.01")
    assert ledger[(first, 3)].city == "Paris, TX"
    assert ledger[(second, 2)].partition == 1 and ledger[(second, 2)].offset == 2
    assert rejects == {(0, 2): "encoding", (0, 3): "field_count", (1, 3): "amount"}
    sizes = {r.batch_start.replace(tzinfo=None): r.messages for r in decode.batch_sizes(frame(spark)).collect()}
    assert sizes == {first: 5, second: 3}


def test_resend_is_dropped_once(spark):
    checked = decode.check_messages(frame(spark))
    kept = state.deduplicated_payments(checked).collect()
    assert sorted((r.partition, r.offset) for r in kept) == [(0, 0), (1, 0)]


def test_late_payment_delay(spark):
    checked = decode.check_messages(frame(spark))
    assert state.late_payments(checked, limit_seconds=600).count() == 0
    late = state.late_payments(checked, limit_seconds=0).collect()
    delays = sorted((r.arrival.replace(tzinfo=None) - r.ts).total_seconds() for r in late)
    # Payments at 9:58 and 9:59 arriving at 10:00:00, 10:00:01 and 10:00:06.
    assert sorted(r.delay_seconds for r in late) == [61, 120, 126] == [int(d) for d in delays]


def test_topic_messages_are_json_rows(spark, workdir):
    ledger = decode.stream_ledger(decode.check_messages(frame(spark)))
    counts = metrics.stream_city_counts(ledger)
    messages = to_messages(counts, "task1")
    assert messages.columns == ["topic", "value"]
    rows = [json.loads(r.value) for r in messages.collect()]
    assert {r["city"] for r in rows} == {"Lima", "Paris, TX"}
    assert all(set(r) == {"batch_start", "position", "city", "txn_count"} for r in rows)
    publisher = FolderPublisher(f"{workdir}/topics")
    publisher.publish(counts, "task1", 7)
    publisher.publish(counts, "task1", 7)
    assert spark.read.text(publisher.path("task1", 7)).count() == counts.count()


def test_speed_layer_emits_a_window_again_when_messages_come_late(spark, workdir):
    from cardledger.plans.speed import SpeedLayer

    rows = [(k, v, "card-payments", p, o, ts, 0) for k, v, p, o, ts in MESSAGES]
    first = spark.createDataFrame(rows[:6], MESSAGES_SCHEMA)
    # A made-up straggler in the first window, from the partition that was read before.
    straggler = spark.createDataFrame(
        [(None, RECORD_A, "card-payments", 0, 9, T0 + dt.timedelta(seconds=3), 0)], MESSAGES_SCHEMA
    )
    layer = SpeedLayer(spark, f"{workdir}/speed", lateness_seconds=0, topics={"stream_leisure_payments": "leisure"},
                       parameters={"stream_high_value_payments": {"limit": Decimal(9000)}})
    layer.handle(first, 0)
    layer.handle(straggler, 1)
    layer.handle(straggler, 1)  # a replayed trigger
    layer.flush()
    layer.flush()
    found = {(r.batch_start.second, r.txn_id) for r in layer.output("stream_leisure_payments").collect()}
    assert found == {(0, 1), (0, 3), (5, 1)}
    totals = {r.output: r.rows for r in layer.output_rows().collect()}
    assert totals["stream_leisure_payments"] == 3
    assert totals["stream_high_value_payments"] == 0
    assert spark.read.text(f"{workdir}/speed/topics/leisure").count() > 0


def _at(seconds, offset):
    # A made-up payment, some seconds into the topic.
    return (None, RECORD_A, "card-payments", 0, offset, T0 + dt.timedelta(seconds=seconds), 0)


def test_late_messages_read_only_their_own_minutes(spark, workdir, monkeypatch):
    from cardledger.plans.speed import TopicLedger

    layer = TopicLedger(spark, f"{workdir}/ledger", lateness_seconds=0)
    read, staged_rows = [], layer._staged_rows
    monkeypatch.setattr(layer, "_staged_rows", lambda folders: read.append(folders) or staged_rows(folders))
    layer.handle(spark.createDataFrame([_at(60 * m, m) for m in range(60)], MESSAGES_SCHEMA), 0)
    read.clear()
    layer.handle(spark.createDataFrame([_at(60 * 7 + 1, 100)], MESSAGES_SCHEMA), 1)
    slot = int(T0.replace(tzinfo=dt.timezone.utc).timestamp()) // 300 + 1
    assert [f for folders in read for f in folders if "trigger" not in f] == [f"width=300/slot={slot}"]
    layer.flush()
    found = {(r.batch_start, r.txn_id): r.offset for r in layer.checked().collect()}
    assert len(found) == 61
    late = T0.replace(tzinfo=None) + dt.timedelta(seconds=60 * 7)
    assert [found[late, 1], found[late, 2]] == [7, 100]


def test_reading_the_ledger_moves_no_rows_between_tasks(spark, workdir):
    from cardledger.plans.speed import TopicLedger

    layer = TopicLedger(spark, f"{workdir}/ledger", lateness_seconds=0)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the ledger were large
    try:
        layer.handle(spark.createDataFrame([_at(60 * m, m) for m in range(9)], MESSAGES_SCHEMA), 0)
        layer.flush()
        plan = lambda: layer.checked()._jdf.queryExecution().executedPlan().toString()
        assert "Join" not in plan() and "Exchange" not in plan()
        layer.handle(spark.createDataFrame([_at(61, 100)], MESSAGES_SCHEMA), 1)
        assert "BroadcastHashJoin" in plan() and "SortMergeJoin" not in plan()
        assert sorted(r.offset for r in layer.checked().collect()) == [*range(9), 100]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_staged_messages_go_after_their_time(spark, workdir):
    import os

    from cardledger.plans.speed import TopicLedger

    layer = TopicLedger(spark, f"{workdir}/ledger", lateness_seconds=0, keep_staged_seconds=600)
    staged = []
    for trigger in range(7):
        rows = [_at(300 * trigger + s, 10 * trigger + s) for s in (1, 9)]
        if trigger == 5:
            rows.append(_at(2, 999))  # half an hour late: too late for its window
        layer.handle(spark.createDataFrame(rows, MESSAGES_SCHEMA), trigger)
        staged.append(sum(f.endswith(".parquet") for _, _, names in os.walk(layer.staged) for f in names))
    assert max(staged[4:]) == staged[4]
    layer.flush()
    assert layer.checked().count() == 14
    assert [r.offset for r in spark.read.parquet(f"{workdir}/ledger/too_late").collect()] == [999]


def test_speed_layer_refuses_unknown_outputs(spark, workdir):
    from cardledger.plans.speed import SpeedLayer

    with pytest.raises(ValueError, match="no such outputs"):
        SpeedLayer(spark, workdir, topics={"task1": "x"})


def test_kafka_messages_carry_their_revision(spark):
    counts = metrics.stream_city_counts(decode.stream_ledger(decode.check_messages(frame(spark))))
    sent = KafkaPublisher.messages(counts, "task1", 4).collect()
    assert {(r.topic, r.headers[0].key, bytes(r.headers[0].value)) for r in sent} == {("task1", "revision", b"4")}


def test_speed_layer_logs_a_customer_preview(spark, workdir, caplog):
    import logging

    from cardledger.plans.speed import SpeedLayer

    rows = [(k, v, "card-payments", p, o, ts, 0) for k, v, p, o, ts in MESSAGES]
    layer = SpeedLayer(spark, f"{workdir}/speed", lateness_seconds=0, preview_rows=2)
    with caplog.at_level(logging.INFO, logger="cardledger.plans.speed"):
        layer.handle(spark.createDataFrame(rows, MESSAGES_SCHEMA), 0)
        layer.flush()
    previews = [r for r in caplog.records if "customer" in r.getMessage()]
    assert 1 <= len(previews) <= 4
    assert "balance" in previews[0].getMessage()
