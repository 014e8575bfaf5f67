"""Re-sent payments count once, and alerts follow the order of the topic, not that of reading.

Payments, names and accounts are made up for these tests.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cardledger import jobs
from cardledger.plans.alerts import DailyLimitAlerts, PaymentsOnce
from cardledger.schema import MESSAGES_SCHEMA
from cardledger.streaming.state import deduplicated_payments
from tests.compare import rows_of_spark
from tests.conftest import tables


def _payment(amount, minute=0, account="AC1"):
    return f"1/5/09 9:{minute:02},r,{amount},Visa,Ann,Bern,{account},web,1,1,Cinema".encode()


def _deliver(spark, folder, number, rows):
    """One more file of the topic: (value, partition, offset, second) rows."""
    at = lambda second: dt.datetime(2009, 1, 5, 10, 0, 0) + dt.timedelta(seconds=second)
    frame = spark.createDataFrame([(None, v, "t", p, o, at(s), 0) for v, p, o, s in rows], MESSAGES_SCHEMA)
    frame.coalesce(1).write.parquet(f"{folder}/step{number}")
    os.utime(f"{folder}/step{number}", (1_000_000 + number,) * 2)
    return spark.readStream.schema(MESSAGES_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{folder}/step*")


def test_alert_is_corrected_and_withdrawn(spark, workdir):
    source = f"{workdir}/topic"
    steps = [
        [(_payment(3000), 0, 0, 10), (_payment(2500, 1), 0, 1, 30), (_payment(9000, account=""), 0, 2, 31)],
        [(_payment(-1000, 2), 1, 0, 5)],  # comes late: the day stays below the limit
        [(_payment(1000, 3), 1, 1, 20)],
        [(_payment(3000), 1, 2, 1), (_payment(2500, 1), 0, 3, 50)],  # an earlier copy, and a re-sent one
        [(_payment(7000, 4), 0, 4, 60), (b"junk", 0, 5, 61)],  # already above the limit
    ]
    expected = [(0, 1, 2, "5500.00"), None, (0, 1, 4, "5500.00"), (0, 1, 4, "5500.00"), (0, 1, 4, "5500.00")]
    for number, (rows, alert) in enumerate(zip(steps, expected)):
        alerts = DailyLimitAlerts(spark, f"{workdir}/alerts", "limit")  # started anew each time
        found = [(r.partition, r.offset, r.payments, str(r.total_amount)) for r in alerts.run_to_end(_deliver(spark, source, number, rows)).collect()]
        assert found == ([alert] if alert else []), number
    assert alerts.totals.read().first().total == Decimal("12500.00")

    sent = spark.read.text(f"{workdir}/alerts/topics/limit").select(F.from_json("value", "account string, day date, offset bigint, payments bigint").alias("r"), "revision")
    assert [(r.revision, r.offset, r.payments) for r in sent.select("revision", "r.*").orderBy("revision").collect()] == [(0, 1, 2), (1, None, None), (2, 1, 4)]


@pytest.fixture()
def lagging_topic(spark, workdir):
    """The landed topic one partition after the other."""
    messages = spark.read.parquet(f"{tables('sf0.001')}/payment_messages.parquet")
    parts = [r[0] for r in messages.select("partition").distinct().orderBy("partition").collect()]
    assert len(parts) > 1

    def deliver(number):
        messages.where(F.col("partition") == parts[-1 - number]).coalesce(1).write.parquet(f"{workdir}/lagging/step{number}")
        return spark.readStream.schema(MESSAGES_SCHEMA).parquet(f"{workdir}/lagging/step*")

    return deliver, len(parts)


def test_lagging_partitions_and_restarts_lose_nothing(spark, lagging_topic, workdir):
    deliver, parts = lagging_topic
    for number in range(parts):
        stream = deliver(number)
        once = PaymentsOnce(spark, f"{workdir}/once").run_to_end(stream)
        alerts = DailyLimitAlerts(spark, f"{workdir}/alerts", "limit").run_to_end(stream)
    checked = jobs.checked_messages_of(spark, tables("sf0.001"))
    expected = deduplicated_payments(checked)
    assert rows_of_spark(once.select("partition", "offset", "account", "amount")) == rows_of_spark(expected.select("partition", "offset", "account", "amount"))
    assert rows_of_spark(alerts) == rows_of_spark(jobs.stream_daily_limit_alerts(spark, tables("sf0.001")))

    kept = checked.join(expected, ["partition", "offset"], "left_semi").where("account is not null and ts is not null").collect()
    totals, first = {}, {}
    for r in sorted(kept, key=lambda r: (r.timestamp, r.partition, r.offset)):
        key = r.account, r.ts.date()
        if r.amount is not None:
            totals[key] = totals.get(key, 0) + r.amount
            if totals[key] > 5000:
                first.setdefault(key, (r.partition, r.offset, totals[key]))
    assert {(r.account, r.day): (r.partition, r.offset, r.total_amount) for r in alerts.collect()} == first
