"""Alerts on new countries, and readers of result topics that see newest revisions only.

Payments, names and accounts are made up for these tests.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from cardledger import jobs
from cardledger.operators.geo import resolve_countries
from cardledger.plans.countries import NewCountryAlerts
from cardledger.plans.results import ResultTable
from cardledger.schema import MESSAGES_SCHEMA
from cardledger.sinks.topics import KafkaPublisher
from cardledger.sources.tables import read_country_shapes
from tests.conftest import tables


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_new_countries_with_restarts(spark, workdir, folder):
    shapes = read_country_shapes(spark, tables(folder))
    known = {}
    located = resolve_countries(jobs.ledger_of(spark, tables(folder)).select("account", "lat", "lon"), shapes)
    for account, country in located.select("account", "country").collect():
        if account is not None and country != "N/A":
            known.setdefault(account, set()).add(country)
    topic = resolve_countries(jobs.checked_messages_of(spark, tables(folder)).where("reason is null"), shapes).collect()
    expected = {}
    for r in sorted(topic, key=lambda r: (r.timestamp, r.partition, r.offset)):
        if r.country != "N/A" and r.account in known and r.country not in known[r.account]:
            expected.setdefault((r.account, r.country), (r.partition, r.offset, r.timestamp, r.amount))
    assert expected

    # The partitions come one after the other, the last first, to a process started anew each time.
    messages = spark.read.parquet(f"{tables(folder)}/payment_messages.parquet")
    places = spark.createDataFrame([(a, c) for a, cs in known.items() for c in cs], "account string, country string")
    for number, (partition,) in enumerate(messages.select("partition").distinct().orderBy(F.desc("partition")).collect()):
        messages.where(F.col("partition") == partition).coalesce(1).write.parquet(f"{workdir}/topic/step{number}")
        stream = spark.readStream.schema(MESSAGES_SCHEMA).parquet(f"{workdir}/topic/step*")
        alerts = NewCountryAlerts(spark, f"{workdir}/alerts", "new", places, shapes).run_to_end(stream)
    rows = alerts.collect()
    assert len(rows) == len(expected) and {(r.account, r.country): tuple(r)[2:] for r in rows} == expected
    job = jobs.stream_new_country_alerts(spark, tables(folder)).collect()
    assert sorted(map(str, job)) == sorted(map(str, rows))

    sent = spark.read.text(f"{workdir}/alerts/topics/new").select("revision", F.from_json("value", "account string, country string, partition int, offset bigint").alias("r"))
    last = {(r.account, r.country): (r.partition, r.offset) for r in sent.select("revision", "r.*").orderBy("revision").collect()}
    assert last == {key: place[:2] for key, place in expected.items()}


def test_readers_of_a_result_topic_see_newest_revisions(spark, workdir):
    start = lambda n: dt.datetime(2009, 1, 5, 10, 0, 5 * n)
    rows = lambda batch, revision: [(start(batch), f"city{i}", 10 * revision + i) for i in range(revision + 1)]
    schema = "batch_start timestamp, city string, txn_count int"
    sent = [(batch, revision) for batch in range(3) for revision in range(batch + 1)]
    random.Random(5).shuffle(sent)
    sent += sent[:2]  # delivered twice
    for number, (batch, revision) in enumerate(sent):
        messages = KafkaPublisher.messages(spark.createDataFrame(rows(batch, revision), schema), "counts", revision)
        messages.coalesce(1).write.parquet(f"{workdir}/topic/step{number}")
        if number % 3 and number < len(sent) - 1:
            continue
        stream = spark.readStream.schema(messages.schema).parquet(f"{workdir}/topic/step*")
        table = ResultTable(spark, f"{workdir}/held", schema).run_to_end(stream)
        newest = {b: max(r for c, r in sent[: number + 1] if c == b) for b, _ in sent[: number + 1]}
        assert sorted(map(tuple, table.collect())) == sorted(row for b, r in newest.items() for row in rows(b, r))
