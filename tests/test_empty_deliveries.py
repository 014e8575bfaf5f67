"""Deliveries without any record, and an empty topic, give empty reports with their columns."""

from __future__ import annotations

import shutil

import pytest

from cardledger import jobs
from cardledger.schema import HEADER_TEXT, LINES_SCHEMA, MESSAGES_SCHEMA
from tests.conftest import tables


@pytest.fixture(scope="module", params=[[], [("inbound/2009-01-05/a.csv", 1, HEADER_TEXT), ("inbound/2009-01-05/a.csv", 2, "")]], ids=["no lines", "no records"])
def folder(request, spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("empty"))
    spark.createDataFrame(request.param, LINES_SCHEMA).write.parquet(f"{path}/payment_lines.parquet")
    spark.createDataFrame([], MESSAGES_SCHEMA).write.parquet(f"{path}/payment_messages.parquet")
    shutil.copy(f"{tables('sf0.001')}/country_shapes.parquet", path)
    return path


BATCH = [
    "payment_ledger", "payment_rejects", "assign_record_ids", "decode_payment_records", "customer_entities", "city_payment_counts",
    "high_value_customers", "customer_city_payment_counts", "rank_cities_by_count", "ledger_preview", "account_statements",
    "customer_dimension", "payment_countries", "spending_abroad", "reject_reasons_by_day", "late_reported_payments",
]


@pytest.mark.parametrize("name", BATCH)
def test_batch_reports(spark, folder, name):
    found = getattr(jobs, name)(spark, folder)
    assert found.columns == getattr(jobs, name)(spark, tables("sf0.001")).columns
    assert found.count() == 0


def test_batch_layer(spark, folder):
    assert {r.rows for r in jobs.batch_layer_run(spark, folder).collect()} == {0}


STREAM = ["stream_payment_ledger", "stream_rejects", "stream_deduplicated_payments", "stream_daily_limit_alerts", "stream_customer_dimension"]


def test_streams(spark, folder):
    for name in STREAM:
        assert getattr(jobs, name)(spark, folder).count() == 0, name
