"""Physical-plan checks: every report stays JVM-side, never builds a cartesian
product, pushes filters and pruned columns into the scan, and ranks payment
rows only inside bounded partitions."""

from __future__ import annotations

import inspect

import pytest
from pyspark.sql import functions as F

from cardledger import jobs
from cardledger.operators.ingest import check_records
from cardledger.plans.countries import known_countries
from cardledger.sources.tables import read_country_shapes, read_payment_messages
from cardledger.streaming.decode import accepted_messages
from cardledger.streaming.state import daily_city_counts
from tests.conftest import tables

# Jobs that write files or run a stream as part of building their result.
RUNNERS = {"batch_layer_run", "customer_dimension"}
HELPERS = {"ledger_of", "rejects_of", "checked_messages_of", "stream_ledger_of"}

JOB_NAMES = sorted(
    name
    for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == jobs.__name__ and not name.startswith("_") and name not in RUNNERS | HELPERS
)


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOB_NAMES)
def test_plan_is_jvm_side_without_cartesian_products(spark, name):
    text = plan_text(getattr(jobs, name)(spark, tables("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                 "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in text, f"{name}: {node}"


def test_report_scans_read_only_needed_columns(spark):
    df = jobs.high_value_customers(spark, tables("sf0.001"))
    text = plan_text(df)
    assert "PushedFilters: [IsNotNull(amount), GreaterThan(amount,5000.00)" in text
    scan = [line for line in text.splitlines() if "ReadSchema" in line]
    assert scan and all("description" not in line and "lat" not in line for line in scan)


def test_payment_row_windows_are_partitioned(spark):
    """Ranking windows over payment rows always have partition keys."""
    for name in ("payment_ledger", "stream_payment_ledger", "assign_record_ids"):
        if name == "payment_ledger":
            from cardledger.operators.ingest import check_records, record_ids
            from cardledger.sources.tables import read_payment_lines

            df = check_records(record_ids(read_payment_lines(spark, tables("sf0.001"))))
        elif name == "stream_payment_ledger":
            from cardledger.streaming.decode import check_messages

            df = check_messages(read_payment_messages(spark, tables("sf0.001")))
        else:
            df = jobs.assign_record_ids(spark, tables("sf0.001"))
        plan = df._jdf.queryExecution().executedPlan()
        windows = [line for line in plan.toString().splitlines() if "Window [" in line and "dense_rank" in line]
        assert windows, name
        assert all("SinglePartition" not in line for line in windows), name


GROUPING_JOBS = [
    "city_payment_counts", "customer_city_payment_counts", "card_commissions", "customers_per_city",
    "customer_recent_activity", "leisure_spend_by_customer", "renter_customers", "high_value_customer_accounts",
    "resent_payment_lines", "stream_city_counts", "stream_card_commissions", "spending_abroad",
    "stream_deduplicated_payments", "country_payment_totals", "reject_reasons_by_day", "late_reported_payments",
]


@pytest.mark.parametrize("name", GROUPING_JOBS)
def test_aggregations_combine_map_side(spark, name):
    """A hot key (one account making a third of all payments) is pre-aggregated
    in every task before the shuffle, so no task receives its raw rows."""
    plan = getattr(jobs, name)(spark, tables("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "partial_" in plan, name


def test_daily_counts_combine_map_side_in_each_micro_batch(spark):
    """The report reads a table that a stream keeps; the hot keys are in the stream's batches."""
    batch = accepted_messages(read_payment_messages(spark, tables("sf0.001")))
    assert "partial_" in plan_text(daily_city_counts(batch))


def test_reports_read_only_the_ledger_partition(spark):
    text = plan_text(jobs.city_payment_counts(spark, tables("sf0.001")))
    scans = [line for line in text.splitlines() if "PartitionFilters" in line]
    assert scans and all("outcome" in line and "accepted" in line for line in scans)
    assert all("line:" not in line for line in text.splitlines() if "ReadSchema" in line)


def method_sizes(df) -> list[int]:
    stages = df._jdf.queryExecution().debug().codegenToSeq()
    return [stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size())]


def test_decoding_is_small_enough_to_be_compiled(spark):
    """The JVM leaves methods above 8,000 bytes uncompiled, which makes every record several times slower."""
    rows = [("a.csv", 1, "1/1/09 3:50,R1,70,Orbis,Ann,Lima,AC1,POS,9.2,-36.7,Groceries")]  # made up for the test
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string").withColumn("txn_id", F.col("line_no"))
    sizes = method_sizes(check_records(lines))
    assert sizes and max(sizes) < 8000


def test_filters_on_messages_do_not_repeat_the_checks(spark):
    paid = accepted_messages(read_payment_messages(spark, tables("sf0.001"))).filter("account is not null")
    sizes = method_sizes(paid.select("account", "lat", "lon", "timestamp", "partition", "offset", "amount"))
    assert sizes and max(sizes) < 8000


def test_known_countries_test_the_outlines_once_and_need_no_sort(spark):
    text = plan_text(known_countries(jobs.ledger_of(spark, tables("sf0.001")), read_country_shapes(spark, tables("sf0.001"))))
    assert text.count("array_min(transform(filter(") == 1 and "SortAggregate" not in text
