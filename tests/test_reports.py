"""Report invariants, customer metrics, the batch layer run and its sinks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cardledger import jobs
from cardledger.operators import customers as cust
from cardledger.operators import reports
from cardledger.plans.batch import run_batch_layer
from cardledger.sinks.files import read_back_csv, write_csv
from cardledger.sources.tables import read_payment_lines
from tests.compare import rows_of_spark
from tests.conftest import tables


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def ledger(request, spark):
    return jobs.ledger_of(spark, tables(request.param))


def test_customer_city_counts_roll_up_to_city_counts(ledger):
    rolled = {}
    for r in reports.customer_city_payment_counts(ledger).collect():
        rolled[r.city] = rolled.get(r.city, 0) + r.txn_count
    assert rolled == {r.city: r.txn_count for r in reports.city_payment_counts(ledger).collect()}
    assert sum(rolled.values()) == ledger.count()


def test_trimmed_counts_merge_spellings(ledger):
    exact = reports.city_payment_counts(ledger).collect()
    merged = {}
    for r in exact:
        key = None if r.city is None else r.city.strip(" ")
        merged[key] = merged.get(key, 0) + r.txn_count
    assert {r.city: r.txn_count for r in reports.city_payment_counts(ledger, trim=True).collect()} == merged


def test_rank_positions_are_a_permutation(ledger):
    ranked = reports.rank_cities_by_count(ledger).collect()
    assert sorted(r.position for r in ranked) == list(range(1, len(ranked) + 1))
    ordered = sorted(ranked, key=lambda r: r.position)
    assert all(a.txn_count >= b.txn_count for a, b in zip(ordered, ordered[1:]))


def test_approx_customers_within_ten_percent(ledger):
    exact = {r.city: r.customers for r in cust.customers_per_city(ledger).collect()}
    approx = {r.city: r.approx_customers for r in cust.approx_customers_per_city(ledger).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[c] - exact[c]) <= 0.1 * exact[c] for c in exact)
    resplit = {r.city: r.approx_customers for r in cust.approx_customers_per_city(ledger.repartition(7)).collect()}
    assert resplit == approx


def test_customers_loaded_in_any_parts_equal_one_load(spark, ledger, workdir):
    expected = rows_of_spark(cust.customer_dimension(ledger))
    thirds = [ledger.where(F.col("txn_id") % 3 == part) for part in (2, 0, 1)]
    table = f"{workdir}/customers"
    for load, part in enumerate(thirds):
        cust.upsert_customers(spark, part, table, load)
    assert rows_of_spark(cust.read_customer_dimension(spark, table)) == expected
    for load in (2, 0):  # loads run again
        assert rows_of_spark(cust.upsert_customers(spark, thirds[load], table, load)) == expected


def test_customers_refuse_a_load_numbered_below_the_table(spark, ledger, workdir):
    cust.upsert_customers(spark, ledger, f"{workdir}/customers", 5)
    with pytest.raises(ValueError, match="higher number"):
        cust.upsert_customers(spark, ledger, f"{workdir}/customers", 4)


def test_csv_sink_keeps_padding(spark, workdir):
    df = spark.createDataFrame([(1, "Lima  "), (2, "  Oslo"), (3, None)], "txn_count bigint, city string")
    write_csv(df, f"{workdir}/out")
    back = read_back_csv(spark, f"{workdir}/out", "txn_count bigint, city string")
    assert rows_of_spark(back) == rows_of_spark(df)
    with pytest.raises(Exception):
        write_csv(df, f"{workdir}/out")


def test_batch_layer_writes_reports_that_read_back(spark, workdir):
    folder = tables("sf0.001")
    out = f"{workdir}/batch"
    summary = {r.report: r.rows for r in run_batch_layer(spark, read_payment_lines(spark, folder), out).collect()}
    ledger = jobs.ledger_of(spark, folder)
    expected = {
        "city_payment_counts": reports.city_payment_counts(ledger),
        "high_value_customers": reports.high_value_customers(ledger),
        "customer_city_payment_counts": reports.customer_city_payment_counts(ledger),
        "leisure_payments": reports.leisure_payments(ledger),
        "recent_payments": reports.recent_payments(ledger),
    }
    assert set(summary) == set(expected)
    for name, df in expected.items():
        assert summary[name] == df.count(), name
    back = {
        "city_payment_counts": read_back_csv(spark, f"{out}/city_payment_counts", "txn_count bigint, city string"),
        "high_value_customers": spark.read.parquet(f"{out}/high_value_customers"),
        "customer_city_payment_counts": spark.read.schema("txn_count bigint, name string, city string").json(
            f"{out}/customer_city_payment_counts"
        ),
        "leisure_payments": read_back_csv(spark, f"{out}/leisure_payments", "txn_id bigint"),
        "recent_payments": spark.read.parquet(f"{out}/recent_payments"),
    }
    for name, df in back.items():
        expected_df = expected[name].select(*df.columns)
        assert rows_of_spark(df) == rows_of_spark(expected_df), name
    with pytest.raises(Exception):
        run_batch_layer(spark, read_payment_lines(spark, folder), out)


def test_preview_is_the_smallest_ids(ledger):
    ids = [r.txn_id for r in reports.preview(ledger).collect()]
    smallest = [r.txn_id for r in ledger.select("txn_id").orderBy("txn_id").limit(10).collect()]
    assert sorted(ids) == smallest


def test_entity_views_are_registered(spark, ledger):
    from cardledger.operators.entities import register_views

    register_views(ledger)
    n = ledger.count()
    for view in ("customers", "transactions", "geolocations"):
        assert spark.sql(f"SELECT count(*) AS n FROM {view}").first().n == n
    leisure = spark.sql("SELECT count(*) AS n FROM transactions WHERE category = 'Ocio'").first().n
    assert leisure == reports.leisure_payments(ledger).count()
    assert spark.table("customers").filter(F.col("balance") != 0).count() == 0


def test_cutoffs_do_not_depend_on_the_session_time_zone(spark):
    folder = tables("sf0.01")
    ledger = jobs.ledger_of(spark, folder)
    stream = jobs.stream_ledger_of(spark, folder)
    from cardledger.streaming.metrics import stream_recent_payments

    def counts():
        return (
            reports.recent_payments(ledger).count(),
            cust.customer_recent_activity(ledger).count(),
            stream_recent_payments(stream).count(),
        )

    in_utc = counts()
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert counts() == in_utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert in_utc[2] > 0


def test_rank_by_count_matches_a_plain_sort(spark):
    import random

    rng = random.Random(5)
    # Made-up city counts with many ties (most groups share a few counts) and a NULL city.
    rows = [(f"c{i:04d}", rng.choice([1, 1, 1, 2, 2, 3, 7, 50])) for i in range(2000)] + [(None, 2)]
    counts = spark.createDataFrame(rows, "city string, txn_count bigint")
    got = {r.city: r.position for r in reports.rank_by_count(counts, ["city"]).collect()}
    ordered = sorted(rows, key=lambda r: (-r[1], r[0] is not None, r[0] or ""))
    assert got == {city: i + 1 for i, (city, _) in enumerate(ordered)}
    per_batch = reports.rank_by_count(counts.withColumn("b", F.lit(1)), ["city"], within=["b"]).collect()
    assert {r.city: r.position for r in per_batch} == got
