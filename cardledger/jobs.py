"""Report jobs over a tables folder: ``job(spark, tables_dir) -> DataFrame``.

``tables_dir`` holds the landed tables as ``<name>.parquet``
(``payment_lines``, ``payment_messages``, ``country_shapes``).  Batch reports
read the ledger, which is ingested once per session into an intake table under
the shared checkpoint folder and then reused; speed-layer reports likewise
share one decoded, numbered copy of the topic.  Reusing a written table (not a
cache) keeps later jobs correct and cheap even if executors are lost.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.operators import customers as cust
from cardledger.operators import entities, geo, multiline, nearest, quality, reports, segments, travel
from cardledger.operators.ingest import (
    decode_records,
    drop_headers,
    is_record_line,
    payment_date_texts,
    record_ids,
)
from cardledger.plans.batch import load_intake, read_ledger, read_rejects, read_sourced_ledger, run_batch_layer
from cardledger.plans import running
from cardledger.plans.alerts import DailyLimitAlerts, PaymentsOnce
from cardledger.plans.countries import NewCountryAlerts, known_countries
from cardledger.plans.reconciliation import reconcile_layers
from cardledger.plans.speed import TopicLedger
from cardledger.sources.tables import (
    read_country_shapes,
    read_payment_lines,
    read_payment_messages,
    stream_payment_messages,
)
from cardledger.storage import new_work_path, path_exists
from cardledger.streaming import decode as sdecode
from cardledger.streaming import metrics as smetrics
from cardledger.streaming import state as sstate

_LOCK = threading.Lock()
_MATERIALIZED: dict[tuple[str, str, str], str] = {}


def _state_of(spark: SparkSession, path: str) -> str:
    """Tells whether a table's files have changed: their number, total size and last change."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    files = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    held = files.getContentSummary(p)
    return f"{held.getFileCount()}-{held.getLength()}-{files.getFileStatus(p).getModificationTime()}"


def _materialized(spark: SparkSession, tables_dir: str, table: str, kind: str, build) -> str:
    """The written copy of what ``build`` makes of a table, made anew when the table's files change."""
    source = f"{tables_dir.rstrip('/')}/{table}.parquet"
    key = (spark.sparkContext.applicationId, source, f"{kind}-{_state_of(spark, source)}")
    with _LOCK:
        path = _MATERIALIZED.get(key)
        if path is None or not path_exists(spark, path):
            path = new_work_path(spark, kind)
            build(path)
            _MATERIALIZED[key] = path
        return path


def _intake(spark: SparkSession, tables_dir: str) -> str:
    return _materialized(
        spark, tables_dir, "payment_lines", "intake",
        lambda path: load_intake(spark, read_payment_lines(spark, tables_dir), path),
    )


def ledger_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed ledger of the folder's delivered payment lines.

    Written as an intake table under the shared checkpoint folder, once for each
    state of the delivered files.
    """
    return read_ledger(spark, _intake(spark, tables_dir))


def rejects_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantined record lines of the folder's delivered files."""
    return read_rejects(spark, _intake(spark, tables_dir))


def sourced_ledger_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger with ``file_name`` and ``line_no`` of each row."""
    return read_sourced_ledger(spark, _intake(spark, tables_dir))


def checked_messages_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded, numbered topic messages (accepted and rejected) of the folder."""

    def build(path: str) -> None:
        sdecode.check_messages(read_payment_messages(spark, tables_dir)).write.parquet(path)

    return spark.read.parquet(_materialized(spark, tables_dir, "payment_messages", "stream-intake", build))


def stream_ledger_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The accepted, numbered topic messages of the folder."""
    return sdecode.stream_ledger(checked_messages_of(spark, tables_dir))


# ------------------------------------------------------------------ batch ingest


def payment_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed ledger, one row per accepted record line: the input of every batch report."""
    return ledger_of(spark, tables_dir)


def payment_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record lines that could not become ledger rows, with the first failed check."""
    return rejects_of(spark, tables_dir)


def drop_repeated_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered line except copies of the header, wherever they appear."""
    return drop_headers(read_payment_lines(spark, tables_dir))


def assign_record_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ordinal id of every record line, in file and line order."""
    return record_ids(read_payment_lines(spark, tables_dir)).select("file_name", "line_no", "txn_id")


def decode_payment_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw text fields of every record line, split quote-aware, with the field count."""
    return decode_records(record_ids(read_payment_lines(spark, tables_dir)))


def parse_payment_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct payment date text with its timestamp (NULL when not a valid date)."""
    lines = read_payment_lines(spark, tables_dir)
    return payment_date_texts(lines.filter(is_record_line(F.col("line"))))


def resent_payment_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record texts delivered under several file lines (re-sent payments), with the first id."""
    return quality.resent_payment_lines(record_ids(read_payment_lines(spark, tables_dir)))


def multiline_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of the delivered files that span several lines when read as quoted CSV."""
    return multiline.multiline_records(read_payment_lines(spark, tables_dir))


# ------------------------------------------------------------------ entities


def customer_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer rows (one per payment) with a zero balance; also registered as view ``customers``."""
    return entities.register_views(ledger_of(spark, tables_dir))["customers"]


def transaction_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction rows with leisure category and payment time; also view ``transactions``."""
    return entities.register_views(ledger_of(spark, tables_dir))["transactions"]


def geolocation_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coordinates and city of each payment, country unresolved; also view ``geolocations``."""
    return entities.register_views(ledger_of(spark, tables_dir))["geolocations"]


def categorize_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct purchase description with its category ('Ocio' or 'N/A')."""
    return entities.categorize_descriptions(ledger_of(spark, tables_dir))


# ------------------------------------------------------------------ reports


def city_payment_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Task 1: payments per exact city."""
    return reports.city_payment_counts(ledger_of(spark, tables_dir))


def city_payment_counts_trimmed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Task 1 with padded spellings of a city merged (spaces trimmed)."""
    return reports.city_payment_counts(ledger_of(spark, tables_dir), trim=True)


def high_value_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Task 2: the customer of every payment above 5000."""
    return reports.high_value_customers(ledger_of(spark, tables_dir))


def customer_city_payment_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Task 3: payments per exact customer name and city."""
    return reports.customer_city_payment_counts(ledger_of(spark, tables_dir))


def leisure_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Task 4: ids of Cinema, Restaurant and Sports payments."""
    return reports.leisure_payments(ledger_of(spark, tables_dir))


def recent_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Task 5: payments after 20 January 2009 00:00."""
    return reports.recent_payments(ledger_of(spark, tables_dir))


def customers_in_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer rows of the payments made in Amsterdam."""
    return reports.customers_in_city(ledger_of(spark, tables_dir))


def card_commissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each card company's 2% commission on all payments."""
    return reports.card_commissions(ledger_of(spark, tables_dir))


def rank_cities_by_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cities by payments, largest first, with their position."""
    return reports.rank_cities_by_count(ledger_of(spark, tables_dir))


def ledger_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first ten ledger rows by id, for inspection."""
    return reports.preview(ledger_of(spark, tables_dir))


def high_value_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments above 5000 with holder name and amount."""
    return reports.high_value_payments(ledger_of(spark, tables_dir))


def renters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments described as leasing, with the holder name."""
    return reports.renters(ledger_of(spark, tables_dir))


def batch_layer_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the whole batch layer into a fresh folder; rows written per report."""
    out_root = new_work_path(spark, "batch-layer")
    return run_batch_layer(spark, read_payment_lines(spark, tables_dir), out_root)


# ------------------------------------------------------------------ customers


def customers_per_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct accounts and payments per city."""
    return cust.customers_per_city(ledger_of(spark, tables_dir))


def approx_customers_per_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct accounts per city (HyperLogLog++), for very large ledgers."""
    return cust.approx_customers_per_city(ledger_of(spark, tables_dir))


def customer_recent_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each account's payments in the last ten days of January 2009: count, total, latest."""
    return cust.customer_recent_activity(ledger_of(spark, tables_dir))


def leisure_spend_by_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each account's leisure payments: count and total."""
    return cust.leisure_spend_by_customer(ledger_of(spark, tables_dir))


def renter_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts with leasing payments and how many."""
    return cust.renter_customers(ledger_of(spark, tables_dir))


def high_value_customer_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts with payments above 5000: count and largest amount."""
    return cust.high_value_customer_accounts(ledger_of(spark, tables_dir))


def customer_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current row per account (latest name, city, card), upserted into a versioned table."""
    table = new_work_path(spark, "customer-dimension")
    return cust.upsert_customers(spark, ledger_of(spark, tables_dir), table, load=0)


def account_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every account's payments in time order with the running balance."""
    return cust.account_statements(ledger_of(spark, tables_dir))


def customer_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts in five segments by how often they pay, how much, and how much of it is leisure."""
    return segments.customer_segments(ledger_of(spark, tables_dir))


def city_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cities written in several ways (padding, case) with the payments under each spelling."""
    return quality.city_spelling_variants(ledger_of(spark, tables_dir))


def reject_reasons_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined lines per reject reason and delivery day."""
    return quality.reject_reasons_by_day(rejects_of(spark, tables_dir))


def late_reported_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery day: payments delivered and how many were paid on an earlier day."""
    return quality.late_reported_payments(sourced_ledger_of(spark, tables_dir))


# ------------------------------------------------------------------ geo


def payment_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Geolocations with their country, written as a table (read back)."""
    ledger, shapes = ledger_of(spark, tables_dir), read_country_shapes(spark, tables_dir)
    path = new_work_path(spark, "payment-countries")
    geo.write_payment_countries(ledger, shapes, path)
    return spark.read.parquet(path)


def country_payment_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments and amount per country resolved from the coordinates."""
    return geo.country_payment_totals(ledger_of(spark, tables_dir), read_country_shapes(spark, tables_dir))


def spending_abroad(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each account's home country and what it spends in other countries."""
    return geo.spending_abroad(ledger_of(spark, tables_dir), read_country_shapes(spark, tables_dir))


def impossible_travel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments too far from the account's previous one for anyone to have travelled there."""
    return travel.impossible_travel(ledger_of(spark, tables_dir))


def missing_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments without a city, with the city of the nearest payment that has one."""
    return nearest.missing_cities(ledger_of(spark, tables_dir))


# ------------------------------------------------------------------ speed layer


def _topic_run(spark: SparkSession, tables_dir: str) -> TopicLedger:
    """The ledger that a streaming run over the folder's topic has written."""
    run = lambda path: TopicLedger(spark, path).run_to_end(stream_payment_messages(spark, tables_dir))
    return TopicLedger(spark, _materialized(spark, tables_dir, "payment_messages", "topic-ledger", run))


def stream_payment_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the topic as a stream into the speed layer's ledger: messages numbered per 5-second batch."""
    return sdecode.stream_ledger(_topic_run(spark, tables_dir).checked())


def stream_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the topic as a stream; messages that could not become ledger rows, with the reason."""
    return sdecode.stream_rejects(_topic_run(spark, tables_dir).checked())


def stream_batch_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per 5-second batch of broker time."""
    return sdecode.batch_sizes(read_payment_messages(spark, tables_dir))


def stream_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer rows of each micro-batch."""
    return smetrics.stream_customers(stream_ledger_of(spark, tables_dir))


def stream_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction rows of each micro-batch with category and payment time."""
    return smetrics.stream_transactions(stream_ledger_of(spark, tables_dir))


def stream_city_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Task 1 per micro-batch, ranked largest first."""
    return smetrics.stream_city_counts(stream_ledger_of(spark, tables_dir))


def stream_high_value_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Task 2 per micro-batch: payments above 5000 with customer and amount."""
    return smetrics.stream_high_value_payments(stream_ledger_of(spark, tables_dir))


def stream_customer_city_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Task 3 per micro-batch, ranked largest first."""
    return smetrics.stream_customer_city_counts(stream_ledger_of(spark, tables_dir))


def stream_leisure_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Task 4 per micro-batch: ids of leisure payments."""
    return smetrics.stream_leisure_payments(stream_ledger_of(spark, tables_dir))


def stream_recent_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Task 5 per micro-batch: payments after 20 January 2009."""
    return smetrics.stream_recent_payments(stream_ledger_of(spark, tables_dir))


def stream_card_commissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each card company's 2% commission per micro-batch."""
    return smetrics.stream_card_commissions(stream_ledger_of(spark, tables_dir))


def stream_renters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leasing payments per micro-batch with the holder name."""
    return smetrics.stream_renters(stream_ledger_of(spark, tables_dir))


def stream_running_city_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the topic as a stream into a versioned running-count table."""
    totals = running.running_city_counts(spark, new_work_path(spark, "running-city-counts"))
    return totals.run_to_end(stream_payment_messages(spark, tables_dir))


def stream_running_commissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the topic as a stream into a versioned running-sum table per card."""
    totals = running.running_card_sums(spark, new_work_path(spark, "running-card-sums"))
    totals.run_to_end(stream_payment_messages(spark, tables_dir))
    return running.running_commissions(totals)


def stream_deduplicated_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the topic as a stream that keeps each value's first copy, and gives those copies' ledger rows."""
    once = PaymentsOnce(spark, new_work_path(spark, "payments-once"))
    kept = once.run_to_end(stream_payment_messages(spark, tables_dir)).select("partition", "offset")
    rows = stream_ledger_of(spark, tables_dir).join(kept, ["partition", "offset"], "left_semi")
    return rows.select("batch_start", "txn_id", "partition", "offset", "account", "amount")


def stream_daily_limit_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the topic as a stream; the payment that takes an account's total of a day above 5000."""
    alerts = DailyLimitAlerts(spark, new_work_path(spark, "daily-limit-alerts"), topic="daily-limit-alerts")
    return alerts.run_to_end(stream_payment_messages(spark, tables_dir))


def stream_new_country_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the topic as a stream; accounts that pay where the delivered files never saw them pay."""
    shapes, known = read_country_shapes(spark, tables_dir), new_work_path(spark, "known-countries")
    known_countries(ledger_of(spark, tables_dir), shapes).write.parquet(known)
    alerts = NewCountryAlerts(spark, new_work_path(spark, "new-country-alerts"), "new-country-alerts", spark.read.parquet(known), shapes)
    return alerts.run_to_end(stream_payment_messages(spark, tables_dir))


def stream_daily_city_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the topic as a stream into payments per city and payment day, however late they arrive."""
    totals = running.running_daily_city_counts(spark, new_work_path(spark, "daily-city-counts"))
    return totals.run_to_end(stream_payment_messages(spark, tables_dir))


def stream_customer_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the topic as a stream into a customer table: one current row per account."""
    table = running.running_customers(spark, new_work_path(spark, "stream-customers"))
    return cust.current_customers(table.run_to_end(stream_payment_messages(spark, tables_dir)))


def stream_late_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments that reached the topic more than an hour after their payment time."""
    return sstate.late_payments(checked_messages_of(spark, tables_dir))


def stream_watermarked_city_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly event-time payments per city, dropping records behind a one-hour watermark."""
    return sstate.watermarked_city_counts(checked_messages_of(spark, tables_dir))


def serving_city_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeds the serving table with batch counts, then merges the topic stream."""
    view = running.serving_view(spark, new_work_path(spark, "serving-city-counts"), ledger_of(spark, tables_dir))
    view.run_to_end(stream_payment_messages(spark, tables_dir))
    return running.serving_counts(view)


def serving_layer_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The aggregate reports over both layers: files up to the handover time, the topic from then on."""
    layer = running.ServingLayer(spark, new_work_path(spark, "serving-layer"))
    layer.load_files(ledger_of(spark, tables_dir), load=0)
    return layer.run_to_end(stream_payment_messages(spark, tables_dir))


def layer_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account and payment day, the payments that files and topic share and those that one lacks."""
    lines, messages = read_payment_lines(spark, tables_dir), read_payment_messages(spark, tables_dir)
    return reconcile_layers(lines, messages, new_work_path(spark, "layer-reconciliation"))


def stream_country_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments per country in each micro-batch."""
    located = geo.resolve_countries(
        stream_ledger_of(spark, tables_dir).select("batch_start", "lat", "lon"),
        read_country_shapes(spark, tables_dir),
    )
    return located.groupBy("batch_start", "country").agg(F.count(F.lit(1)).alias("payments"))
