"""Speed layer: exact 5-second batches across triggers, restart without loss
or repeats, and the stateful streaming forms against their table forms."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from cardledger import jobs
from cardledger.operators.customers import current_customers, customer_changes
from cardledger.plans import running
from cardledger.plans.speed import SpeedLayer
from cardledger.schema import MESSAGES_SCHEMA
from cardledger.sinks.topics import newest_revision
from cardledger.streaming import decode, metrics, state
from tests.compare import rows_of_spark
from tests.conftest import tables

TOPIC_SCHEMAS = {
    "stream_city_counts": "batch_start timestamp, position int, city string, txn_count bigint",
    "stream_high_value_payments": "batch_start timestamp, txn_id bigint, name string, amount decimal(18,2)",
    "stream_customer_city_counts": "batch_start timestamp, position int, name string, city string, txn_count bigint",
    "stream_leisure_payments": "batch_start timestamp, txn_id bigint",
    "stream_recent_payments": "batch_start timestamp, txn_id bigint, name string, ts timestamp_ntz",
}


@pytest.fixture(scope="module")
def staged_files(spark, tmp_path_factory):
    """The sf0.001 topic cut into 6 files at arbitrary times (mid-window)."""
    folder = str(tmp_path_factory.mktemp("topic-files"))
    messages = spark.read.parquet(f"{tables('sf0.001')}/payment_messages.parquet")
    micros = sorted(r[0] for r in messages.select(F.unix_micros("timestamp")).collect())
    cuts = [micros[int(len(micros) * q)] + 1234 for q in (0.2, 0.4, 0.5, 0.7, 0.9)]
    edges = [None, *cuts, None]
    paths = []
    for i in range(len(edges) - 1):
        cond = F.lit(True)
        if edges[i] is not None:
            cond = cond & (F.unix_micros("timestamp") >= edges[i])
        if edges[i + 1] is not None:
            cond = cond & (F.unix_micros("timestamp") < edges[i + 1])
        out = f"{folder}/part{i}"
        messages.filter(cond).coalesce(1).write.parquet(out)
        paths.append(out)
    files = []
    for i, out in enumerate(paths):
        name = [f for f in os.listdir(out) if f.endswith(".parquet")][0]
        target = f"{folder}/messages_{i}.parquet"
        shutil.copyfile(f"{out}/{name}", target)
        os.utime(target, (1_000_000 + i * 100, 1_000_000 + i * 100))
        files.append(target)
    return files


def _stream(spark, folder):
    return spark.readStream.schema(MESSAGES_SCHEMA).option("maxFilesPerTrigger", 1).parquet(folder)


def _run(layer, spark, folder):
    query = layer.start(_stream(spark, folder), available_now=True)
    query.awaitTermination()
    assert query.exception() is None


def _topic_rows(spark, root, name):
    sent = spark.read.text(f"{root}/topics/{name}").select(
        F.from_json("value", TOPIC_SCHEMAS[name]).alias("r"), "revision"
    )
    return newest_revision(sent.select("r.*", "revision")).drop("revision")


@pytest.fixture(scope="module")
def partition_files(spark, tmp_path_factory):
    """The sf0.001 topic as one file per topic partition: all but the first lag."""
    folder = tmp_path_factory.mktemp("partition-files")
    messages = spark.read.parquet(f"{tables('sf0.001')}/payment_messages.parquet")
    files = []
    for (partition,) in messages.select("partition").distinct().orderBy("partition").collect():
        out = folder / f"partition{partition}"
        messages.where(F.col("partition") == partition).coalesce(1).write.parquet(str(out))
        target = folder / f"messages_{partition}.parquet"
        shutil.copyfile(next(out.glob("*.parquet")), target)
        os.utime(target, (1_000_000 + partition * 100,) * 2)
        files.append(str(target))
    return files


def test_speed_layer_is_complete_when_partitions_lag(spark, partition_files, workdir):
    assert len(partition_files) > 1
    source = f"{workdir}/source"
    os.makedirs(source)
    for file in partition_files[:1]:
        shutil.copy2(file, source)
    _run(SpeedLayer(spark, f"{workdir}/speed"), spark, source)
    for file in partition_files[1:]:
        shutil.copy2(file, source)
    layer = SpeedLayer(spark, f"{workdir}/speed")  # restarted
    _run(layer, spark, source)
    layer.flush()

    ledger = jobs.stream_ledger_of(spark, tables("sf0.001"))
    for name, metric in {**metrics.TOPIC_OUTPUTS, **metrics.TEXT_OUTPUTS}.items():
        expected = rows_of_spark(metric(ledger))
        assert rows_of_spark(layer.output(name)) == expected, name
        if name in metrics.TOPIC_OUTPUTS:
            assert rows_of_spark(_topic_rows(spark, f"{workdir}/speed", name)) == expected, name
        else:  # late batches replace their text folders
            assert spark.read.text(layer.text_path(name)).count() == len(expected), name


def test_running_customers_and_days_survive_restart(spark, partition_files, workdir):
    source = f"{workdir}/source"
    os.makedirs(source)
    makers = {"customers": running.running_customers, "days": running.running_daily_city_counts}
    for files in (partition_files[1:], partition_files[:1]):
        for file in files:
            shutil.copy2(file, source)
        found = {name: make(spark, f"{workdir}/{name}").run_to_end(_stream(spark, source)) for name, make in makers.items()}
    ledger = jobs.stream_ledger_of(spark, tables("sf0.001"))
    assert rows_of_spark(found["days"]) == rows_of_spark(state.daily_city_counts(ledger))
    whole = current_customers(customer_changes(ledger, ("batch_start", "txn_id")))
    assert rows_of_spark(current_customers(found["customers"])) == rows_of_spark(whole)


def test_speed_layer_matches_table_forms_and_survives_restart(spark, staged_files, workdir):
    files = staged_files
    # Uninterrupted run over all files.
    full_src = f"{workdir}/src_full"
    os.makedirs(full_src)
    for f in files:
        shutil.copy2(f, full_src)
    full = SpeedLayer(spark, f"{workdir}/full")
    _run(full, spark, full_src)
    full.flush()

    # Interrupted run: half the files, stop, more files arrive, restart.
    part_src = f"{workdir}/src_part"
    os.makedirs(part_src)
    for f in files[:3]:
        shutil.copy2(f, part_src)
    part = SpeedLayer(spark, f"{workdir}/part")
    _run(part, spark, part_src)
    for f in files[3:]:
        shutil.copy2(f, part_src)
    restarted = SpeedLayer(spark, f"{workdir}/part")
    _run(restarted, spark, part_src)
    restarted.flush()

    assert rows_of_spark(full.output_rows()) == rows_of_spark(restarted.output_rows())
    ledger = jobs.stream_ledger_of(spark, tables("sf0.001"))
    for name, metric in metrics.TOPIC_OUTPUTS.items():
        expected = rows_of_spark(metric(ledger))
        assert rows_of_spark(_topic_rows(spark, f"{workdir}/full", name)) == expected, name
        assert rows_of_spark(_topic_rows(spark, f"{workdir}/part", name)) == expected, name
    totals = {r.output: r.rows for r in full.output_rows().collect()}
    for name, metric in {**metrics.TOPIC_OUTPUTS, **metrics.TEXT_OUTPUTS}.items():
        assert totals[name] == metric(ledger).count(), name

    # Text outputs: one folder per batch, named by the batch start.
    commissions = spark.read.text(full.text_path("stream_card_commissions"))
    batches = {r.batch for r in commissions.select("batch").distinct().collect()}
    expected_batches = {
        r.b for r in metrics.stream_card_commissions(ledger)
        .select(F.date_format("batch_start", "yyyyMMddHHmmss").alias("b")).distinct().collect()
    }
    assert {str(b) for b in batches} == expected_batches


def test_stream_ledger_covers_every_numbered_message(spark):
    folder = tables("odd")
    checked = jobs.checked_messages_of(spark, folder)
    ledger = decode.stream_ledger(checked)
    rejects = decode.stream_rejects(checked)
    keys = [(r.batch_start, r.txn_id) for r in ledger.select("batch_start", "txn_id").collect()]
    keys += [(r.batch_start, r.txn_id) for r in rejects.select("batch_start", "txn_id").collect()]
    assert len(keys) == len(set(keys))
    per_batch = {}
    for b, i in keys:
        per_batch.setdefault(b, []).append(i)
    assert all(sorted(ids) == list(range(1, len(ids) + 1)) for ids in per_batch.values())
    sizes = decode.batch_sizes(spark.read.parquet(f"{folder}/payment_messages.parquet"))
    assert sizes.agg(F.sum("messages")).first()[0] == spark.read.parquet(f"{folder}/payment_messages.parquet").count()


def test_per_batch_metrics_add_up_to_running_totals(spark):
    ledger = jobs.stream_ledger_of(spark, tables("sf0.001"))
    summed = (
        metrics.stream_city_counts(ledger).groupBy("city").agg(F.sum("txn_count").cast("bigint").alias("txn_count"))
    )
    assert rows_of_spark(summed.select("city", "txn_count")) == rows_of_spark(state.running_city_counts(ledger))
    per_batch = metrics.stream_card_commissions(ledger).groupBy("card").agg(F.sum("commission").alias("c"))
    running = {r.card: r.commission for r in state.running_commissions(ledger).collect()}
    for r in per_batch.collect():
        assert r.c == pytest.approx(running[r.card])


def test_streaming_forms_match_table_forms(spark, staged_files, workdir):
    files = staged_files
    src = f"{workdir}/src"
    os.makedirs(src)
    for f in files:
        shutil.copy2(f, src)
    ledger = jobs.stream_ledger_of(spark, tables("sf0.001"))

    def run_complete(df, name):
        q = (
            df.writeStream.outputMode("complete").format("memory").queryName(name)
            .option("checkpointLocation", f"{workdir}/ck_{name}").trigger(availableNow=True).start()
        )
        q.awaitTermination()
        return spark.table(name)

    counts = run_complete(state.running_city_counts_stream(_stream(spark, src)), "running_city")
    assert rows_of_spark(counts) == rows_of_spark(state.running_city_counts(ledger))
    sums = run_complete(state.running_amounts_stream(_stream(spark, src)), "running_sums")
    assert rows_of_spark(state.commissions_from_sums(sums)) == rows_of_spark(state.running_commissions(ledger))
    daily = run_complete(state.daily_city_counts_stream(_stream(spark, src)), "daily_city")
    assert rows_of_spark(daily) == rows_of_spark(state.daily_city_counts(ledger))


def test_watermarked_counts_never_exceed_event_time_counts(spark):
    checked = jobs.checked_messages_of(spark, tables("sf0.001"))
    kept = state.watermarked_city_counts(checked)
    total = kept.agg(F.sum("txn_count")).first()[0]
    with_ts = decode.stream_ledger(checked).filter(F.col("ts").isNotNull()).count()
    assert 0 < total <= with_ts
    no_delay_drops = state.watermarked_city_counts(checked, delay_seconds=10**9)
    assert no_delay_drops.agg(F.sum("txn_count")).first()[0] == with_ts


def test_late_payments_are_over_an_hour(spark):
    late = jobs.stream_late_payments(spark, tables("sf0.001")).collect()
    assert late and all(r.delay_seconds > 3600 for r in late)
    for r in late[:20]:
        arrival = r.arrival.replace(tzinfo=None)
        assert int((arrival - r.ts).total_seconds() // 1) == r.delay_seconds


def test_running_totals_survive_restart_and_replay(spark, staged_files, workdir):
    files = staged_files
    src = f"{workdir}/src"
    os.makedirs(src)
    for f in files[:2]:
        shutil.copy2(f, src)
    first = running.running_city_counts(spark, f"{workdir}/totals")
    first.run_to_end(_stream(spark, src))
    for f in files[2:]:
        shutil.copy2(f, src)
    resumed = running.running_city_counts(spark, f"{workdir}/totals")
    result = rows_of_spark(resumed.run_to_end(_stream(spark, src)))
    ledger = jobs.stream_ledger_of(spark, tables("sf0.001"))
    assert result == rows_of_spark(state.running_city_counts(ledger))

    # Replaying the last trigger rewrites its own version: nothing counts twice.
    last = resumed.table.latest_version()
    batch = spark.read.schema(MESSAGES_SCHEMA).parquet(files[-1])
    resumed.handle(batch, last - 1)
    assert rows_of_spark(resumed.result()) == result


def test_serving_view_merges_both_layers(spark, staged_files, workdir):
    files = staged_files
    src = f"{workdir}/src"
    os.makedirs(src)
    for f in files:
        shutil.copy2(f, src)
    batch_ledger = jobs.ledger_of(spark, tables("sf0.001"))
    view = running.serving_view(spark, f"{workdir}/serving", batch_ledger)
    view.run_to_end(_stream(spark, src))
    got = running.serving_counts(view)
    expected = state.serving_city_counts(batch_ledger, jobs.stream_ledger_of(spark, tables("sf0.001")))
    assert rows_of_spark(got) == rows_of_spark(expected)
    rows = got.collect()
    assert sum(r.batch_count for r in rows) == batch_ledger.count()
    assert all(r.total_count == r.batch_count + r.stream_count for r in rows)


def test_watermarked_stream_emits_closed_windows_only(spark, staged_files, workdir):
    files = staged_files
    src = f"{workdir}/src"
    os.makedirs(src)
    for f in files:
        shutil.copy2(f, src)
    q = (
        state.watermarked_city_counts_stream(_stream(spark, src), window="1 hour", delay="1 hour")
        .writeStream.format("memory").queryName("watermarked").outputMode("append")
        .option("checkpointLocation", f"{workdir}/ck_wm").trigger(availableNow=True).start()
    )
    q.awaitTermination()
    emitted = spark.table("watermarked")
    assert emitted.columns == ["window_start", "window_end", "city", "txn_count"]
    ledger = decode.stream_ledger(jobs.checked_messages_of(spark, tables("sf0.001")))
    total_with_ts = ledger.filter(F.col("ts").isNotNull()).count()
    n = emitted.agg(F.sum("txn_count")).first()[0] or 0
    assert 0 < n <= total_with_ts
    keys = emitted.groupBy("window_start", "city").count().filter("count > 1").count()
    assert keys == 0


def test_stream_country_counts_add_up(spark):
    folder = tables("sf0.001")
    counts = jobs.stream_country_counts(spark, folder)
    ledger = jobs.stream_ledger_of(spark, folder)
    assert counts.agg(F.sum("payments")).first()[0] == ledger.count()
    per_batch = {r.batch_start: r.n for r in ledger.groupBy("batch_start").agg(F.count(F.lit(1)).alias("n")).collect()}
    summed = {r.batch_start: r.n for r in counts.groupBy("batch_start").agg(F.sum("payments").alias("n")).collect()}
    assert per_batch == summed
    assert counts.filter(F.col("country") != "N/A").count() > 0
