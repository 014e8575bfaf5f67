"""Ingest of delivered files: edge-case file, ids independent of splitting,
idempotent loads, and the Column expressions behind decoding."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cardledger.functions import decoded_fields, parse_amount, parse_coordinate, parse_payment_date
from cardledger.operators import reports
from cardledger.operators.ingest import build_ledger, drop_headers, record_ids
from cardledger.operators.multiline import multiline_records
from cardledger.operators.ordinals import number_in_order
from cardledger.plans.batch import load_intake, read_ledger, read_rejects
from cardledger.sources.files import read_delivered_files
from cardledger.sources.kafka import subscribe
from tests.compare import rows_of_spark
from tests.conftest import tables

# A made-up delivered file with the awkward cases: a repeated header, padded
# names and cities, a quoted thousands separator, an impossible date, a quoted
# city with a comma, a bracketed date, an empty city and a short record.
EDGE_HEADER = "date,unused_1,amount,card,name,city,account,unused_7,lat,lon,description"
EDGE_FILE = "\n".join(
    [
        EDGE_HEADER,
        "1/2/09 6:17,x,1200,Visa,Ana,Lima,A1,x,-12.05,-77.04,Cinema",
        "1/19/09 23:59,x,5000,Visa,Ana,Lima,A1,x,-12.05,-77.04,Restaurant",
        "1/20/09 0:00,x,5000.01,Amex,Bo,Amsterdam,A2,x,52.37,4.9,Sports",
        "1/20/09 0:01,x,7500,Amex,Bo,Amsterdam,A2,x,52.37,4.9,leasing",
        EDGE_HEADER,
        '1/25/09 9:30,x,"13,000",Visa,Cy,Lima,A3,x,-12.05,-77.04,Cinema',
        "02/01/09 08:00,x,100,Diners,Ana ,Lima  ,A1,x,-12.05,-77.04,cinema",
        '2/30/09 8:00,x,50,Diners,Di,"Paris, TX",A4,x,33.66,-95.56,Leasing',
        "[1/31/09 12:00,x,300,Visa,Bo,,A2,x,52.37,4.9,leasing",
        "1/5/09 1:00,x,10,Visa",
    ]
) + "\n"


@pytest.fixture()
def edge_lines(spark, workdir):
    folder = f"{workdir}/inbound"
    import os

    os.makedirs(folder)
    with open(f"{folder}/edge.csv", "w", encoding="utf-8") as fh:
        fh.write(EDGE_FILE)
    return read_delivered_files(spark, folder)


def test_edge_file_ids_ledger_and_rejects(spark, edge_lines):
    numbered = record_ids(edge_lines, header=EDGE_HEADER)
    assert sorted(r.txn_id for r in numbered.collect()) == list(range(1, 10))
    ledger, rejects = build_ledger(edge_lines, header=EDGE_HEADER)
    assert sorted(r.txn_id for r in ledger.collect()) == [1, 2, 3, 4, 6, 7, 8]
    assert {(r.txn_id, r.reason) for r in rejects.collect()} == {(5, "amount"), (9, "field_count")}

    rows = {r.txn_id: r for r in ledger.collect()}
    assert rows[7].ts is None
    assert rows[8].ts == dt.datetime(2009, 1, 31, 12, 0)
    assert rows[6].ts == dt.datetime(2009, 2, 1, 8, 0)
    assert rows[7].city == "Paris, TX"
    assert rows[8].city is None
    assert rows[6].name == "Ana " and rows[6].city == "Lima  "


def test_edge_file_reports(spark, edge_lines):
    ledger, _ = build_ledger(edge_lines, header=EDGE_HEADER)
    counts = {r.city: r.txn_count for r in reports.city_payment_counts(ledger).collect()}
    assert counts == {"Lima": 2, "Amsterdam": 2, "Lima  ": 1, "Paris, TX": 1, None: 1}
    trimmed = {r.city: r.txn_count for r in reports.city_payment_counts(ledger, trim=True).collect()}
    assert trimmed["Lima"] == 3
    pairs = {(r.name, r.city): r.txn_count for r in reports.customer_city_payment_counts(ledger).collect()}
    assert pairs[("Ana", "Lima")] == 2 and pairs[("Bo", "Amsterdam")] == 2 and len(pairs) == 5
    assert sorted(r.txn_id for r in reports.customers_in_city(ledger).collect()) == [3, 4]
    high = reports.high_value_customers(ledger).collect()
    assert sorted((r.txn_id, r.name) for r in high) == [(3, "Bo"), (4, "Bo")]
    assert sorted(r.txn_id for r in reports.leisure_payments(ledger).collect()) == [1, 2, 3]
    cutoff = dt.datetime(2009, 1, 20)
    assert sorted(r.txn_id for r in reports.recent_payments(ledger, cutoff).collect()) == [4, 6, 8]
    inclusive = reports.recent_payments(ledger, cutoff, inclusive=True).collect()
    assert sorted(r.txn_id for r in inclusive) == [3, 4, 6, 8]
    commissions = {r.card: r.commission for r in reports.card_commissions(ledger).collect()}
    assert commissions == pytest.approx({"Visa": 130.0, "Amex": 250.0002, "Diners": 3.0})
    assert sorted((r.txn_id, r.name) for r in reports.renters(ledger).collect()) == [(4, "Bo"), (8, "Bo")]


def test_drop_headers_keeps_everything_else(spark):
    header = "date,ref,amount,card,name,city,account,channel,lat,lon,description"
    lines = spark.createDataFrame(
        [("f", 1, header), ("f", 2, "a"), ("f", 2, "a"), ("f", 3, ""), ("f", 4, header + " "), ("f", 5, header)],
        "file_name string, line_no bigint, line string",
    )
    kept = sorted((r.line_no, r.line) for r in drop_headers(lines).collect())
    assert kept == [(2, "a"), (2, "a"), (3, ""), (4, header + " ")]


def test_ids_do_not_depend_on_splitting(spark):
    rows = [(f"file_{f:02d}", n, f"{f}-{n}") for f in range(7) for n in range(1, 400, (f % 3) + 1)]
    rows += rows[:50]  # lines loaded twice
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    expected = {(f, n): i + 1 for i, (f, n) in enumerate(sorted({(f, n) for f, n, _ in rows}))}
    for parts, bits in ((1, 20), (5, 3), (13, 1), (3, 0)):
        got = number_in_order(df.repartition(parts), "file_name", "line_no", block_bits=bits).collect()
        assert len(got) == len(expected)
        assert {(r.file_name, r.line_no): r.txn_id for r in got} == expected


def test_grouped_ordinals_restart_per_group(spark):
    rows = [(b, p, o) for b in range(3) for p in range(4) for o in range(b * 10, b * 10 + 5 + p)]
    df = spark.createDataFrame(rows, "batch int, partition int, offset bigint")
    got = number_in_order(df, "partition", "offset", group=["batch"], block_bits=2).collect()
    for b in range(3):
        keys = sorted((r.partition, r.offset) for r in got if r.batch == b)
        ids = {(r.partition, r.offset): r.txn_id for r in got if r.batch == b}
        assert [ids[k] for k in keys] == list(range(1, len(keys) + 1))


def test_delivered_files_number_lines_across_splits(spark, workdir):
    import os

    folder = f"{workdir}/big"
    os.makedirs(folder)
    for k in range(3):
        with open(f"{folder}/payments_{k}.csv", "w", encoding="utf-8") as fh:
            fh.write("".join(f"line {k} {i:06d} {'x' * (i % 37)}\n" for i in range(1, 5001)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        lines = read_delivered_files(spark, folder, relative_to=workdir).collect()
        shuffled = read_delivered_files(spark, folder, relative_to=workdir, broadcast_splits=0).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(shuffled) == sorted(lines)
    assert len(lines) == 15000
    for r in lines:
        k, i = r.line.split(" ")[1:3]
        assert r.file_name == f"big/payments_{k}.csv"
        assert r.line_no == int(i)


def test_loading_a_file_again_adds_no_rows(spark, workdir):
    lines = spark.read.parquet(f"{tables('sf0.001')}/payment_lines.parquet")
    files = sorted({r.file_name for r in lines.select("file_name").distinct().collect()})
    first, rest = files[:1], files[1:]
    intake = f"{workdir}/intake"
    added = load_intake(spark, lines.filter(F.col("file_name").isin(first)), intake)
    assert added > 0
    assert load_intake(spark, lines.filter(F.col("file_name").isin(first)), intake) == 0
    load_intake(spark, lines, intake)
    ledger, rejects = read_ledger(spark, intake), read_rejects(spark, intake)
    ids = [r.txn_id for r in ledger.select("txn_id").collect()] + [r.txn_id for r in rejects.select("txn_id").collect()]
    assert sorted(ids) == list(range(1, len(ids) + 1))
    full, full_rejects = build_ledger(lines)
    assert ledger.count() == full.count() and rejects.count() == full_rejects.count()
    assert load_intake(spark, lines, intake) == 0


@pytest.mark.parametrize(
    "line, fields",
    [
        ("a,b,c", ["a", "b", "c"]),
        ("", [None]),
        (",a", [None, "a"]),
        ("a,", ["a", None]),
        ('x,"13,000",y', ["x", "13,000", "y"]),
        ('"a""b",c', ['a"b', "c"]),
        ('ab"c,d"e,f', ['ab"c,d"e', "f"]),
        ('"open,end', ['"open,end']),
        ("Łucja ,  Tövik  ,", ["Łucja ", "  Tövik  ", None]),
    ],
)
def test_quote_aware_split(spark, line, fields):
    row = spark.createDataFrame([(line,)], "line string").select(decoded_fields(F.col("line")).alias("f")).first()
    assert row.f == fields


@pytest.mark.parametrize(
    "text, expected",
    [
        ("1/2/09 6:17", dt.datetime(2009, 1, 2, 6, 17)),
        ("[1/31/09 12:00", dt.datetime(2009, 1, 31, 12, 0)),
        ("02/01/09 08:00", dt.datetime(2009, 2, 1, 8, 0)),
        ("12/31/99 23:59", dt.datetime(1999, 12, 31, 23, 59)),
        ("1/1/69 0:00", dt.datetime(2069, 1, 1, 0, 0)),
        ("2/29/08 1:00", dt.datetime(2008, 2, 29, 1, 0)),
        ("2/29/09 1:00", None),
        ("2/30/09 8:00", None),
        ("1/7/09 25:10", None),
        ("1/7/09 23:60", None),
        ("13/1/09 1:00", None),
        ("2009-01-14 08:30", None),
        ("n/a", None),
        ("[[1/2/09 1:00", None),
        ("1/2/09 1:5", None),
        ("1/2/2009 1:05", None),
        (" 1/2/09 1:05", None),
    ],
)
def test_payment_dates(spark, text, expected):
    row = spark.createDataFrame([(text,)], "t string").select(parse_payment_date(F.col("t")).alias("ts")).first()
    assert row.ts == expected


@pytest.mark.parametrize(
    "text, amount",
    [
        ("1200", Decimal("1200.00")),
        ("-482.536", Decimal("-482.54")),
        ("0.005", Decimal("0.01")),
        ("-0.005", Decimal("-0.01")),
        ("1.0049999", Decimal("1.00")),
        ("13,000", None),
        ("12.", None),
        (".5", None),
        ("+5", None),
        (" 12", None),
        ("1e3", None),
        ("99999999999999999999", None),
    ],
)
def test_amounts(spark, text, amount):
    row = spark.createDataFrame([(text,)], "t string").select(parse_amount(F.col("t")).alias("a")).first()
    assert row.a == amount


def test_coordinates_in_range_only(spark):
    df = spark.createDataFrame([("90",), ("-90.0",), ("90.0001",), ("abc",), ("45.5",)], "t string")
    got = [r.c for r in df.select(parse_coordinate(F.col("t"), 90.0).alias("c")).collect()]
    assert got == [90.0, -90.0, None, None, 45.5]


def test_raw_csv_scan_keeps_text(spark, workdir):
    import os

    from cardledger.sources.files import read_payment_csv

    folder = f"{workdir}/csv"
    os.makedirs(folder)
    with open(f"{folder}/edge.csv", "w", encoding="utf-8") as fh:
        fh.write(EDGE_FILE)
    rows = read_payment_csv(spark, folder).collect()
    assert len(rows) == 11
    padded = [r for r in rows if r.name == "Ana "][0]
    assert padded.city == "Lima  "
    assert [r for r in rows if r.city == "Paris, TX"]
    assert [r for r in rows if r.date == "1/5/09 1:00"][0]._corrupt_record == "1/5/09 1:00,x,10,Visa"


def test_load_interrupted_before_its_manifest_is_not_loaded_twice(spark, workdir, monkeypatch):
    import cardledger.plans.batch as batch

    lines = spark.read.parquet(f"{tables('sf0.001')}/payment_lines.parquet")
    files = sorted({r.file_name for r in lines.select("file_name").distinct().collect()})
    intake = f"{workdir}/intake"
    load_intake(spark, lines.filter(F.col("file_name") == files[0]), intake)

    real = batch._record_loaded_files
    calls = []

    def fail_after_write(spark_, path, **kwargs):
        calls.append(path)
        if len(calls) == 2:
            return 0  # the run stops after writing rows, before the manifest
        return real(spark_, path, **kwargs)

    monkeypatch.setattr(batch, "_record_loaded_files", fail_after_write)
    load_intake(spark, lines.filter(F.col("file_name") == files[1]), intake)
    monkeypatch.setattr(batch, "_record_loaded_files", real)

    assert load_intake(spark, lines.filter(F.col("file_name").isin(files[:2])), intake) == 0
    load_intake(spark, lines, intake)
    ids = [r.txn_id for r in spark.read.parquet(intake).select("txn_id").collect()]
    assert sorted(ids) == list(range(1, len(ids) + 1))
    full, full_rejects = build_ledger(lines)
    assert len(ids) == full.count() + full_rejects.count()


def test_ids_do_not_depend_on_the_order_of_loads(spark, workdir):
    lines = spark.read.parquet(f"{tables('sf0.001')}/payment_lines.parquet")
    files = sorted({r.file_name for r in lines.select("file_name").distinct().collect()})
    thirds = [files[2::3], files[0::3], files[1::3]]
    for part in thirds:
        load_intake(spark, lines.filter(F.col("file_name").isin(part)), f"{workdir}/intake")
    ledger, rejects = build_ledger(lines)
    assert rows_of_spark(read_ledger(spark, f"{workdir}/intake")) == rows_of_spark(ledger)
    assert rows_of_spark(read_rejects(spark, f"{workdir}/intake")) == rows_of_spark(rejects)


def _plain_records(rows):
    """Records of two lines or more of one file, read from its start to its end."""
    found, text, first = [], None, None
    for line_no, line in rows:
        text, first = (line, line_no) if text is None else (f"{text}\n{line}", first)
        last = line_no
        if text.count('"') % 2 == 0:
            found.append((first, last, text))
            text = None
    if text is not None:
        found.append((first, last, text))
    fields = lambda text: 1 + sum(c == "," and text[:i].count('"') % 2 == 0 for i, c in enumerate(text))
    return {(a, b, t.count('"') % 2 == 0, fields(t), t) for a, b, t in found if a != b}


def test_multiline_records(spark):
    # Made-up files: quotes closed lines later, never closed, doubled, and a line loaded twice.
    files = {
        "a": ['x,"one', "two, three", 'four",y', "plain,line", '"p,q",r', 'z"', "", 'w",1,2'],
        "b": ['"never', "closed, it", "goes on"],
        "c": ['say ""hi"",1', '"', '"'],
        "d": ['last line opens,"'],
    }
    rows = [(name, i, line) for name, lines in files.items() for i, line in enumerate(lines, 1)]
    frame = spark.createDataFrame([*rows, ("a", 2, "two, three")], "file_name string, line_no long, line string").repartition(5)
    found = {}
    for r in multiline_records(frame).collect():
        found.setdefault(r.file_name, set()).add(tuple(r)[1:])
    expected = {name: _plain_records(list(enumerate(lines, 1))) for name, lines in files.items()}
    assert found == {name: records for name, records in expected.items() if records}
    assert len(found["a"]) == 2 and not next(iter(found["b"]))[2]


def test_a_bad_record_can_stop_the_load(spark, workdir):
    good = [("a.csv", 1, "1/2/09 6:17,x,12,Visa,Ana,Lima,A1,x,1,1,Cinema")]  # made up
    schema = "file_name string, line_no long, line string"
    bad = spark.createDataFrame([*good, ("b.csv", 7, good[0][2].replace("12,", "twelve,"))], schema)
    with pytest.raises(Exception, match=r"bad record \(amount\) in b.csv, line 7"):
        load_intake(spark, bad, f"{workdir}/intake", on_error="fail")
    assert load_intake(spark, spark.createDataFrame(good, schema), f"{workdir}/intake", on_error="fail") == 1
    assert read_ledger(spark, f"{workdir}/intake").count() == 1
    assert load_intake(spark, bad, f"{workdir}/intake") == 1
    with pytest.raises(ValueError):
        load_intake(spark, bad, f"{workdir}/intake", on_error="ignore")


def test_topic_subscription_starts_at_the_earliest_offset():
    """The options given to the Kafka source, taken down by a stand-in for the session."""

    class Reader(dict):
        readStream = property(lambda self: self)

        def format(self, name):
            return self.option("format", name)

        def option(self, key, value):
            self[key] = value
            return self

        def load(self):
            return self

    found = subscribe(Reader(), "broker:9092", "payments", max_offsets_per_trigger=1000, options={"kafka.security.protocol": "SSL"})
    assert found == {
        "format": "kafka", "kafka.bootstrap.servers": "broker:9092", "subscribe": "payments", "startingOffsets": "earliest",
        "failOnDataLoss": "true", "maxOffsetsPerTrigger": "1000", "kafka.security.protocol": "SSL",
    }
