"""Travel between payments and the comparison of both layers, against plain versions.

Payments, names and accounts are made up for these tests.
"""

from __future__ import annotations

import math
from collections import defaultdict
from decimal import Decimal

import pytest

from cardledger import jobs
from cardledger.operators.travel import impossible_travel
from cardledger.plans.reconciliation import missing_records, reconcile_layers
from cardledger.schema import LINES_SCHEMA, MESSAGES_SCHEMA
from tests.conftest import tables


def kilometres(a, b):
    """Distance by the angle between two unit vectors."""
    vector = lambda p: (math.cos(math.radians(p[0])) * math.cos(math.radians(p[1])), math.cos(math.radians(p[0])) * math.sin(math.radians(p[1])), math.sin(math.radians(p[0])))
    u, v = vector(a), vector(b)
    return 6371 * 2 * math.asin(min(1, math.dist(u, v) / 2))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_impossible_travel(spark, folder):
    ledger = jobs.ledger_of(spark, tables(folder))
    by_account = defaultdict(list)
    for r in ledger.collect():
        if None not in (r.account, r.ts, r.lat, r.lon):
            by_account[r.account].append((r.ts, r.txn_id, (r.lat, r.lon)))
    expected = {}
    for rows in by_account.values():
        rows.sort()
        for (before, first, here), (after, second, there) in zip(rows, rows[1:]):
            minutes, distance = int((after - before).total_seconds() // 60), kilometres(here, there)
            if distance > 15 * (minutes + 1):
                expected[second] = first, minutes, distance
    found = {r.txn_id: (r.previous_txn_id, r.minutes, r.distance_km) for r in impossible_travel(ledger).collect()}
    assert found.keys() == expected.keys() and len(found) > 0
    for txn_id, (first, minutes, distance) in expected.items():
        assert found[txn_id][:2] == (first, minutes) and abs(found[txn_id][2] - distance) < 1e-3


def test_layers_are_reconciled(spark, workdir):
    pay = lambda minute, amount, account="AC1": f"1/5/09 9:{minute:02},r,{amount},Visa,Ann,Bern,{account},web,1,1,Cinema"
    lines = [pay(1, 10), pay(1, 10), pay(2, -5), pay(3, 7, ""), "", "junk"]
    values = [pay(1, 10), pay(4, ""), pay(4, ""), pay(5, 2), "junk"]
    delivered = spark.createDataFrame([("f", n, line) for n, line in enumerate(lines)], LINES_SCHEMA)
    sent = [(None, bytearray(v.encode()), "t", 0, n, None, 0) for n, v in enumerate(values)] + [(None, bytearray(b"\xff,"), "t", 0, 99, None, 0)]
    found = reconcile_layers(delivered, spark.createDataFrame(sent, MESSAGES_SCHEMA), f"{workdir}/compared").collect()
    assert {r.account: tuple(r)[2:] for r in found} == {
        "AC1": (1, 1, 2, Decimal("-5.00"), Decimal("2.00")),
        None: (0, 1, 0, Decimal("7.00"), Decimal("0.00")),
    }
    missing = {(r.layer, r.text) for r in missing_records(spark, f"{workdir}/compared").collect()}
    assert missing == {("files", lines[2]), ("files", lines[3]), ("topic", values[1]), ("topic", values[3])}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reconciliation_of_the_tables(spark, folder):
    from cardledger.sources.tables import read_payment_lines

    accepted = jobs.sourced_ledger_of(spark, tables(folder)).join(read_payment_lines(spark, tables(folder)).dropDuplicates(["file_name", "line_no"]), ["file_name", "line_no"])
    files = {r.line: (r.account, r.ts and r.ts.date(), r.amount) for r in accepted.select("line", "account", "ts", "amount").collect()}
    topic = {bytes(r.value).decode(): (r.account, r.ts and r.ts.date(), r.amount) for r in jobs.checked_messages_of(spark, tables(folder)).where("reason is null").collect()}
    expected = defaultdict(lambda: [0, 0, 0, Decimal(0), Decimal(0)])
    for text, (account, day, amount) in {**files, **topic}.items():
        row = expected[account, day]
        place = 0 if text in files and text in topic else 1 if text in files else 2
        row[place] += 1
        if place:
            row[place + 2] += amount or 0
    found = {(r.account, r.day): list(r)[2:] for r in jobs.layer_reconciliation(spark, tables(folder)).collect()}
    assert found == dict(expected)
