"""Reports that join both layers or follow an account: against SQL and plain Python."""

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from cardledger import jobs
from cardledger.operators.running import running_totals
from cardledger.plans.running import ServingLayer
from cardledger.reference_sql import LEDGER_CTES_SQL, MESSAGES_CTES_SQL
from cardledger.sources.tables import read_payment_messages
from tests.compare import duck, rows_of_spark, rows_of_sql
from tests.conftest import tables

VIEWS_SQL = """
SELECT 'city', NULL, city, NULL, count(*), NULL FROM served GROUP BY city
UNION ALL SELECT 'customer_city', name, city, NULL, count(*), NULL FROM served GROUP BY name, city
UNION ALL SELECT 'card', NULL, NULL, card, count(*), (0.02 * sum(amount))::DOUBLE FROM served GROUP BY card
"""


def test_running_totals_of_one_large_group(spark):
    rows = [("a" if i % 10 else "b", i * 7919 % 1000, None if i % 3 == 0 else i) for i in range(1000)]
    df = spark.createDataFrame(rows, "k string, at int, v int")
    sums, expected = defaultdict(int), set()
    for k, at, v in sorted(rows, key=lambda r: r[:2]):
        sums[k] += v or 0
        expected.add((k, at, v, sums[k]))
    found = running_totals(df, [F.col("at")], {"total": F.col("v")}, group=["k"])
    assert {tuple(r) for r in found.collect()} == expected
    assert running_totals(df.limit(0), [F.col("at")], {"total": F.col("v")}).count() == 0


def test_serving_layer(spark, workdir):
    folder = tables("sf0.001")
    con = duck(folder)
    con.execute("CREATE TABLE files AS " + LEDGER_CTES_SQL + "SELECT name, city, card, amount FROM ledger WHERE ts IS NULL OR ts < '2009-01-21'")
    con.execute("CREATE TABLE topic AS " + MESSAGES_CTES_SQL + "SELECT name, city, card, amount FROM sledger WHERE ts >= '2009-01-21'")
    con.execute("CREATE VIEW served AS FROM files UNION ALL FROM topic")
    expected = rows_of_sql(con, VIEWS_SQL)
    layer, messages = ServingLayer(spark, workdir), read_payment_messages(spark, folder)
    layer.load_files(jobs.ledger_of(spark, folder).limit(10), load=0)
    for trigger, part in enumerate([F.col("offset") % 2 == 0, F.col("offset") % 2 == 1]):
        layer.handle(messages.filter(part), trigger)
    layer.handle(messages.filter(part), trigger)  # replayed
    layer.load_files(jobs.ledger_of(spark, folder), load=1)
    assert rows_of_spark(layer.result()) == expected
    assert rows_of_spark(jobs.serving_layer_run(spark, folder)) == expected


def test_spending_abroad(spark):
    folder = tables("sf0.001")
    countries = {r.txn_id: r.country for r in jobs.payment_countries(spark, folder).collect()}
    accounts = defaultdict(list)
    for r in jobs.payment_ledger(spark, folder).where("account is not null").collect():
        accounts[r.account].append((countries[r.txn_id], r.amount or 0))
    found = {r.account: tuple(r)[1:] for r in jobs.spending_abroad(spark, folder).collect()}
    assert found.keys() == accounts.keys()
    for account, payments in accounts.items():
        placed = Counter(c for c, _ in payments if c != "N/A")
        home = min(placed, key=lambda c: (-placed[c], c), default=None)
        abroad = [amount for c, amount in payments if c not in ("N/A", home)]
        assert found[account] == (home, len(payments), len(payments) - placed.total(), len(abroad), sum(abroad))
