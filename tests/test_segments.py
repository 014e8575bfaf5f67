"""Customer segments, against many plain clusterings of the same accounts.

The small ledgers are made up for these tests.
"""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal

import numpy as np
import pytest

from cardledger import jobs
from cardledger.operators.segments import customer_segments
from tests.conftest import tables

LEISURE = {"Cinema", "Restaurant", "Sports"}
COLUMNS = "account string, amount decimal(18,2), description string"


def _habits(rows):
    paid = defaultdict(list)
    for r in rows:
        if r.account is not None and r.amount is not None and r.amount > 0:
            paid[r.account].append(r)
    return {a: (len(p), float(sum(r.amount for r in p)) / len(p), sum(r.description in LEISURE for r in p) / len(p))
            for a, p in paid.items()}


def _points(habits):
    raw = np.array([(np.log(n), np.log(mean), share) for n, mean, share in habits])
    spread = np.where(np.ptp(raw, axis=0) > 0, raw.std(axis=0), np.inf)
    return (raw - raw.mean(axis=0)) / spread


def _cost(points, labels):
    return sum(((points[labels == s] - points[labels == s].mean(axis=0)) ** 2).sum() for s in np.unique(labels))


def _least_cost(points, k, runs=60):
    rng, least = np.random.default_rng(1), np.inf
    for _ in range(runs):
        centres = points[[rng.integers(len(points))]]
        while len(centres) < k:
            far = ((points[:, None] - centres) ** 2).sum(axis=2).min(axis=1)
            centres = np.vstack([centres, points[rng.choice(len(points), p=far / far.sum())]])
        for _ in range(40):
            labels = ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
            centres = np.array([points[labels == s].mean(axis=0) if (labels == s).any() else centres[s] for s in range(k)])
        least = min(least, _cost(points, labels))
    return least


def _check(ledger, k=5):
    expected = _habits(ledger.select("account", "amount", "description").collect())
    found = customer_segments(ledger).collect()
    assert len(found) == len(expected) and {r.account for r in found} == expected.keys()
    for r in found:
        assert (r.payments, r.average_amount, r.leisure_share) == pytest.approx(expected[r.account])
    points, labels = _points([expected[r.account] for r in found]), np.array([r.segment for r in found])
    assert set(labels) == set(range(1, k + 1))
    assert _cost(points, labels) <= 1.1 * _least_cost(points, k) + 1e-9


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_accounts_of_the_tables(spark, folder):
    _check(jobs.ledger_of(spark, tables(folder)))


def test_one_habit_more_than_segments(spark):
    rows = [(f"a{n}-{copy}", Decimal(10 ** (n + 1)), "Rent") for n in range(6) for copy in range(1 if n else 300)]
    _check(spark.createDataFrame(rows, COLUMNS))


def test_few_habits(spark):
    rows = [("a", Decimal(5), "Cinema"), ("b", Decimal(5), "Cinema"), ("c", Decimal(9), None), (None, Decimal(9), "Rent"),
            ("d", Decimal(-1), "Rent"), ("e", None, "Rent")]
    found = {r.account: r.segment for r in customer_segments(spark.createDataFrame(rows, COLUMNS)).collect()}
    assert found.keys() == {"a", "b", "c"} and found["a"] == found["b"] != found["c"] and set(found.values()) == {1, 2}


def test_no_accounts(spark):
    empty = customer_segments(spark.createDataFrame([], COLUMNS))
    assert empty.columns == ["account", "segment", "payments", "average_amount", "leisure_share"] and empty.count() == 0
