"""The nearest place with a city, against a comparison with every place.

Places and payments are made up for these tests, but for those of the tables.
"""

from __future__ import annotations

import numpy as np
import pytest

from cardledger import jobs
from cardledger.operators.nearest import missing_cities, nearest_places
from tests.conftest import tables


def _vectors(places):
    lat, lon = np.radians(np.array(places, dtype=float).reshape(-1, 2)).T
    return np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=1)


def _distances(place, vectors):
    return 2 * 6371 * np.arcsin(np.minimum(1, np.linalg.norm(vectors - _vectors([place])[0], axis=1) / 2))


def test_places_everywhere(spark):
    rng = np.random.default_rng(3)
    crowd = [(48 + a, 11 + b) for a, b in rng.normal(0, 0.02, (1500, 2))]  # many places in one town
    spread = [(float(a), float(b)) for a, b in zip(rng.uniform(-90, 90, 200), rng.uniform(-180, 180, 200))]
    places = [tuple(map(float, p)) for p in [*crowd, *spread, (90, 0), (10, 180), (0, 0)]]
    wanted = [(-90.0, 5.0), (89.9, 170.0), (10.0, -179.99), (48.0, 11.0), (48.5, 11.0), (0.0, 0.0)]
    wanted += [(float(a), float(b)) for a, b in zip(rng.uniform(-90, 90, 200), rng.uniform(-180, 180, 200))]
    frame = spark.createDataFrame([(*p, f"c{n}") for n, p in enumerate(places)], "lat double, lon double, city string")
    found = nearest_places(spark.createDataFrame(wanted, "lat double, lon double"), frame, "city").collect()
    assert {(r.lat, r.lon) for r in found} == set(wanted) and len(found) == len(wanted)
    vectors = _vectors(places)
    for r in found:
        apart = _distances((r.lat, r.lon), vectors)
        assert abs(r.distance_km - apart.min()) < 1e-4 and apart[int(r.city[1:])] <= apart.min() + 1e-3


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_missing_cities(spark, folder):
    ledger = jobs.ledger_of(spark, tables(folder))
    rows = ledger.select("txn_id", "city", "lat", "lon").collect()
    has = lambda r: r.city is not None and r.city.strip(" ") != ""
    known = [r for r in rows if has(r) and None not in (r.lat, r.lon)]
    vectors = _vectors([(r.lat, r.lon) for r in known])
    found = {r.txn_id: r for r in missing_cities(ledger).collect()}
    lacking = [r for r in rows if not has(r)]
    assert found.keys() == {r.txn_id for r in lacking} and len(lacking) > 0
    for r in lacking:
        if None in (r.lat, r.lon):
            assert found[r.txn_id].city is None and found[r.txn_id].distance_km is None
            continue
        apart = _distances((r.lat, r.lon), vectors)
        near = {known[i].city.strip(" ") for i in np.flatnonzero(apart <= apart.min() + 1e-3)}
        assert found[r.txn_id].city in near and abs(found[r.txn_id].distance_km - apart.min()) < 1e-3


def test_no_payment_has_a_city(spark):
    ledger = spark.createDataFrame([(1, "  ", 1.0, 2.0), (2, None, None, 2.0)], "txn_id bigint, city string, lat double, lon double")
    assert sorted(map(tuple, missing_cities(ledger).collect())) == [(1, None, None), (2, None, None)]
