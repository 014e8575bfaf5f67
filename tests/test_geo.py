"""Country resolution against a brute-force point-in-polygon in plain Python."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from cardledger import jobs
from cardledger.operators import geo
from cardledger.operators.geo import country_payment_totals, payment_countries, resolve_countries
from tests.conftest import tables


def _in_ring(ring, x, y):
    inside = False
    for (ax, ay), (bx, by) in zip(ring[:-1], ring[1:]):
        if (ay > y) != (by > y) and x < (bx - ax) * (y - ay) / (by - ay) + ax:
            inside = not inside
    return inside


def brute_force_country(shapes, lon, lat):
    if lon is None or lat is None:
        return "N/A"
    hits = []
    for country, rings in shapes:
        outer, holes = rings[0], rings[1:]
        if _in_ring(outer, lon, lat) and not any(_in_ring(h, lon, lat) for h in holes):
            hits.append(country)
    return min(hits) if hits else "N/A"


def _shape_rows(df):
    return [(r.country, [[(p.lon, p.lat) for p in ring] for ring in r.rings]) for r in df.collect()]


def _square(x0, y0, x1, y1):
    x0, y0, x1, y1 = float(x0), float(y0), float(x1), float(y1)
    return [{"lon": x0, "lat": y0}, {"lon": x1, "lat": y0}, {"lon": x1, "lat": y1}, {"lon": x0, "lat": y1},
            {"lon": x0, "lat": y0}]


# Made-up outlines: a concave U, a square with a hole, an enclave inside that
# hole, and two overlapping squares of different countries.
SHAPES = [
    (1, "Ucountry", [[{"lon": 0.0, "lat": 0.0}, {"lon": 30.0, "lat": 0.0}, {"lon": 30.0, "lat": 30.0},
                      {"lon": 20.0, "lat": 30.0}, {"lon": 20.0, "lat": 10.0}, {"lon": 10.0, "lat": 10.0},
                      {"lon": 10.0, "lat": 30.0}, {"lon": 0.0, "lat": 30.0}, {"lon": 0.0, "lat": 0.0}]]),
    (2, "Holed", [_square(40, 0, 70, 30), _square(50, 10, 60, 20)]),
    (3, "Enclave", [_square(52, 12, 58, 18)]),
    (4, "Zeta", [_square(-40, -40, -20, -20)]),
    (5, "Alpha", [_square(-30, -30, -10, -10)]),
]
POINTS = [
    (1, 5.0, 5.0), (2, 15.0, 20.0), (3, 25.0, 25.0), (4, 45.0, 5.0), (5, 55.0, 11.0), (6, 55.0, 15.0),
    (7, -25.0, -25.0), (8, -35.0, -35.0), (9, -15.0, -15.0), (10, 100.0, 50.0), (11, None, 5.0), (12, 5.0, None),
]
EXPECTED = {1: "Ucountry", 2: "N/A", 3: "Ucountry", 4: "Holed", 5: "N/A", 6: "Enclave", 7: "Alpha",
            8: "Zeta", 9: "Alpha", 10: "N/A", 11: "N/A", 12: "N/A"}

SHAPES_DDL = "shape_id bigint, country string, rings array<array<struct<lon: double, lat: double>>>"


@pytest.mark.parametrize("broadcast_limit", [2_000_000, 0])
@pytest.mark.parametrize("cell", [5.0, 1.0, 50.0])
def test_made_up_shapes(spark, broadcast_limit, cell):
    shapes = spark.createDataFrame(SHAPES, SHAPES_DDL)
    points = spark.createDataFrame(POINTS, "txn_id bigint, lon double, lat double")
    got = resolve_countries(points, shapes, cell_degrees=cell, broadcast_limit=broadcast_limit).collect()
    assert len(got) == len(POINTS)
    assert {r.txn_id: r.country for r in got} == EXPECTED


@pytest.mark.parametrize(("dataset", "limit"), [("sf0.001", 0), ("odd", 2_000_000)])
def test_payment_countries_match_brute_force(spark, dataset, limit):
    folder = tables(dataset)
    shapes = spark.read.parquet(f"{folder}/country_shapes.parquet")
    shape_rows = _shape_rows(shapes)
    ledger = jobs.ledger_of(spark, folder)
    rows = {r.txn_id: r for r in ledger.select("txn_id", "lat", "lon").collect()}
    got = payment_countries(ledger, shapes, broadcast_limit=limit).collect()
    assert len(got) == len(rows)
    mismatches = [
        r.txn_id for r in got
        if r.country != brute_force_country(shape_rows, rows[r.txn_id].lon, rows[r.txn_id].lat)
    ]
    assert mismatches == []
    assert Counter(r.country for r in got)["N/A"] < len(got)


def test_country_totals_add_up(spark):
    folder = tables("sf0.001")
    ledger = jobs.ledger_of(spark, folder)
    shapes = spark.read.parquet(f"{folder}/country_shapes.parquet")
    totals = country_payment_totals(ledger, shapes).collect()
    assert sum(r.payments for r in totals) == ledger.count()
    per_country = Counter(r.country for r in payment_countries(ledger, shapes).collect())
    assert {r.country: r.payments for r in totals} == dict(per_country)


def test_busy_places_and_missing_coordinates_are_spread(spark):
    shapes = spark.createDataFrame(SHAPES, SHAPES_DDL)
    rows = [(i, 5.0, 5.0) if i % 2 else (i, None, None) for i in range(4000)] + [(4000 + i, x, y) for i, x, y in POINTS]
    points = spark.createDataFrame(rows, "txn_id bigint, lon double, lat double")
    cells = geo.shape_cells(shapes).groupBy("cell_lat", "cell_lon").agg(F.count("*").alias("_candidates"))
    keyed = points.withColumns({"cell_lat": F.floor(F.col("lat") / 5).cast("int"), "cell_lon": F.floor(F.col("lon") / 5).cast("int")})
    dealt, copies = geo._in_portions(keyed, cells, points.columns)
    key = ["cell_lat", "cell_lon", "_portion"]
    assert dealt.groupBy(*key).count().agg(F.max("count")).first()[0] < 60
    assert copies.count() == copies.select(*key).distinct().count()
    found = resolve_countries(points, shapes, broadcast_limit=0).collect()
    expected = {i: "Ucountry" if i % 2 else "N/A" for i in range(4000)} | {4000 + i: c for i, c in EXPECTED.items()}
    assert len(found) == len(rows) and {r.txn_id: r.country for r in found} == expected


def test_cells_inside_a_country_need_no_edges(spark):
    cells = geo.shape_cells(spark.createDataFrame([(1, "Wide", [_square(1, 1, 44, 44)])], SHAPES_DDL)).collect()
    covered = {(c.cell_lat, c.cell_lon) for c in cells if c.covered}
    assert covered == {(i, j) for i in range(1, 8) for j in range(1, 8)}
    assert all(c.edges is None for c in cells if c.covered) and len(cells) == 81
