"""Resolving payment coordinates to countries from country outlines.

A spatial join without a cross product: the outlines are cut into grid cells of
``cell_degrees``, and every payment equi-joins on its own cell.  A cell lists the
countries that may hold its points.  Where a country covers the whole cell, no outline
needs to be tested; elsewhere the cell holds just those edges that decide for its
points, by the even-odd rule (holes excluded).  When several countries contain a point
the alphabetically smallest wins, so each payment keeps exactly one row.

The cell table grows with the outlines, never with the payments.  Its size is
measured first: within ``broadcast_limit`` edges it is broadcast and the payments are
not shuffled at all.  Above it both sides are shuffled by cell.  A busy place may then
hold most payments, so cells with many of them are dealt out in portions, each with its
own copy of the cell, and payments without coordinates are spread evenly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardledger.functions.geometry import in_shape, ring_bounds, ring_edges
from cardledger.schema import DEFAULT_LABEL, MONEY_SUM

DEFAULT_CELL_DEGREES = 5.0
DEFAULT_BROADCAST_EDGES = 2_000_000
#: A cell with more than this share of all points is dealt out in portions of that share.
PORTIONS = 200


def _cell(value: Column, cell_degrees: float) -> Column:
    return F.floor(value / F.lit(cell_degrees)).cast("int")


def shape_cells(shapes: DataFrame, cell_degrees: float = DEFAULT_CELL_DEGREES) -> DataFrame:
    """``(cell_lat, cell_lon, country, covered, edges)``: one row per shape and cell it may reach into.

    ``covered`` says that the whole cell lies in the shape; ``edges`` is NULL then.
    """
    span = lambda low, high: F.explode(F.sequence(_cell(F.col(low), cell_degrees), _cell(F.col(high), cell_degrees)))
    cells = (
        shapes.select("country", ring_edges(F.col("rings")).alias("edges"), ring_bounds(F.col("rings")).alias("b"))
        .select("country", "edges", "b.*")
        .withColumn("cell_lat", span("min_lat", "max_lat"))
        .withColumn("cell_lon", span("min_lon", "max_lon"))
    )
    south, west = F.col("cell_lat") * F.lit(cell_degrees), F.col("cell_lon") * F.lit(cell_degrees)
    north, east = south + F.lit(cell_degrees), west + F.lit(cell_degrees)
    # A ray towards +lon from inside the cell meets only edges at its latitudes, not west of it.
    ahead = lambda e: (
        (F.greatest(e["a"]["lat"], e["b"]["lat"]) >= south) & (F.least(e["a"]["lat"], e["b"]["lat"]) <= north)
        & (F.greatest(e["a"]["lon"], e["b"]["lon"]) >= west)
    )
    inside = lambda e: F.least(e["a"]["lon"], e["b"]["lon"]) <= east
    cells = cells.withColumn("edges", F.transform("edges", lambda ring: F.filter(ring, ahead)))
    crossed = F.exists("edges", lambda ring: F.exists(ring, inside))
    centre = in_shape(F.col("edges"), (west + east) / 2, (south + north) / 2)
    return (
        cells.withColumn("covered", ~crossed & centre)
        .filter(crossed | F.col("covered"))
        .select("cell_lat", "cell_lon", "country", "covered", F.when(~F.col("covered"), F.col("edges")).alias("edges"))
    )


def resolve_countries(
    points: DataFrame,
    shapes: DataFrame,
    *,
    lat: str = "lat",
    lon: str = "lon",
    country_col: str = "country",
    cell_degrees: float = DEFAULT_CELL_DEGREES,
    broadcast_limit: int = DEFAULT_BROADCAST_EDGES,
) -> DataFrame:
    """``points`` with ``country_col`` added ('N/A' when no shape contains it)."""
    cells = shape_cells(shapes, cell_degrees)
    edges = F.coalesce(F.aggregate("edges", F.lit(0).cast("bigint"), lambda n, ring: n + F.size(ring)), F.lit(0))
    size = cells.agg(F.sum(edges + 1)).first()[0] or 0
    keys = ["cell_lat", "cell_lon"]
    per_cell = cells.groupBy(*keys).agg(F.collect_list(F.struct("country", "covered", "edges")).alias("_candidates"))
    x, y = F.col(lon), F.col(lat)
    keyed = points.withColumns({"cell_lat": _cell(y, cell_degrees), "cell_lon": _cell(x, cell_degrees)})
    if size <= broadcast_limit:
        joined = keyed.join(F.broadcast(per_cell), keys, "left")
    else:
        keyed, per_cell = _in_portions(keyed, per_cell, points.columns)
        joined = keyed.join(per_cell, [*keys, "_portion"], "left").drop("_portion")
    containing = F.filter("_candidates", lambda c: c["covered"] | in_shape(c["edges"], x, y))
    country = F.when(x.isNotNull() & y.isNotNull(), F.array_min(F.transform(containing, lambda c: c["country"])))
    # From a generator, through which no filter is pushed: the outlines are tested once per point.
    found = F.explode(F.array(F.coalesce(country, F.lit(DEFAULT_LABEL))))
    return joined.withColumn(country_col, found).drop(*keys, "_candidates")


def _in_portions(keyed: DataFrame, per_cell: DataFrame, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """Both sides with ``_portion``, so that no cell brings more than a small share of the points to one task."""
    keys = ["cell_lat", "cell_lon"]
    counts = keyed.filter(F.col("cell_lat").isNotNull() & F.col("cell_lon").isNotNull()).groupBy(*keys).count()
    share = max(1, (counts.agg(F.sum("count")).first()[0] or 0) // PORTIONS)
    # At most PORTIONS cells hold more than one share.
    busy = F.broadcast(counts.filter(F.col("count") > share).select(*keys, F.ceil(F.col("count") / share).cast("int").alias("_portions")))
    spread = F.xxhash64(*columns)
    portions = F.coalesce("_portions", F.when(F.col("cell_lat").isNull() | F.col("cell_lon").isNull(), PORTIONS), F.lit(1))
    keyed = keyed.join(busy, keys, "left").withColumn("_portion", F.pmod(spread, portions).cast("int"))
    # Cells at no latitude: they meet no outline, and their numbers spread the points.
    nowhere = F.lit(-1_000_000) - F.col("_portion")
    keyed = keyed.withColumn("cell_lat", F.when(F.col("cell_lat").isNotNull() & F.col("cell_lon").isNotNull(), F.col("cell_lat")).otherwise(nowhere))
    keyed = keyed.withColumn("cell_lon", F.coalesce("cell_lon", F.lit(0))).drop("_portions")
    copies = F.explode(F.sequence(F.lit(0), F.coalesce("_portions", F.lit(1)) - 1))
    return keyed, per_cell.join(busy, keys, "left").withColumn("_portion", copies).drop("_portions")


def payment_countries(ledger: DataFrame, shapes: DataFrame, **kwargs) -> DataFrame:
    """``(txn_id, lat, lon, city, country)`` for every ledger row."""
    points = ledger.select("txn_id", "lat", "lon", "city")
    return resolve_countries(points, shapes, **kwargs).select("txn_id", "lat", "lon", "city", "country")


def write_payment_countries(ledger: DataFrame, shapes: DataFrame, path: str, **kwargs) -> None:
    """Write the geolocations with their resolved country as a Parquet table."""
    payment_countries(ledger, shapes, **kwargs).write.mode("errorifexists").parquet(path)


def country_payment_totals(ledger: DataFrame, shapes: DataFrame, **kwargs) -> DataFrame:
    """``(country, payments, total_amount)`` per resolved country, 'N/A' included."""
    points = ledger.select("lat", "lon", "amount")
    return (
        resolve_countries(points, shapes, **kwargs)
        .groupBy("country")
        .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").cast(MONEY_SUM).alias("total_amount"))
    )


def spending_abroad(ledger: DataFrame, shapes: DataFrame, **kwargs) -> DataFrame:
    """Each account's home country, and its payments and spending in other countries.

    Home is where most of the account's payments are, the alphabetically first of
    equals; NULL where no payment lies in a country.
    """
    points = ledger.filter(F.col("account").isNotNull()).select("account", "lat", "lon", "amount")
    per_country = (
        resolve_countries(points, shapes, **kwargs)
        .groupBy("account", "country")
        .agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY_SUM).alias("total"))
    )
    placed = F.col("country") != F.lit(DEFAULT_LABEL)
    most = F.struct((-F.col("n")).alias("less"), "country", "n", "total")
    accounts = per_country.groupBy("account").agg(
        F.min(F.when(placed, most)).alias("home"),
        F.sum("n").alias("payments"),
        F.coalesce(F.sum(F.when(placed, F.col("n"))), F.lit(0)).alias("placed"),
        F.sum(F.when(placed, F.col("total"))).alias("placed_amount"),
    )
    nothing = F.lit(0)
    return accounts.select(
        "account",
        F.col("home.country").alias("home_country"),
        "payments",
        (F.col("payments") - F.col("placed")).alias("unplaced_payments"),
        (F.col("placed") - F.coalesce("home.n", nothing)).alias("abroad_payments"),
        F.coalesce(F.col("placed_amount") - F.col("home.total"), nothing).cast(MONEY_SUM).alias("abroad_amount"),
    )
