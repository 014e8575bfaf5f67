"""The nearest of many places, for many other places at once.

Places are points on the unit sphere, held in nested cells of a cube around it.  Every
search starts with the coarsest cells and opens only those that may hold something nearer
than the nearest place seen so far.  So no search radius is assumed, nothing special
happens at the poles or the 180th meridian, and no place is compared with all others.
The first two levels have few cells, whatever the data, and are broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardledger.functions.sphere import distance_km
from cardledger.storage import new_work_path

#: Cells to a side of the cube, as powers of two; the finest are 800 m wide.
LEVELS = (2, 5, 8, 11, 14)
BROADCAST_LEVELS = 2
AXES = ("x", "y", "z")
#: Squared distances within this are taken as equal when cells are left out.
SLACK = 1e-15


def _on_sphere(places: DataFrame) -> DataFrame:
    lat, lon = F.radians("lat"), F.radians("lon")
    return places.withColumns({"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)})


def _cell(bits: int) -> Column:
    """The number of the cell that holds ``x, y, z``, with ``2 ** bits`` cells to a side."""
    along = lambda axis: F.least(F.floor((F.col(axis) + 1) * 2 ** (bits - 1)), F.lit(2**bits - 1)).cast("bigint")
    return along("x") * 4**bits + along("y") * 2**bits + along("z")


def _squared(differences: list[Column]) -> Column:
    return sum((d * d for d in differences[1:]), differences[0] * differences[0])


def _open_cells(searches: DataFrame, nodes: DataFrame, few: bool) -> DataFrame:
    """``searches`` one level further down: the cells inside theirs that may hold the nearest place."""
    inside = nodes.groupBy(F.col("parent").alias("cell")).agg(F.collect_list(F.struct("child", "box", "sample")).alias("inside"))
    outside = lambda box, a: F.greatest(box[f"low_{a}"] - F.col(a), F.col(a) - box[f"high_{a}"], F.lit(0.0))
    measured = F.transform("inside", lambda n: F.struct(
        n["child"].alias("cell"),
        _squared([outside(n["box"], a) for a in AXES]).alias("least"),
        _squared([n["sample"][a] - F.col(a) for a in AXES]).alias("most"),
    ))
    opened = searches.join(F.broadcast(inside) if few else inside, "cell").select("lat", "lon", *AXES, measured.alias("inside"))
    opened = opened.withColumn("most", F.array_min(F.transform("inside", lambda n: n["most"])))
    near = F.filter("inside", lambda n: n["least"] <= F.col("most") + SLACK)
    opened = opened.select("lat", "lon", *AXES, "most", F.explode(near).alias("n"))
    reached = F.min("most").over(Window.partitionBy("lat", "lon"))
    opened = opened.withColumn("reached", reached).filter(F.col("n.least") <= F.col("reached") + SLACK)
    return opened.select("lat", "lon", *AXES, "n.cell")


def nearest_places(wanted: DataFrame, places: DataFrame, label: str) -> DataFrame:
    """``(lat, lon, label, distance_km)``: for each row of ``wanted`` the nearest of ``places``.

    Both have ``lat`` and ``lon`` in degrees, not NULL and each pair once; ``places`` has
    the column ``label`` besides.  Without any places there are no rows.
    """
    spark, path = places.sparkSession, new_work_path(places.sparkSession, "places")
    _on_sphere(places.select("lat", "lon", label)).withColumn("cell", _cell(LEVELS[-1])).write.parquet(f"{path}/places")
    held = spark.read.parquet(f"{path}/places")
    bounds = [f(a).alias(f"{name}_{a}") for a in AXES for name, f in (("low", F.min), ("high", F.max))]
    held.groupBy("cell").agg(*bounds, F.min(F.struct(*AXES)).alias("sample")).write.parquet(f"{path}/cells")
    finest = spark.read.parquet(f"{path}/cells").select("*", "sample.*")

    # One cell holds everything at first. It is computed, as a join on constants would be a nested loop.
    searches = _on_sphere(wanted.select("lat", "lon")).withColumn("cell", _cell(0))
    for depth, bits in enumerate(LEVELS):
        parent = _cell(LEVELS[depth - 1] if depth else 0)
        merged = [f(f"{name}_{a}").alias(f"{name}_{a}") for a in AXES for name, f in (("low", F.min), ("high", F.max))]
        nodes = finest.groupBy(parent.alias("parent"), _cell(bits).alias("child")).agg(*merged, F.min("sample").alias("sample"))
        nodes = nodes.select("parent", "child", F.struct(*(f"{n}_{a}" for a in AXES for n in ("low", "high"))).alias("box"), "sample")
        searches = _open_cells(searches, nodes, depth < BROADCAST_LEVELS)

    found = held.select("cell", F.struct(*AXES, "lat", "lon", label).alias("place"))
    apart = _squared([F.col(f"place.{a}") - F.col(a) for a in AXES])
    nearest = searches.join(found, "cell").groupBy("lat", "lon").agg(F.min(F.struct(apart.alias("apart"), "place")).alias("nearest"))
    place = F.col("nearest.place")
    return nearest.select("lat", "lon", place[label].alias(label), distance_km(F.col("lat"), F.col("lon"), place["lat"], place["lon"]).alias("distance_km"))


def missing_cities(ledger: DataFrame) -> DataFrame:
    """``(txn_id, city, distance_km)``: payments without a city, and the city of the nearest payment that has one.

    A city of nothing but spaces is none; the city found is given without spaces around it.
    Both are NULL where the payment has no coordinates or no payment has a city.
    """
    city = F.trim("city")
    placed = F.col("lat").isNotNull() & F.col("lon").isNotNull()
    lacking = ledger.filter(F.coalesce(city == "", F.lit(True))).select("txn_id", "lat", "lon")
    known = ledger.filter((city != "") & placed).groupBy("lat", "lon").agg(F.min(city).alias("city"))
    wanted = lacking.filter(placed)
    found = wanted.join(nearest_places(wanted.select("lat", "lon").distinct(), known, "city"), ["lat", "lon"], "left")
    nowhere = lacking.filter(~placed).select("txn_id", F.lit(None).cast("string").alias("city"), F.lit(None).cast("double").alias("distance_km"))
    return found.select("txn_id", "city", "distance_km").unionByName(nowhere)
