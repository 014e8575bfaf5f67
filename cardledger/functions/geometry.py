"""Point-in-polygon tests as Column expressions (even-odd rule).

Rings are ``ARRAY<STRUCT<lon DOUBLE, lat DOUBLE>>`` and closed (the last point
repeats the first).  A shape is ``ARRAY<ring>``: the first ring is its outer
boundary, any further ring a hole.  Edges are straight lines in degree
coordinates; a point exactly on an edge may fall either way.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _edge_crosses(a: Column, b: Column, x: Column, y: Column) -> Column:
    """True when a ray from (x, y) towards +lon crosses the edge a-b."""
    straddles = (a["lat"] > y) != (b["lat"] > y)
    # Only evaluated for edges that straddle y, so the divisor is never zero.
    x_at_y = (b["lon"] - a["lon"]) * (y - a["lat"]) / (b["lat"] - a["lat"]) + a["lon"]
    return F.when(straddles, x < x_at_y).otherwise(F.lit(False))


def ring_edges(rings: Column) -> Column:
    """Every ring as an array of its edges ``(a, b)``."""
    edges = lambda ring: F.zip_with(
        F.slice(ring, 1, F.size(ring) - 1), F.slice(ring, 2, F.size(ring) - 1), lambda a, b: F.struct(a.alias("a"), b.alias("b"))
    )
    return F.transform(rings, edges)


def _within(edges: Column, x: Column, y: Column) -> Column:
    return F.aggregate(edges, F.lit(False), lambda inside, e: inside != _edge_crosses(e["a"], e["b"], x, y))


def in_shape(edges: Column, x: Column, y: Column) -> Column:
    """Inside the outer ring and outside every hole; NULL coordinates -> false.

    ``edges`` comes from ``ring_edges``; edges that no ray from (x, y) towards +lon
    can cross may be missing.
    """
    holes = F.slice(edges, 2, F.greatest(F.size(edges) - 1, F.lit(1)))
    inside = _within(F.get(edges, 0), x, y) & ~F.exists(holes, lambda hole: _within(hole, x, y))
    return F.coalesce(inside, F.lit(False))


def ring_bounds(rings: Column) -> Column:
    """Bounding box of a shape's outer ring as a struct of four doubles."""
    outer = F.get(rings, 0)
    lons = F.transform(outer, lambda p: p["lon"])
    lats = F.transform(outer, lambda p: p["lat"])
    return F.struct(
        F.array_min(lons).alias("min_lon"),
        F.array_max(lons).alias("max_lon"),
        F.array_min(lats).alias("min_lat"),
        F.array_max(lats).alias("max_lat"),
    )
