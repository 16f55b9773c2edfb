"""Column expressions for raster geometry and distances.

All of these are built-in Spark expressions, so they stay inside whole-stage
codegen wherever they are used.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Diagonal moves cost this multiple of the entered cell's cost.
DIAGONAL = 1.414

# Mean Earth radius in metres used for great-circle lengths.
EARTH_RADIUS_M = 6371008.8


def _usable(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x)


def cell_index(coord: Column, origin: Column, step: Column) -> Column:
    """``floor((coord - origin) / step)`` as a long; null for null or NaN input.

    Floor, not round: a point anywhere inside a cell maps to that cell.
    """
    q = (coord - origin) / step
    return F.when(_usable(coord) & _usable(q), F.floor(q).cast("long"))


def cell_row(lat: Column, y0: Column, dy: Column) -> Column:
    return cell_index(lat, y0, dy)


def cell_col(lon: Column, x0: Column, dx: Column) -> Column:
    return cell_index(lon, x0, dx)


def in_raster(r: Column, c: Column, height: Column, width: Column) -> Column:
    """True when (r, c) lies inside a height x width raster; false for nulls."""
    return F.coalesce((r >= 0) & (r < height) & (c >= 0) & (c < width), F.lit(False))


def centre_lon(r: Column, c: Column, x0: Column, dx: Column, rx: Column) -> Column:
    return x0 + (c + 0.5) * dx + (r + 0.5) * rx


def centre_lat(r: Column, c: Column, y0: Column, ry: Column, dy: Column) -> Column:
    return y0 + (c + 0.5) * ry + (r + 0.5) * dy


def cell_distance(r1: Column, c1: Column, r2: Column, c2: Column, dx: Column) -> Column:
    """Straight-line distance between two cells, in the raster's units."""
    dr = (r2 - r1).cast("double")
    dc = (c2 - c1).cast("double")
    return F.sqrt(dr * dr + dc * dc) * dx


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in metres on a sphere of radius EARTH_RADIUS_M; null or NaN like its ends."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = F.radians(lat2 - lat1)
    dlmb = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return 2 * F.lit(EARTH_RADIUS_M) * F.asin(F.sqrt(F.when((a > 1) & ~F.isnan(a), 1.0).otherwise(a)))


def octile_bound(dr: Column, dc: Column, min_cost: Column) -> Column:
    """Lower bound on a route's cost from its cell offsets and the cheapest cell."""
    a, b = F.abs(dr).cast("double"), F.abs(dc).cast("double")
    return min_cost * (F.greatest(a, b) + (DIAGONAL - 1.0) * F.least(a, b))


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, or null when the denominator is null or zero."""
    return F.when(den.isNotNull() & (den != 0), num / den)


def round2(x: Column) -> Column:
    """Round half up to two decimals on the shortest decimal form (2.675 -> 2.68)."""
    return F.round(x, 2)
