"""Legs: hub, leg expansion, cell lookup, route requests and leg metrics."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terraroute.functions.geo import cell_col, cell_distance, cell_row, in_raster, round2, safe_ratio
from terraroute.functions.text import DEFAULT_DEPOT


@dataclass(frozen=True)
class Raster:
    """Georeference of one raster, read once from its meta row."""
    raster_id: str
    height: int
    width: int
    x0: float
    dx: float
    rx: float
    y0: float
    ry: float
    dy: float
    nodata: float

    def row(self, lat: Column) -> Column:
        return cell_row(lat, F.lit(self.y0), F.lit(self.dy))

    def col(self, lon: Column) -> Column:
        return cell_col(lon, F.lit(self.x0), F.lit(self.dx))

    def inside(self, r: Column, c: Column) -> Column:
        return in_raster(r, c, F.lit(self.height), F.lit(self.width))


def raster_of(meta: DataFrame, raster_id: str | None = None) -> Raster:
    """The meta row of ``raster_id`` (default: the smallest id)."""
    m = meta if raster_id is None else meta.where(F.col("raster_id") == raster_id)
    rows = m.orderBy("raster_id").limit(1).collect()
    if not rows:
        raise ValueError(f"no raster {raster_id!r} in the meta table")
    r = rows[0]
    return Raster(r["raster_id"], int(r["height"]), int(r["width"]), float(r["x0"]),
                  float(r["dx"]), float(r["rx"]), float(r["y0"]), float(r["ry"]),
                  float(r["dy"]), float(r["nodata"]))


@dataclass(frozen=True)
class Place:
    name: str | None
    lat: float
    lon: float

    def column(self) -> Column:
        return F.struct(F.lit(self.name).cast("string").alias("name"),
                        F.lit(self.lat).cast("double").alias("lat"),
                        F.lit(self.lon).cast("double").alias("lon"))


def hub_scan(depots: DataFrame, depot_id: str = DEFAULT_DEPOT) -> DataFrame:
    """The hub depot as one (name, lat, lon) row; fails when it is missing or
    has no coordinates."""
    hub = depots.where(F.col("depot_id") == depot_id).select("name", "lat", "lon")
    rows = hub.limit(2).collect()
    if not rows:
        raise ValueError(f"hub depot {depot_id!r} not found")
    if rows[0]["lat"] is None or rows[0]["lon"] is None:
        raise ValueError(f"hub depot {depot_id!r} has no coordinates")
    return hub


def hub_place(depots: DataFrame, depot_id: str = DEFAULT_DEPOT) -> Place:
    r = hub_scan(depots, depot_id).first()
    return Place(r["name"], float(r["lat"]), float(r["lon"]))


LEG_TYPES = {1: "leg1", 2: "leg2", 3: "leg3"}


def expand_legs(pairs: DataFrame, deliveries: DataFrame, hub: Place) -> DataFrame:
    """Three legs per paired delivery: 1 hub -> pickup, 2 pickup -> drop-off,
    3 drop-off -> hub. ``pairs`` carries order_id, drone_id and speed_mps;
    pass a NULL drone to route deliveries without a drone."""
    h = hub.column()
    d = pairs.join(deliveries.select("order_id", "pickup", "dropoff"), "order_id")
    legs = F.array(
        F.struct(F.lit(1).alias("leg_number"), h.alias("origin"), F.col("pickup").alias("dest")),
        F.struct(F.lit(2).alias("leg_number"), F.col("pickup").alias("origin"),
                 F.col("dropoff").alias("dest")),
        F.struct(F.lit(3).alias("leg_number"), F.col("dropoff").alias("origin"), h.alias("dest")))
    e = d.select("order_id", "drone_id", "speed_mps", F.inline(legs))
    return e.select(F.concat(F.col("order_id"), F.lit("-leg"), F.col("leg_number")).alias("route_id"),
                    "order_id", "drone_id", F.col("leg_number").cast("int").alias("leg_number"),
                    "origin", "dest", "speed_mps")


def leg_requests(legs: DataFrame, raster: Raster) -> DataFrame:
    """Route requests for legs: both ends mapped to cells by the floor rule."""
    return legs.select(
        "route_id", F.lit(raster.raster_id).alias("raster_id"),
        raster.row(F.col("origin.lat")).alias("start_r"),
        raster.col(F.col("origin.lon")).alias("start_c"),
        raster.row(F.col("dest.lat")).alias("goal_r"),
        raster.col(F.col("dest.lon")).alias("goal_c"))


def geo_to_cell(orders: DataFrame, raster: Raster) -> DataFrame:
    """Cells of each order's pickup and drop-off on one raster."""
    kinds = F.array(
        F.struct(F.lit("pickup").alias("kind"), F.col("pickup_lat").alias("lat"),
                 F.col("pickup_lon").alias("lon")),
        F.struct(F.lit("dropoff").alias("kind"), F.col("dropoff_lat").alias("lat"),
                 F.col("dropoff_lon").alias("lon")))
    p = orders.select("order_id", F.inline(kinds))
    r, c = raster.row(F.col("lat")), raster.col(F.col("lon"))
    return p.select("order_id", "kind", r.alias("r"), c.alias("c"),
                    raster.inside(r, c).alias("in_bounds"))


def leg_metrics(legs: DataFrame, routes: DataFrame, raster: Raster) -> DataFrame:
    """Straight-line distance between the end cells (in degrees, as the service
    logs it), duration = distance / speed (NULL without a usable speed) and
    path length, for legs whose route is ok."""
    ok = routes.where(F.col("status") == "ok")
    j = legs.join(ok.select("route_id", "start_r", "start_c", "goal_r", "goal_c", "cost",
                            "path_length"), "route_id")
    dist = cell_distance(F.col("start_r"), F.col("start_c"), F.col("goal_r"), F.col("goal_c"),
                         F.lit(raster.dx))
    return j.select("route_id", "order_id", "drone_id", "leg_number", "cost",
                    dist.alias("distance"),
                    safe_ratio(dist, F.col("speed_mps")).alias("duration"),
                    F.col("path_length").cast("int").alias("path_length"),
                    "origin", "dest", "speed_mps", "start_r", "start_c", "goal_r", "goal_c")


def leg_report(metrics: DataFrame) -> DataFrame:
    """Legs by place name with cost, distance and time rounded half up to two
    decimals."""
    return metrics.select("route_id", "drone_id", "leg_number",
                          F.col("origin.name").alias("origin"),
                          F.col("dest.name").alias("destination"),
                          round2(F.col("cost")).alias("path_cost"),
                          round2(F.col("distance")).alias("path_distance"),
                          round2(F.col("duration")).alias("estimated_time_sec"))


def route_stats(metrics: DataFrame) -> DataFrame:
    """Per routed leg: end cells, cost at two decimals and unsimplified length."""
    return metrics.select("route_id", F.col("start_r").cast("int").alias("start_r"),
                          F.col("start_c").cast("int").alias("start_c"),
                          F.col("goal_r").cast("int").alias("goal_r"),
                          F.col("goal_c").cast("int").alias("goal_c"),
                          round2(F.col("cost")).alias("total_cost"), "path_length")
