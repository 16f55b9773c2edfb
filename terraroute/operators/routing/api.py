"""Routing operators over tables of requests.

A request is (route_id, raster_id, start_r, start_c, goal_r, goal_c). Each is
answered by one search shared with every request that has the same start (a
forward search) or the same goal (a reverse search on the reversed moves).
The side with fewer distinct cells is searched: legs from the hub share one
forward search, legs back to the hub share one reverse search, and a store's
legs share the store's forward search.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terraroute.functions.geo import in_raster
from terraroute.operators import terrain
from terraroute.operators.routing import engine as E

ROUTE_COLS = ["route_id", "raster_id", "start_r", "start_c", "goal_r", "goal_c"]


@dataclass
class Surface:
    """A cost surface packed for routing."""
    tiles: DataFrame
    passable: DataFrame
    meta: DataFrame
    tile: int
    least_cost: float    # of any passable cell; 0 when there is none
    one_tile: bool       # whether every raster fits into one tile

    def search(self, searches: DataFrame, goals: DataFrame) -> DataFrame:
        """The state of searches for given goals. Within one tile no search needs another tile's results."""
        if self.one_tile:
            return E.unspread_searches(searches, self.tile)
        return E.run_searches(self.tiles, searches, self.tile, goals=goals, least_cost=self.least_cost)


def prepare_surface(costs: DataFrame, cells: DataFrame, meta: DataFrame,
                    blocked=terrain.default_blocked, tile: int = E.DEFAULT_TILE) -> Surface:
    """Pack costs into tiles once; they are reused by every round and query.

    The passable cells are materialised too, since every request table is
    checked against them. Costs that are not positive would allow cycles of
    falling cost, so they are rejected. Tiles are at most ``tile`` cells wide
    and cut the widest raster evenly.
    """
    passable = E._checkpoint(terrain.passable_cells(costs, cells, blocked))
    least = passable.agg(F.min("cost")).first()[0]
    if least is not None and least <= 0:
        raise ValueError("routing needs positive costs for every passable cell")
    grid = E.surface_grid(costs, passable)
    widest = meta.agg(F.max(F.greatest("height", "width"))).first()[0] or 1
    one_tile = widest <= tile
    tile = math.ceil(widest / math.ceil(widest / tile))
    tiles = E._checkpoint(E.build_tiles(grid, meta, tile))
    return Surface(tiles=tiles, passable=passable, meta=meta, tile=tile, least_cost=least or 0.0,
                   one_tile=one_tile)


def classify(requests: DataFrame, surface: Surface) -> DataFrame:
    """Add a ``status`` column before routing: 'out_of_bounds' when an end is
    missing or off its raster, 'blocked_goal' when the goal cannot be entered,
    NULL when the request can be routed. The start is never tested."""
    m = surface.meta.select("raster_id", "height", "width")
    goals = surface.passable.select("raster_id", F.col("r").alias("goal_r"),
                                    F.col("c").alias("goal_c"), F.lit(True).alias("goal_ok"))
    q = requests.join(m, "raster_id", "left")
    inside = (in_raster(F.col("start_r"), F.col("start_c"), F.col("height"), F.col("width"))
              & in_raster(F.col("goal_r"), F.col("goal_c"), F.col("height"), F.col("width")))
    q = q.withColumn("inside", inside).drop("height", "width")
    q = q.join(goals, ["raster_id", "goal_r", "goal_c"], "left")
    status = (F.when(~F.col("inside"), F.lit("out_of_bounds"))
              .when(F.col("goal_ok").isNull(), F.lit("blocked_goal")))
    return q.withColumn("status", status).drop("inside", "goal_ok")


def _plan_pairs(routable: DataFrame) -> DataFrame:
    """Distinct (raster, start, goal) pairs with the direction to search them."""
    pairs = routable.select("raster_id", "start_r", "start_c", "goal_r", "goal_c").distinct()
    outdeg = pairs.groupBy("raster_id", "start_r", "start_c").agg(F.count(F.lit(1)).alias("n_out"))
    indeg = pairs.groupBy("raster_id", "goal_r", "goal_c").agg(F.count(F.lit(1)).alias("n_in"))
    p = (pairs.join(outdeg, ["raster_id", "start_r", "start_c"])
         .join(indeg, ["raster_id", "goal_r", "goal_c"]))
    fwd = F.col("n_out") >= F.col("n_in")
    return p.select(
        "raster_id", "start_r", "start_c", "goal_r", "goal_c",
        F.when(fwd, E.FORWARD).otherwise(E.REVERSE).alias("dir"),
        F.when(fwd, F.col("start_r")).otherwise(F.col("goal_r")).cast("int").alias("src_r"),
        F.when(fwd, F.col("start_c")).otherwise(F.col("goal_c")).cast("int").alias("src_c"),
        F.when(fwd, F.col("goal_r")).otherwise(F.col("start_r")).cast("int").alias("r"),
        F.when(fwd, F.col("goal_c")).otherwise(F.col("start_c")).cast("int").alias("c"),
    )


def _search(routable: DataFrame, surface: Surface, bucket_size: int, with_links: bool = False):
    """The searches' state, or their links if asked for, and each pair with its least cost."""
    pairs = E._checkpoint(_plan_pairs(routable))
    searches = E._checkpoint(E.assign_buckets(pairs, bucket_size))
    located = pairs.join(searches.drop("n"), ["raster_id", "dir", "src_r", "src_c"])
    state = surface.search(searches, located)
    dist, links = E.lookup(state, surface.tiles, located, surface.tile, with_links)
    pair_cost = located.join(dist, ["raster_id", "dir", "bucket", "slot", "r", "c"], "left")
    return links if with_links else state, pair_cost


def route_requests(requests: DataFrame, surface: Surface, with_paths: bool = False,
                   bucket_size: int = E.DEFAULT_BUCKET,
                   walks_per_group: int = E.DEFAULT_WALKS_PER_GROUP):
    """Least-cost routes for a table of requests.

    Returns ``routes`` with ROUTE_COLS plus cost, status ('ok',
    'out_of_bounds', 'blocked_goal', 'no_path') and, when ``with_paths``,
    path_length; and ``points`` (route_id, seq, r, c) or None. Costs are sums
    of entered-cell weights; a start equal to its goal costs 0 with one cell.
    """
    q = E._checkpoint(classify(requests.select(*ROUTE_COLS), surface))
    routable = q.where(F.col("status").isNull())
    links, pair_cost = _search(routable, surface, bucket_size, with_paths)
    pair_cost = E._checkpoint(pair_cost)
    keys = ["raster_id", "start_r", "start_c", "goal_r", "goal_c"]
    pc = pair_cost.select(*keys, "dir", "bucket", "slot", "r", "c", "dist")
    routes = q.join(pc, keys, "left")
    status = F.coalesce(F.col("status"),
                        F.when(F.col("dist").isNull(), F.lit("no_path")).otherwise(F.lit("ok")))
    routes = routes.withColumn("status", status).withColumn(
        "cost", F.when(F.col("status") == "ok", F.col("dist")))
    if not with_paths:
        return routes.select(*ROUTE_COLS, "cost", "status"), None
    reached = pc.where(F.col("dist").isNotNull()).withColumn(
        "wid", F.concat_ws(":", "raster_id", "start_r", "start_c", "goal_r", "goal_c"))
    pieces, ends = E.walk_paths(links, reached.select(
        "wid", "raster_id", "dir", "bucket", "slot", "r", "c"), surface.tile,
        walks_per_group=walks_per_group)
    ends = E._checkpoint(ends.join(reached.select("wid", "dir", *keys), "wid"))
    routes = routes.drop("dir").join(ends.select(*keys, "wid", "dir", "length"), keys, "left").withColumn(
        "path_length", F.when(F.col("status") == "ok", F.col("length")).cast("int"))
    ok = routes.where(F.col("status") == "ok").select("route_id", "wid", "dir", "length")
    forward = F.col("dir") == E.FORWARD
    points = E.piece_cells(pieces.join(ok, "wid", "left").select(
        "route_id", F.when(forward, F.col("length") - 1 - F.col("k")).otherwise(F.col("k")).alias("seq"),
        F.when(forward, -1).otherwise(1).alias("step"), "r", "c", "moves"))
    return routes.select(*ROUTE_COLS, "cost", "status", "path_length"), points


def costs_at(sources: DataFrame, cells: DataFrame, surface: Surface,
             bucket_size: int = E.DEFAULT_BUCKET) -> DataFrame:
    """``cells`` (raster_id, r, c and more) once per source of their raster, with
    source_id and ``dist``, the least cost from that source or null.

    Reads single cells from the searches' state instead of their whole fields.
    """
    src = sources.select("source_id", "raster_id", F.col("r").cast("int").alias("src_r"),
                         F.col("c").cast("int").alias("src_c"), F.lit(E.FORWARD).alias("dir"))
    searches = E._checkpoint(E.assign_buckets(src, bucket_size))
    keys = ["raster_id", "dir", "bucket", "slot", "r", "c"]
    points = cells.withColumn("r", F.col("r").cast("int")).withColumn("c", F.col("c").cast("int"))
    wanted = E._checkpoint(src.join(searches, ["raster_id", "dir", "src_r", "src_c"]).join(points, "raster_id"))
    searches = searches.join(wanted.select("raster_id", "dir", "bucket", "slot").distinct(), ["raster_id", "dir", "bucket", "slot"], "left_semi")
    state = surface.search(searches, wanted)
    dist, _ = E.lookup(state, surface.tiles, wanted.select(*keys).distinct(), surface.tile)
    return wanted.join(dist, keys, "left")


def cost_distance(sources: DataFrame, surface: Surface, max_dist: float | None = None,
                  bucket_size: int = E.DEFAULT_BUCKET, reverse: bool = False) -> DataFrame:
    """Least accumulated cost from each source to every reachable cell, or back with ``reverse``.

    ``sources``: (source_id, raster_id, r, c) inside their raster. Returns
    (source_id, raster_id, r, c, dist, pred_r, pred_c); the predecessor is the
    smallest (r, c) neighbour on a least-cost path, NULL at the source. With
    ``max_dist`` only cells within that budget are returned.
    """
    src = sources.select("source_id", "raster_id", F.col("r").cast("int").alias("src_r"),
                         F.col("c").cast("int").alias("src_c"), F.lit(E.REVERSE if reverse else E.FORWARD).alias("dir"))
    searches = E._checkpoint(E.assign_buckets(src, bucket_size))
    state = E.run_searches(surface.tiles, searches, surface.tile, max_dist=max_dist)
    field = E.distance_field(state, surface.tiles, surface.tile)
    ids = src.join(searches, ["raster_id", "dir", "src_r", "src_c"]).select(
        "source_id", "raster_id", "dir", "bucket", "slot")
    out = field.join(ids, ["raster_id", "dir", "bucket", "slot"])
    if max_dist is not None:
        out = out.where(F.col("dist") <= max_dist)
    return out.select("source_id", "raster_id", "r", "c", "dist",
                      F.col("link_r").alias("pred_r"), F.col("link_c").alias("pred_c"))
