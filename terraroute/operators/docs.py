"""Saved path documents: scanning, geometry, simplification, checks, pricing.

A document holds one path as an array of [r, c] cells and the six-number
transform of its raster. Per-document work uses Spark's higher-order array
functions on the row itself, so it needs no shuffle and no window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terraroute.functions.geo import DIAGONAL, centre_lat, centre_lon


def _t(i: int) -> Column:
    """Element i (1-based) of the transform, NULL when absent."""
    return F.try_element_at(F.col("transform"), F.lit(i))


def path_scan(docs: DataFrame) -> DataFrame:
    """One row per cell: doc_path, seq from 0, r, c and x0, dx, y0, dy."""
    e = docs.select("doc_path", "transform", F.posexplode("path").alias("seq", "cell"))
    return e.select("doc_path", F.col("seq").cast("int").alias("seq"),
                    F.try_element_at("cell", F.lit(1)).alias("r"),
                    F.try_element_at("cell", F.lit(2)).alias("c"),
                    _t(1).alias("x0"), _t(2).alias("dx"), _t(4).alias("y0"), _t(6).alias("dy"))


def cell_to_geo(docs: DataFrame) -> DataFrame:
    """Centre coordinates of every path cell, from the document's transform."""
    e = docs.select("doc_path", "transform", F.posexplode("path").alias("seq", "cell"))
    r = F.try_element_at("cell", F.lit(1))
    c = F.try_element_at("cell", F.lit(2))
    lon = centre_lon(r, c, _t(1), _t(2), _t(3))
    lat = centre_lat(r, c, _t(4), _t(5), _t(6))
    return e.select("doc_path", F.col("seq").cast("int").alias("seq"), r.alias("r"), c.alias("c"),
                    lat.alias("lat"), lon.alias("lon"))


def point_bounds(docs: DataFrame, pad: float = 0.2) -> DataFrame:
    """Bounding box of each document's cell centres, widened by pad x span."""
    g = (cell_to_geo(docs.where(F.col("transform").isNotNull()))
         .where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
         .groupBy("doc_path")
         .agg(F.min("lat").alias("a"), F.max("lat").alias("b"),
              F.min("lon").alias("x"), F.max("lon").alias("y")))
    return g.select("doc_path",
                    (F.col("a") - pad * (F.col("b") - F.col("a"))).alias("min_lat"),
                    (F.col("b") + pad * (F.col("b") - F.col("a"))).alias("max_lat"),
                    (F.col("x") - pad * (F.col("y") - F.col("x"))).alias("min_lon"),
                    (F.col("y") + pad * (F.col("y") - F.col("x"))).alias("max_lon"))


def simplify_paths(docs: DataFrame) -> DataFrame:
    """Turning points of each path: both ends and every cell whose incoming
    step differs from its outgoing step (a repeated cell is a step of (0, 0)
    and so counts as a turn). seq keeps the original position."""
    p = F.col("path")
    n = F.size(p)

    def at(i, k):
        return F.try_element_at(F.try_element_at(p, i + 1), F.lit(k))

    def keep(i):
        step_in_r, step_in_c = at(i, 1) - at(i - 1, 1), at(i, 2) - at(i - 1, 2)
        step_out_r, step_out_c = at(i + 1, 1) - at(i, 1), at(i + 1, 2) - at(i, 2)
        same = step_in_r.eqNullSafe(step_out_r) & step_in_c.eqNullSafe(step_out_c)
        return F.when((i == 0) | (i == n - 1), F.lit(True)).otherwise(~same)

    idx = F.when(n > 0, F.sequence(F.lit(0), n - 1))
    kept = F.filter(idx, keep)
    e = docs.select("doc_path", "path", F.explode(kept).alias("seq"))
    cell = F.try_element_at(F.col("path"), F.col("seq") + 1)
    return e.select("doc_path", F.col("seq").cast("int").alias("seq"),
                    F.try_element_at(cell, F.lit(1)).alias("r"),
                    F.try_element_at(cell, F.lit(2)).alias("c"))


def _adjacent_steps_ok(p: Column) -> Column:
    n = F.size(p)
    steps = F.when(n > 1, F.sequence(F.lit(1), n - 1))

    def bad(i):
        a, b = F.try_element_at(p, i), F.try_element_at(p, i + 1)
        dr = F.abs(F.try_element_at(b, F.lit(1)) - F.try_element_at(a, F.lit(1)))
        dc = F.abs(F.try_element_at(b, F.lit(2)) - F.try_element_at(a, F.lit(2)))
        return F.coalesce(F.greatest(dr, dc) != 1, F.lit(True))

    return ~F.coalesce(F.exists(steps, bad), F.lit(False))


def validate_path_documents(docs: DataFrame) -> DataFrame:
    """Documents with the first failing check, NULL when the document is sound:
    'empty', 'no_transform', 'bad_cell', 'not_adjacent', 'revisit'."""
    p, t = F.col("path"), F.col("transform")
    no_transform = t.isNull() | (F.size(t) != 6) | F.exists(t, lambda x: x.isNull() | F.isnan(x))
    bad_cell = F.exists(p, lambda cell: cell.isNull() | (F.size(cell) != 2)
                        | F.exists(cell, lambda v: v.isNull()))
    revisit = F.size(F.array_distinct(p)) < F.size(p)
    reason = (F.when(p.isNull() | (F.size(p) == 0), "empty")
              .when(no_transform, "no_transform")
              .when(bad_cell, "bad_cell")
              .when(~_adjacent_steps_ok(p), "not_adjacent")
              .when(revisit, "revisit"))
    return docs.withColumn("reason", reason)


def price_saved_paths(docs: DataFrame, costs: DataFrame, meta: DataFrame) -> DataFrame:
    """Cost of each saved path on the current cost surface.

    The raster is the one whose x0, dx, y0, dy equal the transform's elements
    1, 2, 4 and 6. The cost sums the entered cells' costs (x 1.414 on
    diagonals) in path order; it is NULL for an empty path, a missing transform
    or raster, a cell off the raster, or a step that is not 8-adjacent.
    """
    m = meta.select("raster_id", "height", "width", F.col("x0").alias("_x0"),
                    F.col("dx").alias("_dx"), F.col("y0").alias("_y0"), F.col("dy").alias("_dy"))
    d = docs.select("doc_path", "path", _t(1).alias("_x0"), _t(2).alias("_dx"),
                    _t(4).alias("_y0"), _t(6).alias("_dy"))
    d = d.join(m, ["_x0", "_dx", "_y0", "_dy"], "left")
    ok = (F.col("raster_id").isNotNull() & (F.size("path") > 0) & _adjacent_steps_ok(F.col("path"))
          & F.forall("path", lambda cell: F.coalesce(
              (F.size(cell) == 2) & (F.try_element_at(cell, F.lit(1)) >= 0)
              & (F.try_element_at(cell, F.lit(1)) < F.col("height"))
              & (F.try_element_at(cell, F.lit(2)) >= 0)
              & (F.try_element_at(cell, F.lit(2)) < F.col("width")), F.lit(False))))
    d = d.withColumn("_ok", F.coalesce(ok, F.lit(False)))
    steps = (d.where(F.col("_ok"))
             .select("doc_path", "raster_id", "path", F.posexplode("path").alias("seq", "cell"))
             .where(F.col("seq") > 0))
    prev = F.try_element_at(F.col("path"), F.col("seq"))
    steps = steps.select(
        "doc_path", "raster_id", "seq",
        F.try_element_at("cell", F.lit(1)).alias("r"), F.try_element_at("cell", F.lit(2)).alias("c"),
        ((F.try_element_at("cell", F.lit(1)) != F.try_element_at(prev, F.lit(1)))
         & (F.try_element_at("cell", F.lit(2)) != F.try_element_at(prev, F.lit(2)))).alias("diag"))
    priced = steps.join(costs.select("raster_id", "r", "c", "cost"), ["raster_id", "r", "c"], "left")
    w = F.when(F.col("diag"), F.col("cost") * DIAGONAL).otherwise(F.col("cost"))
    per = (priced.select("doc_path", F.struct("seq", w.alias("w")).alias("s"))
           .groupBy("doc_path").agg(F.array_sort(F.collect_list("s")).alias("steps")))
    total = F.aggregate("steps", F.lit(0.0), lambda acc, s: acc + s["w"])
    per = per.select("doc_path", total.alias("cost"))
    out = d.select("doc_path", F.size("path").alias("cells"), "_ok").join(per, "doc_path", "left")
    return out.select("doc_path",
                      F.when(F.col("cells") >= 0, F.col("cells")).cast("int").alias("cells"),
                      F.when(F.col("_ok"), F.coalesce(F.col("cost"), F.lit(0.0))).alias("cost"))


def path_climb_profile(docs: DataFrame, elevations: DataFrame, meta: DataFrame) -> DataFrame:
    """Total climb, descent and highest ground of each path, in metres.

    The raster is matched by the transform, the smallest id if several do.
    Cells that are null, malformed, off the raster or without elevation are
    counted as unknown and skipped: differences run between known cells.
    """
    m = (meta.groupBy(F.col("x0").alias("_x0"), F.col("dx").alias("_dx"), F.col("y0").alias("_y0"), F.col("dy").alias("_dy"))
         .agg(F.min(F.struct("raster_id", "height", "width")).alias("m")))
    d = docs.select("doc_path", "path", _t(1).alias("_x0"), _t(2).alias("_dx"), _t(4).alias("_y0"), _t(6).alias("_dy"))
    at = lambda k: F.when(F.size("cell") == 2, F.try_element_at("cell", F.lit(k)))
    cells = (d.join(m, ["_x0", "_dx", "_y0", "_dy"]).select("doc_path", "m.*", F.posexplode("path").alias("seq", "cell"))
             .select("doc_path", "raster_id", "seq", "height", "width", at(1).alias("r"), at(2).alias("c"))
             .where("r >= 0 AND r < height AND c >= 0 AND c < width"))
    known = cells.join(elevations.where("value IS NOT NULL"), ["raster_id", "r", "c"])
    z = known.groupBy("doc_path").agg(F.array_sort(F.collect_list(F.struct("seq", "value"))).alias("z"))
    rises = F.transform("z", lambda x, k: F.when(k > 0, x["value"] - F.get("z", k - 1)["value"]).otherwise(0.0))
    z = z.select("doc_path", F.size("z").alias("known"), rises.alias("rises"),
                 F.array_max(F.transform("z", lambda x: x["value"])).alias("highest_m"))
    total = lambda sign: F.aggregate("rises", F.lit(0.0), lambda s, x: s + F.greatest(sign * x, F.lit(0.0)))
    size = F.greatest(F.coalesce(F.size("path"), F.lit(0)), F.lit(0))
    return docs.select("doc_path", size.cast("int").alias("cells")).join(z, "doc_path", "left").select(
        "doc_path", "cells", (F.col("cells") - F.coalesce("known", F.lit(0))).cast("int").alias("unknown"),
        total(1).alias("climb_m"), total(-1).alias("descent_m"), "highest_m")
