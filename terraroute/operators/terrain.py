"""Terrain operators: nodata masking, Sobel slope, cost surface and profiles.

Cell tables are long-form: one row per (raster_id, r, c). The 3x3 stencil is
computed without a self-join: every present cell sends its value to the (at
most nine) cells whose clamped stencil reads it, and a grouped sum adds them.
Because the input is hash-partitioned on (raster_id, band of ROW_BAND rows),
most of a cell's targets sit in its own partition and the partial aggregate
collapses them before the shuffle; a large raster still spreads over many
bands, and no sampling pass is needed as with a range partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terraroute.functions.geo import cell_col, cell_row, in_raster
from terraroute.functions.sizing import broadcast_if_bounded

KEY = ["raster_id", "r", "c"]

# Rows per band when cells are grouped for the stencil; only the first and
# last row of a band send values to another band.
ROW_BAND = 32


def default_blocked(cost: Column) -> Column:
    """Cells with a cost of 100 or more cannot be entered."""
    return cost >= 100


def level_blocked(cost: Column) -> Column:
    """Cells with a cost of exactly 1, level or unknown ground, cannot be entered."""
    return cost == 1


def distinct_cells(cells: DataFrame) -> DataFrame:
    """One row per (raster_id, r, c); repeated cells are identical copies."""
    return cells.dropDuplicates(KEY)


def raster_scan(cells: DataFrame, meta: DataFrame) -> DataFrame:
    """Distinct cells with their georeference; values widened to double.

    Cells of rasters without a meta row are dropped. NaN and nodata values are
    kept as stored.
    """
    m = meta.select("raster_id", "height", "width", "x0", "dx", "y0", "dy", "nodata")
    return (distinct_cells(cells)
            .join(m, "raster_id")
            .select("raster_id", "r", "c", F.col("value").cast("double").alias("value"),
                    "height", "width", "x0", "dx", "y0", "dy", "nodata"))


def mask_nodata(cells: DataFrame, meta: DataFrame) -> DataFrame:
    """Distinct cells with nodata and NaN values turned into NULL."""
    m = meta.select("raster_id", "nodata")
    v = F.col("value").cast("double")
    masked = F.when(F.isnan(v) | (v == F.col("nodata")), F.lit(None).cast("double")).otherwise(v)
    return (distinct_cells(cells).join(m, "raster_id", "left")
            .select("raster_id", "r", "c", masked.alias("value")))


# Side, in degrees, of the coarse lat/lon squares that pair points with the
# rasters that may contain them.
COARSE_DEG = 1.0


def _square(x: Column) -> Column:
    return F.when(x.isNotNull() & ~F.isnan(x), F.floor(x / COARSE_DEG).cast("long"))


def raster_footprints(meta: DataFrame) -> DataFrame:
    """Each raster's georeference once per coarse square its extent touches.

    The extent is widened by one cell on every side, so a point that the floor
    rule places inside the raster always falls in one of its squares. The row
    count depends on the rasters' areas only, never on the points.
    """
    south = F.least(F.col("y0"), F.col("y0") + F.col("height") * F.col("dy")) - F.abs("dy")
    north = F.greatest(F.col("y0"), F.col("y0") + F.col("height") * F.col("dy")) + F.abs("dy")
    west = F.least(F.col("x0"), F.col("x0") + F.col("width") * F.col("dx")) - F.abs("dx")
    east = F.greatest(F.col("x0"), F.col("x0") + F.col("width") * F.col("dx")) + F.abs("dx")
    m = meta.select("raster_id", "height", "width", "x0", "dx", "y0", "dy",
                    F.explode(F.sequence(_square(south), _square(north))).alias("_sy"),
                    west.alias("_west"), east.alias("_east"))
    return m.select("raster_id", "height", "width", "x0", "dx", "y0", "dy", "_sy",
                    F.explode(F.sequence(_square(F.col("_west")), _square(F.col("_east")))).alias("_sx"))


def locate_points(points: DataFrame, lat: str, lon: str, meta: DataFrame) -> DataFrame:
    """Pair each point with every raster containing it, adding raster_id, r, c.

    An equi-join on the coarse square replaces a point-against-every-raster
    test: Spark broadcasts the footprints when they are small by its own size
    check and otherwise shuffles both sides on the square, where adaptive
    execution splits a crowded square. The exact floor rule then decides.
    Points in no raster are dropped; null and NaN coordinates match nothing.
    """
    fp = raster_footprints(meta)
    keyed = points.withColumn("_sy", _square(F.col(lat))).withColumn("_sx", _square(F.col(lon)))
    j = keyed.join(fp, ["_sy", "_sx"])
    r = cell_row(F.col(lat), F.col("y0"), F.col("dy"))
    c = cell_col(F.col(lon), F.col("x0"), F.col("dx"))
    j = j.withColumn("r", r).withColumn("c", c)
    return (j.where(in_raster(F.col("r"), F.col("c"), F.col("height"), F.col("width")))
            .drop("_sy", "_sx", "height", "width", "x0", "dx", "y0", "dy"))


def locate_legs(legs: DataFrame, keep: list[str], meta: DataFrame) -> DataFrame:
    """Start and goal cells of the logged legs that have both ends on one raster.

    Returns flight_id, the columns in ``keep``, raster_id, start_r, start_c,
    goal_r and goal_c. Where rasters overlap the one with the smallest id counts.
    """
    own = ["flight_id", *keep]
    start = locate_points(legs.select(*own, "start_lat", "start_lon", "end_lat", "end_lon"),
                          "start_lat", "start_lon", meta).select(
        *own, "end_lat", "end_lon", F.col("raster_id").alias("from_raster"),
        F.col("r").alias("start_r"), F.col("c").alias("start_c"))
    both = locate_points(start, "end_lat", "end_lon", meta).where("raster_id = from_raster")
    return both.groupBy(*own).agg(
        F.min(F.struct("raster_id", "start_r", "start_c", F.col("r").alias("goal_r"), F.col("c").alias("goal_c")))
        .alias("at")).select(*own, "at.*")


def raster_grid(meta: DataFrame) -> DataFrame:
    """Every (raster_id, r, c) inside each raster.

    Rows are exploded first and redistributed before the columns are exploded,
    so no single task generates a whole raster.
    """
    rows = meta.select("raster_id", "width",
                       F.explode(F.sequence(F.lit(0), F.col("height") - 1)).alias("r"))
    rows = rows.repartition("raster_id", "r")
    return rows.select("raster_id", "r",
                       F.explode(F.sequence(F.lit(0), F.col("width") - 1)).alias("c"))


def _axis_pairs(pos: Column, size: Column, prefix: str) -> Column:
    """(target offset, stencil offset) pairs of one axis for a cell at ``pos``.

    A target t = pos + d reads pos at stencil offset k when clamping t + k to
    the raster gives pos. Interior cells have exactly three pairs.
    """
    pairs = F.array(*[F.struct(F.lit(d).alias("d"), F.lit(k).alias("k"))
                      for d in (-1, 0, 1) for k in (-1, 0, 1)])

    def keep(p):
        t = pos + p["d"]
        return (t >= 0) & (t < size) & (F.least(F.greatest(t + p["k"], F.lit(0)), size - 1) == pos)

    return F.filter(pairs, keep).alias(prefix)


def _gradients(cells: DataFrame, meta: DataFrame) -> DataFrame:
    """(KEY, gx, gy) of every cell that at least one stored cell is next to."""
    m = meta.select("raster_id", "height", "width")
    z = (mask_nodata(cells, meta).join(m, "raster_id")
         .where((F.col("r") >= 0) & (F.col("r") < F.col("height"))
                & (F.col("c") >= 0) & (F.col("c") < F.col("width")))
         .repartition("raster_id", F.floor(F.col("r") / ROW_BAND)))
    emitted = (z.select("raster_id", "value",
                        _axis_pairs(F.col("r"), F.col("height"), "rp"),
                        F.col("r"), F.col("c"),
                        _axis_pairs(F.col("c"), F.col("width"), "cp"))
               .select("raster_id", "value", "r", "c", "cp", F.explode("rp").alias("p"))
               .select("raster_id", "value", "r", "c", "p", F.explode("cp").alias("q")))
    i, j = F.col("p.k"), F.col("q.k")
    contrib = emitted.select(
        "raster_id",
        (F.col("r") + F.col("p.d")).alias("r"),
        (F.col("c") + F.col("q.d")).alias("c"),
        (F.col("value") * j * (2 - F.abs(i))).alias("wx"),
        (F.col("value") * i * (2 - F.abs(j))).alias("wy"),
    )
    sums = contrib.groupBy(*KEY).agg(F.sum("wx").alias("sx"), F.sum("wy").alias("sy"),
                                     F.count("wx").alias("n"))
    full = F.col("n") == 9
    return sums.select(*KEY, F.when(full, F.col("sx")).alias("gx"),
                       F.when(full, F.col("sy")).alias("gy"))


def _slopes(grid: DataFrame, gradients: DataFrame) -> DataFrame:
    """Gradients and slope of the cells in ``grid``."""
    out = grid.join(gradients, KEY, "left")
    slope = F.coalesce(F.sqrt(F.col("gx") * F.col("gx") + F.col("gy") * F.col("gy")), F.lit(0.0))
    return out.select(F.col("raster_id"), F.col("r").cast("int").alias("r"),
                      F.col("c").cast("int").alias("c"), "gx", "gy", slope.alias("slope"))


def terrain_slope(cells: DataFrame, meta: DataFrame) -> DataFrame:
    """Unscaled 3x3 Sobel gradients with edge cells repeated, and their length.

    For offsets i, j in -1..1: gx = sum z(r+i, c+j) * j * (2 - |i|) and
    gy = sum z(r+i, c+j) * i * (2 - |j|). When any of the nine inputs is missing
    (absent, NaN or nodata) gx and gy are NULL and the slope is 0, so unknown
    ground counts as flat. One row per cell of the raster grid.
    """
    return _slopes(raster_grid(meta), _gradients(cells, meta))


def with_neighbours(cells: DataFrame, meta: DataFrame) -> DataFrame:
    """The given cells and the up to eight cells around each, inside their raster, once each."""
    steps = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a in (-1, 0, 1) for b in (-1, 0, 1)])
    near = cells.select(*KEY).withColumn("step", F.explode(steps)).select(
        "raster_id", (F.col("r") + F.col("step.a")).alias("r"), (F.col("c") + F.col("step.b")).alias("c")).distinct()
    return (near.join(meta.select("raster_id", "height", "width"), "raster_id")
            .where(in_raster(F.col("r"), F.col("c"), F.col("height"), F.col("width"))).select(*KEY))


def renewed_slopes(cells: DataFrame, meta: DataFrame, changed: DataFrame) -> DataFrame:
    """Slopes of the ``changed`` cells and their neighbours, the only ones that a new elevation can alter.

    Only elevations that these slopes depend on are read into the stencil.
    """
    touched = with_neighbours(changed, meta)
    needed = cells.join(with_neighbours(touched, meta), KEY, "left_semi")
    return _slopes(touched, _gradients(needed, meta)).select(*KEY, "slope")


def cost_surface(slopes: DataFrame, meta: DataFrame) -> DataFrame:
    """Scale slopes to costs 1..10 against the steepest cell of each raster.

    cost = 1 + 9 * slope / max_slope; a raster whose maximum slope is 0 costs 1
    everywhere (instead of 0 / 0). Keeps the slope column. The per-raster
    maximum has one row per raster, so it is broadcast when the raster count
    is small; a shuffle join on raster_id would put a whole raster in one task.
    """
    peak = broadcast_if_bounded(
        slopes.groupBy("raster_id").agg(F.max("slope").alias("max_slope")), meta)
    cost = F.when(F.col("max_slope") > 0, 1 + 9 * F.col("slope") / F.col("max_slope")).otherwise(1.0)
    return (slopes.join(peak, "raster_id")
            .select("raster_id", "r", "c", "slope", cost.alias("cost")))


def build_costs(cells: DataFrame, meta: DataFrame) -> DataFrame:
    """Elevation cells to (raster_id, r, c, slope, cost) in one lazy plan."""
    return cost_surface(terrain_slope(cells, meta), meta)


def passable_cells(costs: DataFrame, cells: DataFrame, blocked=default_blocked) -> DataFrame:
    """Cells that can be entered: present in the elevation table, with a cost
    that is not NULL and not blocked."""
    present = distinct_cells(cells).select(*KEY)
    ok = F.col("cost").isNotNull() & ~F.coalesce(blocked(F.col("cost")), F.lit(False))
    return (costs.where(ok).join(present, KEY, "left_semi")
            .select("raster_id", "r", "c", "cost"))


# The eight moves as (row step, column step), in order of the neighbour's (r, c).
MOVES = [(-1, -1), (-1, 0), (-1, 1), (0, -1), (0, 1), (1, -1), (1, 0), (1, 1)]


def grid_edges(passable: DataFrame, meta: DataFrame) -> DataFrame:
    """Weighted moves into every passable cell from its in-raster neighbours.

    A move pays the cost of the cell it enters, times 1.414 on diagonals. The
    source only has to lie inside the raster, so a diagonal may pass between
    two blocked cells and a blocked cell may be left.
    """
    moves = F.array(*[F.struct(F.lit(dr).alias("dr"), F.lit(dc).alias("dc")) for dr, dc in MOVES])
    m = meta.select("raster_id", "height", "width")
    e = (passable.join(m, "raster_id")
         .select("raster_id", "r", "c", "cost", "height", "width", F.explode(moves).alias("m")))
    src_r = F.col("r") - F.col("m.dr")
    src_c = F.col("c") - F.col("m.dc")
    diag = (F.col("m.dr") != 0) & (F.col("m.dc") != 0)
    return (e.where((src_r >= 0) & (src_r < F.col("height")) & (src_c >= 0) & (src_c < F.col("width")))
            .select("raster_id", src_r.cast("int").alias("src_r"), src_c.cast("int").alias("src_c"),
                    F.col("r").alias("dst_r"), F.col("c").alias("dst_c"),
                    F.when(diag, F.col("cost") * 1.414).otherwise(F.col("cost")).alias("weight")))


def raster_extent(meta: DataFrame) -> DataFrame:
    """Outer west, east, south and north edges from the four corner images."""
    h, w = F.col("height"), F.col("width")
    corners = [(0, 0), (0, 1), (1, 0), (1, 1)]
    lons = [F.col("x0") + (w * b) * F.col("dx") + (h * a) * F.col("rx") for a, b in corners]
    lats = [F.col("y0") + (w * b) * F.col("ry") + (h * a) * F.col("dy") for a, b in corners]
    return meta.select("raster_id", F.least(*lons).alias("left"), F.greatest(*lons).alias("right"),
                       F.least(*lats).alias("bottom"), F.greatest(*lats).alias("top"))


def raster_summary(cells: DataFrame, meta: DataFrame) -> DataFrame:
    """Coverage profile per raster: expected, present, missing and repeated
    cells, nodata and NaN counts, and the range of the remaining values."""
    per_cell = cells.groupBy(*KEY).agg(F.count(F.lit(1)).alias("copies"), F.first("value").alias("value"))
    m = meta.select("raster_id", "height", "width", "nodata")
    inside = ((F.col("r") >= 0) & (F.col("r") < F.col("height"))
              & (F.col("c") >= 0) & (F.col("c") < F.col("width")))
    v = F.col("value").cast("double")
    is_nan = F.isnan(v)
    is_nodata = ~is_nan & (v == F.col("nodata"))
    regular = F.when(inside & ~is_nan & ~is_nodata, v)
    stats = (per_cell.join(m, "raster_id")
             .groupBy("raster_id")
             .agg(F.count(F.when(inside, 1)).alias("present"),
                  F.sum(F.col("copies") - 1).alias("repeated"),
                  F.count(F.when(inside & is_nodata, 1)).alias("nodata"),
                  F.count(F.when(inside & is_nan, 1)).alias("nan"),
                  F.min(regular).alias("min_value"), F.max(regular).alias("max_value")))
    expected = (F.col("height").cast("long") * F.col("width").cast("long"))
    return (meta.select("raster_id", expected.alias("expected"))
            .join(stats, "raster_id", "left")
            .select("raster_id", "expected",
                    F.coalesce("present", F.lit(0)).cast("long").alias("present"),
                    (F.col("expected") - F.coalesce("present", F.lit(0))).cast("long").alias("missing"),
                    F.coalesce("repeated", F.lit(0)).cast("long").alias("repeated"),
                    F.coalesce("nodata", F.lit(0)).cast("long").alias("nodata"),
                    F.coalesce("nan", F.lit(0)).cast("long").alias("nan"),
                    "min_value", "max_value"))


def cost_histogram(costs: DataFrame) -> DataFrame:
    """Cells and mean cost per raster in unit-wide bins; cost 10 joins bin 9."""
    b = F.least(F.floor("cost"), F.lit(9)).cast("int")
    return (costs.where(F.col("cost").isNotNull())
            .groupBy("raster_id", b.alias("bin"))
            .agg(F.count(F.lit(1)).alias("cells"), F.avg("cost").alias("mean_cost")))
