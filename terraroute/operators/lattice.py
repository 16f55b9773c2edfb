"""Sample lattices over depot regions, elevation lookup and georeferencing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terraroute.operators.legs import Raster
from terraroute.operators.terrain import distinct_cells

NODATA = -9999.0


def depot_region(depot_id) -> F.Column:
    """Region code of a depot: the two characters after 'depot-'."""
    return F.regexp_extract(depot_id, r"^depot-(.{2})", 1)


def region_bounds(depots: DataFrame) -> DataFrame:
    """Per region, the box spanned by its depots with coordinates."""
    d = depots.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()
                     & ~F.isnan("lat") & ~F.isnan("lon"))
    return (d.groupBy(depot_region(F.col("depot_id")).alias("region"))
            .agg(F.min("lat").alias("min_lat"), F.max("lat").alias("max_lat"),
                 F.min("lon").alias("min_lon"), F.max("lon").alias("max_lon")))


def sample_lattice(bounds: DataFrame, res: float = 0.001) -> DataFrame:
    """Regular lattice from each box's south-west corner.

    Each axis has ceil((max + res - min) / res) points at min + k * res, so the
    last point may pass the maximum. Latitude indices are exploded first and
    redistributed before longitudes, so no task builds a whole lattice.
    """
    n_lat = F.ceil((F.col("max_lat") + res - F.col("min_lat")) / res).cast("int")
    n_lon = F.ceil((F.col("max_lon") + res - F.col("min_lon")) / res).cast("int")
    rows = bounds.select("region", "min_lat", "min_lon", n_lon.alias("n_lon"),
                         F.explode(F.sequence(F.lit(0), n_lat - 1)).alias("i"))
    rows = rows.repartition("region", "i")
    pts = rows.select("region", "i", "min_lat", "min_lon",
                      F.explode(F.sequence(F.lit(0), F.col("n_lon") - 1)).alias("j"))
    return pts.select("region", F.col("i").cast("int").alias("i"), F.col("j").cast("int").alias("j"),
                      (F.col("min_lat") + F.col("i") * res).alias("lat"),
                      (F.col("min_lon") + F.col("j") * res).alias("lon"))


def sample_elevation(points: DataFrame, cells: DataFrame, raster: Raster) -> DataFrame:
    """Elevation under each point: the stored value of its cell on the raster,
    or -9999 when the point has no usable coordinates, falls off the raster,
    lands on an absent cell or on a NaN value. Keeps the input columns."""
    r = raster.row(F.col("lat"))
    c = raster.col(F.col("lon"))
    p = points.withColumn("_r", r).withColumn("_c", c).withColumn("_in", raster.inside(r, c))
    z = (distinct_cells(cells.where(F.col("raster_id") == raster.raster_id))
         .select(F.col("r").cast("long").alias("_r"), F.col("c").cast("long").alias("_c"),
                 F.col("value").cast("double").alias("_v")))
    j = p.join(z, ["_r", "_c"], "left")
    elev = F.when(F.col("_in") & F.col("_v").isNotNull() & ~F.isnan("_v"), F.col("_v")).otherwise(NODATA)
    return j.withColumn("elevation", elev).drop("_r", "_c", "_in", "_v")


def georeference(samples: DataFrame, res: float = 0.001, keep: tuple[str, ...] | list[str] = ()) -> DataFrame:
    """Lattice samples as a north-up raster per region.

    Row r = H - 1 - i flips the lattice so row 0 is north; the origin is the
    lattice's (min lon, max lat), so each sample sits at its cell's north-west
    corner. Per-region sizes come from one small aggregate. Columns in ``keep``
    stay.
    """
    size = samples.groupBy("region").agg(
        (F.max("i") + 1).alias("h"), F.min("lon").alias("x0"), F.max("lat").alias("y0"))
    j = samples.join(size, "region")
    return j.select("region", (F.col("h") - 1 - F.col("i")).cast("int").alias("r"),
                    F.col("j").cast("int").alias("c"), F.col("elevation").alias("value"),
                    "x0", "y0", F.lit(res).alias("dx"), F.lit(-res).alias("dy"), *keep)
