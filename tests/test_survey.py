"""A survey gives the costs that building everything anew gives, and rewrites only what it touches."""

import os
import random

import pytest

from terraroute.operators import terrain

NODATA = -9999.0


def costs_of(table):
    return {(r["raster_id"], r["r"], r["c"]): r["cost"] for r in table.collect()}


@pytest.fixture
def rasters(spark):
    """Two made-up rasters with unknown cells; 'b' is the one to survey."""
    draw = random.Random(1)
    known = {(k, r, c): draw.choice([NODATA, *range(30)]) for k in "ab" for r in range(9) for c in range(7) if (r, c) != (4, 4)}
    meta = spark.createDataFrame([(k, 9, 7, 0.0, 1.0, 0.0, 0.0, 0.0, -1.0, "x", NODATA) for k in "ab"],
                                 "raster_id string, height int, width int, x0 double, dx double, rx double, y0 double, ry double, "
                                 "dy double, crs string, nodata double")
    return known, meta


def table(spark, known):
    return spark.createDataFrame([(*k, float(v)) for k, v in known.items()], "raster_id string, r int, c int, value float")


def test_only_ground_near_the_survey_is_computed(spark, rasters):
    known, meta = rasters
    changed = table(spark, {("b", 0, 0): 1, ("b", 5, 3): 1})
    slopes = {(r["r"], r["c"]) for r in terrain.renewed_slopes(table(spark, known), meta, changed).collect()}
    assert slopes == {(0, 0), (0, 1), (1, 0), (1, 1)} | {(r, c) for r in (4, 5, 6) for c in (2, 3, 4)}
