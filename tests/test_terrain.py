"""Terrain operators on small grids built by the tests."""

import numpy as np
import pytest

from terraroute.operators import terrain


def cells_of(spark, grid, nodata_at=()):
    rows = []
    for r, line in enumerate(grid):
        for c, v in enumerate(line):
            rows.append(("t", r, c, float(-9999 if (r, c) in nodata_at else v)))
    cells = spark.createDataFrame(rows, "raster_id string, r int, c int, value float")
    h, w = len(grid), len(grid[0])
    meta = spark.createDataFrame(
        [("t", h, w, 0.0, 1.0, 0.0, 0.0, 0.0, -1.0, "EPSG:4326", -9999.0)],
        "raster_id string, height int, width int, x0 double, dx double, rx double, y0 double, "
        "ry double, dy double, crs string, nodata double")
    return cells, meta


def as_grid(df, col, h, w):
    out = np.full((h, w), np.nan)
    for row in df.collect():
        v = row[col]
        out[row.r, row.c] = np.nan if v is None else v
    return out


def test_sobel_gradients(spark):
    cells, meta = cells_of(spark, [[0, 1, 2], [3, 4, 5], [6, 7, 8]])
    s = terrain.terrain_slope(cells, meta)
    assert np.allclose(as_grid(s, "gx", 3, 3), [[4, 8, 4]] * 3)
    assert np.allclose(as_grid(s, "gy", 3, 3), np.array([[12, 24, 12]] * 3).T)


def test_cost_scaling(spark):
    cells, meta = cells_of(spark, [[0, 1, 2], [3, 4, 5], [6, 7, 8]])
    cost = as_grid(terrain.build_costs(cells, meta), "cost", 3, 3)
    assert cost[0, 0] == pytest.approx(5.5) and cost[2, 2] == pytest.approx(5.5)
    assert cost[0, 1] == pytest.approx(6.130789, abs=1e-6)
    assert cost[1, 0] == pytest.approx(9.655923, abs=1e-6)
    assert cost[1, 1] == pytest.approx(10.0)


def test_nodata_spreads_and_is_flat(spark):
    grid = [[0, 10, 20, 30, 40]] * 3
    cells, meta = cells_of(spark, grid, nodata_at={(0, 0)})
    cost = as_grid(terrain.build_costs(cells, meta), "cost", 3, 5)
    assert np.allclose(cost[0], [1, 1, 10, 10, 5.5])
    assert np.allclose(cost[1], [1, 1, 10, 10, 5.5])
    assert np.allclose(cost[2], [5.5, 10, 10, 10, 5.5])


def test_constant_raster_costs_one(spark):
    cells, meta = cells_of(spark, [[7, 7, 7], [7, 7, 7]])
    cost = as_grid(terrain.build_costs(cells, meta), "cost", 2, 3)
    assert np.all(cost == 1.0)


def test_absent_cells_are_flat_but_not_passable(spark):
    cells, meta = cells_of(spark, [[0, 1, 2], [3, 4, 5], [6, 7, 8]])
    cells = cells.where("NOT (r = 1 AND c = 1)")
    costs = terrain.build_costs(cells, meta)
    assert costs.count() == 9
    passable = {(r.r, r.c) for r in terrain.passable_cells(costs, cells).collect()}
    assert (1, 1) not in passable and len(passable) == 8


def test_repeated_cells_count_once(spark):
    cells, meta = cells_of(spark, [[0, 1], [2, 3]])
    doubled = cells.unionByName(cells)
    assert terrain.raster_scan(doubled, meta).count() == 4
    summary = terrain.raster_summary(doubled, meta).first()
    assert summary.present == 4 and summary.repeated == 4 and summary.missing == 0


def test_grid_edges_weights(spark):
    cells, meta = cells_of(spark, [[0, 0], [0, 0]])
    costs = terrain.build_costs(cells, meta)
    edges = terrain.grid_edges(terrain.passable_cells(costs, cells), meta).collect()
    assert len(edges) == 12
    for e in edges:
        diag = e.src_r != e.dst_r and e.src_c != e.dst_c
        assert e.weight == pytest.approx(1.414 if diag else 1.0)
