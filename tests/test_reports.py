"""Reports that SQL cannot state, against plain recomputation and against other queries."""

import math

import numpy as np
import pandas as pd
import pytest

from conftest import sf_dir
from terraroute.plans import queries as Q
from terraroute.plans import reports as R


def plain_costs(z):
    """Sobel slopes with repeated edges, scaled to 1..10; cells near unknown ground are flat."""
    p = np.pad(z, 1, mode="edge")
    h, w = z.shape
    at = lambda i, j: p[1 + i:1 + i + h, 1 + j:1 + j + w]
    gx = sum(at(i, j) * j * (2 - abs(i)) for i in (-1, 0, 1) for j in (-1, 0, 1))
    gy = sum(at(i, j) * i * (2 - abs(j)) for i in (-1, 0, 1) for j in (-1, 0, 1))
    known = ~np.isnan(sum(at(i, j) for i in (-1, 0, 1) for j in (-1, 0, 1)))
    slope = np.where(known, np.hypot(gx, gy), 0.0)
    return 1 + 9 * slope / slope.max() if slope.max() > 0 else np.ones_like(slope)


def test_terrain_covers_the_points_of_each_delivery_file(spark):
    data, res = sf_dir("sf0.01"), 0.001
    read = lambda t: spark.read.parquet(f"{data}/{t}.parquet")
    m = read("terrain_meta").collect()
    assert len(m) == 1
    m = m[0]
    value = {(r["r"], r["c"]): r["value"] for r in read("terrain_cells").collect()}
    cell = lambda lat, lon: (math.floor((lat - m["y0"]) / m["dy"]), math.floor((lon - m["x0"]) / m["dx"]))
    found = R.build_terrain_for_points(spark, data).toPandas()
    files = 0
    for row in read("delivery_manifests").collect():
        points = [(p["lat"], p["lon"]) for d in row["deliveries"] or [] if d for p in (d["pickup"], d["dropoff"])
                  if p and None not in (p["lat"], p["lon"]) and not math.isnan(p["lat"] + p["lon"])]
        points = [p for p in points if 0 <= cell(*p)[0] < m["height"] and 0 <= cell(*p)[1] < m["width"]]
        got = found[found["manifest_id"] == row["manifest_id"]]
        if not points:
            assert got.empty
            continue
        files += 1
        south, west = (min(p[k] for p in points) for k in (0, 1))
        h, w = (math.ceil((max(p[k] for p in points) + res - lo) / res) for k, lo in ((0, south), (1, west)))
        z = np.full((h, w), np.nan)
        for r in range(h):
            for c in range(w):
                v = value.get(cell(south + (h - 1 - r) * res, west + c * res))
                z[r, c] = np.nan if v is None or v == m["nodata"] else v
        got = got.sort_values(["r", "c"])
        assert len(got) == h * w
        np.testing.assert_allclose(got["elevation"].to_numpy(float).reshape(h, w), z)
        np.testing.assert_allclose(got["cost"].to_numpy().reshape(h, w), plain_costs(z))
    assert files


@pytest.fixture(scope="module")
def costs(spark):
    """Routed legs of pending orders: start, goal, cost and status by route_id."""
    return Q.route_costs(spark, sf_dir("sf0.001")).toPandas().set_index("route_id")


def test_hub_field_holds_the_cost_of_hub_legs(spark, costs):
    field = R.hub_cost_field(spark, sf_dir("sf0.001")).toPandas().set_index(["r", "c"])
    ok = costs[costs["status"] == "ok"]
    for number, column, cell in (("1", "from_hub", ["goal_r", "goal_c"]), ("3", "to_hub", ["start_r", "start_c"])):
        legs = ok[ok.index.str.endswith(f"-leg{number}")]
        assert len(legs)
        at = pd.MultiIndex.from_frame(legs[cell].astype(int))
        np.testing.assert_allclose(field.loc[at, column].to_numpy(), legs["cost"].to_numpy())


def test_bounds_and_blocking_rules_agree_with_costs(spark, costs):
    saved = R.search_bound_savings(spark, sf_dir("sf0.001")).toPandas().set_index("route_id")
    ok = costs[costs["status"] == "ok"]
    assert set(saved.index) == set(ok.index)
    np.testing.assert_allclose(saved["cost"], ok.loc[saved.index, "cost"])
    assert (saved["bound"] <= saved["cost"] * (1 + 1e-9)).all()
    rules = R.compare_blocking_rules(spark, sf_dir("sf0.001")).toPandas().set_index("route_id")
    assert set(rules.index) == set(costs.index)
    assert (rules.loc[ok.index, "barrier_status"] == "ok").all()
    np.testing.assert_allclose(rules.loc[ok.index, "barrier_cost"], ok["cost"])
    assert (rules["dearer"].dropna() >= 1 - 1e-9).all()
    assert (rules.loc[rules["flat_status"] == "ok", "barrier_status"] == "ok").all()
