"""Leg metrics, reports, statistics and dispatch over whole data folders,
against a heap-based Dijkstra and the tie rule for paths.

Expected legs come from ``expand_legs`` (itself checked against SQL); costs,
path lengths, distances and times are recomputed here.
"""

import math
from decimal import ROUND_HALF_UP, Decimal

import pytest

from compare import duck
from conftest import data_root
from terraroute.plans import queries as Q
from test_routing_data import MOVES, Grid


def half_up(x):
    return float(Decimal(repr(x)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


class Expected:
    """Least costs and tie-rule path lengths for every routable leg."""

    def __init__(self, spark, path):
        self.g = Grid(spark, path)
        (self.y0, self.dy, self.x0, self.dx), = duck(path).sql(
            "SELECT y0, dy, x0, dx FROM terrain_meta ORDER BY raster_id LIMIT 1").fetchall()
        self.fwd, self.bwd = {}, {}

    def cell(self, lat, lon):
        if lat is None or lon is None or math.isnan(lat) or math.isnan(lon):
            return None
        return math.floor((lat - self.y0) / self.dy), math.floor((lon - self.x0) / self.dx)

    def route(self, leg_number, s, t):
        """(cost, path_length) or None when the leg does not route."""
        g = self.g
        if s is None or t is None or not (g.inside(*s) and g.inside(*t)) or t not in g.cost:
            return None
        if leg_number == 3:
            if t not in self.bwd:
                self.bwd[t] = g.backward(t)
            d = self.bwd[t]
            if s not in d:
                return None
            n, v = 1, s
            while v != t:
                v = min((v[0] + dr, v[1] + dc) for dr, dc in MOVES
                        if (v[0] + dr, v[1] + dc) in d and (v[0] + dr, v[1] + dc) in g.cost
                        and g.step((v[0] + dr, v[1] + dc), dr, dc) + d[(v[0] + dr, v[1] + dc)] == d[v])
                n += 1
            return d[s], n
        if s not in self.fwd:
            self.fwd[s] = g.forward(s)
        d = self.fwd[s]
        if t not in d:
            return None
        n, v = 1, t
        while v != s:
            v = min((v[0] - dr, v[1] - dc) for dr, dc in MOVES
                    if (v[0] - dr, v[1] - dc) in d and d[(v[0] - dr, v[1] - dc)] + g.step(v, dr, dc) == d[v])
            n += 1
        return d[t], n


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark):
    path = f"{data_root()}/{request.param}"
    ex = Expected(spark, path)
    want = {}
    for leg in Q.expand_legs(spark, path).collect():
        s = ex.cell(leg["origin"]["lat"], leg["origin"]["lon"])
        t = ex.cell(leg["dest"]["lat"], leg["dest"]["lon"])
        res = ex.route(leg["leg_number"], s, t)
        if res is None:
            continue
        dist = math.sqrt((t[0] - s[0]) ** 2 + (t[1] - s[1]) ** 2) * ex.dx
        speed = leg["speed_mps"]
        dur = dist / speed if speed not in (None, 0) and not math.isnan(speed) else None
        want[leg["route_id"]] = dict(leg=leg, s=s, t=t, cost=res[0], length=res[1],
                                     distance=dist, duration=dur)
    assert want
    return path, want


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def depots(request, spark):
    """Active depots on the raster with their forward distance fields."""
    path = f"{data_root()}/{request.param}"
    ex = Expected(spark, path)
    fields = {}
    for depot, lat, lon, active in duck(path).sql(
            "SELECT depot_id, lat, lon, is_active FROM depots").fetchall():
        cell = ex.cell(lat, lon)
        if active and cell is not None and ex.g.inside(*cell):
            fields[depot] = (cell, ex.g.forward(cell))
    assert fields
    return path, ex, fields


def test_depot_service_area(depots, spark):
    path, _, fields = depots
    got = {r["depot_id"]: r for r in Q.depot_service_area(spark, path).collect()}
    assert set(got) == set(fields)
    for depot, (_, d) in fields.items():
        inside = [v for v in d.values() if v <= Q.SERVICE_BUDGET]
        assert got[depot]["cells"] == len(inside)
        assert _close(got[depot]["max_dist"], max(inside))


def test_nearest_depot_by_cost(depots, spark):
    path, ex, fields = depots
    got = {r["order_id"]: r for r in Q.nearest_depot_by_cost(spark, path).collect()}
    n = 0
    for oid, lat, lon in duck(path).sql(
            "SELECT order_id, pickup_lat, pickup_lon FROM delivery_orders WHERE status = 'pending'").fetchall():
        cell = ex.cell(lat, lon)
        if cell is None or not ex.g.inside(*cell):
            assert oid not in got
            continue
        best = min(((d[cell], depot) for depot, (_, d) in fields.items() if cell in d), default=None)
        r = got[oid]
        if best is None:
            assert r["depot_id"] is None and r["cost"] is None
        else:
            assert r["depot_id"] == best[1] and _close(r["cost"], best[0])
        n += 1
    assert len(got) == n


def test_depot_store_cost_matrix(depots, spark):
    path, ex, fields = depots
    counts = {}
    for store, lat, lon in duck(path).sql(
            "SELECT store_name, pickup_lat, pickup_lon FROM delivery_orders WHERE store_name IS NOT NULL").fetchall():
        cell = ex.cell(lat, lon)
        if cell is not None and ex.g.inside(*cell):
            counts.setdefault(store, {}).setdefault(cell, 0)
            counts[store][cell] += 1
    stores = {s: min(cells, key=lambda c: (-cells[c], c)) for s, cells in counts.items()}
    got = {(r["depot_id"], r["store_name"]): r for r in Q.depot_store_cost_matrix(spark, path).collect()}
    assert set(got) == {(d, s) for d in fields for s in stores}
    for (depot, store), r in got.items():
        cell = stores[store]
        assert (r["r"], r["c"]) == cell
        assert _close(r["cost"], fields[depot][1].get(cell))
