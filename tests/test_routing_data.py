"""Routing queries over whole data folders against a plain-Python Dijkstra.

The cost surface comes from the ``cost_surface`` query (itself checked against
SQL); every other expectation is recomputed here with a heap-based search over
the whole raster, independent of the tile engine.
"""

import heapq
import math

import pytest

from compare import duck
from conftest import data_root
from terraroute.plans import queries as Q

DIAG = 1.414
MOVES = [(-1, -1), (-1, 0), (-1, 1), (0, -1), (0, 1), (1, -1), (1, 0), (1, 1)]


class Grid:
    def __init__(self, spark, path):
        con = duck(path)
        (self.h, self.w), = con.sql("SELECT height, width FROM terrain_meta ORDER BY raster_id LIMIT 1").fetchall()
        present = {(r, c) for r, c in con.sql("SELECT DISTINCT r, c FROM terrain_cells").fetchall()}
        self.cost = {}
        for row in Q.cost_surface(spark, path).select("r", "c", "cost").collect():
            if row["cost"] is not None and (row["r"], row["c"]) in present and not row["cost"] >= 100:
                self.cost[(row["r"], row["c"])] = row["cost"]

    def inside(self, r, c):
        return r is not None and c is not None and 0 <= r < self.h and 0 <= c < self.w

    def step(self, cell, dr, dc):
        return self.cost[cell] * DIAG if dr and dc else self.cost[cell]

    def forward(self, src):
        """Least start-to-cell sums from ``src`` (which need not be passable)."""
        dist = {src: 0.0}
        heap = [(0.0, src)]
        while heap:
            d, (r, c) = heapq.heappop(heap)
            if d > dist[(r, c)]:
                continue
            for dr, dc in MOVES:
                v = (r + dr, c + dc)
                if v in self.cost:
                    nd = d + self.step(v, dr, dc)
                    if nd < dist.get(v, math.inf):
                        dist[v] = nd
                        heapq.heappush(heap, (nd, v))
        return dist

    def backward(self, goal):
        """Least cell-to-goal sums, added from the goal end."""
        dist = {goal: 0.0}
        heap = [(0.0, goal)]
        while heap:
            d, (r, c) = heapq.heappop(heap)
            if d > dist[(r, c)]:
                continue
            if (r, c) not in self.cost and (r, c) != goal:
                continue
            for dr, dc in MOVES:
                u = (r - dr, c - dc)
                if not self.inside(*u):
                    continue
                nd = d + self.step((r, c), dr, dc)
                if nd < dist.get(u, math.inf):
                    dist[u] = nd
                    heapq.heappush(heap, (nd, u))
        return dist


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark):
    path = f"{data_root()}/{request.param}"
    return path, Grid(spark, path), Q.route_costs(spark, path).collect()


def _leg(route_id):
    return int(route_id.rsplit("-leg", 1)[1])


def test_route_ids_cover_every_pending_leg(case):
    path, _, routes = case
    want = {f"{o}-leg{n}" for (o,) in duck(path).sql(
        "SELECT order_id FROM delivery_orders WHERE status = 'pending'").fetchall() for n in (1, 2, 3)}
    got = [r["route_id"] for r in routes]
    assert len(got) == len(set(got)) == len(want)
    assert set(got) == want


def test_route_costs_match_dijkstra(case):
    _, g, routes = case
    forward, backward = {}, {}
    checked = 0
    for row in routes:
        s = (row["start_r"], row["start_c"])
        t = (row["goal_r"], row["goal_c"])
        if not (g.inside(*s) and g.inside(*t)):
            assert row["status"] == "out_of_bounds", row
            assert row["cost"] is None
            continue
        if t not in g.cost:
            assert row["status"] == "blocked_goal", row
            continue
        if _leg(row["route_id"]) == 3:
            if t not in backward:
                backward[t] = g.backward(t)
            want = backward[t].get(s)
        else:
            if s not in forward:
                forward[s] = g.forward(s)
            want = forward[s].get(t)
        if want is None:
            assert row["status"] == "no_path", row
            assert row["cost"] is None
        else:
            assert row["status"] == "ok", row
            assert math.isclose(row["cost"], want, rel_tol=1e-12, abs_tol=1e-12), (row, want)
            checked += 1
    assert checked > 0


def test_route_paths_obey_the_laws(case, spark):
    path, g, routes = case
    ok = {r["route_id"]: r for r in routes if r["status"] == "ok"}
    cells = {}
    for p in Q.route_paths(spark, path).collect():
        cells.setdefault(p["route_id"], []).append((p["seq"], p["r"], p["c"]))
    assert set(cells) == set(ok)
    for rid, pts in cells.items():
        pts.sort()
        assert [s for s, _, _ in pts] == list(range(len(pts)))
        seq = [(r, c) for _, r, c in pts]
        row = ok[rid]
        assert seq[0] == (row["start_r"], row["start_c"])
        assert seq[-1] == (row["goal_r"], row["goal_c"])
        assert len(set(seq)) == len(seq)
        total = 0.0
        for (r0, c0), (r1, c1) in zip(seq, seq[1:]):
            dr, dc = r1 - r0, c1 - c0
            assert max(abs(dr), abs(dc)) == 1
            total += g.step((r1, c1), dr, dc)
        assert math.isclose(total, row["cost"], rel_tol=1e-9, abs_tol=1e-9), (rid, total, row["cost"])


def test_unroutable_lists_the_other_statuses(case, spark):
    path, _, routes = case
    want = {(r["route_id"], r["route_id"].rsplit("-leg", 1)[0], r["status"])
            for r in routes if r["status"] != "ok"}
    got = {(r["route_id"], r["order_id"], r["status"]) for r in Q.unroutable(spark, path).collect()}
    assert got == want


def test_cost_distance_matches_dijkstra(case, spark):
    path, g, _ = case
    rows = Q.cost_distance(spark, path).collect()
    by_depot = {}
    for r in rows:
        by_depot.setdefault(r["depot_id"], {})[(r["r"], r["c"])] = r
    assert by_depot
    for depot, got in by_depot.items():
        src = [k for k, v in got.items() if v["dist"] == 0.0 and v["pred_r"] is None]
        assert len(src) == 1
        want = g.forward(src[0])
        assert set(got) == set(want)
        for cell, d in want.items():
            row = got[cell]
            assert math.isclose(row["dist"], d, rel_tol=1e-12, abs_tol=1e-12)
            if cell == src[0]:
                continue
            preds = sorted(
                (cell[0] - dr, cell[1] - dc) for dr, dc in MOVES
                if (cell[0] - dr, cell[1] - dc) in want
                and want[(cell[0] - dr, cell[1] - dc)] + g.step(cell, dr, dc) == d)
            assert (row["pred_r"], row["pred_c"]) == preds[0], (depot, cell)
