"""Routing on small grids built by the tests, against hand-worked answers and
a brute-force Dijkstra. Small tiles make routes cross many tile borders."""

import heapq
import random

import numpy as np
import pytest

from terraroute.operators.routing import api, kernels
from terraroute.operators.routing.kernels import DIAGONAL, MOVES, relax


def surface(spark, grid, present=None, tile=2):
    grid = np.asarray(grid, dtype=float)
    h, w = grid.shape
    rows = [("g", r, c, float(grid[r, c])) for r in range(h) for c in range(w)]
    costs = spark.createDataFrame(rows, "raster_id string, r int, c int, cost double")
    keep = [(a, r, c, 0.0) for a, r, c, _ in rows if present is None or present[r][c]]
    cells = spark.createDataFrame(keep, "raster_id string, r int, c int, value float")
    meta = spark.createDataFrame([("g", h, w)], "raster_id string, height int, width int")
    return api.prepare_surface(costs, cells, meta, tile=tile)


def route(spark, surf, reqs, paths=True):
    rq = spark.createDataFrame(
        reqs, "route_id string, raster_id string, start_r long, start_c long, goal_r long, goal_c long")
    routes, points = api.route_requests(rq, surf, with_paths=paths, bucket_size=3)
    got = {r.route_id: r for r in routes.collect()}
    pts = {}
    if points is not None:
        for p in points.collect():
            pts.setdefault(p.route_id, []).append((p.seq, p.r, p.c))
    return got, {k: [(r, c) for _, r, c in sorted(v)] for k, v in pts.items()}


def test_diagonal_uses_1414(spark):
    got, pts = route(spark, surface(spark, np.ones((3, 3))), [("a", "g", 0, 0, 2, 2)])
    assert got["a"].status == "ok"
    assert got["a"].cost == pytest.approx(2.828)
    assert got["a"].path_length == 3 and pts["a"] == [(0, 0), (1, 1), (2, 2)]


def test_step_pays_entered_cell(spark):
    s = surface(spark, [[2, 5]], tile=1)
    got, _ = route(spark, s, [("right", "g", 0, 0, 0, 1), ("left", "g", 0, 1, 0, 0)])
    assert got["right"].cost == 5 and got["left"].cost == 2


def test_diagonal_between_blocked_cells(spark):
    got, _ = route(spark, surface(spark, [[1, 100], [100, 1]]), [("a", "g", 0, 0, 1, 1)])
    assert got["a"].cost == pytest.approx(1.414)


def test_blocked_start_may_be_left(spark):
    s = surface(spark, [[100, 1]], tile=1)
    got, _ = route(spark, s, [("out", "g", 0, 0, 0, 1), ("in", "g", 0, 1, 0, 0)])
    assert got["out"].cost == 1 and got["out"].status == "ok"
    assert got["in"].status == "blocked_goal" and got["in"].cost is None


def test_start_equals_goal(spark):
    got, pts = route(spark, surface(spark, np.ones((3, 3))), [("a", "g", 1, 1, 1, 1)])
    assert got["a"].cost == 0 and got["a"].path_length == 1 and pts["a"] == [(1, 1)]


def test_tie_rule_picks_smallest_neighbour(spark):
    got, pts = route(spark, surface(spark, [[1, 1, 1], [1, 9, 1], [1, 1, 1]]),
                     [("a", "g", 1, 0, 1, 2)])
    assert got["a"].cost == pytest.approx(2.828)
    assert pts["a"] == [(1, 0), (0, 1), (1, 2)]


def test_no_path_and_out_of_bounds(spark):
    s = surface(spark, [[1, 100, 1]], tile=1)
    got, _ = route(spark, s, [("wall", "g", 0, 0, 0, 2), ("west", "g", 0, -1, 0, 0),
                              ("null", "g", None, None, 0, 0)])
    assert got["wall"].status == "no_path"
    assert got["west"].status == "out_of_bounds"
    assert got["null"].status == "out_of_bounds"


def dijkstra(cost, present, s):
    h, w = cost.shape
    dist = {s: 0.0}
    pq = [(0.0, s)]
    while pq:
        d, u = heapq.heappop(pq)
        if d > dist[u]:
            continue
        for dr, dc in MOVES:
            v = (u[0] + dr, u[1] + dc)
            if not (0 <= v[0] < h and 0 <= v[1] < w) or not present[v] or cost[v] >= 100:
                continue
            nd = d + (cost[v] * DIAGONAL if dr and dc else cost[v])
            if nd < dist.get(v, np.inf):
                dist[v] = nd
                heapq.heappush(pq, (nd, v))
    return dist


def test_random_grid_matches_dijkstra(spark):
    rng = np.random.default_rng(7)
    h, w = 17, 13
    cost = 1 + 9 * rng.random((h, w))
    cost[6, 0:10] = 150          # a wall with a gap at the east side
    cost[11:14, 3] = 120
    present = np.ones((h, w), bool)
    present[9, 9] = False        # a cell absent from the elevation table
    s = surface(spark, cost, present, tile=4)
    random.seed(5)
    hub = (8, 6)
    reqs = []
    for i in range(25):
        a = (random.randrange(h), random.randrange(w))
        b = (random.randrange(h), random.randrange(w))
        reqs += [(f"{i}-1", "g", *hub, *a), (f"{i}-2", "g", *a, *b), (f"{i}-3", "g", *b, *hub)]
    got, pts = route(spark, s, reqs)
    for rid, _, sr, sc, gr, gc in reqs:
        g = got[rid]
        if not present[gr, gc] or cost[gr, gc] >= 100:
            assert g.status == "blocked_goal"
            continue
        ref = dijkstra(cost, present, (sr, sc)).get((gr, gc))
        if ref is None:
            assert g.status == "no_path"
            continue
        assert g.status == "ok"
        assert g.cost == pytest.approx(ref, rel=1e-12)
        path = pts[rid]
        assert path[0] == (sr, sc) and path[-1] == (gr, gc) and len(path) == g.path_length
        assert len(set(path)) == len(path)
        total = 0.0
        for (a, b), (c, d) in zip(path, path[1:]):
            assert max(abs(a - c), abs(b - d)) == 1
            assert present[c, d] and cost[c, d] < 100
            total += cost[c, d] * (DIAGONAL if a != c and b != d else 1)
        assert total == pytest.approx(g.cost, rel=1e-12)


def test_cost_distance_and_budget(spark):
    rng = np.random.default_rng(3)
    cost = 1 + 9 * rng.random((9, 11))
    present = np.ones(cost.shape, bool)
    s = surface(spark, cost, present, tile=3)
    src = spark.createDataFrame([("d1", "g", 4, 5), ("d2", "g", 0, 0)],
                                "source_id string, raster_id string, r int, c int")
    rows = api.cost_distance(src, s, bucket_size=1).collect()
    refs = {"d1": dijkstra(cost, present, (4, 5)), "d2": dijkstra(cost, present, (0, 0))}
    assert len(rows) == sum(len(v) for v in refs.values())
    for row in rows:
        ref = refs[row.source_id]
        assert row.dist == pytest.approx(ref[(row.r, row.c)], rel=1e-12)
        if row.pred_r is None:
            assert row.dist == 0
        else:
            step = cost[row.r, row.c] * (DIAGONAL if row.pred_r != row.r and row.pred_c != row.c else 1)
            assert ref[(row.pred_r, row.pred_c)] + step == pytest.approx(row.dist, rel=1e-12)
    budget = api.cost_distance(src, s, max_dist=20.0, bucket_size=1).collect()
    want = sum(1 for v in refs.values() for d in v.values() if d <= 20.0)
    assert len(budget) == want


def test_results_do_not_depend_on_tile_size(spark):
    rng = np.random.default_rng(11)
    cost = 1 + 9 * rng.random((10, 10))
    reqs = [("a", "g", 0, 0, 9, 9), ("b", "g", 9, 0, 0, 9), ("c", "g", 5, 5, 0, 0)]
    results = []
    for tile in (2, 3, 10):
        got, _ = route(spark, surface(spark, cost, tile=tile), reqs, paths=False)
        results.append({k: v.cost for k, v in got.items()})
    assert results[0] == results[1] == results[2]


def test_split_walk_groups_give_the_same_paths(spark):
    rng = np.random.default_rng(5)
    cost = 1 + 9 * rng.random((9, 9))
    surf = surface(spark, cost, tile=3)
    cells = [(r, c) for r in range(9) for c in range(9)]
    reqs = ([(f"out{r}-{c}", "g", 0, 0, r, c) for r, c in cells]
            + [(f"back{r}-{c}", "g", r, c, 8, 8) for r, c in cells])
    rq = spark.createDataFrame(
        reqs, "route_id string, raster_id string, start_r long, start_c long, goal_r long, goal_c long")
    whole = api.route_requests(rq, surf, with_paths=True, bucket_size=3)
    split = api.route_requests(rq, surf, with_paths=True, bucket_size=3, walks_per_group=2)
    assert sorted(whole[0].collect()) == sorted(split[0].collect())
    assert sorted(whole[1].collect()) == sorted(split[1].collect())
    assert len(whole[1].select("route_id").distinct().collect()) == len(reqs)


def test_short_legs_touch_only_near_tiles(spark):
    draw = random.Random(3)
    grid = np.array([[draw.choice([1, 2, 3]) for _ in range(80)] for _ in range(12)], float)
    s = surface(spark, grid, tile=4)
    asked = spark.createDataFrame([("g", 1, 5, 2, 9), ("g", 9, 2, 10, 3), ("g", 6, 70, 2, 75), ("g", 6, 70, 11, 66)],
                                  "raster_id string, start_r int, start_c int, goal_r int, goal_c int")
    state, costs = api._search(asked, s, bucket_size=1)
    for r in costs.collect():
        assert r["dist"] == pytest.approx(dijkstra(grid, grid > 0, (r["start_r"], r["start_c"]))[r["goal_r"], r["goal_c"]])
    # The raster has 60 tiles, which every search would reach without a goal.
    assert max(r["count"] for r in state.groupBy("bucket", "dir").count().collect()) <= 15


def test_searches_keep_only_the_edges_of_tiles(spark):
    cost = 1 + 9 * np.random.default_rng(2).random((40, 40))
    asked = spark.createDataFrame([("g", 1, 5, 38, 30), ("g", 39, 2, 3, 36)],
                                  "raster_id string, start_r int, start_c int, goal_r int, goal_c int")
    state, costs = api._search(asked, surface(spark, cost, tile=32), bucket_size=2)
    for r in costs.collect():
        assert r["dist"] == pytest.approx(dijkstra(cost, cost > 0, (r["start_r"], r["start_c"]))[r["goal_r"], r["goal_c"]])
    kept = state.collect()
    assert len(kept) > 1
    assert all(len(r["vals"]) <= r["n"] * 8 * 8 * 34 for r in kept)    # whole tiles take 8 * 34 * 34 a search


def test_a_wide_raster_is_one_tile(spark):
    cost = 1 + 9 * np.random.default_rng(4).random((3, 700))
    surf = surface(spark, cost, tile=1024)
    asked = spark.createDataFrame([("g", 1, 5, 2, 690)], "raster_id string, start_r int, start_c int, goal_r int, goal_c int")
    state, costs = api._search(asked, surf, bucket_size=2)
    assert costs.first()["dist"] == pytest.approx(dijkstra(cost, cost > 0, (1, 5))[2, 690])
    assert surf.tile == 700 and state.count() == 1


@pytest.mark.parametrize("reverse", [False, True])
def test_relaxing_takes_only_the_searches_named(reverse):
    cost = 1 + 9 * np.random.default_rng(6).random((12, 12))
    w, e = np.pad(cost, 1, constant_values=np.inf), np.pad(np.ones(cost.shape, bool), 1)
    d = np.full((3, 14, 14), np.inf)
    d[:, 4, 8] = 0.0
    relax(d, w, e, reverse, np.array([0, 2]))
    assert np.isfinite(d[1]).sum() == 1 and (d[0] == d[2]).all()
    for cell in np.ndindex(cost.shape):
        a, b = (cell, (3, 7)) if reverse else ((3, 7), cell)
        assert d[0][1:-1, 1:-1][cell] == pytest.approx(dijkstra(cost, cost > 0, a)[b])


def test_links_and_moves_are_packed_small():
    links = np.full((2, 64, 64), 3, dtype=np.int8)
    links[1, :32] = -1
    packed = kernels.pack_links(links)
    assert (kernels.unpack_links(packed, 64) == links).all()
    assert max(map(len, packed)) < 64 * 64 / 8
    moves = np.repeat(np.array([4, 7, 0], dtype=np.uint8), [300, 200, 1])
    assert kernels.unpack_moves(kernels.pack_moves(moves)) == moves.tobytes()
    assert len(kernels.pack_moves(moves)) < len(moves) / 8
    assert kernels.unpack_moves(kernels.pack_moves(moves[:0])) == b""
