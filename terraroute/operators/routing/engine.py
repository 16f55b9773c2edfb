"""Tile-based distributed shortest paths over a cost raster.

The raster is cut into T x T tiles. Searches (one per distinct source cell and
direction) are hashed into buckets of at most ``bucket_size`` searches, and the
unit of work is one (raster, direction, bucket, tile) group, an (n, T+2, T+2)
distance array: its size is fixed by the parameters, never by the data. Each
round:

1. groups that received border values (or seeds) are gathered with their tile
   costs and previous state (a grouped union, so one shuffle),
2. a NumPy kernel relaxes the tile to a local fixpoint,
3. border segments that improved become messages to the neighbouring tiles.

Between rounds only the distances along a tile's edges are kept. The inner
ones follow from them, the sources and the costs, and are worked out again
where they are needed: state and rounds grow with tile edges, not with areas.

Searches for single cells head for them: each round takes along the greatest
cost that a search's goals have so far, and border values that cannot lead to
a goal for less are not passed on, so tiles far from a route stay untouched.

Rounds repeat until no message is left; the number of rounds follows tile
crossings, not path hops. The round output and the state are checkpointed to
the shared checkpoint folder every round, so lineage stays short and a lost
executor only costs the current round.

This is block-centric graph processing in the style of "From Think Like a
Vertex to Think Like a Graph" (Tian et al., PVLDB 2013) and Blogel (Yan et
al., PVLDB 2014), expressed with DataFrame shuffles and grouped pandas UDFs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from terraroute.operators.routing import kernels as K
from terraroute.session import checkpoint_root

FORWARD, REVERSE = 0, 1
TILE_KEYS = ["raster_id", "tr", "tc"]
GROUP_KEYS = ["raster_id", "dir", "bucket", "tr", "tc"]

# The widest tile. A search in one tile ends in one round, so tiles are as wide as tasks can hold.
DEFAULT_TILE = 1024
DEFAULT_BUCKET = 8
# Most walks one task follows through one tile in one round; a group with more
# (all legs from a hub share one search) is split into parts of this size.
DEFAULT_WALKS_PER_GROUP = 50_000

_TILE_SCHEMA = T.StructType([
    T.StructField("raster_id", T.StringType()),
    T.StructField("tr", T.IntegerType()),
    T.StructField("tc", T.IntegerType()),
    T.StructField("ntr", T.IntegerType()),
    T.StructField("ntc", T.IntegerType()),
    T.StructField("vals", T.BinaryType()),
])

# Rows exchanged by the relaxation rounds. kind: 'T' tile costs, 'S' state
# (vals = distances along the edges, ints = the tile's seeds), 'M' border message (side = index of the move from sender to receiver),
# 'Z' seeds and 'Q' goals (ints = flattened slot, local row, local column
# triples), 'G' a limit: the greatest cost so far of a search's goals in one
# tile (side = slot, ints = box around these goals as first and last row and
# column, dist = that cost, infinite while one is not reached).
_ROUND_SCHEMA = T.StructType([
    T.StructField("raster_id", T.StringType()),
    T.StructField("dir", T.IntegerType()),
    T.StructField("bucket", T.IntegerType()),
    T.StructField("tr", T.IntegerType()),
    T.StructField("tc", T.IntegerType()),
    T.StructField("n", T.IntegerType()),
    T.StructField("kind", T.StringType()),
    T.StructField("side", T.IntegerType()),
    T.StructField("ntr", T.IntegerType()),
    T.StructField("ntc", T.IntegerType()),
    T.StructField("vals", T.BinaryType()),
    T.StructField("ints", T.ArrayType(T.IntegerType())),
    T.StructField("dist", T.DoubleType()),
])
_ROUND_COLS = [f.name for f in _ROUND_SCHEMA.fields]


def _shape_round(df: DataFrame) -> DataFrame:
    """Fill in missing round columns with typed NULLs, in schema order."""
    cols = []
    for f in _ROUND_SCHEMA.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def _checkpoint(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _each(wide: DataFrame, narrow: DataFrame, on: list[str]) -> DataFrame:
    """Every row of ``wide`` once for each row of ``narrow`` that matches it.

    A semi join and a left join broadcast ``narrow`` at most. An inner join may
    broadcast packed tiles, as Spark takes binary values for far smaller than they are.
    """
    return wide.join(narrow, on, "left_semi").join(narrow, on, "left")


def _spread(df: DataFrame, *keys: str) -> DataFrame:
    """Rows dealt by key over all shuffle partitions.

    Groups take long and few bytes; by its bytes Spark would gather them in one task.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


# ---------------------------------------------------------------------------
# Tiles


def surface_grid(costs: DataFrame, passable: DataFrame) -> DataFrame:
    """Every in-raster cell with its entering cost ``w`` (NULL if impassable)."""
    p = passable.select("raster_id", "r", "c", F.col("cost").alias("w"))
    return costs.select("raster_id", "r", "c").join(p, ["raster_id", "r", "c"], "left")


def build_tiles(grid: DataFrame, meta: DataFrame, tile: int = DEFAULT_TILE) -> DataFrame:
    """Pack the cell grid into padded tiles.

    Each cell goes to its own tile and to the halo of every neighbouring tile
    that borders it (at most four copies, for corner cells), so the shuffle is
    about (1 + 4/T) times the grid. Cells are gathered by row first, so a tile is
    put together from few rows.
    """
    t = tile
    m = meta.select("raster_id",
                    F.ceil(F.col("height") / t).cast("int").alias("ntr"),
                    F.ceil(F.col("width") / t).cast("int").alias("ntc"))
    offs = F.array(F.lit(-1), F.lit(0), F.lit(1))

    def owners(pos, ntiles):
        home = F.floor(pos / t).cast("int")
        return F.filter(F.transform(offs, lambda o: home + o),
                        lambda k: (k >= 0) & (k < ntiles)
                        & (pos >= k * t - 1) & (pos <= k * t + t))

    g = grid.join(m, "raster_id")
    g = (g.select("raster_id", "r", "c", "w", "ntr", "ntc",
                  F.explode(owners(F.col("r"), F.col("ntr"))).alias("tr"))
         .select("raster_id", "r", "c", "w", "ntr", "ntc", "tr",
                 F.explode(owners(F.col("c"), F.col("ntc"))).alias("tc"))
         .select("raster_id", "tr", "tc", "ntr", "ntc",
                 (F.col("r") - F.col("tr") * t + 1).alias("lr"),
                 (F.col("c") - F.col("tc") * t + 1).alias("lc"), "w"))

    g = g.groupBy(*TILE_KEYS, "ntr", "ntc", "lr").agg(
        F.collect_list("lc").alias("lc"), F.collect_list(F.coalesce("w", F.lit(float("inf")))).alias("w"))

    p = t + 2

    def pack(pdf: pd.DataFrame) -> pd.DataFrame:
        w = np.full((p, p), np.inf)
        e = np.zeros((p, p), dtype=bool)
        for lr, lc, costs in zip(pdf["lr"], pdf["lc"], pdf["w"], strict=True):
            e[lr, lc] = True
            w[lr, lc] = costs
        return pd.DataFrame({
            "raster_id": [pdf["raster_id"].iloc[0]], "tr": [int(pdf["tr"].iloc[0])],
            "tc": [int(pdf["tc"].iloc[0])], "ntr": [int(pdf["ntr"].iloc[0])],
            "ntc": [int(pdf["ntc"].iloc[0])], "vals": [K.tile_blob(w, e)],
        })

    return g.groupBy(*TILE_KEYS).applyInPandas(pack, _TILE_SCHEMA)


# ---------------------------------------------------------------------------
# Searches


def assign_buckets(sources: DataFrame, bucket_size: int = DEFAULT_BUCKET) -> DataFrame:
    """Give each distinct (raster_id, dir, src_r, src_c) a bucket and a slot.

    Buckets come from a hash, so no global ordering (and no single task) is
    needed; a window per bucket numbers its few members.
    """
    src = sources.select("raster_id", "dir", "src_r", "src_c").distinct()
    total = src.count()
    nb = max(1, math.ceil(total / bucket_size))
    src = src.withColumn(
        "bucket", F.pmod(F.xxhash64("raster_id", "dir", "src_r", "src_c"), F.lit(nb)).cast("int"))
    w = Window.partitionBy("raster_id", "dir", "bucket").orderBy("src_r", "src_c")
    wb = Window.partitionBy("raster_id", "dir", "bucket")
    return src.select("raster_id", "dir", "src_r", "src_c", "bucket",
                      (F.row_number().over(w) - 1).cast("int").alias("slot"),
                      F.count(F.lit(1)).over(wb).cast("int").alias("n"))


def _cell_rows(cells: DataFrame, r: str, c: str, tile: int, kind: str) -> DataFrame:
    """Cells of searches, gathered by the tile they lie in."""
    s = cells.select(
        "raster_id", "dir", "bucket", "n",
        F.floor(F.col(r) / tile).cast("int").alias("tr"),
        F.floor(F.col(c) / tile).cast("int").alias("tc"),
        F.array("slot", (F.col(r) % tile).cast("int"),
                (F.col(c) % tile).cast("int")).alias("triple"))
    z = s.groupBy(*GROUP_KEYS, "n").agg(F.flatten(F.collect_list("triple")).alias("ints"))
    return _shape_round(z.withColumn("kind", F.lit(kind)))


# ---------------------------------------------------------------------------
# Relaxation rounds


class _Limits:
    """Which border values of a tile may still lead to a goal for less than it costs so far."""

    def __init__(self, rows: pd.DataFrame, goals: np.ndarray, tr: int, tc: int, tile: int, least_cost: float):
        self.r0, self.c0, self.tile, self.least_cost, self.goals = tr * tile, tc * tile, tile, least_cost, goals
        keys = np.array([(slot, *box) for slot, box in zip(rows["side"], rows["ints"], strict=True)], dtype=np.int64)
        keys, same = np.unique(keys, axis=0, return_inverse=True)
        self.slots, self.boxes = keys[:, 0], keys[:, 1:]
        self.most = np.full(len(keys), np.inf)
        np.minimum.at(self.most, same, rows["dist"].to_numpy(dtype=np.float64))

    def reached(self, d: np.ndarray) -> list[tuple[int, list[int], float]]:
        """Slot, box and greatest cost of each search's goals inside the tile."""
        found = []
        for slot in np.unique(self.goals[:, 0]):
            _, r, c = self.goals[self.goals[:, 0] == slot].T
            dist = d[slot, r + 1, c + 1].max()
            box = [r.min() + self.r0, r.max() + self.r0, c.min() + self.c0, c.max() + self.c0]
            own = (self.slots == slot) & (self.boxes == box).all(axis=1)
            self.most[own] = np.minimum(self.most[own], dist)
            found.append((int(slot), [int(x) for x in box], float(dist)))
        return found

    def useful(self, d: np.ndarray, rows: slice, cols: slice) -> np.ndarray:
        """Which cells of a strip of the padded tile can still improve a goal.

        The bound is the octile distance to the box around the goals at the
        least cost of a cell. It is lowered a little, as costs are rounded sums.
        """
        r = np.arange(self.tile + 2)[rows] + self.r0 - 1
        c = np.arange(self.tile + 2)[cols] + self.c0 - 1
        b = self.boxes[:, :, None]
        dr = np.maximum(np.maximum(b[:, 0] - r, r - b[:, 1]), 0)[:, :, None]
        dc = np.maximum(np.maximum(b[:, 2] - c, c - b[:, 3]), 0)[:, None, :]
        bound = self.least_cost * (np.maximum(dr, dc) + (K.DIAGONAL - 1) * np.minimum(dr, dc))
        good = d[self.slots] + bound * (1 - 1e-9) <= self.most[:, None, None] * (1 + 1e-9)
        first = np.flatnonzero(np.r_[True, self.slots[1:] != self.slots[:-1]])
        out = np.zeros(d.shape, dtype=bool)
        out[self.slots[first]] = np.logical_or.reduceat(good, first)
        return out


def _relax_groups(tile: int, max_dist: float | None, least_cost: float):
    t = tile
    p = t + 2

    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        kinds = pdf["kind"].to_numpy()
        first = pdf.iloc[0]
        key = (first["raster_id"], int(first["dir"]), int(first["bucket"]),
               int(first["tr"]), int(first["tc"]))
        reverse = key[1] == REVERSE
        tile_rows = pdf[kinds == "T"]
        if tile_rows.empty:
            return pd.DataFrame(columns=_ROUND_COLS)
        trow = tile_rows.iloc[0]
        w, e = K.tile_arrays(trow["vals"], p)
        ntr, ntc = int(trow["ntr"]), int(trow["ntc"])
        others = pdf[kinds != "T"]
        n = int(others["n"].dropna().iloc[0])
        srow = pdf[kinds == "S"]
        if len(srow):
            seeds = srow.iloc[0]["ints"]
            d = K.from_edges(srow.iloc[0]["vals"], seeds, n, p)
        else:
            seeds = np.concatenate([np.empty(0, np.int64), *pdf["ints"][kinds == "Z"]])
            d = np.full((n, p, p), np.inf)
        strips = [K.halo_slices(side, t)[0] for side in range(len(K.MOVES))]
        before = [d[:, r, c].copy() for r, c in strips]
        touched = np.zeros(n, dtype=bool)
        grow = pdf[kinds == "G"]
        limits = None
        if len(grow):
            goals = [np.asarray(q, dtype=np.int64).reshape(-1, 3) for q in pdf["ints"][kinds == "Q"]]
            goals = np.concatenate([np.empty((0, 3), np.int64), *goals])
            limits = _Limits(grow, goals, key[3], key[4], t, least_cost)
        for _, m in pdf[kinds == "M"].iterrows():
            (_, _), (dst_r, dst_c) = K.halo_slices(int(m["side"]), t)
            region = d[:, dst_r, dst_c]
            seg = np.frombuffer(m["vals"], dtype=np.float64).reshape(region.shape)
            if limits:
                seg = np.where(limits.useful(seg, dst_r, dst_c), seg, np.inf)
            touched |= (seg < region).any(axis=(1, 2))
            np.minimum(region, seg, out=region)
        for _, z in pdf[kinds == "Z"].iterrows():
            tri = np.asarray(z["ints"], dtype=np.int64).reshape(-1, 3)
            d[tri[:, 0], tri[:, 1] + 1, tri[:, 2] + 1] = 0.0
            touched[tri[:, 0]] = True
        if not touched.any():
            return pd.DataFrame(columns=_ROUND_COLS)
        K.relax(d, w, e, reverse, np.flatnonzero(touched))
        if max_dist is not None:
            inner = d[:, 1:t + 1, 1:t + 1]
            inner[inner > max_dist] = np.inf
        here = dict(raster_id=key[0], dir=key[1], bucket=key[2], tr=key[3], tc=key[4], n=n,
                    side=None, ntr=None, ntc=None, vals=None, ints=None, dist=None)
        out = [dict(here, kind="S", vals=K.edges(d), ints=seeds)]
        if limits:
            out += [dict(here, kind="G", side=slot, ints=box, dist=dist) for slot, box, dist in limits.reached(d)]
        for side, (dr, dc) in enumerate(K.MOVES):
            rr, cc = key[3] + dr, key[4] + dc
            if not (0 <= rr < ntr and 0 <= cc < ntc):
                continue
            src_r, src_c = strips[side]
            new = d[:, src_r, src_c]
            if limits:
                new = np.where(limits.useful(new, src_r, src_c), new, np.inf)
            if not (new < before[side]).any():
                continue
            out.append(dict(here, tr=rr, tc=cc, kind="M", side=side, vals=np.ascontiguousarray(new).tobytes()))
        return pd.DataFrame(out, columns=_ROUND_COLS)

    return fn


def unspread_searches(searches: DataFrame, tile: int = DEFAULT_TILE) -> DataFrame:
    """The state of searches that know their sources only. In a raster of one tile all distances
    follow from these where they are read, so no round is needed."""
    return _checkpoint(_cell_rows(searches, "src_r", "src_c", tile, "Z").select(*GROUP_KEYS, "n", "vals", "ints"))


def run_searches(tiles: DataFrame, searches: DataFrame, tile: int = DEFAULT_TILE,
                 max_dist: float | None = None, compact_every: int = 4,
                 goals: DataFrame | None = None, least_cost: float = 0.0) -> DataFrame:
    """Run every search to convergence; returns the state table
    (raster_id, dir, bucket, tr, tc, n, vals, ints) with one row per reached group.

    Each round's output is checkpointed; the state is a lazy union of those
    outputs, compacted (latest row per group, checkpointed) every
    ``compact_every`` rounds so lineage stays short.

    ``max_dist`` stops propagation beyond a cost budget: with positive costs a
    value above the budget can never lead back below it, so every distance
    within the budget is still exact.

    ``goals`` (raster_id, dir, bucket, slot, r, c) names the only cells whose
    distances and paths are wanted, at least one for every search. They and all
    least-cost paths to them stay exact; elsewhere the state may hold greater
    values or none. ``least_cost`` is the least cost of any cell.
    """
    spark = searches.sparkSession
    relax_fn = _relax_groups(tile, max_dist, least_cost)
    msgs = _checkpoint(_cell_rows(searches, "src_r", "src_c", tile, "Z"))
    state = None
    search = ["raster_id", "dir", "bucket"]
    if goals is not None:
        sizes = searches.select(*search, "n").distinct()
        goals = goals.select(*search, "slot", "r", "c").distinct().join(sizes, search)
        spots = _checkpoint(_cell_rows(goals, "r", "c", tile, "Q"))
        cell = lambda k: F.col("g")[k]
        triples = spots.select(*search, "n", "tr", "tc", F.explode(F.transform(
            F.sequence(F.lit(0), F.size("ints") - 3, F.lit(3)), lambda k: F.slice("ints", k + 1, 3))).alias("g"))
        limits = _checkpoint(triples.groupBy(*search, "n", "tr", "tc", cell(0).alias("side")).agg(F.array(*[
            (F.col(at) * tile + of(cell(k))).cast("int") for at, k in (("tr", 1), ("tc", 2)) for of in (F.min, F.max)]).alias("ints"))
            .select(*search, "n", "side", "ints", F.lit(float("inf")).alias("dist")))
    for rnd in count(1):
        if msgs.isEmpty():
            break
        active = msgs.select(*GROUP_KEYS).distinct()
        inp = msgs.unionByName(
            _shape_round(_each(tiles, active, TILE_KEYS).withColumn("kind", F.lit("T"))))
        if state is not None:
            inp = inp.unionByName(state.join(active, GROUP_KEYS, "left_semi"))
        if goals is not None:
            inp = (inp.unionByName(_shape_round(limits.join(active, search).withColumn("kind", F.lit("G"))))
                   .unionByName(spots.join(active, GROUP_KEYS, "left_semi")))
        out = _checkpoint(_spread(inp, *GROUP_KEYS).groupBy(*GROUP_KEYS).applyInPandas(relax_fn, _ROUND_SCHEMA))
        fresh = out.where(F.col("kind") == "S")
        if state is None:
            state = fresh
        else:
            state = state.join(fresh.select(*GROUP_KEYS), GROUP_KEYS, "left_anti").unionByName(fresh)
        if goals is not None:
            limits = limits.unionByName(out.where(F.col("kind") == "G").select(*limits.columns))
        if rnd % compact_every == 0:
            state = _checkpoint(state)
            if goals is not None:
                limits = _checkpoint(limits.groupBy(*search, "n", "side", "ints").agg(F.min("dist").alias("dist")))
        msgs = out.where(F.col("kind") == "M")
    if state is None:
        state = spark.createDataFrame([], _ROUND_SCHEMA)
    return _checkpoint(state.select(*GROUP_KEYS, "n", "vals", "ints"))


# ---------------------------------------------------------------------------
# Reading results


_READ_SCHEMA = T.StructType([
    T.StructField("raster_id", T.StringType()),
    T.StructField("dir", T.IntegerType()),
    T.StructField("bucket", T.IntegerType()),
    T.StructField("slot", T.IntegerType()),
    T.StructField("r", T.IntegerType()),
    T.StructField("c", T.IntegerType()),
    T.StructField("dist", T.DoubleType()),
    T.StructField("tr", T.IntegerType()),
    T.StructField("tc", T.IntegerType()),
    T.StructField("links", T.BinaryType()),
])


def _with_tiles(state: DataFrame, tiles: DataFrame) -> DataFrame:
    """State rows and the tile costs of their groups, as rows of one shape."""
    rows = _shape_round(state.withColumn("kind", F.lit("S")))
    groups = state.select(*GROUP_KEYS)
    return _spread(rows.unionByName(_shape_round(_each(tiles, groups, TILE_KEYS).withColumn("kind", F.lit("T")))), *GROUP_KEYS)


def _solve(rows: pd.DataFrame, p: int):
    """Distances and costs of one group of ``_with_tiles``, inner cells included."""
    srow, trow = (rows[rows["kind"] == k].iloc[0] for k in "ST")
    w, e = K.tile_arrays(trow["vals"], p)
    d = K.from_edges(srow["vals"], srow["ints"], int(srow["n"]), p)
    reached = np.flatnonzero(np.isfinite(d).any(axis=(1, 2)))
    K.relax(d, w, e, int(srow["dir"]) == REVERSE, reached)
    return srow, d, w, reached


def lookup(state: DataFrame, tiles: DataFrame, points: DataFrame, tile: int = DEFAULT_TILE,
           with_links: bool = False) -> tuple[DataFrame, DataFrame | None]:
    """Distances of searches at given cells and, if asked for, the links of all reached tiles.

    ``points``: (raster_id, dir, bucket, slot, r, c). They are deduplicated
    first, so a group holds at most bucket_size x T x T points however many
    requests share a hot cell. Unreached cells give NULL. Links are packed, one
    row per search and tile, as ``walk_paths`` reads them.
    """
    t, p = tile, tile + 2
    pts = (points.select("raster_id", "dir", "bucket", "slot", "r", "c").distinct()
           .withColumn("tr", F.floor(F.col("r") / t).cast("int"))
           .withColumn("tc", F.floor(F.col("c") / t).cast("int")))
    if not with_links:  # only groups that hold asked-for points are worked out again
        state = state.join(pts.select(*GROUP_KEYS).distinct(), GROUP_KEYS, "left_semi")

    def fn(st: pd.DataFrame, q: pd.DataFrame) -> pd.DataFrame:
        dist = q[["raster_id", "dir", "bucket", "slot", "r", "c"]].assign(dist=np.nan, tr=None, tc=None, links=None)
        if st.empty:
            return dist
        srow, d, w, reached = _solve(st, p)
        if len(q):
            vals = d[q["slot"].to_numpy(np.int64),
                     (q["r"].to_numpy(np.int64) % t) + 1, (q["c"].to_numpy(np.int64) % t) + 1]
            dist["dist"] = np.where(np.isfinite(vals), vals, np.nan)
        if not with_links:
            return dist
        links = [K.pack_links(K.pointers(d[[slot]], w, int(srow["dir"]) == REVERSE))[0] for slot in reached]
        own = pd.DataFrame({k: [srow[k]] * len(reached) for k in GROUP_KEYS}).assign(
            slot=reached, r=None, c=None, dist=np.nan, links=links)
        return pd.concat([x for x in (dist, own) if len(x)] or [dist])[_READ_SCHEMA.names]

    out = (_with_tiles(state, tiles).groupBy(*GROUP_KEYS)
           .cogroup(_spread(pts, *GROUP_KEYS).groupBy(*GROUP_KEYS)).applyInPandas(fn, _READ_SCHEMA))
    links = None
    if with_links:
        out = _checkpoint(out)
        links = out.where(F.col("links").isNotNull()).select(*GROUP_KEYS, "slot", "links")
    found = out.where(F.col("links").isNull()).drop("tr", "tc", "links")
    return found.withColumn("dist", F.when(~F.isnan("dist"), F.col("dist"))), links


_FIELD_SCHEMA = T.StructType([
    T.StructField("raster_id", T.StringType()),
    T.StructField("dir", T.IntegerType()),
    T.StructField("bucket", T.IntegerType()),
    T.StructField("slot", T.IntegerType()),
    T.StructField("r", T.IntegerType()),
    T.StructField("c", T.IntegerType()),
    T.StructField("dist", T.DoubleType()),
    T.StructField("link_r", T.IntegerType()),
    T.StructField("link_c", T.IntegerType()),
])


def distance_field(state: DataFrame, tiles: DataFrame, tile: int = DEFAULT_TILE) -> DataFrame:
    """Every reached (search, cell) with its distance and link (predecessor for
    forward searches, successor for reverse ones); NULL link at the source."""
    t, p = tile, tile + 2

    def fn(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        row, d, w, reached = _solve(pd.concat(rows), p)
        mv = np.array(K.MOVES + [(0, 0)], dtype=np.int64)
        for slot in reached:
            ptr = K.pointers(d[[slot]], w, int(row["dir"]) == REVERSE)[0]
            inner = d[slot, 1:t + 1, 1:t + 1]
            lr, lc = np.nonzero(np.isfinite(inner))
            k = ptr[lr, lc]
            r, c = lr + int(row["tr"]) * t, lc + int(row["tc"]) * t
            has = k >= 0
            yield pd.DataFrame({
                "raster_id": row["raster_id"], "dir": int(row["dir"]),
                "bucket": int(row["bucket"]), "slot": np.int32(slot),
                "r": r.astype(np.int32), "c": c.astype(np.int32),
                "dist": inner[lr, lc],
                "link_r": pd.arrays.IntegerArray(np.where(has, r + mv[k, 0], 0).astype(np.int32), ~has),
                "link_c": pd.arrays.IntegerArray(np.where(has, c + mv[k, 1], 0).astype(np.int32), ~has),
            })

    return _with_tiles(state, tiles).groupBy(*GROUP_KEYS).applyInPandas(fn, _FIELD_SCHEMA)


# Rows exchanged by the walks. kind: 'S' links of one search in one tile, 'C' a
# walk that enters the tile at (r, c) as its k-th cell, 'P' a piece of a walk
# (from that cell on, vals = its packed moves), 'D' the end of a walk of k cells.
_WALK_SCHEMA = T.StructType([
    T.StructField("raster_id", T.StringType()),
    T.StructField("dir", T.IntegerType()),
    T.StructField("bucket", T.IntegerType()),
    T.StructField("tr", T.IntegerType()),
    T.StructField("tc", T.IntegerType()),
    T.StructField("slot", T.IntegerType()),
    T.StructField("wid", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("k", T.IntegerType()),
    T.StructField("r", T.IntegerType()),
    T.StructField("c", T.IntegerType()),
    T.StructField("vals", T.BinaryType()),
])
_WALK_COLS = [f.name for f in _WALK_SCHEMA.fields]


def _shape_walk(df: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    cols = []
    for f in _WALK_SCHEMA.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols, *extra)


def _walk_groups(tile: int):
    """Advance every cursor of a (raster, dir, bucket, tile) group along its
    links until it ends (kind 'D') or leaves the tile (a new cursor 'C').

    All cursors of the group step together: one NumPy step moves each live
    cursor by one cell, so the Python loop runs once per step of the longest
    walk inside the tile, not once per cell of every walk.
    """
    t = tile
    mv = np.array(K.MOVES, dtype=np.int64)

    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        kinds = pdf["kind"].to_numpy()
        st = pdf[kinds == "S"].sort_values("slot")
        cur = pdf[kinds == "C"]
        if cur.empty or st.empty:
            return pd.DataFrame(columns=_WALK_COLS)
        ptr = K.unpack_links(st["vals"], t)
        pi = np.searchsorted(st["slot"].to_numpy(np.int64), cur["slot"].to_numpy(np.int64))
        r0, c0 = int(cur["tr"].iloc[0]) * t, int(cur["tc"].iloc[0]) * t
        lr = cur["r"].to_numpy(np.int64) - r0
        lc = cur["c"].to_numpy(np.int64) - c0
        taken = np.zeros(len(cur), dtype=np.int64)     # steps inside the tile
        ended = np.zeros(len(cur), dtype=bool)
        live = np.arange(len(cur))
        steps = []
        while live.size:
            q = ptr[pi[live], lr[live], lc[live]]
            ended[live[q < 0]] = True
            live, q = live[q >= 0], q[q >= 0]
            lr[live] += mv[q, 0]
            lc[live] += mv[q, 1]
            inside = (lr[live] >= 0) & (lr[live] < t) & (lc[live] >= 0) & (lc[live] < t)
            live, q = live[inside], q[inside]
            taken[live] += 1
            step = np.zeros(len(cur), dtype=np.uint8)
            step[live] = q
            steps.append(step)
        moves = np.ascontiguousarray(np.array(steps).T)
        pieces = cur.assign(kind="P", vals=[K.pack_moves(m[:n]) for m, n in zip(moves, taken, strict=True)])
        after = cur.assign(kind=np.where(ended, "D", "C"), k=cur["k"] + taken + 1, r=lr + r0, c=lc + c0,
                           tr=(lr + r0) // t, tc=(lc + c0) // t)
        return pd.concat([pieces, after])[_WALK_COLS]

    return fn


def walk_paths(links: DataFrame, walks: DataFrame, tile: int = DEFAULT_TILE,
               walks_per_group: int = DEFAULT_WALKS_PER_GROUP) -> tuple[DataFrame, DataFrame]:
    """Follow links from each walk's cell back to its search's source.

    ``links``: those of ``lookup``. ``walks``: (wid, raster_id, dir, bucket,
    slot, r, c) with reached cells. Returns (pieces, ends): pieces (wid, k, r,
    c, moves) hold the cells of a walk inside one tile, numbered from the
    walk's start, for ``piece_cells``; ends are (wid, length).

    Each round counts the walks per (search group, tile); a group with more
    than ``walks_per_group`` walks is split into parts by a hash of the walk
    id, and its links are copied to every part, so no task follows more
    than that many walks however many legs share one search.
    """
    t = tile
    cursors = _shape_walk(walks.select(
        "raster_id", "dir", "bucket", "slot", "wid", "r", "c",
        F.floor(F.col("r") / t).cast("int").alias("tr"),
        F.floor(F.col("c") / t).cast("int").alias("tc"),
        F.lit("C").alias("kind"), F.lit(0).alias("k")))
    cursors = _checkpoint(cursors)
    fn = _walk_groups(tile)
    outputs = []
    while not cursors.isEmpty():
        parts = cursors.groupBy(*GROUP_KEYS).agg(
            F.ceil(F.count(F.lit(1)) / F.lit(walks_per_group)).cast("int").alias("_parts"))
        cur = (cursors.join(parts, GROUP_KEYS)
               .withColumn("_part", F.pmod(F.xxhash64("wid"), F.col("_parts")).cast("int")))
        # Only the links of searches with walks in a tile this round are moved.
        sts = (links.withColumnRenamed("links", "vals")
               .join(cursors.select(*GROUP_KEYS, "slot").distinct(), [*GROUP_KEYS, "slot"], "left_semi")
               .join(parts, GROUP_KEYS, "left").withColumn("kind", F.lit("S"))
               .withColumn("_part", F.explode(F.sequence(F.lit(0), F.coalesce("_parts", F.lit(1)) - 1))))
        inp = cur.drop("_parts").unionByName(_shape_walk(sts, ("_part",)))
        out = _checkpoint(_spread(inp, *GROUP_KEYS, "_part").groupBy(*GROUP_KEYS, "_part").applyInPandas(fn, _WALK_SCHEMA))
        outputs.append(out.where(F.col("kind") != "C"))
        cursors = out.where(F.col("kind") == "C")
    if not outputs:
        outputs = [walks.sparkSession.createDataFrame([], _WALK_SCHEMA)]
    res = outputs[0]
    for o in outputs[1:]:
        res = res.unionByName(o)
    pieces = res.where(F.col("kind") == "P").select("wid", "k", "r", "c", F.col("vals").alias("moves"))
    ends = res.where(F.col("kind") == "D").select("wid", F.col("k").alias("length"))
    return pieces, ends


# Pieces of walks whose cells are laid out at a time.
_PIECES = 256


def piece_cells(pieces: DataFrame) -> DataFrame:
    """One row (route_id, seq, r, c) for each cell of pieces of routes.

    ``pieces``: (route_id, seq, step, r, c, moves), where seq is the position
    of the piece's first cell on the route and step, 1 or -1, leads to the next.
    """
    def fn(batches):
        mv = np.array(K.MOVES, dtype=np.int32)
        for batch in batches:
            for at in range(0, batch.num_rows, _PIECES):
                part = batch.slice(at, _PIECES)
                first = {k: part.column(k).to_numpy(zero_copy_only=False) for k in ("seq", "step", "r", "c")}
                moves = [K.unpack_moves(m) for m in part.column("moves").to_pylist()]
                size = np.array([len(m) + 1 for m in moves])
                of, begin = np.repeat(np.arange(len(size)), size), np.cumsum(size) - size
                nth = np.arange(len(of)) - begin[of]
                shift = np.zeros((len(of), 2), dtype=np.int64)
                shift[nth > 0] = mv[np.frombuffer(b"".join(moves), dtype=np.uint8)]
                shift = shift.cumsum(axis=0)
                shift -= shift[begin][of]
                cols = [first["seq"][of] + nth * first["step"][of], first["r"][of] + shift[:, 0], first["c"][of] + shift[:, 1]]
                yield pa.RecordBatch.from_arrays(
                    [part.column("route_id").take(pa.array(of)), *[pa.array(x.astype(np.int32)) for x in cols]],
                    names=["route_id", "seq", "r", "c"])

    return _spread(pieces.select("route_id", "seq", "step", "r", "c", "moves"), "route_id", "seq").mapInArrow(
        fn, "route_id string, seq int, r int, c int")
