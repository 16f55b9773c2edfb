"""Shards of near-equal size by sampled splitters.

A size-weighted sample of keys gives the quantiles that cut the key space into
many ranges. Ranges that turn out overfull, because one key holds much of the
data or because there is much of it, are divided by a hash of the record's id
into pieces that one task can sort. Neighbouring pieces then fill the shards in
turn.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terraroute.llm.common import materialise

RANGES_PER_SHARD = 64
PIECE_BYTES = 256 << 20
DRAWS_PER_RANGE = 32


def text_size(text_col: str = "text") -> Column:
    """UTF-8 bytes of the text plus one for its end; null counts as empty."""
    return (F.coalesce(F.octet_length(F.col(text_col)), F.lit(0)) + 1).cast("long")


def range_of(key: Column, splitters: list[float]) -> Column:
    """How many of the sorted ``splitters`` are at or below ``key``.

    The splitters are searched in two steps of about the square root of their
    number: which block, then where in it.
    """
    if not splitters:
        return F.lit(0)
    block = math.isqrt(len(splitters)) + 1
    below = lambda values: F.size(F.filter(values, lambda s: s <= key))
    blocks = [splitters[k:k + block] for k in range(0, len(splitters), block)]
    full = below(F.lit([b[-1] for b in blocks]))
    inside = below(F.get(F.array(*[F.lit(b) for b in blocks]), full))
    return F.when(full == len(blocks), len(splitters)).otherwise(full * block + inside)


def weighted_splitters(rows: DataFrame, ranges: int, total: int) -> list[float]:
    """Quantiles of ``key`` over draws in proportion to ``size``, ``DRAWS_PER_RANGE`` for each range.

    A row is drawn once for each full step of its size, and once more with the
    chance of the remainder, decided by a hash.
    """
    step = max(1.0, total / (ranges * DRAWS_PER_RANGE))
    chance = F.shiftrightunsigned(F.xxhash64("key", "id"), 11) / F.lit(float(2**53))
    draws = rows.select("key", F.floor(F.col("size") / step + chance).alias("draws")).where("draws > 0")
    cuts = F.lit([k / ranges for k in range(1, ranges)])
    found = draws.agg(F.percentile("key", cuts, F.col("draws"))).first()[0] or []
    return sorted(set(found))


def _fill(pieces: list, shards: int, tolerance: float = 0.01) -> tuple[list[int], list[int]]:
    """Shard and first slot of each piece (range, bytes, rows), in order.

    A shard ends at the piece edge nearest to its share, or at an edge between
    ranges if one lies within the tolerance, as that keeps equal keys together.
    """
    total = sum(p[1] for p in pieces)
    edges, done = [], 0
    for k, (r, size, _) in enumerate(pieces):
        done += size
        edges.append((done, k + 1, k + 1 == len(pieces) or pieces[k + 1][0] != r))
    cuts = []
    for k in range(1, shards):
        want = total * k / shards
        off = lambda e: abs(e[0] - want)
        near = [e for e in edges if e[2] and off(e) <= tolerance * total / shards]
        cuts.append(min(near or edges, key=off)[1])
    shard = [sum(c <= k for c in cuts) for k in range(len(pieces))]
    slots, used = [], [0] * shards
    for s, (_, _, n) in zip(shard, pieces, strict=True):
        slots.append(used[s])
        used[s] += n
    return shard, slots


def shard_records(docs: DataFrame, shards: int = 8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with ``shard`` (0 up to ``shards``) and ``slot`` (gapless from 0 in each shard).

    The shards' bytes are near equal. The key is a hash of the text, so equal
    texts share a shard unless they fill more than a small part of one. Each
    record moves once, to the task of its piece. Null texts count as empty,
    columns called shard or slot are replaced, and an empty table stays empty.
    """
    kept = [c for c in docs.columns if c not in ("shard", "slot")]
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), F.col(id_col).cast("string").alias("id"),
                       text_size(text_col).alias("size"),
                       F.shiftrightunsigned(F.xxhash64(text), 12).cast("double").alias("key"))
    light = materialise(rows.drop("row"), "keys")
    total, count = light.agg(F.sum("size"), F.count(F.lit(1))).first()
    if not count:
        return docs.select(*kept, F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))
    ranges = shards * RANGES_PER_SHARD
    splitters = weighted_splitters(light, ranges, total)
    place = range_of(F.col("key"), splitters)

    held = {r["r"]: r for r in light.groupBy(place.alias("r")).agg(F.sum("size").alias("b"), F.count(F.lit(1)).alias("n"))
            .collect()}
    need = lambda r: max(r["b"] * ranges / total / 2, r["n"] * ranges / count / 2, r["b"] / PIECE_BYTES)
    parts = [max(1, math.ceil(need(held[r]))) if r in held else 1 for r in range(len(splitters) + 1)]
    first = [0]
    for p in parts:
        first.append(first[-1] + p)
    part = F.pmod(F.xxhash64("id"), F.get(F.lit(parts), place))
    piece = (F.get(F.lit(first), place) + part).cast("int")

    filled = {r["p"]: r for r in light.groupBy(piece.alias("p")).agg(F.sum("size").alias("b"), F.count(F.lit(1)).alias("n"))
              .collect()}
    pieces = [(r, filled[k]["b"], filled[k]["n"]) if k in filled else (r, 0, 0)
              for r, p in enumerate(parts) for k in range(first[r], first[r] + p)]
    shard, slots = _fill(pieces, shards)
    places = docs.sparkSession.createDataFrame(pd.DataFrame({"piece": range(len(pieces)), "shard": shard, "first": slots}),
                                               "piece int, shard int, first long")
    inside = F.row_number().over(Window.partitionBy("piece").orderBy("key", "id")) - 1
    return (rows.withColumn("piece", piece).withColumn("inside", inside).join(F.broadcast(places), "piece")
            .select("row.*", "shard", (F.col("first") + F.col("inside")).alias("slot")))
