"""NumPy kernels run inside Spark tasks by the tile-based shortest-path engine.

A tile is a T x T block of cells stored with a one-cell halo, so arrays are
P x P with P = T + 2. Distances of a bucket of searches are one array of shape
(n, P, P); halo cells hold the latest border values of the neighbouring tiles.

Costs are entered-cell costs: moving into cell v costs W[v], times 1.414 on a
diagonal. A forward search relaxes a cell from its neighbours using the cell's
own cost; a reverse search (distances *to* a goal) relaxes a cell from its
neighbours using the neighbour's cost, since that is the cell the forward move
would enter. Every candidate is an exact float sum ``D[u] + w``, so the fixpoint
is the least such sum whatever the relaxation order.
"""

from __future__ import annotations

import zlib
from itertools import count

import numpy as np

# The eight moves as (row step, column step), in order of the neighbour's (r, c).
MOVES = [(-1, -1), (-1, 0), (-1, 1), (0, -1), (0, 1), (1, -1), (1, 0), (1, 1)]
DIAGONAL = 1.414
INF = np.inf


def tile_arrays(buf: bytes, p: int):
    """Split a tile blob into entering costs W (inf = impassable) and the
    in-raster mask E."""
    n = p * p
    w = np.frombuffer(buf, dtype=np.float64, count=n).reshape(p, p)
    e = np.frombuffer(buf, dtype=np.uint8, count=n, offset=n * 8).reshape(p, p).astype(bool)
    return w, e


def tile_blob(w: np.ndarray, e: np.ndarray) -> bytes:
    return w.astype(np.float64).tobytes() + e.astype(np.uint8).tobytes()


def edges(d: np.ndarray) -> bytes:
    """The two outermost rows and columns on each side of padded tiles: what the
    neighbours sent and what they were sent."""
    k = [0, 1, -2, -1]
    return d[:, k, :].tobytes() + d[:, :, k].tobytes()


def from_edges(buf: bytes | None, seeds, n: int, p: int) -> np.ndarray:
    """Padded tiles with their edges, if known, and seeds (flattened slot, row,
    column triples). Relaxing them gives the inner distances."""
    d = np.full((n, p, p), INF)
    if buf is not None:
        k = [0, 1, -2, -1]
        rows, cols = np.frombuffer(buf, dtype=np.float64).reshape(2, -1)
        d[:, k, :] = rows.reshape(n, 4, p)
        d[:, :, k] = cols.reshape(n, p, 4)
    slot, r, c = np.asarray(seeds, dtype=np.int64).reshape(-1, 3).T
    d[slot, r + 1, c + 1] = 0.0
    return d


# Cells of padded tiles that are relaxed at a time. Few enough to stay near the CPU.
_CELLS = 4_000_000


def relax(d: np.ndarray, w: np.ndarray, e: np.ndarray, reverse: bool, slots: np.ndarray | None = None) -> None:
    """Relax the interior of ``d`` in place to a local fixpoint, for all searches or those in ``slots``."""
    slots = np.arange(len(d)) if slots is None else slots
    step = max(1, _CELLS // w.size)
    for at in range(0, len(slots), step):
        some = slots[at:at + step]
        d[some] = _relaxed(d[some], w, e, reverse)


def _relaxed(d: np.ndarray, w: np.ndarray, e: np.ndarray, reverse: bool) -> np.ndarray:
    """Padded tiles at their fixpoint.

    Cells are taken up in the order of their distance, those within the mean
    cost of a cell of the nearest one together, so nearly every cell is taken up
    once. One that gets a smaller value later is taken up again.
    """
    p = d.shape[1]
    beyond = np.full(p + 1, INF)    # where steps from the outermost cells may lead
    inner = np.zeros((p, p), dtype=bool)
    inner[1:-1, 1:-1] = True
    open_ = inner & e if reverse else inner
    price = np.append(w, beyond)
    into = np.append(np.where(open_, 0.0 if reverse else w, INF), beyond)
    far = into * DIAGONAL
    costs = w[np.isfinite(w)]
    width = costs.mean() if costs.size else 0.0
    dist = np.append(d, beyond)
    waiting = np.isfinite(dist)
    cells = np.flatnonzero(waiting)
    while cells.size:
        known = dist[cells]
        near = known <= known.min() + width
        now, known = cells[near], known[near]
        found = [cells[~near]]
        waiting[now] = False
        at = now % (p * p)
        straight, diagonal = (known + price[at], known + price[at] * DIAGONAL) if reverse else (known, known)
        for dr, dc in MOVES:
            to = now + (dr * p + dc)
            new = diagonal + far[at + (dr * p + dc)] if dr and dc else straight + into[at + (dr * p + dc)]
            less = new < dist[to]
            to = to[less]
            dist[to] = new[less]
            to = to[~waiting[to]]
            waiting[to] = True
            found.append(to)
        cells = np.concatenate(found)
    return dist[:d.size].reshape(d.shape)


def pointers(d: np.ndarray, w: np.ndarray, reverse: bool) -> np.ndarray:
    """Index into MOVES of each interior cell's link, or -1.

    Forward: the predecessor, the smallest (r, c) neighbour n with
    D[n] + w(n -> v) == D[v]. Reverse: the successor, the smallest neighbour n
    with D[n] + w(v -> n) == D[v]. Sources (distance 0) and unreached cells get -1.
    """
    n, p, _ = d.shape
    t = p - 2
    wd = w * DIAGONAL
    centre = d[:, 1:t + 1, 1:t + 1]
    live = np.isfinite(centre) & (centre > 0)
    res = np.full((n, t, t), -1, dtype=np.int8)
    for k, (dr, dc) in enumerate(MOVES):
        wk = wd if dr != 0 and dc != 0 else w
        nb = d[:, 1 + dr:t + 1 + dr, 1 + dc:t + 1 + dc]
        if reverse:
            cand = nb + wk[1 + dr:t + 1 + dr, 1 + dc:t + 1 + dc]
        else:
            cand = nb + wk[1:t + 1, 1:t + 1]
        hit = live & (res < 0) & (cand == centre)
        res[hit] = k
    return res


def pack_links(ptr: np.ndarray) -> list[bytes]:
    """Each search's pointers in half a byte a cell, compressed: neighbours mostly point the same way."""
    x = (ptr.reshape(len(ptr), -1) + 1).astype(np.uint8)
    x = np.pad(x, ((0, 0), (0, x.shape[1] % 2)))
    return [zlib.compress(row.tobytes(), 1) for row in x[:, ::2] << 4 | x[:, 1::2]]


def unpack_links(packed, t: int) -> np.ndarray:
    """The pointers of searches from ``pack_links``."""
    x = np.frombuffer(b"".join(map(zlib.decompress, packed)), dtype=np.uint8).reshape(len(packed), -1)
    x = np.stack([x >> 4, x & 15], axis=2).reshape(len(x), -1)[:, :t * t]
    return x.reshape(-1, t, t).astype(np.int8) - 1


def pack_moves(moves: np.ndarray) -> bytes:
    """The moves of a walk, compressed: most repeat the ones before."""
    return zlib.compress(moves.tobytes(), 1)


def unpack_moves(packed: bytes) -> bytes:
    """One byte for each move from ``pack_moves``."""
    return zlib.decompress(packed)


def halo_slices(side: int, t: int):
    """Where the segment sent by the neighbour in direction MOVES[side] (as seen
    from the sender) lands in the receiver's padded array, and where the sender
    reads it from its own padded array."""
    dr, dc = MOVES[side]
    p = t + 2
    # Sender -> receiver at (tr + dr, tc + dc). Sender reads its border facing
    # the receiver; the receiver stores it in its opposite halo.
    src_r = slice(1, 2) if dr == -1 else (slice(t, t + 1) if dr == 1 else slice(1, t + 1))
    src_c = slice(1, 2) if dc == -1 else (slice(t, t + 1) if dc == 1 else slice(1, t + 1))
    dst_r = slice(p - 1, p) if dr == -1 else (slice(0, 1) if dr == 1 else slice(1, t + 1))
    dst_c = slice(p - 1, p) if dc == -1 else (slice(0, 1) if dc == 1 else slice(1, t + 1))
    return (src_r, src_c), (dst_r, dst_c)
