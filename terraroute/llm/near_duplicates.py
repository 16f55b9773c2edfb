"""Near-duplicate documents by min-max hashing.

Every hash function is evaluated once per shingle and gives two signature
values: the smallest and the largest hash. Both agree between two sets with a
probability equal to their Jaccard similarity, so half the evaluations give a
signature of the same length. Bands of the signature find candidates; every
link is then confirmed on the whole shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terraroute.llm.common import materialise
from terraroute.llm.components import connected_components
from terraroute.llm.word_hashes import mix, word_hashes
from terraroute.session import ensure_package_on_workers

WORDS = 5
SIMILARITY = 75  # per cent
HASHES = 64
ROWS = 4  # signature values per band

_SKETCH = ("id long, n_shingles long, d1 long, d2 long, bands array<long>, "
           "bits array<long>, shingles array<int>")
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BLOCK = 1 << 13  # shingles hashed at a time


def shingle_sets(texts: list[bytes], words: int = WORDS) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct 64-bit hashes of its word shingles.

    A-Z are lower-cased and words end at ASCII white space. A text with fewer
    words than a shingle is one shingle; without words the set is empty.
    """
    for found, counts in word_hashes(texts):
        ends = np.cumsum(counts)
        joined = np.zeros(max(0, len(found) - words + 1), np.uint64)
        for k in range(words):
            joined = mix(joined + found[k:len(found) - words + 1 + k])
        for n, end in zip(counts, ends, strict=True):
            if n >= words:
                each = np.sort(joined[end - n:end - words + 1])
                yield each[np.concatenate([[True], each[1:] != each[:-1]])]
            else:
                whole = np.full(min(n, 1), n, np.uint64)
                for k in range(end - n, end):
                    whole = mix(whole + found[k])
                yield whole


@cache
def _multipliers(count: int) -> np.ndarray:
    """Odd multipliers, two for each hash function."""
    return np.random.default_rng(7).integers(1, 2**32, (2, count, 1), dtype=np.uint32) | np.uint32(1)


def min_max_signature(shingles: np.ndarray, count: int = HASHES) -> np.ndarray:
    """``2 * count`` values: the minima, then the maxima, of ``count`` hash functions."""
    a, b = _multipliers(count)
    low = np.full(count, 2**32 - 1, np.uint32)
    high = np.zeros(count, np.uint32)
    x = (shingles >> np.uint64(32)).astype(np.uint32)
    for k in range(0, len(x), _BLOCK):
        v = x[None, k:k + _BLOCK] * a
        v ^= v >> np.uint32(15)
        v *= b
        np.minimum(low, v.min(axis=1), out=low)
        np.maximum(high, v.max(axis=1), out=high)
    return np.concatenate([low, high])


def _sketch(batches: Iterator[pa.RecordBatch], hashes: int, rows: int) -> Iterator[pa.RecordBatch]:
    bands = 2 * hashes // rows
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            part = batch.slice(start, 500)
            sets = list(shingle_sets([x or b"" for x in part.column(1).to_pylist()]))
            n = np.array([len(s) for s in sets])
            signatures = np.zeros((len(sets), 2 * hashes), np.uint32)
            for k in np.flatnonzero(n):
                signatures[k] = min_max_signature(sets[k], hashes)
            keys = np.arange(1, bands + 1, dtype=np.uint64) * _STEP
            for values in np.moveaxis(signatures[:, :bands * rows].reshape(-1, bands, rows), 2, 0):
                keys = mix(keys + values)
            flat = np.concatenate(sets)
            ends = np.concatenate([[0], np.cumsum(n)])
            totals, mixed = (np.cumsum(np.append(np.uint64(0), x), dtype=np.uint64) for x in (flat, mix(flat + _STEP)))
            yield pa.RecordBatch.from_arrays([
                part.column(0), pa.array(n, pa.int64()),
                *(pa.array((x[ends[1:]] - x[ends[:-1]]).view(np.int64)) for x in (totals, mixed)),
                _lists(keys.view(np.int64)[n > 0], np.where(n > 0, bands, 0)),
                _lists(_two_bits(signatures)[n > 0], np.where(n > 0, 2 * -(-2 * hashes // 64), 0)),
                _lists((flat >> np.uint64(32)).astype(np.uint32).view(np.int32), n),
            ], names=["id", "n_shingles", "d1", "d2", "bands", "bits", "shingles"])


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.ravel()))


def _two_bits(signatures: np.ndarray) -> np.ndarray:
    """Two bits of every signature value: words of first bits, then as many of second bits."""
    bits = np.stack([signatures & 1, (signatures >> 1) & 1], axis=1).astype(np.uint8)
    bits = np.pad(bits, ((0, 0), (0, 0), (0, -bits.shape[2] % 64)))
    return np.packbits(bits, axis=2).reshape(len(bits), -1).view(np.int64)


def _alike(hashes: int, similarity: int) -> Column:
    """Whether the signature bits of p and q allow the similarity.

    Both bits of a value agree with probability J + (1 - J) / 4. Pairs more
    than five standard deviations below what the similarity gives are left out,
    which loses fewer than one link at the limit in a million.
    """
    values = 2 * hashes
    chance = similarity / 100 + (1 - similarity / 100) / 4
    differ = values * (1 - chance) + 5 * (values * chance * (1 - chance)) ** 0.5
    words = -(-values // 64)
    other = [F.bit_count(F.col("p.bits")[k].bitwiseXOR(F.col("q.bits")[k])
                         .bitwiseOR(F.col("p.bits")[k + words].bitwiseXOR(F.col("q.bits")[k + words])))
             for k in range(words)]
    return sum(other[1:], other[0]) <= int(differ) + 1


def _confirmed(pairs: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """The pairs (a, b) whose whole shingle sets are similar enough."""
    side = lambda c: sets.select(F.col("id").alias(c), F.col("n_shingles").alias(f"n_{c}"),
                                 F.col("shingles").alias(f"s_{c}"))
    both = F.size(F.array_intersect("s_a", "s_b"))
    return (pairs.join(side("b"), "b").join(side("a"), "a")
            .where(100 * both >= similarity * (F.col("n_a") + F.col("n_b") - both))
            .select("a", "b"))


def _links_between(placed: DataFrame, sets: DataFrame, hashes: int, similarity: int) -> DataFrame:
    """Links (a, b) between different components that share a bucket.

    ``placed`` has (bucket, id, component). The join condition holds the whole
    test, cheap parts first, so pairs that fail never become rows; a pair is
    tested in the first bucket it shares.
    """
    rows = placed.join(sets, "id")
    p, q = rows.alias("p"), rows.alias("q")
    both = F.size(F.array_intersect("p.shingles", "q.shingles"))
    total = F.col("p.n_shingles") + F.col("q.n_shingles")
    linked = ((F.col("p.bucket") == F.col("q.bucket")) & (F.col("p.id") < F.col("q.id"))
              & (F.col("p.component") != F.col("q.component"))
              & (100 * F.least("p.n_shingles", "q.n_shingles")
                 >= similarity * F.greatest("p.n_shingles", "q.n_shingles"))
              & _alike(hashes, similarity)
              & (F.array_intersect("p.bands", "q.bands")[0] == F.col("p.bucket"))
              & (100 * both >= similarity * (total - both)))
    return p.join(q, linked).select(F.col("p.id").alias("a"), F.col("q.id").alias("b"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    similarity: int = SIMILARITY, hashes: int = HASHES, rows: int = ROWS) -> DataFrame:
    """(id, n_shingles, component) for every row of ``docs``.

    ``component`` is the smallest id reachable over links between documents
    whose shingle sets have a Jaccard similarity of at least ``similarity``
    per cent.

    * Documents with equal sets are one class, found by a grouped minimum, so
      large groups of copies never meet in a task.
    * In each band bucket every class is compared with the bucket's most
      central class (the one that shares the most buckets with others), a
      number of pairs in proportion to the rows.
    * In buckets that still hold several components afterwards, all documents
      of different components are compared, so no link is lost to the shortcut.

    Null and empty texts have no shingles and link with nothing. Rows that
    repeat an id are one document. An empty table gives an empty result; other
    columns of ``docs`` are not read.
    """
    ensure_package_on_workers(docs.sparkSession)
    sketches = materialise(
        docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
        .mapInArrow(lambda batches: _sketch(batches, hashes, rows), _SKETCH), "sketches")
    filled = sketches.where("n_shingles > 0")
    classes = materialise(filled.groupBy("d1", "d2", "n_shingles").agg(F.min("id").alias("first")), "classes")
    firsts = classes.select(F.col("first").alias("id")).distinct()

    entries = (filled.select("id", "bands").join(firsts, "id", "left_semi")
               .select("id", F.explode("bands").alias("bucket")))
    shared = entries.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    entries = materialise(entries.join(shared, "bucket"), "buckets")
    central = entries.groupBy("id").agg(F.sum("size").alias("weight"))
    sets = materialise(filled.drop("d1", "d2").join(central, "id", "left_semi")
                       .dropDuplicates(["id"]), "sets")
    leaders = (entries.join(central, "id").groupBy("bucket")
               .agg(F.max(F.struct("weight", -F.col("id"))).alias("top"))
               .select("bucket", (-F.col("top")["col2"]).alias("leader")))
    first = materialise(
        entries.join(leaders, "bucket").where("id != leader")
        .select(F.least("id", "leader").alias("a"), F.greatest("id", "leader").alias("b")).distinct(), "pairs")
    links = materialise(_confirmed(first, sets, similarity), "links")

    # What the comparison with the central class left apart.
    labels = connected_components(links)
    placed = (entries.join(labels, F.col("id") == F.col("node"), "left")
              .select("bucket", "id", F.coalesce("component", "id").alias("component")))
    mixed = (placed.groupBy("bucket").agg(F.min("component").alias("x"), F.max("component").alias("y"),
                                          F.count(F.lit(1)).alias("size"))
             .where("x != y AND size > 2").select("bucket"))
    placed = materialise(placed.join(mixed, "bucket", "left_semi"), "mixed")
    more = materialise(_links_between(placed, sets, hashes, similarity), "links")
    if more.isEmpty():
        final = labels
    else:
        final = connected_components(links.unionByName(more))

    of_class = (classes.join(final, F.col("first") == F.col("node"), "left")
                .select("d1", "d2", "n_shingles", F.coalesce("component", "first").alias("component")))
    return (sketches.select("id", "n_shingles", "d1", "d2")
            .join(of_class, ["d1", "d2", "n_shingles"], "left")
            .select("id", "n_shingles", F.coalesce("component", "id").alias("component")))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near duplicates: the one with the smallest id.

    All columns stay as they are. Documents without words are all kept, and of
    rows that repeat an id one stays. Rows without an id are kept.
    """
    found = near_duplicates(docs.where(F.col(id_col).isNotNull()), id_col, text_col)
    dropped = found.where("id != component").select(F.col("id").alias(id_col)).distinct()
    kept = docs.where(F.col(id_col).isNotNull()).join(dropped, id_col, "left_anti").select(docs.columns)
    return kept.dropDuplicates([id_col]).unionByName(docs.where(F.col(id_col).isNull()))
