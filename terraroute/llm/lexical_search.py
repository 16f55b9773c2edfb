"""The best documents for each item of a query set, by weighted term frequencies.

Documents become vectors of the terms that the items ask for, most frequent
term first, and documents whose vectors begin alike share a path in a tree.
Every node keeps, over all documents below it, each term's greatest frequency
and the least length factor, which bound what any of them can score. An item
descends the tree depth first, best child first, and leaves out all nodes whose
bound is below the last place of its list.

Each task builds trees over its own documents and hands on one short list per
item; these lists are merged. Items go to the tasks in blocks of bounded size.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from terraroute.llm.common import materialise
from terraroute.llm.terms import count_terms, term_table
from terraroute.session import ensure_package_on_workers

TOP = 50
BLOCK_BYTES = 16 << 20  # terms of items sent to the tasks at once
LEAF = 16  # documents of a leaf
DEPTH = 64  # terms by which paths are told apart
SCORED = 256  # documents scored together
TREE_TERMS = 4_000_000  # vector entries of one tree

_VECTOR = "id long, size long, terms array<int>, counts array<int>, totals boolean"
_HIT = "item int, id long, score long"
#: Ids sort as numbers, and rows without an id come last.
_NO_ID = 2**63 - 1


def _greatest(terms: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each distinct term with its greatest count."""
    order = np.argsort(terms, kind="stable")
    terms, counts = terms[order], counts[order]
    first = np.flatnonzero(np.r_[True, terms[1:] != terms[:-1]][:len(terms)])
    return terms[first], np.maximum.reduceat(counts, first) if len(first) else counts


class Postings:
    """Counts by term, each for one place out of ``size``."""

    def __init__(self, terms: np.ndarray, places: np.ndarray, counts: np.ndarray, size: int):
        order = np.argsort(terms, kind="stable")
        self.terms, self.places, self.counts, self.size = terms[order], places[order], counts[order], size

    def table(self, terms: np.ndarray) -> np.ndarray:
        """Counts of the asked terms, one row per place."""
        found = np.zeros((len(terms), self.size), np.int64)
        for row, start, end in zip(found, np.searchsorted(self.terms, terms), np.searchsorted(self.terms, terms, "right"), strict=True):
            row[self.places[start:end]] = self.counts[start:end]
        return found.T


class BestList:
    """The documents with the highest scores above 0; equal scores by ascending id."""

    def __init__(self, top: int):
        self.top, self.least = top, 1
        self.ids = self.scores = np.empty(0, np.int64)

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        good = scores >= self.least
        ids, scores = np.r_[self.ids, ids[good]], np.r_[self.scores, scores[good]]
        best = np.lexsort((ids, -scores))[:self.top]
        self.ids, self.scores = ids[best], scores[best]
        if len(best) == self.top:
            self.least = int(self.scores[-1])


class DocumentTree:
    """A tree over documents given as flat (document, term, count) arrays, sorted by document and term.

    Terms are numbered from the most frequent one. ``factors`` are the
    documents' length factors.
    """

    def __init__(self, docs: np.ndarray, terms: np.ndarray, counts: np.ndarray, factors: np.ndarray, ids: np.ndarray):
        size = len(ids)
        starts = np.searchsorted(docs, np.arange(size + 1))
        depth = np.arange(len(docs)) - starts[docs]
        near = depth < DEPTH
        paths = np.full((DEPTH, size), -1, np.int64)
        paths[depth[near], docs[near]] = terms[near]
        order = np.lexsort((factors, *paths[::-1]))
        self.paths, self.factors, self.ids = paths[:, order], factors[order], ids[order]
        place = np.empty(size, np.int64)
        place[order] = np.arange(size)
        self.documents = Postings(terms, place[docs], counts, size)
        self._vectors = [(terms[a:b], counts[a:b]) for a, b in zip(starts[order], starts[order + 1], strict=True)]
        self.ranges: list[tuple[int, int]] = []
        self.children: list[list[int]] = []
        self._maxima: list[tuple[np.ndarray, np.ndarray]] = []
        self.root = self._grow(0, size, 0)
        sizes = [len(terms) for terms, _ in self._maxima]
        self.nodes = Postings(*(np.concatenate(part) for part in (
            [terms for terms, _ in self._maxima], [np.full(n, k) for k, n in enumerate(sizes)],
            [counts for _, counts in self._maxima])), len(sizes))
        self.least_factors = np.array([self.factors[a:b].min() for a, b in self.ranges])
        del self._vectors, self._maxima, self.paths

    def _grow(self, start: int, end: int, depth: int) -> int:
        """Add the node of some documents with a common path, after its children; returns its number."""
        while depth < DEPTH and self.paths[depth, start] == self.paths[depth, end - 1]:
            depth += 1
        children = []
        if end - start > LEAF:
            if depth < DEPTH:
                step = self.paths[depth, start:end]
                cuts = [*(np.flatnonzero(step[1:] != step[:-1]) + start + 1), end]
            else:
                cuts = [*range(start + LEAF, end, LEAF), end]
            # Small neighbours share a leaf.
            at = start
            for last, cut in zip([start, *cuts], cuts, strict=False):
                if cut - at > LEAF and last > at:
                    children.append(self._grow(at, last, depth))
                    at = last
                if cut - at > LEAF or cut == end:
                    children.append(self._grow(at, cut, depth))
                    at = cut
        below = [self._maxima[c] for c in children] or self._vectors[start:end]
        self._maxima.append(_greatest(*(np.concatenate(part) for part in zip(*below, strict=True))))
        self.ranges.append((start, end))
        self.children.append(children)
        return len(self.ranges) - 1

    def search(self, terms: np.ndarray, weights: np.ndarray, best: BestList) -> None:
        """Add this tree's documents that belong on an item's list."""
        bounds = scores(self.nodes.table(terms), self.least_factors, weights).tolist()
        if bounds[self.root] < best.least:
            return
        counts = self.documents.table(terms)
        waiting: list[int] = []

        def score_waiting() -> None:
            rows = np.array(waiting, np.int64)
            best.add(self.ids[rows], scores(counts[rows], self.factors[rows], weights))
            waiting.clear()

        stack = [self.root]
        while stack:
            node = stack.pop()
            if bounds[node] < best.least:
                continue
            if self.children[node]:
                stack.extend(sorted(self.children[node], key=bounds.__getitem__))
                continue
            waiting.extend(range(*self.ranges[node]))
            if len(waiting) >= SCORED:
                score_waiting()
        score_waiting()


def scores(counts: np.ndarray, factors: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Weighted sums over terms of 10^9 tf div (1000 tf + 20 m), which grow with tf and fall with m."""
    return (10**9 * counts // (1000 * counts + 20 * factors[:, None])) @ weights


def _vectors(vocabulary: Broadcast):
    """Documents as counts of the known terms, then one row with the partition's document frequencies."""
    def of_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, table = vocabulary.value, term_table(digits=True)
        holding: Counter[int] = Counter()

        def rows(ids: list, sizes: list, vectors: list[dict], totals: bool) -> pa.RecordBatch:
            flat = pa.array(np.cumsum([0, *map(len, vectors)]), pa.int32())
            part = lambda of: pa.ListArray.from_arrays(flat, pa.array([x for v in vectors for x in of(v)], pa.int32()))
            return pa.record_batch({"id": pa.array(ids, pa.int64()), "size": pa.array(sizes, pa.int64()), "terms": part(dict.keys),
                                    "counts": part(dict.values), "totals": pa.array([totals] * len(ids), pa.bool_())})

        for batch in batches:
            sizes, vectors = [], []
            for text in batch.column("text").cast(pa.binary()):
                found = count_terms(text.as_py(), table)
                sizes.append(found.total())
                vectors.append({known[t]: n for t, n in found.items() if t in known})
                holding.update(vectors[-1].keys())
            yield rows(batch.column("id").to_pylist(), sizes, vectors, False)
        yield rows([None], [0], [dict(holding)], True)
    return of_partition


def _trees(batches: Iterator[pa.RecordBatch], numbers: np.ndarray) -> Iterator[DocumentTree]:
    """Trees over the documents of a partition, a few thousand at a time."""
    for batch in batches:
        start = 0
        ends = batch.column("terms").offsets.to_numpy()
        while start < len(batch):
            end = max(start + 1, int(np.searchsorted(ends, ends[start] + TREE_TERMS, "right")) - 1)
            part = batch.slice(start, end - start)
            terms = numbers[part.column("terms").flatten().to_numpy()]
            counts = part.column("counts").flatten().to_numpy().astype(np.int64)
            docs = np.repeat(np.arange(end - start), np.diff(ends[start:end + 1]))
            order = np.lexsort((terms, docs))
            yield DocumentTree(docs[order], terms[order], counts[order], part.column("factor").to_numpy(), part.column("id").to_numpy())
            start = end


def _search(asked: Broadcast, top: int):
    """Each item's best documents of a partition."""
    def of_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, items = asked.value
        lists = [BestList(top) for _ in items]
        for tree in _trees(batches, numbers):
            for (terms, weights), best in zip(items, lists, strict=True):
                tree.search(terms, weights, best)
        for k, best in enumerate(lists):
            yield pa.record_batch({"item": pa.array([k] * len(best.ids), pa.int32()), "id": pa.array(best.ids), "score": pa.array(best.scores)})
    return of_partition


def _item_blocks(items: DataFrame, item_col: str, text_col: str, block_bytes: int) -> Iterator[list[tuple[object, frozenset[bytes]]]]:
    """Items with their terms, read one by one and given out in blocks of about ``block_bytes``.

    Rows that share an id are one item with the terms of all of them.
    """
    table = term_table(digits=True)
    block, size = [], 0
    rows = items.groupBy(F.col(item_col).alias("id")).agg(F.collect_set(text_col).alias("texts"))
    for row in rows.toLocalIterator():
        terms = frozenset(t for text in row["texts"] for t in count_terms(text.encode(), table))
        block.append((row["id"], terms))
        size += sum(map(len, terms))
        if size >= block_bytes:
            yield block
            block, size = [], 0
    if block:
        yield block


def best_documents(docs: DataFrame, items: DataFrame, top: int = TOP, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The ``top`` highest-scoring documents of every item: ``item_col``, rank, ``id_col`` and score.

    Terms are runs of letters and digits, A-Z lower-cased. A term weighs more
    the fewer documents hold it; its part in a score grows with its frequency
    and shrinks with the document's length. Equal scores go by ascending id,
    which must be a whole number; rows without an id come last and keep a null.
    Null and empty texts have no terms: such documents are never found, and
    such items find nothing. Repeated documents all count. Other columns are
    ignored.

    The documents are read once for each block of items (``block_bytes`` of
    terms); only the terms of one block are held by the driver and the tasks.
    """
    spark = docs.sparkSession
    ensure_package_on_workers(spark)
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(_NO_ID)).alias("id"), F.col(text_col).alias("text"))
    key = items.schema[item_col].dataType.simpleString()
    found = []
    for block in _item_blocks(items, item_col, item_text_col, block_bytes):
        words = sorted(set().union(*(terms for _, terms in block)))
        vectors = materialise(texts.mapInArrow(_vectors(spark.sparkContext.broadcast({w: k for k, w in enumerate(words)})), _VECTOR), "term-vectors")
        n_docs, n_terms = vectors.agg(F.count_if(F.col("size") > 0), F.coalesce(F.sum("size"), F.lit(0))).first()
        holding = np.zeros(len(words), np.int64)
        for term, n in (vectors.where("totals").select(F.explode(F.arrays_zip("terms", "counts")).alias("t"))
                        .groupBy("t.terms").agg(F.sum("t.counts")).toLocalIterator()):
            holding[term] = n
        order = np.argsort(-holding, kind="stable")
        number = np.empty(len(words), np.int64)
        number[order] = np.arange(len(words))
        weight = np.array([floor(1000 * log((2 * n_docs + 2) / (2 * int(n) + 1))) for n in holding], np.int64)
        places = {w: k for k, w in enumerate(words)}
        asked = []
        for _, terms in block:
            at = np.array([places[t] for t in terms], np.int64)
            asked.append((number[at], weight[at]))
        # Products of lengths and document counts can pass 64 bits.
        factor = F.expr(f"50 + (CAST(50 * size AS DECIMAL(20, 0)) * {n_docs}) div {max(1, n_terms)}").cast("long")
        hits = (vectors.where(~F.col("totals") & (F.size("terms") > 0)).select("id", "terms", "counts", factor.alias("factor"))
                .mapInArrow(_search(spark.sparkContext.broadcast((number, asked)), top), _HIT))
        names = spark.createDataFrame([(k, name) for k, (name, _) in enumerate(block)], f"item int, name {key}")
        found.append(hits.join(F.broadcast(names), "item").drop("item"))
    if not found:
        return spark.createDataFrame([], f"`{item_col}` {key}, rank int, `{id_col}` long, score long")
    # Ids are not unique here, so lists are merged per item of each block.
    rank = F.row_number().over(Window.partitionBy("name").orderBy(F.desc("score"), "id"))
    return (reduce(DataFrame.unionByName, found).withColumn("rank", rank).where(F.col("rank") <= top)
            .select(F.col("name").alias(item_col), "rank", F.when(F.col("id") != _NO_ID, F.col("id")).alias(id_col), "score"))
