"""How far the vocabularies of a language's sources lie apart.

Tasks fold whole documents into stripes, one per language and term: in how many
documents the term stands, and how often in each source. A task that holds many
stripes hands them on and starts anew; Spark merges them by key. The merged
stripes of a few thousand terms at a time then give the differences between
sources, which are summed.

A source's share of a term is smoothed, so that terms it never uses count too.
All numbers are whole, in billionths, and exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from terraroute.llm.common import materialise
from terraroute.llm.terms import count_terms, term_table
from terraroute.session import ensure_package_on_workers

LEAST_DOCUMENTS = 30
TOP_TERMS = 50
SMOOTHING = 5
HELD_COUNTS = 400_000  # source counts that a task holds before it hands its stripes on
BLOCK_TERMS = 4096
BLOCK_SOURCES = 256

_STRIPE = "lang string, term string, documents long, sources array<string>, counts array<long>"
_DIVERGENCE = "lang string, source string, part string, item string, value long"
#: Stands in a stripe for documents, so that sources without any term are known too.
_DOCUMENT = b""


def shares(counts: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(10^9 * counts / total) for 0 <= counts <= total < 2^53, without overflow."""
    whole, rest = np.zeros_like(counts), counts
    for _ in range(3):
        more, rest = np.divmod(rest * 1000, total)
        whole = whole * 1000 + more
    return 1 + whole


def _fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Partial stripes of a partition's documents."""
    table = term_table()
    stripes: dict[str, dict[bytes, list]] = {}
    held = 0

    def hand_on() -> Iterator[pa.RecordBatch]:
        for lang, terms in stripes.items():
            yield pa.record_batch({
                "lang": pa.array([lang] * len(terms), pa.string()),
                "term": pa.array(list(terms), pa.binary()).cast(pa.string()),
                "documents": pa.array([s[0] for s in terms.values()], pa.int64()),
                "sources": pa.array([list(s[1]) for s in terms.values()], pa.list_(pa.string())),
                "counts": pa.array([list(s[1].values()) for s in terms.values()], pa.list_(pa.int64()))})

    for batch in batches:
        texts = batch.column("text").cast(pa.binary())
        for lang, source, text in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), texts, strict=True):
            terms = stripes.setdefault(lang, {})
            found = count_terms(text.as_py(), table)
            found[_DOCUMENT] = 1
            for term, n in found.items():
                stripe = terms.get(term)
                if stripe is None:
                    terms[term] = [1, {source: n}]
                    held += 1
                    continue
                stripe[0] += 1
                if source in stripe[1]:
                    stripe[1][source] += n
                else:
                    stripe[1][source] = n
                    held += 1
            if held >= HELD_COUNTS:
                yield from hand_on()
                stripes, held = {}, 0
    yield from hand_on()


def term_counts(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """Per language, how often each source uses each term that stands in enough documents.

    Columns lang, term, source, n. The row with the null source has the count
    of the whole language. Rows with the empty term count documents.
    """
    ensure_package_on_workers(docs.sparkSession)
    text_or_empty = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")]
    stripes = docs.select(*text_or_empty).mapInArrow(_fold, _STRIPE).repartition("lang", "term")
    documents = F.sum("documents").over(Window.partitionBy("lang", "term"))
    kept = stripes.withColumn("documents", documents).where((F.col("documents") >= least_documents) | (F.col("term") == ""))
    whole = F.struct(F.lit(None).cast("string").alias("sources"), F.aggregate("counts", F.lit(0).cast("long"), lambda a, n: a + n).alias("counts"))
    each = kept.select("lang", "term", F.explode(F.concat(F.arrays_zip("sources", "counts"), F.array(whole))).alias("s"))
    return each.groupBy("lang", "term", F.col("s.sources").alias("source")).agg(F.sum("s.counts").alias("n"))


def _differences(top: int, smoothing: int):
    def of_block(key: tuple, cells: pd.DataFrame, sources: pd.DataFrame) -> pd.DataFrame:
        """Differences between the sources of two blocks over some terms, and the terms that stand out."""
        lang, first, second, _ = key
        names = sources["source"].astype(object).where(sources["source"].notna(), None).to_numpy()
        known = {s: k for k, s in enumerate(names)}
        row, terms = pd.factorize(cells["term"])
        n = np.zeros((len(terms), len(names)), np.int64)
        n[row, [known[s if isinstance(s, str) else None] for s in cells["source"]]] = cells["n"]
        size = (sources["size"] + smoothing * sources["n_terms"]).to_numpy(np.int64)
        share = shares(n + smoothing, size)
        out = []
        own = sources["block"].to_numpy()
        others = {first: np.flatnonzero(own == second), second: np.flatnonzero(own == first)}
        whole = known.get(None)
        for k, name in enumerate(names):
            if name is None:
                continue
            of = others[own[k]]
            of = of[of != k]
            far = np.abs(share[:, of] - share[:, [k]]).sum(0)
            out.append(pd.DataFrame({"source": name, "part": "pair", "item": names[of], "value": far}))
            if whole is not None:
                over = np.where(n[:, k] > 0, share[:, k] - share[:, whole], 0)
                least = np.partition(over, -top)[-top] if len(over) > top else 0
                best = [(-over[t], terms[t].encode(), terms[t]) for t in np.flatnonzero((over >= least) & (over > 0))]
                best = sorted(best)[:top]
                out.append(pd.DataFrame({"source": name, "part": "term", "item": [b[2] for b in best], "value": [-b[0] for b in best]}))
        found = pd.concat(out, ignore_index=True) if out else pd.DataFrame(columns=["source", "part", "item", "value"])
        return found.assign(lang=lang)[["lang", "source", "part", "item", "value"]]
    return of_block


def source_divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top: int = TOP_TERMS,
                      smoothing: int = SMOOTHING) -> DataFrame:
    """How far each source of a language is from every other one, and the terms it uses most above average.

    ``docs`` has text, lang and source; nulls are read as ''. A language keeps
    the terms that stand in at least ``least_documents`` of its documents. Rows
    of part 'pair' have another source as item, rows of part 'term' one of the
    ``top`` terms. ``rank`` counts from 1 per source and part, by falling value,
    then by item. Sources without terms have rows too; without documents there
    are none. Other columns are ignored.

    Sources are compared in blocks and terms in parts, so a task's memory does
    not grow with the number of either.
    """
    counts = materialise(term_counts(docs, least_documents), "term-counts")
    cells = counts.where("term != ''")
    langs = (counts.groupBy("lang").agg(
        F.count_if(F.expr("source IS NULL AND term != ''")).alias("n_terms"),
        F.count_if(F.expr("source IS NOT NULL AND term = ''")).alias("n_sources"))
        .select("lang", "n_terms", F.ceil(F.greatest("n_terms", F.lit(1)) / BLOCK_TERMS).cast("int").alias("parts"),
                F.ceil(F.col("n_sources") / BLOCK_SOURCES).cast("int").alias("blocks")))
    sizes = counts.groupBy("lang", "source").agg(F.sum(F.when(F.col("term") != "", F.col("n")).otherwise(0)).alias("size"))
    langs, sizes = materialise(langs, "languages"), materialise(sizes, "source-sizes")

    # A source meets its own block and every other one; the whole language meets each block once.
    block = F.pmod(F.xxhash64("source"), "blocks").cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda j: F.struct(
        F.least(j, F.when(F.col("source").isNull(), j).otherwise(block)).alias("first"),
        F.greatest(j, F.when(F.col("source").isNull(), j).otherwise(block)).alias("second")))

    def dealt(rows: DataFrame) -> DataFrame:
        return rows.withColumn("at", F.explode(pairs)).withColumn("block", F.when(F.col("source").isNotNull(), block))

    left = dealt(cells.join(langs, "lang")).withColumn("terms", F.pmod(F.xxhash64("term"), "parts").cast("int"))
    right = dealt(sizes.join(langs, "lang")).withColumn("terms", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    left = left.select("lang", "at.first", "at.second", "terms", "term", "source", "n")
    right = right.select("lang", "at.first", "at.second", "terms", "source", "block", "size", "n_terms")
    keys = ["lang", "first", "second", "terms"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(_differences(top, smoothing), _DIVERGENCE)
    summed = found.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return summed.withColumn("rank", rank).where((F.col("part") == "pair") | (F.col("rank") <= top))
