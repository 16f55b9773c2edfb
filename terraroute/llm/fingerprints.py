"""Document fingerprints from closed syncmers, with SQL functions only.

A run of words is an anchor if its smallest inner word, by hash, is its first
or its last. That depends on the run alone, so the same passage gives the same
anchors wherever it stands. A fingerprint is all anchors of a text with their
positions: passages that two texts share are anchors at the same distance.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORDS = 4  # in a run
_SPACE = r"[\x20\x09-\x0D]+"


def _word_hashes(text: Column) -> Column:
    words = F.filter(F.split(F.coalesce(text, F.lit("")), _SPACE), lambda w: w != "")
    return F.transform(words, lambda w: F.xxhash64(w))


def _using(value: Column, result: Callable[[Column], Column]) -> Column:
    """``result`` of a value that it needs several times but that is computed once."""
    return F.transform(F.array(value), lambda x: result(x))[0]


def anchors(text: Column, words: int = WORDS) -> Column:
    """Closed syncmers of a text in order: array of (position in words, hash).

    A text with fewer words than a run has each of its words as an anchor; null
    and empty texts have none.
    """
    def found(hashes: Column) -> Column:
        runs = F.arrays_zip(*[F.slice(hashes, k + 1, F.greatest(F.size(hashes) - words + 1, F.lit(0))).alias(f"h{k}")
                              for k in range(words)])
        part = lambda run: [run[f"h{k}"] for k in range(words)]
        closed = F.transform(runs, lambda run, at: F.when(
            F.least(part(run)[0], part(run)[-1]) <= reduce(F.least, part(run)[1:-1]),
            F.struct(at.alias("position"), F.xxhash64(*part(run)).alias("hash"))))
        single = F.transform(hashes, lambda h, at: F.struct(at.alias("position"), h.alias("hash")))
        return F.when(F.size(hashes) < words, single).otherwise(F.array_compact(closed))

    return _using(_word_hashes(text), found)


def as_text(anchor: Column) -> Column:
    """Anchors as position:hash in hexadecimal digits, joined by commas."""
    return F.array_join(F.transform(anchor, lambda a: F.lower(F.concat_ws(":", F.hex(a["position"]), F.hex(a["hash"])))), ",")


def likeness(a: Column, b: Column) -> Column:
    """Share of common anchors (0 to 1) among all different anchors of two texts.

    Two texts without anchors are alike.
    """
    hashes = lambda anchor: F.array_distinct(F.transform(anchor, lambda x: x["hash"]))
    share = lambda n: F.when(n["all"] == 0, 1.0).otherwise((n["all"] - n["either"]) / n["either"])
    sizes = lambda x: F.struct((F.size(x["a"]) + F.size(x["b"])).alias("all"), F.size(F.array_union(x["a"], x["b"])).alias("either"))
    return _using(_using(F.struct(hashes(a).alias("a"), hashes(b).alias("b")), sizes), share)


def shared_passages(pairs: DataFrame, id_col: str = "id", a: str = "a", b: str = "b") -> DataFrame:
    """(id, start_a, start_b, words, anchors) of each passage that both texts of a pair have.

    ``a`` and ``b`` are the columns with the anchors of the two texts, and the id
    names the pair. A passage is a series of neighbouring anchors that stand at
    the same distance in both texts; ``words`` reaches from the start of its first
    anchor to the start of its last one. A run that occurs often in both texts
    gives a passage for each combination.
    """
    side = lambda name, as_: pairs.select(F.col(id_col).alias("id"), F.posexplode(name).alias(f"k_{as_}", "x")).select(
        "id", f"k_{as_}", F.col("x.position").alias(f"at_{as_}"), F.col("x.hash").alias("hash"))
    hits = side(a, "a").join(side(b, "b"), ["id", "hash"]).withColumn("offset", F.col("at_a") - F.col("at_b"))
    nth = F.row_number().over(Window.partitionBy("id", "offset").orderBy("at_a"))
    series = hits.withColumn("nth", nth).groupBy("id", "offset", F.col("k_a") - F.col("nth"), F.col("k_b") - F.col("nth"))
    return series.agg(F.min("at_a").alias("start_a"), F.min("at_b").alias("start_b"),
                      (F.max("at_a") - F.min("at_a") + 1).alias("words"), F.count(F.lit(1)).alias("anchors")).select(
                          "id", "start_a", "start_b", "words", "anchors")
