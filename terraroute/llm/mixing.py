"""Mixing sources to target weights by repeating documents.

Each source gets a repetition rate. A document is emitted floor(rate) times,
and once more with a probability equal to the rate's fraction, decided by a
hash of its id. Reruns therefore agree, and no text moves between tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terraroute.functions.sizing import broadcast_if_bounded
from terraroute.llm.common import materialise

WORD = r"[^\x20\x09-\x0D]+"
SEEDS = 32


def word_count(text_col: str = "text") -> Column:
    """Number of words, which end at ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long")


def repeating_weights(sources: DataFrame, weights: tuple[float, ...] = (3.0, 1.0, 2.0)) -> DataFrame:
    """``sources`` (one row each) with ``weight``: the given weights in turn, by name, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source"))
    values = F.array(*[F.lit(float(w)) for w in weights])
    return sources.withColumn("weight", F.element_at(values, (place - 1) % len(weights) + 1))


def source_targets(sources: DataFrame, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """(source, source_size, target, rate) from one row per source with source_size and weight.

    Together the targets are ``share`` of all sizes, dealt by weight. No target
    exceeds ``most`` times its source; what lies above is dealt again among the
    others by weight. In the order of size per weight this has a closed form:
    the sources that reach their limit come first.
    """
    order = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").isNull(), "source")
    full = most * F.col("source_size")
    ranked = sources.select(
        "source", "source_size", "weight", full.alias("full"),
        F.coalesce(F.sum(full).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)).alias("before"),
        F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing)).alias("left"),
        (share * F.sum("source_size").over(Window.partitionBy())).alias("total"))
    level = (F.col("total") - F.col("before")) / F.col("left")
    ranked = (ranked.withColumn("level", level).withColumn("open", F.col("full") > level * F.col("weight"))
              .withColumn("level", F.max(F.struct(F.when(F.col("open"), -F.col("before")).alias("first"),
                                                  F.col("level"))).over(Window.partitionBy())["level"]))
    target = F.when(F.col("open"), F.col("level") * F.col("weight")).otherwise(F.col("full"))
    return ranked.select("source", "source_size", target.alias("target"),
                         F.when(F.col("source_size") > 0, target / F.col("source_size")).otherwise(0.0).alias("rate"))


def _copies(rate: Column, doc_id: Column, seed: Column) -> Column:
    chance = F.shiftrightunsigned(F.xxhash64(doc_id.cast("string"), seed), 11) / F.lit(float(2**53))
    return (F.floor(rate) + (chance < rate - F.floor(rate)).cast("int")).cast("int")


def mix_rates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
              weights: tuple[float, ...] = (3.0, 1.0, 2.0), share: float = 1.5, most: float = 2.0,
              seeds: int = SEEDS) -> tuple[DataFrame, DataFrame]:
    """Sizes per document, and (source, source_size, target, rate, seed) per source.

    Of ``seeds`` hash seeds each source uses the one whose draws come nearest to
    its target, so that small sources, where single draws weigh much, are met as
    well as large ones. All seeds are tried in one grouped sum.
    """
    sizes = materialise(docs.select(F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"),
                                    word_count(text_col).alias("size")), "sizes")
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    rates = materialise(source_targets(repeating_weights(sources, weights), share, most), "rates")
    small = broadcast_if_bounded(rates.withColumnRenamed("source", "s"), rates)
    taken = (sizes.join(small, F.col("source").eqNullSafe(F.col("s")))
             .groupBy("source").agg(*[
                 F.sum(F.col("size") * _copies(F.col("rate"), F.col("id"), F.lit(k))).alias(f"t{k}")
                 for k in range(seeds)]))
    off = [F.struct(F.abs(F.col(f"t{k}") - F.col("target")).alias("off"), F.lit(k).alias("seed")) for k in range(seeds)]
    best = F.array_min(F.array(*off))
    chosen = (rates.withColumnRenamed("source", "s").join(taken, F.col("source").eqNullSafe(F.col("s")))
              .select("source", "source_size", "target", "rate", best["seed"].alias("seed")))
    return sizes, materialise(chosen, "rates")


def _with_copies(rows: DataFrame, source: Column, doc_id: Column, rates: DataFrame, into: str) -> DataFrame:
    side = broadcast_if_bounded(rates.select(F.struct("*").alias("mix")), rates)
    return (rows.join(side, source.eqNullSafe(F.col("mix.source")))
            .withColumn(into, _copies(F.col("mix.rate"), doc_id, F.col("mix.seed"))))


def mix_report(docs: DataFrame, **options) -> DataFrame:
    """(id, size, source, source_size, target, copies) for every document; options as in mix_rates."""
    sizes, rates = mix_rates(docs, **options)
    return (_with_copies(sizes, F.col("source"), F.col("id"), rates, "copies")
            .select("id", "size", "source", "mix.source_size", "mix.target", "copies"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                **options) -> DataFrame:
    """``docs`` with every row as often as its source's rate asks; columns stay as they are.

    A null source is a source of its own. A source without words takes no part.
    Equal ids of one source are drawn alike, and an empty table stays empty.
    """
    _, rates = mix_rates(docs, id_col, text_col, source_col, **options)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    mixed = _with_copies(rows, F.col("row")[source_col].cast("string"), F.col("row")[id_col], rates, "copies")
    return (mixed.where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select("row.*"))
