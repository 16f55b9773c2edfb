"""URL filter: rules first, then the ratio of two character language models.

Two variable-order Markov models, of accepted and of rejected URLs, are kept as
one table of n-grams with the difference of their log probabilities. An n-gram
stores what it adds to its own suffix, so the plain sum over all n-grams of a
URL gives every character the longest context that the models know.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terraroute.llm.common import materialise

ORDER = 5  # characters in the longest n-gram
LEAST_COUNT = 3  # times that an n-gram must be seen
COMMON_SHARE = 2e-5  # of an order's n-grams that a common one has: at most 50,000 an order reach every task
GAIN_UNIT = 2.0 ** -32  # gains are multiples of it, so that their sums are exact in any order
SMOOTHING = 4.0
BINS = 400


def url_host(url: Column) -> Column:
    """What lies between the first :// and the next / ? or #, A-Z lower-cased; else empty."""
    host = F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host, up to ? or #; else empty."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def matching_rule(host: Column, path: Column, rules: list[str]) -> Column:
    """The longest rule (host/path) that fits the host or a parent domain and starts the path; else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | F.endswith(host, F.lit("." + domain))) & F.startswith(path, F.lit(slash + start))
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _grams(urls: DataFrame, *others: str) -> DataFrame:
    """One row per n-gram of each URL, lower-cased and closed by a blank."""
    text = F.concat(F.lower("url"), F.lit(" "))
    starts = lambda n: F.when(F.length(text) >= n, F.sequence(F.lit(1), F.length(text) - n + 1))
    long = lambda n: F.transform(starts(n), lambda at: F.substring(text, at, F.lit(n)))
    each = [long(n) for n in range(1, ORDER + 1)]
    return urls.select("url", *others, F.explode(F.flatten(F.array_compact(F.array(*each)))).alias("gram"))


def train_url_model(labelled: DataFrame) -> DataFrame:
    """(gram, gain, common) from all labelled URLs: columns url and accepted.

    Probabilities are interpolated with those of the next shorter context. Every
    n-gram seen ``LEAST_COUNT`` times is kept, so the table grows with the URLs.
    ``common`` marks the n-grams with a fixed share of their order's count, at
    most ORDER / COMMON_SHARE of them however many URLs there are.
    """
    yes = F.col("accepted").cast("long")
    counts = materialise(_grams(labelled.where("url IS NOT NULL AND accepted IS NOT NULL"), "accepted").groupBy("gram")
                         .agg(F.sum(yes).alias("a"), F.sum(1 - yes).alias("r")), "grams")
    counts = counts.withColumn("n", F.length("gram"))
    totals = {t["n"]: t for t in counts.groupBy("n").agg(F.sum("a").alias("a"), F.sum("r").alias("r")).collect()}
    model, shorter = None, None
    for n in sorted(totals):
        size = totals[n]["a"] + totals[n]["r"]
        kept = counts.where((F.col("n") == n) & (F.col("a") + F.col("r") >= LEAST_COUNT))
        if n == 1:
            level = kept.select("gram", *[((F.col(c) + 1) / (totals[1][c] + 256.0)).alias(f"p_{c}") for c in "ar"],
                                "a", "r").withColumn("gain", F.log("p_a") - F.log("p_r"))
        else:
            context = shorter.select(F.col("gram").alias("context"), F.col("a").alias("c_a"), F.col("r").alias("c_r"))
            suffix = shorter.select(F.col("gram").alias("suffix"), F.col("p_a").alias("s_a"), F.col("p_r").alias("s_r"))
            level = (kept.withColumn("context", F.substring("gram", 1, n - 1)).withColumn("suffix", F.substring("gram", 2, n))
                     .join(context, "context").join(suffix, "suffix")
                     .select("gram", *[((F.col(c) + SMOOTHING * F.col(f"s_{c}")) / (F.col(f"c_{c}") + SMOOTHING))
                                       .alias(f"p_{c}") for c in "ar"], "a", "r", "s_a", "s_r")
                     .withColumn("gain", F.log("p_a") - F.log("p_r") - F.log("s_a") + F.log("s_r")).drop("s_a", "s_r"))
        shorter = materialise(level, f"order-{n}")
        gains = shorter.select("gram", (F.round(F.col("gain") / GAIN_UNIT) * GAIN_UNIT).alias("gain"),
                               (F.col("a") + F.col("r") >= COMMON_SHARE * size).alias("common"))
        model = gains if model is None else model.unionByName(gains)
    return model if model is not None else counts.select("gram", F.lit(0.0).alias("gain"), F.lit(True).alias("common"))


def score_urls(urls: DataFrame, model: DataFrame) -> DataFrame:
    """(url, score) for each distinct URL: log-likelihood difference per character, above 0 for accepted.

    Common n-grams are looked up where the URLs are; only the others move to
    meet their part of the model.
    """
    urls = materialise(urls.select("url").where("url IS NOT NULL").distinct()
                       .withColumn("number", F.monotonically_increasing_id()), "urls")
    # The stored URLs may lie in one small file; their n-grams are many times larger.
    spread = urls.repartition(int(urls.sparkSession.conf.get("spark.sql.shuffle.partitions")), "number")
    grams = _grams(spread, "number").select("number", "gram")
    common = F.broadcast(model.where("common").select("gram", "gain"))
    rare = model.where("NOT common").select("gram", "gain")
    gains = grams.join(common, "gram").unionByName(grams.join(common, "gram", "left_anti").join(rare, "gram"))
    return (urls.join(gains.groupBy("number").agg(F.sum("gain").alias("gain")), "number", "left")
            .select("url", (F.coalesce("gain", F.lit(0.0)) / (F.length("url") + 1)).alias("score")))


def calibrated_limit(scored: DataFrame) -> float:
    """The score that best separates scored, labelled URLs (score, accepted): least mean error of both labels."""
    low, high, a, r = scored.agg(F.min("score"), F.max("score"), F.sum(F.col("accepted").cast("long")),
                                 F.sum(1 - F.col("accepted").cast("long"))).first()
    if not a or not r or low == high:
        return 0.0
    width = (high - low) / BINS
    place = F.least(F.floor((F.col("score") - low) / width), F.lit(BINS - 1))
    bins = {x["k"]: x for x in scored.groupBy(place.alias("k")).agg(
        F.sum(F.col("accepted").cast("long")).alias("a"), F.sum(1 - F.col("accepted").cast("long")).alias("r")).collect()}
    best, lost, passed = (2.0, 0.0), 0, r
    for k in range(BINS + 1):  # a limit below bin k
        best = min(best, (lost / a + passed / r, low + k * width))
        if k in bins:
            lost, passed = lost + bins[k]["a"], passed - bins[k]["r"]
    return best[1]


def judge_urls(urls: DataFrame, labelled: DataFrame, folds: int = 5) -> DataFrame:
    """(url, score, accepted) for each distinct URL, by models of the labelled URLs.

    The models learn from all but one fold of the labelled URLs, picked by a
    hash; that fold sets the limit. Without labelled URLs of both kinds every
    URL is accepted. Null URLs are left out.
    """
    held = F.pmod(F.xxhash64("url"), F.lit(folds)) == 0
    model = train_url_model(labelled.where(~held))
    known = labelled.where(held).select("url", "accepted").distinct()
    scores = materialise(score_urls(urls, model), "url-scores")
    limit = calibrated_limit(known.join(scores, "url"))
    return scores.withColumn("accepted", F.col("score") >= limit)
