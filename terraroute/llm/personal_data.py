"""Personal data: fixed patterns, and contexts learnt from what they find.

Emails, IP addresses, card and phone numbers found by their form are seeds. The
words before them are candidate patterns. Spark scores the graph of patterns and
the identifiers they introduce: a pattern is as good as the share of its uses
that introduce known identifiers, and identifiers that good patterns introduce
become known in the next pass, where they give rise to patterns of their own.
Good patterns find identifiers of unforeseen form. Everything is DataFrame
functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terraroute.llm.common import materialise

# The patterns read each run of characters once: a match starts at the start of
# a run, or where the last match ended.
_LOCAL = "A-Za-z0-9._%+-"
PATTERNS = {
    "email": rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?:\G|(?<![0-9]))(?=[0-9](?:[\x20-]?[0-9]){11})[0-9]++(?:[\x20-][0-9]++)*+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_IP = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(?:\.|$)){4}$"
_NUMBERED = r"(?:\G|(?<!\S))[^\s0-9@]*+[0-9@]\S*+"  # tokens with a digit or an @

CONFIDENCE = 0.5
LEAST_GAIN = 0.05  # of confidence that is worth another pass
LEAST_SUPPORT = 5  # different known identifiers that a pattern must introduce


def _found(text: Column, pattern: str) -> tuple[Column, Column]:
    """Matches, and the texts between them (one more)."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return matches, F.split(text, pattern, -1)


def _placed(matches: Column, gaps: Column) -> Column:
    """(start, end, text, before) of each match, in code points, from matches and the texts between."""
    empty = F.array().cast("array<struct<start:int,end:int,text:string,before:string>>")
    step = lambda done, k: F.struct(
        (done["at"] + F.length(F.get(gaps, k)) + F.length(F.get(matches, k))).alias("at"),
        F.array_append(done["out"], F.struct(
            (done["at"] + F.length(F.get(gaps, k))).alias("start"),
            (done["at"] + F.length(F.get(gaps, k)) + F.length(F.get(matches, k))).alias("end"),
            F.get(matches, k).alias("text"), F.get(gaps, k).alias("before"))).alias("out"))
    places = F.aggregate(F.sequence(F.lit(0), F.size(matches) - 1), F.struct(F.lit(0).alias("at"), empty.alias("out")),
                         step, lambda done: done["out"])
    return F.when(F.size(matches) > 0, places).otherwise(empty)


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _luhn(text: Column) -> Column:
    """Whether the digits pass the Luhn check: every second one from the right counts double."""
    each = F.split(F.reverse(_digits(text)), "")
    value = lambda d, k: F.when(k % 2 == 0, d.cast("int")).otherwise(
        F.get(F.array(*[F.lit(x) for x in (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)]), d.cast("int")))
    return F.aggregate(F.transform(F.filter(each, lambda d: d != ""), value), F.lit(0), lambda s, v: s + v) % 10 == 0


_VALID = {
    "email": lambda t: F.lit(True),
    "ip": lambda t: F.rlike(t, F.lit(_IP)),
    "card": lambda t: F.length(_digits(t)).between(12, 19) & _luhn(t),
    "phone": lambda t: F.length(_digits(t)).between(9, 15),
}
_HINT = {"email": "@", "ip": ".", "card": None, "phone": "+"}


def _valid_spans(number: int, kind: str) -> Column:
    placed = F.filter(_placed(F.col(f"m_{kind}"), F.col(f"g_{kind}")), lambda s: _VALID[kind](s["text"]))
    return F.transform(placed, lambda s: F.struct(
        s["start"].alias("start"), F.lit(number).alias("kind"), s["end"].alias("end")))


def identifiers(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, base, others) for every document.

    ``base`` has the spans (start, kind number, end) of valid matches of the
    fixed patterns, in order. ``others`` has (start, end, pattern, kind number):
    tokens with a digit or an @ and the word that introduces them, with the kind
    of the base span they overlap or null.
    """
    text = F.col("text")
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    # A first look keeps texts without any digit or @ out of the costly steps.
    some = F.rlike(text, F.lit("[0-9@]"))
    columns = {}
    for kind, pattern in {**PATTERNS, "token": _NUMBERED}.items():
        hint = _HINT.get(kind)
        worth = some if hint is None else some & F.contains(text, F.lit(hint))
        columns[f"m_{kind}"] = F.when(worth, F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))
    rows = rows.withColumns(columns)
    rows = rows.withColumns({f"g_{kind}": F.when(F.size(f"m_{kind}") > 0, F.split(text, pattern, -1))
                             for kind, pattern in {**PATTERNS, "token": _NUMBERED}.items()}).drop("text")
    base = [_valid_spans(number, kind) for number, kind in enumerate(PATTERNS)]
    rows = rows.withColumn("base", F.sort_array(F.flatten(F.array(*base))))
    own = lambda s: F.regexp_extract(s["text"], r"^([A-Za-z_]{2,}[=:])", 1)
    before = lambda s: F.regexp_extract(s["before"], r"(?<!\S)(\S++)\s++\z", 1)
    others = F.transform(_placed(F.col("m_token"), F.col("g_token")), lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"),
        F.lower(F.when(own(s) != "", own(s)).otherwise(before(s))).alias("pattern"),
        F.get(F.filter(F.col("base"), lambda b: (b["start"] < s["end"]) & (b["end"] > s["start"])), F.lit(0))["kind"]
        .alias("kind"), F.xxhash64(s["text"]).alias("instance")))
    return rows.select("id", "base", others.alias("others"))


def learn_contexts(found: DataFrame, docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(pattern, kind, confidence) of the contexts that mostly introduce identifiers.

    ``found`` comes from ``identifiers`` over the same documents. Uses of a
    pattern are counted over all texts, also where no identifier follows. Each
    pass takes its patterns from all identifiers known by then. Confidence only
    grows, and passes end when none of it grew by more than ``LEAST_GAIN``.
    """
    edges = materialise(found.select(F.explode("others").alias("o")).select("o.pattern", "o.instance", "o.kind")
                        .where("pattern != ''").groupBy("pattern", "instance")
                        .agg(F.count(F.lit(1)).alias("n"), F.max("kind").alias("kind")), "contexts")
    able = (edges.groupBy("pattern").agg(F.count(F.lit(1)).alias("instances"), F.sum("n").alias("followed"))
            .where(F.col("instances") >= LEAST_SUPPORT))
    words = docs.select(F.explode(F.split(F.lower(text_col), r"\s+")).alias("word"))
    word = F.coalesce(F.nullif(F.regexp_extract("word", r"^([a-z_]{2,}[=:])", 1), F.lit("")), F.col("word"))
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).groupBy(word.alias("pattern")).agg(F.sum("n").alias("seen"))
    uses = materialise(able.join(counts, "pattern", "left")
                       .select("pattern", F.greatest("seen", "followed").alias("uses")), "uses")
    graph = materialise(edges.join(uses, "pattern"), "graph")
    seed = F.when(F.col("kind").isNotNull(), F.struct(F.lit(1.0).alias("sure"), F.col("kind").alias("kind")))
    known = graph.groupBy("instance").agg(F.max(seed).alias("as")).where("as IS NOT NULL")
    before = None
    while True:
        patterns = (graph.drop("kind").join(known, "instance").groupBy("pattern")
                    .agg(F.count(F.lit(1)).alias("instances"), F.mode("as.kind", True).alias("main"),
                         F.round(F.sum(F.col("n") * F.col("as.sure")) / F.max("uses"), 9).alias("confidence"))
                    .where((F.col("instances") >= LEAST_SUPPORT) & (F.col("confidence") >= CONFIDENCE)))
        patterns = materialise(patterns.drop("instances"), "patterns")
        more = patterns if before is None else patterns.join(
            before.select("pattern", F.col("confidence").alias("was")), "pattern", "left").where(
            F.col("was").isNull() | (F.col("confidence") > F.col("was") + LEAST_GAIN))
        if more.isEmpty():
            return patterns.select("pattern", F.col("main").alias("kind"), "confidence")
        before = patterns
        learnt = F.when(F.col("main").isNotNull(), F.struct(F.col("confidence").alias("sure"), F.col("main").alias("kind")))
        known = (graph.join(patterns, "pattern", "left").groupBy("instance")
                 .agg(F.max(F.coalesce(seed, learnt)).alias("as")).where("as IS NOT NULL"))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, base, spans) for every document: spans (start, kind number, end), in order.

    Kind numbers follow PATTERNS. ``spans`` has all of ``base`` and the tokens
    that learnt contexts introduce, where they touch no base span. Offsets are
    code points, the end exclusive. Null and empty texts have no spans.
    """
    found = materialise(identifiers(docs, id_col, text_col).withColumn("number", F.monotonically_increasing_id()), "identifiers")
    contexts = learn_contexts(found, docs, text_col).select("pattern", F.col("kind").alias("learnt"))
    tokens = (found.select("number", F.explode(F.filter("others", lambda o: o["kind"].isNull() & (o["pattern"] != ""))).alias("o"))
              .select("number", "o.pattern", "o.start", "o.end"))
    more = (tokens.join(contexts, "pattern").groupBy("number")
            .agg(F.collect_list(F.struct("start", F.col("learnt").alias("kind"), "end")).alias("more")))
    spans = F.when(F.col("more").isNull(), F.col("base")).otherwise(F.sort_array(F.array_union("base", "more")))
    return found.select("number", "id", "base").join(more, "number", "left").select("id", "base", spans.alias("spans"))


def spans_text(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    names = F.array(*[F.lit(k) for k in PATTERNS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
