"""Ranked search against a plain version, on small made-up documents."""

import math
import random
import re
from collections import Counter

from terraroute.llm import lexical_search
from terraroute.llm.lexical_search import best_documents

DOCS, ITEMS = "doc_id long, text string, score string", "item_id string, text string, rank int"


def plain(docs, items, top):
    def terms(text):
        return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))

    known = [(k, terms(text)) for k, text in docs]
    known = [(k, found) for k, found in known if found]
    n, length = len(known), sum(found.total() for _, found in known)
    holding = Counter(t for _, found in known for t in found)
    asked = {}
    for item, text in items:
        asked.setdefault(item, set()).update(terms(text))
    out = []
    for item, words in asked.items():
        scored = []
        for k, found in known:
            m = 50 + 50 * found.total() * n // length
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * (10**9 * found[t] // (1000 * found[t] + 20 * m))
                        for t in words)
            if score > 0:
                scored.append((-score, k is None, k))
        out += [(item, rank, k, -score) for rank, (score, _, k) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out, key=str)


def found(spark, docs, items, **how):
    got = best_documents(spark.createDataFrame([(*d, "x") for d in docs], DOCS).repartition(3),
                         spark.createDataFrame([(*i, 1) for i in items], ITEMS), **how)
    return sorted(map(tuple, got.collect()), key=str)


def test_matches_plain_version(spark, monkeypatch):
    draw = random.Random(5)
    words = [f"w{k}" for k in range(60)] + ["été", "Ü1"]
    text = lambda n: " ".join(words[min(int(draw.expovariate(0.08)), 61)] for _ in range(n))
    docs = [(k, text(draw.choice([1, 5, 40, 120]))) for k in range(700)]
    docs += [(1000 + k, "w1 w2 w3 rare") for k in range(90)]  # equal scores
    docs += [(2000, None), (2001, ""), (2002, "... !"), (None, "w50 w51 w52"), (2003, "w1 " * 30_000 + "w59")]
    items = [(f"i{k}", text(12)) for k in range(15)]
    items += [("copies", "rare W3"), ("empty", ""), (None, "w7 w8"), ("twice", "w9"), ("twice", "w10"), ("twice", "w9"), ("none", "absent")]
    want = plain(docs, items, 20)
    assert found(spark, docs, items, top=20) == want
    assert found(spark, docs, items, top=20, block_bytes=100) == want
    monkeypatch.setattr(lexical_search, "TREE_TERMS", 500)
    assert found(spark, docs, items, top=20) == want


def test_empty_tables(spark):
    assert found(spark, [], [("i", "w1")]) == []
    assert found(spark, [(1, "w1")], []) == []
    assert found(spark, [(1, None)], [("i", "w1")]) == []
