"""Source divergence against a plain version, on small made-up documents."""

import re
from collections import Counter, defaultdict

import numpy as np

from terraroute.llm import divergence
from terraroute.llm.divergence import shares, source_divergence
from terraroute.llm.terms import count_terms, term_table

SCHEMA = "doc_id long, text string, lang string, source string, value string, part string"


def plain(rows, least, top):
    counts, holding = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        found = Counter(re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower))
        counts[lang or "", source or ""] += found
        holding[lang or ""].update(found.keys())
    out = []
    for lang, documents in holding.items():
        kept = [t for t, n in documents.items() if n >= least]

        def share(found, kept=kept):
            total = sum(found[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (found[t] + 5) // total for t in kept}

        groups = {s: c for (of, s), c in counts.items() if of == lang}
        each = {s: share(c) for s, c in groups.items()}
        whole = share(sum(groups.values(), Counter()))
        for source, own in each.items():
            pairs = [(-sum(abs(own[t] - other[t]) for t in kept), s.encode(), s) for s, other in each.items() if s != source]
            terms = [(whole[t] - own[t], t.encode(), t) for t in kept if groups[source][t] and own[t] > whole[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out += [(lang, source, part, item, -value, k) for k, (value, _, item) in enumerate(found, 1)]
    return sorted(out)


def rows_of(found):
    return sorted(tuple(r) for r in found.select("lang", "source", "part", "item", "value", "rank").collect())


def test_matches_plain_version_with_odd_rows(spark, monkeypatch):
    texts = ["The cat's CAT, été 42 Ünder", "the dog the", "", None, "été_été the cat", "zebra!", "É é É"]
    rows = [(texts[(k * 5 + k // 7) % 7], [None, "en", "de"][k % 3], [None, "a", "b", "", "ß"][k % 5]) for k in range(120)]
    rows += [(None, "xx", "alone"), ("lonely", "yy", "a"), ("", "yy", "b"), ("word " * 5000, "en", "long")]
    docs = spark.createDataFrame([(k, *r, "x", "y") for k, r in enumerate(rows)], SCHEMA).repartition(5)
    want = plain(rows, 3, 4)
    assert rows_of(source_divergence(docs, 3, 4)) == want
    # Small blocks and early hand-overs change nothing.
    monkeypatch.setattr(divergence, "BLOCK_TERMS", 2)
    monkeypatch.setattr(divergence, "BLOCK_SOURCES", 2)
    assert rows_of(source_divergence(docs, 3, 4)) == want
    assert {r[:4] for r in want} >= {("yy", "a", "pair", "b"), ("yy", "b", "pair", "a")}


def test_no_documents(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0


def test_shares_do_not_overflow():
    counts = np.array([7, 10**15 // 3, 10**15])
    assert shares(counts, np.int64(10**15)).tolist() == [1 + 10**9 * int(n) // 10**15 for n in counts]


def test_terms_of_very_long_texts(monkeypatch):
    monkeypatch.setattr("terraroute.llm.terms._SLICE", 7)
    text = "Ab ab1 été " * 50 + "x" * 100
    assert count_terms(text.encode(), term_table()) == {b"ab": 100, "été".encode(): 50, b"x" * 100: 1}
    assert count_terms(text.encode(), term_table(digits=True))[b"ab1"] == 50
    assert not count_terms(None, term_table())
