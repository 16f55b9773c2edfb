"""Corpus operators on small tables, against plain versions of what they compute.

All texts, addresses, numbers and pages are made up for these tests."""

import hashlib
import io
import os
import random
import re
import tracemalloc
import zlib
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from terraroute.llm import decontamination as dec
from terraroute.llm import fingerprints as fp
from terraroute.llm import mixing, near_duplicates, personal_data, queries, sharding, token_counts, toxicity, url_filter, warc
from terraroute.llm.components import connected_components
from terraroute.session import scratch_path

# An own column may be called like one that an operator makes.
DOCS = "doc_id long, text string, source string, size string, row string"


def docs(spark, rows):
    return spark.createDataFrame([(i, t, s, "own", "own") for i, t, s in rows], DOCS)


def odd(spark):
    return docs(spark, [(1, None, None), (2, "", "a"), (3, "  \n", "a"), (4, "word", None), (4, "word", None),
                        (5, "long " * 60_000, "b"), (6, "x" * 300_000, "b")])


def words(seed, n, known=tuple(f"w{k}" for k in range(500))):
    rng = random.Random(seed)
    return " ".join(rng.choice(known) for _ in range(n))


# Near duplicates -------------------------------------------------------------

def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(3)
    rows, base = [], [words(k, 60).split() for k in range(12)]
    for k in range(150):
        text = list(base[k % 12])
        for _ in range(rng.choice([0, 0, 1, 1, 2, 3, 8])):
            text[rng.randrange(60)] = f"new{rng.randrange(10**6)}"
        rows.append((1000 - k, " ".join(text).upper() if k % 3 else "\t".join(text), "s"))
    rows += [(1, None, "s"), (2, "", "s"), (3, "two words", "s"), (4, "Two  WORDS", "s"), (5, "two", "s")]
    sets = {}
    for i, t, _ in rows:
        w = (t or "").lower().split()
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    label = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
        if all(label[label[i]] == label[i] for i in label):
            break
    found = {r["id"]: (r["n_shingles"], r["component"])
             for r in near_duplicates.near_duplicates(docs(spark, rows)).collect()}
    assert found == {i: (len(sets[i]), label[i]) for i in sets}


def test_one_document_of_each_group_stays(spark):
    kept = near_duplicates.drop_near_duplicates(odd(spark))
    assert kept.columns == odd(spark).columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 2, 3, 4, 5, 6]


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(20)] + [(40, 41), (40, 41), (50, 50)], "a long, b long")
    found = dict(connected_components(links).collect())
    assert found == {**{k: 0 for k in range(21)}, 40: 40, 41: 40}


# Toxicity --------------------------------------------------------------------

def test_toxic_documents_go(spark):
    rows = [(k, words(k, 80) + (" vile " + words(-k, 5) + " nasty " if k % 3 == 0 else " ") + words(k + 999, 20), "s")
            for k in range(240)]
    labels = spark.createDataFrame([(k, int(k % 3 == 0)) for k in range(180)], "doc_id long, toxic int")
    model = toxicity.train_toxicity(docs(spark, rows), labels)
    scored = toxicity.score_toxicity(docs(spark, rows[180:]), model).collect()
    assert all((r["toxicity"]["score"] >= 0.5) == (r["doc_id"] % 3 == 0) for r in scored)
    hit = next(r for r in scored if r["doc_id"] % 3 == 0)
    assert {hit["text"][s["start"]:s["end"]] for s in hit["toxicity"]["spans"]} == {"vile", "nasty"}
    kept = toxicity.drop_toxic(odd(spark), model)
    assert kept.count() == 7 and kept.columns == odd(spark).columns
    assert toxicity.train_toxicity(odd(spark), labels.limit(0)).evidence == {}


def test_marginals_match_passes_over_every_token():
    model = toxicity.ToxicityModel({"bad": 3.0, "odd": 1.0}, (-2.0, 1.2), (0.3, -0.9, -0.2, 0.8), (0.0, 1.0))
    text = "a b bad c odd bad d e f g odd".split()
    emit = [[2.718281828459045 ** (-2.0 + 1.2 * model.evidence.get(w, 0.0)) for w in text]]
    import numpy as np
    single, _ = toxicity._marginals(np.array(emit), np.exp(np.array(model.transition)).reshape(2, 2))
    for k, p in toxicity.Tagger(model).toxic_tokens(text):
        assert p == pytest.approx(single[0, k, 1])


# Decontamination -------------------------------------------------------------

@pytest.mark.parametrize("block_bytes", [1 << 20, 300])
def test_contamination_matches_windows(spark, block_bytes):
    few = tuple("abcde")
    items = [(str(k), words(k, n, few)) for k, n in enumerate([16, 14, 20, 3, 13, 15, 0])] + [("8", None)]
    texts = [(k, words(100 + k, 40, few) + " Z! " + (items[k % 6][1] or "") + " z", "s") for k in range(30)]
    plain = lambda t: re.findall(r"[a-z0-9]+", (t or "").lower())
    windows = {}
    for i, t in items:
        w = plain(t)
        for k in range(max(1, len(w) - 12) if w else 0):
            windows.setdefault(tuple(w[k:k + 13]), set()).add(i)
    table = dec.find_contamination(docs(spark, texts + [(99, None, None)]),
                                   spark.createDataFrame(items, "item_id string, text string"), block_bytes=block_bytes)
    for r in table.collect():
        w, hit, found = plain(r["text"]), set(), set()
        for k in range(len(w)):
            for n in {len(x) for x in windows}:
                if tuple(w[k:k + n]) in windows and k + n <= len(w):
                    hit |= set(range(k, k + n))
                    found |= windows[tuple(w[k:k + n])]
        c = r["contamination"]
        assert (c["n_words"], c["n_hit"], set(c["items"])) == (len(w), len(hit), found)
        assert hit == {k for a, b in c["spans"] for k in range(a, b)}


def test_long_items_in_pieces_lose_no_window(spark, monkeypatch):
    monkeypatch.setattr(dec, "PIECE_WORDS", 7)
    item = words(1, 100)
    benchmark = spark.createDataFrame([("a", item), ("a", item), ("b", words(2, 13)), ("c", ""), (None, "x y")], "item_id string, text string")
    pieces, blocks = dec.item_blocks(benchmark, block_bytes=200)
    assert blocks > 3 and pieces.where("item = 'a'").count() == 13
    text = item.split()
    rows = [(k, " ".join(["q", *text[k:k + 13], "q"]), "s") for k in range(88)] + [(100, item, "s"), (101, None, "s")]
    found = {r["doc_id"]: r["c"] for r in dec.find_contamination(docs(spark, rows), benchmark, into="c", block_bytes=200).collect()}
    assert all(found[k]["spans"] == [[1, 14]] and found[k]["items"] == ["a"] for k in range(88))
    assert found[100]["spans"] == [[0, 100]] and found[101]["n_words"] == 0
    assert dec.find_contamination(docs(spark, rows).limit(0), benchmark, block_bytes=200).count() == 0
    assert dec.find_contamination(docs(spark, rows), benchmark.limit(0)).where("contamination.n_hit > 0").count() == 0


def test_an_automaton_stays_within_its_memory():
    rng = random.Random(1)
    text = [b"%d" % rng.randrange(5000) for _ in range(40_000)]
    tracemalloc.start()
    automaton = dec.ItemAutomaton([(str(k), text[k:k + 100]) for k in range(0, len(text), 100)])
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 300 * len(text) and automaton.find(text[150:170]) == ([[0, 20]], {"100"})


def test_passages_are_cut_out_of_long_texts(spark):
    item, short = words(1, 40), "only three words"
    before, after = "é, " + words(2, 2000), words(3, 2000) + "."
    rows = [(1, f"{before} ({item}) {after}", "s"), (2, f"{before} {short} {after}", "s"), (3, f"So: {short}!", "s"), (4, None, "s")]
    benchmark = spark.createDataFrame([("a", item), ("b", short)], "item_id string, text string")
    found = {r["doc_id"]: r["text"] for r in dec.cut_passages(docs(spark, rows), benchmark).collect()}
    assert dec.drop_contaminated(docs(spark, rows[:1]), benchmark).count() == 1
    assert found == {1: f"{before} () {after}", 2: rows[1][1], 3: "So: !", 4: None}


# Mixing and sharding ---------------------------------------------------------

def test_targets_share_out_what_full_sources_leave(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 1000), ("c", 1000), (None, 0)], "source string, source_size long")
    found = {r["source"]: r["target"] for r in mixing.source_targets(mixing.repeating_weights(sizes)).collect()}
    # 3150 words by weights 3, 1, 2: a stops at 200, and b and c share what is left as 1 to 2.
    assert found == pytest.approx({"a": 200.0, "b": 2950 / 3, "c": 5900 / 3, None: 0.0})


def test_mix_repeats_documents(spark):
    table = docs(spark, [(k, words(k, 20 + k % 9), "abc"[k % 3]) for k in range(600)])
    report = mixing.mix_report(table).groupBy("source").agg(
        F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target"), F.max("copies").alias("most"))
    for r in report.collect():
        assert r["taken"] == pytest.approx(r["target"], rel=0.02) and r["most"] <= 2
    mixed = mixing.mix_sources(table)
    assert mixed.columns == table.columns
    assert mixed.exceptAll(mixing.mix_sources(table)).isEmpty()
    assert mixing.mix_sources(odd(spark)).count() > 0 and mixing.mix_sources(table.limit(0)).count() == 0


def test_shards_have_equal_bytes_and_gapless_slots(spark):
    rows = [(k, words(k, 5 + k % 50), "s") for k in range(2000)] + [(5000 + k, words(1, 40), "s") for k in range(1000)]
    out = sharding.shard_records(docs(spark, rows + [(9999, None, None)]), shards=8)
    stats = out.groupBy("shard").agg(F.sum(sharding.text_size()).alias("b"), F.max("slot").alias("m"),
                                     F.countDistinct("slot").alias("d"), F.count("*").alias("n")).collect()
    assert sorted(r["shard"] for r in stats) == list(range(8)) and sum(r["n"] for r in stats) == 3001
    assert all(r["m"] + 1 == r["d"] == r["n"] for r in stats)
    assert max(r["b"] for r in stats) < 1.05 * min(r["b"] for r in stats)
    assert sharding.shard_records(odd(spark)).count() == 7 and sharding.shard_records(odd(spark).limit(0)).count() == 0


def test_large_ranges_are_cut_into_pieces_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(sharding, "PIECE_BYTES", 60)
    table = docs(spark, [(k, words(k % 700, 9), "s") for k in range(1500)])
    out = sharding.shard_records(table, shards=2)
    stats = out.groupBy("shard").agg(F.sum(sharding.text_size()).alias("b"), F.max("slot").alias("m"), F.countDistinct("slot").alias("n")).collect()
    assert sum(r["n"] for r in stats) == 1500 and all(r["m"] + 1 == r["n"] for r in stats)
    assert max(r["b"] for r in stats) < 1.05 * min(r["b"] for r in stats)
    assert out.select(*table.columns).exceptAll(table).isEmpty()


def test_sizes_and_checksums_come_from_sharded_documents(spark, monkeypatch):
    folder, moved, shard_records = scratch_path(spark, "data"), [], sharding.shard_records
    docs(spark, [(1, "é", "s"), (2, None, "s")]).write.parquet(f"{folder}/documents.parquet")
    monkeypatch.setattr(sharding, "shard_records", lambda *a, **more: moved.append(shard_records(*a, **more)) or moved[-1])
    found = {r["doc_id"]: (r["size"], r["text_crc32"]) for r in queries.document_shards(spark, folder).collect()}
    assert {"text", "source", "row"} <= set(moved[0].columns)
    assert {i: crc for i, (_, crc) in found.items()} == {1: zlib.crc32("é".encode()), 2: 0}


# Token counts ----------------------------------------------------------------

def test_token_counts_of_every_prefix():
    counter = token_counts.PrefixCounter(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rng = random.Random(5)
    letters = [" \n▁abé1🙂<s>", "  internationalization", "the of ing梦\x00\u3000ﬁ"]
    texts = ["".join(rng.choice(rng.choice(letters)) for _ in range(rng.randint(0, 25))) for _ in range(900)]
    for text, table in zip(texts, counter.tables(texts), strict=True):
        counts = token_counts.counts_from(table).tolist()
        assert counts == [len(counter.model.encode(text[:k])) for k in range(1, len(text) + 1)]


def test_one_table_answers_several_budgets(spark):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encode = token_counts.PrefixCounter(model).model.encode
    texts = {1: "International organizations  internationalize, é🙂 ", 2: "", 3: None, 4: " ", 5: "abc"}
    stored = docs(spark, [(k, t, "s") for k, t in texts.items()]).withColumn("table", token_counts.prefix_table(F.col("text"), model)).cache()
    budgets = [0, 1, 3, 7, 100]
    for r in stored.withColumn("found", token_counts.tokens_within(F.col("table"), budgets)).collect():
        text = texts[r["doc_id"]] or ""
        assert r["found"]["n_tokens"] == len(encode(text)) and len(r["table"]) == len(text)
        assert r["found"]["fitting_chars"] == [max(k for k in range(len(text) + 1) if len(encode(text[:k])) <= b) for b in budgets]
    assert token_counts.count_tokens(stored.limit(0), model, 5).count() == 0


def test_token_counts_while_memory_is_emptied(spark, monkeypatch):
    monkeypatch.setattr(token_counts, "REMEMBERED", 50)
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counter = token_counts.PrefixCounter(model)
    texts = {k: words(k, 40, [f"w{k}x{n}" for n in range(40)]) for k in range(30)} | {99: "xyz" * 20_000, 100: "", 101: None}
    counted = token_counts.count_tokens(docs(spark, [(k, t, "s") for k, t in texts.items()]), model, budget=64)
    for r in counted.collect():
        text, found = texts[r["doc_id"]] or "", r["tokens"]
        assert found["n_tokens"] == len(counter.model.encode(text))
        assert len(counter.model.encode(text[:found["fitting_chars"]])) <= 64


# Archives --------------------------------------------------------------------

def test_archives_give_back_what_was_written(spark):
    big, small = "<p>é</p>" * 50, "tiny"
    rows = [(3, "http://a/1\r\nX: y", big), (1, None, big), (2, "u", small), (4, "u", small), (5, "u", None), (6, "u", "z" * 10**6)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    written = warc.write_archives(pages, scratch_path(spark, "warc"), "2026-01-01T00:00:00Z")
    records = warc.read_archives(written)
    payloads = {r["id"]: bytes(r["payload"]) for r in records.where("record_type = 'response'").collect()}
    assert payloads == {f"<urn:x-record:{i}>": (html or "").encode() for i, _, html in rows if i != 3}
    found = {r["id"]: r for r in warc.page_payloads(records).collect()}
    for i, _, html in rows:
        body = (html or "").encode()
        assert (found[i]["payload_bytes"], found[i]["payload_digest"]) == (len(body), hashlib.sha256(body).hexdigest())
    assert {i: r["refers_to"] for i, r in found.items() if r["record_type"] == "revisit"} == {3: 1}


def test_damaged_archives_are_errors():
    import gzip
    record = warc.warc_record(1, "u", b"hello", hashlib.sha256(b"hello").hexdigest(), "2026-01-01T00:00:00Z")
    assert len(list(warc.read_records(io.BytesIO(gzip.compress(record) * 2)))) == 2
    for bad in (gzip.compress(record)[:-12], gzip.compress(record.replace(b"hello", b"jello")), gzip.compress(record + b"x")):
        with pytest.raises(ValueError):
            list(warc.read_records(io.BytesIO(bad)))


def test_archives_of_other_writers():
    # Records are made up for the test.
    import base64
    import gzip
    sha1 = lambda x: "sha1:" + base64.b32encode(hashlib.sha1(x).digest()).decode()

    def record(kind, block, content_type, **more):
        head = {"WARC-Type": kind, "WARC-Record-ID": "<urn:uuid:0f1e2d3c-0000-4000-8000-000000000001>", "Content-Type": content_type,
                "WARC-Block-Digest": sha1(block), "Content-Length": len(block)} | {k.replace("_", "-"): v for k, v in more.items()}
        return b"WARC/1.0\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()).encode() + b"\r\n" + block + b"\r\n\r\n"

    http = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n"
    written = [record("warcinfo", b"software: x\r\n", "application/warc-fields"),
               record("response", http + b"3\r\nabc\r\n2\r\nde\r\n0\r\n\r\n", "application/http; msgtype=response", WARC_Payload_Digest=sha1(b"abcde")),
               record("revisit", b"", "application/http", WARC_Payload_Digest=sha1(b"abcde")),
               record("resource", b"\x00\r\n\r\n\xff", "image/png")]
    for archive in (b"".join(map(gzip.compress, written)), b"".join(written)):
        found = list(warc.read_records(io.BytesIO(archive)))
        assert [r["payload"] for r in found] == [b"software: x\r\n", b"abcde", b"", b"\x00\r\n\r\n\xff"]
        assert found[0]["id"] == "<urn:uuid:0f1e2d3c-0000-4000-8000-000000000001>"
    revisit = record("revisit", b"HTTP/1.1 200 OK\r\n\r\n", "application/http")
    with pytest.raises(ValueError):
        list(warc.read_records(io.BytesIO(gzip.compress(revisit.replace(b"200", b"201")))))


# URL filter ------------------------------------------------------------------

def test_rules_and_models_judge_urls(spark):
    urls = spark.createDataFrame([("http://A.Net/x?y",), ("http://net",), ("no scheme",), (None,), ("x://n.et/en/#",)], "url string")
    parts = urls.select(url_filter.url_host(F.col("url")).alias("h"), url_filter.url_path(F.col("url")).alias("p"))
    assert [tuple(r) for r in parts.collect()][:3] == [("a.net", "/x"), ("net", ""), ("", "")]
    rule = url_filter.matching_rule(F.col("h"), F.col("p"), ["net/", "a.net/x"])
    assert [r[0] for r in parts.select(rule).collect()] == ["a.net/x", None, None, None, None]
    rng = random.Random(1)
    make = lambda good: f"http://{''.join(rng.choice('abcd' if good else 'wxyz') for _ in range(12))}.org/"
    labelled = spark.createDataFrame([(make(k % 2), bool(k % 2)) for k in range(400)], "url string, accepted boolean")
    new = spark.createDataFrame([(make(k % 2), bool(k % 2)) for k in range(100)], "url string, truth boolean")
    assert url_filter.judge_urls(new, labelled).join(new, "url").where("accepted != truth").count() == 0


def test_rare_parts_of_urls_count_among_many_urls(spark):
    many = spark.range(20_000).selectExpr("'http://common.example/some/page' AS url", "id % 2 = 0 AS accepted")
    few = spark.range(4).selectExpr("'http://qqqqq.example/' AS url", "false AS accepted")
    model = url_filter.train_url_model(many.unionByName(few))
    gains = {r["gram"]: (r["gain"], r["common"]) for r in model.collect()}
    assert gains["qqqqq"][1] is False and gains["http:"][1] is True
    urls = ["http://qqqqq.example/", "http://common.example/qqqqq", "ü"]
    scores = {r["url"]: r["score"] for r in url_filter.score_urls(spark.createDataFrame([(u,) for u in urls], "url string"), model).collect()}
    for url in urls:
        text = url + " "
        grams = [text[k:k + n] for n in range(1, url_filter.ORDER + 1) for k in range(len(text) - n + 1)]
        assert scores[url] == sum(gains.get(g, (0.0,))[0] for g in grams) / len(text)
    assert scores[urls[0]] < -0.2 and scores["ü"] == gains[" "][0] / 2


# Fingerprints ----------------------------------------------------------------

def test_anchors_do_not_depend_on_what_surrounds_them(spark):
    a, b = words(1, 200), words(2, 200)
    table = docs(spark, [(1, a, "s"), (2, b + " " + a, "s"), (3, b, "s"), (4, None, "s"), (5, "one two", "s")])
    found = {r["doc_id"]: [(x["position"], x["hash"]) for x in r["x"]]
             for r in table.select("doc_id", fp.anchors(F.col("text")).alias("x")).collect()}
    assert 60 < len(found[1]) < 140 and found[4] == [] and len(found[5]) == 2
    assert {(p + 200, h) for p, h in found[1]} <= set(found[2])
    s = table.select("doc_id", fp.anchors(F.col("text")).alias("s"))
    both = s.toDF("x", "a").crossJoin(s.toDF("y", "b")).select("x", "y", fp.likeness(F.col("a"), F.col("b")).alias("near"))
    near = {(r["x"], r["y"]): r["near"] for r in both.collect()}
    assert near[1, 1] == 1.0 and near[1, 3] < 0.05 and 0.3 < near[1, 2] < 0.7 and near[4, 4] == 1.0 and near[4, 1] == 0.0
    sets = {i: {h for _, h in x} for i, x in found.items()}
    assert near[1, 2] == len(sets[1] & sets[2]) / len(sets[1] | sets[2])


def test_a_short_passage_of_long_texts_is_found_in_its_place(spark):
    passage = words(3, 60)
    texts = [(1, f"{words(4, 5000)} {passage} {words(5, 4000)}", f"{words(6, 2000)} {passage} {words(7, 6000)}")]
    pairs = spark.createDataFrame(texts, "id long, x string, y string").select(
        "id", fp.anchors(F.col("x")).alias("one"), fp.anchors(F.col("y")).alias("other"))
    found = max(fp.shared_passages(pairs, "id", "one", "other").collect(), key=lambda r: r["words"])
    assert found["start_a"] - found["start_b"] == 3000 and 5000 <= found["start_a"] < 5010 and 40 < found["words"] <= 60
    assert pairs.select(fp.likeness(F.col("one"), F.col("other"))).first()[0] > 0


# Personal data ---------------------------------------------------------------

def test_contexts_find_identifiers_of_unforeseen_form(spark):
    rows = [(k, f"{words(k, 6)} reachable: user{k}@mail.example and {words(-k, 4)}", "s") for k in range(40)]
    rows += [(100, "call +1 (555) 010-9999 or 10.0.0.1, not 300.1.1.1; card 4111 1111 1111 1111.", "s"),
             (101, "reachable: user77(at)mail here", "s"), (102, None, None)]
    found = {r["id"]: r["s"] for r in personal_data.find_personal_data(docs(spark, rows)).select(
        "id", personal_data.spans_text(F.col("spans")).alias("s")).collect()}
    spans = [s.split(":") for s in found[100].split(",")]
    assert [(k, rows[40][1][int(a):int(b)]) for k, a, b in spans] == [
        ("phone", "+1 (555) 010-9999"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111")]
    assert found[101] == "email:11:25" and found[102] == ""


def test_contexts_count_different_identifiers_and_lead_to_others(spark):
    # Addresses are made up for the test.
    copies = spark.range(8000).selectExpr("id + 1000 AS doc_id", "'again and again a@copy.example' AS text", "'s' AS source")
    rows = [(k, f"reachable: user{k}@mail.example", "s") for k in range(7)]
    rows += [(10 + k, f"reachable: user{k}(at)mail", "s") for k in range(5)]
    rows += [(20 + k, f"alias: user{k}(at)mail", "s") for k in range(5)] + [(30, "alias: someone9", "s"), (31, "someone9", "s")]
    found = personal_data.find_personal_data(docs(spark, rows).unionByName(copies, True)).where("id < 1000")
    spans = {r["id"]: r["s"] for r in found.select("id", personal_data.spans_text(F.col("spans")).alias("s")).collect()}
    assert spans[10] == "email:11:24" and spans[20] == "email:7:20" and spans[30] == "email:7:15" and spans[31] == ""


def test_contexts_are_followed_as_far_as_they_lead(spark):
    # Contacts are made up for the test. Each context introduces what the one before it does, and something new.
    long = "x" * 200
    names = ["mail:", "alias", "handle", long, "known-as"]
    rows = [f"{names[0]} u{k}@mail.example" for k in range(160)]
    for step, (one, other) in enumerate(pairwise(names)):
        rows += [f"{name}{' ' * 100}s{step}n{k}" for name in (one, other) for k in range(80 >> step)]
    rows += [f"{names[-1]} last1"]
    found = personal_data.find_personal_data(docs(spark, [(k, t, "s") for k, t in enumerate(rows)])).orderBy("id").collect()
    assert all(len(r["spans"]) == 1 for r in found)


def test_fixed_forms_match_a_plain_search(spark):
    rng = random.Random(7)
    parts = ["a@b.c", "1.2.3.4", "300.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (555) 010-9999", "+", "@", ".", " ", "7", "é", "x", "-", "\n"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(25))) for _ in range(400)] + ["", None, "9" * 5000, "word " * 20_000 + "a@b.c"]
    forms = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def valid(kind, match):
        digits = [int(d) for d in match if d in "0123456789"]
        luhn = sum(d if k % 2 == 0 else d * 2 - 9 * (d > 4) for k, d in enumerate(reversed(digits))) % 10 == 0
        return {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in match.split(".")),
                "card": 12 <= len(digits) <= 19 and luhn, "phone": 9 <= len(digits) <= 15}[kind]

    table = personal_data.identifiers(docs(spark, [(k, t, "s") for k, t in enumerate(texts)]))
    for r in table.select("id", personal_data.spans_text(F.col("base")).alias("s")).collect():
        spans = sorted((m.start(), n, f"{kind}:{m.start()}:{m.end()}") for n, (kind, form) in enumerate(forms.items())
                       for m in re.finditer(form, texts[r["id"]] or "") if valid(kind, m[0]))
        assert r["s"] == ",".join(s for *_, s in spans)
