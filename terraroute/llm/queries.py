"""Corpus jobs over a data folder: each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terraroute.llm import (
    chat,
    decontamination,
    divergence,
    lexical_search,
    mixing,
    personal_data,
    sharding,
    token_counts,
    toxicity,
    url_filter,
    warc,
)
from terraroute.llm import near_duplicates as near
from terraroute.llm.common import read

FOLDS = 5


def _held_out(doc_id: str = "doc_id"):
    """Whether a document is in the fold that no model learns from."""
    return F.crc32(F.col(doc_id).cast("string")) % FOLDS == 0


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """The toxicity model of a data folder, learnt outside the held-out fold."""
    return toxicity.train_toxicity(read(spark, data_dir, "documents"),
                                   read(spark, data_dir, "labels").where(~_held_out()))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score, verdict and offending spans of every document."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(docs, toxicity_model(spark, data_dir))
    score = F.col("toxicity.score")
    return scored.select("doc_id", _held_out().alias("held_out"), score.alias("score"),
                         (score >= 0.5).cast("int").alias("predicted"), F.col("toxicity.spans").alias("spans"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates of every document, and whether it is the one to keep."""
    found = near.near_duplicates(read(spark, data_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"),
                        (F.col("id") == F.col("component")).alias("kept"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document lies in passages of benchmark items, and of which items."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    found = F.col("contamination")
    items = F.sort_array(found["items"])
    return (decontamination.find_contamination(docs, read(spark, data_dir, "benchmark"))
            .select("doc_id", found["n_words"].alias("n_words"), found["n_hit"].alias("n_hit"),
                    F.size(items).cast("long").alias("n_items"),
                    F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
                    decontamination.is_contaminated(found).alias("contaminated"), found["spans"].alias("spans")))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix takes, and its source's size and target."""
    mix = mixing.mix_report(read(spark, data_dir, "documents"))
    return mix.select(F.col("id").alias("doc_id"), "size", "source_size", "target",
                      (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, for eight shards of near-equal bytes."""
    return (sharding.shard_records(read(spark, data_dir, "documents"), shards=8)
            .select("doc_id", sharding.text_size().alias("size"),
                    F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.lit("bytes").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))


def web_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, then read the archives back: one row per record."""
    pages = read(spark, data_dir, "pages")
    written = warc.write_archives(pages, warc.archive_folder(pages), date="2026-01-01T00:00:00Z")
    return warc.page_payloads(warc.read_archives(written)).withColumnRenamed("id", "page_id")


URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its URL: by rule, else by what the ruled URLs look like."""
    url = F.col("url")
    pages = read(spark, data_dir, "pages").select(
        "page_id", "url", url_filter.url_host(url).alias("host"), url_filter.url_path(url).alias("path"))
    pages = pages.withColumn("rule", url_filter.matching_rule(F.col("host"), F.col("path"), list(URL_RULES)))
    verdict = F.lit(None).cast("string")
    for rule, said in URL_RULES.items():
        verdict = F.when(F.col("rule") == rule, said).otherwise(verdict)
    ruled = pages.select("url", (verdict == "allow").alias("accepted")).where("accepted IS NOT NULL")
    judged = url_filter.judge_urls(pages, ruled)
    return (pages.join(judged, "url", "left")
            .select("page_id", "host", "path", "rule",
                    F.coalesce(verdict, F.when(F.col("accepted"), "allow").otherwise("block")).alias("verdict"), "score"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and how much of it fits into 4,096 tokens.

    The tokenizer is ``piece_bpe_32k.model`` in the folder that the environment
    variable TOKENIZER_DIR names.
    """
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return (token_counts.count_tokens(docs, model, budget=4096)
            .select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                    F.col("tokens.n_tokens").alias("n_tokens"), (F.col("tokens.n_tokens") > 4096).alias("over_limit"),
                    F.col("tokens.fitting_chars").alias("fitting_chars")))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind and all spans."""
    found = personal_data.find_personal_data(read(spark, data_dir, "documents"))
    count = lambda k: F.size(F.filter("base", lambda s: s["kind"] == k)).cast("long")
    return found.select(F.col("id").alias("doc_id"),
                        *[count(k).alias(f"n_{kind}") for k, kind in enumerate(personal_data.PATTERNS)],
                        F.sha2(personal_data.spans_text(F.col("base")), 256).alias("base_sha256"),
                        personal_data.spans_text(F.col("spans")).alias("spans"))


def conversation_formats(conversations: DataFrame) -> DataFrame:
    """Pack conversations for training, then read them back from the packs: one row per conversation.

    The tokenizer is ``byte_bpe_multi_50k.tiktoken`` in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    found = chat.unpack_conversations(chat.pack_conversations(conversations, ranks), ranks)
    written = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return found.select(F.col("id").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"), F.sha2(written, 256).alias("turns_sha256"),
                        F.length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"),
                        F.length("formatted").cast("long").alias("formatted_chars"))


def benchmark_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return lexical_search.best_documents(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def vocabulary_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language lie apart in their vocabulary, and each one's typical terms."""
    return divergence.source_divergence(read(spark, data_dir, "documents"))
