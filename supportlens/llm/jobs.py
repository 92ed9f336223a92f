"""Runnable jobs of this package: each takes (spark, tables_dir) and returns a DataFrame.

``tables_dir`` holds the Parquet tables ``documents``, ``benchmark``, ``labels``
and ``pages``. The environment variable TOKENIZER_DIR names the folder of tokenizer files.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from supportlens.llm import (
    alignment,
    contamination,
    extraction,
    jaccard,
    line_rules,
    packing,
    personal_data,
    quality,
    substrings,
    toxicity,
    url_filter,
    warc,
)
from supportlens.session import fresh_dir

SEQUENCE_TOKENS = 4096
END_ID = 2
URL_RULES = (
    url_filter.Rule("allow", "com", "/"),
    url_filter.Rule("block", "example.com", "/en/"),
    url_filter.Rule("allow", "www.example.com", "/en/"),
    url_filter.Rule("block", "net", "/es/"),
    url_filter.Rule("block", "net", "/fr/"),
)
#: Hosts of advertising, betting, pill shops, adult content and link farms.
BLOCKED_HOSTS = (
    "*.ads-*", "*.ads.*", "*.adserver*", "*-bets.*", "*.bets-*", "*.casino*", "*-casino*", "*.poker-*", "*-poker.*",
    "*-pills.*", "*.pills-*", "*.viagra*", "*.adult-*", "*-adult.*", "*.porn*", "*.xxx-*", "*.spam-*", "*-spam.*", "*.link-farm*",
)


def read(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{table}.parquet")


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: words, words inside benchmark passages, the items they come from, and the verdict."""
    found = contamination.find_passages(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"), ["doc_id"])
    ids = F.array_sort(F.transform("items", lambda item: item.cast("string")))
    return found.select(
        "doc.doc_id",
        "n_words",
        contamination.n_hit().alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", ids), 256).alias("items_sha256"),
        contamination.contaminated().alias("contaminated"),
    )


def word_tokenizer(folder: str | None = None) -> str:
    """The definition of the word tokenizer in ``folder``, default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences, with a checksum of its ids."""
    docs = read(spark, tables_dir, "documents")
    pieces = packing.pack_documents(docs, word_tokenizer(), END_ID, SEQUENCE_TOKENS, ["doc_id"])
    return pieces.select(
        "doc.doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every page."""
    pages = extraction.extract_text(read(spark, tables_dir, "pages"), ["page_id", "url"])
    return pages.select("doc.page_id", "doc.url", "text", "n_chars")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to keep each page by its URL alone."""
    pages = url_filter.judge_urls(read(spark, tables_dir, "pages"), URL_RULES, BLOCKED_HOSTS, ["page_id"])
    return pages.select("doc.page_id", "host", "path", "rule", "verdict")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all pages as WARC archives and returns what the archives hold, one row per record."""
    folder = fresh_dir(spark, "warc")
    warc.write_archives(read(spark, tables_dir, "pages"), folder)
    records = warc.read_archives(spark, folder).where("problem is null")
    revisit = F.col("headers")["warc-type"] == "revisit"

    def page_id(header: str) -> Column:
        return F.regexp_extract(F.col("headers")[header], r"^<urn:page:(-?\d+)>$", 1).try_cast("long")

    return records.select(
        page_id("warc-record-id").alias("page_id"),
        F.when(revisit, F.col("http")["content-length"].cast("long")).otherwise(F.octet_length("payload")).alias("payload_bytes"),
        F.when(revisit, F.substring_index(F.col("headers")["warc-payload-digest"], ":", -1))
        .otherwise(F.sha2("payload", 256))
        .alias("payload_digest"),
        F.col("headers")["warc-type"].alias("record_type"),
        page_id("warc-refers-to").alias("refers_to"),
    )


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents pass the rules on repetition and on lines that a source repeats."""
    docs = line_rules.judge_documents(read(spark, tables_dir, "documents"), ["doc_id"])
    return docs.select(
        "doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is to be labelled toxic."""
    docs = read(spark, tables_dir, "documents")
    lexicon = toxicity.learn(docs, read(spark, tables_dir, "labels"))
    scored = toxicity.score_documents(docs, lexicon, ["doc_id"])
    return scored.select(
        "doc.doc_id",
        toxicity.held_out(F.col("doc.doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages that earlier documents have."""
    cut = substrings.remove_repeats(read(spark, tables_dir, "documents"), ["doc_id"])
    return cut.select("doc.doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are near copies of each other, directly or through others."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    return jaccard.similar_groups(docs).select("doc.doc_id", "n_shingles", "component_id")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Perplexity of each document under a model of the trusted ones, and whether its language's threshold keeps it."""
    trusted = read(spark, tables_dir, "labels").where("quality = 1")
    judged = quality.judge_documents(read(spark, tables_dir, "documents"), trusted, ["doc_id", "lang"])
    return judged.select("doc.doc_id", "doc.lang", "n_words", F.pow(2.0, "surprise").alias("perplexity"), "deviation", "threshold", "kept")


def token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How a byte-level and a sentence-piece tokenizer cut each document, and how common their pairs of ids are."""
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    found = alignment.align_tokenizers(read(spark, tables_dir, "documents"), definition, model, ["doc_id"], digest=True)
    return found.select(
        "doc.doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256")
    )


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds personal data: counts and a digest of exact finds, and all spans."""
    docs = read(spark, tables_dir, "documents")
    found = personal_data.find_personal_data(docs, personal_data.learn(docs), ["doc_id"])

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("exact", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in personal_data.KINDS]
    return found.select("doc.doc_id", *counts, F.sha2(listed("exact"), 256).alias("base_sha256"), listed("spans").alias("spans"))
