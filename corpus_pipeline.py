"""Builds training sequences from a table of documents, stage by stage.

Every stage takes (spark, docs, tables_dir) and returns a DataFrame, which is
written before the next stage reads it. All but the last return the columns of
``documents``. ``tables_dir`` holds the tables ``documents``, ``labels`` and
``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from supportlens.llm import contamination, jaccard, jobs, packing, quality, rows, substrings
from supportlens.session import fresh_dir

#: Near copies share at least this percentage of their runs of so many words.
SHINGLE = 5
PERCENT = 80


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents whose perplexity is beyond their language's threshold."""
    trusted = jobs.read(spark, tables_dir, "labels").where("quality = 1")
    return rows.unpacked(quality.judge_documents(docs, trusted).where("kept"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near copies keeps the document with the smallest doc_id."""
    groups = jaccard.similar_groups(docs.select("doc_id", "text"), SHINGLE, PERCENT)
    kept = groups.where(F.col("doc.doc_id").eqNullSafe(F.col("component_id")))
    kept = kept.select(F.col("doc.doc_id").alias("kept_id"), "text_id").distinct()
    text_id = F.xxhash64(F.coalesce(docs["text"].cast("string"), F.lit("")))
    rest = docs.select(rows.as_struct(docs), docs["doc_id"].cast("long").alias("doc_id"), text_id.alias("text_id"))
    same = rest["doc_id"].eqNullSafe(kept["kept_id"]) & (rest["text_id"] == kept["text_id"])
    # Repeated rows share both the id and the text.
    return rows.unpacked(rest.join(kept, same, "left_semi").dropDuplicates(["doc_id", "text_id"]))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Removes passages that earlier documents have; documents without any stay as they are."""
    cut = substrings.remove_repeats(docs)
    text = F.when(F.col("n_removed") > 0, F.col("text")).otherwise(F.col("doc.text"))
    changed = {"text": text, "n_chars": F.length(text).cast("long")}
    return cut.where("n_removed = 0 or n_removed < n_words").select(
        *[changed.get(name, F.col("doc")[name]).alias(name) for name in docs.columns]
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that benchmark passages make up a twentieth of or more."""
    found = contamination.find_passages(docs, jobs.read(spark, tables_dir, "benchmark"))
    return rows.unpacked(found.where(~contamination.contaminated()))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of all documents, each piece with its place in a training sequence."""
    pieces = packing.pack_documents(docs, jobs.word_tokenizer(), jobs.END_ID, jobs.SEQUENCE_TOKENS, ["doc_id"])
    return pieces.select("doc.doc_id", "sequence_id", "offset", "start", "length", "doc_tokens", "ids")


STAGES = [
    ("quality classifier", keep_good_text),
    ("near duplicates", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the table ``documents``."""
    docs = jobs.read(spark, tables_dir, "documents")
    work = fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs
