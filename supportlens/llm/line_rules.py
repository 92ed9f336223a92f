"""Rejects documents by their own repetition and by lines that many documents of one host share."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from supportlens import session
from supportlens.llm import rows, words

WINDOW = 8
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
#: A line is boilerplate if more than one in so many texts of its host has it, and more texts than chance explains.
TEXTS_PER_LINE, MOST_TEXTS = 100, 10
#: A document is depleted if less than this share of its words is left without boilerplate.
LEAST_LEFT_PERCENT = 30

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_CHAR_STARTS = words.NOT_SPACE & ((np.arange(256) & 0xC0) != 0x80)
_STATS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _keyed(owner: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Hashes that differ between texts."""
    return words.mixed(hashes + words.mixed(owner.astype(np.uint64)))


def _described(texts: words.Texts) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The statistics, a hash of each text, and the owner, hash and words of its distinct normalised lines."""
    size, data = len(texts), texts.data
    split = words.split_words(texts)
    owner = split.owner()
    at, window = words.windows(split, WINDOW)
    _, group, count = np.unique(_keyed(owner[at], window), return_inverse=True, return_counts=True)
    repeated = words.covered(at[count[group] > 1], WINDOW, len(owner))
    stats = {
        "n_words": split.counts(),
        "word_chars": words.sums_by_text(texts, _CHAR_STARTS[data]),
        "n_symbols": words.sums_by_text(texts, _SYMBOLS[data]),
        "n_repeat_words": np.bincount(owner[repeated], minlength=size),
    }
    begins = np.unique(np.concatenate([texts.offsets[:-1], np.flatnonzero(data == 0x0A) + 1]))
    begins = begins[begins < len(data)]
    ends = np.append(begins[1:], len(data))
    ends = ends - (data[ends - 1] == 0x0A)
    in_text = np.searchsorted(texts.offsets, begins, side="right") - 1
    worded = np.searchsorted(split.starts, ends) > np.searchsorted(split.starts, begins)
    lines = _keyed(in_text, words.range_hashes(words._EXACT[data], begins, ends))
    first = np.unique(lines[worded], return_index=True)[1]
    stats["n_dup_lines"] = np.bincount(in_text[worded], minlength=size) - np.bincount(in_text[worded][first], minlength=size)
    whole = words.range_hashes(split.hashes, split.first[:-1], split.first[1:])
    plain = words.split_words(texts, words.ALPHANUMERIC, fold_case=True)
    low, high = np.searchsorted(plain.starts, begins), np.searchsorted(plain.starts, ends)
    some = high > low
    low, high, in_text = low[some], high[some], in_text[some]
    lines = words.range_hashes(plain.hashes, low, high)
    _, first, group = np.unique(_keyed(in_text, lines), return_index=True, return_inverse=True)
    line_words = np.bincount(group, weights=high - low, minlength=len(first)).astype(np.int64)
    order = np.argsort(in_text[first], kind="stable")
    pick = first[order]
    return stats, whole, in_text[pick], lines[pick], line_words[order]


def _statistics(docs: DataFrame) -> DataFrame:
    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in words.text_slices(batch.column("text")):
                stats, whole, owner, lines, line_words = _described(texts)
                offsets = pa.array(np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32))
                pairs = pa.StructArray.from_arrays([pa.array(lines.view(np.int64)), pa.array(line_words)], ["line", "line_words"])
                rest = batch.slice(texts.first, len(texts))
                yield pa.RecordBatch.from_arrays(
                    [rest.column("doc"), rest.column("host"), *[pa.array(stats[k].astype(np.int64)) for k in _STATS],
                     pa.array(whole.view(np.int64)), pa.ListArray.from_arrays(offsets, pairs)],
                    ["doc", "host", *_STATS, "text_id", "lines"],
                )

    schema = f"doc {rows.row_type(docs)}, host string, {', '.join(k + ' long' for k in _STATS)}, text_id long, lines array<struct<line:long,line_words:long>>"
    return docs.mapInArrow(described, schema)


def judge_documents(docs: DataFrame, keep: Sequence[str] | None = None, host: str = "source") -> DataFrame:
    """Statistics and verdict of each document.

    Returns doc (the columns ``keep``, default all), n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words, base_failed (too short or too repetitive), words_left
    (without lines above the limits) and kept. The limits grow with the host. Copies of a text count as one text
    of their host, so copying alone makes no line boilerplate. Null text has no words;
    documents without a host form one host.
    """
    texts = docs.select(rows.as_struct(docs, keep), F.coalesce(docs[host].cast("string"), F.lit("")).alias("host"), docs["text"].cast("string"))
    spark = docs.sparkSession
    work = session.fresh_dir(spark, "line-statistics")
    _statistics(texts).write.parquet(work)
    stats = spark.read.parquet(work)
    lines = stats.select("host", "text_id", "lines").dropDuplicates(["host", "text_id"]).select("host", "text_id", F.inline("lines"))
    frequent = lines.groupBy("host", "line").agg(F.count("*").alias("texts")).where(F.col("texts") > MOST_TEXTS)
    hosts = stats.select("host", "text_id").distinct().groupBy("host").agg(F.count("*").alias("of"))
    frequent = frequent.join(hosts, "host").where(F.col("texts") * TEXTS_PER_LINE > F.col("of")).select("host", "line")
    removed = lines.join(frequent, ["host", "line"]).groupBy("host", "text_id").agg(F.sum("line_words").alias("removed"))
    base_failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    left = F.greatest(F.lit(0), F.col("n_words") - F.coalesce("removed", F.lit(0)))
    return (
        stats.drop("lines")
        .join(removed, ["host", "text_id"], "left")
        .select("doc", *_STATS, base_failed.alias("base_failed"), left.alias("words_left"))
        .withColumn("kept", ~F.col("base_failed") & (F.col("words_left") * 100 >= LEAST_LEFT_PERCENT * F.col("n_words")))
    )
