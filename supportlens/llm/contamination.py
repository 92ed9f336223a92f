"""Finds benchmark passages in training documents.

Each batch of documents is a shard with an FM-index of its own; the benchmark's
phrases are searched in it backwards. Only words that some benchmark item uses,
in runs long enough for a phrase, enter the index: no phrase can lie elsewhere.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from supportlens.llm import rows, words
from supportlens.llm.phrase_index import BREAK, FIRST_SYMBOL, PhraseIndex

WINDOW = 13
#: Benchmark text searched at a time; a larger benchmark takes more passes over the documents.
BENCHMARK_BYTES = 4 << 20


class Phrases(NamedTuple):
    """The distinct windows of some benchmark items."""

    vocabulary: np.ndarray
    symbols: np.ndarray
    lengths: np.ndarray
    phrase: np.ndarray
    item: np.ndarray


def phrases_of(items: pa.Table, window: int = WINDOW) -> Phrases:
    """The windows of (item_id, text) rows; an item shorter than a window is one window itself."""
    found: dict[tuple, set] = {}
    ids = items["item_id"].to_pylist()
    for texts in words.text_slices(items["text"]):
        split = words.split_words(texts, words.ALPHANUMERIC, fold_case=True)
        for i in range(len(texts)):
            own = split.hashes[split.first[i] : split.first[i + 1]].tolist()
            for at in range(max(1, len(own) - window + 1) if own else 0):
                found.setdefault(tuple(own[at : at + window]), set()).add(ids[texts.first + i])
    vocabulary = np.array(sorted({w for phrase in found for w in phrase}), dtype=np.uint64)
    symbols = np.zeros((len(found), window), dtype=np.int64)
    for k, phrase in enumerate(found):
        symbols[k, window - len(phrase) :] = np.searchsorted(vocabulary, np.array(phrase, dtype=np.uint64)) + FIRST_SYMBOL
    owners = [(k, item) for k, own in enumerate(found.values()) for item in own if item is not None]
    pairs = np.array(owners, dtype=np.int64).reshape(-1, 2)
    return Phrases(vocabulary, symbols, np.array([len(p) for p in found], dtype=np.int64), pairs[:, 0], pairs[:, 1])


def occurrences(phrases: Phrases, split: words.Words) -> tuple[np.ndarray, np.ndarray]:
    """(phrase number, first word) of every phrase in the texts."""
    none = np.zeros(0, dtype=np.int64)
    if not len(phrases.lengths) or not len(split.hashes):
        return none, none
    at = np.minimum(np.searchsorted(phrases.vocabulary, split.hashes), len(phrases.vocabulary) - 1)
    known = phrases.vocabulary[at] == split.hashes
    owner = split.owner()
    joined = known[1:] & known[:-1] & (owner[1:] == owner[:-1])
    run = np.concatenate([[0], np.cumsum(~joined)])
    kept = np.flatnonzero(known & (np.bincount(run)[run] >= phrases.lengths.min()))
    if not len(kept):
        return none, none
    new_run = np.concatenate([[0], np.cumsum(run[kept][1:] != run[kept][:-1])])
    place = np.arange(len(kept)) + new_run
    symbols = np.full(place[-1] + 1, BREAK, dtype=np.int64)
    symbols[place] = at[kept] + FIRST_SYMBOL
    word = np.zeros(len(symbols), dtype=np.int64)
    word[place] = kept
    phrase, position = PhraseIndex(symbols).search(phrases.symbols, phrases.lengths)
    return phrase, word[position]


_SPANS = pa.list_(pa.struct([("first_word", pa.int32()), ("n_words", pa.int32())]))


def _lists(owner: np.ndarray, values: pa.Array, size: int, kind: pa.DataType) -> pa.Array:
    """One list per owner of values that are sorted by owner."""
    offsets = np.searchsorted(owner, np.arange(size + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), values).cast(kind)


def _earlier(column: pa.Array, texts: words.Texts) -> tuple[np.ndarray, pa.Array]:
    part = column.slice(texts.first, len(texts))
    return np.repeat(np.arange(len(texts)), part.value_lengths().to_numpy()), part.flatten()


def _searched(phrases: Phrases, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for texts in words.text_slices(batch.column("text")):
        split = words.split_words(texts, words.ALPHANUMERIC, fold_case=True)
        size, total, owner = len(texts), len(split.hashes), split.owner()
        phrase, at = occurrences(phrases, split)
        earlier, spans = _earlier(batch.column("spans"), texts)
        starts = np.concatenate([at, split.first[earlier] + spans.field("first_word").to_numpy()])
        lengths = np.concatenate([phrases.lengths[phrase], spans.field("n_words").to_numpy()])
        hit = words.covered(starts, lengths, total)
        if total:
            begins = np.flatnonzero(hit & np.concatenate([[True], ~hit[:-1] | (owner[1:] != owner[:-1])]))
            ends = np.flatnonzero(hit & np.concatenate([~hit[1:] | (owner[1:] != owner[:-1]), [True]])) + 1
        else:
            begins = ends = np.zeros(0, dtype=np.int64)
        merged = pa.StructArray.from_arrays(
            [pa.array((begins - split.first[owner[begins]]).astype(np.int32)), pa.array((ends - begins).astype(np.int32))],
            ["first_word", "n_words"],
        )
        seen = np.unique(np.stack([owner[at], phrase]), axis=1) if len(at) else np.zeros((2, 0), dtype=np.int64)
        low, high = np.searchsorted(phrases.phrase, seen[1]), np.searchsorted(phrases.phrase, seen[1], side="right")
        count = high - low
        pick = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        earlier, ids = _earlier(batch.column("items"), texts)
        pairs = np.stack([np.concatenate([np.repeat(seen[0], count), earlier]), np.concatenate([phrases.item[pick], ids.to_numpy()])])
        pairs = np.unique(pairs, axis=1) if pairs.shape[1] else pairs
        rest = batch.slice(texts.first, size)
        yield pa.RecordBatch.from_arrays(
            [
                rest.column("doc"),
                rest.column("text"),
                pa.array(split.counts()),
                _lists(owner[begins], merged, size, _SPANS),
                _lists(pairs[0], pa.array(pairs[1]), size, pa.list_(pa.int64())),
            ],
            ["doc", "text", "n_words", "spans", "items"],
        )


def find_passages(docs: DataFrame, benchmark: DataFrame, keep: Sequence[str] | None = None, window: int = WINDOW) -> DataFrame:
    """Where the benchmark's items occur in each document.

    A word is a run of letters, digits and non-ASCII characters, A-Z read as a-z.
    An item occurs where ``window`` of its consecutive words do, or all of them
    if it has fewer. Returns doc (the columns ``keep``, default all), n_words,
    spans (the merged runs of words to remove) and items (ids of the items found,
    those without an id left out). Documents and items without text have no words.
    Repeated documents are judged each, repeated items count once.
    """
    passes = 1 + rows.text_bytes(benchmark) // BENCHMARK_BYTES
    items = benchmark.select(benchmark["item_id"].cast("long"), benchmark["text"].cast("string"))
    found = rows.with_rows(docs, keep).select(
        "doc",
        "text",
        F.lit(0).cast("long").alias("n_words"),
        F.expr("cast(array() as array<struct<first_word:int,n_words:int>>)").alias("spans"),
        F.expr("cast(array() as array<bigint>)").alias("items"),
    )
    schema = f"doc {rows.row_type(found)}, text string, n_words long, spans array<struct<first_word:int,n_words:int>>, items array<bigint>"
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k)
        phrases = phrases_of(part.toArrow(), window)

        def search(batches: Iterator[pa.RecordBatch], phrases=phrases, last=k == passes - 1) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for out in _searched(phrases, batch):
                    text = pa.nulls(len(out), pa.string()) if last else out.column("text")
                    yield out.set_column(1, "text", text)

        found = found.mapInArrow(search, schema)
    return found.drop("text")


def n_hit() -> Column:
    """Words of a document inside the spans that find_passages gives."""
    return F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["n_words"])


def contaminated(share: int = 20) -> Column:
    """True where at least one word in ``share`` lies in a benchmark passage."""
    return (n_hit() > 0) & (share * n_hit() >= F.col("n_words"))
