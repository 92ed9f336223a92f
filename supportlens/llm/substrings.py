"""Removes passages that an earlier document already has.

Windows that repeat are found level by level: short windows first, and only where
these repeat, windows of up to twice their length, until the wanted length.

Documents lie in blocks. At each level a block asks about its windows, as sorted
hashes dealt to shards by value; a shard sees the questions of all blocks and
answers with one bit per hash. Blocks work out their questions again when the
answers arrive, so only hashes and bits travel.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from supportlens.llm import rows, words

WINDOW = 13
SHORTEST = 7
BLOCK_BYTES = 4 << 20
SHARD_BYTES = 16 << 20
_NO_ID = np.iinfo(np.int64).max
_QUESTION = "shard int, block int, level int, hashes binary, ids binary, several binary"
_ANSWER = "block int, level int, shard int, bits binary"


def level_lengths(window: int, shortest: int = SHORTEST) -> list[int]:
    """Window lengths from about ``shortest`` words, each at most twice the one before, up to ``window``."""
    lengths = [window]
    while lengths[0] > shortest:
        lengths.insert(0, -(-lengths[0] // 2))
    return lengths if len(lengths) > 1 else [window, window]


def _least_of_run(values: np.ndarray, size: int) -> np.ndarray:
    """The least of each ``size`` consecutive values."""
    span = 1
    while span < size:
        step = min(span, size - span)
        values = np.minimum(values[:-step], values[step:]) if len(values) > step else values[:0]
        span += step
    return values


class _Block:
    """The windows of one block's documents, in order of their ids."""

    def __init__(self, docs: pa.Table, lengths: Sequence[int], shards: int):
        self.docs = docs.take(pc.sort_indices(docs["doc_id"])).combine_chunks()
        self.ids = self.docs["doc_id"].to_numpy()
        self.lengths, self.shards = lengths, shards
        self.parts = []
        first_word = 0
        for texts in words.text_slices(self.docs["text"]):
            split = words.split_words(texts)
            self.parts.append((texts.first, first_word, split))
            first_word += len(split.hashes)
        self.n_words = first_word

    def counts(self) -> np.ndarray:
        return np.concatenate([split.counts() for _, _, split in self.parts] or [np.zeros(0, dtype=np.int64)])

    def windows(self, level: int, alive: np.ndarray | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(first word, hash, document's id) of the windows to ask about at a level.

        At level 0 a window of the next length is asked about by the least hash of
        the short windows inside it, so that few of these travel. Later on, both ends
        of a window have to be windows that repeated before.
        """
        found = []
        length, before = self.lengths[max(1, level)], self.lengths[max(1, level) - 1]
        for first_doc, first_word, split in self.parts:
            at, hashes = words.windows(split, length)
            if level == 0:
                short = np.full(len(split.hashes), np.iinfo(np.uint64).max, dtype=np.uint64)
                starts, values = words.windows(split, before)
                short[starts] = values
                hashes = _least_of_run(short, length - before + 1)[at] if len(at) else hashes
            else:
                kept = alive[first_word + at]
                if level > 1:
                    kept &= alive[first_word + at + length - before]
                at, hashes = at[kept], hashes[kept]
            found.append((first_word + at, hashes, self.ids[first_doc + np.searchsorted(split.first, at, side="right") - 1]))
        return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64), np.zeros(0, np.uint64), self.ids[:0])

    def question(self, level: int, alive: np.ndarray | None):
        """Distinct hashes with the least and the greatest id of their documents, and where each window's hash is among them."""
        at, hashes, ids = self.windows(level, alive)
        order = np.argsort(hashes, kind="stable")
        new = np.ones(len(order), dtype=bool)
        new[1:] = hashes[order[1:]] != hashes[order[:-1]]
        begins = np.flatnonzero(new)
        place = np.empty(len(order), dtype=np.int64)
        place[order] = np.cumsum(new) - 1
        ends = np.append(begins[1:], len(order)) - 1
        keys = hashes[order[begins]]
        cuts = np.searchsorted(keys, np.array([(k << 64) // self.shards for k in range(self.shards)], dtype=np.uint64))
        return at, ids, place, keys, ids[order[begins]], ids[order[ends]], np.append(cuts, len(keys))

    def repeated(self, answers: pa.Table, levels: int) -> np.ndarray | None:
        """Marks the first words of windows that the answers to the first ``levels`` levels let live."""
        bits = {(a["level"], a["shard"]): a["bits"] for a in answers.to_pylist()}
        alive = None
        for level in range(levels):
            at, ids, place, keys, least, _, cuts = self.question(level, alive)
            told = np.zeros(len(keys), dtype=bool)
            for shard in range(self.shards):
                low, high = cuts[shard], cuts[shard + 1]
                if high > low:
                    told[low:high] = np.unpackbits(np.frombuffer(bits[level, shard], dtype=np.uint8), count=high - low)
            yes = told[place]
            if level == len(self.lengths) - 1:
                yes |= ids > least[place]
            alive = np.zeros(self.n_words, dtype=bool)
            alive[at[yes]] = True
        return alive


def _asked(block: _Block, number: int, level: int, alive: np.ndarray | None, last: bool) -> pa.Table:
    *_, keys, least, most, cuts = block.question(level, alive)
    out = []
    for shard in range(block.shards):
        part = slice(cuts[shard], cuts[shard + 1])
        if part.stop > part.start:
            ids = least[part].tobytes() if last else None
            several = None if last else np.packbits(most[part] > least[part]).tobytes()
            out.append((shard, number, level, keys[part].tobytes(), ids, several))
    columns = list(zip(*out)) or [[]] * 6
    kinds = [pa.int32()] * 3 + [pa.binary()] * 3
    return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], names=["shard", "block", "level", "hashes", "ids", "several"])


def _answered(questions: pa.Table) -> pa.Table:
    """One bit per hash: does it occur in another document, or at the last level, in an earlier one than in its block?"""
    asked = questions.to_pylist()
    hashes = [np.frombuffer(q["hashes"], dtype=np.uint64) for q in asked]
    _, group = np.unique(np.concatenate(hashes), return_inverse=True)
    if asked[0]["ids"] is not None:
        ids = np.concatenate([np.frombuffer(q["ids"], dtype=np.int64) for q in asked])
        first = np.full(group.max() + 1, _NO_ID)
        np.minimum.at(first, group, ids)
        yes = first[group] < ids
    else:
        several = np.concatenate([np.unpackbits(np.frombuffer(q["several"], dtype=np.uint8), count=len(h)) for q, h in zip(asked, hashes)])
        yes = np.bincount(group, weights=1 + several)[group] > 1
    bits = [np.packbits(part).tobytes() for part in np.split(yes, np.cumsum([len(h) for h in hashes])[:-1])]
    return pa.table(
        [questions["block"], questions["level"], questions["shard"], pa.array(bits, pa.binary())], names=["block", "level", "shard", "bits"]
    )


def remove_repeats(docs: DataFrame, keep: Sequence[str] | None = None, window: int = WINDOW) -> DataFrame:
    """Removes each word inside a run of ``window`` words that also starts in a document with a smaller doc_id.

    Words are what white space separates. Returns doc (the columns ``keep``, default
    all), n_words, n_removed and text (the words left, joined by one space). Runs are
    judged on the input. Null text has no words; a null doc_id comes after all others;
    rows that share a doc_id remove nothing from each other.
    """
    size = rows.text_bytes(docs)
    blocks, shards = 1 + size // BLOCK_BYTES, 1 + size // SHARD_BYTES
    lengths = level_lengths(window)
    last = len(lengths) - 1
    doc_id = F.coalesce(docs["doc_id"].cast("long"), F.lit(_NO_ID))
    text = docs["text"].cast("string")
    placed = docs.select(
        rows.as_struct(docs, keep),
        doc_id.alias("doc_id"),
        F.coalesce(text, F.lit("")).alias("text"),
        F.pmod(F.xxhash64(doc_id, text), F.lit(blocks)).cast("int").alias("block"),
    )

    def ask(level: int) -> Callable[..., pa.Table]:
        def asked(part: pa.Table, answers: pa.Table | None = None) -> pa.Table:
            if not len(part):
                return _asked(_Block(part, lengths, shards), 0, 0, None, False).slice(0, 0)
            block = _Block(part, lengths, shards)
            alive = block.repeated(answers, level) if level else None
            return _asked(block, part["block"][0].as_py(), level, alive, level == last)

        return asked

    def first(part: pa.Table) -> pa.Table:
        return ask(0)(part)

    def cut(part: pa.Table, answers: pa.Table) -> pa.Table:
        block = _Block(part, lengths, shards)
        at = np.flatnonzero(block.repeated(answers, last + 1))
        gone = words.covered(at, window, block.n_words)
        counts = block.counts()
        ends = np.cumsum(counts)
        removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[np.concatenate([[0], ends])])
        left = []
        for text, end, count, n in zip(block.docs["text"].cast(pa.binary()), ends, counts, removed):
            own = text.as_py().split()
            if n:
                own = [own[i] for i in np.flatnonzero(~gone[end - count : end])]
            left.append(b" ".join(own))
        left = pa.array(left, pa.binary()).cast(pa.string())
        return pa.table([block.docs["doc"], pa.array(counts), pa.array(removed), left], names=["doc", "n_words", "n_removed", "text"])

    by_block = placed.groupBy("block")
    answers = by_block.applyInArrow(first, _QUESTION).groupBy("shard").applyInArrow(_answered, _ANSWER)
    for level in range(1, last + 1):
        asked = by_block.cogroup(answers.groupBy("block")).applyInArrow(ask(level), _QUESTION)
        answers = answers.union(asked.groupBy("shard").applyInArrow(_answered, _ANSWER))
    schema = f"doc {rows.row_type(placed)}, n_words long, n_removed long, text string"
    return by_block.cogroup(answers.groupBy("block")).applyInArrow(cut, schema)
