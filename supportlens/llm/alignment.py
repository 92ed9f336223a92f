"""Aligns the tokens of two tokenizers over the same texts, and counts which ids go together.

Both tokenizers cut a text's bytes at some places. Where both cut, a group ends.
The alignment compares the two arrays of token ends at the current shift between
their indices. While tokens match one to one, the stretch compared doubles; when
it breaks off, halving finds where. The group there is walked token by token,
which gives the next shift.

Tokens end at a space between two words under both tokenizers, so the words of many
texts are aligned once and looked up after that.

The count of a pair of ids is the number of documents with such tokens over the
same bytes. Documents are worked on in blocks that list each of their pairs once:
Spark adds up those lists and sends every block the totals of its own pairs.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F
from tokenizers import Tokenizer

from supportlens.llm import rows
from supportlens.llm.tokens import byte_level_tokens
from supportlens.session import fresh_dir

#: Characters of text in a block, and those aligned at once.
BLOCK_SIZE = 8_000_000
_PART_SIZE = 500_000

# How the byte-level tokenizer splits texts into words.
_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_LONG_SPACE = re.compile(r"\s{1000}")
_BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
#: Words encoded in one text, and characters of the words that are remembered.
_WORDS_AT_ONCE = 1000
_REMEMBERED_SIZE = 3_000_000


class ByteTokenizer:
    """A byte-level tokenizer from its definition (JSON text). Strings of special tokens are ordinary text."""

    def __init__(self, definition: str):
        ids = byte_level_tokens(json.loads(definition))
        self.tokens = {i: token for token, i in ids.items()}
        self._fast = tiktoken.Encoding("byte-level", pat_str=_WORDS, mergeable_ranks=ids, special_tokens={})
        self._steady = Tokenizer.from_str(definition)
        self._steady.encode_special_tokens = True

    def encode(self, text: str) -> list[int]:
        # The fast encoder gives the same ids, but fails on very long white space.
        if _LONG_SPACE.search(text):
            return self._steady.encode(text, add_special_tokens=False).ids
        return self._fast.encode_ordinary(text)


class PieceTokenizer:
    """A sentence-piece tokenizer from its serialised model. It puts a space before a text by itself."""

    def __init__(self, model: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.tokens = {i: self._bytes(i) for i in range(self._model.get_piece_size())}

    def _bytes(self, i: int) -> bytes:
        piece = self._model.id_to_piece(i)
        return bytes([int(piece[1:-1], 16)]) if self._model.is_byte(i) else piece.replace("▁", " ").encode()

    def encode(self, text: str) -> list[int]:
        return self._model.encode(text, num_threads=1)


def align(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[list[int], list[int], list[int], list[int]]:
    """Groups and links of two tokenisations, given where their tokens end; both end alike.

    Returns how many tokens of each lie before the end of every group, and the indices
    of the tokens whose bytes overlap, a pair for each overlap.
    """
    raw_a, raw_b = ends_a.tobytes(), ends_b.tobytes()
    width = ends_a.itemsize
    own_a, own_b = ends_a.tolist(), ends_b.tolist()
    cuts_a, cuts_b, links_a, links_b = [], [], [], []
    a = b = 0
    while a < len(own_a):
        if own_a[a] == own_b[b]:
            i, j, step, growing = a + 1, b + 1, 1, True
            while step:
                ahead = raw_a[width * i : width * (i + step)]
                same = len(ahead) == width * step and ahead == raw_b[width * j : width * (j + step)]
                if same:
                    i, j = i + step, j + step
                growing = growing and same
                step = 2 * step if growing else step // 2
            links_a.extend(range(a, i))
            links_b.extend(range(b, j))
            cuts_a.extend(range(a + 1, i + 1))
            cuts_b.extend(range(b + 1, j + 1))
            a, b = i, j
            continue
        end_a, end_b = own_a[a], own_b[b]
        while True:
            links_a.append(a)
            links_b.append(b)
            if end_a < end_b:
                a += 1
                end_a = own_a[a]
            elif end_b < end_a:
                b += 1
                end_b = own_b[b]
            else:
                break
        a, b = a + 1, b + 1
        cuts_a.append(a)
        cuts_b.append(b)
    return cuts_a, cuts_b, links_a, links_b


class Aligner:
    """Aligns texts under one tokenizer of each kind."""

    def __init__(self, definition: str, model: bytes):
        self.a, self.b = ByteTokenizer(definition), PieceTokenizer(model)
        self._sizes = [self._lengths(t.tokens) for t in (self.a, self.b)]
        self._names = [f"{i}{mark}" for i in range(max(map(len, self._sizes))) for mark in ",|;"]
        # Unless a piece spans the space between two words, these can be encoded apart.
        self._apart = not any(b" " in token.lstrip(b" ") for token in self.b.tokens.values())
        self._forget()

    @staticmethod
    def _lengths(tokens: dict[int, bytes]) -> np.ndarray:
        lengths = np.zeros(max(tokens) + 1, dtype=np.int64)
        lengths[list(tokens)] = [len(token) for token in tokens.values()]
        return lengths

    def _encode(self, text: str | None) -> tuple[list[int], list[int]]:
        if text:
            found = self.a.encode(" " + text), self.b.encode(text)
            whole = f" {text}".encode()
            if all(b"".join(map(t.tokens.__getitem__, ids)) == whole for t, ids in zip((self.a, self.b), found)):
                return found
        return [], []

    def _learn(self, words: list[str]) -> None:
        """Aligns new words, many in one text."""
        encoded, sizes, order = [], [], []

        def add(some: list[str]) -> None:
            found = self._encode(" ".join(some))
            if len(some) > 1 and not found[0]:
                # At least one of them is not given back.
                for word in some:
                    add([word])
                return
            encoded.append(found)
            sizes.extend(len(word.encode()) + 1 if found[0] else 0 for word in some)
            order.extend(some)

        # White space at the edge of a text would join the space beside it.
        edged = [word for word in words if word[0].isspace() or word[-1].isspace()]
        plain = list(set(words).difference(edged))
        for some in chain((plain[i : i + _WORDS_AT_ONCE] for i in range(0, len(plain), _WORDS_AT_ONCE)), ([word] for word in edged)):
            add(some)
        shape, groups, pairs = self._aligned(encoded, np.array(sizes, dtype=np.int64))
        packed, ends = pairs.tobytes(), (8 * np.cumsum(shape[:, 3])).tolist()
        self._known.update(zip(order, range(len(self._groups), len(self._groups) + len(order))))
        self._shape = np.concatenate([self._shape, shape])
        self._groups += groups
        self._pairs += [packed[low:high] for low, high in zip([0, *ends], ends)]
        self._size += sum(map(len, order))

    def _forget(self) -> None:
        self._known: dict[str, int] = {}
        self._shape, self._groups, self._pairs, self._size = np.zeros((0, 4), dtype=np.int64), [], [], 0

    def _aligned(self, encoded: list[tuple[list[int], list[int]]], sizes: np.ndarray) -> tuple[np.ndarray, list[str], np.ndarray]:
        """Per word, given its bytes: (tokens of each kind, groups, links) and the groups' ids; per link its pair of ids."""
        ids, ends, stops = [], [], []
        for kind, lengths in enumerate(self._sizes):
            ids.append(np.fromiter(chain.from_iterable(own[kind] for own in encoded), np.int64))
            ends.append(np.cumsum(lengths[ids[-1]]))
            stops.append(np.searchsorted(ends[-1], np.cumsum(sizes), "right"))
        cuts_a, cuts_b, links_a, links_b = (np.array(x, dtype=np.int64) for x in align(*ends))

        # Each group's ids as text: those of a, then those of b.
        before_a, before_b = (np.concatenate([[0], cuts])[:-1] for cuts in (cuts_a, cuts_b))
        named = np.empty(len(ids[0]) + len(ids[1]), dtype=np.int64)
        last = np.zeros(len(ids[0]), dtype=np.int64)
        last[cuts_a - 1] = 1
        named[np.arange(len(ids[0])) + np.repeat(before_b, cuts_a - before_a)] = 3 * ids[0] + last
        last = np.zeros(len(ids[1]), dtype=np.int64)
        last[cuts_b - 1] = 2
        named[np.arange(len(ids[1])) + np.repeat(cuts_a, cuts_b - before_b)] = 3 * ids[1] + last
        names = list(map(self._names.__getitem__, named.tolist()))
        bounds = [0, *(stops[0] + stops[1]).tolist()]
        groups = ["".join(names[low:high])[:-1] for low, high in zip(bounds, bounds[1:])]

        n_groups = np.diff(np.searchsorted(cuts_a, stops[0], "right"), prepend=0)
        n_links = np.diff(np.searchsorted(links_a, stops[0], "left"), prepend=0)
        counts = [np.diff(stop, prepend=0) for stop in stops]
        return np.stack([*counts, n_groups, n_links], axis=1), groups, ids[0][links_a] << 32 | ids[1][links_b]

    def __call__(self, texts: Sequence[str | None]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray]:
        """Per text (tokens of each kind, groups, links) and the groups' ids; per link its text and its pair of ids."""
        words = [(_BETWEEN_WORDS.split(text) if self._apart else [text]) if text else [] for text in texts]
        if self._size > _REMEMBERED_SIZE:
            self._forget()
        if new := set(chain.from_iterable(words)).difference(self._known):
            self._learn(list(new))
        number = np.fromiter(map(self._known.__getitem__, chain.from_iterable(words)), np.int64)
        owner = np.repeat(np.arange(len(texts)), [len(own) for own in words])
        # A text with a word that is not given back has no tokens.
        whole = np.bincount(owner[self._shape[number, 0] == 0], minlength=len(texts)) == 0
        number, owner = number[whole[owner]], owner[whole[owner]]
        bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
        shape = np.diff(np.concatenate([np.zeros((1, 4), dtype=np.int64), np.cumsum(self._shape[number], axis=0)])[bounds], axis=0)
        number, bounds = number.tolist(), bounds.tolist()
        groups = [";".join(map(self._groups.__getitem__, number[low:high])) for low, high in zip(bounds, bounds[1:])]
        pairs = np.frombuffer(b"".join(map(self._pairs.__getitem__, number)), dtype=np.int64)
        return shape, groups, np.repeat(np.arange(len(texts)), shape[:, 3]), pairs


def _packed(values: np.ndarray) -> bytes:
    """Ascending integers, as compressed differences."""
    raw = np.diff(values, prepend=0).astype("<i8").tobytes()
    return len(raw).to_bytes(8, "little") + pa.compress(raw, "zstd", asbytes=True)


def _unpacked(packed: bytes) -> np.ndarray:
    raw = pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), "zstd", asbytes=True)
    return np.cumsum(np.frombuffer(raw, "<i8"))


_TEXT_COLUMNS = "n_a long, n_b long, n_groups long, n_links long, groups string"


def _aligned_blocks(docs: DataFrame, definition: str, model: bytes, digest: bool) -> DataFrame:
    """Blocks of documents: their alignment, distinct pairs, and how often each document has each pair."""

    def block(docs_held: list[pa.Array], shapes: list, groups: list[str], owners: list, keys: list, number: int) -> pa.RecordBatch:
        shape = np.concatenate(shapes)
        pairs, place = np.unique(np.concatenate(keys), return_inverse=True)
        held, times = np.unique(np.concatenate(owners) * max(1, len(pairs)) + place, return_counts=True)
        holders = np.bincount(held % max(1, len(pairs)), minlength=len(pairs))
        columns = [pa.concat_arrays(docs_held), *map(pa.array, shape.T), pa.array(groups, pa.string())]
        texts = pa.StructArray.from_arrays(columns, ["doc", *(c.split()[0] for c in _TEXT_COLUMNS.split(", "))])
        packed = [pairs, np.cumsum(holders), held, np.cumsum(times)]
        return pa.RecordBatch.from_arrays(
            [pa.array([number]), pa.ListArray.from_arrays([0, len(texts)], texts), *(pa.array([_packed(x)]) for x in packed)],
            ["block", "texts", "pairs", "holders", "held", "times"],
        )

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(definition, model)
        number = TaskContext.get().partitionId() << 32
        found, size, n = ([], [], [], [], []), 0, 0
        for batch in batches:
            low = 0
            texts = batch.column("text").to_pylist()
            while low < len(texts):
                high, part = low, 0
                while high < len(texts) and part < _PART_SIZE:
                    part += len(texts[high] or "")
                    high += 1
                shape, groups, owner, keys = aligner(texts[low:high])
                if digest:
                    groups = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups]
                found[0].append(batch.column("doc").slice(low, high - low))
                found[1].append(shape)
                found[2].extend(groups)
                found[3].append(owner + n)
                found[4].append(keys)
                size, n, low = size + part, n + high - low, high
                if size >= BLOCK_SIZE:
                    yield block(*found, number)
                    found, size, n, number = ([], [], [], [], []), 0, 0, number + 1
        if n:
            yield block(*found, number)

    texts = f"array<struct<doc:{rows.row_type(docs)},{','.join(':'.join(c.split()) for c in _TEXT_COLUMNS.split(', '))}>>"
    return docs.mapInArrow(blocks, f"block long, texts {texts}, pairs binary, holders binary, held binary, times binary")


def _listed_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for number, pairs, holders in zip(*(column.to_pylist() for column in batch.columns)):
            pairs, holders = _unpacked(pairs), np.diff(_unpacked(holders), prepend=0)
            columns = [np.full(len(pairs), number), np.arange(len(pairs), dtype=np.int32), (pairs >> 32).astype(np.int32), pairs.astype(np.int32), holders]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["block", "place", "a", "b", "holders"])


def align_tokenizers(
    docs: DataFrame, definition: str, model: bytes, keep: Sequence[str] | None = None, digest: bool = False
) -> DataFrame:
    """How a byte-level tokenizer (a) and a sentence-piece one (b) cut each document.

    Returns doc (the columns ``keep``, default all), n_a and n_b (tokens), n_groups,
    n_links (overlaps of tokens), groups (their ids as ``a1,a2|b1;a3|b2,b3``, or with
    ``digest`` the SHA-256 of that), count_sum (over the links, how many documents link
    the same two ids) and n_best (links whose ids are the most frequent pair of their
    a id, ties included). Both read a space before the text. Texts that are NULL, empty,
    or that a tokenizer does not give back byte for byte have no tokens, and '' as groups.
    Repeated rows count each; an empty table gives none.
    """
    spark = docs.sparkSession
    path = fresh_dir(spark, "aligned")
    _aligned_blocks(rows.with_rows(docs, keep), definition, model, digest).write.parquet(path)
    blocks = spark.read.parquet(path)

    listed = blocks.select("block", "pairs", "holders").mapInArrow(_listed_pairs, "block long, place int, a int, b int, holders long")
    counted = listed.withColumn("count", F.sum("holders").over(Window.partitionBy("a", "b")))
    # One row for each id of the vocabulary at most.
    highest = F.broadcast(counted.groupBy("a").agg(F.max("count").alias("highest")))
    totals = counted.join(highest, "a").select("block", F.struct("place", "count", (F.col("count") == F.col("highest")).alias("best")).alias("pair"))
    answers = totals.groupBy("block").agg(F.collect_list("pair").alias("totals"))

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                texts = batch.column("texts").slice(i, 1).flatten()
                totals = batch.column("totals").slice(i, 1).flatten()
                count, best = np.zeros((2, len(totals)), dtype=np.int64)
                place = totals.field("place").to_numpy()
                count[place] = totals.field("count").to_numpy()
                best[place] = totals.field("best").to_numpy(zero_copy_only=False)
                owner, pair = np.divmod(_unpacked(batch.column("held")[i].as_py()), max(1, len(totals)))
                times = np.diff(_unpacked(batch.column("times")[i].as_py()), prepend=0)
                sums = [np.bincount(owner, times * value[pair], len(texts)).astype(np.int64) for value in (count, best)]
                names = [*(field.name for field in texts.type), "count_sum", "n_best"]
                yield pa.RecordBatch.from_arrays([*texts.flatten(), *map(pa.array, sums)], names)

    row = blocks.schema["texts"].dataType.elementType["doc"].dataType.simpleString()
    joined = blocks.select("block", "texts", "held", "times").join(answers, "block", "left")
    return joined.select("texts", "held", "times", "totals").mapInArrow(summed, f"doc {row}, {_TEXT_COLUMNS}, count_sum long, n_best long")
