"""Packs tokenised documents into training sequences of a fixed length.

First-fit decreasing: the longest piece goes first, each into the first sequence
with room, found through a tournament tree of the sequences' free room. Pieces
are dealt at random into groups that are packed apart from each other.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from supportlens.llm import rows
from supportlens.llm.tokens import WordEncoder

#: Text packed together; one group's ids fit a task's memory many times over.
GROUP_BYTES = 16 << 20
_BATCH_BYTES = 2 << 20


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """(sequence, offset in it) for each piece."""
    n = len(lengths)
    sequence, offset = np.zeros(n, dtype=np.int64), np.zeros(n, dtype=np.int64)
    leaves = 1 << max(0, n - 1).bit_length()
    room = [capacity] * (2 * leaves)
    for piece in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[piece])
        node = 1
        while node < leaves:
            node *= 2
            if room[node] < need:
                node += 1
        sequence[piece], offset[piece] = node - leaves, capacity - room[node]
        room[node] -= need
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return sequence, offset


def tokenize(docs: DataFrame, tokenizer: str, end_id: int, capacity: int, keep: Sequence[str] | None = None) -> DataFrame:
    """Pieces of at most ``capacity`` token ids: doc, start, ids (packed 32-bit), doc_tokens.

    ``tokenizer`` is the definition (JSON text) of one that encodes words apart from
    each other. Every document ends with ``end_id``; one without text has that id alone.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Kept by this task alone: an idle worker would hold its words in memory.
        encode = WordEncoder(tokenizer).encode
        for batch in batches:
            texts = pc.fill_null(batch.column("text"), "").cast(pa.binary())
            size = np.cumsum(pc.binary_length(texts).to_numpy())
            cuts = np.searchsorted(size, np.arange(_BATCH_BYTES, (size[-1] if len(size) else 0) + 1, _BATCH_BYTES)) + 1
            bounds = np.unique(np.concatenate([[0], cuts, [len(batch)]]))
            for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                ids = [own + end for own in encode(texts.slice(low, high - low).to_pylist())]
                tokens = np.array([len(own) // 4 for own in ids])
                count = -(-tokens // capacity)
                owner = np.repeat(np.arange(len(ids)), count)
                start = (np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)) * capacity
                cut = [ids[i][4 * s : 4 * (s + capacity)] for i, s in zip(owner.tolist(), start.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc").take(pa.array(low + owner)), pa.array(start), pa.array(cut, pa.binary()), pa.array(tokens[owner])],
                    ["doc", "start", "ids", "doc_tokens"],
                )

    found = rows.with_rows(docs, keep)
    return found.mapInArrow(pieces, f"doc {rows.row_type(found)}, start long, ids binary, doc_tokens long")


def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 4096, keep: Sequence[str] | None = None
) -> DataFrame:
    """Every token of every document in one place of one sequence.

    Returns per piece doc (the columns ``keep``, default all), start (tokens of the
    document before it), length, ids (packed little-endian 32-bit), doc_tokens,
    sequence_id and offset (tokens of the sequence before it). Only documents longer
    than a sequence are cut. Repeated rows are packed each; an empty table gives none.
    """
    groups = 1 + rows.text_bytes(docs) // GROUP_BYTES
    pieces = tokenize(docs, tokenizer, end_id, capacity, keep).withColumn("part", F.floor(F.rand(7) * groups))

    def packed(part: pa.Table) -> pa.Table:
        length = pc.divide(pc.binary_length(part["ids"]), 4).cast(pa.int64())
        sequence, offset = first_fit_decreasing(length.to_numpy(), capacity)
        part = part.append_column("length", length)
        part = part.append_column("sequence_id", pa.array((part["part"].to_numpy() << 32) + sequence))
        return part.append_column("offset", pa.array(offset)).drop_columns(["part"])

    schema = f"doc {rows.row_type(pieces)}, start long, ids binary, doc_tokens long, length long, sequence_id long, offset long"
    return pieces.groupBy("part").applyInArrow(packed, schema)
