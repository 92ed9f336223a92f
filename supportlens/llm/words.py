"""Words of a text column as NumPy arrays: their positions and 64-bit hashes.

The functions read the UTF-8 bytes of an Arrow column directly, a few megabytes
at a time, so a task's memory does not depend on how many texts a batch holds.
A word is identified by a 64-bit hash of its bytes, a run of words by a hash of
its words' hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_BYTES = np.arange(256)
#: Bytes of words that white space separates: all but the space and \\x09-\\x0D.
NOT_SPACE = ~((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)))
#: Bytes of words made of ASCII letters, digits and every non-ASCII character.
ALPHANUMERIC = (
    ((_BYTES >= 0x30) & (_BYTES <= 0x39))
    | ((_BYTES >= 0x41) & (_BYTES <= 0x5A))
    | ((_BYTES >= 0x61) & (_BYTES <= 0x7A))
    | (_BYTES >= 0x80)
)
_BASE = 0x9E3779B97F4A7C15


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values over all bits, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def unmixed(x: np.ndarray) -> np.ndarray:
    """The values that ``mixed`` has spread."""
    x = (x ^ (x >> np.uint64(31)) ^ (x >> np.uint64(62))) * np.uint64(pow(0x94D049BB133111EB, -1, 1 << 64))
    x = (x ^ (x >> np.uint64(27)) ^ (x >> np.uint64(54))) * np.uint64(pow(0xBF58476D1CE4E5B9, -1, 1 << 64))
    return x ^ (x >> np.uint64(30)) ^ (x >> np.uint64(60))


_EXACT = mixed(np.arange(1, 257, dtype=np.uint64))
_FOLDED = _EXACT.copy()
_FOLDED[0x41:0x5B] = _EXACT[0x61:0x7B]
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    """base**0 .. base**size modulo 2**64, kept between calls."""
    table = _powers.get(base)
    if table is None or len(table) <= size:
        table = np.full(max(size, SLICE_BYTES) + 1, base, dtype=np.uint64)
        table[0] = 1
        _powers[base] = table = np.cumprod(table, dtype=np.uint64)
    return table


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of values[start:end] for each pair; equal runs have equal hashes."""
    inverse = pow(_BASE, -1, 1 << 64)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _power_table(_BASE, len(values))[: len(values)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * _power_table(inverse, len(values))[starts])


class Texts(NamedTuple):
    """Consecutive texts of a column: text i is data[offsets[i]:offsets[i + 1]]."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


class Words(NamedTuple):
    """Words of Texts; text i has those from first[i] to first[i + 1]."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owner(self) -> np.ndarray:
        """The text of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())


def text_slices(column: pa.Array | pa.ChunkedArray, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """The column's texts (null as empty) in slices of about ``limit`` bytes, a longer text alone."""
    chunks = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    first = 0
    for chunk in chunks:
        if chunk.null_count:
            chunk = pc.fill_null(chunk, "")
        if not len(chunk):
            continue
        chunk = chunk.cast(pa.large_string())
        offsets = np.frombuffer(chunk.buffers()[1], dtype=np.int64)[chunk.offset : chunk.offset + len(chunk) + 1]
        data = np.frombuffer(chunk.buffers()[2] or b"", dtype=np.uint8)
        low = 0
        while low < len(chunk):
            high = int(np.searchsorted(offsets, offsets[low] + limit, side="right")) - 1
            high = min(max(high, low + 1), len(chunk))
            yield Texts(first + low, data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low])
            low = high
        first += len(chunk)


def split_words(texts: Texts, word_bytes: np.ndarray = NOT_SPACE, fold_case: bool = False) -> Words:
    """The maximal runs of ``word_bytes`` in each text; ``fold_case`` hashes A-Z as a-z."""
    data, offsets = texts.data, texts.offsets
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = word_bytes[data]
    edge = inside[1:] != inside[:-1]
    edges = np.flatnonzero(edge)
    starts, ends = edges[::2], edges[1::2]
    cuts = offsets[1:-1]
    cuts = np.unique(cuts[(cuts > 0) & (cuts < len(data))])
    cuts = cuts[inside[cuts] & inside[cuts + 1]]  # texts that meet without a separator
    if len(cuts):
        starts, ends = np.sort(np.concatenate([starts, cuts])), np.sort(np.concatenate([ends, cuts]))
    hashes = range_hashes((_FOLDED if fold_case else _EXACT)[data], starts, ends)
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets))


def windows(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """First words and hashes of all runs of ``length`` words within one text."""
    n = len(words.hashes)
    if n < length:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    last = np.repeat(words.first[1:], words.counts())
    at = np.flatnonzero(np.arange(n) + length <= last)
    return at, range_hashes(words.hashes, at, at + length)


def covered(at: np.ndarray, length: np.ndarray | int, size: int) -> np.ndarray:
    """Marks positions in any of the runs [at, at + length)."""
    steps = np.bincount(at, minlength=size + 1) - np.bincount(at + length, minlength=size + 1)
    return np.cumsum(steps[:size]) > 0


def sums_by_text(texts: Texts, marks: np.ndarray) -> np.ndarray:
    """How many bytes of each text are marked."""
    total = np.zeros(len(marks) + 1, dtype=np.int64)
    np.cumsum(marks, out=total[1:])
    return np.diff(total[texts.offsets])
