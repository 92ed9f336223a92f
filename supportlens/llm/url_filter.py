"""Judges URLs by many wildcard patterns at once.

All patterns are packed into the bits of a few 64-bit words. One Shift-And step
per byte of a URL moves every pattern's automaton; a whole batch of URLs steps
together. ``*`` stands for any run of bytes, ``?`` for one.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

from supportlens.llm import rows

#: Stands between host and path in the canonical URL; no UTF-8 text holds it.
EDGE = b"\xff"


class Rule(NamedTuple):
    """A verdict for URLs of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str

    def glob(self) -> bytes:
        return b"*." + self.host.encode() + EDGE + self.path.encode() + b"*"


def host_glob(glob: str) -> bytes:
    """A pattern for the whole host, any path."""
    return glob.encode() + EDGE + b"*"


class GlobSet:
    """The automaton of several patterns, each of which must match a whole string."""

    def __init__(self, globs: Sequence[bytes]):
        sizes = [len(glob.replace(b"*", b"")) + 1 for glob in globs]
        n_words = -(-sum(sizes) // 64)
        self.moves = np.zeros((256, n_words), dtype=np.uint64)
        self.loops, self.begin = np.zeros(n_words, dtype=np.uint64), np.zeros(n_words, dtype=np.uint64)
        self.ends = []
        state = 0
        for glob in globs:
            self._set(self.begin, state)
            for byte in glob:
                if byte == ord("*"):
                    self._set(self.loops, state)
                    continue
                state += 1
                self._set(self.moves if byte == ord("?") else self.moves[byte], state)
            self.ends.append(state)
            state += 1

    @staticmethod
    def _set(masks: np.ndarray, state: int) -> None:
        masks[..., state // 64] |= np.uint64(1 << state % 64)

    def matches(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Which pattern (column) matches which string data[offsets[i]:offsets[i + 1]] (row)."""
        lengths = np.diff(offsets)
        order = np.argsort(-lengths, kind="stable")
        active = np.tile(self.begin, (len(lengths), 1))
        alive = len(order)
        for step in range(lengths.max() if len(lengths) else 0):
            while lengths[order[alive - 1]] <= step:
                alive -= 1
            now = active[:alive]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            active[:alive] = (moved & self.moves[data[offsets[order[:alive]] + step]]) | (now & self.loops)
        found = np.zeros((len(lengths), len(self.ends)), dtype=bool)
        for k, end in enumerate(self.ends):
            found[order, k] = active[:, end // 64] >> np.uint64(end % 64) & np.uint64(1) == 1
        return found


def host_of(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?`` or ``#``, A-Z in lower case; empty without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """The part after the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(
    pages: DataFrame, rules: Sequence[Rule], blocked_hosts: Sequence[str], keep: Sequence[str] | None = None, url: str = "url"
) -> DataFrame:
    """Allows or blocks each URL.

    The longest of the ``rules`` that fit decides. Where none fits, a URL is blocked
    if its host matches one of the ``blocked_hosts`` patterns, else allowed. Returns
    doc (the columns ``keep``, default all), host, path, rule (None without one) and
    verdict. Null and text without ``://`` have an empty host and path and are allowed.
    """
    ranked = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    automaton = GlobSet([*[rule.glob() for rule in ranked], *map(host_glob, blocked_hosts)])
    names = np.array([*[rule.host + rule.path for rule in ranked], None], dtype=object)
    verdicts = np.array([*[rule.verdict for rule in ranked], "allow"], dtype=object)

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hosts, paths = (batch.column(name).cast(pa.binary()) for name in ("host", "path"))
            urls = pc.binary_join_element_wise(pa.scalar(b"."), hosts, pa.scalar(EDGE), paths, pa.scalar(b""))
            urls = urls.cast(pa.large_binary())
            offsets = np.frombuffer(urls.buffers()[1], dtype=np.int64)[urls.offset : urls.offset + len(urls) + 1]
            found = automaton.matches(np.frombuffer(urls.buffers()[2] or b"", dtype=np.uint8), offsets)
            fits, blocked = found[:, : len(ranked)], found[:, len(ranked) :].any(axis=1)
            first = np.where(fits.any(axis=1), fits.argmax(axis=1) if len(ranked) else 0, len(ranked))
            verdict = np.where(blocked & (first == len(ranked)), "block", verdicts[first])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), batch.column("host"), batch.column("path"), pa.array(names[first], pa.string()), pa.array(verdict, pa.string())],
                ["doc", "host", "path", "rule", "verdict"],
            )

    text = pages[url].cast("string")
    parts = pages.select(rows.as_struct(pages, keep), host_of(text).alias("host"), path_of(text).alias("path"))
    return parts.mapInArrow(judged, f"doc {rows.row_type(parts)}, host string, path string, rule string, verdict string")
