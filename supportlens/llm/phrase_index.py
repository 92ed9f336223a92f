"""An FM-index over a sequence of integer symbols: counts and locates phrases without scanning the sequence."""

from __future__ import annotations

import numpy as np

BREAK = 1
FIRST_SYMBOL = 2


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order, by doubling the compared length."""
    n = len(symbols)
    rank = np.unique(symbols, return_inverse=True)[1].astype(np.int64)
    length = 1
    while True:
        key = rank * (n + 1)
        key[: n - length] += rank[length:] + 1
        order = np.argsort(key, kind="stable")
        fresh = np.ones(n, dtype=np.int64)
        fresh[0] = 0
        fresh[1:] = key[order[1:]] != key[order[:-1]]
        rank = np.empty(n, dtype=np.int64)
        rank[order] = np.cumsum(fresh)
        length *= 2
        if length >= n or rank[order[-1]] == n - 1:
            return order


class WaveletRanks:
    """rank(symbol, i): how often a symbol occurs before position i, one bit of the symbol at a time."""

    def __init__(self, symbols: np.ndarray):
        self.levels = []
        for bit in reversed(range(int(symbols.max()).bit_length())):
            ones = (symbols >> bit) & 1
            before = np.zeros(len(symbols) + 1, dtype=np.int64)
            np.cumsum(ones, out=before[1:])
            self.levels.append((bit, before, len(symbols) - before[-1]))
            symbols = np.concatenate([symbols[ones == 0], symbols[ones == 1]])

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        low = np.zeros_like(at)
        for bit, before, zeros in self.levels:
            one = (symbol >> bit) & 1 == 1
            low = np.where(one, zeros + before[low], low - before[low])
            at = np.where(one, zeros + before[at], at - before[at])
        return at - low


class PhraseIndex:
    """Index of a sequence of symbols from FIRST_SYMBOL on, with BREAK where no phrase may cross.

    Every ``sampling``-th position of the sequence is kept; the others are found
    by walking back from a match to the next kept one.
    """

    def __init__(self, symbols: np.ndarray, sampling: int = 8):
        symbols = np.append(symbols, 0)
        order = suffix_array(symbols)
        self.last = symbols[order - 1]
        self.ranks = WaveletRanks(self.last)
        self.before = np.concatenate([[0], np.cumsum(np.bincount(symbols))])
        self.kept = order % sampling == 0
        self.positions = order[self.kept]
        self.kept_before = np.cumsum(self.kept) - 1

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(phrase number, position) of every occurrence; row i of ``phrases`` ends with phrase i's symbols."""
        low = np.zeros(len(phrases), dtype=np.int64)
        high = np.full(len(phrases), len(self.last), dtype=np.int64)
        active = np.arange(len(phrases))
        for step in range(phrases.shape[1]):
            active = active[(lengths[active] > step) & (high[active] > low[active])]
            symbol = phrases[active, phrases.shape[1] - 1 - step]
            known = symbol < len(self.before) - 1
            high[active[~known]] = low[active[~known]]
            active, symbol = active[known], symbol[known]
            low[active] = self.before[symbol] + self.ranks.rank(symbol, low[active])
            high[active] = self.before[symbol] + self.ranks.rank(symbol, high[active])
        count = high - low
        phrase = np.repeat(np.arange(len(phrases)), count)
        within = np.arange(len(phrase)) - np.repeat(np.cumsum(count) - count, count)
        return phrase, self._locate(low[phrase] + within)

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        found = np.zeros(len(rows), dtype=np.int64)
        walking, steps = np.arange(len(rows)), 0
        while len(walking):
            done = self.kept[rows]
            found[walking[done]] = self.positions[self.kept_before[rows[done]]] + steps
            walking, rows = walking[~done], rows[~done]
            symbol = self.last[rows]
            rows = self.before[symbol] + self.ranks.rank(symbol, rows)
            steps += 1
        return found
