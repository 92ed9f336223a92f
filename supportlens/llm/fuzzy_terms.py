"""Finds words that begin with a term of a lexicon, spelled right or with one edit."""

from __future__ import annotations

from collections.abc import Sequence

#: Shorter terms have to be spelled right.
LEAST_FUZZY_LENGTH = 5
_EDITS = 1


class FuzzyTerms:
    """Levenshtein automata of all terms at once, as sets of (trie node, edits, letter), made as words need them.

    Two neighbouring letters in the wrong order are one edit: the node lies behind both and
    waits for the first, ``letter``. The first letter of a word has to be right.
    """

    def __init__(self, terms: Sequence[str]):
        self.children: list[dict[str, int]] = [{}]
        self.term: list[int | None] = [None]
        self.long: list[bool] = [False]
        for k, term in enumerate(terms):
            node = 0
            for letter in term:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.term.append(None)
                    self.long.append(False)
                node = self.children[node][letter]
                self.long[node] |= len(term) >= LEAST_FUZZY_LENGTH
            self.term[node] = k
        self.fuzzy = [len(term) >= LEAST_FUZZY_LENGTH for term in terms]
        self.states: dict[frozenset, int] = {}
        self.members: list[frozenset] = []
        self.found: list[tuple[int, int] | None] = []
        self.steps: list[dict[str, int]] = []
        self.start = self._state({(0, 0, "")})

    def _state(self, members: set[tuple[int, int, str]]) -> int:
        """The state of some members, with those that leave a letter of a term out."""
        members = frozenset(members | {(c, e + 1, "") for n, e, wait in members if n and e < _EDITS and not wait for c in self.children[n].values() if self.long[c]})
        if members not in self.states:
            self.states[members] = len(self.members)
            self.members.append(members)
            ends = [(e, self.term[n]) for n, e, wait in members if self.term[n] is not None and not wait and (e == 0 or self.fuzzy[self.term[n]])]
            self.found.append(min(ends)[::-1] if ends else None)
            self.steps.append({})
        return self.states[members]

    def _step(self, state: int, letter: str) -> int:
        after = set()
        for node, edits, wait in self.members[state]:
            if wait:
                if wait == letter:
                    after.add((node, edits, ""))
                continue
            if letter in self.children[node]:
                after.add((self.children[node][letter], edits, ""))
            if node and edits < _EDITS:
                for skipped, child in self.children[node].items():
                    if self.long[child]:
                        after.add((child, edits + 1, ""))
                        if letter in self.children[child] and self.long[self.children[child][letter]]:
                            after.add((self.children[child][letter], edits + 1, skipped))
                if self.long[node]:
                    after.add((node, edits + 1, ""))
        self.steps[state][letter] = following = self._state(after)
        return following

    def match(self, word: str) -> tuple[int, int] | None:
        """(number of the term, edits) of the best match, or None."""
        state, best = self.start, None
        for letter in word:
            following = self.steps[state].get(letter)
            state = self._step(state, letter) if following is None else following
            found = self.found[state]
            if found and (best is None or found[1] < best[1]):
                best = found
                if not best[1]:
                    return best
            if not self.members[state]:
                break
        return best
