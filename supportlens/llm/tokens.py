"""Token ids of texts as packed little-endian 32-bit integers, with a cache of word encodings."""

from __future__ import annotations

import json

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

_MARK = b"\x00"
_WORDS_A_CALL = 200
_LATIN_A_CALL = 5000
_WORD_END = "</w>"
# Visible ASCII and Latin letters, which have one lower case and one form in Unicode.
_LATIN = regex.compile(r"[!-~\u00A1-\u024F]+")


def byte_level_tokens(definition: dict) -> dict[bytes, int]:
    """Ids of a byte-level vocabulary by the bytes that they stand for; a word's end is a zero byte.

    Visible Latin-1 characters stand for their own byte, those from 256 on for the others in turn.
    """
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = sorted(set(range(256)).difference(own))
    byte = {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(others)}
    model, found = definition["model"], {}
    for token, i in model["vocab"].items():
        ends = model["end_of_word_suffix"] == _WORD_END and token.endswith(_WORD_END) and token != _WORD_END
        body = token.removesuffix(_WORD_END) if ends else token
        if all(c in byte for c in body):
            found[bytes(map(byte.__getitem__, body)) + b"\0" * ends] = i
    return found


class WordEncoder:
    """Encodes UTF-8 texts with a tokenizer that drops white space and never joins words across it.

    Such a tokenizer gives a text the ids of its words one after another, so each
    distinct word is encoded once. At most about ``cache_size`` words are kept.
    Strings of special tokens in a text are ordinary text.

    Latin words take a faster way to the same ids: the tokenizer's own pattern splits them,
    and merges run over bytes, with a zero byte as the end of each part.
    """

    def __init__(self, definition: str, cache_size: int = 250_000):
        self.tokenizer = Tokenizer.from_str(definition)
        known = json.loads(definition)
        pattern = known["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.parts = regex.compile(rf"{pattern}|\n")
        ids = byte_level_tokens(known)
        self.merges = tiktoken.Encoding("words", pat_str=r"[^\x00]+\x00", mergeable_ranks=ids, special_tokens={})
        self.line_end = ids[b"\n\0"]
        self.tokenizer.encode_special_tokens = True
        self.cache_size = cache_size
        self.known: dict[bytes, bytes] = {}
        (self.mark,) = self._ids([_MARK.decode()])[0]

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[bytes]) -> None:
        """Encodes new words, many in one text with a mark of its own token between them."""
        latin, others = [], []
        for word in words:
            (latin if _LATIN.fullmatch(word.decode()) else others).append(word)
        for i in range(0, len(latin), _LATIN_A_CALL):
            group = latin[i : i + _LATIN_A_CALL]
            parts = self.parts.findall(b"\n".join([*group, b""]).decode().lower())
            self._keep(group, np.array(self.merges.encode_ordinary("\0".join([*parts, ""])), dtype="<u4"), self.line_end)
        words = others
        plain = [w for w in words if _MARK not in w]
        groups = [plain[i : i + _WORDS_A_CALL] for i in range(0, len(plain), _WORDS_A_CALL)]
        for group, ids in zip(groups, self._ids([b" \x00 ".join(group).decode() for group in groups])):
            self._keep(group, np.array(ids, dtype="<u4"), self.mark)
        marked = [w for w in words if _MARK in w]
        for word, ids in zip(marked, self._ids([w.decode() for w in marked])):
            self.known[word] = np.array(ids, dtype="<u4").tobytes()

    def _keep(self, words: list[bytes], ids: np.ndarray, mark: int) -> None:
        """Keeps the ids of each word, between which ``mark`` stands."""
        cuts = np.flatnonzero(ids == mark)
        packed = ids.tobytes()
        starts, ends = [0, *(4 * cuts + 4).tolist()], [*(4 * cuts).tolist(), len(packed)]
        self.known.update(zip(words, [packed[a:b] for a, b in zip(starts, ends)]))

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each text."""
        words = [text.split() for text in texts]
        if len(self.known) > self.cache_size:
            self.known.clear()
        self._learn(list(set().union(*words).difference(self.known)))
        return [b"".join(map(self.known.__getitem__, own)) for own in words]
