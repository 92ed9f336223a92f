"""Token alignment against a direct comparison of all token ranges."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
from hypothesis import given, strategies as st

from supportlens.llm import alignment

# Texts made up for the tests; the last ones are not given back byte for byte or hold special strings.
TEXTS = [
    "The quick brown fox jumps over the lazy dog.", "the quick brown fox", "the quick brown fox", "", None, " ", "  two  spaces\n\n\tand more  ",
    "Grüße aus Köln, 東京 🙂!", "a<|endoftext|>b <s> </s> <unk> <0x41>", "under▁line", "x" * 5000, "1" + " " * 3000 + "2", "unbelievably antidisestablishmentarianism",
]


def tokenizers():
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as a, open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as b:
        return a.read(), b.read()


def ranges(tokenizer, ids):
    ends = np.cumsum([len(tokenizer.tokens[i]) for i in ids]).tolist()
    return list(zip([0, *ends], ends, ids))


def by_hand(texts, a, b):
    """Per text: tokens, groups and links, from every pair of ranges."""
    found = []
    for text in texts:
        one, two = (a.encode(" " + text), b.encode(text)) if text else ([], [])
        if any(b"".join(t.tokens[i] for i in ids) != f" {text or ''}".encode() for t, ids in ((a, one), (b, two))):
            one, two = [], []
        one, two = ranges(a, one), ranges(b, two)
        cuts = sorted({end for _, end, _ in one} & {end for _, end, _ in two})
        groups = [
            "|".join(",".join(str(i) for _, end, i in side if low < end <= high) for side in (one, two)) for low, high in zip([0, *cuts], cuts)
        ]
        links = [(i, j) for s, e, i in one for t, f, j in two if max(s, t) < min(e, f)]
        found.append((len(one), len(two), ";".join(groups), links))
    counts = Counter(pair for *_, links in found for pair in set(links))
    best = {}
    for (i, _), n in counts.items():
        best[i] = max(best.get(i, 0), n)
    return [
        (n_a, n_b, groups.count(";") + bool(groups), len(links), groups, sum(counts[p] for p in links), sum(counts[p] == best[p[0]] for p in links))
        for n_a, n_b, groups, links in found
    ]


def test_documents_match_all_ranges_compared(spark, monkeypatch):
    definition, model = tokenizers()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, n_a string").repartition(3)
    got = alignment.align_tokenizers(docs, definition, model)
    assert got.columns == ["doc", "n_a", "n_b", "n_groups", "n_links", "groups", "count_sum", "n_best"]
    got = {r.doc.doc_id: tuple(r)[1:] for r in got.collect()}
    want = by_hand(TEXTS, alignment.ByteTokenizer(definition), alignment.PieceTokenizer(model))
    assert [got[i] for i in range(len(TEXTS))] == want
    assert want[3][0] == want[9][0] == 0 < want[8][0]
    assert alignment.align_tokenizers(docs.limit(0), definition, model).count() == 0


@given(st.lists(st.integers(1, 4), max_size=80), st.lists(st.integers(1, 4), max_size=80), st.integers(0, 40))
def test_alignment_of_any_token_ends(a, b, same):
    # A common stretch on both sides, then both filled up to the same length.
    a, b = [1] * same + a + [1] * same, [1] * same + b + [1] * same
    a, b = a + [sum(b) - sum(a)] * (sum(a) < sum(b)), b + [sum(a) - sum(b)] * (sum(b) < sum(a))
    ends_a, ends_b = np.cumsum(a, dtype=np.int64), np.cumsum(b, dtype=np.int64)
    cuts_a, cuts_b, links_a, links_b = alignment.align(ends_a, ends_b)
    common = np.intersect1d(ends_a, ends_b)
    assert ends_a[np.array(cuts_a, int) - 1].tolist() == ends_b[np.array(cuts_b, int) - 1].tolist() == common.tolist()
    overlaps = [(i, j) for i in range(len(a)) for j in range(len(b)) if max(ends_a[i] - a[i], ends_b[j] - b[j]) < min(ends_a[i], ends_b[j])]
    assert sorted(zip(links_a, links_b)) == overlaps


def test_words_are_aligned_once():
    """Words between single spaces are remembered; the others keep their white space."""
    aligner = alignment.Aligner(*tokenizers())
    learned, learn = [], aligner._learn
    aligner._learn = lambda words: (learned.extend(words), learn(words))
    first = aligner(["one two one two", " one\n two", "under▁line one", None])
    again = aligner(["two one", "one two one two"])
    assert sorted(learned) == sorted(["one", "two", " one\n two", "under▁line"])
    assert first[1][0] == again[1][1] and first[1][2:] == ["", ""] and first[0][2].tolist() == [0, 0, 0, 0]
