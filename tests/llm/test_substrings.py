"""Removal of repeated passages against a search of every window in all earlier documents."""

import random
import re

import pytest

from supportlens.llm import substrings


def expected(docs, window):
    first = {}
    split = [(d, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for d, t in docs]
    for doc_id, words in split:
        for i in range(len(words) - window + 1):
            key = tuple(words[i : i + window])
            order = float("inf") if doc_id is None else doc_id
            first[key] = min(first.get(key, order), order)
    out = []
    for doc_id, words in split:
        order = float("inf") if doc_id is None else doc_id
        gone = {i + k for i in range(len(words) - window + 1) if first[tuple(words[i : i + window])] < order for k in range(window)}
        out.append((doc_id, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return sorted(out, key=repr)


@pytest.mark.parametrize("window", [13, 5, 30])
def test_matches_brute_force(spark, monkeypatch, window):
    """Made-up texts that share passages of many lengths, copies, and short and empty ones."""
    monkeypatch.setattr(substrings, "BLOCK_BYTES", 3000)
    monkeypatch.setattr(substrings, "SHARD_BYTES", 9000)
    rng = random.Random(window)
    passages = [" ".join(f"{rng.choice('abcdé')}{rng.randrange(40)}" for _ in range(rng.choice([8, 13, 14, 40, 90]))) for _ in range(12)]
    docs = []
    for i in range(150):
        parts = [rng.choice(passages) if rng.random() < 0.3 else " ".join(rng.choice("xyz") for _ in range(rng.randrange(9))) for _ in range(4)]
        docs.append((i * 7 % 150, rng.choice([" ", "\n", "\t "]).join(parts)))
    docs += [(900 + i, docs[3][1]) for i in range(40)]
    docs += [(5, docs[5][1]), (5, docs[9][1]), (None, docs[7][1]), (None, docs[7][1]), (None, "a"), (1000, None), (1001, ""), (1002, "  \x1c b")]
    found = substrings.remove_repeats(spark.createDataFrame(docs, "doc_id long, text string"), ["doc_id"], window)
    assert sorted(((r.doc.doc_id, r.n_words, r.n_removed, r.text) for r in found.collect()), key=repr) == expected(docs, window)


def test_empty_table(spark):
    assert substrings.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []
