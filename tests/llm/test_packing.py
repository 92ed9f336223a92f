"""Packed sequences: ids equal the tokenizer's own, each lies in one place, and little room is left."""

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, strategies as st
from tokenizers import Tokenizer

from supportlens.llm import jobs, packing, tokens


@given(st.lists(st.integers(1, 50), max_size=80))
def test_first_fit_decreasing_matches_a_scan_of_all_bins(lengths):
    bins, where = [], {}
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        k = next((k for k, used in enumerate(bins) if used + lengths[i] <= 50), len(bins))
        bins += [0] * (k == len(bins))
        where[i] = (k, bins[k])
        bins[k] += lengths[i]
    sequence, offset = packing.first_fit_decreasing(np.array(lengths, dtype=np.int64), 50)
    assert list(zip(sequence.tolist(), offset.tolist())) == [where[i] for i in range(len(lengths))]


@pytest.mark.parametrize("capacity", [16, 4096])
def test_every_id_once(spark, monkeypatch, capacity):
    monkeypatch.setattr(packing, "GROUP_BYTES", 20_000)
    rng = random.Random(2)
    texts = ["".join(rng.choice("ab Éß's12\n.,\x00\x1c\xa0ńΣσ!") for _ in range(rng.choice([0, 5, 90]))) for _ in range(600)]
    texts += [None, "", "word " * 9000, "<|endoftext|> we'll"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").union(
        spark.createDataFrame([(None, "no id")], "doc_id long, text string")
    )
    found = packing.pack_documents(docs, jobs.word_tokenizer(), 2, capacity).collect()
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    plain.encode_special_tokens = True
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in found:
        ids = np.frombuffer(r.ids, dtype="<u4").tolist()
        assert len(ids) == r.length
        by_doc[r.doc.doc_id, r.doc.text].append((r.start, r.doc_tokens, ids))
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for doc_id, text in [*enumerate(texts), (None, "no id")]:
        whole = [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        at, got = 0, []
        for start, tokens, ids in sorted(by_doc[doc_id, text]):
            assert (start, tokens) == (at, len(whole))
            at, got = at + len(ids), got + ids
        assert got == whole
    used = 0
    for parts in by_sequence.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= capacity
        used += at
    assert capacity > 16 or used > 0.93 * capacity * len(by_sequence)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_documents(docs, jobs.word_tokenizer(), 2).collect() == []


def test_latin_words_get_the_tokenizers_own_ids():
    rng = random.Random(5)
    letters = [chr(c) for c in [*range(33, 127), *range(161, 592)]]
    vocabulary = [t.removesuffix("</w>") for t in Tokenizer.from_str(jobs.word_tokenizer()).get_vocab() if t.isascii()]
    words = letters + vocabulary
    words += ["".join(rng.choices(letters, k=rng.randrange(1, 12))) for _ in range(5000)]
    words += ["".join(rng.choices("abcdefghijklmnopqrstuvwxyzETAOIN'", k=rng.randrange(3, 20))) for _ in range(30_000)]
    words += ["".join(rng.choices(vocabulary, k=3)) for _ in range(30_000)]
    plain = Tokenizer.from_str(jobs.word_tokenizer())
    plain.encode_special_tokens = True
    want = [np.array(x.ids, dtype="<u4").tobytes() for x in plain.encode_batch(words, add_special_tokens=False)]
    got = tokens.WordEncoder(jobs.word_tokenizer()).encode([w.encode() for w in words])
    assert [w for w, a, b in zip(words, want, got) if a != b] == []
