"""Near-duplicate groups against a comparison of all pairs."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa

import corpus_pipeline
from supportlens.llm import jaccard


def expected(docs):
    sets = []
    for _, text in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set())
    group = list(range(len(docs)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]):
                group = [group[j] if g == group[i] else g for g in group]
    least = [min((d for (d, _), h in zip(docs, group) if h == g and d is not None), default=None) for g in group]
    return sorted(((d, len(s), m) for (d, _), s, m in zip(docs, sets, least)), key=repr)


def test_matches_a_comparison_of_all_pairs(spark, monkeypatch):
    """Made-up texts and copies with a few words changed, on either side of the limit."""
    monkeypatch.setattr(jaccard, "BLOCK_BYTES", 8000)
    monkeypatch.setattr(jaccard, "SHARD_BYTES", 20000)
    rng = random.Random(1)
    docs = []
    for i in range(12):
        base = [f"w{rng.randrange(300)}" for _ in range(rng.choice([3, 30, 120]))]
        for _ in range(rng.choice([1, 4, 15])):
            words = list(base)
            for _ in range(rng.randrange(4)):
                words[rng.randrange(len(words))] = "Changed" + str(rng.randrange(9))
            docs.append((len(docs) * 37 % 211, " ".join(words)))
    docs += [(300, None), (301, ""), (302, " \n"), (303, "one"), (304, "ONE"), (None, docs[0][1]), docs[5], (None, "alone here")]
    found = jaccard.similar_groups(spark.createDataFrame(docs, "doc_id long, text string"))
    got = sorted(((r.doc.doc_id, r.n_shingles, r.component_id) for r in found.collect()), key=repr)
    assert got == expected(docs)


def test_copies_that_miss_the_limit_are_not_paired_one_by_one(spark, monkeypatch):
    """Made-up texts that each change another word of one text: any two share 89 of 105 runs (0.848)."""
    pairs, candidates = [], jaccard._candidates

    def counted(*args):
        found = candidates(*args)
        pairs.append(found.count())
        return found

    monkeypatch.setattr(jaccard, "_candidates", counted)
    docs = [(i, " ".join(f"other{i}" if k == 4 + 4 * i else f"w{k}" for k in range(100))) for i in range(22)]
    found = jaccard.similar_groups(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert sorted((r.doc.doc_id, r.component_id) for r in found) == [(i, i) for i in range(22)]
    assert len(pairs) == 1 and pairs[0] <= len(docs)


def test_parts_of_an_area_meet(spark, monkeypatch):
    """Made-up texts in a chain of links, each part of which holds few of them."""
    monkeypatch.setattr(jaccard, "PART_BYTES", 1500)
    docs = [(i, " ".join(f"new{k}" if k < 3 * i else f"w{k}" for k in range(100))) for i in range(20)]
    found = jaccard.similar_groups(spark.createDataFrame(docs, "doc_id long, text string"))
    got = sorted(((r.doc.doc_id, r.n_shingles, r.component_id) for r in found.collect()), key=repr)
    assert got == expected(docs)


def test_empty_table(spark):
    assert jaccard.similar_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_training_texts_keep_one_of_copies_at_four_fifths(spark):
    """Made-up texts that share 43 of 53 runs of five words (0.81), and 37 of 47 (0.79)."""
    docs = []
    for size in (52, 46):
        words = [f"w{size}x{i}" for i in range(size)]
        docs += [(len(docs), " ".join(words)), (len(docs) + 1, " ".join(words[: size // 2] + ["other"] + words[size // 2 + 1 :]))]
    kept = corpus_pipeline.keep_one_of_near_copies(spark, spark.createDataFrame(docs, "doc_id long, text string"), "")
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 3]


def test_pairs_come_in_parts_that_add_up(monkeypatch):
    monkeypatch.setattr(jaccard, "_PAIRS_AT_ONCE", 100)
    rng = np.random.default_rng(2)
    tokens, member, group = rng.integers(0, 9, 300).astype(np.uint64), rng.integers(0, 60, 300), rng.integers(0, 50, 60)
    parts = list(jaccard._pairs_of_lists(tokens, member, group))
    found = Counter()
    for keys, counts in parts:
        assert len(keys) < 400
        found.update(dict(zip(keys.tolist(), counts.tolist())))
    held = [set(member[tokens == token].tolist()) for token in range(9)]
    assert len(parts) > 1
    assert found == Counter(a << 32 | b for own in held for a, b in combinations(sorted(own), 2) if group[a] != group[b])


def test_few_texts_that_meet_are_compared_at_a_time(monkeypatch):
    monkeypatch.setattr(jaccard, "PART_BYTES", 50)
    rng = random.Random(6)
    part = pa.table({"meeting": [rng.randrange(12) for _ in range(90)], "text": ["x" * rng.randrange(9) for _ in range(90)]})
    few = list(jaccard._by_meeting(part))
    assert len(few) > 2 and sum(map(len, few)) == 90
    assert sum(len(set(some["meeting"].to_pylist())) for some in few) == len(set(part["meeting"].to_pylist()))
    assert max(sum(map(len, some["text"].to_pylist())) for some in few) < 2 * 100
