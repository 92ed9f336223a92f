"""Benchmark passages against a brute-force search of every window in every document."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from supportlens.llm import contamination, jobs

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def expected(docs, items, window=13):
    out = []
    for doc_id, text in docs:
        words, hit, found = words_of(text), set(), set()
        for item_id, item in items:
            own = words_of(item)
            for at in range(max(1, len(own) - window + 1) if own else 0):
                phrase = own[at : at + window]
                for i in range(len(words) - len(phrase) + 1):
                    if words[i : i + len(phrase)] == phrase:
                        hit.update(range(i, i + len(phrase)))
                        found |= {item_id} - {None}
        ids = ",".join(sorted(map(str, found)))
        verdict = bool(hit) and 20 * len(hit) >= len(words)
        out.append((doc_id, len(words), len(hit), len(found), hashlib.sha256(ids.encode()).hexdigest(), verdict))
    return sorted(out, key=repr)


def tables():
    """Texts over few words, made up for the test, so that passages repeat by chance and by copying."""
    rng = random.Random(5)

    def text(n):
        return rng.choice([" ", ", ", "\n"]).join(rng.choice(["the", "An", "é", "x9", "of"]) for _ in range(n))

    items = [(i, text(rng.choice([15, 20, 40]))) for i in range(12)] + [(50, "of the An of"), (51, ""), (52, None), (None, text(14)), (9, "x9-x9-é-é-é-é-é")]
    items += items[:2]
    docs = [(i, text(rng.choice([0, 1, 12, 13, 60]))) for i in range(60)]
    docs += [(100 + i, f"{text(5)} Rare {items[i % 12][1].upper()} rare {text(rng.choice([3, 900]))}") for i in range(20)]
    return docs + [(200, None), (None, items[3][1]), (7, items[4][1]), (7, items[4][1])], items


def test_matches_brute_force_in_one_pass_and_in_several(spark, scratch, monkeypatch):
    docs, items = tables()
    spark.createDataFrame(docs, "doc_id long, text string").withColumn("items", F.lit("clash")).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    wanted = expected(docs, items)
    assert sorted(map(tuple, jobs.benchmark_contamination(spark, scratch).collect()), key=repr) == wanted
    monkeypatch.setattr(contamination, "BENCHMARK_BYTES", 300)
    assert sorted(map(tuple, jobs.benchmark_contamination(spark, scratch).collect()), key=repr) == wanted


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert contamination.find_passages(docs, items).collect() == []
    row = contamination.find_passages(some, items).first()
    assert (row.n_words, row.spans, row["items"]) == (2, [], [])


def test_span_names_the_words_to_remove(spark):
    """A document around a whole item of made-up words."""
    item = " ".join(f"w{i}" for i in range(20))
    docs = spark.createDataFrame([(1, f"before it {item} after", "kept")], "doc_id long, text string, spans string")
    row = contamination.find_passages(docs, spark.createDataFrame([(3, item)], "item_id long, text string")).first()
    assert [tuple(s) for s in row.spans] == [(2, 20)] and row["items"] == [3] and row.doc.spans == "kept"
