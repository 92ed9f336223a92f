"""Line rules by brute force, and held-out accuracy of the toxicity and quality models."""

import random
import re
import time
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from supportlens.llm import jobs, line_rules, quality, toxicity, words
from supportlens.llm.fuzzy_terms import FuzzyTerms
from tests.conftest import tables_dir


def statistics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
    lines = Counter(line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), sum(lines.values()) - len(lines), len(repeated)


def test_statistics_match_brute_force(spark):
    rng = random.Random(4)
    texts = ["".join(rng.choice("aé \n#") for _ in range(rng.choice([0, 20, 200]))) for _ in range(200)] + [None, "\n\n", "x\nx\n", "a b " * 40]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, source string")
    found = {r.doc.doc_id: tuple(r)[1:6] for r in line_rules.judge_documents(docs).collect()}
    assert [found[i] for i in range(len(texts))] == [statistics(t) for t in texts]


def test_documents_of_shared_lines_are_depleted(spark):
    """Made-up pages of one host that repeat a menu."""
    menu = "\n".join(f"Menu entry {i} of the site" for i in range(9))
    texts = [f"{menu}\nown{i}" for i in range(20)] + [" ".join(f"w{k}" for k in range(60)) + "\n" + menu[:28]] + ["a copy " + " ".join(map(str, range(30)))] * 30
    docs = spark.createDataFrame([(i, t, "host") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    kept = {r.doc.doc_id: r.kept for r in line_rules.judge_documents(docs).collect()}
    assert [kept[i] for i in range(len(texts))] == [False] * 20 + [True] * 31


def test_long_shared_lines_are_boilerplate(spark):
    """A made-up notice of 60 words on many pages of one host."""
    notice = " ".join(f"notice{k}" for k in range(60))
    texts = [f"{notice}\nown{i} words" for i in range(20)] + [notice + "\n" + " ".join(f"w{k}" for k in range(60))]
    docs = spark.createDataFrame([(i, t, "host") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    kept = {r.doc.doc_id: r.kept for r in line_rules.judge_documents(docs).collect()}
    assert [kept[i] for i in range(len(texts))] == [False] * 20 + [True]


def test_words_in_senseless_order_surprise(spark):
    """Made-up texts of twenty phrases, and one with the words of such a text shuffled."""
    rng = random.Random(7)
    phrases = [[f"word{rng.randrange(60)}" for _ in range(6)] for _ in range(20)]
    texts = [[word for _ in range(20) for word in rng.choice(phrases)] for _ in range(101)]
    texts.append(rng.sample(texts[100], 120))
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)] + [(102, None)], "doc_id long, text string")
    found = {r.doc.doc_id: r.surprise for r in quality.score_documents(docs, docs.where("doc_id < 100"), ["doc_id"]).collect()}
    assert found[100] < 2 and found[101] > 5 and found[102] is None


def test_parts_score_alike_and_leave_no_questions_on_disk(spark, monkeypatch):
    """Made-up texts of unlike words, scored at once and in several parts."""
    rng = random.Random(11)
    texts = [" ".join(f"w{rng.randrange(10**5)}" for _ in range(300)) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")

    def shuffled():
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        files = [files.apply(k) for k in range(files.size())]
        return {file.getName(): file.length() for file in files if file.getName().startswith("shuffle_")}

    def scores():
        return {r.doc.doc_id: r.surprise for r in quality.score_documents(docs, docs.where("doc_id < 200"), ["doc_id"]).collect()}

    at_once, before = scores(), shuffled()
    monkeypatch.setattr(quality, "BLOCK_BYTES", 1 << 17)
    assert scores() == at_once and len(at_once) == 300
    for _ in range(50):
        left = sum(size for name, size in shuffled().items() if name not in before)
        if left < 200_000:
            break
        time.sleep(0.1)
    assert left < 200_000, "files of finished parts stay"


def test_models_on_documents_they_did_not_learn_from(spark):
    tables = tables_dir("sf0.1")
    labels = jobs.read(spark, tables, "labels")
    toxic = jobs.toxicity_scores(spark, tables).where("held_out").join(labels, "doc_id")
    assert toxic.agg(F.avg((F.col("predicted") == F.col("toxic")).cast("int"))).first()[0] > 0.97
    shares = {r.quality: r.kept for r in jobs.document_quality(spark, tables).join(labels, "doc_id").groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert shares[1] > 0.99 and shares[0] < 0.15


def test_line_limit_grows_with_the_host(spark):
    """Made-up texts of one line that 12 texts of a small host and of a large one have."""
    def text(host, i):
        own = " ".join(f"{host}{i}w{k}" for k in range(24))
        return f"{own}\n{'the same long line of words ' * 12}" if i < 12 else own

    rows = [(f"{host}{i}", host, text(host, i)) for host, n in (("small", 30), ("large", 1300)) for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id string, source string, text string")
    judged = line_rules.judge_documents(docs, ["doc_id"]).where("words_left < n_words").collect()
    assert {r.doc.doc_id for r in judged} == {f"small{i}" for i in range(12)}
    assert line_rules.judge_documents(docs.limit(0)).count() == 0


def edits(one, other):
    """The optimal string alignment distance, in which a swap of neighbours is one edit."""
    d = [[i + j for j in range(len(other) + 1)] for i in range(len(one) + 1)]
    for i in range(1, len(one) + 1):
        for j in range(1, len(other) + 1):
            d[i][j] = min(d[i - 1][j] + 1, d[i][j - 1] + 1, d[i - 1][j - 1] + (one[i - 1] != other[j - 1]))
            if i > 1 and j > 1 and one[i - 2 : i] == other[j - 2 : j][::-1]:
                d[i][j] = min(d[i][j], d[i - 2][j - 2] + 1)
    return d[-1][-1]


def test_misspelled_terms_match_brute_force():
    rng = random.Random(5)
    terms = sorted({"".join(rng.choices("abc", k=rng.randint(3, 7))) for _ in range(12)})
    automaton = FuzzyTerms(terms)
    for _ in range(4000):
        word = "".join(rng.choices("abc", k=rng.randint(1, 9)))
        # An edit leaves the first letter alone; a word may go on after the term.
        best = min(
            (edits(word[1:end], term[1:]) for term in terms if term[0] == word[0] for end in range(1, len(word) + 1)
             if len(term) >= 5 or word[:end] == term),
            default=9,
        )
        found = automaton.match(word)
        assert (found[1] if found else None) == (best if best < 2 else None), (word, terms)


def test_disguised_terms_and_odd_texts():
    matcher = toxicity._Matcher(["idiot"])
    for text in ("You idiot!", "you IDIOTS", "1diot", "an idoit", "2idiot", "id1ot", "x" * 10**6 + " idiot"):
        assert matcher.uses(text), text[-20:]
    for text in ("", "1234", "idea", "radio 1"):
        assert not matcher.uses(text), text


def test_only_real_copies_are_merged(spark):
    """Made-up texts: unlike ones that share their rarest word stay apart, near copies do not."""
    rng = random.Random(3)
    story = rng.choices(["sun", "moon", "star", "sky", "sea", "land"], k=300)
    unlike = [" ".join([*rng.choices(["red", "green", "blue", "grey"], k=40), "extraordinarily"]) for _ in range(20)]
    copies = [" ".join(story), " ".join([*story[:-1], "end"]), " ".join(story)]
    rows = [(i % 2, text) for i, text in enumerate([*unlike, *copies, "", "", "one"])]
    kept = [r.text for r in toxicity.without_near_copies(spark.createDataFrame(rows, "toxic int, text string")).collect()]
    assert sorted(set(kept) - set(copies)) == sorted({*unlike, "", "one"}) and len(set(kept) & set(copies)) == 1
    assert len(kept) == len(set(kept))


def test_runs_of_words_take_little_memory_and_room():
    """Made-up texts of 800,000 unlike words."""
    rng = random.Random(8)
    packed = pa.chunked_array([[zlib.compress(" ".join(f"w{rng.randrange(10**6)}" for _ in range(2000)).encode()) for _ in range(400)]])
    quality._Grams(packed.slice(0, 1))
    tracemalloc.start()
    grams = quality._Grams(packed)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(grams.owner) == 800_000 and peak < 160 * 800_000
    asked = quality._messages(0, grams, grams.before, grams.c, 3, False)
    assert asked.nbytes < 13 * 800_000
    pair, word = quality._grouped(asked)
    assert {*zip(pair.tolist(), word.tolist())} == {*zip(grams.pairs[grams.before].tolist(), grams.words[grams.c].tolist())}


def test_frequent_words_are_spelled_short():
    """Made-up texts of 200,000 words, few of them frequent; the list of frequent words knows half of the texts."""
    rng = np.random.default_rng(9)
    texts = [" ".join(f"w{k}" for k in rng.zipf(1.3, 2000)) for _ in range(100)]
    common = quality._common_words(pa.table({"text": texts[:50]}))["word"].to_numpy().astype(np.uint32)
    grams = quality._Grams(pa.chunked_array([[zlib.compress(text.encode()) for text in texts]]), common)
    asked = quality._messages(0, grams, grams.before, grams.c, 3, False)
    pair, word = quality._grouped(asked, common)
    runs = {*zip(grams.pairs[grams.before].tolist(), grams.words[grams.c].tolist())}
    assert {*zip(pair.tolist(), word.tolist())} == runs and len(pair) == len(runs)
    assert asked.nbytes < 6 * len(runs)


def test_spread_values_come_back():
    values = np.array([0, 1, 2**32, 2**64 - 1, 12345678901234567890], dtype=np.uint64)
    assert words.unmixed(words.mixed(values)).tolist() == values.tolist()


def test_rows_keep_their_texts(spark):
    """Made-up rows; the text is neither the first nor the last column."""
    rows = [(i, text, "en") for i, text in enumerate(["some words", None, "", "é 🙂"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    judged = quality.judge_documents(docs, docs.where("doc_id < 0"))
    assert sorted(tuple(r.doc) for r in judged.collect()) == rows
