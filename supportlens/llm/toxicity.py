"""Scores documents for abuse by a lexicon learned from labelled ones."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from supportlens import session
from supportlens.llm import rows, words
from supportlens.llm.fuzzy_terms import FuzzyTerms
from supportlens.llm.jaccard import shingles

#: Labelled documents that the lexicon and its weights are learned from, at most.
TRAINING_DOCUMENTS = 8000
#: Terms are beginnings of words of 4 to 10 letters.
TERM_LETTERS = (4, 10)
#: The lexicon is made from at most so many candidates, the most telling ones.
MOST_TERMS = 1000
#: Least log-likelihood ratio of a term, about one in a million by chance.
LEAST_EVIDENCE = 12.0
LEAST_PRECISION = 0.8
#: A document with this many terms is no evidence for rarer ones.
ENOUGH_TERMS = 3
#: Characters on either side of a term that are searched for quotation marks.
CONTEXT = 80
#: Near copies share at least this percentage of their runs of so many words.
COPY_SHINGLE, COPY_PERCENT = 5, 80

_WORD = re.compile(r"[^\W_]+")
_DIGITS = "0123456789"
#: Letters that digits stand for in disguised words.
_LOOKS_LIKE = str.maketrans("013457", "oieast")
_OPENING, _CLOSING = re.compile("[\"“„«‹]"), re.compile("[\"”“»›]")

#: Stands for a document that uses no term.
_NO_USE = (-1, 0, False)


class Lexicon(NamedTuple):
    """Terms, and the log-odds that a document is toxic by each way it can use a term, or without any use."""

    terms: list[str]
    weights: dict[tuple[int, int, bool], float]
    prior: float


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """True for the documents that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == 0, F.lit(False))


def _terms(labelled: DataFrame, n_toxic: int, n_clean: int) -> list[str]:
    """Beginnings of words that are far more common in toxic documents."""
    least, most = TERM_LETTERS
    found = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))
    longest = F.array_distinct(F.transform(found, lambda w: F.substring(w, 1, most)))
    beginnings = F.transform(
        F.filter(longest, lambda w: F.length(w) >= least),
        lambda w: F.transform(F.sequence(F.lit(least), F.length(w)), lambda n: F.substr(w, F.lit(1), n)),
    )
    counts = (
        labelled.select("toxic", F.explode(F.array_distinct(F.flatten(beginnings))).alias("term"))
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.count("*").alias("all"))
    )
    share = n_toxic / (n_toxic + n_clean)
    precision = F.col("toxic") / F.col("all")
    rest = F.col("all") - F.col("toxic")
    evidence = F.col("toxic") * F.log(precision / share) + F.when(rest > 0, rest * F.log((1 - precision) / (1 - share))).otherwise(0)
    ranked = counts.where((F.col("toxic") > 0) & (precision >= LEAST_PRECISION)).withColumn("evidence", evidence)
    top = ranked.where(F.col("evidence") > LEAST_EVIDENCE).orderBy(F.desc("evidence"), "term").limit(MOST_TERMS)
    toxic = {r["term"]: r["toxic"] for r in top.collect()}
    # Of beginnings of one word, the longest that is about as common as the shortest.
    chosen = []
    for term in toxic:
        if term[:-1] not in toxic:
            while longer := [t for t in toxic if t[:-1] == term and toxic[t] >= 0.9 * toxic[term]]:
                term = longer[0]
            chosen.append(term)
    texts = labelled.where("toxic = 1").select(F.concat(F.lit(" "), F.array_join(found, " ")).alias("words"))
    uses = texts.select(F.filter(F.lit(chosen).cast("array<string>"), lambda t: F.contains("words", F.concat(F.lit(" "), t))))
    return _needed(chosen, [set(r[0]) for r in uses.collect()], LEAST_EVIDENCE / -math.log(share))


def _needed(terms: list[str], documents: list[set[str]], least: float) -> list[str]:
    """The terms, most common first, that at least ``least`` documents with few better ones use."""
    kept, explained = [], [0] * len(documents)
    for term in sorted(terms, key=lambda t: (-sum(t in own for own in documents), t)):
        users = [i for i, own in enumerate(documents) if term in own]
        if sum(explained[i] < ENOUGH_TERMS for i in users) >= least:
            kept.append(term)
            for i in users:
                explained[i] += 1
    return sorted(kept)


class _Matcher:
    """How a text uses the terms: (term, edits, quoted) of each use."""

    def __init__(self, terms: Sequence[str]):
        self.automaton = FuzzyTerms(terms)
        self.known: dict[str, tuple[int, int] | None] = {}

    def _match(self, word: str) -> tuple[int, int] | None:
        plain = word.strip(_DIGITS)
        found = self.automaton.match(plain)
        return found if found or word.isalpha() or not plain else self.automaton.match(word.translate(_LOOKS_LIKE))

    def uses(self, text: str) -> set[tuple[int, int, bool]]:
        text = text.lower()
        found = set(_WORD.findall(text))
        if len(self.known) > 500_000:
            self.known.clear()
        for word in found.difference(self.known):
            self.known[word] = self._match(word)
        hits = [word for word in found if self.known[word]]
        if not hits:
            return set()
        places = re.compile(rf"(?<![^\W_])(?:{'|'.join(map(re.escape, hits))})(?![^\W_])")
        return {(*self.known[m.group()], _quoted(text, m.start(), m.end())) for m in places.finditer(text)}


def _quoted(text: str, start: int, end: int) -> bool:
    before, after = text[max(0, start - CONTEXT) : start], text[end : end + CONTEXT]
    return len(_OPENING.findall(before)) % 2 == 1 and bool(_CLOSING.search(after))


def _unlike(part: pa.Table) -> pa.Table:
    """The texts that are no near copy of one before them."""
    part = part.sort_by([("text_id", "ascending")])
    kept, sets = [], []
    for texts in words.text_slices(part["text"]):
        owner, tokens = shingles(texts, COPY_SHINGLE)
        order = np.argsort(owner, kind="stable")
        each = np.split(tokens[order], np.searchsorted(owner[order], np.arange(1, len(texts))))
        for i, own in enumerate(map(np.unique, each)):
            if not any(_alike(own, other) for other in sets):
                kept.append(texts.first + i)
                sets.append(own)
    return part.take(kept)


def _alike(one: np.ndarray, other: np.ndarray) -> bool:
    if 100 * min(len(one), len(other)) < COPY_PERCENT * max(len(one), len(other)):
        return False
    both = len(np.intersect1d(one, other, assume_unique=True))
    return 100 * both >= COPY_PERCENT * (len(one) + len(other) - both)


def without_near_copies(texts: DataFrame) -> DataFrame:
    """(toxic, text) without repeated texts and, but for few, without near copies; unlike texts all stay.

    Meant for a bounded sample. Texts are compared if they share the least hash of their runs of
    words, by either of two hashes. Equal texts are toxic if one of them is.
    """
    size = F.greatest(F.lit(1), F.size("word") - COPY_SHINGLE + 1)
    runs = F.transform(F.sequence(F.lit(1), size), lambda i: F.xxhash64(F.slice("word", i, COPY_SHINGLE)))
    texts = texts.groupBy("text").agg(F.max("toxic").alias("toxic"))
    texts = texts.select("toxic", "text", F.xxhash64("text").alias("text_id"), F.split(F.lower("text"), r"\s+").alias("word"))
    texts = texts.select("toxic", "text", "text_id", runs.alias("runs"))
    schema = "toxic int, text string, text_id long, least_0 long, least_1 long"
    least = [F.array_min("runs").alias("least_0"), F.array_min(F.transform("runs", lambda run: F.xxhash64(run))).alias("least_1")]
    texts = texts.select("toxic", "text", "text_id", *least)
    for key in ("least_0", "least_1"):
        texts = texts.groupBy(key).applyInArrow(_unlike, schema)
    return texts.select("toxic", "text")


def learn(docs: DataFrame, labels: DataFrame) -> Lexicon:
    """Learns from at most TRAINING_DOCUMENTS labelled documents that are not held out."""
    own = labels.select(labels["doc_id"].cast("long").alias("doc_id"), labels["toxic"].cast("int").alias("toxic"))
    own = own.where("doc_id is not null and toxic in (0, 1)").where(~held_out(F.col("doc_id")))
    sample = own.groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS)
    texts = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].cast("string").alias("text"))
    labelled = texts.join(F.broadcast(sample), "doc_id").select("toxic", F.coalesce("text", F.lit("")).alias("text"))
    labelled = session.saved(without_near_copies(labelled), "labelled-texts")
    n = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    n_toxic, n_clean = n.get(1, 0), n.get(0, 0)
    terms = _terms(labelled, n_toxic, n_clean) if n_toxic and n_clean else []

    share = (n_toxic + 1) / (n_toxic + n_clean + 2)

    def weighed(known: dict[tuple[int, int, bool], float] | None = None) -> dict[tuple[int, int, bool], float]:
        """The log-odds of a toxic document by each use of a term; with ``known`` odds only a document's most telling use counts."""

        def used(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            matcher = _Matcher(terms)
            for batch in batches:
                found = []
                for toxic, text in zip(batch.column("toxic").to_pylist(), batch.column("text").to_pylist()):
                    uses = matcher.uses(text) or {_NO_USE}
                    found += [(toxic, *use) for use in (uses if known is None else [max(uses, key=lambda use: (known[use], use))])]
                columns = list(zip(*found)) or [[], [], [], []]
                kinds = [pa.int32(), pa.int32(), pa.int32(), pa.bool_()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["toxic", "term", "edits", "quoted"])

        counts = labelled.mapInArrow(used, "toxic int, term int, edits int, quoted boolean").groupBy("term", "edits", "quoted")
        return {
            (r["term"], r["edits"], r["quoted"]): math.log((r["toxic"] + share) / (r["all"] - r["toxic"] + 1 - share))
            for r in counts.agg(F.sum("toxic").alias("toxic"), F.count("*").alias("all")).collect()
        }

    # A weak term often stands beside a strong one, which says nothing of documents with the weak one alone.
    weights = weighed(weighed())
    return Lexicon(terms, weights, min(-0.1, weights.pop(_NO_USE, -2.0)))


def score_documents(docs: DataFrame, lexicon: Lexicon, keep: Sequence[str] | None = None) -> DataFrame:
    """doc (the columns ``keep``, default all) and score, from 0 to 1, of each document.

    The most telling use of a term decides. A misspelled or quoted term counts as much as it did in the labelled documents.
    Null and empty texts score as texts without a term.
    """

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = _Matcher(lexicon.terms)
        for batch in batches:
            scores = []
            for text in batch.column("text"):
                odds = max((lexicon.weights.get(use, lexicon.prior) for use in matcher.uses(text.as_py() or "")), default=lexicon.prior)
                scores.append(1 / (1 + math.exp(-odds)))
            yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(scores, pa.float64())], ["doc", "score"])

    found = rows.with_rows(docs, keep)
    return found.mapInArrow(scored, f"doc {rows.row_type(found)}, score double")
