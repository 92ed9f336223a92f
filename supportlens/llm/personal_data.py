"""Finds personal data in texts: e-mail and IP addresses, card and phone numbers.

Spans of exact patterns always count. Wider patterns give candidates that those
miss: numbers that run into their neighbours, national phone numbers, addresses
written to fool programs. Four labelers vote on every candidate, for, against or not at
all: its form, a gazetteer (domains, issuers, dialling codes), cue words before it, and what it touches.
Expectation-maximisation over the counts of vote patterns of all texts estimates
how reliable each labeler is and how likely each pattern is personal data. A
logistic model learns those likelihoods from the votes and the look of a span, and
decides on candidates whose form allows them.
"""

from __future__ import annotations

import ipaddress
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from supportlens.llm import rows

KINDS = ("email", "ip", "card", "phone")
#: Most distinct looks of candidates that the span model is fitted on.
TRAINING_LOOKS = 50_000

Span = tuple[str, int, int]

_LOCAL = "".join(map(chr, [*range(48, 58), *range(65, 91), *range(97, 123)])) + "._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# Patterns begin with the characters that a search can skip to; what stands before them is checked next.
_DOTTED = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3,}+")
_PART = re.compile(r"[0-9]+")
_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9]){12,}+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Wider patterns, each of bounded length.
_AT = re.compile(r"[@(\[](?:(?<=@)| ?[Aa][Tt] ?[)\]] ?)")
_NAME_BEFORE = re.compile(r"[\w.%+-]+(?= ?\Z)")
_HOST_AFTER = re.compile(r"[\w-]{1,63}(?:(?:\.| ?[(\[] ?dot ?[)\]] ?)[\w-]{1,63}){1,8}", re.I)
_COLONS = re.compile(r":[0-9A-Fa-f]{0,4}:")
_WIDER = {
    "ip": re.compile(r"(?<![\w:.])[0-9A-Fa-f]{1,4}:(?:[0-9A-Fa-f]{0,4}:){1,6}[0-9A-Fa-f]{1,4}(?![\w:])"),
    "card": re.compile(r"[0-9](?<![\w.][0-9])(?:[0-9]{12,18}|[0-9]{3}(?:[ .-][0-9]{4}){3})(?!\w)"),
    "phone": re.compile(r"[+(0-9](?<![\w.+-].)(?:(?<=\+)\(?[0-9]|(?<=\()[0-9]|(?<=[0-9]))[0-9]{0,4}\)?(?:[ ./-]\(?[0-9]{2,8}\)?){1,5}(?!\w|\.\w)"),
}

# Cue words in English, German, French and Spanish, for each kind, and for numbers of other things.
_CUES = {
    "email": re.compile(r"mail|contact|kontakt|correo|courriel|write to", re.I),
    "ip": re.compile(r"\bip\b|address|adresse|server|host|login", re.I),
    "card": re.compile(r"card|visa|carte|karte|tarjeta|payment|credit", re.I),
    "phone": re.compile(r"\btel|phone|\bcall|\bfax|mobil|móvil|télé|handy", re.I),
}
_OTHER_CUES = re.compile(r"token|order|invoice|version|isbn|serial|hash|\bkey\b|rechnung|facture|pedido|commande", re.I)
_CUE_REACH = 24

_DOMAINS = {"com", "org", "net", "edu", "gov", "info", "io", "eu", "uk", "us", "de", "fr", "es", "it", "at", "ch", "mx", "ar"}
# First digits of card numbers by issuer, and dialling codes of countries that speak the four languages.
_ISSUERS = re.compile(r"4|5[1-5]|2[2-7]|3[0-9]|6")
_CODES = re.compile(r"\+?(?:1|34|33|49|44|41|43|32|52|54|57|0)")
_LOCAL_PHONE = re.compile(r"[0-9]{3}([ .-])[0-9]{3}\1[0-9]{4}")
_DATE = re.compile(r"(?:19|20)[0-9]{2}[./-][0-9]{1,2}[./-][0-9]{1,2}|[0-9]{1,2}[./-][0-9]{1,2}[./-](?:19|20)?[0-9]{2}")


def _passes_luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _only_digits(text: str) -> str:
    return "".join(_PART.findall(text))


def _is_card(digits: str) -> bool:
    return 13 <= len(digits) <= 19 and _passes_luhn(digits)


def exact_spans(text: str) -> list[Span]:
    """Spans of the exact patterns, by kind and start; each kind's leftmost ones, without overlaps."""
    found = []
    parts = text.split("@") if "@" in text else []
    start = used = 0
    for before, after in zip(parts, parts[1:]):
        at = start + len(before)
        host = _DOMAIN.match(after)
        first = max(used, start + len(before.rstrip(_LOCAL)))
        if host and first < at:
            used = at + 1 + host.end()
            found.append(("email", first, used))
        start = at + 1
    for chain in _DOTTED.finditer(text):
        numbers = list(_PART.finditer(text, *chain.span()))
        for i in range(0, len(numbers) - 3, 4):
            four = numbers[i : i + 4]
            if all(len(n.group().lstrip("0")) < 4 and int(n.group()[-3:]) < 256 for n in four):
                found.append(("ip", four[0].start(), four[3].end()))
    found += [("card", *m.span()) for m in _DIGITS.finditer(text) if _is_card(_only_digits(m.group()))]
    found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_only_digits(m.group())) <= 15]
    return found


def wider_spans(text: str, exact: Sequence[Span]) -> list[Span]:
    """Candidates of the wider patterns that overlap no exact span."""
    found = []
    for at in _AT.finditer(text):
        low = max(0, at.start() - 64)
        name, host = _NAME_BEFORE.search(text[low : at.start()]), _HOST_AFTER.match(text, at.end())
        if name and host:
            found.append(("email", low + name.start(), host.end()))
    for kind, pattern in _WIDER.items():
        if kind == "ip" and not _COLONS.search(text):
            continue
        found += [(kind, *m.span()) for m in pattern.finditer(text)]
    taken = sorted((low, high) for _, low, high in exact)
    starts = [low for low, _ in taken]
    reached = [0, *accumulate((high for _, high in taken), max)]
    return [span for span in found if reached[bisect_left(starts, span[2])] <= span[1]]


def _form(kind: str, span: str) -> int:
    digits = _only_digits(span)
    if kind == "email":
        return 1 if re.search(r"[^\W\d_]{2}\Z", span) else -1
    if kind == "ip":
        try:
            return 1 if ipaddress.ip_address(span) else 0
        except ValueError:
            return -1
    if kind == "card":
        return 1 if _is_card(digits) else -1
    written = span[0] in "+(0" or _LOCAL_PHONE.fullmatch(span)
    return 1 if written and 7 <= len(digits) <= 15 and not _DATE.fullmatch(span) else -1


def _gazetteer(kind: str, span: str) -> int:
    if kind == "email":
        return 1 if re.split(r"\W+", span)[-1].lower() in _DOMAINS else 0
    if kind == "ip":
        return 0 if ":" in span else 1 if 0 < int(span.split(".")[0][-3:]) < 224 else -1
    known = _ISSUERS if kind == "card" else _CODES
    return 1 if known.match(span.replace("(", "")) else -1


def labels_and_look(text: str, span: Span) -> tuple[str, str]:
    """The four votes as a string of '-', '0' and '+', and what else the span model knows of a span."""
    kind, low, high = span
    inside, before = text[low:high], text[max(0, low - _CUE_REACH) : low]
    cue = 1 if _CUES[kind].search(before) else -1 if _OTHER_CUES.search(before) else 0
    left, right = before[-1:], text[high : high + 1]
    touches = -1 if left in ("=", "#", "/", "_", "$") and left or right in ("=", "/", "_", "$") and right or left.isalnum() or right.isalnum() else 1
    votes = "".join("0+-"[vote] for vote in (_form(kind, inside), _gazetteer(kind, inside), cue, touches))
    marks = "".join(mark for mark in " ()[]./-:+@" if mark in inside)
    return votes, f"{min(20, len(_only_digits(inside)))} {marks}"


def estimate(counts: dict[str, int], rounds: int = 50) -> dict[str, float]:
    """How likely each vote pattern of one kind is personal data, by expectation-maximisation.

    Each labeler has a chance of each vote for personal data and for other things. It
    is taken to be right two times in three at first, with the weight of ten candidates.
    """
    patterns = sorted(counts)
    votes = np.array([["-0+".index(v) for v in pattern] for pattern in patterns])
    weight = np.array([counts[pattern] for pattern in patterns], dtype=float)
    prior = np.array([[2, 3, 1], [1, 3, 2]]) * (10 / 6)
    chance = np.repeat(prior[:, None] / prior.sum(axis=1)[:, None, None], votes.shape[1], axis=1)
    share = 0.5
    labelers = np.arange(votes.shape[1])
    for _ in range(rounds):
        odds = np.log(chance[:, labelers, votes]).sum(axis=2) + np.log([[1 - share], [share]])
        likely = 1 / (1 + np.exp(odds[0] - odds[1]))
        for side, part in enumerate((weight * (1 - likely), weight * likely)):
            for labeler in labelers:
                seen = np.bincount(votes[:, labeler], part, 3) + prior[side]
                chance[side, labeler] = seen / seen.sum()
        share = (weight @ likely + 1) / (weight.sum() + 2)
    return dict(zip(patterns, likely.tolist()))


def _features(kind: str, votes: str, look: str) -> list[str]:
    digits, marks = look.split(" ", 1)
    return [kind, *(f"{kind} {i}{vote}" for i, vote in enumerate(votes)), f"{kind} digits {digits}", f"{kind} marks {marks}"]


def fit(looks: Sequence[tuple[str, str, str, int]], likely: dict[str, dict[str, float]], steps: int = 300) -> dict[str, float]:
    """Weights of a logistic model of the patterns' likelihoods, from (kind, votes, look, number of candidates)."""
    names = sorted({name for kind, votes, look, _ in looks for name in _features(kind, votes, look)})
    if not names:
        return {}
    place = {name: i for i, name in enumerate(names)}
    features = np.array([[place[name] for name in _features(*row[:3])] for row in looks])
    target = np.array([likely[kind][votes] for kind, votes, *_ in looks])
    # A look counts by the logarithm of its number, so that common ones don't drown the others.
    share = np.log1p([row[3] for row in looks])
    weights = np.zeros(len(names))
    reach = np.bincount(features.ravel(), np.repeat(share, features.shape[1]), len(names)) + 1
    for _ in range(steps):
        missed = share * (target - 1 / (1 + np.exp(-weights[features].sum(axis=1))))
        slope = np.bincount(features.ravel(), np.repeat(missed, features.shape[1]), len(names)) - 0.01 * weights
        weights += slope / reach
    return dict(zip(names, weights.tolist()))


def learn(docs: DataFrame) -> dict[str, float]:
    """The span model, from the votes on all exact and wider spans of all texts.

    Only counts of vote patterns (324 at most) and of looks reach the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch.column("text").to_pylist():
                if text:
                    exact = exact_spans(text)
                    seen.update((span[0], *labels_and_look(text, span)) for span in exact + wider_spans(text, exact))
        columns = [*zip(*seen)] or [(), (), ()]
        yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.string()) for c in columns), pa.array(seen.values(), pa.int64())], ["kind", "votes", "look", "n"])

    found = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(count, "kind string, votes string, look string, n long")
    looks = found.groupBy("kind", "votes", "look").agg(F.sum("n").alias("n")).persist()
    try:
        patterns = looks.groupBy("kind", "votes").agg(F.sum("n").alias("n")).collect()
        sample = looks.orderBy(F.xxhash64("kind", "votes", "look"), "kind", "votes", "look").limit(TRAINING_LOOKS).collect()
    finally:
        looks.unpersist()
    likely = {kind: estimate({r.votes: r.n for r in patterns if r.kind == kind}) for kind in {r.kind for r in patterns}}
    return fit([tuple(r) for r in sample], likely)


def personal_spans(text: str, exact: Sequence[Span], weights: dict[str, float]) -> list[Span]:
    """The exact spans and the candidates that the model takes for personal data, the surer one where two overlap."""
    chosen: list[tuple[float, Span]] = []
    for span in sorted(wider_spans(text, exact), key=lambda span: span[1:]):
        votes, look = labels_and_look(text, span)
        score = sum(weights.get(name, 0.0) for name in _features(span[0], votes, look))
        if score > 0 and votes[0] != "-":
            if chosen and span[1] < chosen[-1][1][2]:
                if score <= chosen[-1][0]:
                    continue
                chosen.pop()
            chosen.append((score, span))
    return sorted([*exact, *(span for _, span in chosen)], key=lambda span: (KINDS.index(span[0]), span[1]))


_SPANS = "array<struct<kind:string,start:long,end:long>>"


def find_personal_data(docs: DataFrame, weights: dict[str, float], keep: Sequence[str] | None = None) -> DataFrame:
    """Personal data in each text: doc (the columns ``keep``, default all), exact and spans.

    ``exact`` are the spans of the exact patterns, ``spans`` those and the ones that the
    model (from ``learn``) adds: kind, start and end in code points, by kind, then start.
    NULL and empty texts have none. Repeated rows are judged each; an empty table gives none.
    """
    struct = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def listed(spans: list[Span]) -> list[dict]:
        return [{"kind": kind, "start": low, "end": high} for kind, low, high in spans]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text or "" for text in batch.column("text").to_pylist()]
            exact = [exact_spans(text) for text in texts]
            spans = [personal_spans(text, own, weights) for text, own in zip(texts, exact)]
            columns = [pa.array(map(listed, found), pa.list_(struct)) for found in (exact, spans)]
            yield pa.RecordBatch.from_arrays([batch.column("doc"), *columns], ["doc", "exact", "spans"])

    found = rows.with_rows(docs, keep)
    return found.mapInArrow(find, f"doc {rows.row_type(found)}, exact {_SPANS}, spans {_SPANS}")
