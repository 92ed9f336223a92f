"""Exact patterns against plain regular expressions, and what the votes and the span model add."""

from __future__ import annotations

import re

from hypothesis import given, settings, strategies as st

from supportlens.llm import personal_data as P

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Addresses and numbers of this file are made up for the tests; the card numbers are issuers' test numbers.
CARD, CARD_TWO, PHONE = "4111111111111111", "5555555555554444", "+1 (212) 555-0187"


def plain_spans(text):
    found = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m.group())
            luhn = sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(digits[::-1])) % 10 == 0
            fits = {
                "email": True,
                "ip": kind == "ip" and all(int(part) <= 255 for part in m.group().split(".")),
                "card": 13 <= len(digits) <= 19 and luhn,
                "phone": 9 <= len(digits) <= 15,
            }[kind]
            if fits:
                found.append((kind, *m.span()))
    return found


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from([*"a@.+-0159 ()é\n", "a.b@c.de", "1.2.3.4", "10.0.0.255", CARD, PHONE, "0000"]), max_size=25).map("".join))
def test_exact_spans_match_plain_patterns(text):
    assert P.exact_spans(text) == plain_spans(text)


def test_very_long_texts_take_linear_time():
    for text in ("a" * 500_000, "1" * 500_000, "1." * 250_000, "a@" * 250_000, "+1" + " " * 500_000, "1 " * 250_000):
        P.personal_spans(text, P.exact_spans(text), {})


def test_reliable_labelers_outweigh_a_random_one():
    # The first two agree on what is personal data, the last votes at random.
    likely = P.estimate({"++0+": 300, "++0-": 300, "--0+": 500, "--0-": 500, "+-0+": 3})
    assert likely["++0-"] > 0.9 > 0.1 > likely["--0+"]


def words(n):
    return " ".join(["some plain words of a page"] * n)


def test_finds_what_exact_patterns_miss_and_leaves_other_numbers(spark):
    usual = [f"{words(i % 5)} {found} {words(3)}" for i in range(60) for found in (CARD, PHONE, "ann.lee@mail.example.com", "10.20.30.40")]
    other = [f"{words(i % 5)} order 9{i:03d}111111111{i:03d} {words(3)}" for i in range(100)]
    odd = {
        1000: f"call {CARD} {CARD_TWO} now",
        1001: f"{PHONE} 10.20.30.40",
        1002: words(500),
        1003: None,
        1004: "",
        1005: "published 2024-05-17, 3 of 12 pages",
    }
    table = [(i, text, "x") for i, text in [*enumerate(usual + other), *odd.items()]]
    docs = spark.createDataFrame(table, "doc_id long, text string, spans string")
    found = P.find_personal_data(docs, P.learn(docs))
    got = {r.doc.doc_id: r for r in found.collect()}
    assert len(got) == len(table)
    assert all(len(got[i].spans) == len(got[i].exact) == 1 for i in range(len(usual)))
    wrong = [i for i in range(len(usual), len(usual) + len(other)) if len(got[i].spans) > len(got[i].exact)]
    assert not wrong
    assert not got[1000].exact and [tuple(s) for s in got[1000].spans] == [("card", 5, 21), ("card", 22, 38)]
    assert [tuple(s) for s in got[1001].spans] == [("ip", 18, 29), ("phone", 0, 17)]
    assert not any(got[i].spans for i in (1002, 1003, 1004, 1005))
    assert P.find_personal_data(docs.limit(0), P.learn(docs.limit(0))).count() == 0
