"""Repair of conversations against all edits tried, and the faults of single turns."""

from __future__ import annotations

import random
import re
from itertools import product

import pytest

from supportlens.llm import conversations as C

SCHEMA = "turn long, conv_id long, text string, role string, edits string"
PATTERN = re.compile(r"(s?(ua)+)?")


def best_by_trial(roles: str, faults: list[int]) -> tuple[int, str]:
    """Every way to keep, delete, rerole and insert up to two turns before each place."""
    found = []
    inserts = ["", "u", "a", "ua", "au"]
    for edits in product("DKua", repeat=len(roles)):
        if any(f >= 2 and e != "D" for e, f in zip(edits, faults)):
            continue
        cost = sum({"D": 2, "K": 0}.get(e, 1) + 5 * (f == 1 and e != "D") for e, f in zip(edits, faults))
        for more in product(inserts, repeat=len(roles) + 1):
            result = audit = ""
            for extra, edit, role in zip(more, [*edits, ""], [*roles, ""]):
                result += extra + {"D": "", "K": role}.get(edit, edit)
                audit += "I" * len(extra) + {"u": "R", "a": "R"}.get(edit, edit)
            if PATTERN.fullmatch(result):
                found.append((cost + 5 * sum(map(len, more)), audit))
    return min(found)


def test_cheapest_edits_match_all_edits_tried():
    chance = random.Random(3)
    for n in [0, 1, 1, 2, 2, 2, *[3] * 40]:
        roles = [chance.randrange(4) for _ in range(n)]
        faults = [chance.choice([0, 0, 0, 1, 2, 3]) for _ in range(n)]
        cost, edits = C.cheapest_edits(bytes(4 * r + f for r, f in zip(roles, faults)))
        got = edits.translate(str.maketrans("uaUA", "RRII"))
        assert (cost, got) == best_by_trial("".join("sua?"[r] for r in roles), faults)


def test_long_runs_match_single_steps():
    # User turns alone: every other one becomes an assistant's, or all but few go.
    for n in (50, 51, 1000):
        cost, edits = C.cheapest_edits(bytes([4]) * n)
        assert cost == n // 2 + 2 * (n % 2) and len(edits) == n


def turns(spark, rows):
    return spark.createDataFrame([(turn, conv, text, role, "other") for conv, turn, role, text in rows], SCHEMA).repartition(3)


# The turns of this file are made up for the tests.
def test_faults_and_repaired_turns(spark):
    rows = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello."), (1, 1, "assistant", "Hello."), (1, 4, "user", "Bye"),
        (2, None, None, None), (2, 7, "system", "Be kind."), (2, 8, "user", "So?"), (2, 9, "user", "Yes! \n"),
        (3, 5, "assistant", " \t"),
        (None, 1, "", "No role."),
    ]
    plans = C.plan_repairs(turns(spark, rows)).select("*", C.audit().alias("audit"))
    got = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for r in plans.collect()}
    assert got == {
        1: (2, 0, 1, 1, 1, 4, "KKDD"),
        2: (0, 1, 0, 0, 2, 3, "DKKR"),
        3: (0, 1, 0, 0, 0, 2, "D"),
        None: (0, 0, 0, 0, 0, 2, "D"),
    }
    repaired = C.repaired_turns(turns(spark, rows), plans.drop("audit"))
    assert sorted(tuple(r) for r in repaired.collect()) == [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello."),
        (2, 0, "system", "Be kind."), (2, 1, "user", "So?"), (2, 2, "assistant", "Yes! \n"),
    ]
    assert C.transcript_digests(repaired).count() == 2


@pytest.mark.parametrize("n", [0, 30_000])
def test_no_turns_and_very_many(spark, n):
    rows = spark.range(n).selectExpr("1L conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role", "concat('Turn ', id, '.') text")
    plans = C.plan_repairs(rows)
    kept = C.repaired_turns(rows, plans)
    assert [r.edits for r in plans.collect()] == ["K" * n] * (n > 0)
    assert kept.count() == n
