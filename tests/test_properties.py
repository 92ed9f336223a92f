"""Property tests of the newest-version rule and the late-arrival audit against brute force."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from supportlens.operators.audits import late_arrivals
from supportlens.operators.latest import latest_per_key

SCHEMA = "id bigint, page_seq bigint, page_pos int, updated_at string, status string"
BASE = dt.datetime(2024, 1, 1)

# Each made-up version: (ticket id, page, position, minutes after BASE or None, status).
version = st.tuples(
    st.sampled_from([1, 1, 1, 2, 3]),  # ticket 1 is hot
    st.sampled_from([0, 1, 1023, 1024, 1025, 2048]),  # pages on both sides of block edges
    st.integers(0, 5),
    st.one_of(st.none(), st.integers(0, 4)),
    st.sampled_from(["open", "pending", "solved", None]),
)


def as_rows(draws):
    """Distinct arrivals (page, position) keep one content; landing twice repeats the row."""
    seen, rows = {}, []
    for tid, seq, pos, minutes, status in draws:
        key = (seq, pos)
        if key in seen:
            rows.append(seen[key])
            continue
        text = None if minutes is None else (BASE + dt.timedelta(minutes=minutes)).strftime("%Y-%m-%dT%H:%M:%SZ")
        seen[key] = (tid, seq, pos, text, status)
        rows.append(seen[key])
    return rows


def newest_brute_force(rows):
    best = {}
    for row in rows:
        tid, seq, pos, text, _ = row
        rank = (text is None, text or "", seq, pos)
        if tid not in best or rank > best[tid][0]:
            best[tid] = (rank, row)
    return sorted(r for _, r in best.values())


def late_brute_force(rows):
    arrivals = sorted(set(rows), key=lambda r: (r[1], r[2]))
    out = []
    for i, (tid, seq, pos, text, _) in enumerate(arrivals):
        earlier = [r[3] for r in arrivals[:i] if r[0] == tid and r[3] is not None]
        if text is not None and earlier and text < max(earlier):
            out.append((tid, seq, pos))
    return sorted(out)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(version, min_size=1, max_size=30))
def test_newest_version_matches_brute_force(spark, draws):
    rows = as_rows(draws)
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = sorted(tuple(r) for r in latest_per_key(df, "id").collect())
    assert got == newest_brute_force(rows)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(version, min_size=1, max_size=30))
def test_late_arrivals_match_brute_force(spark, draws):
    rows = as_rows(draws)
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = sorted((r.id, r.page_seq, r.page_pos) for r in late_arrivals(df).collect())
    assert got == late_brute_force(rows)
