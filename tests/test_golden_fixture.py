"""Hand-built edge cases through the whole weekly report, with hand-derived results.

The rows below are made up for this test. Settings: report instant
2024-01-15 00:00, bot user 'Bot', tier custom field 42.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from supportlens.config import ReportSettings
from supportlens.functions.formatting import AGENT_LABELS, TEAM_LABELS, display_view
from supportlens.functions.timestamps import as_ntz, trailing_week
from supportlens.operators import kpis
from supportlens.operators.scope import report_scope, scoped_facts
from supportlens.operators.snapshot import build_snapshot
from supportlens.schemas import METRIC_SET_LOG, TICKET_LOG, USER_LOG

SETTINGS = ReportSettings(tier_field_id=42, bot_name="Bot")
AS_OF = dt.datetime(2024, 1, 15)


def ts(day: str) -> str:
    return day if "T" in day else f"{day}T00:00:00Z"


def tier(value):
    return None if value is None else f'[{{"id": 1, "value": "x"}}, {{"id": 42, "value": "{value}"}}]'


# (id, updated_at, status, assignee_id, score, tier), in arrival order.
TICKETS = [
    (1, "2024-01-10", "solved", 1, "good", "enterprise"),
    (1, "2024-01-09", "open", 1, "offered", "enterprise"),
    (2, "2024-01-08", "closed", 1, "bad", "teams"),
    (3, "2024-01-15", "solved", 1, "offered", None),
    (4, "2024-01-08", "solved", 1, "good", "enterprise"),
    (5, "2024-01-11", "solved", 2, "unoffered", "pro"),
    (6, "2024-01-11", "solved", 3, None, "teams"),
    (7, "2024-01-12", "solved", None, "good", "enterprise"),
    (8, "2024-01-12", "solved", 1, "good", "teams"),
    (9, "2023-06-01", "open", 1, None, None),
    (10, "2024-01-12", "open", 2, None, None),
    (10, "2024-01-12", "pending", 2, None, None),
    (11, "2024-01-12", "hold", 1, None, None),
    (12, "2024-01-12", None, 1, None, None),
    (13, "2024-01-12", "open", 9, None, None),
    (14, "2024-01-13", "solved", 4, "offered", "teams"),
    (15, "2024-01-12", "open", 1, None, None),
    (15, "2024-01-13", "deleted", 1, None, None),
    (16, "2024-01-16", "solved", 1, "good", "teams"),
]

# (ticket_id, updated_at, solved_at, replies, reply, requester_wait, agent_wait, full_resolution) business minutes.
METRICS = [
    (1, "2024-01-09", None, 0, None, None, None, None),
    (1, "2024-01-10", "2024-01-10", 1, 30, 60, 30, 120),
    (2, "2024-01-08", "2024-01-08", 2, 90, 120, 60, 240),
    (3, "2024-01-15", "2024-01-15", None, None, 180, 90, 360),
    (4, "2024-01-08", "2024-01-07T23:59:59Z", 1, 600, 600, 600, 600),
    (5, "2024-01-11", "2024-01-11", 1, 7, 30, 0, 60),
    (6, "2024-01-11", "2024-01-11", 0, 8, 30, 0, 60),
    (7, "2024-01-12", "2024-01-12", 1, 45, 60, 60, 60),
    (14, "2024-01-13", "2024-01-13", 1, None, None, None, None),
    (16, "2024-01-16", "2024-01-15T00:00:01Z", 1, 600, 600, 600, 600),
]

USERS = [
    (1, "2024-01-02", "Ann"),
    (1, "2024-01-01", "Ann (old)"),
    (2, "2024-01-01", "Bo"),
    (3, "2024-01-01", "Bo"),
    (4, "2024-01-01", "Cy"),
    (9, "2024-01-01", "Bot"),
]


def _dur(minutes):
    return None if minutes is None else (minutes * 3 + 1, minutes)


@pytest.fixture(scope="module")
def logs(spark):
    tickets = spark.createDataFrame(
        [
            (i, 1, pos, ts(u), ts(u), s, a, None, None, None, None, "subj", "subj", "text", (None, sc, None), tier(t), None)
            for pos, (i, u, s, a, sc, t) in enumerate(TICKETS)
        ],
        TICKET_LOG,
    )
    metrics = spark.createDataFrame(
        [
            (100 + pos, 1, pos, tid, ts(u), ts(u), None if so is None else ts(so), None, rep, None,
             _dur(r), None, _dur(fr), _dur(aw), _dur(rw), None)
            for pos, (tid, u, so, rep, r, rw, aw, fr) in enumerate(METRICS)
        ],
        METRIC_SET_LOG,
    )
    users = spark.createDataFrame(
        [(i, 1, pos, ts(u), n, None, "agent", True, None) for pos, (i, u, n) in enumerate(USERS)], USER_LOG
    )
    return tickets, metrics, users


@pytest.fixture(scope="module")
def facts(logs):
    start, end = trailing_week(as_ntz(AS_OF))
    return scoped_facts(build_snapshot(*logs), SETTINGS, start, end)


def test_row_counts(logs, facts):
    snapshot = build_snapshot(*logs)
    assert snapshot.count() == 15
    start, end = trailing_week(as_ntz(AS_OF))
    assert report_scope(snapshot, SETTINGS, start, end).count() == 12
    assert facts.where("done").count() == 7


def test_later_arrival_wins_a_tie_and_deletion_sticks(logs):
    snapshot = {r.ticket_id: r for r in build_snapshot(*logs).collect()}
    assert snapshot[10].status == "pending"
    assert 15 not in snapshot
    assert snapshot[1].status == "solved" and snapshot[1].name == "Ann"


def test_agent_table(facts):
    shown = display_view(kpis.agent_report(facts, SETTINGS), AGENT_LABELS, published_only=False)
    rows = {r["Agent Name"]: tuple(r)[1:] for r in shown.collect()}
    assert rows == {
        "Ann": (3, 1, 1, 1, 1, "50.00%", "66.67%", "33.33%", "1.00", "2.00", "1.00", "4.00"),
        "Bo": (2, 0, 1, 0, 0, "Not Rated", "Not Rated", "50.00%", "0.12", "0.50", "0.00", "1.00"),
        "Cy": (1, 0, 1, 0, 0, "Not Rated", "0.00%", "100.00%", "Not Rated", "Not Rated", "Not Rated", "Not Rated"),
    }


def test_team_table(facts):
    report = kpis.team_report(facts, SETTINGS)
    shown = display_view(report, TEAM_LABELS, published_only=False)
    rows = {r["Team"]: tuple(r)[1:] for r in shown.collect()}
    nr = "Not Rated"
    assert rows["Bot"] == (0, 1, 1, 0, None, None, None, None, nr, nr, nr, nr, nr, nr, nr)
    assert rows["Support Team"] == (
        7, 2, 1, 1, 2, 3, 2, 1, "66.67%", "60.00%", "57.14%", "0.60", "1.33", "0.67", "2.50",
    )


def test_published_view_drops_unpublished_measures(facts):
    shown = display_view(kpis.team_report(facts, SETTINGS), TEAM_LABELS)
    assert "% of Tickets Rated" not in shown.columns
    assert "Avg Full Resolution Time (hrs)" not in shown.columns
    assert shown.columns[0] == "Team" and "Avg First Reply Time (hrs)" in shown.columns


def test_team_solved_equals_agents_plus_unnamed(facts):
    team = kpis.team_report(facts, SETTINGS).agg(F.sum("solved_tickets")).first()[0]
    agents = kpis.agent_report(facts, SETTINGS).agg(F.sum("solved_tickets")).first()[0]
    unnamed = facts.where("done AND name IS NULL").count()
    assert team == agents + unnamed
