"""What was known at past instants: renamed assignees, later changes and corrections on small made-up logs."""

from __future__ import annotations

import datetime as dt

import pytest

from supportlens.config import ReportSettings
from supportlens.operators import periods as P
from supportlens.operators import ticket_flow

SETTINGS = ReportSettings(tier_field_id=1, bot_name="Helper")
BOT, HUMAN = SETTINGS.bot_name, SETTINGS.human_group
TICKETS = "id long, status string, assignee_id long, updated_at string, page_seq long, page_pos int"
USERS = "id long, name string, updated_at string, page_seq long, page_pos int"


def day(n: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2025, 1, n, hour)


def text(n: int) -> str:
    return f"{day(n, 12):%Y-%m-%dT%H:%M:%SZ}"


@pytest.fixture
def logs(spark):
    # User 7 is the bot until day 10. Ticket 3 is solved in week two and opened again in week three.
    tickets = [(1, "open", 7, 2), (2, "pending", None, 3), (2, "deleted", None, 12), (3, "open", 8, 2), (3, "solved", 8, 9), (3, "open", 7, 17)]
    users = [(7, BOT, 1), (7, "Retired helper", 10), (8, "Ann", 5)]
    periods = [(n, day(end), "trailing_week") for n, end in ((1, 8), (2, 15), (3, 22))]
    return (
        spark.createDataFrame([(i, s, a, text(d), d, 0) for i, s, a, d in tickets], TICKETS),
        spark.createDataFrame([(i, n, text(d), d, 0) for i, n, d in users], USERS),
        spark.createDataFrame(periods, "period_id long, as_of timestamp_ntz, window string"),
    )


def test_backlog_follows_the_bots_name(logs):
    tickets, users, periods = logs
    rows = P.backlog_at_period_ends(tickets, periods, SETTINGS, users).collect()
    got = {(r.period_id, r.assignee_group): (r.open_tickets, r.pending_tickets) for r in rows}
    assert got == {(1, BOT): (1, 0), (1, HUMAN): (1, 1), (2, BOT): (0, 0), (2, HUMAN): (1, 0), (3, BOT): (0, 0), (3, HUMAN): (2, 0)}
    total = {r.period_id: r.backlog_tickets for r in P.backlog_at_period_ends(tickets, periods, SETTINGS).collect()}
    assert total == {1: 3, 2: 1, 3: 2}


def test_movements_explain_every_change(logs):
    tickets, users, periods = logs
    rows = P.backlog_movements(tickets, users, periods, SETTINGS).collect()
    got = {(r.period_id, r.assignee_group): {k: v for k, v in r.asDict().items() if isinstance(v, int) and v and k != "period_id"} for r in rows}
    assert got == {
        (1, BOT): {"new_tickets": 1, "closing_backlog": 1},
        (1, HUMAN): {"new_tickets": 2, "closing_backlog": 2},
        (2, BOT): {"opening_backlog": 1, "moved_out": 1},
        (2, HUMAN): {"opening_backlog": 2, "moved_in": 1, "solved_tickets": 1, "other_out": 1, "closing_backlog": 1},
        (3, BOT): {},
        (3, HUMAN): {"opening_backlog": 1, "returned_tickets": 1, "closing_backlog": 2},
    }


def test_repeat_contacts_on_a_busy_requester(spark):
    """Against every pair of made-up tickets; many fall on the limits or follow only themselves."""
    start = dt.datetime(2025, 1, 1)
    rows = []
    for n in range(300):
        created = start + dt.timedelta(hours=6 * (n * 7 % 90))
        solved = None if n % 11 == 0 else created + dt.timedelta(hours=6 * (n % 5 - 1))
        name = (None, "Ann", "Bo")[n % 3]
        rows.append((n, n % 40 if n % 2 else (None, 7)[n % 4 // 2], created.isoformat() + "Z", ("solved", "closed", "open")[n % 7 % 3], name, solved and solved.isoformat()))
    schema = "ticket_id long, requester_id long, created_at string, status string, name string, solved_at string"
    want = {}
    for ticket, requester, _, status, name, solved in rows:
        if status == "open" or None in (requester, name, solved):
            continue
        since = dt.datetime.fromisoformat(solved)
        waits = [dt.datetime.fromisoformat(r[2][:-1]) - since for r in rows if r[1] == requester and r[0] != ticket]
        counts = want.setdefault(name, [0, 0])
        counts[0] += 1
        counts[1] += any(dt.timedelta(0) < wait <= dt.timedelta(days=7) for wait in waits)
    got = ticket_flow.repeat_contacts(spark.createDataFrame(rows, schema), SETTINGS).collect()
    assert {r.name: [r.solved_tickets, r.followed_up_tickets] for r in got} == want
    assert all(0 < followed < solved for solved, followed in want.values())
