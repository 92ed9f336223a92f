"""Publishing guarantees: checks gate publishing, merges are idempotent, bad pages are quarantined."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from supportlens.operators.changes import apply_changes, snapshot_changes
from supportlens.operators.checks import consistency_checks, require_consistent
from supportlens.schemas import EXPORT_PAGE, TICKET
from supportlens.sources.pages import quarantine_invalid, validate_pages
from supportlens.sources.publication import Publication, newest_publication
from tests.conftest import sorted_rows


def test_a_failed_check_stops_publishing(spark):
    checks = spark.createDataFrame([("backlog_is_open_plus_pending", True), ("facts_in_snapshot", False)], "check string, passed boolean")
    with pytest.raises(ValueError, match="facts_in_snapshot"):
        require_consistent(checks)
    require_consistent(checks.where("passed"))


def test_checks_catch_broken_tables(spark):
    snapshot = spark.createDataFrame([(1, "open"), (1, "open")], "ticket_id bigint, status string")
    facts = spark.createDataFrame([(2, "solved", None, True)], "ticket_id bigint, status string, name string, done boolean")
    pct = "satisfaction_percentage double, percentage_tickets_rated double, one_touch_percentage double"
    agent = spark.createDataFrame([("Ann", 5, 120.0, None, 50.0)], f"name string, solved_tickets bigint, {pct}")
    team = spark.createDataFrame(
        [("Support Team", 1, 3, 1, 1, 10.0, None, 50.0)],
        f"assignee_group string, solved_tickets bigint, backlog_tickets bigint, open_tickets bigint, "
        f"pending_tickets bigint, {pct}",
    )
    got = {r.check: r.passed for r in consistency_checks(snapshot, facts, agent, team).collect()}
    assert got == {
        "snapshot_one_row_per_ticket": False,
        "facts_in_snapshot": False,
        "backlog_is_open_plus_pending": False,
        "team_solved_matches_agents": False,
        "percentages_in_range": False,
    }


def test_applying_a_change_set_twice_changes_nothing(spark):
    schema = "ticket_id bigint, status string, tags array<string>"
    before = spark.createDataFrame([(1, "open", ["a"]), (2, "open", None), (3, "solved", [])], schema)
    after = spark.createDataFrame([(1, "solved", ["a"]), (3, "solved", []), (4, "new", None)], schema)
    changes = snapshot_changes(before, after)
    assert sorted((r.ticket_id, r.change) for r in changes.collect()) == [(1, "update"), (2, "delete"), (4, "insert")]
    once = apply_changes(before, changes, after)
    twice = apply_changes(once, changes, after)
    assert sorted_rows(once.collect()) == sorted_rows(after.collect())
    assert sorted_rows(twice.collect()) == sorted_rows(once.collect())


def test_invalid_pages_go_to_quarantine(spark, scratch):
    ticket = tuple([7] + [None] * (len(TICKET.fields) - 1))
    pages = spark.createDataFrame(
        [
            (1, None, "u1", "u2", False, [ticket], None, None),
            (2, None, "u2", "u2", True, None, None, None),
        ],
        EXPORT_PAGE,
    )
    checks = validate_pages(pages)
    path = os.path.join(scratch, "quarantine")
    quarantine_invalid(pages, checks, path)
    assert [r.page_seq for r in spark.read.parquet(path).collect()] == [2]


def test_checked_publishing_writes_both_tables(spark, scratch):
    from supportlens.plans.page_jobs import publish_checked
    from tests.conftest import tables_dir

    out = os.path.join(scratch, "published")
    publish_checked(spark, tables_dir("sf0.001"), out)
    assert spark.read.parquet(os.path.join(out, "team")).count() > 0
    assert spark.read.parquet(os.path.join(out, "agent")).count() > 0


def test_readers_see_whole_publications_only(spark, scratch):
    agent, team = (spark.createDataFrame([(name, 1)], "name string, n int") for name in ("Ann", "Support Team"))
    with pytest.raises(ValueError, match="nothing is published"):
        newest_publication(spark, scratch, "agent")
    for day, tables in (("2025-03-24", ("agent", "team")), ("2025-03-31", ("agent",))):
        run = Publication(spark, scratch, day)
        for name in tables:
            run.write(name, {"agent": agent, "team": team}[name].withColumn("day", F.lit(day)))
        if len(tables) == 2:
            run.commit()
    held = newest_publication(spark, scratch, "agent", "team")
    assert [r.day for table in held for r in table.collect()] == ["2025-03-24"] * 2
    # Publishing the week again leaves what a reader holds as it was.
    again = Publication(spark, scratch, "2025-03-24")
    again.write("agent", agent.withColumn("day", F.lit("again")))
    again.commit()
    assert held[0].first().day == "2025-03-24"
    assert newest_publication(spark, scratch, "agent")[0].first().day == "again"
