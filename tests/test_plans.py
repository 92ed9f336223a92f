"""Plan shape and invariance: the jobs stay in the JVM and do not depend on how rows arrive."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from supportlens.operators.snapshot import build_snapshot
from supportlens.plans import history_jobs, page_jobs, report_jobs, snapshot_jobs
from supportlens.sources import logs
from tests.conftest import sorted_rows, tables_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        report_jobs.agent_report,
        report_jobs.team_report,
        report_jobs.customer_tiers,
        history_jobs.team_report_history,
        history_jobs.weekly_backlog_trend,
        page_jobs.combined_weekly_report,
    ],
)
def test_no_python_evaluation(spark, job):
    plan = plan_text(job(spark, tables_dir("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES)


def test_newest_version_is_limited_before_the_shuffle(spark):
    df = snapshot_jobs.latest_tickets(spark, tables_dir("sf0.001"))
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_columns_are_pruned_at_the_scan(spark):
    df = report_jobs.agent_report(spark, tables_dir("sf0.001"))
    schemas = [line for line in plan_text(df).splitlines() if "ReadSchema" in line]
    assert schemas
    for line in schemas:
        read = line[line.index("ReadSchema") :]
        assert "description" not in read and "raw_subject" not in read


def test_assignee_lookup_is_broadcast_when_small(spark):
    df = snapshot_jobs.tickets_with_assignee(spark, tables_dir("sf0.001"))
    df.collect()
    assert "BroadcastHashJoin" in df._jdf.queryExecution().executedPlan().toString()


def test_snapshot_ignores_repeats_order_and_splits(spark):
    tables = tables_dir("odd")
    tickets, metrics, users = logs.read_logs(spark, tables)
    base = sorted_rows(build_snapshot(tickets, metrics, users).collect())

    def shaken(df, seed):
        doubled = df.unionByName(df.sample(fraction=0.3, seed=seed))
        return doubled.repartition(7, F.rand(seed)).sortWithinPartitions(F.rand(seed + 1))

    for seed in (1, 2):
        again = build_snapshot(shaken(tickets, seed), shaken(metrics, seed), shaken(users, seed))
        assert sorted_rows(again.collect()) == base


def test_shuffled_assignee_join_gives_the_same_snapshot(spark):
    tables = tables_dir("odd")
    logs_ = logs.read_logs(spark, tables)
    broadcast = sorted_rows(build_snapshot(*logs_).collect())
    shuffled = sorted_rows(build_snapshot(*logs_, broadcast_rows=0).collect())
    assert shuffled == broadcast


def test_page_snapshot_reads_no_free_text(spark):
    assert "description" not in plan_text(page_jobs.pages_ticket_snapshot(spark, tables_dir("sf0.001")))
