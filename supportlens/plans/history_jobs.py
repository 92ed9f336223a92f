"""Jobs over the report period list: labels, backfills and the backlog trend."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supportlens.config import TRAILING_WEEK
from supportlens.functions import measures as M
from supportlens.functions.timestamps import as_ntz, date_label, trailing_week
from supportlens.operators import kpis
from supportlens.operators import periods as P
from supportlens.operators import scope as SC
from supportlens.operators.checks import consistency_checks, require_consistent
from supportlens.plans.account import ACCOUNT, PUBLISH_MONTH, WEEKLY_AS_OF
from supportlens.plans.snapshot_jobs import snapshot_of
from supportlens.session import fresh_dir, saved
from supportlens.sources import logs
from supportlens.sources.publication import Publication, newest_publication
from supportlens.sources.sinks import write_parquet, write_partitioned


def all_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every snapshot ticket with its derived values, before any report window."""
    snap = SC.with_solved_ts(snapshot_of(spark, tables_dir), ACCOUNT)
    return SC.derive_facts(snap, ACCOUNT)


def report_period_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.period_labels(logs.read_report_periods(spark, tables_dir))


def _trailing_weeks(spark: SparkSession, tables_dir: str) -> DataFrame:
    periods = logs.read_report_periods(spark, tables_dir)
    return periods.where(F.col("window") == TRAILING_WEEK)


def agent_report_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The agent table for every trailing week in the period list, over today's snapshot."""
    bounded = P.period_bounds(_trailing_weeks(spark, tables_dir))
    return P.agent_report_by_period(all_facts(spark, tables_dir), ACCOUNT, bounded)


def team_report_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The team table for every period in the list, each with its own window kind.

    The snapshot is saved once, since the completed and the open tickets are
    aggregated from it separately.
    """
    bounded = P.period_bounds(logs.read_report_periods(spark, tables_dir))
    path = fresh_dir(spark, "team_history_snapshot")
    write_parquet(snapshot_of(spark, tables_dir), path)
    facts = SC.derive_facts(SC.with_solved_ts(spark.read.parquet(path), ACCOUNT), ACCOUNT)
    return P.team_report_by_period(facts, ACCOUNT, bounded)


def weekly_backlog_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Point-in-time open and pending counts at the end of every trailing week."""
    return P.backlog_at_period_ends(
        logs.read_ticket_log(spark, tables_dir), _trailing_weeks(spark, tables_dir), ACCOUNT
    )


def weekly_backlog_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The backlog trend per assignee group, with the bot's name as users had it at the time."""
    tickets, _, users = logs.read_logs(spark, tables_dir)
    return P.backlog_at_period_ends(tickets, _trailing_weeks(spark, tables_dir), ACCOUNT, users)


def backlog_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why each group's backlog changed in every week: what came in, was solved or changed hands."""
    tickets, _, users = logs.read_logs(spark, tables_dir)
    return P.backlog_movements(tickets, users, _trailing_weeks(spark, tables_dir), ACCOUNT)


def weekly_reports_as_sent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every past weekly report as its own run would have shown it, agent and team tables in one."""
    periods = _trailing_weeks(spark, tables_dir)
    agent, team = P.reports_as_sent(*logs.read_logs(spark, tables_dir), periods, ACCOUNT)
    bounds = P.period_bounds(periods).select("period_id", "period_start", "period_end")
    return kpis.one_table(agent, team, "period_id").join(F.broadcast(bounds), "period_id").select("period_id", *kpis.REPORT_COLUMNS)


def report_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Agents whose figures of a past week are other today than in the report sent then."""
    periods = _trailing_weeks(spark, tables_dir)
    sent, _ = P.reports_as_sent(*logs.read_logs(spark, tables_dir), periods, ACCOUNT)
    return P.corrections(sent, agent_report_history(spark, tables_dir), periods)


def publish_reports_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publishes a week's tables, stops the next week's run half way, then runs it again; returns what readers see.

    ``moment`` tells the reads apart: after the stopped run, and after its rerun.
    """
    out = fresh_dir(spark, "publications")
    facts = SC.derive_facts(SC.with_solved_ts(saved(snapshot_of(spark, tables_dir), "published_snapshot"), ACCOUNT), ACCOUNT)

    def publish(as_of: dt.datetime, reports: tuple[str, ...] = ("agent", "team")) -> None:
        start, end = trailing_week(as_ntz(as_of))
        scoped = facts.where(SC.in_window(F.col("solved_ts"), start, end) | ~F.col("done"))
        tables = {"agent": kpis.agent_report(scoped, ACCOUNT), "team": kpis.team_report(scoped, ACCOUNT)}
        publication = Publication(spark, out, f"{as_of:%Y-%m-%d}")
        for report in reports:
            publication.write(report, tables[report].withColumn("as_of", end))
        if len(reports) == len(tables):
            publication.commit()

    def seen(moment: str) -> DataFrame:
        both = kpis.one_table(*newest_publication(spark, out, "agent", "team"), "as_of")
        both = both.select(F.lit(moment).alias("moment"), "report", "group_name", F.col("as_of").alias("period_end"), *M.WORKLOAD_COLUMNS, *M.QUALITY_COLUMNS)
        return saved(both, "seen_by_readers")

    publish(WEEKLY_AS_OF - dt.timedelta(days=7))
    publish(WEEKLY_AS_OF, ("agent",))
    after_stop = seen("after_stop")
    publish(WEEKLY_AS_OF)
    return after_stop.unionByName(seen("after_rerun"))


def publish_reports(snapshot: DataFrame, facts: DataFrame, periods: DataFrame, agent_dir: str, team_dir: str) -> None:
    """Writes the agent and team tables of ``periods`` into folders partitioned by period end.

    ``facts`` are every ticket of ``snapshot`` with its derived values. Each write
    replaces only the partitions of the periods it holds, so publishing a
    period again leaves the others untouched. Nothing is written when the tables
    contradict each other.
    """
    bounded = P.period_bounds(periods).withColumn("period_end_label", date_label(F.col("as_of")))
    labels = bounded.select("period_id", F.col("period_end_label").alias("period_end"))
    agent = saved(P.agent_report_by_period(facts, ACCOUNT, bounded).join(labels, "period_id"), "checked_agents")
    team = saved(P.team_report_by_period(facts, ACCOUNT, bounded).join(labels, "period_id"), "checked_teams")
    require_consistent(consistency_checks(snapshot, P.completed_in_periods(facts, ACCOUNT, bounded), agent, team))
    ends = [r["period_end"] for r in labels.select("period_end").distinct().collect()]
    write_partitioned(agent.drop("period_id", "as_of"), agent_dir, "period_end", ends)
    write_partitioned(team.drop("period_id", "window"), team_dir, "period_end", ends)


def publish_weekly_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publishes a month of weekly tables, publishes the last week again, reads the team tables back.

    The snapshot is saved once; every publication reads the saved copy.
    """
    year, month = PUBLISH_MONTH
    start = dt.datetime(year, month, 1)
    end = dt.datetime(year + month // 12, month % 12 + 1, 1)
    weeks = _trailing_weeks(spark, tables_dir).where((F.col("as_of") >= start) & (F.col("as_of") < end))
    out = fresh_dir(spark, "weekly_reports")
    write_parquet(snapshot_of(spark, tables_dir), f"{out}/snapshot")
    snap = spark.read.parquet(f"{out}/snapshot")
    facts = SC.derive_facts(SC.with_solved_ts(snap, ACCOUNT), ACCOUNT)
    agent_dir, team_dir = f"{out}/agent", f"{out}/team"
    publish_reports(snap, facts, weeks, agent_dir, team_dir)
    last = weeks.orderBy(F.col("as_of").desc()).limit(1)
    publish_reports(snap, facts, last, agent_dir, team_dir)
    team = spark.read.parquet(team_dir)
    # Partition discovery types the folder values as dates; they are yyyy-MM-dd labels.
    period_end = F.col("period_end").cast("string").alias("period_end")
    return team.select(period_end, "assignee_group", *M.WORKLOAD_COLUMNS, *M.QUALITY_COLUMNS)
