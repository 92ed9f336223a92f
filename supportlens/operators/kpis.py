"""Weekly KPI tables over ticket facts.

All tables group by a low-cardinality key (agent name, assignee group, tier),
so Spark aggregates each task's rows before the shuffle and only one row per
key and task crosses the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supportlens.config import ReportSettings
from supportlens.functions import measures as M

AGENT_COLUMNS = ("name", "solved_tickets") + M.QUALITY_COLUMNS
# Both weekly tables as one, with the bounds of their period.
REPORT_COLUMNS = ("report", "group_name", "period_start", "period_end") + M.WORKLOAD_COLUMNS + M.QUALITY_COLUMNS
TEAM_COLUMNS = ("assignee_group",) + M.WORKLOAD_COLUMNS + M.QUALITY_COLUMNS


def completed(facts: DataFrame, settings: ReportSettings) -> DataFrame:
    """Facts with a completed status."""
    return facts.where(M.is_completed(settings))


def agent_report(facts: DataFrame, settings: ReportSettings, keys: tuple[str, ...] = ()) -> DataFrame:
    """KPIs per exact assignee name over completed facts.

    Namesakes merge, the bot is included and unnamed tickets are left out
    (they still count for their team). ``keys`` adds grouping columns in front,
    such as a report period.
    """
    rows = completed(facts, settings).where(F.col("name").isNotNull())
    return rows.groupBy(*keys, "name").agg(
        M.count_rows().alias("solved_tickets"), *M.quality_measures(settings)
    )


def agent_solved_satisfaction(facts: DataFrame, settings: ReportSettings) -> DataFrame:
    """Solved tickets and satisfaction per agent name."""
    rows = completed(facts, settings).where(F.col("name").isNotNull())
    return rows.groupBy("name").agg(
        M.count_rows().alias("solved_tickets"),
        M.satisfaction_percentage(settings).alias("satisfaction_percentage"),
    )


def team_workload(facts: DataFrame, settings: ReportSettings) -> DataFrame:
    """Status counts per assignee group over every fact in scope."""
    return facts.groupBy("assignee_group").agg(*M.workload_measures(settings))


def team_quality(facts: DataFrame, settings: ReportSettings) -> DataFrame:
    """Tier, rating and time KPIs per assignee group over completed facts, unnamed included."""
    return completed(facts, settings).groupBy("assignee_group").agg(*M.quality_measures(settings))


def team_report(facts: DataFrame, settings: ReportSettings, keys: tuple[str, ...] = ()) -> DataFrame:
    """Workload over all of a group's facts and quality over its completed ones.

    Computed in one aggregation pass. A group without completed facts gets NULL,
    not 0, in every quality column, as a separate quality table joined to the
    workload table would give.
    """
    done = M.is_completed(settings)
    agg = facts.groupBy(*keys, "assignee_group").agg(
        *M.workload_measures(settings),
        M.count_where(done).alias("__completed"),
        *M.quality_measures(settings, within=done),
    )
    guarded = [F.when(F.col("__completed") > 0, F.col(c)).alias(c) for c in M.QUALITY_COLUMNS]
    return agg.select(*keys, "assignee_group", *M.WORKLOAD_COLUMNS, *guarded)


def one_table(agent: DataFrame, team: DataFrame, *keys: str) -> DataFrame:
    """Agent and team tables as one, keyed by ``keys``, report and group_name; agents have no backlog counts."""
    agents = agent.select(
        *keys,
        F.lit("agent").alias("report"),
        F.col("name").alias("group_name"),
        "solved_tickets",
        *[F.lit(None).cast("long").alias(c) for c in M.WORKLOAD_COLUMNS[1:]],
        *M.QUALITY_COLUMNS,
    )
    groups = F.lit("team").alias("report"), F.col("assignee_group").alias("group_name")
    return agents.unionByName(team.select(*keys, *groups, *M.WORKLOAD_COLUMNS, *M.QUALITY_COLUMNS))


def only_group(report: DataFrame, group: str) -> DataFrame:
    """Rows of one assignee group, such as the human team without the bot."""
    return report.where(F.col("assignee_group") == group)


def tier_kpis(facts: DataFrame, settings: ReportSettings) -> DataFrame:
    """Completed-ticket KPIs per exact customer tier; no tier is its own row."""
    return completed(facts, settings).groupBy("customer_type").agg(
        M.count_rows().alias("solved_tickets"),
        M.good_ratings(settings).alias("good_ratings"),
        M.bad_ratings(settings).alias("bad_ratings"),
        M.satisfaction_percentage(settings).alias("satisfaction_percentage"),
        M.one_touch_percentage().alias("one_touch_percentage"),
        M.mean_hours(F.col("reply_time_in_minutes")).alias("avg_first_reply_time"),
    )


def agent_backlog(facts: DataFrame, settings: ReportSettings) -> DataFrame:
    """Open and pending tickets per exact assignee name."""
    status = F.col("status")
    open_s, pending_s = settings.backlog_statuses
    return facts.where(F.col("name").isNotNull()).groupBy("name").agg(
        M.count_where(status == open_s).alias("open_tickets"),
        M.count_where(status == pending_s).alias("pending_tickets"),
        M.count_where(status.isin(*settings.backlog_statuses)).alias("backlog_tickets"),
    )


def status_counts(snapshot: DataFrame) -> DataFrame:
    """Live tickets per current status; NULL status is its own row."""
    return snapshot.groupBy("status").agg(F.count(F.lit(1)).alias("tickets"))


def order_report(report: DataFrame, key: str) -> DataFrame:
    """Report rows in ascending order of their group key (a handful of rows)."""
    return report.orderBy(F.col(key).asc_nulls_first())
