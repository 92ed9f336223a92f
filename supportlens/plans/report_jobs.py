"""Weekly report jobs over the current snapshot of the three version logs.

Each job takes a Spark session and the folder holding the Parquet tables and
returns a DataFrame. The default window is the trailing week ending at the
account's weekly report instant.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from supportlens.functions import measures as M
from supportlens.functions.fields import business_minutes, custom_field_value, to_hours
from supportlens.functions.formatting import AGENT_LABELS, TEAM_LABELS, display_view
from supportlens.functions.timestamps import as_ntz, previous_calendar_week, trailing_week, wall_clock, week_start
from supportlens.operators import kpis
from supportlens.operators import scope as SC
from supportlens.operators import snapshot as S
from supportlens.plans.account import ACCOUNT, WEEKLY_AS_OF
from supportlens.plans.snapshot_jobs import snapshot_of
from supportlens.sources import logs


def weekly_window(as_of=WEEKLY_AS_OF) -> tuple[Column, Column]:
    return trailing_week(as_ntz(as_of))


def facts_of(spark: SparkSession, tables_dir: str, window: tuple[Column, Column] | None = None) -> DataFrame:
    """Facts in the weekly scope, with the minute columns the KPIs read."""
    start, end = window or weekly_window()
    return SC.scoped_facts(snapshot_of(spark, tables_dir), ACCOUNT, start, end)


def report_scope(spark: SparkSession, tables_dir: str) -> DataFrame:
    start, end = weekly_window()
    scoped = SC.report_scope(snapshot_of(spark, tables_dir), ACCOUNT, start, end)
    return scoped.select("ticket_id", "status", "solved_ts", "done")


def ticket_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return facts_of(spark, tables_dir).select(*SC.FACT_COLUMNS)


def agent_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.agent_report(facts_of(spark, tables_dir), ACCOUNT)


def team_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.team_report(facts_of(spark, tables_dir), ACCOUNT)


def team_workload(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.team_workload(facts_of(spark, tables_dir), ACCOUNT)


def team_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.team_quality(facts_of(spark, tables_dir), ACCOUNT)


def agent_solved_satisfaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.agent_solved_satisfaction(facts_of(spark, tables_dir), ACCOUNT)


def human_team_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.only_group(team_report(spark, tables_dir), ACCOUNT.human_group)


def _calendar_week() -> tuple[Column, Column]:
    return previous_calendar_week(as_ntz(WEEKLY_AS_OF))


def calendar_week_agent_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.agent_report(facts_of(spark, tables_dir, _calendar_week()), ACCOUNT)


def calendar_week_team_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.team_report(facts_of(spark, tables_dir, _calendar_week()), ACCOUNT)


def tier_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.tier_kpis(facts_of(spark, tables_dir), ACCOUNT)


def agent_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.agent_backlog(facts_of(spark, tables_dir), ACCOUNT)


def customer_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    live = S.live_tickets(logs.read_ticket_log(spark, tables_dir))
    return live.select(
        F.col("id").alias("ticket_id"),
        custom_field_value("custom_fields", ACCOUNT.tier_field_id).alias("customer_type"),
    )


# Published duration names and the metric set field each one reads.
_BUSINESS_HOURS = (
    ("reply", "reply_time_in_minutes"),
    ("first_resolution", "first_resolution_time_in_minutes"),
    ("full_resolution", "full_resolution_time_in_minutes"),
    ("agent_wait", "agent_wait_time_in_minutes"),
    ("requester_wait", "requester_wait_time_in_minutes"),
)


def business_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Business minutes and hours of the five tracked durations per ticket's newest metric set."""
    metrics = S.latest_metric_sets(logs.read_metric_log(spark, tables_dir))
    minutes = metrics.select(
        "ticket_id", *[business_minutes(field).alias(f"{name}_minutes") for name, field in _BUSINESS_HOURS]
    )
    hours = [to_hours(F.col(f"{name}_minutes")).alias(f"{name}_hours") for name, _ in _BUSINESS_HOURS]
    return minutes.select("*", *hours)


def _completed_named(snapshot: DataFrame) -> DataFrame:
    return snapshot.where(M.is_completed(ACCOUNT) & F.col("name").isNotNull())


def solved_per_week_by_agent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Solved tickets and ratings per agent per calendar week over the whole history."""
    rows = _completed_named(snapshot_of(spark, tables_dir)).where(F.col("solved_at").isNotNull())
    rows = rows.withColumns(
        {
            "week_start": week_start(wall_clock("solved_at")),
            "satisfaction_score": F.col("satisfaction_rating.score"),
        }
    )
    return rows.groupBy("name", "week_start").agg(
        M.count_rows().alias("solved_tickets"),
        M.good_ratings(ACCOUNT).alias("good_ratings"),
        M.bad_ratings(ACCOUNT).alias("bad_ratings"),
    )


# Relative accuracy of the approximate quantiles: 1 / this value.
QUANTILE_ACCURACY = 10_000


def agent_reply_time_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of first-reply business minutes per agent.

    ``percentile_approx`` keeps a bounded sketch per agent and task, so a busy
    agent is summarised without collecting their tickets in one place.
    """
    rows = _completed_named(snapshot_of(spark, tables_dir)).withColumn(
        "reply_minutes", business_minutes("reply_time_in_minutes")
    )
    rows = rows.where(F.col("reply_minutes").isNotNull())
    q = F.percentile_approx("reply_minutes", [0.5, 0.9], QUANTILE_ACCURACY)
    return rows.groupBy("name").agg(F.count(F.lit(1)).alias("tickets"), q.alias("q")).select(
        "name",
        "tickets",
        F.col("q")[0].cast("double").alias("p50_reply_minutes"),
        F.col("q")[1].cast("double").alias("p90_reply_minutes"),
    )


# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def distinct_requesters_per_agent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate number of distinct requesters per agent, with a HyperLogLog++ sketch."""
    rows = snapshot_of(spark, tables_dir).where(F.col("name").isNotNull())
    return rows.groupBy("name").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.approx_count_distinct("requester_id", DISTINCT_RSD).cast("double").alias("requesters_estimate"),
    )


def agent_report_display(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published agent table: display labels, formatted values, unpublished measures left out."""
    return display_view(kpis.order_report(agent_report(spark, tables_dir), "name"), AGENT_LABELS)


def team_report_display(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published team table, formatted the same way."""
    return display_view(kpis.order_report(team_report(spark, tables_dir), "assignee_group"), TEAM_LABELS)
