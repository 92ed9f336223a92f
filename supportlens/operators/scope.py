"""Report scope and ticket facts.

A weekly report looks at the snapshot tickets solved inside its window plus
every ticket that is not completed, whatever its age: the backlog is always
today's. Facts add the values the KPI measures read: satisfaction score,
customer tier, business minutes and hours, and the assignee group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supportlens.config import ReportSettings
from supportlens.functions.fields import business_minutes, custom_field_value, satisfaction_score, to_hours
from supportlens.functions.measures import is_completed
from supportlens.functions.timestamps import wall_clock

# The five tracked durations: facts column prefix and the metric set field.
DURATIONS = (
    ("reply_time", "reply_time_in_minutes"),
    ("first_resolution_time", "first_resolution_time_in_minutes"),
    ("full_resolution_time", "full_resolution_time_in_minutes"),
    ("agent_wait_time", "agent_wait_time_in_minutes"),
    ("requester_wait_time", "requester_wait_time_in_minutes"),
)

FACT_COLUMNS = (
    "ticket_id",
    "status",
    "name",
    "solved_ts",
    "satisfaction_score",
    "customer_type",
    "replies",
    "reply_time_in_hours",
    "first_resolution_time_in_hours",
    "full_resolution_time_in_hours",
    "agent_wait_time_in_hours",
    "requester_wait_time_in_hours",
    "assignee_group",
)


def with_solved_ts(snapshot: DataFrame, settings: ReportSettings) -> DataFrame:
    """Adds ``solved_ts`` (solved_at's wall-clock digits) and ``done`` (status completed)."""
    return snapshot.withColumns(
        {"solved_ts": wall_clock("solved_at"), "done": is_completed(settings)}
    )


def in_window(ts: Column, start: Column, end: Column) -> Column:
    """Both ends inclusive; NULL never falls inside."""
    return F.coalesce((ts >= start) & (ts <= end), F.lit(False))


def report_scope(snapshot: DataFrame, settings: ReportSettings, start: Column, end: Column) -> DataFrame:
    """Snapshot tickets solved in [start, end] or not completed, with ``solved_ts`` and ``done``."""
    scoped = with_solved_ts(snapshot, settings)
    return scoped.where(in_window(F.col("solved_ts"), start, end) | ~F.col("done"))


def assignee_group(settings: ReportSettings) -> Column:
    """The bot's name on an exact match, the human team for anyone else, unassigned included."""
    return F.when(F.col("name") == settings.bot_name, F.lit(settings.bot_name)).otherwise(
        F.lit(settings.human_group)
    )


def derive_facts(scoped: DataFrame, settings: ReportSettings) -> DataFrame:
    """Adds score, tier, business minutes and hours and the assignee group.

    Besides the published hour columns the result keeps the integer
    ``*_in_minutes`` business values, which the mean-hour measures sum.
    """
    derived = {
        "satisfaction_score": satisfaction_score("satisfaction_rating"),
        "customer_type": custom_field_value("custom_fields", settings.tier_field_id),
        "assignee_group": assignee_group(settings),
    }
    for prefix, field in DURATIONS:
        derived[field] = business_minutes(field)
    with_minutes = scoped.withColumns(derived)
    return with_minutes.withColumns(
        {f"{prefix}_in_hours": to_hours(F.col(field)) for prefix, field in DURATIONS}
    )


def scoped_facts(snapshot: DataFrame, settings: ReportSettings, start: Column, end: Column) -> DataFrame:
    """Facts of the tickets in a report's scope, with the minute columns the KPIs need."""
    facts = derive_facts(report_scope(snapshot, settings, start, end), settings)
    minutes = [field for _, field in DURATIONS]
    return facts.select(*FACT_COLUMNS, "done", *minutes)


def ticket_facts(snapshot: DataFrame, settings: ReportSettings, start: Column, end: Column) -> DataFrame:
    """Published facts: one row per ticket in scope with its derived values."""
    return scoped_facts(snapshot, settings, start, end).select(*FACT_COLUMNS)
