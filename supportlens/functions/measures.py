"""KPI measures as aggregate Column expressions.

Every measure is decomposable (counts, sums and non-NULL counts), so Spark
computes them with partial aggregation before any shuffle: a hot agent or a
hot group costs no more than a cold one. Ratios divide with ``try_divide``,
which gives NULL instead of NaN or an error when the divisor is zero.

Each measure takes an optional ``within`` condition so one aggregation pass can
compute measures over different subsets of a group's rows (the team report
counts workload over all scoped tickets and quality over completed ones).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from supportlens.config import ReportSettings

# Columns of the facts table that the measures read.
STATUS = "status"
SCORE = "satisfaction_score"
TIER = "customer_type"
REPLIES = "replies"

# Business-minute columns behind the four published mean-hour measures, by name.
MEAN_HOUR_MEASURES = (
    ("avg_first_reply_time", "reply_time_in_minutes"),
    ("avg_requester_wait_time", "requester_wait_time_in_minutes"),
    # Named for assignment-to-resolution, it has always measured agent wait time.
    ("avg_last_assignment_to_resolution_time", "agent_wait_time_in_minutes"),
    ("avg_full_resolution_time", "full_resolution_time_in_minutes"),
)


def _both(cond: Column, within: Column | None) -> Column:
    return cond if within is None else (within & cond)


def count_where(cond: Column, within: Column | None = None) -> Column:
    """Number of rows where ``cond`` is true (NULL counts as false)."""
    return F.count_if(F.coalesce(_both(cond, within), F.lit(False)))


def count_rows(within: Column | None = None) -> Column:
    """Number of rows, or of rows meeting ``within``."""
    return F.count(F.lit(1)) if within is None else count_where(F.lit(True), within)


def is_completed(settings: ReportSettings) -> Column:
    """Status exactly one of the completed statuses; NULL status is not completed."""
    return F.coalesce(F.col(STATUS).isin(*settings.completed_statuses), F.lit(False))


def percentage(numerator: Column, denominator: Column) -> Column:
    """100 * numerator / denominator, NULL when the denominator is 0."""
    return F.try_divide(numerator * F.lit(100), denominator)


def mean_hours(minutes: Column, within: Column | None = None) -> Column:
    """Total non-NULL minutes / their count / 60; NULL when there are none.

    Summing integer minutes before dividing keeps the result independent of how
    the rows are partitioned.
    """
    m = minutes if within is None else F.when(within, minutes)
    return F.try_divide(F.sum(m), F.count(m)) / F.lit(60.0)


def good_ratings(s: ReportSettings, within: Column | None = None) -> Column:
    return count_where(F.col(SCORE) == s.good_score, within)


def bad_ratings(s: ReportSettings, within: Column | None = None) -> Column:
    return count_where(F.col(SCORE) == s.bad_score, within)


def offered_ratings(s: ReportSettings, within: Column | None = None) -> Column:
    return count_where(F.col(SCORE) == s.offered_score, within)


def satisfaction_percentage(s: ReportSettings, within: Column | None = None) -> Column:
    good = good_ratings(s, within)
    return percentage(good, good + bad_ratings(s, within))


def percentage_tickets_rated(s: ReportSettings, within: Column | None = None) -> Column:
    rated = good_ratings(s, within) + bad_ratings(s, within)
    return percentage(rated, rated + offered_ratings(s, within))


def one_touch_percentage(within: Column | None = None) -> Column:
    """Share of rows with exactly one reply; zero and NULL replies stay in the divisor."""
    return percentage(count_where(F.col(REPLIES) == 1, within), count_rows(within))


def quality_measures(s: ReportSettings, within: Column | None = None) -> list[Column]:
    """Tier, rating, one-touch and mean-hour measures, in report column order."""
    cols = [
        count_where(F.col(TIER) == s.enterprise_tier, within).alias("enterprise_tickets"),
        count_where(F.col(TIER) == s.teams_tier, within).alias("teams_tickets"),
        good_ratings(s, within).alias("good_ratings"),
        bad_ratings(s, within).alias("bad_ratings"),
        satisfaction_percentage(s, within).alias("satisfaction_percentage"),
        percentage_tickets_rated(s, within).alias("percentage_tickets_rated"),
        one_touch_percentage(within).alias("one_touch_percentage"),
    ]
    for name, minutes in MEAN_HOUR_MEASURES:
        cols.append(mean_hours(F.col(minutes), within).alias(name))
    return cols


QUALITY_COLUMNS = (
    "enterprise_tickets",
    "teams_tickets",
    "good_ratings",
    "bad_ratings",
    "satisfaction_percentage",
    "percentage_tickets_rated",
    "one_touch_percentage",
    "avg_first_reply_time",
    "avg_requester_wait_time",
    "avg_last_assignment_to_resolution_time",
    "avg_full_resolution_time",
)

WORKLOAD_COLUMNS = ("solved_tickets", "backlog_tickets", "open_tickets", "pending_tickets")


def workload_measures(s: ReportSettings) -> list[Column]:
    """Status counts over every row of a group; other statuses count nowhere."""
    status = F.col(STATUS)
    return [
        count_where(status.isin(*s.completed_statuses)).alias("solved_tickets"),
        count_where(status.isin(*s.backlog_statuses)).alias("backlog_tickets"),
        count_where(status == s.backlog_statuses[0]).alias("open_tickets"),
        count_where(status == s.backlog_statuses[1]).alias("pending_tickets"),
    ]
