"""Display formatting of KPI tables.

The typed tables are the main output; this module turns them into the view a
reader sees: percentages as ``12.34%``, hours with two decimals, and
``Not Rated`` where a value is missing. ``format_number`` rounds the exact
binary value half-to-even, so 3.125 shows as 3.12 and 2.675 as 2.67.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NOT_RATED = "Not Rated"

# Display labels of the report columns, in order.
AGENT_LABELS = {
    "name": "Agent Name",
    "solved_tickets": "Solved Tickets",
    "enterprise_tickets": "Enterprise Tickets",
    "teams_tickets": "Teams Tickets",
    "good_ratings": "Good Ratings",
    "bad_ratings": "Bad Ratings",
    "satisfaction_percentage": "Satisfaction %",
    "percentage_tickets_rated": "% of Tickets Rated",
    "one_touch_percentage": "% of One-Touch Tickets",
    "avg_first_reply_time": "Avg First Reply Time (hrs)",
    "avg_requester_wait_time": "Avg Requester Wait Time (hrs)",
    "avg_last_assignment_to_resolution_time": "Avg Last Assignment to Resolution (hrs)",
    "avg_full_resolution_time": "Avg Full Resolution Time (hrs)",
}

TEAM_LABELS = {
    "assignee_group": "Team",
    "solved_tickets": "Solved Tickets",
    "backlog_tickets": "Backlog Tickets",
    "open_tickets": "Open Tickets",
    "pending_tickets": "Pending Tickets",
    **{k: v for k, v in AGENT_LABELS.items() if k not in ("name", "solved_tickets")},
}

# Measures computed for every table but left out of the published view.
UNPUBLISHED = (
    "percentage_tickets_rated",
    "avg_requester_wait_time",
    "avg_last_assignment_to_resolution_time",
    "avg_full_resolution_time",
)

PERCENT_COLUMNS = ("satisfaction_percentage", "percentage_tickets_rated", "one_touch_percentage")
HOUR_COLUMNS = (
    "avg_first_reply_time",
    "avg_requester_wait_time",
    "avg_last_assignment_to_resolution_time",
    "avg_full_resolution_time",
)


def two_decimals(x: Column) -> Column:
    """Text with exactly two decimals, no grouping separators."""
    return F.call_function("format_number", x, F.lit("0.00"))


def format_percentage(x: Column) -> Column:
    """``12.34%``, or ``Not Rated`` when missing."""
    return F.coalesce(F.concat(two_decimals(x), F.lit("%")), F.lit(NOT_RATED))


def round_hours(x: Column) -> Column:
    """Hours rounded to two decimals as a double; NULL stays NULL."""
    return two_decimals(x).cast("double")


def format_hours(x: Column) -> Column:
    """Hours with two decimals as text, or ``Not Rated`` when missing."""
    return F.coalesce(two_decimals(x), F.lit(NOT_RATED))


def display_view(report: DataFrame, labels: dict[str, str], published_only: bool = True) -> DataFrame:
    """The report as readers see it: formatted values under display labels."""
    cols = []
    for name, label in labels.items():
        if name not in report.columns or (published_only and name in UNPUBLISHED):
            continue
        c = F.col(name)
        if name in PERCENT_COLUMNS:
            c = format_percentage(c)
        elif name in HOUR_COLUMNS:
            c = format_hours(c)
        cols.append(c.alias(label))
    return report.select(*cols)
