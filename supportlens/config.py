"""Report settings.

Everything that is specific to one help-desk account (the custom field that
carries the customer tier, the name of the assistant bot) is required; the
status vocabularies have the help desk's standard values as defaults.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class ReportSettings:
    """Account settings the weekly KPI tables depend on.

    tier_field_id: id of the ticket custom field whose value is the customer tier.
    bot_name: exact user name of the assistant bot; its tickets form their own group.
    """

    tier_field_id: int
    bot_name: str
    # Tier values counted in their own columns, compared exactly.
    enterprise_tier: str = "enterprise"
    teams_tier: str = "teams"
    # Statuses of finished tickets, and of tickets that wait on the team.
    completed_statuses: tuple[str, ...] = ("closed", "solved")
    backlog_statuses: tuple[str, ...] = ("open", "pending")
    # Group every assignee other than the bot falls into, unassigned included.
    human_group: str = "Support Team"
    # Satisfaction scores: rated good, rated bad, and offered but not rated.
    good_score: str = "good"
    bad_score: str = "bad"
    offered_score: str = "offered"
    # Status of a ticket's final version once it has been deleted.
    deleted_status: str = "deleted"


# Weekly report window kinds, as named in a report period list.
TRAILING_WEEK = "trailing_week"
PREVIOUS_CALENDAR_WEEK = "previous_calendar_week"
