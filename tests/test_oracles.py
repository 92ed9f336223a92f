"""Each job against its DuckDB restatement, on the clean and the odd tables."""

from __future__ import annotations

import pytest

from supportlens.plans import audit_jobs as AU
from supportlens.plans import duckdb_sql as Q
from supportlens.plans import history_jobs as H
from supportlens.plans import page_jobs as PG
from supportlens.plans import report_jobs as R
from supportlens.plans import snapshot_jobs as S
from supportlens.plans import stream_jobs as ST
from tests.conftest import assert_same_rows, duck, tables_dir

CASES = {
    "latest_tickets": (S.latest_tickets, Q.LATEST_TICKETS_SQL),
    "latest_users": (S.latest_users, Q.LATEST_USERS_SQL),
    "latest_metric_sets": (S.latest_metric_sets, Q.LATEST_METRIC_SETS_SQL),
    "live_tickets": (S.live_tickets, Q.LIVE_TICKETS_SQL),
    "deleted_tickets": (S.deleted_tickets, Q.DELETED_TICKETS_SQL),
    "assignee_names": (S.assignee_names, Q.ASSIGNEE_NAMES_SQL),
    "tickets_with_metrics": (S.tickets_with_metrics, Q.TICKETS_WITH_METRICS_SQL),
    "tickets_with_assignee": (S.tickets_with_assignee, Q.TICKETS_WITH_ASSIGNEE_SQL),
    "tickets_changed_since": (S.tickets_changed_since, Q.TICKETS_CHANGED_SINCE_SQL),
    "ticket_snapshot": (S.ticket_snapshot, Q.TICKET_SNAPSHOT_SQL),
    "snapshot_status_counts": (S.snapshot_status_counts, Q.SNAPSHOT_STATUS_COUNTS_SQL),
    "changed_tickets_snapshot": (S.changed_tickets_snapshot, Q.CHANGED_TICKETS_SNAPSHOT_SQL),
    "ticket_status_history": (S.ticket_status_history, Q.TICKET_STATUS_HISTORY_SQL),
    "ticket_handoffs": (S.ticket_handoffs, Q.TICKET_HANDOFFS_SQL),
    "repeat_contacts": (S.repeat_contacts, Q.REPEAT_CONTACTS_SQL),
    "snapshot_at": (S.snapshot_at, Q.SNAPSHOT_AT_SQL),
    "report_scope": (R.report_scope, Q.REPORT_SCOPE_SQL),
    "ticket_facts": (R.ticket_facts, Q.TICKET_FACTS_SQL),
    "agent_report": (R.agent_report, Q.AGENT_REPORT_SQL),
    "team_report": (R.team_report, Q.TEAM_REPORT_SQL),
    "team_workload": (R.team_workload, Q.TEAM_WORKLOAD_SQL),
    "team_quality": (R.team_quality, Q.TEAM_QUALITY_SQL),
    "agent_solved_satisfaction": (R.agent_solved_satisfaction, Q.AGENT_SOLVED_SATISFACTION_SQL),
    "human_team_report": (R.human_team_report, Q.HUMAN_TEAM_REPORT_SQL),
    "calendar_week_agent_report": (R.calendar_week_agent_report, Q.CALENDAR_WEEK_AGENT_REPORT_SQL),
    "calendar_week_team_report": (R.calendar_week_team_report, Q.CALENDAR_WEEK_TEAM_REPORT_SQL),
    "tier_kpis": (R.tier_kpis, Q.TIER_KPIS_SQL),
    "agent_backlog": (R.agent_backlog, Q.AGENT_BACKLOG_SQL),
    "customer_tiers": (R.customer_tiers, Q.CUSTOMER_TIERS_SQL),
    "business_hours": (R.business_hours, Q.BUSINESS_HOURS_SQL),
    "solved_per_week_by_agent": (R.solved_per_week_by_agent, Q.SOLVED_PER_WEEK_BY_AGENT_SQL),
    "report_period_labels": (H.report_period_labels, Q.REPORT_PERIOD_LABELS_SQL),
    "agent_report_history": (H.agent_report_history, Q.AGENT_REPORT_HISTORY_SQL),
    "team_report_history": (H.team_report_history, Q.TEAM_REPORT_HISTORY_SQL),
    "publish_weekly_reports": (H.publish_weekly_reports, Q.PUBLISH_WEEKLY_REPORTS_SQL),
    "weekly_backlog_by_group": (H.weekly_backlog_by_group, Q.WEEKLY_BACKLOG_BY_GROUP_SQL),
    "backlog_movements": (H.backlog_movements, Q.BACKLOG_MOVEMENTS_SQL),
    "weekly_reports_as_sent": (H.weekly_reports_as_sent, Q.WEEKLY_REPORTS_AS_SENT_SQL),
    "report_corrections": (H.report_corrections, Q.REPORT_CORRECTIONS_SQL),
    "publish_reports_together": (H.publish_reports_together, Q.PUBLISH_REPORTS_TOGETHER_SQL),
    "weekly_backlog_trend": (H.weekly_backlog_trend, Q.WEEKLY_BACKLOG_TREND_SQL),
    "ticket_version_counts": (AU.ticket_version_counts, Q.TICKET_VERSION_COUNTS_SQL),
    "late_versions": (AU.late_versions, Q.LATE_VERSIONS_SQL),
    "repeated_versions": (AU.repeated_versions, Q.REPEATED_VERSIONS_SQL),
    "resent_versions": (AU.resent_versions, Q.RESENT_VERSIONS_SQL),
    "orphan_metric_sets": (AU.orphan_metric_sets, Q.ORPHAN_METRIC_SETS_SQL),
    "unknown_assignees": (AU.unknown_assignees, Q.UNKNOWN_ASSIGNEES_SQL),
    "custom_field_shapes": (AU.custom_field_shapes, Q.CUSTOM_FIELD_SHAPES_SQL),
    "namesake_agents": (AU.namesake_agents, Q.NAMESAKE_AGENTS_SQL),
    "agent_name_changes": (AU.agent_name_changes, Q.AGENT_NAME_CHANGES_SQL),
    "export_page_tickets": (PG.export_page_tickets, Q.EXPORT_PAGE_TICKETS_SQL),
    "export_page_users": (PG.export_page_users, Q.EXPORT_PAGE_USERS_SQL),
    "export_page_metric_sets": (PG.export_page_metric_sets, Q.EXPORT_PAGE_METRIC_SETS_SQL),
    "export_page_validation": (PG.export_page_validation, Q.EXPORT_PAGE_VALIDATION_SQL),
    "all_ticket_versions": (PG.all_ticket_versions, Q.ALL_TICKET_VERSIONS_SQL),
    "page_chain_order": (PG.page_chain_order, Q.PAGE_CHAIN_ORDER_SQL),
    "pages_ticket_snapshot": (PG.pages_ticket_snapshot, Q.PAGES_TICKET_SNAPSHOT_SQL),
    "combined_weekly_report": (PG.combined_weekly_report, Q.COMBINED_WEEKLY_REPORT_SQL),
    "weekly_support_report": (PG.weekly_support_report, Q.WEEKLY_SUPPORT_REPORT_SQL),
    "snapshot_merge_changes": (PG.snapshot_merge_changes, Q.SNAPSHOT_MERGE_CHANGES_SQL),
    "saved_snapshot_reports": (PG.saved_snapshot_reports, Q.SAVED_SNAPSHOT_REPORTS_SQL),
    "report_consistency_checks": (PG.report_consistency_checks, Q.REPORT_CONSISTENCY_CHECKS_SQL),
    "agent_report_display": (R.agent_report_display, Q.AGENT_REPORT_DISPLAY_SQL),
    "team_report_display": (R.team_report_display, Q.TEAM_REPORT_DISPLAY_SQL),
    "refresh_snapshot": (ST.refresh_snapshot, Q.REFRESH_SNAPSHOT_SQL),
    "streaming_latest_users": (ST.streaming_latest_users, Q.STREAMING_LATEST_USERS_SQL),
    "streaming_version_log_append": (ST.streaming_version_log_append, Q.STREAMING_VERSION_LOG_APPEND_SQL),
    "streaming_agent_report": (ST.streaming_agent_report, Q.STREAMING_AGENT_REPORT_SQL),
    "snapshot_refresh_changes": (ST.snapshot_refresh_changes, Q.SNAPSHOT_REFRESH_CHANGES_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, name, folder):
    job, sql = CASES[name]
    tables = tables_dir(folder)
    got = job(spark, tables)
    want = duck(tables).execute(sql)
    want_cols = [d[0] for d in want.description]
    assert got.columns == want_cols
    assert_same_rows(got.collect(), want.fetchall())
