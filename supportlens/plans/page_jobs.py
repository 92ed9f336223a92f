"""Jobs over the landed export pages, alone or on top of the version logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from supportlens.config import ReportSettings
from supportlens.functions.formatting import AGENT_LABELS, TEAM_LABELS, display_view
from supportlens.functions.timestamps import as_ntz, date_label, period_title, trailing_week
from supportlens.operators import kpis
from supportlens.operators import scope as SC
from supportlens.operators import snapshot as S
from supportlens.operators.changes import apply_changes, snapshot_changes
from supportlens.operators.checks import consistency_checks, require_consistent
from supportlens.plans.account import ACCOUNT, PAGES_AS_OF, WEEKLY_AS_OF
from supportlens.session import fresh_dir
from supportlens.sources import logs
from supportlens.sources import pages as PG
from supportlens.sources.publication import Publication, newest_publication
from supportlens.sources.sinks import read_csv_text, write_csv, write_parquet


def read_pages(spark: SparkSession, tables_dir: str, free_text: bool = True) -> DataFrame:
    return PG.read_export_pages(spark, logs.table_path(tables_dir, logs.EXPORT_PAGES), free_text=free_text)


def export_page_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PG.page_tickets(read_pages(spark, tables_dir))


def export_page_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PG.page_users(read_pages(spark, tables_dir))


def export_page_metric_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PG.page_metric_sets(read_pages(spark, tables_dir))


def export_page_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checks every page; pages that fail go to a quarantine folder."""
    pages = read_pages(spark, tables_dir)
    checks = PG.validate_pages(pages)
    PG.quarantine_invalid(pages, checks, fresh_dir(spark, "quarantine"))
    return checks


def all_ticket_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flat ticket log plus the pages' ticket records, matched by column name."""
    flat = logs.read_ticket_log(spark, tables_dir)
    return logs.append_batches(flat, export_page_tickets(spark, tables_dir)).select(*flat.columns)


def page_chain_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PG.page_chain_order(read_pages(spark, tables_dir))


def pages_ticket_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.build_snapshot(*PG.page_records(read_pages(spark, tables_dir, free_text=False)))


def logs_and_pages(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Each log's rows followed by the same kind of records from the pages."""
    flat = logs.read_logs(spark, tables_dir)
    paged = PG.page_records(read_pages(spark, tables_dir, free_text=False))
    return tuple(logs.append_batches(f, p) for f, p in zip(flat, paged))


def combined_rows(facts: DataFrame, settings: ReportSettings, start, end) -> DataFrame:
    """Agent and team tables of one period as one table keyed by (report, group_name)."""
    both = kpis.one_table(kpis.agent_report(facts, settings), kpis.team_report(facts, settings))
    return both.withColumns({"period_start": start, "period_end": end}).select(*kpis.REPORT_COLUMNS)


def combined_weekly_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weekly tables over the logs plus the newest landed pages.

    The snapshot is saved once and both tables read it, rather than each
    table rebuilding it with its own pushed-down filters.
    """
    start, end = trailing_week(as_ntz(PAGES_AS_OF))
    path = fresh_dir(spark, "combined_snapshot")
    write_parquet(S.build_snapshot(*logs_and_pages(spark, tables_dir)), path)
    facts = SC.scoped_facts(spark.read.parquet(path), ACCOUNT, start, end)
    return combined_rows(facts, ACCOUNT, start, end)


def run_weekly_report(
    spark: SparkSession, pages_path: str, out_dir: str, as_of, settings: ReportSettings, fmt: str = "parquet"
) -> DataFrame:
    """The whole weekly job over landed pages: validate, snapshot, report, publish.

    Writes ``snapshot/`` and ``facts/`` (Parquet), publishes ``agent/`` and ``team/``
    partitioned by the period end date, both at once, and then writes under
    ``display/`` both tables as people read them, with the period's title, as
    CSV. Returns both tables as published. Publishes nothing when a page failed
    validation or the tables contradict each other.
    """
    pages = PG.read_export_pages(spark, pages_path, fmt, free_text=False)
    PG.require_valid_pages(PG.validate_pages(pages))
    write_parquet(S.build_snapshot(*PG.page_records(pages)), f"{out_dir}/snapshot")
    snap = spark.read.parquet(f"{out_dir}/snapshot")
    start, end = trailing_week(as_ntz(as_of))
    write_parquet(SC.scoped_facts(snap, settings, start, end), f"{out_dir}/facts")
    facts = spark.read.parquet(f"{out_dir}/facts")
    tables = {"agent": kpis.agent_report(facts, settings), "team": kpis.team_report(facts, settings)}
    require_consistent(consistency_checks(snap, facts, tables["agent"], tables["team"]))
    day = as_of.strftime("%Y-%m-%d")
    publication = Publication(spark, out_dir, day)
    for report, table in tables.items():
        publication.write(report, table)
    publication.commit()
    published = dict(zip(tables, newest_publication(spark, out_dir, *tables)))
    title = period_title(date_label(start), date_label(end)).alias("Report")
    for report, labels in (("agent", AGENT_LABELS), ("team", TEAM_LABELS)):
        write_csv(display_view(published[report], labels).select(title, "*"), f"{out_dir}/display/{report}/{day}")
    both = kpis.one_table(published["agent"], published["team"])
    return both.withColumns({"period_start": start, "period_end": end}).select(*kpis.REPORT_COLUMNS)


def weekly_support_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_weekly_report(
        spark,
        logs.table_path(tables_dir, logs.EXPORT_PAGES),
        fresh_dir(spark, "weekly_support_report"),
        PAGES_AS_OF,
        ACCOUNT,
    )


def snapshot_merge_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change set from the stored snapshot to the one including the newest pages, applied as one merge."""
    out = fresh_dir(spark, "snapshot_merge")
    write_parquet(S.build_snapshot(*logs.read_logs(spark, tables_dir)), f"{out}/v0")
    write_parquet(S.build_snapshot(*logs_and_pages(spark, tables_dir)), f"{out}/after")
    stored, after = spark.read.parquet(f"{out}/v0"), spark.read.parquet(f"{out}/after")
    changes = snapshot_changes(stored, after)
    write_parquet(changes, f"{out}/changes")
    changes = spark.read.parquet(f"{out}/changes")
    write_parquet(apply_changes(stored, changes, after), f"{out}/v1")
    return changes


def snapshot_csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saves the snapshot as CSV with a header and reads the folder back as text."""
    path = fresh_dir(spark, "snapshot_csv")
    write_csv(S.build_snapshot(*logs.read_logs(spark, tables_dir)), path)
    return read_csv_text(spark, path)


def saved_snapshot_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saves the snapshot, reads it back and computes the agent table from the saved copy."""
    path = fresh_dir(spark, "saved_snapshot")
    write_parquet(S.build_snapshot(*logs.read_logs(spark, tables_dir)), path)
    start, end = trailing_week(as_ntz(WEEKLY_AS_OF))
    facts = SC.scoped_facts(spark.read.parquet(path), ACCOUNT, start, end)
    return kpis.agent_report(facts, ACCOUNT)


def report_consistency_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checks the weekly tables against the laws they must keep, before publishing them."""
    path = fresh_dir(spark, "checked_snapshot")
    write_parquet(S.build_snapshot(*logs.read_logs(spark, tables_dir)), path)
    snap = spark.read.parquet(path)
    start, end = trailing_week(as_ntz(WEEKLY_AS_OF))
    facts = SC.scoped_facts(snap, ACCOUNT, start, end)
    checks = consistency_checks(snap, facts, kpis.agent_report(facts, ACCOUNT), kpis.team_report(facts, ACCOUNT))
    return checks


def publish_checked(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Publishes the weekly tables only when every consistency check passes."""
    write_parquet(S.build_snapshot(*logs.read_logs(spark, tables_dir)), f"{out_dir}/snapshot")
    snap = spark.read.parquet(f"{out_dir}/snapshot")
    start, end = trailing_week(as_ntz(WEEKLY_AS_OF))
    facts = SC.scoped_facts(snap, ACCOUNT, start, end)
    agent, team = kpis.agent_report(facts, ACCOUNT), kpis.team_report(facts, ACCOUNT)
    require_consistent(consistency_checks(snap, facts, agent, team))
    write_parquet(agent, f"{out_dir}/agent")
    write_parquet(team, f"{out_dir}/team")
