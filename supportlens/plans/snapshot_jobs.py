"""Jobs over the three version logs that build and inspect the ticket snapshot.

Each job takes a Spark session and the folder holding the Parquet tables and
returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from supportlens.functions.timestamps import as_ntz
from supportlens.operators import kpis
from supportlens.operators import snapshot as S
from supportlens.operators import ticket_flow
from supportlens.plans.account import ACCOUNT, CHANGED_SINCE, RUN_START, SNAPSHOT_AS_OF
from supportlens.session import fresh_dir, saved
from supportlens.sources import logs
from supportlens.sources.sinks import write_parquet


def snapshot_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The snapshot over the three logs, as a lazy plan."""
    return S.build_snapshot(*logs.read_logs(spark, tables_dir))


def ticket_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Builds the snapshot, saves it as a Parquet table and returns the saved table."""
    path = fresh_dir(spark, "ticket_snapshot")
    write_parquet(snapshot_of(spark, tables_dir), path)
    return spark.read.parquet(path)


def latest_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.latest_tickets(logs.read_ticket_log(spark, tables_dir))


def latest_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.latest_users(logs.read_user_log(spark, tables_dir))


def latest_metric_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.latest_metric_sets(logs.read_metric_log(spark, tables_dir))


def live_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.live_tickets(logs.read_ticket_log(spark, tables_dir))


def deleted_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.deleted_tickets(logs.read_ticket_log(spark, tables_dir))


def assignee_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.assignee_names(logs.read_user_log(spark, tables_dir))


def tickets_with_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    live = S.live_tickets(logs.read_ticket_log(spark, tables_dir))
    metrics = S.latest_metric_sets(logs.read_metric_log(spark, tables_dir))
    return S.tickets_with_metrics(live, metrics).select(
        "ticket_id", "status", "metric_set_id", "solved_at", "replies"
    )


def tickets_with_assignee(spark: SparkSession, tables_dir: str) -> DataFrame:
    tickets = logs.read_ticket_log(spark, tables_dir)
    users = logs.read_user_log(spark, tables_dir)
    live = S.live_tickets(tickets).withColumnRenamed("id", "ticket_id")
    named = S.with_assignee_name(live, saved(S.assignee_lookup(users, tickets), "assignee_names"))
    return named.select("ticket_id", "assignee_id", "assignee_user_id", "name")


def tickets_changed_since(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.changed_since(logs.read_ticket_log(spark, tables_dir), CHANGED_SINCE)


def changed_tickets_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The snapshot of a run with a start time: only tickets changed since then, with all metric sets and names."""
    tickets, metrics, users = logs.read_logs(spark, tables_dir)
    return S.build_snapshot(logs.changed_since(tickets, RUN_START), metrics, users)


def ticket_status_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each live ticket stood in each status."""
    return ticket_flow.status_history(logs.read_ticket_log(spark, tables_dir))


def ticket_handoffs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who passes tickets to whom, and how long they held them before."""
    return ticket_flow.handoffs(logs.read_ticket_log(spark, tables_dir), logs.read_user_log(spark, tables_dir))


def repeat_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often customers write again within a week after an agent solved their ticket."""
    return ticket_flow.repeat_contacts(snapshot_of(spark, tables_dir), ACCOUNT)


def snapshot_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.status_counts(snapshot_of(spark, tables_dir))


def snapshot_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The snapshot as it stood at a past instant: only versions at or before it count."""
    instant = as_ntz(SNAPSHOT_AS_OF)
    tickets, metrics, users = (logs.until(log, instant) for log in logs.read_logs(spark, tables_dir))
    snap = S.build_snapshot(tickets, metrics, users)
    return snap.select(
        "ticket_id", "updated_at", "status", "assignee_id", "metric_set_id", "solved_at", "replies", "name"
    )
