"""Data-quality audit jobs over the version logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from supportlens.operators import audits as A
from supportlens.operators import snapshot as S
from supportlens.plans.account import ACCOUNT
from supportlens.sources import logs


def ticket_version_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.version_counts(logs.read_ticket_log(spark, tables_dir))


def late_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.late_arrivals(logs.read_ticket_log(spark, tables_dir))


def repeated_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    tickets, metrics, users = logs.read_logs(spark, tables_dir)
    return (
        A.repeated_rows(tickets, "ticket")
        .unionByName(A.repeated_rows(metrics, "metric_set"))
        .unionByName(A.repeated_rows(users, "user"))
    )


def resent_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.resent_versions(logs.read_ticket_log(spark, tables_dir))


def orphan_metric_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.orphan_metric_sets(logs.read_ticket_log(spark, tables_dir), logs.read_metric_log(spark, tables_dir))


def unknown_assignees(spark: SparkSession, tables_dir: str) -> DataFrame:
    live = S.live_tickets(logs.read_ticket_log(spark, tables_dir))
    return A.unknown_assignees(live, logs.read_user_log(spark, tables_dir))


def custom_field_shapes(spark: SparkSession, tables_dir: str) -> DataFrame:
    live = S.live_tickets(logs.read_ticket_log(spark, tables_dir))
    return A.custom_field_shapes(live, ACCOUNT.tier_field_id)


def namesake_agents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.namesake_agents(logs.read_user_log(spark, tables_dir))


def agent_name_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.name_changes(logs.read_user_log(spark, tables_dir))
