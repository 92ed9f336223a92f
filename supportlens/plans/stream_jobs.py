"""Streaming jobs: landed files consumed incrementally until caught up.

The landing folder holds one file per landed page (or log extract); the
glob ``<name>*.parquet`` picks up every file of a kind as it lands.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from supportlens.functions.timestamps import as_ntz, trailing_week
from supportlens.plans.account import ACCOUNT, PAGES_AS_OF
from supportlens.session import fresh_dir
from supportlens.sources import logs
from supportlens.streaming.agent_totals import refresh_agent_table
from supportlens.streaming.snapshot_stream import refresh_snapshot as refresh
from supportlens.streaming.snapshot_stream import refresh_with_changes
from supportlens.streaming.users_stream import user_directory
from supportlens.streaming.version_log import append_page_tickets


def landed(tables_dir: str, name: str) -> str:
    """Glob of the landed files of one kind in a landing folder."""
    return os.path.join(tables_dir, f"{name}*.parquet")


def refresh_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot seeded from the version logs and brought up to date with the landed pages."""
    work = fresh_dir(spark, "refresh_snapshot")
    return refresh(spark, logs.read_logs(spark, tables_dir), landed(tables_dir, logs.EXPORT_PAGES), work)


def streaming_latest_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = fresh_dir(spark, "user_directory")
    return user_directory(spark, landed(tables_dir, logs.USER_VERSIONS), work)


def streaming_version_log_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = fresh_dir(spark, "version_log")
    return append_page_tickets(spark, landed(tables_dir, logs.EXPORT_PAGES), f"{work}/log", f"{work}/checkpoint")


def streaming_agent_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The agent table, updated after every batch of landed pages by the tickets that changed."""
    work = fresh_dir(spark, "streaming_agent_report")
    window = trailing_week(as_ntz(PAGES_AS_OF))
    pages = landed(tables_dir, logs.EXPORT_PAGES)
    return refresh_agent_table(spark, logs.read_logs(spark, tables_dir), pages, work, ACCOUNT, window)


def snapshot_refresh_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per streaming batch, the snapshot tickets it inserted, updated or deleted.

    Each batch's change set (against the snapshot before it) lands in its own
    folder, replaced on a retry, so downstream tables can be upserted batch by
    batch.
    """
    work = fresh_dir(spark, "refresh_changes")
    return refresh_with_changes(spark, logs.read_logs(spark, tables_dir), landed(tables_dir, logs.EXPORT_PAGES), work)
