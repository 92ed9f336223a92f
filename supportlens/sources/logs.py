"""Reading the landed version logs and report periods.

Each log is a Parquet table read with its declared schema, so Catalyst prunes
columns (free text is never read unless a query asks for it) and pushes
filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supportlens.functions.timestamps import epoch_utc_time, utc_time
from supportlens.schemas import METRIC_SET_LOG, REPORT_PERIOD, TICKET_LOG, USER_LOG

TICKET_VERSIONS = "ticket_versions"
METRIC_SET_VERSIONS = "metric_set_versions"
USER_VERSIONS = "user_versions"
EXPORT_PAGES = "export_pages"
REPORT_PERIODS = "report_periods"


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named table in a folder of Parquet tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_ticket_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(TICKET_LOG).parquet(table_path(tables_dir, TICKET_VERSIONS))


def read_metric_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(METRIC_SET_LOG).parquet(table_path(tables_dir, METRIC_SET_VERSIONS))


def read_user_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(USER_LOG).parquet(table_path(tables_dir, USER_VERSIONS))


def read_logs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The ticket, metric set and user logs."""
    return (
        read_ticket_log(spark, tables_dir),
        read_metric_log(spark, tables_dir),
        read_user_log(spark, tables_dir),
    )


def read_report_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(REPORT_PERIOD).parquet(table_path(tables_dir, REPORT_PERIODS))


def append_batches(*batches: DataFrame) -> DataFrame:
    """UNION ALL of record batches matched by field name; fields a batch lacks become NULL."""
    if not batches:
        raise ValueError("append_batches needs at least one batch")
    combined = batches[0]
    for batch in batches[1:]:
        combined = combined.unionByName(batch, allowMissingColumns=True)
    return combined


def changed_since(versions: DataFrame, start_time: int, ts: str = "updated_at") -> DataFrame:
    """Versions whose ``ts``, read as UTC, is at or after epoch second ``start_time``.

    0 keeps all history (but still drops NULL times). Rows come back unchanged,
    repeats included. A coarse text bound one day early goes first so the
    Parquet scan can skip row groups by their min/max statistics; the exact
    comparison follows.
    """
    bound = epoch_utc_time(start_time)
    coarse = F.date_format(F.date_sub(F.to_date(bound), 1), "yyyy-MM-dd")
    return versions.where((F.col(ts) >= coarse) & (utc_time(ts) >= bound))


def until(versions: DataFrame, instant, ts: str = "updated_at") -> DataFrame:
    """Versions whose ``ts``, read as UTC, is at or before ``instant`` (a TIMESTAMP_NTZ column)."""
    return versions.where(utc_time(ts) <= instant)
