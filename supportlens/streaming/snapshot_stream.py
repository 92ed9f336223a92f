"""Incremental ticket snapshot: version logs first, then landed pages as a stream.

The state holds the newest version per key of tickets (deletion markers
included, so a deleted ticket cannot come back through a late older version),
metric sets (per ticket id) and users. New pages are read with Structured
Streaming from the landing folder; each micro-batch folds its records into
the state and writes the merged snapshot. Progress lives in the streaming
checkpoint, so a stop at any page followed by a restart continues exactly
where it left off, and ``availableNow`` consumes what has landed and stops.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supportlens.operators.changes import snapshot_changes
from supportlens.operators.snapshot import FREE_TEXT, build_snapshot_from_latest
from supportlens.sources.pages import CORRUPT, page_records, require_valid_pages, stream_export_pages, validate_pages
from supportlens.streaming.state import SEED_VERSION, KeyedState

#: Page files taken in one batch. Every batch writes the merged snapshot, so few large ones are cheapest.
PAGES_PER_BATCH = 1000
#: Snapshots on disk: the last batch's, the one before for its changes, and two that readers may still hold.
SNAPSHOTS_KEPT = 4

STATE_KEYS = {"tickets": "id", "metrics": "ticket_id", "users": "id"}


def snapshot_state(spark: SparkSession, work_dir: str) -> KeyedState:
    return KeyedState(spark, f"{work_dir}/state", STATE_KEYS)


def state_snapshot(tables: dict[str, DataFrame]) -> DataFrame:
    """The ticket snapshot of a state version."""
    return build_snapshot_from_latest(tables["tickets"], tables["metrics"], tables["users"])


def snapshot_path(work_dir: str, batch_id: int) -> str:
    """Where a batch's snapshot lies; it takes the place of the one ``SNAPSHOTS_KEPT`` batches before."""
    return f"{work_dir}/snapshot/slot-{batch_id % SNAPSHOTS_KEPT}"


def snapshot_before(spark: SparkSession, work_dir: str, batch_id: int) -> DataFrame:
    """The snapshot as it stood before ``batch_id``: the previous batch's, or the seed's."""
    state = snapshot_state(spark, work_dir)
    previous = state.committed(before=batch_id)
    if previous is None or previous == SEED_VERSION:
        return state_snapshot(state.read(SEED_VERSION))
    return spark.read.parquet(snapshot_path(work_dir, previous))


def refresh_snapshot(
    spark: SparkSession,
    logs: tuple[DataFrame, DataFrame, DataFrame],
    pages_path: str,
    work_dir: str,
    pages_per_batch: int = PAGES_PER_BATCH,
    after_batch: Callable[[int, DataFrame], None] | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Brings the snapshot up to date with every page landed under ``pages_path``.

    ``pages_path`` is a folder or a glob of landed page files: Parquet (one row
    per page) or, with ``fmt="json"``, one JSON document per file, and a
    document that does not parse stops the stream. The first run seeds the
    state from ``logs`` (tickets, metric sets, users); later runs resume from
    the checkpoint under ``work_dir``.
    After each batch the merged snapshot is written under ``snapshot/`` and
    ``after_batch(batch_id, snapshot)`` runs, if given. Returns the current
    snapshot, which stays readable for the next ``SNAPSHOTS_KEPT - 1`` batches.
    """
    state = snapshot_state(spark, work_dir)
    tickets, metrics, users = logs
    state.seed({"tickets": tickets.drop(*FREE_TEXT), "metrics": metrics, "users": users})

    def merge(batch: DataFrame, batch_id: int) -> None:
        if CORRUPT in batch.columns:
            require_valid_pages(validate_pages(batch.where(F.col(CORRUPT).isNotNull())))
        t, m, u = page_records(batch)
        state.merge(batch_id, {"tickets": t.drop(*FREE_TEXT), "metrics": m, "users": u})
        snap_path = snapshot_path(work_dir, batch_id)
        state_snapshot(state.read(batch_id)).write.mode("overwrite").parquet(snap_path)
        if after_batch is not None:
            after_batch(batch_id, batch.sparkSession.read.parquet(snap_path))

    stream = stream_export_pages(spark, pages_path, fmt, pages_per_batch)
    query = (
        stream.writeStream.foreachBatch(merge)
        .option("checkpointLocation", f"{work_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    version = state.committed()
    if version is not None and version != SEED_VERSION:
        return spark.read.parquet(snapshot_path(work_dir, version))
    return state_snapshot(state.current())


def refresh_with_changes(
    spark: SparkSession,
    logs: tuple[DataFrame, DataFrame, DataFrame],
    pages_path: str,
    work_dir: str,
    fmt: str = "parquet",
    pages_per_batch: int = PAGES_PER_BATCH,
) -> DataFrame:
    """Runs the refresh and returns, per batch, the tickets it inserted, updated or deleted.

    Each batch's change set, against the snapshot before it, is written to
    ``changes/batch=<id>`` and replaced on a retry.
    """

    def record(batch_id: int, snapshot: DataFrame) -> None:
        changes = snapshot_changes(snapshot_before(spark, work_dir, batch_id), snapshot)
        changes.write.mode("overwrite").parquet(f"{work_dir}/changes/batch={batch_id}")

    refresh_snapshot(spark, logs, pages_path, work_dir, pages_per_batch, record, fmt)
    changes = spark.read.parquet(f"{work_dir}/changes")
    return changes.select(
        F.col("batch").cast("long").alias("batch_id"), "ticket_id", "change", "status_before", "status_after"
    )
