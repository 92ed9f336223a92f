"""The current-state ticket snapshot and its building blocks.

The snapshot holds one wide row per live ticket: its newest version without
free text, its newest metric set (keyed by ticket id, not by metric set id)
and the current name of its assignee. It is the hand-off between ingesting
the export and computing reports.

Plan shape: three ``WindowGroupLimit`` shuffles (tickets by id, metric sets by
ticket id, users by id); the metric-set join reuses the ticket-id
partitioning of the first two, and the assignee lookup is narrowed to users
that ever were assignees and saved once, so it is broadcast after a size check
and the snapshot is never shuffled by the skewed assignee key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supportlens.functions.timestamps import wall_clock
from supportlens.operators.joins import BROADCAST_ROWS, fits
from supportlens.operators.latest import ARRIVAL, distinct_arrivals, latest_per_key
from supportlens.schemas import DURATION_FIELDS, FREE_TEXT
from supportlens.session import saved

DELETED = "deleted"

SNAPSHOT_TICKET_COLUMNS = (
    "created_at",
    "status",
    "assignee_id",
    "requester_id",
    "group_id",
    "priority",
    "channel",
    "satisfaction_rating",
    "custom_fields",
    "tags",
)
SNAPSHOT_METRIC_COLUMNS = ("solved_at", "assigned_at", "replies", "reopens") + DURATION_FIELDS


def latest_tickets(ticket_log: DataFrame) -> DataFrame:
    """Newest version of every ticket id, whole row, deleted tickets included."""
    return latest_per_key(ticket_log, "id")


def latest_users(user_log: DataFrame) -> DataFrame:
    """Newest version of every user id, whole row."""
    return latest_per_key(user_log, "id")


def latest_metric_sets(metric_log: DataFrame) -> DataFrame:
    """Newest metric set version per ticket id, whichever metric set id it carries."""
    return latest_per_key(metric_log, "ticket_id")


def not_deleted(status: str = "status", deleted: str = DELETED):
    """True unless the status is exactly the deletion marker; NULL status is live."""
    return ~F.col(status).eqNullSafe(F.lit(deleted))


def live_tickets(ticket_log: DataFrame, deleted: str = DELETED) -> DataFrame:
    """Newest version of every ticket that is not deleted, without free text."""
    return latest_tickets(ticket_log).where(not_deleted(deleted=deleted)).drop(*FREE_TEXT)


def deleted_tickets(ticket_log: DataFrame, deleted: str = DELETED) -> DataFrame:
    """Tickets whose newest version is a deletion, when it happened and how many versions they had."""
    gone = latest_tickets(ticket_log).where(F.col("status") == deleted)
    return gone.join(distinct_arrivals(ticket_log, "id"), "id", "left").select(
        "id",
        wall_clock("updated_at").alias("deleted_at"),
        "page_seq",
        "page_pos",
        "versions",
    )


def assignee_names(user_log: DataFrame) -> DataFrame:
    """Current name of every user id, exactly as stored."""
    return latest_users(user_log).select("id", "name")


def tickets_with_metrics(live: DataFrame, metrics: DataFrame) -> DataFrame:
    """Left join of live tickets with their newest metric set, one to one on the ticket id.

    Metric columns are renamed where they clash: ``id`` becomes
    ``metric_set_id``, ``created_at`` and ``updated_at`` get a ``metric_``
    prefix. Metric sets of deleted or unknown tickets drop out.
    """
    m = metrics.drop(*ARRIVAL).select(
        F.col("ticket_id").alias("__metric_ticket_id"),
        F.col("id").alias("metric_set_id"),
        F.col("created_at").alias("metric_created_at"),
        F.col("updated_at").alias("metric_updated_at"),
        *SNAPSHOT_METRIC_COLUMNS,
    )
    joined = live.join(m, live["id"] == m["__metric_ticket_id"], "left").drop("__metric_ticket_id")
    return joined.withColumnRenamed("id", "ticket_id")


def assignee_ids(ticket_log: DataFrame) -> DataFrame:
    """Distinct non-NULL assignee ids of a ticket log (pre-aggregated per task)."""
    return ticket_log.select(F.col("assignee_id").alias("id")).where(F.col("id").isNotNull()).distinct()


def assignee_lookup(user_log: DataFrame, ticket_log: DataFrame, latest: bool = False) -> DataFrame:
    """Current names of the users that appear as an assignee on any ticket version.

    Assignees are staff, so this lookup stays small however many customers the
    user log holds. With ``latest`` the user log already holds one newest row
    per id.
    """
    names = user_log.select("id", "name") if latest else assignee_names(user_log)
    return names.join(assignee_ids(ticket_log), "id", "left_semi")


def with_assignee_name(
    tickets: DataFrame, names: DataFrame, broadcast_rows: int = BROADCAST_ROWS, bound: DataFrame | None = None
) -> DataFrame:
    """Left join, many to one, of tickets with their assignee's current name.

    Adds ``assignee_user_id`` (the matched user id, else NULL) and ``name``.
    NULL assignee ids match nothing. The lookup is broadcast when it is proven
    small: by counting ``bound`` (a frame with at least as many rows as the
    lookup, such as the distinct assignee ids), or the lookup itself, which then is
    best a saved table. Above the bound both sides are shuffled and adaptive
    execution splits skewed keys.
    """
    lookup = names.select(F.col("id").alias("assignee_user_id"), "name")
    if fits(lookup if bound is None else bound, broadcast_rows):
        lookup = F.broadcast(lookup)
        return tickets.join(lookup, tickets["assignee_id"] == lookup["assignee_user_id"], "left")
    # Shuffled join: unassigned tickets match nothing, so they bypass the join
    # instead of all hashing to one reducer; hot assignees are left to adaptive
    # execution, which splits skewed partitions of the ticket side.
    assigned = tickets.where(F.col("assignee_id").isNotNull())
    joined = assigned.join(lookup, assigned["assignee_id"] == lookup["assignee_user_id"], "left")
    unassigned = tickets.where(F.col("assignee_id").isNull()).withColumns(
        {"assignee_user_id": F.lit(None).cast("long"), "name": F.lit(None).cast("string")}
    )
    return joined.unionByName(unassigned)


SNAPSHOT_COLUMNS = (
    ("ticket_id", "updated_at")
    + SNAPSHOT_TICKET_COLUMNS
    + ("metric_set_id", "metric_created_at", "metric_updated_at")
    + SNAPSHOT_METRIC_COLUMNS
    + ("assignee_user_id", "name")
)


def build_snapshot(
    ticket_log: DataFrame,
    metric_log: DataFrame,
    user_log: DataFrame,
    broadcast_rows: int = BROADCAST_ROWS,
) -> DataFrame:
    """Current state of every live ticket with its newest metric set and assignee name.

    ``updated_at`` and ``metric_updated_at`` become TIMESTAMP_NTZ (the text's
    digits); other times stay text.
    """
    live = live_tickets(ticket_log).drop(*ARRIVAL)
    with_metrics = tickets_with_metrics(live, latest_metric_sets(metric_log))
    named = with_assignee_name(
        with_metrics, saved(assignee_lookup(user_log, ticket_log), "assignee_names"), broadcast_rows
    )
    return _snapshot_columns(named)


def build_snapshot_from_latest(
    tickets: DataFrame, metrics: DataFrame, users: DataFrame, broadcast_rows: int = BROADCAST_ROWS
) -> DataFrame:
    """The snapshot from logs already reduced to their newest version per key.

    ``tickets`` may still hold deletion markers; they are dropped here.
    """
    live = tickets.where(not_deleted()).drop(*FREE_TEXT, *ARRIVAL)
    with_metrics = tickets_with_metrics(live, metrics)
    named = with_assignee_name(
        with_metrics, assignee_lookup(users, tickets, latest=True), broadcast_rows, bound=assignee_ids(tickets)
    )
    return _snapshot_columns(named)


def _snapshot_columns(named: DataFrame) -> DataFrame:
    return named.select(
        *[
            wall_clock(c).alias(c) if c in ("updated_at", "metric_updated_at") else F.col(c)
            for c in SNAPSHOT_COLUMNS
        ]
    )


def order_snapshot(snapshot: DataFrame) -> DataFrame:
    """The snapshot in ascending ``updated_at`` order, NULL last, ties by ticket id.

    A global sort: only worth paying for when a saved copy must be read in
    that order, such as a CSV handed to people.
    """
    return snapshot.orderBy(F.col("updated_at").asc_nulls_last(), F.col("ticket_id"))
