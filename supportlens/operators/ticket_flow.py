"""How tickets moved through statuses and between assignees, from their version log.

Rows of a ticket are compared with their neighbours in time. Doing that with one
window per ticket would sort a ticket with a third of all versions in one task.
So each (ticket, hour) is compared on its own, and what its first row needs to
know of the hours before comes from one summary row per (ticket, hour). Rows and
summaries come from the same narrow table, which is saved for both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supportlens.config import ReportSettings
from supportlens.functions.measures import is_completed, percentage
from supportlens.functions.timestamps import utc_time, wall_clock
from supportlens.operators.latest import ARRIVAL, latest_per_key
from supportlens.operators.snapshot import assignee_names, live_tickets
from supportlens.session import saved

# Microseconds in an hour.
_HOUR = 3_600_000_000
# A customer who writes again within so many days after a solution follows it up.
FOLLOW_UP_DAYS = 7


def timed_versions(ticket_log: DataFrame, *columns: str) -> DataFrame:
    """id, at (updated_at read as UTC) and ``columns`` of live tickets' versions.

    Of versions with the same time only the latest arrival counts.
    """
    live = live_tickets(ticket_log).select("id")
    versions = ticket_log.select("id", "updated_at", *ARRIVAL, *columns).withColumn("at", utc_time("updated_at"))
    versions = versions.where(F.col("at").isNotNull()).join(live, "id", "left_semi")
    return latest_per_key(versions, ["id", "at"]).select("id", "at", *columns)


def with_neighbour(rows: DataFrame, name: str, ahead: bool = False) -> DataFrame:
    """Each row with the same ticket's row before it in time (or ``ahead``: after it) as the struct ``name``.

    It is NULL where there is none. ``at`` has to be unique within a ticket.
    """
    rows = saved(rows, "ticket_flow")
    row = F.struct(*rows.columns)
    shift, nearest = (F.lead, F.min_by) if ahead else (F.lag, F.max_by)
    blocked = rows.withColumn("__hour", F.date_trunc("hour", "at"))
    compared = blocked.withColumn("__near", shift(row).over(Window.partitionBy("id", "__hour").orderBy("at")))
    hours = blocked.groupBy("id", "__hour").agg(nearest(row, "at").alias("__edge"))
    across = shift("__edge").over(Window.partitionBy("id").orderBy("__hour"))
    joined = compared.join(hours.select("id", "__hour", across.alias("__far")), ["id", "__hour"])
    return joined.select(*rows.columns, F.coalesce("__near", "__far").alias(name))


def run_starts(versions: DataFrame, column: str) -> DataFrame:
    """The first version of every run of neighbours with equal values in ``column`` (NULL equals NULL)."""
    before = F.col("before")
    starts = before.isNull() | ~before[column].eqNullSafe(F.col(column))
    return with_neighbour(versions, "before").where(starts).drop("before")


def _microseconds(start: str, end: str) -> Column:
    return F.timestamp_diff("MICROSECOND", F.col(start), F.col(end))


def status_history(ticket_log: DataFrame) -> DataFrame:
    """One row per spell of a live ticket in one status, with its hours; the last spell is still open."""
    spells = with_neighbour(run_starts(timed_versions(ticket_log, "status"), "status"), "next", ahead=True)
    return spells.select(
        F.col("id").alias("ticket_id"),
        "status",
        F.col("at").alias("started_at"),
        F.col("next.at").alias("ended_at"),
        (_microseconds("at", "next.at") / _HOUR).alias("hours"),
    )


def handoffs(ticket_log: DataFrame, user_log: DataFrame) -> DataFrame:
    """Who passed live tickets to whom, how often, and how long the giver had held them.

    Versions without an assignee are passed over, so a ticket given back to the same
    person was not handed off. Namesakes stay apart.
    """
    assigned = timed_versions(ticket_log, "assignee_id").where(F.col("assignee_id").isNotNull())
    taken = with_neighbour(run_starts(assigned, "assignee_id"), "giver").where(F.col("giver").isNotNull())
    sides = [F.col("giver.assignee_id").alias("from_assignee_id"), F.col("assignee_id").alias("to_assignee_id")]
    per_ticket = taken.groupBy(*sides, "id").agg(
        F.count(F.lit(1)).alias("handoffs"), F.sum(_microseconds("giver.at", "at")).alias("held")
    )
    pairs = per_ticket.groupBy("from_assignee_id", "to_assignee_id").agg(
        F.sum("handoffs").alias("handoffs"),
        F.count(F.lit(1)).alias("tickets"),
        (F.sum("held") / F.sum("handoffs") / _HOUR).alias("avg_hours_held"),
    )
    names = assignee_names(user_log)
    for side in ("from", "to"):
        own = names.select(F.col("id").alias(f"{side}_assignee_id"), F.col("name").alias(f"{side}_name"))
        pairs = pairs.join(own, f"{side}_assignee_id", "left")
    return pairs.select("from_assignee_id", "to_assignee_id", "from_name", "to_name", "handoffs", "tickets", "avg_hours_held")


def _contacts_ahead(tickets: DataFrame, days: int) -> DataFrame:
    """Per requester and day the tickets that decide whether a ticket solved that day was followed up.

    Of each day the first two and the last two suffice: whichever part of the day
    lies in a ticket's ``days`` holds one of them if it holds any ticket, and there
    are two in case one is the solved ticket itself. So a row never holds more
    than 4 * (days + 1) tickets, however many a requester writes.
    """
    written = tickets.select("requester_id", "ticket_id", wall_clock("created_at").alias("at"))
    written = written.where(F.col("requester_id").isNotNull() & F.col("at").isNotNull()).withColumn("day", F.to_date("at"))

    def ends(*order: Column) -> DataFrame:
        place = F.row_number().over(Window.partitionBy("requester_id", "day").orderBy(*order))
        return written.withColumn("place", place).where(F.col("place") <= 2).drop("place")

    few = ends(F.col("at"), F.col("ticket_id")).union(ends(F.col("at").desc(), F.col("ticket_id").desc()))
    seen_from = F.explode(F.transform(F.sequence(F.lit(0), F.lit(days)), lambda n: F.date_sub("day", n)))
    ahead = few.select("requester_id", "ticket_id", "at", seen_from.alias("day"))
    return ahead.groupBy("requester_id", "day").agg(F.collect_set(F.struct("ticket_id", "at")).alias("contacts"))


def repeat_contacts(snapshot: DataFrame, settings: ReportSettings, days: int = FOLLOW_UP_DAYS) -> DataFrame:
    """Per agent name, how many solved tickets their requesters followed up with another ticket within ``days``.

    Solved tickets without a name, requester or time of solution do not count. The
    new ticket may have any status and assignee, and may follow up several others.
    """
    tickets = saved(snapshot.select("ticket_id", "requester_id", "created_at", "status", "name", "solved_at"), "repeat_contacts")
    solved = tickets.where(is_completed(settings)).select("ticket_id", "requester_id", "name", wall_clock("solved_at").alias("solved"))
    solved = solved.dropna().withColumn("day", F.to_date("solved"))
    until = F.col("solved") + F.expr(f"INTERVAL {days} DAYS")
    follows = F.exists("contacts", lambda c: (c["ticket_id"] != F.col("ticket_id")) & (c["at"] > F.col("solved")) & (c["at"] <= until))
    judged = solved.join(_contacts_ahead(tickets, days), ["requester_id", "day"], "left")
    found = judged.groupBy("name").agg(
        F.count(F.lit(1)).alias("solved_tickets"), F.count_if(F.coalesce(follows, F.lit(False))).alias("followed_up_tickets")
    )
    return found.withColumn("repeat_percentage", percentage(F.col("followed_up_tickets"), F.col("solved_tickets")))
