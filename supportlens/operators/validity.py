"""What was known at past instants: versions as spans in which they were a key's newest.

Reports over many past instants must not rebuild the snapshot for each. Every
version is placed at the first instant at or after its time; of those placed at
one instant only the newest matters, and it holds until the key's next one. A key
has at most one span per instant, however many versions it has, and Spark drops
the others before the shuffle. Histories are joined where their spans hold at the
same instant, and what is counted at every instant is a running sum of the
changes at the ends of spans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supportlens.config import ReportSettings
from supportlens.functions.measures import is_completed
from supportlens.functions.timestamps import utc_time
from supportlens.operators.joins import broadcast_if_small
from supportlens.operators.latest import latest_per_key
from supportlens.session import saved

# Bound on the days between instants that are broadcast to the versions.
INSTANT_DAYS_BROADCAST_ROWS = 100_000


def instant_days(instants: DataFrame) -> DataFrame:
    """One row per instant and day since the one before it, from the only column of ``instants``."""
    distinct = instants.toDF("instant").where(F.col("instant").isNotNull()).distinct()
    # The list of instants is small, so one task orders it.
    ordered = distinct.withColumn("previous", F.lag("instant").over(Window.orderBy("instant")))
    first = F.to_date(F.coalesce("previous", "instant"))
    days = ordered.withColumn("__day", F.explode(F.sequence(first, F.to_date("instant"))))
    # Every history joins this list, so it is saved instead of being worked out each time.
    return broadcast_if_small(saved(days.coalesce(1), "instants"), INSTANT_DAYS_BROADCAST_ROWS)


def newest_spans(versions: DataFrame, key: str, days: DataFrame) -> DataFrame:
    """Each key's newest version at every instant: whole rows with ``since`` and ``until``.

    A version dated at or before an instant counts for it. ``since`` is the first
    instant a row holds for, ``until`` the first it no longer does (NULL: none).
    Versions without a time, or after the last instant, are left out.
    """
    first, last = days.select(F.min("instant")).scalar(), days.select(F.max("instant")).scalar()
    timed = versions.withColumn("__t", utc_time("updated_at")).where(F.col("__t") <= last)
    timed = timed.withColumn("__at", F.greatest("__t", first)).withColumn("__day", F.to_date("__at"))
    inside = (F.col("__at") <= F.col("instant")) & (F.col("previous").isNull() | (F.col("__at") > F.col("previous")))
    placed = timed.join(days, "__day").where(inside).drop("__t", "__at", "__day", "previous")
    newest = latest_per_key(placed, [key, "instant"]).withColumnRenamed("instant", "since")
    return newest.withColumn("until", F.lead("since").over(Window.partitionBy(key).orderBy("since")))


def holds_at(instant: Column | str, since: str = "since", until: str = "until") -> Column:
    """Whether a span holds at an instant of the list."""
    at = F.col(instant) if isinstance(instant, str) else instant
    return (F.col(since) <= at) & (F.col(until).isNull() | (at < F.col(until)))


def names_over_time(user_log: DataFrame, ids: DataFrame, days: DataFrame) -> DataFrame:
    """Spans of the names of some users: name_user_id, name, name_since, name_until."""
    spans = newest_spans(user_log.join(ids, "id", "left_semi"), "id", days)
    return spans.select(
        F.col("id").alias("name_user_id"), "name", F.col("since").alias("name_since"), F.col("until").alias("name_until")
    )


def open_work_by_group(
    tickets: DataFrame, user_log: DataFrame | None, days: DataFrame, settings: ReportSettings
) -> DataFrame:
    """Work that was not completed at every instant, per assignee group: tickets, open_tickets and pending_tickets.

    ``tickets`` are spans with status and assignee_id. A ticket is the bot's while its
    assignee has exactly the bot's name, and the human team's at any other time. Every
    instant has a row for both groups; without ``user_log`` all tickets are the human team's.
    """
    status = F.col("status")
    live = ~is_completed(settings) & ~status.eqNullSafe(F.lit(settings.deleted_status))
    open_s, pending_s = settings.backlog_statuses
    counts = {
        "tickets": live.cast("long"),
        "open_tickets": F.coalesce(status == open_s, F.lit(False)).cast("long"),
        "pending_tickets": F.coalesce(status == pending_s, F.lit(False)).cast("long"),
    }
    spans = tickets.where(live).withColumns(counts).withColumn("assignee_group", F.lit(settings.human_group))
    columns = ["assignee_group", "since", "until", *counts]
    pieces = spans.select(*columns)
    groups = [settings.human_group]
    if user_log is not None:
        ever = broadcast_if_small(user_log.where(F.col("name") == settings.bot_name).select("id").distinct())
        bot = F.broadcast(names_over_time(user_log, ever, days).where(F.col("name") == settings.bot_name))
        held = spans.join(bot, F.col("assignee_id") == F.col("name_user_id"))
        held = held.withColumns({"since": F.greatest("since", "name_since"), "until": F.least("until", "name_until")})
        held = held.where(F.col("until").isNull() | (F.col("since") < F.col("until")))
        # What the bot held goes to its group, out of the human team's.
        pieces = pieces.unionByName(held.select(F.lit(settings.bot_name).alias("assignee_group"), *columns[1:]))
        pieces = pieces.unionByName(held.select(*columns[:3], *[(-F.col(c)).alias(c) for c in counts]))
        groups.append(settings.bot_name)
    ended = pieces.where(F.col("until").isNotNull())
    changes = pieces.select("assignee_group", F.col("since").alias("instant"), *counts).unionByName(
        ended.select("assignee_group", F.col("until").alias("instant"), *[(-F.col(c)).alias(c) for c in counts])
    )
    changes = changes.groupBy("assignee_group", "instant").agg(*[F.sum(c).alias(c) for c in counts])
    last_days = days.where(F.col("__day") == F.to_date("instant"))
    grid = last_days.select("instant").withColumn("assignee_group", F.explode(F.array(*map(F.lit, groups))))
    # One row per instant and group, so the running sums are cheap.
    so_far = Window.partitionBy("assignee_group").orderBy("instant").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return grid.join(changes, ["instant", "assignee_group"], "left").select(
        "instant", "assignee_group", *[F.sum(F.coalesce(c, F.lit(0))).over(so_far).alias(c) for c in counts]
    )


def with_group_over_time(tickets: DataFrame, user_log: DataFrame, days: DataFrame, settings: ReportSettings) -> DataFrame:
    """Ticket spans with their assignee group, cut where an assignee takes or loses the bot's name."""
    ever = broadcast_if_small(user_log.where(F.col("name") == settings.bot_name).select("id").distinct())
    names = names_over_time(user_log, ever, days)
    # Before a user's first name they have none.
    nameless = names.groupBy("name_user_id").agg(F.min("name_since").alias("name_until")).select(
        "name_user_id", F.lit(None).cast("string").alias("name"), days.select(F.min("instant")).scalar().alias("name_since"), "name_until"
    )
    names = F.broadcast(names.unionByName(nameless.where("name_since < name_until")))
    meets = (F.col("until").isNull() | (F.col("name_since") < F.col("until"))) & (
        F.col("name_until").isNull() | (F.col("since") < F.col("name_until"))
    )
    cut = tickets.join(names, (F.col("assignee_id") == F.col("name_user_id")) & meets, "left")
    group = F.when(F.col("name") == settings.bot_name, F.lit(settings.bot_name)).otherwise(F.lit(settings.human_group))
    bounds = {"since": F.greatest("since", "name_since"), "until": F.least("until", "name_until")}
    return cut.withColumns({"assignee_group": group, **bounds}).select(*tickets.columns, "assignee_group")
