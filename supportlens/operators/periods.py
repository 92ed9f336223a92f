"""Report periods: window bounds, labels, and KPIs over many periods at once.

Backfilling a KPI table for every week must not multiply the snapshot by the
number of weeks. A completed ticket belongs to the few periods whose window
holds its solve time, found with a bucketed range join: each period is
expanded into the days its window touches (a handful per period), tickets
are joined to those days by equality, and the exact bounds are checked after.
Tickets that are not completed are in every period's scope; they are
aggregated once per group and attached to each period through the group key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supportlens.config import PREVIOUS_CALENDAR_WEEK, TRAILING_WEEK, ReportSettings
from supportlens.functions import measures as M
from supportlens.functions.timestamps import date_label, period_title, previous_calendar_week, trailing_week, wall_clock
from supportlens.operators.joins import broadcast_if_small
from supportlens.operators.kpis import agent_report, completed
from supportlens.operators.latest import ARRIVAL
from supportlens.operators.scope import derive_facts
from supportlens.operators.snapshot import assignee_ids
from supportlens.operators.validity import holds_at, instant_days, names_over_time, newest_spans, open_work_by_group, with_group_over_time
from supportlens.session import saved

# Bound on the day buckets of a period list that is broadcast to the facts.
PERIOD_DAYS_BROADCAST_ROWS = 100_000


def period_bounds(periods: DataFrame) -> DataFrame:
    """Adds ``period_start`` and ``period_end`` by each row's window kind.

    Unknown window kinds get NULL bounds and match no ticket.
    """
    as_of = F.col("as_of")
    t_start, t_end = trailing_week(as_of)
    c_start, c_end = previous_calendar_week(as_of)
    kind = F.col("window")
    return periods.withColumns(
        {
            "period_start": F.when(kind == TRAILING_WEEK, t_start).when(kind == PREVIOUS_CALENDAR_WEEK, c_start),
            "period_end": F.when(kind == TRAILING_WEEK, t_end).when(kind == PREVIOUS_CALENDAR_WEEK, c_end),
        }
    )


def period_labels(periods: DataFrame) -> DataFrame:
    """Bounds, yyyy-MM-dd labels and the report title of every period."""
    bounded = period_bounds(periods)
    labelled = bounded.withColumns(
        {"start_label": date_label(F.col("period_start")), "end_label": date_label(F.col("period_end"))}
    )
    return labelled.select(
        "period_id",
        "window",
        "period_start",
        "period_end",
        "start_label",
        "end_label",
        period_title(F.col("start_label"), F.col("end_label")).alias("title"),
    )


def period_days(bounded: DataFrame) -> DataFrame:
    """One row per (period, day its window touches)."""
    days = F.sequence(F.to_date("period_start"), F.to_date("period_end"))
    return bounded.where(F.col("period_start").isNotNull()).select(
        "period_id", "as_of", "period_start", "period_end", F.explode(days).alias("__day")
    )


def within_periods(rows: DataFrame, ts: str, bounded: DataFrame) -> DataFrame:
    """Each row once per period whose [period_start, period_end] holds ``ts``."""
    days = broadcast_if_small(period_days(bounded), PERIOD_DAYS_BROADCAST_ROWS)
    keyed = rows.where(F.col(ts).isNotNull()).withColumn("__day", F.to_date(ts))
    joined = keyed.join(days, "__day")
    inside = (F.col(ts) >= F.col("period_start")) & (F.col(ts) <= F.col("period_end"))
    return joined.where(inside).drop("__day")


def completed_in_periods(facts: DataFrame, settings: ReportSettings, bounded: DataFrame) -> DataFrame:
    """Completed facts, once per period whose window holds their solve time."""
    return within_periods(completed(facts, settings), "solved_ts", bounded)


def team_report_by_period(facts: DataFrame, settings: ReportSettings, bounded: DataFrame) -> DataFrame:
    """The team table of every period, each over the current snapshot.

    ``facts`` are unscoped (every snapshot ticket with its derived values). A
    period's scope is its window's completed tickets plus all open work, so
    the backlog counts are the same in every period. ``facts`` is read twice
    (completed and open tickets), so it should come from a saved snapshot.
    """
    done_rows = completed_in_periods(facts, settings, bounded)
    done_agg = done_rows.groupBy("period_id", "assignee_group").agg(
        M.count_rows().alias("solved_tickets"), *M.quality_measures(settings)
    )
    status = F.col("status")
    open_s, pending_s = settings.backlog_statuses
    # At most one row per assignee group: the bot's and the human team's.
    backlog = (
        facts.where(~M.is_completed(settings))
        .groupBy("assignee_group")
        .agg(
            M.count_where(status.isin(*settings.backlog_statuses)).alias("backlog_tickets"),
            M.count_where(status == open_s).alias("open_tickets"),
            M.count_where(status == pending_s).alias("pending_tickets"),
        )
    )
    groups = F.array(F.lit(settings.bot_name), F.lit(settings.human_group))
    grid = bounded.select("period_id", "window", F.explode(groups).alias("assignee_group"))
    joined = grid.join(F.broadcast(backlog), "assignee_group", "left").join(
        done_agg, ["period_id", "assignee_group"], "left"
    )
    present = F.col("backlog_tickets").isNotNull() | F.col("solved_tickets").isNotNull()
    return joined.where(present).select(
        "period_id",
        "window",
        "assignee_group",
        F.coalesce("solved_tickets", F.lit(0)).alias("solved_tickets"),
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("backlog_tickets", "open_tickets", "pending_tickets")],
        *M.QUALITY_COLUMNS,
    )


def agent_report_by_period(facts: DataFrame, settings: ReportSettings, bounded: DataFrame) -> DataFrame:
    """The agent table of every period: completed, named facts solved inside its window."""
    rows = completed_in_periods(facts, settings, bounded).where(F.col("name").isNotNull())
    return rows.groupBy("period_id", "as_of", "name").agg(
        M.count_rows().alias("solved_tickets"), *M.quality_measures(settings)
    )


def backlog_at_period_ends(
    ticket_log: DataFrame, periods: DataFrame, settings: ReportSettings, user_log: DataFrame | None = None
) -> DataFrame:
    """Open and pending tickets as they stood at each period's ``as_of``, per assignee group.

    Without ``user_log`` there is one row per period, over all tickets.
    """
    days = instant_days(periods.select("as_of"))
    tickets = newest_spans(ticket_log.select("id", "status", "assignee_id", "updated_at", *ARRIVAL), "id", days)
    counts = open_work_by_group(tickets, user_log, days, settings)
    group = [] if user_log is None else ["assignee_group"]
    return periods.join(F.broadcast(counts), F.col("as_of") == F.col("instant")).select(
        "period_id", "as_of", *group, "open_tickets", "pending_tickets", (F.col("open_tickets") + F.col("pending_tickets")).alias("backlog_tickets")
    )


def reports_as_sent(
    ticket_log: DataFrame, metric_log: DataFrame, user_log: DataFrame, periods: DataFrame, settings: ReportSettings
) -> tuple[DataFrame, DataFrame]:
    """The agent and the team table of every period from what was known at its ``as_of``.

    ``periods`` have a window of their own each. Metric sets lead: a ticket solved inside
    a window meets its ticket version and its assignee's name of the period's
    instant, so the histories are read once and never multiplied by the periods.
    """
    bounded = period_bounds(periods)
    days = instant_days(bounded.select("as_of"))
    tickets = newest_spans(
        ticket_log.select("id", "status", "assignee_id", "satisfaction_rating", "custom_fields", "updated_at", *ARRIVAL), "id", days
    ).drop("updated_at", *ARRIVAL)
    metrics = newest_spans(metric_log, "ticket_id", days).withColumn("solved_ts", wall_clock("solved_at"))
    solved = within_periods(metrics, "solved_ts", bounded).where(holds_at("as_of"))
    solved = solved.drop("id", "since", "until", "created_at", "updated_at", *ARRIVAL)
    done = solved.join(tickets.where(M.is_completed(settings)), (F.col("ticket_id") == F.col("id")) & holds_at("as_of")).drop("id")

    staff = assignee_ids(ticket_log)
    names = broadcast_if_small(saved(names_over_time(user_log, staff, days), "assignee_names"))
    known = (F.col("assignee_id") == F.col("name_user_id")) & holds_at("as_of", "name_since", "name_until")
    facts = derive_facts(done.join(names, known, "left"), settings)

    agent = agent_report(facts, settings, ("period_id",))
    quality = facts.groupBy("period_id", "assignee_group").agg(M.count_rows().alias("solved_tickets"), *M.quality_measures(settings))
    work = open_work_by_group(tickets, user_log, days, settings)
    team = periods.join(F.broadcast(work), F.col("as_of") == F.col("instant")).join(quality, ["period_id", "assignee_group"], "left")
    team = team.where((F.col("tickets") > 0) | F.col("solved_tickets").isNotNull()).select(
        "period_id",
        "assignee_group",
        F.coalesce("solved_tickets", F.lit(0)).alias("solved_tickets"),
        (F.col("open_tickets") + F.col("pending_tickets")).alias("backlog_tickets"),
        "open_tickets",
        "pending_tickets",
        *M.QUALITY_COLUMNS,
    )
    return agent, team


def corrections(sent: DataFrame, now: DataFrame, periods: DataFrame) -> DataFrame:
    """Agents whose solved tickets or ratings of a period differ between two agent tables.

    An agent missing from one table counts as 0 there, so a renamed one can give two rows.
    """
    counts = ("solved_tickets", "good_ratings", "bad_ratings")
    columns = (*counts, "satisfaction_percentage")
    both = [
        table.select("period_id", "name", *[F.col(c).alias(f"{c}_{label}") for c in columns])
        for table, label in ((sent, "sent"), (now, "now"))
    ]
    figures = {f"{c}_{label}": F.coalesce(f"{c}_{label}", F.lit(0)) for c in counts for label in ("sent", "now")}
    joined = both[0].join(both[1], ["period_id", "name"], "full").withColumns(figures)
    changed = reduce(lambda x, y: x | y, [F.col(f"{c}_sent") != F.col(f"{c}_now") for c in counts])
    return (
        joined.where(changed)
        .join(F.broadcast(periods.select("period_id", "as_of")), "period_id")
        .select("period_id", "as_of", "name", *[f"{c}_{label}" for c in columns for label in ("sent", "now")])
    )


FLOWS = ("new_tickets", "moved_in", "returned_tickets", "solved_tickets", "moved_out", "other_out")


def backlog_movements(ticket_log: DataFrame, user_log: DataFrame, periods: DataFrame, settings: ReportSettings) -> DataFrame:
    """What changed each assignee group's backlog between the start and the end of every period.

    The backlogs themselves are counts at both instants. Only tickets that changed
    within a period are looked at one by one, as they were at its start and at its end.
    """
    bounded = saved(period_bounds(periods), "periods")
    days = instant_days(bounded.select(F.explode(F.array("period_start", "period_end"))))
    tickets = newest_spans(ticket_log.select("id", "status", "assignee_id", "updated_at", *ARRIVAL), "id", days)
    tickets = saved(tickets.select("id", "status", "assignee_id", "since", "until"), "ticket_spans")
    spans = saved(with_group_over_time(tickets, user_log, days, settings), "grouped_spans")

    changed = within_periods(spans.select("id", "since"), "since", bounded).where(F.col("since") > F.col("period_start"))
    changed = changed.select("id", "period_id", "period_start", "period_end").distinct()
    group = F.when(F.col("status").isin(*settings.backlog_statuses), F.col("assignee_group"))
    state = F.struct(group.alias("backlog"), M.is_completed(settings).alias("done"))
    at_start, at_end = holds_at("period_start"), holds_at("period_end")
    states = (
        changed.join(spans, "id").where(at_start | at_end).groupBy("id", "period_id")
        .agg(F.max(F.when(at_start, state)).alias("was"), F.max(F.when(at_end, state)).alias("now"))
        .where(~F.col("was.backlog").eqNullSafe(F.col("now.backlog")))
    )
    was, now = F.col("was.backlog"), F.col("now.backlog")
    came = F.when(F.col("was").isNull(), "new_tickets").when(was.isNotNull(), "moved_in").otherwise("returned_tickets")
    went = F.when(now.isNotNull(), "moved_out").when(F.col("now.done"), "solved_tickets").otherwise("other_out")
    moves = F.explode(F.array(F.struct(now.alias("assignee_group"), came.alias("flow")), F.struct(was.alias("assignee_group"), went.alias("flow"))))
    flows = states.select("period_id", moves.alias("move")).groupBy("period_id", F.col("move.assignee_group").alias("assignee_group")).agg(
        *[F.count_if(F.col("move.flow") == flow).alias(flow) for flow in FLOWS]
    )

    work = open_work_by_group(tickets, user_log, days, settings)
    backlog = saved(work.select("instant", "assignee_group", (F.col("open_tickets") + F.col("pending_tickets")).alias("backlog")), "backlogs")
    both = bounded.select("period_id", "as_of", "period_start", "period_end")
    for side in ("start", "end"):
        own = backlog.select(F.col("instant").alias(f"period_{side}"), F.col("assignee_group").alias(f"{side}_group"), F.col("backlog").alias(f"{side}_backlog"))
        both = both.join(F.broadcast(own), f"period_{side}")
    both = both.where(F.col("start_group") == F.col("end_group")).withColumnRenamed("end_group", "assignee_group")
    counts = [F.coalesce(flow, F.lit(0)).alias(flow) for flow in FLOWS]
    return both.join(flows, ["period_id", "assignee_group"], "left").select(
        "period_id", "as_of", "assignee_group", F.col("start_backlog").alias("opening_backlog"), *counts, F.col("end_backlog").alias("closing_backlog")
    )
