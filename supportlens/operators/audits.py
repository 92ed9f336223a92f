"""Data-quality audits of the landed version logs.

The export is messy: versions arrive late or twice, pages are re-sent, metric
sets name unknown tickets, assignees match no user, names collide and custom
fields come in several shapes. These audits make each of those visible so a
team can see what the snapshot rules are absorbing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supportlens.functions.fields import custom_field_shape, custom_field_value
from supportlens.functions.timestamps import utc_time, wall_clock
from supportlens.operators.latest import ARRIVAL, distinct_arrivals
from supportlens.operators.snapshot import latest_metric_sets, latest_users


def version_counts(ticket_log: DataFrame) -> DataFrame:
    """Per ticket: distinct arrivals, distinct version times and the span they cover."""
    arrivals = ticket_log.select("id", *ARRIVAL, "updated_at").dropDuplicates(["id", *ARRIVAL])
    return arrivals.groupBy("id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_distinct("updated_at").alias("distinct_times"),
        F.min(wall_clock("updated_at")).alias("first_updated_at"),
        F.max(wall_clock("updated_at")).alias("last_updated_at"),
    )


# Pages per block in the late-arrival scan; bounds every per-ticket sort.
PAGES_PER_BLOCK = 1024


def late_arrivals(ticket_log: DataFrame) -> DataFrame:
    """Arrivals older than a version of the same ticket that had already arrived.

    The running maximum over arrival order is computed in three levels so that
    a ticket with very many versions never has to be sorted in one task: each
    (ticket, page) is scanned on its own, each (ticket, block of pages) scans
    one summary row per page, and each ticket scans one summary row per block.
    """
    arrivals = ticket_log.select("id", *ARRIVAL, utc_time("updated_at").alias("t")).dropDuplicates(
        ["id", *ARRIVAL]
    )
    earlier = Window.unboundedPreceding, -1
    in_page = Window.partitionBy("id", "page_seq").orderBy("page_pos").rowsBetween(*earlier)
    scanned = arrivals.withColumn("seen_in_page", F.max("t").over(in_page))

    block = F.floor(F.col("page_seq") / PAGES_PER_BLOCK).alias("block")
    pages = arrivals.groupBy("id", "page_seq").agg(F.max("t").alias("page_max")).withColumn("block", block)
    in_block = Window.partitionBy("id", "block").orderBy("page_seq").rowsBetween(*earlier)
    pages = pages.withColumn("seen_in_block", F.max("page_max").over(in_block))

    blocks = pages.groupBy("id", "block").agg(F.max("page_max").alias("block_max"))
    prior = Window.partitionBy("id").orderBy("block").rowsBetween(*earlier)
    blocks = blocks.select("id", "block", F.max("block_max").over(prior).alias("seen_before_block"))

    summaries = pages.join(blocks, ["id", "block"]).select("id", "page_seq", "seen_in_block", "seen_before_block")
    joined = scanned.join(summaries, ["id", "page_seq"])
    newer_seen = F.greatest("seen_in_page", "seen_in_block", "seen_before_block")
    return joined.select(
        "id", "page_seq", "page_pos", F.col("t").alias("updated_at"), newer_seen.alias("newer_seen")
    ).where(F.col("updated_at") < F.col("newer_seen"))


def repeated_rows(log: DataFrame, label: str) -> DataFrame:
    """Arrivals landed more than once in one log, with how many copies."""
    return (
        log.groupBy(*ARRIVAL)
        .agg(F.min(log.columns[0]).alias("id"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select(F.lit(label).alias("log"), *ARRIVAL, "id", "copies")
    )


def resent_versions(ticket_log: DataFrame) -> DataFrame:
    """Ticket versions sent on two or more pages: equal in every column but the arrival.

    Rows carry free text of up to tens of kilobytes, so grouping every row by
    its content would shuffle all of it. A 64-bit fingerprint of the content
    finds the candidates first, shuffling only (fingerprint, page); equal
    contents always share a fingerprint, so no group is missed. The exact
    grouping by content then runs on the candidate rows alone, where a
    fingerprint collision between different contents falls apart again.
    """
    content = [c for c in ticket_log.columns if c not in ARRIVAL]
    keyed = ticket_log.withColumn("__fp", F.xxhash64(*content))
    candidates = (
        keyed.groupBy("__fp").agg(F.count_distinct("page_seq").alias("__pages")).where(F.col("__pages") >= 2).select("__fp")
    )
    rows = keyed.join(candidates, "__fp", "left_semi")
    return (
        rows.groupBy("__fp", *content)
        .agg(F.count_distinct("page_seq").alias("pages"), F.min("page_seq").alias("first_page_seq"))
        .where(F.col("pages") >= 2)
        .select("id", "updated_at", "pages", "first_page_seq")
    )


def orphan_metric_sets(ticket_log: DataFrame, metric_log: DataFrame) -> DataFrame:
    """Metric sets whose ticket id never appears in the ticket log."""
    ticket_ids = ticket_log.select(F.col("id").alias("ticket_id")).distinct()
    newest = latest_metric_sets(metric_log).select("ticket_id", F.col("id").alias("metric_set_id"))
    orphans = newest.join(ticket_ids, "ticket_id", "left_anti")
    return orphans.join(distinct_arrivals(metric_log, "ticket_id"), "ticket_id")


def unknown_assignees(live: DataFrame, user_log: DataFrame) -> DataFrame:
    """Assignee ids on live tickets that match no user id at all, with their ticket counts.

    Tickets are counted per assignee first, so only one row per assignee
    meets the user ids.
    """
    per_assignee = (
        live.where(F.col("assignee_id").isNotNull()).groupBy("assignee_id").agg(F.count(F.lit(1)).alias("tickets"))
    )
    user_ids = user_log.select(F.col("id").alias("assignee_id")).distinct()
    return per_assignee.join(user_ids, "assignee_id", "left_anti")


def custom_field_shapes(live: DataFrame, tier_field_id: int) -> DataFrame:
    """Shapes of the custom field text on live tickets, and how often a tier is found."""
    shaped = live.select(
        custom_field_shape("custom_fields").alias("shape"),
        custom_field_value("custom_fields", tier_field_id).isNotNull().alias("has_tier"),
    )
    return shaped.groupBy("shape").agg(
        F.count(F.lit(1)).alias("tickets"), F.count_if("has_tier").alias("with_tier")
    )


def namesake_agents(user_log: DataFrame) -> DataFrame:
    """Current names held by two or more user ids, with those ids in ascending order."""
    names = latest_users(user_log).where(F.col("name").isNotNull())
    shared = names.groupBy("name").agg(F.min("id").alias("a"), F.max("id").alias("b")).where("a < b")
    return (
        names.join(shared, "name", "left_semi")
        .groupBy("name")
        .agg(F.count(F.lit(1)).alias("users"), F.sort_array(F.collect_list("id")).alias("ids"))
        .where(F.col("users") >= 2)
    )


def name_changes(user_log: DataFrame) -> DataFrame:
    """Every change of a user's name between consecutive versions.

    Versions with a time are ordered by time, then arrival; a NULL name differs
    from any text. The ordering runs in two levels so no user's whole history
    is sorted in one task: versions are compared within each (user, day), and
    the first version of a day with the last version of the user's previous
    day, found from one summary row per (user, day).
    """
    versions = user_log.select(
        "id", *ARRIVAL, "name", "updated_at", utc_time("updated_at").alias("t")
    ).where(F.col("t").isNotNull()).withColumn("day", F.to_date("t"))
    in_day = Window.partitionBy("id", "day").orderBy("t", "page_seq", "page_pos")
    scanned = versions.withColumns(
        {"prev_in_day": F.lag("name").over(in_day), "first_in_day": F.row_number().over(in_day) == 1}
    )
    days = versions.groupBy("id", "day").agg(F.max(F.struct("t", "page_seq", "page_pos", "name")).alias("last"))
    by_day = Window.partitionBy("id").orderBy("day")
    days = days.select(
        "id",
        "day",
        F.lag(F.col("last.name")).over(by_day).alias("prev_day_name"),
        F.lag("day").over(by_day).isNotNull().alias("has_prev_day"),
    )
    joined = scanned.join(days, ["id", "day"])
    old_name = F.when(F.col("first_in_day"), F.col("prev_day_name")).otherwise(F.col("prev_in_day"))
    has_prev = ~F.col("first_in_day") | F.col("has_prev_day")
    return joined.where(has_prev & ~old_name.eqNullSafe(F.col("name"))).select(
        "id",
        wall_clock("updated_at").alias("changed_at"),
        old_name.alias("old_name"),
        F.col("name").alias("new_name"),
    )
