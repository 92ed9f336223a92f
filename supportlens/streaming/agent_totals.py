"""The agent table of one report window, kept current by the tickets that each batch changes.

Every measure of the table comes from sums and counts, so they are stored per
assignee. A batch looks up the tickets that its records name, as they were before
and after it, and adds the difference of what they contribute. Tickets lie in
folders of neighbouring ids, so old ones are not read while only recent ones change. A
new name of an assignee changes no total: names are joined to the totals at the end.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from supportlens.config import ReportSettings
from supportlens.functions import measures as M
from supportlens.operators.kpis import AGENT_COLUMNS
from supportlens.operators.latest import ARRIVAL
from supportlens.operators.scope import derive_facts, in_window, with_solved_ts
from supportlens.operators.snapshot import not_deleted, tickets_with_metrics
from supportlens.sources.pages import page_records, stream_export_pages
from supportlens.streaming.state import SEED_VERSION, KeyedState

#: Ticket ids that share a folder.
FOLDER_IDS = 100_000
_TICKET_COLUMNS = ("id", "updated_at", "status", "assignee_id", "satisfaction_rating", "custom_fields", *ARRIVAL)


def _totals(settings: ReportSettings) -> dict[str, Column]:
    """What completed facts add up to; every measure of the agent table follows from it."""
    tier = F.col(M.TIER)
    totals = {
        "solved_tickets": M.count_rows(),
        "enterprise_tickets": M.count_where(tier == settings.enterprise_tier),
        "teams_tickets": M.count_where(tier == settings.teams_tier),
        "good_ratings": M.good_ratings(settings),
        "bad_ratings": M.bad_ratings(settings),
        "offered_ratings": M.offered_ratings(settings),
        "one_touch": M.count_where(F.col(M.REPLIES) == 1),
    }
    for name, minutes in M.MEAN_HOUR_MEASURES:
        totals[f"{name}_sum"], totals[f"{name}_count"] = F.coalesce(F.sum(minutes), F.lit(0)), F.count(minutes)
    return totals


def contributions(tickets: DataFrame, metrics: DataFrame, settings: ReportSettings, start: Column, end: Column) -> DataFrame:
    """Totals per assignee over the tickets completed inside the window, from newest versions."""
    joined = tickets_with_metrics(tickets.where(not_deleted()), metrics).withColumn("name", F.lit(None).cast("string"))
    done = with_solved_ts(joined, settings).where(F.col("done") & in_window(F.col("solved_ts"), start, end))
    return derive_facts(done, settings).groupBy("assignee_id").agg(*[c.alias(n) for n, c in _totals(settings).items()])


def _added(tables: list[DataFrame], settings: ReportSettings) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in _totals(settings)]
    return reduce(DataFrame.unionByName, tables).groupBy("assignee_id").agg(*sums).where("solved_tickets != 0")


def agent_table(totals: DataFrame, users: DataFrame, settings: ReportSettings) -> DataFrame:
    """The agent table from totals per assignee and the current names; namesakes merge."""
    names = users.select(F.col("id").alias("assignee_id"), "name").where(F.col("name").isNotNull())
    named = totals.join(names, "assignee_id").groupBy("name").agg(*[F.sum(c).alias(c) for c in _totals(settings)])
    rated = F.col("good_ratings") + F.col("bad_ratings")
    hours = {
        name: F.try_divide(F.col(f"{name}_sum"), F.col(f"{name}_count")) / F.lit(60.0) for name, _ in M.MEAN_HOUR_MEASURES
    }
    return named.withColumns(
        {
            "satisfaction_percentage": M.percentage(F.col("good_ratings"), rated),
            "percentage_tickets_rated": M.percentage(rated, rated + F.col("offered_ratings")),
            "one_touch_percentage": M.percentage(F.col("one_touch"), F.col("solved_tickets")),
            **hours,
        }
    ).select(*AGENT_COLUMNS)


def refresh_agent_table(
    spark: SparkSession,
    logs: tuple[DataFrame, DataFrame, DataFrame],
    pages_path: str,
    work_dir: str,
    settings: ReportSettings,
    window: tuple[Column, Column],
    pages_per_batch: int = 1000,
    after_batch: Callable[[int, DataFrame], None] | None = None,
) -> DataFrame:
    """Brings the agent table of ``window`` up to date with every page landed under ``pages_path``.

    The first run starts from ``logs`` (tickets, metric sets, users), later ones resume
    under ``work_dir``. The table is rewritten after each batch, and ``after_batch(batch_id,
    table)`` runs, if given. A batch that runs again starts from the state before it.
    """
    start, end = window
    keys = {"tickets": "id", "metrics": "ticket_id"}

    def foldered(records: DataFrame, name: str) -> DataFrame:
        return records.withColumn("folder", F.floor(F.col(keys[name]) / FOLDER_IDS))

    first = {"tickets": foldered(logs[0].select(*_TICKET_COLUMNS), "tickets"), "metrics": foldered(logs[1], "metrics")}
    newest = {
        name: KeyedState(spark, f"{work_dir}/{name}", {name: ["folder", keys[name]]}, "folder", log.schema)
        for name, log in first.items()
    }
    users = KeyedState(spark, f"{work_dir}/users", {"users": "id"})
    totals = KeyedState(spark, f"{work_dir}/totals", {"totals": "assignee_id"})
    tables = KeyedState(spark, f"{work_dir}/table", {"agents": "name"})

    def rewrite(version: int, parts: list[DataFrame]) -> None:
        """Saves the sum of ``parts`` as the totals of a version, and the agent table from them."""
        totals.write(version, {"totals": _added(parts, settings)})
        tables.write(version, {"agents": agent_table(totals.read(version)["totals"], users.read(version)["users"], settings)})

    for name, log in first.items():
        newest[name].seed({name: log})
    users.seed({"users": logs[2]})
    if tables.committed() is None:
        held = [newest[name].read(SEED_VERSION)[name].drop("folder") for name in keys]
        rewrite(SEED_VERSION, [contributions(*held, settings, start, end)])

    def update(batch: DataFrame, batch_id: int) -> None:
        paged_tickets, paged_metrics, paged_users = page_records(batch)
        records = {"tickets": foldered(paged_tickets.select(*_TICKET_COLUMNS), "tickets"), "metrics": foldered(paged_metrics, "metrics")}
        changed = reduce(DataFrame.union, [rows.select("folder", keys[name]) for name, rows in records.items()])
        changed = changed.toDF("folder", "changed_id").distinct().persist()
        try:
            folders = [r.folder for r in changed.select("folder").distinct().collect()]

            def of_changed(version: int) -> DataFrame:
                """What the changed tickets contribute in a version of the state."""
                found = []
                for name, key in keys.items():
                    rows = newest[name].read(version)[name].where(F.col("folder").isin(folders))
                    found.append(rows.join(changed, F.col(key) == F.col("changed_id"), "left_semi").drop("folder"))
                return contributions(*found, settings, start, end)

            before = newest["tickets"].committed(before=batch_id)
            for name, rows in records.items():
                newest[name].merge(batch_id, {name: rows})
            users.merge(batch_id, {"users": paged_users})
            was = of_changed(before)
            gone = was.select("assignee_id", *[(-F.col(c)).alias(c) for c in was.columns[1:]])
            rewrite(batch_id, [totals.read(before)["totals"], gone, of_changed(batch_id)])
        finally:
            changed.unpersist()
        if after_batch is not None:
            after_batch(batch_id, tables.read(batch_id)["agents"])

    query = (
        stream_export_pages(spark, pages_path, "parquet", pages_per_batch)
        .writeStream.foreachBatch(update)
        .option("checkpointLocation", f"{work_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return tables.current()["agents"]
