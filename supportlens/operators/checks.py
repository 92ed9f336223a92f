"""Consistency checks that guard publishing of the weekly tables.

Each check is a global aggregate, so verifying the tables costs one pass per
input and only a boolean per check reaches the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def _check(name: str, holds: DataFrame) -> DataFrame:
    return holds.select(F.lit(name).alias("check"), F.coalesce(F.col("ok"), F.lit(True)).alias("passed"))


def consistency_checks(snapshot: DataFrame, facts: DataFrame, agent: DataFrame, team: DataFrame) -> DataFrame:
    """One row per check with whether it holds on these tables."""
    once = snapshot.groupBy("ticket_id").agg(F.count(F.lit(1)).alias("n")).agg((F.max("n") <= 1).alias("ok"))
    known = facts.join(snapshot.select("ticket_id"), "ticket_id", "left_anti").agg(
        (F.count(F.lit(1)) == 0).alias("ok")
    )
    backlog = team.agg(
        F.bool_and(F.col("backlog_tickets") == F.col("open_tickets") + F.col("pending_tickets")).alias("ok")
    )
    # Team solved minus agent solved minus completed unnamed facts must be zero.
    balance = (
        team.select(F.col("solved_tickets").alias("v"))
        .unionByName(agent.select((-F.col("solved_tickets")).alias("v")))
        .unionByName(facts.where(F.col("done") & F.col("name").isNull()).select(F.lit(-1).cast("long").alias("v")))
    )
    solved = balance.agg((F.coalesce(F.sum("v"), F.lit(0)) == 0).alias("ok"))
    pct = ("satisfaction_percentage", "percentage_tickets_rated", "one_touch_percentage")
    rates = agent.select(*pct).unionByName(team.select(*pct))
    within = [F.coalesce((F.col(c) >= 0) & (F.col(c) <= 100), F.lit(True)) for c in pct]
    ranges = rates.agg(F.bool_and(reduce(lambda x, y: x & y, within)).alias("ok"))
    checks = [
        _check("snapshot_one_row_per_ticket", once),
        _check("facts_in_snapshot", known),
        _check("backlog_is_open_plus_pending", backlog),
        _check("team_solved_matches_agents", solved),
        _check("percentages_in_range", ranges),
    ]
    return reduce(DataFrame.unionByName, checks)


def require_consistent(checks: DataFrame) -> None:
    """Raises, naming the failed checks, unless every check passed."""
    failed = [r.check for r in checks.where(~F.col("passed")).collect()]
    if failed:
        raise ValueError(f"weekly tables failed consistency checks: {', '.join(failed)}")

