"""Change sets between two snapshots and their application as one merge.

Without a table format that supports MERGE, a stored snapshot is upserted by
writing its next version: unchanged rows of the old version plus the new
rows of every inserted or updated ticket, without the deleted ones. Applying
the same change set again yields the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = "ticket_id"


def snapshot_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row per ticket whose row differs between the two snapshots.

    ``insert`` when only in ``after``, ``delete`` when only in ``before``,
    ``update`` when any column differs (NULL equals NULL). Identical tickets
    give no row.
    """
    cols = [c for c in before.columns if c != KEY]
    b = before.select(KEY, F.struct(*cols).alias("__b"), F.col("status").alias("status_before"))
    a = after.select(KEY, F.struct(*cols).alias("__a"), F.col("status").alias("status_after"))
    joined = b.join(a, KEY, "full")
    change = (
        F.when(F.col("__b").isNull(), F.lit("insert"))
        .when(F.col("__a").isNull(), F.lit("delete"))
        .when(~F.col("__b").eqNullSafe(F.col("__a")), F.lit("update"))
    )
    return joined.select(KEY, change.alias("change"), "status_before", "status_after").where(
        F.col("change").isNotNull()
    )


def apply_changes(stored: DataFrame, changes: DataFrame, after: DataFrame) -> DataFrame:
    """The next version of a stored snapshot: the change set merged into it."""
    touched = changes.select(KEY)
    kept = stored.join(touched, KEY, "left_anti")
    upserts = changes.where(F.col("change").isin("insert", "update")).select(KEY)
    fresh = after.join(upserts, KEY, "left_semi")
    return kept.unionByName(fresh.select(*stored.columns))
