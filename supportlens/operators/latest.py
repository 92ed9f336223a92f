"""Newest version per key.

The export sends every change of a record as a new version. The newest
version of a key has the greatest ``updated_at`` (read as UTC); a NULL
``updated_at`` beats any value and one that does not parse loses to all; equal times go to the later arrival, ordered by
``(page_seq, page_pos)``. Rows landed twice share their arrival and are
identical, so they count once whichever copy is kept.

Spark plans ``row_number() == 1`` as a ``WindowGroupLimit``: each map task
keeps only its newest row per key before the shuffle, so a ticket with a
third of all versions sends at most one row per input split across the
network, and the result does not depend on how the rows are split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supportlens.functions.timestamps import utc_time

ARRIVAL = ("page_seq", "page_pos")


def newest_first(ts: str = "updated_at") -> list[Column]:
    """Sort order that puts a key's newest version first."""
    return [
        F.col(ts).isNull().desc(),
        utc_time(ts).desc_nulls_last(),
        F.col("page_seq").desc(),
        F.col("page_pos").desc(),
    ]


def latest_per_key(versions: DataFrame, key: str | list[str], ts: str = "updated_at") -> DataFrame:
    """One row per key: its newest version, every column unchanged."""
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*newest_first(ts))
    rank = "__version_rank"
    return versions.withColumn(rank, F.row_number().over(w)).where(F.col(rank) == 1).drop(rank)


def distinct_arrivals(versions: DataFrame, key: str) -> DataFrame:
    """Number of distinct arrivals per key: twice-landed rows once, re-sent copies again."""
    return (
        versions.select(key, *ARRIVAL)
        .distinct()
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("versions"))
    )
