"""Join helpers that keep the large side of a join in place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Default row bound under which a lookup side is broadcast instead of shuffled.
BROADCAST_ROWS = 200_000


def fits(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> bool:
    """Whether ``df`` holds at most ``max_rows`` rows, counting no further than one past the bound."""
    return max_rows > 0 and df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(lookup: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``lookup`` only after checking it holds at most ``max_rows`` rows.

    The check is a bounded count (it stops after ``max_rows + 1`` rows). Above
    the bound the lookup is returned as is, and Spark shuffles both sides, with
    adaptive execution splitting skewed keys.
    """
    return F.broadcast(lookup) if fits(lookup, max_rows) else lookup
