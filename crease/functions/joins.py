"""Join helpers: size-checked broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count we ship to every executor as a broadcast side.
BROADCAST_MAX_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Marks ``df`` for broadcast only when it holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. A larger side is returned
    unchanged, so the join falls back to a shuffle join (which adaptive
    execution may still turn into a broadcast from runtime sizes).
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def broadcast_derived(df: DataFrame, name: str, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Writes a small side derived from a large input once, then broadcasts it if its count is within bound.

    Counting first and joining afterwards would compute the large input twice;
    the written copy is counted from file metadata and read by the join.
    """
    from crease.session import materialize
    return broadcast_if_small(materialize(df, name), max_rows)

