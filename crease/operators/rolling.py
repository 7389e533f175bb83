"""Trailing-window sums over calendar days.

A rolling sum at day d over N days covers d - N <= dt <= d, the row itself and
every other row of the same day included. Rows are first summed per
(key, day); the window then runs over at most one row per calendar day of a
key, so its largest partition is bounded by the date range rather than by how
many matches the busiest player played.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

# A row grows to some hundred numbers with its sums.
ROLLED_ROWS_PER_TASK = 100_000


def trailing_sum(value: str, by_day: WindowSpec, first: int, last: int = 0) -> Column:
    """Sum of ``value`` from ``first`` to ``last`` days after each row's own day (so mostly negative); NULL without any value there.

    It is the total up to the last day less the total before the first: totals grow by
    one row at a time, whereas Spark adds up a sliding window anew for every row.
    ``value`` holds whole numbers, so nothing is lost.
    """
    until, before = by_day.rangeBetween(Window.unboundedPreceding, last), by_day.rangeBetween(Window.unboundedPreceding, first - 1)
    found = F.count(value).over(until) > F.count(value).over(before)
    return F.when(found, F.sum(value).over(until) - F.coalesce(F.sum(value).over(before), F.lit(0)))


def rolling_day_sums(df: DataFrame, keys: list[str], measures: dict[str, str], horizons: list[int],
                     suffix: str = "", day_col: str = "dt") -> DataFrame:
    """Per (keys, day): trailing sums of each measure for each horizon.

    ``measures`` maps an input column to the output stem; outputs are named
    ``<stem>_<N>D<suffix>``.
    """
    daily = df.groupBy(*keys, day_col).agg(*[F.sum(src).alias(src) for src in measures])
    order = F.unix_date(F.col(day_col))
    cols = []
    for n in horizons:
        for src, stem in measures.items():
            cols.append(trailing_sum(src, Window.partitionBy(*keys).orderBy(order), -n).cast("bigint").alias(f"{stem}_{n}D{suffix}"))
    return daily.select(*keys, day_col, *cols)


def with_rolling_sums(df: DataFrame, player_col: str, measures: dict[str, str], horizons: list[int],
                      venue_horizon: int | None = None, venue_col: str = "venue_name", tasks: int | None = None) -> DataFrame:
    """Adds trailing sums per player, and optionally per (player, venue).

    Rows are dealt by player once, to so many ``tasks`` or else the session's number of
    shuffle partitions: windows take long for the few bytes they read, so adaptive
    execution would leave them to too few tasks. Rows of one day (and venue) are set aside while
    the windows run over their sums, and unfolded again afterwards.
    """
    parts = tasks or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [player_col, "dt"] + ([venue_col] if venue_horizon is not None else [])
    rest = [c for c in df.columns if c not in keys]
    daily = df.repartition(parts, player_col).groupBy(*keys).agg(
        F.collect_list(F.struct(*rest)).alias("_rows"), *[F.sum(src).alias(src) for src in measures])
    order = F.unix_date("dt")
    spans = [(f"_{n}D", Window.partitionBy(player_col).orderBy(order), n) for n in horizons]
    if venue_horizon is not None:
        spans.append((f"_{venue_horizon}D_venue", Window.partitionBy(player_col, venue_col).orderBy(order), venue_horizon))
    sums = [trailing_sum(src, by_day, -n).cast("bigint").alias(stem + suffix) for suffix, by_day, n in spans for src, stem in measures.items()]
    rolled = daily.select(*keys, "_rows", *sums)
    return (rolled.select(*keys, F.explode("_rows").alias("_row"), *rolled.columns[len(keys) + 1:])
            .select(*keys, "_row.*", *rolled.columns[len(keys) + 1:]))
