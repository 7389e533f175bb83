"""Batting leaderboards: opening overs of a competition, fourth innings of Tests, run races.

Per-batter tables are built with two-level aggregation (batter and match
first, then batter), which counts distinct matches without a global distinct
and keeps hot batters on the map-side combine. Dismissals are keyed by the
player out, so a non-striker's run out counts for that player.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.functions.joins import broadcast_derived, broadcast_if_small
from crease.functions.partitions import tasks_for
from crease.functions.ratios import ratio_min_one, round_half_even_2


def powerplay_slice(deliveries: DataFrame, event: str, last_over: int = 6) -> DataFrame:
    """Balls of one competition (exact name) with over number up to ``last_over``."""
    return deliveries.where((F.col("event_name") == event) & (F.col("over_number") <= last_over))


def fourth_innings_slice(deliveries: DataFrame, after: _dt.date = _dt.date(2010, 12, 31)) -> DataFrame:
    """Fourth-innings (position 3) Test balls after a day."""
    return deliveries.where((F.col("dt") > F.lit(after)) & (F.col("innings_number") == 3)
                            & (F.lower(F.col("match_type")) == "test"))


def batting_totals(balls: DataFrame) -> DataFrame:
    """Per batter: greatest name, runs, balls, distinct matches and dismissals (player out)."""
    per_match = (balls.groupBy("batter_id", "match_id")
                 .agg(F.max("batter_name").alias("batter_name"), F.sum("batter_runs").alias("runs"),
                      F.count(F.lit(1)).alias("balls")))
    totals = (per_match.groupBy("batter_id")
              .agg(F.max("batter_name").alias("batter_name"), F.sum("runs").alias("runs"),
                   F.sum("balls").alias("balls"), F.count(F.lit(1)).alias("innings")))
    outs = (balls.where(F.col("wicket_player_id").isNotNull())
            .groupBy(F.col("wicket_player_id").alias("batter_id"))
            .agg(F.count(F.lit(1)).alias("outs")))
    return totals.join(outs, "batter_id", "left")


def powerplay_batting(balls: DataFrame, min_innings: int = 5) -> DataFrame:
    """Opening-overs batting per batter with strike rate, average and expected runs."""
    t = batting_totals(balls).withColumn("dismissals", F.coalesce(F.col("outs"), F.lit(0)).cast("bigint"))
    sr = F.col("runs") / F.col("balls") * 100
    abf = F.col("balls") / F.col("innings")
    return (t.where(F.col("innings") > min_innings)
            .select("batter_id", "batter_name", F.col("runs").cast("bigint").alias("runs"),
                    F.col("balls").cast("bigint").alias("balls_faced"), F.col("innings").cast("bigint"),
                    "dismissals", sr.alias("strike_rate"),
                    ratio_min_one(F.col("runs"), F.col("dismissals")).alias("average"),
                    abf.alias("average_balls_faced"), (abf * sr / 100).alias("expected_runs")))


def fourth_innings_batting(balls: DataFrame, min_innings: int = 20) -> DataFrame:
    """Fourth-innings batting per batter; dismissals are raised to at least 1."""
    t = batting_totals(balls).withColumn("dismissals", F.greatest(F.coalesce(F.col("outs"), F.lit(0)),
                                                                  F.lit(1)).cast("bigint"))
    d = F.col("dismissals")
    return (t.where(F.col("innings") > min_innings)
            .select("batter_id", "batter_name", F.col("runs").cast("bigint").alias("runs"),
                    F.col("balls").cast("bigint").alias("deliveries"), F.col("innings").cast("bigint"), "dismissals",
                    (F.col("runs") / d).alias("runs_average"), (F.col("balls") / d).alias("deliveries_average"),
                    (100 * F.col("runs") / F.col("balls")).alias("strike_rate"),
                    (100 * d / F.col("innings")).alias("dismissal_percentage")))


def leaderboards(stats: DataFrame, metrics: list[tuple[str, bool]], k: int = 10) -> DataFrame:
    """Top ``k`` batters per metric; ``(metric, descending)``; ties by batter id.

    The table is unpivoted to (metric, batter, value) and cut with a per-metric
    row number, which Spark plans as a group limit applied before the shuffle.
    """
    long = stats.select("batter_id", "batter_name", F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"),
                 (F.col(m).cast("double") * (-1 if desc else 1)).alias("sort_key"))
        for m, desc in metrics])).alias("x")).select("batter_id", "batter_name", "x.*")
    w = Window.partitionBy("metric").orderBy(F.col("sort_key"), F.col("batter_id"))
    return (long.withColumn("position", F.row_number().over(w).cast("int"))
            .where(F.col("position") <= k)
            .select("metric", "position", "batter_id", "batter_name", "value"))


POWERPLAY_METRICS = [("runs", True), ("average", True), ("strike_rate", True), ("expected_runs", True)]
FOURTH_INNINGS_METRICS = [("runs", True), ("runs_average", True), ("deliveries", True),
                          ("deliveries_average", True), ("strike_rate", True), ("dismissal_percentage", False)]
CARD_METRICS = ["runs", "deliveries", "innings", "dismissals", "runs_average", "deliveries_average",
                "strike_rate", "dismissal_percentage"]


def leaderboard_frequency(boards: DataFrame, skip: tuple[str, ...] = ("strike_rate",)) -> DataFrame:
    """How many leaderboards each batter is on (duplicates kept), most frequent first."""
    return (boards.where(~F.col("metric").isin(*skip))
            .groupBy("batter_id")
            .agg(F.max("batter_name").alias("batter_name"), F.count(F.lit(1)).alias("n_boards")))


def choose_batters(stats: DataFrame, ids: list[str] | None) -> DataFrame:
    """Rows of the chosen batters (all batters when ``ids`` is None)."""
    if ids is None:
        return stats
    return stats.where(F.col("batter_id").isin(*ids))


def player_cards(stats: DataFrame, ids: list[str] | None = None) -> DataFrame:
    """Long (batter, METRIC, value rounded half-even to 2 places) rows for chosen batters."""
    chosen = choose_batters(stats, ids)
    return chosen.select("batter_id", F.explode(F.array(*[
        F.struct(F.lit(m.upper()).alias("metric"), round_half_even_2(F.col(m).cast("double")).alias("value"))
        for m in CARD_METRICS])).alias("x")).select("batter_id", "x.metric", "x.value")


def qualified_batters(event_balls: DataFrame, min_runs: int = 100) -> DataFrame:
    """Batters with more than ``min_runs`` runs in the given balls."""
    return (event_balls.groupBy("batter_id")
            .agg(F.max("batter_name").alias("batter_name"), F.sum("batter_runs").alias("runs"))
            .where(F.col("runs") > min_runs))


def cumulative_runs(event_balls: DataFrame, qualified: DataFrame) -> DataFrame:
    """Runs per (qualified batter, day) and the running total over that batter's days."""
    ids = broadcast_derived(qualified.select("batter_id"), "qualified_batters")
    daily = (event_balls.join(ids, "batter_id", "left_semi")
             .groupBy("batter_id", "dt").agg(F.sum("batter_runs").alias("runs")))
    w = Window.partitionBy("batter_id").orderBy("dt").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("cumulative_runs", F.sum("runs").over(w))


def run_race(cumulative: DataFrame) -> DataFrame:
    """Every qualified batter's latest running total on every day of the race (0 before their first).

    Each day of the race gets a dense index. A batter's total on their k-th day
    holds until the index of their next day; the rows are generated per batter
    with ``sequence`` over those index ranges and joined to the day index, so
    exactly the output rows are produced and no batter is paired with the whole
    calendar by a cross join.
    """
    days = cumulative.select("dt").distinct()
    # One row per race day (bounded by the calendar), so these global windows stay small.
    index = days.select("dt", (F.dense_rank().over(Window.orderBy("dt")) - 1).alias("i"),
                        F.count(F.lit(1)).over(Window.partitionBy()).alias("n"))
    index = broadcast_if_small(index)
    w = Window.partitionBy("batter_id").orderBy("i")
    spans = (cumulative.join(index, "dt")
             .withColumn("next_i", F.coalesce(F.lead("i").over(w), F.col("n")))
             .withColumn("first_i", F.min("i").over(Window.partitionBy("batter_id"))))
    held = spans.select("batter_id", F.explode(F.sequence(F.col("i"), F.col("next_i") - 1)).alias("i"),
                        F.col("cumulative_runs"))
    before = (spans.where((F.col("i") == F.col("first_i")) & (F.col("first_i") > 0))
              .select("batter_id", F.explode(F.sequence(F.lit(0), F.col("first_i") - 1)).alias("i"),
                      F.lit(0).cast("bigint").alias("cumulative_runs")))
    return (held.unionByName(before).join(index.select("i", "dt"), "i")
            .select("batter_id", "dt", F.col("cumulative_runs").cast("bigint").alias("cumulative_runs")))


def run_race_matrix(race: DataFrame, days: list) -> DataFrame:
    """Pivots the long race to one row per batter and one column per day (ISO text).

    A batter's row is wide while it is filled, so the batters are dealt to as many tasks as the race has rows for.
    """
    labels = [d.isoformat() for d in days]
    return (race.repartition(tasks_for(race), "batter_id").withColumn("day", F.date_format("dt", "yyyy-MM-dd"))
            .groupBy("batter_id").pivot("day", labels).agg(F.first("cumulative_runs")))


def innings_progression(event_balls: DataFrame) -> DataFrame:
    """Ball-by-ball running runs, ball count and strike rate within each batter's innings.

    Rows sharing a ball position are stored copies, so the balls are first
    counted per position; the window then runs over distinct positions only
    (bounded by the length of an innings, however many copies were stored),
    and each position is expanded back to its copies with their running
    numbers.
    """
    group = ["batter_id", "match_id", "dt", "innings_number"]
    per_ball = (event_balls.groupBy(*group, "over_number", "ball")
                .agg(F.count(F.lit(1)).alias("_m"), F.max("batter_runs").alias("_r")))
    before = (Window.partitionBy(*group).orderBy("over_number", "ball")
              .rowsBetween(Window.unboundedPreceding, -1))
    prior = per_ball.select(
        "*", F.coalesce(F.sum("_m").over(before), F.lit(0)).alias("_n0"),
        F.coalesce(F.sum(F.col("_m") * F.col("_r")).over(before), F.lit(0)).alias("_runs0"))
    copies = prior.select("*", F.explode(F.sequence(F.lit(1), F.col("_m").cast("int"))).alias("_j"))
    n = F.col("_n0") + F.col("_j")
    runs = F.col("_runs0") + F.col("_j") * F.col("_r")
    return copies.select(*group, n.cast("int").alias("n"), "over_number", "ball",
                         runs.cast("bigint").alias("runs_so_far"), (100 * runs / n).alias("strike_rate"))
