"""Work is dealt to more tasks as tables grow, so that no task needs more memory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.functions.partitions import tasks_for
from crease.operators import features as ft
from crease.operators.leaderboards import run_race_matrix
from crease.operators.records import keep_latest_copy

MANY = 5_000_000


def plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_tasks_follow_the_rows(spark):
    assert tasks_for(spark.range(10)) == 8
    assert tasks_for(spark.range(MANY)) == 10


def test_copies_are_sought_in_tasks_of_bounded_size(spark):
    balls = spark.range(MANY).select(F.col("id").cast("string").alias("match_id"), F.lit(0).alias("innings_number"), F.lit(0).alias("over_number"),
                                     F.lit(0).alias("ball"), F.current_date().alias("dt"))
    assert "RepartitionByExpression [match_id" in plan(keep_latest_copy(balls)) and "], 10" in plan(keep_latest_copy(balls))


def test_the_race_matrix_is_filled_in_tasks_of_bounded_size(spark):
    race = spark.range(MANY).select(F.col("id").cast("string").alias("batter_id"), F.current_date().alias("dt"), F.col("id").alias("cumulative_runs"))
    assert "], 10" in plan(run_race_matrix(race, []))


def test_snapshot_pairs_are_never_broadcast(spark):
    pairs = spark.sql("select 1 as request_id, 'a' as player_id, 'Oval' as venue_name, date'2020-01-10' as as_of, 1 as is_male")
    sums = ", ".join(f"5L as {measure}" for measure in [*ft.MEASURE_STEMS, *ft.FIELDING])
    history = spark.sql(f"select 'a' as player_id, 1 as is_male, 'Oval' as venue_name, date'2020-01-01' as dt, {sums}")
    found = ft.snapshot_sums(pairs, history)
    assert "strategy=merge" in found._jdf.queryExecution().optimizedPlan().toString()
    assert found.first().batter_runs_30D == 5
