"""Opponent-adjusted ratings against a dense solution, and their laws."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from crease.operators.ratings import opponent_adjusted_ratings
from crease.plans import ratings as jobs
from crease.plans.stages import feature_balls


def solve_densely(balls, penalty):
    """The same ratings from the whole matrix of normal equations."""
    found = {}
    for gender, rows in balls.groupby("gender"):
        batters, bowlers = (sorted(rows[c].unique()) for c in ("batter_id", "bowler_id"))
        matrix = np.zeros((len(rows), len(batters) + len(bowlers)))
        matrix[np.arange(len(rows)), np.searchsorted(batters, rows["batter_id"])] = 1
        matrix[np.arange(len(rows)), len(batters) + np.searchsorted(bowlers, rows["bowler_id"])] = 1
        mean = rows["batter_runs"].mean()
        effects = np.linalg.solve(matrix.T @ matrix + penalty * np.eye(matrix.shape[1]), matrix.T @ (rows["batter_runs"] - mean))
        keys = [(gender, "batter", p) for p in batters] + [(gender, "bowler", p) for p in bowlers]
        found |= dict(zip(keys, zip(matrix.sum(axis=0), 100 * (mean + effects)), strict=True))
    return found


@pytest.mark.parametrize("penalty", [50.0, 1.0])
def test_equals_the_dense_solution(spark, small_dir, penalty):
    balls = feature_balls(spark, small_dir).select("gender", "batter_id", "bowler_id", "batter_runs").toPandas()
    want = solve_densely(balls, penalty)
    got = jobs.opponent_adjusted_ratings(spark, small_dir, penalty).collect()
    assert len(got) == len(want)
    for row in got:
        assert (row.balls, row.rating) == pytest.approx(want[row.gender, row.role, row.player_id], rel=1e-5)


def test_effects_of_both_roles_add_up_alike(spark, sf_dir):
    balls = feature_balls(spark, sf_dir)
    means = balls.groupBy("gender").agg((100 * F.avg("batter_runs")).alias("mean"))
    sums = (jobs.opponent_adjusted_ratings(spark, sf_dir).join(means, "gender")
            .groupBy("gender").pivot("role", ["batter", "bowler"]).agg(F.sum(F.col("rating") - F.col("mean"))).collect())
    assert len(sums) == 2
    for row in sums:
        assert row.batter == pytest.approx(row.bowler, abs=1e-2)


def test_few_and_equal_balls(spark):
    # Made-up balls: everyone scores alike, so everyone is average.
    schema = "gender string, batter_id string, bowler_id string, batter_runs long"
    alike = spark.createDataFrame([("male", "a", "x", 2), ("male", "b", "x", 2), ("male", "a", "a", 2)], schema)
    assert {(r.role, r.player_id, r.balls, r.rating) for r in opponent_adjusted_ratings(alike).collect()} == {
        ("batter", "a", 2, 200.0), ("batter", "b", 1, 200.0), ("bowler", "x", 2, 200.0), ("bowler", "a", 1, 200.0)}
    assert opponent_adjusted_ratings(alike.limit(0)).collect() == []
    with pytest.raises(ValueError, match="penalty"):
        opponent_adjusted_ratings(alike, 0)
