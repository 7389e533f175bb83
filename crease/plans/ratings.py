"""The job that rates T20 players against the opponents they met."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crease.operators import ratings
from crease.plans.stages import feature_balls


def opponent_adjusted_ratings(spark: SparkSession, data_dir: str, penalty: float = 50.0) -> DataFrame:
    """Runs per hundred balls of every T20 batter and bowler, adjusted for their opponents."""
    return ratings.opponent_adjusted_ratings(feature_balls(spark, data_dir), penalty)
