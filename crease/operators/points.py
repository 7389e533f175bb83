"""Player-match measures across the three roles, and fantasy points.

Every role's measures come from one aggregate of the balls, merged by one more
aggregation on (player, match, day); this gives the result of two full outer
joins between the role tables without any join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.functions.scoring import fantasy_points_of_row
from crease.operators.stages import role_rows

BATTING = ["batter_run_sum", "balls_faced", "dismissals", "boundary_count", "six_count"]
BOWLING = ["total_run_sum", "deliveries", "wicket_sum", "maiden_count"]
FIELDING = ["fielding_wicket_sum"]
MEASURES = BATTING + BOWLING + FIELDING
KEY = ["player_id", "match_id", "dt"]


NAMES = {"bat_name": "batter_name", "bowl_name": "bowler_name", "field_name": "wicket_fielder_name"}


def player_match_measures(balls: DataFrame, roles: DataFrame | None = None, names: bool = False) -> DataFrame:
    """One row per (player, match, day) that batted, bowled or was named as a fielder.

    The role aggregate already holds every role's columns, so one further
    aggregation merges them; a role the player did not have gives NULL
    measures. The match's ground and gender come along, and with ``names`` the
    player's name in each role.
    """
    roles = role_rows(balls, names=names) if roles is None else roles
    sums = ["bat_runs", "bat_balls", "bat_out", "bat_four", "bat_six", "bowl_runs", "bowl_balls",
            "bowl_wickets", "bowl_maidens", "field_records", "fielding"]
    g = roles.groupBy(*KEY).agg(F.max("venue_name").alias("venue_name"), F.max("is_male").alias("is_male"),
                                *[F.max(c).alias(name) for c, name in NAMES.items() if names], *[F.sum(c).alias(c) for c in sums])
    bat, bowl, field = F.col("bat_balls") > 0, F.col("bowl_balls") > 0, F.col("field_records") > 0

    def only(cond, col: str, name: str):
        return F.when(cond, F.col(col)).cast("bigint").alias(name)

    return g.select(*KEY, "venue_name", "is_male", *[name for name in NAMES.values() if names],
                    only(bat, "bat_runs", "batter_run_sum"), only(bat, "bat_balls", "balls_faced"),
                    only(bat, "bat_out", "dismissals"), only(bat, "bat_four", "boundary_count"),
                    only(bat, "bat_six", "six_count"),
                    only(bowl, "bowl_runs", "total_run_sum"), only(bowl, "bowl_balls", "deliveries"),
                    only(bowl, "bowl_wickets", "wicket_sum"), only(bowl, "bowl_maidens", "maiden_count"),
                    only(field, "fielding", "fielding_wicket_sum"))


def fantasy_points(balls: DataFrame, roles: DataFrame | None = None) -> DataFrame:
    """Fantasy points of every player in every match of ``balls``."""
    return (player_match_measures(balls, roles)
            .select(*KEY, fantasy_points_of_row().alias("fantasy_points")))


def rank_desc(partition: list[str], value: str) -> F.Column:
    """1 + the number of rows in the partition with a strictly greater value."""
    return F.rank().over(Window.partitionBy(*partition).orderBy(F.col(value).desc())).cast("int")


def match_top(points: DataFrame, k: int = 11) -> DataFrame:
    """Players ranked within their match by points; ties share a rank, so a top k can exceed k rows."""
    ranked = points.withColumn("actual_rank", rank_desc(["match_id", "dt"], "fantasy_points"))
    return (ranked.where(F.col("actual_rank") <= k)
            .select("match_id", "dt", "player_id", "fantasy_points", "actual_rank"))
