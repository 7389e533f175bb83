"""Audits and catalogue views of the stored deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.functions.joins import broadcast_if_small
from crease.session import materialize
from crease.sources.tables import DELIVERY_COLUMNS

# Relative standard deviation asked of the HyperLogLog++ sketches; 1% keeps
# estimates well inside a 5% error at any scale.
APPROX_RSD = 0.01


BALL_KEY = ["match_id", "dt", "innings_number", "over_number", "ball"]


def duplicate_matches(deliveries: DataFrame) -> DataFrame:
    """Matches stored under more than one date, or with rows repeated in every column.

    Two rows can only be equal in every column if they share the ball key
    (match, day, innings, over, ball), so a first pass over those five narrow
    columns finds the candidate matches: several days, or a ball key seen
    twice. Only the candidates' rows are then compared in full, so the wide
    rows of the whole table are never shuffled.
    """
    per_key = deliveries.groupBy(*BALL_KEY).agg(F.count(F.lit(1)).alias("_n"))
    per_match = per_key.groupBy("match_id").agg(
        F.array_sort(F.collect_set("dt")).alias("dates"),
        F.sum("_n").alias("n_rows"),
        F.max("_n").alias("_most"))
    candidates = materialize(per_match.where((F.size("dates") > 1) | (F.col("_most") > 1)).drop("_most"),
                             "duplicate_candidates")
    ids = broadcast_if_small(candidates.select("match_id"))
    rows = deliveries.join(ids, "match_id", "left_semi")
    distinct = (rows.groupBy(*DELIVERY_COLUMNS).agg(F.count(F.lit(1)).alias("_c"))
                .groupBy("match_id").agg(F.count(F.lit(1)).alias("n_distinct_rows")))
    out = candidates.join(distinct, "match_id")
    return (out.where((F.size("dates") > 1) | (F.col("n_rows") > F.col("n_distinct_rows")))
            .select("match_id", "dates", "n_rows", "n_distinct_rows"))


def name_variants(deliveries: DataFrame) -> DataFrame:
    """Player ids seen under two or more exact spellings, across all four roles."""
    roles = [("batter_id", "batter_name"), ("bowler_id", "bowler_name"),
             ("wicket_player_id", "wicket_player_name"), ("wicket_fielder_id", "wicket_fielder_name")]
    pairs = deliveries.select("match_id", F.explode(F.array(*[
        F.struct(F.col(i).alias("player_id"), F.col(n).alias("name")) for i, n in roles])).alias("p"))
    pairs = pairs.select("match_id", "p.player_id", "p.name").where(F.col("player_id").isNotNull())
    names = (pairs.select("player_id", "name").distinct()
             .groupBy("player_id").agg(F.array_sort(F.collect_list("name")).alias("names"))
             .where(F.size("names") > 1))
    matches = (pairs.select("player_id", "match_id").distinct()
               .groupBy("player_id").agg(F.count(F.lit(1)).alias("n_matches")))
    return (names.join(matches, "player_id")
            .select("player_id", "names", F.size("names").alias("n_names"), "n_matches"))


def distinct_values(deliveries: DataFrame, columns=("match_type", "event_name", "city", "venue_name")) -> DataFrame:
    """Each distinct value of the chosen columns (NULL included) with its number of matches."""
    long = deliveries.select("match_id", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])).alias("x"))
    return (long.select("x.column_name", "x.value", "match_id").distinct()
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n_matches")))


def approx_distinct_players(deliveries: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Estimated distinct batters and bowlers per (competition, season) from mergeable sketches."""
    return (deliveries.groupBy("event_name", "season")
            .agg(F.approx_count_distinct("batter_id", rsd).alias("approx_batters"),
                 F.approx_count_distinct("bowler_id", rsd).alias("approx_bowlers")))


def player_date_bounds(deliveries: DataFrame) -> DataFrame:
    """Per player and format: first and latest match day and matches played, over all three roles.

    Balls are reduced to distinct (player, format, match, day) first, so a
    long-serving player's balls are combined on the map side.
    """
    ids = F.array_compact(F.array("batter_id", "bowler_id", "wicket_fielder_id"))
    appearances = (deliveries.select(F.explode(ids).alias("player_id"), "match_type", "match_id", "dt")
                   .distinct())
    return (appearances.groupBy("player_id", "match_type")
            .agg(F.min("dt").alias("first_dt"), F.max("dt").alias("last_dt"),
                 F.count_distinct("match_id").alias("n_matches")))
