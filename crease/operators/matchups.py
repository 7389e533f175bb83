"""Batter against bowler form.

Keyed by the (batter, bowler) pair. The rolling sums partition by the pair,
and run over the pair's daily totals, so one window partition holds at most one
row per calendar day of a pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.operators.rolling import rolling_day_sums

PAIR = ["batter_id", "bowler_id"]
MEASURES = {"runs": "runs", "balls": "balls", "dismissals": "dismissals"}


def batter_vs_bowler(balls: DataFrame, horizon: int = 1000) -> DataFrame:
    """Per (batter, bowler, match, day, venue): runs, balls, dismissals and their trailing sums."""
    per_match = (balls.groupBy(*PAIR, "match_id", "dt", "venue_name")
                 .agg(F.sum("batter_runs").alias("runs"),
                      F.count(F.lit(1)).alias("balls"),
                      F.count(F.when(F.col("wicket_player_id") == F.col("batter_id"), 1)).alias("dismissals")))
    overall = rolling_day_sums(per_match, PAIR, MEASURES, [horizon])
    at_venue = rolling_day_sums(per_match, PAIR + ["venue_name"], MEASURES, [horizon], suffix="_venue")
    out = (per_match.join(overall, PAIR + ["dt"], "left")
           .join(at_venue, PAIR + ["venue_name", "dt"], "left"))
    n = f"{horizon}D"
    return out.select(*PAIR, "match_id", "dt", "venue_name", "runs", "balls", "dismissals",
                      f"runs_{n}", f"balls_{n}", f"dismissals_{n}",
                      f"runs_{n}_venue", f"balls_{n}_venue", f"dismissals_{n}_venue")
