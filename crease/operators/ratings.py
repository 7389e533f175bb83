"""Ratings of batters and bowlers that allow for the strength of their opponents.

Every ball is explained by a mean, an effect of its batter and one of its bowler:
a least-squares problem with a penalty on large effects. Its matrix has one entry
for each pair of players who met and is never built. Batters' effects follow
directly from bowlers', which leaves a smaller system in the bowlers alone. It is
solved by conjugate gradients, whose every step is two joins with the pairs and two
aggregations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.session import materialize

BATTER, BOWLER = ["gender", "batter_id"], ["gender", "bowler_id"]
# The largest error of any effect, in runs a ball.
TOLERANCE = 1e-7
MOST_STEPS = 500


def meetings(balls: DataFrame, penalty: float) -> DataFrame:
    """Per pair of players who met: their balls, the runs above the mean, and the pair's share of the batter's balls, penalty included."""
    pairs = balls.groupBy(*BATTER, "bowler_id").agg(F.count("*").alias("balls"), F.sum("batter_runs").alias("runs"))
    pairs = materialize(pairs, "pairs")
    means = pairs.groupBy("gender").agg((F.sum("runs") / F.sum("balls")).alias("mean"))
    faced = pairs.groupBy(*BATTER).agg(F.sum("balls").alias("faced"))
    return materialize(pairs.join(F.broadcast(means), "gender").join(faced, BATTER).select(
        *BATTER, "bowler_id", "balls", "mean", (F.col("runs") - F.col("balls") * F.col("mean")).alias("above"),
        (F.col("balls") / (F.col("faced") + penalty)).alias("share")), "meetings")


def through_batters(pairs: DataFrame, bowlers: DataFrame, value: Column) -> DataFrame:
    """Per bowler, what a value of all bowlers comes to when their batters hand it on in proportion to balls."""
    met = (pairs.join(bowlers.select(*BOWLER, value.alias("value")), BOWLER)
           .groupBy(*BATTER).agg(F.sum(F.col("balls") * F.col("value")).alias("met")))
    return pairs.join(met, BATTER).groupBy(*BOWLER).agg(F.sum(F.col("share") * F.col("met")).alias("passed"))


def solve_bowlers(pairs: DataFrame, penalty: float) -> DataFrame:
    """gender, bowler_id, balls and effect of every bowler.

    Each step writes one row a bowler and sums up three numbers, so neither the
    plan nor the driver grows with the steps. ``penalty`` bounds the system's
    smallest eigenvalue from below; so no effect is further off than the length
    of what is left over, divided by the penalty.
    """
    above = pairs.groupBy(*BATTER).agg(F.sum("above").alias("total"))
    explained = pairs.join(above, BATTER).groupBy(*BOWLER).agg(F.sum(F.col("share") * F.col("total")).alias("explained"))
    state = (pairs.groupBy(*BOWLER).agg(F.sum("balls").alias("balls"), F.sum("above").alias("above")).join(explained, BOWLER)
             .select(*BOWLER, "balls", (F.col("balls") + penalty).alias("weight"), F.lit(0.0).alias("effect"),
                     (F.col("above") - F.col("explained")).alias("rest"), F.lit(0.0).alias("way"), F.lit(0.0).alias("pull")))
    state = materialize(state, "effects")
    step, before = None, None
    for _ in range(MOST_STEPS):
        # ``way`` is the direction of the latest move, ``pull`` what moving along it takes from ``rest``.
        scaled = F.col("rest") / F.col("weight")
        state = materialize(state.join(through_batters(pairs, state, scaled), BOWLER)
                            .withColumn("pushed", F.col("rest") - F.col("passed")).drop("passed"), "effects")
        left, size, bend = state.agg(F.sqrt(F.sum(F.col("rest") ** 2)), F.sum(F.col("rest") * scaled), F.sum(F.col("pushed") * scaled)).first()
        if left is None or left <= TOLERANCE * penalty:
            return state.select(*BOWLER, "balls", "effect")
        turn = 0.0 if step is None else size / before
        step, before = size / (bend if step is None else bend - turn * size / step), size
        way, pull = scaled + turn * F.col("way"), F.col("pushed") + turn * F.col("pull")
        state = state.select(*BOWLER, "balls", "weight", (F.col("effect") + step * way).alias("effect"), (F.col("rest") - step * pull).alias("rest"),
                             way.alias("way"), pull.alias("pull"))
    raise RuntimeError(f"ratings did not settle in {MOST_STEPS} steps; use a larger penalty")


def opponent_adjusted_ratings(balls: DataFrame, penalty: float = 50.0) -> DataFrame:
    """Runs per hundred balls of every batter and bowler, as if all had met average opponents.

    ``penalty``, above 0, counts as so many average balls for every player, which
    draws players with few balls towards the mean. Genders are rated apart.
    """
    if penalty <= 0:
        raise ValueError("penalty must be above 0")
    pairs = meetings(balls, penalty)
    bowlers = materialize(solve_bowlers(pairs, penalty), "bowlers")
    batters = (pairs.join(bowlers.select(*BOWLER, "effect"), BOWLER).groupBy(*BATTER)
               .agg(F.sum("balls").alias("balls"), F.sum(F.col("above") - F.col("balls") * F.col("effect")).alias("own"))
               .withColumn("effect", F.col("own") / (F.col("balls") + penalty)))
    players = (batters.select("gender", F.lit("batter").alias("role"), F.col("batter_id").alias("player_id"), "balls", "effect")
               .unionByName(bowlers.select("gender", F.lit("bowler").alias("role"), F.col("bowler_id").alias("player_id"), "balls", "effect")))
    means = pairs.groupBy("gender").agg(F.max("mean").alias("mean"))
    return (players.join(F.broadcast(means), "gender")
            .select("gender", "role", "player_id", "balls", (100 * (F.col("mean") + F.col("effect"))).alias("rating")))
