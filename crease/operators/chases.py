"""How likely the side batting second is to win, before every ball of its innings.

A game state is what the chasing side needs, the balls it has had and the wickets
it has lost. Its chance comes from a logistic regression over counts of states, so
the data fitted on grow with the states that cricket allows, not with the matches.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease.operators.records import BALL_KEYS, keep_latest_copy
from crease.session import materialize

STATE = ["runs_needed", "balls_bowled", "wickets_lost"]
FOLDS = 5
INNINGS_BALLS, WICKETS = 120, 10
PENALTY = 0.01


def chase_states(balls: DataFrame, seed: int) -> DataFrame:
    """Each ball of every decided T20 chase, as things stand before it, with the result and the match's fold.

    One shuffle by match serves the copies, the totals and the running sums.
    """
    needed = balls.where("match_type = 'T20' and innings_number in (0, 1)").select(*BALL_KEYS, "dt", "total_runs", "is_wicket")
    match, first = Window.partitionBy("match_id"), F.col("innings_number") == 0
    before = match.orderBy("innings_number", "over_number", "ball").rowsBetween(Window.unboundedPreceding, -1)

    def so_far(value: Column) -> Column:
        return F.coalesce(F.sum(F.when(~first, value)).over(before), F.lit(0)).cast("long")

    rows = keep_latest_copy(needed).withColumns({
        "target": F.sum(F.when(first, F.col("total_runs"))).over(match), "chased": F.sum(F.when(~first, F.col("total_runs"))).over(match),
        "scored": so_far(F.col("total_runs")), "balls_bowled": so_far(F.lit(1)), "wickets_lost": so_far(F.col("is_wicket"))})
    return rows.where(~first & (F.col("target") != F.col("chased"))).select(
        "match_id", "dt", F.col("over_number").cast("long"), F.col("ball").cast("long"), (F.col("target") + 1 - F.col("scored")).cast("long").alias("runs_needed"),
        "balls_bowled", "wickets_lost", (F.col("chased") > F.col("target")).cast("int").alias("chase_won"),
        F.pmod(F.xxhash64(F.lit(seed), "match_id"), F.lit(FOLDS)).cast("int").alias("fold"))


def state_inputs() -> list[Column]:
    """The regression's inputs: what is still to come, measured against its spread, which grows with the root of the balls left."""
    left = F.greatest(F.lit(INNINGS_BALLS) - F.col("balls_bowled"), F.lit(0)) + 1
    standing = F.greatest(F.lit(WICKETS) - F.col("wickets_lost"), F.lit(0))
    return [F.col("runs_needed") / F.sqrt(left), F.sqrt(left), standing / F.lit(float(WICKETS)), F.log1p(F.greatest("runs_needed", F.lit(0)))]


def count_states(rows: DataFrame) -> DataFrame:
    """How many balls of each fold were bowled in each state, by the result: one row per state and result, ``balls`` with a count per fold."""
    per_fold = F.array(*[F.count_if(F.col("fold") == fold) for fold in range(FOLDS)])
    return rows.where("runs_needed > 0").groupBy(*STATE, "chase_won").agg(per_fold.alias("balls"))


def fit_fold(counts: DataFrame, fold: int) -> list[float]:
    """Intercept and weights learnt from all matches outside ``fold``; all 0, an even chance, where there are none.

    ``counts`` are written counts of states. They are read and sorted in one task, so that
    equal input gives equal weights to the last bit; nothing is summed there, as each
    partition summed within one task would add to its memory.
    """
    others = F.aggregate("balls", F.lit(0).cast("long"), lambda total, balls: total + balls) - F.get("balls", F.lit(fold))
    learnt = counts.select(*STATE, "chase_won", others.alias("weight")).where("weight > 0")
    results = {row.chase_won for row in learnt.select("chase_won").distinct().collect()}
    if len(results) < 2:
        # Without both results there is nothing to weigh: the chance is that of the only one.
        return [{0: -30.0, 1: 30.0}[results.pop()] if results else 0.0] + [0.0] * len(state_inputs())
    rows = learnt.coalesce(1).sortWithinPartitions(*STATE, "chase_won").select(
        array_to_vector(F.array(*state_inputs())).alias("features"), F.col("chase_won").cast("double").alias("label"), F.col("weight").cast("double"))
    model = LogisticRegression(regParam=PENALTY, weightCol="weight").fit(rows)
    return [float(model.intercept), *map(float, model.coefficients)]


def win_probability(balls: DataFrame, seed: int = 42) -> DataFrame:
    """Every ball of each decided T20 chase with the chance that the chasing side wins, by a model that never saw the match.

    Tied matches and those without two innings give no rows. The chance is exactly
    1 once no runs are needed.
    """
    rows = materialize(chase_states(balls, seed), "chases")
    counts = materialize(count_states(rows), "chase_states")
    weights = F.array(*[F.array(*map(F.lit, fit_fold(counts, fold))) for fold in range(FOLDS)])
    own = F.get(weights, F.col("fold"))
    total = sum((F.get(own, k + 1) * value for k, value in enumerate(state_inputs())), F.get(own, 0))
    chance = F.when(F.col("runs_needed") <= 0, 1.0).otherwise(1 / (1 + F.exp(-total)))
    return rows.withColumn("win_probability", chance).drop("fold")
