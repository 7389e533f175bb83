"""Shapley values of the points model, chances in a chase and the choice among models, against plain Python."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from crease.operators import chases
from crease.plans import model, records
from crease.sources.tables import read_deliveries

INPUTS = ["a", "b", "c"]


def expected_value(node, row, known, train):
    """The tree's prediction when splits on other inputs than ``known`` take both branches by their share of training rows."""
    if node.subtreeDepth() == 0:
        return node.prediction()
    at, cut = node.split().featureIndex(), node.split().threshold()
    left, right = [r for r in train if r[at] <= cut], [r for r in train if r[at] > cut]
    if at in known:
        child, rows = (node.leftChild(), left) if row[at] <= cut else (node.rightChild(), right)
        return expected_value(child, row, known, rows)
    return (expected_value(node.leftChild(), row, known, left) * len(left) + expected_value(node.rightChild(), row, known, right) * len(right)) / len(train)


def test_explanations_of_a_saved_model(spark, small_dir, tmp_path):
    trained = model.train_model(spark, small_dir, str(tmp_path / "trained")).collect()
    rows = model.prediction_explanations(spark, small_dir, model_path=str(tmp_path / "trained/points_model")).collect()
    assert {(r.player_id, r.match_id, r.dt): r.prediction for r in rows} == {(r.player_id, r.match_id, r.dt): r.prediction for r in trained}
    assert len({r.base for r in rows}) == 1 and all(len(r.contributions) == len(model.MODEL_INPUTS) for r in rows)
    assert all(abs(r.base + sum(r.contributions) - r.prediction) < 1e-6 for r in rows)


def test_states_of_a_chase(spark, sf_dir):
    balls = read_deliveries(spark, sf_dir)
    found = records.win_probability(spark, sf_dir).toPandas()
    plain = balls.where("match_type = 'T20' and innings_number in (0, 1)").toPandas()
    plain = plain[plain.dt == plain.groupby("match_id").dt.transform("max")].drop_duplicates(["match_id", "innings_number", "over_number", "ball"])
    expected = {}
    for match, rows in plain.sort_values(["over_number", "ball"]).groupby("match_id"):
        first, chase = rows[rows.innings_number == 0], rows[rows.innings_number == 1]
        target, total, scored, wickets = first.total_runs.sum(), chase.total_runs.sum(), 0, 0
        if not len(first) or target == total:
            continue
        for bowled, ball in enumerate(chase.itertuples()):
            expected[match, ball.over_number, ball.ball] = (target + 1 - scored, bowled, wickets, int(total > target))
            scored, wickets = scored + ball.total_runs, wickets + ball.is_wicket
    columns = ["runs_needed", "balls_bowled", "wickets_lost", "chase_won"]
    assert {(r.match_id, r.over_number, r.ball): tuple(getattr(r, c) for c in columns) for r in found.itertuples()} == expected
    assert found.win_probability.between(0, 1).all() and (found.win_probability[found.runs_needed <= 0] == 1).all()
    assert ((found.win_probability - found.chase_won) ** 2).mean() < found.chase_won.var(ddof=0)


def test_later_balls_do_not_change_earlier_chances(spark, small_dir):
    balls = read_deliveries(spark, small_dir)
    key = ["match_id", "over_number", "ball"]
    before = chases.win_probability(balls)
    match = before.groupBy("match_id").count().orderBy(F.desc("count"), "match_id").first().match_id
    late = (F.col("match_id") == match) & (F.col("innings_number") == 1) & (F.col("over_number") > 5)
    after = chases.win_probability(balls.withColumn("total_runs", F.when(late, 6).otherwise(F.col("total_runs"))))

    def early(rows):
        return {tuple(r[k] for k in key): r.win_probability for r in rows.where((F.col("match_id") == match) & (F.col("over_number") <= 5)).collect()}

    assert early(before) == early(after) != {}


def test_chases_without_matches_or_with_one(spark, small_dir):
    balls = read_deliveries(spark, small_dir)
    assert chases.win_probability(balls.where("false")).count() == 0
    one = chases.win_probability(balls).first().match_id
    assert {r.win_probability for r in chases.win_probability(balls.where(F.col("match_id") == one)).where("runs_needed > 0").collect()} == {0.5}


def test_a_state_is_counted_in_one_row_for_all_folds(spark):
    # Made up for the test: one state in three chases of two folds, and one with nothing left to win.
    states = spark.createDataFrame([(10, 60, 3, 1, 0), (10, 60, 3, 1, 0), (10, 60, 3, 1, 4), (10, 60, 3, 0, 4), (0, 61, 3, 1, 4)],
                                   "runs_needed long, balls_bowled long, wickets_lost long, chase_won int, fold int")
    assert sorted(map(tuple, chases.count_states(states).collect())) == [(10, 60, 3, 0, [0, 0, 0, 0, 1]), (10, 60, 3, 1, [2, 0, 0, 0, 1])]
