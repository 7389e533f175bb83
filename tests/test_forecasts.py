"""Forecasts of landed matches, the yearly backtest and the model's own jobs: what each promises."""

from __future__ import annotations

import json

import pytest

from crease.operators import features as ft
from crease.plans import model
from crease.plans.stages import feature_balls
from crease.sources.tables import read_deliveries, read_table
from tests.compare import spark_rows


@pytest.fixture(scope="module")
def saved(spark, small_dir, tmp_path_factory):
    """A folder where train_model has saved a model, and what it returned."""
    folder = str(tmp_path_factory.mktemp("trained"))
    return folder, spark_rows(model.train_model(spark, small_dir, folder))


def write_tables(spark, folder, small_dir, balls=None, files=None):
    """A data folder with some tables replaced."""
    (read_deliveries(spark, small_dir) if balls is None else balls).write.parquet(f"{folder}/deliveries.parquet")
    (read_table(spark, small_dir, "match_files") if files is None else files).write.parquet(f"{folder}/match_files.parquet")
    return str(folder)


def test_training_again_gives_the_same_predictions(spark, small_dir, tmp_path, saved):
    folder, first = saved
    assert spark_rows(model.train_model(spark, small_dir, str(tmp_path))) == first
    test_rows = spark.read.parquet(f"{folder}/split_rows/split=test").select(*model.ID_COLUMNS)
    assert sorted(map(tuple, test_rows.collect())) == sorted((r[0], r[1], r[2]) for r in first[1])


def test_importances_are_shares_in_order(spark, small_dir, saved):
    rows = model.feature_importances(spark, small_dir, model_path=f"{saved[0]}/points_model").orderBy("rank").collect()
    assert {r.feature for r in rows} == set(model.MODEL_INPUTS) and sum(r.importance for r in rows) == pytest.approx(1)
    assert [r.rank for r in rows] == [1 + sum(o.importance > r.importance for o in rows) for r in rows]


def test_pre_match_predictions_ignore_the_match(spark, small_dir, tmp_path):
    rows = model.pre_match_model(spark, small_dir, str(tmp_path))
    assert set(rows.columns) == {*model.ID_COLUMNS, "fantasy_points", "prediction"}
    split = model.mdl.split_by_match(ft.pre_match_features(feature_balls(spark, small_dir))).where("split = 'test'")
    assert sorted(map(tuple, rows.select(*model.ID_COLUMNS).collect())) == sorted(map(tuple, split.select(*model.ID_COLUMNS).collect()))
    loaded = model.mdl.load_trees(f"{tmp_path}/pre_match_model")
    assert spark_rows(model.mdl.score_with_trees(loaded, split, model.MODEL_INPUTS).select(*rows.columns)) == spark_rows(rows)
