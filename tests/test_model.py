"""Feature table, pre-match features, squad lookups and the points model."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from crease.operators import features as ft
from crease.plans import model as jobs
from crease.plans.stages import feature_balls
from crease.sources.tables import read_deliveries
from tests.compare import assert_same


@pytest.mark.parametrize("name", ["player_feature_table", "pre_match_features", "resolve_squad", "people_search",
                                  "venue_search"])
def test_against_sql(spark, duck, sf_dir, tmp_path, name):
    f = getattr(jobs, name)
    df = f(spark, sf_dir, out_dir=str(tmp_path)) if "out_dir" in f.__code__.co_varnames else f(spark, sf_dir)
    assert_same(df, duck, getattr(jobs, f"{name.upper()}_SQL"))


def test_scoring_requests(spark, duck, sf_dir):
    got = [(r.i, json.loads(r.request)) for r in jobs.scoring_requests(spark, sf_dir).orderBy("i").collect()]
    want = [(i, json.loads(t)) for i, t in duck.sql(jobs.SCORING_REQUESTS_SQL + " ORDER BY i").fetchall()]
    assert got == want and len(got) == 10


def test_feature_table_shape(spark, sf_dir, tmp_path):
    df = jobs.player_feature_table(spark, sf_dir, out_dir=str(tmp_path))
    assert len(df.columns) == 91
    assert df.groupBy("player_id", "match_id", "dt").count().where("count > 1").count() == 0
    assert len(ft.MODEL_INPUTS) == 71


def test_pre_match_ignores_the_match_day_and_later(spark, sf_dir):
    balls = feature_balls(spark, sf_dir)
    base = ft.pre_match_features(balls)
    cut = base.agg(F.date_from_unix_date(F.median(F.unix_date("dt")).cast("int"))).first()[0]
    changed = balls.withColumn("batter_runs", F.when(F.col("dt") >= cut, F.col("batter_runs") + 3)
                               .otherwise(F.col("batter_runs")))
    cols = [c for c in ft.MODEL_INPUTS if c != "is_male"]
    a = base.where(F.col("dt") <= cut).select("player_id", "match_id", "dt", *cols)
    b = ft.pre_match_features(changed).where(F.col("dt") <= cut).select("player_id", "match_id", "dt", *cols)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_snapshot_equals_pre_match_for_that_day(spark, sf_dir):
    balls = feature_balls(spark, sf_dir)
    cols = [c for c in ft.MODEL_INPUTS if c != "is_male"]
    sample = (ft.pre_match_features(balls).orderBy(F.col("batter_runs_1000D").desc(), "player_id", "match_id")
              .limit(25).collect())
    pairs = spark.createDataFrame([(i, r.player_id, r.venue_name, r.dt, r.is_male) for i, r in enumerate(sample)],
                                  "request_id long, player_id string, venue_name string, as_of date, is_male int")
    snap = {r.request_id: r for r in ft.feature_snapshot(pairs, ft.snapshot_history(balls)).collect()}
    assert len(snap) == 25
    for i, r in enumerate(sample):
        for c in cols:
            assert snap[i][c] == pytest.approx(r[c]), (i, c)


def test_train_and_test_share_no_match(spark, sf_dir, tmp_path):
    split = jobs.train_test_split(spark, sf_dir, out_dir=str(tmp_path))
    both = split.groupBy("match_id").agg(F.count_distinct("split").alias("n")).where("n > 1")
    assert both.count() == 0
    played = read_deliveries(spark, sf_dir).where("match_type = 'T20' AND dt > DATE'2015-12-31'").select("match_id").distinct()
    assert split.select("match_id").distinct().count() == played.count()


def test_feature_snapshot(spark, duck, sf_dir):
    df = jobs.feature_snapshot(spark, sf_dir)
    assert len(df.columns) == 5 + 50 + 25
    assert_same(df, duck, jobs.FEATURE_SNAPSHOT_SQL)


def test_people_csv_and_views(spark, sf_dir, tmp_path):
    from crease.sources.tables import read_people_csv, read_table, register_views
    people = read_table(spark, sf_dir, "people")
    people.select("identifier", "name", "unique_name").write.option("header", True).csv(str(tmp_path / "p"))
    back = read_people_csv(spark, str(tmp_path / "p"))
    assert back.count() == people.count() and back.columns[:3] == ["identifier", "name", "unique_name"]
    assert "deliveries" in register_views(spark, sf_dir)
    assert spark.sql("SELECT count(*) FROM people").first()[0] == people.count()


def test_squad_features(spark, duck, sf_dir):
    assert_same(jobs.squad_features(spark, sf_dir), duck, jobs.SQUAD_FEATURES_SQL)


def test_squad_prediction_is_consistent(spark, sf_dir, tmp_path):
    ranked = jobs.squad_prediction(spark, sf_dir, out_dir=str(tmp_path)).collect()
    snap = {(r.request_id, r.player_id) for r in jobs.feature_snapshot(spark, sf_dir).collect()}
    assert {(r.request_id, r.player_id) for r in ranked} == snap
    by_request = {}
    for r in ranked:
        by_request.setdefault(r.request_id, []).append(r)
    for rows in by_request.values():
        for r in rows:
            assert r.predicted_rank == 1 + sum(1 for o in rows if o.prediction > r.prediction)
