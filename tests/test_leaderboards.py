"""Leaderboard studies against independent SQL, plus hand-worked edge cases."""

from __future__ import annotations

import datetime as dt

import pytest

from crease.operators import leaderboards as lb
from crease.plans import leaderboards as jobs
from tests.compare import assert_same

NAMES = ["powerplay_batting", "powerplay_leaders", "fourth_innings_batting", "fourth_innings_leaders",
         "leaderboard_frequency", "player_cards", "compare_players", "qualified_batters", "cumulative_runs",
         "innings_progression"]


@pytest.mark.parametrize("name", NAMES)
def test_against_sql(spark, duck, sf_dir, name):
    assert_same(getattr(jobs, name)(spark, sf_dir), duck, getattr(jobs, f"{name.upper()}_SQL"))


def test_fourth_innings_with_lower_threshold(spark, duck, sf_dir):
    sql = jobs.FOURTH_INNINGS_LEADERS_SQL.replace("innings > 20", "innings > 2")
    df = jobs.fourth_innings_leaders(spark, sf_dir, min_innings=2)
    assert df.count() > 0
    assert_same(df, duck, sql)


def test_studies_write_and_return(spark, duck, sf_dir, tmp_path):
    assert_same(jobs.powerplay_study(spark, sf_dir, out_dir=str(tmp_path)), duck, jobs.POWERPLAY_STUDY_SQL)
    assert_same(jobs.fourth_innings_study(spark, sf_dir, min_innings=2, out_dir=str(tmp_path)), duck,
                jobs.FOURTH_INNINGS_LEADERS_SQL.replace("innings > 20", "innings > 2"))
    assert (tmp_path / "leaderboard_frequency").exists() and (tmp_path / "player_cards").exists()


def test_run_race(spark, duck, sf_dir, tmp_path):
    race = jobs.run_race(spark, sf_dir, out_dir=str(tmp_path))
    assert_same(race, duck, jobs.RUN_RACE_SQL)
    csvs = list((tmp_path / "run_race_matrix_csv").glob("*.csv"))
    header = csvs[0].read_text().splitlines()[0].split(",")
    assert header[0] == "batter_id" and len(header) == 1 + race.select("dt").distinct().count()


def test_forward_fill_case(spark):
    d1, d2, d3 = dt.date(2020, 1, 1), dt.date(2020, 1, 2), dt.date(2020, 1, 3)
    cum = spark.createDataFrame([("a", d1, 60, 60), ("a", d3, 50, 110), ("b", d2, 120, 120)],
                                "batter_id string, dt date, runs bigint, cumulative_runs bigint")
    got = {(r.batter_id, r.dt): r.cumulative_runs for r in lb.run_race(cum).collect()}
    assert got == {("a", d1): 60, ("a", d2): 60, ("a", d3): 110, ("b", d1): 0, ("b", d2): 120, ("b", d3): 120}


def test_rounding_half_even(spark):
    df = spark.createDataFrame([(109 / 200,), (115 / 200,), (1 / 8,)], "x double")
    from crease.functions.ratios import round_half_even_2
    assert [r.v for r in df.select(round_half_even_2(df.x).alias("v")).collect()] == [0.55, 0.57, 0.12]


def test_thresholds_are_strict(spark):
    d = dt.date(2020, 1, 1)
    rows = [("x", "X", f"m{i}", d, 20, None) for i in range(5)]
    balls = spark.createDataFrame(rows, "batter_id string, batter_name string, match_id string, dt date, "
                                        "batter_runs bigint, wicket_player_id string")
    assert lb.qualified_batters(balls, 100).count() == 0
    assert lb.powerplay_batting(balls, 5).count() == 0
    assert lb.powerplay_batting(balls, 4).count() == 1


def test_powerplay_slice_keeps_the_last_over(spark):
    # Made-up balls of one competition in overs 5, 6 and 7.
    rows = [("E", o, "x") for o in (5, 6, 7)] + [("Other", 1, "x")]
    balls = spark.createDataFrame(rows, "event_name string, over_number bigint, batter_id string")
    assert sorted(r.over_number for r in lb.powerplay_slice(balls, "E", 6).collect()) == [5, 6]


def test_fourth_innings_slice_edges(spark):
    # Made-up balls around the date cut, in several innings positions and spellings of the format.
    rows = [(dt.date(2010, 12, 31), 3, "Test"), (dt.date(2011, 1, 1), 3, "TEST"), (dt.date(2011, 1, 1), 2, "Test"),
            (dt.date(2011, 1, 1), 3, "MDM")]
    balls = spark.createDataFrame(rows, "dt date, innings_number int, match_type string")
    assert [(r.dt, r.match_type) for r in lb.fourth_innings_slice(balls).collect()] == [(dt.date(2011, 1, 1), "TEST")]
