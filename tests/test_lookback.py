"""Lookback requests against a plain range join in SQL, and the interval edges."""

from __future__ import annotations

import datetime as dt

import pytest

from crease.operators import lookback as lk
from crease.plans import lookback as jobs
from tests.compare import assert_same

NAMES = ["batting_lookback", "bowling_lookback", "fielding_lookback", "opponent_batting_lookback",
         "opponent_bowling_lookback", "match_opponents"]


@pytest.mark.parametrize("name", NAMES)
def test_against_sql(spark, duck, sf_dir, name):
    assert_same(getattr(jobs, name)(spark, sf_dir), duck, getattr(jobs, f"{name.upper()}_SQL"))


@pytest.mark.parametrize("block", [1, 7, 64, 5000])
def test_interval_edges(spark, block):
    d = dt.date
    stage = spark.createDataFrame(
        [("p", "X", d(2020, 1, 1), 10, 1, 0), ("p", "Y", d(2020, 1, 31), 20, 1, 0),
         ("p", "X", d(2020, 2, 1), 30, 1, 1), ("p", "X", d(2020, 2, 1), 5, 1, 0)],
        "player_id string, venue_name string, dt date, batter_run_sum bigint, balls_faced bigint, dismissals bigint")
    reqs = spark.createDataFrame(
        [(1, "p", d(2020, 1, 1), 30, None), (2, "p", d(2020, 1, 31), 30, None), (3, "p", d(2020, 2, 1), 30, None),
         (4, "p", d(2020, 2, 2), 30, "X"), (5, "q", d(2020, 2, 2), 30, None), (6, "p", d(2020, 3, 2), 30, None)],
        "request_id bigint, player_id string, dt date, lookback_days int, venue_name string")
    got = {r.request_id: r.runs for r in lk.batting_lookback(reqs, stage, block).collect()}
    # Both ends are open: 2020-01-01 is exactly 30 days before 2020-01-31 and drops out.
    assert got == {1: None, 2: None, 3: 20, 4: 35, 5: None, 6: None}


def test_scorecards(spark, duck, sf_dir):
    from crease.operators import stages
    from crease.plans.stages import feature_balls
    balls = feature_balls(spark, sf_dir)
    some = duck.sql("SELECT DISTINCT batter_id, match_id, dt FROM deliveries WHERE match_type = 'T20' "
                    "AND dt > DATE '2015-12-31' ORDER BY 2, 1 LIMIT 5").fetchall()
    reqs = spark.createDataFrame([(p, m, d) for p, m, d in some] + [("nobody", some[0][1], some[0][2])],
                                 "player_id string, match_id string, dt date")
    bat = {r.player_id: r for r in lk.batting_scorecard(reqs, stages.batter_match(balls)).collect()}
    assert set(bat) == {p for p, _, _ in some}
    for p, m, d in some:
        runs, balls_n = duck.sql(f"SELECT sum(batter_runs), count(*) FROM deliveries WHERE batter_id = '{p}' "
                                 f"AND match_id = '{m}' AND dt = DATE '{d}'").fetchall()[0]
        assert (bat[p].runs, bat[p].balls) == (runs, balls_n)
    field = lk.fielding_scorecard(reqs, stages.fielder_match(balls)).collect()
    assert len(field) == 6 and any(r.fielding_dismissals is None for r in field)
    assert lk.bowling_scorecard(reqs, stages.bowler_match(balls)).where("player_id = 'nobody'").count() == 0
