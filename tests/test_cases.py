"""Hand-worked cases: scoring bands, a hand-made match, merged overs, geography, calendar days."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from crease.functions.scoring import fantasy_points
from crease.operators import impact as im
from crease.operators import leaderboards as lb
from crease.operators import points, stages

# runs, outs, balls, fours, sixes, conceded, wickets, deliveries, maidens, fielding -> points
SCORING_CASES = [
    ((None,) * 10, 4),
    ((0, 1, 1, 0, 0) + (None,) * 5, -4),
    ((0, 0, 1, 0, 0) + (None,) * 5, -2),
    ((49, 0, 100, 0, 0) + (None,) * 5, 47),
    ((50, 0, 100, 0, 0) + (None,) * 5, 58),
    ((60, 0, 100, 0, 0) + (None,) * 5, 70),
    ((70, 0, 100, 0, 0) + (None,) * 5, 80),
    ((71, 0, 100, 0, 0) + (None,) * 5, 83),
    ((100, 1, 50, 10, 5) + (None,) * 5, 140),
    ((None,) * 5 + (24, 4, 24, 0, None), 112),
    ((None,) * 5 + (24, 5, 24, 0, None), 129),
    ((None,) * 5 + (24, 6, 24, 0, None), 170),
    ((None,) * 5 + (20, 0, 24, 0, None), 6),
    ((None,) * 5 + (19, 0, 24, 1, None), 16),
    ((None,) * 9 + (2,), 18),
]


def test_scoring_cases(spark):
    schema = ", ".join(f"c{i} bigint" for i in range(10))
    df = spark.createDataFrame([c for c, _ in SCORING_CASES], schema)
    got = [r.p for r in df.select(fantasy_points(*[F.col(f"c{i}") for i in range(10)]).alias("p")).collect()]
    assert got == [p for _, p in SCORING_CASES]


def _balls(spark, rows):
    """Made-up ball rows with just the columns the operators under test read."""
    cols = ("match_id string, dt date, venue_name string, gender string, innings_number int, over_number bigint, "
            "ball bigint, batter_id string, batter_name string, bowler_id string, bowler_name string, "
            "batter_runs bigint, total_runs bigint, is_wicket bigint, wicket_player_id string, "
            "wicket_fielder_id string, wicket_fielder_name string")
    return spark.createDataFrame(rows, cols)


def test_one_bowler_one_over_in_two_innings_is_one_over(spark):
    d = dt.date(2020, 1, 1)
    rows = [("m", d, "V", "male", inn, 0, b, "x", "X", "b", "B", 0, 0, 0, None, None, None)
            for inn in (0, 1) for b in range(3)]
    bowl = stages.bowler_match(_balls(spark, rows)).first()
    assert (bowl.deliveries, bowl.maiden_count) == (6, 1)


def test_calendar_days_across_a_clock_change(spark):
    spark.conf.set("spark.sql.session.timeZone", "Europe/London")
    try:
        rows = [("m1", dt.date(2020, 10, 10), "V", "male", 0, 0, 0, "x", "X", "b", "B", 1, 1, 0, None, None, None),
                ("m2", dt.date(2020, 11, 9), "V", "male", 0, 0, 0, "x", "X", "b", "B", 2, 2, 0, None, None, None)]
        got = sorted(r.batter_runs_30D for r in stages.batter_match_stage(_balls(spark, rows)).collect())
        assert got == [1, 3]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_interval_edges_of_rolling_form(spark):
    rows = []
    for i, (d, v, r) in enumerate([(dt.date(2020, 1, 1), "X", 10), (dt.date(2020, 1, 31), "Y", 20),
                                   (dt.date(2020, 2, 1), "X", 30), (dt.date(2020, 2, 1), "X", 5)]):
        rows.append((f"m{i}", d, v, "male", 0, 0, 0, "p", "P", "b", "B", r, r, 0, None, None, None))
    got = {r.match_id: (r.batter_runs_30D, r.batter_runs_1000D_venue)
           for r in stages.batter_match_stage(_balls(spark, rows)).collect()}
    assert got == {"m0": (10, 10), "m1": (30, 20), "m2": (55, 45), "m3": (55, 45)}


def test_country_lookup_rules(spark):
    matches = spark.createDataFrame([("a", "C1", "G1"), ("b", None, "G1"), ("c", "C9", "G1"), ("d", None, "G9")],
                                    "match_id string, city string, venue_name string")
    cities = spark.createDataFrame([("C1", "India")], "city string, country string")
    grounds = spark.createDataFrame([("G1", "England")], "venue_name string, country string")
    got = {r.match_id: r.country for r in im.with_country(matches, cities, grounds).collect()}
    assert got == {"a": "India", "b": "England", "c": None, "d": None}


def test_progression_restarts_in_each_match(spark):
    d = dt.date(2020, 1, 1)
    rows = [(m, d, "V", "male", 0, 0, b, "x", "X", "b", "B", 1, 1, 0, None, None, None)
            for m in ("m1", "m2") for b in range(3)]
    got = sorted((r.match_id, r.n, r.runs_so_far) for r in lb.innings_progression(_balls(spark, rows)).collect())
    assert got == [("m1", 1, 1), ("m1", 2, 2), ("m1", 3, 3), ("m2", 1, 1), ("m2", 2, 2), ("m2", 3, 3)]


def test_non_striker_run_out_counts_in_studies(spark):
    d = dt.date(2020, 1, 1)
    rows = [("m", d, "V", "male", 3, 0, b, "x", "X", "b", "B", 1, 1, 1 if b == 2 else 0,
             "y" if b == 2 else None, None, None) for b in range(3)]
    rows += [("m", d, "V", "male", 3, 0, 3, "y", "Y", "b", "B", 0, 0, 0, None, None, None)]
    balls = _balls(spark, rows).withColumn("match_type", F.lit("Test"))
    stats = {r.batter_id: r.dismissals for r in lb.fourth_innings_batting(balls, 0).collect()}
    assert stats == {"x": 1, "y": 1}
    assert stages.batter_match(balls).where("player_id = 'y'").first().dismissals == 0


@pytest.mark.parametrize("k", [1, 3])
def test_top_k_keeps_ties(spark, k):
    d = dt.date(2020, 1, 1)
    pts = spark.createDataFrame([("a", "m", d, 9), ("b", "m", d, 9), ("c", "m", d, 5)],
                                "player_id string, match_id string, dt date, fantasy_points bigint")
    got = points.match_top(pts, k).count()
    assert got == (2 if k == 1 else 3)


def test_progression_with_stored_copies(spark):
    d = dt.date(2020, 1, 1)
    rows = [("m", d, "V", "male", 0, 0, b, "x", "X", "b", "B", r, r, 0, None, None, None)
            for b, r, copies in [(0, 4, 3), (1, 0, 1), (2, 6, 2)] for _ in range(copies)]
    got = sorted((r.n, r.ball, r.runs_so_far) for r in lb.innings_progression(_balls(spark, rows)).collect())
    assert got == [(1, 0, 4), (2, 0, 8), (3, 0, 12), (4, 1, 12), (5, 2, 18), (6, 2, 24)]


def test_heavy_date_is_spread_over_tasks(spark, tmp_path):
    import os
    from crease.sources.tables import write_by_date
    d1, d2 = dt.date(2020, 1, 1), dt.date(2020, 1, 2)
    # Made-up rows: one heavy date and one light date.
    df = spark.createDataFrame([(i, d1) for i in range(1000)] + [(i, d2) for i in range(10)], "x long, dt date")
    counts = df.groupBy("dt").agg(F.count(F.lit(1)).alias("rows"))
    write_by_date(df, str(tmp_path / "t"), rows_per_day=counts, rows_per_task=100)
    files = {p: [f for f in os.listdir(tmp_path / "t" / p) if f.endswith(".parquet")]
             for p in os.listdir(tmp_path / "t") if p.startswith("dt=")}
    assert len(files["dt=2020-01-01"]) > 1 and len(files["dt=2020-01-02"]) == 1
    back = spark.read.parquet(str(tmp_path / "t"))
    assert back.count() == 1010 and back.select("x", "dt").distinct().count() == 1010
