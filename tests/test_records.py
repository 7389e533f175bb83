"""Scorecards, records and ground conditions against SQL, and the laws of the repair."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from crease.operators.records import BALL_KEYS, repair_matches
from crease.plans import records as jobs
from crease.sources.tables import read_deliveries
from tests.compare import assert_same, spark_rows


@pytest.mark.parametrize("name", ["match_scorecards", "career_records", "venue_conditions"])
def test_against_sql(spark, duck, sf_dir, name):
    assert_same(getattr(jobs, name)(spark, sf_dir), duck, getattr(jobs, f"{name.upper()}_SQL"))


def test_one_scorecard_is_part_of_all(spark, small_dir):
    cards = jobs.match_scorecards(spark, small_dir)
    one = cards.where("balls_bowled > 0 and balls > 0").orderBy("match_id", "player_id").first()
    found = jobs.match_scorecards(spark, small_dir, one.match_id, one.dt, one.player_id).collect()
    assert found == [one]
    of_player = jobs.match_scorecards(spark, small_dir, player_id=one.player_id)
    assert spark_rows(of_player) == spark_rows(cards.where(F.col("player_id") == one.player_id))


def test_repair_keeps_one_copy_and_settles(spark, small_dir, tmp_path):
    stored = read_deliveries(spark, small_dir)
    repaired = jobs.repair_deliveries(spark, small_dir, str(tmp_path / "out"))
    assert repaired.columns == stored.columns
    assert repaired.groupBy("match_id").agg(F.countDistinct("dt").alias("days")).where("days > 1").count() == 0
    assert repaired.count() == repaired.select(BALL_KEYS).distinct().count()
    first = stored.select("match_id").distinct().orderBy("match_id").first().match_id
    match = stored.where(F.col("match_id") == first)
    match = match.where(F.col("dt") == match.agg(F.max("dt")).first()[0]).dropDuplicates(BALL_KEYS)
    # Made up for the test: the same match stored again under a later day, twice.
    later = match.withColumn("dt", F.lit(dt.date(2030, 1, 1)))
    once = repair_matches(match.unionByName(later).unionByName(later), match.limit(0))
    assert spark_rows(once) == spark_rows(later)
    assert spark_rows(repair_matches(match.unionByName(later), match)) == spark_rows(match)
    assert spark_rows(repair_matches(once, match.limit(0))) == spark_rows(once)


def test_a_match_without_a_date_stays(spark, small_dir):
    stored = read_deliveries(spark, small_dir)
    undated = stored.where(F.col("match_id") == stored.agg(F.min("match_id")).first()[0]).withColumn("dt", F.lit(None).cast("date"))
    kept = repair_matches(undated.unionByName(undated), undated.limit(0))
    assert spark_rows(kept) == spark_rows(undated.dropDuplicates(BALL_KEYS))


def test_repaired_matches_come_dealt_by_day(spark, small_dir):
    stored = read_deliveries(spark, small_dir).withColumn("dt", F.lit(dt.date(2030, 1, 1)))
    repaired = repair_matches(stored, stored.limit(0))
    assert repaired.select(F.spark_partition_id()).distinct().count() == 1
    assert repaired.count() == stored.select(BALL_KEYS).distinct().count()
