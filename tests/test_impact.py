"""Impact study jobs against independent SQL, and the every-batter plan against the per-batter one."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from crease.operators import impact as im
from crease.plans import impact as jobs
from tests.compare import assert_same, spark_rows

NAMES = ["with_country", "format_slice", "player_breakdown", "team_breakdown", "impact_by_grain",
         "impact_study_sql", "region_segments", "factor_consistency", "impact_summary", "all_players_impact"]


@pytest.mark.parametrize("name", NAMES)
def test_against_sql(spark, duck, sf_dir, name):
    assert_same(getattr(jobs, name)(spark, sf_dir), duck, getattr(jobs, f"{name.upper()}_SQL"))


def test_impact_study_writes_tables(spark, duck, sf_dir, tmp_path):
    assert_same(jobs.impact_study(spark, sf_dir, out_dir=str(tmp_path)), duck, jobs.IMPACT_STUDY_SQL)
    grains = {p.name for p in (tmp_path / "impact_grains").iterdir() if p.name.startswith("grain=")}
    assert grains == {f"grain={g}" for g in im.GRAINS}
    segments = {p.name for p in (tmp_path / "impact_segments").iterdir() if p.name.startswith("segment=")}
    assert segments <= {"segment=Home", "segment=Away", "segment=SENA", "segment=Subcontinent"} and segments
    assert (tmp_path / "impact_summary").exists()


def test_all_players_equals_per_batter(spark, sf_dir):
    everyone = jobs.all_players_impact(spark, sf_dir).cache()
    ids = [r.player_id for r in everyone.groupBy("player_id").count()
           .orderBy(F.col("count").desc(), "player_id").limit(2).collect()]
    ids += [r.player_id for r in everyone.orderBy("player_id").limit(1).collect()]
    try:
        for pid in ids:
            one = jobs.impact_by_grain(spark, sf_dir, player_id=pid).where(F.col("grain") == "year")
            want = one.select(F.lit(pid).alias("player_id"), *[c for c in everyone.columns if c != "player_id"])
            got = everyone.where(F.col("player_id") == pid)
            assert spark_rows(got)[1] == spark_rows(want)[1], pid
    finally:
        everyone.unpersist()


def test_runs_factor_case(spark):
    player = spark.createDataFrame([("year", None, None, 2020, None, 40, 10, 1, 1, 1, 40.0, 400.0)],
                                   "grain string, season string, country string, year int, opponent string, "
                                   "runs bigint, deliveries bigint, matches bigint, innings bigint, "
                                   "dismissals bigint, average double, strike_rate double")
    team = player.withColumn("runs", F.lit(260).cast("bigint"))
    assert im.impact_factors(player, team, 7.5).first().runs_factor == pytest.approx(1.0)
    assert im.impact_factors(player, team, 7.0).first().runs_factor == pytest.approx(0.9333, abs=1e-4)
