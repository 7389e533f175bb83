"""Role stages, fantasy points and head-to-head form against independent SQL."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from crease.operators.rolling import trailing_sum
from crease.operators.stages import role_rows
from crease.plans import stages
from tests.compare import assert_same


def test_batter_match_stage(spark, duck, sf_dir, tmp_path):
    df = stages.batter_match_stage(spark, sf_dir, out_dir=str(tmp_path))
    assert_same(df, duck, stages.BATTER_MATCH_STAGE_SQL)


def test_bowler_match_stage(spark, duck, sf_dir, tmp_path):
    df = stages.bowler_match_stage(spark, sf_dir, out_dir=str(tmp_path))
    assert_same(df, duck, stages.BOWLER_MATCH_STAGE_SQL)


def test_fielder_match_stage(spark, duck, sf_dir, tmp_path):
    df = stages.fielder_match_stage(spark, sf_dir, out_dir=str(tmp_path))
    assert_same(df, duck, stages.FIELDER_MATCH_STAGE_SQL)


def test_fantasy_points(spark, duck, sf_dir):
    assert_same(stages.fantasy_points(spark, sf_dir), duck, stages.FANTASY_POINTS_SQL)


def test_match_top11(spark, duck, sf_dir):
    assert_same(stages.match_top11(spark, sf_dir), duck, stages.MATCH_TOP11_SQL)


def test_batter_vs_bowler(spark, duck, sf_dir):
    assert_same(stages.batter_vs_bowler(spark, sf_dir), duck, stages.BATTER_VS_BOWLER_SQL)


def test_counts_never_shrink_as_the_horizon_grows(spark, sf_dir, tmp_path):
    from pyspark.sql import functions as F
    df = stages.batter_match_stage(spark, sf_dir, out_dir=str(tmp_path))
    bad = F.lit(False)
    for stem in ["batter_runs", "balls_faced", "dismissals", "boundary_count", "six_count"]:
        bad = bad | (F.col(f"{stem}_30D") > F.col(f"{stem}_90D")) | (F.col(f"{stem}_90D") > F.col(f"{stem}_300D")) \
            | (F.col(f"{stem}_300D") > F.col(f"{stem}_1000D")) | (F.col(f"{stem}_1000D_venue") > F.col(f"{stem}_1000D"))
    assert df.where(bad).count() == 0
    assert df.where(F.col("batter_runs_30D") < F.col("batter_run_sum")).count() == 0


def test_maidens_of_a_long_match_without_sorting(spark):
    # Made up for the test: one bowler's 131 overs, every second one without runs.
    balls = spark.range(131 * 6).selectExpr(
        "'m' as match_id", "date'2024-01-01' as dt", "'v' as venue_name", "'male' as gender", "'a' as batter_id", "'b' as bowler_id", "'A' as batter_name",
        "if(id % 2 = 0, 'B', 'BB') as bowler_name", "cast(null as string) as wicket_player_id", "cast(null as string) as wicket_fielder_id",
        "cast(null as string) as wicket_fielder_name", "0L as batter_runs", "id div 6 % 2 as total_runs", "0L as is_wicket", "id div 6 as over_number")
    for names in (True, False):
        found = role_rows(balls, names=names).where("bowl_balls > 0").first()
        assert (found.bowl_balls, found.bowl_runs, found.bowl_maidens) == (786, 390, 66)
    assert "SortAggregate" not in role_rows(balls, names=False)._jdf.queryExecution().executedPlan().toString()


def test_role_records_are_built_by_compiled_code(spark, small_dir):
    # A lambda function in the plan would have Spark interpret all that it encloses, for every ball.
    assert "lambda" not in role_rows(stages.feature_balls(spark, small_dir))._jdf.queryExecution().optimizedPlan().toString()


def test_trailing_sums_are_those_of_a_sliding_window(spark):
    rows = spark.range(400).selectExpr("id % 3 as player", "cast(id * id % 701 as int) as day", "if(id % 5 < 3, null, id % 7) as runs").groupBy("player", "day").agg(F.sum("runs").alias("runs"))
    by_day = Window.partitionBy("player").orderBy("day")
    for first, last in ((-30, 0), (-29, -1), (-2, 0)):
        both = rows.select(trailing_sum("runs", by_day, first, last).alias("found"), F.sum("runs").over(by_day.rangeBetween(first, last)).alias("expected"))
        assert both.where("not found <=> expected").count() == 0
    assert "RangeFrame, -" not in rows.select(trailing_sum("runs", by_day, -30))._jdf.queryExecution().executedPlan().toString()
