"""Jobs for scorecards, career records and ground conditions, and the repair of the stored deliveries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.operators import chases, records
from crease.operators.stages import role_rows
from crease.plans.ingest import flatten_deliveries
from crease.plans.stages import feature_balls
from crease.session import job_folder, materialize, output_path
from crease.sources.tables import DELIVERIES_SCHEMA, DELIVERY_COLUMNS, read_back, read_deliveries


def match_scorecards(spark: SparkSession, data_dir: str, match_id: str | None = None, dt: date | str | None = None,
                     player_id: str | None = None) -> DataFrame:
    """Every player's batting, bowling and fielding line in each T20 match, or in one match, on one day or of one player."""
    balls = feature_balls(spark, data_dir)
    if match_id is not None:
        balls = balls.where(F.col("match_id") == match_id)
    if dt is not None:
        balls = balls.where(F.col("dt") == F.lit(dt).cast("date"))
    if player_id is not None:
        balls = balls.where(F.lit(player_id).isin(F.col("batter_id"), F.col("bowler_id"), F.col("wicket_fielder_id")))
    cards = records.match_scorecards(role_rows(balls))
    return cards if player_id is None else cards.where(F.col("player_id") == player_id)


def career_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Career batting and bowling records of every player in every format."""
    return records.career_records(read_deliveries(spark, data_dir))


def win_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely the chasing side is to win before every ball of each T20 chase."""
    return chases.win_probability(read_deliveries(spark, data_dir))


def venue_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each ground plays in T20: first-innings totals, and how often chasing sides and toss winners win."""
    return records.venue_conditions(read_deliveries(spark, data_dir))


def repair_deliveries(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes and returns the deliveries with every landed match replaced and one copy of each other match."""
    path = output_path(spark, "deliveries", job_folder(spark, "repair_deliveries", out_dir))
    landed = materialize(flatten_deliveries(spark, data_dir).select(DELIVERY_COLUMNS), "landed")
    # The rows come dealt and sorted by day, so each day is one file without another shuffle.
    records.repair_matches(read_deliveries(spark, data_dir), landed).write.mode("overwrite").partitionBy("dt").parquet(path)
    return read_back(spark, path, DELIVERIES_SCHEMA)


# Independent SQL (DuckDB dialect) stating what each job returns; the tests compare the jobs with it.
_LATEST = """latest AS (
  SELECT DISTINCT ON (match_id, innings_number, over_number, ball) * FROM deliveries
  SEMI JOIN (SELECT match_id, max(dt) AS dt FROM deliveries GROUP BY match_id) AS last USING (match_id, dt))"""

MATCH_SCORECARDS_SQL = """
WITH t20 AS (SELECT * FROM deliveries WHERE match_type = 'T20' AND dt > DATE '2015-12-31'),
bat AS (SELECT match_id, dt, batter_id AS player_id, max(batter_name) AS a, sum(batter_runs)::BIGINT AS runs, count(*) AS balls,
  count(*) FILTER (wicket_player_id = batter_id) AS dismissals, count(*) FILTER (batter_runs IN (4, 5)) AS boundaries_count,
  count(*) FILTER (batter_runs >= 6) AS sixes_count FROM t20 GROUP BY ALL),
overs AS (SELECT match_id, dt, bowler_id AS player_id, over_number, max(bowler_name) AS b, sum(total_runs) AS r, count(*) AS n, sum(is_wicket) AS w
  FROM t20 GROUP BY ALL),
bowl AS (SELECT match_id, dt, player_id, max(b) AS b, sum(r)::BIGINT AS runs_conceded, sum(n)::BIGINT AS balls_bowled, sum(w)::BIGINT AS wickets,
  count(*) FILTER (r = 0) AS maidens FROM overs GROUP BY ALL),
field AS (SELECT match_id, dt, wicket_fielder_id AS player_id, max(wicket_fielder_name) AS f,
  count(*) FILTER (wicket_player_id = batter_id) AS fielding_dismissals FROM t20 WHERE wicket_fielder_id IS NOT NULL GROUP BY ALL)
SELECT match_id, dt, player_id, greatest(a, b, f) AS player_name, runs, balls, dismissals, boundaries_count, sixes_count, runs_conceded,
  balls_bowled, wickets, maidens, fielding_dismissals
FROM bat FULL JOIN bowl USING (match_id, dt, player_id) FULL JOIN field USING (match_id, dt, player_id)
"""

CAREER_RECORDS_SQL = f"""
WITH {_LATEST},
bat AS (SELECT match_type, gender, batter_id AS player_id, match_id, innings_number, max(batter_name) AS name, sum(batter_runs) AS r
  FROM latest GROUP BY ALL),
bats AS (SELECT match_type, gender, player_id, max(name) AS a, count(*) AS innings_batted, sum(r)::BIGINT AS runs, max(r)::BIGINT AS highest_score,
  count(*) FILTER (r BETWEEN 50 AND 99) AS fifties, count(*) FILTER (r >= 100) AS hundreds FROM bat GROUP BY ALL),
outs AS (SELECT match_type, gender, wicket_player_id AS player_id, count(*) AS n FROM latest GROUP BY ALL),
bowl AS (SELECT match_type, gender, bowler_id AS player_id, match_id, innings_number, max(bowler_name) AS name, sum(total_runs) AS r, sum(is_wicket) AS w
  FROM latest GROUP BY ALL),
bowls AS (SELECT match_type, gender, player_id, max(name) AS b, count(*) AS innings_bowled, sum(r)::BIGINT AS runs_conceded, sum(w)::BIGINT AS wickets,
  count(*) FILTER (w >= 5) AS five_wickets, first(w ORDER BY w DESC, r)::BIGINT AS best_wickets, first(r ORDER BY w DESC, r)::BIGINT AS best_runs
  FROM bowl GROUP BY ALL)
SELECT match_type, gender, player_id, greatest(a, b) AS player_name, coalesce(innings_batted, 0) AS innings_batted, coalesce(runs, 0) AS runs,
  highest_score, coalesce(fifties, 0) AS fifties, coalesce(hundreds, 0) AS hundreds, coalesce(n, 0) AS dismissals,
  coalesce(runs, 0) / nullif(coalesce(n, 0), 0) AS batting_average, coalesce(innings_bowled, 0) AS innings_bowled,
  coalesce(runs_conceded, 0) AS runs_conceded, coalesce(wickets, 0) AS wickets, coalesce(five_wickets, 0) AS five_wickets, best_wickets, best_runs,
  runs_conceded / nullif(wickets, 0) AS bowling_average
FROM bats FULL JOIN bowls USING (match_type, gender, player_id) LEFT JOIN outs USING (match_type, gender, player_id)
"""

VENUE_CONDITIONS_SQL = f"""
WITH {_LATEST},
totals AS (SELECT match_id, venue_name, gender, toss, innings_number, batter_team, sum(total_runs) AS r
  FROM latest WHERE match_type = 'T20' GROUP BY ALL),
matches AS (SELECT a.venue_name, a.gender, a.r AS first, b.r > a.r AS chased, a.toss,
    CASE WHEN a.r > b.r THEN a.batter_team WHEN b.r > a.r THEN b.batter_team END AS winner
  FROM totals a JOIN totals b ON a.match_id = b.match_id AND a.innings_number = 0 AND b.innings_number = 1)
SELECT venue_name, gender, count(*) AS n_matches, avg(first) AS first_innings_mean, count(winner) AS n_decided,
  count(*) FILTER (chased) / nullif(count(winner), 0) AS chase_win_share, count(*) FILTER (winner = toss) / nullif(count(winner), 0) AS toss_win_share
FROM matches GROUP BY ALL
"""
