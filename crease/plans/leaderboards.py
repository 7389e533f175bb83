"""Jobs for the opening-overs, fourth-innings and run-race studies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.operators import leaderboards as lb
from crease.session import job_folder, output_path
from crease.sources.tables import export_csv, read_back, read_deliveries, write_table

DEFAULT_EVENT = "Coastal Premier League"


def _powerplay(spark, data_dir, event, last_over, min_innings):
    balls = lb.powerplay_slice(read_deliveries(spark, data_dir), event, last_over)
    return lb.powerplay_batting(balls, min_innings)


def powerplay_batting(spark: SparkSession, data_dir: str, event: str = DEFAULT_EVENT, last_over: int = 6,
                      min_innings: int = 5) -> DataFrame:
    """Opening-overs batting per batter of one competition."""
    return _powerplay(spark, data_dir, event, last_over, min_innings)


def powerplay_leaders(spark: SparkSession, data_dir: str, event: str = DEFAULT_EVENT, last_over: int = 6,
                      min_innings: int = 5) -> DataFrame:
    """Top ten opening-overs batters by runs, average, strike rate and expected runs."""
    return lb.leaderboards(_powerplay(spark, data_dir, event, last_over, min_innings), lb.POWERPLAY_METRICS)


def powerplay_study(spark: SparkSession, data_dir: str, event: str = DEFAULT_EVENT, last_over: int = 6,
                    min_innings: int = 5, out_dir: str | None = None) -> DataFrame:
    """The opening-overs study: writes the per-batter table, returns the leaderboards."""
    out_dir = job_folder(spark, "powerplay_study", out_dir)
    path = output_path(spark, "powerplay_batting", out_dir)
    write_table(_powerplay(spark, data_dir, event, last_over, min_innings), path)
    return lb.leaderboards(read_back(spark, path), lb.POWERPLAY_METRICS)


def _fourth(spark, data_dir, min_innings):
    return lb.fourth_innings_batting(lb.fourth_innings_slice(read_deliveries(spark, data_dir)), min_innings)


def fourth_innings_batting(spark: SparkSession, data_dir: str, min_innings: int = 20) -> DataFrame:
    """Fourth-innings Test batting per batter."""
    return _fourth(spark, data_dir, min_innings)


def fourth_innings_leaders(spark: SparkSession, data_dir: str, min_innings: int = 20) -> DataFrame:
    """Fourth-innings leaderboards: five top tens and the lowest ten dismissal percentages."""
    return lb.leaderboards(_fourth(spark, data_dir, min_innings), lb.FOURTH_INNINGS_METRICS)


def leaderboard_frequency(spark: SparkSession, data_dir: str, min_innings: int = 20) -> DataFrame:
    """How many fourth-innings leaderboards (strike rate aside) each batter is on."""
    return lb.leaderboard_frequency(lb.leaderboards(_fourth(spark, data_dir, min_innings),
                                                    lb.FOURTH_INNINGS_METRICS))


def player_cards(spark: SparkSession, data_dir: str, min_innings: int = 20,
                 ids: list[str] | None = None) -> DataFrame:
    """Printable fourth-innings cards for chosen batters (every qualifying batter by default)."""
    return lb.player_cards(_fourth(spark, data_dir, min_innings), ids)


def compare_players(spark: SparkSession, data_dir: str, min_innings: int = 20,
                    ids: list[str] | None = None) -> DataFrame:
    """Chosen batters' fourth-innings rows side by side (every qualifying batter by default)."""
    return lb.choose_batters(_fourth(spark, data_dir, min_innings), ids)


def fourth_innings_study(spark: SparkSession, data_dir: str, min_innings: int = 20,
                         ids: list[str] | None = None, out_dir: str | None = None) -> DataFrame:
    """The fourth-innings study: writes the per-batter, frequency and card tables, returns the leaderboards."""
    out_dir = job_folder(spark, "fourth_innings_study", out_dir)
    stats_path = output_path(spark, "fourth_innings_batting", out_dir)
    write_table(_fourth(spark, data_dir, min_innings), stats_path)
    stats = read_back(spark, stats_path)
    boards = lb.leaderboards(stats, lb.FOURTH_INNINGS_METRICS)
    write_table(lb.leaderboard_frequency(boards), output_path(spark, "leaderboard_frequency", out_dir))
    write_table(lb.player_cards(stats, ids), output_path(spark, "player_cards", out_dir))
    return boards


def _event_balls(spark, data_dir, event):
    return read_deliveries(spark, data_dir).where(F.col("event_name") == event)


def qualified_batters(spark: SparkSession, data_dir: str, event: str = DEFAULT_EVENT,
                      min_runs: int = 100) -> DataFrame:
    """Batters with more than ``min_runs`` runs in a competition."""
    return lb.qualified_batters(_event_balls(spark, data_dir, event), min_runs)


def cumulative_runs(spark: SparkSession, data_dir: str, event: str = DEFAULT_EVENT,
                    min_runs: int = 100) -> DataFrame:
    """Running run totals of the competition's qualified batters on the days they batted."""
    balls = _event_balls(spark, data_dir, event)
    return lb.cumulative_runs(balls, lb.qualified_batters(balls, min_runs))


def run_race(spark: SparkSession, data_dir: str, event: str = DEFAULT_EVENT, min_runs: int = 100,
             out_dir: str | None = None) -> DataFrame:
    """The run race over every match day; also exports the batter-by-day matrix as CSV."""
    out_dir = job_folder(spark, "run_race", out_dir)
    balls = _event_balls(spark, data_dir, event)
    cum_path = output_path(spark, "cumulative_runs", out_dir)
    write_table(lb.cumulative_runs(balls, lb.qualified_batters(balls, min_runs)), cum_path)
    race = lb.run_race(read_back(spark, cum_path))
    race_path = output_path(spark, "run_race", out_dir)
    write_table(race, race_path)
    race = read_back(spark, race_path)
    # The matrix has one column per race day; the day list is bounded by the calendar.
    days = [r.dt for r in race.select("dt").distinct().orderBy("dt").collect()]
    export_csv(lb.run_race_matrix(race, days), output_path(spark, "run_race_matrix_csv", out_dir))
    return race


def innings_progression(spark: SparkSession, data_dir: str, event: str = DEFAULT_EVENT) -> DataFrame:
    """Ball-by-ball running runs and strike rate within each batter's innings of a competition."""
    return lb.innings_progression(_event_balls(spark, data_dir, event))


# Independent SQL (DuckDB dialect) stating what each job returns with its default parameters;
# the tests compare the jobs with it.
_PP = "event_name = 'Coastal Premier League' AND over_number <= 6"
_FI = "dt > DATE '2010-12-31' AND innings_number = 3 AND lower(match_type) = 'test'"


def _totals_sql(where: str) -> str:
    return f"""
WITH s AS (SELECT * FROM deliveries WHERE {where}),
t AS (SELECT batter_id, max(batter_name) AS batter_name, sum(batter_runs) AS runs, count(*) AS balls,
             count(DISTINCT match_id) AS innings FROM s GROUP BY batter_id),
o AS (SELECT wicket_player_id AS batter_id, count(*) AS outs FROM s WHERE wicket_player_id IS NOT NULL GROUP BY 1),
j AS (SELECT t.*, o.outs FROM t LEFT JOIN o USING (batter_id))"""


POWERPLAY_BATTING_SQL = _totals_sql(_PP) + """
SELECT batter_id, batter_name, runs::BIGINT AS runs, balls::BIGINT AS balls_faced, innings::BIGINT AS innings,
  coalesce(outs, 0)::BIGINT AS dismissals, runs / balls * 100 AS strike_rate,
  runs / CASE WHEN coalesce(outs, 0) = 0 THEN 1 ELSE outs END AS average,
  balls / innings AS average_balls_faced, (balls / innings) * (runs / balls * 100) / 100 AS expected_runs
FROM j WHERE innings > 5
"""

FOURTH_INNINGS_BATTING_SQL = _totals_sql(_FI) + """
, d AS (SELECT *, greatest(coalesce(outs, 0), 1) AS dis FROM j)
SELECT batter_id, batter_name, runs::BIGINT AS runs, balls::BIGINT AS deliveries, innings::BIGINT AS innings,
  dis::BIGINT AS dismissals, runs / dis AS runs_average, balls / dis AS deliveries_average,
  100 * runs / balls AS strike_rate, 100 * dis / innings AS dismissal_percentage
FROM d WHERE innings > 20
"""


def _leaders_sql(stats_sql: str, metrics: list[tuple[str, bool]]) -> str:
    parts = " UNION ALL ".join(
        f"SELECT '{m}' AS metric, batter_id, batter_name, CAST({m} AS DOUBLE) AS value, "
        f"{'-' if desc else ''}CAST({m} AS DOUBLE) AS k FROM st" for m, desc in metrics)
    return f"""
WITH st AS ({stats_sql}), l AS ({parts}),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY metric ORDER BY k, batter_id) AS INTEGER) AS position FROM l)
SELECT metric, position, batter_id, batter_name, value FROM r WHERE position <= 10
"""


POWERPLAY_LEADERS_SQL = _leaders_sql(POWERPLAY_BATTING_SQL, lb.POWERPLAY_METRICS)
POWERPLAY_STUDY_SQL = POWERPLAY_LEADERS_SQL
FOURTH_INNINGS_LEADERS_SQL = _leaders_sql(FOURTH_INNINGS_BATTING_SQL, lb.FOURTH_INNINGS_METRICS)
FOURTH_INNINGS_STUDY_SQL = FOURTH_INNINGS_LEADERS_SQL

LEADERBOARD_FREQUENCY_SQL = f"""
WITH b AS ({FOURTH_INNINGS_LEADERS_SQL})
SELECT batter_id, max(batter_name) AS batter_name, count(*) AS n_boards FROM b
WHERE metric <> 'strike_rate' GROUP BY batter_id
"""

PLAYER_CARDS_SQL = f"""
WITH st AS ({FOURTH_INNINGS_BATTING_SQL})
SELECT batter_id, metric, round_even(CAST(v AS DOUBLE) * 100, 0) / 100 AS value FROM (
  UNPIVOT (SELECT batter_id, CAST(runs AS DOUBLE) AS RUNS, CAST(deliveries AS DOUBLE) AS DELIVERIES,
                  CAST(innings AS DOUBLE) AS INNINGS, CAST(dismissals AS DOUBLE) AS DISMISSALS,
                  runs_average AS RUNS_AVERAGE, deliveries_average AS DELIVERIES_AVERAGE,
                  strike_rate AS STRIKE_RATE, dismissal_percentage AS DISMISSAL_PERCENTAGE FROM st)
  ON COLUMNS(* EXCLUDE (batter_id)) INTO NAME metric VALUE v)
"""

COMPARE_PLAYERS_SQL = FOURTH_INNINGS_BATTING_SQL

QUALIFIED_BATTERS_SQL = """
SELECT batter_id, max(batter_name) AS batter_name, sum(batter_runs) AS runs FROM deliveries
WHERE event_name = 'Coastal Premier League' GROUP BY batter_id HAVING sum(batter_runs) > 100
"""

CUMULATIVE_RUNS_SQL = f"""
WITH q AS ({QUALIFIED_BATTERS_SQL}),
d AS (SELECT batter_id, dt, sum(batter_runs) AS runs FROM deliveries
      WHERE event_name = 'Coastal Premier League' AND batter_id IN (SELECT batter_id FROM q) GROUP BY ALL)
SELECT batter_id, dt, runs, sum(runs) OVER (PARTITION BY batter_id ORDER BY dt) AS cumulative_runs FROM d
"""

RUN_RACE_SQL = f"""
WITH c AS ({CUMULATIVE_RUNS_SQL}),
days AS (SELECT DISTINCT dt FROM c), b AS (SELECT DISTINCT batter_id FROM c)
SELECT b.batter_id, days.dt,
  coalesce((SELECT max(c2.cumulative_runs) FROM c c2 WHERE c2.batter_id = b.batter_id AND c2.dt <= days.dt), 0)::BIGINT
    AS cumulative_runs
FROM b, days
"""

INNINGS_PROGRESSION_SQL = """
SELECT batter_id, match_id, dt, innings_number,
  CAST(row_number() OVER w AS INTEGER) AS n, over_number, ball,
  sum(batter_runs) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS runs_so_far,
  100 * sum(batter_runs) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / row_number() OVER w AS strike_rate
FROM deliveries WHERE event_name = 'Coastal Premier League'
WINDOW w AS (PARTITION BY batter_id, match_id, dt, innings_number ORDER BY over_number, ball)
"""
