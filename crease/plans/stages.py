"""Jobs for the per-match role stages and fantasy points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.operators import matchups, points, stages
from crease.operators.scope import t20_scope
from crease.session import job_folder, materialize, output_path
from crease.sources.tables import read_back, read_deliveries, write_by_date


def feature_balls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The balls the feature tables are built from: T20 matches after 2015."""
    return t20_scope(read_deliveries(spark, data_dir))


def feature_roles(spark: SparkSession, data_dir: str, roles: tuple[str, ...] = stages.ROLES, names: bool = True) -> DataFrame:
    """Per-match role measures of the feature balls, computed from one scan and written once.

    For jobs whose plan reads the role aggregate in several branches (windows
    joined back to their input); a single-branch job reads it unwritten. Jobs
    that return no player names are faster with ``names`` off.
    """
    return materialize(stages.role_rows(feature_balls(spark, data_dir), roles, names), "roles")


def rows_per_day(roles: DataFrame) -> DataFrame:
    """Rows per day of a stage's input, balls or role rows: a bound on its own rows per day, for balancing writes."""
    return roles.groupBy("dt").agg(F.count(F.lit(1)).alias("rows"))


def _write_stage(spark: SparkSession, df: DataFrame, name: str, out_dir: str | None,
                 balls: DataFrame) -> DataFrame:
    path = output_path(spark, name, out_dir)
    write_by_date(df, path, rows_per_day=rows_per_day(balls))
    return read_back(spark, path, df.schema)


def batter_match_stage(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes and returns the batting stage, partitioned by date."""
    out_dir = job_folder(spark, "batter_match_stage", out_dir)
    balls = feature_balls(spark, data_dir)
    return _write_stage(spark, stages.batter_match_stage(balls), "batter_match_stage", out_dir, balls)


def bowler_match_stage(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes and returns the bowling stage, partitioned by date."""
    out_dir = job_folder(spark, "bowler_match_stage", out_dir)
    balls = feature_balls(spark, data_dir)
    return _write_stage(spark, stages.bowler_match_stage(balls), "bowler_match_stage", out_dir, balls)


def fielder_match_stage(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes and returns the fielding stage, partitioned by date."""
    out_dir = job_folder(spark, "fielder_match_stage", out_dir)
    balls = feature_balls(spark, data_dir)
    return _write_stage(spark, stages.fielder_match_stage(balls), "fielder_match_stage", out_dir, balls)


def fantasy_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fantasy points of every player in every T20 match."""
    return points.fantasy_points(feature_balls(spark, data_dir))


def match_top11(spark: SparkSession, data_dir: str, k: int = 11) -> DataFrame:
    """The top fantasy scorers of each T20 match, ties included."""
    return points.match_top(points.fantasy_points(feature_balls(spark, data_dir)), k)


def batter_vs_bowler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Head-to-head batter against bowler form per match, with 1000-day sums."""
    return matchups.batter_vs_bowler(feature_balls(spark, data_dir))


# Independent SQL (DuckDB dialect) stating what each job above returns, over tables registered as views
# under their own names; the tests compare the jobs with it. Windows here run over the match rows
# directly, a different formulation from the daily-grain plan.
_SCOPE = "match_type = 'T20' AND dt > DATE '2015-12-31'"

_BATTER_BASE = f"""
WITH b AS (
  SELECT batter_id AS player_id, match_id, dt, venue_name,
         CAST(CASE WHEN gender = 'male' THEN 1 ELSE 0 END AS INTEGER) AS is_male,
         max(batter_name) AS batter_name,
         sum(batter_runs)::BIGINT AS batter_run_sum, count(*)::BIGINT AS balls_faced,
         sum(CASE WHEN wicket_player_id = batter_id THEN 1 ELSE 0 END)::BIGINT AS dismissals,
         sum(CASE WHEN batter_runs IN (4, 5) THEN 1 ELSE 0 END)::BIGINT AS boundary_count,
         sum(CASE WHEN batter_runs >= 6 THEN 1 ELSE 0 END)::BIGINT AS six_count
  FROM deliveries WHERE {_SCOPE}
  GROUP BY ALL
)"""


def _roll_sql(stems: dict[str, str], part: str, horizons: list[int], venue: bool) -> str:
    cols = []
    for n in horizons:
        for src, stem in stems.items():
            cols.append(f"CAST(sum({src}) OVER (PARTITION BY {part} ORDER BY dt RANGE BETWEEN INTERVAL {n} DAYS "
                        f"PRECEDING AND CURRENT ROW) AS BIGINT) AS {stem}_{n}D")
    if venue:
        for src, stem in stems.items():
            cols.append(f"CAST(sum({src}) OVER (PARTITION BY {part}, venue_name ORDER BY dt RANGE BETWEEN INTERVAL "
                        f"1000 DAYS PRECEDING AND CURRENT ROW) AS BIGINT) AS {stem}_1000D_venue")
    return ",\n  ".join(cols)


def _ratio_sql(name: str, num: str, den: str) -> str:
    return f"CASE WHEN {den} <> 0 THEN {num} / {den} ELSE CAST({num} AS DOUBLE) END AS {name}"


_H = ["30D", "90D", "300D", "1000D", "1000D_venue"]

_BATTING_STEMS = {"batter_run_sum": "batter_runs", "balls_faced": "balls_faced", "dismissals": "dismissals",
                  "boundary_count": "boundary_count", "six_count": "six_count"}
_BOWLING_STEMS = {"total_run_sum": "total_runs", "deliveries": "deliveries", "wicket_sum": "wicket_sum",
                  "maiden_count": "maiden_count"}

BATTER_MATCH_STAGE_SQL = _BATTER_BASE + f"""
, r AS (
  SELECT *, {_roll_sql(_BATTING_STEMS, 'player_id', [30, 90, 300, 1000], True)}
  FROM b
)
SELECT player_id, batter_name, match_id, dt, venue_name, is_male,
  batter_run_sum, balls_faced, dismissals, boundary_count, six_count,
  {", ".join(f"{s}_{h}" for s in _BATTING_STEMS.values() for h in _H)},
  {", ".join(_ratio_sql(f"batting_avg_{h}", f"batter_runs_{h}", f"dismissals_{h}") for h in _H)},
  {", ".join(_ratio_sql(f"batting_sr_{h}", f"batter_runs_{h}", f"balls_faced_{h}") for h in _H)}
FROM r
"""

BOWLER_MATCH_STAGE_SQL = f"""
WITH o AS (
  SELECT bowler_id AS player_id, match_id, dt, venue_name,
         CAST(CASE WHEN gender = 'male' THEN 1 ELSE 0 END AS INTEGER) AS is_male, over_number,
         max(bowler_name) AS bowler_name, sum(total_runs) AS runs, sum(is_wicket) AS wickets, count(*) AS balls
  FROM deliveries WHERE {_SCOPE}
  GROUP BY ALL
), b AS (
  SELECT player_id, match_id, dt, venue_name, is_male, max(bowler_name) AS bowler_name,
         sum(runs)::BIGINT AS total_run_sum, sum(balls)::BIGINT AS deliveries,
         sum(wickets)::BIGINT AS wicket_sum, sum(CASE WHEN runs = 0 THEN 1 ELSE 0 END)::BIGINT AS maiden_count
  FROM o GROUP BY ALL
), r AS (
  SELECT *, {_roll_sql(_BOWLING_STEMS, 'player_id', [30, 90, 300, 1000], True)}
  FROM b
)
SELECT player_id, bowler_name, match_id, dt, venue_name, is_male,
  total_run_sum, deliveries, wicket_sum, maiden_count,
  {", ".join(f"{s}_{h}" for s in _BOWLING_STEMS.values() for h in _H)},
  {", ".join(_ratio_sql(f"bowling_avg_{h}", f"total_runs_{h}", f"wicket_sum_{h}") for h in _H)},
  {", ".join(_ratio_sql(f"bowling_sr_{h}", f"deliveries_{h}", f"wicket_sum_{h}") for h in _H)},
  {", ".join(_ratio_sql(f"bowling_eco_{h}", f"total_runs_{h} * 6", f"deliveries_{h}") for h in _H)}
FROM r
"""

FIELDER_MATCH_STAGE_SQL = f"""
WITH f AS (
  SELECT wicket_fielder_id AS player_id, match_id, dt,
         CAST(CASE WHEN gender = 'male' THEN 1 ELSE 0 END AS INTEGER) AS is_male,
         max(wicket_fielder_name) AS wicket_fielder_name,
         sum(CASE WHEN wicket_player_id = batter_id THEN 1 ELSE 0 END)::BIGINT AS fielding_wicket_sum
  FROM deliveries WHERE {_SCOPE} AND wicket_fielder_id IS NOT NULL
  GROUP BY ALL
)
SELECT player_id, wicket_fielder_name, match_id, dt, is_male, fielding_wicket_sum,
  {_roll_sql({'fielding_wicket_sum': 'fielding_wicket_sum'}, 'player_id', [300, 1000], False)}
FROM f
"""

# Player-match measures of the three roles merged, then scored.
PLAYER_MATCH_POINTS_SQL = f"""
WITH bat AS (
  SELECT batter_id AS player_id, match_id, dt, sum(batter_runs) AS r, count(*) AS b,
         sum(CASE WHEN wicket_player_id = batter_id THEN 1 ELSE 0 END) AS o,
         sum(CASE WHEN batter_runs IN (4, 5) THEN 1 ELSE 0 END) AS f4,
         sum(CASE WHEN batter_runs >= 6 THEN 1 ELSE 0 END) AS s6
  FROM deliveries WHERE {_SCOPE} GROUP BY ALL
), ov AS (
  SELECT bowler_id AS player_id, match_id, dt, over_number, sum(total_runs) AS c, sum(is_wicket) AS w,
         count(*) AS d
  FROM deliveries WHERE {_SCOPE} GROUP BY ALL
), bowl AS (
  SELECT player_id, match_id, dt, sum(c) AS c, sum(w) AS w, sum(d) AS d,
         sum(CASE WHEN c = 0 THEN 1 ELSE 0 END) AS m
  FROM ov GROUP BY ALL
), fld AS (
  SELECT wicket_fielder_id AS player_id, match_id, dt,
         sum(CASE WHEN wicket_player_id = batter_id THEN 1 ELSE 0 END) AS fw
  FROM deliveries WHERE {_SCOPE} AND wicket_fielder_id IS NOT NULL GROUP BY ALL
), k AS (
  SELECT player_id, match_id, dt FROM bat UNION SELECT player_id, match_id, dt FROM bowl
  UNION SELECT player_id, match_id, dt FROM fld
), m AS (
  SELECT k.player_id, k.match_id, k.dt, bat.r, coalesce(bat.r, 0) AS r0, coalesce(bat.b, 0) AS b0,
         coalesce(bat.o, 0) AS o0, coalesce(bat.f4, 0) AS f40, coalesce(bat.s6, 0) AS s60,
         coalesce(bowl.c, 0) AS c0, coalesce(bowl.w, 0) AS w0, coalesce(bowl.d, 0) AS d0,
         coalesce(bowl.m, 0) AS m0, coalesce(fld.fw, 0) AS fw0
  FROM k LEFT JOIN bat USING (player_id, match_id, dt) LEFT JOIN bowl USING (player_id, match_id, dt)
  LEFT JOIN fld USING (player_id, match_id, dt)
), s AS (
  SELECT *, CASE WHEN b0 > 0 THEN 100 * r0 / b0 ELSE 100.0 END AS sr,
         CASE WHEN d0 > 0 THEN 6 * c0 / d0 ELSE 6.0 END AS eco FROM m
)
SELECT player_id, match_id, dt, CAST(4
  + r0 + f40 + 2 * s60
  + CASE WHEN r0 >= 100 THEN 16 WHEN r0 >= 50 THEN 8 ELSE 0 END
  + CASE WHEN sr < 50 THEN -6 WHEN sr < 60 THEN -4 WHEN sr <= 70 THEN -2 ELSE 0 END
  + CASE WHEN r = 0 AND o0 > 0 THEN -2 ELSE 0 END
  + 25 * w0 + 8 * m0 + CASE WHEN w0 = 4 THEN 8 WHEN w0 >= 6 THEN 16 ELSE 0 END
  + CASE WHEN eco < 5 THEN 4 WHEN eco < 6 THEN 2 ELSE 0 END
  + 7 * fw0 AS BIGINT) AS fantasy_points
FROM s
"""

FANTASY_POINTS_SQL = PLAYER_MATCH_POINTS_SQL

MATCH_TOP11_SQL = f"""
WITH p AS ({PLAYER_MATCH_POINTS_SQL}), r AS (
  SELECT match_id, dt, player_id, fantasy_points,
         CAST(rank() OVER (PARTITION BY match_id, dt ORDER BY fantasy_points DESC) AS INTEGER) AS actual_rank
  FROM p
)
SELECT * FROM r WHERE actual_rank <= 11
"""

BATTER_VS_BOWLER_SQL = f"""
WITH m AS (
  SELECT batter_id, bowler_id, match_id, dt, venue_name, sum(batter_runs)::BIGINT AS runs,
         count(*)::BIGINT AS balls,
         sum(CASE WHEN wicket_player_id = batter_id THEN 1 ELSE 0 END)::BIGINT AS dismissals
  FROM deliveries WHERE {_SCOPE} GROUP BY ALL
)
SELECT batter_id, bowler_id, match_id, dt, venue_name, runs, balls, dismissals,
  {_roll_sql({'runs': 'runs', 'balls': 'balls', 'dismissals': 'dismissals'}, 'batter_id, bowler_id', [1000], False)},
  CAST(sum(runs) OVER wv AS BIGINT) AS runs_1000D_venue, CAST(sum(balls) OVER wv AS BIGINT) AS balls_1000D_venue,
  CAST(sum(dismissals) OVER wv AS BIGINT) AS dismissals_1000D_venue
FROM m
WINDOW wv AS (PARTITION BY batter_id, bowler_id, venue_name ORDER BY dt
              RANGE BETWEEN INTERVAL 1000 DAYS PRECEDING AND CURRENT ROW)
"""
