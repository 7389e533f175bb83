"""Jobs answering form-before-a-date requests, and match opponents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.functions.joins import broadcast_if_small
from crease.operators import lookback as lk
from crease.operators import stages
from crease.plans.stages import feature_balls
from crease.sources.tables import read_table


def _requests(spark, data_dir):
    return read_table(spark, data_dir, "lookback_requests")


def _history_balls(spark: SparkSession, data_dir: str, requests: DataFrame, player_col: str) -> DataFrame:
    """Feature balls that some request can see: within the requests' overall date span, of requested players.

    The span (one row computed from the requests) becomes a plain date
    predicate, so a date-partitioned table is pruned; the players are a
    size-checked broadcast semi-join. Neither can drop a row that a request's
    interval would include.
    """
    span = requests.agg(F.min(F.expr("date_sub(dt, lookback_days)")).alias("lo"), F.max("dt").alias("hi")).first()
    balls = feature_balls(spark, data_dir)
    if span.lo is None:
        return balls.where(F.lit(False))
    balls = balls.where((F.col("dt") > F.lit(span.lo)) & (F.col("dt") < F.lit(span.hi)))
    players = broadcast_if_small(requests.select(F.col("player_id").alias(player_col)).distinct())
    return balls.join(players, player_col, "left_semi")


def batting_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batting form of each requested player before the requested day."""
    requests = _requests(spark, data_dir)
    balls = _history_balls(spark, data_dir, requests, "batter_id")
    return lk.batting_lookback(requests, stages.batter_match(None, stages.role_rows(balls, ("bat",), names=False)))


def bowling_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bowling form of each requested player before the requested day."""
    requests = _requests(spark, data_dir)
    balls = _history_balls(spark, data_dir, requests, "bowler_id")
    return lk.bowling_lookback(requests, stages.bowler_match(None, stages.role_rows(balls, ("bowl",), names=False)))


def fielding_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fielding dismissals of each requested player before the requested day."""
    requests = _requests(spark, data_dir)
    roles = stages.role_rows(_history_balls(spark, data_dir, requests, "wicket_fielder_id"), ("field",), names=False)
    rows = roles.where(F.col("field_records") > 0).select(
        "player_id", "match_id", "dt", "venue_name", F.col("fielding").alias("fielding_wicket_sum"))
    return lk.fielding_lookback(requests, rows)


def opponent_batting_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batting form against the requested bowlers."""
    requests = _requests(spark, data_dir).where(F.col("opponent_ids").isNotNull())
    return lk.opponent_batting_lookback(requests, _history_balls(spark, data_dir, requests, "batter_id"))


def opponent_bowling_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bowling form against the requested batters."""
    requests = _requests(spark, data_dir).where(F.col("opponent_ids").isNotNull())
    return lk.opponent_bowling_lookback(requests, _history_balls(spark, data_dir, requests, "bowler_id"))


def match_opponents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opposing bowlers and batters of each team in each T20 match."""
    return lk.match_opponents(feature_balls(spark, data_dir))


# Independent SQL (DuckDB dialect) stating what each job returns, as a plain range join per request;
# the tests compare the jobs with it.
_SCOPE = "match_type = 'T20' AND dt > DATE '2015-12-31'"
_IN_RANGE = ("h.player_id = q.player_id AND h.dt > q.dt - q.lookback_days AND h.dt < q.dt "
             "AND (q.venue_name IS NULL OR h.venue_name = q.venue_name)")

BATTING_LOOKBACK_SQL = f"""
WITH h AS (SELECT batter_id AS player_id, venue_name, dt, batter_runs AS r,
                  CASE WHEN wicket_player_id = batter_id THEN 1 ELSE 0 END AS o FROM deliveries WHERE {_SCOPE}),
s AS (SELECT q.request_id, sum(h.r)::BIGINT AS runs, count(h.r)::BIGINT AS balls, sum(h.o)::BIGINT AS dismissals
      FROM lookback_requests q LEFT JOIN h ON {_IN_RANGE} GROUP BY q.request_id)
SELECT request_id, CASE WHEN balls = 0 THEN NULL ELSE runs END AS runs, CASE WHEN balls = 0 THEN NULL ELSE balls END AS balls,
  CASE WHEN balls = 0 THEN NULL ELSE dismissals END AS dismissals,
  CASE WHEN balls = 0 THEN NULL ELSE runs * 100 / balls END AS strike_rate,
  CASE WHEN balls = 0 THEN NULL ELSE runs / (dismissals + 1) END AS average
FROM s
"""

BOWLING_LOOKBACK_SQL = f"""
WITH h AS (SELECT bowler_id AS player_id, venue_name, dt, total_runs AS r, is_wicket AS w FROM deliveries
           WHERE {_SCOPE}),
s AS (SELECT q.request_id, sum(h.r)::BIGINT AS runs, count(h.r)::BIGINT AS n, sum(h.w)::BIGINT AS wickets
      FROM lookback_requests q LEFT JOIN h ON {_IN_RANGE} GROUP BY q.request_id)
SELECT request_id, CASE WHEN n = 0 THEN NULL ELSE runs END AS runs, CASE WHEN n = 0 THEN NULL ELSE n END AS deliveries,
  CASE WHEN n = 0 THEN NULL ELSE wickets END AS wickets,
  CASE WHEN n = 0 THEN NULL ELSE n / (wickets + 1) END AS strike_rate,
  CASE WHEN n = 0 THEN NULL ELSE runs / (wickets + 1) END AS average,
  CASE WHEN n = 0 THEN NULL ELSE runs * 6 / n END AS economy
FROM s
"""

FIELDING_LOOKBACK_SQL = f"""
WITH f AS (SELECT wicket_fielder_id AS player_id, match_id, dt,
                  sum(CASE WHEN wicket_player_id = batter_id THEN 1 ELSE 0 END) AS fw
           FROM deliveries WHERE {_SCOPE} AND wicket_fielder_id IS NOT NULL GROUP BY ALL),
mv AS (SELECT DISTINCT match_id, dt, venue_name FROM deliveries),
h AS (SELECT f.*, mv.venue_name FROM f JOIN mv USING (match_id, dt))
SELECT q.request_id, sum(h.fw)::BIGINT AS fielding_dismissals
FROM lookback_requests q LEFT JOIN h ON {_IN_RANGE} GROUP BY q.request_id
"""

OPPONENT_BATTING_LOOKBACK_SQL = f"""
WITH q AS (SELECT * FROM lookback_requests WHERE opponent_ids IS NOT NULL),
h AS (SELECT batter_id AS player_id, bowler_id, venue_name, dt, batter_runs AS r,
             CASE WHEN wicket_player_id = batter_id THEN 1 ELSE 0 END AS o FROM deliveries WHERE {_SCOPE}),
s AS (SELECT q.request_id, sum(h.r)::BIGINT AS runs, count(h.r)::BIGINT AS balls, sum(h.o)::BIGINT AS dismissals
      FROM q LEFT JOIN h ON {_IN_RANGE} AND list_contains(q.opponent_ids, h.bowler_id) GROUP BY q.request_id)
SELECT request_id, CASE WHEN balls = 0 THEN NULL ELSE runs END AS runs, CASE WHEN balls = 0 THEN NULL ELSE balls END AS balls,
  CASE WHEN balls = 0 THEN NULL ELSE dismissals END AS dismissals,
  CASE WHEN balls = 0 THEN NULL ELSE runs * 100 / balls END AS strike_rate,
  CASE WHEN balls = 0 THEN NULL ELSE runs / (dismissals + 1) END AS average
FROM s
"""

OPPONENT_BOWLING_LOOKBACK_SQL = f"""
WITH q AS (SELECT * FROM lookback_requests WHERE opponent_ids IS NOT NULL),
h AS (SELECT bowler_id AS player_id, batter_id, venue_name, dt, total_runs AS r, is_wicket AS w FROM deliveries
      WHERE {_SCOPE}),
s AS (SELECT q.request_id, sum(h.r)::BIGINT AS runs, count(h.r)::BIGINT AS n, sum(h.w)::BIGINT AS wickets
      FROM q LEFT JOIN h ON {_IN_RANGE} AND list_contains(q.opponent_ids, h.batter_id) GROUP BY q.request_id)
SELECT request_id, CASE WHEN n = 0 THEN NULL ELSE runs END AS runs, CASE WHEN n = 0 THEN NULL ELSE n END AS deliveries,
  CASE WHEN n = 0 THEN NULL ELSE wickets END AS wickets,
  CASE WHEN n = 0 THEN NULL ELSE n / (wickets + 1) END AS strike_rate,
  CASE WHEN n = 0 THEN NULL ELSE runs / (wickets + 1) END AS average,
  CASE WHEN n = 0 THEN NULL ELSE runs * 6 / n END AS economy
FROM s
"""

MATCH_OPPONENTS_SQL = f"""
SELECT DISTINCT match_id, dt, batter_team AS team, 'bowler' AS role, bowler_id AS opponent_id
FROM deliveries WHERE {_SCOPE}
UNION
SELECT DISTINCT match_id, dt, bowler_team AS team, 'batter' AS role, batter_id AS opponent_id
FROM deliveries WHERE {_SCOPE}
"""
