"""Jobs that audit and list what the stored deliveries hold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crease.operators import audit
from crease.sources.tables import read_deliveries


def duplicate_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches stored under several dates or with repeated rows."""
    return audit.duplicate_matches(read_deliveries(spark, data_dir))


def name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player ids that appear under more than one spelling."""
    return audit.name_variants(read_deliveries(spark, data_dir))


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Formats, competitions, cities and grounds with their match counts."""
    return audit.distinct_values(read_deliveries(spark, data_dir))


def approx_distinct_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct batters and bowlers per competition and season."""
    return audit.approx_distinct_players(read_deliveries(spark, data_dir))


# Independent SQL (DuckDB dialect) stating what each job returns; the tests compare the jobs with it.
DUPLICATE_MATCHES_SQL = """
WITH r AS (SELECT *, count(*) AS n FROM deliveries GROUP BY ALL)
SELECT match_id, list_sort(list(DISTINCT dt)) AS dates, sum(n)::BIGINT AS n_rows, count(*)::BIGINT AS n_distinct_rows
FROM r GROUP BY match_id
HAVING count(DISTINCT dt) > 1 OR sum(n) > count(*)
"""

NAME_VARIANTS_SQL = """
WITH p AS (
  SELECT match_id, batter_id AS player_id, batter_name AS name FROM deliveries
  UNION ALL SELECT match_id, bowler_id, bowler_name FROM deliveries
  UNION ALL SELECT match_id, wicket_player_id, wicket_player_name FROM deliveries
  UNION ALL SELECT match_id, wicket_fielder_id, wicket_fielder_name FROM deliveries)
SELECT player_id, list_sort(list(DISTINCT name) FILTER (WHERE name IS NOT NULL)) AS names,
  CAST(count(DISTINCT name) AS INTEGER) AS n_names,
  count(DISTINCT match_id) AS n_matches
FROM p WHERE player_id IS NOT NULL GROUP BY player_id HAVING count(DISTINCT name) > 1
"""

DISTINCT_VALUES_SQL = """
SELECT 'match_type' AS column_name, match_type AS value, count(DISTINCT match_id) AS n_matches FROM deliveries GROUP BY 2
UNION ALL SELECT 'event_name', event_name, count(DISTINCT match_id) FROM deliveries GROUP BY 2
UNION ALL SELECT 'city', city, count(DISTINCT match_id) FROM deliveries GROUP BY 2
UNION ALL SELECT 'venue_name', venue_name, count(DISTINCT match_id) FROM deliveries GROUP BY 2
"""


def player_date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each player's first and latest match day and match count per format."""
    return audit.player_date_bounds(read_deliveries(spark, data_dir))


PLAYER_DATE_BOUNDS_SQL = """
WITH a AS (
  SELECT batter_id AS player_id, match_type, match_id, dt FROM deliveries
  UNION SELECT bowler_id, match_type, match_id, dt FROM deliveries
  UNION SELECT wicket_fielder_id, match_type, match_id, dt FROM deliveries WHERE wicket_fielder_id IS NOT NULL)
SELECT player_id, match_type, min(dt) AS first_dt, max(dt) AS last_dt, count(DISTINCT match_id) AS n_matches
FROM a GROUP BY player_id, match_type
"""
