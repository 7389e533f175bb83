"""Jobs for the batter impact study: one batter against team-mates, and every batter at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.operators import impact as im
from crease.session import job_folder, materialize, output_path
from crease.sources.tables import read_back, read_deliveries, read_table, write_table

DEFAULT_FORMAT = "test"
DEFAULT_HOME = "India"


def _lines(spark: SparkSession, data_dir: str, match_type: str) -> DataFrame:
    """The study's line per player and innings, from one scan of the deliveries, written for the branches that read it."""
    balls = im.study_balls(read_deliveries(spark, data_dir), read_table(spark, data_dir, "city_country"),
                           read_table(spark, data_dir, "venue_country"), match_type)
    return materialize(im.innings_lines(balls), "innings_lines")


def default_player(lines: DataFrame) -> str:
    """The batter who faced the most balls in the format (ties by id), used when no batter is named."""
    top = lines.groupBy("player_id").agg(F.sum("balls").alias("balls")).where("balls > 0").orderBy(F.desc("balls"), "player_id").first()
    if top is None:
        raise ValueError("no balls of this format")
    return top["player_id"]


def _study(spark: SparkSession, data_dir: str, player_id: str | None, match_type: str) -> tuple[DataFrame, str]:
    lines = _lines(spark, data_dir, match_type)
    return lines, player_id if player_id is not None else default_player(lines)


def with_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country and year of each stored match from the city and ground lookups."""
    return im.match_countries(read_deliveries(spark, data_dir), read_table(spark, data_dir, "city_country"),
                              read_table(spark, data_dir, "venue_country"))


def format_slice(spark: SparkSession, data_dir: str, player_id: str | None = None,
                 match_type: str = DEFAULT_FORMAT) -> DataFrame:
    """One batter's balls faced and dismissals in a format."""
    pid = player_id if player_id is not None else default_player(_lines(spark, data_dir, match_type))
    return im.format_slice(read_deliveries(spark, data_dir), pid, match_type)


def player_breakdown(spark: SparkSession, data_dir: str, player_id: str | None = None,
                     match_type: str = DEFAULT_FORMAT, keys=("season", "country", "opponent")) -> DataFrame:
    """A batter's batting measures in one format by chosen keys."""
    lines, pid = _study(spark, data_dir, player_id, match_type)
    return im.player_breakdown(lines, pid, list(keys)).drop("grain")


def team_breakdown(spark: SparkSession, data_dir: str, player_id: str | None = None,
                   match_type: str = DEFAULT_FORMAT, keys=("season", "country", "opponent")) -> DataFrame:
    """Team-mates' batting measures in the innings where the batter faced a ball."""
    lines, pid = _study(spark, data_dir, player_id, match_type)
    return im.team_breakdown(lines, pid, list(keys)).drop("grain")


def impact_by_grain(spark: SparkSession, data_dir: str, player_id: str | None = None,
                    match_type: str = DEFAULT_FORMAT, k: float = 7.5) -> DataFrame:
    """A batter's impact relative to team-mates at six grains (left join, all dismissals)."""
    lines, pid = _study(spark, data_dir, player_id, match_type)
    return im.impact_by_grain(lines, pid, None, k)


def impact_study_sql(spark: SparkSession, data_dir: str, player_id: str | None = None,
                     match_type: str = DEFAULT_FORMAT, k: float = 7.0) -> DataFrame:
    """The seven-batter variant: inner join and dismissals only from innings the batter faced."""
    lines, pid = _study(spark, data_dir, player_id, match_type)
    return im.impact_by_grain(lines, pid, ["season_country_opponent"], k,
                              how="inner", outs_in_player_innings=True)


def region_segments(spark: SparkSession, data_dir: str, player_id: str | None = None,
                    match_type: str = DEFAULT_FORMAT, home_country: str = DEFAULT_HOME,
                    k: float = 7.5) -> DataFrame:
    """Season-by-country impact rows split into Home, Away, SENA and Subcontinent."""
    lines, pid = _study(spark, data_dir, player_id, match_type)
    rows = im.impact_by_grain(lines, pid, ["season_country"], k)
    return im.region_segments(rows, home_country)


def factor_consistency(spark: SparkSession, data_dir: str, player_id: str | None = None,
                       match_type: str = DEFAULT_FORMAT, home_country: str = DEFAULT_HOME) -> DataFrame:
    """How often each impact factor of the seven-batter variant exceeds 0.9, with medians."""
    return im.factor_consistency(impact_study_sql(spark, data_dir, player_id, match_type), home_country)


def impact_summary(spark: SparkSession, data_dir: str, player_id: str | None = None,
                   match_type: str = DEFAULT_FORMAT, home_country: str = DEFAULT_HOME,
                   k: float = 7.5) -> DataFrame:
    """Summary numbers per segment over all groups and the last five."""
    lines, pid = _study(spark, data_dir, player_id, match_type)
    rows = im.impact_by_grain(lines, pid, ["season_country", "year"], k)
    segments = im.region_segments(rows.where(F.col("grain") == "season_country"), home_country)
    return im.impact_summary(segments, rows.where(F.col("grain") == "year"))


def impact_study(spark: SparkSession, data_dir: str, player_id: str | None = None,
                 match_type: str = DEFAULT_FORMAT, home_country: str = DEFAULT_HOME, k: float = 7.5,
                 out_dir: str | None = None) -> DataFrame:
    """The whole study for one batter: writes the six grain tables, four segments and the summary."""
    out_dir = job_folder(spark, "impact_study", out_dir)
    lines, pid = _study(spark, data_dir, player_id, match_type)
    # One write per family: the six grain tables are the grain partitions of one
    # table, the four segment tables the segment partitions of another.
    grains_path = output_path(spark, "impact_grains", out_dir)
    grains = im.impact_by_grain(lines, pid, None, k)
    grains.write.mode("overwrite").partitionBy("grain").parquet(grains_path)
    rows = read_back(spark, grains_path, grains.schema)
    segments_path = output_path(spark, "impact_segments", out_dir)
    segments = im.region_segments(rows.where(F.col("grain") == "season_country"), home_country)
    segments.write.mode("overwrite").partitionBy("segment").parquet(segments_path)
    segments = read_back(spark, segments_path, segments.schema)
    summary_path = output_path(spark, "impact_summary", out_dir)
    write_table(im.impact_summary(segments, rows.where(F.col("grain") == "year")), summary_path)
    return read_back(spark, summary_path)


def all_players_impact(spark: SparkSession, data_dir: str, match_type: str = DEFAULT_FORMAT,
                       k: float = 7.5) -> DataFrame:
    """Yearly impact rows of every batter in a format."""
    return im.all_players_impact(_lines(spark, data_dir, match_type), k)


# Independent SQL (DuckDB dialect) stating what each job returns with its default parameters (format
# 'test', home 'India', the batter with the most balls in the format); the tests compare the jobs with it.
_KEYS = ["season", "country", "year", "opponent"]
_KEY_TYPES = {"season": "VARCHAR", "country": "VARCHAR", "year": "INTEGER", "opponent": "VARCHAR"}

_BASE = """
WITH bal AS (
  SELECT d.*, CASE WHEN d.city IS NULL THEN vc.country ELSE cc.country END AS country,
         CAST(year(d.dt) AS INTEGER) AS year, d.bowler_team AS opponent
  FROM deliveries d LEFT JOIN city_country cc ON d.city = cc.city
  LEFT JOIN venue_country vc ON d.venue_name = vc.venue_name
  WHERE lower(d.match_type) = 'test'),
pl AS (SELECT batter_id AS pid FROM bal GROUP BY batter_id ORDER BY count(*) DESC, batter_id LIMIT 1),
pinn AS (SELECT DISTINCT match_id, innings_number FROM bal WHERE batter_id = (SELECT pid FROM pl)),
prow AS (SELECT * FROM bal WHERE batter_id = (SELECT pid FROM pl)),
pout AS (SELECT * FROM bal WHERE wicket_player_id = (SELECT pid FROM pl)),
pout_in AS (SELECT * FROM pout WHERE EXISTS (SELECT 1 FROM pinn WHERE pinn.match_id = pout.match_id
                                                  AND pinn.innings_number = pout.innings_number)),
trow AS (SELECT bal.* FROM bal JOIN pinn USING (match_id, innings_number) WHERE batter_id <> (SELECT pid FROM pl)),
tout AS (SELECT bal.* FROM bal JOIN pinn USING (match_id, innings_number)
         WHERE is_wicket = 1 AND wicket_player_id <> (SELECT pid FROM pl))"""


def _sel_keys(keys: list[str], prefix: str = "") -> str:
    return ", ".join(f"{prefix}{k}" if k in keys else f"CAST(NULL AS {_KEY_TYPES[k]}) AS {k}" for k in _KEYS)


def _breakdown_sql(grain: str, keys: list[str], rows: str, outs: str) -> str:
    g = ", ".join(keys)
    on = " AND ".join(f"r.{k} IS NOT DISTINCT FROM o.{k}" for k in keys)
    return f"""
SELECT '{grain}' AS grain, {_sel_keys(keys, 'r.')}, r.runs, r.deliveries, r.matches, r.innings, o.dismissals,
  r.runs / CASE WHEN coalesce(o.dismissals, 0) = 0 THEN 1 ELSE o.dismissals END AS average,
  100 * r.runs / r.deliveries AS strike_rate
FROM (SELECT {g}, sum(batter_runs)::BIGINT AS runs, count(*) AS deliveries, count(DISTINCT match_id) AS matches,
             count(DISTINCT match_id || '#' || innings_number) AS innings FROM {rows} GROUP BY {g}) r
LEFT JOIN (SELECT {g}, count(*) AS dismissals FROM {outs} GROUP BY {g}) o ON {on}"""


def _impact_sql(grains: dict[str, list[str]], k: float, join: str, outs: str) -> str:
    parts_p = " UNION ALL ".join(_breakdown_sql(g, ks, "prow", outs) for g, ks in grains.items())
    parts_t = " UNION ALL ".join(_breakdown_sql(g, ks, "trow", "tout") for g, ks in grains.items())
    ms = ["runs", "deliveries", "matches", "innings", "dismissals", "average", "strike_rate"]
    on = " AND ".join(f"p.{c} IS NOT DISTINCT FROM t.{c}" for c in ["grain"] + _KEYS)
    return _BASE + f""",
pb AS ({parts_p}), tb AS ({parts_t})
SELECT p.grain, p.season, p.country, p.year, p.opponent,
  {", ".join(f"p.{m} AS {m}_player" for m in ms)}, {", ".join(f"t.{m} AS {m}_team" for m in ms)},
  CASE WHEN p.runs + t.runs = 0 THEN NULL ELSE p.runs / ((p.runs + t.runs) / {k}) END AS runs_factor,
  CASE WHEN p.deliveries + t.deliveries = 0 THEN NULL
       ELSE p.deliveries / ((p.deliveries + t.deliveries) / {k}) END AS deliveries_factor,
  CASE WHEN t.strike_rate = 0 THEN NULL ELSE p.strike_rate / t.strike_rate END AS strike_rate_factor
FROM pb p {join} JOIN tb t ON {on}
"""


def _bd_only_sql(rows: str, outs: str) -> str:
    keys = ["season", "country", "opponent"]
    return _BASE + f""", b AS ({_breakdown_sql('x', keys, rows, outs)})
SELECT season, country, year, opponent, runs, deliveries, matches, innings, dismissals, average, strike_rate FROM b
"""


WITH_COUNTRY_SQL = """
WITH m AS (SELECT match_id, dt, max(city) AS city, max(venue_name) AS venue_name FROM deliveries GROUP BY ALL)
SELECT m.match_id, m.dt, m.city, m.venue_name,
  CASE WHEN m.city IS NULL THEN vc.country ELSE cc.country END AS country, CAST(year(m.dt) AS INTEGER) AS year
FROM m LEFT JOIN city_country cc ON m.city = cc.city LEFT JOIN venue_country vc ON m.venue_name = vc.venue_name
"""

FORMAT_SLICE_SQL = """
WITH bal AS (SELECT * FROM deliveries WHERE lower(match_type) = 'test'),
pl AS (SELECT batter_id AS pid FROM bal GROUP BY batter_id ORDER BY count(*) DESC, batter_id LIMIT 1)
SELECT 'faced' AS role, match_id, dt, innings_number, over_number, ball, batter_runs, wicket_kind
FROM bal WHERE batter_id = (SELECT pid FROM pl)
UNION ALL
SELECT 'dismissed' AS role, match_id, dt, innings_number, over_number, ball, batter_runs, wicket_kind
FROM bal WHERE wicket_player_id = (SELECT pid FROM pl)
"""

PLAYER_BREAKDOWN_SQL = _bd_only_sql("prow", "pout")
TEAM_BREAKDOWN_SQL = _bd_only_sql("trow", "tout")
IMPACT_BY_GRAIN_SQL = _impact_sql(im.GRAINS, 7.5, "LEFT", "pout")
IMPACT_STUDY_SQL_SQL = _impact_sql({"season_country_opponent": im.GRAINS["season_country_opponent"]}, 7.0, "",
                                   "pout_in")

_SEGMENTED = """
SELECT s.segment, i.* FROM i, (VALUES ('Home'), ('Away'), ('SENA'), ('Subcontinent')) s(segment)
WHERE (s.segment = 'Home' AND i.country = 'India')
   OR (s.segment = 'Away' AND (i.country IS NULL OR i.country <> 'India'))
   OR (s.segment = 'SENA' AND i.country IN ('South Africa', 'England', 'New Zealand', 'Australia'))
   OR (s.segment = 'Subcontinent' AND i.country IN ('India', 'Pakistan', 'Bangladesh', 'Sri Lanka'))
"""

REGION_SEGMENTS_SQL = (_impact_sql({"season_country": im.GRAINS["season_country"]}, 7.5, "LEFT", "pout")
                       .replace("\nSELECT p.grain", ", i AS (\nSELECT p.grain", 1).rstrip() + ")\n" + _SEGMENTED)

FACTOR_CONSISTENCY_SQL = IMPACT_STUDY_SQL_SQL.replace("\nSELECT p.grain", ", i AS (\nSELECT p.grain", 1).rstrip() + """)
, l AS (
  SELECT f.factor, s.scope, CASE f.factor WHEN 'runs_factor' THEN i.runs_factor
    WHEN 'deliveries_factor' THEN i.deliveries_factor ELSE i.strike_rate_factor END AS v
  FROM i, (VALUES ('runs_factor'), ('deliveries_factor'), ('strike_rate_factor')) f(factor),
       (VALUES ('all'), ('home'), ('away')) s(scope)
  WHERE s.scope = 'all' OR (s.scope = 'home' AND i.country = 'India')
     OR (s.scope = 'away' AND (i.country IS NULL OR i.country <> 'India')))
, fr AS (SELECT * FROM (VALUES ('runs_factor'), ('deliveries_factor'), ('strike_rate_factor')) f(factor),
                       (VALUES ('all'), ('home'), ('away')) s(scope))
SELECT fr.factor, fr.scope, coalesce(count_if(l.v > 0.9), 0)::BIGINT AS n_above, count(l.scope)::BIGINT AS n_groups,
  median(l.v) AS median
FROM fr LEFT JOIN l ON fr.factor = l.factor AND fr.scope = l.scope GROUP BY fr.factor, fr.scope
"""

IMPACT_SUMMARY_SQL = (_impact_sql({"season_country": im.GRAINS["season_country"], "year": im.GRAINS["year"]},
                                  7.5, "LEFT", "pout")
                      .replace("\nSELECT p.grain", ", i0 AS (\nSELECT p.grain", 1).rstrip() + """)
, i AS (SELECT * FROM i0 WHERE grain = 'season_country')
, seg AS (""" + _SEGMENTED + """)
, rows_ AS (
  SELECT segment, season AS k1, country AS k2, NULL::INTEGER AS ky, * EXCLUDE (segment) FROM seg
  UNION ALL BY NAME
  SELECT 'Overall' AS segment, CAST(year AS VARCHAR) AS k1, NULL AS k2, year AS ky, * FROM i0 WHERE grain = 'year')
, ranked AS (SELECT *, row_number() OVER (PARTITION BY segment ORDER BY ky DESC NULLS LAST, k1 DESC NULLS LAST,
                                                            k2 DESC NULLS LAST) AS from_end FROM rows_)
, scoped AS (SELECT 'all' AS scope, * FROM ranked UNION ALL BY NAME
             SELECT 'last5' AS scope, * FROM ranked WHERE from_end <= 5)
SELECT segment, scope, count(*) AS n_groups, count_if(average_player > average_team) AS n_average_better,
  count_if(runs_factor > 0.9) AS n_runs_factor, count_if(deliveries_factor > 0.9) AS n_deliveries_factor,
  count_if(strike_rate_factor > 0.9) AS n_strike_rate_factor,
  sum(runs_player) / sum(coalesce(dismissals_player, 1)) AS average_player,
  sum(runs_team) / sum(coalesce(dismissals_team, 1)) AS average_team,
  100 * sum(runs_player) / sum(coalesce(deliveries_player, 1)) AS strike_rate_player,
  100 * sum(runs_team) / sum(coalesce(deliveries_team, 1)) AS strike_rate_team
FROM scoped GROUP BY segment, scope
""")

IMPACT_STUDY_SQL = IMPACT_SUMMARY_SQL

ALL_PLAYERS_IMPACT_SQL = """
WITH bal AS (SELECT *, CAST(year(dt) AS INTEGER) AS year FROM deliveries WHERE lower(match_type) = 'test'),
pinn AS (SELECT DISTINCT batter_id AS pid, match_id, innings_number FROM bal),
prow AS (SELECT batter_id AS pid, year, sum(batter_runs)::BIGINT AS runs, count(*) AS deliveries,
           count(DISTINCT match_id) AS matches, count(DISTINCT match_id || '#' || innings_number) AS innings
         FROM bal GROUP BY 1, 2),
pout AS (SELECT wicket_player_id AS pid, year, count(*) AS dismissals FROM bal
         WHERE wicket_player_id IS NOT NULL GROUP BY 1, 2),
p AS (SELECT prow.*, pout.dismissals FROM prow LEFT JOIN pout USING (pid, year)),
trow AS (SELECT pinn.pid, b.year, b.match_id, b.innings_number, b.batter_runs
         FROM pinn JOIN bal b USING (match_id, innings_number) WHERE b.batter_id <> pinn.pid),
t0 AS (SELECT pid, year, sum(batter_runs)::BIGINT AS runs, count(*) AS deliveries, count(DISTINCT match_id) AS matches,
         count(DISTINCT match_id || '#' || innings_number) AS innings FROM trow GROUP BY 1, 2),
tout AS (SELECT pinn.pid, b.year, count(*) AS dismissals FROM pinn JOIN bal b USING (match_id, innings_number)
         WHERE b.is_wicket = 1 AND b.wicket_player_id <> pinn.pid GROUP BY 1, 2),
t AS (SELECT t0.*, tout.dismissals FROM t0 LEFT JOIN tout USING (pid, year)),
j AS (
  SELECT p.pid, p.year,
    p.runs AS runs_player, p.deliveries AS deliveries_player, p.matches AS matches_player, p.innings AS innings_player,
    p.dismissals AS dismissals_player,
    p.runs / CASE WHEN coalesce(p.dismissals, 0) = 0 THEN 1 ELSE p.dismissals END AS average_player,
    100 * p.runs / p.deliveries AS strike_rate_player,
    t.runs AS runs_team, t.deliveries AS deliveries_team, t.matches AS matches_team, t.innings AS innings_team,
    t.dismissals AS dismissals_team,
    t.runs / CASE WHEN coalesce(t.dismissals, 0) = 0 THEN 1 ELSE t.dismissals END AS average_team,
    100 * t.runs / t.deliveries AS strike_rate_team
  FROM p LEFT JOIN t USING (pid, year))
SELECT pid AS player_id, year, runs_player, deliveries_player, matches_player, innings_player, dismissals_player,
  average_player, strike_rate_player, runs_team, deliveries_team, matches_team, innings_team, dismissals_team,
  average_team, strike_rate_team,
  CASE WHEN runs_player + runs_team = 0 THEN NULL ELSE runs_player / ((runs_player + runs_team) / 7.5) END
    AS runs_factor,
  CASE WHEN deliveries_player + deliveries_team = 0 THEN NULL
       ELSE deliveries_player / ((deliveries_player + deliveries_team) / 7.5) END AS deliveries_factor,
  CASE WHEN strike_rate_team = 0 THEN NULL ELSE strike_rate_player / strike_rate_team END AS strike_rate_factor
FROM j
"""
