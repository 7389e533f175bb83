"""Jobs for the feature table, the points model, squad prediction and scoring requests."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crease.functions.joins import broadcast_if_small
from crease.operators import explain
from crease.operators import features as ft
from crease.operators import model as mdl
from crease.operators import people as ppl
from crease.operators import ranking, stages
from crease.plans.stages import feature_balls, feature_roles, rows_per_day
from crease.session import job_folder, materialize, output_path
from crease.sources.tables import read_back, read_table, write_by_date, write_table

MODEL_INPUTS = ft.MODEL_INPUTS
PIPELINE_INPUTS = ft.MODEL_INPUTS + ["fielding_wicket_sum"]
ID_COLUMNS = ["player_id", "match_id", "dt"]


def player_feature_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes and returns the per (player, match, day) feature table with the points label."""
    out_dir = job_folder(spark, "player_feature_table", out_dir)
    path = output_path(spark, "player_feature_table", out_dir)
    roles = feature_roles(spark, data_dir)
    features = ft.player_feature_table(None, roles)
    write_by_date(features, path, rows_per_day=rows_per_day(roles))
    return read_back(spark, path, features.schema)


def pre_match_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features from matches strictly before each row's day."""
    return ft.pre_match_features(None, feature_roles(spark, data_dir, names=False))


def write_split(spark: SparkSession, features: DataFrame, out_dir: str | None) -> DataFrame:
    """Writes the training and the test table in one pass, as the two folders of ``split_rows``; returns both with ``split``."""
    rows = mdl.split_by_match(features)
    path = output_path(spark, "split_rows", out_dir)
    rows.write.mode("overwrite").partitionBy("split").parquet(path)
    return read_back(spark, path, rows.schema)


def train_test_split(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Splits the feature table by match; writes the training and test tables."""
    out_dir = job_folder(spark, "train_test_split", out_dir)
    features = ft.player_feature_table(None, feature_roles(spark, data_dir))
    return write_split(spark, features, out_dir).select(*ID_COLUMNS, "split")


def _splits(spark: SparkSession, data_dir: str, out_dir: str | None, roles: DataFrame | None = None):
    roles = feature_roles(spark, data_dir) if roles is None else roles
    rows = write_split(spark, ft.player_feature_table(None, roles), out_dir)
    return tuple(rows.where(F.col("split") == part).drop("split") for part in ("train", "test"))


def _trained(spark: SparkSession, data_dir: str, out_dir: str | None, roles: DataFrame | None = None):
    """The trees fitted on the training split and read back, with both splits."""
    train, test = _splits(spark, data_dir, out_dir, roles)
    fitted = mdl.fit_trees(train, MODEL_INPUTS)
    return mdl.save_and_reload_trees(fitted, output_path(spark, "points_model", out_dir)), train, test


def train_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fits the boosted trees on the training split, saves and reloads them, scores the test split."""
    out_dir = job_folder(spark, "train_model", out_dir)
    model, _, test = _trained(spark, data_dir, out_dir)
    return mdl.score_with_trees(model, test, MODEL_INPUTS).select(*ID_COLUMNS, "fantasy_points", "prediction")


def batch_predict(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                  model_path: str | None = None) -> DataFrame:
    """Scores the training and test tables with a saved model; writes predictions by date.

    ``model_path`` names the model; without it one is trained first.
    """
    out_dir = job_folder(spark, "batch_predict", out_dir)
    if model_path is None:
        model, train, test = _trained(spark, data_dir, out_dir)
    else:
        model, (train, test) = mdl.load_trees(model_path), _splits(spark, data_dir, out_dir)
    rows = (train.withColumn("split", F.lit("train"))
            .unionByName(test.withColumn("split", F.lit("test"))))
    scored = mdl.score_with_trees(model, rows, MODEL_INPUTS).select(
        *ID_COLUMNS, "split", "fantasy_points", "prediction")
    path = output_path(spark, "predictions", out_dir)
    write_by_date(scored, path, rows_per_day=rows.groupBy("dt").agg(F.count(F.lit(1)).alias("rows")))
    return read_back(spark, path, scored.schema)


def model_package(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fits assembly and trees (fielding input added) as one pipeline, saves, reloads and scores."""
    out_dir = job_folder(spark, "model_package", out_dir)
    train, test = _splits(spark, data_dir, out_dir)
    fitted = mdl.fit_pipeline(train, PIPELINE_INPUTS)
    loaded = mdl.save_and_reload_pipeline(fitted, output_path(spark, "points_pipeline", out_dir))
    return loaded.transform(test).select(*ID_COLUMNS, "fantasy_points", "prediction")


def feature_importances(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        model_path: str | None = None) -> DataFrame:
    """Each model input's share of the trees' total split gain, ranked; of the model saved at ``model_path`` if given."""
    out_dir = job_folder(spark, "feature_importances", out_dir)
    model = mdl.load_trees(model_path) if model_path else _trained(spark, data_dir, out_dir)[0]
    # One value per model input: a fixed-size list taken from the fitted model.
    df = spark.createDataFrame(mdl.importances(model, MODEL_INPUTS), "feature string, importance double")
    return df.withColumn("rank", F.rank().over(Window.orderBy(F.col("importance").desc())).cast("int"))


def prediction_explanations(spark: SparkSession, data_dir: str, out_dir: str | None = None, model_path: str | None = None) -> DataFrame:
    """Each test row's prediction as a base and what every input added or took away, by the model saved at ``model_path`` if given."""
    out_dir = job_folder(spark, "prediction_explanations", out_dir)
    if model_path is None:
        model, _, test = _trained(spark, data_dir, out_dir)
    else:
        model, (_, test) = mdl.load_trees(model_path), _splits(spark, data_dir, out_dir)
    scored = mdl.score_with_trees(model, test, MODEL_INPUTS).select(*ID_COLUMNS, "prediction", *MODEL_INPUTS)
    return explain.explain_predictions(model, scored, MODEL_INPUTS)


def pre_match_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Trains and scores the points model on leakage-free pre-match features."""
    out_dir = job_folder(spark, "pre_match_model", out_dir)
    rows = mdl.split_by_match(ft.pre_match_features(None, feature_roles(spark, data_dir, names=False)))
    path = output_path(spark, "pre_match_rows", out_dir)
    write_table(rows, path)
    rows = read_back(spark, path)
    train, test = rows.where(F.col("split") == "train"), rows.where(F.col("split") == "test")
    fitted = mdl.fit_trees(train, MODEL_INPUTS)
    model = mdl.save_and_reload_trees(fitted, output_path(spark, "pre_match_model", out_dir))
    return mdl.score_with_trees(model, test, MODEL_INPUTS).select(*ID_COLUMNS, "fantasy_points", "prediction")


def _squad_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = read_table(spark, data_dir, "squad_requests")
    resolved = ppl.resolve_squad(requests, read_table(spark, data_dir, "people"))
    req = requests.select("request_id", "venue_name", "as_of",
                          F.when(F.col("gender") == "male", 1).otherwise(0).alias("is_male"))
    return resolved.join(req, "request_id").withColumnRenamed("identifier", "player_id")


def squad_history(spark: SparkSession, data_dir: str, pairs: DataFrame) -> DataFrame:
    """The role history of the requested players alone."""
    balls = feature_balls(spark, data_dir)
    wanted = materialize(pairs.select("player_id").distinct(), "squad_players")
    roles = stages.role_rows(balls, names=False).join(broadcast_if_small(wanted), "player_id", "left_semi")
    return materialize(ft.snapshot_history(None, roles), "squad_history")


def squad_prediction(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     model_path: str | None = None) -> DataFrame:
    """Ranks each request's named players by predicted points at the venue as of the day.

    ``model_path`` names a saved model; without it one is trained first.
    """
    out_dir = job_folder(spark, "squad_prediction", out_dir)
    pairs = _squad_pairs(spark, data_dir)
    if model_path is None:
        roles = feature_roles(spark, data_dir)
        model, history = _trained(spark, data_dir, out_dir, roles)[0], ft.snapshot_history(None, roles)
    else:
        model, history = mdl.load_trees(model_path), squad_history(spark, data_dir, pairs)
    snap = ft.feature_snapshot(pairs, history)
    scored = mdl.score_with_trees(model, snap, MODEL_INPUTS)
    rank = F.rank().over(Window.partitionBy("request_id").orderBy(F.col("prediction").desc())).cast("int")
    return scored.select("request_id", "player_id", "unique_name", "prediction", rank.alias("predicted_rank"))


def feature_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per squad request and named player with history: the 50 sums and 25 ratios as of the day."""
    pairs = _squad_pairs(spark, data_dir)
    snap = ft.feature_snapshot(pairs, squad_history(spark, data_dir, pairs))
    sums = [f"{stem}_{h}" for stem in ft.BATTING_STEMS + ft.BOWLING_STEMS for h in ft.HORIZONS] + ft.SNAPSHOT_EXTRAS
    ratios = [c for c in ft.MODEL_INPUTS if c != "is_male" and c not in sums]
    return snap.select("request_id", "player_id", "venue_name", "as_of", "is_male", *sums, *ratios)


def squad_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request: people resolved, those with history to score, and surnames matching nobody."""
    requests = read_table(spark, data_dir, "squad_requests")
    people = read_table(spark, data_dir, "people")
    pairs = _squad_pairs(spark, data_dir)
    snap = ft.with_history(pairs, ft.appearances(feature_balls(spark, data_dir)))
    counts = pairs.groupBy("request_id").agg(F.count(F.lit(1)).alias("n_people"))
    with_hist = snap.groupBy("request_id").agg(F.count(F.lit(1)).alias("n_with_history"))
    keys = people.select(ppl.surname_key(F.col("unique_name")).alias("surname")).distinct()
    unknown = (ppl.request_surnames(requests).join(keys, "surname", "left_anti")
               .groupBy("request_id").agg(F.count(F.lit(1)).alias("n_unknown_surnames")))
    return (requests.select("request_id").join(counts, "request_id", "left")
            .join(with_hist, "request_id", "left").join(unknown, "request_id", "left")
            .select("request_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                    for c in ["n_people", "n_with_history", "n_unknown_surnames"]]))


def resolve_squad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry people matching each squad request's surnames."""
    return ppl.resolve_squad(read_table(spark, data_dir, "squad_requests"), read_table(spark, data_dir, "people"))


def people_search(spark: SparkSession, data_dir: str, text: str = "el") -> DataFrame:
    """Registry people whose name contains a fragment."""
    return ppl.people_search(read_table(spark, data_dir, "people"), text)


def venue_search(spark: SparkSession, data_dir: str, text: str = "oval",
                 as_of: _dt.date = _dt.date(2026, 12, 31)) -> DataFrame:
    """Recently used grounds whose name contains a text."""
    return ppl.venue_search(feature_balls(spark, data_dir), text, as_of)


def scoring_requests(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` feature rows with a ground as JSON scoring requests."""
    rows = (ft.appearances(feature_balls(spark, data_dir)).where("plays")
            .groupBy("dt", "match_id", "player_id").agg(F.max("venue_name").alias("venue_name"))
            .where(F.col("venue_name").isNotNull())
            .orderBy("dt", "match_id", "player_id").limit(n))
    i = (F.row_number().over(Window.orderBy("dt", "match_id", "player_id")) - 1).cast("int")
    body = F.to_json(F.struct(
        F.concat(F.lit("request_"), i.cast("string")).alias("id"),
        F.struct("player_id", F.date_format("dt", "yyyy-MM-dd").alias("dt"), "venue_name").alias("inputs")))
    return rows.select(i.alias("i"), body.alias("request"))


def evaluate_predictions(scored: DataFrame) -> DataFrame:
    """Ranking metrics of scored rows: ranks within (match, day), points as the label."""
    ranks = scored.withColumn("model_version", F.lit("model"))
    ranked = ranks.select(
        "model_version", "match_id", "dt", "fantasy_points", "prediction",
        F.rank().over(Window.partitionBy("match_id", "dt").orderBy(F.col("fantasy_points").desc()))
        .alias("actual_rank"),
        F.rank().over(Window.partitionBy("match_id", "dt").orderBy(F.col("prediction").desc()))
        .alias("predicted_rank"))
    return ranking.ranking_metrics(ranked, ["model_version"]).select(
        F.col("n_rows").alias("n_test_rows"), "top11_recall", "top2_recall", "gain_ratio")


def _feature_table_sql() -> str:
    from crease.plans.stages import (BATTER_MATCH_STAGE_SQL, BOWLER_MATCH_STAGE_SQL, FIELDER_MATCH_STAGE_SQL,
                                     PLAYER_MATCH_POINTS_SQL)
    bat_cols, bowl_cols, field_cols = ft._stat_columns()
    stats = bat_cols + bowl_cols + field_cols
    filled = ", ".join(f"coalesce({c}, 0) AS {c}" for c in stats)
    return f"""
WITH bat AS ({BATTER_MATCH_STAGE_SQL}), bowl AS ({BOWLER_MATCH_STAGE_SQL}), fld AS ({FIELDER_MATCH_STAGE_SQL}),
pts AS ({PLAYER_MATCH_POINTS_SQL}),
j AS (
  SELECT pts.player_id, pts.match_id, pts.dt, coalesce(bat.venue_name, bowl.venue_name) AS venue_name,
    coalesce(bat.is_male, bowl.is_male, fld.is_male) AS is_male, bat.batter_name, bowl.bowler_name,
    fld.wicket_fielder_name, {", ".join(f"bat.{c}" for c in bat_cols)}, {", ".join(f"bowl.{c}" for c in bowl_cols)},
    {", ".join(f"fld.{c}" for c in field_cols)}, pts.fantasy_points
  FROM pts LEFT JOIN bat USING (player_id, match_id, dt) LEFT JOIN bowl USING (player_id, match_id, dt)
  LEFT JOIN fld USING (player_id, match_id, dt))
SELECT player_id, match_id, dt, venue_name, is_male, batter_name, bowler_name, wicket_fielder_name, {filled},
  fantasy_points FROM j
"""


PLAYER_FEATURE_TABLE_SQL = _feature_table_sql()


def _pre_match_sql() -> str:
    from crease.plans.stages import _SCOPE, PLAYER_MATCH_POINTS_SQL
    measures = list(ft.MEASURE_STEMS)
    sums = []
    for n in [30, 90, 300, 1000]:
        for m, stem in ft.MEASURE_STEMS.items():
            sums.append(f"coalesce(sum(h.{m}) FILTER (WHERE h.dt > r.dt - {n}), 0)::BIGINT AS {stem}_{n}D")
    for m, stem in ft.MEASURE_STEMS.items():
        sums.append(f"coalesce(sum(h.{m}) FILTER (WHERE h.venue_name = r.venue_name), 0)::BIGINT "
                    f"AS {stem}_1000D_venue")
    ratios = []
    for h in ft.HORIZONS:
        ratios += [
            f"CASE WHEN dismissals_{h} <> 0 THEN batter_runs_{h} / dismissals_{h} ELSE batter_runs_{h}::DOUBLE END",
            f"CASE WHEN balls_faced_{h} <> 0 THEN batter_runs_{h} / balls_faced_{h} ELSE batter_runs_{h}::DOUBLE END",
            f"CASE WHEN wicket_sum_{h} <> 0 THEN total_runs_{h} / wicket_sum_{h} ELSE total_runs_{h}::DOUBLE END",
            f"CASE WHEN wicket_sum_{h} <> 0 THEN deliveries_{h} / wicket_sum_{h} ELSE deliveries_{h}::DOUBLE END",
            f"CASE WHEN deliveries_{h} <> 0 THEN total_runs_{h} * 6 / deliveries_{h} "
            f"ELSE (total_runs_{h} * 6)::DOUBLE END"]
    names = []
    for h in ft.HORIZONS:
        names += [f"batting_avg_{h}", f"batting_sr_{h}", f"bowling_avg_{h}", f"bowling_sr_{h}", f"bowling_eco_{h}"]
    cols = [c for c in ft.MODEL_INPUTS if c != "is_male"]
    return f"""
WITH bat AS (
  SELECT batter_id AS player_id, match_id, dt, sum(batter_runs) AS batter_run_sum, count(*) AS balls_faced,
    sum(CASE WHEN wicket_player_id = batter_id THEN 1 ELSE 0 END) AS dismissals,
    sum(CASE WHEN batter_runs IN (4, 5) THEN 1 ELSE 0 END) AS boundary_count,
    sum(CASE WHEN batter_runs >= 6 THEN 1 ELSE 0 END) AS six_count
  FROM deliveries WHERE {_SCOPE} GROUP BY ALL),
ov AS (SELECT bowler_id AS player_id, match_id, dt, over_number, sum(total_runs) AS c, sum(is_wicket) AS w,
         count(*) AS d FROM deliveries WHERE {_SCOPE} GROUP BY ALL),
bowl AS (SELECT player_id, match_id, dt, sum(c) AS total_run_sum, sum(d) AS deliveries, sum(w) AS wicket_sum,
           sum(CASE WHEN c = 0 THEN 1 ELSE 0 END) AS maiden_count FROM ov GROUP BY ALL),
pts AS ({PLAYER_MATCH_POINTS_SQL}),
mv AS (SELECT match_id, dt, max(venue_name) AS venue_name, max(CASE WHEN gender = 'male' THEN 1 ELSE 0 END) AS is_male
       FROM deliveries WHERE {_SCOPE} GROUP BY ALL),
r AS (SELECT pts.player_id, pts.match_id, pts.dt, mv.venue_name, mv.is_male, pts.fantasy_points,
        {", ".join(f"coalesce({m}, 0) AS {m}" for m in measures)}
      FROM pts JOIN mv USING (match_id, dt) LEFT JOIN bat USING (player_id, match_id, dt)
      LEFT JOIN bowl USING (player_id, match_id, dt)),
s AS (
  SELECT r.player_id, r.match_id, r.dt, r.venue_name, r.is_male, r.fantasy_points, {", ".join(sums)}
  FROM r LEFT JOIN r h ON h.player_id = r.player_id AND h.is_male = r.is_male AND h.dt < r.dt
    AND h.dt > r.dt - 1000
  GROUP BY r.player_id, r.match_id, r.dt, r.venue_name, r.is_male, r.fantasy_points),
t AS (SELECT *, {", ".join(f"{e} AS {n}" for e, n in zip(ratios, names))} FROM s)
SELECT player_id, match_id, dt, venue_name, is_male, {", ".join(cols)}, fantasy_points FROM t
"""


PRE_MATCH_FEATURES_SQL = _pre_match_sql()

RESOLVE_SQUAD_SQL = """
WITH s AS (SELECT DISTINCT request_id, lower(trim(x)) AS surname FROM squad_requests, unnest(surnames) t(x))
SELECT s.request_id, p.identifier, p.unique_name, s.surname
FROM s JOIN people p ON lower(string_split(p.unique_name, ' ')[-1]) = s.surname
"""

PEOPLE_SEARCH_SQL = """
SELECT identifier, name, unique_name, key_archive, key_scorer FROM people
WHERE contains(lower(name), 'el') OR contains(lower(unique_name), 'el')
"""

SCORING_REQUESTS_SQL = f"""
WITH f AS ({PLAYER_FEATURE_TABLE_SQL}),
r AS (SELECT dt, match_id, player_id, venue_name FROM f WHERE venue_name IS NOT NULL
      ORDER BY dt, match_id, player_id LIMIT 10)
SELECT CAST(row_number() OVER (ORDER BY dt, match_id, player_id) - 1 AS INTEGER) AS i,
  to_json({{'id': 'request_' || CAST(row_number() OVER (ORDER BY dt, match_id, player_id) - 1 AS VARCHAR),
           'inputs': {{'player_id': player_id, 'dt': strftime(dt, '%Y-%m-%d'), 'venue_name': venue_name}}}})::VARCHAR
    AS request
FROM r
"""

VENUE_SEARCH_SQL = f"""
WITH f AS ({PLAYER_FEATURE_TABLE_SQL})
SELECT DISTINCT venue_name FROM f WHERE dt > DATE '2026-12-31' - 1000 AND contains(lower(venue_name), 'oval')
ORDER BY venue_name LIMIT 30
"""


def _snapshot_sql() -> str:
    from crease.plans.stages import _SCOPE, PLAYER_MATCH_POINTS_SQL
    measures = list(ft.MEASURE_STEMS)
    sums = []
    for n in [30, 90, 300, 1000]:
        for m, stem in ft.MEASURE_STEMS.items():
            sums.append(f"coalesce(sum(h.{m}) FILTER (WHERE h.dt > q.as_of - {n}), 0)::BIGINT AS {stem}_{n}D")
    for m, stem in ft.MEASURE_STEMS.items():
        sums.append(f"coalesce(sum(h.{m}) FILTER (WHERE h.dt > q.as_of - 1000 AND h.venue_name = q.venue_name), 0)"
                    f"::BIGINT AS {stem}_1000D_venue")
    for n in [30, 90, 300]:
        sums.append(f"coalesce(sum(h.batter_run_sum) FILTER (WHERE h.dt > q.as_of - {n} AND h.venue_name = "
                    f"q.venue_name), 0)::BIGINT AS batter_runs_{n}D_venue")
    for n in [30, 1000]:
        sums.append(f"coalesce(sum(h.fielding_wicket_sum) FILTER (WHERE h.dt > q.as_of - {n}), 0)::BIGINT "
                    f"AS fielding_wicket_sum_{n}D")
    ratios, names = [], []
    for h in ft.HORIZONS:
        ratios += [
            f"CASE WHEN dismissals_{h} <> 0 THEN batter_runs_{h} / dismissals_{h} ELSE batter_runs_{h}::DOUBLE END",
            f"CASE WHEN balls_faced_{h} <> 0 THEN batter_runs_{h} / balls_faced_{h} ELSE batter_runs_{h}::DOUBLE END",
            f"CASE WHEN wicket_sum_{h} <> 0 THEN total_runs_{h} / wicket_sum_{h} ELSE total_runs_{h}::DOUBLE END",
            f"CASE WHEN wicket_sum_{h} <> 0 THEN deliveries_{h} / wicket_sum_{h} ELSE deliveries_{h}::DOUBLE END",
            f"CASE WHEN deliveries_{h} <> 0 THEN total_runs_{h} * 6 / deliveries_{h} "
            f"ELSE (total_runs_{h} * 6)::DOUBLE END"]
        names += [f"batting_avg_{h}", f"batting_sr_{h}", f"bowling_avg_{h}", f"bowling_sr_{h}", f"bowling_eco_{h}"]
    sum_names = [f"{stem}_{h}" for stem in ft.BATTING_STEMS + ft.BOWLING_STEMS for h in ft.HORIZONS] \
        + ft.SNAPSHOT_EXTRAS
    ratio_names = [c for c in ft.MODEL_INPUTS if c != "is_male" and c not in sum_names]
    return f"""
WITH bat AS (
  SELECT batter_id AS player_id, match_id, dt, sum(batter_runs) AS batter_run_sum, count(*) AS balls_faced,
    sum(CASE WHEN wicket_player_id = batter_id THEN 1 ELSE 0 END) AS dismissals,
    sum(CASE WHEN batter_runs IN (4, 5) THEN 1 ELSE 0 END) AS boundary_count,
    sum(CASE WHEN batter_runs >= 6 THEN 1 ELSE 0 END) AS six_count
  FROM deliveries WHERE {_SCOPE} GROUP BY ALL),
ov AS (SELECT bowler_id AS player_id, match_id, dt, over_number, sum(total_runs) AS c, sum(is_wicket) AS w,
         count(*) AS d FROM deliveries WHERE {_SCOPE} GROUP BY ALL),
bowl AS (SELECT player_id, match_id, dt, sum(c) AS total_run_sum, sum(d) AS deliveries, sum(w) AS wicket_sum,
           sum(CASE WHEN c = 0 THEN 1 ELSE 0 END) AS maiden_count FROM ov GROUP BY ALL),
fld AS (SELECT wicket_fielder_id AS player_id, match_id, dt,
          sum(CASE WHEN wicket_player_id = batter_id THEN 1 ELSE 0 END) AS fielding_wicket_sum
        FROM deliveries WHERE {_SCOPE} AND wicket_fielder_id IS NOT NULL GROUP BY ALL),
pts AS ({PLAYER_MATCH_POINTS_SQL}),
mv AS (SELECT match_id, dt, max(venue_name) AS venue_name, max(CASE WHEN gender = 'male' THEN 1 ELSE 0 END) AS is_male
       FROM deliveries WHERE {_SCOPE} GROUP BY ALL),
h AS (SELECT pts.player_id, pts.dt, mv.venue_name, mv.is_male,
        {", ".join(f"coalesce({m}, 0) AS {m}" for m in measures)}, coalesce(fielding_wicket_sum, 0) AS fielding_wicket_sum
      FROM pts JOIN mv USING (match_id, dt) LEFT JOIN bat USING (player_id, match_id, dt)
      LEFT JOIN bowl USING (player_id, match_id, dt) LEFT JOIN fld USING (player_id, match_id, dt)),
rs AS ({RESOLVE_SQUAD_SQL}),
q AS (SELECT rs.request_id, rs.identifier AS player_id, r.venue_name, r.as_of,
        CASE WHEN r.gender = 'male' THEN 1 ELSE 0 END AS is_male
      FROM rs JOIN squad_requests r USING (request_id)),
s AS (
  SELECT q.request_id, q.player_id, q.venue_name, q.as_of, q.is_male, {", ".join(sums)}
  FROM q JOIN h ON h.player_id = q.player_id AND h.is_male = q.is_male AND h.dt < q.as_of
  GROUP BY q.request_id, q.player_id, q.venue_name, q.as_of, q.is_male),
t AS (SELECT *, {", ".join(f"{e} AS {n}" for e, n in zip(ratios, names))} FROM s)
SELECT request_id, player_id, venue_name, as_of, is_male, {", ".join(sum_names)}, {", ".join(ratio_names)} FROM t
"""


FEATURE_SNAPSHOT_SQL = _snapshot_sql()

SQUAD_FEATURES_SQL = f"""
WITH rs AS ({RESOLVE_SQUAD_SQL}), snap AS ({FEATURE_SNAPSHOT_SQL}),
typed AS (SELECT DISTINCT request_id, lower(trim(x)) AS surname FROM squad_requests, unnest(surnames) t(x)),
keys AS (SELECT DISTINCT lower(string_split(unique_name, ' ')[-1]) AS surname FROM people)
SELECT r.request_id,
  (SELECT count(*) FROM rs WHERE rs.request_id = r.request_id) AS n_people,
  (SELECT count(*) FROM snap WHERE snap.request_id = r.request_id) AS n_with_history,
  (SELECT count(*) FROM typed WHERE typed.request_id = r.request_id
     AND typed.surname NOT IN (SELECT surname FROM keys)) AS n_unknown_surnames
FROM squad_requests r
"""
