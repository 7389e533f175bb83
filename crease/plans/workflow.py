"""The whole workflow in one run: load, features, split, train, predict, evaluate."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.operators import features as ft
from crease.operators import model as mdl
from crease.operators.scope import t20_scope
from crease.plans import ingest
from crease.plans.model import MODEL_INPUTS, evaluate_predictions, write_split
from crease.plans.stages import rows_per_day
from crease.operators.stages import role_rows
from crease.session import job_folder, materialize, output_path
from crease.sources.tables import read_back, read_table, table_path, write_by_date


def end_to_end(spark: SparkSession, data_dir: str, mode: str = "incremental", out_dir: str | None = None) -> DataFrame:
    """Loads the landed files, rebuilds features, trains, predicts and reports ranking metrics.

    ``mode`` 'full' (any case) rebuilds the deliveries table from the landed
    files and fails if any is invalid; anything else appends unseen matches to
    the stored table.
    """
    out_dir = job_folder(spark, "end_to_end", out_dir)
    target = output_path(spark, "deliveries", out_dir)
    files = read_table(spark, data_dir, "match_files")
    if mode.lower() == "full":
        deliveries = ingest.load_full(spark, files, target)
    else:
        staging = output_path(spark, f"appended/{uuid.uuid4().hex}", out_dir)
        base = table_path(data_dir, "deliveries")
        ingest.load_incremental(spark, files, [base, target], target, staging, out_dir)
        deliveries = ingest.stored_deliveries(spark, [base, target])
    features_path = output_path(spark, "player_feature_table", out_dir)
    roles = materialize(role_rows(t20_scope(deliveries)), "roles")
    per_day = rows_per_day(roles)
    write_by_date(ft.player_feature_table(None, roles), features_path, rows_per_day=per_day)
    rows = write_split(spark, read_back(spark, features_path), out_dir)
    fitted = mdl.fit_trees(rows.where(F.col("split") == "train"), MODEL_INPUTS)
    model = mdl.save_and_reload_trees(fitted, output_path(spark, "points_model", out_dir))
    scored = mdl.score_with_trees(model, rows, MODEL_INPUTS)
    predictions = output_path(spark, "predictions", out_dir)
    write_by_date(scored.select("player_id", "match_id", "dt", "split", "fantasy_points", "prediction"), predictions,
                  rows_per_day=per_day)
    test_scored = read_back(spark, predictions).where(F.col("split") == "test")
    return evaluate_predictions(test_scored)
