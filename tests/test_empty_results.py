"""Landing tables stored as folders, and jobs whose result has no rows."""

from __future__ import annotations

import os

import pytest

from crease.plans import impact, model, stages, streaming
from crease.sources.tables import read_table, table_path


@pytest.fixture
def quiet_dir(spark, small_dir, tmp_path):
    """The small tables, with an empty landing table stored as a folder."""
    folder = tmp_path / "quiet"
    os.makedirs(folder)
    os.symlink(table_path(small_dir, "deliveries"), folder / "deliveries.parquet")
    read_table(spark, small_dir, "match_files").where("false").write.parquet(str(folder / "match_files.parquet"))
    return str(folder)


def test_stream_reads_every_file_of_a_folder(spark, small_dir, tmp_path):
    os.symlink(table_path(small_dir, "deliveries"), tmp_path / "deliveries.parquet")
    read_table(spark, small_dir, "match_files").repartition(3).write.parquet(str(tmp_path / "match_files.parquet"))
    from_folder = streaming.incremental_load_stream(spark, str(tmp_path))
    from_file = streaming.incremental_load_stream(spark, small_dir)
    assert from_folder.exceptAll(from_file).count() == 0
    assert from_folder.count() == from_file.count() > 0


def test_stages_without_matches_of_the_format(spark, small_dir, tmp_path):
    read_table(spark, small_dir, "deliveries").where("match_type = 'Test'").write.parquet(str(tmp_path / "deliveries.parquet"))
    for job in (stages.batter_match_stage, stages.bowler_match_stage, stages.fielder_match_stage):
        assert job(spark, str(tmp_path)).count() == 0


def test_study_of_an_unknown_player(spark, small_dir):
    assert impact.impact_study(spark, small_dir, player_id="nobody").count() == 0


def test_breakdown_without_keys_is_one_total(spark, small_dir):
    total = impact.player_breakdown(spark, small_dir, keys=[]).collect()
    by_season = impact.player_breakdown(spark, small_dir, keys=["season"]).collect()
    assert len(total) == 1 and total[0].runs == sum(row.runs for row in by_season)


def test_saved_model_predicts_like_the_fresh_one(spark, small_dir, tmp_path):
    fresh = model.squad_prediction(spark, small_dir, out_dir=str(tmp_path))
    again = model.squad_prediction(spark, small_dir, model_path=str(tmp_path / "points_model"))
    assert fresh.count() > 0 and fresh.exceptAll(again).count() == 0
