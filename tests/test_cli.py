"""The command-line runner writes a job's result where asked."""

from __future__ import annotations

from crease.__main__ import main


def test_runner_writes_result(spark, small_dir, tmp_path):
    main(["stages.match_top11", small_dir, "--out", str(tmp_path / "top")])
    assert spark.read.parquet(str(tmp_path / "top")).count() > 0


def test_runner_converts_parameters(spark, sf_dir, tmp_path):
    main(["leaderboards.player_cards", sf_dir, "--set", "min_innings=2", "--set", "ids=[0080cc0b]",
          "--out", str(tmp_path / "cards")])
    rows = spark.read.parquet(str(tmp_path / "cards")).collect()
    assert {r.batter_id for r in rows} <= {"0080cc0b"}
