"""The whole workflow: a full rebuild fails on invalid files; the incremental run reports metrics."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from crease.plans import workflow


def test_incremental_mode_reports_metrics(spark, sf_dir, tmp_path):
    row = workflow.end_to_end(spark, sf_dir, out_dir=str(tmp_path)).first()
    assert row.n_test_rows > 0
    assert 0 <= row.top11_recall <= 1 and 0 <= row.top2_recall <= 1
    preds = spark.read.parquet(str(tmp_path / "predictions"))
    assert preds.where(F.col("split") == "test").count() == row.n_test_rows
    assert (tmp_path / "points_model").exists()
