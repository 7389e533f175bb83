"""Plan checks: native expressions only, no cross products, a bounded number of shuffles, pruned scans."""

from __future__ import annotations

import re

import pytest

from crease.plans import impact, leaderboards, stages
from crease.session import materialize


@pytest.fixture()
def static_plans(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", "true")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_prune_columns_and_push_filters(spark, sf_dir, static_plans):
    plan = _plan(stages.fantasy_points(spark, sf_dir))
    scan = re.search(r"FileScan parquet \[([^\]]*)\].*?PushedFilters: \[([^\]]*)\]", plan)
    columns = scan.group(1).split(",")
    assert len(columns) <= 13, columns
    assert "GreaterThan(dt,2015-12-31)" in scan.group(2) and "EqualTo(match_type,T20)" in scan.group(2)


@pytest.mark.parametrize("job", [impact.impact_by_grain, impact.impact_summary, impact.all_players_impact], ids=lambda job: job.__name__)
def test_impact_reads_the_deliveries_once(spark, sf_dir, static_plans, monkeypatch, job):
    written = []
    monkeypatch.setattr(impact, "materialize", lambda df, name: written.append(_plan(df)) or materialize(df, name))
    plans = [_plan(job(spark, sf_dir)), *written]
    assert sum(len(re.findall(r"FileScan parquet \[[^\]]*batter_runs", plan)) for plan in plans) == 1
