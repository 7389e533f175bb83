"""Audit jobs against independent SQL; approximate counts within their error bound."""

from __future__ import annotations

import pytest

from crease.plans import audit as jobs
from tests.compare import assert_same


@pytest.mark.parametrize("name", ["duplicate_matches", "name_variants", "distinct_values", "player_date_bounds"])
def test_against_sql(spark, duck, sf_dir, name):
    assert_same(getattr(jobs, name)(spark, sf_dir), duck, getattr(jobs, f"{name.upper()}_SQL"))


def test_approx_distinct_within_five_percent(spark, duck, sf_dir):
    got = {(r.event_name, r.season): (r.approx_batters, r.approx_bowlers)
           for r in jobs.approx_distinct_players(spark, sf_dir).collect()}
    exact = duck.sql("SELECT event_name, season, count(DISTINCT batter_id), count(DISTINCT bowler_id) "
                     "FROM deliveries GROUP BY ALL").fetchall()
    assert len(got) == len(exact)
    for ev, season, nb, nw in exact:
        ab, aw = got[(ev, season)]
        assert abs(ab - nb) <= 0.05 * nb and abs(aw - nw) <= 0.05 * nw and ab >= 1 and aw >= 1
