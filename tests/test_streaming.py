"""The streaming ingest: same rows as the rule says, across a stop and restart."""

from __future__ import annotations

import datetime as dt
import json
import os

import duckdb

from crease.plans import streaming as jobs
from crease.sources.tables import table_path
from crease.streaming import landing
from tests import plain_ingest as ref


def _expected(sf_dir):
    con = duckdb.connect()
    files = con.sql(f"SELECT file_path, body, landed_at FROM '{table_path(sf_dir, 'match_files')}' "
                    f"ORDER BY landed_at, file_path").fetchall()
    stored = {r[0] for r in con.sql(f"SELECT DISTINCT match_id FROM '{table_path(sf_dir, 'deliveries')}'").fetchall()}
    taken, rows = set(), 0
    for path, body, _ in files:
        status, _, doc = ref.classify(path, body)
        mid = ref.match_id(path)
        if status == "ok" and mid not in stored and mid not in taken:
            taken.add(mid)
            rows += len(ref.flatten(mid, doc))
    return taken, rows, files


def test_stream_from_table(spark, sf_dir, tmp_path):
    ids, n, _ = _expected(sf_dir)
    out = jobs.incremental_load_stream(spark, sf_dir, out_dir=str(tmp_path))
    assert {r.match_id for r in out.select("match_id").distinct().collect()} == ids
    assert out.count() == n


def test_stream_survives_restart(spark, sf_dir, tmp_path):
    ids, n, files = _expected(sf_dir)
    # Land the table as one Parquet file per landing day, oldest first.
    folder = tmp_path / "landing"
    df = spark.read.parquet(table_path(sf_dir, "match_files"))
    days = sorted({str(f[2].date()) for f in files})
    for i, day in enumerate(days):
        part = df.where(df.landed_at.cast("date") == day)
        part.coalesce(1).write.parquet(str(folder / f"part{i:03d}"))
        for name in os.listdir(folder / f"part{i:03d}"):
            if name.endswith(".parquet"):
                os.rename(folder / f"part{i:03d}" / name, folder / f"{i:03d}.parquet")
    target, ckpt, work = str(tmp_path / "out"), str(tmp_path / "ckpt"), str(tmp_path / "work")
    stored = [table_path(sf_dir, "deliveries")]

    def run(stop_after=None):
        stream = landing.landing_table_stream(spark, str(folder), "*.parquet", files_per_trigger=1)
        landing.run_landing_stream(spark, stream, stored, target, ckpt, work, stop_after=stop_after)

    run(stop_after=3)
    partial = landing.appended_rows(spark, target).count()
    assert partial <= n
    run()
    out = landing.appended_rows(spark, target)
    assert out.count() == n
    assert {r.match_id for r in out.select("match_id").distinct().collect()} == ids
    run()
    assert landing.appended_rows(spark, target).count() == n
