"""Job running the continuous ingest over a data folder's landing table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crease.session import job_folder, output_path
from crease.sources.tables import is_folder, table_path
from crease.streaming import landing


def incremental_load_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            files_per_trigger: int | None = None) -> DataFrame:
    """Streams the landing table into a deliveries table; returns every row appended."""
    out_dir = job_folder(spark, "incremental_load_stream", out_dir)
    target = output_path(spark, "deliveries_stream", out_dir)
    landed = table_path(data_dir, "match_files")
    folder, files = (landed, "*.parquet") if is_folder(spark, landed) else landed.rsplit("/", 1)
    stream = landing.landing_table_stream(spark, folder, files, files_per_trigger)
    landing.run_landing_stream(spark, stream, [table_path(data_dir, "deliveries")], target,
                               output_path(spark, "stream_checkpoint", out_dir),
                               output_path(spark, "stream_work", out_dir))
    return landing.appended_rows(spark, target)
