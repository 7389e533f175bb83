"""Stream landed match files into the deliveries table, each unseen match once.

Each micro-batch is validated and flattened like a batch load. Its rows are
written under ``<target>/batch_id=<n>/dt=<day>``, overwriting that batch's own
folder, so a batch replayed after a failure rewrites the same files instead of
appending twice. The streaming checkpoint records which batches committed; a
restart resumes after the last one.

A match is appended when its id is neither in the stored deliveries (any date)
nor in an earlier batch. The stored ids are indexed once per start in a small
table of distinct match ids, and each batch adds the ids it appended under its
own batch number, so a micro-batch never rescans delivery rows. A replayed
batch overwrites its own index entry too, and only earlier batches' entries
are consulted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.sources import matches as mf
from crease.sources.tables import (DELIVERIES_SCHEMA, DELIVERY_COLUMNS, ROWS_PER_WRITE_TASK, path_exists, read_back, write_by_date,
                                   write_table)

BATCH_COLUMN = "batch_id"


def landing_table_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                         files_per_trigger: int | None = None) -> DataFrame:
    """A stream of landing rows (file_path, body, landed_at) from Parquet files in ``folder``."""
    reader = spark.readStream.schema(mf.LANDING_SCHEMA).option("pathGlobFilter", file_glob)
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def landing_file_stream(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """A stream of landing rows read from raw match files, one row per file."""
    reader = spark.readStream.option("wholetext", True).option("recursiveFileLookup", True)
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    df = reader.text(folder)
    return df.select(F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("body"),
                     F.col("_metadata.file_modification_time").alias("landed_at"))


def build_known_ids(spark: SparkSession, stored_paths: list[str], index_path: str) -> None:
    """Writes the distinct match ids of the stored deliveries (only that column is read).

    Each micro-batch later adds its own appended ids next to them, under its
    batch number, so the check never rereads appended delivery rows.
    """
    frames = [read_back(spark, p, DELIVERIES_SCHEMA).select("match_id") for p in stored_paths if path_exists(spark, p)]
    ids = frames[0] if frames else spark.createDataFrame([], "match_id string")
    for f in frames[1:]:
        ids = ids.unionByName(f)
    write_table(ids.distinct(), f"{index_path}/stored")


def process_batch(spark: SparkSession, batch: DataFrame, batch_id: int, target: str, index_path: str,
                  work: str, rows_per_task: int = ROWS_PER_WRITE_TASK) -> None:
    """Validates one micro-batch and writes its unseen matches under its own batch folder.

    A day with more deliveries than ``rows_per_task`` is written by several tasks.
    """
    parsed = mf.parse_files(batch)
    report_path = f"{work}/validation/{BATCH_COLUMN}={batch_id}"
    parsed.select("file_path", "match_id", "status", "reason", "landed_at", "start_dt").write.mode("overwrite").parquet(report_path)
    report = spark.read.parquet(report_path)
    (report.where(F.col("status") == "invalid")
     .write.mode("overwrite").parquet(f"{work}/quarantine/{BATCH_COLUMN}={batch_id}"))
    rows = mf.flatten_deliveries(mf.first_valid(parsed, report))
    seen = spark.read.parquet(f"{index_path}/stored").select("match_id")
    appended_index = f"{index_path}/appended"
    if path_exists(spark, appended_index):
        earlier = (spark.read.schema(f"match_id string, {BATCH_COLUMN} bigint").parquet(appended_index)
                   .where(F.col(BATCH_COLUMN) < batch_id).select("match_id"))
        seen = seen.unionByName(earlier)
    fresh = rows.join(seen.distinct(), "match_id", "left_anti").select(*DELIVERY_COLUMNS)
    out = f"{target}/{BATCH_COLUMN}={batch_id}"
    write_by_date(fresh, out, rows_per_day=mf.deliveries_per_day(report), rows_per_task=rows_per_task)
    (spark.read.schema("match_id string").parquet(out).distinct()
     .write.mode("overwrite").parquet(f"{appended_index}/{BATCH_COLUMN}={batch_id}"))


def run_landing_stream(spark: SparkSession, stream: DataFrame, stored_paths: list[str], target: str,
                       checkpoint: str, work: str, stop_after: int | None = None) -> None:
    """Runs the ingest stream until the landing folder is drained.

    With ``stop_after`` the query is stopped once that many micro-batches have
    been handled in this run, as an operator stopping the job would.
    """
    index_path = f"{work}/known_match_ids"
    build_known_ids(spark, stored_paths, index_path)
    handled = {"n": 0}

    def handle(batch: DataFrame, batch_id: int) -> None:
        process_batch(spark, batch, batch_id, target, index_path, work)
        handled["n"] += 1

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if stop_after is None:
        writer.trigger(availableNow=True).start().awaitTermination()
        return
    query = writer.start()
    try:
        while handled["n"] < stop_after and query.isActive:
            query.awaitTermination(0.2)
    finally:
        query.stop()


def appended_rows(spark: SparkSession, target: str) -> DataFrame:
    """Every row the stream appended, in the deliveries schema."""
    if not path_exists(spark, target):
        return spark.createDataFrame([], DELIVERIES_SCHEMA)
    return read_back(spark, target, DELIVERIES_SCHEMA)
