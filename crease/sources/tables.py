"""Stored tables: reading by name and writing the job outputs.

Each table is a Parquet dataset named ``<name>.parquet`` inside a data folder.
The deliveries table may be partitioned by ``dt`` on disk; filters on ``dt``
then prune whole folders.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crease.functions.joins import broadcast_if_small

DELIVERIES_SCHEMA = T.StructType([
    T.StructField("innings_number", T.IntegerType()),
    T.StructField("batter_name", T.StringType()),
    T.StructField("batter_team", T.StringType()),
    T.StructField("batter_id", T.StringType()),
    T.StructField("bowler_name", T.StringType()),
    T.StructField("bowler_team", T.StringType()),
    T.StructField("bowler_id", T.StringType()),
    T.StructField("batter_runs", T.LongType()),
    T.StructField("extra_runs", T.LongType()),
    T.StructField("total_runs", T.LongType()),
    T.StructField("over_number", T.LongType()),
    T.StructField("ball", T.LongType()),
    T.StructField("is_wicket", T.LongType()),
    T.StructField("wicket_player_name", T.StringType()),
    T.StructField("wicket_player_id", T.StringType()),
    T.StructField("wicket_fielder_name", T.StringType()),
    T.StructField("wicket_fielder_id", T.StringType()),
    T.StructField("wicket_kind", T.StringType()),
    T.StructField("match_id", T.StringType()),
    T.StructField("start_date", T.StringType()),
    T.StructField("event_name", T.StringType()),
    T.StructField("match_type", T.StringType()),
    T.StructField("team_type", T.StringType()),
    T.StructField("venue_name", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("total_overs", T.LongType()),
    T.StructField("season", T.StringType()),
    T.StructField("toss", T.StringType()),
    T.StructField("team_1", T.StringType()),
    T.StructField("team_2", T.StringType()),
    T.StructField("dt", T.DateType()),
])

DELIVERY_COLUMNS = [f.name for f in DELIVERIES_SCHEMA.fields]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Reads the stored table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deliveries fact table with its declared column order and types."""
    return conform_deliveries(read_table(spark, data_dir, "deliveries"))


def conform_deliveries(df: DataFrame) -> DataFrame:
    """Projects any deliveries-shaped frame onto the declared schema."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in DELIVERIES_SCHEMA.fields])


TABLES = ["deliveries", "match_files", "people", "city_country", "venue_country", "squad_requests",
          "lookback_requests", "forecasts"]


def register_views(spark: SparkSession, data_dir: str, names: list[str] | None = None) -> list[str]:
    """Exposes the stored tables as temporary views for ad-hoc SQL; returns the names registered."""
    done = []
    for name in names or TABLES:
        if path_exists(spark, table_path(data_dir, name)):
            read_table(spark, data_dir, name).createOrReplaceTempView(name)
            done.append(name)
    return done


PEOPLE_COLUMNS = ["identifier", "name", "unique_name", "key_archive", "key_scorer"]


def read_people_csv(spark: SparkSession, path: str) -> DataFrame:
    """Reads a people registry exported as CSV with a header; every column stays text."""
    df = spark.read.option("header", True).option("inferSchema", False).csv(path)
    return df.select(*[F.col(c) if c in df.columns else F.lit(None).cast("string").alias(c) for c in PEOPLE_COLUMNS])


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop file system."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


# Rows one task writes for one date before the date is split over more tasks.
ROWS_PER_WRITE_TASK = 4_000_000


def write_by_date(df: DataFrame, path: str, mode: str = "overwrite", key: str = "dt",
                  rows_per_day: DataFrame | None = None, rows_per_task: int = ROWS_PER_WRITE_TASK) -> None:
    """Writes ``df`` as Parquet partitioned by ``key``.

    Rows are first hash-clustered by the partition key, so each date is
    written by one task as one file instead of one file per (task, date)
    pair. The partition count is the session's shuffle partition setting,
    given explicitly so that adaptive execution does not fold the write into
    a handful of tasks. When ``rows_per_day`` (``key``, ``rows``; an estimate
    per date, one row per date) is given, a date above ``rows_per_task`` rows
    is spread over proportionally many tasks, so one heavy date never lands
    in a single task.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if rows_per_day is None:
        clustered = df.repartition(n, key)
    else:
        spread = rows_per_day.select(key, F.greatest(F.lit(1), F.ceil(F.col("rows") / rows_per_task))
                                     .cast("int").alias("_parts"))
        cols = df.columns
        salted = (df.join(broadcast_if_small(spread), key, "left")
                  .withColumn("_part", F.pmod(F.xxhash64(*[F.col(c) for c in cols]),
                                              F.coalesce(F.col("_parts"), F.lit(1)))))
        clustered = salted.repartition(n, key, "_part").select(*cols)
    # Within a date, rows are ordered by match so that Parquet statistics let
    # match lookups skip row groups.
    order = [key] + (["match_id"] if "match_id" in df.columns else [])
    clustered.sortWithinPartitions(*order).write.mode(mode).partitionBy(key).parquet(path)


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Writes ``df`` as unpartitioned Parquet."""
    df.write.mode(mode).parquet(path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path is a folder, on any Hadoop file system."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(jpath).isDirectory())


def read_back(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Reads a table the job wrote, restoring the declared column order.

    A table written by date without any rows has no files; with a declared
    schema it comes back empty.
    """
    try:
        df = spark.read.parquet(path)
    except AnalysisException as error:
        if schema is None or error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return spark.createDataFrame([], schema)
    if schema is not None:
        df = df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    return df


def export_csv(df: DataFrame, path: str) -> None:
    """Writes ``df`` as a folder of CSV files, each with a header row."""
    df.write.mode("overwrite").option("header", True).csv(path)
