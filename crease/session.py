"""Session set-up and the shared work folder.

Jobs that write intermediate tables or cut lineage need a folder that every
executor can reach. That folder is the cluster's ``spark.checkpoint.dir``.
Only a local session (tests, a laptop) may fall back to a private temporary
folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark import SparkConf
from pyspark.sql import DataFrame, SparkSession

_RUN_FOLDERS: dict[int, str] = {}


def build_session(master: str | None = "local[8]", app: str = "crease", shuffle_partitions: int | None = 8,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings the jobs are written for.

    Adaptive execution re-plans joins and partition counts from runtime sizes and
    splits skewed shuffle partitions; the session time zone is UTC so that dates
    and timestamps mean the same on every executor. With ``master`` None, a
    master configured by ``spark-submit`` is kept (local mode otherwise), and
    ``shuffle_partitions`` None keeps the configured partition count.
    """
    builder = SparkSession.builder
    if master is not None:
        builder = builder.master(master)
    elif not SparkConf().contains("spark.master"):
        builder = builder.master("local[*]")
    builder = (
        builder
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # By default listing a table of many date folders starts a task for each.
        .config("spark.sql.sources.parallelPartitionDiscovery.parallelism", "16")
    )
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Uses ``spark.checkpoint.dir`` when the cluster names one. A local session
    without it gets a private temporary folder, which is also registered as the
    checkpoint folder; a cluster session without it is an error, because a
    machine-local folder would not be visible to other executors.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if root is None:
        try:
            root = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            root = None
    if root is None:
        current = sc.getCheckpointDir()
        if current is not None:
            return current
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="crease-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession) -> str:
    """A folder unique to this session under the work root, for job outputs."""
    key = id(spark.sparkContext)
    if key not in _RUN_FOLDERS:
        _RUN_FOLDERS[key] = f"{work_root(spark).rstrip('/')}/runs/{uuid.uuid4().hex}"
    return _RUN_FOLDERS[key]


def job_folder(spark: SparkSession, name: str, out_dir: str | None = None) -> str:
    """Where one call of a job writes: ``out_dir`` when given, else a new folder in this run.

    Jobs with progress to resume (loads, streams) resume only when called
    again with the same ``out_dir``.
    """
    return out_dir if out_dir is not None else f"{run_folder(spark)}/{name}-{uuid.uuid4().hex}"


def output_path(spark: SparkSession, name: str, out_dir: str | None = None) -> str:
    """Where a job writes the table ``name``: under ``out_dir`` when given."""
    if out_dir is not None:
        return f"{out_dir.rstrip('/')}/{name}"
    return f"{run_folder(spark)}/{name}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` as Parquet in this run's shared folder and continues from the written table.

    Used where several branches of a job read the same intermediate: they then
    share one computation (each reading only the columns it needs), and a lost
    executor recomputes from the table rather than from the raw scan.
    """
    path = f"{run_folder(df.sparkSession)}/intermediate/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)

