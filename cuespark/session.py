"""Session settings and shared output folders."""

from __future__ import annotations

import functools
import os
import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from .sources import fs

# Settings every job relies on: UTC timestamps, adaptive execution with
# partition coalescing and skew-join splitting, Arrow batches for pandas code.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "4096",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Whether Spark removes the shuffle files of a query when it ends, not when the driver collects garbage.
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


# Into how many tasks scans and merged shuffle partitions are cut at least.
_LEAST_TASKS = ("spark.sql.files.minPartitionNum", "spark.sql.adaptive.coalescePartitions.minPartitionNum")


def in_short_tasks(job: Callable) -> Callable:
    """Let ``job(spark, ...)`` write its tables in at least four tasks per core.

    Spark aims at one task per core for tables of medium size.  One task more
    than there are cores then doubles the time of a stage.
    """
    @functools.wraps(job)
    def run(spark: SparkSession, *args, **kwargs):
        before = {key: spark.conf.get(key, None) for key in _LEAST_TASKS}
        for key in _LEAST_TASKS:
            spark.conf.set(key, str(4 * spark.sparkContext.defaultParallelism))
        try:
            return job(spark, *args, **kwargs)
        finally:
            for key, value in before.items():
                spark.conf.unset(key) if value is None else spark.conf.set(key, value)

    return run


def build_session(master: str = "local[*]", app_name: str = "cuespark", shuffle_partitions: int = 8,
                  extra_conf: dict | None = None) -> SparkSession:
    """A session with the settings above, for local runs and tests."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster that folder must be set by the deployment.  In local mode,
    where it is unset, a fresh folder is created and registered so that
    ``checkpoint()`` and the jobs' default outputs work.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    local = tempfile.mkdtemp(prefix="cuespark-checkpoint-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A folder for one run of ``job`` under the shared checkpoint folder."""
    root = checkpoint_root(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    return os.path.join(root, "cuespark-output", f"{job}-{uuid.uuid4().hex[:12]}")


# Up to this size of a partition, a shuffle join hashes its smaller side instead of sorting both.
_HASH_JOIN_SIZE = "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold"


def _write_once(df: DataFrame, label: str) -> str:
    spark = df.sparkSession
    path = os.path.join(checkpoint_root(spark), "cuespark-materialized", f"{label}-{uuid.uuid4().hex[:12]}")
    before = {_FREE_SHUFFLES: spark.conf.get(_FREE_SHUFFLES, "false"), _HASH_JOIN_SIZE: spark.conf.get(_HASH_JOIN_SIZE, "0b")}
    spark.conf.set(_FREE_SHUFFLES, "true")
    spark.conf.set(_HASH_JOIN_SIZE, "64m")
    try:
        df.write.parquet(path)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    return path


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint folder and read it back.

    This cuts the lineage like ``checkpoint()`` but computes the plan once
    (a reliable RDD checkpoint of an uncached plan computes it twice) and
    stores columnar files that later stages read with pruning.  The shuffle
    files of the write are freed at once.
    """
    return df.sparkSession.read.parquet(_write_once(df, label))


class Rounds:
    """``materialize`` for the table of an iterative job, of which only the last version is kept."""

    def __init__(self, label: str):
        self.label, self._last = label, None

    def write(self, df: DataFrame) -> DataFrame:
        """Write the next version, which may read the last one, then remove the last one."""
        path = _write_once(df, self.label)
        if self._last:
            fs.remove(df.sparkSession, self._last)
        self._last = path
        return df.sparkSession.read.parquet(path)
