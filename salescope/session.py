"""Spark session settings and the shared work folder that jobs write to."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC wall clock for zone-less timestamps, adaptive
# execution for runtime broadcast and skew handling, ANSI errors left on.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


class _Staged(threading.local):
    """Tables written by this thread and not yet released."""

    def __init__(self) -> None:
        self.paths: list[str] = []


_staged = _Staged()


def build_session(master: str | None = None, app_name: str = "salescope",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or reuse a session with the library's defaults.

    On a cluster leave ``master`` unset so the submitter decides.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs keep their tables, exports and streaming checkpoints under it. When the
    setting is absent, a local session gets a fresh temporary folder; a cluster
    session must name one, because executors cannot share a machine-local path.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="salescope-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/salescope/{job}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in any store that Spark reads."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()).exists(found)


def write_once(df: Callable[[], DataFrame], path: str, spark: SparkSession) -> DataFrame:
    """The table at ``path``, written from ``df()`` unless an earlier run finished writing it."""
    if not path_exists(spark, f"{path}/_SUCCESS"):
        df().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def stage(df: DataFrame, name: str = "stage", reader: SparkSession | None = None) -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint folder and return the
    stored table.

    Used to pin a result that later steps read several times (or that must not
    change once written elsewhere): it cuts the lineage in one job, where an eager
    RDD checkpoint of an uncached input computes it twice. ``reader`` is the session
    that reads the table back, by default that of ``df``.
    """
    spark = reader or df.sparkSession
    path = f"{checkpoint_root(spark)}/salescope/staged/{name}-{uuid.uuid4().hex[:12]}"
    _staged.paths.append(path)
    df.write.parquet(path)
    return spark.read.parquet(path)


@contextmanager
def staged_tables_released(spark: SparkSession) -> Iterator[None]:
    """Delete, when the block ends, the tables that :func:`stage` wrote inside it in this thread.

    Use the results (write, count or collect them) before leaving the block.
    """
    before = len(_staged.paths)
    try:
        yield
    finally:
        while len(_staged.paths) > before:
            path = spark._jvm.org.apache.hadoop.fs.Path(_staged.paths.pop())
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
