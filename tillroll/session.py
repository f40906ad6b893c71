"""Spark session and shared working folder.

Intermediate tables are written below the folder the cluster names in
``spark.checkpoint.dir``. Only a local session without that setting gets a
private temporary folder; a cluster session without it is an error, because a
machine-local folder is not visible to other executors.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_LOCAL_DIRS: dict[str, str] = {}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "tillroll") -> SparkSession:
    """A session configured for this library: AQE on, UTC, UI off."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for written intermediate tables and stream state."""
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    app = sc.applicationId
    if app not in _LOCAL_DIRS:
        path = tempfile.mkdtemp(prefix="tillroll-")
        sc.setCheckpointDir(path)
        _LOCAL_DIRS[app] = path
    return _LOCAL_DIRS[app]


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder; parts are joined with '/'."""
    return "/".join([checkpoint_root(spark), "tillroll", *parts])


def new_run_path(spark: SparkSession, name: str) -> str:
    """A fresh, never used path for one run of a job."""
    return scratch_path(spark, "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def find_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a glob pattern, in order; none if nothing does."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(status.getPath().toString() for status in found or [])


@contextmanager
def least_tasks(spark: SparkSession, tasks: int) -> Iterator[None]:
    """Within it, at least so many tasks read files, as far as they can be split, and take what a shuffle deals out.

    Compressed files hold many lines. By their size alone a task reads millions of
    them, more than it can keep in memory when they are shuffled. A fixed number of
    shuffle partitions gives each more rows the larger the tables are; small ones
    are joined again as Spark runs. The settings are put back after.
    """
    cores = spark.sparkContext.defaultParallelism
    names = ("spark.sql.files.minPartitionNum", "spark.sql.shuffle.partitions")
    before = {name: spark.conf.get(name, None) for name in names}
    for name in names:
        spark.conf.set(name, str(max(tasks, int(before[name] or cores))))
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
