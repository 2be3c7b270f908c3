"""Session settings and shared locations."""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "bizgleaner.output.dir"


def build_session(master: str = "local[*]", app_name: str = "bizgleaner", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None, extra: dict | None = None) -> SparkSession:
    """A session with the settings these jobs expect: UTC, AQE with skew splitting, no UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for written tables.

    ``spark.checkpoint.dir`` when the session names one. A local session may do without:
    it then uses a folder under its warehouse (``spark.sql.warehouse.dir``). On a cluster
    that default would be a folder of the driver's machine, so a session there must name one.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        path = warehouse.rstrip("/") + "/bizgleaner-shared"
    return path.rstrip("/")


def output_dir(spark: SparkSession, name: str) -> str:
    """Where a job writes its files: ``bizgleaner.output.dir`` if set, else under the shared folder."""
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not root:
        root = shared_dir(spark) + "/bizgleaner-output"
    return root.rstrip("/") + "/" + name


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder for the complete output of one run, beside :func:`output_dir`.

    Runs never share a folder, so a run that no longer produces a file leaves none behind;
    folder names sort by time.
    """
    return f"{output_dir(spark, name + '-runs')}/{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:8]}"


# Scratch folders this process created, per application id; only these are ever removed.
_CREATED: dict[str, list[str]] = {}


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder, unique to this run (recorded for :func:`clear_scratch`)."""
    path = f"{shared_dir(spark)}/bizgleaner-scratch/{name}-{uuid.uuid4().hex[:12]}"
    _CREATED.setdefault(spark.sparkContext.applicationId, []).append(path)
    return path


def clear_scratch(spark: SparkSession) -> int:
    """Remove the scratch folders this session's jobs wrote, and nothing else; returns how many.

    DataFrames returned by the jobs may read those folders, so call this only once the
    caller is done with them (for example at the end of a pipeline run).
    """
    paths = _CREATED.pop(spark.sparkContext.applicationId, [])
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    removed = 0
    for path in paths:
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(conf)
        if fs.exists(hpath):
            fs.delete(hpath, True)
            removed += 1
    return removed


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so the driver can inspect a local path (used in tests)."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)
