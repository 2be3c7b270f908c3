"""Building blocks of the streaming jobs: streams of a table's files, the latest row per key in the stream's
own checkpointed state, and result tables with one partition per state of the country.

A late or repeated row never replaces a newer one, so arrival order and batch limits do not change what the
state holds. It is kept by RocksDB on the executors' disks and in the checkpoint folder, not in their memory.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bizgleaner import session as sessions
from bizgleaner.sources import tables

PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def table_stream(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """A stream of the rows of stored table ``name`` in ``folder``, as its files arrive.

    The table may be single files or folders of part files.
    """
    reader = spark.readStream.schema(tables.SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(f"{folder.rstrip('/')}/{name}*.parquet")


def stream_root(spark: SparkSession, job: str, source: str) -> str:
    """The shared folder of one streaming job over one source: its checkpoint and result."""
    tag = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    return sessions.output_dir(spark, f"streams/{job}-latest-{tag}")


def keep_latest(rows: DataFrame, key: str, order: list[str], checkpoint: str, handle=None) -> None:
    """Keep the row with the greatest ``order`` per ``key`` over everything that the stream ``rows`` holds now.

    Progress and state are kept in ``checkpoint``; a restart resumes after the last finished batch.
    ``handle(changed, batch_id)``, if given, gets the latest rows of the keys that each batch names. It
    must bear a repeated call, since a batch that a stop cut off runs again.
    """
    spark = rows.sparkSession
    rest = [c for c in rows.columns if c not in (key, *order)]
    latest = rows.groupBy(key).agg(F.max(F.struct(*order, *rest)).alias("latest"))

    def run(batch: DataFrame, batch_id: int) -> None:
        # Written once: each further action on the batch would update the state again. Read by the caller's
        # session, whose adaptive execution a stream with state switches off in its own.
        path = sessions.scratch_dir(spark, "changed")
        batch.select(key, "latest.*").select(*rows.columns).write.parquet(path)
        handle(spark.read.parquet(path), batch_id)

    writer = latest.writeStream.outputMode("update").option("checkpointLocation", checkpoint).trigger(availableNow=True)
    writer = writer.foreachBatch(run) if handle else writer.format("noop")
    provider = spark.conf.get(PROVIDER_CONF)
    spark.conf.set(PROVIDER_CONF, ROCKSDB)
    try:
        writer.start().awaitTermination()
    finally:
        spark.conf.set(PROVIDER_CONF, provider)


def latest_rows(spark: SparkSession, checkpoint: str, schema: T.StructType, key: str,
                batch_id: int | None = None) -> DataFrame:
    """The rows that :func:`keep_latest` holds after batch ``batch_id`` (default: the last finished one)."""
    if batch_id == -1 or not _exists(spark, f"{checkpoint}/state"):
        return spark.createDataFrame([], schema)
    reader = spark.read.format("statestore")
    if batch_id is not None:
        reader = reader.option("batchId", batch_id)
    return reader.load(checkpoint).select(f"key.{key}", "value.max.*").select(*schema.fieldNames())


def with_changes(before: DataFrame, changed: DataFrame, key: str) -> DataFrame:
    """``before`` with the rows of ``changed`` in place of those with the same ``key``."""
    return before.join(changed.select(key), key, "left_anti").unionByName(changed)


def replace_states(rows: DataFrame, states: DataFrame, path: str) -> None:
    """Replace what the result table at ``path`` holds for ``states`` by ``rows``; others keep their rows.

    Each of the states also gets one row with nothing but its name, so that one left without rows
    loses its old ones too.
    """
    marked = rows.unionByName(states.select("state"), allowMissingColumns=True)
    marked.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("state").parquet(path)


def read_states(spark: SparkSession, path: str, schema: T.StructType, filled: str) -> DataFrame:
    """Rows of a table that :func:`replace_states` wrote; ``filled`` is a column that they never lack."""
    if not _exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).where(F.col(filled).isNotNull()).select(*schema.fieldNames())


def _exists(spark: SparkSession, path: str) -> bool:
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)
