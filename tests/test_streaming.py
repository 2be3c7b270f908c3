"""Streaming jobs: files arrive in several batches, late and repeated, across a restart;
the final results must equal the batch jobs over the whole table."""

import os
import random

from pyspark.sql import functions as F
from pyspark.sql import types as T
from bizgleaner.sources import tables
from bizgleaner.streaming import state

import sample_tables as st


def rows(df):
    return sorted(map(str, df.collect()))


def split_table(spark, source, target, name, parts, order_col):
    """Write ``name`` of ``source`` into ``target`` as ``parts`` files, newest rows first,
    with the first file delivered again at the end."""
    df = tables.read_table(spark, source, name)
    ordered = df.orderBy(F.col(order_col).desc()).collect()
    chunks = [ordered[i::parts] for i in range(parts)] + [ordered[0::parts]]
    paths = []
    for i, chunk in enumerate(chunks):
        path = f"{target}/{name}-{i:02d}.parquet"
        spark.createDataFrame(chunk, tables.SCHEMAS[name]).coalesce(1).write.parquet(path + ".tmp")
        part = [f for f in os.listdir(path + ".tmp") if f.endswith(".parquet")][0]
        os.rename(os.path.join(path + ".tmp", part), path)
        paths.append(path)
    return paths


VERSIONS = T.StructType([
    T.StructField("k", T.StringType()),
    T.StructField("ts", T.LongType()),
    T.StructField("id", T.LongType()),
    T.StructField("v", T.StringType()),
])


def _latest_by_brute_force(all_rows):
    best = {}
    for r in all_rows:
        if r[0] not in best or (r[1], r[2]) > (best[r[0]][1], best[r[0]][2]):
            best[r[0]] = r
    return sorted(best.values())


def test_state_holds_the_latest_row_after_every_batch(spark, tmp_path):
    rng = random.Random(11)
    arriving, checkpoint = str(tmp_path / "arriving"), str(tmp_path / "checkpoint")
    history, changes = [], []
    for batch_id in range(4):
        rows = [(f"k{rng.randint(0, 6)}", rng.randint(0, 20), 100 * batch_id + i, rng.choice(["", None, "v"]))
                for i in range(rng.randint(1, 12))]
        rows += rng.sample(history, min(3, len(history)))  # late and repeated rows
        spark.createDataFrame(rows, VERSIONS).coalesce(1).write.mode("append").parquet(arriving)
        history += rows
        stream = spark.readStream.schema(VERSIONS).parquet(arriving)

        def handle(changed, number):
            before = state.latest_rows(spark, checkpoint, VERSIONS, "k", number - 1)
            changes.append(sorted(tuple(r) for r in state.with_changes(before, changed, "k").collect()))

        state.keep_latest(stream, "k", ["ts", "id"], checkpoint, handle)
        got = state.latest_rows(spark, checkpoint, VERSIONS, "k")
        assert sorted(tuple(r) for r in got.collect()) == changes[-1] == _latest_by_brute_force(history)
    assert len(changes) == 4


def test_replaced_states_lose_their_old_rows(spark, tmp_path):
    schema = T.StructType([T.StructField("state", T.StringType()), T.StructField("n", T.LongType())])
    path = str(tmp_path / "result")
    assert state.read_states(spark, path, schema, "n").count() == 0
    for rows, states in (([("ca", 1), ("ny", 2)], ["ca", "ny", "tx"]), ([("tx", 3)], ["tx", "ca"])):
        state.replace_states(spark.createDataFrame(rows, schema), spark.createDataFrame([(s,) for s in states], "state string"), path)
    assert sorted(map(tuple, state.read_states(spark, path, schema, "n").collect())) == [("ny", 2), ("tx", 3)]
