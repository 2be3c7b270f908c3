"""How fingerprints meet at their anchors."""

from pyspark.sql import functions as F

from bizgleaner.llm import simhash_anchors


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_anchors_are_not_broadcast(spark):
    prints = spark.range(100).select(F.xxhash64("id").alias("fingerprint"))
    pairs = plan(simhash_anchors.close_pairs(prints))
    assert "SortMergeJoin" in pairs and "Broadcast" not in pairs
