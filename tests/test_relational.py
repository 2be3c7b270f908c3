"""Order-dependent steps against brute-force versions, at several partition counts."""

import random

import pandas as pd
from pyspark.sql import Window
from pyspark.sql import functions as F

from bizgleaner.operators import relational


def _key(row):
    return tuple((v is None, "" if v is None else v) for v in row)


def rows_of(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=_key)


def test_rank_within_equals_window_rank(spark):
    rng = random.Random(3)
    data = [(rng.choice(["ca", "tx", "ny"]) if i % 3 else "ca", rng.choice(["1 A", "10 A", "9 A", None]),
             rng.choice(["x", None]), i) for i in range(300)]
    df = spark.createDataFrame(data, "state string, address string, name string, id int")
    order = ["address", "name"]
    expected = df.withColumn(
        "rank", F.rank().over(Window.partitionBy("state").orderBy(*[F.col(o).asc_nulls_first() for o in order]))
    )
    for parts in (1, 3, 16):
        got = relational.rank_within(df, ["state"], order, partitions=parts)
        assert rows_of(got, ["id", "rank"]) == rows_of(expected, ["id", "rank"])


def test_rank_within_without_groups(spark):
    df = spark.createDataFrame([(v,) for v in ["b", "a", "c", "a"]], "v string")
    got = relational.rank_within(df, [], ["v"], partitions=3)
    assert rows_of(got, ["v", "rank"]) == [("a", 1), ("a", 1), ("b", 3), ("c", 4)]


def test_fill_forward_equals_pandas_ffill(spark):
    rng = random.Random(5)
    data = []
    for sheet in ["s1", "s2"]:
        for row in range(60):
            data.append((sheet, row, rng.choice([None, None, "US", "CA"]), rng.choice([None, None, "Texas", "Ohio "])))
    df = spark.createDataFrame(data, "sheet_id string, row_no long, country string, state_name string")
    pdf = pd.DataFrame(data, columns=["sheet_id", "row_no", "country", "state_name"]).sort_values(["sheet_id", "row_no"])
    pdf[["country", "state_name"]] = pdf.groupby("sheet_id")[["country", "state_name"]].ffill()
    expected = sorted(
        (tuple(None if pd.isna(v) else v for v in r) for r in pdf.itertuples(index=False, name=None)), key=_key
    )
    for parts in (1, 4, 13):
        got = relational.fill_forward(df, ["country", "state_name"], ["sheet_id"], ["row_no"], partitions=parts)
        assert rows_of(got, ["sheet_id", "row_no", "country", "state_name"]) == expected


def test_first_by_keeps_first_in_order(spark):
    df = spark.createDataFrame(
        [("ca", "p1", 1, 0, "late"), ("ca", "p1", 0, 5, "early"), ("tx", "p1", 2, 0, "tx"), ("ca", "p2", 0, 0, "only")],
        "state string, href string, city_pos int, card_pos int, tag string",
    )
    got = relational.first_by(df, ["state", "href"], ["city_pos", "card_pos"], ["tag"])
    assert rows_of(got, ["state", "href", "tag"]) == [("ca", "p1", "early"), ("ca", "p2", "only"), ("tx", "p1", "tx")]


def test_mark_shared_marks_every_copy_and_keeps_rows(spark):
    df = spark.createDataFrame(
        [("ca", "1 A"), ("ca", "1 A"), ("ca", "1 a"), ("tx", "1 A"), ("ca", None), ("ca", None)],
        "state string, address string",
    )
    got = relational.mark_shared(df, ["state", "address"], "dup")
    assert got.count() == 6
    assert rows_of(got, ["state", "address", "dup"]) == sorted(
        [("ca", "1 A", True), ("ca", "1 A", True), ("ca", "1 a", False), ("tx", "1 A", False),
         ("ca", None, False), ("ca", None, False)], key=_key)


def test_mark_shared_with_present_keys_equals_general_path(spark):
    rng = random.Random(7)
    data = [(rng.choice(["ca", "tx"]), f"{rng.randint(1, 6)} A", i) for i in range(200)]
    df = spark.createDataFrame(data, "state string, address string, i int").repartition(5)
    general = relational.mark_shared(df, ["state", "address"], "dup")
    present = relational.mark_shared(df, ["state", "address"], "dup", keys_present=True)
    assert present.columns == general.columns
    assert rows_of(present, ["i", "dup"]) == rows_of(general, ["i", "dup"])


def test_left_join_on_keeps_null_keys(spark):
    left = spark.createDataFrame([("a",), (None,), ("b",)], "k string")
    right = spark.createDataFrame([("a", 1)], "rk string, v int")
    got = relational.left_join_on(left, right, "k", "rk")
    assert rows_of(got, ["k", "rk", "v"]) == sorted([("a", "a", 1), (None, None, None), ("b", None, None)], key=_key)


def _plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_broadcast_bounded_marks_only_tables_within_the_bound(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        big = spark.range(100).withColumnRenamed("id", "k")
        dim = spark.createDataFrame([(i, f"d{i}") for i in range(5)], "k long, v string")
        within = big.join(relational.broadcast_bounded(dim, max_rows=5), "k")
        beyond = big.join(relational.broadcast_bounded(dim, max_rows=4), "k")
        assert "BroadcastHashJoin" in _plan_of(within)
        assert "BroadcastHashJoin" not in _plan_of(beyond)
        assert sorted(within.collect()) == sorted(beyond.collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_left_join_on_spreads_null_keys_over_partitions(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    coalesce = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    # keep the join's own shuffle partitions, which adaptive coalescing would merge here
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        left = spark.createDataFrame([(None if i % 2 else f"k{i % 10}", i) for i in range(400)], "k string, i int")
        right = spark.createDataFrame([(f"k{j}", j) for j in range(10)], "rk string, v int")
        got = relational.left_join_on(left, right, "k", "rk")
        nulls = got.where(F.col("k").isNull())
        assert nulls.where(F.col("rk").isNotNull()).count() == 0
        assert nulls.count() == 200
        assert nulls.select(F.spark_partition_id()).distinct().count() > 1
        matched = got.where(F.col("k").isNotNull())
        assert matched.where(F.col("k") != F.col("rk")).count() == 0
        assert matched.count() == 200
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)


def test_clear_scratch_removes_only_tables_this_session_wrote(spark, scratch):
    import os

    from bizgleaner import session as sessions

    keep = os.path.join(sessions.local_path(sessions.shared_dir(spark)), "bizgleaner-scratch", "not-mine")
    os.makedirs(keep, exist_ok=True)
    sessions.clear_scratch(spark)  # folders earlier tests wrote
    table = relational.reuse(spark.range(5), "probe")
    assert table.count() == 5
    written = [p for p in os.listdir(os.path.dirname(keep)) if p.startswith("probe-")]
    assert len(written) == 1
    assert sessions.clear_scratch(spark) == 1
    assert not [p for p in os.listdir(os.path.dirname(keep)) if p.startswith("probe-")]
    assert os.path.isdir(keep)
