"""Ranks, row numbers and fills on tables large enough for range bounds to come from a sample."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from bizgleaner.functions.columns import parse_emails
from bizgleaner.functions.csv_records import file_records, header_names
from bizgleaner.operators.relational import fill_forward, mark_shared, rank_within, reuse


@pytest.fixture(scope="module")
def rows(spark):
    r = random.Random(5)
    data = [(i, r.choice("abbbbbb"), r.randrange(9_000), r.choice([None, None, "x", "y", "z"]), "payload" * r.randrange(9))
            for i in range(20_000)]
    r.shuffle(data)
    return reuse(spark.createDataFrame(data, "i long, g string, k long, v string, payload string"))


@pytest.mark.parametrize("partitions", [3, 16])
def test_ranks_equal_a_window(rows, partitions):
    ranked = rank_within(rows, ["g"], ["k"], "rank", partitions)
    plain = rows.select("i", F.rank().over(Window.partitionBy("g").orderBy("k")).alias("expected"))
    assert ranked.join(plain, "i").where("rank != expected").count() == 0
    assert ranked.count() == 20_000


def test_row_numbers_have_no_gaps(rows):
    numbers = rank_within(rows, [], ["i"], "n", 7).agg(F.count_distinct("n"), F.min("n"), F.max("n")).first()
    assert tuple(numbers) == (20_000, 1, 20_000)


@pytest.mark.parametrize("partitions", [3, 16])
def test_fills_equal_a_window(rows, partitions):
    above = Window.partitionBy("g").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    plain = rows.select("i", F.last("v", ignorenulls=True).over(above).alias("expected"))
    filled = fill_forward(rows, ["v"], ["g"], ["i"], partitions)
    assert filled.select("i", "v").join(plain, "i").where("not (v <=> expected)").count() == 0


def test_shared_keys_with_a_hot_key(spark):
    df = spark.range(50_000).select("id", F.when(F.col("id") % 5 > 0, -1).otherwise(F.col("id")).alias("k"))
    marked = mark_shared(df, ["k"], "shared")
    assert marked.groupBy("shared").count().orderBy("shared").collect() == [(False, 10_000), (True, 40_000)]


def test_long_email_list_is_read(spark):
    emails = [f"p{i}@a.example" for i in range(100_000)]
    df = spark.createDataFrame([("[" + ", ".join(f"'{e}'" for e in emails) + "]",)], "t string")
    assert df.select(F.size(parse_emails("t"))).first()[0] == 100_000


def test_repeated_header_names_stay_unique():
    assert header_names(["a", "a", "a.1"]) == ["a", "a.2", "a.1"]
    assert header_names(["a", "b", "a", "a"]) == ["a", "b", "a.1", "a.2"]
    assert file_records("a,a,a.1\n1,2,3\n")[1] == [(0, ["1", "2", "3"], None)]
