"""Order-dependent and per-group steps, built so that no group has to fit in one task.

Spark has no implicit row order, so every ordered input carries position columns.
Per-group windows (``Window.partitionBy(group)``) put a whole group in one task, which
fails when one state or one sheet holds a large share of the data. The scans here
range-partition the rows by ``(group, order)`` instead, work inside each range, and carry
what earlier ranges contributed (a row count, a last value) through a small table with
one row per range and group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Row bound of the dimension tables broadcast to every task (state codes, industries):
# far above their real size, far below what a task's memory holds.
DIMENSION_ROWS = 10_000


def broadcast_bounded(df: DataFrame, max_rows: int = DIMENSION_ROWS) -> DataFrame:
    """``df`` marked for broadcast if it holds at most ``max_rows`` rows, else unmarked.

    The check counts at most ``max_rows + 1`` rows. A larger table is left to Spark's
    own join selection, which shuffles both sides (or, for a product, partitions it).
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def shuffled(df: DataFrame) -> DataFrame:
    """``df`` marked so that joins shuffle it instead of sending a copy to every task.

    Spark judges a written table by its compressed files and does not foresee how many rows
    an ``explode`` makes of one, so it may take a table that grows with the data for a small
    one, which the driver would then have to hold.
    """
    return df.hint("merge")


def _sort_cols(order) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order]


def _ranged(df: DataFrame, group: list[str], order, partitions: int | None) -> DataFrame:
    """``df`` with ``_range``, the number of the range that a row's sort key lies in.

    Range bounds come from a sample, and two plans over the same rows may sample
    differently. The ranged rows are therefore written once, so that every branch that
    reads them sees the same ranges.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(g).asc_nulls_first() for g in group] + _sort_cols(order)
    return reuse(df.repartitionByRange(n, *keys).withColumn("_range", F.spark_partition_id()), "ranges")


def rank_within(df: DataFrame, group: list[str], order, rank_col: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """Add ``rank() over (partition by group order by order)`` without a per-group window.

    Equal sort keys always land in the same range, so a rank inside the range plus the
    number of the group's rows in earlier ranges is the group-wide rank, ties included.
    """
    ranged = _ranged(df, group, order, partitions)
    local = ranged.withColumn(
        "_local", F.rank().over(Window.partitionBy("_range", *group).orderBy(*_sort_cols(order)))
    )
    counts = ranged.groupBy("_range", *group).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_range", *group, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset")
    )
    joined = local.join(offsets, ["_range", *group], "inner") if group else local.join(offsets, "_range")
    return joined.withColumn(rank_col, (F.col("_local") + F.col("_offset")).cast("bigint")).drop(
        "_range", "_local", "_offset"
    )


def fill_forward(df: DataFrame, columns: list[str], group: list[str], order: list[str],
                 partitions: int | None = None) -> DataFrame:
    """Replace nulls in ``columns`` by the nearest non-null value above, per group, in order.

    Each column fills on its own; nulls before a group's first value stay null.
    """
    ranged = _ranged(df, group, order, partitions)
    inside = Window.partitionBy("_range", *group).orderBy(*_sort_cols(order)).rowsBetween(
        Window.unboundedPreceding, 0
    )
    local = ranged.select(
        *[c for c in ranged.columns if c not in columns],
        *[F.last(c, ignorenulls=True).over(inside).alias(c) for c in columns],
    )
    last_key = F.struct(*[F.col(o) for o in order])
    tails = ranged.groupBy("_range", *group).agg(
        *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), last_key)).alias(f"_tail_{c}") for c in columns]
    )
    before = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carry = tails.select(
        "_range", *group, *[F.last(f"_tail_{c}", ignorenulls=True).over(before).alias(f"_carry_{c}") for c in columns]
    )
    joined = local.join(carry, ["_range", *group], "inner") if group else local.join(carry, "_range")
    return joined.select(
        *[F.coalesce(F.col(c), F.col(f"_carry_{c}")).alias(c) if c in columns else F.col(c) for c in df.columns]
    )


def first_by(df: DataFrame, keys: list[str], order: list[str], payload: list[str]) -> DataFrame:
    """One row per ``keys``: the values of the row that comes first in ``order``.

    A min over a struct is a partial (map-side) aggregate, so a key seen on very many
    rows is collapsed before the shuffle instead of being sorted in one task.
    """
    packed = F.min(F.struct(*[F.col(c) for c in order + [p for p in payload if p not in order]]))
    first = df.groupBy(*keys).agg(packed.alias("_first"))
    return first.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in order + [p for p in payload if p not in order]])


def mark_shared(df: DataFrame, keys: list[str], flag: str, min_count: int = 2,
                keys_present: bool = False) -> DataFrame:
    """Add ``flag``: true on every row whose ``keys`` occur on ``min_count`` or more rows.

    Rows are counted by a partial aggregate and the counts written before they are joined
    back. Both sides of the join are then shuffled for it, so adaptive execution can split
    the partition of a key that a large share of the rows hold.
    Rows with a null key are never shared; they are set aside so they do not all hash
    to one partition. ``keys_present=True`` says the caller's rows have no null key,
    which saves that split and a third read of the input.
    """
    counts = reuse(df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")), "key-counts")
    if keys_present:
        return df.join(counts, keys, "inner").withColumn(flag, F.col("_n") >= min_count).select(*df.columns, flag)
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    with_key = df.where(present).join(counts, keys, "inner")
    flagged = with_key.withColumn(flag, F.col("_n") >= min_count).drop("_n")
    without_key = df.where(~present).withColumn(flag, F.lit(False))
    return flagged.unionByName(without_key).select(*df.columns, flag)


def left_join_on(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Left equi join of ``left_key`` to ``right_key`` (string keys) in a single pass over ``left``.

    Null keys never match, but a plain join would hash all of them to one partition.
    Both sides are joined on a two-field key ``(is_null, value)``: a null key gets
    ``is_null = true`` and a hash of its row as the value, so it matches no right row
    and its rows spread over the partitions like any other key. Copies of one null-key
    row share a partition; adaptive skew splitting covers that case.
    """
    hashable = [c for c, t in zip(left.columns, left.schema.fields)
                if not any(isinstance(x, T.MapType) for x in _nested_types(t.dataType))]
    spread = F.xxhash64(*[F.col(c) for c in hashable]) if hashable else F.lit(0)
    k = F.col(left_key)
    keyed = left.withColumn(
        "_join_key",
        F.when(k.isNotNull(), F.struct(F.lit(False).alias("n"), k.cast("string").alias("v")))
        .otherwise(F.struct(F.lit(True).alias("n"), spread.cast("string").alias("v"))),
    )
    probe = right.withColumn(
        "_join_key", F.struct(F.lit(False).alias("n"), F.col(right_key).cast("string").alias("v"))
    )
    return keyed.join(probe, "_join_key", "left").select(*left.columns, *right.columns)


def _nested_types(dtype):
    yield dtype
    if isinstance(dtype, T.ArrayType):
        yield from _nested_types(dtype.elementType)
    elif isinstance(dtype, T.MapType):
        yield from _nested_types(dtype.keyType)
        yield from _nested_types(dtype.valueType)
    elif isinstance(dtype, T.StructType):
        for f in dtype.fields:
            yield from _nested_types(f.dataType)


def reuse(df: DataFrame, name: str = "table") -> DataFrame:
    """Materialise a table that several branches of a job read, and cut its lineage.

    The rows are computed once and written as Parquet to a fresh folder under the
    cluster's shared folder (see :func:`bizgleaner.session.shared_dir`), then read back:
    later stages read the written table, and a lost executor does not re-run the stages
    that produced it.
    """
    from bizgleaner import session as sessions

    path = sessions.scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def with_next(df: DataFrame, group: list[str], order: str, column: str, next_col: str) -> DataFrame:
    """Add ``next_col``: the value of ``column`` in the group's next row by ``order``, null in the last.

    No two rows of a group may share their ``order`` value. Rows meet the next one by rank, so
    a group may be of any size.
    """
    ranked = reuse(rank_within(df, group, [order], "_rank"), "ranked")
    following = ranked.select(*group, (F.col("_rank") - 1).alias("_rank"), F.col(column).alias(next_col))
    return ranked.join(following, [*group, "_rank"], "left").select(*df.columns, next_col)


def max_before(df: DataFrame, group: list[str], order: list[str], column: str, max_col: str,
               partitions: int | None = None) -> DataFrame:
    """Add ``max_col``: the greatest ``column`` among the group's earlier rows, null in the first."""
    ranged = _ranged(df, group, order, partitions)
    inside = Window.partitionBy("_range", *group).orderBy(*_sort_cols(order)).rowsBetween(Window.unboundedPreceding, -1)
    tops = ranged.groupBy("_range", *group).agg(F.max(column).alias("_top"))
    before = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carry = tops.select("_range", *group, F.max("_top").over(before).alias("_carry"))
    joined = ranged.withColumn("_local", F.max(column).over(inside)).join(carry, ["_range", *group])
    return joined.select(*df.columns, F.greatest("_local", "_carry").alias(max_col))


def merge_periods(df: DataFrame, group: list[str], start: str, end: str) -> DataFrame:
    """One row per ``group`` and unbroken period: periods that overlap or touch become one.

    Neither ``start`` nor ``end`` may be null. A group may have any number of periods.
    """
    periods = df.groupBy(*group, start).agg(F.max(end).alias(end))
    begun = max_before(periods, group, [start], end, "_reached")
    opens = F.col("_reached").isNull() | (F.col("_reached") < F.col(start))
    whole = fill_forward(begun.withColumn("_from", F.when(opens, F.col(start))), ["_from"], group, [start])
    return whole.groupBy(*group, F.col("_from").alias(start)).agg(F.max(end).alias(end))
