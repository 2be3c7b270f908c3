"""Merkle trees over tables: one hash vouches for all rows, and a short proof for each row.

Nodes are hashes written as hexadecimal digits of fixed width. A level of a tree is the
concatenation of its nodes, so a node is a substring at a known place, and so is everything
that stands beside it. An aligned block of leaves keeps each of its levels as one such
string; hashing fixed-width pieces of a level gives the next one. The blocks' tops are the
leaves of the next, much smaller tree, until one node is left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bizgleaner.operators.relational import broadcast_bounded, reuse

DIGITS = 64  # of a SHA-256 hash

# Consecutive nodes that are hashed together.
ARITY = 2

# Levels that a block of leaves climbs at once: 256 leaves, or 16 KB of digits.
BLOCK_LEVELS = 8

SIBLINGS = "array<struct<before:binary,after:binary>>"


def field_text(column: str) -> Column:
    """A value as ``length:value``, with its length in UTF-8 bytes, or ``-`` for null: no two rows read alike."""
    text = F.col(column).cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def row_hash(fields: list[Column]) -> Column:
    """SHA-256 of the fields' texts, one after the other."""
    return F.sha2(F.concat(*fields), 256)


def number_nodes(nodes: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``nodes`` with ``index``, from 0 per group in ``order``, and ``total``, the group's size.

    Rows are range-partitioned by group and order and written once, so a group may span any
    number of tasks; ties get different numbers. Null groups are one group.
    """
    keys = [F.col(c).asc_nulls_first() for c in (group, *order)]
    ranged = nodes.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_at", F.monotonically_increasing_id())
    ranged = reuse(ranged.withColumn("_part", F.shiftright("_at", 33)), "tree-nodes")
    sizes = ranged.groupBy(F.col(group).alias("_group"), F.col("_part").alias("_range")).agg(
        F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    whole = Window.partitionBy("_group")
    earlier = whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = reuse(sizes.select("_group", "_range", F.sum("_n").over(whole).alias("total"), (
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_offset")), "tree-ranges")
    joined = ranged.join(offsets, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_part") == F.col("_range")))
    return joined.select(*nodes.columns, (F.col("_at") + F.col("_offset")).alias("index"), "total")


def _climb(nodes: DataFrame, group: str, arity: int, levels: int) -> tuple[DataFrame, list[str]]:
    """One row per block of ``arity ** levels`` nodes: its rows, its levels, and ``top``, what it comes to.

    A block that is a whole tree stops at its single node; any other climbs all levels, as
    its neighbours do. A level that was not climbed is null.
    """
    size = arity ** levels
    blocks = nodes.groupBy(group, F.expr(f"index div {size}").alias("block"), "total").agg(
        F.array_sort(F.collect_list(F.struct((F.col("index") % size).cast("int").alias("at"), "node", "row"))).alias("rows"))
    blocks = blocks.withColumn("top", F.array_join("rows.node", "").cast("binary"))
    names = [f"level{i}" for i in range(levels)]
    for name in names:
        climbs = (F.col("total") > size) | (F.octet_length("top") > DIGITS)
        width = arity * DIGITS
        parents = F.expr(f"cast(array_join(transform(sequence(0, (octet_length({name}) - 1) div {width}), "
                         f"i -> sha2(substring({name}, i * {width} + 1, {width}), 256)), '') as binary)")
        blocks = blocks.withColumn(name, F.when(climbs, F.col("top"))).withColumn("top", F.coalesce(parents, "top"))
    return blocks, names


def _beside(level: str, depth: int, arity: int) -> str:
    """SQL for what stands beside the ancestor of leaf ``r.at`` within its run, ``depth`` levels up."""
    node = f"(r.at div {arity ** depth})"
    first = f"({node} div {arity} * {arity})"
    return (f"if({level} is null, null, named_struct("
            f"'before', substring({level}, {first} * {DIGITS} + 1, ({node} - {first}) * {DIGITS}), "
            f"'after', substring({level}, ({node} + 1) * {DIGITS} + 1, ({first} + {arity} - {node} - 1) * {DIGITS})))")


def grow(nodes: DataFrame, group: str, arity: int = ARITY, levels: int = BLOCK_LEVELS) -> DataFrame:
    """The trees over ``nodes`` in blocks: ``group``, ``rows``, their ``levels``, ``above`` and the tree's ``root``.

    ``nodes`` has ``group``, ``index`` and ``total`` (see :func:`number_nodes`), the hash
    ``node``, and ``row``, whatever should come along. ``above`` leads from the block's top
    to the root. Each recursion works on one node per block of the one before.
    """
    size = arity ** levels
    blocks, names = _climb(nodes, group, arity, levels)
    blocks = reuse(blocks, "tree-blocks")
    tall = blocks.where(F.col("total") > size)
    if tall.isEmpty():
        above = F.expr(f"cast(array() as {SIBLINGS})")
        return blocks.select(group, "rows", *names, above.alias("above"), F.col("top").cast("string").alias("root"))
    tops = blocks.select(F.col(group).alias("_group"), F.col("block").alias("index"), F.col("top").cast("string").alias("node"),
                         F.ceil(F.col("total") / size).alias("total"), F.col("block").alias("row"))
    above = reuse(siblings(grow(tops, "_group", arity, levels), "_group", arity), "tree-paths")
    above = above.select(F.col("_group").alias("_of"), F.col("row").alias("_block"), F.col("siblings").alias("above"), "root")
    joined = blocks.join(above, F.col(group).eqNullSafe(F.col("_of")) & (F.col("block") == F.col("_block")))
    return joined.select(group, "rows", *names, "above", "root")


def siblings(trees: DataFrame, group: str, arity: int = ARITY) -> DataFrame:
    """(``group``, ``row``, ``siblings``, ``root``) for every node of trees from :func:`grow`.

    ``siblings`` lists, from the node up to the root, what stands before and after it in its
    run of ``arity``. The last run of a level may be shorter, even a single node.
    """
    names = [c for c in trees.columns if c.startswith("level")]
    beside = ", ".join(_beside(name, i, arity) for i, name in enumerate(names))
    each = F.expr(f"transform(rows, r -> named_struct('row', r.row, 'siblings', "
                  f"concat(filter(array({beside}), s -> s is not null), above)))")
    return trees.select(group, F.explode(each).alias("r"), "root").select(group, "r.row", "r.siblings", "root")


def fold(leaf: str, siblings: str) -> Column:
    """The root that a leaf's hash and its siblings lead to."""
    return F.expr(f"aggregate({siblings}, {leaf}, (node, s) -> "
                  f"sha2(concat(s.before, cast(node as binary), s.after), 256))")


def build_manifest(docs: DataFrame, group: str, order: str, fields: list[str], arity: int = ARITY,
                   levels: int = BLOCK_LEVELS, keep: dict[str, Column] | None = None) -> DataFrame:
    """(``order``, the columns ``keep``, ``leaf``, ``siblings``, ``subroot``, ``root``) for every row of ``docs``.

    Each row is a leaf, the hash of its ``fields``. The rows of each value of ``group``, a
    text, form a tree in ascending ``order``, then of their leaves. The groups' roots, null
    first and then bytewise, form one more tree, which ends in ``root``; ``siblings`` leads
    there from the leaf (see :func:`fold`). A tree of one node has that node as its root.
    Nulls are values like any other and repeated rows are leaves of their own. An empty table
    has no rows. ``keep`` adds columns computed from ``docs``.
    """
    kept = {order: F.col(order)} | (keep or {})
    leaves = docs.select(
        F.col(group).alias("tree"), F.col(order).alias("place"), row_hash([field_text(c) for c in fields]).alias("node"),
        F.struct(*[c.alias(name) for name, c in kept.items()]).alias("row"))
    leaves = leaves.withColumn("row", F.struct("row", F.col("node").alias("leaf")))
    trees = grow(number_nodes(leaves, "tree", ["place", "node"]), "tree", arity, levels)
    tops = trees.groupBy("tree").agg(F.first("root").alias("node")).withColumn("forest", F.lit(0))
    tops = number_nodes(tops.withColumn("row", F.col("tree")), "forest", ["tree"])
    forest = siblings(grow(tops, "forest", arity, levels), "forest", arity).select(
        F.col("row").alias("_tree"), F.col("siblings").alias("above"), F.col("root").alias("whole"))
    joined = siblings(trees, "tree", arity).join(
        broadcast_bounded(reuse(forest, "tree-forest")), F.col("tree").eqNullSafe(F.col("_tree")))
    return joined.select("row.row.*", "row.leaf", F.concat("siblings", "above").alias("siblings"),
                         F.col("root").alias("subroot"), F.col("whole").alias("root"))
