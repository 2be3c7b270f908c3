"""Connected components of a graph whose links are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizgleaner.operators.relational import reuse, shuffled


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(``node``, ``component``) for every node that has a link; the component is its smallest node.

    Alternates two steps that point nodes at smaller ones until every node points at its
    component's smallest: first the larger neighbours of each node are linked to its
    smallest neighbour, then the smaller ones. The number of rounds grows with the
    logarithm of the longest path. Each round is written to the shared folder. Links to
    itself and repeated links change nothing; links with a null end are left out.
    """
    links = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("node") != F.col("to"))).distinct()
    links, before = reuse(links, "links"), None
    while True:
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return links.select("node", F.col("to").alias("component")).union(links.select("to", "to").distinct())
        before = now
        # every node and its neighbours, larger ones included, point at the smallest of them
        both = links.union(links.select("to", "node"))
        smallest = reuse(both.groupBy("node").agg(F.min("to").alias("least")).select(
            "node", F.least("least", "node").alias("least")), "smallest")
        large = links.join(shuffled(smallest.withColumnRenamed("node", "to")), "to").select("node", F.col("least").alias("to"))
        large = reuse(large.where("node != to").distinct(), "links")
        # a node's smaller neighbours point at the smallest of them, and so does the node
        smallest = reuse(large.groupBy("node").agg(F.min("to").alias("least")), "smallest")
        small = large.join(shuffled(smallest), "node").select(F.col("to").alias("node"), F.col("least").alias("to"))
        links = reuse(small.union(smallest.select("node", "least")).where("node != to").distinct(), "links")
