"""Connected components in a number of rounds that grows with the logarithm of the graph.

Alternates two steps over an edge table until it stops changing: every node
links its larger neighbours to its smallest one (large star), then its smaller
neighbours and itself to the smallest (small star).  Both keep the graph's
components and shrink it to stars around each component's smallest node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamelake.session import cut_lineage


def _lowest(near: DataFrame) -> DataFrame:
    """``u, m, degree``: the smallest of each node and its neighbours ``v``, and how many it has.

    A separate table instead of a collected neighbour list: a hub may hold any share of the edges.
    """
    found = near.groupBy("u").agg(F.min("v").alias("m"), F.count(F.lit(1)).alias("degree"))
    return cut_lineage(found.withColumn("m", F.least("m", "u")))


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges (a, b)``; a component is named by its smallest node.

    Nodes are of any ordered type.  Self-links give a component of one node,
    edges with a null end are ignored, repeated edges count once.  Runs until
    only stars are left.
    """
    linked = cut_lineage(
        edges.where("a IS NOT NULL AND b IS NOT NULL")
        .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    )
    now = linked.where("u > v")
    while True:
        near = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = _lowest(near)
        # If all nodes but the smallest ones have a single link, it leads to the smallest node of their component.
        if lowest.where("m < u AND degree > 1").isEmpty():
            break
        large = near.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        nearer = _lowest(large)
        small = large.join(nearer, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        now = cut_lineage(small.unionByName(nearer.select("u", F.col("m").alias("v"))).where("u > v").distinct())
    alone = linked.where("u = v").join(lowest, "u", "left_anti")
    return lowest.select("u", F.col("m").alias("v")).unionByName(alone).toDF("node", "component")
