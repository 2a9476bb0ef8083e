"""Connected components of an edge list of any shape, by alternating star operations.

Every node ends linked to the smallest node of its component.  A large-star
step links each node's larger neighbours to its smallest one, a small-star step
the smaller ones; both shrink the component's depth and neither adds edges, so
a few rounds are enough.  Each round is checkpointed, and edges of a node with
many neighbours are joined by several tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenmart.operators.relational import skew_safe_join
from screenmart.workspace import cut_lineage


def star(edges: DataFrame, keep: Column) -> DataFrame:
    """(node, near) edges with each kept neighbour linked to the node's smallest neighbour."""
    least = edges.groupBy("node").agg(F.min("near").alias("_least"))
    least = least.select("node", F.least("node", "_least").alias("_least"))
    return skew_safe_join(edges, least, "node").where(keep).select(
        F.col("near").alias("node"), F.col("_least").alias("near")
    )


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (node, near), component its smallest reachable node.

    Both columns have one orderable type.  Loops and repeated edges do no
    harm, and nodes with nothing but a loop are their own component.
    """
    nodes = edges.select("node").unionByName(edges.select(F.col("near").alias("node"))).distinct()
    down = cut_lineage(edges.where("node != near").select(
        F.greatest("node", "near").alias("node"), F.least("node", "near").alias("near")
    ).distinct())
    before = None
    while True:
        state = down.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "near") % (1 << 40))).first()
        if state == before or not state[0]:
            break
        before = state
        both = down.unionByName(down.select(F.col("near").alias("node"), F.col("node").alias("near")))
        large = star(both, F.col("near") > F.col("node")).distinct()
        # A node's own link to its smallest neighbour stays.
        lower = large.unionByName(large.select("node", F.col("node").alias("near")))
        down = cut_lineage(star(cut_lineage(lower), F.lit(True)).where("node != near").distinct())
    return nodes.join(down.withColumnRenamed("near", "component"), "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )
