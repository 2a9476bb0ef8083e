"""Iterative graph algorithms over a bipartite edge list, one Spark job per round.

People and titles form a bipartite graph whose edges are (person, title)
pairs.  Two people are linked when they share a title, but the person-person
pairs are never built: a title with a huge cast would emit a quadratic number
of them.  Each round instead walks person -> title -> person through the
edge list, so a round costs one pass over the edges.  The hot keys of the
edge list (a title with a huge cast, a very prolific person) are found once
per job and salted in every round's joins, so their edges spread over many
tasks.  Every round's state is checkpointed to the
shared folder, so lineage stays short and a lost executor only repeats the
current round.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenmart.operators.relational import copy_per_salt, hot_keys, salted_join, skew_safe_join, with_salt
from screenmart.workspace import cut_lineage


# Edges of one node that a single task joins with ease, once in each of many rounds.
HOT_NODE_EDGES = 100_000
# Edges that a task keeps through all rounds.
TASK_EDGES = 200_000


class KeptSide:
    """Edges dealt out by one end, a hot node's over several tasks, to be joined again and again where they are.

    They are cached, since a checkpoint forgets how its rows were dealt out.
    """

    def __init__(self, edges: DataFrame, key: str, tasks: int):
        self.key, self.tasks = key, tasks
        self.hot = hot_keys(edges, key, HOT_NODE_EDGES)
        self.by = [key, "_salt"] if self.hot else [key]
        salted = with_salt(edges, key, self.hot) if self.hot else edges
        self.edges = salted.repartition(tasks, *self.by).sortWithinPartitions(*self.by).persist()
        self.edges.count()

    def join(self, values: DataFrame) -> DataFrame:
        """The edges with the columns of ``values``, which holds a node once."""
        values = copy_per_salt(values, self.key, self.hot) if self.hot else values
        return self.edges.join(values.repartition(self.tasks, *self.by).hint("merge"), self.by).drop("_salt")

    def release(self) -> None:
        self.edges.unpersist()


def bipartite_distances(edges: DataFrame, source: DataFrame, left: str, right: str) -> DataFrame:
    """Fewest left-right-left hops from the ``source`` left nodes to every reachable left node.

    ``edges`` holds distinct (left, right) pairs; ``source`` holds the start
    nodes in column ``left``.  Returns (left, distance) with distance 0 for
    the sources; unreachable nodes give no row.  Each round materialises only
    the nodes it newly reaches; the union of earlier rounds' checkpoints is
    what a round's new nodes are checked against, in one anti-join.
    """
    hot_left, hot_right = (hot_keys(edges, key, HOT_NODE_EDGES) for key in (left, right))
    frontier = cut_lineage(source.select(left).distinct().withColumn("distance", F.lit(0)))
    reached_rounds = [frontier]
    seen_rounds: list[DataFrame] = []
    hops = 0
    while True:
        touched = salted_join(edges, frontier.select(left), left, hot_left).select(right).distinct()
        if seen_rounds:
            touched = touched.join(reduce(DataFrame.unionByName, seen_rounds), right, "left_anti")
        touched = cut_lineage(touched)
        if touched.isEmpty():
            break
        seen_rounds.append(touched)
        hops += 1
        reached = reduce(DataFrame.unionByName, [r.select(left) for r in reached_rounds])
        found = (
            salted_join(edges, touched, right, hot_right).select(left).distinct()
            .join(reached, left, "left_anti")
        )
        frontier = cut_lineage(found.withColumn("distance", F.lit(hops)))
        if frontier.isEmpty():
            break
        reached_rounds.append(frontier)
    reached = reduce(DataFrame.unionByName, reached_rounds)
    return reached.withColumn("distance", F.col("distance").cast("int"))


def bipartite_components(edges: DataFrame, nodes: DataFrame, left: str, right: str) -> DataFrame:
    """The smallest left node of each left node's connected component.

    Min-label propagation with pointer jumping.  Each round a right node
    takes the smallest label of its left nodes and each left node the
    smallest label of its right nodes; then every left node also takes its
    label's own label, which halves long label chains, so chain-like
    components need about log(length) rounds rather than one per hop.  The
    jump is a join over the left nodes, not over the edges.  Labels only
    ever decrease and always name a node of the same component, so the
    rounds stop when no label changes.  Left nodes in ``nodes`` without
    edges are their own component.  Returns (left, component).
    """
    hot_left, hot_right = (hot_keys(edges, key, HOT_NODE_EDGES) for key in (left, right))
    labels = cut_lineage(edges.select(left).distinct().withColumn("label", F.col(left)))
    # One number for all labels; it stays the same only when they do.
    checksum = F.sum(F.xxhash64(left, "label") % (1 << 40))
    before, after = None, labels.agg(checksum).first()[0]
    while after != before:
        right_labels = salted_join(edges, labels, left, hot_left).groupBy(right).agg(
            F.min("label").alias("label")
        )
        spread = salted_join(edges, right_labels, right, hot_right).groupBy(left).agg(
            F.min("label").alias("label")
        )
        spread = cut_lineage(spread)
        # Once labels converge, one label can be that of most nodes.
        targets = spread.select(F.col(left).alias("label"), F.col("label").alias("_next"))
        labels = cut_lineage(skew_safe_join(spread, targets, "label", hot_rows=HOT_NODE_EDGES).select(
            left, F.least("label", "_next").alias("label")
        ))
        before, after = after, labels.agg(checksum).first()[0]
    alone = nodes.select(left).distinct().join(labels, left, "left_anti").withColumn(
        "label", F.col(left)
    )
    return labels.unionByName(alone).withColumnRenamed("label", "component")


def bipartite_influence(
    edges: DataFrame, left: str, right: str, follow: float = 0.85, precision: float = 5e-4
) -> DataFrame:
    """The long-run share of visits of each left node in a random walk left - right - left.

    With probability ``follow`` a step picks one of the node's right nodes and
    one of that one's left nodes, all equally likely, and any left node
    otherwise.  ``edges`` holds distinct (left, right) pairs.  Returns (left,
    influence); each value is off by ``precision`` of itself at most.

    A step is a sum over the edges, there and back, so pairs of left nodes are
    never built.  The edges are dealt out once by either end and stay there;
    only the nodes' values travel.  The walk forgets its start slowly, by
    ``follow`` a step.  But it is reversible and never alternates, so its
    eigenvalues lie between 0 and 1, and combining each step with the two before
    it (Chebyshev's recurrence) reaches the same values in a quarter of the
    steps.
    """
    sizes = edges.groupBy(left).agg(F.count(F.lit(1)).alias("_n"))
    state = cut_lineage(sizes.withColumns({"influence": F.lit(1.0), "_before": F.lit(1.0)}))
    total, most, links = state.agg(F.count(F.lit(1)), F.max("_n"), F.sum("_n")).first()
    if not total:
        return state.select(left, "influence")
    tasks = math.ceil(links / TASK_EDGES)
    from_left, from_right = sides = [KeptSide(edges, key, tasks) for key in (left, right)]
    centre, spread = 2 / (2 - follow), follow / (2 - follow)
    # Each step shrinks the error by this.  Values, as multiples of the mean, are at least 1 - follow,
    # and the first guess is off by the square root of twice the nodes at most, by degree.
    shrink = spread / (1 + math.sqrt(1 - spread**2))
    steps = math.ceil(math.log(precision * (1 - follow) / math.sqrt(8 * total * most)) / math.log(shrink))
    now, before = F.col("influence"), F.col("_before")
    weight = 1.0
    for step in range(steps):
        if step:
            weight = 1 / (1 - spread**2 / (2 if step == 1 else 4 / weight))
        shares = state.select(left, (now / F.col("_n")).alias("_share"))
        passed = from_left.join(shares).groupBy(right).agg(F.avg("_share").alias("_share"))
        got = from_right.join(passed).groupBy(left).agg(F.sum("_share").alias("_got"))
        ahead = centre * (follow * F.col("_got") + (1 - follow) - now) + now - before
        state = cut_lineage(state.join(got, left).select(
            left, "_n", (weight * ahead + before).alias("influence"), now.alias("_before")
        ))
    for side in sides:
        side.release()
    return state.select(left, (now / total).alias("influence"))
