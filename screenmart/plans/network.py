"""The co-star network: people linked by shared acting credits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenmart.functions.columns import MISSING
from screenmart.operators.graph import bipartite_components, bipartite_distances, bipartite_influence
from screenmart.operators.relational import skew_safe_join, top_k
from screenmart.workspace import cut_lineage


def credit_edges(staged_cast: DataFrame) -> DataFrame:
    """Distinct (nconst, tconst) acting credits with both keys, materialised once."""
    pairs = staged_cast.where(F.col("nconst").isNotNull() & F.col("tconst").isNotNull())
    return cut_lineage(pairs.select("nconst", "tconst").distinct())


def most_credited(staged_cast: DataFrame) -> DataFrame:
    """The person with the most acting credit rows, ties by person key."""
    counts = staged_cast.where(F.col("nconst").isNotNull()).groupBy("nconst").agg(
        F.count(F.lit(1)).alias("n")
    )
    return top_k(counts, [F.desc("n"), F.asc("nconst")], 1).select("nconst")


def costar_distance(staged_cast: DataFrame) -> DataFrame:
    """Degrees of separation from the most-credited actor to every reachable actor."""
    return bipartite_distances(credit_edges(staged_cast), most_credited(staged_cast), "nconst", "tconst")


def collaboration_components(staged_cast: DataFrame) -> DataFrame:
    """Each actor's community: the smallest person key in it and its size."""
    people = staged_cast.where(F.col("nconst").isNotNull()).select("nconst")
    components = cut_lineage(
        bipartite_components(credit_edges(staged_cast), people, "nconst", "tconst")
    )
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return skew_safe_join(components, sizes, "component").select("nconst", "component", "component_size")


def actor_influence(staged_cast: DataFrame) -> DataFrame:
    """Each actor's share of visits in a random walk along shared titles, the larger the better connected.

    Credits that name no person or title, the missing marker included, are left out.
    """
    known = staged_cast.where((F.col("nconst") != MISSING) & (F.col("tconst") != MISSING))
    return bipartite_influence(credit_edges(known), "nconst", "tconst")
