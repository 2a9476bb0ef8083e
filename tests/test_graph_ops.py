"""Graph operators on made-up chains and stars, where round counts matter."""

from __future__ import annotations

from screenmart.operators import graph


def _chain(spark, n):
    """Person p000..p{n} linked in a line: p_i and p_(i+1) share title t_i (made-up ids)."""
    edges = [(f"p{i:03d}", f"t{i:03d}") for i in range(n)] + [(f"p{i + 1:03d}", f"t{i:03d}") for i in range(n)]
    return spark.createDataFrame(edges, "nconst string, tconst string")


def test_components_of_a_long_chain_take_few_rounds(spark, monkeypatch):
    rounds = []
    original = graph.cut_lineage
    monkeypatch.setattr(graph, "cut_lineage", lambda df: rounds.append(1) or original(df))
    edges = _chain(spark, 64)
    # The chain is labelled from its far end, so plain propagation would need 64 rounds.
    reversed_ids = edges.selectExpr("concat('p', lpad(cast(999 - cast(substr(nconst, 2) AS int) AS string), 3, '0')) AS nconst", "tconst")
    alone = spark.createDataFrame([("q001",)], "nconst string")
    result = graph.bipartite_components(reversed_ids, reversed_ids.unionByName(
        alone.selectExpr("nconst", "cast(NULL AS string) AS tconst")), "nconst", "tconst")
    labels = {r.nconst: r.component for r in result.collect()}
    assert len(labels) == 66
    assert labels["q001"] == "q001"
    assert {v for k, v in labels.items() if k != "q001"} == {"p935"}
    assert len(rounds) < 20


def test_distances_along_a_chain(spark):
    edges = _chain(spark, 12)
    source = spark.createDataFrame([("p000",)], "nconst string")
    result = {r.nconst: r.distance for r in graph.bipartite_distances(edges, source, "nconst", "tconst").collect()}
    assert result == {f"p{i:03d}": i for i in range(13)}


def test_a_huge_title_is_one_hop_for_everyone(spark):
    # One made-up title shared by 500 people, plus a separate pair.
    edges = [(f"p{i:03d}", "t_big") for i in range(500)] + [("x1", "t_small"), ("x2", "t_small")]
    df = spark.createDataFrame(edges, "nconst string, tconst string")
    source = spark.createDataFrame([("p250",)], "nconst string")
    distances = graph.bipartite_distances(df, source, "nconst", "tconst").collect()
    assert len(distances) == 500 and max(r.distance for r in distances) == 1
    comps = {r.nconst: r.component for r in graph.bipartite_components(df, df, "nconst", "tconst").collect()}
    assert comps["p499"] == "p000" and comps["x2"] == "x1"
