"""Influence against a power iteration over the full matrix."""

from __future__ import annotations

import numpy as np
import pytest

from screenmart import jobs
from screenmart.operators import graph
from screenmart.operators.graph import bipartite_influence


def power_iteration(pairs: set[tuple[str, str]]) -> dict[str, float]:
    people, titles = (sorted({pair[i] for pair in pairs}) for i in (0, 1))
    place = {name: i for names in (people, titles) for i, name in enumerate(names)}
    linked = np.zeros((len(people), len(titles)))
    for person, title in pairs:
        linked[place[person], place[title]] = 1
    step = (linked / linked.sum(1, keepdims=True)) @ (linked / linked.sum(0)).T
    share = np.full(len(people), 1 / len(people))
    for _ in range(200):
        share = 0.85 * share @ step + 0.15 / len(people)
    return dict(zip(people, share))


@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_influence_matches_power_iteration(spark, request, which):
    folder = request.getfixturevalue(which)
    cast = spark.read.parquet(f"{folder}/title_principals.parquet").where("category LIKE 'act%'").collect()
    expected = power_iteration({(r.nconst, r.tconst) for r in cast if None not in (r.nconst, r.tconst) and "\\N" not in (r.nconst, r.tconst)})
    found = {r.nconst: r.influence for r in jobs.actor_influence(spark, folder).collect()}
    assert found == pytest.approx(expected, rel=5e-4) and sum(found.values()) == pytest.approx(1)


def test_influence_of_chains_and_lone_people(spark):
    # Made-up: a chain of couples, one crowd, and someone who shares nothing.
    pairs = {(f"p{i + j}", f"t{i}") for i in range(12) for j in (0, 1)} | {(f"c{i}", "crowd") for i in range(60)} | {("c0", "t0"), ("z", "own")}
    frame = spark.createDataFrame(sorted(pairs), "nconst string, tconst string")
    found = {r.nconst: r.influence for r in bipartite_influence(frame, "nconst", "tconst").collect()}
    assert found == pytest.approx(power_iteration(pairs), rel=5e-4)
    assert bipartite_influence(frame.limit(0), "nconst", "tconst").count() == 0


@pytest.mark.parametrize("hot", [3, 100])
def test_edges_stay_where_they_are_in_every_step(spark, monkeypatch, hot):
    # Made-up: one person with most titles.
    monkeypatch.setattr(graph, "HOT_NODE_EDGES", hot)
    edges = spark.createDataFrame([("p0", f"t{i}") for i in range(30)] + [("p1", "t0")], "nconst string, tconst string")
    shares = spark.createDataFrame([("p0", 0.5), ("p1", 1.0)], "nconst string, _share double")
    side = graph.KeptSide(edges, "nconst", 4)
    met = side.join(shares)
    plan = met._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan[plan.index("SortMergeJoin") : plan.index("InMemoryTableScan")]
    assert met.count() == 31
    side.release()
