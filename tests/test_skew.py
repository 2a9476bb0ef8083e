"""Hot join keys are salted over several tasks without changing any result."""

from __future__ import annotations

import pytest

from screenmart import jobs
from screenmart.operators import graph, relational
from screenmart.plans.reference_sql import all_reference_sql
from tests.compare import assert_same, normalise

SALTED_JOBS = [
    "cast_with_names", "actor_title_counts", "top_actors_by_votes", "approx_cast_per_year",
    "actor_career_span", "known_for_resolved", "episodes_without_series", "season_ratings",
]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_equals_plain_join(spark, how):
    # Made-up rows: key "hot" holds most of the large side; one key is NULL, one unmatched.
    large = spark.createDataFrame(
        [("hot", i) for i in range(300)] + [("cold", 1), (None, 2), ("lonely", 3)], "k string, v int"
    )
    small = spark.createDataFrame([("hot", "H"), ("cold", "C")], "k string, name string")
    salted = relational.skew_safe_join(large, small, "k", how, hot_rows=50)
    plain = large.join(small, "k", how)
    assert normalise(salted.collect()) == normalise(plain.select(*salted.columns).collect())


@pytest.mark.parametrize(("key", "how"), [("hot", "inner"), (None, "left")])
def test_salting_spreads_the_hot_key(spark, key, how):
    large = spark.createDataFrame([(key, i) for i in range(400)], "k string, v int")
    small = spark.createDataFrame([("hot", "H")], "k string, name string")
    # Force a shuffle join with uncoalesced partitions, as on a large cluster.
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    previous = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        salted = relational.skew_safe_join(large, small, "k", how, hot_rows=50)
        assert "_salt" in salted._jdf.queryExecution().optimizedPlan().toString()
        per_task = salted.rdd.glom().map(len).collect()
    finally:
        for k, v in previous.items():
            spark.conf.set(k, v)
    assert sum(per_task) == 400 and max(per_task) < 400


@pytest.mark.parametrize("name", SALTED_JOBS)
def test_jobs_with_salted_joins_match_reference(spark, small_dir, monkeypatch, name):
    # Every key with more than 3 rows on the large side counts as hot here.
    monkeypatch.setattr(relational, "HOT_KEY_ROWS", 3)
    df = getattr(jobs, name)(spark, small_dir)
    assert "_salt" in df._jdf.queryExecution().optimizedPlan().toString()
    if name == "approx_cast_per_year":
        return
    assert_same(df, small_dir, all_reference_sql()[name])


@pytest.mark.parametrize("name", ["costar_distance", "collaboration_components", "actor_influence"])
def test_graph_jobs_are_unchanged_by_salting(spark, odd_dir, monkeypatch, name):
    plain = normalise(getattr(jobs, name)(spark, odd_dir).collect())
    # Every person or title with more than 3 edges counts as hot here.
    monkeypatch.setattr(relational, "HOT_KEY_ROWS", 3)
    monkeypatch.setattr(graph, "HOT_NODE_EDGES", 3)
    assert normalise(getattr(jobs, name)(spark, odd_dir).collect()) == plain
