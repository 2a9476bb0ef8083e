"""The physical plans have the shape the scale design relies on."""

from __future__ import annotations

import uuid

from screenmart import jobs
from screenmart.plans import pipeline
from screenmart.schemas import TABLES
from screenmart.tables import table_path


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dedup_uses_a_group_limit_before_the_shuffle(spark, tiny_dir):
    plan = _plan(jobs.stg_ratings(spark, tiny_dir))
    assert "WindowGroupLimit" in plan


def test_models_run_without_python(spark, tiny_dir):
    for job in (jobs.fact_movies, jobs.fact_genres, jobs.most_popular, jobs.stg_actors):
        plan = _plan(job(spark, tiny_dir))
        assert "Python" not in plan and "ArrowEval" not in plan


def test_filters_and_columns_reach_the_scan(spark, tiny_dir):
    plan = _plan(jobs.stg_cast(spark, tiny_dir))
    assert "PushedFilters: [IsNotNull(category), StringStartsWith(category,act)]" in plan
    assert "ReadSchema: struct<tconst:string,ordering:int,nconst:string,category:string,characters:string>" in plan


def test_top_k_per_genre_limits_before_the_shuffle(spark, tiny_dir):
    plan = _plan(jobs.top_rated_per_genre(spark, tiny_dir))
    assert plan.count("WindowGroupLimit") >= 2


def test_fact_genres_needs_no_join_back(spark, tiny_dir):
    plan = _plan(jobs.fact_genres(spark, tiny_dir))
    assert plan.count("Join") == 1


def test_title_facts_shuffle_each_side_once(spark, tiny_dir):
    plan = _plan(jobs.fact_movies(spark, tiny_dir))
    assert plan.count("Exchange hashpartitioning(tconst") == 2


def test_best_rated_per_genre_reads_each_table_once(spark, tiny_dir):
    plan = _plan(jobs.top_rated_per_genre(spark, tiny_dir))
    assert plan.count("FileScan parquet") == 2


def test_no_actor_sketch_is_kept_per_film(spark, tiny_dir):
    plan = _plan(jobs.approx_cast_per_year(spark, tiny_dir))
    sketches = [line for line in plan.splitlines() if "approx_count_distinct" in line]
    assert sketches and all("keys=[start_year" in line and "tconst" not in line for line in sketches)


def test_null_checks_of_the_models_are_evaluated_once(spark, tiny_dir, scratch):
    raw, mart = (f"{name}_{uuid.uuid4().hex[:12]}" for name in ("raw", "mart"))
    pipeline.publish_raw_tables(spark, {t: table_path(tiny_dir, t) for t in TABLES}, raw, f"{scratch}/raw")
    built, checks = pipeline.build_models(spark, raw, mart, f"{scratch}/mart")
    assert "Aggregate" not in _plan(checks) and checks.count() == 3
    counts = {r.model: r.n_rows for r in built.collect()}
    assert counts["stg_actors"] == jobs.stg_actors(spark, tiny_dir).count()
    assert counts["stg_titles"] == jobs.stg_titles(spark, tiny_dir).count()
