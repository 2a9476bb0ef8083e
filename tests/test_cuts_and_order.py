"""Sorted and cut results hold the right rows, in order, where the cut really removes some."""

from __future__ import annotations

from pyspark.sql import functions as F

from screenmart import operator_jobs
from screenmart.operators import relational
from screenmart.plans import reports, staging


def test_sort_by_key_is_in_order(spark, small_dir):
    keys = [r[0] for r in operator_jobs.sort_by_key(spark, small_dir).collect()]
    assert keys == sorted(keys, key=lambda k: (k is not None, k))
    assert len(keys) > 1


def test_limit_by_key_cuts_at_the_nth_person(spark, odd_dir):
    people = spark.read.parquet(f"{odd_dir}/name_basics.parquet")
    whole = staging.actors(people).collect()
    for n in (1, 7, len(whole) - 1, len(whole), len(whole) + 5):
        assert reports.limit_by_key(people, n).collect() == whole[:n]


def test_large_and_small_cuts_agree(spark, monkeypatch):
    rows = spark.range(500).select(F.pmod(F.xxhash64("id"), F.lit(97)).alias("score"), "id")
    order = [F.desc("score"), F.asc("id")]
    small = relational.top_k(rows, order, 40).collect()
    first = relational.first_rows(rows, 40, order).collect()
    monkeypatch.setattr(relational, "TOP_K_IN_ONE_TASK", 10)
    assert sorted(relational.top_k(rows, order, 40).collect(), key=lambda r: r.rank) == small
    assert sorted(relational.first_rows(rows, 40, order).collect()) == sorted(first)
