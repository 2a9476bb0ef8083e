"""Every query with reference SQL gives the same rows in Spark and DuckDB."""

from __future__ import annotations

import pytest

from screenmart import jobs, operator_jobs
from screenmart.plans.reference_sql import all_reference_sql
from tests.compare import assert_same

REFERENCE = all_reference_sql()


def job(name: str):
    return getattr(jobs, name, None) or getattr(operator_jobs, name)


@pytest.mark.parametrize("name", sorted(REFERENCE))
def test_matches_reference_on_odd_rows(spark, odd_dir, name):
    assert_same(job(name)(spark, odd_dir), odd_dir, REFERENCE[name])


@pytest.mark.parametrize("name", sorted(REFERENCE))
def test_matches_reference_on_small_tables(spark, small_dir, name):
    assert_same(job(name)(spark, small_dir), small_dir, REFERENCE[name])
