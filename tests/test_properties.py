"""Random snapshot rows: the dedup models agree with plain-Python statements of their rules."""

from __future__ import annotations

import math
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from screenmart.plans import staging
from screenmart.schemas import schema_of

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

keys = st.sampled_from([None, "tt1", "tt2", "tt3"])
ratings_values = st.one_of(
    st.none(), st.just(float("nan")), st.integers(10, 100).map(lambda i: i / 10)
)
votes = st.one_of(st.none(), st.integers(0, 4))


def _level(r):
    if r is None or math.isnan(r):
        return 1
    return 5 if r >= 8 else 4 if r >= 6 else 3 if r >= 4 else 2 if r >= 2 else 1


def _comparable(r):
    return None if r is None or math.isnan(r) else r


def _expected_ratings(rows):
    best = {}
    for key, rating, n in rows:
        rank = (n is not None, n if n is not None else 0,
                _comparable(rating) is not None, _comparable(rating) or 0.0)
        if key not in best or rank > best[key][0]:
            best[key] = (rank, rating, n)
    return {
        (k, None if _comparable(r) is None else Decimal(str(r)).quantize(Decimal("1.000000000")), n, _level(r))
        for k, (_, r, n) in best.items()
    }


@SETTINGS
@given(rows=st.lists(st.tuples(keys, ratings_values, votes), max_size=25), parts=st.integers(1, 5))
def test_ratings_keep_the_best_version(spark, rows, parts):
    df = spark.createDataFrame(rows, schema_of("title.ratings")).repartition(parts)
    got = {tuple(r) for r in staging.ratings(df).collect()}
    assert got == _expected_ratings(rows)


types = st.sampled_from([None, "movie", "tvSeries", "short", "Movie", "movie "])
texts = st.sampled_from([None, "A", "B", "\\N"])
years = st.one_of(st.none(), st.integers(1990, 1992))


def _null_last(row):
    return tuple((v is None, v if v is not None else 0) for v in row)


@SETTINGS
@given(
    rows=st.lists(
        st.tuples(keys, types, texts, texts, st.sampled_from([0, 1, None]), years, years, years, texts),
        max_size=25,
    ),
    parts=st.integers(1, 5),
)
def test_titles_dedup_then_filter(spark, rows, parts):
    df = spark.createDataFrame(rows, schema_of("title.basics")).repartition(parts)
    chosen = {}
    for row in rows:
        key, rest = row[0], row[1:]
        if key not in chosen or _null_last(rest) < _null_last(chosen[key]):
            chosen[key] = rest
    expected = {k for k, rest in chosen.items() if rest[0] in ("movie", "tvSeries")}
    got = {r.tconst for r in staging.titles(df).collect()}
    assert got == expected


professions = st.sampled_from([None, "actor", "Actor", "contractor", "director", "actress,producer", "\\N"])


@SETTINGS
@given(
    rows=st.lists(
        st.tuples(st.sampled_from([None, "nm1", "nm2", "nm3"]), texts, years, years, professions, texts),
        max_size=25,
    ),
    parts=st.integers(1, 5),
)
def test_actors_filter_then_dedup(spark, rows, parts):
    df = spark.createDataFrame(rows, schema_of("name.basics")).repartition(parts)
    expected = {r[0] for r in rows if r[4] is not None and "act" in r[4]}
    got = [r.nconst for r in staging.actors(df).collect()]
    assert sorted(got, key=lambda k: (k is not None, k or "")) == got
    assert set(got) == expected and len(got) == len(expected)
