"""Queries without reference SQL, checked against plain-Python versions on small tables."""

from __future__ import annotations

import math
import unicodedata
from collections import defaultdict, deque

import pandas as pd
import pytest

from screenmart import jobs


def _cast_pairs(folder: str) -> pd.DataFrame:
    principals = pd.read_parquet(f"{folder}/title_principals.parquet")
    cast = principals[principals["category"].fillna("").str.startswith("act")]
    return cast[cast["nconst"].notna()]


@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_costar_distance_matches_breadth_first_search(spark, request, which):
    folder = request.getfixturevalue(which)
    cast = _cast_pairs(folder)
    counts = cast.groupby("nconst").size().reset_index(name="n")
    source = counts.sort_values(["n", "nconst"], ascending=[False, True]).iloc[0]["nconst"]
    linked = cast[cast["tconst"].notna()]
    titles_of, people_of = defaultdict(set), defaultdict(set)
    for n, t in zip(linked["nconst"], linked["tconst"]):
        titles_of[n].add(t)
        people_of[t].add(n)
    distance = {source: 0}
    queue = deque([source])
    while queue:
        person = queue.popleft()
        for title in titles_of[person]:
            for other in people_of[title]:
                if other not in distance:
                    distance[other] = distance[person] + 1
                    queue.append(other)
    result = {r.nconst: r.distance for r in jobs.costar_distance(spark, folder).collect()}
    assert result == distance


@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_components_match_union_find(spark, request, which):
    folder = request.getfixturevalue(which)
    cast = _cast_pairs(folder)
    parent = {n: n for n in cast["nconst"]}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    linked = cast[cast["tconst"].notna()]
    for _, group in linked.groupby("tconst"):
        people = list(group["nconst"])
        for other in people[1:]:
            a, b = find(people[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for n in parent:
        members[find(n)].append(n)
    expected = {n: (min(ms), len(ms)) for ms in members.values() for n in ms}
    result = {
        r.nconst: (r.component, r.component_size)
        for r in jobs.collaboration_components(spark, folder).collect()
    }
    assert result == expected


def _fold(text: str) -> str:
    return text.strip().casefold()


def _key(text: str) -> str:
    return " ".join(unicodedata.normalize("NFC", text).split()).casefold()


def test_akas_title_variety_matches_pandas(spark, odd_dir):
    akas = pd.read_parquet(f"{odd_dir}/title_akas.parquet")
    akas = akas[akas["titleId"].notna()]
    expected = {}
    for title_id, g in akas.groupby("titleId"):
        named = lambda s: set(v for v in s if v is not None and v == v and v != "\\N")
        expected[title_id] = (
            g["ordering"].dropna().nunique(),
            len(named(g["region"])),
            len(named(g["language"])),
            len(set(_fold(t) for t in g["title"] if t is not None and t == t)),
            bool((g["isOriginalTitle"] == 1).any()),
        )
    result = {
        r.titleId: (r.n_akas, r.n_regions, r.n_languages, r.n_names, r.has_original)
        for r in jobs.akas_title_variety(spark, odd_dir).collect()
    }
    assert result == expected


def test_title_name_collisions_match_pandas(spark, odd_dir):
    basics = pd.read_parquet(f"{odd_dir}/title_basics.parquet")
    basics = basics[basics["tconst"].notna() & basics["primaryTitle"].notna()]
    groups = defaultdict(lambda: (set(), set()))
    for t, kind, title in zip(basics["tconst"], basics["titleType"], basics["primaryTitle"]):
        ids, kinds = groups[_key(title)]
        ids.add(t)
        if kind is not None:
            kinds.add(kind)
    expected = {k: (len(i), len(t)) for k, (i, t) in groups.items() if len(i) >= 2}
    result = {r.name_key: (r.n_titles, r.n_types) for r in jobs.title_name_collisions(spark, odd_dir).collect()}
    assert result == expected


def _film_ratings(spark, folder):
    movies = jobs.fact_movies(spark, folder).where("title_type = 'movie'")
    return movies.toPandas()


def test_approx_cast_per_year_within_five_percent(spark, small_dir):
    movies = _film_ratings(spark, small_dir)
    movies = movies[movies["start_year"].notna()]
    cast = jobs.stg_cast(spark, small_dir).where("nconst IS NOT NULL").toPandas()
    joined = cast.merge(movies[["tconst", "start_year"]], on="tconst")
    exact = joined.groupby("start_year").agg(n_films=("tconst", "nunique"), n_actors=("nconst", "nunique"))
    result = {r.start_year: (r.n_films, r.n_actors_est) for r in jobs.approx_cast_per_year(spark, small_dir).collect()}
    assert set(result) == set(exact.index)
    for year, row in exact.iterrows():
        films, estimate = result[year]
        assert films == row["n_films"]
        assert abs(estimate - row["n_actors"]) <= 0.05 * row["n_actors"]


def test_rating_quantiles_within_one_percent_of_rank(spark, small_dir):
    movies = _film_ratings(spark, small_dir)
    genres = jobs.fact_genres(spark, small_dir).toPandas()
    rated = genres.merge(movies[["tconst", "average_rating"]], on="tconst")
    rated = rated[rated["average_rating"].notna()].drop_duplicates(["genres_name", "tconst"])
    result = {r.genres_name: r for r in jobs.rating_quantiles_by_genre(spark, small_dir).collect()}
    assert set(result) == set(rated["genres_name"])
    for genre, g in rated.groupby("genres_name"):
        values = sorted(float(v) for v in g["average_rating"])
        n = len(values)
        assert result[genre].n_rated == n
        for q, got in ((0.5, result[genre].p50), (0.9, result[genre].p90)):
            target = math.ceil(q * n)
            slack = math.ceil(0.01 * n)
            allowed = set(values[max(0, target - 1 - slack): min(n, target + slack)])
            assert got in allowed


def test_preview_rows_are_a_sub_multiset(spark, odd_dir):
    rows = jobs.preview_rows(spark, odd_dir).collect()
    table = spark.read.parquet(f"{odd_dir}/title_basics.parquet")
    assert len(rows) == 20
    sample = spark.createDataFrame(rows, table.schema)
    assert sample.exceptAll(table).count() == 0
