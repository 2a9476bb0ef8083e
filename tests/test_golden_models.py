"""Models and reports over hand-written rows give the expected results."""

from __future__ import annotations

from decimal import Decimal

import pytest

from screenmart.plans import facts, quality, reports, staging
from tests import golden


@pytest.fixture(scope="module")
def raw(spark):
    return golden.frames(spark)


def pick(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_actors_filter_before_dedup(raw):
    actors = staging.actors(raw["name_basics"])
    assert [r.nconst for r in actors.collect()] == [None, "nm01", "nm03", "nm04", "nm05"]
    assert pick(actors.where("nconst = 'nm05'"), "primary_profession") == [("producer,actor",)]


def test_titles_dedup_before_filter(raw):
    titles = staging.titles(raw["title_basics"])
    assert pick(titles, "tconst", "primary_title") == sorted(
        [(None, "Iota"), ("tt01", "Alpha"), ("tt02", "Beta"), ("tt04", "Delta"),
         ("tt05", "Epsilon"), ("tt06", "Zeta"), ("tt07", "Eta")], key=repr)
    links = dict(pick(titles, "tconst", "link"))
    assert links["tt01"] == "https://www.imdb.com/title/tt01" and links[None] is None


def test_cast_keeps_repeats(raw):
    cast = staging.cast_credits(raw["title_principals"])
    assert pick(cast, "tconst", "nconst") == [("tt01", "nm01"), ("tt01", "nm01"), ("tt07", "nm04")]


def test_ratings_choose_most_votes_then_higher_rating(raw):
    ratings = staging.ratings(raw["title_ratings"])
    assert pick(ratings, "tconst", "number_of_votes", "rating_level") == sorted(
        [(None, 1, 3), ("tt01", 200, 4), ("tt02", 50, 5), ("tt03", 10, 4), ("tt05", 7, 3),
         ("tt06", 5, 1), ("tt07", 9, 2), ("tt08", 3, 1), ("tt99", 1, 3)], key=repr)
    assert dict(pick(ratings, "tconst", "average_rating"))["tt01"] == Decimal("7.900000000")


def test_facts_and_genres(raw):
    movies = facts.fact_movies(staging.titles(raw["title_basics"]), staging.ratings(raw["title_ratings"]))
    assert pick(movies, "tconst", "average_rating") == sorted(
        [("tt01", Decimal("7.9")), ("tt02", Decimal("8.0")), ("tt05", Decimal("4.0")),
         ("tt06", None), ("tt07", Decimal("2.0"))], key=repr)
    genres = facts.fact_genres(movies)
    assert pick(genres, "tconst", "genres_name", "numb") == sorted(
        [("tt01", "Crime", 1), ("tt01", "Drama", 1), ("tt02", "Drama", 1), ("tt05", "\\N", 1),
         ("tt07", "Drama", 2)], key=repr)


def test_actor_professions(raw):
    expanded = staging.actor_professions(staging.actors(raw["name_basics"], sort=False))
    assert pick(expanded, "nconst", "profession") == sorted(
        [(None, "actor"), ("nm01", "actress"), ("nm01", "producer"), ("nm03", "contractor"),
         ("nm04", "writer"), ("nm04", "actor"), ("nm05", "producer"), ("nm05", "actor")], key=repr)


def test_reports(raw):
    movies = facts.fact_movies(staging.titles(raw["title_basics"]), staging.ratings(raw["title_ratings"]))
    popular = reports.most_popular(movies)
    assert [(r.tconst, r.number_of_votes, r.rank) for r in popular.orderBy("rank").collect()] == [
        ("tt01", 200, 1), ("tt07", 9, 2), ("tt05", 7, 3), ("tt06", 5, 4)]
    assert pick(reports.titles_per_year(movies, until=2022), "start_year", "n_titles") == [
        (1994, 1), (2022, 2)]
    assert pick(reports.top_rated_in_year(movies, year=2022), "tconst", "average_rating") == [
        ("tt07", Decimal("2.0"))]


def test_not_null_checks_warn(raw):
    checks = quality.check_not_null(
        {
            "stg_actors": (staging.actors(raw["name_basics"], sort=False), ["nconst", "act_name"]),
            "stg_titles": (staging.titles(raw["title_basics"]), ["tconst"]),
        }
    )
    assert pick(checks, "column_name", "failures", "status") == [
        ("stg_actors.act_name", 1, "warn"), ("stg_actors.nconst", 1, "warn"),
        ("stg_titles.tconst", 1, "warn")]
    assert len(quality.report_warnings(checks)) == 3


def test_not_null_checks_count_rows_of_empty_and_null_relations(spark):
    relations = {
        "none": (spark.createDataFrame([], "key string"), ["key"]),
        "some": (spark.createDataFrame([(None, 1), (None, 1), ("a", None)], "key string, value int"), ["key", "value"]),
    }
    assert pick(quality.check_not_null(relations, n_rows=True), "column_name", "n_rows", "failures", "status") == [
        ("none.key", 0, 0, "pass"), ("some.key", 3, 2, "warn"), ("some.value", 3, 1, "warn")]


def test_results_ignore_partitioning(raw, spark):
    one = staging.ratings(raw["title_ratings"].repartition(1))
    many = staging.ratings(raw["title_ratings"].repartition(7))
    assert sorted(map(tuple, one.collect()), key=repr) == sorted(map(tuple, many.collect()), key=repr)


def test_repeated_snapshot_only_doubles_cast(raw):
    doubled = {k: v.unionAll(v) for k, v in raw.items()}
    assert staging.cast_credits(doubled["title_principals"]).count() == 2 * staging.cast_credits(
        raw["title_principals"]).count()
    assert staging.ratings(doubled["title_ratings"]).count() == staging.ratings(raw["title_ratings"]).count()
    assert staging.titles(doubled["title_basics"]).count() == staging.titles(raw["title_basics"]).count()


def test_genre_facts_same_with_and_without_join_back(spark, small_dir):
    from pyspark.sql import functions as F

    from screenmart import jobs

    movies = jobs.fact_movies(spark, small_dir)
    pairs = movies.select("tconst", F.explode(F.split("genres", ",", -1)).alias("genres_name"))
    joined = (
        movies.join(pairs, "tconst")
        .groupBy("tconst", "genres", "genres_name").agg(F.count(F.lit(1)).alias("numb"))
    )
    direct = facts.fact_genres(movies)
    assert direct.exceptAll(joined).count() == 0 and joined.exceptAll(direct).count() == 0


def test_check_job_logs_warnings_and_returns_rows(spark, odd_dir, caplog):
    import logging

    from screenmart import jobs

    with caplog.at_level(logging.WARNING, logger="screenmart.plans.quality"):
        rows = jobs.check_not_null(spark, odd_dir).collect()
    warned = {r.column_name for r in rows if r.status == "warn"}
    assert warned and all(any(c in m for m in caplog.messages) for c in warned)
