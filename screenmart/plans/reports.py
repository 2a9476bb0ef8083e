"""The catalogue's reports: popular films, releases per year, best-rated films.

Each report reads the title fact table and keeps one title type (exact text).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenmart.functions.columns import split_list
from screenmart.operators.relational import first_rows, number_rows, top_k, top_k_per_group
from screenmart.plans import staging

FIRST_REPORTED_YEAR = 1923


def _of_type(movies: DataFrame, title_type: str) -> DataFrame:
    return movies.where(F.col("title_type") == title_type)


def most_voted_order():
    return [F.desc_nulls_last("number_of_votes"), F.asc_nulls_last("tconst")]


def best_rated_order():
    return [
        F.desc_nulls_last("average_rating"),
        F.desc_nulls_last("number_of_votes"),
        F.asc_nulls_last("tconst"),
    ]


def most_popular(movies: DataFrame, k: int = 10, title_type: str = "movie") -> DataFrame:
    """The ``k`` most-voted titles of a type, ties by title key."""
    ranked = top_k(_of_type(movies, title_type), most_voted_order(), k)
    return ranked.select("tconst", "primary_title", "number_of_votes", "rank")


def most_popular_series(movies: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most-voted released TV series."""
    ranked = top_k(_of_type(movies, "tvSeries"), most_voted_order(), k)
    return ranked.select("tconst", "primary_title", "start_year", "end_year", "number_of_votes", "rank")


def titles_per_year(
    movies: DataFrame, until: int, since: int = FIRST_REPORTED_YEAR, title_type: str = "movie"
) -> DataFrame:
    """Released films per release year in ``[since, until]``; empty years give no row."""
    in_range = _of_type(movies, title_type).where(F.col("start_year").between(since, until))
    return in_range.groupBy("start_year").agg(F.count(F.lit(1)).alias("n_titles"))


def top_rated_in_year(movies: DataFrame, year: int, k: int = 10, title_type: str = "movie") -> DataFrame:
    """The ``k`` best-rated films of one release year; unrated films are skipped."""
    candidates = _of_type(movies, title_type).where(
        (F.col("start_year") == year) & F.col("average_rating").isNotNull()
    )
    ranked = top_k(candidates, best_rated_order(), k)
    return ranked.select("tconst", "primary_title", "average_rating", "number_of_votes", "rank")


def top_rated_per_year(
    movies: DataFrame, until: int, since: int = FIRST_REPORTED_YEAR, k: int = 10,
    title_type: str = "movie",
) -> DataFrame:
    """The ``k`` best-rated films of every release year in ``[since, until]``."""
    candidates = _of_type(movies, title_type).where(
        F.col("start_year").between(since, until) & F.col("average_rating").isNotNull()
    )
    ranked = top_k_per_group(candidates, ["start_year"], best_rated_order(), k)
    return ranked.select(
        "start_year", "rank", "tconst", "primary_title", "average_rating", "number_of_votes"
    )


def top_rated_per_genre(movies: DataFrame, k: int = 5, title_type: str = "movie") -> DataFrame:
    """The ``k`` best-rated films of every genre element."""
    rated = _of_type(movies, title_type).where(F.col("average_rating").isNotNull())
    candidates = rated.select(
        "tconst", "average_rating", "number_of_votes",
        F.explode(F.array_distinct(split_list("genres"))).alias("genres_name"),
    )
    ranked = top_k_per_group(candidates, ["genres_name"], best_rated_order(), k)
    return ranked.select("genres_name", "rank", "tconst", "average_rating", "number_of_votes")


def decade_summary(movies: DataFrame, title_type: str = "movie") -> DataFrame:
    """Released films per decade with their mean rating, vote total and adult count."""
    films = _of_type(movies, title_type).where(F.col("start_year").isNotNull())
    return films.groupBy(
        (F.floor(F.col("start_year") / 10) * 10).cast("bigint").alias("decade")
    ).agg(
        F.count(F.lit(1)).alias("n_titles"),
        F.count("average_rating").alias("n_rated"),
        F.avg(F.col("average_rating").cast("double")).alias("mean_rating"),
        F.sum("number_of_votes").alias("total_votes"),
        F.count_if(F.col("is_adult") == 1).alias("n_adult"),
    )


def limit_by_key(name_basics: DataFrame, n: int = 100_000) -> DataFrame:
    """The first ``n`` staged actors in person-key order, NULL key first.

    The ``n``-th key is found on the keys alone, so that only people up to it
    are staged and sorted.
    """
    keys = staging.acting_people(name_basics).select("nconst").distinct()
    last = number_rows(keys, [F.asc_nulls_first("nconst")]).where(F.col("position") == n).first()
    if last is None:
        return staging.actors(name_basics)
    return staging.actors(name_basics.where(F.col("nconst").isNull() | (F.col("nconst") <= F.lit(last.nconst))))


def top_k_votes(staged_ratings: DataFrame, k: int = 1000) -> DataFrame:
    """The ``k`` most-voted staged ratings of any title type, with rank."""
    return top_k(staged_ratings, most_voted_order(), k)


def sort_level_votes(movies: DataFrame) -> DataFrame:
    """Every fact row with its place when ordered by level, then votes, both descending."""
    order = [
        F.desc_nulls_last("rating_level"),
        F.desc_nulls_last("number_of_votes"),
        F.asc_nulls_last("tconst"),
    ]
    return number_rows(
        movies.select("tconst", "rating_level", "number_of_votes"), order, "position"
    )


def preview_rows(df: DataFrame, n: int = 20) -> DataFrame:
    """Any ``n`` rows of a table, unchanged."""
    return first_rows(df, n)
