"""Fact tables: released titles with their rating, and their genre elements."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenmart.functions.columns import split_list
from screenmart.operators.relational import count_by, explode_list

FACT_COLUMNS = (
    "tconst", "title_type", "primary_title", "original_title", "is_adult", "start_year",
    "end_year", "runtime_minutes", "genres", "average_rating", "number_of_votes",
    "rating_level", "link",
)


def fact_movies(staged_titles: DataFrame, staged_ratings: DataFrame) -> DataFrame:
    """Released movies and series: staged titles that have a staged rating.

    Both inputs hold one row per key, so the inner join on the title key is
    one-to-one; NULL keys never match.  Neither side is broadcast by hand
    because both grow with the catalogue; adaptive execution picks the join.
    """
    return staged_titles.join(staged_ratings, "tconst", "inner").select(*FACT_COLUMNS)


def fact_genres(movies: DataFrame) -> DataFrame:
    """One row per released title and genre element, with the element's count in its list.

    ``numb`` counts repeats inside one title's own list ('Drama,Drama' gives 2);
    it is not a total over titles.  The fact key is unique and non-NULL, so
    grouping by it directly replaces a join back to the parent rows.
    """
    elements = explode_list(
        movies.select("tconst", "genres"), split_list("genres"), "genres_name"
    )
    return count_by(elements, ["tconst", "genres", "genres_name"], "numb").select(
        "tconst", "genres", "genres_name", F.col("numb").cast("bigint")
    )
