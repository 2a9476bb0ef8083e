"""Staging models: cleaned, renamed, typed relations over the raw tables.

The raw tables are unions of many full snapshots, so the person, title and
rating models keep one row per key.  The credit model keeps every repeat.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenmart.functions.columns import (
    as_integer,
    as_numeric,
    comparable_rating,
    rating_level,
    split_list,
    title_link,
)
from screenmart.operators.relational import (
    explode_list,
    keep_containing,
    keep_first,
    keep_prefixed,
    keep_values,
    project,
    sort_rows,
)

# Title types kept by the title model, matched exactly.
STAGED_TITLE_TYPES = ("movie", "tvSeries")


def acting_people(name_basics: DataFrame) -> DataFrame:
    """Snapshot rows of people with an acting profession."""
    return keep_containing(name_basics, "primaryProfession", "act")


def actors(name_basics: DataFrame, sort: bool = True) -> DataFrame:
    """One row per person with an acting profession.

    The profession filter runs first (the substring 'act', case-sensitive), so a
    person appears when any snapshot row matches; then one whole row per key.
    """
    one_per_person = keep_first(acting_people(name_basics), ["nconst"])
    staged = project(
        one_per_person,
        {
            "nconst": "nconst",
            "act_name": "primaryName",
            "birth_year": as_integer("birthYear"),
            "death_year": as_integer("deathYear"),
            "primary_profession": "primaryProfession",
            "known_for_titles": "knownForTitles",
        },
    )
    return sort_rows(staged, [F.asc_nulls_first("nconst")]) if sort else staged


def titles(title_basics: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """One row per movie or series, with its web link.

    The dedup comes first and the type filter second, so a key whose
    snapshots disagree on the type follows the surviving row.  With columns
    ``within``, which stay, each of their values has its own row per title.
    """
    one_per_title = keep_first(title_basics, ["tconst", *within])
    kept = keep_values(one_per_title, "titleType", STAGED_TITLE_TYPES)
    return project(
        kept,
        {
            "tconst": "tconst",
            "title_type": "titleType",
            "primary_title": "primaryTitle",
            "original_title": "originalTitle",
            "is_adult": as_integer("isAdult"),
            "start_year": as_integer("startYear"),
            "end_year": as_integer("endYear"),
            "runtime_minutes": as_integer("runtimeMinutes"),
            "genres": "genres",
            "link": title_link("tconst"),
            **{column: column for column in within},
        },
    )


def cast_credits(title_principals: DataFrame) -> DataFrame:
    """Acting credits (category starting with 'act'), every repeat kept, job dropped."""
    acting = keep_prefixed(title_principals, "category", "act")
    return project(
        acting,
        {
            "tconst": "tconst",
            "ordering": as_integer("ordering"),
            "nconst": "nconst",
            "category": "category",
            "characters": "characters",
        },
    )


def best_rating_order():
    """Most votes first (NULL last), then the higher rating (NULL and NaN last)."""
    return [
        F.desc_nulls_last("numVotes"),
        F.desc_nulls_last(comparable_rating("averageRating")),
        F.asc_nulls_last("averageRating"),
    ]


def stage_rating_columns(df: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Rename and type raw rating columns; the level reads the raw double."""
    return project(
        df,
        {
            "tconst": "tconst",
            "average_rating": as_numeric("averageRating"),
            "number_of_votes": as_integer("numVotes"),
            "rating_level": rating_level("averageRating"),
            **{column: column for column in within},
        },
    )


def ratings(title_ratings: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """One rating per title of any type (and value of ``within``): the version with the most votes."""
    return stage_rating_columns(keep_first(title_ratings, ["tconst", *within], best_rating_order()), within)


def actor_professions(staged_actors: DataFrame) -> DataFrame:
    """Each staged actor once per listed profession, repeats kept."""
    return explode_list(staged_actors, split_list("primary_profession"), "profession")
