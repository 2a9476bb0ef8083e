"""Each building block of the mart applied on its own to whole catalogue tables.

These jobs exercise one operator at a time (a projection, a filter, a join,
a dedup, a cast, a catalog or lake step) over the full raw tables of a
folder, so every operator can be checked and timed in isolation.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenmart.functions import columns
from screenmart.operators.relational import (
    count_by,
    explode_list,
    keep_containing,
    keep_first,
    keep_prefixed,
    keep_values,
    project,
    sort_rows,
)
from screenmart.plans import staging
from screenmart.plans.facts import FACT_COLUMNS
from screenmart.plans.staging import STAGED_TITLE_TYPES, best_rating_order
from screenmart.sources import catalog, lake
from screenmart.tables import read_lake_table, table_path
from screenmart.workspace import scratch_dir


def _raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_lake_table(spark, folder, name)


def project_rename(spark: SparkSession, folder: str) -> DataFrame:
    """People with columns renamed to the mart's names, in the mart's order."""
    return project(
        _raw(spark, folder, "name_basics"),
        {
            "nconst": "nconst", "act_name": "primaryName", "birth_year": "birthYear",
            "death_year": "deathYear", "primary_profession": "primaryProfession",
            "known_for_titles": "knownForTitles",
        },
    )


def filter_in(spark: SparkSession, folder: str) -> DataFrame:
    """Title rows whose type is exactly one of the staged types."""
    return keep_values(_raw(spark, folder, "title_basics"), "titleType", STAGED_TITLE_TYPES)


def filter_contains(spark: SparkSession, folder: str) -> DataFrame:
    """Person rows whose profession list contains 'act' anywhere."""
    return keep_containing(_raw(spark, folder, "name_basics"), "primaryProfession", "act")


def filter_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """Credit rows whose category starts with 'act'."""
    return keep_prefixed(_raw(spark, folder, "title_principals"), "category", "act")


def join_inner(spark: SparkSession, folder: str) -> DataFrame:
    """Staged titles that have a staged rating (the released titles)."""
    titles = staging.titles(_raw(spark, folder, "title_basics"))
    ratings = staging.ratings(_raw(spark, folder, "title_ratings"))
    return titles.join(ratings, "tconst", "inner").select(
        "tconst", "title_type", "primary_title", "average_rating", "number_of_votes"
    )


def join_unnest(spark: SparkSession, folder: str) -> DataFrame:
    """Each staged title once per element of its genre list; NULL lists give no row."""
    titles = staging.titles(_raw(spark, folder, "title_basics")).select("tconst", "genres")
    return explode_list(titles, columns.split_list("genres"), "genre")


def join_self(spark: SparkSession, folder: str) -> DataFrame:
    """Genre elements attached to their parent released-title rows, repeats kept.

    The parent key is unique, so exploding each parent row in place yields the
    same rows as joining the exploded pairs back to the parents.
    """
    titles = staging.titles(_raw(spark, folder, "title_basics"))
    ratings = staging.ratings(_raw(spark, folder, "title_ratings"))
    movies = titles.join(ratings, "tconst").select(*FACT_COLUMNS)
    return explode_list(movies, columns.split_list("genres"), "genres_name")


def group_count(spark: SparkSession, folder: str) -> DataFrame:
    """Title rows per (type, adult flag, start year)."""
    return count_by(_raw(spark, folder, "title_basics"), ["titleType", "isAdult", "startYear"], "n_rows")


def dedup_best(spark: SparkSession, folder: str) -> DataFrame:
    """One raw rating row per title: most votes, then the higher rating."""
    return keep_first(_raw(spark, folder, "title_ratings"), ["tconst"], best_rating_order())


def dedup_then_filter(spark: SparkSession, folder: str) -> DataFrame:
    """One raw title row per key, kept only when its type is a staged type."""
    deduped = keep_first(_raw(spark, folder, "title_basics"), ["tconst"])
    return keep_values(deduped, "titleType", STAGED_TITLE_TYPES)


def filter_then_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Person rows with an acting profession, then one raw row per key."""
    acting = keep_containing(_raw(spark, folder, "name_basics"), "primaryProfession", "act")
    return keep_first(acting, ["nconst"])


def sort_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """All person rows sorted by key, NULL key first."""
    return sort_rows(_raw(spark, folder, "name_basics"), [F.asc_nulls_first("nconst")])


def cast_integer(spark: SparkSession, folder: str) -> DataFrame:
    """Title numbers widened to 64-bit integers."""
    basics = _raw(spark, folder, "title_basics")
    return basics.select(
        "tconst", *[columns.as_integer(c).alias(c) for c in ("isAdult", "startYear", "endYear", "runtimeMinutes")]
    )


def cast_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings as exact decimals; NaN becomes NULL."""
    ratings = _raw(spark, folder, "title_ratings")
    return ratings.select("tconst", columns.as_numeric("averageRating").alias("average_rating"))


def concat_link(spark: SparkSession, folder: str) -> DataFrame:
    """The web link of every title row."""
    return _raw(spark, folder, "title_basics").select("tconst", columns.title_link("tconst").alias("link"))


def split_list(spark: SparkSession, folder: str) -> DataFrame:
    """Every person row's profession list as an array, untrimmed."""
    people = _raw(spark, folder, "name_basics")
    return people.select("nconst", "primaryProfession", columns.split_list("primaryProfession").alias("professions"))


def rating_level(spark: SparkSession, folder: str) -> DataFrame:
    """The five-step level of every raw rating row."""
    ratings = _raw(spark, folder, "title_ratings")
    return ratings.select("tconst", "averageRating", columns.rating_level("averageRating").alias("rating_level"))


def write_parquet_overwrite(spark: SparkSession, folder: str) -> DataFrame:
    """The crew table written twice to one folder with overwrite, read back (one copy)."""
    target = scratch_dir(spark, "crew-overwrite")
    crew = _raw(spark, folder, "title_crew")
    lake.write_parquet(crew, target)
    lake.write_parquet(crew, target)
    return spark.read.parquet(target)


def land_raw(spark: SparkSession, folder: str) -> DataFrame:
    """The person table landed twice as two snapshots, read back (two copies)."""
    root = scratch_dir(spark, "land")
    people = _raw(spark, folder, "name_basics")
    lake.land(people, root, "name.basics")
    path = lake.land(people, root, "name.basics")
    return spark.read.parquet(path)


def _fresh_database(spark: SparkSession, prefix: str) -> str:
    name = f"{prefix}_{uuid.uuid4().hex[:12]}"
    catalog.create_database(spark, name, scratch_dir(spark, f"{name}.db"))
    return name


def external_table(spark: SparkSession, folder: str) -> DataFrame:
    """The ratings registered as a catalog table over their file, read through the catalog."""
    database = _fresh_database(spark, "raw")
    catalog.register_external(spark, database, "title_ratings_data", table_path(folder, "title_ratings"))
    return catalog.read_table(spark, database, "title_ratings_data")


def scan_table(spark: SparkSession, folder: str) -> DataFrame:
    """A staged model read by name from the catalog: staged titles over the raw title table."""
    database = _fresh_database(spark, "raw")
    catalog.register_external(spark, database, "title_basics_data", table_path(folder, "title_basics"))
    return staging.titles(catalog.read_table(spark, database, "title_basics_data"))


def materialize_view(spark: SparkSession, folder: str) -> DataFrame:
    """Staged ratings published as a view and read back through its name."""
    name = f"stg_ratings_{uuid.uuid4().hex[:12]}"
    catalog.publish_view(staging.ratings(_raw(spark, folder, "title_ratings")), name)
    return spark.table(name)


def materialize_table(spark: SparkSession, folder: str) -> DataFrame:
    """Staged ratings stored as a table twice (replaced in full), read back."""
    database = _fresh_database(spark, "mart")
    location = scratch_dir(spark, "stored-ratings")
    ratings = staging.ratings(_raw(spark, folder, "title_ratings"))
    catalog.publish_table(ratings, database, "stg_ratings_stored", location)
    catalog.publish_table(ratings, database, "stg_ratings_stored", location)
    return catalog.read_table(spark, database, "stg_ratings_stored")
