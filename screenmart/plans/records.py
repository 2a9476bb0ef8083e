"""Complete records of released titles, ready to serve: facts, names, genres, people and episodes in one row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenmart.operators.relational import skew_safe_join
from screenmart.workspace import cut_lineage

RECORD_COLUMNS = (
    "tconst", "title_type", "primary_title", "start_year", "average_rating", "number_of_votes",
    "genres", "also_known_as", "directors", "writers", "actors", "n_episodes",
)


def is_entry(value: Column) -> Column:
    """Whether a text says something: NULL, empty text and the missing marker don't."""
    return ~F.coalesce(value, F.lit("")).isin("", "\\N")


def credited_people(title_crew: DataFrame, staged_cast: DataFrame) -> DataFrame:
    """(tconst, role, nconst): every director, writer and actor of a title once."""
    crew = [
        title_crew.select("tconst", F.lit(role).alias("role"), F.explode(F.split(column, ",")).alias("nconst"))
        for role, column in (("directors", "directors"), ("writers", "writers"))
    ]
    cast = staged_cast.select("tconst", F.lit("actors").alias("role"), "nconst")
    return crew[0].unionByName(crew[1]).unionByName(cast).where(is_entry(F.col("nconst"))).distinct()


def title_records(
    movies: DataFrame, title_akas: DataFrame, title_crew: DataFrame, staged_cast: DataFrame,
    name_basics: DataFrame, title_episode: DataFrame,
) -> DataFrame:
    """One record per row of ``movies``, with whole lists in ascending order.

    A list holds each entry once and is empty where a title has none.  A
    person's name is the first of those that the person dump gives.  Credits of
    a title or person with very many of them are joined by several tasks.
    """
    movies = cut_lineage(movies)
    names = name_basics.where("primaryName != '\\\\N'").groupBy("nconst").agg(F.min("primaryName").alias("name"))
    credits = cut_lineage(credited_people(title_crew, staged_cast))
    released = cut_lineage(skew_safe_join(credits, movies.select("tconst"), "tconst", "left_semi"))
    named = skew_safe_join(released, names, "nconst", "left").withColumn("person", F.struct("nconst", "name"))
    people = named.groupBy("tconst").agg(*[
        F.array_sort(F.collect_set(F.when(F.col("role") == role, F.col("person")))).alias(role)
        for role in ("directors", "writers", "actors")
    ])
    akas = title_akas.where(is_entry(F.col("title"))).groupBy(F.col("titleId").alias("tconst")).agg(
        F.array_sort(F.collect_set("title")).alias("also_known_as")
    )
    episodes = title_episode.groupBy(F.col("parentTconst").alias("tconst")).agg(
        F.count_distinct("tconst").alias("n_episodes")
    )
    genres = F.array_sort(F.array_distinct(F.filter(F.split("genres", ","), is_entry)))
    records = movies.withColumn("genres", genres)
    for part in (akas, people, episodes):
        records = records.join(part, "tconst", "left")
    empty = {
        **{c: F.array().cast("array<string>") for c in ("genres", "also_known_as")},
        **{c: F.array().cast("array<struct<nconst:string,name:string>>") for c in ("directors", "writers", "actors")},
        "n_episodes": F.lit(0).cast("bigint"),
    }
    return records.select(*[F.coalesce(c, empty[c]).alias(c) if c in empty else c for c in RECORD_COLUMNS])
