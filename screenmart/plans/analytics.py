"""Catalogue analytics over the facts, staging models and raw dumps.

Hot keys are expected: one long-running programme holds a large share of all
credits and episodes.  Aggregations therefore reduce to distinct pairs with
map-side partial aggregation before they shuffle, and distinct counts let
Spark spread one key's values over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenmart.functions.columns import MISSING, list_elements, split_list
from screenmart.functions.text import folded_name, name_key
from screenmart.operators.relational import hot_keys, salted_join, top_k

SERIES_TYPES = ("tvSeries", "tvMiniSeries")


def _films(movies: DataFrame, title_type: str = "movie") -> DataFrame:
    return movies.where(F.col("title_type") == title_type)


def _film_genres(movies: DataFrame, title_type: str = "movie") -> DataFrame:
    """Distinct (tconst, genres_name) of released titles of a type, with their fact columns.

    Equivalent to joining the genre facts back to the title facts, as the
    genre facts are one row per element of a unique title key.
    """
    films = _films(movies, title_type)
    return films.select(
        "tconst", "start_year", "average_rating", "number_of_votes",
        F.explode(F.array_distinct(split_list("genres"))).alias("genres_name"),
    )


def movies_per_genre(movies: DataFrame) -> DataFrame:
    """Released films carrying each genre element; a title counts once per genre."""
    return _film_genres(movies).groupBy("genres_name").agg(F.count(F.lit(1)).alias("n_titles"))


def genre_year_counts(movies: DataFrame) -> DataFrame:
    """Released films per release year and genre element."""
    pairs = _film_genres(movies).where(F.col("start_year").isNotNull())
    return pairs.groupBy("start_year", "genres_name").agg(F.count(F.lit(1)).alias("n_titles"))


def rating_by_genre(movies: DataFrame) -> DataFrame:
    """Per genre: films, rated films, mean rating and vote total."""
    return _film_genres(movies).groupBy("genres_name").agg(
        F.count(F.lit(1)).alias("n_titles"),
        F.count("average_rating").alias("n_rated"),
        F.avg(F.col("average_rating").cast("double")).alias("mean_rating"),
        F.coalesce(F.sum("number_of_votes"), F.lit(0)).cast("bigint").alias("total_votes"),
    )


def rating_level_distribution(movies: DataFrame) -> DataFrame:
    """Released titles and their vote total per title type and rating level."""
    return movies.groupBy("title_type", "rating_level").agg(
        F.count(F.lit(1)).alias("n_titles"),
        F.coalesce(F.sum("number_of_votes"), F.lit(0)).cast("bigint").alias("total_votes"),
    )


def rating_quantiles_by_genre(movies: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of film ratings per genre.

    ``percentile_approx`` returns values of the data whose rank is off by at
    most ``n / accuracy``; its sketch merges map-side, so a large genre never
    gathers its ratings in one task.
    """
    rated = _film_genres(movies).where(F.col("average_rating").isNotNull())
    rating = F.col("average_rating").cast("double")
    return rated.groupBy("genres_name").agg(
        F.count(F.lit(1)).alias("n_rated"),
        F.percentile_approx(rating, 0.5, accuracy).alias("p50"),
        F.percentile_approx(rating, 0.9, accuracy).alias("p90"),
    )


def series_episode_counts(title_episode: DataFrame) -> DataFrame:
    """Per parent series: distinct episodes and seasons, highest season and episode."""
    rows = title_episode.where(F.col("parentTconst").isNotNull() & F.col("tconst").isNotNull())
    return rows.groupBy("parentTconst").agg(
        F.count_distinct("tconst").alias("n_episodes"),
        F.count_distinct("seasonNumber").alias("n_seasons"),
        F.max("seasonNumber").alias("max_season"),
        F.max("episodeNumber").alias("max_episode"),
    )


def series_rating_vs_episodes(
    movies: DataFrame, staged_ratings: DataFrame, title_episode: DataFrame
) -> DataFrame:
    """Each released series' rating beside the mean rating of its rated episodes."""
    episodes = (
        title_episode.where(F.col("parentTconst").isNotNull() & F.col("tconst").isNotNull())
        .select("parentTconst", "tconst").distinct()
    )
    rated = staged_ratings.where(F.col("average_rating").isNotNull()).select(
        "tconst", "average_rating", "number_of_votes"
    )
    per_series = episodes.join(rated, "tconst").groupBy("parentTconst").agg(
        F.count(F.lit(1)).alias("n_rated_episodes"),
        F.avg(F.col("average_rating").cast("double")).alias("episode_mean"),
        F.sum("number_of_votes").alias("episode_votes"),
    )
    series = _films(movies, "tvSeries").select(
        "tconst", F.col("average_rating").alias("series_rating")
    )
    return series.join(per_series, series.tconst == per_series.parentTconst).select(
        "tconst", "series_rating", "n_rated_episodes", "episode_mean", "episode_votes"
    )


def crew_credits_long(title_crew: DataFrame) -> DataFrame:
    """One row per distinct (title, role, person) of the crew lists over all snapshots."""
    crew = title_crew.where(F.col("tconst").isNotNull())
    credits = crew.select(
        "tconst",
        F.explode(
            F.array(
                F.struct(F.lit("director").alias("role"), list_elements("directors").alias("people")),
                F.struct(F.lit("writer").alias("role"), list_elements("writers").alias("people")),
            )
        ).alias("list"),
    ).select("tconst", F.col("list.role").alias("role"), F.explode("list.people").alias("nconst"))
    return credits.distinct()


def director_filmography(credits: DataFrame, movies: DataFrame) -> DataFrame:
    """Per director: released films, mean rating, total votes, first and last year."""
    directed = credits.where(F.col("role") == "director").select("tconst", "nconst")
    films = _films(movies).select("tconst", "average_rating", "number_of_votes", "start_year")
    return directed.join(films, "tconst").groupBy("nconst").agg(
        F.count_distinct("tconst").alias("n_movies"),
        F.avg(F.col("average_rating").cast("double")).alias("mean_rating"),
        F.sum("number_of_votes").alias("total_votes"),
        F.min("start_year").alias("first_year"),
        F.max("start_year").alias("last_year"),
    )


def writer_credit_counts(credits: DataFrame, name_basics: DataFrame) -> DataFrame:
    """Per writer: distinct credited titles, and whether the person dump knows them."""
    per_writer = (
        credits.where(F.col("role") == "writer")
        .groupBy("nconst").agg(F.count_distinct("tconst").alias("n_titles"))
    )
    people = name_basics.where(F.col("nconst").isNotNull()).select(
        "nconst", F.lit(True).alias("known")
    ).distinct()
    return per_writer.join(people, "nconst", "left").select(
        "nconst", "n_titles", F.coalesce("known", F.lit(False)).alias("has_person")
    )


def _credit_pairs(staged_cast: DataFrame) -> DataFrame:
    """Distinct (nconst, tconst) of acting credits with both keys, with their row counts.

    Partial aggregation collapses a title's repeated credits before the shuffle.
    """
    return (
        staged_cast.where(F.col("nconst").isNotNull() & F.col("tconst").isNotNull())
        .groupBy("nconst", "tconst").agg(F.count(F.lit(1)).alias("n_rows"))
    )


def _pairs_join(staged_cast: DataFrame, pairs: DataFrame, titles: DataFrame, how: str = "inner") -> DataFrame:
    """Credit pairs joined to one-row-per-title data, with hot titles salted.

    Hot titles are found on the credit rows, not the pairs: a title cannot
    have more pairs than credit rows, so this finds every hot title with one
    scan and no extra shuffle.
    """
    return salted_join(pairs, titles, "tconst", hot_keys(staged_cast, "tconst"), how)


def actor_title_counts(staged_cast: DataFrame, movies: DataFrame) -> DataFrame:
    """Per credited actor: distinct titles, released titles and credit rows."""
    released = movies.select("tconst", F.lit(True).alias("released"))
    pairs = _credit_pairs(staged_cast)
    return _pairs_join(staged_cast, pairs, released, "left").groupBy("nconst").agg(
        F.count(F.lit(1)).alias("n_titles"),
        F.count("released").alias("n_released"),
        F.sum("n_rows").cast("bigint").alias("n_credits"),
    )


def top_actors_by_votes(staged_cast: DataFrame, movies: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` actors whose released films gather the most votes."""
    films = _films(movies).select("tconst", "number_of_votes")
    per_actor = _pairs_join(staged_cast, _credit_pairs(staged_cast), films).groupBy("nconst").agg(
        F.count(F.lit(1)).alias("n_movies"),
        F.coalesce(F.sum("number_of_votes"), F.lit(0)).cast("bigint").alias("total_votes"),
    )
    order = [F.desc("total_votes"), F.asc("nconst")]
    return top_k(per_actor, order, k).select("nconst", "n_movies", "total_votes", "rank")


def cast_with_names(staged_cast: DataFrame, movies: DataFrame, staged_actors: DataFrame) -> DataFrame:
    """Acting credits of released titles with the title's and the actor's names.

    Every credit row is kept, so one title can own a large share of the rows;
    its rows are salted over several join tasks.
    """
    titles = movies.select("tconst", "primary_title", "title_type")
    names = staged_actors.where(F.col("nconst").isNotNull()).select("nconst", "act_name")
    return (
        salted_join(
            salted_join(staged_cast, titles, "tconst", hot_keys(staged_cast, "tconst")),
            names, "nconst", hot_keys(staged_cast, "nconst"), "left",
        )
        .select(
            "tconst", "ordering", "nconst", "category", "characters", "primary_title",
            "title_type", "act_name",
        )
    )


def approx_cast_per_year(staged_cast: DataFrame, movies: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per release year: exact distinct films and an estimate of distinct actors.

    The actor estimate is a HyperLogLog++ sketch with relative standard
    deviation ``rsd``, merged map-side.  Films are counted apart from it: an
    exact distinct count in the same aggregation would keep a sketch per film.
    """
    films = _films(movies).where(F.col("start_year").isNotNull()).select("tconst", "start_year")
    pairs = _credit_pairs(staged_cast).select("nconst", "tconst")
    actors = _pairs_join(staged_cast, pairs, films).groupBy("start_year").agg(
        F.approx_count_distinct("nconst", rsd).cast("double").alias("n_actors_est")
    )
    credited = staged_cast.where(F.col("nconst").isNotNull()).select("tconst").distinct()
    counts = films.join(credited, "tconst", "left_semi").groupBy("start_year").agg(
        F.count(F.lit(1)).alias("n_films")
    )
    return counts.join(actors, "start_year")


def rating_history(title_ratings: DataFrame) -> DataFrame:
    """Titles whose rating has several snapshot versions, with the spread of votes."""
    versions = (
        title_ratings.where(F.col("tconst").isNotNull())
        .groupBy("tconst", "averageRating", "numVotes").agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        versions.groupBy("tconst").agg(
            F.sum("n").cast("bigint").alias("n_rows"),
            F.count(F.lit(1)).alias("n_versions"),
            F.min("numVotes").cast("bigint").alias("min_votes"),
            F.max("numVotes").cast("bigint").alias("max_votes"),
        )
        .where(F.col("n_versions") >= 2)
    )


def akas_per_region(title_akas: DataFrame) -> DataFrame:
    """Per region: titles with an alternative title there, distinct akas and texts."""
    rows = title_akas.where(
        F.col("titleId").isNotNull() & F.col("region").isNotNull() & (F.col("region") != MISSING)
    )
    return rows.groupBy("region").agg(
        F.count_distinct("titleId").alias("n_titles"),
        F.count_distinct(F.struct("titleId", "ordering")).alias("n_akas"),
        F.count_distinct("title").alias("n_texts"),
    )


def akas_title_variety(title_akas: DataFrame) -> DataFrame:
    """Per title: alternative titles, regions, languages and distinct folded names."""
    rows = title_akas.where(F.col("titleId").isNotNull())

    def named(c: str):
        return F.when(F.col(c) != MISSING, F.col(c))

    # Every snapshot repeats most rows; each is folded once.
    distinct = rows.select("titleId", "ordering", "isOriginalTitle", "region", "language", "title").distinct()
    return distinct.select(
        "titleId", "ordering", "isOriginalTitle",
        named("region").alias("region"), named("language").alias("language"),
        folded_name("title").alias("name"),
    ).groupBy("titleId").agg(
        F.count_distinct("ordering").alias("n_akas"),
        F.count_distinct("region").alias("n_regions"),
        F.count_distinct("language").alias("n_languages"),
        F.count_distinct("name").alias("n_names"),
        F.coalesce(F.max(F.col("isOriginalTitle") == 1), F.lit(False)).alias("has_original"),
    )


def title_name_collisions(title_basics: DataFrame) -> DataFrame:
    """Name keys shared by at least two distinct titles, with their type variety."""
    rows = title_basics.where(F.col("tconst").isNotNull() & F.col("primaryTitle").isNotNull())
    keyed = rows.select("tconst", "titleType", "primaryTitle").distinct().select(
        name_key("primaryTitle").alias("name_key"), "tconst", "titleType"
    )
    return (
        keyed.groupBy("name_key").agg(
            F.count_distinct("tconst").alias("n_titles"),
            F.count_distinct("titleType").alias("n_types"),
        )
        .where(F.col("n_titles") >= 2)
    )


def people_per_profession(name_basics: DataFrame) -> DataFrame:
    """People listing each profession in any snapshot; case matters."""
    rows = name_basics.where(F.col("nconst").isNotNull()).select(
        "nconst", F.explode(list_elements("primaryProfession")).alias("profession")
    )
    return rows.groupBy("profession").agg(F.count_distinct("nconst").alias("n_people"))


def runtime_by_type(title_basics: DataFrame) -> DataFrame:
    """Runtime statistics per raw title type over all distinct title versions."""
    rows = title_basics.where(F.col("tconst").isNotNull()).distinct()
    runtime = F.col("runtimeMinutes")
    return rows.groupBy("titleType").agg(
        F.count_distinct("tconst").alias("n_titles"),
        F.count_distinct(F.when(runtime.isNotNull(), F.col("tconst"))).alias("n_with_runtime"),
        F.min(runtime).alias("min_runtime"),
        F.max(runtime).alias("max_runtime"),
        F.avg(runtime).alias("mean_runtime"),
    )


def actor_career_span(staged_cast: DataFrame, movies: DataFrame) -> DataFrame:
    """Per credited actor: released films with a release year, first and last year, span."""
    films = _films(movies).where(F.col("start_year").isNotNull()).select("tconst", "start_year")
    return (
        _pairs_join(staged_cast, _credit_pairs(staged_cast).select("nconst", "tconst"), films)
        .groupBy("nconst").agg(
            F.count(F.lit(1)).alias("n_movies"),
            F.min("start_year").alias("first_year"),
            F.max("start_year").alias("last_year"),
        )
        .withColumn("career_years", F.col("last_year") - F.col("first_year"))
    )


def region_ratings(title_akas: DataFrame, movies: DataFrame) -> DataFrame:
    """Per release region: released films known there, how many are rated, mean rating, votes.

    A film counts once per region however many alternative titles it has there.
    """
    known = title_akas.where(
        F.col("titleId").isNotNull() & F.col("region").isNotNull() & (F.col("region") != MISSING)
    ).select(F.col("titleId").alias("tconst"), "region").distinct()
    films = _films(movies).select("tconst", "average_rating", "number_of_votes")
    return known.join(films, "tconst").groupBy("region").agg(
        F.count(F.lit(1)).alias("n_films"),
        F.count("average_rating").alias("n_rated"),
        F.avg(F.col("average_rating").cast("double")).alias("mean_rating"),
        F.coalesce(F.sum("number_of_votes"), F.lit(0)).cast("bigint").alias("total_votes"),
    )


def season_ratings(movies: DataFrame, staged_ratings: DataFrame, title_episode: DataFrame) -> DataFrame:
    """Per released series and season: episodes listed, rated episodes, mean rating, votes.

    An episode listed under a season in any snapshot counts in that season.
    Distinct (series, season, episode) triples are formed before the rating
    join, so repeated snapshot rows of one long-running series collapse first.
    """
    listed = title_episode.where(
        F.col("parentTconst").isNotNull() & F.col("tconst").isNotNull() & F.col("seasonNumber").isNotNull()
    ).select(F.col("parentTconst").alias("series"), "seasonNumber", F.col("tconst").alias("episode")).distinct()
    series = _films(movies, "tvSeries").select(F.col("tconst").alias("series"))
    rated = staged_ratings.select(
        F.col("tconst").alias("episode"), "average_rating", "number_of_votes"
    )
    return (
        salted_join(listed, series, "series", hot_keys(title_episode, "parentTconst"))
        .join(rated, "episode", "left")
        .groupBy(F.col("series").alias("tconst"), "seasonNumber")
        .agg(
            F.count(F.lit(1)).alias("n_episodes"),
            F.count("average_rating").alias("n_rated"),
            F.avg(F.col("average_rating").cast("double")).alias("mean_rating"),
            F.coalesce(F.sum("number_of_votes"), F.lit(0)).cast("bigint").alias("total_votes"),
        )
    )
