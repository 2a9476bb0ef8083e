"""Ready-to-run jobs: each takes a session and a folder of catalogue tables.

The folder holds one Parquet table per dataset, ``<folder>/<table>.parquet``
(the published raw tables).  Every job reads whole tables and returns a lazy
DataFrame; jobs that publish side outputs write them under the session's
shared checkpoint folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenmart.plans import (
    analytics,
    dashboard,
    facts,
    network,
    people,
    pipeline,
    quality,
    records,
    reports,
    search,
    snapshots,
    staging,
)
from screenmart.schemas import TABLES
from screenmart.sources import catalog, dumps, lake
from screenmart.tables import read_lake_table, table_path
from screenmart.workspace import cut_lineage, scratch_dir

# The year the reports treat as current; the "until" bound of the yearly reports.
REPORT_YEAR = 2026


class Catalogue:
    """Lazy access to the raw tables of one folder and to the models built on them."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def raw(self, name: str) -> DataFrame:
        return read_lake_table(self.spark, self.folder, name)

    def actors(self, sort: bool = True) -> DataFrame:
        return staging.actors(self.raw("name_basics"), sort=sort)

    def titles(self) -> DataFrame:
        return staging.titles(self.raw("title_basics"))

    def cast(self) -> DataFrame:
        return staging.cast_credits(self.raw("title_principals"))

    def ratings(self) -> DataFrame:
        return staging.ratings(self.raw("title_ratings"))

    def movies(self) -> DataFrame:
        return facts.fact_movies(self.titles(), self.ratings())

    def genres(self, movies: DataFrame | None = None) -> DataFrame:
        return facts.fact_genres(self.movies() if movies is None else movies)


# Staging models and facts.

def stg_actors(spark: SparkSession, folder: str) -> DataFrame:
    """People with an acting profession, one row per person, sorted by person key."""
    return Catalogue(spark, folder).actors()


def stg_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Movies and TV series, one row per title, typed, with their web link."""
    return Catalogue(spark, folder).titles()


def stg_cast(spark: SparkSession, folder: str) -> DataFrame:
    """Acting credits of all titles, every repeat kept, job dropped."""
    return Catalogue(spark, folder).cast()


def stg_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """The most-voted rating version of every title, as an exact decimal with its level."""
    return Catalogue(spark, folder).ratings()


def fact_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Released (rated) movies and series with their rating."""
    return Catalogue(spark, folder).movies()


def fact_genres(spark: SparkSession, folder: str) -> DataFrame:
    """One row per released title and genre element, with the element's count in its list."""
    return Catalogue(spark, folder).genres()


def actor_professions(spark: SparkSession, folder: str) -> DataFrame:
    """Each staged actor once per listed profession."""
    return staging.actor_professions(Catalogue(spark, folder).actors(sort=False))


# Reports.

def most_popular(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most-voted released films."""
    return reports.most_popular(Catalogue(spark, folder).movies())


def most_popular_series(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most-voted released TV series."""
    return reports.most_popular_series(Catalogue(spark, folder).movies())


def titles_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Released films per release year from 1923 to the report year."""
    return reports.titles_per_year(Catalogue(spark, folder).movies(), until=REPORT_YEAR)


def top_rated_in_year(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best-rated released films of the report year."""
    return reports.top_rated_in_year(Catalogue(spark, folder).movies(), year=REPORT_YEAR)


def top_rated_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best-rated released films of every year from 1923 to the report year."""
    return reports.top_rated_per_year(Catalogue(spark, folder).movies(), until=REPORT_YEAR)


def top_rated_per_genre(spark: SparkSession, folder: str) -> DataFrame:
    """The five best-rated released films of every genre."""
    return reports.top_rated_per_genre(Catalogue(spark, folder).movies())


def decade_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Released films per decade with mean rating, votes and adult count."""
    return reports.decade_summary(Catalogue(spark, folder).movies())


def limit_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """The first 100,000 staged actors in person-key order."""
    return reports.limit_by_key(Catalogue(spark, folder).raw("name_basics"))


def top_k_votes(spark: SparkSession, folder: str) -> DataFrame:
    """The thousand most-voted staged ratings of any title type."""
    return reports.top_k_votes(Catalogue(spark, folder).ratings())


def sort_level_votes(spark: SparkSession, folder: str) -> DataFrame:
    """Every released title with its place by rating level, then votes."""
    return reports.sort_level_votes(Catalogue(spark, folder).movies())


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Any twenty rows of the title dump."""
    return reports.preview_rows(Catalogue(spark, folder).raw("title_basics"))


# Analytics.

def movies_per_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Released films carrying each genre element."""
    return analytics.movies_per_genre(Catalogue(spark, folder).movies())


def genre_year_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Released films per release year and genre element."""
    return analytics.genre_year_counts(Catalogue(spark, folder).movies())


def rating_by_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Films, rated films, mean rating and votes per genre element."""
    return analytics.rating_by_genre(Catalogue(spark, folder).movies())


def rating_level_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Released titles and votes per title type and rating level."""
    return analytics.rating_level_distribution(Catalogue(spark, folder).movies())


def rating_quantiles_by_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile film rating per genre."""
    return analytics.rating_quantiles_by_genre(Catalogue(spark, folder).movies())


def series_episode_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Episodes, seasons and highest numbers per parent series."""
    return analytics.series_episode_counts(Catalogue(spark, folder).raw("title_episode"))


def series_rating_vs_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Each released series' rating beside its rated episodes' mean."""
    cat = Catalogue(spark, folder)
    return analytics.series_rating_vs_episodes(cat.movies(), cat.ratings(), cat.raw("title_episode"))


def crew_credits_long(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct director or writer credit of the crew dump."""
    return analytics.crew_credits_long(Catalogue(spark, folder).raw("title_crew"))


def director_filmography(spark: SparkSession, folder: str) -> DataFrame:
    """Released films, mean rating, votes and year span per director."""
    cat = Catalogue(spark, folder)
    return analytics.director_filmography(analytics.crew_credits_long(cat.raw("title_crew")), cat.movies())


def writer_credit_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct credited titles per writer, and whether the person dump knows them."""
    cat = Catalogue(spark, folder)
    return analytics.writer_credit_counts(
        analytics.crew_credits_long(cat.raw("title_crew")), cat.raw("name_basics")
    )


def actor_title_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct titles, released titles and credit rows per actor."""
    cat = Catalogue(spark, folder)
    return analytics.actor_title_counts(cat.cast(), cat.movies())


def top_actors_by_votes(spark: SparkSession, folder: str) -> DataFrame:
    """The hundred actors whose released films gather the most votes."""
    cat = Catalogue(spark, folder)
    return analytics.top_actors_by_votes(cat.cast(), cat.movies())


def cast_with_names(spark: SparkSession, folder: str) -> DataFrame:
    """Acting credits of released titles with title and actor names."""
    cat = Catalogue(spark, folder)
    return analytics.cast_with_names(cat.cast(), cat.movies(), cat.actors(sort=False))


def approx_cast_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Films and an estimate of distinct actors per release year."""
    cat = Catalogue(spark, folder)
    return analytics.approx_cast_per_year(cat.cast(), cat.movies())


def rating_history(spark: SparkSession, folder: str) -> DataFrame:
    """Titles with several rating versions and the spread of their votes."""
    return analytics.rating_history(Catalogue(spark, folder).raw("title_ratings"))


def akas_per_region(spark: SparkSession, folder: str) -> DataFrame:
    """Titles, alternative titles and distinct texts per region."""
    return analytics.akas_per_region(Catalogue(spark, folder).raw("title_akas"))


def akas_title_variety(spark: SparkSession, folder: str) -> DataFrame:
    """Regions, languages and distinct folded names per title."""
    return analytics.akas_title_variety(Catalogue(spark, folder).raw("title_akas"))


def title_name_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Name keys shared by several distinct titles."""
    return analytics.title_name_collisions(Catalogue(spark, folder).raw("title_basics"))


def people_per_profession(spark: SparkSession, folder: str) -> DataFrame:
    """People listing each profession in any snapshot."""
    return analytics.people_per_profession(Catalogue(spark, folder).raw("name_basics"))


def runtime_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Runtime statistics per raw title type over distinct versions."""
    return analytics.runtime_by_type(Catalogue(spark, folder).raw("title_basics"))


# Quality.

def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """NULL counts of the staged keys and names; failing checks are logged as warnings."""
    cat = Catalogue(spark, folder)
    checks = quality.staged_null_checks(cat.actors(sort=False), cat.titles())
    quality.report_warnings(checks)
    return checks


def table_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, columns and column types of the seven raw tables."""
    cat = Catalogue(spark, folder)
    return quality.table_profile({t: cat.raw(t) for t in TABLES})


def snapshot_repeat_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, distinct rows, keys and conflicting keys of each raw table."""
    cat = Catalogue(spark, folder)
    return quality.snapshot_repeat_profile({t: cat.raw(t) for t in TABLES})


def known_for_resolved(spark: SparkSession, folder: str) -> DataFrame:
    """People's known-for titles, flagged when the title dump lacks them."""
    cat = Catalogue(spark, folder)
    return quality.known_for_resolved(cat.raw("name_basics"), cat.raw("title_basics"))


def episodes_without_series(spark: SparkSession, folder: str) -> DataFrame:
    """Episode links whose parent is missing or not a series."""
    cat = Catalogue(spark, folder)
    return quality.episodes_without_series(
        cat.raw("title_episode"), cat.raw("title_basics"), analytics.SERIES_TYPES
    )


def orphan_references(spark: SparkSession, folder: str, side_table: str | None = None) -> DataFrame:
    """Referential-integrity report; the distinct orphan values go to ``side_table``.

    Without a side-table location the values land in a fresh folder under the
    shared checkpoint folder.
    """
    cat = Catalogue(spark, folder)
    looked_up = cut_lineage(quality.orphan_values({t: cat.raw(t) for t in TABLES}))
    target = side_table or scratch_dir(spark, "orphan-values")
    looked_up.where(~F.col("found")).select("reference", "value").write.mode("overwrite").parquet(target)
    return quality.orphan_references(looked_up)


# Lake and pipeline jobs over an already published folder of tables.

def validate_dump_lines(spark: SparkSession, folder: str, quarantine_path: str | None = None) -> DataFrame:
    """Status of every dump line; defective lines are written whole to a quarantine table."""
    classified = dumps.classify_lines(Catalogue(spark, folder).raw("dump_lines"))
    dumps.quarantine(classified, quarantine_path or scratch_dir(spark, "quarantine"))
    return classified.select("dataset", "shard", "line_no", "status")


def repartition_write(spark: SparkSession, folder: str, destination: str | None = None) -> DataFrame:
    """Write the alternative titles over exactly seven files, twice, and read them back."""
    target = destination or scratch_dir(spark, "akas-seven-files")
    akas = Catalogue(spark, folder).raw("title_akas")
    for _ in range(2):
        lake.write_parquet(akas, target, files=7)
    return spark.read.parquet(target)


def publish_raw_tables(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """Register the folder's seven tables as ``<table>_data`` catalog tables, twice."""
    db = database or f"raw_{uuid.uuid4().hex[:12]}"
    location = scratch_dir(spark, f"{db}.db")
    folders = {t: table_path(folder, t) for t in TABLES}
    pipeline.publish_raw_tables(spark, folders, db, location)
    return pipeline.publish_raw_tables(spark, folders, db, location)


def transform_models(spark: SparkSession, folder: str) -> DataFrame:
    """Register the folder's tables, then build views and fact tables from the catalog."""
    suffix = uuid.uuid4().hex[:12]
    raw_db, mart_db = f"raw_{suffix}", f"mart_{suffix}"
    pipeline.publish_raw_tables(
        spark, {t: table_path(folder, t) for t in TABLES}, raw_db, scratch_dir(spark, f"{raw_db}.db")
    )
    return pipeline.transform_models(spark, raw_db, mart_db, scratch_dir(spark, mart_db))


# The co-star network.

def costar_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Degrees of separation from the most-credited actor through shared credits."""
    return network.costar_distance(Catalogue(spark, folder).cast())


def collaboration_components(spark: SparkSession, folder: str) -> DataFrame:
    """Each actor's community of shared credits and its size."""
    return network.collaboration_components(Catalogue(spark, folder).cast())


def actor_influence(spark: SparkSession, folder: str) -> DataFrame:
    """How well connected every actor is to other well-connected ones."""
    return network.actor_influence(Catalogue(spark, folder).cast())


# Snapshots and the dashboard feed.

def latest_snapshot_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Each title's version in the newest dated dump that lists it."""
    return snapshots.latest_snapshot_titles(Catalogue(spark, folder).raw("title_snapshots"))


def title_history(spark: SparkSession, folder: str) -> DataFrame:
    """Which values every title held from which dated dump up to which."""
    return snapshots.title_history(Catalogue(spark, folder).raw("title_snapshots"))


def trending_titles(spark: SparkSession, folder: str) -> DataFrame:
    """The ten titles of every dated dump that gained the most votes since the one before."""
    cat = Catalogue(spark, folder)
    return snapshots.trending_titles(cat.raw("rating_snapshots"), cat.raw("title_snapshots"))


def fact_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Inserts, updates and deletes that lead from each dated dump's title facts to the next one's."""
    cat = Catalogue(spark, folder)
    return snapshots.fact_change_feed(cat.raw("title_snapshots"), cat.raw("rating_snapshots"))


def title_records(spark: SparkSession, folder: str, database: str | None = None, path: str | None = None) -> DataFrame:
    """Store one complete record per released title as the table ``title_records``, replaced in full, and read it.

    Without a database or path, fresh ones are made under the shared checkpoint folder.
    """
    cat = Catalogue(spark, folder)
    found = records.title_records(
        cat.movies(), cat.raw("title_akas"), cat.raw("title_crew"), cat.cast(), cat.raw("name_basics"), cat.raw("title_episode")
    )
    db = database or f"served_{uuid.uuid4().hex[:12]}"
    catalog.create_database(spark, db, None if database else scratch_dir(spark, f"{db}.db"))
    catalog.publish_table(found, db, "title_records", path or scratch_dir(spark, "title-records"))
    return catalog.read_table(spark, db, "title_records")


def dashboard_extract(spark: SparkSession, folder: str) -> DataFrame:
    """The three dashboard charts; the title facts are computed once and reused."""
    movies = cut_lineage(Catalogue(spark, folder).movies())
    return dashboard.dashboard_extract(movies, year=REPORT_YEAR)


# Further catalogue analyses.

def actor_career_span(spark: SparkSession, folder: str) -> DataFrame:
    """Released films and first and last release year per actor."""
    cat = Catalogue(spark, folder)
    return analytics.actor_career_span(cat.cast(), cat.movies())


def region_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Released films known per region, with their ratings and votes."""
    cat = Catalogue(spark, folder)
    return analytics.region_ratings(cat.raw("title_akas"), cat.movies())


def snapshot_column_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Keys whose snapshot versions disagree, per raw table and column."""
    cat = Catalogue(spark, folder)
    return quality.snapshot_column_drift({t: cat.raw(t) for t in TABLES})


def season_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Episodes, rated episodes, mean rating and votes per series season."""
    cat = Catalogue(spark, folder)
    return analytics.season_ratings(cat.movies(), cat.ratings(), cat.raw("title_episode"))


def people_alive_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """People alive, born and dead in every year from 1923 to the report year."""
    return people.people_alive_per_year(Catalogue(spark, folder).raw("name_basics"), since=1923, until=REPORT_YEAR)


def character_portrayals(spark: SparkSession, folder: str, quarantine_path: str | None = None) -> DataFrame:
    """Actors and titles per character; credits with unreadable characters go to a quarantine table, whole."""
    readable, unreadable = people.listed_characters(Catalogue(spark, folder).raw("title_principals"))
    unreadable.write.mode("overwrite").parquet(quarantine_path or scratch_dir(spark, "unreadable-characters"))
    return people.character_portrayals(readable)


def related_titles(spark: SparkSession, folder: str) -> DataFrame:
    """For every title, the ten titles that most of its people are known for as well."""
    return people.related_titles(known_for_resolved(spark, folder).where("title_exists"))


def title_search_index(spark: SparkSession, folder: str) -> DataFrame:
    """Every word of any name that a title is known by, with the titles that share it."""
    cat = Catalogue(spark, folder)
    return search.title_search_index(cat.raw("title_basics"), cat.raw("title_akas"))


def misspelt_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of title names that are one typing error apart."""
    return search.misspelt_titles(Catalogue(spark, folder).raw("title_basics"))
