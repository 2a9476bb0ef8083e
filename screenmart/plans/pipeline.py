"""End-to-end pipeline steps: register raw tables, build the models, refresh a snapshot.

Staging relations are published as views, evaluated on every read; the two
fact tables are stored and replaced in full on each run, and the genre facts
are built from the stored title facts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenmart.plans import facts, quality, staging
from screenmart.schemas import DATASETS, table_name
from screenmart.sources import catalog, lake
from screenmart.workspace import cut_lineage


def raw_table_name(table: str) -> str:
    """Catalog name of a raw table: ``title_basics`` -> ``title_basics_data``."""
    return f"{table}_data"


def count_rows(df: DataFrame, **labels: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        *[F.lit(v).alias(k) for k, v in labels.items()], "n_rows"
    )


def publish_raw_tables(
    spark: SparkSession, folders: dict[str, str], database: str, database_location: str | None = None
) -> DataFrame:
    """Register each published folder as ``<table>_data`` in ``database``.

    Returns, per table, the rows read through the catalog and its column count.
    """
    catalog.create_database(spark, database, database_location)
    frames = []
    for table, folder in folders.items():
        name = raw_table_name(table)
        catalog.register_external(spark, database, name, folder)
        df = catalog.read_table(spark, database, name)
        frames.append(
            count_rows(df, table_name=name).withColumn("n_columns", F.lit(len(df.columns)).cast("int"))
        )
    return reduce(DataFrame.unionByName, frames)


def build_facts(
    spark: SparkSession, titles: DataFrame, ratings: DataFrame, database: str, location: str
) -> dict[str, DataFrame]:
    """Replace both fact tables in full, the genres from the stored titles, and return them as stored."""
    movies = facts.fact_movies(titles, ratings)
    catalog.publish_table(movies, database, "fact_movies", f"{location}/fact_movies")
    stored_movies = catalog.read_table(spark, database, "fact_movies")
    catalog.publish_table(facts.fact_genres(stored_movies), database, "fact_genres", f"{location}/fact_genres")
    return {"fact_movies": stored_movies, "fact_genres": catalog.read_table(spark, database, "fact_genres")}


def build_models(
    spark: SparkSession, raw_database: str, mart_database: str, mart_location: str
) -> tuple[DataFrame, DataFrame]:
    """Build the staging views and fact tables; see :func:`transform_models`.

    Returns (model, kind, n_rows) and the results of the null checks.  Each
    staging relation is evaluated once, and facts, checks and counts share it;
    the checks count the rows of what they read.
    """
    def raw(table: str) -> DataFrame:
        return catalog.read_table(spark, raw_database, raw_table_name(table))

    catalog.create_database(spark, mart_database, mart_location)
    cast = staging.cast_credits(raw("title_principals"))
    catalog.publish_view(staging.actors(raw("name_basics")), "stg_actors")
    catalog.publish_view(staging.titles(raw("title_basics")), "stg_titles")
    catalog.publish_view(cast, "stg_cast")
    catalog.publish_view(staging.ratings(raw("title_ratings")), "stg_ratings")

    titles, ratings = cut_lineage(spark.table("stg_titles")), cut_lineage(spark.table("stg_ratings"))
    stored = build_facts(spark, titles, ratings, mart_database, mart_location)
    actors = staging.actors(raw("name_basics"), sort=False)
    # A row per checked column, read again for the warnings and the counts.
    checks = cut_lineage(quality.staged_null_checks(actors, titles, n_rows=True))
    quality.report_warnings(checks)

    counts = [
        checks.where(F.col("column_name") == f"{name}.{key}").select(
            F.lit(name).alias("model"), F.lit("view").alias("kind"), "n_rows"
        )
        for name, key in (("stg_actors", "nconst"), ("stg_titles", "tconst"))
    ]
    counts += [count_rows(df, model=name, kind="view") for name, df in (("stg_cast", cast), ("stg_ratings", ratings))]
    counts += [count_rows(df, model=name, kind="table") for name, df in stored.items()]
    return reduce(DataFrame.unionByName, counts).select("model", "kind", "n_rows"), checks


def transform_models(
    spark: SparkSession, raw_database: str, mart_database: str, mart_location: str
) -> DataFrame:
    """Build the staging views and fact tables from the raw catalog tables, then check them.

    Returns one row per relation with its kind ('view' or 'table') and rows.
    The not-null checks log warnings and never fail the run.
    """
    return build_models(spark, raw_database, mart_database, mart_location)[0]


def refresh(
    spark: SparkSession, sources: dict[str, str], lake_root: str, raw_database: str,
    mart_database: str, snapshot: str | None = None,
) -> DataFrame:
    """Take in a new full snapshot of every dump and rebuild the models over all snapshots.

    ``sources`` maps each dataset (``title.basics`` ...) to its dump files.
    Each dump is landed, promoted exactly once and registered; then views
    and fact tables are rebuilt and checked.  A refresh that gives its
    ``snapshot`` a name can be started again after a failure: what has landed
    under that name is not landed twice.  Returns (model, n_rows) for the
    rebuilt relations and the checks.
    """
    lake.ingest_all(spark, {d: sources[d] for d in DATASETS}, lake_root, snapshot)
    published = lake.promote_all(spark, lake_root, DATASETS)
    folders = {table_name(d): published[d] for d in DATASETS}
    publish_raw_tables(spark, folders, raw_database, f"{lake_root}/catalog/{raw_database}.db")
    built, checks = build_models(spark, raw_database, mart_database, f"{lake_root}/marts/{mart_database}")
    return built.select("model", "n_rows").unionByName(count_rows(checks, model="check_not_null"))
