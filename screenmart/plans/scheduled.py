"""The regular refresh: one dated snapshot of the titles, ratings and people, then all models anew.

    spark-submit --py-files screenmart.zip screenmart/plans/scheduled.py 2026-06-08 s3a://catalogue/lake \\
        --raw-database raw --mart-database mart --source title.basics=s3a://dumps/2026-06-08/title.basics/ \\
        --source title.ratings=... --source name.basics=...

Each snapshot lands once, in a folder and a table partition of its own, so a run
that failed is simply started again, and a run that did not changes nothing when
it is repeated.  Snapshots that are 30 days or more older than the new one leave
the raw tables.  Their files stay in the lake, under ``snapshot_date=<date>``
folders that a retention rule of the storage can remove by name; this job
deletes nothing it has not made.

The staging relations are views of the mart database, for every session that
sees its catalog.  Since the raw tables know each row's snapshot, a title's
newest version is the one that counts.
"""

from __future__ import annotations

import argparse
import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from screenmart.plans import quality
from screenmart.plans.pipeline import build_facts, count_rows, raw_table_name
from screenmart.schemas import schema_of, table_name
from screenmart.sources import catalog, lake
from screenmart.sources.tsv import read_tsv
from screenmart.workspace import cut_lineage

DATASETS = ("title.basics", "title.ratings", "name.basics")
KEEP_DAYS = 30

# The staging models over raw tables that know their rows' snapshots; {raw} is the raw database.
STAGING_VIEWS = {
    "stg_titles": r"""
SELECT tconst, titleType AS title_type, primaryTitle AS primary_title, originalTitle AS original_title,
       CAST(isAdult AS BIGINT) AS is_adult, CAST(startYear AS BIGINT) AS start_year, CAST(endYear AS BIGINT) AS end_year,
       CAST(runtimeMinutes AS BIGINT) AS runtime_minutes, genres, concat('https://www.imdb.com/title/', tconst) AS link
FROM (SELECT *, row_number() OVER (
        PARTITION BY tconst
        ORDER BY snapshot_date DESC, titleType NULLS LAST, primaryTitle NULLS LAST, originalTitle NULLS LAST,
                 isAdult NULLS LAST, startYear NULLS LAST, endYear NULLS LAST, runtimeMinutes NULLS LAST,
                 genres NULLS LAST) AS place
      FROM {raw}.title_basics_data)
WHERE place = 1 AND titleType IN ('movie', 'tvSeries')""",
    "stg_ratings": r"""
SELECT tconst, CAST(nullif(averageRating, double('NaN')) AS DECIMAL(38, 9)) AS average_rating,
       CAST(numVotes AS BIGINT) AS number_of_votes,
       CAST(CASE WHEN isnan(averageRating) THEN 1 WHEN averageRating >= 8 THEN 5 WHEN averageRating >= 6 THEN 4
                 WHEN averageRating >= 4 THEN 3 WHEN averageRating >= 2 THEN 2 ELSE 1 END AS BIGINT) AS rating_level
FROM (SELECT *, row_number() OVER (
        PARTITION BY tconst
        ORDER BY numVotes DESC NULLS LAST, nullif(averageRating, double('NaN')) DESC NULLS LAST,
                 averageRating NULLS LAST) AS place
      FROM {raw}.title_ratings_data)
WHERE place = 1""",
    "stg_actors": r"""
SELECT nconst, primaryName AS act_name, CAST(birthYear AS BIGINT) AS birth_year, CAST(deathYear AS BIGINT) AS death_year,
       primaryProfession AS primary_profession, knownForTitles AS known_for_titles
FROM (SELECT *, row_number() OVER (
        PARTITION BY nconst
        ORDER BY snapshot_date DESC, primaryName NULLS LAST, birthYear NULLS LAST, deathYear NULLS LAST,
                 primaryProfession NULLS LAST, knownForTitles NULLS LAST) AS place
      FROM {raw}.name_basics_data
      WHERE contains(primaryProfession, 'act'))
WHERE place = 1""",
}


def land_snapshot(rows: DataFrame, dataset: str, date: datetime.date, lake_root: str, database: str) -> None:
    """Land one dataset's rows as the snapshot of ``date``, unless the raw table has it."""
    spark, table = rows.sparkSession, raw_table_name(table_name(dataset))
    folder = f"{lake_root.rstrip('/')}/snapshots/{table_name(dataset)}"
    columns = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in schema_of(dataset))
    catalog.register_snapshots(spark, database, table, columns, folder)
    if date.isoformat() not in catalog.snapshot_dates(spark, database, table):
        path = f"{folder}/snapshot_date={date}"
        lake.land_once(rows.select(schema_of(dataset).names), path)
        catalog.add_snapshot(spark, database, table, date.isoformat(), path)


def expire_snapshots(spark: SparkSession, database: str, table: str, date: datetime.date, keep_days: int) -> list[str]:
    """Take snapshots that are ``keep_days`` or more older than ``date`` out of a raw table; returns their dates."""
    last = (date - datetime.timedelta(days=keep_days)).isoformat()
    expired = [kept for kept in catalog.snapshot_dates(spark, database, table) if kept <= last]
    for kept in expired:
        catalog.drop_snapshot(spark, database, table, kept)
    return expired


def refresh_snapshot(
    snapshot: dict[str, DataFrame], date: datetime.date, lake_root: str, raw_database: str, mart_database: str,
    keep_days: int = KEEP_DAYS,
) -> DataFrame:
    """Land the snapshot of ``date``, let old ones expire, and rebuild views and fact tables over the rest.

    ``snapshot`` maps each of :data:`DATASETS` to its rows.  Returns (model,
    n_rows) for the raw tables, the views and the fact tables.
    """
    spark, root = snapshot[DATASETS[0]].sparkSession, lake_root.rstrip("/")
    catalog.create_database(spark, raw_database, f"{root}/catalog/{raw_database}.db")
    catalog.create_database(spark, mart_database, f"{root}/marts/{mart_database}")
    raw = {}
    for dataset in DATASETS:
        table = raw_table_name(table_name(dataset))
        land_snapshot(snapshot[dataset], dataset, date, root, raw_database)
        expire_snapshots(spark, raw_database, table, date, keep_days)
        raw[table_name(dataset)] = catalog.read_table(spark, raw_database, table)
    for name, query in STAGING_VIEWS.items():
        catalog.store_view(spark, mart_database, name, query.format(raw=catalog.quoted(raw_database)))
    # Each view is evaluated once; the facts, checks and counts share its rows.
    staged = {name: cut_lineage(catalog.read_table(spark, mart_database, name)) for name in STAGING_VIEWS}
    stored = build_facts(spark, staged["stg_titles"], staged["stg_ratings"], mart_database, f"{root}/marts/{mart_database}")
    quality.report_warnings(quality.staged_null_checks(staged["stg_actors"], staged["stg_titles"]))
    counts = [count_rows(df, model=name) for name, df in {**raw, **staged, **stored}.items()]
    return reduce(DataFrame.unionByName, counts)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="scheduled", description=__doc__.splitlines()[0])
    parser.add_argument("snapshot", type=datetime.date.fromisoformat, help="the date that names the snapshot")
    parser.add_argument("lake", help="folder that holds all snapshots and the mart's tables")
    parser.add_argument("--raw-database", required=True)
    parser.add_argument("--mart-database", required=True)
    parser.add_argument("--source", action="append", required=True, metavar="DATASET=PATH", help=f"dump files of {', '.join(DATASETS)}")
    parser.add_argument("--keep-days", type=int, default=KEEP_DAYS)
    args = parser.parse_args(argv)
    sources = dict(source.split("=", 1) for source in args.source)
    if set(sources) != set(DATASETS):
        parser.error(f"give one source for each of {', '.join(DATASETS)}")

    spark = SparkSession.builder.appName(f"refresh-{args.snapshot}").getOrCreate()
    rows = {dataset: read_tsv(spark, path, schema_of(dataset)) for dataset, path in sources.items()}
    refresh_snapshot(rows, args.snapshot, args.lake, args.raw_database, args.mart_database, args.keep_days).show(truncate=False)


if __name__ == "__main__":
    main()
