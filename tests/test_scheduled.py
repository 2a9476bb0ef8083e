"""The regular refresh over dated snapshots: repeats, expiry, stored views, and the same models as plain tables."""

from __future__ import annotations

import datetime
import uuid
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenmart.plans import facts, scheduled, snapshots, staging
from screenmart.schemas import schema_of
from screenmart.sources.catalog import snapshot_dates

SOURCES = {"title.basics": "title_snapshots", "title.ratings": "rating_snapshots", "name.basics": "name_snapshots"}


def names() -> tuple[str, str]:
    suffix = uuid.uuid4().hex[:8]
    return f"raw_{suffix}", f"mart_{suffix}"


def test_refreshes_leave_the_models_of_what_has_not_expired(spark, odd_dir, scratch):
    tables = {d: spark.read.parquet(f"{odd_dir}/{name}.parquet") for d, name in SOURCES.items()}
    dates = sorted({r[0] for r in reduce(DataFrame.union, [t.select("snapshot_date") for t in tables.values()]).distinct().collect()})
    raw, mart = names()
    dates, last = dates[-3:], dates[-1]
    # The first snapshot is as old as one can be that just expires.
    moved = {dates[0]: last - datetime.timedelta(days=30)}
    states = []
    for date in [*dates, last]:
        rows = {d: t.where(F.col("snapshot_date") == date) for d, t in tables.items()}
        states.append({r.model: r.n_rows for r in scheduled.refresh_snapshot(rows, moved.get(date, date), scratch, raw, mart).collect()})
    assert states[-1] == states[-2]
    assert snapshot_dates(spark, raw, "title_basics_data") == [str(date) for date in dates[1:]]

    kept = {d: t.where(F.col("snapshot_date").isin(dates[1:])) for d, t in tables.items()}
    newest = snapshots.latest_snapshot_titles(kept["title.basics"])
    ratings = staging.ratings(kept["title.ratings"].drop("snapshot_date"))
    movies = facts.fact_movies(staging.titles(newest), ratings)
    expected = {
        "title_basics": kept["title.basics"], "title_ratings": kept["title.ratings"], "name_basics": kept["name.basics"],
        "stg_actors": staging.actors(kept["name.basics"].drop("snapshot_date")), "stg_titles": staging.titles(newest),
        "stg_ratings": ratings, "fact_movies": movies, "fact_genres": facts.fact_genres(movies),
    }
    assert states[-1] == {name: df.count() for name, df in expected.items()}
    for name in ("stg_titles", "stg_ratings", "fact_movies", "fact_genres"):
        stored = spark.table(f"{mart}.{name}")
        assert stored.schema.names == expected[name].schema.names
        assert stored.exceptAll(expected[name]).count() == expected[name].exceptAll(stored).count() == 0


def test_refresh_starts_from_the_command_line(spark, scratch, capsys):
    # Made-up dump files of one row each.
    files = {
        "title.basics": "tt1\tmovie\tA\tA\t0\t2001\t\\N\t90\tDrama", "title.ratings": "tt1\t7.5\t100",
        "name.basics": "nm1\tAnn\t1970\t\\N\tactress\ttt1",
    }
    sources = []
    for dataset, line in files.items():
        header = "\t".join(schema_of(dataset).names)
        spark.createDataFrame([(f"{header}\n{line}",)], "value string").coalesce(1).write.text(f"{scratch}/{dataset}")
        sources += ["--source", f"{dataset}={scratch}/{dataset}"]
    raw, mart = names()
    for _ in range(2):
        scheduled.main(["2026-06-01", f"{scratch}/lake", "--raw-database", raw, "--mart-database", mart, *sources])
    assert "fact_movies |1" in capsys.readouterr().out.replace("  ", " ")
    assert spark.table(f"{raw}.title_ratings_data").count() == spark.table(f"{mart}.fact_genres").count() == 1
