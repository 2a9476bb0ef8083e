"""Complete title records and the change feed of title facts, against plain Python."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from screenmart import jobs
from screenmart.plans import facts, staging


@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_changes_rebuild_the_facts_of_every_dump(spark, request, which):
    folder = request.getfixturevalue(which)
    titles, ratings = (spark.read.parquet(f"{folder}/{t}_snapshots.parquet") for t in ("title", "rating"))
    changes = defaultdict(dict)
    for row in jobs.fact_change_feed(spark, folder).collect():
        assert row.tconst not in changes[row.snapshot_date]
        changes[row.snapshot_date][row.tconst] = (row.change, tuple(row)[3:])
    dates = sorted({r[0] for frame in (titles, ratings) for r in frame.select("snapshot_date").distinct().collect()})
    held: dict[str, tuple] = {}
    for date in dates:
        for title, (change, values) in changes.pop(date, {}).items():
            assert (title in held) == (change != "insert") and held.get(title) != values
            if change == "delete":
                assert set(values) == {None}
                del held[title]
            else:
                held[title] = values
        of_date = [frame.where(F.col("snapshot_date") == date).drop("snapshot_date") for frame in (titles, ratings)]
        expected = facts.fact_movies(staging.titles(of_date[0]), staging.ratings(of_date[1])).collect()
        assert held == {r.tconst: tuple(r)[1:] for r in expected}
    assert not changes


@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_records_hold_every_name_person_and_episode(spark, request, which):
    folder = request.getfixturevalue(which)

    def rows(table):
        return spark.read.parquet(f"{folder}/{table}.parquet").collect()

    def entries(values):
        return sorted({v for v in values if v not in (None, "", "\\N")})

    lists, names = defaultdict(list), defaultdict(list)
    for r in rows("title_akas"):
        lists["aka", r.titleId].append(r.title)
    for r in rows("title_crew"):
        lists["director", r.tconst] += (r.directors or "").split(",")
        lists["writer", r.tconst] += (r.writers or "").split(",")
    for r in rows("title_principals"):
        if (r.category or "").startswith("act"):
            lists["actor", r.tconst].append(r.nconst)
    for r in rows("title_episode"):
        lists["episode", r.parentTconst].append(r.tconst)
    for r in rows("name_basics"):
        if r.primaryName not in (None, "\\N"):
            names[r.nconst].append(r.primaryName)

    def people(role, title):
        return [(n, min(names[n]) if n in names else None) for n in entries(lists[role, title])]

    expected = {
        m.tconst: (
            m.title_type, m.primary_title, m.start_year, m.average_rating, m.number_of_votes,
            entries((m.genres or "").split(",")), entries(lists["aka", m.tconst]), people("director", m.tconst),
            people("writer", m.tconst), people("actor", m.tconst), len({e for e in lists["episode", m.tconst] if e is not None}),
        )
        for m in jobs.fact_movies(spark, folder).collect()
    }
    found = jobs.title_records(spark, folder).collect()
    assert {r.tconst: tuple(r)[1:] for r in found} == expected and len(found) == len(expected)


def test_records_are_replaced_in_full(spark, tiny_dir, scratch):
    first = jobs.title_records(spark, tiny_dir, "served_again", f"{scratch}/records").count()
    assert jobs.title_records(spark, tiny_dir, "served_again", f"{scratch}/records").count() == first > 0
