"""Newest versions, histories and trends over dumps, against plain Python and made-up cases."""

from __future__ import annotations

import datetime
import time
from collections import defaultdict

import pytest

from screenmart import jobs
from screenmart.plans.snapshots import latest_landed_titles, title_history, trending_titles
from screenmart.schemas import schema_of
from screenmart.sources import lake

# Made-up title versions: the second snapshot renames tt1 and retypes tt2.
OLDER = [
    ("tt1", "movie", "Old name", "Old name", 0, 2001, None, 90, "Drama"),
    ("tt2", "movie", "Two", "Two", 0, 2002, None, 80, "Comedy"),
    ("tt3", "short", "Three", "Three", 0, 2003, None, 9, "\\N"),
]
NEWER = [
    ("tt1", "movie", "New name", "New name", 0, 2001, None, 91, "Drama"),
    ("tt2", "tvSeries", "Two", "Two", 0, 2002, 2004, 30, "Comedy"),
    ("tt2", "tvSeries", "Two", "Two", 0, 2002, 2005, 30, "Comedy"),
]


def test_newest_landing_wins(spark, scratch):
    schema = schema_of("title.basics")
    root = f"{scratch}/lake"
    lake.land(spark.createDataFrame(OLDER, schema), root, "title.basics")
    time.sleep(1.5)
    # Spread the newer landing over several files, whose modification times differ.
    lake.land(spark.createDataFrame(NEWER, schema).repartition(3), root, "title.basics")
    latest = latest_landed_titles(spark.read.parquet(lake.raw_path(root, "title.basics")))
    rows = {r.tconst: (r.primaryTitle, r.titleType, r.endYear) for r in latest.collect()}
    assert rows == {
        "tt1": ("New name", "movie", None),
        "tt2": ("Two", "tvSeries", 2004),
        "tt3": ("Three", "short", None),
    }


def by_columns(row: tuple) -> tuple:
    return tuple((value is None, value or (0 if isinstance(value, int) else "")) for value in row)


def versions(spark, folder: str) -> dict[tuple, tuple]:
    """(tconst, date) -> the title's row in that dump, the first by columns where there are several."""
    found = defaultdict(list)
    for row in spark.read.parquet(f"{folder}/title_snapshots.parquet").collect():
        found[row.tconst, row.snapshot_date].append(tuple(row)[1:9])
    return {key: min(rows, key=by_columns) for key, rows in found.items()}


@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_histories_and_newest_versions_match_plain_python(spark, request, which):
    folder = request.getfixturevalue(which)
    held = versions(spark, folder)
    dates = sorted({date for _, date in held})
    newest, expected = {}, set()
    for title in {t for t, _ in held}:
        rows = [held.get((title, date)) for date in dates]
        newest[title] = next(row for row in reversed(rows) if row is not None)
        begun = None
        for place, row in enumerate([*rows, None]):
            if begun is not None and row != rows[begun]:
                end = dates[place] if place < len(dates) else None
                expected.add((title, dates[begun], end, *rows[begun]))
                begun = None
            if begun is None and row is not None:
                begun = place
    found = [tuple(r) for r in jobs.title_history(spark, folder).collect()]
    assert set(found) == {row for row in expected if row[0] is not None} and len(found) == len(set(found))
    assert {r.tconst: tuple(r)[1:] for r in jobs.latest_snapshot_titles(spark, folder).collect()} == newest


def days(*numbers: int) -> list[datetime.date]:
    return [datetime.date(2026, 5, n) for n in numbers]


def test_titles_that_leave_return_and_change_back(spark):
    # Made-up names over four dumps; None: not in the dump.
    names = {"tt1": ["a", "a", None, "a"], "tt2": ["a", "b", "a", "a"], "tt3": [None, "x", "x", "x"], None: ["n"] * 4}
    dates = days(1, 4, 5, 30)
    rows = [(t, name, date) for t, found in names.items() for name, date in zip(found, dates) if name for _ in range(2)]
    frame = spark.createDataFrame(rows, "tconst string, primaryTitle string, snapshot_date date")
    assert {tuple(r) for r in title_history(frame).collect()} == {
        ("tt1", dates[0], dates[2], "a"), ("tt1", dates[3], None, "a"),
        ("tt2", dates[0], dates[1], "a"), ("tt2", dates[1], dates[2], "b"), ("tt2", dates[2], None, "a"),
        ("tt3", dates[1], None, "x"),
    }


def test_gains_need_both_dumps_and_ties_go_by_key(spark):
    a, b, c = days(1, 9, 10)
    votes = [
        ("tt1", 5, a), ("tt1", 9, c),                                  # missed the dump between
        ("tt2", 5, a), ("tt2", 8, b), ("tt2", 7, b), ("tt2", None, b), ("tt2", 8, c),
        ("tt3", 1, a), ("tt3", 4, b), ("tt3", 2, c),                   # ties with tt2, then falls
        ("tt4", None, a), ("tt4", 99, b), ("tt4", 100, c), (None, 1, a), (None, 9, b),
        ("tt5", 1, a), ("tt5", 2, b),
    ]
    ratings = spark.createDataFrame(votes, "tconst string, numVotes int, snapshot_date date")
    titles = spark.createDataFrame(
        [("tt2", "old", a), ("tt2", "new", b), ("tt4", None, a)], "tconst string, primaryTitle string, snapshot_date date"
    )
    assert {tuple(r) for r in trending_titles(ratings, titles, k=2).collect()} == {
        (b, 1, "tt2", "new", 3, 8), (b, 2, "tt3", None, 3, 4), (c, 1, "tt4", None, 1, 100),
    }


@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_trends_match_plain_python(spark, request, which):
    folder = request.getfixturevalue(which)
    votes = defaultdict(dict)
    rows = spark.read.parquet(f"{folder}/rating_snapshots.parquet").collect()
    dates = sorted({row.snapshot_date for row in rows})
    for row in rows:
        if row.tconst is not None and row.numVotes is not None:
            known = votes[row.snapshot_date]
            known[row.tconst] = max(row.numVotes, known.get(row.tconst, 0))
    names = {r.tconst: r.primaryTitle for r in jobs.latest_snapshot_titles(spark, folder).collect()}
    expected = set()
    for before, date in zip(dates, dates[1:]):
        gains = sorted((votes[before][t] - n, t) for t, n in votes[date].items() if n > votes[before].get(t, n))
        expected |= {(date, i, t, names.get(t), -g, votes[date][t]) for i, (g, t) in enumerate(gains[:10], start=1)}
    assert {tuple(r) for r in jobs.trending_titles(spark, folder).collect()} == expected
