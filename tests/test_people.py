"""People over time, characters and related titles against plain Python, on given and made-up rows."""

from __future__ import annotations

import json
import random
from collections import Counter, defaultdict

import pytest

from screenmart import jobs
from screenmart.plans import people


@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_people_alive_match_plain_python(spark, request, which):
    folder = request.getfixturevalue(which)
    born, died = defaultdict(list), defaultdict(list)
    for row in spark.read.parquet(f"{folder}/name_basics.parquet").collect():
        if row.nconst is not None:
            born[row.nconst] += [row.birthYear] if row.birthYear is not None else []
            died[row.nconst] += [row.deathYear] if row.deathYear is not None else []
    lives = [(min(years), max(died[i], default=9999)) for i, years in born.items() if years]
    lives = [(b, d) for b, d in lives if d >= b]
    expected = {
        (y, sum(b <= y <= d for b, d in lives), sum(b == y for b, _ in lives), sum(d == y for _, d in lives))
        for y in range(1923, jobs.REPORT_YEAR + 1)
    }
    assert {tuple(r) for r in jobs.people_alive_per_year(spark, folder).collect()} == expected


def test_open_and_reversed_lives(spark):
    # Made-up people: before and after the years asked for, reversed, open, in conflict between snapshots.
    rows = [("a", 1900, None), ("b", 1900, 1922), ("c", 1950, 1940), ("d", 1923, 1923), ("e", 1924, 2099), ("e", 1925, None),
            ("f", None, 1924), (None, 1923, None), ("g", 2100, None), ("h", 1900, 1924)]
    frame = spark.createDataFrame(rows, "nconst string, birthYear int, deathYear int")
    found = {tuple(r) for r in people.people_alive_per_year(frame, 1923, 1925).collect()}
    assert found == {(1923, 3, 1, 1), (1924, 3, 1, 1), (1925, 2, 0, 0)}
    assert {tuple(r) for r in people.people_alive_per_year(frame.limit(0), 1923, 1924).collect()} == {(1923, 0, 0, 0), (1924, 0, 0, 0)}


def names_of(text: str) -> list[str] | None:
    """The strings of a JSON array of strings, None for anything else."""
    try:
        found = json.loads(text)
    except ValueError:
        return None
    return found if isinstance(found, list) and all(isinstance(name, str) for name in found) else None


def plain_portrayals(rows) -> tuple[set, list]:
    actors, titles, unreadable = defaultdict(set), defaultdict(set), []
    for row in rows:
        if not (row.category or "").startswith("act") or row.characters in (None, "\\N"):
            continue
        names = names_of(row.characters)
        if names is None:
            unreadable.append(tuple(row))
        for name in names or ():
            actors[name].add(row.nconst)
            titles[name].add(row.tconst)
    return {(name, len(actors[name] - {None}), len(titles[name] - {None})) for name in actors}, unreadable


@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_characters_match_plain_python(spark, request, scratch, which):
    folder = request.getfixturevalue(which)
    expected, unreadable = plain_portrayals(spark.read.parquet(f"{folder}/title_principals.parquet").collect())
    found = jobs.character_portrayals(spark, folder, f"{scratch}/unreadable")
    assert {tuple(r) for r in found.collect()} == expected
    set_aside = spark.read.parquet(f"{scratch}/unreadable").collect()
    assert Counter(map(tuple, set_aside)) == Counter(unreadable)


def test_only_lists_of_strings_are_readable(spark):
    # Made-up lists, most of them broken in one way.
    texts = ['["A"]', '[]', ' [ "A" , "B\\"C" ]\n', '["\\u00e9\\\\"]', '["A",]', '[,"A"]', '["A" "B"]', '["A"', '"A"', '[1]', '["A",null]',
             '[["A"]]', '{"a":"b"}', "['A']", '["a\tb"]', '["\\x"]', '', 'x', '["A"]x', '["A","A"]', '[x]', '["]', '\\n["A"]', '[\x01]',
             json.dumps([f'"{i}"\n' for i in range(20_000)]), json.dumps(['"' * 50_000])]
    rows = [(f"tt{i}", i, f"nm{i}", "actor", None, text) for i, text in enumerate(texts)]
    frame = spark.createDataFrame(rows, "tconst string, ordering int, nconst string, category string, job string, characters string")
    expected, unreadable = plain_portrayals(frame.collect())
    readable, others = people.listed_characters(frame)
    assert {tuple(r) for r in others.collect()} == set(unreadable)
    assert {tuple(r) for r in people.character_portrayals(readable).collect()} == expected


def plain_related(links: set[tuple[str, str]], k: int) -> set[tuple]:
    titles, shared = defaultdict(set), defaultdict(Counter)
    for person, title in links:
        titles[person].add(title)
    for listed in titles.values():
        for a in listed:
            shared[a].update(listed - {a})
    ranked = {t: sorted((-n, other) for other, n in counts.items())[:k] for t, counts in shared.items()}
    return {(t, i, other, -n) for t, rows in ranked.items() for i, (n, other) in enumerate(rows, start=1)}


@pytest.mark.parametrize("long_list", [0, 3, 6, people.LONG_LIST])
def test_related_titles_equal_those_from_all_pairs(spark, long_list):
    draw = random.Random(long_list)
    links = {(f"nm{p}", f"tt{draw.randint(1, 40):02}") for p in range(40) for _ in range(draw.choice([1, 2, 4, 9]))}
    # Made up: two people known for nearly everything, so that most titles are alike.
    links |= {(f"nm9{p}", f"tt{t:02}") for p in range(2) for t in range(1 + p * 5, 90)}
    frame = spark.createDataFrame(sorted(links), "nconst string, tconst string")
    found = [tuple(r) for r in people.related_titles(frame, 4, long_list).collect()]
    assert set(found) == plain_related(links, 4) and len(found) == len(set(found))


@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_related_titles_match_plain_python(spark, request, which):
    folder = request.getfixturevalue(which)
    links = {(r.nconst, r.tconst) for r in jobs.known_for_resolved(spark, folder).where("title_exists").collect()}
    assert {tuple(r) for r in jobs.related_titles(spark, folder).collect()} == plain_related(links, 10)
