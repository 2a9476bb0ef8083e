"""The word index and misspelt names against plain Python, on given and made-up names."""

from __future__ import annotations

import unicodedata
from collections import defaultdict
from itertools import combinations

import pytest

from screenmart import jobs
from screenmart.plans import search


def plain_index(folder_rows) -> set[tuple]:
    names, titles = defaultdict(set), defaultdict(set)
    for title, name in folder_rows:
        if title is None or name is None or name == "\\N":
            continue
        folded = unicodedata.normalize("NFKC", name.casefold())
        word = ""
        for sign in folded + " ":
            if unicodedata.category(sign)[0] in "LMN":
                word += sign
            elif word:
                names[word, title].add(name)
                titles[word].add(title)
                word = ""
    return {(word, title, len(found), len(titles[word])) for (word, title), found in names.items()}


@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_index_matches_plain_python(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = [(r.tconst, n) for r in spark.read.parquet(f"{folder}/title_basics.parquet").collect() for n in (r.primaryTitle, r.originalTitle)]
    rows += [(r.titleId, r.title) for r in spark.read.parquet(f"{folder}/title_akas.parquet").collect()]
    found = [tuple(r) for r in jobs.title_search_index(spark, folder).collect()]
    assert set(found) == plain_index(rows) and len(found) == len(set(found))


def one_error(a: str, b: str) -> bool:
    """Whether ``b`` is ``a`` after one typing error, by trying where they begin and stop to differ."""
    if [c for c in a if unicodedata.category(c) == "Nd"] != [c for c in b if unicodedata.category(c) == "Nd"]:
        return False
    short, long = sorted((a, b), key=len)
    i = next((i for i, (x, y) in enumerate(zip(short, long)) if x != y), len(short))
    if len(short) < len(long):
        return short[i:] == long[i + 1 :]
    return short[i + 1 :] == long[i + 1 :] or (short[i : i + 2] == long[i : i + 2][::-1] and short[i + 2 :] == long[i + 2 :])


def plain_pairs(rows) -> set[tuple]:
    titles = defaultdict(set)
    for title, name in rows:
        if name not in (None, "\\N"):
            name = " ".join(unicodedata.normalize("NFKC", name.casefold()).split())
            titles[name].update({title} - {None})
    names = sorted(name for name in titles if name)
    return {(a, b, len(titles[a]), len(titles[b])) for a, b in combinations(names, 2) if abs(len(a) - len(b)) < 2 and one_error(a, b)}


def test_misspelt_names_equal_all_pairs(spark):
    # Made-up names, each close to others in one way or two.
    names = ["the ring", "The  Rign", "the rings", "he ring", "thering", "the king", "part 2", "part 3", "prat 2", "part 22", "a1", "1a", "12", "21",
             "a", "b", "ab", "ba", "aab", "aba", "aaab", "", " ", "\\N", None, "Straße", "strase", "strasse", "ét", "ét", "et", "x" * 5000, "x" * 4999 + "y",
             "٣ ring", "٤ ring", "\U0001F600a", "\U0001F601a", "abcd", "bcda", "acbd", "ac bd"]
    rows = [(f"tt{i % 30}" if i % 7 else None, name) for i, name in enumerate(names)] + [("tt1", "the ring"), ("tt77", "THE RING")]
    frame = spark.createDataFrame(rows, "tconst string, primaryTitle string")
    found = [tuple(r) for r in search.misspelt_titles(frame).collect()]
    assert set(found) == plain_pairs(rows) and len(found) == len(set(found))


def test_names_without_a_sign_are_never_sent_whole_to_every_task(spark):
    # Made-up: three names of one sign each.
    rests = spark.createDataFrame([(i, rest, place, sign) for i in range(3) for rest, place, sign in [(i, -1, 0), (9, 0, i)]],
                                  "id bigint, rest bigint, place bigint, sign bigint")
    pairs = search.one_error_apart(rests)
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()
    assert {tuple(r) for r in pairs.collect()} == {(0, 1), (0, 2), (1, 2)}
    names = spark.createDataFrame([("tt1", "ring"), ("tt2", "rings")], "tconst string, primaryTitle string")
    assert "Broadcast" not in search.misspelt_titles(names)._jdf.queryExecution().executedPlan().toString()


def test_only_rests_of_several_names_are_joined(spark):
    # Made-up: name 1 has the rest 7 twice, as "aab" has "ab"; names 1, 2 and 3 share the rest 8.
    rows = [(1, 7, 0, 97), (1, 7, 1, 97), (1, 8, 2, 98), (2, 8, -1, 0), (3, 8, 0, 99), (3, 9, -1, 0)]
    shared = search.shared_rests(spark.createDataFrame(rows, "id bigint, rest bigint, place bigint, sign bigint"))
    assert shared._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert sorted(tuple(r) for r in shared.collect()) == rows[2:5]


@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_misspelt_names_match_plain_python(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = [(r.tconst, r.primaryTitle) for r in spark.read.parquet(f"{folder}/title_basics.parquet").collect()]
    assert {tuple(r) for r in jobs.misspelt_titles(spark, folder).collect()} == plain_pairs(rows)
