"""People over time, the characters they play, and the titles they link."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from screenmart.functions.columns import MISSING
from screenmart.operators.relational import skew_safe_join, top_k_per_group
from screenmart.workspace import cut_lineage

# People with more known-for titles than this are not paired title by title.
LONG_LIST = 100


def people_alive_per_year(name_basics: DataFrame, since: int, until: int) -> DataFrame:
    """People alive, born and dead in every year from ``since`` to ``until``.

    A person is born in the earliest and dies in the latest year of any snapshot.
    People without a birth year, or who die before it, are left out; those
    without a death year live on.  Births and deaths are counted per year first,
    so the running sum goes over years, not people.
    """
    people = name_basics.where(F.col("nconst").isNotNull()).groupBy("nconst").agg(
        F.min("birthYear").alias("born"), F.max("deathYear").alias("died")
    ).where(F.col("born").isNotNull() & F.coalesce(F.col("died") >= F.col("born"), F.lit(True)))
    events = people.select(F.explode(F.array(
        F.struct(F.col("born").alias("year"), F.lit(1).alias("born"), F.lit(0).alias("died")),
        F.struct(F.col("died").alias("year"), F.lit(0).alias("born"), F.lit(1).alias("died")),
    )).alias("event")).select("event.*").where(F.col("year") <= until)
    # What happened before the first year counts towards it, but not as its own births and deaths.
    counts = events.groupBy(F.greatest("year", F.lit(since - 1)).alias("year")).agg(
        F.sum("born").alias("n_born"), F.sum("died").alias("n_died")
    )
    years = people.sparkSession.range(since - 1, until + 1).select(F.col("id").cast("int").alias("year"))
    filled = years.join(counts, "year", "left").na.fill(0)
    so_far = Window.orderBy("year").rowsBetween(Window.unboundedPreceding, 0)
    alive = F.sum("n_born").over(so_far) - F.sum("n_died").over(so_far) + F.col("n_died")
    return filled.select("year", alive.alias("n_alive"), "n_born", "n_died").where(F.col("year") >= since)


def is_string_list(text: Column) -> Column:
    """True for a JSON array that holds strings only; false for any other text.

    Escapes become plain letters, then strings one mark each, so that what is
    left shows the array's shape; no expression here backtracks over long lists.
    """
    mark = "\x01"
    plain = F.regexp_replace(text, r'\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4})', "x")
    marked = F.regexp_replace(plain, r'"[^"\\\x00-\x1F]*+"', mark)
    shape = F.regexp_replace(marked, r"[ \t\r\n]++", "")
    listed = F.replace(shape, F.lit(f",{mark}"), F.lit("")) == f"[{mark}]"
    return ~text.contains(mark) & ((shape == "[]") | listed)


def listed_characters(title_principals: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Acting credits that list characters: those that can be read, and all others, whole."""
    acting = title_principals.where(F.col("category").startswith("act") & (F.col("characters") != MISSING))
    readable = is_string_list(F.col("characters"))
    return acting.where(readable), acting.where(~readable)


def character_portrayals(readable: DataFrame) -> DataFrame:
    """Per character name, exactly as written, the people who played it and the titles it appears in.

    Distinct people and titles are counted per (name, value) first, so a name
    that half of all credits carry is spread over many tasks.
    """
    names = readable.select(
        "nconst", "tconst", F.explode(F.from_json("characters", "array<string>")).alias("character")
    )
    return names.groupBy("character").agg(
        F.countDistinct("nconst").alias("n_actors"), F.countDistinct("tconst").alias("n_titles")
    )


def shared_people(links: DataFrame) -> DataFrame:
    """(tconst, related_tconst, n) for titles that people in ``links`` (nconst, tconst) share, both ways.

    For people with short lists only: every list becomes its pairs.
    """
    lists = links.groupBy("nconst").agg(F.collect_set("tconst").alias("titles"))
    pairs = lists.select(F.explode("titles").alias("tconst"), "titles").select(
        "tconst", F.explode("titles").alias("related_tconst")
    )
    return pairs.where("tconst != related_tconst").groupBy("tconst", "related_tconst").agg(F.count(F.lit(1)).alias("n"))


def related_by_long_lists(links: DataFrame, k: int) -> tuple[DataFrame, DataFrame]:
    """Candidates for titles on long lists, without pairing the titles of a list.

    Titles on the same long lists are alike: each shares as many of these people
    with any other title.  So they form a class, and only pairs of classes are
    compared.  A class passes on its first ``k`` + 1 titles by key, since the
    others cannot come before all of them.

    Returns (tconst, related_tconst), and each title's people (tconst, people).
    """
    people = cut_lineage(links.groupBy("tconst").agg(F.array_sort(F.collect_set("nconst")).alias("people")))
    classes = people.select("people").distinct()
    members = classes.select("people", F.explode("people").alias("nconst"))
    others = members.select(F.col("people").alias("_others"), "nconst")
    beside = members.join(others, "nconst").groupBy("people", "_others").agg(F.count(F.lit(1)).alias("n"))
    by_key = [F.asc("related_tconst")]
    first = top_k_per_group(people.select(F.col("people").alias("_others"), F.col("tconst").alias("related_tconst")), ["_others"], by_key, k + 1)
    best = top_k_per_group(
        beside.join(first.drop("rank"), "_others").drop("_others"), ["people"], [F.desc("n"), *by_key], k + 1
    )
    found = people.join(best.groupBy("people").agg(F.collect_list("related_tconst").alias("related")), "people")
    return found.select("tconst", F.explode("related").alias("related_tconst")).where("tconst != related_tconst"), people


def related_titles(known_for: DataFrame, k: int = 10, long_list: int = LONG_LIST) -> DataFrame:
    """Per title, the ``k`` titles that most of its people are known for as well, ties by key.

    ``known_for`` holds distinct (nconst, tconst) pairs.  People with at most
    ``long_list`` titles relate all of theirs to each other; for the rest see
    :func:`related_by_long_lists`.  The result is the same as from all pairs.
    """
    known_for = cut_lineage(known_for.select("nconst", "tconst"))
    sizes = known_for.groupBy("nconst").agg(F.count(F.lit(1)).alias("_n"))
    long_ids = sizes.where(F.col("_n") > long_list).select("nconst")
    related = shared_people(skew_safe_join(known_for, long_ids, "nconst", "left_anti"))
    long_links = cut_lineage(skew_safe_join(known_for, long_ids, "nconst", "left_semi"))
    if not long_links.isEmpty():
        more, people = related_by_long_lists(long_links, k)
        pairs = related.unionByName(more.withColumn("n", F.lit(0).cast("bigint")))
        pairs = pairs.groupBy("tconst", "related_tconst").agg(F.sum("n").alias("n"))
        pairs = skew_safe_join(pairs, people, "tconst", "left")
        others = people.select(F.col("tconst").alias("related_tconst"), F.col("people").alias("_people"))
        pairs = skew_safe_join(pairs, others, "related_tconst", "left")
        both = F.coalesce(F.size(F.array_intersect("people", "_people")), F.lit(0))
        related = pairs.select("tconst", "related_tconst", (F.col("n") + F.greatest(both, F.lit(0))).alias("n"))
    best = top_k_per_group(related, ["tconst"], [F.desc("n"), F.asc("related_tconst")], k)
    return best.select("tconst", "rank", "related_tconst", F.col("n").alias("n_people"))
