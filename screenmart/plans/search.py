"""Finding titles by name: a word index over all their names, and names that are probably misspelt."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from screenmart.functions.columns import MISSING
from screenmart.functions.text import normalised_name, words_of_name
from screenmart.operators.relational import skew_safe_join
from screenmart.workspace import cut_lineage

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BASE = 0x9E3779B97F4A7C15


def title_search_index(title_basics: DataFrame, title_akas: DataFrame) -> DataFrame:
    """(word, tconst, n_names, n_titles): every word of any name that a title is known by.

    ``n_names`` counts the title's names with the word, ``n_titles`` the titles
    with it.  The count of a word is joined back to its rows over several tasks,
    since one word can be in a large share of all names.
    """
    named = [title_basics.select("tconst", F.col(c).alias("name")) for c in ("primaryTitle", "originalTitle")]
    named.append(title_akas.select(F.col("titleId").alias("tconst"), F.col("title").alias("name")))
    names = named[0].unionByName(named[1]).unionByName(named[2])
    names = names.where(F.col("tconst").isNotNull() & (F.col("name") != MISSING)).distinct()
    words = names.select("tconst", F.explode(words_of_name("name")).alias("word"))
    # Read three times below, so the names are folded once.
    index = cut_lineage(words.groupBy("word", "tconst").agg(F.count(F.lit(1)).alias("n_names")))
    counts = index.groupBy("word").agg(F.count(F.lit(1)).alias("n_titles"))
    return skew_safe_join(index, counts, "word").select("word", "tconst", "n_names", "n_titles")


def rests_of(name: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of a name and of what is left without any one sign, the sign's place (-1: none) and code.

    The hashes come from running sums, so a name of any length costs one row per
    sign.  Digits always stay: names whose digits differ are not misspellings of
    each other, and share no rest this way.
    """
    signs = np.frombuffer(name.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    power = np.append(np.uint64(1), np.multiply.accumulate(np.full(len(signs), BASE, np.uint64)))
    value = (signs + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    value ^= value >> np.uint64(32)
    here = np.append(np.uint64(0), np.cumsum(value * power[:-1], dtype=np.uint64))
    # What follows a missing sign stands one place further left.
    left = np.append(np.uint64(0), np.cumsum(value[1:] * power[: len(signs) - 1], dtype=np.uint64))
    place = np.flatnonzero([unicodedata.category(sign) != "Nd" for sign in name])
    rest = (here[:-1] + left[-1] - left)[place]
    return np.append(here[-1], rest).view(np.int64), np.append(-1, place), np.append(0, signs[place]).astype(np.int64)


def deletions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, rest, place, sign) for each name (id, name); see :func:`rests_of`."""
    for batch in batches:
        found = [rests_of(name) for name in batch.column("name").to_pylist()]
        if found:
            ids = np.repeat(batch.column("id").to_numpy(), [len(rest) for rest, _, _ in found])
            columns = [ids, *(np.concatenate(parts) for parts in zip(*found))]
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], ["id", "rest", "place", "sign"])


def shared_rests(rests: DataFrame) -> DataFrame:
    """The rows of ``rests`` (id, rest, place, sign) whose rest another name has as well.

    Most rests belong to one name only and cannot lead to a pair.  The names
    that share a rest are distinct and have one sign more than it at most, so
    their number does not follow that of all names.
    """
    alike = Window.partitionBy("rest")
    ends = rests.withColumns({"lowest": F.min("id").over(alike), "highest": F.max("id").over(alike)})
    return ends.where("lowest < highest").drop("lowest", "highest")


def one_error_apart(rests: DataFrame) -> DataFrame:
    """(a, b): ids of names that differ by one error, from their ``rests`` (id, rest, place, sign); a < b.

    A name has as many rests as signs, far more than Spark expects of a column
    of names.  So both sides are always shuffled; sent whole to every task,
    they would have to fit into the driver's memory first.
    """
    whole, part = rests.where("place < 0").select("id", "rest"), rests.where("place >= 0")
    other = part.select(F.col("id").alias("other"), "rest", "place", "sign").hint("merge")
    added = part.join(whole.withColumnRenamed("id", "other").hint("merge"), "rest").select("id", "other")
    replaced = part.join(other, ["rest", "place"]).where("id < other").select("id", "other")
    swapped = part.withColumn("place", F.col("place") + 1).join(other, ["rest", "place", "sign"]).select("id", "other")
    return added.unionByName(replaced).unionByName(swapped).where("id != other").select(
        F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")
    ).distinct()


def misspelt_titles(title_basics: DataFrame) -> DataFrame:
    """Pairs of names that differ by one sign added, removed or replaced, or two neighbours swapped.

    Every pair is found by equality of what is left without one sign, joined so
    that each match is a pair: a name and another one without a sign; two names
    without a sign at the same place; or without the same sign at neighbouring
    places.  Nothing is compared that is not alike.
    """
    titled = title_basics.where(F.col("primaryTitle") != MISSING).select("tconst", "primaryTitle").distinct()
    named = titled.select("tconst", normalised_name("primaryTitle").alias("name")).where("name != ''")
    # Numbers, unlike hashes, take little room in the many rows of the rests.
    names = cut_lineage(named.groupBy("name").agg(F.countDistinct("tconst").alias("titles")).select(
        "name", "titles", F.monotonically_increasing_id().alias("id")
    ))
    rests = names.select("id", "name").mapInArrow(deletions, "id bigint, rest bigint, place bigint, sign bigint")
    # Joined three times, so rests that no other name shares are left out first.
    pairs = one_error_apart(cut_lineage(shared_rests(rests)))
    # A name can be one error away from very many others.
    for end in ("a", "b"):
        side = names.select(F.col("id").alias(end), F.struct("name", "titles").alias(f"name_{end}"))
        pairs = skew_safe_join(cut_lineage(pairs), side, end, shuffled=True)
    # Equal hashes of different rests would show here.
    near = pairs.where(F.levenshtein("name_a.name", "name_b.name", 2) >= 0)
    ordered = near.select(F.least("name_a", "name_b").alias("a"), F.greatest("name_a", "name_b").alias("b"))
    return ordered.select(
        F.col("a.name").alias("name_a"), F.col("b.name").alias("name_b"),
        F.col("a.titles").alias("titles_a"), F.col("b.titles").alias("titles_b"),
    )
