"""Relational building blocks expressed with the DataFrame API.

Each operator returns a lazy DataFrame so that Catalyst can push filters and
column pruning through it into the scans.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from screenmart.workspace import cut_lineage

# Above this many rows a global "first n" is cut from a numbered sort rather than
# merged in one task, so the final task never holds n rows per input partition.
TOP_K_IN_ONE_TASK = 10_000


def project(df: DataFrame, mapping: Mapping[str, str | Column]) -> DataFrame:
    """Select, order and rename columns: ``{new_name: old_name_or_expression}``."""
    return df.select(
        *[(F.col(src) if isinstance(src, str) else src).alias(dst) for dst, src in mapping.items()]
    )


def keep_values(df: DataFrame, column: str, values: Iterable[str]) -> DataFrame:
    """Rows whose column equals one of the values exactly."""
    return df.where(F.col(column).isin(list(values)))


def keep_containing(df: DataFrame, column: str, text: str) -> DataFrame:
    """Rows whose column contains the text anywhere (case-sensitive); NULL fails."""
    return df.where(F.col(column).contains(text))


def keep_prefixed(df: DataFrame, column: str, text: str) -> DataFrame:
    """Rows whose column starts with the text (case-sensitive); NULL fails."""
    return df.where(F.col(column).startswith(text))


def ascending_all(columns: Sequence[str]) -> list[Column]:
    """A total tie-break over whole rows: every column ascending, NULLs last."""
    return [F.asc_nulls_last(c) for c in columns]


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column] | None = None) -> DataFrame:
    """One row per key, the first under ``order``.

    When no order is given every non-key column breaks ties, ascending with
    NULLs last, which makes the survivor deterministic.  NULL keys form one
    group.  Spark plans the ``row_number() = 1`` filter as a group limit that
    already trims each key to one row before the shuffle.
    """
    if order is None:
        order = ascending_all([c for c in df.columns if c not in keys])
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(window)).where(F.col("_rn") == 1).drop("_rn")


def explode_list(df: DataFrame, list_column: Column, out: str) -> DataFrame:
    """Inner lateral join of each row to its list elements; a NULL list gives no row."""
    return df.select("*", F.explode(list_column).alias(out))


def count_by(df: DataFrame, keys: Sequence[str], out: str) -> DataFrame:
    """Rows per key combination, as a 64-bit count."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out))


def sort_rows(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    return df.orderBy(*order)


def first_rows(df: DataFrame, n: int, order: Sequence[Column] | None = None) -> DataFrame:
    """Any ``n`` rows, or the first ``n`` under ``order``.

    Small ``n`` uses Spark's top-k (a bounded heap per partition, then one
    merge).  Large ``n`` numbers the sorted rows and keeps positions up to
    ``n``, so no single task has to merge ``n`` rows from every partition.
    """
    if order is None:
        return df.limit(n)
    if n <= TOP_K_IN_ONE_TASK:
        return df.orderBy(*order).limit(n)
    numbered = number_rows(df, order, "_position")
    return numbered.where(F.col("_position") <= n).drop("_position")


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows under a total ``order``, with their 1-based rank.

    The rank of the at most ``k`` surviving rows is taken in one task, which
    is bounded by ``k``; above the one-task threshold the global numbering
    supplies the rank instead.
    """
    if k <= TOP_K_IN_ONE_TASK:
        window = Window.orderBy(*order)
        return df.orderBy(*order).limit(k).withColumn(rank, F.row_number().over(window).cast("int"))
    numbered = number_rows(df, order, rank)
    return numbered.where(F.col(rank) <= k).withColumn(rank, F.col(rank).cast("int"))


def top_k_per_group(
    df: DataFrame, groups: Sequence[str], order: Sequence[Column], k: int, rank: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of every group under ``order``, with their rank.

    The ``row_number() <= k`` filter becomes a partial group limit before the
    shuffle, so a large group sends at most ``k`` rows per input partition.
    """
    window = Window.partitionBy(*groups).orderBy(*order)
    ranked = df.withColumn(rank, F.row_number().over(window))
    return ranked.where(F.col(rank) <= k).withColumn(rank, F.col(rank).cast("int"))


def number_rows(df: DataFrame, order: Sequence[Column], out: str = "position") -> DataFrame:
    """Every row with its 1-based place in a total ``order``, without a one-task window.

    The rows are range-partitioned and sorted, each keeps its partition and
    offset inside it, and the sorted result is checkpointed so both stay
    fixed.  Row counts per partition (one row per partition) give each
    partition's starting place, which is broadcast back; its size is bounded
    by the number of partitions, not by the data.
    """
    low_bits = (1 << 33) - 1
    sorted_rows = cut_lineage(
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_inside", F.monotonically_increasing_id().bitwiseAND(F.lit(low_bits)))
    )
    starts = (
        sorted_rows.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn(
            "_start",
            F.coalesce(
                F.sum("_n").over(
                    Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ),
        )
        .select("_part", "_start")
    )
    return (
        sorted_rows.join(F.broadcast(starts), "_part")
        .withColumn(out, (F.col("_start") + F.col("_inside") + 1).cast("bigint"))
        .drop("_part", "_inside", "_start")
    )


# A join key is hot when it holds more than this share of the large side's rows, which at most
# 10,000 keys can, and more than HOT_KEY_ROWS rows, which one task joins with ease.
HOT_KEY_SHARE = 1e-4
HOT_KEY_ROWS = 1_000


def hot_keys(large: DataFrame, key: str, hot_rows: int | None = None) -> list[tuple]:
    """The hot keys of ``large``, each with the number of join tasks its rows deserve.

    One counting pass with partial aggregation.  A key is hot above the larger
    of ``hot_rows`` (default ``HOT_KEY_ROWS``) and ``HOT_KEY_SHARE`` of all
    rows, and gets one task for every so many of its rows.  Their number is
    bounded by the share, whatever the size of ``large``.  Null is a key like
    any other, since a left join keeps its rows.
    """
    hot_rows = HOT_KEY_ROWS if hot_rows is None else hot_rows
    total = large.count()
    limit = max(hot_rows, total * HOT_KEY_SHARE)
    if total <= limit:
        return []
    counts = large.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    hot = counts.where(F.col("_rows") > limit).select(key, F.ceil(F.col("_rows") / limit))
    return [tuple(row) for row in hot.collect()]


def _with_salts(df: DataFrame, key: str, hot: list[tuple]) -> tuple[DataFrame, Column]:
    """``df`` with the number of salts of its hot keys, and that number for any row."""
    kind = df.schema[key].dataType.simpleString()
    salts = F.broadcast(df.sparkSession.createDataFrame(hot, f"_hot {kind}, _salts bigint"))
    return df.join(salts, F.col(key).eqNullSafe(F.col("_hot")), "left"), F.coalesce(F.col("_salts"), F.lit(1))


def with_salt(large: DataFrame, key: str, hot: list[tuple]) -> DataFrame:
    """``large`` with a ``_salt`` that deals out the rows of each ``hot`` key."""
    joined, n = _with_salts(large, key, hot)
    return joined.select(*[F.col(c) for c in large.columns], F.pmod(F.xxhash64(*large.columns), n).alias("_salt"))


def copy_per_salt(small: DataFrame, key: str, hot: list[tuple]) -> DataFrame:
    """``small`` with a row for each ``_salt`` that :func:`with_salt` gives to its key."""
    joined, n = _with_salts(small, key, hot)
    return joined.select(*[F.col(c) for c in small.columns], F.explode(F.sequence(F.lit(0), n - 1)).alias("_salt"))


def salted_join(
    large: DataFrame, small: DataFrame, key: str, hot: list[tuple], how: str = "inner", shuffled: bool = False
) -> DataFrame:
    """Equi-join on ``key`` with each ``hot`` key's rows spread over its number of join tasks.

    ``small`` holds at most one row per key.  A hot key's rows in ``large`` get
    a salt from a hash of their columns, so a repeated task deals them out the
    same way; the key's row in ``small`` is copied once per salt; all other
    keys keep salt 0.  ``how`` is the join type seen from ``large`` (inner,
    left, left_semi, left_anti).  With no hot keys this is the plain equi-join.
    ``shuffled`` is for a ``small`` that is larger than Spark expects: it is
    never sent whole to every task.
    """
    if not hot:
        return large.join(small.hint("merge") if shuffled else small, key, how)
    salted_large, salted_small = with_salt(large, key, hot), copy_per_salt(small, key, hot)
    return salted_large.join(salted_small.hint("merge") if shuffled else salted_small, [key, "_salt"], how).drop("_salt")


def skew_safe_join(
    large: DataFrame, small: DataFrame, key: str, how: str = "inner", hot_rows: int | None = None,
    shuffled: bool = False,
) -> DataFrame:
    """Join ``large`` to ``small`` (at most one row per key) without a hot key's rows in one task.

    Finds the hot keys of ``large`` (:func:`hot_keys`) and salts them
    (:func:`salted_join`), so one key holding a large share of the rows is
    joined by many tasks.  Spark's adaptive skew-join splitting cannot do this
    when ``small`` comes out of a dedup or aggregation that is already
    partitioned by the key, which is the usual shape here.
    """
    return salted_join(large, small, key, hot_keys(large, key, hot_rows), how, shuffled)
