"""Data-quality reports: NULL checks, repeat profiles, table profiles, broken references."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenmart.functions.columns import MISSING, list_elements
from screenmart.operators.relational import hot_keys, salted_join

log = logging.getLogger(__name__)


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def check_not_null(checks: dict[str, tuple[DataFrame, list[str]]], n_rows: bool = False) -> DataFrame:
    """NULL counts per checked column: ``{relation: (df, [columns])}``.

    One aggregation pass per relation; a column with failures has status
    'warn', otherwise 'pass'.  The check reports, it never raises.  With
    ``n_rows`` the same pass also counts the relation's rows, in a column of
    that name.
    """
    extra = ["n_rows"] if n_rows else []
    frames = []
    for relation, (df, columns) in checks.items():
        counts = df.agg(
            *[F.count_if(F.col(c).isNull()).alias(c) for c in columns],
            *[F.count(F.lit(1)).alias(c) for c in extra],
        )
        frames.append(
            counts.select(
                *extra,
                F.inline(
                    F.array(
                        *[
                            F.struct(
                                F.lit(f"{relation}.{c}").alias("column_name"),
                                F.col(c).cast("bigint").alias("failures"),
                            )
                            for c in columns
                        ]
                    )
                ),
            )
        )
    checked = _union_all(frames)
    return checked.withColumn(
        "status", F.when(F.col("failures") > 0, F.lit("warn")).otherwise(F.lit("pass"))
    )


def staged_null_checks(staged_actors: DataFrame, staged_titles: DataFrame, n_rows: bool = False) -> DataFrame:
    """The mart's NULL checks: person key and name of the actors, key of the titles."""
    return check_not_null(
        {
            "stg_actors": (staged_actors, ["nconst", "act_name"]),
            "stg_titles": (staged_titles, ["tconst"]),
        },
        n_rows,
    )


def report_warnings(results: DataFrame) -> list[tuple[str, int]]:
    """Log every failing check as a warning and return them; never raises.

    The result of a check is a handful of rows (one per checked column).
    """
    failing = [(r.column_name, r.failures) for r in results.where("status = 'warn'").collect()]
    for column, failures in failing:
        log.warning("not-null check %s: %d NULL values", column, failures)
    return failing


# Key columns of each raw table, used by the repeat profile.
TABLE_KEYS = {
    "name_basics": ["nconst"],
    "title_akas": ["titleId", "ordering"],
    "title_basics": ["tconst"],
    "title_crew": ["tconst"],
    "title_episode": ["tconst"],
    "title_principals": ["tconst", "ordering"],
    "title_ratings": ["tconst"],
}


def repeat_profile(table: str, df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows, distinct rows, distinct keys, keys with conflicting versions, NULL-key rows.

    Two aggregation levels: whole rows (versions, with their repeat counts),
    then keys (versions per key); a last global aggregation sums them up.
    NULL equals NULL and NaN equals NaN, as in Spark's grouping.
    """
    key_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    versions = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = versions.groupBy(*keys).agg(
        F.sum("_n").alias("_rows"),
        F.count(F.lit(1)).alias("_versions"),
        F.first(key_null).alias("_null_key"),
    )
    return per_key.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce(F.sum("_versions"), F.lit(0)).cast("bigint").alias("n_distinct_rows"),
        F.count_if(~F.col("_null_key")).alias("n_keys"),
        F.count_if(~F.col("_null_key") & (F.col("_versions") >= 2)).alias("n_conflicting_keys"),
        F.coalesce(F.sum(F.when(F.col("_null_key"), F.col("_rows"))), F.lit(0)).cast("bigint").alias(
            "n_null_keys"
        ),
    ).select(
        F.lit(table).alias("table_name"), "n_rows", "n_distinct_rows", "n_keys",
        "n_conflicting_keys", "n_null_keys",
    )


def snapshot_repeat_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """:func:`repeat_profile` of every raw table, one row each."""
    return _union_all([repeat_profile(t, df, TABLE_KEYS[t]) for t, df in tables.items()])


def table_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (table, column): position, simple type name, row and column counts."""
    frames = []
    for table, df in tables.items():
        fields = df.schema.fields
        described = F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(f.name).alias("column_name"),
                        F.lit(i).cast("int").alias("position"),
                        F.lit(f.dataType.simpleString()).alias("data_type"),
                    )
                    for i, f in enumerate(fields, start=1)
                ]
            )
        )
        frames.append(
            df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(table).alias("table_name"), described, "row_count",
                F.lit(len(fields)).cast("int").alias("column_count"),
            )
        )
    return _union_all(frames).select(
        "table_name", "column_name", "position", "data_type", "row_count", "column_count"
    )


def _known(df: DataFrame, column: str, kind: str) -> DataFrame:
    return df.where(F.col(column).isNotNull()).select(
        F.lit(kind).alias("kind"), F.col(column).alias("value")
    ).distinct()


# Referring columns: (reference name, table, column, kind of key, comma-joined list?)
REFERENCES = (
    ("title_ratings.tconst", "title_ratings", "tconst", "title", False),
    ("title_principals.tconst", "title_principals", "tconst", "title", False),
    ("title_principals.nconst", "title_principals", "nconst", "person", False),
    ("title_akas.titleId", "title_akas", "titleId", "title", False),
    ("title_episode.tconst", "title_episode", "tconst", "title", False),
    ("title_episode.parentTconst", "title_episode", "parentTconst", "title", False),
    ("title_crew.tconst", "title_crew", "tconst", "title", False),
    ("title_crew.directors", "title_crew", "directors", "person", True),
    ("title_crew.writers", "title_crew", "writers", "person", True),
)


def reference_values(tables: dict[str, DataFrame]) -> DataFrame:
    """Every reference as (reference, kind, value, n): values pre-counted per reference.

    Counting distinct values before the lookup join collapses hot keys (a
    title credited on a large share of rows) into one row each.
    """
    frames = []
    for reference, table, column, kind, is_list in REFERENCES:
        df = tables[table]
        if is_list:
            values = df.select(F.explode(list_elements(column)).alias("value"))
        else:
            values = df.select(F.col(column).alias("value")).where(
                F.col("value").isNotNull() & (F.col("value") != MISSING) & (F.col("value") != "")
            )
        frames.append(values.select(F.lit(reference).alias("reference"), F.lit(kind).alias("kind"), "value"))
    return _union_all(frames).groupBy("reference", "kind", "value").agg(F.count(F.lit(1)).alias("n"))


def orphan_values(tables: dict[str, DataFrame]) -> DataFrame:
    """Each distinct referenced value with whether the title or person dump knows it."""
    known = _known(tables["title_basics"], "tconst", "title").unionByName(
        _known(tables["name_basics"], "nconst", "person")
    ).withColumn("found", F.lit(True))
    return reference_values(tables).join(known, ["kind", "value"], "left").select(
        "reference", "value", "n", F.col("found").isNotNull().alias("found")
    )


def orphan_references(looked_up: DataFrame) -> DataFrame:
    """References, orphans and distinct orphan values of every referring column, zeros where it has none."""
    names = looked_up.sparkSession.createDataFrame([(r[0],) for r in REFERENCES], "reference string")
    counts = looked_up.groupBy("reference").agg(
        F.sum("n").cast("bigint").alias("n_refs"),
        F.coalesce(F.sum(F.when(~F.col("found"), F.col("n"))), F.lit(0)).cast("bigint").alias("n_orphans"),
        F.count_if(~F.col("found")).alias("n_orphan_keys"),
    )
    return names.join(counts, "reference", "left").fillna(0)


def known_for_resolved(name_basics: DataFrame, title_basics: DataFrame) -> DataFrame:
    """Distinct (person, known-for title) pairs, flagged when the title dump lacks the title."""
    references = name_basics.where(F.col("nconst").isNotNull()).select(
        "nconst", F.explode(list_elements("knownForTitles")).alias("tconst")
    )
    pairs = references.distinct()
    titles = _known(title_basics, "tconst", "title").select(
        F.col("value").alias("tconst"), F.lit(True).alias("exists")
    )
    return salted_join(pairs, titles, "tconst", hot_keys(references, "tconst"), "left").select(
        "nconst", "tconst", F.coalesce("exists", F.lit(False)).alias("title_exists")
    )


def episodes_without_series(title_episode: DataFrame, title_basics: DataFrame, series_types) -> DataFrame:
    """Episode links whose parent is missing from the title dump or is not a series."""
    pairs = title_episode.where(
        F.col("tconst").isNotNull() & F.col("parentTconst").isNotNull()
    ).select("tconst", "parentTconst").distinct()
    parents = title_basics.where(F.col("tconst").isNotNull()).groupBy(
        F.col("tconst").alias("parentTconst")
    ).agg(
        F.max(F.coalesce(F.col("titleType").isin(list(series_types)), F.lit(False))).alias("is_series")
    )
    joined = salted_join(pairs, parents, "parentTconst", hot_keys(title_episode, "parentTconst"), "left")
    return joined.where(~F.coalesce(F.col("is_series"), F.lit(False))).select(
        "tconst", "parentTconst",
        F.when(F.col("is_series").isNull(), F.lit("missing")).otherwise(F.lit("not_series")).alias("reason"),
    )


def column_drift(table: str, df: DataFrame, keys: list[str]) -> DataFrame:
    """Per non-key column: keys whose snapshot rows disagree on that column.

    One aggregation per key over whole rows: a column changes for a key when
    the smallest and largest hashes of its values differ; hashes, unlike texts,
    are aggregated without sorting.  NULL is a value and NaN equals NaN.
    """
    columns = [c for c in df.columns if c not in keys]
    key_set = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    per_key = df.where(key_set).groupBy(*keys).agg(
        *[
            (F.min(F.xxhash64(c)) != F.max(F.xxhash64(c))).alias(c)
            for c in columns
        ]
    )
    totals = per_key.agg(
        F.count(F.lit(1)).alias("n_keys"),
        *[F.count_if(F.col(c)).alias(c) for c in columns],
    )
    return totals.select(
        F.lit(table).alias("table_name"),
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col("n_keys").alias("n_keys"),
                        F.col(c).alias("n_changed_keys"),
                    )
                    for c in columns
                ]
            )
        ),
    )


def snapshot_column_drift(tables: dict[str, DataFrame]) -> DataFrame:
    """:func:`column_drift` of every raw table."""
    return _union_all([column_drift(t, df, TABLE_KEYS[t]) for t, df in tables.items()])
