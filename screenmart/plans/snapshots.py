"""What the catalogue said when: newest versions, histories and trends over full dumps.

Dated dumps carry the date of each row's dump in ``snapshot_date``; a dump is
one such date, and the one before it is the next earlier date of the table, not
the day before.

Raw tables without dates can still be ordered by the lake: every landing is one
Spark write, whose part files share the write's id in their names, so the
earliest modification time among a write's files orders the snapshots.  Rows
landed by the same write tie.  This holds for landed files; those of the
published folder carry the time of their promotion, so read the raw folder for
the newest version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from screenmart.operators.relational import ascending_all, keep_first, skew_safe_join, top_k_per_group
from screenmart.plans import staging
from screenmart.plans.facts import FACT_COLUMNS

# Part files written by Spark are named part-<task>-<write id>...; the id is shared by one write.
WRITE_ID = r"^part-[0-9]+-([0-9a-fA-F-]{36})"


def with_load_time(df: DataFrame, out: str = "loaded_at") -> DataFrame:
    """The rows of a file-based table with the load time of the landing each came from.

    A landing's load time is the earliest modification time of its files.
    Files not named by a Spark write count as landings of their own.  The
    rows of a large landing are spread over several join tasks.
    """
    file_name = F.col("_metadata.file_name")
    tagged = df.select(
        "*",
        F.coalesce(F.nullif(F.regexp_extract(file_name, WRITE_ID, 1), F.lit("")), file_name).alias("_write"),
        F.col("_metadata.file_modification_time").alias("_file_time"),
    )
    landings = tagged.groupBy("_write").agg(F.min("_file_time").alias(out))
    return skew_safe_join(tagged, landings, "_write").drop(
        "_write", "_file_time"
    )


def latest_versions(df: DataFrame, keys: list[str], load_time: str = "loaded_at") -> DataFrame:
    """One row per key: its most recently loaded version.

    Versions loaded together tie on the load time; among those the first
    under the ascending, NULLs-last order of the other columns survives, as
    in the staging models.  NULL keys form one group.
    """
    others = [c for c in df.columns if c not in keys and c != load_time]
    order = [F.desc_nulls_last(load_time)] + ascending_all(others)
    return keep_first(df, keys, order).drop(load_time)


def latest_landed_titles(title_basics_files: DataFrame) -> DataFrame:
    """Each title's newest version in undated landings of the title dump, all raw columns unchanged."""
    return latest_versions(with_load_time(title_basics_files), ["tconst"])


def latest_snapshot_titles(title_snapshots: DataFrame) -> DataFrame:
    """Each title's newest version in dated dumps, all raw columns unchanged."""
    return latest_versions(title_snapshots, ["tconst"], "snapshot_date")


def dumps(snapshots: DataFrame) -> DataFrame:
    """(snapshot_date, dump, next_date): every dump with its place from 1 and the date of the next one.

    One row per date, so it is as long as the catalogue has been dumped in days,
    however large the dumps are; joins broadcast it for that reason.
    """
    order = Window.orderBy("snapshot_date")
    return snapshots.select("snapshot_date").distinct().select(
        "snapshot_date", F.row_number().over(order).alias("dump"), F.lead("snapshot_date").over(order).alias("next_date")
    )


def title_history(title_snapshots: DataFrame) -> DataFrame:
    """Each title's periods: which values it held from which dump up to which.

    A period is a longest run of successive dumps with the same values.  It ends
    when a value changes or a dump lacks the title, and values that return start
    a new one.  ``valid_to`` is the date of the first dump after the run, NULL
    while the period lasts.
    """
    values = [c for c in title_snapshots.columns if c not in ("tconst", "snapshot_date")]
    versions = keep_first(title_snapshots.where(F.col("tconst").isNotNull()), ["tconst", "snapshot_date"])
    placed = versions.join(F.broadcast(dumps(title_snapshots)), "snapshot_date").select(
        "tconst", "snapshot_date", "dump", "next_date", F.struct(*values).alias("version")
    )
    over_time = Window.partitionBy("tconst").orderBy("dump")
    goes_on = (F.lag("dump").over(over_time) == F.col("dump") - 1) & F.lag("version").over(over_time).eqNullSafe(F.col("version"))
    begun = placed.withColumn("begins", (~F.coalesce(goes_on, F.lit(False))).cast("int"))
    periods = begun.withColumn("period", F.sum("begins").over(over_time)).groupBy("tconst", "period").agg(
        F.min("snapshot_date").alias("valid_from"), F.max_by("next_date", "dump").alias("valid_to"),
        F.min_by("version", "dump").alias("version"),
    )
    return periods.select("tconst", "valid_from", "valid_to", "version.*")


def trending_titles(rating_snapshots: DataFrame, title_snapshots: DataFrame, k: int = 10) -> DataFrame:
    """Per dump, the ``k`` titles that gained the most votes since the dump just before it.

    A title that either of the two dumps lacks, or lists without votes, has no gain.
    """
    counted = rating_snapshots.where(F.col("tconst").isNotNull() & F.col("numVotes").isNotNull())
    votes = counted.groupBy("tconst", "snapshot_date").agg(F.max("numVotes").cast("bigint").alias("number_of_votes"))
    placed = votes.join(F.broadcast(dumps(rating_snapshots)), "snapshot_date")
    over_time = Window.partitionBy("tconst").orderBy("dump")
    gained = F.when(
        F.lag("dump").over(over_time) == F.col("dump") - 1, F.col("number_of_votes") - F.lag("number_of_votes").over(over_time)
    )
    gains = placed.select("snapshot_date", "tconst", gained.alias("votes_gained"), "number_of_votes").where("votes_gained > 0")
    best = top_k_per_group(gains, ["snapshot_date"], [F.desc("votes_gained"), F.asc("tconst")], k)
    # At most k titles per dump need their names.
    named = title_snapshots.join(F.broadcast(best.select("tconst").distinct()), "tconst", "left_semi")
    names = latest_snapshot_titles(named).select("tconst", F.col("primaryTitle").alias("primary_title"))
    return best.join(names, "tconst", "left").select(
        "snapshot_date", "rank", "tconst", "primary_title", "votes_gained", "number_of_votes"
    )


def fact_change_feed(title_snapshots: DataFrame, rating_snapshots: DataFrame) -> DataFrame:
    """What to insert, update or delete, dump by dump, to follow the released movies and series.

    A title is in a dump's facts when that dump holds both the title and a
    rating of it.  The changes of a dump turn the facts of the dump just before
    it into its own; a deletion has no values.
    """
    date = ["snapshot_date"]
    titles = staging.titles(title_snapshots.where("tconst is not null"), within=date)
    ratings = staging.ratings(rating_snapshots.where("tconst is not null"), within=date)
    days = dumps(title_snapshots.select(*date).unionByName(rating_snapshots.select(*date)))
    values = [c for c in FACT_COLUMNS if c != "tconst"]
    placed = titles.join(ratings, ["tconst", *date]).join(F.broadcast(days), "snapshot_date").select(
        "tconst", "snapshot_date", "dump", "next_date", F.struct(*values).alias("version")
    )
    over_time = Window.partitionBy("tconst").orderBy("dump")
    there = placed.withColumns({
        "before": F.lag("version").over(over_time),
        "came": ~F.lag("dump").over(over_time).eqNullSafe(F.col("dump") - 1),
        "goes": ~F.lead("dump").over(over_time).eqNullSafe(F.col("dump") + 1) & F.col("next_date").isNotNull(),
    })
    changed = ~F.col("version").eqNullSafe(F.col("before"))
    kept = there.select(
        "snapshot_date", "tconst", F.when(F.col("came"), "insert").when(changed, "update").alias("change"), "version"
    ).where("change is not null")
    gone = there.where("goes").select(
        F.col("next_date").alias("snapshot_date"), "tconst", F.lit("delete").alias("change"),
        F.lit(None).cast(there.schema["version"].dataType).alias("version"),
    )
    return kept.unionByName(gone).select("snapshot_date", "tconst", "change", "version.*")
