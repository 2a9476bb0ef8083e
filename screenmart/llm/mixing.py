"""Mixing sources to target weights by systematic sampling.

Sources share a total number of words by weight, none above a fixed multiple
of what it holds.  Within a source every document expects the same number of
copies; documents stand in order of size, their expected copies are summed up
to each one, a random offset is added, and a document is taken once for every
integer the sum passes.  That order spreads the copies evenly over long and
short documents, so a source's taken words miss its target by about one
document at most.

A null text has size 0 and a null source is a source of its own, the last one.
Sources without words take nothing.  Repeated rows count one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenmart.operators.relational import number_rows, skew_safe_join
from screenmart.workspace import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sources: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """``sources`` (source, source_size) with each one's target in words.

    Weights repeat over the sources in code-point order, null last.  Targets
    stop at ``most`` times the size; what lies above is shared again by weight
    among the others, in rounds that bring two sums to the driver.
    """
    ranked = number_rows(sources, [F.asc_nulls_last("source")], "_place")
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    held = cut_lineage(ranked.select(
        "source", "source_size", (most * F.col("source_size")).alias("_cap"),
        F.element_at(cycle, ((F.col("_place") - 1) % len(weights) + 1).cast("int")).alias("_weight"),
    ))
    total = share * (held.agg(F.sum("source_size")).first()[0] or 0)
    rate, full_before = 0.0, -1
    while True:
        full = F.col("_weight") * rate > F.col("_cap")
        capped, weight, n = held.agg(
            F.sum(F.when(full, F.col("_cap"))), F.sum(F.when(~full, F.col("_weight"))), F.count(F.when(full, 1)),
        ).first()
        if n == full_before or not weight:
            break
        rate, full_before = (total - (capped or 0)) / weight, n
    return held.select("source", "source_size", F.least("_cap", F.col("_weight") * rate).alias("target"))


def mix(
    docs: DataFrame, columns: list[str] | None = None, weights: tuple[float, ...] = (3, 1, 2),
    share: float = 1.5, most: float = 2.0, seed: int = 1,
) -> DataFrame:
    """Every row of ``docs`` (``doc_id``, ``text``, ``source``) with how often the mix takes it.

    Returns the struct ``row`` with the ``columns`` named (all by default), and
    size, source_size, target and copies.  The order inside a source is global and spread over
    all tasks by ranges of (source, size, hash), so a source of any size is
    never in one task.
    """
    sized = docs.select(F.struct(*(columns or docs.columns)).alias("row"), "source", word_count(F.col("text")).alias("size"))
    order = [F.asc_nulls_last("source"), F.desc("size"), F.xxhash64("row", F.lit(seed))]
    placed = number_rows(sized, order, "place")
    sources = placed.groupBy("source").agg(F.sum("size").alias("source_size"), F.min("place").alias("first"))
    sources = cut_lineage(sources)
    targets = source_targets(sources.select("source", "source_size"), list(weights), share, most)
    # A text key, so that the null source can be joined and a large source be dealt out over many tasks.
    name = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")).alias("name")
    plan = sources.select(name, "first", "source_size").join(targets.select(name, "target"), "name")
    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1 << 20)) / F.lit(float(1 << 20))
    each = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)

    def passed(documents: int) -> Column:
        return F.floor((F.col("place") - F.col("first") + documents) * each + offset)

    return skew_safe_join(placed.select("row", "size", "source", "place", name), plan, "name").select(
        "row", "size", "source_size", "target", (passed(1) - passed(0)).cast("int").alias("copies")
    )


def repeat(mixed: DataFrame) -> DataFrame:
    """The mix itself: every document as many times as it is taken, in its own columns."""
    taken = mixed.where(F.col("copies") > 0)
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
