"""Near-duplicate documents: an exact Jaccard join of shingle sets under several token orders.

A document's set holds its distinct sequences of five words.  Two sets as
similar as asked share a token among the first few of each, in whatever order
all tokens are sorted: the prefix filter.  The orders here put rare tokens
first and differ in how they break ties; a pair has to pass the filter under
every order before its sets are compared.

Rare tokens are told by counting, over all documents, the tokens in the lower
part of the hash range, which all orders put before the rest.  Most occur in one
document only and are gone after that shuffle.  What is left of the prefixes
decides which documents meet: they are gathered in tiles of bounded size, around
the document they share most of their prefix with, and compared there exactly.
A tile returns one tree edge per linked document, never its pairs, so a crowd
of near copies costs no more rows than its documents.  Equal sets are compared
once.

Upper-case A-Z count as lower case.  A text with fewer than five words is one
sequence of all its words; a null text, or one without words, has an empty set
and links with nothing.  Rows of the same id and text are copies of one another;
different texts are different documents, also where their id is the same or
null.  A null id stands after all others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from screenmart.llm.components import components
from screenmart.llm.hashing import mix, sequence_hashes, text_bytes, text_slices, word_bounds, word_hashes
from screenmart.llm.near_vectors import roots
from screenmart.llm.rows import free_name, sorted_groups, with_ids
from screenmart.operators.relational import skew_safe_join
from screenmart.workspace import cut_lineage

ORDERS = 3
TILE = 512
# The part of the hash range whose tokens are counted.
COUNTED = 0.5
NO_ID = (1 << 63) - 1


def shingle_sets(column: pa.Array, words: int = 5) -> list[np.ndarray]:
    """Each text's distinct shingles as sorted 64-bit hashes."""
    data, offsets = text_bytes(column)
    first, last, rows = word_bounds(data, offsets)
    hashes = word_hashes(data, first, last, fold_case=True)
    grams = sequence_hashes(hashes, np.arange(max(len(hashes) - words + 1, 0)), words)
    sets = []
    for a, b in zip(rows[:-1], rows[1:]):
        if b - a >= words:
            sets.append(np.unique(grams[a : b - words + 1]))
        else:
            sets.append(sequence_hashes(hashes[a:b], np.zeros(min(b - a, 1), np.int64), b - a))
    return sets


def digest(tokens: np.ndarray) -> int:
    """One signed 64-bit number for a set."""
    return int(mix(np.add.reduce(mix(tokens + np.uint64(len(tokens))), keepdims=True)).view(np.int64)[0])


def prefix_length(size: int, percent: int) -> int:
    """Tokens of a set of ``size`` among which a similar enough set must have one."""
    return size - -(-percent * size // 100) + 1


def describe(docs: DataFrame) -> DataFrame:
    """id, row, n_shingles and the set's digest (null for an empty set) of every document."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                sets = shingle_sets(part.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), part.column("row"), pa.array(map(len, sets), pa.int64()),
                     pa.array((digest(s) if len(s) else None for s in sets), pa.int64())],
                    ["id", "row", "n_shingles", "set"],
                )

    return docs.mapInArrow(read, "id bigint, row bigint, n_shingles bigint, set bigint")


def counted_tokens(docs: DataFrame, percent: int) -> DataFrame:
    """(token, set, spare) for the first tokens of each set in hash order.

    Those are the tokens in the counted range, and at least as many as a
    prefix has; ``spare`` is how many more there are.  A task emits equal sets
    once.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        limit = np.uint64(int(COUNTED * (1 << 32)) << 32)
        for batch in batches:
            for part in text_slices(batch, "text"):
                names, spare, tokens = [], [], []
                for one in shingle_sets(part.column("text")):
                    name = digest(one)
                    if not len(one) or name in seen:
                        continue
                    seen.add(name)
                    prefix = prefix_length(len(one), percent)
                    kept = max(prefix, int(np.searchsorted(one, limit)))
                    names.append(name)
                    spare.append(kept - prefix)
                    tokens.append(one[:kept].view(np.int64))
                size = [len(t) for t in tokens]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(tokens) if tokens else [], pa.int64()),
                     pa.array(np.repeat(np.array(names, np.int64), size)),
                     pa.array(np.repeat(np.array(spare, np.int32), size))], ["token", "set", "spare"],
                )

    return docs.select("text").mapInArrow(read, "token bigint, set bigint, spare int")


def prefixes(tokens: DataFrame) -> DataFrame:
    """set and, for each order, the array of its prefix tokens that other sets have too."""
    of_token = Window.partitionBy("token")
    shared = tokens.withColumns({"low": F.min("set").over(of_token), "high": F.max("set").over(of_token)})
    shared = shared.where("low != high").groupBy("token", "set").agg(F.first("spare").alias("spare"))
    counted = shared.withColumn("sets", F.count(F.lit(1)).over(of_token))
    held = counted.groupBy("set").agg(
        F.first("spare").alias("spare"), F.collect_list(F.struct("sets", "token")).alias("tokens")
    ).where(F.size("tokens") > F.col("spare"))

    def prefix(order: int) -> F.Column:
        ranked = F.array_sort(F.transform("tokens", lambda t: F.struct(
            t.sets.alias("sets"), F.xxhash64(t.token, F.lit(order)).alias("tie"), t.token.alias("token")
        )))
        return F.transform(F.slice(ranked, F.lit(1), F.size("tokens") - F.col("spare")), lambda t: t.token)

    return held.select("set", *[prefix(k).alias(f"order_{k}") for k in range(ORDERS)])


def tiles(prefixed: DataFrame, tile: int) -> DataFrame:
    """(set, low, high): which sets meet in which tile.

    A set's home is the smallest set among those of its prefix tokens that it
    shares most tokens with; a large home is dealt out over several blocks.
    Two blocks have a tile when a token is in prefixes of both.
    """
    of_token = Window.partitionBy("token")
    tokens = prefixed.select("set", F.explode("order_0").alias("token")).withColumns(
        {"home": F.min("set").over(of_token), "far": F.max("set").over(of_token)}
    ).where("home != far")
    tokens = cut_lineage(tokens.select("set", "token", "home"))
    votes = tokens.groupBy("set", "home").agg(F.count(F.lit(1)).alias("votes"))
    homes = votes.groupBy("set").agg(F.max_by("home", F.struct("votes", "home")).alias("home"))
    crowds = homes.groupBy("home").agg(F.ceil(F.count(F.lit(1)) * 2 / tile).alias("blocks"))
    placed = cut_lineage(skew_safe_join(homes, crowds, "home").select(
        "set", F.xxhash64("home", F.pmod(F.xxhash64("set"), F.col("blocks"))).alias("block")
    ))
    members = tokens.select("set", "token").join(placed, "set")
    blocks = members.select("token", F.col("block").alias("other")).distinct()
    return members.join(blocks, "token").select(
        "set", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")
    ).distinct()


def overlaps(lists: pa.ChunkedArray) -> np.ndarray:
    """How many tokens each two of the lists have in common."""
    lists = lists.combine_chunks()
    size, tokens = np.diff(lists.offsets.to_numpy()), lists.flatten().to_numpy(zero_copy_only=False)
    row, order = np.repeat(np.arange(len(lists)), size), np.argsort(tokens, kind="stable")
    tokens, row = tokens[order], row[order]
    new = np.append(True, tokens[1:] != tokens[:-1])[: len(tokens)]
    column = np.cumsum(new) - 1
    shared = np.bincount(column)[column] > 1 if len(column) else np.zeros(0, bool)
    row, column = row[shared], np.unique(column[shared], return_inverse=True)[1]
    common = np.zeros((len(lists), len(lists)), np.float32)
    width = max(64, (1 << 22) // max(len(lists), 1))
    for at in range(0, int(column.max(initial=-1)) + 1, width):
        some = (column >= at) & (column < at + width)
        held = np.zeros((len(lists), min(width, int(column.max()) + 1 - at)), np.float32)
        held[row[some], column[some] - at] = 1
        common += held @ held.T
    return common


def compare(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, "tile"):
            if len(group) < 2:
                continue
            passed = np.logical_and.reduce([overlaps(group[f"order_{k}"]) > 0 for k in range(ORDERS)])
            np.fill_diagonal(passed, False)
            some = np.flatnonzero(passed.any(axis=1))
            if not len(some):
                continue
            group, passed = group.take(some).combine_chunks(), passed[np.ix_(some, some)]
            common = overlaps(group["tokens"])
            size = np.diff(group["tokens"].combine_chunks().offsets.to_numpy())
            links = passed & (100 * common >= percent * (size[:, None] + size[None, :] - common))
            node = group["set"].to_numpy()
            linked = links.any(axis=1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(node[linked]), pa.array(node[roots(links)][linked])], ["node", "near"]
            )

    return run


def full_sets(docs: DataFrame) -> DataFrame:
    """(set, tokens) with whole sets, sorted."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                sets = shingle_sets(part.column("text"))
                bounds = np.cumsum([0, *map(len, sets)])
                tokens = pa.ListArray.from_arrays(
                    pa.array(bounds, pa.int32()), pa.array(np.concatenate(sets).view(np.int64))
                )
                yield pa.RecordBatch.from_arrays([pa.array(map(digest, sets), pa.int64()), tokens], ["set", "tokens"])

    return docs.select("text").mapInArrow(read, "set bigint, tokens array<bigint>")


def row_key() -> F.Column:
    """A row's identity: a hash of its id and text."""
    return F.xxhash64("doc_id", "text")


def linked_rows(docs: DataFrame, percent: int, tile: int) -> DataFrame:
    """id, row, n_shingles and ``first`` for every row of ``docs``.

    ``first`` is the (id, row) of the component's first row.  Sets are what is
    linked, so rows have only their texts in common, never their ids.
    """
    texts = docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NO_ID)).alias("id"), row_key().alias("row"), "text")
    described = cut_lineage(describe(texts))
    classes = described.where(F.col("set").isNotNull()).groupBy("set").agg(F.min(F.struct("id", "row")).alias("first"))
    prefixed = cut_lineage(prefixes(counted_tokens(docs, percent)))
    met = cut_lineage(tiles(prefixed, tile))
    candidates = classes.join(met.select("set").distinct(), "set", "left_semi").select("first.row")
    sets = full_sets(with_ids(texts, candidates, "row")).dropDuplicates(["set"])
    gathered = met.join(sets.join(prefixed, "set"), "set").withColumn("tile", F.xxhash64("low", "high"))
    gathered = gathered.drop("low", "high").repartition("tile").sortWithinPartitions("tile", "set")
    edges = cut_lineage(gathered.mapInArrow(compare(percent), "node bigint, near bigint"))
    linked = cut_lineage(components(edges).withColumnRenamed("node", "set").join(classes, "set"))
    least = linked.groupBy("component").agg(F.min("first").alias("least"))
    least = skew_safe_join(linked.select("set", "component"), least, "component").select("set", "least")
    groups = classes.join(least, "set", "left").select("set", F.coalesce("least", "first").alias("first"))
    return skew_safe_join(described, groups, "set", "left").select(
        "id", "row", "n_shingles", F.coalesce("first", F.struct("id", "row")).alias("first")
    )


def link_documents(docs: DataFrame, percent: int = 75, tile: int = TILE) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): doc_id, n_shingles, component_id.

    ``component_id`` is the smallest doc_id reachable by links.  A null id
    stands after all others.
    """
    return linked_rows(docs, percent, tile).select(
        F.nullif("id", F.lit(NO_ID)).alias("doc_id"), "n_shingles", F.nullif("first.id", F.lit(NO_ID)).alias("component_id")
    )


def keep_one(docs: DataFrame, percent: int = 75) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, that of the smallest id.

    Of rows with the same id and text, one stays.
    """
    linked = cut_lineage(linked_rows(docs, percent, TILE))
    row = free_name(docs, "_row")
    keyed = docs.withColumn(row, row_key())
    gone = linked.where(F.col("row") != F.col("first.row")).select(F.col("row").alias(row)).distinct()
    kept = with_ids(keyed, gone, row, "left_anti")
    again = linked.groupBy(F.col("row").alias(row)).agg(F.count(F.lit(1)).alias("rows")).where("rows > 1").select(row)
    if again.isEmpty():
        return kept.drop(row)
    single = with_ids(kept, again, row, "left_anti")
    return single.unionByName(with_ids(kept, again, row).dropDuplicates([row])).drop(row)
