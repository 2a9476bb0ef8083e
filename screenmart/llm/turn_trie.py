"""The prefix trie of conversations: which openings they share, how often, and what sharing them saves.

Every distinct sequence of first turns is a node; the conversations that start
with it are its members.  A model that has read a node's turns once can go on
from there for all members, so each further member saves those turns' text.

Turns become 64-bit ids, so texts never move.  Conversations are dealt out in
ranges of their id sequences, each range small enough for one task.  There the
sequences stand as rows of a padded matrix, sorted column by column.  Where a
row differs from the one before it in a column or any earlier one, a node
starts; all counts of all depths are sums over the rows between such marks.
Long conversations go on in further matrices of the same width, which hold only
the rows that reach them, so padding stays bounded.

A node whose members fall into several ranges lies on the border rows of each.
Given how many turns the rows on both sides of a border share, its parts add up.
Only these nodes are shuffled and put together.

A null conversation id is read as the largest 64-bit number.  A null role or
text is empty.  Conversations without turns belong to the root alone, and so do
those whose list of turns is null.  Repeated rows of a conversation's turns are
repeated turns.  Without any conversation there is no root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from screenmart.llm.hashing import mix, sequence_hashes
from screenmart.operators.relational import skew_safe_join
from screenmart.workspace import cut_lineage

# Turns of a range of conversations, about, and the columns of one matrix.
RANGE_TURNS = 500_000
WIDTH = 16
PAD = np.iinfo(np.int64).min
NO_ID = np.iinfo(np.int64).max
EMPTY = hashlib.sha256().hexdigest()

NODE = (
    "depth bigint, conv_id bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
    "saved_tokens bigint, ends_sha256 string"
)
# A node's key where its members lie in several ranges, its parent's key where that is such a node,
# and the ids of the conversations that end at the node, which are still to be hashed.
PART = f"{NODE}, node bigint, parent bigint, ends string, shard bigint"
PART_NAMES = [field.split()[0] for field in PART.split(", ")]
WHOLE = pa.schema([(name, pa.string() if name == "ends_sha256" else pa.int64()) for name in PART_NAMES[:-2]])


def conversation_turns(rows: DataFrame) -> DataFrame:
    """One row per conversation of ``rows`` (conv_id, turn, role, text): conv_id and its turns in order, null first."""
    turns = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    return turns.select("conv_id", F.transform("turns", lambda t: F.struct(
        F.coalesce(t.role, F.lit("")).alias("role"), F.coalesce(t.text, F.lit("")).alias("text")
    )).alias("turns"))


class Sequences:
    """Ids of the turns of many conversations, one after another, and where each conversation stands."""

    def __init__(self, ids: np.ndarray, start: np.ndarray, length: np.ndarray) -> None:
        self.ids, self.start, self.length = ids, start, length

    def matrix(self, rows: np.ndarray, band: int) -> tuple[np.ndarray, np.ndarray]:
        """Turns ``band * WIDTH`` and following of ``rows``, padded, and which cells hold a turn."""
        column = np.arange(band * WIDTH, (band + 1) * WIDTH)
        inside = column < self.length[rows][:, None]
        out = np.full(inside.shape, PAD)
        out[inside] = self.ids[(self.start[rows][:, None] + column)[inside]]
        return out, inside

    def sort(self, conv_ids: np.ndarray) -> np.ndarray:
        """Places of the conversations in order of their turns, then of their own ids."""
        order = np.argsort(conv_ids, kind="stable")
        # From the last matrix to the first; each sort keeps the order of the one before among equals.
        for band in range((int(self.length.max()) - 1) // WIDTH, -1, -1):
            reach = self.length[order] > band * WIDTH
            rows = order[reach]
            columns = self.matrix(rows, band)[0].T[::-1]
            order = np.concatenate([order[~reach], rows[np.lexsort(columns)]])
        return order

    def keys(self, row: int) -> np.ndarray:
        """A 64-bit key for every depth of one conversation."""
        turns = mix(self.ids[self.start[row] : self.start[row] + self.length[row]].view(np.uint64))
        depth = np.arange(1, len(turns) + 1)
        return sequence_hashes(turns, np.zeros_like(depth), depth).view(np.int64)


def joined(conv_ids: np.ndarray) -> str:
    return ",".join(map(str, conv_ids.tolist()))


def digest(conv_ids: np.ndarray) -> str:
    return hashlib.sha256(joined(conv_ids).encode()).hexdigest() if len(conv_ids) else EMPTY


def range_nodes(rows: pa.Table, shard: int, before: int, after: int) -> Iterator[pa.RecordBatch]:
    """The nodes of one range of conversations (conv_id, ids, chars), one batch per matrix.

    Each sequence begins with the root.  ``before`` and ``after`` are the turns,
    root included, that the first and the last row share with the rows next to
    them in other ranges; 0 where there is none.
    """
    conv_ids = rows.column("conv_id").to_numpy()
    lists = rows.column("ids").combine_chunks()
    length = lists.value_lengths().to_numpy().astype(np.int64)
    given = Sequences(lists.flatten().to_numpy(), np.cumsum(length) - length, length)
    order = given.sort(conv_ids)
    turns = Sequences(given.ids, given.start[order], length[order])
    conv_ids, start, length, n = conv_ids[order], turns.start, turns.length, len(order)
    # Characters of all turns before each one.
    chars = np.append(0, np.cumsum(rows.column("chars").combine_chunks().flatten().to_numpy(), dtype=np.int64))

    # Where nodes start, matrix by matrix, and the turns that each row shares with the one before it.
    marks, shared = [], np.zeros(n, np.int64)
    members, differs = np.arange(n), np.arange(n) == 0
    for band in range((int(length.max()) - 1) // WIDTH + 1):
        reach = length[members] > band * WIDTH
        # A conversation that has ended is not the one that goes on after it.
        differs = (differs | np.append(False, ~reach[:-1]))[reach]
        members = members[reach]
        matrix, inside = turns.matrix(members, band)
        change = np.zeros(matrix.shape, bool)
        change[1:] = matrix[1:] != matrix[:-1]
        change[:, 0] |= differs
        np.logical_or.accumulate(change, axis=1, out=change)
        shared[members] += np.count_nonzero(~change & inside, axis=1)
        marks.append((members, change, inside))
        differs = change[:, -1]
    shared[0] = before
    leaf = np.append(shared[1:], after) < length
    first_keys, last_keys = turns.keys(0), turns.keys(n - 1)

    # Smallest member, key and whether it is split, of the node above each row of the next matrix.
    above = np.zeros((3, n), np.int64)
    for band, (members, change, inside) in enumerate(marks):
        # All cells with a turn, one depth after another; a node is a run of them.
        cell = np.flatnonzero(inside.T)
        starts = change.T.ravel()[cell]
        at = np.flatnonzero(starts)
        row, depth = members[cell % len(members)], cell // len(members) + band * WIDTH
        first, last, deep = row[at], row[np.append(at[1:], len(row)) - 1], depth[at]

        def total(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(values.astype(np.int64), at)

        back, onward = (first == 0) & (deep < before), (last == n - 1) & (deep < after)
        key = np.where(back, first_keys[np.minimum(deep, length[0] - 1)], last_keys[np.minimum(deep, length[-1] - 1)])
        facts = np.stack([np.minimum.reduceat(conv_ids[row], at), key, back | onward])
        node = np.zeros(inside.size, np.int64)
        node[cell] = np.cumsum(starts) - 1
        # A node's parent holds its first member, one column to the left or at the end of the last matrix.
        left = cell[at] - len(members)
        parent = np.where(left < 0, above[:, cell[at] % len(members)], facts[:, node[np.maximum(left, 0)]])
        if band + 1 < len(marks):
            goes_on = length[members] > (band + 1) * WIDTH
            above = facts[:, node[-len(members) :][goes_on]]

        split = facts[2].astype(bool)
        ends = [conv_ids[a : a + size] for a, size in zip(first.tolist(), total(length[row] == depth + 1).tolist())]
        saved = chars[start[row] + shared[row]] - chars[start[row] + depth]
        yield pa.RecordBatch.from_arrays([
            pa.array(deep), pa.array(facts[0]), pa.array(parent[0], mask=(deep == 0) | (parent[2] == 1)),
            pa.array(np.diff(np.append(at, len(row)))),
            pa.array(total((length[row] > depth + 1) & (shared[row] <= depth + 1))),
            pa.array(total(leaf[row])), pa.array(total(np.maximum(saved, 0))),
            pa.array([None if part else digest(ids) for part, ids in zip(split, ends)], pa.string()),
            pa.array(key, mask=~split), pa.array(parent[1], mask=parent[2] == 0),
            pa.array([joined(ids) if part else None for part, ids in zip(split, ends)], pa.string()),
            pa.array(np.full(len(at), shard)),
        ], PART_NAMES)


def put_together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per node from its parts, which come in order of node and range."""

    def whole() -> pa.RecordBatch:
        row = node | {"ends_sha256": ends.hexdigest()}
        return pa.RecordBatch.from_pylist([{name: row[name] for name in WHOLE.names}], WHOLE)

    node, ends, some = None, hashlib.sha256(), False
    for batch in batches:
        for part in batch.to_pylist():
            if node is None or part["node"] != node["node"]:
                if node is not None:
                    yield whole()
                node, ends, some = part, hashlib.sha256(), False
            else:
                node["conv_id"] = min(node["conv_id"], part["conv_id"])
                for name in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
                    node[name] += part[name]
            if part["ends"]:
                ends.update(("," * some + part["ends"]).encode())
                some = True
    if node is not None:
        yield whole()


def shared_turns(a: F.Column, b: F.Column) -> F.Column:
    """How many first elements two arrays without nulls have in common; 0 if one is null."""
    differs = F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), F.lit(False))
    return F.coalesce(F.when(differs == 0, F.size(a)).otherwise(differs - 1), F.lit(0)).cast("bigint")


def prefix_trie(conversations: DataFrame, range_turns: int = RANGE_TURNS) -> DataFrame:
    """Every node of the trie of ``conversations`` (conv_id, turns: array of role and text).

    Returns conv_id (its smallest member), depth, parent_conv_id (the parent's
    conv_id, null for the root), n_convs (members), n_children, n_leaves
    (childless nodes below it, or itself), saved_tokens (characters that its
    subtree's members need not read again) and ends_sha256 (of the ids of the
    conversations that end here, rising, joined by commas).
    """
    turn_ids = F.transform("turns", lambda t: F.greatest(
        F.xxhash64(F.coalesce(t.role, F.lit("")), F.coalesce(t.text, F.lit(""))), F.lit(int(PAD) + 1)
    ))
    chars = F.transform("turns", lambda t: F.coalesce(F.length(t.text), F.lit(0)).cast("bigint"))
    root = F.array(F.lit(0).cast("bigint"))
    slim = cut_lineage(conversations.select(
        F.coalesce(F.col("conv_id").cast("bigint"), F.lit(int(NO_ID))).alias("conv_id"),
        F.concat(root, F.coalesce(turn_ids, F.array().cast("array<bigint>"))).alias("ids"),
        F.concat(root, F.coalesce(chars, F.array().cast("array<bigint>"))).alias("chars"),
    ))
    total = slim.agg(F.sum(F.size("ids"))).first()[0] or 0
    # Stored, so that a lost executor finds the same ranges again.
    ranges = cut_lineage(slim.repartitionByRange(total // range_turns + 1, "ids", "conv_id"))
    # One row per range: what its first and last row share with the ranges beside it.
    edges = ranges.groupBy(F.spark_partition_id().alias("shard")).agg(F.min("ids").alias("first"), F.max("ids").alias("last"))
    shards = Window.orderBy("shard")
    borders = {row.shard: (row.before, row.after) for row in edges.select(
        "shard", shared_turns(F.lag("last").over(shards), F.col("first")).alias("before"),
        shared_turns(F.col("last"), F.lead("first").over(shards)).alias("after"),
    ).collect()}

    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [batch for batch in batches if batch.num_rows]
        if rows:
            shard = TaskContext.get().partitionId()
            yield from range_nodes(pa.Table.from_batches(rows), shard, *borders[shard])

    parts = cut_lineage(ranges.mapInArrow(nodes, PART))
    split = parts.where(F.col("node").isNotNull())
    split = cut_lineage(
        split.repartition("node").sortWithinPartitions("node", "shard").mapInArrow(put_together, f"{NODE}, node bigint, parent bigint")
    )
    found = parts.where(F.col("node").isNull()).drop("ends", "shard").unionByName(split)
    parents = split.select(F.col("node").alias("parent"), F.col("conv_id").alias("_above"))
    return skew_safe_join(found, parents, "parent", "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "_above").alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256",
    )
