"""Small helpers for choosing rows and for working on sorted groups of them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Up to this many 64-bit ids are sent to every task; 32 MB at most.
SENT_IDS = 1_000_000


def free_name(frame: DataFrame, name: str) -> str:
    """``name``, with more underscores in front where ``frame`` has such a column."""
    taken = {column.lower() for column in frame.columns}
    while name in taken:
        name = f"_{name}"
    return name


def with_ids(frame: DataFrame, ids: DataFrame, column: str, how: str = "left_semi") -> DataFrame:
    """Rows of ``frame`` whose ``column`` is among ``ids`` (or not, by a left_anti join).

    A counted list of at most ``SENT_IDS`` ids goes to the rows, which then
    stay where they are; a longer one is joined by a shuffle.  Null is an id
    like any other.
    """
    few = ids.limit(SENT_IDS + 1).count() <= SENT_IDS
    name = free_name(frame, "_id")
    ids = ids.select(F.col(column).alias(name))
    return frame.join(F.broadcast(ids) if few else ids, frame[column].eqNullSafe(F.col(name)), how)


def sorted_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The rows of each value of ``key`` (an integer), from batches that are sorted by it."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy()
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), batch.num_rows]
        if rest and rest[-1].column(key)[0].as_py() != keys[0]:
            yield pa.Table.from_batches(rest)
            rest = []
        for a, b in zip(cuts[:-2], cuts[1:-1]):
            yield pa.Table.from_batches([*rest, batch.slice(a, b - a)])
            rest = []
        rest.append(batch.slice(cuts[-2]))
    if rest:
        yield pa.Table.from_batches(rest)
