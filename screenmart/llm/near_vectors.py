"""Near-duplicate vectors: sign hashes in several tables, exact cosines, connected components.

The signs of a vector's products with random directions are a hash that close
vectors are likely to share.  Vectors with equal hashes in one table at least
are compared exactly; table count and hash length follow from the row count
and the chance allowed to miss a link.  Only vectors with equal labels are
compared, and equal vectors are compared once, as one with a multiplicity.

A bucket is compared in square tiles of bounded size, so a bucket of any size
spreads over many tasks; small buckets are compared many in one call.  A tile
returns a link count and one tree edge per vector, never its pairs.  Vectors
that are null, zero or hold null or non-finite components, or without a label,
link with nothing and are kept.  Vectors of unequal length are never linked.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenmart.llm.components import components
from screenmart.llm.vectors import matrix, usable
from screenmart.operators.relational import skew_safe_join
from screenmart.workspace import cut_lineage

TILE = 1024


def hash_shape(rows: int, threshold: float, missed: float) -> tuple[int, int]:
    """Bits and tables that leave small buckets and miss a link at the threshold with chance ``missed``."""
    bits = min(31, max(6, math.ceil(math.log2(rows / 32 + 1))))
    agree = (1 - math.acos(min(1.0, threshold)) / math.pi) ** bits
    return bits, max(1, math.ceil(math.log(missed) / math.log(1 - agree + 1e-300)))


def sign_hashes(vectors: DataFrame, bits: int, tables: int, seed: int) -> DataFrame:
    """``vectors`` (node, vector) with the array ``hashes``, one integer per table."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = 1 << np.arange(bits)
        for batch in batches:
            x = matrix(batch.column("vector"))
            if not len(x):
                continue
            planes = np.random.default_rng(seed).standard_normal((x.shape[1], tables * bits))
            hashes = ((x @ planes > 0).reshape(len(x), tables, bits) @ weights).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("node"), pa.array(list(hashes), pa.list_(pa.int32()))], ["node", "hashes"]
            )

    return vectors.select("node", "vector").mapInArrow(sign, "node bigint, hashes array<int>")


def roots(links: np.ndarray) -> np.ndarray:
    """The first row reachable from each row of a symmetric link matrix."""
    label, before = np.arange(len(links)), None
    while before is None or (label != before).any():
        before = label
        near = np.where(links, label, len(links)).min(axis=1, initial=len(links))
        label = np.minimum(label, near)
        label = label[label]
    return label


def compare_tiles(threshold: float):
    """Links among the vectors of each tile, those of a pair counted in the first table that joins it."""

    def compare(tiles: pa.Table) -> pa.Table:
        # Labels of any type as numbers.
        kind = tiles["label"].combine_chunks().dictionary_encode().indices
        key = ["kind", "table", "hash", "low", "high"]
        tiles = tiles.append_column("kind", kind).combine_chunks().sort_by([(c, "ascending") for c in (*key, "node")])
        node, copies, table, block, low, high = (
            tiles[c].to_numpy() for c in ("node", "copies", "table", "block", "low", "high")
        )
        x = matrix(tiles["vector"].combine_chunks())
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        hashes = matrix(tiles["hashes"].combine_chunks())
        keys = np.stack([tiles[c].to_numpy() for c in key])
        ends = np.append(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1, len(node))
        found = []
        for begin, end in zip(np.append(0, ends[:-1]), ends):
            tile = slice(begin, end)
            links = x[tile] @ x[tile].T >= threshold
            np.fill_diagonal(links, False)
            if low[begin] != high[begin]:
                links &= block[tile, None] != block[None, tile]
            a, b = np.nonzero(links)
            if table[begin] and len(a):
                seen = hashes[tile, : table[begin]]
                earlier = np.concatenate([
                    (seen[a[i : i + 65536]] == seen[b[i : i + 65536]]).any(axis=1) for i in range(0, len(a), 65536)
                ])
                a, b = a[~earlier], b[~earlier]
            if len(a):
                count = np.bincount(a, weights=copies[tile][b], minlength=end - begin).astype(np.int64)
                some = np.flatnonzero(count)
                found.append((node[tile][some], node[tile][roots(links)[some]], count[some]))
        columns = zip(*found) if found else [[np.zeros(0, np.int64)]] * 3
        return pa.table(dict(zip(("node", "near", "links"), map(np.concatenate, columns))))

    return compare


def identity(label: str, vector: str) -> Column:
    """A 96-bit key of a label and a vector, with negative zeros as zeros."""
    plain = F.transform(vector, lambda x: x + F.lit(0.0))
    return F.concat_ws(":", F.xxhash64(label, plain), F.hash(label, plain))


def link_vectors(
    vectors: DataFrame, threshold: float = 0.98, missed: float = 1e-6, seed: int = 7, tile: int = TILE
) -> DataFrame:
    """One row per row of ``vectors`` (vec_id, embedding, label): vec_id, n_links, component_id."""
    sound = vectors.where(usable(F.col("embedding")) & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
    distinct = cut_lineage(sound.groupBy("label", "embedding").agg(
        F.min("vec_id").cast("bigint").alias("node"), F.count(F.lit(1)).alias("copies")
    ).withColumn("size", F.size("embedding")).withColumnRenamed("embedding", "vector"))
    rows = distinct.count()
    bits, tables = hash_shape(rows, threshold, missed)
    signed = cut_lineage(sign_hashes(distinct, bits, tables, seed))
    placed = signed.join(distinct.select("node", "label", "size"), "node").select(
        "node", "label", "size", F.posexplode("hashes").alias("table", "hash")
    )
    bucket = ["label", "size", "table", "hash"]
    placed = placed.withColumn("bucket", F.xxhash64(*bucket))
    crowds = placed.groupBy("bucket").agg(F.count(F.lit(1)).alias("crowd")).where("crowd > 1")
    blocks = F.ceil(F.col("crowd") * 2 / tile)
    # Most buckets hold a few vectors, so those of one block are compared many at a time.
    packs = math.ceil(rows * tables / tile) or 1
    tiles = skew_safe_join(placed, crowds, "bucket").withColumns({
        "block": F.pmod(F.xxhash64("node"), blocks), "other": F.explode(F.sequence(F.lit(0), blocks - 1)),
        "pack": F.when(blocks == 1, F.pmod("bucket", F.lit(packs))).otherwise(F.col("bucket")),
    }).select("node", *bucket, "pack", "block", "other")
    # Only the hashes of earlier tables tell whether a pair was counted.
    found = cut_lineage(
        tiles.join(distinct.select("node", "copies", "vector").join(signed, "node"), "node")
        .withColumns({
            "low": F.least("block", "other"), "high": F.greatest("block", "other"),
            "hashes": F.slice("hashes", 1, F.col("table")),
        }).drop("other")
        .groupBy("size", "pack", "low", "high")
        .applyInArrow(compare_tiles(threshold), "node bigint, near bigint, links bigint")
    )
    linked = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = components(found.select("node", "near"))
    whole = distinct.join(linked, "node", "left").join(groups, "node", "left").select(
        identity("label", "vector").alias("_key"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"),
    )
    compared = usable(F.col("embedding")) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    keyed = vectors.select("vec_id", F.when(compared, identity("label", "embedding")).alias("_key"))
    return skew_safe_join(keyed, whole, "_key", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", F.col("vec_id").cast("bigint")).alias("component_id"),
    )
