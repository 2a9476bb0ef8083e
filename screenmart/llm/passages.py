"""Removal of repeated passages, by blocks and windows that earlier documents hold too.

The reference is every document with a smaller id, cut into blocks at content-
defined anchors: an anchor is the word sequence with the least hash in a window,
so equal passages are cut at equal places wherever they stand.  Each block of a
document is looked up by its hash.  Where known blocks end, a repeated window can
begin or end inside the next one, so the windows there are compared one by one.
Together both find every window of ``window`` words that a document with a
smaller id also has, and all words under such windows go.

A null or empty text has no words.  Documents with equal ids don't count as
earlier than one another, and a null id is later than all others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from screenmart.llm.hashing import sequence_hashes, text_bytes, text_slices, word_bounds, word_hashes
from screenmart.workspace import cut_lineage

WINDOW = 50
ANCHOR = 20
NO_ID = (1 << 63) - 1


def blocks_of(words: np.ndarray, rows: np.ndarray, window: int, anchor: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: text, first window, number of windows, hashes of anchor and block.

    ``rows`` holds each text's offsets in ``words``.  The block of a run is
    all words under its windows.
    """
    starts = max(len(words) - window + 1, 0)
    text = np.repeat(np.arange(len(rows) - 1), np.diff(rows))[:starts]
    inside = np.arange(starts) + window <= rows[1:][text]
    grams = sequence_hashes(words, np.arange(max(len(words) - anchor + 1, 0)), anchor)
    least = np.empty(starts, np.int64)
    for at in range(0, starts, 1 << 17):
        view = np.lib.stride_tricks.sliding_window_view(
            grams[at : at + (1 << 17) + window - anchor], window - anchor + 1
        )[: min(1 << 17, starts - at)]
        least[at : at + len(view)] = at + np.arange(len(view)) + view.argmin(axis=1)
    valid = np.flatnonzero(inside)
    if not len(valid):
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    new = np.append(True, (least[valid][1:] != least[valid][:-1]) | (text[valid][1:] != text[valid][:-1]))
    begin = valid[new]
    count = np.diff(np.append(np.flatnonzero(new), len(valid)))
    block = sequence_hashes(words, begin, count + window - 1)
    return text[begin], begin - rows[text[begin]], count, grams[least[begin]].view(np.int64), block.view(np.int64)


def index_blocks(texts: DataFrame, window: int, anchor: int) -> DataFrame:
    """(anchor, block, doc, row, start, count) for every block of every text."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", 2 << 20):
                data, offsets = text_bytes(part.column("text"))
                first, last, rows = word_bounds(data, offsets)
                text, start, count, anchors, blocks = blocks_of(word_hashes(data, first, last), rows, window, anchor)
                text = pa.array(text)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchors), pa.array(blocks), part.column("doc").take(text), part.column("row").take(text),
                     pa.array(start.astype(np.int32)), pa.array(count.astype(np.int32))],
                    ["anchor", "block", "doc", "row", "start", "count"],
                )

    return texts.mapInArrow(read, "anchor bigint, block bigint, doc bigint, row bigint, start int, count int")


def border_windows(texts: DataFrame, borders: DataFrame, window: int) -> DataFrame:
    """(anchor, hash, doc, row, start) for each window of the blocks in ``borders``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", 2 << 20):
                data, offsets = text_bytes(part.column("text"))
                first, last, rows = word_bounds(data, offsets)
                words = word_hashes(data, first, last)
                lists = part.column("blocks")
                text = np.repeat(np.arange(len(part)), np.diff(lists.offsets.to_numpy()))
                start, count, anchors = (lists.flatten().field(c).to_numpy() for c in ("start", "count", "anchor"))
                which = np.repeat(np.arange(len(start)), count)
                begin = start[which] + np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count)
                text = text[which]
                hashes = sequence_hashes(words, rows[text] + begin, window)
                text = pa.array(text)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchors[which]), pa.array(hashes.view(np.int64)), part.column("doc").take(text),
                     part.column("row").take(text), pa.array(begin.astype(np.int32))],
                    ["anchor", "hash", "doc", "row", "start"],
                )

    chosen = borders.groupBy("row").agg(F.collect_set(F.struct("start", "count", "anchor")).alias("blocks"))
    return texts.join(chosen, "row").select("doc", "row", "text", "blocks").mapInArrow(
        read, "anchor bigint, hash bigint, doc bigint, row bigint, start int"
    )


def repeated_spans(texts: DataFrame, window: int, anchor: int) -> DataFrame:
    """(row, spans) with the word ranges (start, end) that earlier documents hold."""
    of_anchor, of_block = Window.partitionBy("anchor"), Window.partitionBy("anchor", "block")
    indexed = index_blocks(texts, window, anchor).withColumns(
        {"earliest": F.min("doc").over(of_anchor), "latest": F.max("doc").over(of_anchor)}
    ).where("earliest != latest")
    shared = cut_lineage(indexed.withColumns(
        {"source": F.min("doc").over(of_block), "low": F.min("block").over(of_anchor),
         "high": F.max("block").over(of_anchor)}
    ))
    factors = shared.where("doc > source").select(
        "row", "start", (F.col("start") + F.col("count") + (window - 1)).alias("end")
    )
    # The first holders of each block, where an anchor stands in different blocks.
    borders = shared.where("doc = source and low != high").select("row", "start", "count", "anchor")
    windows = border_windows(texts, borders, window)
    earlier = F.min("doc").over(Window.partitionBy("anchor", "hash"))
    found = windows.withColumn("source", earlier).where("doc > source").select(
        "row", "start", (F.col("start") + window).alias("end")
    )
    return factors.unionByName(found).groupBy("row").agg(F.collect_set(F.struct("start", "end")).alias("spans"))


def remove_repeats(docs: DataFrame, window: int = WINDOW, anchor: int = ANCHOR) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) without passages that earlier documents hold.

    Returns doc_id, n_words, n_removed and text, the kept words joined by
    single spaces.  ``anchor`` is the length of an anchor in words, shorter
    than ``window``.
    """
    texts = docs.select(
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NO_ID)).alias("doc"),
        F.xxhash64("doc_id", "text").alias("row"), "text",
    )
    spans = repeated_spans(texts, window, anchor)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                total, removed, kept = [], [], []
                for text, spans in zip(part.column("text").to_pylist(), part.column("spans").to_pylist()):
                    words = (text or "").encode().split()
                    total.append(len(words))
                    if spans:
                        gone = np.zeros(len(words), bool)
                        for span in spans:
                            gone[span["start"] : span["end"]] = True
                        words = [words[i] for i in np.flatnonzero(~gone)]
                    removed.append(total[-1] - len(words))
                    kept.append(b" ".join(words).decode())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                    ["doc", "n_words", "n_removed", "text"],
                )

    cleaned = texts.join(spans, "row", "left").select("doc", "text", "spans").mapInArrow(
        cut, "doc bigint, n_words bigint, n_removed bigint, text string"
    )
    return cleaned.select(F.nullif("doc", F.lit(NO_ID)).alias("doc_id"), "n_words", "n_removed", "text")
