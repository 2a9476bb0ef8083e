"""Ranked lexical search: the documents that match each item of a query table best.

A term is a run of letters, digits and non-ASCII signs; A-Z count as a-z.  A
document's score for an item sums, over the item's different terms, the term's
weight (the rarer, the higher) times how often the document says it, damped by
its length.  All of it is whole numbers, so scores are the same in every run.

Documents stay where they are.  One pass counts them and the documents that hold
each term; a second one scores them in blocks.  A block has one posting list per
term.  For each item the short lists are added up term at a time into one list
of partial sums.  That list then stands beside the long ones as one more
iterator with a known largest value, and all of them are read document at a
time: lists whose largest values together cannot reach the item's k-th best
score bring up no documents, and are looked into only for documents that the
others brought up and that can still make it.  A task hands on its k best
documents per item, so what is shuffled does not depend on the texts.

Items are sent to the tasks in blocks of bounded size.  A null or wordless text,
of a document or an item, matches nothing.  Rows with the same item id are one
item with the terms of all its texts; rows with the same document id are
documents of their own.  Equal scores stand by ascending id, null last.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenmart.llm.hashing import NOT_ALNUM, text_bytes, text_slices, word_bounds, word_hashes
from screenmart.operators.relational import top_k_per_group

# Bytes of item texts that are sent to the tasks at once.
ITEM_BYTES = 32 << 20
# Bytes of document texts that are scored at once, and the documents in one step over their lists.
BLOCK_BYTES = 8 << 20
RUN = 2048
# The short lists of an item hold one posting for so many documents of the block, all together.
SHORT_SHARE = 8
# Groups that merge an item's best documents before the last one does.
SHARDS = 64


def text_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms of the texts, and how many each text has."""
    data, offsets = text_bytes(texts)
    first, last, before = word_bounds(data, offsets, NOT_ALNUM)
    return word_hashes(data, first, last, fold_case=True), np.diff(before)


class Items:
    """A block of items as positions in one sorted vocabulary of term hashes."""

    def __init__(self, rows: pa.Table) -> None:
        texts = rows.column("text").combine_chunks()
        hashes, count = text_terms(texts if isinstance(texts, pa.Array) else pa.concat_arrays(texts.chunks))
        ids = rows.column("item_id").to_pylist()
        self.vocabulary, term = np.unique(hashes, return_inverse=True)
        found: dict = {}
        for item, terms in zip(ids, np.split(term, np.cumsum(count)[:-1])):
            found.setdefault(item, []).append(terms)
        self.ids = pa.array(list(found), rows.schema.field("item_id").type)
        self.terms = [np.unique(np.concatenate(parts)) for parts in found.values()]

    def postings(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Terms per text; term * texts + text of every known term in a text, rising; how often it is there."""
        hashes, count = text_terms(texts)
        term = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        known = self.vocabulary[term] == hashes
        text = np.repeat(np.arange(len(count)), count)
        keys, times = np.unique(term[known] * len(count) + text[known], return_counts=True)
        return count, keys, times


def count_terms(docs: DataFrame, items: Items) -> tuple[int, int, np.ndarray]:
    """Documents with any term, terms in all of them, and the documents that hold each item term."""
    size = len(items.vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Two places after the terms: documents with terms, and all their terms.
        totals = np.zeros(size + 2, np.int64)
        for batch in batches:
            for part in text_slices(batch, "text", BLOCK_BYTES):
                terms, keys, _ = items.postings(part.column("text"))
                totals[:size] += np.bincount(keys // len(terms), minlength=size)
                totals[size:] += np.count_nonzero(terms), terms.sum()
        place = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(totals[place])], ["place", "n"])

    counts = docs.select("text").mapInArrow(count, "place bigint, n bigint").groupBy("place").agg(F.sum("n").alias("n"))
    totals = np.zeros(size + 2, np.int64)
    found = counts.toArrow()
    totals[found.column("place").to_numpy()] = found.column("n").to_numpy()
    return int(totals[size]), int(totals[size + 1]), totals[:size]


class Block:
    """Posting lists of a block of documents: documents rising, each with its part of the score."""

    def __init__(self, items: Items, texts: pa.Array, weights: np.ndarray, n_docs: int, n_terms: int) -> None:
        length, keys, times = items.postings(texts)
        self.size = len(length)
        term, self.doc = keys // self.size, keys % self.size
        damping = 50 + 50 * length.astype(np.int64) * n_docs // n_terms
        self.value = weights[term] * (1_000_000_000 * times // (1000 * times + 20 * damping[self.doc]))
        edges = np.append(np.arange(0, self.size, RUN), self.size)
        # Where each run of documents begins in each term's list.
        self.cuts = np.searchsorted(keys, np.arange(len(weights))[:, None] * self.size + edges)
        self.highest = np.zeros(len(weights), np.int64)
        held, start = np.unique(term, return_index=True)
        if len(held):
            self.highest[held] = np.maximum.reduceat(self.value, start)

    def sum_short(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Documents and partial sums of the shortest lists, and the terms of the long ones."""
        sizes = self.cuts[terms, -1] - self.cuts[terms, 0]
        terms = terms[np.argsort(sizes, kind="stable")]
        short = int(np.searchsorted(np.cumsum(np.sort(sizes)), self.size // SHORT_SHARE, side="right"))
        places = [np.arange(self.cuts[t, 0], self.cuts[t, -1]) for t in terms[:short]]
        place = np.concatenate([np.zeros(0, np.int64), *places])
        place = place[np.argsort(self.doc[place], kind="stable")]
        docs, start = np.unique(self.doc[place], return_index=True)
        return docs, np.add.reduceat(self.value[place], start) if len(docs) else self.value[:0], terms[short:]

    def search(self, terms: np.ndarray, best: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Documents and scores that may be among the ``k`` best, and the best scores with theirs.

        ``best`` holds the item's highest scores so far, rising, ``k`` at most.
        """
        docs, sums, long = self.sum_short(terms)
        cuts = np.searchsorted(docs, np.append(np.arange(0, self.size, RUN), self.size))
        lists = [(int(sums.max()) if len(sums) else 0, docs, sums, cuts)]
        lists += [(int(self.highest[t]), self.doc, self.value, self.cuts[t]) for t in long]
        lists.sort(key=lambda part: part[0])
        reach = np.cumsum([part[0] for part in lists])
        found_docs, found_scores = [], []
        for run in range(len(cuts) - 1):
            least = int(best[0]) if len(best) == k else 1
            # Lists before this one cannot lift a document to the k-th best score without the others.
            needed = int(np.searchsorted(reach, least))
            if needed == len(lists):
                continue
            score = np.zeros(RUN, np.int64)
            for _, doc, value, cut in lists[needed:]:
                a, b = cut[run], cut[run + 1]
                score[doc[a:b] - run * RUN] += value[a:b]
            near = np.flatnonzero(score)
            for place in range(needed - 1, -1, -1):
                near = near[score[near] + reach[place] >= least]
                _, doc, value, cut = lists[place]
                a, b = cut[run], cut[run + 1]
                if a == b or not len(near):
                    continue
                at = a + np.minimum(np.searchsorted(doc[a:b], near + run * RUN), b - a - 1)
                score[near] += np.where(doc[at] == near + run * RUN, value[at], 0)
            near = near[score[near] >= least]
            if len(near):
                found_docs.append(near + run * RUN)
                found_scores.append(score[near])
                best = np.sort(np.concatenate([best, score[near]]))[-k:]
        if not found_docs:
            return docs[:0], sums[:0], best
        docs, scores = np.concatenate(found_docs), np.concatenate(found_scores)
        first = np.lexsort((docs, -scores))[:k]
        return docs[first], scores[first], best


def keep_best(rows: pa.Table, k: int) -> pa.Table:
    """The ``k`` rows of each item with the highest scores, equal ones by document id."""
    rows = rows.sort_by([("item", "ascending"), ("score", "descending"), ("doc_id", "ascending")])
    item = rows.column("item").to_numpy()
    start = np.searchsorted(item, item)
    return rows.filter(pa.array(np.arange(len(item)) - start < k))


def search_items(docs: DataFrame, items: Items, k: int, schema: str) -> DataFrame:
    """(item_id, doc_id, score) of at least the ``k`` best documents of every item."""
    n_docs, n_terms, holding = count_terms(docs, items)
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [np.zeros(0, np.int64)] * len(items.terms)
        kept = None
        for batch in batches:
            for part in text_slices(batch, "text", BLOCK_BYTES) if n_terms else ():
                # By id, so that of equal scores the smaller id comes first.
                part = part.sort_by("doc_id")
                block = Block(items, part.column("text"), weights, n_docs, n_terms)
                found = []
                for item, terms in enumerate(items.terms):
                    doc, score, best[item] = block.search(terms, best[item], k)
                    found.append((np.full(len(doc), item), doc, score))
                item, doc, score = (np.concatenate(parts) for parts in zip(*found))
                rows = pa.table({
                    "item": pa.array(item, pa.int64()), "score": pa.array(score, pa.int64()),
                    "doc_id": part.column("doc_id").take(pa.array(doc)),
                })
                kept = keep_best(rows if kept is None else pa.concat_tables([kept, rows]), k)
        if kept is not None and kept.num_rows:
            yield from pa.table({
                "item_id": items.ids.take(kept.column("item").combine_chunks()),
                "doc_id": kept.column("doc_id"), "score": kept.column("score"),
            }).to_batches()

    return docs.select("doc_id", "text").mapInArrow(search, schema)


def search(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` best documents of ``docs`` (doc_id, text) for every item of ``items`` (item_id, text).

    Returns item_id, rank (from 1), doc_id and score, for scores above 0.
    """
    texts = items.select("item_id", F.coalesce("text", F.lit("")).alias("text")).distinct()
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // ITEM_BYTES + 1
    item_kind, doc_kind = (f.schema[c].dataType.simpleString() for f, c in ((items, "item_id"), (docs, "doc_id")))
    schema = f"item_id {item_kind}, doc_id {doc_kind}, score bigint"
    found = [docs.sparkSession.createDataFrame([], schema)]
    for block in range(blocks):
        rows = texts.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toArrow()
        if rows.num_rows:
            found.append(search_items(docs, Items(rows), k, schema))
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    rows = reduce(DataFrame.unionByName, found).withColumn("shard", F.pmod(F.xxhash64("doc_id"), F.lit(SHARDS)))
    rows = top_k_per_group(rows, ["item_id", "shard"], order, k).drop("shard", "rank")
    return top_k_per_group(rows, ["item_id"], order, k).select("item_id", "rank", "doc_id", "score")
