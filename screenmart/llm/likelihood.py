"""Text likelihoods from a lattice of subword pieces and whole words.

A text is a run of words and an end.  A word's probability sums over all its
segmentations into pieces of a public vocabulary (see ``lattice``), whose
probabilities are fitted to the distinct words of the training texts; words
that training held are one more arc of the lattice, weighted by their counts.

Counts are taken over all texts.  The frequent words, each with at least one in
a million of all tokens and so at most a million, go to every task as a table;
occurrences of the others are joined by shuffle, where no word can be hot.

Upper-case A-Z count as lower case.  A null or empty text is an end alone.
Without training texts, words have the vocabulary's own probabilities.
Repeated rows are counted and scored one by one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenmart.llm.hashing import fold_bytes, text_bytes, text_slices, word_bounds, word_hashes
from screenmart.llm.lattice import Lattice
from screenmart.workspace import cut_lineage

FREQUENT = 1e-6
# The share of words that training never held, as the model expects it.
UNSEEN = 0.02
ROUNDS = 2
LN10 = math.log(10)


@lru_cache(maxsize=1)
def lattice_of(tokenizer: str) -> Lattice:
    return Lattice(tokenizer)


def distinct_words(docs: DataFrame) -> DataFrame:
    """hash, word (bytes) and the number of its occurrences in training texts (``trains``), which may be 0."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", 8 << 20):
                data, offsets = text_bytes(part.column("text"))
                data = fold_bytes(data)
                first, last, rows = word_bounds(data, offsets)
                trains = np.repeat(part.column("trains").to_numpy(zero_copy_only=False), np.diff(rows))
                hashes, sample, place = np.unique(
                    word_hashes(data, first, last), return_index=True, return_inverse=True
                )
                count = np.bincount(place, trains, len(hashes)).astype(np.int64)
                raw = data.tobytes()
                words = [raw[a:b] for a, b in zip(first[sample].tolist(), last[sample].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes.view(np.int64)), pa.array(words, pa.binary()), pa.array(count)],
                    ["hash", "word", "count"],
                )

    found = docs.mapInArrow(read, "hash bigint, word binary, count bigint")
    return found.groupBy("hash").agg(F.first("word").alias("word"), F.sum("count").alias("count"))


def packed_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    data, offsets = text_bytes(column)
    return data, offsets[:-1], offsets[1:]


def fitted_scores(words: DataFrame, tokenizer: str, rounds: int) -> np.ndarray:
    """Piece scores after some rounds of expectation and maximisation over distinct training words.

    A round adds up one number per piece and task, so its result is as large
    as the vocabulary.
    """
    scores = lattice_of(tokenizer).scores
    for _ in range(rounds):

        def expect(batches: Iterator[pa.RecordBatch], scores: np.ndarray = scores) -> Iterator[pa.RecordBatch]:
            lattice = lattice_of(tokenizer)
            lattice.scores, counts = scores, np.zeros(len(scores))
            for batch in batches:
                counts += lattice.expected_counts(*packed_words(batch.column("word")), np.ones(batch.num_rows))
            piece = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array(piece), pa.array(counts[piece])], ["piece", "expected"])

        sums = words.where("count > 0").select("word").mapInArrow(expect, "piece bigint, expected double")
        totals = sums.groupBy("piece").agg(F.sum("expected").alias("expected")).toArrow()
        if not len(totals):
            break
        counts = np.zeros(len(scores))
        counts[totals["piece"].to_numpy()] = totals["expected"].to_numpy()
        scores = Lattice.learned(counts)
    return scores


def with_lattice(words: DataFrame, tokenizer: str, scores: np.ndarray) -> DataFrame:
    """hash and count of ``words`` with the natural log of each one's probability by pieces."""

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = lattice_of(tokenizer)
        lattice.scores = scores
        for batch in batches:
            values = lattice.log_probability(*packed_words(batch.column("word")))
            yield pa.RecordBatch.from_arrays(
                [batch.column("hash"), batch.column("count"), pa.array(values)], ["hash", "count", "pieces"]
            )

    return words.mapInArrow(rate, "hash bigint, count bigint, pieces double")


def score_texts(docs: DataFrame, trains: Column, tokenizer: str) -> DataFrame:
    """Log10 probabilities of all ``docs`` (``doc_id``, ``text``), learned from those where ``trains``.

    Returns doc_id, n_tokens (words and the end), n_known (those that training
    held), train_tokens, base_score (a word unigram with one added to each
    count) and score (the lattice's).  ``tokenizer`` is a byte-level tokenizer
    file that every executor can read.
    """
    marked = docs.select("doc_id", "text", F.coalesce(trains, F.lit(False)).alias("trains"))
    words = cut_lineage(distinct_words(marked.select("text", "trains")))
    ends = marked.where("trains").count()
    in_words, kinds = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count(F.when(F.col("count") > 0, 1))).first()
    total, kinds = in_words + ends, kinds + (ends > 0)
    scores = fitted_scores(words, tokenizer, ROUNDS)
    common = F.col("count") >= max(1, FREQUENT * total)
    table = with_lattice(words.where(common), tokenizer, scores).toArrow().sort_by("hash")
    stop = (ends + 1) / (total + 2)
    seen_share = 1 - UNSEEN if in_words else 0.0
    per_word = seen_share / max(in_words, 1)

    hashes, count = table["hash"].to_numpy(), table["count"].to_numpy()
    model = np.log10((1 - stop) * (per_word * count + (1 - seen_share) * np.exp(table["pieces"].to_numpy())))
    base = np.log10((count + 1) / (total + kinds + 1))
    frequent = docs.sparkSession.sparkContext.broadcast((hashes, base, model))
    end_base, end_model = math.log10((ends + 1) / (total + kinds + 1)), math.log10(stop)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["row", "doc_id", "hash", "tokens", "known", "base", "model"]
        hashes, base, model = frequent.value
        for batch in batches:
            for part in text_slices(batch, "text", 2 << 20):
                data, offsets = text_bytes(part.column("text"))
                first, last, rows = word_bounds(data, offsets)
                word = word_hashes(data, first, last, fold_case=True).view(np.int64)
                place = np.searchsorted(hashes, word).clip(max=max(len(hashes) - 1, 0))
                hit = hashes[place] == word if len(hashes) else np.zeros(len(word), bool)
                place, owner = place[hit], np.repeat(np.arange(len(part)), np.diff(rows))
                n = len(part)
                known = np.bincount(owner[hit], minlength=n)
                sums = [np.bincount(owner[hit], v[place], n) for v in (base, model)]
                key = part.column("row")
                # One row a text, with a hash of its own, and one for each word that is not in the table.
                yield pa.RecordBatch.from_arrays(
                    [key, part.column("doc_id"), key, pa.array(np.diff(rows) + 1), pa.array(known + (ends > 0)),
                     pa.array(sums[0] + end_base), pa.array(sums[1] + end_model)], names,
                )
                rare = owner[~hit]
                if len(rare):
                    empty = [pa.nulls(len(rare), t) for t in (part.schema.field("doc_id").type, pa.int64(), pa.float64())]
                    yield pa.RecordBatch.from_arrays(
                        [key.take(pa.array(rare)), empty[0], pa.array(word[~hit]), empty[1], empty[1], empty[2], empty[2]],
                        names,
                    )

    kind = docs.schema["doc_id"].dataType.simpleString()
    parts = marked.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInArrow(
        read, f"row bigint, doc_id {kind}, hash bigint, tokens bigint, known bigint, base double, model double"
    )
    rest = with_lattice(words.where(~common), tokenizer, scores)
    joined = parts.join(rest, "hash", "left")
    is_word = F.col("tokens").isNull()
    of_known = (1 - stop) * (per_word * F.col("count") + (1 - seen_share) * F.exp("pieces"))
    # A long word's probability is too small for a double; its logarithm isn't.
    of_unseen = (math.log((1 - stop) * (1 - seen_share)) + F.col("pieces")) / LN10
    of_word = F.when(F.col("count") > 0, F.log10(of_known)).otherwise(of_unseen)
    return joined.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.sum("tokens").alias("n_tokens"),
        F.sum(F.when(is_word, (F.col("count") > 0).cast("bigint")).otherwise(F.col("known"))).alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"),
        F.sum(F.when(is_word, F.log10((F.col("count") + 1) / (total + kinds + 1))).otherwise(F.col("base"))).alias("base_score"),
        F.sum(F.when(is_word, of_word).otherwise(F.col("model"))).alias("score"),
    ).drop("row")
