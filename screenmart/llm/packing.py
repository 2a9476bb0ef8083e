"""Packing by power-of-two decomposition: pieces of one document, in buckets of equal length.

A document's token ids are cut into full-length pieces and then into the powers
of two that make up the rest, longest first.  Every piece is a sequence of its
own, so no sequence crosses documents and none holds padding; a training run
takes its batches from one bucket of equal lengths at a time.

A null or empty text is a document of the end id alone.  Repeated rows are
packed as often as they occur.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenmart.llm.hashing import text_bytes, text_slices, word_bounds, word_hashes

LETTER = np.zeros(256, bool)
LETTER[65:91] = LETTER[97:123] = True
# ASCII punctuation at which a tokenizer that splits letters from other signs always splits; the
# apostrophe is left out, since contractions hold it, and the bar, since special tokens do.
SIGN = np.zeros(256, bool)
SIGN[list(b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{}~")] = True
# Words of letters alone that are the same in every Unicode normal form that composes.
PLAIN = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+").fullmatch
MARK = "\x01"
# Bytes of words and ids that a tokenizer remembers; beyond that it starts afresh.
CACHED_BYTES = 64 << 20
# Words that are encoded in one call, which needs about a kilobyte for each.
ENCODED_WORDS = 5_000


class WordTokenizer:
    """Ids of whole texts by a public tokenizer whose result is that of its words, one after another.

    Equal words of a batch are encoded once, and their ids remembered up to a size; that is
    several times faster than encoding whole texts and gives the same ids for
    a vocabulary that drops white space and folds case.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        # The same vocabulary for words that need neither normalising nor splitting.
        self.plain = Tokenizer.from_file(path)
        self.plain.normalizer = normalizers.Sequence([])
        self.plain.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        ])
        (self.mark,) = self.plain.encode(MARK, add_special_tokens=False).ids
        self.forget()

    def forget(self) -> None:
        # Hashes of known words, rising, with the place and number of their ids in one pool.
        self.known = np.zeros(0, np.uint64)
        self.start, self.size = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.pool, self.used = np.zeros(1 << 16, np.uint32), 0

    def cached_bytes(self) -> int:
        return self.known.nbytes + self.start.nbytes + self.size.nbytes + self.pool.nbytes

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, and each text's offsets in them."""
        data, offsets = text_bytes(column)
        first, last, _ = word_bounds(data, offsets)
        # Words end and begin anew between an ASCII letter and a sign.
        cut = np.flatnonzero(LETTER[data[:-1]] & SIGN[data[1:]]) + 1
        first, last = merged(first, cut, len(data)), merged(last, cut, len(data))
        raw = data.tobytes()
        hashes, sample, place = np.unique(
            word_hashes(data, first, last, fold_case=b"<|" not in raw), return_index=True, return_inverse=True
        )
        if self.cached_bytes() > CACHED_BYTES:
            self.forget()
        new = ~np.isin(hashes, self.known, assume_unique=True, kind="sort")
        if new.any():
            self.learn(hashes[new], [raw[first[j] : last[j]].decode() for j in sample[new]])
        entry = np.searchsorted(self.known, hashes)[place]
        size = self.size[entry]
        ends = np.cumsum(size)
        total = int(ends[-1]) if len(ends) else 0
        ids = self.pool[np.repeat(self.start[entry] - ends + size, size) + np.arange(total)]
        return ids, np.concatenate([[0], ends])[np.searchsorted(first, offsets)]

    def learn(self, keys: np.ndarray, words: list[str]) -> None:
        plain = np.fromiter((PLAIN(word) is not None for word in words), bool, len(words))
        easy, hard = ([words[i] for i in np.flatnonzero(kind)] for kind in (plain, ~plain))
        if easy:
            parts = []
            for at in range(0, len(easy), ENCODED_WORDS):
                text = f" {MARK} ".join(easy[at : at + ENCODED_WORDS]).lower() + f" {MARK}"
                parts.append(np.array(self.plain.encode(text, add_special_tokens=False).ids, np.uint32))
            ids = np.concatenate(parts)
            ends = np.flatnonzero(ids == self.mark)
            self.store(keys[plain], ids, np.append(0, ends[:-1] + 1), np.diff(ends, prepend=-1) - 1)
        if hard:
            rows = [e.ids for e in self.tokenizer.encode_batch_fast(hard, add_special_tokens=False)]
            size = np.fromiter(map(len, rows), np.int64, len(rows))
            ids = np.fromiter((i for row in rows for i in row), np.uint32, int(size.sum()))
            self.store(keys[~plain], ids, np.cumsum(size) - size, size)

    def store(self, keys: np.ndarray, ids: np.ndarray, start: np.ndarray, size: np.ndarray) -> None:
        if self.used + len(ids) > len(self.pool):
            self.pool = np.append(self.pool[: self.used], np.zeros(max(self.used, len(ids)), np.uint32))
        self.pool[self.used : self.used + len(ids)] = ids
        place = np.searchsorted(self.known, keys)
        self.known = np.insert(self.known, place, keys)
        self.start = np.insert(self.start, place, self.used + start)
        self.size = np.insert(self.size, place, size)
        self.used += len(ids)


def merged(places: np.ndarray, more: np.ndarray, size: int) -> np.ndarray:
    """Places from 0 to ``size`` that are in either list, rising."""
    marked = np.zeros(size + 1, bool)
    marked[places] = marked[more] = True
    return np.flatnonzero(marked)


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def piece_lengths(tokens: int, longest: int) -> list[int]:
    """``tokens`` as full lengths and then falling powers of two; ``longest`` is a power of two."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [
        1 << bit for bit in range(rest.bit_length() - 1, -1, -1) if rest >> bit & 1
    ]


def pack(docs: DataFrame, tokenizer: str, longest: int = 2048, end_id: int = 1) -> DataFrame:
    """Sequences of ``docs`` (``doc_id``, ``text``), one document piece in each.

    ``tokenizer`` is the path of a tokenizer file that every executor can
    read.  Returns doc_id, start (ids of the document before the piece),
    length (also its bucket), doc_tokens, token_ids (little-endian unsigned
    32-bit ids), sequence_id and offset.  Needs no shuffle.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("the longest sequence must be a power of two")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_tokenizer(tokenizer)
        # A worker that Spark uses again keeps the tokenizer, not the words of this task.
        encoder.forget()
        for batch in batches:
            for part in text_slices(batch, "text", 2 << 20):
                ids, bounds = encoder.encode(part.column("text"))
                row, start, length, total, pieces = [], [], [], [], []
                for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
                    tokens = np.append(ids[a:b], np.uint32(end_id)).astype("<u4").tobytes()
                    at = 0
                    for size in piece_lengths(len(tokens) // 4, longest):
                        row.append(i)
                        start.append(at)
                        length.append(size)
                        total.append(len(tokens) // 4)
                        pieces.append(tokens[4 * at : 4 * (at + size)])
                        at += size
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(row)), pa.array(start, pa.int64()),
                     pa.array(length, pa.int64()), pa.array(total, pa.int64()), pa.array(pieces, pa.binary())],
                    ["doc_id", "start", "length", "doc_tokens", "token_ids"],
                )
        encoder.forget()

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, start bigint, length bigint, doc_tokens bigint, token_ids binary"
    pieces = docs.select("doc_id", "text").mapInArrow(cut, schema)
    return pieces.withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("bigint")})


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write packed sequences as one folder per length, ready for batches of equal length."""
    sequences.write.mode("errorifexists").partitionBy("length").parquet(path)
