"""Word probabilities summed over all ways to split a word into vocabulary pieces.

The vocabulary is that of a public subword tokenizer whose pieces either end a
word or don't.  Pieces have unigram probabilities; a word's probability is the
sum, over all its segmentations, of the product of its pieces'.  The forward
recursion runs in log space over many words at once.
"""

from __future__ import annotations

import json
import math

import numpy as np

from screenmart.llm.hashing import BYTE_BASE, byte_sums, mix, powers

END_OF_WORD = "</w>"
CELLS = 1 << 16


def piece_bytes(piece: str) -> bytes:
    """A byte-level piece's bytes: printable Latin-1 stands for itself, the rest for 256 and up."""
    return bytes(BYTE_OF[c] for c in piece)


PRINTABLE = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
BYTE_OF = {chr(b): b for b in PRINTABLE} | {
    chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in set(PRINTABLE))
}


class Arcs:
    """Places where pieces fit into words, in order of their end and length."""

    def __init__(self, found: np.ndarray) -> None:
        found = found[:, np.lexsort((found[1], found[0]))]
        self.end, self.length, self.word, self.piece = found

    def groups(self, falling: bool = False):
        """(end, length, words, pieces) for each end and length; a word is in a group once at most."""
        new = np.flatnonzero((np.diff(self.end, prepend=-1) != 0) | (np.diff(self.length, prepend=-1) != 0))
        cuts = list(zip(new.tolist(), [*new[1:].tolist(), len(self.end)]))
        for a, b in reversed(cuts) if falling else cuts:
            yield int(self.end[a]), int(self.length[a]), self.word[a:b], self.piece[a:b]


class Lattice:
    """Pieces by the hash of their bytes, and their natural log probabilities."""

    def __init__(self, tokenizer: str) -> None:
        with open(tokenizer, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        pieces = []
        for piece, rank in vocabulary.items():
            last = piece.endswith(END_OF_WORD)
            body = piece.removesuffix(END_OF_WORD)
            if body and all(c in BYTE_OF for c in body):
                pieces.append((piece_bytes(body), last, rank))
        raw = b"".join(p for p, _, _ in pieces)
        size = np.array([len(p) for p, _, _ in pieces])
        last = np.array([e for _, e, _ in pieces])
        start = np.cumsum(size) - size
        keys = self.keys(byte_sums(np.frombuffer(raw, np.uint8)), start, start + size, last)
        order = np.argsort(keys)
        self.hashes, self.longest = keys[order], int(size.max())
        # Pieces are listed by falling frequency in the text they were made from: Zipf's law.
        rank = np.array([r for _, _, r in pieces])[order]
        self.scores = np.log(1 / (rank + 10.0))
        self.scores -= np.log(np.exp(self.scores).sum())
        self.seen = np.zeros(1 << 22, bool)
        self.seen[self.hashes >> np.uint64(42)] = True

    @staticmethod
    def keys(sums: np.ndarray, start: np.ndarray, end: np.ndarray, last: np.ndarray) -> np.ndarray:
        down = powers(BYTE_BASE, len(sums))[1]
        return mix((sums[end] - sums[start]) * down[start] + last.astype(np.uint64))

    def chunks(self, data: np.ndarray, first: np.ndarray, last: np.ndarray):
        """Words in groups of like length: their numbers, sizes and byte sums."""
        size = last - first
        order = np.argsort(size, kind="stable")
        at = 0
        while at < len(order):
            # The longest word of a group sets its width.
            to = min(len(order), at + 50_000)
            while to > at + 1 and (to - at) * (size[order[to - 1]] + 1) > CELLS:
                to = at + (to - at) // 2
            some = order[at:to]
            n = size[some]
            start = np.cumsum(n) - n
            flat = np.repeat(first[some] - start, n) + np.arange(n.sum())
            yield some, n, start, byte_sums(data[flat])
            at = to

    def arcs(self, n: np.ndarray, start: np.ndarray, sums: np.ndarray) -> Arcs:
        """All pieces that fit anywhere in a group of words, by the byte they end at and their length."""
        word = np.repeat(np.arange(len(n)), n)
        at = np.arange(len(word)) - start[word]
        found = []
        for length in range(1, min(int(n.max(initial=0)), self.longest) + 1):
            last = np.flatnonzero(at >= length - 1)
            keys = self.keys(sums, last + 1 - length, last + 1, at[last] + 1 == n[word[last]])
            maybe = np.flatnonzero(self.seen[keys >> np.uint64(42)])
            place = np.searchsorted(self.hashes, keys[maybe]).clip(max=len(self.hashes) - 1)
            hit = self.hashes[place] == keys[maybe]
            last = last[maybe[hit]]
            found.append(np.stack([at[last] + 1, np.full(len(last), length), word[last], place[hit]]).astype(np.int32))
        return Arcs(np.concatenate(found, axis=1) if found else np.zeros((4, 0), np.int32))

    def forward(self, arcs: Arcs, n: np.ndarray) -> np.ndarray:
        """Log probability of the first bytes of every word, up to each byte."""
        forward = np.full((len(n), int(n.max(initial=0)) + 1), -np.inf)
        forward[:, 0] = 0
        if len(n) == 1:
            self.extend(forward[0], arcs.end, arcs.end - arcs.length, self.scores[arcs.piece])
            return forward
        for end, length, rows, piece in arcs.groups():
            forward[rows, end] = np.logaddexp(forward[rows, end], forward[rows, end - length] + self.scores[piece])
        return forward

    @staticmethod
    def extend(sums: np.ndarray, to: np.ndarray, of: np.ndarray, scores: np.ndarray) -> None:
        """Add each arc's way to ``sums[to]``, one after another; the fast way for a single long word."""
        values = sums.tolist()
        for a, b, score in zip(to.tolist(), of.tolist(), scores.tolist()):
            high, low = values[a], values[b] + score
            if high < low:
                high, low = low, high
            values[a] = high if low == -math.inf else high + math.log1p(math.exp(low - high))
        sums[:] = values

    def log_probability(self, data: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Natural log probability of every word ``data[first:last]``."""
        out = np.full(len(first), -np.inf)
        for some, n, start, sums in self.chunks(data, first, last):
            out[some] = self.forward(self.arcs(n, start, sums), n)[np.arange(len(n)), n]
        return out

    def expected_counts(self, data: np.ndarray, first: np.ndarray, last: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """How often each piece is expected in words that occur ``weight`` times each."""
        counts = np.zeros(len(self.hashes))
        for some, n, start, sums in self.chunks(data, first, last):
            arcs = self.arcs(n, start, sums)
            forward = self.forward(arcs, n)
            backward = np.full_like(forward, -np.inf)
            backward[np.arange(len(n)), n] = 0
            if len(n) == 1:
                back = slice(None, None, -1)
                self.extend(backward[0], (arcs.end - arcs.length)[back], arcs.end[back], self.scores[arcs.piece][back])
            else:
                for end, length, rows, piece in arcs.groups(falling=True):
                    after = backward[rows, end] + self.scores[piece]
                    backward[rows, end - length] = np.logaddexp(backward[rows, end - length], after)
            through = forward[arcs.word, arcs.end - arcs.length] + self.scores[arcs.piece] + backward[arcs.word, arcs.end]
            total = forward[np.arange(len(n)), n][arcs.word]
            share = np.exp(np.where(through > -np.inf, through - total, -np.inf))
            counts += np.bincount(arcs.piece, weight[some][arcs.word] * share, len(counts))
        return counts

    @staticmethod
    def learned(counts: np.ndarray, smoothing: float = 0.01) -> np.ndarray:
        """Scores from expected counts, with a small share for pieces that were never needed."""
        return np.log((counts + smoothing) / (counts.sum() + smoothing * len(counts)))
