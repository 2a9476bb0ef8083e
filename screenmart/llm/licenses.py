"""Licence scans: where texts quote licences, whole, in part or with changes.

All licence texts are put into one generalised suffix automaton, whose states
stand for every run of words in any of them.  A document is streamed through it
once; at each word its state tells the longest run that ends there and occurs in
some licence.  Runs of four words and more are chained: matches of one text that
follow each other there and in the document, a few words apart at most, belong
to one quotation.  A quotation that covers enough of the text is a span.  Short
phrases are found by the same automaton, in full and at every place.

Words are runs of letters, digits and non-ASCII signs; A-Z count as a-z.  Most
words of a document occur in no licence, or never next to each other there; they
are passed over in whole columns, and only the stretches between them are read
word by word.  Needs no shuffle.

A null or empty text has no words and no spans.  Repeated rows are scanned as
often as they occur.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from screenmart.llm.hashing import NOT_ALNUM, text_bytes, text_slices, word_bounds, word_hashes
from screenmart.llm.license_texts import LICENSE_PHRASES, LICENSE_TEXTS

# Words of the shortest match of a licence text, and between two matches of one quotation.
LEAST_MATCH = 4
GAP = 12
# Share of a licence text that a quotation covers.
COVERED = 0.7


def text_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts, and the words before each text and after the last."""
    data, offsets = text_bytes(texts)
    first, last, before = word_bounds(data, offsets, NOT_ALNUM)
    return word_hashes(data, first, last, fold_case=True), before


class SuffixAutomaton:
    """Every run of words in any of the texts, each text a list of word numbers."""

    def __init__(self, texts: Sequence[Sequence[int]]) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        # (text, place after the run's last word) of every occurrence of a state's runs.
        self.ends: list[set[tuple[int, int]]] = [set()]
        for number, text in enumerate(texts):
            last = 0
            for place, word in enumerate(text, start=1):
                last = self.extend(last, word)
                self.ends[last].add((number, place))
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__, reverse=True):
            self.ends[self.link[state]] |= self.ends[state]

    def add_state(self, length: int, link: int, following: dict[int, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.next.append(following)
        self.ends.append(set())
        return len(self.link) - 1

    def extend(self, last: int, word: int) -> int:
        """The state of ``last``'s longest run with ``word`` after it."""
        if word in self.next[last]:
            return self.exact(last, word)
        new = self.add_state(self.length[last] + 1, 0, {})
        state = last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self.exact(state, word)
        return new

    def exact(self, state: int, word: int) -> int:
        """The state after ``word`` whose longest run is one word longer; split off where it has longer ones."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        part = self.add_state(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = part
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = part
            state = self.link[state]
        return part

    def stream(self, words: Sequence[int]) -> Iterator[tuple[int, int]]:
        """For each word, the state and length of the longest run that ends there."""
        state = length = 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            yield state, length


class Scanner:
    """Finds the spans of labelled texts and phrases (two words at least) in documents."""

    def __init__(self, texts: Sequence[tuple[str, str]], phrases: Sequence[tuple[str, str]]) -> None:
        self.labels = [label for label, _ in (*phrases, *texts)]
        hashes, before = text_words(pa.array([text for _, text in (*phrases, *texts)], pa.string()))
        self.sizes, self.phrases = np.diff(before).tolist(), len(phrases)
        if min(self.sizes, default=0) < 2:
            raise ValueError("give a licence text or phrase, and in each two words at least")
        self.vocabulary, word = np.unique(hashes, return_inverse=True)
        runs = [part.tolist() for part in np.split(word, before[1:-1])]
        self.automaton = SuffixAutomaton(runs)
        # Pairs of words that stand side by side in any text, and in a phrase.
        self.pairs = np.zeros((2, len(self.vocabulary), len(self.vocabulary)), bool)
        for number, run in enumerate(runs):
            self.pairs[: 2 if number < self.phrases else 1, run[:-1], run[1:]] = True
        self.whole = self.suffix_phrases()

    def suffix_phrases(self) -> list[list[tuple[int, int]]]:
        """For each state, the phrases that its longest run ends with, as (phrase, its words)."""
        tree, found = self.automaton, [[] for _ in self.automaton.link]
        for state in sorted(range(1, len(found)), key=tree.length.__getitem__):
            shorter = tree.length[tree.link[state]]
            found[state] = found[tree.link[state]] + [
                (number, size) for number, size in enumerate(self.sizes[: self.phrases])
                if shorter < size <= tree.length[state] and (number, size) in tree.ends[state]
            ]
        return found

    def stretches(self, hashes: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int]]]:
        """Numbers of all words, and the stretches of them in which matches can lie."""
        word = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        known = self.vocabulary[word] == hashes
        beside = known[:-1] & known[1:]
        edges = before[1:-1]
        beside[edges[(edges > 0) & (edges < len(hashes))] - 1] = False
        place = np.flatnonzero(beside)
        place = place[self.pairs[0, word[place], word[place + 1]]]
        if not len(place):
            return word, []
        first = np.flatnonzero(np.diff(place, prepend=-2) > 1)
        phrase = np.add.reduceat(self.pairs[1, word[place], word[place + 1]].astype(np.int64), first) > 0
        begin, end = place[first], place[np.append(first[1:], len(place)) - 1] + 2
        keep = phrase | (end - begin >= LEAST_MATCH)
        return word, list(zip(begin[keep].tolist(), end[keep].tolist()))

    def matches(self, words: np.ndarray, begin: int, end: int) -> tuple[list[tuple], list[tuple]]:
        """(phrase, start, end) of all phrases, and (text, start, end, start in the text) of all long matches."""
        phrases, texts = [], []
        read = [*self.automaton.stream(words[begin:end].tolist()), (0, 0)]
        for place, ((state, length), (_, following)) in enumerate(zip(read, read[1:]), start=begin + 1):
            phrases += [(number, place - size, place) for number, size in self.whole[state] if size <= length]
            if length >= LEAST_MATCH and following <= length:
                texts += [
                    (number, place - length, place, stop - length)
                    for number, stop in self.automaton.ends[state] if number >= self.phrases
                ]
        return phrases, texts

    def chain(self, size: int, matches: list[tuple[int, int, int]]) -> list[tuple[int, int, float]]:
        """(start, end, share) of quotations of one text of ``size`` words from its (start, end, start in the text)."""
        spans: list[tuple[int, int, float]] = []
        chains: list[tuple[int, int, int, int]] = []
        for start, end, place in sorted(matches):
            covered, origin = end - start, start
            # What lies further back is too far away, whatever its length.
            chains = [c for c in chains if c[1] >= start - GAP]
            for begun, ended, stop, words in chains:
                skip = max(ended - start, stop - place, 0)
                if skip < end - start and words + end - start - skip > covered:
                    covered, origin = words + end - start - skip, begun
            chains.append((origin, end, place + end - start, covered))
            share = min(1.0, covered / size)
            if share < COVERED:
                continue
            if spans and origin < spans[-1][1]:
                if share <= spans[-1][2]:
                    continue
                spans.pop()
            spans.append((origin, end, share))
        return spans

    def scan(self, texts: pa.Array) -> tuple[np.ndarray, list[list[tuple[str, int, int, float, bool]]]]:
        """Words of every text, and its spans: label, start, end, share of the licence text, whether a phrase."""
        hashes, before = text_words(texts)
        words, stretches = self.stretches(hashes, before)
        spans: list[list[tuple[str, int, int, float, bool]]] = [[] for _ in range(len(texts))]
        quoted: dict[tuple[int, int], list[tuple[int, int, int]]] = {}
        row = np.searchsorted(before, [begin for begin, _ in stretches], side="right") - 1
        for text, (begin, end) in zip(row.tolist(), stretches):
            phrases, long = self.matches(words, begin, end)
            offset = int(before[text])
            spans[text] += [(self.labels[n], a - offset, b - offset, 1.0, True) for n, a, b in phrases]
            for number, a, b, place in long:
                quoted.setdefault((text, number), []).append((a - offset, b - offset, place))
        for (text, number), matches in quoted.items():
            found = self.chain(self.sizes[number], matches)
            spans[text] += [(self.labels[number], a, b, share, False) for a, b, share in found]
        return np.diff(before), [sorted(found, key=lambda span: (span[1], span[2], span[0])) for found in spans]


SPANS = "array<struct<label: string, start: bigint, end: bigint, share: double, phrase: boolean>>"


def find_licenses(
    docs: DataFrame, texts: Sequence[tuple[str, str]] = LICENSE_TEXTS, phrases: Sequence[tuple[str, str]] = LICENSE_PHRASES
) -> DataFrame:
    """(doc_id, n_words, spans) for every row of ``docs`` (doc_id, text).

    A span has its label, its words from ``start`` up to ``end`` (from 0, end
    exclusive), the ``share`` of the licence text that it covers, and whether it
    is one of the ``phrases``.
    """
    scanner = Scanner(texts, phrases)
    kind = pa.list_(pa.struct([
        ("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("share", pa.float64()), ("phrase", pa.bool_())
    ]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                n_words, spans = scanner.scan(part.column("text"))
                names = kind.value_type.names
                rows = [[dict(zip(names, span)) for span in found] for found in spans]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(rows, kind)], ["doc_id", "n_words", "spans"]
                )

    id_kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {id_kind}, n_words bigint, spans {SPANS}")
