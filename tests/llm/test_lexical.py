"""Ranked search against a plain scoring of every document for every item, on made-up rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from screenmart.llm import lexical


def terms(text: str | None) -> list[str]:
    folded = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", folded)


def plain_search(docs: list[tuple], items: list[tuple], k: int) -> set[tuple]:
    counts = [(i, Counter(terms(text))) for i, text in docs]
    counts = [(i, c) for i, c in counts if c]
    n_docs, n_terms = len(counts), sum(sum(c.values()) for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    wanted: dict = {}
    for item, text in items:
        wanted.setdefault(item, set()).update(terms(text))
    out = set()
    for item, words in wanted.items():
        scored = []
        for doc, c in counts:
            m = 50 + 50 * sum(c.values()) * n_docs // n_terms
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
                for t in words if c[t]
            )
            if score > 0:
                scored.append((-score, doc is None, doc or 0, doc))
        scored.sort(key=lambda row: row[:3])
        out |= {(item, rank, doc, -s) for rank, (s, _, _, doc) in enumerate(scored[:k], start=1)}
    return out


def made_texts(draw: random.Random, n: int, longest: int, even: bool = False) -> list[str]:
    """Texts of made-up words, few of them frequent unless ``even``."""
    words = [f"w{i}" for i in range(60)] + ["Ärger", "ärger", "x-y", "don't"]
    weight = [1 if even else 1 / (i + 1) for i in range(len(words))]
    return [" ".join(draw.choices(words, weight, k=draw.randint(1, longest))) for _ in range(n)]


def test_lists_are_skipped_without_loss(monkeypatch):
    monkeypatch.setattr(lexical, "RUN", 8)
    draw = random.Random(5)
    docs = list(enumerate(made_texts(draw, 400, 40)))
    asked = list(enumerate(made_texts(draw, 25, 12, even=True)))
    items = lexical.Items(pa.table({"item_id": [i for i, _ in asked], "text": [t for _, t in asked]}))
    texts = pa.array([t for _, t in docs])
    length, keys, _ = items.postings(texts)
    held = np.bincount(keys // len(docs), minlength=len(items.vocabulary)).tolist()
    weights = np.array([math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * n + 1))) for n in held])
    block = lexical.Block(items, texts, weights, len(docs), int(length.sum()))
    found = set()
    for item, words in zip(items.ids.to_pylist(), items.terms):
        doc, score, best = block.search(words, np.zeros(0, np.int64), 10)
        assert sorted(score.tolist()) == best.tolist()
        found |= {(item, rank, d, s) for rank, (d, s) in enumerate(zip(doc.tolist(), score.tolist()), start=1)}
    assert found == plain_search(docs, asked, 10)


def test_search_equals_scoring_everything(spark):
    draw = random.Random(3)
    docs = list(enumerate(made_texts(draw, 300, 60)))
    # Copies that tie, texts without terms, a very long one and a null id.
    docs += [(1000 + i, docs[7][1].upper()) for i in range(30)]
    docs += [(2000, None), (2001, ""), (2002, "-- !"), (2003, "w1 w50 " * 4000), (None, "w3 w59 W59")]
    items = list(enumerate(made_texts(draw, 20, 25, even=True)))
    items += [(50, None), (51, "absent"), (52, "w3 w59"), (52, "w40"), (None, docs[7][1])]
    frame = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id bigint, text string, score int").repartition(5)
    asked = spark.createDataFrame(items, "item_id bigint, text string")
    found = [tuple(r) for r in lexical.search(frame, asked, k=10).collect()]
    assert set(found) == plain_search(docs, items, 10) and len(found) == len(set(found))


def test_search_of_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id bigint, text string")
    items = spark.createDataFrame([("q", "a b")], "item_id string, text string")
    assert [tuple(r)[:3] for r in lexical.search(docs, items).collect()] == [("q", 1, 1)]
    assert lexical.search(docs.limit(0), items).count() == 0
    assert lexical.search(docs, items.limit(0)).columns == ["item_id", "rank", "doc_id", "score"]
