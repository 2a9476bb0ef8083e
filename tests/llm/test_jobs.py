"""What the corpus jobs and the pipeline's stages return for one small folder, against plain Python."""

from __future__ import annotations

import hashlib
import os
import random
import tempfile
import zlib
from collections import defaultdict

import numpy as np
import pytest

import corpus_pipeline
from screenmart.llm import jobs

SYMBOLS = set(b"!#$%&*+/<=>@[\\]^_`{|}~")


def made_documents() -> list[tuple[int, str | None, str | None, str]]:
    """Prose and junk from three sources and none, with copies, a shared passage, an address and odd texts."""
    pick = random.Random(3)
    vocabulary = [a + b for a in ("ra", "so", "mi", "ble", "tun", "Ka") for b in ("in", "ter", "low", "da", "ne.", "st,")]
    prose = [" ".join(pick.choices(vocabulary, k=pick.randrange(60, 140))) for _ in range(36)]
    junk = [" ".join(pick.choices(["BUY", "$$$", "100%", "NOW!!!", "4U"], k=pick.randrange(40, 90))) for _ in range(20)]
    passage = " ".join(pick.choices(vocabulary, k=60))
    prose += [f"{prose[1]} {passage} {prose[2]}", f"{prose[3]} {passage} {prose[4]}", prose[0], prose[0], f"{prose[7]} more"]
    # An invented address, of a domain that is kept for examples.
    prose.append(f"ask jo@example.org or 10.0.0.1 {prose[5]} {prose[6]}")
    texts = [*prose, *junk, "", None, "one"]
    return [(i, t, (None, "b", "a", "c", "a")[i % 5], "kept") for i, t in enumerate(texts, start=1)]


ROWS = made_documents()
TEXTS = {i: text or "" for i, text, _, _ in ROWS}
LABELS = {i: int("$" not in text and "BUY" not in text) for i, text in TEXTS.items() if i % 7 and len(text) > 3}


@pytest.fixture(scope="module")
def folder(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # The last column has the name of one that a stage works with.
    docs = spark.createDataFrame(ROWS, "doc_id bigint, text string, source string, score string")
    docs.repartition(2).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(list(LABELS.items()), "doc_id bigint, quality int").write.parquet(f"{path}/labels.parquet")
    return path


def statistics(text: str) -> list[float]:
    data, words = text.encode(), text.encode().split()
    n = len(words)
    length = len(data) - max(n - 1, 0)
    triples = list(zip(words, words[1:], words[2:]))
    repeats = len(triples) - len(set(triples)) if n > 3 else 0

    def share(count, of):
        return ((count + 0.1) / (of + 10)) ** 0.5

    return [
        share(sum(65 <= c <= 90 for c in data), length), share(sum(c in SYMBOLS for c in data), n),
        share(sum(48 <= c <= 57 for c in data), length), np.log((length + 50) / (n + 10)),
        share(sum(a == b for a, b in zip(words, words[1:])), n), ((repeats + 0.1) / (n + 40)) ** 0.5,
        np.log((n + 20) / (data.count(b"\n") + 1)) / 10,
    ]


def test_quality_is_the_posterior_of_two_normal_densities(spark, folder):
    held_out = {i: zlib.crc32(str(i).encode()) % 4 == 2 for i in TEXTS}
    known = {c: np.array([statistics(TEXTS[i]) for i, q in LABELS.items() if q == c and not held_out[i]]) for c in (0, 1)}
    total = sum(map(len, known.values()))
    pooled = sum(np.cov(x.T, bias=True) * len(x) for x in known.values()) / total
    floor = np.eye(7) * (1e-6 + 1e-3 * np.trace(pooled) / 7)

    def density(point, x):
        spread, away = np.cov(x.T, bias=True) / 2 + pooled / 2 + floor, point - x.mean(axis=0)
        return np.log(len(x) / total) - (np.linalg.slogdet(spread)[1] + away @ np.linalg.inv(spread) @ away) / 2

    rows = jobs.document_quality(spark, folder).collect()
    assert sorted(r.doc_id for r in rows) == sorted(TEXTS)
    for r in rows:
        bad, good = (density(np.array(statistics(TEXTS[r.doc_id])), known[c]) for c in (0, 1))
        assert r.score == pytest.approx(1 / (1 + np.exp(np.clip(bad - good, -500, 500))), abs=1e-6)
        assert (r.held_out, r.predicted) == (held_out[r.doc_id], int(r.score >= 0.7))


def test_sources_weigh_three_one_two_in_order_of_their_names(spark, folder):
    sizes = defaultdict(int)
    for i, text, source, _ in ROWS:
        sizes[source] += len(TEXTS[i].split())
    weights = {"a": 3, "b": 1, "c": 2, None: 3}
    targets, free, left = {}, dict(weights), 1.5 * sum(sizes.values())
    while True:
        rate = left / sum(free.values())
        full = [s for s, w in free.items() if w * rate > 2 * sizes[s]]
        if not full:
            break
        for source in full:
            targets[source] = 2 * sizes[source]
            left -= targets[source]
            del free[source]
    targets |= {s: w * rate for s, w in free.items()}
    source_of = {i: source for i, _, source, _ in ROWS}
    taken = defaultdict(int)
    for r in jobs.mixed_sources(spark, folder).collect():
        source = source_of[r.doc_id]
        assert (r.size, r.source_size) == (len(TEXTS[r.doc_id].split()), sizes[source])
        assert r.target == pytest.approx(targets[source]) and r.taken in (0, r.size, 2 * r.size)
        taken[source] += r.taken
    assert all(abs(taken[s] - targets[s]) <= 2 * 300 for s in sizes)


def test_digest_of_what_is_left_without_repeated_passages(spark, folder):
    first, words = {}, {i: text.split() for i, text in TEXTS.items()}
    for i in sorted(words):
        for at in range(len(words[i]) - 49):
            first.setdefault(tuple(words[i][at : at + 50]), i)
    rows = {r.doc_id: r for r in jobs.without_repeated_passages(spark, folder).collect()}
    for i, own in words.items():
        gone = {at + k for at in range(len(own) - 49) if first[tuple(own[at : at + 50])] < i for k in range(50)}
        kept = " ".join(word for at, word in enumerate(own) if at not in gone)
        expected = (len(own), len(gone), hashlib.sha256(kept.encode()).hexdigest())
        assert (rows[i].n_words, rows[i].n_removed, rows[i].kept_sha256) == expected


def test_checksums_of_packed_pieces(spark, folder):
    from tokenizers import Tokenizer

    tokenizer, seen, places = Tokenizer.from_file(jobs.tokenizer_file()), defaultdict(int), set()
    ids = {i: np.array([*tokenizer.encode(t, add_special_tokens=False).ids, 1], "<u4") for i, t in TEXTS.items()}
    for r in jobs.packed_sequences(spark, folder).collect():
        piece = ids[r.doc_id][r.start : r.start + r.length]
        assert (len(piece), zlib.crc32(piece.tobytes()), len(ids[r.doc_id])) == (r.length, r.ids_crc32, r.doc_tokens)
        assert r.length & (r.length - 1) == 0 and r.offset == 0 and r.sequence_id not in places
        places.add(r.sequence_id)
        seen[r.doc_id] += r.length
    assert seen == {i: len(own) for i, own in ids.items()}


def test_places_and_digest_of_personal_data(spark, folder):
    rows = {r.doc_id: r for r in jobs.private_data(spark, folder).collect()}
    assert sorted(rows) == sorted(TEXTS)
    (i,) = (i for i, text in TEXTS.items() if "@" in text)
    assert (rows[i].n_email, rows[i].n_ip, rows[i].n_card, rows[i].n_phone) == (1, 1, 0, 0)
    assert rows[i].base_sha256 == hashlib.sha256(b"email:4:18,ip:22:30").hexdigest()
    assert {"email:4:18", "ip:22:30"} <= set(rows[i].spans.split(","))


def test_every_stage_of_the_pipeline_takes_effect(spark, folder):
    docs, left = spark.read.parquet(f"{folder}/documents.parquet"), {}
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, folder)
        assert name == "packing" or result.columns == docs.columns
        result.write.parquet(os.path.join(out, name))
        docs = spark.read.parquet(os.path.join(out, name))
        left[name] = docs.collect()
    good = {r.doc_id for r in left["quality"]}
    assert {i for i, q in LABELS.items() if q} <= good and not good & {i for i, q in LABELS.items() if not q}
    # The first text stands three times, and one text differs by a word; the later ones go, and all others stay.
    copies = {i for i, text in TEXTS.items() if text in (TEXTS[1], f"{TEXTS[8]} more")} - {1}
    assert len(copies) == 3 and {r.doc_id for r in left["near duplicates"]} == good - copies
    assert {r.doc_id for r in left["personal data"]} == good - copies
    assert not any("@" in (r.text or "") for r in left["personal data"])
    assert {r.score for r in left["mixing"]} == {"kept"}
    assert {r.doc_id for r in left["packing"]} == {r.doc_id for r in left["mixing"]} <= good - copies


def test_stages_take_an_empty_table(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).isEmpty()
