"""Text operators against plain-Python versions, on made-up rows with nulls, empty texts, ties and copies."""

from __future__ import annotations

import os
import random
import re
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from screenmart.llm import likelihood, mixing, near_documents, packing, passages, privacy, quality
from screenmart.llm.hashing import byte_sums
from screenmart.llm.jobs import fold
from screenmart.llm.lattice import Lattice

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {c: c + 32 for c in range(65, 91)}
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def made_texts() -> list[tuple[int | None, str | None]]:
    """Random words, with exact and near copies, shared passages, odd rows and one long text."""
    pick = random.Random(5)
    vocabulary = [f"{a}{b}" for a in ("The", "rain", "é", "Ox", "x.") for b in ("", "ing", "’s", "42", "-")]
    texts = [" ".join(pick.choices(vocabulary, k=pick.randrange(1, 150))) for _ in range(60)]
    passage = " ".join(pick.choices(vocabulary, k=70))
    texts += [f"{texts[i]} {passage}\n{texts[i + 1]}" for i in range(8)]
    texts += [texts[0], texts[0].upper(), texts[5] + " more", "a b", "a b", "", "  \t", None, None]
    texts += [" ".join(pick.choices(vocabulary, k=9000)), "one" * 2000]
    return list(enumerate(texts, start=3)) + [(None, texts[1])]


@pytest.fixture(scope="module")
def docs(spark):
    # The last two columns have names that the operators use themselves.
    frame = spark.createDataFrame(made_texts(), "doc_id bigint, text string")
    return frame.withColumns({"source": F.when(F.col("doc_id") % 3 > 0, F.concat(F.lit("s"), F.col("doc_id") % 2)),
                              "row": F.lit(1), "score": F.lit("kept")}).repartition(3)


@pytest.fixture(scope="module")
def none(docs):
    return docs.limit(0)


def test_near_documents_match_all_pairs(docs, none):
    sets = {}
    for number, text in made_texts():
        words = WORDS.findall((text or "").translate(LOWER))
        grams = {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or {tuple(words)} - {()}
        sets[number] = grams
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in sets:
        for b in sets:
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)), key=lambda i: (i is None, i or 0))
                parent[high] = low
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_documents.link_documents(docs, tile=4).collect()}
    assert found == {i: (len(s), root(i)) for i, s in sets.items()}
    kept = near_documents.keep_one(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {root(i) for i in sets}
    assert near_documents.link_documents(none).count() == 0


def test_texts_without_an_id_of_their_own_are_documents(spark):
    pick = random.Random(8)
    a, b, c, d, e = (" ".join(f"w{pick.randrange(9999)}" for _ in range(60)) for _ in range(5))
    rows = [(1, a), (None, a + " more"), (None, b), (None, c), (None, c), (7, d), (7, e), (7, b + " more"), (None, None)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = Counter((r.doc_id, r.component_id) for r in near_documents.link_documents(frame).collect())
    assert found == {(1, 1): 1, (None, 1): 1, (None, 7): 1, (None, None): 3, (7, 7): 3}
    kept = Counter((r.doc_id, r.text) for r in near_documents.keep_one(frame).collect())
    assert kept == Counter([(1, a), (None, c), (7, d), (7, e), (7, b + " more"), (None, None)])


def test_repeated_windows_go(docs, none):
    words = {i: WORDS.findall(t or "") for i, t in made_texts()}
    order = sorted(words, key=lambda i: (i is None, i or 0))
    first = {}
    for i in order:
        for k in range(len(words[i]) - 49):
            first.setdefault(tuple(words[i][k : k + 50]), i)
    expected = {}
    for i in order:
        gone = set()
        for k in range(len(words[i]) - 49):
            if first[tuple(words[i][k : k + 50])] != i:
                gone |= set(range(k, k + 50))
        expected[i] = (len(gone), " ".join(w for k, w in enumerate(words[i]) if k not in gone))
    found = {r.doc_id: (r.n_removed, r.text) for r in passages.remove_repeats(docs).collect()}
    assert found == expected and any(n for n, _ in expected.values())
    assert passages.remove_repeats(none).count() == 0


def test_likelihoods_match_counts(docs, none):
    tokens = {i: WORDS.findall((t or "").translate(LOWER)) + [""] for i, t in made_texts()}
    counts = Counter(w for i, t in tokens.items() if i and i % 4 for w in t)
    total = sum(counts.values())
    scored = likelihood.score_texts(docs, F.col("doc_id") % 4 != 0, TOKENIZER).collect()
    assert len(scored) == len(tokens)
    for r in scored:
        base = sum(np.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in tokens[r.doc_id])
        assert (r.n_tokens, r.train_tokens) == (len(tokens[r.doc_id]), total)
        assert r.n_known == sum(counts[w] > 0 for w in tokens[r.doc_id])
        assert r.base_score == pytest.approx(base) and -1e6 < r.score < 0
    assert likelihood.score_texts(none, F.lit(True), TOKENIZER).count() == 0


def test_a_long_unseen_word_costs_what_its_pieces_do(spark):
    # Made up: one unspaced run of letters and digits that training never held.
    pick = random.Random(3)
    long = "".join(pick.choices("abcdefghijklmnopqrstuvwxyz0123456789", k=900))
    texts = [(1, "the rain"), (2, "the ox"), (3, long), (4, "")]
    frame = spark.createDataFrame(texts, "doc_id bigint, text string")
    scores = {r.doc_id: r.score for r in likelihood.score_texts(frame, F.col("doc_id") < 3, TOKENIZER).collect()}
    words = spark.createDataFrame([(bytearray(w, "ascii"), 1) for w in ("the", "rain", "ox")], "word binary, count bigint")
    lattice, data = Lattice(TOKENIZER), np.frombuffer(long.encode(), np.uint8)
    lattice.scores = likelihood.fitted_scores(words, TOKENIZER, likelihood.ROUNDS)
    pieces = lattice.log_probability(data, np.array([0]), np.array([len(data)]))[0]
    # Two of the six training tokens are ends; one is added to both outcomes.
    expected = (np.log(1 - 3 / 8) + np.log(likelihood.UNSEEN) + pieces) / np.log(10)
    assert pieces < -745 and scores[3] - scores[4] == pytest.approx(expected)


def test_lattice_sums_over_all_segmentations():
    lattice = Lattice(TOKENIZER)
    data = np.frombuffer(b"thinking", np.uint8)
    pieces = dict(zip(lattice.hashes.tolist(), np.exp(lattice.scores)))

    def probability(start):
        if start == len(data):
            return 1.0
        ends = np.arange(start + 1, len(data) + 1)
        keys = lattice.keys(byte_sums(data), np.full(len(ends), start), ends, ends == len(data)).tolist()
        return sum(pieces.get(key, 0.0) * probability(end) for key, end in zip(keys, ends))

    found = lattice.log_probability(data, np.array([0]), np.array([len(data)]))
    assert np.exp(found[0]) == pytest.approx(probability(0))


def test_pieces_hold_every_token_once(docs, none):
    from tokenizers import Tokenizer

    tokenizer, pieces = Tokenizer.from_file(TOKENIZER), defaultdict(list)
    rows = packing.pack(docs, TOKENIZER, longest=256).collect()
    assert len({r.sequence_id for r in rows}) == len(rows)
    for r in rows:
        assert r.length & (r.length - 1) == 0 and r.length <= 256 and r.offset == 0
        pieces[r.doc_id].append((r.start, np.frombuffer(r.token_ids, "<u4").tolist()))
    for number, text in made_texts():
        joined = [i for _, ids in sorted(pieces[number]) for i in ids]
        assert joined == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
    assert packing.pack(none, TOKENIZER).count() == 0


def test_mix_meets_its_targets(spark, docs, none):
    rows = mixing.mix(docs).collect()
    assert len(rows) == len(made_texts())
    sizes, targets, taken, largest = Counter(), {}, Counter(), Counter()
    for r in rows:
        assert r.size == len(WORDS.findall(r.row.text or "")) and 0 <= r.copies <= 2
        sizes[r.row.source] += r.size
        taken[r.row.source] += r.size * r.copies
        largest[r.row.source] = max(largest[r.row.source], r.size)
        targets[r.row.source] = r.target
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    for source, target in targets.items():
        assert target <= 2 * sizes[source] + 1e-6
        assert abs(taken[source] - target) <= 2 * largest[source]
    again = {(r.row.doc_id, r.copies) for r in mixing.mix(docs.repartition(5)).collect()}
    assert again == {(r.row.doc_id, r.copies) for r in rows}
    assert mixing.repeat(mixing.mix(docs)).columns == docs.columns
    assert mixing.mix(none).count() == 0


def test_entities_match_plain_patterns(spark):
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def holds(kind, value):
        digits = re.sub("[^0-9]", "", value)
        if kind == "ip":
            return all(int(part) <= 255 for part in value.split("."))
        if kind == "card":
            doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
            return 13 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    # Made-up addresses and numbers, run together in ways that invite wrong matches.
    pick, parts = random.Random(2), ["a@b.c", "1.2.3.4", "4111 1111 1111 1111", "+1 (555) 123-4567", *" .-@_5é0+\n"]
    texts = ["".join(pick.choices(parts, k=pick.randrange(25))) for _ in range(1500)] + ["9" * 40000, "a." * 40000]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    for row in frame.select("text", privacy.entity_spans(F.col("text")).alias("spans")).collect():
        expected = [(k, m.start(), m.end()) for k, p in patterns.items() for m in re.finditer(p, row.text) if holds(k, m[0])]
        assert [(s.kind, s.start, s.end) for s in row.spans] == expected


def test_terms_that_reveal_an_entity_are_generalised(spark, docs, none):
    # Made up: "Quillfeather" stands beside one address only, in different company each time.
    after = ["stone", "tulip", "under", "violet", "water", "xylem", "yarrow", "zebra"]
    texts = [f"word Quillfeather jo@mail.example {w} again" for w in after]
    texts = [t.replace("word", w) for t, w in zip(texts, ["red", "blue", "pink", "teal"] * 2)]
    texts += [f"red blue pink teal again number {i} pat{i}@mail.example" for i in range(40)] + ["Ask Quillfeather, then", None]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").withColumn("spans", F.lit(0))
    clean = {r.doc_id: r.text for r in privacy.sanitise(frame).collect()}
    assert clean[48] == "Ask [name], then" and clean[49] is None
    assert not any("@" in t or "Quill" in t for t in clean.values() if t)
    assert clean[10] == "red blue pink teal again number 2 [email]"
    # Copies of one text are one piece of evidence.
    copies = spark.createDataFrame([(i, texts[0]) for i in range(30)] + [(99, "plain")], "doc_id bigint, text string")
    assert {s.kind for r in privacy.find_private(copies).collect() for s in r.spans} == {"email"}
    assert privacy.sanitise(docs).columns == docs.columns and privacy.sanitise(none).count() == 0


def test_revealing_terms_go_in_quotes_and_possessive_forms(spark):
    # Made up: one name beside one address, then alone in the forms that prose gives it.
    after = ["stone", "tulip", "under", "violet", "water", "xylem", "yarrow", "zebra"]
    texts = [f"{w} Quillfeather jo@mail.example {w} again" for w in after] * 8
    texts += [f"{' '.join(after)} again number {i} pat{i}@mail.example" for i in range(200)]
    forms = {
        "Quillfeather's hat": "[name]'s hat", "Quillfeather’s hat": "[name]’s hat", "'Quillfeather said": "'[name] said",
        "by 'Quillfeather'-": "by '[name]'-", "Quillfeather-Oak": "Quillfeather-Oak", "O'Quillfeather": "O'Quillfeather",
    }
    frame = spark.createDataFrame(list(enumerate([*texts, *forms, "x" * 40000, "x-" * 40000])), "doc_id bigint, text string")
    clean = {r.doc_id: r.text for r in privacy.sanitise(frame).collect()}
    assert [clean[len(texts) + i] for i in range(len(forms))] == list(forms.values())


def test_a_text_full_of_addresses_is_cleaned_in_time_and_columns_stay(spark):
    # Made-up addresses, far more than one part of a list holds; of overlapping entities the first gives its tag.
    many = " ".join(f"u{i}@mail.example é😀" for i in range(20_000))
    texts = [many, "at 1.2.3.4@mail.example, +1 (555) 123-4567", "plain", None]
    rows = [(i, t, f"r{i}", i, i) for i, t in enumerate(texts)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, _row string, _spans int, _id int")
    begun = time.monotonic()
    clean = sorted(privacy.sanitise(frame).collect())
    assert time.monotonic() - begun < 60
    assert [r.text for r in clean] == [
        " ".join(["[email] é😀"] * 20_000), "at [ip address], [phone number]", "plain", None
    ]
    assert [tuple(r)[2:] for r in clean] == [r[2:] for r in rows]
    spans = privacy.find_private(frame.where("doc_id = 0")).first().spans
    assert [(s.start, s.end) for s in spans] == [m.span() for m in re.finditer("u[0-9]+@mail.example", many)]
    kept = near_documents.keep_one(frame.unionByName(frame))
    assert kept.columns == frame.columns and sorted(r["_row"] for r in kept.collect()) == ["r0", "r1", "r2", "r3"]


def test_copies_and_signatures_leave_a_term_its_evidence(spark):
    # Made-up names and addresses: one text has many copies, and one signature ends different texts.
    colours = ["red", "blue", "pink", "teal", "grey", "gold", "lime", "plum"]
    texts = [f"{c} Quillfeather jo@mail.example {c} again" for c in colours] + [f"{colours[0]} Quillfeather jo@mail.example {colours[0]} again"] * 200
    texts += [f"A {c} boat and a {c} house\nRegards, Fennimore\nfen@mail.example" for c in colours]
    texts += [f"Regards, a boat and house again number {i} pat{i}@mail.example" for i in range(40)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {s.value for r in privacy.find_private(frame).collect() for s in r.spans if s.kind == "term"}
    assert found == {"Quillfeather", "Fennimore"}


def test_discriminant_tells_held_out_junk(spark, docs, none):
    # Made-up prose and junk: shouted, repeated or full of signs.
    pick = random.Random(9)
    prose = [" ".join(pick.choices(["the", "grey", "cat", "sat", "on", "a", "warm", "mat"] + [f"w{i}" for i in range(99)], k=60)) for _ in range(120)]
    junk = [t.upper() + "!!" if i % 3 == 0 else " ".join(["spam"] * 80) if i % 3 == 1 else t.replace(" ", "$$$ ") for i, t in enumerate(prose)]
    rows = [(2 * i, t, 1) for i, t in enumerate(prose)] + [(2 * i + 1, t, 0) for i, t in enumerate(junk)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, quality int")
    model = quality.fit(frame.where("doc_id % 5 > 0"), frame.select("doc_id", "quality"))
    held = quality.score(frame.where("doc_id % 5 = 0"), model).collect()
    assert np.mean([(r.score >= 0.7) == r.quality for r in held]) > 0.95
    scored = quality.score(docs, model)
    assert all(0 <= r.score <= 1 for r in scored.collect()) and scored.count() == docs.count()
    unknown = quality.fit(docs, frame.select("doc_id", "quality").limit(0))
    assert {r.score for r in quality.score(docs, unknown).collect()} == {0.5}
    assert quality.score(none, model).count() == 0


def test_checksums_of_folds_are_those_of_decimal_ids(spark):
    rows = spark.range(50).select("id", fold("id", 7).alias("fold")).collect()
    assert all(r.fold == zlib.crc32(str(r.id).encode()) % 7 for r in rows)


def test_very_long_words_take_seconds_and_score_as_in_groups():
    lattice = Lattice(TOKENIZER)
    text = np.frombuffer(("Donaudampfschifffahrt/x9" * 12_000).encode(), np.uint8)
    started = time.monotonic()
    first, last = np.array([0]), np.array([len(text)])
    alone, counts = lattice.log_probability(text, first, last), lattice.expected_counts(text, first, last, np.ones(1))
    assert time.monotonic() - started < 60 and np.isfinite(alone).all()
    # Expected pieces cover the word exactly once.
    assert 12_000 < counts.sum() < len(text)
    some = np.arange(5) * 24
    together = lattice.log_probability(text, some, some + 300)
    one_by_one = [lattice.log_probability(text, some[i : i + 1], some[i : i + 1] + 300)[0] for i in range(5)]
    assert together == pytest.approx(one_by_one)
    by_group = lattice.expected_counts(text, some, some + 300, np.ones(5))
    assert by_group == pytest.approx(sum(lattice.expected_counts(text, some[i : i + 1], some[i : i + 1] + 300, np.ones(1)) for i in range(5)))
