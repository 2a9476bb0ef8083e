"""Licence scans against plain matching, on made-up texts and real licence sentences."""

from __future__ import annotations

import random
import re

from screenmart.llm import licenses
from screenmart.llm.jobs import licensed_documents
from screenmart.llm.license_texts import LICENSE_PHRASES, LICENSE_TEXTS

MIT = next(text for label, text in LICENSE_TEXTS if label == "mit" and len(text) > 100)


def test_automaton_tells_the_longest_match_at_every_word():
    draw = random.Random(2)
    texts = [[draw.randint(0, 3) for _ in range(draw.randint(1, 12))] for _ in range(12)]
    automaton = licenses.SuffixAutomaton(texts)
    words = [draw.randint(0, 4) for _ in range(400)]
    for place, (state, length) in enumerate(automaton.stream(words), start=1):
        ends = {}
        for size in range(1, 13):
            run = words[max(place - size, 0) : place]
            found = {(n, i + size) for n, t in enumerate(texts) for i in range(len(t)) if len(run) == size and t[i : i + size] == run}
            if found:
                ends[size] = found
        assert length == max(ends, default=0)
        assert not length or automaton.ends[state] == ends[length]


def plain_row(text: str | None) -> tuple:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = [
        (i, label) for i in range(len(words)) for label, phrase in LICENSE_PHRASES
        if words[i : i + len(phrase.split())] == phrase.split()
    ]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({n for _, n in places}))


def test_phrases_quotations_and_clean_texts(spark, scratch):
    changed = MIT.replace("free of charge", "for no money at all").replace("merge, publish", "join")
    texts = {
        1: ("x " * 5 + "CC-BY all rights Reserved, cc by cc by", "cc-by,reserved"),
        2: ("GNU General Public License. " * 2000, "gpl"),
        3: ("Before. " + MIT.upper().replace(" ", "\n"), "mit"),
        4: ("And " + changed + " after", "mit"),
        5: (MIT[:60] + " and so on", ""),
        6: ("Released under the MIT License.", "mit"),
        7: ("Licensed under the Apache License, Version 2.0", "apache-2.0"),
        8: ("The rights of all. Public license general; cc", ""),
        9: (None, ""), 10: ("", ""), 11: ("by all rights", ""), 12: ("reserved", ""),
    }
    draw = random.Random(4)
    words = "all rights reserved cc by general public license the of Größe 7".split()
    texts |= {100 + i: (" ".join(draw.choices(words, k=60)), None) for i in range(50)}
    frame = spark.createDataFrame([(i, text) for i, (text, _) in texts.items()], "doc_id bigint, text string")
    frame.coalesce(1).write.parquet(f"{scratch}/documents.parquet")
    rows = {row.doc_id: row for row in licensed_documents(spark, scratch).collect()}
    assert len(rows) == len(texts)
    for i, (text, labels) in texts.items():
        assert tuple(rows[i])[1:6] + (rows[i].base_labels,) == plain_row(text) + (plain_row(text)[-1],)
        assert labels is None or rows[i].labels == labels
        assert (rows[i].score >= licenses.COVERED) == bool(rows[i].labels) and rows[i].score <= 1


def test_spans_of_changed_quotations(spark):
    changed = "One two " + MIT.replace("free of charge", "for no money at all")
    docs = spark.createDataFrame([(1, changed), (1, changed), (None, "none")], "doc_id bigint, text string")
    found = licenses.find_licenses(docs).collect()
    assert sorted(len(row.spans) for row in found) == [0, 1, 1]
    (span,) = found[0].spans
    assert (span.label, span.start, span.end, span.phrase) == ("mit", 2, found[0].n_words, False) and 0.9 < span.share < 1
    assert licenses.find_licenses(docs.limit(0)).count() == 0
