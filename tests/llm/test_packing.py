"""The tokenizer behind packing: what it remembers stays below its limit, and ids stay right."""

from __future__ import annotations

import os

import pyarrow as pa
from tokenizers import Tokenizer

from screenmart.llm import packing

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def test_remembered_words_stay_below_their_limit(monkeypatch):
    monkeypatch.setattr(packing, "CACHED_BYTES", 400_000)
    monkeypatch.setattr(packing, "ENCODED_WORDS", 700)
    words, plain = packing.WordTokenizer(TOKENIZER), Tokenizer.from_file(TOKENIZER)
    for batch in range(20):
        texts = [" ".join(f"{a}{batch}x{i:x}, Größe{a * i}" for i in range(300)) for a in "pqrst"] + ["", None]
        ids, bounds = words.encode(pa.array(texts))
        for text, a, b in zip(texts, bounds[:-1], bounds[1:]):
            assert ids[a:b].tolist() == plain.encode(text or "", add_special_tokens=False).ids
        # One batch may go beyond the limit; the next one then starts afresh.
        assert words.cached_bytes() < 1_000_000
    words.forget()
    assert words.cached_bytes() < 300_000
