"""Training texts from conversations, by a compiled chat template, and their reading back.

The default template brackets every turn by control strings that name its
role.  Control strings inside a turn's own text get a backslash after their
first sign (and strings that already hold backslashes there one more), so no
text can end a turn or open another, and the text can be read back exactly.

A conversation is one output row.  Its turns stand in order of ``turn``, null
first, then of role and text; repeated rows are repeated turns.  A null role or
text is read as empty.  Rows with a null conversation id form one conversation.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenmart.llm.chat_template import compile_template

TEMPLATE = (
    "{% for turn in turns %}"
    "{% if turn.role == 'user' %}[INST]{{ turn.text | escape }}[/INST]"
    "{% elif turn.role == 'assistant' %}<s>{% generation %}{{ turn.text | escape }}{% endgeneration %}</s>"
    "{% else %}[ROLE]{{ turn.role | escape }}[/ROLE][TEXT]{{ turn.text | escape }}[/TEXT]{% endif %}"
    "{% endfor %}"
)
NAMES = r"/?(?:s>|(?:INST|ROLE|TEXT)\])"
PLAIN = re.compile(rf"([<\[])(\\*)(?={NAMES})")
ESCAPED = re.compile(rf"([<\[])\\(\\*)(?={NAMES})")
TURN = re.compile(
    r"\[INST\](.*?)\[/INST\]|<s>(.*?)</s>|\[ROLE\](.*?)\[/ROLE\]\[TEXT\](.*?)\[/TEXT\]", re.S
)


def escape(text: str) -> str:
    return PLAIN.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2", text)


def format_chats(conversations: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """One row per conversation: conv_id, formatted, and loss_spans (code points, end exclusive).

    ``conversations`` has conv_id, turn, role and text; the template sees the
    list ``turns`` with ``role`` and ``text``.
    """
    turns = conversations.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns")
    )
    spoken = F.transform("turns", lambda t: F.struct(
        F.coalesce(t.role, F.lit("")).alias("role"), F.coalesce(t.text, F.lit("")).alias("text")
    ))

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chat = compile_template(template, escape)
        for batch in batches:
            texts, spans = [], []
            for turns in batch.column("turns"):
                text, marked = chat({"turns": turns.as_py()})
                texts.append(text)
                spans.append([{"start": a, "end": b} for a, b in marked])
            span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), pa.array(texts, pa.string()), pa.array(spans, span)],
                ["conv_id", "formatted", "loss_spans"],
            )

    kind = conversations.schema["conv_id"].dataType.simpleString()
    return turns.select("conv_id", spoken.alias("turns")).mapInArrow(
        render, f"conv_id {kind}, formatted string, loss_spans array<struct<start: bigint, end: bigint>>"
    )


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of every turn of a text that the default template made."""
    turns = []
    for user, assistant, role, text in (m.groups() for m in TURN.finditer(formatted)):
        if user is not None:
            turns.append(("user", unescape(user)))
        elif assistant is not None:
            turns.append(("assistant", unescape(assistant)))
        else:
            turns.append((unescape(role), unescape(text)))
    return turns


def read_back(chats: DataFrame) -> DataFrame:
    """``chats`` of :func:`format_chats` as conv_id, turns (role, text), loss_texts and formatted_chars."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        for batch in batches:
            texts = batch.column("formatted").to_pylist()
            turns = [[{"role": r, "text": t} for r, t in read_turns(text)] for text in texts]
            losses = [
                [unescape(text[s["start"] : s["end"]]) for s in spans]
                for text, spans in zip(texts, batch.column("loss_spans").to_pylist())
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), pa.array(turns, pair), pa.array(losses, pa.list_(pa.string())),
                 pa.array(map(len, texts), pa.int64())],
                ["conv_id", "turns", "loss_texts", "formatted_chars"],
            )

    kind = chats.schema["conv_id"].dataType.simpleString()
    return chats.mapInArrow(read, f"conv_id {kind}, turns array<struct<role: string, text: string>>, "
                                  "loss_texts array<string>, formatted_chars bigint")
