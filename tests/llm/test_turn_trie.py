"""The trie of conversations against one built turn by turn, on made-up conversations."""

from __future__ import annotations

import hashlib
import random

import pytest

from screenmart.llm import turn_trie


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    children: dict[tuple, list[tuple]] = {node: [] for node in members}
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        saved[node] = own + sum(saved[c] for c in children[node])
    out = set()
    for node, ids in members.items():
        ends = sorted(i for i in ids if len(conversations[i]) == len(node))
        digest = hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()
        parent = min(members[node[:-1]]) if node else None
        out.add((min(ids), len(node), parent, len(ids), len(children[node]), leaves[node], saved[node], digest))
    return out


@pytest.mark.parametrize("range_turns", [40, 700, turn_trie.RANGE_TURNS])
def test_trie_equals_one_built_turn_by_turn(spark, range_turns):
    draw = random.Random(8)
    # Made-up turns of few words, so that openings repeat; some conversations are longer than a matrix.
    said = {i: [(draw.choice("ua"), "x" * draw.randint(0, 2)) for _ in range(draw.choice([0, 1, 3, 5, 20]))] for i in range(150)}
    long = [("u", f"turn {i}") for i in range(60)]
    said |= {200 + i: long[: 48 + i % 4] for i in range(30)} | {300 + i: list(long[:3]) for i in range(60)}
    said |= {-5: [("u", "é\n")], turn_trie.NO_ID: [("", "")]}
    rows = [(None if i == turn_trie.NO_ID else i, [(r or None, t or None) for r, t in turns] or None, 1) for i, turns in said.items()]
    frame = spark.createDataFrame(rows, "conv_id bigint, turns array<struct<role: string, text: string>>, depth int")
    found = [tuple(row) for row in turn_trie.prefix_trie(frame.repartition(3), range_turns).collect()]
    assert set(found) == plain_trie(said) and len(found) == len(set(found))


def test_turnless_and_absent_conversations(spark):
    schema = "conv_id bigint, turns array<struct<role: string, text: string>>"
    frame = spark.createDataFrame([(4, []), (3, None), (5, [])], schema)
    digest = hashlib.sha256(b"3,4,5").hexdigest()
    assert [tuple(r) for r in turn_trie.prefix_trie(frame, 1).collect()] == [(3, 0, None, 3, 0, 1, 0, digest)]
    assert turn_trie.prefix_trie(frame.limit(0)).count() == 0


def test_turns_are_gathered_in_order(spark):
    rows = [(1, 2, "a", "y"), (1, None, "u", None), (1, 0, None, "x"), (2, 0, "u", "z"), (2, 0, "u", "z")]
    found = turn_trie.conversation_turns(spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string"))
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in found.collect()} == {
        1: [("u", ""), ("", "x"), ("a", "y")], 2: [("u", "z"), ("u", "z")],
    }
