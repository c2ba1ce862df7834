"""The trie of conversations against one built turn by turn."""

import hashlib
import random

import pytest

from motionlens.llm import prefix_trie


def _plain_trie(conversations: dict[int, list[tuple]]) -> list[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    rows = []
    for node, convs in members.items():
        under = [other for other in members if other[:len(node)] == node]
        children = [other for other in under if len(other) == len(node) + 1]
        leaves = [u for u in under if not any(len(o) == len(u) + 1 and o[:len(u)] == u for o in under)]
        saved = sum((len(members[u]) - 1) * len(u[-1][1]) for u in under if u)
        ends = ",".join(map(str, sorted(c for c in convs if len(conversations[c]) == len(node))))
        rows.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children),
                     len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.mark.parametrize("size", [20_000, 12])
def test_trie_equals_one_built_turn_by_turn(spark, monkeypatch, size):
    monkeypatch.setattr(prefix_trie, "CONTAINER_TURNS", size)
    monkeypatch.setattr(prefix_trie, "TILE_TURNS", 2 * size)
    draw = random.Random(6)
    # Invented turns: few texts, so that beginnings and whole conversations repeat.
    turns = lambda count: [(draw.choice(["user", "assistant", ""]), draw.choice(["ja", "né", ""])) for _ in range(count)]
    long = turns(40)
    conversations = {k: turns(draw.randrange(1, 5)) for k in range(60)}
    conversations |= {k: long[:draw.choice((30, 40))] + turns(k % 2) for k in range(60, 80)}
    conversations |= {90: [], -3: []}
    rows = [(conv, turn or None, role or None, text or None, 7)
            for conv, said in conversations.items() for turn, (role, text) in enumerate(said)]
    draw.shuffle(rows)
    rows.append((None, 1, "user", "left out", 7))
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, node int")
    ids = spark.createDataFrame([(90,), (-3,), (1,), (1,)], "conv_id long")
    found = prefix_trie.build_trie(table, ids).collect()
    assert sorted(map(tuple, found), key=str) == _plain_trie(conversations)


def test_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert prefix_trie.build_trie(none).count() == 0
