import hashlib

import numpy as np
import pytest

from workforce.llm import conversation_trie
from workforce.llm.conversation_trie import prefix_trie


def plain_trie(conversations):
    """Every beginning of every conversation in a dictionary; ids ascend, None first."""
    smallest = lambda ids: min(ids, key=lambda c: (c is not None, c or 0))
    nodes = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:depth]), []).append(conv_id)
    parents = {node[:-1] for node in nodes if node}
    leaves, saved = dict.fromkeys(nodes, 0), dict.fromkeys(nodes, 0)
    for node, members in nodes.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += node not in parents
            saved[node[:depth]] += (len(members) - 1) * len(node[-1][1]) if node else 0
    rows = set()
    for node, members in nodes.items():
        ends = sorted((c for c in members if len(conversations[c]) == len(node)), key=lambda c: (c is not None, c or 0))
        digest = hashlib.sha256(",".join("" if c is None else str(c) for c in ends).encode()).hexdigest()
        children = sum(1 for other in nodes if other and other[:-1] == node)
        parent = smallest(nodes[node[:-1]]) if node else None
        rows.add((smallest(members), len(node), parent, len(members), children, leaves[node], saved[node], digest))
    return rows


def turn_rows(conversations):
    return [(c, k, role, text) for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]


SCHEMA = "conv_id long, turn long, role string, text string"


@pytest.mark.parametrize("band, depth", [(32, 6), (4, 40)])
def test_matches_a_plain_trie(spark, monkeypatch, band, depth):
    # Made-up chats of few different turns, many of them copies or beginnings of others; low bands make for several levels.
    monkeypatch.setattr(conversation_trie, "_BAND", band)
    pick = np.random.default_rng(band)
    stems = [[("user", "é" * int(n)) for n in pick.integers(0, 3, depth)] for _ in range(3)]
    chats = {}
    for c in range(60):
        stem, cut = stems[c % 3], int(pick.integers(0, depth + 1))
        chats[c * 7] = [*stem[:cut], *(("assistant", "x" * int(n)) for n in pick.integers(0, 2, pick.integers(0, 4)))]
    rows = spark.createDataFrame(turn_rows(chats), SCHEMA)
    ids = spark.createDataFrame([(c,) for c in chats], "conv_id long")
    found = prefix_trie(rows, ids).collect()
    assert {tuple(r) for r in found} == plain_trie(chats) and len(found) == len({tuple(r) for r in found})


def test_odd_rows(spark):
    rows = [
        (1, None, "user", "first"), (1, 0, None, None), (1, 0, None, None), (2, None, "user", "first"), (2, 5, "", ""), (None, 1, "user", "first"),
        (3, 1, "userf", "irst"), (2**40, 1, "user", "first"),
    ]
    chats = {1: [("user", "first"), ("", ""), ("", "")], 2: [("user", "first"), ("", "")], 3: [("userf", "irst")]}
    chats |= {None: [("user", "first")], 2**40: [("user", "first")]}
    # The extra columns have names that the job uses itself.
    turns = spark.createDataFrame([(*r, 1, "y") for r in rows], SCHEMA + ", i int, kx string")
    assert {tuple(r) for r in prefix_trie(turns).collect()} == plain_trie(chats)
    assert prefix_trie(turns.limit(0)).count() == 0


def test_many_conversations_end_in_one_node(spark):
    chats = {c: [("user", "hello")] for c in range(-700, 1500)}
    found = {tuple(r) for r in prefix_trie(spark.createDataFrame(turn_rows(chats), SCHEMA)).collect()}
    assert found == plain_trie(chats)
