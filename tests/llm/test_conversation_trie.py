"""The tree of shared beginnings against one built turn by turn. All chat turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from tickerlake.llm import conversation_trie
from tickerlake.llm.conversation_trie import build_trie, with_ends_digest

SCHEMA = "conv_id long, turn int, role string, text string, node string, part int"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """All nodes, each from the list of its members."""
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    children = {node: [x for x in members if len(x) == len(node) + 1 and x[:-1] == node] for node in members}

    def below(node):
        return [node] + [x for child in children[node] for x in below(child)]

    out = []
    for node, convs in members.items():
        tree = below(node)
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        out.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children[node]),
                    sum(not children[x] for x in tree),
                    sum((len(members[x]) - 1) * len(x[-1][1]) for x in tree if x),
                    hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def found(spark, conversations, more=None) -> list[tuple]:
    rows = [(c, i, role, text, "x", 0) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long") if more is None else more
    nodes = with_ends_digest(build_trie(spark, spark.createDataFrame(rows, SCHEMA), ids))
    return sorted((tuple(r) for r in nodes.select(COLUMNS).collect()), key=str)


@pytest.mark.parametrize("part_turns", [7, 100_000])
def test_nodes_equal_a_plain_tree(spark, monkeypatch, part_turns):
    """Also when nodes reach over many parts."""
    monkeypatch.setattr(conversation_trie, "PART_TURNS", part_turns)
    pick = random.Random(3)
    words = ["hi", "yes", "", "größer 🙂", "a much longer answer"]
    conversations = {i: [(pick.choice(["user", "bot"]), pick.choice(words[:2 + i % 4]))
                         for _ in range(pick.choice([0, 1, 2, 3, 3, 4, 9]))] for i in range(150)}
    conversations |= {i: [("user", "hi")] * 12 for i in range(1000, 1040)}
    assert found(spark, conversations) == plain_trie(conversations)


def test_order_of_turns_and_nulls(spark):
    rows = [(5, 2, "bot", "b"), (5, None, None, None), (6, 9, "bot", "b"), (6, 1, "", ""), (None, 1, "user", "lost")]
    turns = spark.createDataFrame([(*r, "x", 0) for r in rows], SCHEMA)
    got = with_ends_digest(build_trie(spark, turns)).select(COLUMNS).collect()
    assert sorted(map(tuple, got), key=str) == plain_trie({5: [("", ""), ("bot", "b")], 6: [("", ""), ("bot", "b")]})


def test_no_conversations(spark):
    assert found(spark, {}) == []
    assert found(spark, {4: []}) == plain_trie({4: []})
