"""The prefix trie against a plain-Python trie that holds every member of every node."""

import hashlib
import random

import pytest

from chanlake.llm.prefix_trie import build_trie

SCHEMA = "conv_id bigint, turn int, role string, text string"


def plain_trie(rows, others=()):
    said = {conversation: [] for conversation in others}
    for conversation, turn, role, text in rows:
        if conversation is not None:
            said.setdefault(conversation, []).append((turn is not None, turn or 0, role or "", text or ""))
    paths = {conversation: tuple(turn[2:] for turn in sorted(turns)) for conversation, turns in said.items()}
    members = {}
    for conversation, path in paths.items():
        for depth in range(len(path) + 1):
            members.setdefault(path[:depth], []).append(conversation)
    nodes = {}
    for path in sorted(members, key=len, reverse=True):
        children = [nodes[other] for other in nodes if len(other) == len(path) + 1 and other[:-1] == path]
        own = (len(members[path]) - 1) * len(path[-1][1]) if path else 0
        ends = ",".join(str(conversation) for conversation in sorted(members[path]) if paths[conversation] == path)
        nodes[path] = (min(members[path]), len(path), min(members[path[:-1]]) if path else None, len(members[path]),
                       len(children), sum(child[5] for child in children) or 1, own + sum(child[6] for child in children),
                       hashlib.sha256(ends.encode()).hexdigest())
    return sorted(nodes.values(), key=str)


def random_chats(seed, count):
    """Made-up conversations: one greeting starts most of them, and a third say exactly the same."""
    draw = random.Random(seed)
    for conversation in range(count):
        same = conversation % 3 == 0
        for turn in range(4 if same else draw.randrange(1, 7)):
            text = "hello" if turn == 0 and draw.random() < 0.8 or same else draw.choice(["a", "bb", "ccc é"])
            yield (conversation * 1000 - 5000, turn, "user" if turn % 2 == 0 else "assistant", text)


ODD = [(1, None, None, None), (1, 0, "user", "x"), (2, 0, "user", "x"), (2, 0, "user", "x"), (3, 5, "", ""),
       (None, 0, "user", "in no conversation"), (4, 0, "user", "long " * 100_000), (5, 0, "user", "long " * 100_000)]


@pytest.mark.parametrize("least", [1, 4, 100])
@pytest.mark.parametrize("rows", [ODD, list(random_chats(1, 60))], ids=["odd", "random"])
def test_nodes(spark, rows, least):
    turns = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'x' AS path", "7 AS depth")
    found = build_trie(turns, least=least).collect()
    assert sorted(map(tuple, found), key=str) == plain_trie(rows)


def test_conversations_without_turns(spark):
    rows = [(1, 0, "user", "x"), (9, 0, "user", "x")]
    others = spark.createDataFrame([(0,), (1,), (7,), (None,)], "conv_id bigint")
    found = build_trie(spark.createDataFrame(rows, SCHEMA), others).collect()
    assert sorted(map(tuple, found), key=str) == plain_trie(rows, others=[0, 1, 7])


def test_very_long_conversation(spark):
    rows = [(conversation, turn, "user", str(turn)) for conversation in (1, 2) for turn in range(3000)] + [(3, 0, "user", "0")]
    nodes = {node.depth: node for node in build_trie(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(nodes) == 3001
    assert (nodes[0].n_convs, nodes[1].n_convs, nodes[3000].n_convs) == (3, 3, 2)
    assert nodes[0].saved_tokens == 1 + sum(len(str(turn)) for turn in range(3000))


def test_no_conversations(spark):
    assert build_trie(spark.createDataFrame([], SCHEMA)).collect() == []
