"""The prefix trie against a dictionary of all beginnings; the chat turns are made up for the test."""

import hashlib
import random
import re

import pytest

from thermotill.llm.prefixtrie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, key long, path string, depth int"


def all_beginnings(conversations):
    """Nodes of the trie as a dictionary from the sequence of turns to the expected row."""
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append(conv)
    expected = []
    for path, convs in members.items():
        subtree = [other for other in members if other[: len(path)] == path]
        children = [other for other in subtree if len(other) == len(path) + 1]
        leaves = [p for p in subtree if not any(q[: len(p)] == p and len(q) == len(p) + 1 for q in members)]
        saved = sum((len(members[p]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", p[-1][1])) for p in subtree if p)
        ends = ",".join(str(conv) for conv in sorted(convs) if len(conversations[conv]) == len(path))
        parent = min(members[path[:-1]]) if path else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        expected.append((min(convs), len(path), parent, len(convs), len(children), len(leaves), saved, digest))
    return sorted(expected, key=str)


@pytest.mark.parametrize("block_rows", [3, 100_000])
def test_nodes_equal_all_beginnings(spark, block_rows):
    rng = random.Random(block_rows)
    texts = ["hi", "hi there", "", "a\tb\nc", "word " * 300, "é 日本"]
    conversations = {}
    for conv in range(120):
        turns = tuple((rng.choice(["user", "assistant"]), rng.choice(texts)) for _ in range(rng.choice([0, 1, 2, 3, 5, 9])))
        conversations[conv] = conversations[conv - 1] if conv % 3 == 0 and conv else turns
    rows = [
        (conv, turn if turn else None, role, text or None, 1, "p", 2)
        for conv, turns in conversations.items()
        for turn, (role, text) in enumerate(turns)
    ]
    rng.shuffle(rows)
    table = spark.createDataFrame([*rows, (None, 1, "user", "lost", 1, "p", 2)], SCHEMA)
    ids = spark.createDataFrame([(conv,) for conv in conversations], "conv_id long")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 5)
    try:
        found = [tuple(row) for row in prefix_trie(table, ids, block_rows).collect()]
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted(found, key=str) == all_beginnings(conversations)


def test_no_conversations_have_no_nodes(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).collect() == []
