"""Corpus operators against plain versions that try every case; all rows are made up for the tests."""

import itertools
import math
import random
import struct
from types import SimpleNamespace

import numpy as np
import xxhash

from thermotill.llm.decontamination import find_contamination
from thermotill.llm.maintext import KINDS, MainTextModel
from thermotill.llm.sharding import shard_documents


def test_node_marginals_equal_summing_over_all_labellings():
    rng = np.random.default_rng(3)
    for size in (1, 2, 6, 10):
        model = MainTextModel(np.log(rng.random((KINDS, 2))), np.log(rng.random((2, 2))))
        parent = [-1, *(int(rng.integers(0, node)) for node in range(1, size))]
        depth = [0]
        for node in range(1, size):
            depth.append(depth[parent[node]] + 1)
        kind = rng.integers(0, KINDS, size).tolist()
        weights, main = 0.0, np.zeros(size)
        for states in itertools.product((0, 1), repeat=size):
            score = sum(model.nodes[kind[node], state] for node, state in enumerate(states))
            score += sum(model.edges[states[parent[node]], states[node]] for node in range(1, size))
            weights += math.exp(score)
            main += math.exp(score) * np.array(states)
        found = model.marginals(SimpleNamespace(parent=parent, depth=depth, kind=kind))
        assert np.allclose(found, main / weights)


def plain_shard(key, weights):
    """The shard with the highest score, each hashed on its own."""
    scores = []
    for shard, weight in enumerate(weights):
        first = xxhash.xxh64(struct.pack("<q", key), seed=42).intdigest()
        number = xxhash.xxh64(struct.pack("<i", shard), seed=first).intdigest()
        scores.append(weight / -math.log(((number >> 11) + 0.5) / 2**53))
    return scores.index(max(scores))


def test_shards_equal_scoring_every_shard(spark):
    keys = [0, -1, 2**62, *range(10, 900, 7)]
    weights = [1.0, 2.0, 0.5, 4.0, 1.0]
    documents = spark.createDataFrame([(key, "text") for key in keys], "doc_id long, text string")
    for row in shard_documents(documents, weights).collect():
        assert row.shard == plain_shard(row.doc_id, weights)
        assert row.grown_shard == plain_shard(row.doc_id, [*weights, sum(weights) / 5])


def longest_shared_run(left, right):
    """Most neighbouring words that both lists have in the same order."""
    best, before = 0, [0] * (len(right) + 1)
    for word in left:
        runs = [0] * (len(right) + 1)
        for place, other in enumerate(right, 1):
            if word == other:
                runs[place] = before[place - 1] + 1
        best, before = max(best, *runs), runs
    return best


def test_leaks_equal_comparing_every_document_with_every_item(spark):
    rng = random.Random(21)
    words = [f"{a}{b}{c}" for a, b, c in itertools.product("bdfgklmn", "aeiou", "prstvxyz")]
    items = [rng.choices(words, k=rng.randint(13, 50)) for _ in range(25)]
    texts = []
    for number in range(120):
        item = rng.choice(items)
        length = min(len(item), rng.randint(9, 18))
        start = rng.randint(0, len(item) - length)
        # Words outside the list stand around the passage, so it can't grow by chance.
        texts.append([f"before{number}"] * rng.randint(0, 40) + item[start : start + length] + [f"after{number}"] * rng.randint(0, 40))
    documents = spark.createDataFrame([(i, " ".join(own)) for i, own in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(own)) for i, own in enumerate(items)], "item_id long, text string")
    found = {(row.doc_id, row.item_id): row.n_matched for row in find_contamination(documents, benchmark).collect()}
    runs = {(i, j): longest_shared_run(own, item) for i, own in enumerate(texts) for j, item in enumerate(items)}
    expected = {pair: run for pair, run in runs.items() if run >= 13}
    assert found == expected and 20 < len(found) < 120
