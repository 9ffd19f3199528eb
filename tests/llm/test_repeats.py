"""Removal of repeated strings against comparing every window of every text."""

import random
import tracemalloc
from collections import Counter

import numpy as np
import pytest

from thermotill.llm import repeats
from thermotill.llm.repeats import remove_repeats, shared_prefixes

SCHEMA = "doc_id long, text string, key string, spot int, body string"


def plain_removal(texts, length):
    texts = [(text or "").encode() for text in texts]
    windows = Counter(text[i : i + length] for text in texts for i in range(len(text) - length + 1))
    expected = []
    for text in texts:
        gone = [False] * (len(text) + 2)
        for i in range(len(text) - length + 1):
            if windows[text[i : i + length]] > 1:
                gone[i + 1 : i + length + 1] = [True] * length
        edges = [i for i in range(len(text) + 1) if gone[i] != gone[i + 1]]
        expected.append((list(zip(edges[::2], edges[1::2])), bytes(b for i, b in enumerate(text) if not gone[i + 1])))
    return expected


def test_shared_prefixes_stop_at_the_length():
    rng = np.random.default_rng(1)
    for size in (1, 2, 30, 400):
        symbols = np.append(np.repeat(rng.integers(0, 3, size), 2), 9)
        order, shared = shared_prefixes(symbols, 6)
        suffixes = [symbols[i:].tolist() for i in order]
        assert suffixes == sorted(suffixes)
        for i in range(1, len(order)):
            same = next(k for k, (a, b) in enumerate(zip([*suffixes[i - 1], -1], [*suffixes[i], -2])) if a != b)
            assert shared[i] == min(same, 6)


@pytest.mark.parametrize("length, many_pieces", [(30, 2000), (30, 1), (7, 3), (400, 2000)])
def test_removal_equals_comparing_all_windows(spark, length, many_pieces):
    rng = random.Random(length + many_pieces)
    passages = ["".join(rng.choices("abcdé ", k=length * 2)) for _ in range(12)]
    texts = [None, "", "x", "a" * length, "ab" * length, "tie" * length, "tie" * length]
    for _ in range(150):
        parts = []
        for _ in range(rng.randint(0, 5)):
            passage = rng.choice(passages)
            cut = sorted(rng.choices(range(len(passage)), k=2))
            parts += [passage[cut[0] : cut[1]], "".join(rng.choices("abcdefgh", k=rng.randint(0, length)))]
        texts.append("".join(parts))
    rows = spark.createDataFrame([(i, text, "k", 1, "b") for i, text in enumerate(texts)], SCHEMA).repartition(4)
    found = {row.doc_id: row for row in remove_repeats(rows, length, many_pieces).collect()}
    assert sorted(found) == list(range(len(texts)))
    for i, (spans, kept) in enumerate(plain_removal(texts, length)):
        assert ([tuple(span) for span in found[i].spans], bytes(found[i].kept)) == (spans, kept), i


def test_long_texts_are_cut_into_steps(monkeypatch):
    data = np.frombuffer(random.Random(3).randbytes(5000), dtype=np.uint8)
    whole = next(repeats.pieces_of(data, np.array([0, 2500, 5000]), 40))
    monkeypatch.setattr(repeats, "STEP", 700)
    parts = list(repeats.pieces_of(data, np.array([0, 2500, 5000]), 40))
    assert sum(part["windows"].sum() for part in parts) == whole["windows"].sum() == 2 * (2500 - 39)
    assert set(whole["key"].tolist()) == {key for part in parts for key in part["key"].tolist()}


def test_equal_rows_and_no_rows(spark):
    twice = spark.createDataFrame([(None, "same text " * 9, "k", 1, "b")] * 2, SCHEMA)
    assert [bytes(row.kept) for row in remove_repeats(twice, 20).collect()] == [b"", b""]
    assert remove_repeats(spark.createDataFrame([], SCHEMA)).collect() == []


def test_pieces_are_cut_in_small_arrays():
    """Arrays that outgrow a processor's cache make cutting much slower, so a long text is looked at bit by bit."""
    data = np.random.default_rng(1).integers(97, 123, 1 << 20).astype(np.uint8)
    repeats.powers(len(data) + 1)
    tracemalloc.start()
    try:
        windows = sum(pieces["windows"].sum() for pieces in repeats.pieces_of(data, np.array([0, len(data)]), 400))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert windows == len(data) - 399
    assert peak < 20 * len(data)
