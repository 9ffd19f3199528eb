"""The prefix trie of conversations, for sharing work on equal beginnings.

Conversations are sorted by their turns, so conversations with a common
beginning are neighbours.  An edge between two neighbours has the number of
turns that both share as its depth.  Union-find joins neighbours over these
edges from the deepest to the shallowest, and every merge of components is a
branching node of the trie.

Each task does this for its own blocks of the sorted order.  Nodes inside a block
are finished there.  Nodes on the first or last path of a block may go on in the
next one; they are contracted to one row each and merged across blocks, which
takes two paths a block however many conversations there are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermotill.llm.textarrays import mix
from thermotill.sources.scratch import scratch_dir

BLOCK_ROWS = 100_000
_STATS = "conv_id long, depth long, n_convs long, n_children long, n_leaves long, saved_tokens long"
_BLOCK_ROW = f"{_STATS}, key long, parent_key long, parent_conv_id long, ends binary, words long, block long, place long"
_OPEN_ROW = f"{_STATS}, key long, parent_conv_id long, ends binary"


def _shared_turns(steps: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """How many leading turns each sequence has in common with the next one."""
    shared = np.zeros(max(len(starts) - 1, 0), dtype=np.int64)
    alive = np.arange(len(shared))
    depth = 0
    while len(alive):
        alive = alive[np.minimum(lengths[alive], lengths[alive + 1]) > depth]
        alive = alive[steps[starts[alive] + depth] == steps[starts[alive + 1] + depth]]
        depth += 1
        shared[alive] = depth
    return shared


def merge_neighbours(lengths: np.ndarray, shared: np.ndarray) -> tuple[list[int], list[int], list[int], list[int]]:
    """Branching tree of sorted, different sequences from the depths that neighbours share.

    Node i below ``len(lengths)`` is the end of sequence i; every later node is
    made by a merge.  Returns depth, parent (-1 at the top), first and last
    sequence of each node.
    """
    depth, first, last = lengths.tolist(), list(range(len(lengths))), list(range(len(lengths)))
    parent = [-1] * len(depth)
    leader = list(range(len(lengths)))  # union-find over sequences
    top = list(range(len(lengths)))  # node that stands for the component of a leader

    def find(i: int) -> int:
        while leader[i] != i:
            leader[i] = leader[leader[i]]
            i = leader[i]
        return i

    for edge in np.argsort(-shared, kind="stable").tolist():
        left, right, at = find(edge), find(edge + 1), int(shared[edge])
        node = top[left]
        if depth[node] > at:  # otherwise the left component already branches, or ends, at this depth
            parent[node] = node = len(depth)
            depth.append(at)
            parent.append(-1)
            first.append(first[top[left]])
            last.append(last[top[left]])
        parent[top[right]] = node
        last[node] = last[top[right]]
        leader[right] = left
        top[left] = node
    return depth, parent, first, last


def _prefix_keys(steps: np.ndarray) -> list[int]:
    """A 64-bit key for every beginning of a path, the empty one first."""
    key, keys = np.zeros(1, dtype=np.uint64), [0]
    for step in steps.view(np.uint64):
        key = mix(key * np.uint64(3) + step + np.uint64(1))
        keys.append(int(key.view(np.int64)[0]))
    return keys


def _block_nodes(table: pa.Table, block: int) -> pa.RecordBatch:
    """All trie nodes of one block of sorted conversations.

    Nodes on the block's first or last path have a ``key`` and hold only what
    the block knows of them, finished children included; the others are done.
    """
    path = table.column("path").combine_chunks()
    ids = table.column("conv_id").to_numpy()
    words = table.column("words").combine_chunks().flatten().to_numpy()
    steps, bounds = path.flatten().to_numpy(), path.offsets.to_numpy()
    starts, lengths = bounds[:-1] - bounds[0], np.diff(bounds)
    same = (_shared_turns(steps, starts, lengths) == lengths[:-1]) & (lengths[1:] == lengths[:-1])
    heads = np.flatnonzero(np.append(True, ~same))  # first conversation of each different sequence
    edges = np.append(heads, len(ids)).tolist()
    starts, lengths = starts[heads], lengths[heads]
    depth, parent, first, last = merge_neighbours(lengths, _shared_turns(steps, starts, lengths))

    size = len(depth)
    count = [edges[last[node] + 1] - edges[first[node]] for node in range(size)]
    is_open = [first[node] == 0 or last[node] == len(heads) - 1 for node in range(size)]
    above = [depth[up] if up >= 0 else -1 for up in parent]
    text = [words[starts[first[node]] : starts[first[node]] + depth[node]].tolist() for node in range(size)]
    least = [int(ids[edges[node]]) if node < len(heads) else None for node in range(size)]
    children, leaves, saved = [0] * size, [0] * size, [0] * size
    for node in sorted(range(size), key=lambda node: -depth[node]):
        up = parent[node]
        if up < 0:
            continue
        least[up] = least[node] if least[up] is None else min(least[up], least[node])
        if not is_open[node]:
            leaves[node] = leaves[node] or 1
            children[up] += 1
            leaves[up] += leaves[node]
            saved[up] += saved[node] + (count[node] - 1) * sum(text[node][above[node] :])

    keys = {end: _prefix_keys(steps[starts[end] : starts[end] + lengths[end]]) for end in {0, len(heads) - 1}}
    rows: list[tuple] = []
    for node in range(size):
        below, total = children[node], saved[node]
        for at in range(depth[node], above[node], -1):
            here = text[node][at - 1] if at else 0
            ends = b""
            if node < len(heads) and at == depth[node]:
                ends = ",".join(map(str, ids[edges[node] : edges[node + 1]].tolist())).encode()
            key = parent_key = parent_id = None
            if is_open[node]:
                own = keys[0 if first[node] == 0 else len(heads) - 1]
                key, parent_key = own[at], own[at - 1] if at else None
            else:
                total += (count[node] - 1) * here
                ends = hashlib.sha256(ends).digest()
                if at > above[node] + 1:
                    parent_id = least[node]
                elif is_open[parent[node]]:
                    parent_key = keys[0 if first[parent[node]] == 0 else len(heads) - 1][above[node]]
                else:
                    parent_id = least[parent[node]]
            known = leaves[node] if at == depth[node] or not is_open[node] else 0
            rows.append((least[node], at, count[node], below, known, total, key, parent_key, parent_id, ends, here, block, len(rows)))
            # Further up the chain every node has one child; open children are counted when blocks are merged.
            below, total = (0, 0) if is_open[node] else (1, total)
    names = [field.split()[0] for field in _BLOCK_ROW.split(", ")]
    columns = [pa.array(column, pa.binary() if name == "ends" else pa.int64()) for name, column in zip(names, zip(*rows))]
    return pa.RecordBatch.from_arrays(columns, names)


def _blocks(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """Trie nodes of the task's share of the sorted conversations, about ``rows`` conversations at a time."""
    block = TaskContext.get().partitionId() << 32
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(part.num_rows for part in held) >= rows:
            yield _block_nodes(pa.Table.from_batches(held), block)
            held, block = [], block + 1
    if sum(part.num_rows for part in held):
        yield _block_nodes(pa.Table.from_batches(held), block)


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Finish the nodes that reach over blocks; their rows come in the order of blocks."""
    nodes: dict[int, dict] = {}
    for batch in batches:
        for row in batch.to_pylist():
            node = nodes.get(row["key"])
            if node is None:
                nodes[row["key"]] = node = row | {"sha": hashlib.sha256(), "any": False}
            else:
                node["conv_id"] = min(node["conv_id"], row["conv_id"])
                for name in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
                    node[name] += row[name]
            if row["ends"]:
                node["sha"].update(b"," * node["any"] + row["ends"])
                node["any"] = True
    for node in sorted(nodes.values(), key=lambda node: -node["depth"]):
        if not node["n_children"]:
            node["n_leaves"] = 1
        node["saved_tokens"] += (node["n_convs"] - 1) * node["words"]
        if node["depth"]:
            up = nodes[node["parent_key"]]
            node["parent_conv_id"] = up["conv_id"]
            up["n_children"] += 1
            up["n_leaves"] += node["n_leaves"]
            up["saved_tokens"] += node["saved_tokens"]
        node["ends"] = node["sha"].digest()
    names = [field.split()[0] for field in _OPEN_ROW.split(", ")]
    found = list(nodes.values())
    columns = [pa.array([node[name] for node in found], pa.binary() if name == "ends" else pa.int64()) for name in names]
    yield pa.RecordBatch.from_arrays(columns, names)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Every distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    Turns are ordered by ``turn``, null first, and equal turn numbers by
    content; null roles and texts count as empty.  ``conversations`` may name
    further ``conv_id`` values that have no turns.  Rows without a
    ``conv_id`` are left out; without conversations there are no nodes.

    One row per node, from the root at depth 0: ``conv_id`` (smallest
    conversation with this beginning), ``depth``, ``parent_conv_id``, ``n_convs``,
    ``n_children``, ``n_leaves`` (childless nodes in its subtree),
    ``saved_tokens`` (words that need no second reading when beginnings are
    shared, over its subtree) and ``ends_sha256`` (of the conversations
    that end here, ascending and comma-joined).  Turns are compared by 64-bit
    hashes.  A task holds ``block_rows`` conversations at a time.
    """
    spark = turns.sparkSession
    folder = scratch_dir(spark, "trie")
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    step = F.struct(
        "turn", F.xxhash64(role, text).alias("step"), F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("words")
    )
    paths = turns.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list(step)).alias("turns"))
    if conversations is not None:
        known = conversations.select("conv_id").where("conv_id is not null").distinct()
        paths = known.join(paths, "conv_id", "full")
    listed = F.coalesce("turns", F.array().cast(paths.schema["turns"].dataType))
    paths.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.transform(listed, lambda turn: turn["step"]).alias("path"),
        F.transform(listed, lambda turn: turn["words"]).alias("words"),
    ).write.parquet(f"{folder}/paths")
    ordered = spark.read.parquet(f"{folder}/paths").orderBy("path", "conv_id")
    ordered.mapInArrow(lambda batches: _blocks(batches, block_rows), _BLOCK_ROW).write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")

    crossing = nodes.where("key is not null").repartition(1).sortWithinPartitions("block", "place")
    crossing.mapInArrow(_merged, _OPEN_ROW).write.parquet(f"{folder}/crossing")
    merged = spark.read.parquet(f"{folder}/crossing")
    # At most two paths a block: small enough to send to every task.
    parents = F.broadcast(merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("crossing_parent")))
    inside = nodes.where("key is null").join(parents, "parent_key", "left")
    inside = inside.withColumn("parent_conv_id", F.coalesce("crossing_parent", "parent_conv_id"))
    return inside.select(merged.columns[:6] + ["parent_conv_id", "ends"]).unionByName(merged.drop("key")).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.lower(F.hex("ends")).alias("ends_sha256"),
    )
