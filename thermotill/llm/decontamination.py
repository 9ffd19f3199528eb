"""Finding benchmark passages in training documents with spaced-seed hashes.

A seed is a fixed mask over neighbouring words; words under a gap of the mask do
not count, so a seed still matches where a word was replaced there.  Seeds of
both sides are joined on their hash, and every hit is extended word by word to
see whether enough of the passage stands in the document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermotill.llm.textarrays import hash_filter, may_hold, mix, sliced, words_of
from thermotill.sources.scratch import scratch_dir

# 1: the word counts, 0: it is ignored.
MASKS = ("11101100101", "11010011101", "10111010011")
SPAN = len(MASKS[0])
CONTEXT = 32
MANY_HASHES = 1 << 18
_SEED = "hash long, place int, size int, around binary"


def _seeds(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Seed hashes of several texts, their first words, owners, the words' hashes and each text's first word."""
    words = words_of(pc.utf8_lower(column))
    hashes = words.hashes()
    owners = words.owners()
    starts = np.flatnonzero(owners[: len(owners) - SPAN + 1] == owners[SPAN - 1 :]) if len(owners) >= SPAN else owners[:0]
    found = []
    for number, mask in enumerate(MASKS):
        total = np.full(len(starts), number + 1, dtype=np.uint64)
        for place in (i for i, use in enumerate(mask) if use == "1"):
            total = (total + hashes[starts + place]) * np.uint64(0x9E3779B97F4A7C15)
            total ^= total >> np.uint64(29)
        found.append(mix(total))
    seeds = np.concatenate(found)
    return seeds, np.tile(starts, len(MASKS)), owners, hashes.astype(np.uint32), words.first


def _rows(key: pa.Array, seeds: np.ndarray, at: np.ndarray, owners: np.ndarray, codes: np.ndarray, first: np.ndarray):
    """Seeds as rows, each with the codes of the CONTEXT words before it and after its start; 0 lies outside the text."""
    owner = owners[at]
    reach = at[:, None] + np.arange(-CONTEXT, CONTEXT)
    inside = (reach >= first[owner][:, None]) & (reach < first[owner + 1][:, None])
    around = np.where(inside, codes[np.clip(reach, 0, max(len(codes) - 1, 0))] | np.uint32(1), np.uint32(0))
    sizes = first[owner + 1] - first[owner]
    columns = [
        key.take(pa.array(owner)),
        pa.array(seeds.view(np.int64)),
        pa.array((at - first[owner]).astype(np.int32)),
        pa.array(sizes.astype(np.int32)),
        pa.array([row.tobytes() for row in around], pa.binary()),
    ]
    return pa.RecordBatch.from_arrays(columns, ["key", "hash", "place", "size", "around"])


def seed_table(texts: DataFrame, key: str, text: str, wanted=None) -> DataFrame:
    """Seeds of all whole texts; with ``wanted``, a `hash_filter`, all those that pass it."""
    rows = texts.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("body"))

    def seeded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in sliced(batch, "body"):
                seeds, at, owners, codes, first = _seeds(part.column("body"))
                if wanted is not None:
                    use = np.flatnonzero(may_hold(wanted, seeds))
                    seeds, at = seeds[use], at[use]
                for cut in range(0, len(seeds), 20_000):
                    some = slice(cut, cut + 20_000)
                    yield _rows(part.column("key"), seeds[some], at[some], owners, codes, first)

    return rows.mapInArrow(seeded, f"key {rows.schema['key'].dataType.simpleString()}, {_SEED}")


def _shared_hashes(texts: DataFrame, text: str, hashes: DataFrame) -> DataFrame:
    """Those of the seed hashes in ``hashes`` that occur in the texts."""
    wanted = hash_filter(hashes)

    def passing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in sliced(batch, "body"):
                seeds = _seeds(part.column("body"))[0]
                seeds = np.unique(seeds[may_hold(wanted, seeds)])
                yield pa.RecordBatch.from_arrays([pa.array(seeds.view(np.int64))], ["hash"])

    found = texts.select(F.coalesce(F.col(text), F.lit("")).alias("body")).mapInArrow(passing, "hash long")
    return found.distinct().join(hashes, "hash", "left_semi")


def _extended(ours: np.ndarray, theirs: np.ndarray, penalty: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words gained before and after the hit, and equal words among them, by the best-scoring ungapped extension."""
    equal = (ours == theirs) & (ours != 0)
    score = np.where(equal, 1, -penalty)
    score[(ours == 0) | (theirs == 0)] = -10 * CONTEXT
    ahead, back = np.cumsum(score[:, CONTEXT:], axis=1), np.cumsum(score[:, CONTEXT - 1 :: -1], axis=1)
    after = ahead.argmax(axis=1) + 1
    before = np.where(back.max(axis=1) > 0, back.argmax(axis=1) + 1, 0)
    steps = np.arange(-CONTEXT, CONTEXT)[None, :]
    inside = (steps >= -before[:, None]) & (steps < after[:, None])
    return before, after, (equal & inside).sum(axis=1)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    least_words: int = 13,
    similarity: float = 0.8,
    text: str = "text",
    key: str = "doc_id",
    item: str = "item_id",
) -> DataFrame:
    """Documents that hold a passage of a benchmark item.

    A hit counts when at least ``least_words`` aligned words agree (all of a
    shorter item) and make up ``similarity`` of the overlap.  Returns one row
    per document and item: key, item key, ``n_matched`` (most agreeing words
    around one hit), ``first_word`` and ``end_word`` of the overlap in the
    document.  Texts and items of fewer than 11 words, nulls included, match
    nothing.  Items that share a passage are all reported; rows with equal keys
    count as one document.
    """
    theirs = seed_table(benchmark, item, "text").checkpoint()
    hashes = theirs.select("hash").distinct()
    if hashes.count() > MANY_HASHES:
        # A fuller filter lets many other seeds pass; leave out what no document holds before seeds carry their words.
        hashes = _shared_hashes(documents, text, hashes)
    ours = seed_table(documents, key, text, hash_filter(hashes))
    right = theirs.select(
        F.col("key").alias("item"), "hash", F.col("size").alias("item_size"), F.col("around").alias("item_around")
    ).distinct()
    hits = ours.join(right, "hash").select("key", "item", "place", "around", "item_size", "item_around")
    # Seeds and verification run in separate stages, so a task needs one Python worker at a time.
    folder = scratch_dir(documents.sparkSession, "hits")
    hits.write.parquet(folder)
    hits = documents.sparkSession.read.parquet(folder)
    penalty = round(similarity / (1 - similarity))
    kinds = [hits.schema[name].dataType.simpleString() for name in ("key", "item")]

    def verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            sides = [
                np.frombuffer(b"".join(batch.column(name).to_pylist()), dtype=np.uint32).reshape(-1, 2 * CONTEXT)
                for name in ("around", "item_around")
            ]
            before, after, matched = _extended(*sides, penalty)
            place = batch.column("place").to_numpy()
            good = matched >= np.minimum(least_words, batch.column("item_size").to_numpy())
            columns = [batch.column("key"), batch.column("item"), *map(pa.array, (matched, place - before, place + after))]
            names = ["key", "item", "n_matched", "first_word", "end_word"]
            yield pa.RecordBatch.from_arrays(columns, names).filter(pa.array(good))

    found = hits.mapInArrow(
        verified, f"key {kinds[0]}, item {kinds[1]}, n_matched long, first_word long, end_word long"
    )
    return found.groupBy(F.col("key").alias(key), F.col("item").alias(item)).agg(
        F.max("n_matched").alias("n_matched"), F.min("first_word").alias("first_word"), F.max("end_word").alias("end_word")
    )
