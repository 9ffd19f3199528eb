"""Whole texts as flat numpy arrays: words, their hashes and per-text slices.

A word is a run of characters other than space and U+0009 to U+000D.  Arrow
batches are cut into slices of bounded bytes, so memory does not depend on how
many rows a batch holds; one text is never cut.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 19
ROWS_PER_BATCH = 1000
FILTER_BITS = 24
BLOCK_BITS = 18

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = np.ones(1, dtype=np.uint64)
_inverses = np.ones(1, dtype=np.uint64)


def use_small_batches(spark: SparkSession) -> None:
    """Let the session pass fewer rows at a time to Python: whole texts are far longer than ordinary values."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_PER_BATCH)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (the splitmix64 finalizer); equal inputs stay equal."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse, modulo 2**64."""
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, 2 * len(_powers))
        grown = []
        for base in (_BASE, _INVERSE):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            grown.append(np.multiply.accumulate(steps))
        _powers, _inverses = grown
    return _powers[:n], _inverses[:n]


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of values[start:end] for each span; equal content gives equal hashes."""
    up, down = powers(len(values) + 1)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and the offset of each text (one more than texts); null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    size = int(offsets[-1])
    raw = np.frombuffer(data, dtype=np.uint8)[:size] if data is not None else np.zeros(0, dtype=np.uint8)
    return raw[offsets[0] :], offsets - offsets[0]


def text_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all binary values and the offset of each one (one more than values)."""
    values = values.cast(pa.large_binary())
    offsets = np.frombuffer(values.buffers()[1], dtype=np.int64)[values.offset : values.offset + len(values) + 1]
    data = values.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def sliced(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about `limit` bytes; a longer text comes alone.

    Every row counts 16 bytes more than its text, which bounds the rows of a run too.
    """
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes + 16, dtype=np.int64) // limit
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            yield batch.slice(start, end - start)
    release_memory()


def release_memory() -> None:
    """Hand freed memory back to the system: worker processes live on between tasks and share one executor's limit."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)


@dataclass
class Words:
    """Words of several texts in order; text i owns words first[i] to first[i + 1]."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owners(self) -> np.ndarray:
        """The text index of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash per word."""
        return span_hashes(self.data, self.starts, self.ends)


def words_of(texts: pa.Array, lower: bool = True) -> Words:
    """Find the words of each text; `lower` folds A-Z to a-z."""
    data, offsets = text_buffers(texts)
    space = _SPACE[data]
    before = np.ones(len(data) + 1, dtype=bool)
    before[1:] = space
    before[offsets] = True
    after = np.ones(len(data) + 1, dtype=bool)
    after[:-1] = space
    after[offsets] = True
    starts = np.flatnonzero(~space & before[:-1])
    ends = np.flatnonzero(~space & after[1:]) + 1
    return Words(_LOWER[data] if lower else data, starts, ends, np.searchsorted(starts, offsets))


def filter_texts(rows: DataFrame, accept: Callable[[list[str]], np.ndarray], text: str = "text") -> DataFrame:
    """Keep the rows whose text ``accept`` marks true, with all their columns; null counts as empty."""

    def filtered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in sliced(batch, text):
                texts = pc.fill_null(part.column(text), "").to_pylist()
                yield part.filter(pa.array(np.asarray(accept(texts), dtype=bool)))

    return rows.mapInArrow(filtered, rows.schema)


def hash_filter(hashes: DataFrame, bits: int = FILTER_BITS) -> Broadcast:
    """A filter of fixed size for the 64-bit hashes in the only column: one bit per range of leading ``bits``.

    `may_hold` is true for every hash in the table and false for most others;
    with more hashes than bits it lets more of the others pass.  Tasks pack the
    bits into blocks, so the driver gets the filter and not the hashes.
    """
    name = hashes.columns[0]
    places = hashes.select(F.shiftrightunsigned(name, 64 - bits).alias("place")).distinct()

    def packed(table: pa.Table) -> pa.Table:
        place = table.column("place").to_numpy()
        held = np.zeros(1 << BLOCK_BITS, dtype=bool)
        held[place & (len(held) - 1)] = True
        return pa.table({"block": [int(place[0] >> BLOCK_BITS)], "bits": [np.packbits(held, bitorder="little").tobytes()]})

    blocks = places.groupBy(F.shiftright("place", BLOCK_BITS).alias("block")).applyInArrow(packed, "block long, bits binary")
    table = np.zeros((1 << (bits - BLOCK_BITS), 1 << (BLOCK_BITS - 3)), dtype=np.uint8)
    for block, held in blocks.collect():
        table[block] = np.frombuffer(held, dtype=np.uint8)
    return hashes.sparkSession.sparkContext.broadcast(table.ravel())


def may_hold(packed: Broadcast, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash may be in the table that the filter was made from."""
    table = packed.value
    spots = (hashes.view(np.uint64) >> np.uint64(64 - (8 * len(table)).bit_length() + 1)).astype(np.int64)
    return (table[spots >> 3] >> (spots & 7).astype(np.uint8)) & 1 == 1
