"""Near-duplicate documents by HyperMinHash sketches.

A text is the set of its distinct word shingles.  Shingle hashes fall into
buckets; each bucket keeps only a compressed register of its smallest hash, the
count of leading zeros and a few mantissa bits.  Groups of registers form band
keys, and texts that share a key are candidates.  A candidate pair first needs a
high enough similarity by registers, corrected for chance collisions, and is then
confirmed on the full shingle sets.

Groups of texts with a common key are not expanded into all pairs.  One text of each
group serves as its pivot and the others are compared with it.  Edited copies are closer
to what they were made from than to each other, so the pivot is the text that shares keys
with the most others, which connects most copies.  Texts of larger groups that are still apart
then meet over their rarest shingles: two texts that are similar enough always
share one of those, so no link is lost, while texts with only a common passage
rarely meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermotill.llm.textarrays import hash_filter, may_hold, mix, sliced, words_of
from thermotill.operators.spatial import component_labels
from thermotill.sources.scratch import scratch_dir

BUCKET_BITS = 8
BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10
BAND = 6
BANDS = BUCKETS // BAND
HASH_BITS = 48
_MASK = np.uint64((1 << HASH_BITS) - 1)
COUNT_BITS = 20


def shingle_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of several texts, and the offset of each text's set.

    A text with fewer than ``size`` words is one shingle; a text without words
    has an empty set.  Hashes have 48 bits.
    """
    words = words_of(column)
    hashes, counts, first = words.hashes(), words.counts, words.first
    total = np.zeros(len(hashes), dtype=np.uint64)
    reach = np.minimum(np.repeat(counts, counts), size)
    place = np.arange(len(hashes)) - np.repeat(first[:-1], counts)
    for step in range(size):
        inside = place + reach <= np.repeat(counts, counts)
        shifted = np.append(hashes[step:], np.zeros(min(step, len(hashes)), dtype=np.uint64))
        total = np.where(step < reach, mix(total * np.uint64(3) + shifted), total)
    keys = (words.owners()[inside].astype(np.uint64) << np.uint64(HASH_BITS)) | (total[inside] & _MASK) if len(total) else total
    keys.sort()
    keys = keys[np.append(True, keys[1:] != keys[:-1])] if len(keys) else keys
    edges = np.arange(len(counts) + 1, dtype=np.uint64) << np.uint64(HASH_BITS)
    return keys & _MASK, np.searchsorted(keys, edges)


def registers(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of compressed registers per text; empty buckets borrow from filled ones in a fixed order."""
    texts = len(offsets) - 1
    owner = np.repeat(np.arange(texts, dtype=np.uint64), np.diff(offsets))
    value = mix(shingles + np.uint64(0x5851F42D4C957F2D))
    low = np.uint64(64 - 16 - BUCKET_BITS)  # the value keeps 40 bits beside text and bucket
    keys = (owner << np.uint64(48)) | ((value >> np.uint64(64 - BUCKET_BITS)) << low) | (value & np.uint64((1 << 40) - 1))
    keys.sort()
    spots = keys >> low
    least = np.append(True, spots[1:] != spots[:-1]) if len(keys) else np.zeros(0, dtype=bool)
    spots, small = spots[least].astype(np.int64), keys[least] & np.uint64((1 << 40) - 1)
    bits = np.frexp(small.astype(np.float64))[1]  # bit length: 40 bits are exact in a double
    zeros = (40 - bits).astype(np.uint64)
    tail = np.where(
        bits > MANTISSA_BITS,
        small >> np.maximum(bits - 1 - MANTISSA_BITS, 0).astype(np.uint64),
        small << np.maximum(MANTISSA_BITS + 1 - bits, 0).astype(np.uint64),
    ) & np.uint64((1 << MANTISSA_BITS) - 1)
    table = np.zeros(texts * BUCKETS, dtype=np.uint16)
    filled = np.zeros(texts * BUCKETS, dtype=bool)
    table[spots] = ((zeros << np.uint64(MANTISSA_BITS)) | tail).astype(np.uint16)
    filled[spots] = True
    table, filled = table.reshape(texts, BUCKETS), filled.reshape(texts, BUCKETS)
    rng = np.random.default_rng(5)
    short = np.flatnonzero(filled.any(axis=1) & ~filled.all(axis=1))
    own, have = table[short], filled[short]
    full, got = own.copy(), have.copy()
    for _ in range(16 * BUCKETS):
        open_ = np.flatnonzero(~got.all(axis=1))
        if not len(open_):
            break
        lender = rng.integers(0, BUCKETS, BUCKETS)
        take = ~got[open_] & have[open_][:, lender]
        full[open_] = np.where(take, own[open_][:, lender], full[open_])
        got[open_] |= take
    table[short] = full
    return table


def estimated_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Jaccard similarity from the share of equal registers, less the collisions expected by chance."""
    share = (a == b).mean(axis=1)
    ratio = np.maximum(size_a, size_b) / np.maximum(np.minimum(size_a, size_b), 1)
    chance = 0.169919487159739 * 4 * ratio / (1 + ratio) ** 2 / (1 << MANTISSA_BITS)
    return (share - chance) / (1 - chance)


def sketch_documents(rows: DataFrame, size: int, wanted: Broadcast | None = None) -> DataFrame:
    """Sketches of the texts in ``rows`` (id, spot, body).

    Gives ``n_shingles``, ``content`` (a hash of the whole set) and
    ``registers`` of every text; with ``wanted``, a `hash_filter` over spots,
    only texts that pass it, and also their packed ``shingles``.
    """

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if wanted is not None:
                batch = batch.filter(pa.array(may_hold(wanted, batch.column("spot").to_numpy())))
            for part in sliced(batch, "body"):
                shingles, offsets = shingle_sets(part.column("body"), size)
                table = registers(shingles, offsets)
                sums = np.append(np.uint64(0), np.cumsum(mix(shingles), dtype=np.uint64))
                content = mix(np.diff(sums[offsets]) + np.diff(offsets).astype(np.uint64)).view(np.int64)
                columns = {
                    "id": part.column("id"),
                    "n_shingles": pa.array(np.diff(offsets)),
                    "content": pa.array(content),
                    "registers": pa.array([row.tobytes() for row in table], pa.binary()),
                }
                if wanted is not None:
                    packed = np.ascontiguousarray(shingles.view(np.uint8).reshape(-1, 8)[:, :6]).tobytes()
                    cuts = (offsets * 6).tolist()
                    columns["shingles"] = pa.array([packed[i:j] for i, j in zip(cuts, cuts[1:])], pa.binary())
                yield pa.RecordBatch.from_pydict(columns)

    schema = f"id {rows.schema['id'].dataType.simpleString()}, n_shingles long, content long, registers binary"
    return rows.mapInArrow(sketched, schema + (", shingles binary" if wanted is not None else ""))


def _bands(texts: DataFrame) -> DataFrame:
    """One row per text and band with the band's key."""

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = np.frombuffer(b"".join(batch.column("registers").to_pylist()), dtype=np.uint16).reshape(-1, BUCKETS)
            for band in range(BANDS):
                key = np.full(len(table), band + 1, dtype=np.uint64)
                for register in table[:, band * BAND : (band + 1) * BAND].T:
                    key = mix(key * np.uint64(3) + register)
                yield pa.RecordBatch.from_arrays([batch.column("content"), pa.array(key.view(np.int64))], ["content", "band"])

    return texts.select("content", "registers").mapInArrow(keyed, "content long, band long")


def _confirmed(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) whose full sets are similar enough; only those with similar registers need their sets."""
    least = percent / 100 - 5 * (0.25 / BUCKETS) ** 0.5

    def looked_at(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ra, rb = (
                np.frombuffer(b"".join(batch.column(name).to_pylist()), dtype=np.uint16).reshape(-1, BUCKETS)
                for name in ("registers_a", "registers_b")
            )
            sizes = [batch.column(name).to_numpy() for name in ("n_shingles_a", "n_shingles_b")]
            close = (estimated_similarity(ra, rb, *sizes) >= least) | (np.minimum(*sizes) < BUCKETS)
            yield batch.select(["a", "b"]).filter(pa.array(close))

    def checked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            close = []
            for a, b in zip(batch.column("shingles_a"), batch.column("shingles_b")):
                a, b = (np.frombuffer(packed.as_buffer(), dtype="S6") for packed in (a, b))
                both = len(np.intersect1d(a, b, assume_unique=True))
                close.append(100 * both >= percent * (len(a) + len(b) - both))
            yield batch.select(["a", "b"]).filter(pa.array(close, pa.bool_()))

    def with_both(pairs: DataFrame, *names: str) -> DataFrame:
        for side in ("a", "b"):
            own = texts.select(F.col("content").alias(side), *[F.col(name).alias(f"{name}_{side}") for name in names])
            pairs = pairs.join(own, side)
        return pairs

    similar = with_both(pairs, "n_shingles", "registers").mapInArrow(looked_at, "a long, b long")
    return with_both(similar, "shingles").mapInArrow(checked, "a long, b long")


def _linked(pairs: DataFrame) -> DataFrame:
    """The smallest content, ``label``, that each ``content`` is linked with over confirmed pairs, where that is another one."""
    return component_labels(pairs.select(F.col("b").alias("high"), F.col("a").alias("low"))).withColumnRenamed("id", "content")


def _labelled(rows: DataFrame, labels: DataFrame | None) -> DataFrame:
    """Rows with the ``label`` of their ``content``, which is the content itself where none is known."""
    if labels is None:
        return rows.withColumn("label", F.col("content"))
    return rows.join(labels, "content", "left").withColumn("label", F.coalesce("label", "content"))


def _shared_bands(bands: DataFrame) -> DataFrame:
    """Bands of more than one text, with the ``weight`` of each text: the more others it shares bands with, the higher."""
    sizes = bands.groupBy("band").count().where("count > 1")
    weight = F.sum(F.log2("count")).over(Window.partitionBy("content"))
    return bands.join(sizes, "band").select("content", "band", weight.alias("weight"))


def _pivot_pairs(groups: DataFrame) -> DataFrame:
    """Texts paired with the pivot of each of their groups, which is the text of the highest ``weight``.

    The weight doesn't depend on the band: a text meets mostly the same pivots in all its groups.
    """
    pivots = groups.groupBy("band").agg(F.max_by("content", F.struct("weight", "content")).alias("pivot"))
    met = groups.join(pivots, "band").where("content != pivot")
    return met.select(F.least("content", "pivot").alias("a"), F.greatest("content", "pivot").alias("b")).distinct()


def _unpacked(shingles: pa.Scalar) -> np.ndarray:
    """Shingle hashes from their packed form of 6 bytes each."""
    packed = np.frombuffer(shingles.as_buffer(), dtype=np.uint8).reshape(-1, 6)
    return np.pad(packed, ((0, 0), (0, 2))).view(np.uint64).ravel()


def _shingle_counts(texts: DataFrame) -> Broadcast:
    """In how many texts shingles occur, counted together for hashes with equal low COUNT_BITS bits."""
    low = np.uint64((1 << COUNT_BITS) - 1)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNT_BITS, dtype=np.int64)
        for batch in batches:
            for shingles in batch.column("shingles"):
                np.add.at(total, (_unpacked(shingles) & low).astype(np.int64), 1)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["slot", "n"])

    slots = texts.select("shingles").mapInArrow(counted, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(1 << COUNT_BITS, dtype=np.int64)
    counts[slots["slot"].to_numpy(np.int64)] = slots["n"].to_numpy(np.int64)
    return texts.sparkSession.sparkContext.broadcast(counts)


def _rare_shingle_pairs(groups: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """All pairs of texts with different labels that can be similar enough, found over their rarest shingles.

    With the shingles of all texts in one order, two sets that share at least
    ``need`` shingles share one that has at least ``need - 1`` others behind it
    in both.  Any order is right; rare shingles first gives the fewest pairs.
    """
    members = texts.join(groups.select("content", "label").distinct(), "content").select("content", "label", "shingles")
    counts = _shingle_counts(members)
    low = np.uint64((1 << COUNT_BITS) - 1)

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in sliced(batch, "shingles"):
                found = []
                for shingles in map(_unpacked, part.column("shingles")):
                    order = np.lexsort([shingles, counts.value[(shingles & low).astype(np.int64)]])
                    found.append(shingles[order[: len(order) - (percent * len(order) + 99) // 100 + 1]])
                sizes = np.array([len(own) for own in found])
                owner = np.repeat(np.arange(len(found)), sizes)
                place = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                total = pa.compute.binary_length(part.column("shingles")).to_numpy() // 6
                columns = [
                    part.column("content").take(pa.array(owner)),
                    part.column("label").take(pa.array(owner)),
                    pa.array(np.concatenate(found).view(np.int64)),
                    pa.array(total[owner] - place, pa.int64()),
                    pa.array(total[owner], pa.int64()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["content", "label", "shingle", "behind", "total"])

    rare = members.mapInArrow(rarest, "content long, label long, shingle long, behind long, total long").checkpoint()
    # One side leaves out the most common label of a shingle: a large group that is connected already is not paired with itself.
    sizes = rare.groupBy("shingle", "label").count()
    common = sizes.groupBy("shingle").agg(
        F.max_by("label", F.struct("count", "label")).alias("common"), F.count(F.lit(1)).alias("labels")
    )
    mixed = rare.join(common.where("labels > 1").select("shingle", "common"), "shingle")
    others = mixed.where("label != common").select(
        "shingle", *[F.col(name).alias(f"other_{name}") for name in ("content", "label", "behind", "total")]
    )
    enough = F.least("behind", "other_behind") * (100 + percent) >= (F.col("total") + F.col("other_total")) * percent
    met = mixed.join(others, "shingle").where((F.col("label") != F.col("other_label")) & enough)
    return met.select(
        F.least("content", "other_content").alias("a"), F.greatest("content", "other_content").alias("b")
    ).distinct()


def near_duplicates(
    documents: DataFrame, size: int = 5, percent: int = 80, text: str = "text", key: str = "doc_id"
) -> DataFrame:
    """Group documents linked by a shingle-set similarity of at least ``percent`` in a hundred.

    Returns key, ``n_shingles``, ``component_id`` (the smallest key reachable
    over links) and ``kept`` (whether that is the document's own key).  Words
    are compared with A-Z in lower case.  Documents without words link with
    nothing; rows with equal keys fall into one group.
    """
    spark = documents.sparkSession
    folder = scratch_dir(spark, "neardup")

    def written(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    body = F.coalesce(F.col(text), F.lit(""))
    rows = documents.select(F.col(key).alias("id"), F.xxhash64(key).alias("spot"), body.alias("body"))
    sketches = written(sketch_documents(rows, size), "sketches")
    filled = sketches.where("n_shingles > 0")
    firsts = written(filled.groupBy("content").agg(F.min("id").alias("id")), "firsts")
    bands = written(_bands(filled.join(firsts, ["content", "id"], "left_semi")).distinct(), "bands")
    groups = written(_shared_bands(bands), "groups")
    # Full sets are only made, and moved, for one text of each content that shares a band.
    partners = firsts.join(groups.select("content").distinct(), "content").select(F.xxhash64("id"))
    texts = written(sketch_documents(rows, size, hash_filter(partners)).dropDuplicates(["content"]), "texts")

    labels = None  # the smallest content linked with a text, for texts where that is another one
    found = written(_confirmed(_pivot_pairs(groups), texts, percent), "links")
    if not found.isEmpty():
        labels = _linked(found)
    labelled = _labelled(groups, labels)
    sizes = labelled.groupBy("band").agg(
        F.min("label").alias("low"), F.max("label").alias("high"), F.count(F.lit(1)).alias("size")
    )
    # A group of two has been compared completely.
    open_ = labelled.join(sizes.where("low < high AND size > 2").select("band"), "band").checkpoint()
    if not open_.isEmpty():
        more = written(_confirmed(_rare_shingle_pairs(open_, texts, percent), texts, percent), "more_links")
        if not more.isEmpty():
            labels = _linked(found.unionByName(more))

    named = _labelled(firsts.select("content", F.col("id").alias("first")), labels)
    lowest = named.groupBy("label").agg(F.min("first").alias("component_id"))
    members = named.join(lowest, "label").select("content", "component_id")
    marked = filled.select("id", "n_shingles", "content").join(members, "content").select("id", "n_shingles", "component_id")
    alone = sketches.where("n_shingles = 0").select("id", "n_shingles", F.col("id").alias("component_id"))
    return marked.unionByName(alone).select(
        F.col("id").alias(key), "n_shingles", "component_id", (F.col("id") == F.col("component_id")).alias("kept")
    )
