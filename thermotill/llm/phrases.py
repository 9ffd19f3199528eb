"""Phrase collocations: word pairs and triples that occur together more than their parts suggest.

Phrases are found in partitions (the SON scheme).  Documents fall into a few
shards.  A phrase that is frequent in the whole corpus is, in one shard at
least, as frequent as the corpus limit divided by the number of shards, so each
shard is mined completely at that lower limit.  The union of the shards'
frequent phrases has every frequent phrase and few others, and another pass
counts exactly those over all documents.

Shards are mined by Spark and may be of any size: tasks count phrases by 64-bit
hash before rows are shuffled, and triples are only looked at where both of their
pairs are frequent in some shard.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermotill.llm.textarrays import hash_filter, may_hold, mix, sliced, span_hashes, text_buffers
from thermotill.sources.scratch import scratch_dir

SHARD_BITS = 2
FILTER_BITS = 26
HELD_PHRASES = 1 << 21

_KINDS = np.zeros(256, dtype=np.uint8)  # 1: between words, 2: between pieces
_KINDS[[9, 32]] = 1
_KINDS[[10, 11, 12, 13, *b".,;:!?"]] = 2
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_WORD = r"[^\x20\x09-\x0D.,;:!?]+"
_LOW = np.uint64((1 << SHARD_BITS) - 1)


@dataclass
class Phrases:
    """Words of several texts with hashes of the phrases of one to three words that start at each.

    Hashes depend on the language and leave their lowest bits free for a shard.
    ``two`` and ``three`` tell where a phrase of that many words fits into a piece.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    owners: np.ndarray
    hashes: tuple[np.ndarray, np.ndarray, np.ndarray]
    two: np.ndarray
    three: np.ndarray

    def text(self, word: int, size: int) -> str:
        spans = zip(self.starts[word : word + size].tolist(), self.ends[word : word + size].tolist())
        return b" ".join(self.data[start:end].tobytes() for start, end in spans).decode()


def phrases_of(texts: pa.Array, languages: np.ndarray) -> Phrases:
    """Find all phrases; ``languages`` has a hash of each text's language."""
    data, offsets = text_buffers(texts)
    kinds = _KINDS[data]
    outside = np.ones(len(data) + 1, dtype=bool)
    outside[1:] = kinds > 0
    outside[offsets] = True
    starts = np.flatnonzero((kinds == 0) & outside[:-1])
    outside[:-1] = kinds > 0
    outside[offsets] = True
    ends = np.flatnonzero((kinds == 0) & outside[1:]) + 1
    owners = np.searchsorted(offsets, starts, side="right") - 1
    breaks = np.append(0, np.cumsum(kinds == 2))
    data = _LOWER[data]
    one = mix(span_hashes(data, starts, ends) + languages.view(np.uint64)[owners])
    following, after_next = np.append(one[1:], one[:1]), np.append(one[2:], one[:2])
    pair = mix(one * np.uint64(3) + following)
    triple = mix(pair * np.uint64(5) + after_next)
    two = np.zeros(len(starts), dtype=bool)
    two[:-1] = (owners[1:] == owners[:-1]) & (breaks[starts[1:]] == breaks[starts[:-1]])
    three = two & np.append(two[1:], False)
    return Phrases(data, starts, ends, owners, tuple(h & ~_LOW for h in (one, pair, triple)), two, three)


def _probably(packed: Broadcast, hashes: np.ndarray) -> np.ndarray:
    return may_hold(packed, hashes) & may_hold(packed, hashes << np.uint64(32))


def _phrase_filter(phrases: DataFrame) -> Broadcast:
    """A filter of fixed size over phrase hashes; each sets two bits."""
    both = phrases.select(F.explode(F.array("phrase", F.shiftleft("phrase", 32))).alias("phrase"))
    return hash_filter(both, FILTER_BITS)


def _counted(rows: DataFrame, choose: Callable[[Phrases], list[np.ndarray | slice]], by_shard: bool) -> DataFrame:
    """Count the phrases that ``choose`` picks among those of one, two and three words.

    Gives ``phrase`` (its hash, with the shard in the lowest bits where asked
    for), ``n`` and ``spot``, one of the documents that hold it.
    """

    def totals(held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        phrases, spots = (np.concatenate(parts) for parts in zip(*held))
        if by_shard:
            found, n = np.unique(phrases, return_counts=True)
            spot = np.zeros(len(found), dtype=np.int64)
        else:
            found, first, n = np.unique(phrases, return_index=True, return_counts=True)
            spot = spots[first]
        return pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n), pa.array(spot)], ["phrase", "n", "spot"])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for part in sliced(batch, "body"):
                found = phrases_of(part.column("body"), part.column("language").to_numpy())
                spots = part.column("spot").to_numpy()[found.owners]
                for hashes, chosen in zip(found.hashes, choose(found)):
                    keys, own = hashes[chosen], spots[chosen]
                    held.append((keys | (own.view(np.uint64) & _LOW), own[:0]) if by_shard else (keys, own))
                    size += len(keys)
                if size >= HELD_PHRASES:
                    yield totals(held)
                    held, size = [], 0
        if size:
            yield totals(held)

    return rows.mapInArrow(counted, "phrase long, n long, spot long").groupBy("phrase").agg(
        F.sum("n").alias("n"), F.min("spot").alias("spot")
    )


def _named(rows: DataFrame, frequent: DataFrame) -> DataFrame:
    """Language, text and parts of the frequent phrases, read from one document each."""
    wanted = _phrase_filter(frequent.select(F.col("phrase").bitwiseXOR(F.col("spot")).alias("phrase")))

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in sliced(batch, "body"):
                found = phrases_of(part.column("body"), part.column("language").to_numpy())
                spots = part.column("spot").to_numpy()[found.owners]
                one, pair, triple = (hashes.view(np.int64) for hashes in found.hashes)
                langs = part.column("lang").to_pylist()
                for size, hashes, fits in ((2, pair, found.two), (3, triple, found.three)):
                    at = np.flatnonzero(fits)
                    at = at[_probably(wanted, (hashes[at] ^ spots[at]).view(np.uint64))]
                    at = at[np.unique(hashes[at] ^ spots[at], return_index=True)[1]]
                    nothing = pa.nulls(len(at), pa.int64())
                    columns = [
                        hashes[at],
                        spots[at],
                        pa.array([langs[owner] for owner in found.owners[at].tolist()], pa.string()),
                        pa.array([found.text(word, size) for word in at.tolist()], pa.string()),
                        one[at],
                        one[at + 1] if size == 2 else pair[at + 1],
                        nothing if size == 2 else pair[at],
                        nothing if size == 2 else one[at + 2],
                    ]
                    names = ["phrase", "spot", "lang", "words", "head1", "tail1", "head2", "tail2"]
                    yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], names)

    schema = "phrase long, spot long, lang string, words string, head1 long, tail1 long, head2 long, tail2 long"
    texts = rows.mapInArrow(named, schema).join(frequent, ["phrase", "spot"])
    return texts.drop("spot").dropDuplicates(["phrase"])


def mine_phrases(
    documents: DataFrame,
    min_count: int = 10,
    top: int = 2000,
    inside_percent: int = 50,
    text: str = "text",
    lang: str = "lang",
) -> DataFrame:
    """The ``top`` phrases of two or three words of every language by how firmly their parts belong together.

    Texts are compared with A-Z in lower case and fall into pieces at
    ``. , ; : ! ?`` and line breaks; phrases lie inside pieces.  A phrase with
    ``a >= min_count`` occurrences is cut after its first or second word; with
    ``l`` and ``r`` occurrences of the parts the cut scores
    ``floor(1000000 * a * a / (l * r))``, and the lowest cut counts.  Pairs of
    which ``inside_percent`` in a hundred occurrences or more lie inside one
    frequent triple are left out.

    Returns lang, rank, phrase, a, l, r, n (all words of the language) and
    score, ordered by score and ``a`` descending, then phrase.  A missing text
    is empty, a missing language is ``und``; languages without frequent phrases
    have no rows.
    """
    spark = documents.sparkSession
    folder = scratch_dir(spark, "phrases")
    language = F.coalesce(F.col(lang), F.lit("und"))
    body = F.coalesce(F.col(text), F.lit(""))
    rows = documents.select(
        language.alias("lang"), F.xxhash64(language).alias("language"), F.xxhash64(body).alias("spot"), body.alias("body")
    )
    local = -(-min_count >> SHARD_BITS)  # rounded up

    def frequent_in_a_shard(choose: Callable[[Phrases], list[np.ndarray | slice]], name: str) -> DataFrame:
        mined = _counted(rows, choose, by_shard=True).where(F.col("n") >= local)
        phrase = F.shiftleft(F.shiftright("phrase", SHARD_BITS), SHARD_BITS)
        mined.select(phrase.alias("phrase")).distinct().write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    short = frequent_in_a_shard(lambda p: [slice(None), p.two], "short")
    pairs = _phrase_filter(short)

    def both_pairs(p: Phrases) -> np.ndarray:
        known = _probably(pairs, p.hashes[1])
        return p.three & known & np.append(known[1:], False)

    triples = frequent_in_a_shard(lambda p: [slice(0), slice(0), both_pairs(p)], "triples")
    candidates = _phrase_filter(short.unionByName(triples))

    def candidate(p: Phrases) -> list[np.ndarray]:
        one, pair, triple = (_probably(candidates, hashes) for hashes in p.hashes)
        return [one, pair & p.two, triple & p.three]

    _counted(rows, candidate, by_shard=False).where(F.col("n") >= min_count).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    _named(rows, counts).write.parquet(f"{folder}/named")
    named = spark.read.parquet(f"{folder}/named").withColumnRenamed("n", "a")

    cuts = F.array(
        F.struct(F.lit(1).alias("k"), F.col("head1").alias("head"), F.col("tail1").alias("tail")),
        F.struct(F.lit(2).alias("k"), F.col("head2").alias("head"), F.col("tail2").alias("tail")),
    )
    cut = named.select("phrase", "a", F.inline(cuts)).where("head is not null")
    cut = cut.join(counts.select(F.col("phrase").alias("head"), F.col("n").alias("l")), "head")
    cut = cut.join(counts.select(F.col("phrase").alias("tail"), F.col("n").alias("r")), "tail")
    score = F.expr("(1000000 * cast(a as decimal(20, 0)) * a) div (cast(l as decimal(20, 0)) * r)")
    best = cut.groupBy("phrase").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("best"))

    longer = named.where("head2 is not null").select("a", F.explode(F.array("head2", "tail1")).alias("phrase"))
    longest = longer.groupBy("phrase").agg(F.max("a").alias("around"))
    scored = named.join(best, "phrase").join(longest, "phrase", "left")
    scored = scored.where(F.coalesce(100 * F.col("around") < inside_percent * F.col("a"), F.lit(True)))
    order = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "words")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    total = rows.groupBy("lang").agg(F.sum(F.regexp_count("body", F.lit(_WORD))).cast("long").alias("n"))
    return ranked.join(total, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), F.col("words").alias("phrase"), "a", "best.l", "best.r", "n", "best.score"
    )
