"""Weighted rendezvous sharding of records by a stable key.

Every record scores each shard with ``weight / -ln(u)``, u being a hash of key
and shard in (0, 1), and joins the shard with the highest score.  A shard's
share of keys is proportional to its weight, and a shard that is added only
takes records from the others: no record moves between two old shards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLOT_BLOCKS = 1024


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard (0-based position in ``weights``) of a key; weights must be positive."""
    if not weights or min(weights) <= 0:
        raise ValueError("shard weights must be positive")

    def score(shard: int, weight: float) -> Column:
        unit = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        return F.struct((F.lit(float(weight)) / -F.log(unit)).alias("score"), F.lit(shard).alias("shard"))

    return F.array_max(F.array(*[score(s, w) for s, w in enumerate(weights)]))["shard"]


def with_slots(
    rows: DataFrame, shard: str, order: list[str], slot: str = "slot", blocks: int = SLOT_BLOCKS
) -> DataFrame:
    """Number the rows of each shard from 0 without gaps.

    Shards are cut into ``blocks`` hash blocks, numbered on their own and
    shifted by the rows of the blocks before them, so no task sorts a whole
    shard.  Rows that differ in an ``order`` column keep their slots when a task
    runs again.
    """
    block = F.pmod(F.xxhash64(*order, F.lit("slot")), F.lit(blocks)).cast("int")
    blocked = rows.withColumn("_block", block)
    sizes = blocked.groupBy(shard, "_block").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy(shard).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    shifts = sizes.select(shard, "_block", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_shift"))
    place = F.row_number().over(Window.partitionBy(shard, "_block").orderBy(*order)) - 1
    return (
        blocked.withColumn("_place", place)
        .join(shifts, [shard, "_block"])
        .withColumn(slot, F.col("_shift") + F.col("_place"))
        .drop("_block", "_place", "_shift")
    )


def shard_documents(documents: DataFrame, weights: Sequence[float], key: str = "doc_id", text: str = "text") -> DataFrame:
    """Assign every document to a weighted shard by its key.

    Returns key, ``size`` (UTF-8 bytes of the text plus 16), ``text_crc32``,
    ``law`` ("key"), ``shard``, ``slot`` (gapless from 0 in each shard) and
    ``grown_shard``: the shard once one more shard of mean weight is added.
    A null text counts as empty; rows with equal or null keys share a shard;
    other columns are ignored; an empty table gives an empty result.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    grown = [*weights, sum(weights) / len(weights)]
    rows = documents.select(
        F.col(key),
        (F.octet_length(body) + F.lit(16)).cast("long").alias("size"),
        F.crc32(body.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        rendezvous_shard(F.col(key), weights).alias("shard"),
        rendezvous_shard(F.col(key), grown).alias("grown_shard"),
    )
    return with_slots(rows, "shard", [key, "text_crc32"]).select(key, "size", "text_crc32", "law", "shard", "slot", "grown_shard")
