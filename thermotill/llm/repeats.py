"""Removal of long byte strings that occur more than once in a corpus.

Repeated strings are found on a suffix array's Burrows-Wheeler transform.  Breadth-first
backward extension of its intervals derives the common prefixes of neighbouring
suffixes by increasing length and stops at the shortest string to remove, so the
work doesn't depend on how long the repeats are.

One transform can't hold a large corpus, so texts are cut where their content
says so.  Every window of the shortest length has an anchor, the substring with the
smallest hash in it, and neighbouring windows with one anchor form a piece.  Equal
windows have equal anchors, hence windows only need comparing within the pieces of
one anchor.  Equal pieces are counted and stand for each other.  The different pieces of
an anchor are written with the anchor as a single symbol and put into one transform
with the pieces of other anchors.  Anchors with more different pieces than fit are
split into single windows, which are counted instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermotill.llm.textarrays import hash_filter, may_hold, mix, powers, sliced, text_buffers, text_bytes
from thermotill.sources.scratch import scratch_dir

STEP = 1 << 17  # bytes looked at in one go: few enough for the arrays to stay in a processor's cache
FILTER_BITS = 26
SYMBOLS = 1 << 20
MANY_PIECES = 2000


def _width(length: int) -> int:
    """How many neighbouring windows can share an anchor, and symbols that a window has with its anchor as one."""
    return max(length // 3, 1)


def pieces_of(data: np.ndarray, offsets: np.ndarray, length: int) -> Iterator[dict[str, np.ndarray]]:
    """Cut texts into pieces; arrays of ``owner``, ``start``, ``windows``, ``anchor`` (places in ``data``), ``key`` and ``content``."""
    width = _width(length)
    core = length - width + 1
    for begin in range(0, max(len(data) - length + 1, 0), STEP):
        view = data[begin : begin + STEP + length - 1]
        up, down = powers(len(view) + 1)
        sums = np.zeros(len(view) + 1, dtype=np.uint64)
        np.cumsum((view.astype(np.uint64) + np.uint64(1)) * up[:-1], out=sums[1:])
        grams = mix((sums[core:] - sums[:-core]) * down[: len(view) - core + 1])
        # The upper half of the hash decides, then the place: the leftmost smallest.
        order = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
        blocks = np.full(-(-len(order) // width) * width, np.iinfo(np.uint64).max)
        blocks[: len(order)] = order
        blocks = blocks.reshape(-1, width)
        before = np.minimum.accumulate(blocks, axis=1).ravel()
        behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        spots = len(view) - length + 1
        anchors = (np.minimum(behind[:spots], before[width - 1 : width - 1 + spots]) & np.uint64(0xFFFFFFFF)).astype(np.int64)

        valid = np.zeros(spots + 1, dtype=np.int8)
        opens, ends = offsets[:-1] - begin, offsets[1:] - begin - length + 1
        fits = (ends > opens) & (ends > 0) & (opens < spots)
        np.add.at(valid, np.maximum(opens[fits], 0), 1)
        np.add.at(valid, np.minimum(ends[fits], spots), -1)
        places = np.flatnonzero(np.cumsum(valid[:-1]))
        if not len(places):
            continue
        fresh = np.append(True, (np.diff(places) != 1) | (np.diff(anchors[places]) != 0))
        first = places[fresh]
        last = places[np.append(np.flatnonzero(fresh)[1:] - 1, len(places) - 1)]
        end = last + length
        content = mix((sums[end] - sums[first]) * down[first] + (end - first).astype(np.uint64))
        yield {
            "owner": np.searchsorted(offsets, first + begin, side="right") - 1,
            "start": first + begin,
            "windows": last - first + 1,
            "anchor": anchors[first] + begin,
            "key": grams[anchors[first]].view(np.int64),
            "content": content.view(np.int64),
        }


def _keys(rows: DataFrame, length: int) -> DataFrame:
    """The anchors of all pieces with their number."""

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in sliced(batch, "body"):
                for pieces in pieces_of(*text_buffers(part.column("body")), length):
                    yield pa.RecordBatch.from_arrays([pa.array(pieces["key"])], ["key"])

    return rows.mapInArrow(keyed, "key long").groupBy("key").count()


def _pieces(rows: DataFrame, length: int, shared: Broadcast) -> DataFrame:
    """The pieces whose anchors may occur more than once."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in sliced(batch, "body"):
                data, offsets = text_buffers(part.column("body"))
                spots = part.column("spot").to_numpy()
                for pieces in pieces_of(data, offsets, length):
                    keep = may_hold(shared, pieces["key"])
                    owner = pieces["owner"][keep]
                    columns = [spots[owner], pieces["start"][keep] - offsets[owner]]
                    columns += [pieces[name][keep] for name in ("windows", "key", "content")]
                    names = ["spot", "start", "windows", "key", "content"]
                    yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], names)

    return rows.mapInArrow(found, "spot long, start long, windows long, key long, content long")


def _surroundings(rows: DataFrame, length: int, wanted: DataFrame) -> DataFrame:
    """The bytes around the anchor of each wanted piece (key, content), read from the text ``spot``."""
    width = _width(length)
    core = length - width + 1
    chosen = hash_filter(wanted.select(F.col("content").bitwiseXOR(F.col("spot")).alias("place")), FILTER_BITS)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in sliced(batch, "body"):
                data, offsets = text_buffers(part.column("body"))
                spots = part.column("spot").to_numpy()
                for pieces in pieces_of(data, offsets, length):
                    spot = spots[pieces["owner"]]
                    at = np.flatnonzero(may_hold(chosen, pieces["content"] ^ spot))
                    at = at[np.unique(pieces["content"][at], return_index=True)[1]]
                    start, anchor = pieces["start"][at], pieces["anchor"][at]
                    end = start + pieces["windows"][at] + length - 1
                    columns = [pa.array(column) for column in (spot[at], pieces["key"][at], pieces["content"][at])]
                    for opens, closes in ((start, anchor), (anchor + core, end)):
                        cuts = zip(opens.tolist(), closes.tolist())
                        columns.append(pa.array([data[i:j].tobytes() for i, j in cuts], pa.binary()))
                    yield pa.RecordBatch.from_arrays(columns, ["spot", "key", "content", "before", "behind"])

    texts = rows.mapInArrow(read, "spot long, key long, content long, before binary, behind binary")
    return texts.join(wanted, ["spot", "key", "content"]).dropDuplicates(["key", "content"])


def suffix_order(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffix array and its inverse, by doubling the compared length; the last symbol must occur only once."""
    order = np.argsort(symbols)
    place = np.empty(len(symbols), dtype=np.int64)
    ordered, reach = symbols[order], 1
    while True:
        groups = np.cumsum(np.append(0, ordered[1:] != ordered[:-1]))
        place[order] = groups
        if groups[-1] == len(symbols) - 1:
            return order, place
        pairs = place * len(symbols)
        pairs[:-reach] += place[reach:]
        order = np.argsort(pairs)
        ordered, reach = pairs[order], 2 * reach


def shared_prefixes(symbols: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffix array, and the common prefix of each suffix with the one before it, if shorter than ``length``.

    Longer ones are given as ``length``.  Intervals of suffixes that begin with one string
    are extended backward by every symbol before them, all strings of one length at a
    time.  Where an extended interval ends for the first time, the next suffix shares
    the string without its new symbol.
    """
    order, place = suffix_order(symbols)
    previous = place[order - 1]
    before = symbols[order - 1]
    shared = np.full(len(symbols) + 1, length)
    shared[[0, -1]] = 0
    low, high = np.array([0]), np.array([len(symbols) - 1])
    for known in range(length):
        sizes = high - low + 1
        inside = np.repeat(low - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        mapped = np.argsort(previous[inside])
        source, inside = np.repeat(np.arange(len(low)), sizes)[mapped], inside[mapped]
        target, symbol = previous[inside], before[inside]
        last = np.append((np.diff(target) != 1) | (np.diff(source) != 0) | (np.diff(symbol) != 0), True)
        ends = np.flatnonzero(last)
        begins = np.append(0, ends[:-1] + 1)
        fresh = shared[target[ends] + 1] == length
        low, high = target[begins][fresh], target[ends][fresh]
        shared[high + 1] = known
        if not len(low):
            break
    return order, shared[:-1]


def _repeated_windows(table: pa.Table, length: int) -> pa.Table:
    """For pieces that occur once, the runs of windows that other pieces of the same anchor have too."""
    width = _width(length)
    keys = np.unique(table.column("key").to_numpy(), return_inverse=True)[1]
    before, behind = (text_bytes(table.column(name).combine_chunks()) for name in ("before", "behind"))
    left, right = np.diff(before[1]), np.diff(behind[1])
    starts = np.cumsum(left + right + 2) - left - right - 2
    pieces = np.arange(len(keys))
    symbols = np.empty(int((left + right + 2).sum()), dtype=np.int64)
    symbols[np.repeat(starts - before[1][:-1], left) + np.arange(len(before[0]))] = before[0]
    symbols[starts + left] = 256 + keys
    symbols[np.repeat(starts + left + 1 - behind[1][:-1], right) + np.arange(len(behind[0]))] = behind[0]
    symbols[starts + left + 1 + right] = 256 + len(keys) + pieces  # no match goes on into the next piece
    order, shared = shared_prefixes(symbols, width)
    long = np.append(shared == width, False)
    repeated = np.zeros(len(symbols) + 2, dtype=np.int8)
    repeated[order + 1] = long[:-1] | long[1:]
    edges = np.diff(repeated)
    first, last = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1) - 1
    piece = np.searchsorted(starts, first, side="right") - 1
    once = table.column("n").to_numpy()[piece] == 1
    piece, first, last = piece[once], first[once], last[once]
    columns = [table.column(name).to_numpy()[piece] for name in ("key", "content")]
    return pa.table([*columns, first - starts[piece], last - starts[piece]], ["key", "content", "first", "last"])


def _split_windows(pieces: DataFrame, length: int) -> DataFrame:
    """The same for anchors with very many pieces: every window by itself."""
    width = _width(length)
    left = F.octet_length("before")
    windows = F.sequence(F.lit(0), left + F.octet_length("behind") + 1 - width)
    each = pieces.select("key", "content", "n", "before", "behind", F.explode(windows).alias("first"))
    inside = F.expr("substring(before, first + 1)"), F.expr(f"substring(behind, 1, {width - 1} - octet_length(before) + first)")
    each = each.select("key", "content", "n", "first", F.xxhash64("key", *inside).alias("window"))
    repeated = each.groupBy("window").count().where("count > 1").select("window")
    return each.where("n = 1").join(repeated, "window").select(
        "key", "content", F.col("first").cast("long").alias("first"), F.col("first").cast("long").alias("last")
    )


def _without(batches: Iterator[pa.RecordBatch], length: int, names: list[str]) -> Iterator[pa.RecordBatch]:
    """Cut the repeated windows out of each text."""
    for batch in batches:
        for part in sliced(batch, "body"):
            spans, kept = [], []
            for body, found in zip(part.column("body").to_pylist(), part.column("found").to_pylist()):
                text, merged = body.encode(), []
                for window in sorted(found or [], key=lambda window: window["first"]):
                    start, end = window["first"], window["last"] + length
                    if merged and start <= merged[-1][1]:
                        merged[-1][1] = max(merged[-1][1], end)
                    else:
                        merged.append([start, end])
                edges = [0, *[edge for span in merged for edge in span], len(text)]
                kept.append(b"".join(text[i:j] for i, j in zip(edges[::2], edges[1::2])))
                spans.append([{"start": start, "end": end} for start, end in merged])
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(spans, kind), pa.array(kept, pa.binary())], names)


def remove_repeats(
    documents: DataFrame, length: int = 400, many_pieces: int = MANY_PIECES, text: str = "text", key: str = "doc_id"
) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that starts anywhere else too.

    The other place may be in any document, the same one included, and may overlap.  Strings
    are compared in the UTF-8 texts as given and never reach over two documents; a missing
    text is empty.  Returns ``key``, ``spans`` (the removed runs, as array of start and end)
    and ``kept`` (the remaining bytes, which may cut a character).
    """
    spark = documents.sparkSession
    folder = scratch_dir(spark, "repeats")

    def written(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    body = F.coalesce(F.col(text), F.lit(""))
    rows = documents.select(F.col(key).alias("id"), F.xxhash64(key, body).alias("spot"), body.alias("body"))
    texts = rows.where(F.octet_length("body") >= length)
    shared = hash_filter(_keys(texts, length).where("count > 1").select("key"), FILTER_BITS)
    pieces = written(_pieces(texts, length, shared), "pieces")
    # Rows with one id and text have one spot and count as different places.
    contents = written(
        pieces.groupBy("key", "content").agg(F.count(F.lit(1)).alias("n"), F.min("spot").alias("spot"), F.first("windows").alias("windows")),
        "contents",
    )
    kinds = contents.groupBy("key").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1")
    mixed = contents.drop("windows").join(kinds, "key")
    around = written(_surroundings(texts, length, written(mixed, "mixed")), "surroundings")

    usual, many = around.where(F.col("kinds") <= many_pieces), around.where(F.col("kinds") > many_pieces)
    symbols = usual.agg(F.sum(F.octet_length("before") + F.octet_length("behind") + 2)).first()[0] or 0
    schema = "key long, content long, first long, last long"
    bucket = F.pmod("key", F.lit(symbols // SYMBOLS + 1)).alias("bucket")
    partly = usual.groupBy(bucket).applyInArrow(lambda table: _repeated_windows(table, length), schema)
    wholly = contents.where("n > 1").select("key", "content", F.lit(0).cast("long").alias("first"), (F.col("windows") - 1).alias("last"))
    repeated = written(wholly.unionByName(partly).unionByName(_split_windows(many, length)), "repeated")
    hits = pieces.select("spot", "start", "key", "content").join(repeated, ["key", "content"])
    window = F.struct((F.col("start") + F.col("first")).alias("first"), (F.col("start") + F.col("last")).alias("last"))
    found = written(hits.groupBy("spot").agg(F.collect_set(window).alias("found")), "found")

    names = [key, "spans", "kept"]
    schema = f"`{key}` {rows.schema['id'].dataType.simpleString()}, spans array<struct<start: long, end: long>>, kept binary"
    return rows.join(found, "spot", "left").mapInArrow(lambda batches: _without(batches, length, names), schema)
