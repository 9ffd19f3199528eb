"""Packing tokenized documents into fixed-length training sequences.

Documents longer than a sequence are cut into full pieces and one rest.  How
many pieces there are of each length is a table of at most `capacity` rows, so
the packing problem is solved on that table: first the reductions of Martello
and Toth fix sets of pieces that provably dominate every alternative, then best
fit decreasing packs what is left.  The plan says, for a run of equally long
pieces, which run of sequences takes them and at which offset; every piece finds
its place from its length and its rank among pieces of that length.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermotill.llm.sharding import with_slots
from thermotill.llm.textarrays import sliced
from thermotill.sources.scratch import scratch_dir

CACHED_WORDS = 150_000
RANK_BLOCKS = 256


class PackingPlan:
    """Runs of equally long pieces placed in runs of sequences.

    Run i covers the pieces of length ``length[i]`` with ranks from ``rank[i]``
    on and puts them at ``offset[i]`` of the sequences from ``sequence[i]`` on,
    one piece each.
    """

    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity = capacity
        self.left = np.zeros(capacity + 1, dtype=np.int64)
        for length, count in counts.items():
            self.left[length] = count
        self.taken = np.zeros(capacity + 1, dtype=np.int64)
        self.sequences = 0
        self.runs: list[tuple[int, int, int, int]] = []
        self._reduce()
        self._best_fit()
        self.runs.sort()

    def _place(self, length: int, count: int, sequence: int, offset: int) -> None:
        self.runs.append((length, int(self.taken[length]), sequence, offset))
        self.taken[length] += count
        self.left[length] -= count

    def _open(self, lengths: list[int], count: int) -> None:
        """Fix `count` sequences that hold one piece of each length."""
        offset = 0
        for length in lengths:
            self._place(length, count, self.sequences, offset)
            offset += length
        self.sequences += count

    def _reduce(self) -> None:
        """Fix sets that dominate every other set holding their longest piece.

        Let a piece j leave `room`, and let h be the longest other piece that
        fits there.  {j} dominates when no piece fits; {j, h} dominates when h
        fills the room exactly, or when no two other pieces fit there together.
        """
        for j in range(self.capacity, 0, -1):
            while self.left[j]:
                room = self.capacity - j
                self.left[j] -= 1
                others = np.flatnonzero(self.left[: room + 1])
                pair = [n for n in others[:2].tolist() for _ in range(min(2, int(self.left[n])))][:2]
                self.left[j] += 1
                if not pair:
                    self._open([j], int(self.left[j]))
                elif (h := int(others[-1])) == room or sum(pair) > room or len(pair) == 1:
                    self._open([j, h], int(self.left[j]) // 2 if h == j else int(min(self.left[j], self.left[h])))
                else:
                    break

    def _best_fit(self) -> None:
        """Best fit decreasing, over runs of alike sequences instead of single ones."""
        runs: list[list[tuple[int, int]]] = [[] for _ in range(self.capacity + 1)]
        held = np.zeros(self.capacity + 1, dtype=bool)

        def keep(room: int, sequence: int, count: int) -> None:
            if room and count:
                runs[room].append((sequence, count))
                held[room] = True

        for length in range(self.capacity, 0, -1):
            while self.left[length]:
                room = length + int(np.argmax(held[length:]))
                if held[room]:
                    sequence, count = runs[room].pop()
                    held[room] = bool(runs[room])
                    used = min(count, int(self.left[length]))
                    self._place(length, used, sequence, self.capacity - room)
                    keep(room - length, sequence, used)
                    keep(room, sequence + used, count - used)
                    continue
                each = self.capacity // length
                full, rest = divmod(int(self.left[length]), each)
                count, size = (full, each) if full else (1, rest)
                keep(self.capacity - size * length, self.sequences, count)
                self._open([length] * size, count)

    def find(self, lengths: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of pieces given their length and their rank among pieces of that length."""
        run_length, run_rank, run_sequence, run_offset = np.array(self.runs, dtype=np.int64).reshape(-1, 4).T
        at = np.searchsorted((run_length << 44) | run_rank, (lengths << 44) | ranks, side="right") - 1
        return run_sequence[at] + ranks - run_rank[at], run_offset[at]


class WordTokenizer(dict):
    """Token ids of whole texts; maps each word met to its ids and keeps frequent words.

    For tokenizers that drop white space and case and split letters from other
    characters, so that a text's ids are those of its space-separated words in
    order.  Ids are little-endian unsigned 32-bit values.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__({"": b""})
        self.tokenizer = Tokenizer.from_file(path)
        self.merge = self.tokenizer.model.tokenize
        # Byte-level vocabularies write a printable byte as itself and the n-th other byte as character 256 + n.
        plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
        others = [byte for byte in range(256) if byte not in plain]
        self.byte_letters = {byte: 256 + n for n, byte in enumerate(others)}

    def __missing__(self, word: str) -> bytes:
        core = word[:-1] if word[-1] in ".," else word
        if core is not word and core:
            ids = self[core] + self[word[-1]] if core.isalpha() else self._encode(word)
        elif word.isalpha() and word == word.lower() and is_normalized("NFC", word):
            letters = word if word.isascii() else word.encode().decode("latin-1").translate(self.byte_letters)
            ids = np.array([token.id for token in self.merge(letters)], dtype="<u4").tobytes()
        else:
            ids = self._encode(word)
        self[word] = ids
        return ids

    def _encode(self, word: str) -> bytes:
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text."""
        while len(self) > CACHED_WORDS:  # words met last are the rarest
            self.popitem()
        found = self.__getitem__
        return [b"".join(map(found, self._folded(text).replace("\n", " ").split(" "))) for text in texts]

    @staticmethod
    def _folded(text: str) -> str:
        """Lower case where the tokenizer would fold anyway.

        Special strings count only in their own case.  The tokenizer composes letters
        and marks before it folds, so a text that composes only in lower case stays as it is.
        """
        folded = text.replace("Σ", "σ").lower()
        return text if "<|" in text or not is_normalized("NFC", folded) else folded


@lru_cache(maxsize=2)
def load_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per worker process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordTokenizer(path)


def cut_pieces(
    documents: DataFrame, tokenizer_path: str, capacity: int, end_id: int, text: str = "text", key: str = "doc_id"
) -> DataFrame:
    """Tokenize whole texts, append ``end_id`` and cut what is longer than ``capacity``."""
    rows = documents.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("body"))
    end = int(end_id).to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(tokenizer_path)
        for batch in batches:
            for part in sliced(batch, "body"):
                row, piece, length, crc = [], [], [], []
                for i, ids in enumerate(tokenizer.encode(part.column("body").to_pylist())):
                    ids += end
                    for n, start in enumerate(range(0, len(ids), 4 * capacity)):
                        body = ids[start : start + 4 * capacity]
                        row.append(i)
                        piece.append(n)
                        length.append(len(body) // 4)
                        crc.append(zlib.crc32(body))
                pieces = np.array(piece, dtype=np.int64)
                columns = [
                    part.column("key").take(pa.array(row, pa.int64())),
                    pa.array(pieces, pa.int32()),
                    pa.array(pieces * capacity),
                    pa.array(length, pa.int64()),
                    pa.array(crc, pa.int64()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["key", "piece", "start", "length", "ids_crc32"])

    key_type = rows.schema["key"].dataType.simpleString()
    schema = f"key {key_type}, piece int, start long, length long, ids_crc32 long"
    return rows.mapInArrow(cut, schema).withColumnRenamed("key", key)


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int = 4096,
    end_id: int = 1,
    text: str = "text",
    key: str = "doc_id",
) -> DataFrame:
    """Pack the token ids of all documents into as few sequences of ``capacity`` tokens as best fit finds.

    Returns one row per piece: key, ``piece``, ``start`` (ids of its document
    before it), ``length``, ``ids_crc32``, ``sequence_id`` and ``offset`` (its
    place in the sequence, gapless from 0).  A null or empty text is one piece
    that holds only ``end_id``; repeated rows are packed each; other columns are
    ignored; an empty table gives an empty result.  ``tokenizer_path`` must be
    readable on every executor.
    """
    spark = documents.sparkSession
    folder = scratch_dir(spark, "pieces")
    cut_pieces(documents, tokenizer_path, capacity, end_id, text, key).write.parquet(folder)
    pieces = spark.read.parquet(folder)
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    plan = PackingPlan(counts, capacity)
    ranked = with_slots(pieces, "length", [key, "piece", "ids_crc32"], "_rank", RANK_BLOCKS)
    columns = [key, "piece", "start", "length", "ids_crc32"]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = plan.find(*(batch.column(name).to_numpy(zero_copy_only=False) for name in ("length", "_rank")))
            kept = [batch.column(name) for name in columns]
            yield pa.RecordBatch.from_arrays([*kept, *map(pa.array, found)], [*columns, "sequence_id", "offset"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.select(columns).schema)
    return ranked.select(*columns, "_rank").mapInArrow(place, f"{schema}, sequence_id long, offset long")
