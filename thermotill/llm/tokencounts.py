"""Token counts by a finite-state transducer compiled from a merge-based tokenizer.

The greedy merges of a piece vocabulary have a local property: a sequence of
pieces is the tokenization of its text exactly when every neighbouring pair is
the tokenization of that pair's text.  The last token of every prefix therefore
follows from the few tokens before it, and reading text becomes a deterministic
transducer: a state holds the unfinished suffix (the part that a longer piece
could still extend) with the last token at each place in it, and a transition
carries how many tokens the prefix gains or loses.

A text is cut into chunks.  A chunk's state map says, for a state before it, the
state after it and the tokens emitted between.  Maps are worked out in lockstep for
the states that chunks can begin with: the start state, and every state in which
a chunk before can end.  Equal chunks share one map, so a long run of one character
needs no more than one.  A parallel prefix scan then composes the maps, twice as
many chunks in every round, into the count of the whole text.  States and
transitions are compiled when first met and kept for later texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermotill.llm.textarrays import sliced

CHUNK = 256
MAX_STATES = 350_000
_MARK = "▁"
_HASH = np.uint64(0x9E3779B97F4A7C15)


class _Transitions:
    """An open-addressing table from (state, symbol) keys to packed targets."""

    def __init__(self, bits: int = 16):
        self.bits, self.used = bits, 0
        self.keys = np.full(1 << bits, -1, dtype=np.int64)
        self.targets = np.zeros(1 << bits, dtype=np.int64)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * _HASH) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Packed targets, and the positions of keys that are not in the table."""
        slots = self._slots(keys)
        held = self.keys[slots]
        targets = self.targets[slots]
        open_ = np.flatnonzero(held != keys)
        missing = []
        while len(open_):
            absent = held[open_] == -1
            missing.append(open_[absent])
            open_ = open_[~absent]
            slots[open_] = (slots[open_] + 1) & ((1 << self.bits) - 1)
            held[open_] = self.keys[slots[open_]]
            targets[open_] = self.targets[slots[open_]]
            open_ = open_[held[open_] != keys[open_]]
        return targets, np.concatenate(missing) if missing else open_

    def add(self, key: int, target: int) -> None:
        if 3 * self.used > 1 << self.bits:
            old = self.keys >= 0
            keys, targets = self.keys[old].tolist(), self.targets[old].tolist()
            self.__init__(self.bits + 1)
            for k, t in zip(keys, targets):
                self.add(k, t)
        slot = int(self._slots(np.array([key]))[0])
        while self.keys[slot] != -1:
            slot = (slot + 1) & ((1 << self.bits) - 1)
        self.keys[slot], self.targets[slot] = key, target
        self.used += 1


def _ranges(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all half-open ranges, one after the other, and the range each belongs to."""
    sizes = high - low
    of = np.repeat(np.arange(len(low)), sizes)
    return np.arange(len(of)) + (low - np.cumsum(sizes) + sizes)[of], of


class CountTransducer:
    """Counts the tokens that a sentencepiece merge vocabulary with byte fallback gives a text.

    ``pieces`` maps each ordinary piece to its score; merges prefer high scores,
    then the leftmost pair.  Characters outside the vocabulary count as one
    token per UTF-8 byte.  Every non-empty text gets a leading word mark.
    """

    def __init__(self, pieces: dict[str, float]):
        self.pieces = pieces
        self.prefixes = {piece[:n] for piece in pieces for n in range(1, len(piece))}
        self.letters = sorted(piece for piece in pieces if len(piece) == 1)
        if not {c for piece in pieces for c in piece} <= set(self.letters):
            raise ValueError("every character of a piece must be a piece itself")
        if any(_MARK in piece.lstrip(_MARK) for piece in pieces):
            raise ValueError("pieces must not continue over a word mark")
        # Symbols 0 to 3 are unknown characters of 1 to 4 bytes; known characters follow.
        self.symbols = np.zeros(0x110000, dtype=np.int64)
        self.symbols[0x80:] = 1
        self.symbols[0x800:] = 2
        self.symbols[0x10000:] = 3
        self.symbols[[ord(c) for c in self.letters]] = 4 + np.arange(len(self.letters))
        self.mark = int(self.symbols[ord(_MARK)])
        self.symbols[ord(" ")] = self.mark
        self.width = 4 + len(self.letters)
        self._reset()

    def _reset(self) -> None:
        self._apart: dict[tuple[str, str], bool] = {}
        # A state: the unfinished suffix, and (last token, relative count) at each place in it and at its end.
        self.ids: dict[tuple, int] = {}
        self.states: list[tuple] = []
        self.places: dict[tuple, tuple] = {}
        self.start = self._state(("", (("", 0),)))
        self.table = _Transitions()

    def _state(self, state: tuple) -> int:
        found = self.ids.get(state)
        if found is None:
            found = self.ids[state] = len(self.states)
            self.states.append(state)
        return found

    def merged(self, text: str) -> list[str]:
        """The tokens of a short text by plain greedy merging."""
        parts = list(text)
        while True:
            best, spot = None, -1
            for i in range(len(parts) - 1):
                score = self.pieces.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best):
                    best, spot = score, i
            if best is None:
                return parts
            parts[spot : spot + 2] = [parts[spot] + parts[spot + 1]]

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether right is one token after left; left is "" where nothing before can matter."""
        pair = (left, right)
        apart = self._apart.get(pair)
        if apart is None:
            apart = self._apart[pair] = self.merged(left + right) == [part for part in pair if part]
        return apart

    def _step(self, state: int, symbol: int) -> tuple[int, int]:
        """Compile one transition: the next state and the change of the token count."""
        if symbol < 4:
            return self.start, symbol + 1
        suffix, places = self.states[state]
        text = suffix + self.letters[symbol - 4]
        for k, place in enumerate(places):
            piece = text[k:]
            if place and piece in self.pieces and self._stay_apart(place[0], piece):
                break
        count = place[1]
        places = (*places, (piece, count + 1))
        change = count + 1
        cut = 0
        while cut < len(text) and text[cut:] not in self.prefixes:
            cut += 1
        text, places = text[cut:], places[cut:]
        return self._state((text, tuple(self._needed(text[k:], place, change) for k, place in enumerate(places)))), change

    def _needed(self, rest: str, place: tuple | None, change: int) -> tuple | None:
        """What later text can still depend on at a place that `rest` follows; fewer details make fewer states."""
        if place is None or rest and rest not in self.prefixes:
            return None  # no piece can start here any more
        token, count = place
        # No piece continues over a mark, so the token before a word cannot change the word's tokens.
        place = ("" if rest[:1] == _MARK and not token.endswith(_MARK) else token), count - change
        return self.places.setdefault(place, place)

    def _advance(self, states: np.ndarray, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """One transition in every lane: next states and count changes."""
        keys = states * self.width + symbols
        found, missing = self.table.find(keys)
        if len(missing):
            for key in np.unique(keys[missing]).tolist():
                target, change = self._step(*divmod(key, self.width))
                self.table.add(key, (target << 8) | (change + 128))
            found, _ = self.table.find(keys)
        return found >> 8, (found & 255) - 128

    def _run(self, symbols: np.ndarray, starts: np.ndarray, sizes: np.ndarray, states: np.ndarray) -> tuple:
        """Evaluate the state maps of chunks at the given states: end states and tokens emitted."""
        order = np.argsort(-sizes, kind="stable")
        at, states = starts[order], states[order]
        counts = np.zeros(len(order), dtype=np.int64)
        live = np.searchsorted(-sizes[order], -np.arange(int(sizes.max(initial=0))), side="left")
        for step, n in enumerate(live.tolist()):
            states[:n], change = self._advance(states[:n], symbols[at[:n] + step])
            counts[:n] += change
        back = np.empty_like(order)
        back[order] = np.arange(len(order))
        return states[back], counts[back]

    def _state_maps(self, symbols: np.ndarray, starts: np.ndarray, sizes: np.ndarray, links: np.ndarray) -> tuple:
        """The state maps of chunks: sorted (chunk, state) keys, end states and tokens emitted.

        ``links`` are sorted pairs of chunks of which the second can follow the first; every state
        in which the first ends is in the map of the second.
        """
        keys = np.arange(len(starts), dtype=np.int64) << 32 | self.start
        known = ends = counts = np.zeros(0, dtype=np.int64)
        while len(keys):
            chunks = keys >> 32
            reached, emitted = self._run(symbols, starts[chunks], sizes[chunks], keys & 0xFFFFFFFF)
            known, ends, counts = (np.concatenate(p) for p in ((known, keys), (ends, reached), (counts, emitted)))
            low, high = (np.searchsorted(links[:, 0], chunks, side) for side in ("left", "right"))
            link, of = _ranges(low, high)
            keys = np.setdiff1d(links[link, 1] << 32 | reached[of], known)
        order = np.argsort(known)
        return known[order], ends[order], counts[order]

    def _count_runs(self, symbols: np.ndarray, starts: np.ndarray, sizes: np.ndarray, fixed: np.ndarray) -> np.ndarray:
        """Tokens of each run of chunks; a run begins, in the start state, at a ``fixed`` chunk."""
        seen: dict[bytes, int] = {}
        spans = zip(starts.tolist(), (starts + sizes).tolist())
        same = np.array([seen.setdefault(symbols[a:b].tobytes(), len(seen)) for a, b in spans], dtype=np.int64)
        first = np.unique(same, return_index=True)[1]
        inner = np.flatnonzero(~fixed)
        links = np.unique(np.stack([same[inner - 1], same[inner]], axis=1), axis=0)
        keys, ends, counts = self._state_maps(symbols, starts[first], sizes[first], links)

        # Every chunk gets the entries of its map; each entry leads to one of the next chunk, or to the end of the run.
        low, high = np.searchsorted(keys, same << 32), np.searchsorted(keys, (same + 1) << 32)
        entry, chunk = _ranges(low, high)
        shift = np.cumsum(high - low) - high  # from a key's place to its entry in a chunk
        end = len(entry)
        after = np.full(end + 1, end)
        going = np.flatnonzero(np.append(~fixed[1:], False)[chunk])
        following = chunk[going] + 1
        after[going] = np.searchsorted(keys, same[following] << 32 | ends[entry[going]]) + shift[following]
        totals = np.append(counts[entry], 0)
        while (after < end).any():  # prefix scan: from here on every entry spans twice as many chunks
            totals, after = totals + totals[after], after[after]
        heads = np.flatnonzero(fixed)
        return totals[np.searchsorted(keys, same[heads] << 32 | self.start) + shift[heads]]

    def count(self, texts: list[str]) -> np.ndarray:
        """Tokens of each whole text."""
        if len(self.states) > MAX_STATES:
            self._reset()
        marked = [_MARK + text if text else "" for text in texts]
        lengths = np.fromiter(map(len, marked), np.int64, len(marked))
        points = np.frombuffer("".join(marked).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        symbols = self.symbols[points]
        first = np.concatenate([[0], np.cumsum(lengths)])
        # Chunks begin with a text, with a word near a multiple of CHUNK, or, inside an unbroken run, at the multiple.
        is_mark = symbols == self.mark
        words = np.flatnonzero(is_mark[1:] & ~is_mark[:-1]) + 1
        cuts = np.arange(0, len(symbols), CHUNK)
        near = np.append(words, len(symbols))[np.searchsorted(words, cuts)]
        cuts = np.where(near < cuts + CHUNK, near, cuts)
        begins = np.zeros(len(symbols) + 1, dtype=bool)
        begins[first] = begins[cuts] = True
        starts = np.flatnonzero(begins[:-1])
        sizes = np.diff(np.append(starts, len(symbols)))
        settled = np.zeros(len(symbols) + 1, dtype=bool)
        settled[first] = settled[words] = True
        fixed = settled[starts]
        if not len(starts):
            return np.zeros(len(texts), dtype=np.int64)
        runs = self._count_runs(symbols, starts, sizes, fixed)
        total = np.concatenate([[0], np.cumsum(runs)])
        return np.diff(total[np.searchsorted(starts[fixed], first)])


@lru_cache(maxsize=2)
def load_transducer(model_path: str) -> CountTransducer:
    """Compile the transducer of a sentencepiece merge model; one per worker process."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_path)
    ids = range(model.get_piece_size())
    plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    return CountTransducer({model.id_to_piece(i): model.get_score(i) for i in plain})


def count_tokens(
    documents: DataFrame, model_path: str, limit: int = 4096, text: str = "text", key: str = "doc_id"
) -> DataFrame:
    """Token count of every whole text under the tokenizer at ``model_path``, which every executor must be able to read.

    Returns key, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``.  Null and
    empty texts have no tokens; equal texts have equal counts; other columns
    are ignored; an empty table gives an empty result.
    """
    rows = documents.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("body"))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = load_transducer(model_path)
        for batch in batches:
            for part in sliced(batch, "body"):
                counts = transducer.count(part.column("body").to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column("key"), pa.compute.binary_length(part.column("body")).cast(pa.int64()), pa.array(counts)],
                    ["key", "n_bytes", "n_tokens"],
                )

    key_type = rows.schema["key"].dataType.simpleString()
    counts = rows.mapInArrow(counted, f"key {key_type}, n_bytes long, n_tokens long")
    return counts.select(F.col("key").alias(key), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
