"""Language identification with character language models.

Each language has an interpolated Kneser-Ney model over character 5-grams of
folded text (lower case, everything but letters read as one space).  The models
share one sorted array of gram hashes per order; beside it stand the log
probabilities in every language.  A text gets the language with the lowest
cross-entropy per character, and is rejected when even that is above a limit
calibrated on texts kept out of the counts.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermotill.llm.textarrays import filter_texts, mix, release_memory, sliced, text_bytes

ORDER = 5
UNKNOWN = "und"
SURE = 50
_POWERS = [pow(0x9E3779B97F4A7C15, i, 1 << 64) for i in range(ORDER)]
_SPACE = 32


@lru_cache(maxsize=1)
def _fold_table() -> np.ndarray:
    """Letters stand for themselves, all other characters for a space."""
    table = np.full(sys.maxunicode + 1, _SPACE, dtype=np.uint32)
    letters = [point for point in range(sys.maxunicode + 1) if chr(point).isalpha()]
    table[letters] = letters
    return table


def folded(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all folded texts, each led by one space, and the offset of each text.

    A text without letters keeps only its leading space.
    """
    joined = "\0".join(["", *[text.replace("\0", " ") for text in texts]]).lower()
    raw = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    points = _fold_table()[raw]
    lead = raw == 0
    gap = points == _SPACE
    keep = ~gap | lead
    keep[1:] |= ~gap[:-1]  # the first space of a run
    starts = np.cumsum(keep) - keep
    return points[keep], np.append(starts[lead], keep.sum())


def gram_hashes(points: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """For each order n, the hash of the n characters that end at each place.

    Entry n is 0 where fewer than n characters stand before in the same text.
    """
    values = points.astype(np.uint64) + np.uint64(1)
    inside = np.arange(len(points)) - np.repeat(offsets[:-1], np.diff(offsets))
    hashes = [np.zeros(len(points), dtype=np.uint64)]
    for n in range(1, ORDER + 1):
        longer = hashes[-1].copy()
        if len(points) >= n:
            longer[n - 1 :] += values[: len(values) - n + 1] * np.uint64(_POWERS[n - 1])
        longer[inside < n - 1] = 0
        hashes.append(longer)
    return hashes


class HashIndex:
    """Finds values in a sorted array of 64-bit hashes through a table of where each leading-bit range starts."""

    def __init__(self, keys: np.ndarray):
        self.keys = np.append(keys, np.uint64(0))
        self.shift = np.uint64(max(64 - max(4 * len(keys), 16).bit_length(), 1))
        ranges = np.arange((1 << (64 - int(self.shift))) + 1, dtype=np.float64)
        edges = np.searchsorted(keys >> self.shift, ranges[:-1].astype(np.uint64))
        self.starts = np.append(edges, len(keys)).astype(np.int32)
        self.deepest = int(np.diff(self.starts).max(initial=0))

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """The position of each wanted hash, or -1."""
        spot = self.starts[(wanted >> self.shift).astype(np.int64)]
        found = self.keys[spot] == wanted
        result = np.where(found, spot, -1)
        open_ = np.flatnonzero(~found)
        for step in range(1, self.deepest):
            at = np.minimum(spot[open_] + step, len(self.keys) - 1)
            hit = self.keys[at] == wanted[open_]
            result[open_[hit]] = at[hit]
            open_ = open_[~hit]
        return np.where(result == len(self.keys) - 1, -1, result)


@dataclass
class LanguageModels:
    """Interpolated models of several languages over shared gram tables."""

    languages: list[str]
    keys: list[HashIndex] = field(default_factory=list)  # per order: sorted gram hashes
    logs: list[np.ndarray] = field(default_factory=list)  # log probability of the last character, per language
    contexts: list[HashIndex] = field(default_factory=list)  # per order: sorted hashes of the characters before
    backoffs: list[np.ndarray] = field(default_factory=list)  # log weight of the lower order after a context
    floor: float = 0.0
    limits: np.ndarray | None = None

    def entropies(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Mean negative log probability per character in every language, and the characters of each folded text."""
        points, offsets = folded(texts)
        hashes = gram_hashes(points, offsets)
        sizes = np.diff(offsets) - 1
        if not self.languages:
            return np.zeros((len(texts), 0)), sizes
        total = np.zeros((len(points), len(self.languages)), dtype=np.float32)
        scored = np.ones(len(points), dtype=bool)
        scored[offsets[:-1]] = False
        open_ = np.flatnonzero(scored)
        for n in range(ORDER, 0, -1):
            spot = self.keys[n].find(mix(hashes[n][open_]))
            hit = spot >= 0
            total[open_[hit]] += self.logs[n][spot[hit]]
            open_ = open_[~hit]
            if n > 1 and len(open_):
                spot = self.contexts[n].find(mix(hashes[n - 1][open_ - 1]))
                total[open_[spot >= 0]] += self.backoffs[n][spot[spot >= 0]]
        total[open_] += self.floor
        sums = np.add.reduceat(total, offsets[:-1], axis=0, dtype=np.float64) if len(texts) else total
        return -sums / np.maximum(sizes, 1)[:, None], sizes

    def identify(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Index of the best language (-1 without letters), its probability, and whether the text is accepted."""
        entropy, sizes = self.entropies(texts)
        if not self.languages:
            return np.full(len(texts), -1), np.zeros(len(texts)), sizes > 0
        best = entropy.argmin(axis=1)
        lowest = entropy[np.arange(len(best)), best]
        odds = np.exp((lowest[:, None] - entropy) * np.minimum(sizes, 50)[:, None]).sum(axis=1)
        best = np.where(sizes > 0, best, -1)
        return best, np.where(sizes > 0, 1 / odds, 0.0), self.accepts(best, lowest, sizes)

    def accepts(self, best: np.ndarray, entropy: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Whether texts are in a known language: they have letters and, from SURE characters on, a low enough entropy."""
        limits = np.full(len(self.languages), np.inf) if self.limits is None else self.limits
        return (best >= 0) & ((entropy <= limits[np.maximum(best, 0)]) | (sizes < SURE))


def _weighted(grams: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """A hash per row of code points, taken column by column so that no wide copy of the grams is made."""
    total = np.zeros(len(grams), dtype=np.uint64)
    for column, weight in zip(grams.T, weights):
        total += (column.astype(np.uint64) + np.uint64(1)) * weight
    return mix(total)


def kneser_ney(languages: list[str], grams: np.ndarray, owners: np.ndarray, counts: np.ndarray) -> LanguageModels:
    """Estimate the models from counted grams of ORDER characters.

    ``grams`` holds one row of code points per gram (0 before the start of a
    text), ``owners`` the language index and ``counts`` the occurrences.
    """
    models = LanguageModels(languages, [np.zeros(0)], [np.zeros(0)], [np.zeros(0)], [np.zeros(0)])
    k = len(languages)
    levels = {}
    for n in range(ORDER, 0, -1):
        full = grams[:, 0] > 0
        levels[n] = grams[full], owners[full], counts[full]
        # The next order counts the different characters seen before each gram; starts of texts keep their counts.
        shorter = grams[:, 1:]
        rows = np.column_stack([owners, shorter])
        rows, place = np.unique(rows, axis=0, return_inverse=True)
        counts = np.bincount(place.ravel(), weights=np.where(full, 1, counts)).astype(np.int64)
        owners, grams = rows[:, 0], rows[:, 1:]
    powers = np.array(_POWERS, dtype=np.uint64)
    letters = len(np.unique(levels[1][0])) + 1
    models.floor = float(-np.log(letters))
    lower_keys, lower = None, np.full((1, k), 1 / letters)
    for n in range(1, ORDER + 1):
        grams, owners, counts = levels.pop(n)
        weights = powers[:n][::-1]
        keys, first, row = np.unique(_weighted(grams, weights), return_index=True, return_inverse=True)
        contexts, context = np.unique(_weighted(grams[:, :-1], weights[1:]), return_inverse=True)
        tail = _weighted(grams[first, 1:], weights[1:])
        seen = np.zeros((len(keys), k))
        seen[row, owners] = counts
        sums, kinds = np.zeros((len(contexts), k)), np.zeros((len(contexts), k))
        np.add.at(sums, (context, owners), counts)
        np.add.at(kinds, (context, owners), 1)
        once = np.bincount(owners[counts == 1], minlength=k)
        twice = np.bincount(owners[counts == 2], minlength=k)
        discount = np.clip(once / np.maximum(once + 2 * twice, 1), 0.1, 0.95)
        back = np.where(sums > 0, discount * kinds / np.maximum(sums, 1), 1.0)
        under = lower[np.searchsorted(lower_keys, tail)] if n > 1 else lower
        own = np.maximum(seen - discount, 0) / np.maximum(sums[context[first]], 1)
        lower_keys, lower = keys, own + back[context[first]] * under
        models.keys.append(HashIndex(keys))
        models.logs.append(np.log(lower).astype(np.float32))
        models.contexts.append(HashIndex(contexts))
        models.backoffs.append(np.log(back).astype(np.float32))
    return models


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct grams of ORDER characters per language in one partition, with counts."""
    for batch in batches:
        for part in sliced(batch, "text"):
            points, offsets = folded(part.column("text").to_pylist())
            lang = np.repeat(part.column("lang").to_numpy(zero_copy_only=False), np.diff(offsets))
            padded = np.concatenate([np.zeros(ORDER - 1, dtype=np.uint32), points])
            inside = np.arange(len(points)) - np.repeat(offsets[:-1], np.diff(offsets))
            hashes = gram_hashes(points, offsets)
            whole = np.where(inside < ORDER - 1, hashes[0], hashes[ORDER])
            for n in range(2, ORDER):
                whole = np.where(inside == n - 1, hashes[n] * np.uint64(2 * n + 1), whole)
            use = np.flatnonzero(inside > 0)
            key = whole[use] ^ mix(lang[use].astype(np.uint64) + np.uint64(1))
            _, first, count = np.unique(key, return_index=True, return_counts=True)
            spot = use[first]
            grams = np.column_stack([padded[spot + i] for i in range(ORDER)])
            grams[np.arange(ORDER)[None, :] < (ORDER - 1 - inside[spot])[:, None]] = 0
            data = pa.array([row.tobytes() for row in grams], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(lang[spot], pa.int32()), data, pa.array(count)], ["lang", "gram", "n"])


def train_languages(
    labelled: DataFrame,
    texts_per_language: int = 1000,
    tail: float = 0.001,
    slack: float = 0.5,
    text: str = "text",
    lang: str = "lang",
    key: str = "doc_id",
) -> LanguageModels:
    """Fit the models on about ``texts_per_language`` whole texts of each language, chosen by a hash of their key.

    Every gram of these texts is kept, so a language with few texts has its whole
    model beside languages with many.  A tenth of the chosen texts
    calibrates the rejection: the limit of a language lies above all but a
    share ``tail`` of its texts, by ``slack`` of the way to random characters.
    Rows without text or language are ignored; without any, every text is ``und``
    and only texts without letters are rejected.
    """
    rows = labelled.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(lang).alias("lang")).dropna(
        subset=["text", "lang"]
    )
    sizes = {row["lang"]: row["count"] for row in rows.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModels([])
    languages = sorted(sizes)
    shares = F.create_map(*[F.lit(x) for name in languages for x in (name, texts_per_language / sizes[name])])
    numbers = F.create_map(*[F.lit(x) for i, name in enumerate(languages) for x in (name, i)])
    draw = F.pmod(F.xxhash64("key", F.lit("sample")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    sample = rows.where(draw < shares[F.col("lang")]).select("key", "text", numbers[F.col("lang")].alias("lang"))
    # A language with few texts needs all of them for its model and takes the middle limit of the others.
    large = [number for number, name in enumerate(languages) if sizes[name] >= 20]
    held = (F.pmod(F.xxhash64("key", F.lit("held")), F.lit(10)) == 0) & F.col("lang").isin(large)
    counted = sample.where(~held)
    grams = (
        counted.select("lang", "text")
        .mapInArrow(_counted, "lang int, gram binary, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    points = text_bytes(grams.column("gram").combine_chunks())[0].view(np.int32).reshape(-1, ORDER)
    models = kneser_ney(languages, points, grams.column("lang").to_numpy(), grams.column("n").to_numpy())
    del grams, points
    release_memory()
    shared = labelled.sparkSession.sparkContext.broadcast(models)

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in sliced(batch, "text"):
                entropy, letters = shared.value.entropies(part.column("text").to_pylist())
                columns = [pa.array(entropy.argmin(axis=1)), pa.array(entropy.min(axis=1)), pa.array(letters)]
                yield pa.RecordBatch.from_arrays(columns, ["best", "entropy", "letters"])

    checked = (
        sample.where(held)
        .select("text")
        .mapInArrow(measured, "best long, entropy double, letters long")
        .where(F.col("letters") >= SURE)
        .groupBy("best")
        .agg(F.percentile_approx("entropy", 1 - tail).alias("high"))
        .collect()
    )
    high = {languages[row["best"]]: row["high"] for row in checked}
    middle = max(high.values(), default=-models.floor)
    limits = np.array([high.get(name, middle) for name in languages])
    models.limits = limits + slack * np.maximum(-models.floor - limits, 0)
    return models


def identify_languages(documents: DataFrame, models: LanguageModels, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The language of every whole text.

    Returns key, ``lang_pred`` (``und`` for null texts and texts without a
    letter), ``score`` (0 to 1) and ``accepted``: false for ``und`` and for
    longer texts that no model explains.  Equal texts get equal answers; other
    columns are ignored; an empty table gives an empty result.
    """
    shared = documents.sparkSession.sparkContext.broadcast(models)
    rows = documents.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("body"))

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*shared.value.languages, UNKNOWN], dtype=object)
        for batch in batches:
            for part in sliced(batch, "body"):
                best, score, accepted = shared.value.identify(part.column("body").to_pylist())
                columns = [part.column("key"), pa.array(names[best]), pa.array(score), pa.array(accepted)]
                yield pa.RecordBatch.from_arrays(columns, ["key", "lang_pred", "score", "accepted"])

    key_type = rows.schema["key"].dataType.simpleString()
    schema = f"key {key_type}, lang_pred string, score double, accepted boolean"
    return rows.mapInArrow(predicted, schema).withColumnRenamed("key", key)


def keep_known_languages(documents: DataFrame, models: LanguageModels, text: str = "text") -> DataFrame:
    """Only the documents whose language is accepted, with all their columns."""
    shared = documents.sparkSession.sparkContext.broadcast(models)
    return filter_texts(documents, lambda texts: shared.value.identify(texts)[2], text)
