"""Toxicity scores from a bidirectional gated recurrent network with attention pooling.

Every word enters with what the labelled texts say about the whole word and
about its characters (its beginnings and its strongest inner 4-gram), as log
odds.  The network reads windows of words in both directions, attention picks
the telling ones, and a text scores as high as its worst window; windows overlap
and cover the whole text.  The network is trained in numpy on a bounded sample.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermotill.llm.language import folded
from thermotill.llm.neardup import shingle_sets
from thermotill.llm.textarrays import filter_texts, mix, powers, release_memory, sliced, span_hashes

WINDOW = 64
STRIDE = 48
HIDDEN = 8
PREFIXES = (3, 4, 5)
GRAM = 4
INPUTS = 2 + len(PREFIXES)
BUCKET_BITS = 18
TEXTS_AT_ONCE = 250
_SPACE = 32


@dataclass
class WordFeatures:
    """Feature buckets of the words of several texts; text i owns words first[i] to first[i + 1]."""

    first: np.ndarray
    words: np.ndarray  # (words, 1 + prefixes): buckets of the word and of its beginnings
    grams: np.ndarray  # bucket of the inner gram that begins at each character
    spans: np.ndarray  # where each word's grams begin; one more than words


def word_features(texts: list[str]) -> WordFeatures:
    """Find the letter runs of each text and hash them and their parts into buckets."""
    points, offsets = folded(texts)
    letter = points != _SPACE
    edge = np.diff(letter.astype(np.int8), prepend=0, append=0)
    starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    shift = np.uint64(64 - BUCKET_BITS)
    columns = [span_hashes(points, starts, ends)]
    columns += [span_hashes(points, starts, np.minimum(starts + n, ends)) for n in PREFIXES]
    up, _ = powers(GRAM + 1)
    values = np.append(np.where(letter, points, 0), np.zeros(GRAM, dtype=points.dtype)).astype(np.uint64)
    grams = sum(values[i : i + len(points)] * up[i + 1] for i in range(GRAM)) * np.uint64(0x9E3779B97F4A7C15)
    return WordFeatures(
        np.searchsorted(starts, offsets),
        np.column_stack([(column >> shift).astype(np.int32) for column in columns]),
        (grams >> shift).astype(np.int32),
        np.append(starts, len(points)),
    )


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return np.float32(0.5) * np.tanh(np.float32(0.5) * x) + np.float32(0.5)


class GatedNetwork:
    """Two gated recurrent layers, one per direction, pooled by attention into one logit."""

    def __init__(self, inputs: int = INPUTS, hidden: int = HIDDEN, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.hidden = hidden
        self.weights = {"attend": rng.normal(0, 0.1, 2 * hidden), "out": rng.normal(0, 0.3, 2 * hidden), "bias": np.zeros(1)}
        for way in ("ahead", "back"):
            self.weights[f"{way}_in"] = rng.normal(0, inputs**-0.5, (inputs, 3 * hidden))
            self.weights[f"{way}_state"] = rng.normal(0, hidden**-0.5, (hidden, 3 * hidden))
            self.weights[f"{way}_bias"] = np.zeros(3 * hidden)
        self.weights = {name: value.astype(np.float32) for name, value in self.weights.items()}

    def _read(self, way: str, x: np.ndarray, live: np.ndarray, trace: list | None) -> np.ndarray:
        """States after each step; x is (steps, windows, inputs), live marks real words."""
        w, h = self.weights, self.hidden
        drive = x @ w[f"{way}_in"] + w[f"{way}_bias"]
        states = np.empty((*live.shape, h), dtype=np.float32)
        state = np.zeros((live.shape[1], h), dtype=np.float32)
        steps = range(len(x)) if way == "ahead" else range(len(x) - 1, -1, -1)
        for t in steps:
            push = state @ w[f"{way}_state"]
            gates = _sigmoid(drive[t, :, : 2 * h] + push[:, : 2 * h])
            update = gates[:, :h] * live[t][:, None]
            fresh = np.tanh(drive[t, :, 2 * h :] + gates[:, h:] * push[:, 2 * h :])
            if trace is not None:
                trace.append((t, state, gates, update, fresh, push[:, 2 * h :]))
            state = state + update * (fresh - state)
            states[t] = state
        return states

    def logits(self, x: np.ndarray, live: np.ndarray, traces: dict | None = None) -> np.ndarray:
        """One logit per window."""
        ways = []
        for way in ("ahead", "back"):
            trace = None if traces is None else traces.setdefault(way, [])
            ways.append(self._read(way, x, live, trace))
        states = np.concatenate(ways, axis=2)
        focus = np.where(live > 0, states @ self.weights["attend"], np.float32(-30))
        focus = np.exp(focus - focus.max(axis=0))
        focus /= focus.sum(axis=0)
        pooled = np.einsum("tn,tnh->nh", focus, states)
        if traces is not None:
            traces.update(states=states, focus=focus, pooled=pooled)
        return pooled @ self.weights["out"] + self.weights["bias"]

    def gradients(self, x: np.ndarray, live: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss by back-propagation through time."""
        w, h, traces = self.weights, self.hidden, {}
        error = (_sigmoid(self.logits(x, live, traces)) - labels) / len(labels)
        states, focus, pooled = traces["states"], traces["focus"], traces["pooled"]
        grads = {"out": pooled.T @ error, "bias": error.sum(keepdims=True)}
        pull = error[:, None] * w["out"]
        lean = np.einsum("nh,tnh->tn", pull, states)
        lean = focus * (lean - (focus * lean).sum(axis=0))
        grads["attend"] = np.einsum("tn,tnh->h", lean, states)
        slopes = focus[..., None] * pull + lean[..., None] * w["attend"]
        for side, way in enumerate(("ahead", "back")):
            own = slopes[..., side * h : (side + 1) * h]
            carried = np.zeros((len(labels), h), dtype=np.float32)
            drives = np.zeros((*live.shape, 3 * h), dtype=np.float32)
            recur = np.zeros_like(w[f"{way}_state"])
            for t, state, gates, update, fresh, push in reversed(traces[way]):
                slope = carried + own[t]
                to_fresh = slope * update * (1 - fresh**2)
                to_update = slope * (fresh - state) * live[t][:, None] * gates[:, :h] * (1 - gates[:, :h])
                to_reset = to_fresh * push * gates[:, h:] * (1 - gates[:, h:])
                drives[t] = np.concatenate([to_update, to_reset, to_fresh], axis=1)
                pushes = np.concatenate([to_update, to_reset, to_fresh * gates[:, h:]], axis=1)
                recur += state.T @ pushes
                carried = slope * (1 - update) + pushes @ w[f"{way}_state"].T
            grads[f"{way}_in"] = np.einsum("tni,tnh->ih", x, drives)
            grads[f"{way}_state"] = recur
            grads[f"{way}_bias"] = drives.sum(axis=(0, 1))
        return grads

    def fit(self, x: np.ndarray, live: np.ndarray, labels: np.ndarray, steps: int, seed: int = 7) -> None:
        """Adam over shuffled batches, for the same number of steps however few the windows are."""
        rng, step = np.random.default_rng(seed), 0
        mean = {name: np.zeros_like(value) for name, value in self.weights.items()}
        square = {name: np.zeros_like(value) for name, value in self.weights.items()}
        while step < steps:
            for batch in np.array_split(rng.permutation(len(labels)), max(1, len(labels) // 128)):
                step += 1
                for name, grad in self.gradients(x[:, batch], live[:, batch], labels[batch]).items():
                    mean[name] += 0.1 * (grad - mean[name])
                    square[name] += 0.01 * (grad**2 - square[name])
                    rate = 0.01 * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
                    self.weights[name] -= (rate * mean[name] / (np.sqrt(square[name]) + 1e-7)).astype(np.float32)


def _windows(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and text of every window; each text with words gets windows up to its end."""
    counts = np.diff(first)
    each = np.where(counts > 0, np.maximum(-(-(counts - WINDOW) // STRIDE), 0) + 1, 0)
    owner = np.repeat(np.arange(len(counts)), each)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(each) - each, each)
    return first[owner] + STRIDE * place, owner


def _window_inputs(inputs: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word inputs of windows as (steps, windows, inputs), and which steps hold a word."""
    at = starts[None, :] + np.arange(WINDOW)[:, None]
    live = (at < ends[None, :]).astype(np.float32)
    return inputs[np.minimum(at, len(inputs) - 1)] * live[..., None], live


@dataclass
class ToxicityModel:
    """Log odds per feature bucket and the trained network."""

    odds: np.ndarray  # (inputs, buckets)
    network: GatedNetwork

    def score(self, texts: list[str]) -> np.ndarray:
        """The highest window probability of each text; 0 for a text without a letter."""
        found = word_features(texts)
        scores = np.zeros(len(texts))
        if not len(found.words):
            return scores
        inputs = _inputs(found, self.odds)
        starts, owner = _windows(found.first)
        for part in range(0, len(starts), 4096):
            spots, texts_of = starts[part : part + 4096], owner[part : part + 4096]
            x, live = _window_inputs(inputs, spots, found.first[texts_of + 1])
            np.maximum.at(scores, texts_of, _sigmoid(self.network.logits(x, live)).astype(np.float64))
        return scores


def _inputs(found: WordFeatures, odds: np.ndarray) -> np.ndarray:
    """Log odds of the word, its beginnings and its strongest inner gram."""
    columns = [odds[i][found.words[:, i]] for i in range(found.words.shape[1])]
    strongest = np.maximum.reduceat(np.append(odds[-1][found.grams], np.float32(0)), found.spans[:-1])
    return np.column_stack([*columns, strongest]).astype(np.float32)


def _without_copies(texts: list[str], looks: int = 6) -> np.ndarray:
    """Indices of texts that share none of their smallest shingle hashes, under several hash orders, with an earlier text."""
    least = np.zeros((looks, len(texts)), dtype=np.uint64)
    for start in range(0, len(texts), TEXTS_AT_ONCE):
        shingles, offsets = shingle_sets(pa.array(texts[start : start + TEXTS_AT_ONCE], pa.string()), 3)
        filled = np.flatnonzero(np.diff(offsets) > 0)
        for look in range(looks if len(filled) else 0):
            least[look, start + filled] = np.minimum.reduceat(mix(shingles + np.uint64(look + 1)), offsets[filled])
    copy = np.zeros(len(texts), dtype=bool)
    for values in least:
        again = np.ones(len(texts), dtype=bool)
        again[np.unique(values, return_index=True)[1]] = False
        copy |= again & (values > 0)
    return np.flatnonzero(~copy)


def fit_toxicity(texts: list[str], labels: np.ndarray, steps: int = 250) -> ToxicityModel:
    """Train on four fifths of the labelled texts and centre the scores on the rest.

    A score of 0.5 then lies, in log odds, in the middle of the cuts that part
    clean from toxic texts with the fewest errors.  Near copies would make the
    chance words of one text look telling, so only one of them is used.
    """
    fresh = _without_copies(texts)
    texts, labels = [texts[i] for i in fresh], labels[fresh]
    rest = np.arange(len(texts)) % 5 == 4
    model = _fit([text for text, held in zip(texts, rest) if not held], labels[~rest], steps)
    kept_out = [text for text, held in zip(texts, rest) if held]
    parts = [model.score(kept_out[i : i + TEXTS_AT_ONCE]) for i in range(0, len(kept_out), TEXTS_AT_ONCE)]
    scores = np.concatenate([np.zeros(0), *parts])
    used = scores > 0
    odds = np.log(np.maximum(scores[used], 1e-9) / np.maximum(1 - scores[used], 1e-9))
    order = np.argsort(odds)
    toxic = labels[rest][used][order] == 1
    if toxic.any() and not toxic.all():
        # Errors of a cut before each place: toxic texts below it and clean texts above it.
        errors = np.append(0, np.cumsum(toxic)) + np.append(np.cumsum(~toxic[::-1])[::-1], 0)
        best = np.flatnonzero(errors == errors.min())
        edges = np.pad(odds[order], 1, mode="edge")
        model.network.weights["bias"] -= np.float32((edges[best[0]] + edges[best[-1] + 1]) / 2)
    return model


def _fit(texts: list[str], labels: np.ndarray, steps: int, prior: float = 5.0) -> ToxicityModel:
    """Log odds and network weights.

    ``prior`` texts of the usual mix stand behind every feature, so a rare one
    says little.  A text's own words do not count in the log odds it is trained with.
    """
    parts = [slice(start, start + TEXTS_AT_ONCE) for start in range(0, len(texts), TEXTS_AT_ONCE)]
    found = [(word_features(texts[part]), labels[part] == 1) for part in parts]
    found = [(features, toxic) for features, toxic in found if len(features.words)]
    share = (labels.sum() + 1) / (len(labels) + 2)
    buckets = 1 << BUCKET_BITS
    seen = np.zeros((2, INPUTS, buckets), dtype=np.int32)
    for features, toxic in found:
        for i, (feature, owner) in enumerate(_feature_owners(features)):
            pairs = np.unique(owner * buckets + feature)
            for side in (0, 1):
                seen[side, i] += np.bincount(pairs[toxic[pairs // buckets] == side] % buckets, minlength=buckets)

    def log_odds(good: np.ndarray, bad: np.ndarray) -> np.ndarray:
        ratio = (bad + prior * share) / (good + prior * (1 - share))
        return np.log(ratio * (1 - share) / share).astype(np.float32)

    windows = []
    for features, toxic in found:
        columns = []
        for i, (feature, owner) in enumerate(_feature_owners(features)):
            own = toxic[owner]
            columns.append(log_odds(seen[0, i][feature] - ~own, seen[1, i][feature] - own))
        columns[-1] = np.maximum.reduceat(columns[-1], features.spans[:-1] - features.spans[0])
        inputs = np.column_stack(columns).astype(np.float32)
        # A label tells that some window is toxic: learn from the most suspicious window of every text.
        starts, owner = _windows(features.first)
        evidence = np.append(inputs.sum(axis=1), np.full(WINDOW, -np.inf))
        ends = features.first[owner + 1]
        peak = np.max([np.where(starts + i < ends, evidence[starts + i], -np.inf) for i in range(WINDOW)], axis=0)
        order = np.lexsort([-peak, owner])
        chosen = order[np.unique(owner[order], return_index=True)[1]]
        windows.append((*_window_inputs(inputs, starts[chosen], ends[chosen]), toxic[owner[chosen]].astype(np.float32)))
    network = GatedNetwork()
    if windows:
        x, live, marks = zip(*windows)
        network.fit(np.concatenate(x, axis=1), np.concatenate(live, axis=1), np.concatenate(marks), steps)
    return ToxicityModel(log_odds(seen[0], seen[1]), network)


def _feature_owners(features: WordFeatures) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each network input, the buckets that feed it and the texts they come from."""
    owner = np.repeat(np.arange(len(features.first) - 1), np.diff(features.first))
    for column in features.words.T:
        yield column, owner
    yield features.grams[features.spans[0] : features.spans[-1]], np.repeat(owner, np.diff(features.spans))


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    texts_per_label: int = 2500,
    longest: int = 10_000,
    text: str = "text",
    label: str = "toxic",
    key: str = "doc_id",
) -> ToxicityModel:
    """Train on about ``texts_per_label`` texts of each label, chosen by a hash of their key.

    Only training leaves out texts of more than ``longest`` characters.  Rows
    without text or label are ignored.
    """
    marked = labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label")).where("label in (0, 1)")
    sizes = {row["label"]: row["count"] for row in marked.groupBy("label").count().collect()}
    share = F.coalesce(*[F.when(F.col("label") == n, F.lit(texts_per_label / size)) for n, size in sizes.items()], F.lit(0.0))
    draw = F.pmod(F.xxhash64("key", F.lit("toxicity")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    bodies = documents.select(F.col(key).alias("key"), F.col(text).alias("body")).where(F.char_length("body") <= longest)
    chosen = F.broadcast(marked.where(draw < share))  # about twice texts_per_label small rows
    rows = bodies.join(chosen, "key").select("key", "label", "body").toArrow()
    rows = rows.sort_by([("key", "ascending"), ("label", "ascending")])
    model = fit_toxicity(rows.column("body").to_pylist(), rows.column("label").to_numpy().astype(np.int64))
    del rows
    release_memory()
    return model


def score_toxicity(documents: DataFrame, model: ToxicityModel, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Score every whole text: key, ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on).

    Null, empty and letterless texts score 0; equal texts score alike; other
    columns are ignored; an empty table gives an empty result.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    rows = documents.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("body"))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in sliced(batch, "body"):
                scores = shared.value.score(part.column("body").to_pylist())
                yield pa.RecordBatch.from_arrays([part.column("key"), pa.array(scores)], ["key", "score"])

    key_type = rows.schema["key"].dataType.simpleString()
    result = rows.mapInArrow(scored, f"key {key_type}, score double")
    return result.select(F.col("key").alias(key), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def drop_toxic(documents: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Only the documents that score below 0.5, with all their columns."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    return filter_texts(documents, lambda texts: shared.value.score(texts) < 0.5, text)
