"""Toxicity scores from a recurrent network that reads a text in overlapping windows.

Every word enters with learned numbers for the word itself and for its
character n-grams, of which each number's largest counts. They start from how
much more common a feature is in toxic, and in clean, training documents, and
are trained with the network. A gated recurrent network reads each window
forwards and backwards, attention weighs its words, and a logistic output
scores it. A document scores as its worst window does, so a short insult in a
long text counts.

Labels hold for whole documents. So training starts from the most suspicious
window of each toxic document and takes the windows anew from the trained
network, with the most suspicious windows of clean documents as counterparts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import chain

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exilio.llm.memory import tidy
from exilio.llm.samples import labelled_sample

WINDOW, STRIDE, UNITS = 32, 16, 8
THRESHOLD = 0.7
#: Documents of each label in the sample that the network is fitted on, and their longest text.
SAMPLE_PER_LABEL = 2000
SAMPLE_CHARACTERS = 20_000
#: Words and n-grams with learned numbers: those in most documents of the sample.
FEATURES = 100_000
#: Learned numbers of each feature. A word's inputs are its own and the largest of its n-grams.
_NUMBERS = 4
_KNOWN_WORDS = 100_000
_BATCH = 256
#: Features are many and each is rare, so they learn more slowly than the network.
_FEATURE_PACE = 0.0001


def _bare(word: str) -> str:
    """A word without the punctuation around it."""
    return word.strip(".,;:!?\"'()[]{}«»¡¿-_*")


def _features(documents: list[str], toxic: np.ndarray, rng: np.random.Generator, least: int = 3) -> tuple[dict[str, int], np.ndarray]:
    """Features by row, and the numbers that each starts with; row 0 stands for all others.

    Features are words, written after a space, and their character n-grams (3 to 5) with ``<`` and ``>`` at the ends.
    The first number tells how much more often a feature is in toxic documents, the second in clean ones: in
    standard errors, squashed, and most for what the others hardly ever have.
    """
    counts = {True: Counter(), False: Counter()}
    for text, label in zip(documents, toxic, strict=True):
        seen: set[str] = set()
        for word in set(text.lower().split()):
            marked = f"<{_bare(word)}>"
            seen.add(" " + marked[1:-1])
            seen.update(marked[i:i + n] for n in (3, 4, 5) for i in range(len(marked) - n + 1))
        counts[bool(label)].update(seen)
    found = sorted(((n, x) for x, n in (counts[True] + counts[False]).items() if n >= least), key=lambda f: (-f[0], f[1]))[:FEATURES]
    start = np.zeros((len(found) + 1, _NUMBERS), np.float32)
    if found:
        sizes = np.array([max(int(toxic.sum()), 1), max(int((~toxic).sum()), 1)])
        shares = np.array([(counts[True][x], counts[False][x]) for _, x in found]) / sizes
        both = (np.array([n for n, _ in found]) + 1) / (sizes.sum() + 2)
        z = (shares[:, 0] - shares[:, 1]) / np.sqrt(both * (1 - both) * (1 / sizes).sum())
        for side, sign in enumerate((1, -1)):
            own, other = shares[:, side], shares[:, 1 - side]
            start[1:, side] = np.where(sign * z > 2, np.tanh(sign * z / 8) * own / np.maximum(own + 3 * other, 1e-9), 0)
        start[1:, 2:] = rng.normal(0, 0.05, (len(found), _NUMBERS - 2))
    return {x: i for i, (_, x) in enumerate(found, 1)}, start


@dataclass
class ToxicityModel:
    features: dict[str, int]
    weights: dict[str, np.ndarray]
    _words: dict[str, int] = field(default_factory=dict)
    _found: list[list[int]] = field(default_factory=lambda: [[0, 0]])
    _read: np.ndarray | None = None
    _grams: ahocorasick.Automaton | None = None

    def __getstate__(self) -> dict:
        return ToxicityModel(self.features, self.weights).__dict__

    def _features_of(self, word: str) -> list[int]:
        """The row of the word itself, row 0, and the rows of its n-grams."""
        if self._grams is None:
            self._grams = ahocorasick.Automaton()
            for feature, row in {"\0": 0, **self.features}.items():
                self._grams.add_word(feature, row)
            self._grams.make_automaton()
        bare = _bare(word)
        return [self.features.get(" " + bare, 0), 0, *(row for _, row in self._grams.iter(f"<{bare}>"))]

    def windows(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All overlapping windows as (word numbers, 0 where the text has ended; text they are from)."""
        if len(self._words) > _KNOWN_WORDS:
            self._words, self._found, self._read = {}, [[0, 0]], None
        out, owner = [], []
        for i, text in enumerate(texts):
            words = (text or "").lower().split()
            if not words:
                continue
            for word in set(words).difference(self._words):
                self._words[word] = len(self._found)
                self._found.append(self._features_of(word))
            count = max(0, -(-(len(words) - WINDOW) // STRIDE)) + 1
            line = np.zeros((count - 1) * STRIDE + WINDOW, np.int32)
            line[:len(words)] = np.fromiter(map(self._words.__getitem__, words), np.int32, len(words))
            out.append(np.lib.stride_tricks.sliding_window_view(line, WINDOW)[::STRIDE])
            owner.append(np.full(count, i))
        if not out:
            return np.zeros((0, WINDOW), np.int32), np.zeros(0, np.int64)
        return np.concatenate(out), np.concatenate(owner)

    def inputs(self, words: Iterable[int]) -> tuple[np.ndarray, tuple[np.ndarray, ...]]:
        """The network's inputs for words by number, and what :meth:`to_features` needs to know of them."""
        found = [self._found[i] for i in words]
        sizes = np.fromiter((len(f) - 1 for f in found), np.int64, len(found))
        own = np.fromiter((f[0] for f in found), np.int64, len(found))
        grams = np.fromiter(chain.from_iterable(f[1:] for f in found), np.int64, sizes.sum())
        numbers = self.weights["features"][grams]
        largest = np.maximum.reduceat(numbers, np.cumsum(sizes) - sizes, axis=0)
        return np.concatenate([self.weights["features"][own], largest], axis=1), (own, grams, sizes, numbers, largest)

    def to_features(self, known: tuple[np.ndarray, ...], change: np.ndarray) -> np.ndarray:
        """Gradients of the features' numbers from those of words' inputs."""
        own, grams, sizes, numbers, largest = known
        out = np.zeros_like(self.weights["features"])
        np.add.at(out, own, change[:, :_NUMBERS])
        np.add.at(out, grams, np.where(numbers == np.repeat(largest, sizes, axis=0), np.repeat(change[:, _NUMBERS:], sizes, axis=0), 0))
        out[0] = 0
        return out

    def window_scores(self, windows: np.ndarray) -> np.ndarray:
        """A score for each window of word numbers."""
        done = 0 if self._read is None else self._read.shape[1]
        if done < len(self._found):
            # what the network makes of a word by itself is computed once a word
            new = _read(self.weights, self.inputs(range(done, len(self._found)))[0])
            self._read = new if self._read is None else np.concatenate([self._read, new], axis=1)
        out = np.zeros(len(windows))
        for start in range(0, len(windows), _BATCH):
            words = np.ascontiguousarray(windows[start:start + _BATCH].T)
            read = np.stack([self._read[0][words], self._read[1][words[::-1]]])
            out[start:start + _BATCH] = _forward(self.weights, read.transpose(0, 1, 3, 2), words > 0)[0]
        return out

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """The highest score of any window of each text; 0 for a text without words."""
        out = np.zeros(len(texts))
        windows, owner = self.windows(texts)
        np.maximum.at(out, owner, self.window_scores(windows))
        return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _both_ways(x: np.ndarray) -> np.ndarray:
    """Turn the second direction's words round: from reading order to text order, or back."""
    return np.stack([x[0], x[1, ::-1]])


def _read(w: dict[str, np.ndarray], inputs: np.ndarray) -> np.ndarray:
    """What each word adds to the gates of both directions: (direction, ..., gate)."""
    return np.stack([inputs @ w["in"][side] + w["bias"][side] for side in (0, 1)])


def _forward(w: dict[str, np.ndarray], read: np.ndarray, real: np.ndarray, keep: bool = False) -> tuple:
    """Scores of windows from ``read`` (direction, word in reading order, gate, window); ``real`` marks words that exist."""
    steps, count = real.shape
    hidden = np.empty((2, steps, UNITS, count), np.float32)
    state, trace = np.zeros((2, UNITS, count), np.float32), []
    for t in range(steps):
        a, g = read[:, t], w["state"] @ state
        gates = _sigmoid(a[:, :2 * UNITS] + g[:, :2 * UNITS])
        update, reset = gates[:, :UNITS], gates[:, UNITS:]
        new = np.tanh(a[:, 2 * UNITS:] + reset * g[:, 2 * UNITS:])
        if keep:
            trace.append((state, g[:, 2 * UNITS:], update, reset, new))
        state = new + update * (state - new)
        hidden[0, t], hidden[1, steps - 1 - t] = state
    weight = np.where(real, sum((w["attend"][side] @ hidden[side] for side in (0, 1))), np.float32(-1e9))
    weight = np.exp(weight - weight.max(axis=0))
    weight /= weight.sum(axis=0)
    pooled = np.einsum("tn,sthn->shn", weight, hidden)
    return _sigmoid(np.einsum("shn,sh->n", pooled, w["out"]) + w["out_bias"]), hidden, weight, pooled, trace


def _gradients(w: dict[str, np.ndarray], x: np.ndarray, real: np.ndarray, truth: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Gradients of the network's weights and of its inputs ``x`` (word, window, input)."""
    score, hidden, weight, pooled, trace = _forward(w, _both_ways(_read(w, x)).transpose(0, 1, 3, 2), real, keep=True)
    error = ((score - truth) / len(truth)).astype(np.float32)
    d = {"out": pooled @ error, "out_bias": error.sum(keepdims=True), "state": np.zeros_like(w["state"])}
    to_pooled = w["out"][:, :, None] * error
    to_weight = np.einsum("sthn,shn->tn", hidden, to_pooled)
    to_weight = weight * (to_weight - (weight * to_weight).sum(axis=0))
    d["attend"] = np.einsum("tn,sthn->sh", to_weight, hidden)
    to_hidden = _both_ways(weight[:, None] * to_pooled[:, None] + to_weight[:, None] * w["attend"][:, None, :, None])
    back, to_read = np.zeros_like(to_pooled), np.empty((2, len(trace), 3 * UNITS, len(truth)), np.float32)
    for t in range(len(trace) - 1, -1, -1):
        state, g, update, reset, new = trace[t]
        back = back + to_hidden[:, t]
        to_new = back * (1 - update) * (1 - new * new)
        gates = np.concatenate([back * (state - new) * update * (1 - update), to_new * g * reset * (1 - reset)], axis=1)
        to_read[:, t] = np.concatenate([gates, to_new], axis=1)
        to_state = np.concatenate([gates, to_new * reset], axis=1)
        d["state"] += to_state @ state.transpose(0, 2, 1)
        back = back * update + w["state"].transpose(0, 2, 1) @ to_state
    by_word = _both_ways(to_read).transpose(0, 1, 3, 2)
    d["bias"] = by_word.sum(axis=(1, 2))
    d["in"] = np.stack([np.tensordot(x, by_word[side], ((0, 1), (0, 1))) for side in (0, 1)])
    return d, sum(by_word[side] @ w["in"][side].T for side in (0, 1))


def fit_toxicity_model(texts: list[str], toxic: list[int], rounds: int = 3, passes: int = 8,
                       seed: int = 0) -> ToxicityModel:
    """Train on documents in memory, by Adam over small batches of windows."""
    truth, rng = np.array(toxic, bool), np.random.default_rng(seed)
    features, start = _features(texts, truth, rng)
    shapes = {"in": (2, 2 * _NUMBERS, 3 * UNITS), "state": (2, 3 * UNITS, UNITS), "attend": (2, UNITS), "out": (2, UNITS)}
    w = {k: rng.normal(0, 0.3, size).astype(np.float32) for k, size in shapes.items()}
    w |= {"bias": np.zeros((2, 3 * UNITS), np.float32), "out_bias": np.full(1, -3, np.float32), "features": start}
    model = ToxicityModel(features, w)
    if not len(texts):
        return model
    windows, owner = model.windows(texts)
    suspicion = model.inputs(range(len(model._found)))[0][:, [0, _NUMBERS]].sum(axis=1)[windows].max(axis=1)
    mean, spread = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    step = 0
    for _ in range(rounds):
        order = np.lexsort((-suspicion, owner))
        worst = order[np.r_[True, np.diff(owner[order]) != 0]]
        clean = np.flatnonzero(~truth[owner])
        used = np.concatenate([worst, rng.choice(clean, min(len(clean), len(worst)), replace=False)])
        for _ in range(max(passes, -(-passes * 1500 // max(len(used), 1)))):
            for rows in np.array_split(rng.permutation(used), max(1, len(used) // 128)):
                step += 1
                words, place = np.unique(windows[rows].T, return_inverse=True)
                place = place.reshape(WINDOW, len(rows))
                inputs, known = model.inputs(words)
                d, to_inputs = _gradients(w, inputs[place], windows[rows].T > 0, truth[owner[rows]])
                change = np.zeros_like(inputs)
                np.add.at(change, place, to_inputs)
                d["features"] = model.to_features(known, change)
                for k, g in d.items():
                    mean[k] += 0.1 * (g - mean[k])
                    spread[k] += 0.001 * (g * g - spread[k])
                    w[k] -= ((_FEATURE_PACE if k == "features" else 0.01) * (mean[k] / (1 - 0.9 ** step))
                             / (np.sqrt(spread[k] / (1 - 0.999 ** step)) + 1e-8)).astype(np.float32)
        model._read = None
        suspicion = model.window_scores(windows)
    return model


def toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on a bounded sample of the documents that ``labels`` (``doc_id``, ``toxic``) covers.

    A document under several labels counts as toxic if any says so.
    """
    known = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sizes = known.groupBy("toxic").count().collect()
    taken = F.lit(False)
    for toxic, n in sizes:
        share = int(min(1.0, SAMPLE_PER_LABEL / n) * (1 << 30))
        taken = taken | ((F.col("toxic") == toxic) & (F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share))
    # at most about SAMPLE_PER_LABEL ids a label, whatever the size of the tables
    rows = docs.select("doc_id", "text").join(F.broadcast(known.where(taken)), "doc_id")
    sample = labelled_sample(rows, "toxic", SAMPLE_PER_LABEL, SAMPLE_CHARACTERS)
    return fit_toxicity_model(sample["text"].tolist(), sample["toxic"].tolist())


def toxicity_column(text: Column, model: ToxicityModel) -> Column:
    """A score from 0 to 1 for each text, higher for likelier toxic; 0 for null texts and texts without words."""
    @F.pandas_udf("double")
    @tidy
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.concatenate([np.zeros(0), *(
                model.scores(texts.iloc[i:i + 500].tolist()) for i in range(0, len(texts), 500))]))

    return of(text)


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, with unchanged columns."""
    return docs.where(toxicity_column(docs["text"], model) < threshold)
