"""Language identification with a string kernel.

Two texts are as alike as the share of character n-grams (one to three
characters, blended) that both contain; how often an n-gram occurs does not
count. The kernel matrix of all training texts would be too large, so it is
approximated from a few landmark texts (Nyström), and kernel ridge regression
is solved once per language against the rest. Scoring a batch of texts is two
matrix products: n-gram presence times landmarks, and kernel values times
weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exilio.llm.memory import tidy
from exilio.llm.samples import labelled_sample

UNKNOWN = "und"
ORDERS = (1, 2, 3)
N_GRAMS = 6000
LANDMARKS = 240
#: Rows of each language in the sample that the model is fitted on, and their longest text.
SAMPLE_PER_LANGUAGE = 600
SAMPLE_CHARACTERS = 20_000
_TABLE_BITS = 22
_BATCH = 256


def _codes(text: str) -> Iterator[np.ndarray]:
    """For each order, a number for the n-gram at every place of the lower-cased text."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    code = points + np.uint64(1)
    yield code
    for _ in ORDERS[1:]:
        points = points[1:]
        code = code[:-1] * np.uint64(0x110001) + points[:len(code) - 1] + np.uint64(1)
        yield code


def _slot(codes: np.ndarray) -> np.ndarray:
    return (codes * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)


@dataclass
class LanguageModel:
    languages: list[str]
    n_grams: np.ndarray
    landmarks: np.ndarray
    weights: np.ndarray

    def presence(self, texts: list[str]) -> np.ndarray:
        """One row a text, one column an n-gram, scaled to length one."""
        table = self.__dict__.setdefault("_table", None)
        if table is None:
            table = np.full(1 << _TABLE_BITS, len(self.n_grams), np.int16)
            table[_slot(self.n_grams)] = np.arange(len(self.n_grams))
            self._table = table
        keys = np.append(self.n_grams, np.uint64(0))
        out = np.zeros((len(texts), len(keys)), np.float32)
        for row, text in zip(out, texts, strict=True):
            for start in range(0, max(len(text), 1), 1 << 20):
                for codes in _codes(text[start:start + (1 << 20) + 2]):
                    at = table[_slot(codes)]
                    row[at[keys[at] == codes]] = 1
        out = out[:, :-1]
        return out / np.sqrt(np.maximum(out.sum(axis=1, keepdims=True), 1))

    def scores(self, texts: list[str]) -> np.ndarray:
        """For each text and language a value from 0 to 1."""
        raw = (self.presence(texts) @ self.landmarks.T) @ self.weights
        return np.clip((raw + 1) / 2, 0, 1)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "_table"}


def fit_language_model(texts: list[str], languages: list[str], ridge: float = 1e-2) -> LanguageModel:
    """Fit on texts in memory. The n-grams kept are those in the most texts of the sample."""
    names = sorted(set(languages))
    codes, places = np.unique(np.concatenate(
        [np.zeros(0, np.uint64), *(np.unique(np.concatenate(list(_codes(t)))) for t in texts)]), return_counts=True)
    order = np.lexsort((codes, -places))[:N_GRAMS]
    _, single = np.unique(_slot(codes[order]), return_index=True)
    model = LanguageModel(names, codes[order][np.sort(single)], np.zeros((0, 0)), np.zeros((0, 0)))
    if not names:
        return model
    present = model.presence(texts)
    truth = np.array([names.index(x) for x in languages])
    share = LANDMARKS // len(names) + 1
    chosen = np.concatenate([np.flatnonzero(truth == i)[:share] for i in range(len(names))])
    model.landmarks = present[chosen]
    values, vectors = np.linalg.eigh((model.landmarks @ model.landmarks.T).astype(np.float64))
    held = values > 1e-6 * values.max()
    root = vectors[:, held] / np.sqrt(values[held])
    mapped = (present @ model.landmarks.T) @ root
    # every language counts alike, however many rows it has
    weight = (1 / np.bincount(truth))[truth][:, None]
    target = np.where(truth[:, None] == np.arange(len(names)), 1.0, -1.0)
    solved = np.linalg.solve(mapped.T @ (weight * mapped) + ridge * np.eye(mapped.shape[1]) / len(truth),
                             mapped.T @ (weight * target))
    model.weights = (root @ solved).astype(np.float32)
    return model


def language_model(labelled: DataFrame) -> LanguageModel:
    """Fit on a bounded sample of the rows of ``labelled`` (``text``, ``lang``) that have both."""
    sample = labelled_sample(labelled, "lang", SAMPLE_PER_LANGUAGE, SAMPLE_CHARACTERS)
    return fit_language_model(sample["text"].tolist(), sample["lang"].tolist())


def language_column(text: Column, model: LanguageModel) -> Column:
    """Struct ``(lang, score)`` for each text: the likeliest language and its score from 0 to 1.

    ``und`` with score 0 for a null text, a text without a letter, and under a
    model that has learned no language.
    """
    @F.pandas_udf("lang string, score double")
    @tidy
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            lang, score = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
            known = np.array([i for i, t in enumerate(texts) if t and model.languages and any(map(str.isalpha, t))], int)
            for start in range(0, len(known), _BATCH):
                rows = known[start:start + _BATCH]
                found = model.scores([texts.iloc[i] for i in rows])
                lang[rows] = np.array(model.languages, object)[found.argmax(axis=1)]
                score[rows] = found.max(axis=1)
            yield pd.DataFrame({"lang": lang, "score": score})

    return of(text)


def identified(docs: DataFrame, model: LanguageModel, min_score: float = 0.0) -> DataFrame:
    """The rows of ``docs`` whose text has an identifiable language, with unchanged columns.

    These are the texts with a letter, less those whose likeliest language
    scores below ``min_score``. A model that has learned no language scores
    nothing, so it rejects no text with a letter.
    """
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_column(docs["text"], model)
    return docs.where((found["lang"] != UNKNOWN) & (found["score"] >= min_score))
