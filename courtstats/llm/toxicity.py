"""Toxicity scores: FTRL-proximal logistic regression over hashed word n-grams and skip-grams.

Per-coordinate learning rates let rare words learn fast, and the L1 term leaves
only features with steady evidence, so the fitted weights are a few kilobytes
that every task can hold.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtstats.llm.arrays import BASE, grams, hashes, plain_words, room, slices
from courtstats.llm.tables import spread_sample

#: Feature indexes; index 0 is the intercept.
DIMENSIONS = 1 << 20
#: First bytes of a word that stand for all its endings.
STEM = 5


class Weights(NamedTuple):
    """The non-zero weights and their feature indexes, ascending."""

    index: np.ndarray
    value: np.ndarray


def features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Row number and feature index of every word, its stem, word pair and pair around one word."""
    words = [plain_words(text) for text in texts]
    counts = np.array([len(w) for w in words], np.int64)
    hashed = hashes([word for own in words for word in own])
    row, left = np.repeat(np.arange(len(texts)), counts), room(counts)
    stems = hashes([word[:STEM] for own in words for word in own]) * np.uint64(BASE)
    skips = hashed[:-2] * np.uint64(pow(BASE, 3, 1 << 64)) + hashed[2:]
    rows, found = [], []
    for span, values in ((1, hashed), (1, stems), (2, grams(hashed, 2)), (3, skips)):
        inside = left[: len(values)] >= span
        rows.append(row[: len(values)][inside])
        found.append(values[inside])
    index = (np.concatenate(found) >> np.uint64(20)) % np.uint64(DIMENSIONS - 1) + np.uint64(1)
    return np.concatenate(rows), index.astype(np.int64)


def fit(
    texts: list[bytes],
    labels: np.ndarray,
    importance: np.ndarray,
    epochs: int = 4,
    alpha: float = 0.3,
    beta: float = 1.0,
    l1: float = 1.5,
    l2: float = 0.5,
) -> Weights:
    """Weights learned one text at a time; ``importance`` scales each text's gradient."""
    rows = [np.concatenate([[0], np.unique(features([text])[1])]) for text in texts]
    pull, square = np.zeros(DIMENSIONS), np.zeros(DIMENSIONS)
    order = np.random.default_rng(7)

    def weight(at: np.ndarray) -> np.ndarray:
        bound = np.where(at == 0, 0.0, l1)
        shrunk = np.sign(pull[at]) * np.maximum(np.abs(pull[at]) - bound, 0)
        return -shrunk / ((beta + np.sqrt(square[at])) / alpha + l2)

    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            at = rows[i]
            now = weight(at)
            gradient = (_logistic(now.sum()) - labels[i]) * importance[i]
            rate = (np.sqrt(square[at] + gradient**2) - np.sqrt(square[at])) / alpha
            pull[at] += gradient - rate * now
            square[at] += gradient**2
    every = weight(np.arange(DIMENSIONS))
    kept = np.flatnonzero(every)
    return Weights(kept, every[kept])


def _logistic(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_labelled(
    documents: DataFrame,
    labels: DataFrame,
    per_label: int = 2000,
    longest: int = 20_000,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
) -> Weights:
    """Fit on at most ``per_label`` documents of each label, of up to ``longest`` characters.

    That sample is all that reaches the driver.  Its rows are weighted back to
    the shares of all labelled rows, so scores stay probabilities.  Without
    labelled rows every score is 0.5.
    """
    marked = labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull()).select(
        F.col(key), F.col(label).alias("_toxic")
    )
    shares = {r["_toxic"]: r["count"] for r in marked.groupBy("_toxic").count().collect()}
    chosen = spread_sample(marked, key, "_toxic", per_label).distinct()
    short = documents.select(F.col(key), F.col(text).alias("_text")).where(F.length("_text") <= longest)
    found = short.join(F.broadcast(chosen), key).orderBy(F.xxhash64(key), "_toxic", "_text").collect()
    if not found:
        return Weights(np.zeros(0, np.int64), np.zeros(0))
    truth = np.array([r["_toxic"] for r in found], float)
    importance = np.ones(len(found))
    for value, total in shares.items():
        own = truth == value
        importance[own] = total / sum(shares.values()) * len(found) / max(1, own.sum())
    return fit([r["_text"].encode() for r in found], truth, importance)


def toxicity(weights: Weights, text: Column | str = "text") -> Column:
    """Probability that a text is toxic; a text without words gets the intercept's."""
    first = float(weights.value[0]) if len(weights.index) and weights.index[0] == 0 else 0.0

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        dense = np.zeros(DIMENSIONS)
        dense[weights.index] = weights.value
        for texts in batches:
            scores = [np.zeros(0)]
            for part in slices(texts):
                row, index = features(part)
                used = dense[index] != 0
                pairs = np.unique(row[used] * DIMENSIONS + index[used])
                sums = np.bincount(pairs // DIMENSIONS, dense[pairs % DIMENSIONS], len(part))
                scores.append(_logistic(sums + first))
            yield pa.array(np.concatenate(scores))

    return score(text)
