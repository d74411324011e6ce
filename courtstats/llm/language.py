"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads a text in both directions, labels every byte position with a
language and pools the positions' probabilities over the document.  It is
trained here in numpy, by backpropagation through time on a bounded sample.
Long texts are read in windows of ``WINDOW`` bytes, each from a fresh state, so
memory does not depend on the text's length and no byte is left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtstats.llm.arrays import slices
from courtstats.llm.tables import spread_sample

WINDOW = 128
#: Windows read side by side.
LANES = 2048
UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")


class Network(NamedTuple):
    """First axis of the weights: 0 reads forwards, 1 backwards.  Lanes come last, so gates are contiguous."""

    labels: list[str]
    inputs: np.ndarray  # (2, 3 * units, 256): what a byte adds to reset gate, update gate and candidate
    recurrent: np.ndarray  # (2, 3 * units, units)
    output: np.ndarray  # (2, labels, units)
    bias: np.ndarray  # (labels, 1)


def _read(net: Network, windows: np.ndarray, trace: list | None = None) -> np.ndarray:
    """Label scores, (position, label, lane); ``windows`` is (lane, position) bytes, padded with zeros.

    ``trace`` receives what backpropagation needs of every step.
    """
    (lanes, length), units = windows.shape, net.recurrent.shape[2]
    ahead = np.ascontiguousarray(windows.T, np.intp)
    state = np.zeros((2, units, lanes), np.float32)
    driven, fed = np.empty((2, 2, 3 * units, lanes), np.float32)
    scores = np.zeros((length, len(net.labels), lanes), np.float32) + net.bias
    for t in range(length):
        if trace is not None:
            driven, fed = np.empty((2, 2, 3 * units, lanes), np.float32)
        for way, at in enumerate((t, length - 1 - t)):
            np.take(net.inputs[way], ahead[at], axis=1, out=driven[way], mode="clip")
        np.matmul(net.recurrent, state, out=fed)
        gates, candidate = driven[:, : 2 * units], driven[:, 2 * units :]
        gates += fed[:, : 2 * units]
        gates *= 0.5  # the logistic function by way of tanh, which is faster
        np.tanh(gates, out=gates)
        gates *= 0.5
        gates += 0.5
        candidate += gates[:, :units] * fed[:, 2 * units :]
        np.tanh(candidate, out=candidate)
        after = candidate + gates[:, units:] * (state - candidate)
        if trace is not None:
            trace.append((state, after, gates[:, :units], gates[:, units:], candidate, fed[:, 2 * units :]))
        state = after
        forwards, backwards = net.output @ state
        scores[t] += forwards
        scores[length - 1 - t] += backwards
    return scores


def _shares(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(1, keepdims=True))
    return scores / scores.sum(1, keepdims=True)


def train(
    texts: list[bytes],
    answers: list[str],
    units: int = 8,
    steps: int = 400,
    lanes: int = 96,
    length: int = 72,
    rate: float = 0.02,
) -> Network:
    """Fit by Adam on random windows of the texts, some cut short; every language is drawn equally often."""
    labels = sorted(set(answers))
    rng = np.random.default_rng(11)
    by_label = [[t for t, a in zip(texts, answers, strict=True) if a == label and t] or [b" "] for label in labels]
    scale = 1 / np.sqrt(units)
    shapes = [(2, 3 * units, 256), (2, 3 * units, units), (2, len(labels), units), (len(labels), 1)]
    weights = [(rng.normal(0, scale, s) * (i < 3)).astype(np.float32) for i, s in enumerate(shapes)]
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in weights]
    for step in range(1, steps + 1):
        answer = rng.integers(len(labels), size=lanes)
        windows = np.zeros((lanes, length), np.uint8)
        for lane, label in enumerate(answer):
            text = by_label[label][rng.integers(len(by_label[label]))]
            start = rng.integers(max(1, len(text) - length))
            piece = text[start : start + (length if lane % 3 else rng.integers(4, length))]
            windows[lane, : len(piece)] = np.frombuffer(piece, np.uint8)
        slopes = _gradients(Network(labels, *weights), windows, answer)
        now = rate * min(1, 2 * (1 - step / (steps + 1)))
        for weight, slope, moment in zip(weights, slopes, moments, strict=True):
            slope = np.clip(slope, -1, 1)
            moment[0] += 0.1 * (slope - moment[0])
            moment[1] += 0.01 * (slope**2 - moment[1])
            mean, square = moment[0] / (1 - 0.9**step), moment[1] / (1 - 0.99**step)
            weight -= (now * mean / (np.sqrt(square) + 1e-6)).astype(np.float32)
    return Network(labels, *weights)


def _gradients(net: Network, windows: np.ndarray, answer: np.ndarray) -> list[np.ndarray]:
    """Slopes of the mean cross-entropy over positions, back through every step."""
    (lanes, length), units = windows.shape, net.recurrent.shape[2]
    trace: list = []
    error = _shares(_read(net, windows, trace))
    error[:, answer, np.arange(lanes)] -= 1
    used = (windows != 0).T[:, None, :]
    error *= used / max(1, used.sum())
    inputs, recurrent, output = (np.zeros_like(x) for x in (net.inputs, net.recurrent, net.output))
    carried = np.zeros((2, units, lanes), np.float32)
    for t in reversed(range(length)):
        before, after, reset, update, candidate, fed = trace[t]
        told = np.stack([error[t], error[length - 1 - t]])
        output += told @ after.transpose(0, 2, 1)
        carried = carried + net.output.transpose(0, 2, 1) @ told
        at_candidate = carried * (1 - update) * (1 - candidate**2)
        at_update = carried * (before - candidate) * update * (1 - update)
        at_reset = at_candidate * fed * reset * (1 - reset)
        at_fed = np.concatenate([at_reset, at_update, at_candidate * reset], 1)
        recurrent += at_fed @ before.transpose(0, 2, 1)
        at_input = np.concatenate([at_reset, at_update, at_candidate], 1)
        for way, at in enumerate((t, length - 1 - t)):
            np.add.at(inputs[way].T, windows[:, at], at_input[way].T)
        carried = carried * update + net.recurrent.transpose(0, 2, 1) @ at_fed
    return [inputs, recurrent, output, error.sum((0, 2))[:, None]]


def fit_labelled(
    documents: DataFrame,
    per_language: int = 400,
    excerpt: int = 2000,
    key: str = "doc_id",
    text: str = "text",
    language: str = "lang",
) -> Network | None:
    """Train on one excerpt of up to ``excerpt`` characters from at most ``per_language`` documents a language.

    The excerpt starts at a place chosen by the key's hash.  That sample is all
    that reaches the driver.  None if no row has both text and language.
    """
    known = documents.where(F.col(language).isNotNull() & F.col(text).isNotNull())
    start = 1 + F.pmod(F.xxhash64(key, F.lit(2)), F.greatest(F.length(text) - excerpt, F.lit(1)))
    sample = spread_sample(known, key, language, per_language).select(
        F.col(language).alias("answer"), F.substring(F.col(text), start.cast("int"), F.lit(excerpt)).alias("excerpt")
    )
    rows = sorted((r["answer"], r["excerpt"]) for r in sample.collect())
    return train([x.encode() for _, x in rows], [answer for answer, _ in rows]) if rows else None


def language(net: Network | None, text: Column | str = "text") -> Column:
    """``struct<lang, score>``: the likeliest learned language and its mean probability over all positions.

    A text that is null or has no letter is ``und`` with score 0, as is every
    text when nothing was learned.
    """

    @F.arrow_udf("struct<lang:string,score:double>")
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            names, scores = [], []
            for part in slices(texts, LANES * WINDOW):
                spoken = [net is not None and LETTER.search(text.decode()) is not None for text in part]
                pooled = _pooled(net, [x if s else b"" for x, s in zip(part, spoken, strict=True)]) if any(spoken) else None
                for row, s in enumerate(spoken):
                    best = int(pooled[row].argmax()) if s else -1
                    names.append(net.labels[best] if s else UNKNOWN)
                    scores.append(min(1.0, float(pooled[row, best])) if s else 0.0)
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return identify(text)


def _pooled(net: Network, texts: list[bytes]) -> np.ndarray:
    """Mean probabilities over the positions of each text."""
    lengths = np.array([len(text) for text in texts])
    parts = -(-lengths // WINDOW)
    padded = b"".join(text.ljust(n * WINDOW, b"\0") for text, n in zip(texts, parts.tolist(), strict=True))
    windows = np.frombuffer(padded, np.uint8).reshape(-1, WINDOW)
    owner = np.repeat(np.arange(len(texts)), parts)
    sizes = np.minimum(WINDOW, lengths[owner] - (np.arange(len(owner)) - (np.cumsum(parts) - parts)[owner]) * WINDOW)
    total = np.zeros((len(texts), len(net.labels)))
    for start in range(0, len(windows), LANES):
        own = slice(start, start + LANES)
        shares = _shares(_read(net, windows[own]))
        shares *= np.arange(WINDOW)[:, None, None] < sizes[own]
        np.add.at(total, owner[own], shares.sum(0).T)
    return total / np.maximum(lengths, 1)[:, None]
