"""Text quality by positive-unlabelled learning.

Only texts that people marked as good are trusted; the web text around them is a
mixture of good and bad. A small neural network is fitted by the non-negative
unbiased risk of that setting: the loss of the positives as positive, weighted by the
class prior, plus the loss of the unlabelled as negative less what the positives in
it account for, which is never let below zero. The class prior, the share of good
texts among the unlabelled, is estimated from the data too.

The network sees shape, not vocabulary: shares of character classes, repetition and
word lengths, so it serves every language alike.
"""

from __future__ import annotations

import operator
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidsight.llm.tables import shuffled, prepare_workers

MAX_TRUSTED = 20_000
MAX_UNLABELLED = 20_000
#: Weight decay of the network, divided by the number of texts it is fitted on.
DECAY = 3.0

#: Character classes by byte; letters outside ASCII are the bytes from 128 on.
CLASSES = [
    b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\n",
    b".,", b";:'\"()-", b"!?", b"#$%&*+=@^~", b"|<>[]{}\\/_`", bytes(range(128, 256)),
]
_TO_CLASS = np.zeros((256, len(CLASSES)))
for _i, _members in enumerate(CLASSES):
    _TO_CLASS[list(_members), _i] = 1


def features(text: str | None) -> np.ndarray:
    """Shape of a whole text: character shares, repetition, word and line lengths."""
    data = (text or "").encode("utf-8", "replace")
    words = data.split()
    if not words:
        return np.zeros(len(CLASSES) + 6)
    share = np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ _TO_CLASS / len(data)
    n = len(words)
    counts = Counter(words)
    lines = data.count(b"\n") + 1
    return np.concatenate([np.sqrt(share), [
        sum(map(operator.eq, words, words[1:])) / n,
        max(counts.values()) / n,
        np.log(len(counts)) / np.log(n + 1),
        (len(data) - data.count(b" ")) / n / 10,
        np.log(n / lines) / 5,
        np.log(n) / 10,
    ]])


@dataclass
class QualityModel:
    """A one-layer network over standardised features; without weights nothing was learned."""

    mean: np.ndarray | None = None
    scale: np.ndarray | None = None
    weights: tuple = ()
    prior: float = 1.0

    def scores(self, x: np.ndarray) -> np.ndarray:
        if not self.weights:
            return np.ones(len(x))
        hidden, bias, out, offset = self.weights
        z = np.clip((x - self.mean) / self.scale, -8, 8)
        return 1 / (1 + np.exp(-(np.tanh(z @ hidden + bias) @ out + offset)))


def _fit(x: np.ndarray, weight_of, steps: int, units: int = 12, rate: float = 0.02) -> tuple:
    """Adam on a one-layer network; ``weight_of(g)`` is the gradient of the risk by output."""
    rng, decay = np.random.default_rng(7), 1e-4 + DECAY / len(x)
    w = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], units)), np.zeros(units), rng.normal(0, units**-0.5, units), np.zeros(1)]
    m, v = [np.zeros_like(p) for p in w], [np.zeros_like(p) for p in w]
    for step in range(1, steps + 1):
        h = np.tanh(x @ w[0] + w[1])
        d = weight_of(h @ w[2] + w[3])
        back = np.outer(d, w[2]) * (1 - h * h)
        grads = [x.T @ back, back.sum(0), h.T @ d, np.array([d.sum()])]
        for i, g in enumerate(grads):
            g = g + decay * w[i]
            m[i], v[i] = 0.9 * m[i] + 0.1 * g, 0.999 * v[i] + 0.001 * g * g
            w[i] = w[i] - rate * (m[i] / (1 - 0.9**step)) / (np.sqrt(v[i] / (1 - 0.999**step)) + 1e-8)
    return tuple(w)


def class_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """Share of positives among the unlabelled, from scores of a positive-or-unlabelled classifier.

    Above any threshold the unlabelled hold at least their positives, so the ratio of
    the two tails bounds the share from above; the smallest bound, with a margin for
    the sample's noise, is the estimate.
    """
    cuts = np.quantile(positive, np.linspace(0, 0.95, 96))
    p = np.array([(positive >= c).mean() for c in cuts])
    u = np.array([(unlabelled >= c).mean() for c in cuts])
    noise = np.sqrt(np.log(40) / 2 / len(positive)) + np.sqrt(np.log(40) / 2 / len(unlabelled))
    best = np.argmin((u + noise) / p)
    return float(np.clip(u[best] / p[best], 0.01, 0.99))


def _held_out_prior(positive: np.ndarray, unlabelled: np.ndarray, steps: int) -> float:
    """The class prior from scores of texts that the scoring network was not fitted on."""
    x = np.concatenate([positive, unlabelled])
    p, half = np.arange(len(x)) < len(positive), np.arange(len(x)) % 2 == 0
    scores = np.zeros(len(x))
    for seen in (half, ~half):
        known = p[seen]

        def either(g: np.ndarray) -> np.ndarray:
            s = 1 / (1 + np.exp(-g))
            return np.where(known, (s - 1) / max(known.sum(), 1), s / max((~known).sum(), 1))

        mean, scale = x[seen].mean(0), x[seen].std(0) + 1e-3
        z = np.clip((x[seen] - mean) / scale, -8, 8)
        scores[~seen] = QualityModel(mean, scale, _fit(z, either, steps)).scores(x[~seen])
    return class_prior(scores[p], scores[~p])


def fit_quality(positive: np.ndarray, unlabelled: np.ndarray, steps: int = 400) -> QualityModel:
    """Fit the network by non-negative positive-unlabelled risk."""
    if not len(positive) or not len(unlabelled):
        return QualityModel()
    x = np.concatenate([positive, unlabelled])
    mean, scale = x.mean(0), x.std(0) + 1e-3
    x = np.clip((x - mean) / scale, -8, 8)
    p, u = np.arange(len(x)) < len(positive), np.arange(len(x)) >= len(positive)
    sigmoid = lambda g: 1 / (1 + np.exp(-g))

    prior = _held_out_prior(positive, unlabelled, steps // 2)

    def risk(g: np.ndarray) -> np.ndarray:
        s, loss = sigmoid(g), np.logaddexp(0, g)
        negative = loss[u].mean() - prior * loss[p].mean()
        as_negative = np.where(p, -prior * s / p.sum(), s / u.sum())
        if negative < 0:  # overfitted: climb back instead
            return -as_negative
        return np.where(p, prior * (s - 1) / p.sum(), 0) + as_negative

    return QualityModel(mean, scale, _fit(x, risk, steps), prior)


def _sample_features(docs: DataFrame, ids: DataFrame, limit: int) -> np.ndarray:
    """Features of the texts of at most ``limit`` documents, picked by a fixed hash order."""
    ids = ids.where("doc_id is not null").distinct().orderBy(shuffled(F.col("doc_id")), "doc_id").limit(limit)

    @F.pandas_udf("array<double>")
    def udf(texts: pd.Series) -> pd.Series:
        return pd.Series([features(t) for t in texts])

    rows = docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id", "left_semi").select(udf("text"))
    return np.array([r[0] for r in rows.limit(2 * limit).collect()]).reshape(-1, len(CLASSES) + 6)


def train_quality(
    docs: DataFrame, labels: DataFrame, max_trusted: int = MAX_TRUSTED, max_unlabelled: int = MAX_UNLABELLED
) -> QualityModel:
    """Learn from documents that ``labels`` (``doc_id``, ``quality``) marks 1, and unlabelled text.

    Fits on at most ``max_trusted`` and ``max_unlabelled`` documents. Ids that are null
    or carry any other mark beside 1 are not trusted. Documents marked 0 count as
    unlabelled, like those without a mark.
    """
    prepare_workers(docs.sparkSession)
    trusted = labels.groupBy("doc_id").agg(F.min("quality").alias("low"), F.max("quality").alias("high"))
    trusted = trusted.where("low = 1 and high = 1").select("doc_id")
    return fit_quality(
        _sample_features(docs, trusted, max_trusted),
        _sample_features(docs, docs.select("doc_id"), max_unlabelled),
    )


def quality_column(model: QualityModel, text: Column) -> Column:
    """Quality of each whole text from 0 to 1; 0 for null texts and those without a word."""

    @F.pandas_udf("double")
    def udf(texts: pd.Series) -> pd.Series:
        x = np.array([features(t) for t in texts]).reshape(-1, len(CLASSES) + 6)
        return pd.Series(np.where(x.any(axis=1), model.scores(x), 0.0))

    return udf(text)
