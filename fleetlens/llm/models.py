"""Logistic models over sparse features, fitted with Adam on a bounded sample.

``Rows`` holds the features of some texts: the active ones of each row, one
after the other, with their values. ``Model`` is a factorisation machine; with
``rank`` 0 it has no interactions and is a plain linear model.
"""

from __future__ import annotations

from dataclasses import dataclass
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# ASCII punctuation and control characters become spaces; letters become lower case.
WORD_BYTES = bytes(32 if c < 48 or 57 < c < 65 or 90 < c < 97 or 122 < c < 128 else c + 32 * (65 <= c <= 90) for c in range(256))


def word_buckets(text: bytes, buckets: int, stem: int = 0) -> np.ndarray:
    """The hash buckets of the distinct lower-cased words of a text.

    With ``stem`` the first that many bytes of each word count too, so that
    inflected forms share a feature.
    """
    words = set(text.translate(WORD_BYTES).split())
    if stem:
        words |= {b"^" + word[:stem] for word in words}
    return np.unique(np.fromiter(map(crc32, words), np.uint32, len(words)) % np.uint32(buckets)).astype(np.int32)


@dataclass
class Rows:
    """Features of consecutive rows: their indexes, values and where each row starts."""

    index: np.ndarray
    value: np.ndarray
    start: np.ndarray

    @classmethod
    def of(cls, words: list[np.ndarray], dense: np.ndarray, buckets: int, scaled: bool) -> Rows:
        """Word buckets and dense features, which get the indexes from ``buckets`` on.

        With ``scaled`` the words of a row have a Euclidean length of 1, so long
        texts do not outweigh short ones. Every row has a feature at least.
        """
        width = dense.shape[1]
        extra = np.arange(buckets, buckets + width, dtype=np.int32)
        lengths = np.array([len(w) for w in words], np.int64)
        index = np.concatenate([x for w in words for x in (w, extra)]) if words else np.zeros(0, np.int32)
        weights = 1 / np.sqrt(np.maximum(lengths, 1)) if scaled else np.ones(len(words))
        value = np.concatenate([x for n, v, d in zip(lengths, weights, dense) for x in (np.full(n, v), d)]) if words else np.zeros(0)
        return cls(index, value.astype(np.float32), np.cumsum([0, *(lengths + width)])[:-1])

    def take(self, rows: np.ndarray) -> Rows:
        ends = np.append(self.start[1:], len(self.index))
        at = np.concatenate([np.arange(self.start[r], ends[r]) for r in rows])
        return Rows(self.index[at], self.value[at], np.cumsum([0, *(ends[rows] - self.start[rows])])[:-1])

    def __len__(self) -> int:
        return len(self.start)


class Model:
    """A factorisation machine for a yes-or-no label."""

    def __init__(self, size: int, rank: int, seed: int = 7):
        self.bias = np.zeros(1, np.float32)
        self.weight = np.zeros(size, np.float32)
        self.factors = np.random.default_rng(seed).normal(0, 0.05, (size, rank)).astype(np.float32)

    def _forward(self, rows: Rows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        parts = self.factors[rows.index] * rows.value[:, None]
        sums = np.add.reduceat(parts, rows.start)
        # All pairwise interactions in linear time: half of (sum squared - sum of squares).
        pairs = 0.5 * (sums**2 - np.add.reduceat(parts**2, rows.start)).sum(axis=1)
        linear = np.add.reduceat(self.weight[rows.index] * rows.value, rows.start)
        return self.bias[0] + linear + pairs, parts, sums

    def probability(self, rows: Rows) -> np.ndarray:
        if not len(rows):
            return np.zeros(0)
        return 1 / (1 + np.exp(-np.clip(self._forward(rows)[0].astype(np.float64), -30, 30)))

    def fit(self, rows: Rows, labels: np.ndarray, epochs: int = 8, rate: float = 0.02, decay: float = 1e-5, batch: int = 256) -> Model:
        """Minimise the log loss with Adam over shuffled batches; the same input gives the same model."""
        order, step = np.random.default_rng(7), 0
        state = {name: [np.zeros_like(getattr(self, name)), np.zeros_like(getattr(self, name))] for name in ("bias", "weight", "factors")}
        for _ in range(epochs):
            shuffled = order.permutation(len(rows))
            for first in range(0, len(rows), batch):
                chosen, step = shuffled[first : first + batch], step + 1
                part = rows.take(chosen)
                logit, parts, sums = self._forward(part)
                error = ((1 / (1 + np.exp(-np.clip(logit, -30, 30))) - labels[chosen]) / len(chosen)).astype(np.float32)
                lengths = np.diff(np.append(part.start, len(part.index)))
                slope = np.repeat(error, lengths) * part.value
                used, where = np.unique(part.index, return_inverse=True)
                linear = np.bincount(where, slope, len(used)).astype(np.float32)
                pull = slope[:, None] * (np.repeat(sums, lengths, axis=0) - parts)
                crossed = np.stack([np.bincount(where, p, len(used)) for p in pull.T], axis=1) if pull.shape[1] else np.zeros((len(used), 0))
                for name, at, gradient in (("bias", slice(None), error.sum()), ("weight", used, linear), ("factors", used, crossed.astype(np.float32))):
                    values, (mean, square) = getattr(self, name), state[name]
                    gradient = gradient + decay * values[at]
                    mean[at] = 0.9 * mean[at] + 0.1 * gradient
                    square[at] = 0.999 * square[at] + 0.001 * gradient**2
                    values[at] -= rate * (mean[at] / (1 - 0.9**step)) / (np.sqrt(square[at] / (1 - 0.999**step)) + 1e-6)
        return self


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """At most ``rows`` labelled documents, chosen by the hash of their id.

    ``labels`` has doc_id and label columns. The chosen labels are few by
    construction, so they are broadcast and no text is shuffled.
    """
    chosen = labels.dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
