"""Toxicity categories predicted by a chain of linear models.

Each category has a logistic model over hashed words and word beginnings. Later
models also see the probabilities of the earlier categories. While fitting, those
come from models that did not see the document (out-of-fold predictions), as they
will for new documents.

Only telling words count: those that toxic documents hold more often than chance
explains, given how many words there are. How strict that test is and from which
probability on a document is toxic are chosen on out-of-fold predictions too.

Labels say only whether a document is toxic. Its kinds are learnt: toxic documents
are parted into two groups by which telling words they have in common.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.models import Model, Rows, labelled_sample, word_buckets
from fleetlens.llm.texts import blocks

BUCKETS = 1 << 18
STEM_BYTES = 4
FOLDS = 3
# With few labels the documents are gone through more often, so that weights have time to settle.
MIN_STEPS = 100
DECAY = 1e-4
# A word is telling if chance explains it less often than once in (number of words) to this power.
STRICTNESS = (0.5, 0.75, 1.0, 1.5)
# Labelled documents that the chain is fitted on, at most.
SAMPLE_ROWS = 12000
CATEGORIES = ("first_kind", "second_kind", "toxic")


def telling_words(words: list[np.ndarray], toxic: np.ndarray, strictness: float) -> np.ndarray:
    """Which buckets toxic documents hold more often than chance explains."""
    documents = np.bincount(np.concatenate([*words, np.zeros(0, np.int32)]), minlength=BUCKETS)
    held = np.bincount(np.concatenate([*(w for w, yes in zip(words, toxic) if yes), np.zeros(0, np.int32)]), minlength=BUCKETS)
    usual = np.clip(toxic.mean(), 1e-9, 1 - 1e-9) if len(toxic) else 0.5
    share = held / np.maximum(documents, 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = np.nan_to_num(share * np.log(share / usual)) + np.nan_to_num((1 - share) * np.log((1 - share) / (1 - usual)))
    # Chance gives such a share with a probability of at most exp(-documents * gain).
    return (share > usual) & (documents * gain >= strictness * np.log(max(2, np.count_nonzero(documents))))


def kinds(words: list[np.ndarray], toxic: np.ndarray, telling: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Toxic documents in two groups, parted along the direction in which their telling words differ most."""
    columns = np.flatnonzero(telling)
    table = np.array([np.isin(columns, w) & bool(yes) for w, yes in zip(words, toxic)], float).reshape(len(words), len(columns))
    some = table.any(axis=1)
    if not some.any():
        return np.zeros(len(words)), np.zeros(len(words))
    centred = table - table[some].mean(axis=0)
    direction = np.linalg.eigh(centred[some].T @ centred[some])[1][:, -1]
    side = centred @ direction * np.sign(direction[np.abs(direction).argmax()]) > 0
    return (some & side).astype(float), (some & ~side).astype(float)


def best_cut(found: np.ndarray, truth: np.ndarray) -> float:
    """The log odds from which documents count as toxic so that precision and recall are best together."""
    order = np.argsort(-found, kind="stable")
    hits = np.cumsum(truth[order])
    score = 2 * hits / (np.arange(1, len(found) + 1) + truth.sum())
    last = np.append(found[order][1:] < found[order][:-1], True)  # equal ones stay together
    at = int(np.where(last, score, -1).argmax())
    return float(found[order][at : at + 2].mean())


def log_odds(probability: np.ndarray) -> np.ndarray:
    clipped = np.clip(probability, 1e-9, 1 - 1e-9)
    return np.log(clipped / (1 - clipped))


class Chain:
    """One model per category, in order."""

    def __init__(self, words: list[np.ndarray], toxic: np.ndarray):
        fold = np.random.default_rng(3).permutation(len(words)) % FOLDS
        parts = [(np.flatnonzero(fold != k), np.flatnonzero(fold == k)) for k in range(FOLDS)]
        parts = [(seen, unseen) for seen, unseen in parts if len(seen) and len(unseen)]

        def views(strictness: float) -> list[list[np.ndarray]]:
            """The telling words of every document, as each fold's model knows them."""
            chosen = [telling_words([words[i] for i in seen], toxic[seen], strictness) for seen, _ in parts]
            return [[w[known[w]] for w in words] for known in chosen]

        def unseen(views: list[list[np.ndarray]], earlier: np.ndarray, truth: np.ndarray) -> np.ndarray:
            """Predictions for each document by a model that did not see it."""
            out = np.zeros(len(words))
            for view, (seen, rest) in zip(views, parts):
                rows = self._rows(view, earlier)
                out[rest] = self._fit(rows.take(seen), truth[seen]).probability(rows.take(rest))
            return out

        def loss(strictness: float) -> float:
            found = np.clip(unseen(views(strictness), np.zeros((len(words), 0)), toxic), 1e-6, 1 - 1e-6)
            return -np.mean(np.where(toxic > 0, np.log(found), np.log(1 - found)))

        strictness = min(STRICTNESS, key=loss)
        self.telling = telling_words(words, toxic, strictness)
        known, views = [w[self.telling[w]] for w in words], views(strictness)
        self.models, earlier = [], np.zeros((len(words), 0))
        for truth in (*kinds(words, toxic, self.telling), toxic):
            self.models.append(self._fit(self._rows(known, earlier), truth))
            earlier = np.column_stack([earlier, unseen(views, earlier, truth)])
        self.cut = best_cut(log_odds(earlier[:, -1]), toxic)

    def _fit(self, rows: Rows, truth: np.ndarray) -> Model:
        epochs = max(12, -(-MIN_STEPS // -(-len(rows) // 256)))
        return Model(BUCKETS + 1 + len(CATEGORIES), rank=0).fit(rows, truth, epochs=epochs, rate=0.1, decay=DECAY, batch=256)

    def _rows(self, words: list[np.ndarray], earlier: np.ndarray) -> Rows:
        return Rows.of(words, np.column_stack([np.ones(len(words)), earlier]), BUCKETS, scaled=False)

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        """A column per category; the last is 0.5 where documents begin to count as toxic."""
        words = [w[self.telling[w]] for w in (word_buckets(t, BUCKETS, STEM_BYTES) for t in texts)]
        found = np.zeros((len(words), 0))
        for model in self.models:
            found = np.column_stack([found, model.probability(self._rows(words, found))])
        found[:, -1] = 1 / (1 + np.exp(self.cut - log_odds(found[:, -1])))
        return found


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Chain | None:
    """A chain fitted on at most ``sample_rows`` documents with a ``toxic`` label of 0 or 1; None when there are none."""
    sample = labelled_sample(docs, labels.where("toxic IS NOT NULL").select("doc_id", "toxic"), sample_rows)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in blocks(batches):
            words = pa.array([word_buckets(t, BUCKETS, STEM_BYTES) for t in texts], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([part.column("doc_id").cast(pa.string()), words, part.column("toxic").cast(pa.int32())], ["id", "words", "toxic"])

    rows = sample.mapInArrow(features, "id string, words array<int>, toxic int").toArrow().sort_by("id")
    if not rows.num_rows:
        return None
    return Chain([np.asarray(w.values, np.int32) for w in rows["words"]], rows["toxic"].to_numpy().astype(np.float64))


def score(docs: DataFrame, chain: Chain | None) -> DataFrame:
    """doc_id and the probability of each category for every row of ``docs``.

    Null and empty texts get the probabilities of a text without words,
    repeated rows equal ones; without a chain all are 0. An empty table gives
    no rows, and other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(chain)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in blocks(batches):
            found = shared.value.probabilities(texts) if shared.value else np.zeros((len(texts), len(CATEGORIES)))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *(pa.array(c) for c in found.T)], ["doc_id", *CATEGORIES])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, {', '.join(f'{n} double' for n in CATEGORIES)}")
