"""A factorisation machine that scores how good a document is.

Its features are hashed words, statistics of the text's structure and its
length. Besides a weight, each feature has a short vector; the product of two
vectors is the weight of the two features occurring together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.models import Model, Rows, labelled_sample, word_buckets
from fleetlens.llm.texts import blocks

BUCKETS = 1 << 17
RANK = 8
# Labelled documents that the model is fitted on, at most.
SAMPLE_ROWS = 8000

_BYTES = np.arange(256)
_CLASSES = np.stack(
    [
        (_BYTES >= 65) & (_BYTES <= 90),
        (_BYTES >= 48) & (_BYTES <= 57),
        np.isin(_BYTES, list(b".,;:!?'\"()-")),
        np.isin(_BYTES, list(b"#*$%&|<>=_~^@\\/{}[]+")),
        _BYTES == 10,
    ]
).astype(float)


def structure(text: bytes) -> list[float]:
    """Length, word length, shares of kinds of characters and of distinct words and lines."""
    if not text:
        return [0.0] * 9
    words, lines = text.split(), text.split(b"\n")
    shares = _CLASSES @ np.bincount(np.frombuffer(text, np.uint8), minlength=256) / len(text)
    return [
        np.log1p(len(text)),
        len(text) / (len(words) + 1),
        *shares,
        len(set(words)) / (len(words) + 1),
        len(set(lines)) / len(lines),
    ]


class QualityModel:
    """The fitted machine with the scales of its structure features."""

    def __init__(self, words: list[np.ndarray], dense: np.ndarray, labels: np.ndarray):
        self.mean, self.spread = dense.mean(axis=0), dense.std(axis=0) + 1e-3
        self.model = Model(BUCKETS + dense.shape[1], RANK).fit(self._rows(words, dense), labels)

    def _rows(self, words: list[np.ndarray], dense: np.ndarray) -> Rows:
        return Rows.of(words, np.clip((dense - self.mean) / self.spread, -5, 5), BUCKETS, scaled=True)

    def score(self, texts: list[bytes]) -> np.ndarray:
        dense = np.array([structure(t) for t in texts]).reshape(len(texts), -1)
        return self.model.probability(self._rows([word_buckets(t, BUCKETS) for t in texts], dense))


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel | None:
    """A model of ``labels`` (doc_id, quality 0 or 1) over the texts of ``docs``.

    It is fitted on ``sample_rows`` labelled documents at most. None when
    there are no labelled documents.
    """

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in blocks(batches):
            words = pa.array([word_buckets(t, BUCKETS) for t in texts], pa.list_(pa.int32()))
            dense = pa.array([structure(t) for t in texts], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([part.column("doc_id").cast(pa.string()), words, dense, part.column("quality")], ["id", "words", "dense", "quality"])

    known = labels.where("quality IS NOT NULL").select("doc_id", F.col("quality").cast("int").alias("quality"))
    sample = labelled_sample(docs, known, sample_rows).mapInArrow(features, "id string, words array<int>, dense array<double>, quality int")
    rows = sample.toArrow().sort_by("id")
    if not rows.num_rows:
        return None
    words = [np.asarray(w.values, np.int32) for w in rows["words"]]
    return QualityModel(words, np.array(rows["dense"].to_pylist()), rows["quality"].to_numpy().astype(np.float32))


def score(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """doc_id and ``score`` (0 to 1, higher is better) for every row of ``docs``.

    Only the text is looked at. Null and empty texts get the score of an empty
    text, repeated rows equal scores; without a model every score is 0.5. An
    empty table gives no rows, and other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in blocks(batches):
            found = shared.value.score(texts) if shared.value else np.full(len(texts), 0.5)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(found)], ["doc_id", "score"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, score double")
