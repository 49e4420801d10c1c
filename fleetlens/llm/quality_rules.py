"""Rules that keep or reject documents by how much they read like trusted text.

Two multinomials over hashed byte n-grams are counted from all documents: one
from the trusted ones, one from the raw corpus. A document's score is the log
of the likelihood ratio of the two, divided by its number of n-grams. It is
kept when the score reaches a fixed threshold and it passes the base rules on
length and repetition.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.texts import blocks

GRAM_BYTES = 4
# Hash buckets of the multinomials, which bounds what is broadcast.
BUCKETS = 1 << 16
# Mean log ratio from which a document is kept.
THRESHOLD = -0.5
# Up to so many ids of trusted documents are broadcast to the texts; with more, ids and texts are shuffled.
BROADCAST_IDS = 5_000_000
MIN_WORDS = 50
MAX_REPEATED_SHARE = 0.5
SPACES = " \t\n\r\x0b\x0c"
SYMBOLS = "#*$%&|<>"

STATISTICS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def gram_buckets(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of the n-gram at each byte of the texts, and where each text starts.

    Zero bytes stand between texts, so no n-gram spans two of them.
    """
    gap = b"\0" * (GRAM_BYTES - 1)
    joined = gap.join([*texts, b"\0"])
    size = len(joined) - GRAM_BYTES + 1
    grams = np.empty(max(size, 0), np.uint32)
    for shift in range(GRAM_BYTES):
        part = grams[shift::GRAM_BYTES]
        part[:] = np.frombuffer(joined, "<u4", len(part), shift)
    grams *= np.uint32(2654435761)
    grams >>= np.uint32(32 - (BUCKETS.bit_length() - 1))
    starts = np.cumsum([0] + [len(t) + len(gap) for t in texts])
    return grams, starts[:-1]


def count_grams(docs: DataFrame) -> DataFrame:
    """Per bucket, the n-grams of all texts and of those with a true ``trusted``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, trusted = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
        for part, texts in blocks(batches):
            for counts, chosen in ((raw, texts), (trusted, [t for t, yes in zip(texts, part.column("trusted").to_pylist()) if yes])):
                if chosen:
                    counts += np.bincount(gram_buckets(chosen)[0], minlength=BUCKETS)
        used = np.flatnonzero(raw)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(raw[used]), pa.array(trusted[used])], ["bucket", "raw", "trusted"])

    counted = docs.select("text", "trusted").mapInArrow(count, "bucket long, raw long, trusted long")
    return counted.groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("trusted").alias("trusted"))


def log_ratios(counts: DataFrame) -> np.ndarray:
    """Log ratio of the trusted to the raw probability per bucket, smoothed by one count."""
    table = np.zeros((2, BUCKETS))
    for bucket, raw, trusted in counts.collect():  # at most BUCKETS rows
        table[:, bucket] = trusted, raw
    if not table[0].sum():
        return np.zeros(BUCKETS, np.float32)
    table += 1
    trusted, raw = table / table.sum(axis=1, keepdims=True)
    return np.log(trusted / raw).astype(np.float32)


def repeated_words(words: list[bytes]) -> int:
    """Words in 3-word windows that occur at least twice, first ones included."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    repeated = np.zeros(len(words), bool)
    at = np.fromiter((i for i, w in enumerate(windows) if counts[w] > 1), np.int64)
    for shift in range(3):
        repeated[at + shift] = True
    return int(repeated.sum())


def statistics(text: bytes) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines and repeated words of a text."""
    words = text.split()  # bytes are split at ASCII white space only
    chars = text.decode()
    lines = [line for line in chars.split("\n") if line.strip(SPACES)]
    return (
        len(words),
        len(chars) - sum(map(chars.count, SPACES)),
        sum(map(chars.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


def _judged(texts: list[bytes], ratios: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Statistics, base failures and verdicts of some texts."""
    found = np.array([statistics(t) for t in texts], np.int64).reshape(-1, 5)
    failed = (found[:, 0] < MIN_WORDS) | (found[:, 4] > MAX_REPEATED_SHARE * found[:, 0])
    buckets, starts = gram_buckets(texts)
    sums = np.add.reduceat(ratios[buckets], starts, dtype=np.float64)
    lengths = np.array([max(1, len(t)) for t in texts])
    return found, failed, ~failed & (sums / lengths >= THRESHOLD)


def judge(docs: DataFrame, ratios: np.ndarray) -> DataFrame:
    """doc_id, the text statistics, ``base_failed`` and ``kept`` for every row of ``docs``.

    A null or empty text has no words and fails the base rules. Rows are
    judged one by one, so repeated rows and null ids stay as they are; an
    empty table gives no rows, and other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ratios)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in blocks(batches):
            found, failed, kept = _judged(texts, shared.value)
            columns = [part.column("doc_id"), *(pa.array(c) for c in found.T), pa.array(failed), pa.array(kept)]
            names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
            yield pa.RecordBatch.from_arrays(columns, names)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, {STATISTICS}, base_failed boolean, kept boolean"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def keep_good(docs: DataFrame, ratios: np.ndarray) -> DataFrame:
    """The rows of ``docs`` that ``judge`` would keep, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(ratios)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in blocks(batches):
            yield part.filter(pa.array(_judged(texts, shared.value)[2]))

    return docs.mapInArrow(run, docs.schema)


def trusted_ids(labels: DataFrame) -> DataFrame:
    """The ids of all documents labelled ``quality`` 1."""
    return labels.where("quality = 1 AND doc_id IS NOT NULL").select("doc_id").distinct()


def with_trusted(docs: DataFrame, labels: DataFrame, broadcast_ids: int = BROADCAST_IDS) -> DataFrame:
    """doc_id, text and ``trusted``, true for every trusted document.

    Up to ``broadcast_ids`` ids are moved to the texts, which stay where they are.
    """
    good = trusted_ids(labels)
    marks = good.withColumn("trusted", F.lit(True))
    return docs.select("doc_id", "text").join(F.broadcast(marks) if good.count() <= broadcast_ids else marks, "doc_id", "left")


def trusted_ratios(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """The log ratios of all documents labelled ``quality`` 1 to the raw corpus."""
    return log_ratios(count_grams(with_trusted(docs, labels)))
