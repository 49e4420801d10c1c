"""Finding benchmark items in a corpus, also when they are reworded.

Passages of all documents are seen as TF-IDF vectors over hashed words. A
randomised singular value decomposition, whose sums Spark adds up over the
whole corpus, gives a latent space in which words that occur together lie close.
In it, every passage is compared with every item by cosine. Candidates are then
checked on the words themselves: enough of the item, and enough of its answer,
must occur in the passage in the same order.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from fleetlens.llm.models import WORD_BYTES
from fleetlens.llm.tables import written
from fleetlens.llm.texts import blocks

# Hash buckets of words and dimensions of the latent space; they bound what is broadcast.
TERMS = 1 << 14
RANK = 16
# Words of a step; passages are two lengths of neighbouring steps.
STEP_WORDS = 8
# Words of the passages that the latent space is made from.
SPACE_WORDS = 32
PASSAGE_STEPS = (2, 5)
MIN_COSINE = 0.65
MIN_SHARED = 0.8
MIN_ANSWER = 0.6
# Benchmark items looked for in one pass over the documents; each takes 64 KiB in a task's word table.
ITEMS_PER_PASS = 2_000


def words_of(text: bytes) -> np.ndarray:
    """The hashes of a text's lower-cased words, in order."""
    words = text.translate(WORD_BYTES).split()
    return np.fromiter(map(crc32, words), np.uint32, len(words))


def step_vectors(words: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Per step of ``STEP_WORDS`` words the sum of the words' rows of ``weights``."""
    if not len(words):
        return np.zeros((0, weights.shape[1]), np.float32)
    return np.add.reduceat(weights[words % TERMS], np.arange(0, len(words), STEP_WORDS))


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-9)


def passage_sums(texts: list[bytes], probe: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For some texts, how many have each word bucket, and T'T times ``probe``.

    T counts the words of passages of ``SPACE_WORDS`` words.
    """
    documents, sums = np.zeros(TERMS, np.int64), np.zeros((TERMS, RANK))
    every = [words_of(text) % TERMS for text in texts]
    for words in every:
        documents[np.unique(words)] += 1
    words = np.concatenate([*every, np.zeros(0, np.uint32)]).astype(np.int64)
    if len(words):
        lengths = np.concatenate([np.diff(np.append(np.arange(0, len(w), SPACE_WORDS), len(w))) for w in every if len(w)])
        image = np.add.reduceat(probe[words], np.cumsum(lengths) - lengths)
        owner = np.repeat(np.arange(len(lengths)), lengths)
        for j in range(RANK):
            sums[:, j] = np.bincount(words, image[:, j][owner], TERMS)
    return documents, sums


def latent_weights(docs: DataFrame) -> np.ndarray:
    """What a word of each bucket adds to a passage's latent vector, of at most ``RANK`` dimensions.

    One pass sums up, over the passages of all documents, what is needed for
    A'A times a random matrix, A being the TF-IDF matrix of passages and words.
    The factorisation of that image gives the leading singular vectors of A.
    They are divided by their singular values, so that common topics do not
    drown the others.
    """
    probe = np.random.default_rng(5).normal(size=(TERMS, RANK)).astype(np.float32)
    names = [f"d{i}" for i in range(RANK)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, documents, sums = 0, np.zeros(TERMS, np.int64), np.zeros((TERMS, RANK))
        for _, texts in blocks(batches):
            found, image = passage_sums(texts, probe)
            rows, documents, sums = rows + len(texts), documents + found, sums + image
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(TERMS)), pa.array(np.full(TERMS, rows)), pa.array(documents), *map(pa.array, sums.T)], ["term", "n", "documents", *names])

    parts = docs.select("text").mapInArrow(run, f"term long, n long, documents long, {', '.join(f'{n} double' for n in names)}")
    table = np.zeros((TERMS, 2 + RANK))
    for term, *row in parts.groupBy("term").agg(*(F.sum(n) for n in ["n", "documents", *names])).collect():  # TERMS rows
        table[term] = row
    frequencies = np.log((1 + table[:, 0]) / (1 + table[:, 1])) + 0.01
    # The random matrix is the probe over the frequencies, which were not known in the pass.
    space = factorised(table[:, 2:] * frequencies[:, None], probe / frequencies[:, None])
    return (space * frequencies[:, None]).astype(np.float32)


def factorised(image: np.ndarray, probe: np.ndarray) -> np.ndarray:
    """Singular vectors over singular values from the image of a random matrix under A'A."""
    core = probe.T @ image
    values, vectors = np.linalg.eigh((core + core.T) / 2)
    good = values > values.max() * 1e-9 if values.max() > 0 else values > 0
    half = image @ (vectors[:, good] / np.sqrt(values[good]))
    left, singular, _ = np.linalg.svd(half, full_matrices=False)
    return (left / np.maximum(singular, singular[:1] * 1e-6)).astype(np.float32) if good.any() else np.zeros((TERMS, 1), np.float32)


def common_words(item: dict[int, int], words: list[int], length: int) -> int:
    """The length of the longest common subsequence; ``item`` has a bit mask of places per word."""
    row = every = (1 << length) - 1
    for word in words:
        places = item.get(word)
        if places is not None:
            met = row & places
            row = ((row + met) | (row - met)) & every
    return length - row.bit_count()


def _places(words: np.ndarray) -> dict[int, int]:
    out: dict[int, int] = {}
    for i, word in enumerate(words.tolist()):
        out[word] = out.get(word, 0) | 1 << i
    return out


# Words looked up at once, whole steps of them, so that a long text does not need a table of its length.
WORDS_AT_ONCE = 1_000 * STEP_WORDS


@dataclass
class Items:
    """Benchmark items prepared for the search."""

    ids: list
    words: list[np.ndarray]
    answers: list[np.ndarray]
    weights: np.ndarray

    def __post_init__(self) -> None:
        self.vectors = _unit(np.array([self.weights[w % TERMS].sum(axis=0) for w in self.words]).reshape(len(self.words), self.weights.shape[1]))
        self.places, self.answer_places = list(map(_places, self.words)), list(map(_places, self.answers))
        self.lengths = np.array(list(map(len, self.words)))
        self.distinct = np.array([len(np.unique(w & 0xFFFF)) for w in self.words])
        self.has = np.zeros((1 << 16, len(self.words)), bool)
        for i, words in enumerate(self.words):
            self.has[words & 0xFFFF, i] = True

    def _met(self, words: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Per step of words how many of them each of the ``items`` has."""
        return np.add.reduceat(self.has[np.ix_(words & 0xFFFF, items)], np.arange(0, len(words), STEP_WORDS), dtype=np.int32)

    def found(self, words: np.ndarray) -> dict[int, tuple[float, float]]:
        """Per item in the text: its share of words in order and that of its answer."""
        if not len(words) or not self.ids:
            return {}
        # The cheapest test first: most of an item's words must occur in the text at all.
        distinct = np.unique(words & 0xFFFF)
        present = sum(self.has[distinct[i : i + WORDS_AT_ONCE]].sum(axis=0, dtype=np.int32) for i in range(0, len(distinct), WORDS_AT_ONCE))
        items = np.flatnonzero(present >= self.distinct - (1 - MIN_SHARED) * self.lengths)
        if not len(items):
            return {}
        steps = step_vectors(words, self.weights)
        sums = np.vstack([np.zeros((1, steps.shape[1])), np.cumsum(steps, axis=0, dtype=np.float64)]).astype(np.float32)
        near = np.zeros((len(steps), len(items)), bool)
        for width in PASSAGE_STEPS:
            width = min(width, len(steps))
            close = _unit(sums[width:] - sums[:-width]) @ self.vectors[items].T >= MIN_COSINE
            for shift in range(width):
                near[shift : shift + len(close)] |= close
        # Around a candidate there must be enough of the item's words at all, in whatever order.
        met = np.vstack([self._met(words[i : i + WORDS_AT_ONCE], items) for i in range(0, len(words), WORDS_AT_ONCE)])
        met = np.vstack([np.zeros((1, len(items)), np.int32), np.cumsum(met, axis=0)])
        first, reach = np.arange(len(steps))[:, None], -(-self.lengths[items] // STEP_WORDS) + 1
        last = np.minimum(first + reach, len(steps))
        enough = np.take_along_axis(met, last, 0) - met[:-1] >= MIN_SHARED * self.lengths[items]
        enough &= np.take_along_axis(near, np.minimum(first + reach // 2, last - 1), 0)
        out: dict[int, tuple[float, float]] = {}
        for at, column in zip(*np.nonzero(enough)):
            i = int(items[column])
            region = words[at * STEP_WORDS : (at + reach[column]) * STEP_WORDS].tolist()
            share = common_words(self.places[i], region, len(self.words[i])) / len(self.words[i])
            if share < MIN_SHARED or share <= out.get(i, (0, 0))[0]:
                continue
            answer = common_words(self.answer_places[i], region, len(self.answers[i])) / max(1, len(self.answers[i]))
            if answer >= MIN_ANSWER:
                out[i] = share, answer
        return out


def answer_of(text: bytes) -> bytes:
    """The last sentence of an item, which holds its answer when none is given."""
    return max(text.replace(b"\n", b" ").strip(b" .").rsplit(b". ", 1)[-1:], key=len)


def _items(rows: list, weights: np.ndarray) -> Items:
    texts = [(row.text or "").encode() for row in rows]
    kept = [(row.item_id, words_of(t), words_of(answer_of(t))) for row, t in zip(rows, texts) if t.split()]
    ids, words, answers = map(list, zip(*kept)) if kept else ([], [], [])
    return Items(ids, words, answers, weights)


def leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The items of ``benchmark`` (item_id, text) that documents contain.

    Returns doc_id, item_id, ``shared`` (share of the item's words that occur
    in order) and ``answer_shared`` for every such pair. Items are looked for
    in blocks of ``ITEMS_PER_PASS``, whatever their number. Null, empty and
    wordless texts and items match nothing; repeated rows are found each. An
    empty table gives no rows, and other columns are ignored.
    """
    spark, weights, found = docs.sparkSession, latent_weights(docs), None
    item_ids = to_arrow_type(benchmark.schema["item_id"].dataType)
    id_type, item_type = (t.schema[c].dataType.simpleString() for t, c in ((docs, "doc_id"), (benchmark, "item_id")))

    def search(rows: list) -> DataFrame:
        shared = spark.sparkContext.broadcast(_items(rows, weights))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            items = shared.value
            for part, texts in blocks(batches):
                pairs = [(i, items.ids[k], *shares) for i, t in enumerate(texts) for k, shares in items.found(words_of(t)).items()]
                owner, item, share, answer = zip(*pairs) if pairs else ((), (), (), ())
                columns = [pa.array(item, item_ids), pa.array(share, pa.float64()), pa.array(answer, pa.float64())]
                yield pa.RecordBatch.from_arrays([part.column("doc_id").take(pa.array(owner, pa.int64())), *columns], ["doc_id", "item_id", "shared", "answer_shared"])

        return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, item_id {item_type}, shared double, answer_shared double")

    rows = benchmark.select("item_id", "text").toLocalIterator()
    while block := list(islice(rows, ITEMS_PER_PASS)):
        found = search(block) if found is None else found.union(search(block))
    return search([]) if found is None else found


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the rows that contain a benchmark item, whatever their ids."""
    numbered = written(docs.select(F.struct(*docs.columns).alias("row"), F.monotonically_increasing_id().alias("number")), "numbered-documents")
    leaked = leaks(numbered.select(F.col("number").alias("doc_id"), F.col("row.text").alias("text")), benchmark)
    return numbered.join(leaked.select(F.col("doc_id").alias("number")).distinct(), "number", "left_anti").select("row.*")
