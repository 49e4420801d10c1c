"""Packing tokenised documents into training sequences of a fixed length.

Each partition packs its documents as they come with best fit: a piece goes to
the open sequence with the least room that still holds it. A fixed number of
sequences is open at a time. A bit per free length marks where one is open, so
the best fit is found with two bit operations; when too many are open, the
fullest closes.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.texts import blocks
from fleetlens.llm.tokens import encoder

SEQUENCE_TOKENS = 1024
OPEN_SEQUENCES = 1024
# Appended to every document.
END_TOKEN = 2


class OpenSequences:
    """The sequences that still take pieces, by free length."""

    def __init__(self, capacity: int, limit: int):
        self.capacity, self.limit = capacity, limit
        self.free_lengths, self.count, self.made = 0, 0, 0
        self.at: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _take(self, free: int) -> int:
        number = self.at[free].pop()
        if not self.at[free]:
            self.free_lengths &= ~(1 << free)
        self.count -= 1
        return number

    def place(self, length: int) -> tuple[int, int]:
        """The sequence for a piece of ``length`` tokens and its offset there."""
        fitting = self.free_lengths >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            number = self._take(free)
        else:
            free, number = self.capacity, self.made
            self.made += 1
        if free > length:
            left = free - length
            self.at[left].append(number)
            self.free_lengths |= 1 << left
            self.count += 1
            if self.count > self.limit:
                self._take((self.free_lengths & -self.free_lengths).bit_length() - 1)
        return number, self.capacity - free


def pieces(length: int, capacity: int) -> Iterator[tuple[int, int]]:
    """Start and length of a document's pieces: only the first may be short."""
    start, size = 0, length % capacity or capacity
    while start < length:
        yield start, size
        start, size = start + size, capacity


def default_tokenizer() -> str:
    """The byte-level tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def pack(
    docs: DataFrame,
    tokenizer: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    open_sequences: int = OPEN_SEQUENCES,
    end_token: int = END_TOKEN,
) -> DataFrame:
    """The pieces of every row of ``docs`` with their places in the sequences.

    Returns doc_id, piece (from 0), start (tokens of the document before it),
    length, ids (binary, little-endian unsigned 32-bit), sequence_id and
    offset. Pieces fill a sequence from 0 without gaps. A null or empty text
    is one piece with the end token alone; repeated rows and null ids are
    documents of their own; an empty table gives no rows; other columns are
    ignored. A recomputed partition is packed anew as a whole.
    """
    with open(tokenizer or default_tokenizer(), encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    end = end_token.to_bytes(4, "little")
    names = ["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = OpenSequences(capacity, open_sequences)
        first = TaskContext.get().partitionId() << 40
        kinds = [pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64()]
        for part, texts in blocks(batches):
            rows: list[tuple] = []
            for i, ids in enumerate(encoder(shared.value).encode([t.decode() for t in texts])):
                ids += end
                for piece, (start, length) in enumerate(pieces(len(ids) // 4, capacity)):
                    number, offset = sequences.place(length)
                    rows.append((i, piece, start, length, ids[4 * start : 4 * (start + length)], first + number, offset))
            owner, *columns = zip(*rows)
            yield pa.RecordBatch.from_arrays([part.column("doc_id").take(pa.array(owner)), *map(pa.array, columns, kinds)], names)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, piece int, start long, length long, ids binary, sequence_id long, offset long"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def with_checksums(packed: DataFrame) -> DataFrame:
    """The packed pieces with ``ids_crc32`` in place of their ids."""
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
