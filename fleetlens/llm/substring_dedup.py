"""Removing long byte strings that occur more than once in a corpus.

The suffixes of all texts are indexed at their anchors (see ``repeats``). A
batch of documents becomes a sorted array of suffixes. An index is a family of
such arrays: a new batch is a level of its own, and levels of equal size are
merged, so that there are only about as many as the logarithm of the number of
batches. A scan over the merged order finds the suffixes that agree.

Suffixes whose whole surroundings agree settle all strings there at once. Only
where surroundings agree in part, at the ends of a repeated passage, are the
single strings compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm import repeats
from fleetlens.llm.tables import written
from fleetlens.llm.texts import blocks

SUFFIX = "row long, start int, strings int, anchor long, segment long"


def _rows(docs: DataFrame) -> DataFrame:
    """doc_id, text and ``row``, which tells apart rows with equal or null ids but other texts."""
    return docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row"), "text")


def suffixes(docs: DataFrame) -> DataFrame:
    """The anchors of all texts with the strings that chose them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in blocks(batches):
            owner, start, count, anchor, segment = repeats.segments(texts)
            rows = part.column("row").take(pa.array(owner))
            columns = [rows, pa.array(start.astype(np.int32)), pa.array(count.astype(np.int32)), pa.array(anchor.view(np.int64)), pa.array(segment.view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["row", "start", "strings", "anchor", "segment"])

    return _rows(docs).select("row", "text").mapInArrow(run, SUFFIX)


class SuffixIndex:
    """A family of suffix arrays whose sizes, counted in batches, are distinct powers of two."""

    def __init__(self) -> None:
        self.levels: list[tuple[int, DataFrame]] = []

    def add(self, docs: DataFrame) -> None:
        """Adds a batch of documents and merges levels of equal size."""
        size, array = 1, suffixes(docs)
        while self.levels and self.levels[-1][0] == size:
            below, older = self.levels.pop()
            size, array = size + below, older.union(array)
        # A lone first level is sorted by the scan itself; a stored one is kept in order.
        self.levels.append((size, written(array.repartition("anchor").sortWithinPartitions("anchor", "segment"), "suffix-array") if size > 1 else array))

    def matches(self) -> DataFrame:
        """Suffixes that share their anchor with another one.

        ``settled`` ones have a twin with equal surroundings. ``lone`` ones
        have not, and ``compare`` marks one suffix of each kind of surroundings
        where an anchor has several.
        """
        every = reduce(DataFrame.union, (array for _, array in self.levels))
        anchor = Window.partitionBy("anchor")
        order = anchor.orderBy("segment")
        seen = every.withColumns(
            {
                "before": F.lag("segment").over(order),
                "after": F.lead("segment").over(order),
                "least": F.min("segment").over(anchor),
                "most": F.max("segment").over(anchor),
            }
        )
        same_before = F.col("segment").eqNullSafe(F.col("before"))
        settled = same_before | F.col("segment").eqNullSafe(F.col("after"))
        found = seen.select("row", "start", "strings", settled.alias("settled"), (~same_before & (F.col("least") != F.col("most"))).alias("compare"))
        return found.where("settled OR compare")


def _with_texts(docs: DataFrame, found: DataFrame) -> DataFrame:
    """The documents with their rows of ``found``; texts are compressed while they are moved."""

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=1)
        for part, texts in blocks(batches):
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("row"), pa.array([packer.compress(t) for t in texts], pa.binary())], ["doc_id", "row", "packed"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return _rows(docs).mapInArrow(compress, f"doc_id {id_type}, row long, packed binary").join(found, "row", "left")


def _unpack(column: pa.Array) -> list[bytes]:
    unpacker = zstandard.ZstdDecompressor()
    return [unpacker.decompress(data) for data in column.to_pylist()]


def _repeated_strings(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """``row`` and ``start`` of the single strings that repeat where surroundings agree only in part."""
    runs = matches.where("compare").groupBy("row").agg(F.collect_list(F.struct("start", "strings", "settled")).alias("runs"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                text = _unpack(batch.column("packed").slice(i, 1))[0]
                listed = batch.column("runs")[i].values
                starts, counts, settled = (np.asarray(listed.field(k).to_numpy(zero_copy_only=False)) for k in range(3))
                at, hashes = repeats.windows(text, starts.astype(np.int64), counts.astype(np.int64))
                rows = pa.array(np.full(len(at), batch.column("row")[i].as_py()))
                lone = pa.array(np.repeat(~settled.astype(bool), counts))
                yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), rows, pa.array(at.astype(np.int32)), lone], ["string", "row", "start", "lone"])

    texts = _with_texts(docs, runs).where("runs IS NOT NULL")
    strings = texts.select("row", "packed", "runs").mapInArrow(run, "string long, row long, start int, lone boolean")
    same = Window.partitionBy("string").orderBy("row", "start")
    near = strings.withColumn("again", F.lag("row").over(same).isNotNull() | F.lead("row").over(same).isNotNull())
    return near.where("lone AND again").select("row", "start")


def without_repeats(docs: DataFrame, index: SuffixIndex | None = None) -> DataFrame:
    """Every row of ``docs`` with what is left of its text as UTF-8 bytes.

    Returns doc_id, n_bytes, n_removed, n_spans (maximal removed runs) and
    ``kept`` (binary). A byte goes if a string of ``repeats.LENGTH`` bytes
    around it starts anywhere else too, in this text or another; all strings
    are judged on the input. ``index`` must hold all of ``docs``, and is made
    from them when absent. A null text is an empty one. Of repeated rows every
    one loses what it shares. An empty table gives no rows, and other columns
    are ignored.
    """
    if index is None:
        index = SuffixIndex()
        index.add(docs)
    matches = written(index.matches(), "suffix-matches")
    settled = matches.where("settled").select("row", "start", (F.col("start") + F.col("strings") + repeats.LENGTH - 1).alias("end"))
    single = _repeated_strings(docs, matches).select("row", "start", (F.col("start") + repeats.LENGTH).alias("end"))
    spans = settled.union(single).groupBy("row").agg(F.collect_list(F.struct("start", "end")).alias("spans"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, 200):
                part = batch.slice(begin, 200)
                texts = _unpack(part.column("packed"))
                found = []
                for text, listed in zip(texts, part.column("spans")):
                    if listed.is_valid:
                        found.append(repeats.uncovered(text, *(listed.values.field(k).to_numpy() for k in range(2))))
                    else:
                        found.append((text, 0, 0))
                kept, removed, runs = zip(*found)
                columns = [pa.array(list(map(len, texts)), pa.int64()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64()), pa.array(kept, pa.binary())]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n_bytes long, n_removed long, n_spans long, kept binary"
    return _with_texts(docs, spans).select("doc_id", "packed", "spans").mapInArrow(run, schema)


def with_digests(kept: DataFrame) -> DataFrame:
    """The result with ``kept_sha256`` in place of the bytes themselves."""
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
