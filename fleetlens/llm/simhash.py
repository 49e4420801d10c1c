"""Near duplicates by the Hamming distance of SimHash fingerprints.

A fingerprint sums up a text's word shingles in 64 bits. Its bits are cut into
``distance`` + 2 blocks. Two fingerprints within the distance agree in two
blocks at least, so each goes to one shard per pair of blocks, where it meets
all that agree there. In a shard a vantage-point tree finds the exact
neighbours: the distance to a node's vantage point bounds the distance to all
below it, and only branches within reach are searched.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from fleetlens.llm.components import components
from fleetlens.llm.tables import written
from fleetlens.llm.texts import blocks

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
# Fingerprints in a leaf of the tree.
LEAF = 64
_SLICE = 100_000


def fingerprint(text: bytes, words_per_shingle: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of a text: a bit is set if over half the shingles' hashes set it."""
    words = text.lower().split()  # of bytes: ASCII letters and ASCII white space only
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(min(len(words), words_per_shingle)))))
    hashes = np.fromiter(map(partial(xxh64_intdigest, seed=HASH_SEED), shingles), "<u8")
    counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SLICE):
        part = hashes[start : start + _SLICE].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, words_per_shingle: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and ``print`` (the fingerprint as a signed long) for every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in blocks(batches):
            prints = np.array([fingerprint(t, words_per_shingle) for t in texts], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(prints)], ["doc_id", "print"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, print long")


class VantageTree:
    """Fingerprints split by their distance to a vantage point, again and again."""

    def __init__(self, prints: np.ndarray):
        self.leaf, self.branches = prints, []
        if len(prints) <= LEAF:
            return
        self.vantage = prints[len(prints) // 2]
        distance = np.bitwise_count(prints ^ self.vantage).astype(int)
        near = distance <= np.median(distance)
        if near.all():
            near = distance < distance.max()
        if near.any():
            self.leaf = prints[:0]
            self.branches = [(distance[side].min(), distance[side].max(), VantageTree(prints[side])) for side in (near, ~near) if side.any()]

    def take(self, wanted: np.uint64, reach: int) -> list[np.ndarray]:
        """Removes and returns the fingerprints within ``reach`` of ``wanted``."""
        if not self.branches:
            near = np.bitwise_count(self.leaf ^ wanted) <= reach
            found, self.leaf = self.leaf[near], self.leaf[~near]
            return [found] if len(found) else []
        away = int(np.bitwise_count(self.vantage ^ wanted))
        return [x for low, high, branch in self.branches if low - reach <= away <= high + reach for x in branch.take(wanted, reach)]


def groups_in_shard(prints: np.ndarray, reach: int) -> list[tuple[int, int]]:
    """Links that tie together the fingerprints connected within ``reach``, one fewer than each group has."""
    if len(prints) == 2:
        a, b = prints
        return [(a, b)] if int(a ^ b).bit_count() <= reach else []
    tree, links, done = VantageTree(prints), [], set()
    for first in prints:
        if first in done:
            continue
        waiting = [first]
        while waiting:
            for found in tree.take(waiting.pop(), reach):
                new = [p for p in found if p != first]
                links += [(first, p) for p in new]
                done.update(new)
                waiting += new
    return links


def near_prints(prints: DataFrame, reach: int = MAX_DISTANCE) -> DataFrame:
    """Links (a, b) that connect the distinct fingerprints of ``prints`` within ``reach`` bits."""
    edges = [round(i * 64 / (reach + 2)) for i in range(reach + 3)]
    masks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    shards = [np.uint64(a | b).astype(np.int64).item() for a, b in combinations(masks, 2)]
    keys = F.array(*(F.xxhash64(F.lit(i), F.col("print").bitwiseAND(F.lit(mask))) for i, mask in enumerate(shards)))
    dealt = prints.select(F.explode(keys).alias("shard"), "print").repartition("shard").sortWithinPartitions("shard", "print")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def linked(shard: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
            starts = np.flatnonzero(np.append(True, shard[1:] != shard[:-1]))
            ends = np.append(starts[1:], len(shard))
            shared = ends - starts > 1
            found = [x for a, b in zip(starts[shared], ends[shared]) for x in groups_in_shard(prints[a:b], reach)]
            pairs = np.array(found, np.uint64).reshape(-1, 2).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

        # The last shard of a batch may go on in the next one.
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            shard, prints = batch.column(0).to_numpy(), batch.column(1).to_numpy().view(np.uint64)
            if not len(shard):
                continue
            last = int(np.searchsorted(shard, shard[-1]))
            if held and held[0][0][0] != shard[0] or last:
                held.append((shard[:last], prints[:last]))
                yield linked(*map(np.concatenate, zip(*held)))
                held = []
            held.append((shard[last:], prints[last:]))
        if held:
            yield linked(*map(np.concatenate, zip(*held)))

    return dealt.mapInArrow(search, "a long, b long")


def near_duplicates(docs: DataFrame, words_per_shingle: int = SHINGLE_WORDS, reach: int = MAX_DISTANCE) -> DataFrame:
    """doc_id, fingerprint (16 hexadecimal digits) and component_id for every row of ``docs``.

    Two documents are linked if their fingerprints differ in ``reach`` bits or
    fewer; component_id is the smallest doc_id that links reach, the document's
    own included. Texts without words, null ones too, have fingerprint zero
    and are linked like any other. Repeated rows are in one component; a
    component whose ids are all null has a null id. An empty table gives no
    rows, and other columns are ignored.
    """
    marked = written(fingerprints(docs, words_per_shingle), "fingerprints")
    prints = written(marked.groupBy("print").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    groups = components(near_prints(prints, reach))
    joined = prints.join(groups, F.col("print") == F.col("node"), "left").select("print", "first", F.coalesce("component", "print").alias("component"))
    joined = written(joined, "fingerprint-groups")
    smallest = joined.groupBy("component").agg(F.min("first").alias("component_id"))
    named = joined.join(smallest, "component").select("print", "component_id")
    digits = F.lower(F.lpad(F.hex("print"), 16, "0"))
    return marked.join(named, "print").select("doc_id", digits.alias("fingerprint"), "component_id")


def first_of_each(docs: DataFrame, words_per_shingle: int = SHINGLE_WORDS, reach: int = MAX_DISTANCE) -> DataFrame:
    """One row of ``docs`` for each group of near duplicates: that with the smallest id.

    Rows are told apart by numbers of their own, so one row stays of repeated
    rows and of groups without ids too.
    """
    ids = docs.schema["doc_id"].dataType
    numbered = written(docs.select(F.struct(*docs.columns).alias("row"), F.monotonically_increasing_id().alias("number")), "numbered-documents")
    # Structures order by id first, null ids last, and then by number.
    key = F.struct(F.col("row.doc_id").isNull().alias("unnamed"), F.col("row.doc_id").cast(ids).alias("id"), F.col("number"))
    prints = fingerprints(numbered.select(F.col("number").alias("doc_id"), F.col("row.text").alias("text")), words_per_shingle)
    keyed = written(prints.withColumnRenamed("doc_id", "number").join(numbered.select("number", key.alias("key")), "number"), "fingerprints")
    firsts = written(keyed.groupBy("print").agg(F.min("key").alias("key")), "distinct-fingerprints")
    groups = components(near_prints(firsts.select("print"), reach))
    named = firsts.join(groups, F.col("print") == F.col("node"), "left").groupBy(F.coalesce("component", "print")).agg(F.min("key").alias("key"))
    return numbered.join(named.select(F.col("key.number").alias("number")), "number", "left_semi").select("row.*")
