"""Cutting a corpus into shards of near equal size that keep copies together.

Documents with equal texts form one atomic group. The groups stand in the
order of their text hash, and a shard is a contiguous range of that order.
The cuts minimise the largest shard: the smallest feasible capacity is found
by binary search, each capacity being checked greedily.

The groups themselves stay distributed. The search runs over a summary, the
first and last group end within each of a few thousand byte ranges. Where a
cut could fall between two known ends, only that range is summarised again,
so the search is exact after a few passes, however many groups there are.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.tables import written

# Ranges of text hashes whose byte totals are summed up for the running total.
HASH_RANGES = 4096
# Ranges a summary pass splits each byte span into.
SUMMARY_RANGES = 4096
# Cells in which the rows of one shard are numbered independently.
SLOT_CELLS = 512


class Ends:
    """What is known of the running byte totals at which a group ends.

    Each range is ``(first, last, count)``: its smallest and largest end, and
    how many there are. No end lies between two ranges.
    """

    def __init__(self, ranges: list[tuple[int, int, int]]):
        self.ranges = sorted(ranges)
        self.firsts = [r[0] for r in self.ranges]
        self.known = sorted({0} | {r[0] for r in self.ranges} | {r[1] for r in self.ranges})

    def surely(self, x: int) -> int:
        """The largest known end up to ``x``."""
        return self.known[bisect_right(self.known, x) - 1]

    def at_best(self, x: int) -> int:
        """The largest value up to ``x`` that can be an end, as far as is known."""
        i = bisect_right(self.firsts, x) - 1
        if i < 0:
            return 0
        first, last, count = self.ranges[i]
        if last <= x:
            return last
        return first if count <= 2 else x

    def cuts(self, capacity: int, shards: int, floor, start: int = 0) -> list[int] | None:
        """Greedy cuts with ``capacity`` from ``start``; None when ``shards`` do not suffice."""
        total, at, out = self.known[-1], start, []
        for _ in range(shards):
            if at >= total:
                break
            at = floor(at + capacity)
            out.append(at)
        return out if at >= total else None

    def capacity(self, shards: int, floor) -> int:
        """The smallest capacity for which the greedy check succeeds."""
        low, high = -(-self.known[-1] // shards), self.known[-1]
        while low < high:
            middle = (low + high) // 2
            if self.cuts(middle, shards, floor) is None:
                low = middle + 1
            else:
                high = middle
        return low

    def even_cuts(self, capacity: int, shards: int) -> list[int]:
        """Cuts within ``capacity`` that share what is left evenly where groups allow."""
        total, at, out = self.known[-1], 0, []
        for left in range(shards, 1, -1):
            even = at + (total - at) // left
            i = bisect_left(self.known, even)
            nearest = sorted(self.known[max(0, i - 1) : i + 1], key=lambda end: abs(end - even))
            options = [e for e in nearest if at < e <= at + capacity] + [self.surely(at + capacity)]
            at = next(e for e in options if self.cuts(capacity, left - 1, self.surely, e) is not None)
            out.append(at)
        return out


def _summary(ends: DataFrame, spans: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
    """Smallest end, largest end and count in each of the ranges of each span."""
    cell = F.lit(None).cast("string")
    for i, (low, high) in enumerate(spans):
        width = max(1, -(-(high - low + 1) // SUMMARY_RANGES))
        inside = F.col("end").between(low, high)
        part = F.concat(F.lit(f"{i}:"), F.floor((F.col("end") - low) / width).cast("string"))
        cell = F.when(inside, part).otherwise(cell)
    found = ends.select("end", cell.alias("cell")).where("cell IS NOT NULL").groupBy("cell")
    rows = found.agg(F.min("end"), F.max("end"), F.count("*")).collect()
    return [(r[1], r[2], r[3]) for r in rows]


def best_cuts(ends: DataFrame, total: int, shards: int) -> list[int]:
    """Where to cut the running totals ``end`` so that the largest shard is smallest."""
    known = Ends(_summary(ends, [(0, total)]))
    while True:
        low, high = known.capacity(shards, known.at_best), known.capacity(shards, known.surely)
        if low == high:
            return known.even_cuts(high, shards)
        near = known.cuts(high, shards, known.at_best)
        far = [0]
        for _ in near:
            far.append(known.surely(far[-1] + low))
        spans = [
            (first, last)
            for first, last, count in known.ranges
            if count > 2 and any(first <= b and last >= a for a, b in zip(far[1:], near, strict=False))
        ]
        merged: list[tuple[int, int]] = []
        for a, b in sorted(spans):
            if merged and known.at_best(a - 1) <= merged[-1][1]:
                merged[-1] = (merged[-1][0], b)
            else:
                merged.append((a, b))
        kept = [r for r in known.ranges if not any(a <= r[0] <= b for a, b in merged)]
        known = Ends(kept + _summary(ends, merged))


def _running_totals(rows: DataFrame) -> DataFrame:
    """Per group (``key``) the running byte total ``end`` in the order of ``key``."""
    bits = HASH_RANGES.bit_length() - 1
    groups = rows.groupBy("key").agg(F.sum("size").alias("bytes"))
    groups = groups.withColumn("part", F.shiftright("key", 64 - bits))
    sums = groups.groupBy("part").agg(F.sum("bytes").alias("part_bytes"))
    before = F.sum("part_bytes").over(Window.orderBy("part")) - F.col("part_bytes")
    # At most HASH_RANGES rows, whatever the input.
    starts = F.broadcast(sums.select("part", before.alias("start")))
    within = F.sum("bytes").over(Window.partitionBy("part").orderBy("key"))
    return groups.withColumn("within", within).join(starts, "part").select("key", (F.col("start") + F.col("within")).alias("end"))


def shard_by_bytes(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) with its shard.

    Returns doc_id, size (UTF-8 bytes of the text plus 1), text_crc32, shard
    (0 to ``shards`` - 1) and slot, the row's place in its shard, gapless from
    0. Equal texts share a shard; a null text counts as an empty one. Repeated
    rows and null ids are rows of their own. An empty table gives no rows, and
    shards stay empty when there are fewer groups than shards. Columns other
    than the two are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    rows = written(
        docs.select(
            "doc_id",
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.xxhash64(text).alias("key"),
        ),
        "shard-rows",
    )
    ends = written(_running_totals(rows), "shard-groups")
    total = ends.agg(F.max("end")).first()[0]
    cuts = best_cuts(ends, total, shards) if total else []
    # One key per cut: the last group before it.
    last_keys = [r[0] for r in ends.where(F.col("end").isin([c for c in cuts if c < total])).select("key").collect()] if cuts else []
    shard = reduce(lambda n, key: n + (F.col("key") > key).cast("int"), last_keys, F.lit(0))
    placed = rows.withColumn("shard", shard).withColumn("cell", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(SLOT_CELLS)))
    counts = placed.groupBy("shard", "cell").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("cell")) - F.col("n")
    # At most shards x SLOT_CELLS rows.
    starts = F.broadcast(counts.select("shard", "cell", before.alias("start")))
    place = F.row_number().over(Window.partitionBy("shard", "cell").orderBy("doc_id", "key"))
    return (
        placed.withColumn("place", place)
        .join(starts, ["shard", "cell"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("place") - 1).alias("slot"))
    )
