"""Ordering rows: newest-N caps, top-k lists and positions in a total order.

Caps and top-k lists are bounded by their ``n``, so Spark keeps the best ``n``
rows per partition and merges them (``TakeOrderedAndProject``). A position
over an unbounded list is computed without moving the list into one task:
the rows are range-partitioned and sorted, each partition counts its rows,
and the small table of per-partition counts gives every row its offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.session import checkpointed

# ``monotonically_increasing_id`` puts the partition index above bit 33 and
# the row's place within its partition in the low 33 bits.
_LOW_BITS = (1 << 33) - 1


def newest_first() -> list[Column]:
    """Newest first; ties go to the larger document id, then the larger index."""
    return [F.col("ts").desc(), F.col("doc_id").desc(), F.col("index_name").desc()]


def take_first(df: DataFrame, order: Sequence[Column], n: int, rank_col: str = "rk") -> DataFrame:
    """The first ``n`` rows in ``order``, numbered 1..n in ``rank_col``.

    The numbering runs on at most ``n`` rows after the bounded top-n.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def newest(df: DataFrame, n: int, rank_col: str = "rk") -> DataFrame:
    """The newest ``n`` rows, numbered from 1 for the newest."""
    return take_first(df, newest_first(), n, rank_col)


def number_rows(df: DataFrame, order: Sequence[Column], rank_col: str = "rk") -> DataFrame:
    """Every row with its 1-based position in ``order``, computed distributed.

    Rows equal in every ordering column (such as copies of one document) get
    consecutive positions in an arbitrary order among themselves. Each row
    first gets a unique tag so that even a group of equal rows holding a
    large share of the data is split across range partitions. The tagged
    rows are persisted while they are sorted, so the range sampling and the
    sort read the input once. The sorted rows are checkpointed to the
    session's checkpoint folder so both later passes (counting and numbering)
    see the same partitioning, also after a task is retried. The table of
    per-partition counts has one row per partition and is broadcast.
    """
    spark: SparkSession = df.sparkSession
    tagged = df.withColumn("_tag", F.monotonically_increasing_id()).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        ordered = tagged.orderBy(*order, F.col("_tag")).withColumn("_pos", F.monotonically_increasing_id())
        ordered = checkpointed(spark, ordered)
    finally:
        tagged.unpersist()
    part = F.shiftright(F.col("_pos"), 33)
    counts = ordered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    numbered = ordered.join(F.broadcast(offsets), part == F.col("_part"))
    position = F.col("_offset") + F.col("_pos").bitwiseAND(F.lit(_LOW_BITS)) + F.lit(1)
    return numbered.withColumn(rank_col, position.cast("long")).drop("_tag", "_pos", "_part", "_offset")
