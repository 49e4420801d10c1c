"""Tables written one micro-batch at a time, and folding old batches together.

Layout of such a table at ``path``:

* ``path/batches/batch_id=N`` — what micro-batch ``N`` wrote. Each batch
  replaces only its own folder, so a batch replayed after a restart leaves
  the table as one uninterrupted run would.
* ``path/folds/through=N`` — all batches up to ``N`` merged into one set of
  rows. A fold is written to a new folder and only used once complete, so
  readers never see a half-written fold; batches already folded stay in
  place and are skipped by partition pruning.

A reader takes the newest complete fold plus the batches after it, so the
cost of reading does not grow with the age of the stream.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fleetlens.sources.tables import filesystem, path_exists

BATCH_COLUMN = "batch_id"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch as ``path/batches/batch_id=N``, replacing only it."""
    (
        df.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_COLUMN)
        .parquet(os.path.join(path, "batches"))
    )


def latest_fold(spark: SparkSession, path: str, before: int | None = None) -> int | None:
    """The highest batch id covered by a complete fold (below ``before`` if given)."""
    folds = os.path.join(path, "folds")
    if not path_exists(spark, folds):
        return None
    fs, hpath = filesystem(spark, folds)
    best = None
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if not name.startswith("through="):
            continue
        through = int(name.split("=", 1)[1])
        if before is not None and through >= before:
            continue
        if fs.exists(status.getPath().suffix("/_SUCCESS")) and (best is None or through > best):
            best = through
    return best


def _read_batches_after(spark: SparkSession, path: str, schema: T.StructType, after: int | None, upto: int | None) -> DataFrame:
    batches = os.path.join(path, "batches")
    if not path_exists(spark, batches):
        return spark.createDataFrame([], schema)
    full = T.StructType([*schema.fields, T.StructField(BATCH_COLUMN, T.LongType())])
    df = spark.read.schema(full).parquet(batches)
    if after is not None:
        df = df.where(F.col(BATCH_COLUMN) > after)
    if upto is not None:
        df = df.where(F.col(BATCH_COLUMN) <= upto)
    return df.select(*schema.fieldNames())


def _read_fold(spark: SparkSession, path: str, schema: T.StructType, through: int) -> DataFrame:
    return spark.read.schema(schema).parquet(os.path.join(path, "folds", f"through={through}"))


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Everything written so far: the newest complete fold and later batches.

    The schema is given, so a table whose batches were all empty (folders
    without data files) reads as empty rather than failing inference.
    """
    through = latest_fold(spark, path)
    later = _read_batches_after(spark, path, schema, through, None)
    if through is None:
        return later
    return _read_fold(spark, path, schema, through).unionByName(later)


def fold_batches(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    merge: Callable[[DataFrame], DataFrame],
    through: int,
) -> None:
    """Merge everything up to batch ``through`` into ``path/folds/through=N``.

    ``merge`` must be associative and keep ``schema`` (sums of counts, maxima,
    latest-wins), so merging a fold with later batches equals merging all the
    batches. Re-running a fold writes the same rows.
    """
    previous = latest_fold(spark, path, before=through)
    rows = _read_batches_after(spark, path, schema, previous, through)
    if previous is not None:
        rows = _read_fold(spark, path, schema, previous).unionByName(rows)
    merge(rows).select(*schema.fieldNames()).write.mode("overwrite").parquet(
        os.path.join(path, "folds", f"through={through}")
    )


def run_batches(
    stream: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
    available_now: bool = True,
    name: str | None = None,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Start a streaming query that passes each micro-batch to ``handle``.

    With ``available_now`` the query processes what has arrived, in as many
    batches as the source limits allow, and stops; otherwise it keeps
    running, starting a batch every ``interval``.
    """
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()
