"""Streaming ingestion of the raw syslog feed, and the streaming upsert."""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fleetlens import schemas
from fleetlens.operators import ingest, upsert
from fleetlens.sources.tables import path_exists, read_syslog_docs, stream_syslog_feed
from fleetlens.streaming.batches import fold_batches, read_batches, run_batches, write_batch

FEED_ROWS_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("doc_id", T.LongType()),
        T.StructField("index_name", T.StringType()),
        *[schemas.SYSLOG_ROWS[c] for c in ["ts", "hostname", "host_ip", "severity_code", "severity_name", "message"]],
    ]
)
FEED_QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("doc_id", T.LongType()),
        T.StructField("body", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)
VERSION_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        *[schemas.SYSLOG_ROWS[c] for c in upsert.UPSERT_COLUMNS[1:-1]],
        T.StructField("arrival", T.TimestampType()),
        T.StructField("source_rank", T.IntegerType()),
        T.StructField("line_id", T.LongType()),
    ]
)


def start_feed_ingest(
    spark: SparkSession,
    feed_path: str,
    out_dir: str,
    checkpoint: str,
    max_files: int | None = None,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Parse arriving feed lines into ``<out>/rows`` and ``<out>/quarantine``."""
    rows_path, bad_path = os.path.join(out_dir, "rows"), os.path.join(out_dir, "quarantine")

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = ingest.parse_feed(batch).persist(StorageLevel.MEMORY_AND_DISK)
        write_batch(ingest.feed_rows(parsed), rows_path, batch_id)
        write_batch(ingest.feed_quarantine(parsed), bad_path, batch_id)
        parsed.unpersist()

    stream = stream_syslog_feed(spark, feed_path, max_files)
    return run_batches(stream, handle, checkpoint, available_now, interval=interval)


def feed_ingest_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """The parsed rows written by the streaming feed ingestion."""
    return read_batches(spark, os.path.join(out_dir, "rows"), FEED_ROWS_SCHEMA)


def feed_ingest_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """The unusable lines written by the streaming feed ingestion."""
    return read_batches(spark, os.path.join(out_dir, "quarantine"), FEED_QUARANTINE_SCHEMA)


def start_feed_upsert(
    spark: SparkSession,
    docs_path: str,
    feed_path: str,
    out_dir: str,
    checkpoint: str,
    max_files: int | None = None,
    available_now: bool = True,
    fold_every: int | None = 20,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Keep ``out_dir`` holding the current version of every syslog document.

    The stored documents, reduced to one version per document, are written
    once to ``<out>/base`` and never rewritten. Each batch of usable feed
    lines is reduced to one version per document and written as its own
    batch of ``<out>/versions``; every ``fold_every`` batches the versions so
    far are merged into a fold, which touches only the feed's versions.
    ``current_table`` applies the merged versions to the base, latest arrival
    winning; "latest wins" is idempotent and order-free, so replaying a
    batch changes nothing.
    """
    base_path = os.path.join(out_dir, "base")
    if not path_exists(spark, os.path.join(base_path, "_SUCCESS")):
        stored = ingest.syslog_rows(read_syslog_docs(spark, docs_path), ("ingested_at",))
        upsert.latest_versions(upsert.stored_versions(stored)).write.mode("overwrite").parquet(base_path)
    versions_path = os.path.join(out_dir, "versions")

    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = ingest.feed_rows(ingest.parse_feed(batch))
        write_batch(upsert.latest_versions(upsert.feed_versions(lines)), versions_path, batch_id)
        if fold_every and (batch_id + 1) % fold_every == 0:
            fold_batches(spark, versions_path, VERSION_SCHEMA, upsert.latest_versions, batch_id)

    stream = stream_syslog_feed(spark, feed_path, max_files)
    return run_batches(stream, handle, checkpoint, available_now, interval=interval)


def current_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The syslog table kept by ``start_feed_upsert``: one row per document."""
    base = spark.read.schema(VERSION_SCHEMA).parquet(os.path.join(out_dir, "base"))
    changes = upsert.latest_versions(read_batches(spark, os.path.join(out_dir, "versions"), VERSION_SCHEMA))
    return upsert.apply_changes(base, changes).select(*upsert.UPSERT_COLUMNS)
