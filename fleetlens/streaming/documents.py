"""Streaming ingestion of stored documents as new files of the tables land.

Each micro-batch of new syslog documents (or metric samples) is flattened
once and written to ``<out>/rows`` (usable rows) and ``<out>/quarantine``
(rows whose time is missing or invalid), keyed by batch id, so a restart
neither loses nor repeats rows and a replayed batch overwrites itself.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fleetlens import schemas
from fleetlens.operators import ingest
from fleetlens.sources.tables import stream_metric_docs, stream_metric_json, stream_syslog_docs, stream_syslog_json
from fleetlens.streaming.batches import read_batches, run_batches, write_batch

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("index_name", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("raw_time", T.StringType()),
        T.StructField("hostname", T.StringType()),
    ]
)


def _start(
    stream: DataFrame,
    flatten,
    columns: list[str],
    out_dir: str,
    checkpoint: str,
    available_now: bool,
    interval: str,
) -> StreamingQuery:
    rows_path, bad_path = os.path.join(out_dir, "rows"), os.path.join(out_dir, "quarantine")

    def handle(batch: DataFrame, batch_id: int) -> None:
        flat = flatten(batch, ("ingested_at", "at_timestamp")).persist(StorageLevel.MEMORY_AND_DISK)
        valid = F.col("ts").isNotNull()
        write_batch(flat.where(valid).select(*columns), rows_path, batch_id)
        bad = flat.where(~valid).select(
            "doc_id", "index_name", "ingested_at", F.col("at_timestamp").alias("raw_time"), "hostname"
        )
        write_batch(bad, bad_path, batch_id)
        flat.unpersist()

    return run_batches(stream, handle, checkpoint, available_now, interval=interval)


def start_syslog_ingest(
    spark: SparkSession,
    docs_path: str,
    out_dir: str,
    checkpoint: str,
    max_files: int | None = None,
    available_now: bool = True,
    interval: str = "1 minute",
    source: str = "parquet",
) -> StreamingQuery:
    """Flatten new ``syslog-*`` document files into rows and quarantine.

    ``source`` is 'parquet' for files of the stored table, or 'json' for
    JSON-lines document files.
    """
    if source == "json":
        stream = stream_syslog_json(spark, docs_path, max_files)
    else:
        stream = stream_syslog_docs(spark, docs_path, max_files=max_files)
    return _start(stream, ingest.flatten_syslog, ingest.SYSLOG_COLUMNS, out_dir, checkpoint, available_now, interval)


def start_metrics_ingest(
    spark: SparkSession,
    docs_path: str,
    out_dir: str,
    checkpoint: str,
    max_files: int | None = None,
    available_now: bool = True,
    interval: str = "1 minute",
    source: str = "parquet",
) -> StreamingQuery:
    """Flatten new ``metricbeat-*`` sample files into rows and quarantine.

    ``source`` is as in ``start_syslog_ingest``.
    """
    if source == "json":
        stream = stream_metric_json(spark, docs_path, max_files)
    else:
        stream = stream_metric_docs(spark, docs_path, max_files=max_files)
    return _start(stream, ingest.flatten_metrics, ingest.METRIC_COLUMNS, out_dir, checkpoint, available_now, interval)


def ingested_syslog(spark: SparkSession, out_dir: str) -> DataFrame:
    """The flat syslog rows written so far by ``start_syslog_ingest``."""
    return read_batches(spark, os.path.join(out_dir, "rows"), schemas.SYSLOG_ROWS)


def ingested_metrics(spark: SparkSession, out_dir: str) -> DataFrame:
    """The flat metric rows written so far by ``start_metrics_ingest``."""
    return read_batches(spark, os.path.join(out_dir, "rows"), schemas.METRIC_ROWS)


def quarantined(spark: SparkSession, out_dir: str) -> DataFrame:
    """The documents set aside so far by either streaming ingestion."""
    return read_batches(spark, os.path.join(out_dir, "quarantine"), QUARANTINE_SCHEMA)
