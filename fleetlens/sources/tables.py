"""Reading stored documents, as batch or stream, with explicit schemas.

A stored table holds every copy of every document of all matching indices;
the index wildcard of the search store (``syslog-*``, ``metricbeat-*``)
becomes a filter on ``index_name`` that Parquet evaluates at the scan. Copies
and re-index copies are kept: nothing here removes rows.
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens import schemas
from fleetlens.functions.times import epoch_micros, range_length

SYSLOG_INDICES = "syslog-*"
METRIC_INDICES = "metricbeat-*"


def table_path(folder: str, name: str) -> str:
    """Path of a table stored as ``<folder>/<name>.parquet``."""
    return os.path.join(folder, f"{name}.parquet")


def _index_filter(pattern: str | None):
    if not pattern:
        return None
    like = pattern.replace("%", "\\%").replace("_", "\\_").replace("*", "%")
    return F.col("index_name").like(like)


def _read(spark: SparkSession, path: str, schema, pattern: str | None) -> DataFrame:
    df = spark.read.schema(schema).parquet(path)
    cond = _index_filter(pattern)
    return df if cond is None else df.where(cond)


def read_syslog_docs(
    spark: SparkSession, path: str, indices: str | None = SYSLOG_INDICES
) -> DataFrame:
    """Stored syslog documents of every index matching ``indices``."""
    return _read(spark, path, schemas.SYSLOG_DOCS, indices)


def read_metric_docs(
    spark: SparkSession, path: str, indices: str | None = METRIC_INDICES
) -> DataFrame:
    """Stored metric samples of every index matching ``indices``."""
    return _read(spark, path, schemas.METRIC_DOCS, indices)


def read_syslog_feed(spark: SparkSession, path: str) -> DataFrame:
    """The raw feed of syslog lines as a batch table."""
    return spark.read.schema(schemas.SYSLOG_FEED).parquet(path)


def _day(micros: int) -> dt.date:
    return dt.date(1970, 1, 1) + dt.timedelta(days=micros // 86_400_000_000)


@dataclass(frozen=True)
class FlatTables:
    """Where ingestion wrote the flat rows; windowed reports take it in place of a folder of stored documents."""

    syslog: str | None = None
    metrics: str | None = None


def read_flat(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    now: str | dt.datetime | None = None,
    range_label: str | dt.timedelta | None = None,
) -> DataFrame:
    """A flat table written by ingestion, partitioned by the UTC ``day`` of ``ts``.

    With ``now`` and ``range_label``, only the day partitions the trailing
    range touches are listed and read; the exact time test is left to the
    caller (``operators.filters.time_window``).
    """
    full = T.StructType([*schema.fields, T.StructField("day", T.DateType())])
    df = spark.read.schema(full).parquet(path)
    if now is not None:
        end = epoch_micros(now)
        start = end - range_length(range_label or "15m") // dt.timedelta(microseconds=1)
        df = df.where(F.col("day").between(F.lit(_day(start)), F.lit(_day(end))))
    return df.select(*schema.fieldNames())


def read_flat_syslog(spark: SparkSession, path: str, now=None, range_label=None) -> DataFrame:
    """The flat syslog table written by ingestion, pruned to a range's days."""
    return read_flat(spark, path, schemas.SYSLOG_ROWS, now, range_label)


def read_flat_metrics(spark: SparkSession, path: str, now=None, range_label=None) -> DataFrame:
    """The flat metrics table written by ingestion, pruned to a range's days."""
    return read_flat(spark, path, schemas.METRIC_ROWS, now, range_label)


def _json_layout(raw: DataFrame, body_schema, fields: list) -> DataFrame:
    """JSON documents in the stored-table layout.

    Documents read from files have no store metadata: ``doc_id`` is a stable
    hash of the file name and line content, ``index_name`` the file name.
    """
    raw = raw.withColumn("_file", F.col("_metadata.file_path"))
    return raw.select(
        F.xxhash64("_file", F.to_json(F.struct(*[F.col(f"`{c}`") for c in body_schema.fieldNames()]))).alias("doc_id"),
        F.regexp_extract("_file", r"([^/]+?)(\.[^./]*)?$", 1).alias("index_name"),
        F.lit(None).cast("timestamp").alias("ingested_at"),
        F.col("`@timestamp`").alias("at_timestamp"),
        *fields,
    )


_SYSLOG_FIELDS = ["message", "host", "log"]
_METRIC_FIELDS = ["host", "system"]


def read_syslog_json(spark: SparkSession, path: str) -> DataFrame:
    """Syslog documents stored as JSON lines, in the stored-table layout."""
    return _json_layout(spark.read.schema(schemas.SYSLOG_BODY).json(path), schemas.SYSLOG_BODY, _SYSLOG_FIELDS)


def read_metric_json(spark: SparkSession, path: str) -> DataFrame:
    """Metric documents stored as JSON lines, in the stored-table layout."""
    return _json_layout(spark.read.schema(schemas.METRIC_BODY).json(path), schemas.METRIC_BODY, _METRIC_FIELDS)


def _json_stream(spark: SparkSession, path: str, body_schema, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(body_schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.json(path)


def stream_syslog_json(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """Syslog documents arriving as JSON-lines files, as a stream in the stored layout."""
    raw = _json_stream(spark, path, schemas.SYSLOG_BODY, max_files)
    return _json_layout(raw, schemas.SYSLOG_BODY, _SYSLOG_FIELDS)


def stream_metric_json(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """Metric documents arriving as JSON-lines files, as a stream in the stored layout."""
    raw = _json_stream(spark, path, schemas.METRIC_BODY, max_files)
    return _json_layout(raw, schemas.METRIC_BODY, _METRIC_FIELDS)


def filesystem(spark: SparkSession, path: str):
    """The Hadoop file system holding ``path``, and ``path`` as a Hadoop path."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether anything exists at ``path`` on the cluster's file system."""
    fs, hpath = filesystem(spark, path)
    return bool(fs.exists(hpath))


def _is_single_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names one file rather than a folder of files."""
    try:
        fs, hpath = filesystem(spark, path)
        return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())
    except Exception:
        return os.path.isfile(path)


def _stream(spark: SparkSession, path: str, schema, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if _is_single_file(spark, path):
        # A table kept as one file: watch its folder for that file name.
        folder, name = os.path.split(path)
        return reader.option("pathGlobFilter", name).parquet(folder or ".")
    return reader.parquet(path)


def stream_syslog_feed(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """The raw feed as a stream: files are taken in arrival order."""
    return _stream(spark, path, schemas.SYSLOG_FEED, max_files)


def stream_syslog_docs(
    spark: SparkSession, path: str, indices: str | None = SYSLOG_INDICES, max_files: int | None = None
) -> DataFrame:
    """Stored syslog documents as a stream: new files of the table as they land."""
    df = _stream(spark, path, schemas.SYSLOG_DOCS, max_files)
    cond = _index_filter(indices)
    return df if cond is None else df.where(cond)


def stream_metric_docs(
    spark: SparkSession, path: str, indices: str | None = METRIC_INDICES, max_files: int | None = None
) -> DataFrame:
    """Stored metric samples as a stream."""
    df = _stream(spark, path, schemas.METRIC_DOCS, max_files)
    cond = _index_filter(indices)
    return df if cond is None else df.where(cond)
