"""Streaming rollups: per-minute severity counts, failures, resource means.

Each rollup has three parts: ``partial`` aggregates one micro-batch
(combined map-side before its shuffle), ``merge`` combines partials into
partials of the same shape, and ``finish`` turns merged partials into the
final table. Counts and sums merge by adding and maxima by taking the
maximum, so the result does not depend on how lines were split into batches,
and old batches can be folded together at any time.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fleetlens.functions.text import failed_password
from fleetlens.functions.times import minute_bucket
from fleetlens.operators import ingest
from fleetlens.operators.devices import DEVICE_KEYWORD, device_rows
from fleetlens.sources.tables import stream_metric_docs, stream_syslog_feed
from fleetlens.streaming.batches import fold_batches, read_batches, run_batches, write_batch


def _same(df: DataFrame) -> DataFrame:
    return df


@dataclass(frozen=True)
class Rollup:
    """A streaming aggregate: per-batch partials, their merge and the finish."""

    partial: Callable[[DataFrame], DataFrame]
    schema: T.StructType
    merge: Callable[[DataFrame], DataFrame]
    finish: Callable[[DataFrame], DataFrame] = _same

    def fold(self, partials: DataFrame) -> DataFrame:
        """The final table from any set of partials."""
        return self.finish(self.merge(partials))


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


# Severity counts per minute -----------------------------------------------------


def _severity_partial(rows: DataFrame) -> DataFrame:
    return (
        rows.where(F.col("severity_name").isNotNull())
        .groupBy(minute_bucket("ts").alias("time_bucket"), "severity_name")
        .agg(F.count(F.lit(1)).alias("events"))
    )


def _severity_merge(partials: DataFrame) -> DataFrame:
    return partials.groupBy("time_bucket", "severity_name").agg(F.sum("events").cast("long").alias("events"))


_SEVERITY_SCHEMA = _struct(("time_bucket", T.TimestampType()), ("severity_name", T.StringType()), ("events", T.LongType()))

SEVERITY_BY_MINUTE = Rollup(_severity_partial, _SEVERITY_SCHEMA, _severity_merge)


def device_severity_by_minute(keyword: str = DEVICE_KEYWORD) -> Rollup:
    """Severity counts per minute of the hosts matching ``keyword``."""
    return Rollup(lambda rows: _severity_partial(device_rows(rows, keyword)), _SEVERITY_SCHEMA, _severity_merge)


# Failed logins per host ---------------------------------------------------------


def _failures_partial(rows: DataFrame) -> DataFrame:
    return (
        rows.where(failed_password("message") & F.col("hostname").isNotNull())
        .groupBy("hostname")
        .agg(F.count(F.lit(1)).alias("failures"), F.max("ts").alias("last_ts"))
    )


def _failures_merge(partials: DataFrame) -> DataFrame:
    return partials.groupBy("hostname").agg(
        F.sum("failures").cast("long").alias("failures"), F.max("last_ts").alias("last_ts")
    )


FAILED_LOGINS = Rollup(
    _failures_partial,
    _struct(("hostname", T.StringType()), ("failures", T.LongType()), ("last_ts", T.TimestampType())),
    _failures_merge,
)


# Resource means per minute and host ------------------------------------------------


def minute_mean(measure: str) -> Rollup:
    """Mean of a measure (times 100) per minute and host, from sums and counts."""

    def partial(rows: DataFrame) -> DataFrame:
        return (
            rows.where(F.col("hostname").isNotNull() & F.col(measure).isNotNull())
            .groupBy(minute_bucket("ts").alias("time_bucket"), "hostname")
            .agg(F.sum(measure).alias("total"), F.count(F.lit(1)).alias("samples"))
        )

    def merge(partials: DataFrame) -> DataFrame:
        return partials.groupBy("time_bucket", "hostname").agg(
            F.sum("total").alias("total"), F.sum("samples").cast("long").alias("samples")
        )

    def finish(merged: DataFrame) -> DataFrame:
        return merged.select(
            "time_bucket", "hostname", (F.col("total") / F.col("samples") * F.lit(100.0)).alias(measure), "samples"
        )

    schema = _struct(
        ("time_bucket", T.TimestampType()), ("hostname", T.StringType()), ("total", T.DoubleType()), ("samples", T.LongType())
    )
    return Rollup(partial, schema, merge, finish)


# Last seen per host ----------------------------------------------------------------


def _last_seen_partial(rows: DataFrame) -> DataFrame:
    newest_ip = F.max(
        F.when(F.col("host_ip").isNotNull(), F.struct("ts", "doc_id", "index_name", "host_ip"))
    )
    return (
        rows.where(F.col("hostname").isNotNull())
        .groupBy("hostname")
        .agg(F.max("ts").alias("last_seen"), newest_ip.alias("ip_row"), F.count(F.lit(1)).alias("samples"))
    )


def _last_seen_merge(partials: DataFrame) -> DataFrame:
    return partials.groupBy("hostname").agg(
        F.max("last_seen").alias("last_seen"),
        F.max("ip_row").alias("ip_row"),
        F.sum("samples").cast("long").alias("samples"),
    )


def _last_seen_finish(merged: DataFrame) -> DataFrame:
    return merged.select("hostname", "last_seen", F.col("ip_row.host_ip").alias("host_ip"), "samples")


HOST_LAST_SEEN = Rollup(
    _last_seen_partial,
    _struct(
        ("hostname", T.StringType()),
        ("last_seen", T.TimestampType()),
        (
            "ip_row",
            _struct(("ts", T.TimestampType()), ("doc_id", T.LongType()), ("index_name", T.StringType()), ("host_ip", T.StringType())),
        ),
        ("samples", T.LongType()),
    ),
    _last_seen_merge,
    _last_seen_finish,
)


# Running rollups ---------------------------------------------------------------------


DEFAULT_FOLD_EVERY = 50


def _writer(spark: SparkSession, rollup: Rollup, out_dir: str, rows_of, fold_every: int | None):
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(rollup.partial(rows_of(batch)), out_dir, batch_id)
        if fold_every and (batch_id + 1) % fold_every == 0:
            fold_batches(spark, out_dir, rollup.schema, rollup.merge, batch_id)

    return handle


def start_feed_rollup(
    spark: SparkSession,
    rollup: Rollup,
    feed_path: str,
    out_dir: str,
    checkpoint: str,
    max_files: int | None = None,
    available_now: bool = True,
    fold_every: int | None = DEFAULT_FOLD_EVERY,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Keep a rollup of the usable feed lines current in ``out_dir``.

    Every ``fold_every`` batches the partials so far are folded together.
    """
    handle = _writer(spark, rollup, out_dir, lambda b: ingest.feed_rows(ingest.parse_feed(b)), fold_every)
    stream = stream_syslog_feed(spark, feed_path, max_files)
    return run_batches(stream, handle, checkpoint, available_now, interval=interval)


def start_metrics_rollup(
    spark: SparkSession,
    rollup: Rollup,
    docs_path: str,
    out_dir: str,
    checkpoint: str,
    max_files: int | None = None,
    available_now: bool = True,
    fold_every: int | None = DEFAULT_FOLD_EVERY,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Keep a rollup of the arriving metric samples current in ``out_dir``."""
    handle = _writer(spark, rollup, out_dir, ingest.metric_rows, fold_every)
    stream = stream_metric_docs(spark, docs_path, max_files=max_files)
    return run_batches(stream, handle, checkpoint, available_now, interval=interval)


def read_rollup(spark: SparkSession, rollup: Rollup, out_dir: str) -> DataFrame:
    """The rollup's current table: all partials written so far, folded."""
    return rollup.fold(read_batches(spark, out_dir, rollup.schema))


def rollup_paths(base: str) -> tuple[str, str]:
    """Output and checkpoint folders of one rollup run under ``base``."""
    return os.path.join(base, "table"), os.path.join(base, "checkpoint")
