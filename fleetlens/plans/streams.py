"""Streaming reports: run a streaming job over the stored tables to completion.

Each report starts its job in a fresh folder under the session's shared
checkpoint folder, processes everything available, and returns the table the
job keeps current.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators.ingest import METRIC_COLUMNS, SYSLOG_COLUMNS
from fleetlens.plans.common import with_metrics
from fleetlens.plans.ingest import FEED_INGEST_SQL, METRICS_INGEST_SQL, SYSLOG_INGEST_SQL, SYSLOG_UPSERT_SQL
from fleetlens.session import scratch_path
from fleetlens.sources.tables import table_path
from fleetlens.streaming import documents
from fleetlens.streaming import feed as feed_jobs
from fleetlens.streaming import rollups


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def feed_stream_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Parse the feed as a stream; the rows written, each usable line once."""
    base = scratch_path(spark, "feed_stream_ingest")
    out, ck = os.path.join(base, "out"), os.path.join(base, "checkpoint")
    _run(feed_jobs.start_feed_ingest(spark, table_path(tables, "syslog_feed"), out, ck))
    return feed_jobs.feed_ingest_rows(spark, out)


def syslog_stream_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Flatten stored syslog documents as a stream; the flat rows written."""
    base = scratch_path(spark, "syslog_stream_ingest")
    out, ck = os.path.join(base, "out"), os.path.join(base, "checkpoint")
    _run(documents.start_syslog_ingest(spark, table_path(tables, "syslog_docs"), out, ck))
    return documents.ingested_syslog(spark, out).select(*SYSLOG_COLUMNS)


def metrics_stream_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Flatten stored metric samples as a stream; the flat rows written."""
    base = scratch_path(spark, "metrics_stream_ingest")
    out, ck = os.path.join(base, "out"), os.path.join(base, "checkpoint")
    _run(documents.start_metrics_ingest(spark, table_path(tables, "metric_docs"), out, ck))
    return documents.ingested_metrics(spark, out).select(*METRIC_COLUMNS)


def feed_stream_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """Merge the feed into the stored syslog table as a stream; the current table."""
    base = scratch_path(spark, "feed_stream_upsert")
    out, ck = os.path.join(base, "out"), os.path.join(base, "checkpoint")
    _run(
        feed_jobs.start_feed_upsert(
            spark, table_path(tables, "syslog_docs"), table_path(tables, "syslog_feed"), out, ck
        )
    )
    return feed_jobs.current_table(spark, out)


def _feed_rollup(spark: SparkSession, tables: str, rollup: rollups.Rollup, purpose: str) -> DataFrame:
    out, ck = rollups.rollup_paths(scratch_path(spark, purpose))
    _run(rollups.start_feed_rollup(spark, rollup, table_path(tables, "syslog_feed"), out, ck))
    return rollups.read_rollup(spark, rollup, out)


def _metrics_rollup(spark: SparkSession, tables: str, rollup: rollups.Rollup, purpose: str) -> DataFrame:
    out, ck = rollups.rollup_paths(scratch_path(spark, purpose))
    _run(rollups.start_metrics_rollup(spark, rollup, table_path(tables, "metric_docs"), out, ck))
    return rollups.read_rollup(spark, rollup, out)


def severity_minute_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Feed lines per event minute and severity name, late lines included."""
    return _feed_rollup(spark, tables, rollups.SEVERITY_BY_MINUTE, "severity_minute_stream")


def device_minute_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Network-device feed lines per event minute and severity name."""
    return _feed_rollup(spark, tables, rollups.device_severity_by_minute(), "device_minute_stream")


def failed_login_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Running failed SSH password attempts per host from the feed."""
    return _feed_rollup(spark, tables, rollups.FAILED_LOGINS, "failed_login_stream")


def cpu_minute_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Mean CPU percent per minute and host as samples arrive."""
    return _metrics_rollup(spark, tables, rollups.minute_mean("cpu_pct"), "cpu_minute_stream")


def memory_minute_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Mean memory percent per minute and host as samples arrive."""
    return _metrics_rollup(spark, tables, rollups.minute_mean("mem_used_pct"), "memory_minute_stream")


def host_last_seen_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Each host's last sample time, newest address and sample count."""
    return _metrics_rollup(spark, tables, rollups.HOST_LAST_SEEN, "host_last_seen_stream")


# Reference SQL (DuckDB): a stream's final table equals the batch answer.

FEED_STREAM_INGEST_SQL = FEED_INGEST_SQL
FEED_STREAM_UPSERT_SQL = SYSLOG_UPSERT_SQL
SYSLOG_STREAM_INGEST_SQL = SYSLOG_INGEST_SQL
METRICS_STREAM_INGEST_SQL = METRICS_INGEST_SQL

SEVERITY_MINUTE_STREAM_SQL = f"""
SELECT date_trunc('minute', ts) AS time_bucket, severity_name, count(*) AS events
FROM ({FEED_INGEST_SQL}) WHERE severity_name IS NOT NULL GROUP BY 1, 2"""

DEVICE_MINUTE_STREAM_SQL = f"""
SELECT date_trunc('minute', ts) AS time_bucket, severity_name, count(*) AS events
FROM ({FEED_INGEST_SQL}) WHERE severity_name IS NOT NULL AND regexp_matches(hostname, 'vyos', 'i') GROUP BY 1, 2"""

FAILED_LOGIN_STREAM_SQL = f"""
SELECT hostname, count(*) AS failures, max(ts) AS last_ts
FROM ({FEED_INGEST_SQL}) WHERE hostname IS NOT NULL AND regexp_matches(message, 'failed password', 'i')
GROUP BY 1"""


def _minute_mean_sql(col: str) -> str:
    return with_metrics(f"""
SELECT date_trunc('minute', ts) AS time_bucket, hostname, avg({col}) * 100.0 AS {col}, count(*) AS samples
FROM m WHERE hostname IS NOT NULL AND {col} IS NOT NULL GROUP BY 1, 2""")


CPU_MINUTE_STREAM_SQL = _minute_mean_sql("cpu_pct")
MEMORY_MINUTE_STREAM_SQL = _minute_mean_sql("mem_used_pct")

HOST_LAST_SEEN_STREAM_SQL = with_metrics("""
SELECT hostname, max(ts) AS last_seen,
       arg_max(host_ip, (ts, doc_id, index_name)) FILTER (WHERE host_ip IS NOT NULL) AS host_ip,
       count(*) AS samples
FROM m WHERE hostname IS NOT NULL GROUP BY 1""")

