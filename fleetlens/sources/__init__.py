"""Readers for the stored document tables and the raw syslog feed."""

from fleetlens.sources.tables import (
    read_flat,
    read_flat_metrics,
    read_flat_syslog,
    read_metric_docs,
    read_metric_json,
    read_syslog_docs,
    read_syslog_feed,
    read_syslog_json,
    stream_metric_docs,
    stream_metric_json,
    stream_syslog_docs,
    stream_syslog_feed,
    stream_syslog_json,
    table_path,
)

__all__ = [
    "read_flat",
    "read_flat_metrics",
    "read_flat_syslog",
    "read_metric_docs",
    "read_metric_json",
    "read_syslog_docs",
    "read_syslog_feed",
    "read_syslog_json",
    "stream_metric_docs",
    "stream_metric_json",
    "stream_syslog_docs",
    "stream_syslog_feed",
    "stream_syslog_json",
    "table_path",
]
