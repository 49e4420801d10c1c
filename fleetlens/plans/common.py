"""Shared pieces of the reports: the snapshot instant, flat rows, SQL views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators.filters import time_window
from fleetlens.operators.ingest import flatten_metrics, flatten_syslog, metric_rows, syslog_rows
from fleetlens.sources.tables import (
    FlatTables,
    read_flat_metrics,
    read_flat_syslog,
    read_metric_docs,
    read_syslog_docs,
    table_path,
)

# The instant the stored snapshot is evaluated at: the end of its span.
REPORT_NOW = "2026-03-08T00:00:00Z"
DEFAULT_RANGE = "24h"


def parses(tables: str | FlatTables) -> bool:
    """Whether times are parsed from document text in the plan; see ``filters.time_window``."""
    return not isinstance(tables, FlatTables)


def syslog(spark: SparkSession, tables: str | FlatTables, extra: tuple[str, ...] = ()) -> DataFrame:
    """All flat syslog rows, of flat tables or of the stored ``syslog_docs`` table in ``tables``."""
    if isinstance(tables, FlatTables):
        return read_flat_syslog(spark, tables.syslog)
    return syslog_rows(read_syslog_docs(spark, table_path(tables, "syslog_docs")), extra)


def metrics(spark: SparkSession, tables: str | FlatTables) -> DataFrame:
    """All flat metric rows, of flat tables or of the stored ``metric_docs`` table in ``tables``."""
    if isinstance(tables, FlatTables):
        return read_flat_metrics(spark, tables.metrics)
    return metric_rows(read_metric_docs(spark, table_path(tables, "metric_docs")))


def syslog_unchecked(spark: SparkSession, tables: str | FlatTables, now=None, range_label=None) -> DataFrame:
    """Flat syslog rows with ``ts`` null for invalid times, for callers that
    apply a time range (which drops those rows) and so parse each time once.

    Of flat tables only the days that the range touches are read.
    """
    if isinstance(tables, FlatTables):
        return read_flat_syslog(spark, tables.syslog, now, range_label)
    return flatten_syslog(read_syslog_docs(spark, table_path(tables, "syslog_docs")))


def metrics_unchecked(spark: SparkSession, tables: str | FlatTables, now=None, range_label=None) -> DataFrame:
    """Flat metric rows with ``ts`` null for invalid times; see ``syslog_unchecked``."""
    if isinstance(tables, FlatTables):
        return read_flat_metrics(spark, tables.metrics, now, range_label)
    return flatten_metrics(read_metric_docs(spark, table_path(tables, "metric_docs")))


def syslog_window(spark: SparkSession, tables: str | FlatTables, now=REPORT_NOW, range_label=DEFAULT_RANGE) -> DataFrame:
    """Flat syslog rows of the trailing range; the range test drops invalid times."""
    rows = syslog_unchecked(spark, tables, now, range_label)
    return time_window(rows, now, range_label, parsed=parses(tables))


def metrics_window(spark: SparkSession, tables: str | FlatTables, now=REPORT_NOW, range_label=DEFAULT_RANGE) -> DataFrame:
    """Flat metric rows of the trailing range; the range test drops invalid times."""
    rows = metrics_unchecked(spark, tables, now, range_label)
    return time_window(rows, now, range_label, parsed=parses(tables))


# Reference SQL (DuckDB) ------------------------------------------------------
# The same flattening rules written independently in SQL, over views named
# after the stored tables. Reports compose these into full statements.

_ISO_SHAPE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})$"

_SQL_TS = f"""CASE WHEN regexp_matches(at_timestamp, '{_ISO_SHAPE}')
       THEN timezone('UTC', try_cast(at_timestamp AS TIMESTAMPTZ)) END"""


def _sql_ip(expr: str) -> str:
    return f"""CASE WHEN ltrim({expr}) LIKE '[%' AND json_valid({expr})
       THEN array_to_string(json_extract_string({expr}, '$[*]'), ',') ELSE {expr} END"""


SYSLOG_ROWS_SQL = f"""
SELECT doc_id, index_name, ingested_at, {_SQL_TS} AS ts,
       host.hostname AS hostname, {_sql_ip('host.ip')} AS host_ip,
       log.syslog.severity.code AS severity_code, log.syslog.severity.name AS severity_name,
       message, at_timestamp
FROM syslog_docs WHERE index_name LIKE 'syslog-%'
"""

METRIC_ROWS_SQL = f"""
SELECT doc_id, index_name, ingested_at, {_SQL_TS} AS ts,
       host.hostname AS hostname, {_sql_ip('host.ip')} AS host_ip,
       system.cpu.total.norm.pct AS cpu_pct, system.memory.actual.used.pct AS mem_used_pct,
       system.filesystem.used.pct AS fs_used_pct, system.filesystem.mount_point AS fs_mount,
       at_timestamp
FROM metric_docs WHERE index_name LIKE 'metricbeat-%'
"""

SQL_NOW = "TIMESTAMP '2026-03-08 00:00:00'"


def sql_window(hours: float = 24) -> str:
    """A SQL condition for ``now - range <= ts <= now`` at the snapshot instant."""
    return f"ts BETWEEN {SQL_NOW} - INTERVAL {int(hours * 3600)} SECOND AND {SQL_NOW}"


def with_syslog(body: str) -> str:
    """A statement over ``s``: the valid flat syslog rows."""
    return f"WITH all_rows AS ({SYSLOG_ROWS_SQL}), s AS (SELECT * FROM all_rows WHERE ts IS NOT NULL)\n{body}"


def with_metrics(body: str) -> str:
    """A statement over ``m``: the valid flat metric rows."""
    return f"WITH all_rows AS ({METRIC_ROWS_SQL}), m AS (SELECT * FROM all_rows WHERE ts IS NOT NULL)\n{body}"
