"""Syslog page reports: counts, minute series, severity mix, lists, searches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import syslog as page
from fleetlens.operators.filters import (
    SEVERITY_NAMES,
    host_in,
    message_search,
    severity_in,
)
from fleetlens.operators.ranking import newest
from fleetlens.plans.ingest import ingest_syslog
from fleetlens.session import scratch_path
from fleetlens.sources.tables import FlatTables, table_path
from fleetlens.plans.common import (
    DEFAULT_RANGE,
    REPORT_NOW,
    SQL_NOW,
    parses,
    sql_window,
    syslog,
    syslog_unchecked,
    syslog_window,
    with_syslog,
)

SYSLOG_CAP = 2000
SEARCH_PATTERN = r"eth[0-3]\b.*link (down|up)"
UNICODE_WORD = "lỗi"
CHOSEN_HOSTS = ["web-01", "web-02", "edge-vyos-01"]
OVERVIEW_PATTERN = "timed out|link down"


def syslog_counts(spark: SparkSession, tables: str, now=REPORT_NOW, range_label=DEFAULT_RANGE) -> DataFrame:
    """Total and error events in the range: the page's two headline figures."""
    return page.counts(syslog_window(spark, tables, now, range_label))


def syslog_counts_from_flat(
    spark: SparkSession, tables: str | FlatTables, now=REPORT_NOW, range_label=DEFAULT_RANGE
) -> DataFrame:
    """The headline counts from the flat table that ingestion writes.

    Given a folder of stored documents, runs the syslog ingestion job first;
    given flat tables, reads them as they are. Only the days that the range
    touches are read, with the exact range test pushed to Parquet.
    """
    if not isinstance(tables, FlatTables):
        out = ingest_syslog(spark, table_path(tables, "syslog_docs"), scratch_path(spark, "syslog_flat"))
        tables = FlatTables(syslog=out["rows"])
    return syslog_counts(spark, tables, now, range_label)


def syslog_counts_by_range(spark: SparkSession, tables: str, now=REPORT_NOW) -> DataFrame:
    """Total and error events for each of the four trailing ranges."""
    return page.counts_by_range(syslog_unchecked(spark, tables, now, "24h"), now, parsed=parses(tables))


def syslog_newest_n(
    spark: SparkSession, tables: str, now=REPORT_NOW, range_label=DEFAULT_RANGE, n: int = SYSLOG_CAP
) -> DataFrame:
    """The newest ``n`` rows of the range: the dashboard's row cap."""
    rows = newest(syslog_window(spark, tables, now, range_label), n)
    return rows.select(
        F.col("rk").cast("int").alias("rk"),
        "doc_id",
        "ts",
        "hostname",
        "host_ip",
        "severity_code",
        "severity_name",
        "message",
    )


def syslog_counts_capped(
    spark: SparkSession, tables: str, now=REPORT_NOW, range_label=DEFAULT_RANGE, cap: int = SYSLOG_CAP
) -> DataFrame:
    """Total, error and host counts over only the newest ``cap`` rows."""
    return page.counts_with_hosts(newest(syslog_window(spark, tables, now, range_label), cap))


def syslog_window_scan(
    spark: SparkSession, tables: str, now=REPORT_NOW, range_label=DEFAULT_RANGE, preset="critical"
) -> DataFrame:
    """The rows a page search returns: a trailing range and a severity preset."""
    rows = severity_in(syslog_window(spark, tables, now, range_label), preset)
    return rows.select("doc_id", "ts", "hostname", "host_ip", "severity_code", "severity_name", "message")


def syslog_severity_by_minute(spark: SparkSession, tables: str, now=REPORT_NOW, range_label=DEFAULT_RANGE) -> DataFrame:
    """Events per minute and severity name: the time chart in long form."""
    return page.severity_by_minute(syslog_window(spark, tables, now, range_label))


def syslog_severity_pivot(spark: SparkSession, tables: str, now=REPORT_NOW, range_label=DEFAULT_RANGE) -> DataFrame:
    """Events per minute with one column per standard severity name."""
    return page.severity_pivot(syslog_window(spark, tables, now, range_label), SEVERITY_NAMES)


def syslog_severity_pivot_all_names(
    spark: SparkSession, tables: str, now=REPORT_NOW, range_label=DEFAULT_RANGE
) -> DataFrame:
    """Events per minute with one column per severity name present, as charted."""
    return page.severity_pivot_all_names(syslog_window(spark, tables, now, range_label))


def syslog_severity_mix(spark: SparkSession, tables: str, now=REPORT_NOW, range_label=DEFAULT_RANGE) -> DataFrame:
    """Events and share per severity name: the severity pie."""
    return page.severity_mix(syslog_window(spark, tables, now, range_label))


def syslog_event_details(
    spark: SparkSession, tables: str, now=REPORT_NOW, range_label=DEFAULT_RANGE, preset="warning"
) -> DataFrame:
    """Events of the preset's severities, newest first and numbered."""
    return page.event_details(severity_in(syslog_window(spark, tables, now, range_label), preset))


def log_patterns(spark: SparkSession, tables: str, now=REPORT_NOW, range_label=DEFAULT_RANGE) -> DataFrame:
    """Kinds of messages over the whole stored span, marking those that are new in the range."""
    return page.patterns(syslog(spark, tables), now, range_label)


def syslog_host_list(spark: SparkSession, tables: str, now=REPORT_NOW, range_label=DEFAULT_RANGE) -> DataFrame:
    """Sorted distinct hosts of the range: the choices of the host filter."""
    return page.host_list(syslog_window(spark, tables, now, range_label))


def syslog_message_search(
    spark: SparkSession, tables: str, now=REPORT_NOW, range_label=DEFAULT_RANGE, pattern: str = SEARCH_PATTERN
) -> DataFrame:
    """Events whose message matches a regular expression, ignoring case."""
    return page.search_hits(message_search(syslog_window(spark, tables, now, range_label), pattern))


def syslog_unicode_search(spark: SparkSession, tables: str, word: str = UNICODE_WORD) -> DataFrame:
    """Per host, events whose message contains a word in any letter case."""
    return page.matches_by_host(syslog(spark, tables), word)


def syslog_filtered_overview(
    spark: SparkSession,
    tables: str,
    now=REPORT_NOW,
    range_label=DEFAULT_RANGE,
    preset="warning",
    hosts=tuple(CHOSEN_HOSTS),
    pattern: str | None = OVERVIEW_PATTERN,
) -> DataFrame:
    """Page figures with all three filters: preset, chosen hosts, message search."""
    rows = severity_in(syslog_window(spark, tables, now, range_label), preset)
    rows = message_search(host_in(rows, hosts, empty_means_all=True), pattern)
    return page.counts_with_hosts(rows)


def errors_by_host(spark: SparkSession, tables: str, now=REPORT_NOW, range_label=DEFAULT_RANGE) -> DataFrame:
    """Per host: events, error events and error share."""
    return page.errors_by_host(syslog_window(spark, tables, now, range_label))


def severity_mix_by_host(spark: SparkSession, tables: str, now=REPORT_NOW, range_label=DEFAULT_RANGE) -> DataFrame:
    """Events per host and severity name, with the share within the host."""
    return page.severity_mix_by_host(syslog_window(spark, tables, now, range_label))


# Reference SQL (DuckDB) over the stored tables, for the reports above.

_W = sql_window()
_ERR = "coalesce(severity_code <= 3, false)"

SYSLOG_COUNTS_SQL = with_syslog(f"SELECT count(*) AS total, count_if({_ERR}) AS errors FROM s WHERE {_W}")

SYSLOG_COUNTS_FROM_FLAT_SQL = SYSLOG_COUNTS_SQL

SYSLOG_COUNTS_BY_RANGE_SQL = with_syslog(f"""
SELECT r.label AS range_label, count(s.ts) AS total, count_if(coalesce(s.severity_code <= 3, false)) AS errors
FROM (VALUES ('15m', 900), ('1h', 3600), ('6h', 21600), ('24h', 86400)) r(label, secs)
LEFT JOIN s ON s.ts BETWEEN TIMESTAMP '2026-03-08 00:00:00' - to_seconds(r.secs) AND TIMESTAMP '2026-03-08 00:00:00'
GROUP BY r.label""")

_CAPPED = f"""SELECT * FROM s WHERE {_W} ORDER BY ts DESC, doc_id DESC, index_name DESC LIMIT {SYSLOG_CAP}"""

SYSLOG_NEWEST_N_SQL = with_syslog(f"""
SELECT CAST(row_number() OVER (ORDER BY ts DESC, doc_id DESC, index_name DESC) AS INTEGER) AS rk,
       doc_id, ts, hostname, host_ip, severity_code, severity_name, message
FROM ({_CAPPED})""")

SYSLOG_COUNTS_CAPPED_SQL = with_syslog(f"""
SELECT count(*) AS total, count_if({_ERR}) AS errors, count(DISTINCT hostname) AS hosts FROM ({_CAPPED})""")

SYSLOG_WINDOW_SCAN_SQL = with_syslog(f"""
SELECT doc_id, ts, hostname, host_ip, severity_code, severity_name, message
FROM s WHERE {_W} AND severity_code IN (0, 1, 2, 3)""")

SYSLOG_SEVERITY_BY_MINUTE_SQL = with_syslog(f"""
SELECT date_trunc('minute', ts) AS time_bucket, severity_name, count(*) AS events
FROM s WHERE {_W} AND severity_name IS NOT NULL GROUP BY 1, 2""")

SYSLOG_SEVERITY_PIVOT_SQL = with_syslog(
    "SELECT date_trunc('minute', ts) AS time_bucket, "
    + ", ".join(f"count_if(severity_name = '{n}') AS \"{n}\"" for n in SEVERITY_NAMES)
    + f" FROM s WHERE {_W} AND severity_name IS NOT NULL GROUP BY 1"
)

SYSLOG_SEVERITY_MIX_SQL = with_syslog(f"""
SELECT severity_name, events, events / sum(events) OVER () AS share
FROM (SELECT severity_name, count(*) AS events FROM s
      WHERE {_W} AND severity_name IS NOT NULL GROUP BY 1)""")

SYSLOG_EVENT_DETAILS_SQL = with_syslog(f"""
SELECT row_number() OVER (ORDER BY ts DESC, doc_id DESC, index_name DESC) AS rk,
       ts, hostname, severity_name, message, doc_id
FROM s WHERE {_W} AND severity_code IN (0, 1, 2, 3, 4)""")

SYSLOG_HOST_LIST_SQL = with_syslog(f"""
SELECT CAST(row_number() OVER (ORDER BY hostname) AS INTEGER) AS pos, hostname, events
FROM (SELECT hostname, count(*) AS events FROM s WHERE {_W} AND hostname IS NOT NULL GROUP BY 1)""")

SYSLOG_MESSAGE_SEARCH_SQL = with_syslog(f"""
SELECT doc_id, ts, hostname, severity_name, message
FROM s WHERE {_W} AND regexp_matches(message, '{SEARCH_PATTERN}', 'i')""")

SYSLOG_UNICODE_SEARCH_SQL = with_syslog(f"""
SELECT hostname, count(*) AS matches FROM s
WHERE hostname IS NOT NULL AND regexp_matches(message, '{UNICODE_WORD}', 'i') GROUP BY 1""")

SYSLOG_FILTERED_OVERVIEW_SQL = with_syslog(f"""
SELECT count(*) AS total, count_if({_ERR}) AS errors, count(DISTINCT hostname) AS hosts
FROM s WHERE {_W} AND severity_code IN (0, 1, 2, 3, 4)
  AND hostname IN ({", ".join(f"'{h}'" for h in CHOSEN_HOSTS)})
  AND regexp_matches(message, '{OVERVIEW_PATTERN}', 'i')""")

ERRORS_BY_HOST_SQL = with_syslog(f"""
SELECT hostname, count(*) AS events, count_if({_ERR}) AS errors, count_if({_ERR}) / count(*) AS error_share
FROM s WHERE {_W} AND hostname IS NOT NULL GROUP BY 1""")

SEVERITY_MIX_BY_HOST_SQL = with_syslog(f"""
SELECT hostname, severity_name, events, events / sum(events) OVER (PARTITION BY hostname) AS share
FROM (SELECT hostname, severity_name, count(*) AS events FROM s
      WHERE {_W} AND hostname IS NOT NULL AND severity_name IS NOT NULL GROUP BY 1, 2)""")

LOG_PATTERNS_SQL = with_syslog(f"""
, w AS (SELECT *, list_filter(regexp_split_to_array(message, '[ \\t\\r\\n]+'), lambda w: w <> '') AS words
        FROM s WHERE message IS NOT NULL AND ts <= {SQL_NOW})
SELECT coalesce(array_to_string(list_transform(words, lambda w: CASE WHEN regexp_matches(w, '[0-9]') THEN '#' ELSE w END), ' '), '') AS pattern,
       count(*) AS events, count_if(coalesce(severity_code <= 3, false)) AS errors, count(DISTINCT hostname) AS hosts,
       min(ts) AS first_ts, max(ts) AS last_ts, min(ts) >= {SQL_NOW} - INTERVAL 1 DAY AS is_new
FROM w GROUP BY 1""")
