"""Page jobs: each runs one dashboard page as a batch job and writes its outputs.

A job takes the flat rows, the evaluation instant, the trailing range, the
page's filters and an optional row limit, writes every table the page shows
under ``out_dir`` and returns the page's one-row summary. ``limit`` caps the
rows to the newest ``limit`` after the time and severity filters and before
the host, keyword and message filters, as the dashboard fetches them;
``None`` uses every row of the range. ``parsed`` is as in
``filters.time_window``. The rows that the outputs need are persisted for the
duration of the job (memory, spilling to disk), so the source is scanned and
parsed once for all outputs; the summary is written too and returned as read
back from storage.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import devices, health, security, syslog as page, trends
from fleetlens.operators.fetch import fetch_metrics, fetch_syslog
from fleetlens.operators.filters import host_in, message_search
from fleetlens.plans.common import REPORT_NOW, metrics_unchecked, parses, sql_window, syslog_unchecked, with_syslog
from fleetlens.plans.outputs import write_table
from fleetlens.session import scratch_path


def _with_fetched(fetched: DataFrame, out_dir: str, write: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Persist ``fetched``, let ``write`` write the outputs and return the summary
    it builds, write that summary to ``<out>/summary`` and return it read back."""
    fetched = fetched.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_table(write(fetched), os.path.join(out_dir, "summary"))
    finally:
        fetched.unpersist()
    return fetched.sparkSession.read.parquet(os.path.join(out_dir, "summary"))


def run_ssh_failures(
    rows: DataFrame,
    out_dir: str,
    now=REPORT_NOW,
    range_label="24h",
    limit: int | None = None,
    k: int = 10,
    parsed: bool = False,
) -> DataFrame:
    """Security page: write the recent-failure list and the top-k hosts.

    Writes ``recent_failures`` (newest first) and ``top_failed_hosts``; an
    empty window writes empty tables with their full schema.
    """

    def write(window: DataFrame) -> DataFrame:
        write_table(security.recent_failures(window), os.path.join(out_dir, "recent_failures"))
        write_table(security.top_failed_hosts(window, k), os.path.join(out_dir, "top_failed_hosts"))
        return security.security_summary(window)

    fetched = fetch_syslog(rows, now, range_label, None, limit, parsed)
    return _with_fetched(security.failures(fetched), out_dir, write)


def run_syslog_overview(
    rows: DataFrame,
    out_dir: str,
    now=REPORT_NOW,
    range_label="15m",
    preset: str | Sequence[int] | None = None,
    hosts: Sequence[str] | None = None,
    message: str | None = None,
    limit: int | None = None,
    parsed: bool = False,
) -> DataFrame:
    """Syslog page: write host choices, minute series, severity mix and details.

    Host choices are listed before the host and message filters, so the
    picker keeps offering hosts the current filters hide. An empty host
    choice means all hosts.
    """

    def write(fetched: DataFrame) -> DataFrame:
        write_table(page.host_list(fetched), os.path.join(out_dir, "host_choices"))
        chosen = message_search(host_in(fetched, hosts, empty_means_all=True), message)
        write_table(page.severity_by_minute(chosen), os.path.join(out_dir, "severity_by_minute"))
        write_table(page.severity_mix(chosen), os.path.join(out_dir, "severity_mix"))
        write_table(page.event_details(chosen), os.path.join(out_dir, "event_details"))
        return page.overview_summary(chosen)

    return _with_fetched(fetch_syslog(rows, now, range_label, preset, limit, parsed), out_dir, write)


def run_device_overview(
    rows: DataFrame,
    out_dir: str,
    now=REPORT_NOW,
    range_label="15m",
    keyword: str | None = devices.DEVICE_KEYWORD,
    preset: str | Sequence[int] | None = None,
    message: str | None = None,
    limit: int | None = None,
    parsed: bool = False,
) -> DataFrame:
    """Device page: write minute series, severity mix and details of devices."""

    def write(chosen: DataFrame) -> DataFrame:
        write_table(page.severity_by_minute(chosen), os.path.join(out_dir, "severity_by_minute"))
        write_table(page.severity_mix(chosen), os.path.join(out_dir, "severity_mix"))
        write_table(page.event_details(chosen), os.path.join(out_dir, "event_details"))
        return devices.device_summary(chosen)

    fetched = fetch_syslog(rows, now, range_label, preset, limit, parsed)
    return _with_fetched(message_search(devices.device_rows(fetched, keyword), message), out_dir, write)


def run_host_health(
    metric_rows: DataFrame,
    out_dir: str,
    now=REPORT_NOW,
    range_label="15m",
    limit: int | None = None,
    threshold: float = health.DEFAULT_THRESHOLD,
    hosts: Sequence[str] | None = None,
    parsed: bool = False,
) -> DataFrame:
    """Health page: write the board and the CPU and memory minute series.

    The series cover the chosen hosts (``None`` for all, empty for none) and
    are written partitioned by day; the board is the job's summary table.
    """

    def write(window: DataFrame) -> DataFrame:
        series = trends.resource_trends(window, hosts)
        write_table(series, os.path.join(out_dir, "resource_trends"), by_day="time_bucket")
        return health.host_health(window, threshold)

    return _with_fetched(fetch_metrics(metric_rows, now, range_label, limit, parsed), out_dir, write)


# Runs over a folder of stored tables, writing to ``out_dir`` or, when none is
# given, to a fresh folder under the session's shared checkpoint folder.


def ssh_failures_job(
    spark: SparkSession, tables: str, now=REPORT_NOW, range_label="24h", limit=None, k=10, out_dir=None
) -> DataFrame:
    """The security page as a batch job; returns its summary row."""
    rows, out = syslog_unchecked(spark, tables, now, range_label), out_dir or scratch_path(spark, "ssh_failures")
    return run_ssh_failures(rows, out, now, range_label, limit, k, parsed=parses(tables))


def syslog_overview_job(
    spark: SparkSession,
    tables: str,
    now=REPORT_NOW,
    range_label="6h",
    preset="notice",
    hosts=None,
    message=None,
    limit=None,
    out_dir=None,
) -> DataFrame:
    """The syslog page as a batch job; returns its summary row."""
    rows, out = syslog_unchecked(spark, tables, now, range_label), out_dir or scratch_path(spark, "syslog_overview")
    return run_syslog_overview(rows, out, now, range_label, preset, hosts, message, limit, parsed=parses(tables))


def device_overview_job(
    spark: SparkSession,
    tables: str,
    now=REPORT_NOW,
    range_label="6h",
    keyword=devices.DEVICE_KEYWORD,
    preset="warning",
    message=None,
    limit=None,
    out_dir=None,
) -> DataFrame:
    """The network-device page as a batch job; returns its summary row."""
    out = out_dir or scratch_path(spark, "device_overview")
    return run_device_overview(syslog_unchecked(spark, tables, now, range_label), out, now, range_label, keyword, preset, message, limit, parsed=parses(tables))


def host_health_job(
    spark: SparkSession, tables: str, now=REPORT_NOW, range_label="24h", limit=None, threshold=75.0, hosts=None, out_dir=None
) -> DataFrame:
    """The health page as a batch job; returns the board it wrote.

    The minute series cover ``hosts``: all when None, none when empty.
    """
    out = out_dir or scratch_path(spark, "host_health")
    return run_host_health(metrics_unchecked(spark, tables, now, range_label), out, now, range_label, limit, threshold, hosts, parsed=parses(tables))


# Reference SQL (DuckDB) over the stored tables, for the summaries above.

SSH_FAILURES_JOB_SQL = with_syslog(f"""
, f AS (SELECT hostname, count(*) AS n FROM s
        WHERE {sql_window()} AND regexp_matches(message, 'failed password', 'i') GROUP BY hostname)
SELECT coalesce(sum(n), 0) AS failures, count(hostname) AS failing_hosts,
       (SELECT hostname FROM f WHERE hostname IS NOT NULL ORDER BY n DESC, hostname LIMIT 1) AS top_hostname,
       (SELECT n FROM f WHERE hostname IS NOT NULL ORDER BY n DESC, hostname LIMIT 1) AS top_failures
FROM f""")

SYSLOG_OVERVIEW_JOB_SQL = with_syslog(f"""
SELECT count(*) AS total, count_if(coalesce(severity_code <= 3, false)) AS errors,
       count(DISTINCT severity_name) AS severity_names,
       count(DISTINCT CASE WHEN severity_name IS NOT NULL THEN date_trunc('minute', ts) END) AS minutes
FROM s WHERE {sql_window(6)} AND severity_code IN (0, 1, 2, 3, 4, 5)""")

DEVICE_OVERVIEW_JOB_SQL = with_syslog(f"""
SELECT count(*) AS events, count(DISTINCT hostname) AS hosts,
       count_if(coalesce(severity_code <= 3, false)) AS errors
FROM s WHERE {sql_window(6)} AND severity_code IN (0, 1, 2, 3, 4) AND regexp_matches(hostname, 'vyos', 'i')""")
