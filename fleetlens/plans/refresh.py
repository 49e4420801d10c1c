"""One refresh of all dashboard pages: both sources are ingested once, then every page is written for every range."""

from __future__ import annotations

import os
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from fleetlens.functions.times import RANGES
from fleetlens.operators.aggregates import widest_range
from fleetlens.operators.devices import DEVICE_KEYWORD
from fleetlens.operators.fetch import fetch_metrics, fetch_syslog
from fleetlens.operators.health import DEFAULT_THRESHOLD, flag_summary
from fleetlens.plans import jobs
from fleetlens.plans.common import REPORT_NOW, metrics_unchecked, syslog_unchecked
from fleetlens.plans.ingest import ingest_metrics, ingest_syslog
from fleetlens.session import scratch_path
from fleetlens.sources.tables import FlatTables, table_path

SUMMARY = (
    "range_label string, events long, errors long, failures long, device_events long, devices long, hosts long, flagged_hosts long"
)
# Pages written at a time; each is a few small Spark jobs that leave cores idle.
AT_ONCE = 4


def ingested(spark: SparkSession, tables: str | FlatTables, out_dir: str) -> FlatTables:
    """The flat tables of both sources: those given, or new ones written by day under ``out_dir`` with their quarantines."""
    if isinstance(tables, FlatTables):
        return tables
    logs = ingest_syslog(spark, table_path(tables, "syslog_docs"), out_dir)
    samples = ingest_metrics(spark, table_path(tables, "metric_docs"), out_dir)
    return FlatTables(logs["rows"], samples["rows"])


def dashboard_refresh_job(
    spark: SparkSession,
    tables: str | FlatTables,
    now=REPORT_NOW,
    ranges: Sequence[str] = tuple(RANGES),
    preset: str | Sequence[int] | None = None,
    hosts: Sequence[str] | None = None,
    keyword: str | None = DEVICE_KEYWORD,
    message: str | None = None,
    threshold: float = DEFAULT_THRESHOLD,
    k: int = 10,
    out_dir: str | None = None,
) -> DataFrame:
    """All pages for all ``ranges``, written to ``<out>/pages/<range>/<page>``; returns the headline figures per range.

    ``preset``, ``hosts`` and ``message`` filter the syslog page, ``preset``,
    ``keyword`` and ``message`` the device page, and ``hosts`` the series of the
    health page. The rows of the widest range are read once and serve all
    ranges. A run on the same input writes the same tables again.
    """
    out = out_dir or scratch_path(spark, "dashboard_refresh")
    flat, widest = ingested(spark, tables, out), widest_range(ranges)
    logs = fetch_syslog(syslog_unchecked(spark, flat, now, widest), now, widest).persist(StorageLevel.MEMORY_AND_DISK)
    samples = fetch_metrics(metrics_unchecked(spark, flat, now, widest), now, widest).persist(StorageLevel.MEMORY_AND_DISK)

    def pages(label: str) -> tuple:
        folder = os.path.join(out, "pages", label)
        failed = jobs.run_ssh_failures(logs, os.path.join(folder, "ssh_failures"), now, label, k=k).first()
        syslog = jobs.run_syslog_overview(logs, os.path.join(folder, "syslog_overview"), now, label, preset, hosts, message).first()
        device = jobs.run_device_overview(logs, os.path.join(folder, "device_overview"), now, label, keyword, preset, message).first()
        board = jobs.run_host_health(samples, os.path.join(folder, "host_health"), now, label, threshold=threshold, hosts=hosts)
        health = flag_summary(board).first()
        return label, syslog.total, syslog.errors, failed.failures, device.events, device.hosts, health.hosts, health.any_flagged

    try:
        with ThreadPoolExecutor(AT_ONCE) as pool:
            figures = list(pool.map(pages, ranges))
    finally:
        logs.unpersist()
        samples.unpersist()
    return spark.createDataFrame(figures, SUMMARY)
