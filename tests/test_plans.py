"""Plan shape: pruning, pushdown, no Python in the plans, no single-task sorts."""

from __future__ import annotations

import os

from fleetlens.plans import health, ingest, jobs, security, syslog_page
from fleetlens.plans.common import REPORT_NOW
from fleetlens.operators.filters import time_window
from fleetlens.operators.ingest import SYSLOG_COLUMNS
from fleetlens.plans.common import syslog_window
from fleetlens.sources.tables import FlatTables, read_flat_syslog, table_path
from tests.compare import same_rows


def plan(df) -> str:
    return df._jdf.queryExecution().explainString(df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))


def test_reports_run_without_python_udfs(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    for report in (security.top_failed_hosts, health.host_health, syslog_page.syslog_severity_pivot):
        text = plan(report(spark, folder))
        assert "Python" not in text and "ArrowEval" not in text


def test_scan_reads_only_needed_columns(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    text = plan(security.failures_by_host(spark, folder))
    read = [line for line in text.splitlines() if line.startswith("ReadSchema:")]
    assert len(read) == 1
    assert "severity" not in read[0] and "ingested_at" not in read[0] and "ip:" not in read[0]


def test_flat_table_prunes_days_and_matches_documents(spark, data_dir, workdir):
    folder = os.path.join(data_dir, "sf0.01")
    paths = ingest.ingest_syslog(spark, table_path(folder, "syslog_docs"), workdir)
    for label in ("1h", "24h"):
        flat = time_window(read_flat_syslog(spark, paths["rows"], REPORT_NOW, label), REPORT_NOW, label)
        text = plan(flat)
        assert "PartitionFilters: [isnotnull(day" in text
        assert "GreaterThanOrEqual(ts," in text and "LessThanOrEqual(ts," in text
        direct = syslog_window(spark, folder, REPORT_NOW, label)
        assert same_rows(flat.collect(), direct.select(*SYSLOG_COLUMNS).collect())


def test_capped_reads_use_bounded_top_n(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    text = plan(syslog_page.syslog_newest_n(spark, folder))
    assert "TakeOrderedAndProject" in text


def test_flat_metrics_table_matches_documents(spark, data_dir, workdir):
    from fleetlens.plans.common import metrics_window
    from fleetlens.operators.health import host_health
    from fleetlens.sources.tables import read_flat_metrics

    folder = os.path.join(data_dir, "odd")
    paths = ingest.ingest_metrics(spark, table_path(folder, "metric_docs"), workdir)
    flat = time_window(read_flat_metrics(spark, paths["rows"], REPORT_NOW, "24h"), REPORT_NOW, "24h")
    assert same_rows(host_health(flat).collect(), host_health(metrics_window(spark, folder)).collect())


def test_windowed_reports_take_flat_tables(spark, data_dir, workdir):
    folder = os.path.join(data_dir, "odd")
    flat = FlatTables(
        syslog=ingest.ingest_syslog(spark, table_path(folder, "syslog_docs"), workdir)["rows"],
        metrics=ingest.ingest_metrics(spark, table_path(folder, "metric_docs"), workdir)["rows"],
    )
    reports = [
        security.failures_by_host,
        security.failures_by_range,
        syslog_page.syslog_counts_by_range,
        syslog_page.syslog_counts_from_flat,
        jobs.ssh_failures_job,
        jobs.device_overview_job,
        health.cpu_trend,
        health.host_stats,
    ]
    for report in reports:
        assert same_rows(report(spark, flat).collect(), report(spark, folder).collect()), report.__name__
    for report in (security.failures_by_host, health.cpu_trend):
        assert "PartitionFilters: [isnotnull(day" in plan(report(spark, flat))


def test_files_of_a_day_do_not_grow_with_the_tasks(spark, data_dir, workdir):
    docs = spark.read.parquet(table_path(os.path.join(data_dir, "sf0.001"), "syslog_docs"))
    docs.repartition(16).write.parquet(os.path.join(workdir, "docs"))
    rows = ingest.ingest_syslog(spark, os.path.join(workdir, "docs"), workdir)["rows"]
    days = [day for day in os.listdir(rows) if day.startswith("day=")]
    files = [name for day in days for name in os.listdir(os.path.join(rows, day)) if name.endswith(".parquet")]
    assert len(files) == len(days) > 1
