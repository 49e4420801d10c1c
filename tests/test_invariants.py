"""Invariants that must hold on any data: sums, pivots and partitioning."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from fleetlens.operators import health, security, syslog as page, trends
from fleetlens.operators.filters import SEVERITY_NAMES
from fleetlens.plans.common import metrics_window, syslog_window
from tests.compare import same_rows


def test_breakdowns_add_up_to_totals(spark, data_dir):
    for scale in ("sf0.01", "odd"):
        rows = syslog_window(spark, os.path.join(data_dir, scale))
        total = page.counts(rows).first().total
        unnamed = rows.where(F.col("severity_name").isNull()).count()
        by_minute = page.severity_by_minute(rows).agg(F.sum("events")).first()[0]
        mix = page.severity_mix(rows).agg(F.sum("events"), F.sum("share")).first()
        assert by_minute == mix[0] == total - unnamed
        assert abs(mix[1] - 1.0) < 1e-9
        failures = security.failure_count(rows).first().failures
        named = security.failures_by_host(rows).agg(F.sum("failures")).first()[0] or 0
        unnamed_failures = security.failures(rows).where(F.col("hostname").isNull()).count()
        assert named + unnamed_failures == failures


def test_pivot_cells_match_long_series(spark, data_dir):
    rows = syslog_window(spark, os.path.join(data_dir, "sf0.01"))
    pivot = page.severity_pivot(rows)
    long = page.severity_by_minute(rows).where(F.col("severity_name").isin(SEVERITY_NAMES))
    cells = pivot.agg(*[F.sum(n).alias(n) for n in SEVERITY_NAMES]).first().asDict()
    sums = {r.severity_name: r.n for r in long.groupBy("severity_name").agg(F.sum("events").alias("n")).collect()}
    assert {k: v for k, v in cells.items() if v} == sums
    assert pivot.count() == page.severity_by_minute(rows).select("time_bucket").distinct().count()


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    metrics = metrics_window(spark, folder)
    rows = syslog_window(spark, folder)
    for build in (health.host_health, lambda m: trends.resource_trends(m)):
        assert same_rows(build(metrics).collect(), build(metrics.repartition(7)).collect())
    for build in (page.event_details, security.recent_failures, page.host_list):
        assert same_rows(build(rows).collect(), build(rows.repartition(5, "hostname")).collect())


def _cells(wide, key: str, skip_zero: bool):
    out, values = [], {f.name: f.metadata.get("value") for f in wide.schema}
    for row in wide.collect():
        d = row.asDict()
        for name, value in d.items():
            if name == key or value is None or (skip_zero and value == 0):
                continue
            out.append((d[key], values[name], value))
    return out


def test_wide_views_hold_exactly_the_long_series(spark, data_dir):
    from fleetlens.plans import health, syslog_page

    folder = os.path.join(data_dir, "sf0.01")
    wide = health.cpu_trend_wide_all_hosts(spark, folder)
    long = health.cpu_trend(spark, folder).select("time_bucket", "hostname", "cpu_pct").collect()
    assert same_rows(_cells(wide, "time_bucket", skip_zero=False), long)

    wide = syslog_page.syslog_severity_pivot_all_names(spark, folder)
    long = syslog_page.syslog_severity_by_minute(spark, folder).collect()
    assert same_rows(_cells(wide, "time_bucket", skip_zero=True), long)


def test_answers_do_not_depend_on_the_session_zone(spark, data_dir):
    from fleetlens.plans import health, syslog_page
    from tests.compare import duckdb_rows

    folder = os.path.join(data_dir, "sf0.01")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        for report, sql in [
            (health.host_health, health.HOST_HEALTH_SQL),
            (syslog_page.syslog_severity_by_minute, syslog_page.SYSLOG_SEVERITY_BY_MINUTE_SQL),
        ]:
            assert same_rows(report(spark, folder).collect(), duckdb_rows(sql, folder)[1])
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
