"""The refresh of all pages equals the pages and reports made one by one."""

from __future__ import annotations

import os

import pytest

from fleetlens.__main__ import main
from fleetlens.functions.times import RANGES
from fleetlens.plans import devices, health, jobs, refresh, security, syslog_page
from fleetlens.sources.tables import FlatTables
from tests.compare import same_rows


def tables_of(spark, folder: str) -> dict[str, list]:
    """The rows of every table under ``folder``, by its relative path."""
    found = {}
    for path, folders, _ in os.walk(folder):
        if "_SUCCESS" in os.listdir(path):
            found[os.path.relpath(path, folder)] = spark.read.parquet(path).collect()
            folders.clear()
    return found


@pytest.fixture(scope="module")
def refreshed(spark, data_dir, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("refresh"))
    folder = os.path.join(data_dir, "odd")
    return folder, out, refresh.dashboard_refresh_job(spark, folder, out_dir=out).collect()


def test_figures_equal_those_of_the_reports(spark, refreshed):
    folder, _, rows = refreshed
    assert [r.range_label for r in rows] == list(RANGES)
    for r in rows:
        counts = syslog_page.syslog_counts(spark, folder, range_label=r.range_label).first()
        device = devices.device_counts(spark, folder, range_label=r.range_label).first()
        flags = health.health_flag_summary(spark, folder, range_label=r.range_label).first()
        failed = security.ssh_failure_count(spark, folder, range_label=r.range_label).first()
        want = (*counts, *failed, *device, flags.hosts, flags.any_flagged)
        assert tuple(r)[1:] == want


def test_pages_equal_those_of_the_page_jobs(spark, refreshed, workdir):
    folder, out, _ = refreshed
    for label in ("1h", "24h"):
        jobs.ssh_failures_job(spark, folder, range_label=label, out_dir=f"{workdir}/{label}/ssh_failures")
        jobs.syslog_overview_job(spark, folder, range_label=label, preset=None, out_dir=f"{workdir}/{label}/syslog_overview")
        jobs.device_overview_job(spark, folder, range_label=label, preset=None, out_dir=f"{workdir}/{label}/device_overview")
        jobs.host_health_job(spark, folder, range_label=label, out_dir=f"{workdir}/{label}/host_health")
        want, got = tables_of(spark, f"{workdir}/{label}"), tables_of(spark, f"{out}/pages/{label}")
        assert len(want) == 14 and want.keys() == got.keys()
        assert all(same_rows(want[name], got[name]) for name in want)


def test_a_second_run_from_the_flat_tables_leaves_the_same_tables(spark, refreshed):
    _, out, rows = refreshed
    before = tables_of(spark, f"{out}/pages")
    flat = FlatTables(f"{out}/syslog/status=ok", f"{out}/metrics/status=ok")
    again = refresh.dashboard_refresh_job(spark, flat, out_dir=out).collect()
    after = tables_of(spark, f"{out}/pages")
    assert again == rows and before.keys() == after.keys()
    assert all(same_rows(before[name], after[name]) for name in before)


def test_command_line_filters(spark, data_dir, workdir):
    folder = os.path.join(data_dir, "sf0.001")
    options = ["--ranges", "24h", "--severity", "warning", "--host", "web-01", "--message", "disk|time"]
    main(["refresh.dashboard_refresh_job", "--tables", folder, "--out", workdir, *options])
    assert os.listdir(f"{workdir}/pages") == ["24h"]
    details = spark.read.parquet(f"{workdir}/pages/24h/syslog_overview/event_details")
    assert details.where("hostname != 'web-01' OR NOT rlike(lower(message), 'disk|time')").count() == 0
