"""The command-line runner writes a report's rows."""

from __future__ import annotations

import os

from fleetlens.__main__ import main
from fleetlens.plans import security


def test_cli_writes_report(spark, data_dir, workdir):
    folder = os.path.join(data_dir, "sf0.001")
    out = os.path.join(workdir, "top")
    main(["security.top_failed_hosts", "--tables", folder, "--out", out, "--range", "24h"])
    written = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    direct = sorted(tuple(r) for r in security.top_failed_hosts(spark, folder).collect())
    assert written == direct and written


def test_cli_rejects_options_a_report_does_not_take(spark, data_dir, workdir):
    import pytest

    with pytest.raises(SystemExit):
        main(["approx.approx_hosts_by_hour", "--tables", data_dir, "--out", workdir, "--now", "2026-03-08T00:00:00Z"])


def test_cli_runs_a_page_job_into_the_chosen_folder(spark, data_dir, workdir):
    folder = os.path.join(data_dir, "sf0.001")
    main(["jobs.ssh_failures_job", "--tables", folder, "--out", workdir])
    summary = spark.read.parquet(os.path.join(workdir, "summary")).first()
    recent = spark.read.parquet(os.path.join(workdir, "recent_failures"))
    assert recent.count() == summary.failures
    assert spark.read.parquet(os.path.join(workdir, "top_failed_hosts")).count() <= 10
