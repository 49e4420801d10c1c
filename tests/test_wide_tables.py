"""Wide tables can be written, and hold what their long forms hold."""

from __future__ import annotations

import os

from fleetlens.operators import trends
from fleetlens.operators.aggregates import column_names
from fleetlens.plans import health, syslog_page


def test_names_are_unique_whatever_the_case():
    assert column_names(["Alert", "alert", "alert_2", "ALERT"], ["x"]) == ["Alert", "alert_2", "alert_2_2", "ALERT_3"]


def test_wide_tables_are_written_with_default_settings(spark, data_dir, workdir):
    folder = os.path.join(data_dir, "sf0.01")
    for name, wide, long, value in (
        ("cpu", health.cpu_trend_wide_all_hosts, health.cpu_trend, "cpu_pct"),
        ("names", syslog_page.syslog_severity_pivot_all_names, syslog_page.syslog_severity_by_minute, "events"),
    ):
        wide(spark, folder).write.parquet(f"{workdir}/{name}")
        rows = spark.read.parquet(f"{workdir}/{name}").drop("time_bucket").collect()
        got = sorted(v for row in rows for v in row if v)
        want = sorted(r[0] for r in long(spark, folder).select(value).collect() if r[0])
        assert got == want and got


def test_only_long_rows_are_moved_to_make_a_wide_series(spark):
    # Made-up samples of two hosts, whose names differ only in letter case and hold a dot and a backtick.
    rows = [("2026-03-05 10:00:00", "a.`b", 1.0), ("2026-03-05 10:00:00", "A.`b", 2.0), ("2026-03-05 10:01:00", "a.`b", 3.0)]
    series = spark.createDataFrame(rows, "time_bucket string, hostname string, cpu_pct double")
    wide = trends.wide_series(series, "cpu_pct")
    assert sorted(map(tuple, wide.collect())) == [("2026-03-05 10:00:00", 2.0, 1.0), ("2026-03-05 10:01:00", None, 3.0)]
    assert [f.metadata.get("value") for f in wide.schema] == [None, "A.`b", "a.`b"]
    plan = wide._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1]
    assert plan.index("Exchange") > plan.rindex("pivotfirst")
