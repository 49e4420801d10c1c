"""Fleet estimates stay within their error allowance of the exact answers."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from fleetlens.plans import approx
from fleetlens.plans.common import metrics, syslog
from fleetlens.functions.times import hour_bucket


def test_distinct_hosts_within_five_percent(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    got = {r.source: r.hosts_estimate for r in approx.approx_distinct_hosts(spark, folder).collect()}
    exact = {
        "syslog": syslog(spark, folder).select(F.count_distinct("hostname")).first()[0],
        "metrics": metrics(spark, folder).select(F.count_distinct("hostname")).first()[0],
    }
    for source, n in exact.items():
        assert abs(got[source] - n) <= 0.05 * n


def test_hosts_by_hour_within_five_percent_and_events_exact(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    got = {r.hour: r for r in approx.approx_hosts_by_hour(spark, folder).collect()}
    exact = (
        syslog(spark, folder)
        .where(F.col("hostname").isNotNull())
        .groupBy(hour_bucket("ts").alias("hour"))
        .agg(F.count_distinct("hostname").alias("n"), F.count(F.lit(1)).alias("events"))
        .collect()
    )
    assert len(got) == len(exact)
    for r in exact:
        assert got[r.hour].events == r.events
        assert abs(got[r.hour].hosts_estimate - r.n) <= 0.05 * r.n
