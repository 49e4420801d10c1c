"""Fleet coverage estimates over the whole stored span."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import approx
from fleetlens.plans.common import metrics, syslog


def approx_distinct_hosts(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct hosts sending syslog and sending metrics."""
    return approx.distinct_hosts_estimate(syslog(spark, tables), "syslog").unionByName(
        approx.distinct_hosts_estimate(metrics(spark, tables), "metrics")
    )


def approx_hosts_by_hour(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct hosts logging syslog, and exact events, per hour."""
    return approx.hosts_by_hour(syslog(spark, tables))
