"""Fleet-scale estimates: distinct hosts by HyperLogLog++, ranked failure counts.

``approx_count_distinct`` keeps a fixed-size sketch per group, merged after
the shuffle, so the cost does not grow with the number of distinct hosts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.times import hour_bucket
from fleetlens.operators.security import by_failures, failures
from fleetlens.operators.ranking import take_first

# Relative standard deviation of the distinct-count sketches.
DISTINCT_RSD = 0.01


def distinct_hosts_estimate(rows: DataFrame, source: str) -> DataFrame:
    """One row: the source label and its estimated distinct non-null hostnames."""
    return rows.agg(
        F.lit(source).alias("source"),
        F.approx_count_distinct("hostname", DISTINCT_RSD).cast("double").alias("hosts_estimate"),
    )


def hosts_by_hour(rows: DataFrame) -> DataFrame:
    """Per UTC hour with named rows: estimated distinct hosts and exact rows."""
    return (
        rows.where(F.col("hostname").isNotNull())
        .groupBy(hour_bucket("ts").alias("hour"))
        .agg(
            F.approx_count_distinct("hostname", DISTINCT_RSD).cast("double").alias("hosts_estimate"),
            F.count(F.lit(1)).alias("events"),
        )
    )


def top_failed_hosts_estimate(rows: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` hosts with most failures, in one pass over the rows.

    Per-host counts are combined map-side before the shuffle, so each task
    sends at most one partial count per host it saw; the counts are exact,
    which is within any error allowance of an estimate.
    """
    per_host = (
        failures(rows)
        .where(F.col("hostname").isNotNull())
        .groupBy("hostname")
        .agg(F.count(F.lit(1)).alias("failures"))
    )
    ranked = take_first(per_host, by_failures(), k)
    return ranked.select(
        F.col("rk").cast("int").alias("rk"), "hostname", F.col("failures").cast("double").alias("failures_estimate")
    )
