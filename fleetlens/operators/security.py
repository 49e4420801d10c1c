"""SSH login analyses of the security page.

A failure is a syslog row whose message contains 'failed password' in any
letter case; counts are per reporting host and include copies of a document.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.text import accepted_login, failed_password
from fleetlens.functions.times import RANGES, minute_bucket, window_start
from fleetlens.operators.aggregates import widest_range
from fleetlens.operators.filters import time_window
from fleetlens.operators.ranking import newest_first, number_rows, take_first


def by_failures() -> list:
    """Most failures first; ties by hostname ascending (code-point order)."""
    return [F.col("failures").desc(), F.col("hostname").asc()]


def failures(rows: DataFrame) -> DataFrame:
    """Rows recording a failed SSH password attempt."""
    return rows.where(failed_password("message"))


def failure_count(rows: DataFrame) -> DataFrame:
    """One row: the number of failure rows, null hostnames included."""
    return failures(rows).agg(F.count(F.lit(1)).alias("failures"))


def failures_by_host(rows: DataFrame) -> DataFrame:
    """Failure rows per non-null hostname, compared as exact text."""
    return (
        failures(rows)
        .where(F.col("hostname").isNotNull())
        .groupBy("hostname")
        .agg(F.count(F.lit(1)).alias("failures"))
    )


def top_failed_hosts(rows: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` hosts with most failures, numbered 1..k."""
    ranked = take_first(failures_by_host(rows), by_failures(), k)
    return ranked.select(F.col("rk").cast("int").alias("rk"), "hostname", "failures")


def recent_failures(rows: DataFrame) -> DataFrame:
    """Every failure row, newest first, numbered from 1."""
    listed = failures(rows).select("ts", "hostname", "message", "doc_id", "index_name")
    return number_rows(listed, newest_first()).select("rk", "ts", "hostname", "message", "doc_id")


def failures_by_minute(rows: DataFrame) -> DataFrame:
    """Failures per UTC minute with the number of distinct hosts among them."""
    return (
        failures(rows)
        .groupBy(minute_bucket("ts").alias("time_bucket"))
        .agg(F.count(F.lit(1)).alias("failures"), F.count_distinct("hostname").alias("hosts"))
    )


def failures_by_range(
    rows: DataFrame, now: str | dt.datetime, labels: Sequence[str] = tuple(RANGES), parsed: bool = False
) -> DataFrame:
    """Failures and failing hosts in each trailing range ending at ``now``.

    One shuffle: the failure rows of the widest range are grouped by host
    once, keeping per-range row counts and the host's newest failure; a
    host counts in a range when its newest failure lies inside it.
    """
    labels = list(labels)
    window = time_window(failures(rows), now, widest_range(labels), parsed=parsed)
    starts = [window_start(now, label) for label in labels]
    per_host = window.groupBy("hostname").agg(
        F.max("ts").alias("newest"),
        *[F.count_if(F.col("ts") >= start).alias(f"n{i}") for i, start in enumerate(starts)],
    )
    aggs = []
    for i, start in enumerate(starts):
        aggs.append(F.coalesce(F.sum(f"n{i}"), F.lit(0)).cast("long").alias(f"f{i}"))
        aggs.append(F.count_if(F.col("hostname").isNotNull() & (F.col("newest") >= start)).alias(f"h{i}"))
    wide = per_host.agg(*aggs)
    parts = ", ".join(f"'{label}', f{i}, h{i}" for i, label in enumerate(labels))
    return wide.selectExpr(f"stack({len(labels)}, {parts}) as (range_label, failures, hosts)")


def accepted_logins_by_host(rows: DataFrame) -> DataFrame:
    """Accepted SSH logins (password or public key) per non-null hostname."""
    return (
        rows.where(accepted_login("message") & F.col("hostname").isNotNull())
        .groupBy("hostname")
        .agg(F.count(F.lit(1)).alias("accepted"))
    )


def security_summary(rows: DataFrame) -> DataFrame:
    """One row: failures, failing hosts, and the host with most failures.

    The top host is the one with most failures, ties by hostname ascending;
    both top columns are null when there is no failure.
    """
    per_host = failures(rows).groupBy("hostname").agg(F.count(F.lit(1)).alias("n"))
    named = F.col("hostname").isNotNull()
    top = F.min_by(F.struct("hostname", "n"), F.when(named, F.struct(-F.col("n"), F.col("hostname"))))
    return per_host.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("failures"),
        F.count("hostname").alias("failing_hosts"),
        top.alias("top"),
    ).select(
        "failures",
        "failing_hosts",
        F.col("top.hostname").alias("top_hostname"),
        F.col("top.n").alias("top_failures"),
    )
