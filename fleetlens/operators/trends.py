"""Per-minute CPU and memory series of the health page.

Series are kept in long form, one row per (minute, host); empty minutes and
hosts without samples produce no rows. A wide form with one column per host
is produced only on request, over the hosts actually present.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.times import minute_bucket
from fleetlens.operators.aggregates import column_names, pivot_values
from fleetlens.operators.filters import host_in


def minute_means(metrics: DataFrame, measure_col: str) -> DataFrame:
    """Mean of a measure per UTC minute and host, times 100, with sample counts."""
    present = metrics.where(F.col("hostname").isNotNull() & F.col(measure_col).isNotNull())
    return present.groupBy(minute_bucket("ts").alias("time_bucket"), "hostname").agg(
        (F.avg(measure_col) * F.lit(100.0)).alias(measure_col),
        F.count(F.lit(1)).alias("samples"),
    )


def cpu_trend(metrics: DataFrame, hosts: Sequence[str] | None = None) -> DataFrame:
    """CPU percent per minute and host; an empty host choice shows nothing."""
    return minute_means(host_in(metrics, hosts, empty_means_all=False), "cpu_pct")


def memory_trend(metrics: DataFrame, hosts: Sequence[str] | None = None) -> DataFrame:
    """Memory percent per minute and host; an empty host choice shows nothing."""
    return minute_means(host_in(metrics, hosts, empty_means_all=False), "mem_used_pct")


def resource_trends(metrics: DataFrame, hosts: Sequence[str] | None = None) -> DataFrame:
    """CPU and memory series in one long table, from one aggregation.

    Both means come from the same grouping by (minute, host); each group then
    yields a 'cpu' and a 'memory' row where it has samples of that measure.
    """
    chosen = host_in(metrics, hosts, empty_means_all=False).where(F.col("hostname").isNotNull())
    grouped = chosen.groupBy(minute_bucket("ts").alias("time_bucket"), "hostname").agg(
        (F.avg("cpu_pct") * F.lit(100.0)).alias("cpu"),
        F.count("cpu_pct").alias("cpu_n"),
        (F.avg("mem_used_pct") * F.lit(100.0)).alias("memory"),
        F.count("mem_used_pct").alias("memory_n"),
    )
    long = grouped.selectExpr(
        "time_bucket",
        "hostname",
        "stack(2, 'cpu', cpu, cpu_n, 'memory', memory, memory_n) as (measure, value_pct, samples)",
    )
    return long.where(F.col("samples") > 0)


def wide_series(series: DataFrame, value_col: str) -> DataFrame:
    """A long series pivoted to one column per host present, by minute.

    Hostnames differing only in letter case become separate columns, the later
    ones numbered (see ``column_names``). Each column keeps its host's exact name
    in its metadata under ``value``, also when the table is written.
    """
    hosts = pivot_values(series, "hostname")
    if not hosts:
        return series.select("time_bucket").distinct()
    names = column_names(hosts, ["time_bucket"])
    # Minutes are brought together as long rows: partial wide ones would have a cell for every host in each task.
    minutes = series.select("time_bucket", "hostname", value_col).repartition("time_bucket").groupBy("time_bucket")
    wide = minutes.pivot("hostname", hosts).agg(F.max(value_col)).toDF("time_bucket", *names)
    exact = [F.col(f"`{name.replace('`', '``')}`").alias(name, metadata={"value": host}) for host, name in zip(hosts, names)]
    return wide.select("time_bucket", *exact)
