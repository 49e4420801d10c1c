"""Analyses of the syslog page: counts, minute series, severity mix, lists.

Counts include copies of a document and rows with null fields; a grouping
leaves out rows whose grouping key is null, so breakdowns can sum to less
than the total.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.text import contains_ci, wording
from fleetlens.functions.times import RANGES, instant, minute_bucket, window_start
from fleetlens.operators.aggregates import column_names, pivot_values, share_of_total, widest_range
from fleetlens.operators.filters import SEVERITY_NAMES, is_error, time_window
from fleetlens.operators.ranking import newest_first, number_rows

DETAIL_COLUMNS = ["rk", "ts", "hostname", "severity_name", "message", "doc_id"]


def counts(rows: DataFrame) -> DataFrame:
    """One row: all rows and error rows (severity code 0 to 3)."""
    return rows.agg(F.count(F.lit(1)).alias("total"), F.count_if(is_error()).alias("errors"))


def counts_with_hosts(rows: DataFrame) -> DataFrame:
    """One row: all rows, error rows and distinct non-null hostnames."""
    return rows.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(is_error()).alias("errors"),
        F.count_distinct("hostname").alias("hosts"),
    )


def counts_by_range(
    rows: DataFrame, now: str | dt.datetime, labels: Sequence[str] = tuple(RANGES), parsed: bool = False
) -> DataFrame:
    """Total and error rows in each trailing range, from one aggregation."""
    labels = list(labels)
    window = time_window(rows, now, widest_range(labels), parsed=parsed)
    aggs = []
    for i, label in enumerate(labels):
        inside = F.col("ts") >= window_start(now, label)
        aggs.append(F.count_if(inside).alias(f"t{i}"))
        aggs.append(F.count_if(inside & is_error()).alias(f"e{i}"))
    parts = ", ".join(f"'{label}', t{i}, e{i}" for i, label in enumerate(labels))
    return window.agg(*aggs).selectExpr(f"stack({len(labels)}, {parts}) as (range_label, total, errors)")


def named(rows: DataFrame) -> DataFrame:
    """Rows with a severity name."""
    return rows.where(F.col("severity_name").isNotNull())


def severity_by_minute(rows: DataFrame) -> DataFrame:
    """Rows per UTC minute and severity name (exact text)."""
    return (
        named(rows)
        .groupBy(minute_bucket("ts").alias("time_bucket"), "severity_name")
        .agg(F.count(F.lit(1)).alias("events"))
    )


def severity_pivot(rows: DataFrame, names: Sequence[str] = SEVERITY_NAMES) -> DataFrame:
    """One row per minute with a named row; one count column per given name.

    A minute appears when it has any named row, listed or not; a column
    counts rows whose name equals it exactly, 0 when none. One aggregation
    with a conditional count per column, so no second pass finds the names.
    Names that differ only in letter case get numbered columns; the exact name
    is in the column's metadata under ``value``.
    """
    columns = zip(names, column_names(names, ["time_bucket"]))
    counted = [F.count_if(F.col("severity_name") == name).alias(column, metadata={"value": name}) for name, column in columns]
    minutes = named(rows).groupBy(minute_bucket("ts").alias("time_bucket"))
    return minutes.agg(*counted) if counted else minutes.count().select("time_bucket")


def severity_pivot_all_names(rows: DataFrame) -> DataFrame:
    """The minute pivot with a column for every severity name present."""
    return severity_pivot(rows, pivot_values(rows, "severity_name"))


def severity_mix(rows: DataFrame) -> DataFrame:
    """Rows per non-null severity name and their share of named rows."""
    grouped = named(rows).groupBy("severity_name").agg(F.count(F.lit(1)).alias("events"))
    return grouped.withColumn("share", share_of_total("events"))


def event_details(rows: DataFrame) -> DataFrame:
    """Every row, newest first and numbered from 1."""
    listed = rows.select("ts", "hostname", "severity_name", "message", "doc_id", "index_name")
    return number_rows(listed, newest_first()).select(*DETAIL_COLUMNS)


def host_list(rows: DataFrame) -> DataFrame:
    """Distinct non-null hostnames in code-point order, with their row counts."""
    hosts = rows.where(F.col("hostname").isNotNull()).groupBy("hostname").agg(F.count(F.lit(1)).alias("events"))
    numbered = number_rows(hosts, [F.col("hostname").asc()], "pos")
    return numbered.select(F.col("pos").cast("int").alias("pos"), "hostname", "events")


def search_hits(rows: DataFrame) -> DataFrame:
    """The columns a message search lists."""
    return rows.select("doc_id", "ts", "hostname", "severity_name", "message")


def matches_by_host(rows: DataFrame, text: str) -> DataFrame:
    """Rows per non-null hostname whose message contains ``text``, any case."""
    return (
        rows.where(contains_ci("message", text) & F.col("hostname").isNotNull())
        .groupBy("hostname")
        .agg(F.count(F.lit(1)).alias("matches"))
    )


def errors_by_host(rows: DataFrame) -> DataFrame:
    """Per non-null hostname: rows, error rows and the error share."""
    grouped = (
        rows.where(F.col("hostname").isNotNull())
        .groupBy("hostname")
        .agg(F.count(F.lit(1)).alias("events"), F.count_if(is_error()).alias("errors"))
    )
    return grouped.withColumn("error_share", F.col("errors") / F.col("events"))


def severity_mix_by_host(rows: DataFrame) -> DataFrame:
    """Rows per host and severity name, with the share within the host."""
    grouped = (
        named(rows)
        .where(F.col("hostname").isNotNull())
        .groupBy("hostname", "severity_name")
        .agg(F.count(F.lit(1)).alias("events"))
    )
    return grouped.withColumn("share", share_of_total("events", ["hostname"]))


def patterns(rows: DataFrame, now: str | dt.datetime, range_label: str | dt.timedelta = "24h") -> DataFrame:
    """Messages up to ``now`` grouped by their wording, with words that hold a digit masked.

    ``is_new`` marks wordings that were first seen in the trailing range. Rows
    are counted per host first, so one wording that fills the log does not
    bring all its rows to one task.
    """
    known = rows.where(F.col("message").isNotNull() & (F.col("ts") <= instant(now)))
    counts = {"events": F.count(F.lit(1)), "errors": F.count_if(is_error()), "first_ts": F.min("ts"), "last_ts": F.max("ts")}
    per_host = known.groupBy(wording("message").alias("pattern"), "hostname").agg(*(c.alias(n) for n, c in counts.items()))
    return per_host.groupBy("pattern").agg(
        F.sum("events").alias("events"),
        F.sum("errors").alias("errors"),
        F.count("hostname").alias("hosts"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        (F.min("first_ts") >= window_start(now, range_label)).alias("is_new"),
    )


def overview_summary(rows: DataFrame) -> DataFrame:
    """One row: rows, error rows, distinct names and distinct named minutes."""
    return rows.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(is_error()).alias("errors"),
        F.count_distinct("severity_name").alias("severity_names"),
        F.count_distinct(F.when(F.col("severity_name").isNotNull(), minute_bucket("ts"))).alias("minutes"),
    )
