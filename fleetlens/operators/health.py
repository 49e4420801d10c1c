"""Host health: per-host statistics, the latest root-disk reading and flags.

The board is one grouped aggregation: last seen, the newest address, mean
CPU and memory and the newest root-disk reading are all computed per host in
the same pass, with ``max_by`` taking the value of the newest qualifying
row. Partial aggregation happens before the shuffle, so a host sending a
large share of the samples does not make one task large.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.numbers import format_last_seen, to_percent
from fleetlens.functions.times import epoch_micros, instant
from fleetlens.operators.filters import root_mount

DEFAULT_THRESHOLD = 75.0

BOARD_COLUMNS = [
    "hostname",
    "host_ip",
    "last_seen",
    "last_seen_text",
    "cpu_pct",
    "mem_used_pct",
    "root_disk_pct",
    "cpu_flag",
    "mem_flag",
    "disk_flag",
]


def _newest_key():
    """Ordering of rows within a host: newest, then larger doc id, then index."""
    return F.struct("ts", "doc_id", "index_name")


def named_hosts(metrics: DataFrame) -> DataFrame:
    return metrics.where(F.col("hostname").isNotNull())


def host_stats(metrics: DataFrame) -> DataFrame:
    """Per host: samples, last seen, and raw means with their sample counts."""
    return named_hosts(metrics).groupBy("hostname").agg(
        F.count(F.lit(1)).alias("samples"),
        F.max("ts").alias("last_seen"),
        F.avg("cpu_pct").alias("cpu_mean"),
        F.avg("mem_used_pct").alias("mem_mean"),
        F.count("cpu_pct").alias("cpu_samples"),
        F.count("mem_used_pct").alias("mem_samples"),
    )


def latest_root_disk(metrics: DataFrame) -> DataFrame:
    """Per host with root-mount samples: the newest one, even if its value is null."""
    root = root_mount(named_hosts(metrics))
    newest = root.groupBy("hostname").agg(
        F.max_by(F.struct("ts", "doc_id", "fs_used_pct"), _newest_key()).alias("r")
    )
    return newest.select("hostname", "r.ts", "r.doc_id", "r.fs_used_pct")


def host_health(metrics: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """The health board: one row per host with percents and threshold flags.

    ``host_ip`` is the address of the newest row that has one. The root-disk
    value comes from the newest row whose mount is exactly '/', even when
    that value is null. Percents are rounded half to even to one decimal
    with null shown as 0, and a flag is set when the rounded value is
    strictly above ``threshold``.
    """
    has_ip = F.col("host_ip").isNotNull()
    is_root = F.col("fs_mount") == "/"
    stats = named_hosts(metrics).groupBy("hostname").agg(
        F.max_by("host_ip", F.when(has_ip, _newest_key())).alias("host_ip"),
        F.max("ts").alias("last_seen"),
        F.avg("cpu_pct").alias("cpu_mean"),
        F.avg("mem_used_pct").alias("mem_mean"),
        F.max_by("fs_used_pct", F.when(is_root, _newest_key())).alias("root_disk"),
    )
    board = stats.select(
        "hostname",
        "host_ip",
        "last_seen",
        format_last_seen("last_seen").alias("last_seen_text"),
        to_percent("cpu_mean").alias("cpu_pct"),
        to_percent("mem_mean").alias("mem_used_pct"),
        to_percent("root_disk").alias("root_disk_pct"),
    )
    limit = F.lit(float(threshold))
    flagged = board.select(
        "*",
        (F.col("cpu_pct") > limit).alias("cpu_flag"),
        (F.col("mem_used_pct") > limit).alias("mem_flag"),
        (F.col("root_disk_pct") > limit).alias("disk_flag"),
    )
    return flagged.select(*BOARD_COLUMNS)


def disk_forecast(metrics: DataFrame, now: str | dt.datetime, flag: float = DEFAULT_THRESHOLD, full: float = 100.0, horizon_days: float = 365.0) -> DataFrame:
    """How fast each host's root disk fills, and the days from ``now`` until it reaches ``flag`` and ``full`` percent.

    The growth is the slope of the least-squares line through all samples up to
    ``now``, computed in one pass. Times count from ``now`` in days: large
    numbers would drown the slope in rounding errors. A limit that is reached
    already takes 0 days; one that is not reached within the horizon has none.
    """
    known = root_mount(named_hosts(metrics)).where(F.col("fs_used_pct").isNotNull() & (F.col("ts") <= instant(now)))
    days = (F.unix_micros("ts") - F.lit(epoch_micros(now))) / F.lit(86_400_000_000.0)
    points = known.select("hostname", "ts", "doc_id", "index_name", (F.col("fs_used_pct") * F.lit(100.0)).alias("pct"), days.alias("day"))
    lines = points.groupBy("hostname").agg(
        F.count(F.lit(1)).alias("samples"),
        F.max_by("pct", _newest_key()).alias("used_pct"),
        F.when(F.min("ts") < F.max("ts"), F.struct(F.regr_slope("pct", "day").alias("slope"), F.regr_intercept("pct", "day").alias("today"))).alias("line"),
    )
    slope, today = F.col("line.slope"), F.col("line.today")

    def until(limit: float) -> Column:
        ahead = (F.lit(float(limit)) - today) / F.when(slope > 0, slope)
        return F.when(today >= limit, F.lit(0.0)).when(ahead <= horizon_days, ahead)

    return lines.select(
        "hostname", "samples", "used_pct", F.round(slope, 6).alias("growth_pct_per_day"), until(flag).alias("days_to_flag"), until(full).alias("days_to_full")
    )


def flag_summary(board: DataFrame) -> DataFrame:
    """One row: hosts on the board and how many carry each flag; zeros when empty."""
    return board.agg(
        F.count(F.lit(1)).alias("hosts"),
        F.count_if("cpu_flag").alias("cpu_flagged"),
        F.count_if("mem_flag").alias("mem_flagged"),
        F.count_if("disk_flag").alias("disk_flagged"),
        F.count_if(F.col("cpu_flag") | F.col("mem_flag") | F.col("disk_flag")).alias("any_flagged"),
    )
