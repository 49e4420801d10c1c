"""The long-term history of hosts, from both sources."""

from __future__ import annotations

import datetime as dt
import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.numbers import to_percent
from fleetlens.functions.text import failed_password
from fleetlens.functions.times import RANGES, epoch_micros, hour_bucket, instant, range_length, utc_day
from fleetlens.operators.filters import is_error, time_window


def hourly_history(syslog: DataFrame, metrics: DataFrame) -> DataFrame:
    """Log volume, errors and failed logins beside CPU, memory and root-disk use, per host and hour.

    A host that only one source knows has a row too. The root-disk value is
    that of the hour's newest root sample, even when it is null.
    """
    key = [hour_bucket("ts").alias("hour"), "hostname"]
    logs = syslog.where(F.col("hostname").isNotNull()).groupBy(*key).agg(
        F.count(F.lit(1)).alias("events"), F.count_if(is_error()).alias("errors"), F.count_if(failed_password("message")).alias("failures")
    )
    newest_root = F.when(F.col("fs_mount") == "/", F.struct("ts", "doc_id", "index_name"))
    use = metrics.where(F.col("hostname").isNotNull()).groupBy(*key).agg(
        F.count(F.lit(1)).alias("samples"),
        (F.avg("cpu_pct") * F.lit(100.0)).alias("cpu_pct"),
        (F.avg("mem_used_pct") * F.lit(100.0)).alias("mem_used_pct"),
        (F.max_by("fs_used_pct", newest_root) * F.lit(100.0)).alias("root_disk_pct"),
    )
    both = logs.join(use, ["hour", "hostname"], "full")
    counts = [F.coalesce(F.col(c), F.lit(0)).alias(c) for c in ("events", "errors", "failures", "samples")]
    return both.select("hour", "hostname", *counts, "cpu_pct", "mem_used_pct", "root_disk_pct")


def host_state_at_errors(syslog: DataFrame, metrics: DataFrame, threshold: float = 75.0) -> DataFrame:
    """Every error event with the CPU, memory and root-disk use that its host last reported by then.

    This is an as-of join. Events and readings are put in order within a host's
    day; what a host reported on earlier days is carried over as one row a day,
    so no host's whole history is sorted at once. Copies of an event are one.
    """
    names = ("cpu", "mem", "root_disk")
    root = F.when(F.col("fs_mount") == "/", F.col("fs_used_pct"))
    values = dict(zip(names, (F.col("cpu_pct"), F.col("mem_used_pct"), root)))
    shared = ["hostname", utc_day("ts").alias("day"), "ts", "doc_id", "index_name"]
    details = ["severity_code", "message"]

    errors = syslog.where(is_error() & F.col("hostname").isNotNull()).dropDuplicates(["doc_id", "index_name"])
    events = errors.select(*shared, F.lit(True).alias("is_event"), *details)
    readings = metrics.where(F.col("hostname").isNotNull()).select(
        *shared, F.lit(False).alias("is_event"), *(F.when(v.isNotNull(), F.struct(v.alias("value"), "ts")).alias(n) for n, v in values.items())
    )
    # Readings of the same instant come before the event.
    both = events.unionByName(readings, allowMissingColumns=True)
    so_far = Window.partitionBy("hostname", "day").orderBy("ts", "is_event", "doc_id", "index_name").rowsBetween(Window.unboundedPreceding, 0)
    seen = both.withColumns({n: F.last(n, ignorenulls=True).over(so_far) for n in names}).where("is_event")

    newest = {n: F.max_by(n, F.when(F.col(n).isNotNull(), F.struct("ts", "doc_id", "index_name"))) for n in names}
    days = both.groupBy("hostname", "day").agg(*(c.alias(n) for n, c in newest.items()))
    before = Window.partitionBy("hostname").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("hostname", "day", *(F.last(n, ignorenulls=True).over(before).alias(f"old_{n}") for n in names))

    state = seen.join(carried, ["hostname", "day"]).withColumns({n: F.coalesce(n, f"old_{n}") for n in names})
    columns = [c for n in names for c in ((F.col(f"{n}.value") * F.lit(100.0)).alias(n), F.col(f"{n}.ts").alias(f"{n}_ts"))]
    over = [to_percent(F.col(f"{n}.value")) > F.lit(float(threshold)) for n in names]
    found = state.select("doc_id", "index_name", F.col("ts"), "hostname", *details, *columns, (over[0] | over[1] | over[2]).alias("overloaded"))
    return found.withColumnsRenamed({"cpu": "cpu_pct", "mem": "mem_used_pct", "root_disk": "root_disk_pct"})


def host_key(hostname: Column | str) -> Column:
    """One name for all spellings of a host: without white space at its ends and with A-Z in lower case; null when blank."""
    trimmed = F.btrim(F.col(hostname) if isinstance(hostname, str) else hostname, F.lit(" \t\r\n"))
    return F.nullif(F.translate(trimmed, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def inventory(syslog: DataFrame, metrics: DataFrame, now: str | dt.datetime) -> DataFrame:
    """One row per host of either source up to ``now``, however its name is spelt.

    ``blind_spot`` marks hosts that never sent logs or one of the health
    measures. A host's spellings and address lists are few, so they are
    gathered as sets.
    """
    root = (F.col("fs_mount") == "/") & F.col("fs_used_pct").isNotNull()
    shared = [host_key("hostname").alias("host"), "hostname", "host_ip", "ts", "doc_id", "index_name"]
    counted = {"events": F.lit(False), "cpu_samples": F.col("cpu_pct").isNotNull(), "mem_samples": F.col("mem_used_pct").isNotNull(), "root_disk_samples": root}
    rows = syslog.select(*shared, F.lit(True).alias("events")).unionByName(
        metrics.select(*shared, *(c.alias(n) for n, c in counted.items())), allowMissingColumns=True
    )
    addresses = F.array_distinct(F.flatten(F.collect_set(F.split("host_ip", ","))))
    hosts = rows.where(F.col("host").isNotNull() & (F.col("ts") <= instant(now))).groupBy("host").agg(
        F.size(F.collect_set("hostname")).cast("long").alias("spellings"),
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
        F.max_by("host_ip", F.when(F.col("host_ip").isNotNull(), F.struct("ts", "doc_id", "index_name"))).alias("host_ip"),
        F.size(F.array_remove(addresses, "")).cast("long").alias("addresses"),
        *(F.count_if(n).alias(n) for n in counted),
    )
    return hosts.withColumn("blind_spot", F.least(*counted) == 0)


def intake(sources: dict[str, DataFrame]) -> DataFrame:
    """Per source and UTC day of arrival, how many documents came and what was wrong with them.

    Each source has ``arrived_at``, doc_id, ``ts`` (null when unusable),
    hostname and ``has_value``.
    """
    every = None
    for name, rows in sources.items():
        part = rows.select(F.lit(name).alias("source"), "arrived_at", "doc_id", "ts", "hostname", "has_value")
        every = part if every is None else every.union(part)
    usable, late = F.col("ts").isNotNull(), F.unix_micros("arrived_at") - F.unix_micros("ts")
    return every.groupBy("source", utc_day("arrived_at").alias("arrived_on")).agg(
        F.count(F.lit(1)).alias("received"),
        (F.count(F.lit(1)) - F.count_distinct("doc_id")).alias("repeats"),
        F.count_if(~usable).alias("unusable"),
        F.count_if(late < 0).alias("early"),
        F.count_if(late > RANGES["24h"] // dt.timedelta(microseconds=1)).alias("too_late"),
        F.count_if(usable & F.col("hostname").isNull()).alias("no_hostname"),
        F.count_if(usable & ~F.col("has_value")).alias("no_value"),
    )


def error_surges(syslog: DataFrame, now: str | dt.datetime, range_label: str | dt.timedelta = "24h", factor: float = 3.0, parsed: bool = False) -> DataFrame:
    """Hours of the trailing range in which a host logged errors, beside its mean over the 24 hours before each.

    An hour is a surge when it is above that mean by ``factor`` times the spread
    that is expected of such a count. Copies of an event count once. Only whole
    UTC hours within the range are listed.
    """
    length = range_length(range_label)
    recent = time_window(syslog, now, length + dt.timedelta(hours=25), parsed=parsed).where(is_error() & F.col("hostname").isNotNull())
    hours = recent.groupBy("hostname", hour_bucket("ts").alias("hour")).agg(F.count_distinct("doc_id").alias("errors"))
    number = F.call_function("div", F.unix_micros("hour"), F.lit(3_600_000_000))
    day_before = Window.partitionBy("hostname").orderBy("number").rangeBetween(-24, -1)
    usual = F.coalesce(F.sum("errors").over(day_before), F.lit(0)) / F.lit(24.0)
    known = hours.withColumn("number", number).withColumn("usual", usual)
    start = F.unix_micros("hour") - F.lit(epoch_micros(now))
    whole = (start >= -(length // dt.timedelta(microseconds=1))) & (start <= -3_600_000_000)
    surge = F.col("errors") > F.col("usual") + F.lit(factor) * F.sqrt(F.greatest("usual", F.lit(1.0)))
    return known.where(whole).select("hour", "hostname", "errors", "usual", surge.alias("is_surge"))
