"""Spans in the history of a host: alert episodes and silence.

A host's history is never sorted as a whole. It is cut into cells of time; what
lies inside a cell is settled there, and only the edges of neighbouring cells
are compared.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.numbers import to_percent
from fleetlens.functions.times import epoch_micros, instant, time_cell, utc_day


def runs(readings: DataFrame, keys: list[str], state: str, peak: str) -> DataFrame:
    """Longest runs of successive ``readings`` with one ``state``, by ``ts`` within ``keys``.

    There must be one reading per key and ``ts``. Returns the keys, the state,
    ``first_ts``, ``last_ts``, ``next_ts`` (of the reading after the run),
    ``readings`` and ``peak``, the largest value of that column.
    """
    day = Window.partitionBy(*keys, "day").orderBy("ts")
    # A reading starts a run unless the one before it in its day has the same state.
    starts = (~F.col(state).eqNullSafe(F.lag(state).over(day))).cast("int")
    numbered = readings.withColumn("day", utc_day("ts")).withColumn("starts", starts).withColumn("run", F.sum("starts").over(day))
    parts = numbered.groupBy(*keys, "day", "run", state).agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("readings"), F.max(peak).alias("peak")
    )
    in_day = Window.partitionBy(*keys, "day").orderBy("run")
    placed = parts.withColumns({"next_ts": F.lead("first_ts").over(in_day), "is_first": F.col("run") == 1})
    columns = [*keys, state, "first_ts", "last_ts", "next_ts", "readings", "peak"]
    inner = placed.where(~F.col("is_first") & F.col("next_ts").isNotNull()).select(*columns)

    # The first and last runs of the days may go on in the neighbouring days.
    edges = placed.where(F.col("is_first") | F.col("next_ts").isNull())
    history = Window.partitionBy(*keys).orderBy("first_ts")
    # A day's last run that is not its first one cannot continue an earlier one.
    begins = ~(F.col("is_first") & F.col(state).eqNullSafe(F.lag(state).over(history)))
    linked = edges.withColumns({"begins": begins.cast("int"), "next_ts": F.coalesce("next_ts", F.lead("first_ts").over(history))})
    joined = linked.withColumn("island", F.sum("begins").over(history)).groupBy(*keys, "island", state).agg(
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.max_by("next_ts", "first_ts").alias("next_ts"),
        F.sum("readings").alias("readings"),
        F.max("peak").alias("peak"),
    )
    return inner.union(joined.select(*columns))


def alert_episodes(metrics: DataFrame, now: str | dt.datetime, threshold: float = 75.0) -> DataFrame:
    """When each host's CPU, memory or root disk was over ``threshold`` percent, up to ``now``.

    Values of one instant are one reading, the greatest. A reading is over by
    its rounded percent, as the flags of the health board are.
    """
    root = F.when(F.col("fs_mount") == "/", F.col("fs_used_pct"))
    measures = F.map_from_arrays(F.array(*map(F.lit, ("cpu", "memory", "disk"))), F.array("cpu_pct", "mem_used_pct", root))
    known = metrics.where(F.col("hostname").isNotNull() & (F.col("ts") <= instant(now)))
    values = known.select("hostname", "ts", F.explode(measures).alias("measure", "value")).where("value IS NOT NULL")
    readings = values.groupBy("hostname", "measure", "ts").agg(F.max("value").alias("value"))
    states = readings.withColumn("over", to_percent("value") > F.lit(float(threshold)))
    return runs(states, ["hostname", "measure"], "over", "value").where("over").select(
        "hostname",
        "measure",
        F.col("first_ts").alias("started_at"),
        F.col("last_ts").alias("last_over_at"),
        F.col("next_ts").alias("cleared_at"),
        "readings",
        (F.col("peak") * F.lit(100.0)).alias("peak_pct"),
    )


def silent_spans(signs: DataFrame, now: str | dt.datetime, limit: dt.timedelta = dt.timedelta(minutes=15)) -> DataFrame:
    """Spans longer than ``limit`` without a row of ``signs`` (hostname, ts), per host and up to ``now``.

    A cell of the length of ``limit`` cannot hold such a span, so only the
    first and last sign of each cell matter. A span that lasts still has a null
    ``silent_until``.
    """
    length, end = limit // dt.timedelta(microseconds=1), instant(now)
    known = signs.where(F.col("hostname").isNotNull() & (F.col("ts") <= end))
    cells = known.groupBy("hostname", time_cell("ts", limit).alias("cell")).agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    until = F.lead("first_ts").over(Window.partitionBy("hostname").orderBy("cell"))
    spans = cells.select("hostname", F.col("last_ts").alias("silent_from"), until.alias("silent_until"))
    micros: Column = F.coalesce(F.unix_micros("silent_until"), F.lit(epoch_micros(now))) - F.unix_micros("silent_from")
    return spans.where(micros > length).withColumn("silent_seconds", micros / F.lit(1_000_000.0))
