"""Who logs in over SSH: sources of failed attempts, and logins that follow them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.text import contains_ci, login_part
from fleetlens.functions.times import instant, time_cell
from fleetlens.operators.security import failures

FAILED, ACCEPTED = "failed password for ", "accepted password for "


def attack_sources(rows: DataFrame) -> DataFrame:
    """Failed attempts per source address, with the distinct hosts and users that each one tried.

    Attempts whose message names no source are one row with a null source.
    """
    user, source = login_part("message", FAILED)
    attempts = failures(rows).select("ts", "hostname", user.alias("user"), source.alias("source"))
    return attempts.groupBy("source").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_distinct("hostname").alias("hosts"),
        F.count_distinct("user").alias("users"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def logins_after_failures(rows: DataFrame, now: str | dt.datetime, lookback: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """Accepted password logins up to ``now`` with failed attempts for the same user on the same host shortly before.

    This is a join of two sets of events over a range of time. Time is cut
    into cells of the length of ``lookback``, so a login meets the failures of
    its own cell and the one before and no others, however busy the host is.
    """
    length = lookback // dt.timedelta(microseconds=1)
    earlier = F.timestamp_micros(F.unix_micros("ts") - F.lit(length))
    named = rows.where(F.col("hostname").isNotNull())

    user, source = login_part("message", ACCEPTED)
    accepted = named.where(contains_ci("message", ACCEPTED) & (F.col("ts") <= instant(now)))
    accepted = accepted.select("hostname", user.alias("user_name"), source.alias("source"), "ts").where("source IS NOT NULL").distinct()
    logins = accepted.select("*", F.explode(F.array(time_cell("ts", lookback), time_cell(earlier, lookback))).alias("cell"))

    user, source = login_part("message", FAILED)
    failed = failures(named).select("hostname", user.alias("user_name"), source.alias("from"), F.col("ts").alias("failed_at"), "doc_id", time_cell("ts", lookback).alias("cell"))
    # Copies of a failure are dropped before they meet every login.
    failed = failed.where("user_name IS NOT NULL").distinct()

    ago = F.unix_micros("ts") - F.unix_micros("failed_at")
    met = logins.join(failed, ["hostname", "user_name", "cell"]).where((ago > 0) & (ago <= length))
    return met.groupBy("hostname", "user_name", "source", "ts").agg(
        F.count_distinct("doc_id").alias("failures_before"),
        F.count_distinct(F.when(F.col("from") == F.col("source"), F.col("doc_id"))).alias("same_source"),
        F.max("failed_at").alias("last_failure_ts"),
    )
