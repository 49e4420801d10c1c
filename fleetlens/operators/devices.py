"""Analyses of the network-device page.

Network devices are the hosts whose name matches a keyword ('vyos' by
default) as a case-insensitive, unanchored regular expression; a null
hostname never matches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.text import contains_ci, named_field
from fleetlens.functions.times import hour_bucket
from fleetlens.operators.aggregates import share_of_total
from fleetlens.operators.filters import hostname_search, is_error

DEVICE_KEYWORD = "vyos"


def device_rows(rows: DataFrame, keyword: str | None = DEVICE_KEYWORD) -> DataFrame:
    """Rows of hosts whose name matches ``keyword``; blank keeps all rows."""
    return hostname_search(rows, keyword)


def device_counts(devices: DataFrame) -> DataFrame:
    """One row: device rows and distinct device hostnames (exact text)."""
    return devices.agg(F.count(F.lit(1)).alias("events"), F.count_distinct("hostname").alias("hosts"))


def device_summary(devices: DataFrame) -> DataFrame:
    """One row: device rows, distinct hostnames and error rows."""
    return devices.agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("hostname").alias("hosts"),
        F.count_if(is_error()).alias("errors"),
    )


def events_by_device(devices: DataFrame) -> DataFrame:
    """Per device: rows, error rows and its share of all device rows."""
    grouped = devices.groupBy("hostname").agg(
        F.count(F.lit(1)).alias("events"), F.count_if(is_error()).alias("errors")
    )
    return grouped.withColumn("share", share_of_total("events"))


def link_down_by_device(devices: DataFrame, text: str = "link down") -> DataFrame:
    """Per device: interface link-down rows and the first and last time seen."""
    return (
        devices.where(contains_ci("message", text))
        .groupBy("hostname")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


# An interface name in a device message, such as 'eth0' or 'ETH1'.
INTERFACE = r"(?i)\b(eth[0-9]+)\b"


def link_flaps(devices: DataFrame) -> DataFrame:
    """Per device, interface and UTC hour: link-down and link-up events.

    The interface is the first ``ethN`` named in the message, lower-cased;
    'link down' and 'link up' are matched in any letter case with a single
    blank. ``flaps`` counts complete cycles: link-ups whose previous event of
    the interface is a link-down, in the order of time, then document id and
    index. A cycle counts in the hour in which the link came back. Copies of
    an event add to ``downs`` or ``ups`` but never to ``flaps``.
    """
    interface = F.lower(F.regexp_extract("message", INTERFACE, 1))
    down, up = contains_ci("message", "link down"), contains_ci("message", "link up")
    events = devices.where((down | up) & (interface != "")).select(
        "hostname",
        interface.alias("interface"),
        hour_bucket("ts").alias("hour"),
        F.struct("ts", "doc_id", "index_name").alias("at"),
        down.alias("down"),
    )
    # Events are ordered within an hour; across hours only the last event before each matters.
    in_hour = Window.partitionBy("hostname", "interface", "hour").orderBy("at")
    hours = (
        events.withColumn("after_down", F.lag("down").over(in_hour))
        .groupBy("hostname", "interface", "hour")
        .agg(
            F.count_if("down").alias("downs"),
            F.count_if(~F.col("down")).alias("ups"),
            F.count_if(~F.col("down") & F.col("after_down")).alias("cycles"),
            F.min_by("down", "at").alias("first_down"),
            F.max_by("down", "at").alias("last_down"),
        )
    )
    was_down = F.lag("last_down", 1, False).over(Window.partitionBy("hostname", "interface").orderBy("hour"))
    flaps = F.col("cycles") + (~F.col("first_down") & was_down).cast("long")
    return hours.select("hostname", "interface", "hour", "downs", "ups", flaps.alias("flaps"))


def firewall_hits(devices: DataFrame) -> DataFrame:
    """Packets that device firewalls logged, per source address, protocol and destination port.

    Fields are read from the message as ``SRC=``, ``PROTO=`` and ``DPT=``; rows
    without a source are left out. A missing protocol or port is a group of
    its own, and a port that is no number up to 65535 counts as missing.
    """
    port = named_field("message", "DPT")
    number = F.when(port.rlike("^[0-9]+$"), port.try_cast("long"))
    fields = [named_field("message", "SRC").alias("source"), named_field("message", "PROTO").alias("protocol"), F.when(number <= 65535, number).cast("int").alias("port")]
    hits = devices.select(*fields, "hostname", "ts").where(F.col("source").isNotNull())
    return hits.groupBy("source", "protocol", "port").agg(
        F.count(F.lit(1)).alias("packets"), F.count_distinct("hostname").alias("devices"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )


def errors_by_device_and_severity(devices: DataFrame) -> DataFrame:
    """Rows per device hostname and severity name; a null name is its own group."""
    return devices.groupBy("hostname", "severity_name").agg(F.count(F.lit(1)).alias("events"))
