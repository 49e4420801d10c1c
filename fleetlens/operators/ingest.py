"""Flattening stored documents into typed rows, and setting bad ones aside.

A document is usable when its time is a valid ISO-8601 instant (see
``functions.times.parse_iso_instant``). Every input row lands in exactly one
of the flat table and the quarantine table; copies are kept in both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens import schemas
from fleetlens.functions.text import normalize_ip
from fleetlens.functions.times import parse_iso_instant

SYSLOG_COLUMNS = schemas.SYSLOG_ROWS.fieldNames()
METRIC_COLUMNS = schemas.METRIC_ROWS.fieldNames()

QUARANTINE_COLUMNS = ["doc_id", "index_name", "ingested_at", "raw_time", "hostname"]


def _syslog_fields():
    return [
        F.col("host.hostname").alias("hostname"),
        normalize_ip(F.col("host.ip")).alias("host_ip"),
        F.col("log.syslog.severity.code").alias("severity_code"),
        F.col("log.syslog.severity.name").alias("severity_name"),
        F.col("message"),
    ]


def _metric_fields():
    return [
        F.col("host.hostname").alias("hostname"),
        normalize_ip(F.col("host.ip")).alias("host_ip"),
        F.col("system.cpu.total.norm.pct").alias("cpu_pct"),
        F.col("system.memory.actual.used.pct").alias("mem_used_pct"),
        F.col("system.filesystem.used.pct").alias("fs_used_pct"),
        F.col("system.filesystem.mount_point").alias("fs_mount"),
    ]


def flatten_syslog(docs: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Every stored syslog document as a flat row; ``ts`` is null when invalid.

    ``extra`` names stored columns to carry along, such as ``ingested_at``.
    A caller that filters on a time range drops invalid rows with it.
    """
    return docs.select(
        "doc_id", "index_name", parse_iso_instant("at_timestamp").alias("ts"), *_syslog_fields(), *extra
    )


def syslog_rows(docs: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Flat syslog rows of the stored documents whose time is valid."""
    return flatten_syslog(docs, extra).where(F.col("ts").isNotNull())


def flatten_metrics(docs: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Every stored metric sample as a flat row; ``ts`` is null when invalid."""
    return docs.select(
        "doc_id", "index_name", parse_iso_instant("at_timestamp").alias("ts"), *_metric_fields(), *extra
    )


def metric_rows(docs: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Flat metric rows of the stored samples whose time is valid."""
    return flatten_metrics(docs, extra).where(F.col("ts").isNotNull())


def quarantine(docs: DataFrame) -> DataFrame:
    """Stored documents set aside because their time is missing or invalid."""
    bad = docs.where(parse_iso_instant("at_timestamp").isNull())
    return bad.select(
        "doc_id",
        "index_name",
        "ingested_at",
        F.col("at_timestamp").alias("raw_time"),
        F.col("host.hostname").alias("hostname"),
    ).select(*QUARANTINE_COLUMNS)


# Feed lines -------------------------------------------------------------------

FEED_COLUMNS = [
    "line_id",
    "received_at",
    "doc_id",
    "index_name",
    "ts",
    "hostname",
    "host_ip",
    "severity_code",
    "severity_name",
    "message",
]
FEED_QUARANTINE_COLUMNS = ["line_id", "received_at", "doc_id", "body", "reason"]


def _json_object(body) -> F.Column:
    """Whether the text is exactly one JSON object by the rules of JSON itself.

    It is read as a list item and as a field, which text after the closing
    brace cannot both survive. Repeated keys are legal.
    """
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    item = F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<map<string,string>>", strict)
    field = F.from_json(F.concat(F.lit('{"b":'), body, F.lit("}")), "b map<string,string>", strict)["b"]
    return F.coalesce((F.size(item) == 1) & item[0].isNotNull() & field.isNotNull(), F.lit(False))


def parse_feed(feed: DataFrame) -> DataFrame:
    """Every feed line with its parsed fields and a reason when unusable.

    The body is parsed with a fixed schema: fields it does not name are
    ignored, a missing field or JSON null gives null, and a severity code that
    is not an integer gives a null code. ``reason`` is 'malformed' for a body
    that is not one JSON object, 'bad_time' for a missing or invalid time,
    and null for a usable line.
    """
    body = F.from_json("body", schemas.SYSLOG_BODY)
    parsed = feed.select("*", _json_object(F.col("body")).alias("_object"), body.alias("_doc"))
    ts = parse_iso_instant(F.col("_doc.`@timestamp`"))
    return parsed.select(
        "line_id",
        "received_at",
        "doc_id",
        "index_name",
        "body",
        ts.alias("ts"),
        F.col("_doc.host.hostname").alias("hostname"),
        normalize_ip(F.col("_doc.host.ip")).alias("host_ip"),
        F.col("_doc.log.syslog.severity.code").alias("severity_code"),
        F.col("_doc.log.syslog.severity.name").alias("severity_name"),
        F.col("_doc.message").alias("message"),
        F.when(~F.col("_object"), F.lit("malformed"))
        .when(ts.isNull(), F.lit("bad_time"))
        .alias("reason"),
    )


def feed_rows(parsed: DataFrame) -> DataFrame:
    """Usable feed lines as flat syslog rows with their arrival data."""
    return parsed.where(F.col("reason").isNull()).select(*FEED_COLUMNS)


def feed_quarantine(parsed: DataFrame) -> DataFrame:
    """Feed lines that cannot be used, with the reason."""
    return parsed.where(F.col("reason").isNotNull()).select(*FEED_QUARANTINE_COLUMNS)
