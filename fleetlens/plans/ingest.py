"""Ingestion: flat syslog and metric tables, quarantines, the feed and upserts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens import schemas
from fleetlens.functions.times import utc_day
from fleetlens.operators import ingest, upsert as merge
from fleetlens.plans.common import (
    METRIC_ROWS_SQL,
    SYSLOG_ROWS_SQL,
    with_metrics,
    with_syslog,
)
from fleetlens.plans.outputs import read_table, write_table
from fleetlens.session import scratch_path
from fleetlens.sources.tables import path_exists, read_metric_docs, read_syslog_docs, read_syslog_feed, table_path


# Jobs: read stored documents once, write the flat table and its quarantine ------
#
# Each job scans its source once and writes one table partitioned by
# ``status`` ('ok' or 'quarantine') and the UTC ``day`` of the parsed time;
# the flat table is the ``status=ok`` folder and the quarantine the
# ``status=quarantine`` folder, each readable on its own.

OK, QUARANTINE = "ok", "quarantine"


def _write_split(rows: DataFrame, bad, path: str) -> dict[str, str]:
    """Write ``rows`` once, partitioned by status (``bad`` marks quarantine) and day.

    Rows of a day are brought together first, so that the number of files
    follows a day's size and not the number of tasks; large days stay split.
    """
    marked = rows.withColumn("status", F.when(bad, F.lit(QUARANTINE)).otherwise(F.lit(OK)))
    marked.withColumn("day", utc_day("ts")).hint("rebalance", "status", "day").write.mode("overwrite").partitionBy("status", "day").parquet(path)
    return {"rows": os.path.join(path, f"status={OK}"), "quarantine": os.path.join(path, f"status={QUARANTINE}")}


def _read_part(spark: SparkSession, path: str, columns: list) -> DataFrame:
    """One status folder of a split table with the given columns (name, type)."""
    schema = T.StructType([T.StructField(name, dtype) for name, dtype in columns])
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def ingest_syslog(spark: SparkSession, docs_path: str, out_dir: str) -> dict[str, str]:
    """Flatten every ``syslog-*`` document in one pass into ``<out>/syslog``:
    usable rows under ``status=ok``, rows with an invalid time under
    ``status=quarantine``."""
    flat = ingest.flatten_syslog(read_syslog_docs(spark, docs_path), ("ingested_at", "at_timestamp"))
    return _write_split(flat, F.col("ts").isNull(), os.path.join(out_dir, "syslog"))


def ingest_metrics(spark: SparkSession, docs_path: str, out_dir: str) -> dict[str, str]:
    """Flatten every ``metricbeat-*`` sample in one pass into ``<out>/metrics``,
    split into usable rows and quarantine as ``ingest_syslog`` does."""
    flat = ingest.flatten_metrics(read_metric_docs(spark, docs_path), ("ingested_at", "at_timestamp"))
    return _write_split(flat, F.col("ts").isNull(), os.path.join(out_dir, "metrics"))


def ingest_feed(spark: SparkSession, feed_path: str, out_dir: str) -> dict[str, str]:
    """Parse raw feed lines in one pass into ``<out>/feed``: usable lines under
    ``status=ok``, unusable ones with their reason under ``status=quarantine``."""
    parsed = ingest.parse_feed(read_syslog_feed(spark, feed_path))
    return _write_split(parsed, F.col("reason").isNotNull(), os.path.join(out_dir, "feed"))


def _types(schema: T.StructType, names: list[str]) -> list:
    return [(n, schema[n].dataType) for n in names]


_SYSLOG_TYPES = _types(schemas.SYSLOG_ROWS, ingest.SYSLOG_COLUMNS)
_METRIC_TYPES = _types(schemas.METRIC_ROWS, ingest.METRIC_COLUMNS)
_QUARANTINE_TYPES = [
    ("doc_id", T.LongType()),
    ("index_name", T.StringType()),
    ("ingested_at", T.TimestampType()),
    ("at_timestamp", T.StringType()),
    ("hostname", T.StringType()),
]
_FEED_TYPES = [
    ("line_id", T.LongType()),
    ("received_at", T.TimestampType()),
    ("doc_id", T.LongType()),
    ("index_name", T.StringType()),
    *_types(schemas.SYSLOG_ROWS, ["ts", "hostname", "host_ip", "severity_code", "severity_name", "message"]),
]
_FEED_QUARANTINE_TYPES = [
    ("line_id", T.LongType()),
    ("received_at", T.TimestampType()),
    ("doc_id", T.LongType()),
    ("body", T.StringType()),
    ("reason", T.StringType()),
]


def read_ingested_syslog(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """The flat syslog rows written by ``ingest_syslog``."""
    return _read_part(spark, paths["rows"], _SYSLOG_TYPES)


def read_ingested_metrics(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """The flat metric rows written by ``ingest_metrics``."""
    return _read_part(spark, paths["rows"], _METRIC_TYPES)


def read_quarantined(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """The documents ``ingest_syslog`` or ``ingest_metrics`` set aside."""
    return _read_part(spark, paths["quarantine"], _QUARANTINE_TYPES).withColumnRenamed("at_timestamp", "raw_time")


def read_ingested_feed(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """The usable feed lines written by ``ingest_feed``."""
    return _read_part(spark, paths["rows"], _FEED_TYPES)


def read_feed_quarantine(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """The unusable feed lines written by ``ingest_feed``."""
    return _read_part(spark, paths["quarantine"], _FEED_QUARANTINE_TYPES)


def upsert_syslog(spark: SparkSession, docs_path: str, feed_path: str, out_path: str) -> str:
    """Write the syslog table with one current version per document id.

    The merge keeps the latest arrival per document, so re-running it over the
    same inputs writes the same table.
    """
    stored = ingest.syslog_rows(read_syslog_docs(spark, docs_path), ("ingested_at",))
    lines = ingest.feed_rows(ingest.parse_feed(read_syslog_feed(spark, feed_path)))
    table = merge.upsert(merge.stored_versions(stored).unionByName(merge.feed_versions(lines)))
    write_table(table, out_path, by_day="ts")
    return out_path


# Reports over a folder of stored tables -----------------------------------------


def syslog_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Run the syslog ingestion job and return the flat table it wrote."""
    out = ingest_syslog(spark, table_path(tables, "syslog_docs"), scratch_path(spark, "syslog_ingest"))
    return read_ingested_syslog(spark, out)


def syslog_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Run the syslog ingestion job and return the documents it set aside
    (missing or invalid time), written beside the flat table."""
    out = ingest_syslog(spark, table_path(tables, "syslog_docs"), scratch_path(spark, "syslog_ingest"))
    return read_quarantined(spark, out)


def metrics_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Run the metrics ingestion job and return the flat table it wrote."""
    out = ingest_metrics(spark, table_path(tables, "metric_docs"), scratch_path(spark, "metrics_ingest"))
    return read_ingested_metrics(spark, out)


def metrics_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Run the metrics ingestion job and return the samples it set aside
    (missing or invalid time), written beside the flat table."""
    out = ingest_metrics(spark, table_path(tables, "metric_docs"), scratch_path(spark, "metrics_ingest"))
    return read_quarantined(spark, out)


def feed_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Run the feed parsing job and return the flat rows it wrote."""
    out = ingest_feed(spark, table_path(tables, "syslog_feed"), scratch_path(spark, "feed_ingest"))
    return read_ingested_feed(spark, out)


def feed_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Run the feed parsing job and return the lines it could not use, with
    the reason, written beside the parsed rows."""
    out = ingest_feed(spark, table_path(tables, "syslog_feed"), scratch_path(spark, "feed_ingest"))
    return read_feed_quarantine(spark, out)


def syslog_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """Run the merge job and return the table with one version per document."""
    out = upsert_syslog(
        spark,
        table_path(tables, "syslog_docs"),
        table_path(tables, "syslog_feed"),
        scratch_path(spark, "syslog_upsert"),
    )
    return read_table(spark, out, merge.UPSERT_COLUMNS)


# Reference SQL (DuckDB) over the stored tables, for the reports above.

SYSLOG_INGEST_SQL = with_syslog(
    "SELECT doc_id, index_name, ts, hostname, host_ip, severity_code, severity_name, message FROM s"
)

SYSLOG_QUARANTINE_SQL = f"""
SELECT doc_id, index_name, ingested_at, at_timestamp AS raw_time, hostname
FROM ({SYSLOG_ROWS_SQL}) WHERE ts IS NULL"""

METRICS_INGEST_SQL = with_metrics(
    "SELECT doc_id, index_name, ts, hostname, host_ip, cpu_pct, mem_used_pct, fs_used_pct, fs_mount FROM m"
)

METRICS_QUARANTINE_SQL = f"""
SELECT doc_id, index_name, ingested_at, at_timestamp AS raw_time, hostname
FROM ({METRIC_ROWS_SQL}) WHERE ts IS NULL"""

_ISO = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})$"

FEED_PARSED_SQL = f"""
SELECT line_id, received_at, doc_id, index_name, body, ok,
       CASE WHEN regexp_matches(t, '{_ISO}') THEN timezone('UTC', try_cast(t AS TIMESTAMPTZ)) END AS ts,
       json_extract_string(j, '$.host.hostname') AS hostname,
       CASE WHEN json_type(j, '$.host.ip') = 'ARRAY'
            THEN array_to_string(json_extract_string(j, '$.host.ip[*]'), ',')
            ELSE json_extract_string(j, '$.host.ip') END AS host_ip,
       CASE WHEN json_type(j, '$.log.syslog.severity.code') IN ('UBIGINT', 'BIGINT')
            THEN try_cast(json_extract_string(j, '$.log.syslog.severity.code') AS INTEGER) END AS severity_code,
       json_extract_string(j, '$.log.syslog.severity.name') AS severity_name,
       json_extract_string(j, '$.message') AS message
FROM (SELECT *, json_extract_string(j, '$."@timestamp"') AS t
      FROM (SELECT *, CASE WHEN ok THEN body END AS j
            FROM (SELECT *, coalesce(json_valid(body), false)
                            AND coalesce(json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT', false) AS ok
                  FROM syslog_feed)))"""

FEED_INGEST_SQL = f"""
SELECT line_id, received_at, doc_id, index_name, ts, hostname, host_ip, severity_code, severity_name, message
FROM ({FEED_PARSED_SQL}) WHERE ok AND ts IS NOT NULL"""

FEED_QUARANTINE_SQL = f"""
SELECT line_id, received_at, doc_id, body, CASE WHEN NOT ok THEN 'malformed' ELSE 'bad_time' END AS reason
FROM ({FEED_PARSED_SQL}) WHERE NOT ok OR ts IS NULL"""

SYSLOG_UPSERT_SQL = with_syslog(f"""
, cand AS (
  SELECT doc_id, index_name, ts, hostname, host_ip, severity_code, severity_name, message,
         ingested_at AS arrival, 0 AS src, -1 AS line FROM s
  UNION ALL
  SELECT doc_id, index_name, ts, hostname, host_ip, severity_code, severity_name, message,
         received_at, 1, line_id FROM ({FEED_INGEST_SQL}))
SELECT doc_id, index_name, ts, hostname, host_ip, severity_code, severity_name, message, arrival
FROM (SELECT *, row_number() OVER (PARTITION BY doc_id
                                   ORDER BY arrival DESC, src DESC, line DESC, index_name DESC) AS rn FROM cand)
WHERE rn = 1""")
