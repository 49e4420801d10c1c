"""Reports on the fleet as a whole, from logs and metrics together."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.times import range_length, utc_day
from fleetlens.operators import history, ingest, spans
from fleetlens.plans.common import (
    DEFAULT_RANGE,
    METRIC_ROWS_SQL,
    REPORT_NOW,
    SQL_NOW,
    SYSLOG_ROWS_SQL,
    metrics,
    parses,
    syslog,
    syslog_unchecked,
)
from fleetlens.plans.ingest import FEED_INGEST_SQL, FEED_QUARANTINE_SQL
from fleetlens.plans.outputs import read_table, replace_days
from fleetlens.session import scratch_path
from fleetlens.sources.tables import read_metric_docs, read_syslog_docs, read_syslog_feed, table_path


def host_silent_spans(spark: SparkSession, tables: str, now=REPORT_NOW, limit: dt.timedelta = dt.timedelta(minutes=15)) -> DataFrame:
    """Spans in which a host sent neither logs nor metrics for longer than ``limit``."""
    signs = syslog(spark, tables).select("hostname", "ts").union(metrics(spark, tables).select("hostname", "ts"))
    return spans.silent_spans(signs, now, limit)


def host_hourly_history(spark: SparkSession, tables: str, days: Sequence[str] | None = None, out_dir: str | None = None) -> DataFrame:
    """Logs and health per host and hour, written by day and read back.

    With ``days`` (such as '2026-03-07') only these UTC days are computed. A day
    that is computed again replaces its rows in ``out_dir``, so documents that
    arrived late count once.
    """
    sources = [syslog(spark, tables), metrics(spark, tables)]
    if days is not None:
        sources = [rows.where(utc_day("ts").cast("string").isin(list(days))) for rows in sources]
    found = history.hourly_history(*sources)
    out = out_dir or scratch_path(spark, "host_hourly_history")
    replace_days(found, out, "hour")
    return read_table(spark, out, found.columns)


def error_host_state(spark: SparkSession, tables: str) -> DataFrame:
    """Every error event with the CPU, memory and root-disk use that its host last reported before it."""
    return history.host_state_at_errors(syslog(spark, tables), metrics(spark, tables))


def host_inventory(spark: SparkSession, tables: str, now=REPORT_NOW) -> DataFrame:
    """The hosts of both sources, one row each however their names are spelt."""
    return history.inventory(syslog(spark, tables), metrics(spark, tables), now)


def error_surges(spark: SparkSession, tables: str, now=REPORT_NOW, range_label=DEFAULT_RANGE, factor: float = 3.0) -> DataFrame:
    """Hours in which a host logged errors, marking those far above its usual level."""
    rows = syslog_unchecked(spark, tables, now, range_length(range_label) + dt.timedelta(hours=25))
    return history.error_surges(rows, now, range_label, factor, parsed=parses(tables))


def intake_quality(spark: SparkSession, tables: str) -> DataFrame:
    """How many documents arrived per source and day, and how many were repeated, unusable, too late or incomplete.

    Documents of every index count, whatever its name.
    """
    extra = ("ingested_at",)
    logs = ingest.flatten_syslog(read_syslog_docs(spark, table_path(tables, "syslog_docs"), None), extra)
    samples = ingest.flatten_metrics(read_metric_docs(spark, table_path(tables, "metric_docs"), None), extra)
    lines = ingest.parse_feed(read_syslog_feed(spark, table_path(tables, "syslog_feed")))
    has_code = F.col("severity_code").isNotNull()
    measured = F.coalesce("cpu_pct", "mem_used_pct", "fs_used_pct").isNotNull()
    return history.intake(
        {
            "syslog": logs.select("*", F.col("ingested_at").alias("arrived_at"), has_code.alias("has_value")),
            "metrics": samples.select("*", F.col("ingested_at").alias("arrived_at"), measured.alias("has_value")),
            "feed": lines.withColumns({"arrived_at": F.col("received_at"), "has_value": has_code, "ts": F.when(F.col("reason").isNull(), F.col("ts"))}),
        }
    )


# Reference SQL (DuckDB) over the stored tables, for the reports above.

_BOTH = f"WITH s AS (SELECT * FROM ({SYSLOG_ROWS_SQL}) WHERE ts IS NOT NULL), m AS (SELECT * FROM ({METRIC_ROWS_SQL}) WHERE ts IS NOT NULL)"

HOST_SILENT_SPANS_SQL = f"""{_BOTH}
, e AS (SELECT DISTINCT hostname, ts FROM (SELECT hostname, ts FROM s UNION ALL SELECT hostname, ts FROM m) WHERE hostname IS NOT NULL AND ts <= {SQL_NOW})
, g AS (SELECT hostname, ts AS silent_from, lead(ts) OVER (PARTITION BY hostname ORDER BY ts) AS silent_until FROM e)
SELECT *, (epoch_us(coalesce(silent_until, {SQL_NOW})) - epoch_us(silent_from)) / 1e6 AS silent_seconds
FROM g WHERE coalesce(silent_until, {SQL_NOW}) - silent_from > INTERVAL 15 MINUTE"""

HOST_HOURLY_HISTORY_SQL = f"""{_BOTH}
, l AS (SELECT date_trunc('hour', ts) AS hour, hostname, count(*) AS events, count_if(coalesce(severity_code <= 3, false)) AS errors,
               count_if(coalesce(regexp_matches(message, 'failed password', 'i'), false)) AS failures
        FROM s WHERE hostname IS NOT NULL GROUP BY 1, 2)
, u AS (SELECT date_trunc('hour', ts) AS hour, hostname, count(*) AS samples, avg(cpu_pct) * 100.0 AS cpu_pct, avg(mem_used_pct) * 100.0 AS mem_used_pct,
               arg_max_null(fs_used_pct, (ts, doc_id, index_name)) FILTER (WHERE fs_mount = '/') * 100.0 AS root_disk_pct
        FROM m WHERE hostname IS NOT NULL GROUP BY 1, 2)
SELECT hour, hostname, coalesce(events, 0) AS events, coalesce(errors, 0) AS errors, coalesce(failures, 0) AS failures,
       coalesce(samples, 0) AS samples, cpu_pct, mem_used_pct, root_disk_pct
FROM l FULL JOIN u USING (hour, hostname)"""


def _reading_sql(name: str, value: str) -> str:
    """The newest reading of one measure at or before each event."""
    return f"""
, {name} AS (SELECT e.doc_id, e.index_name, arg_max({value}, (m.ts, m.doc_id, m.index_name)) AS pct, max(m.ts) AS at
        FROM e JOIN m ON m.hostname = e.hostname AND m.ts <= e.ts AND {value} IS NOT NULL {"AND fs_mount = '/'" if name == 'd' else ''} GROUP BY 1, 2)"""


ERROR_HOST_STATE_SQL = f"""{_BOTH}
, e AS (SELECT DISTINCT ON (doc_id, index_name) * FROM s WHERE severity_code <= 3 AND hostname IS NOT NULL)
{_reading_sql('c', 'm.cpu_pct')}{_reading_sql('r', 'm.mem_used_pct')}{_reading_sql('d', 'm.fs_used_pct')}
SELECT e.doc_id, e.index_name, e.ts, e.hostname, e.severity_code, e.message, c.pct * 100.0 AS cpu_pct, c.at AS cpu_ts,
       r.pct * 100.0 AS mem_used_pct, r.at AS mem_ts, d.pct * 100.0 AS root_disk_pct, d.at AS root_disk_ts,
       coalesce(round_even(greatest(c.pct, r.pct, d.pct) * 100.0 * 10.0, 0) / 10.0 > 75, false) AS overloaded
FROM e LEFT JOIN c USING (doc_id, index_name) LEFT JOIN r USING (doc_id, index_name) LEFT JOIN d USING (doc_id, index_name)"""

HOST_INVENTORY_SQL = f"""{_BOTH}
, a AS (SELECT hostname, host_ip, ts, doc_id, index_name, 1 AS log, 0 AS cpu, 0 AS mem, 0 AS disk FROM s UNION ALL
        SELECT hostname, host_ip, ts, doc_id, index_name, 0, (cpu_pct IS NOT NULL)::INT, (mem_used_pct IS NOT NULL)::INT,
               coalesce(fs_mount = '/' AND fs_used_pct IS NOT NULL, false)::INT FROM m)
, h AS (SELECT *, translate(trim(hostname, ' ' || chr(9) || chr(10) || chr(13)), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
        FROM a WHERE ts <= {SQL_NOW})
, i AS (SELECT host, count(DISTINCT ip) AS n FROM (SELECT host, unnest(string_split(host_ip, ',')) AS ip FROM h) WHERE ip <> '' GROUP BY host)
SELECT host, count(DISTINCT hostname) AS spellings, min(ts) AS first_seen, max(ts) AS last_seen,
       arg_max(host_ip, (ts, doc_id, index_name)) FILTER (WHERE host_ip IS NOT NULL) AS host_ip, coalesce(any_value(n), 0) AS addresses,
       sum(log) AS events, sum(cpu) AS cpu_samples, sum(mem) AS mem_samples, sum(disk) AS root_disk_samples,
       least(sum(log), sum(cpu), sum(mem), sum(disk)) = 0 AS blind_spot
FROM h LEFT JOIN i USING (host) WHERE host <> '' GROUP BY host"""

INTAKE_QUALITY_SQL = f"""
WITH a AS (
SELECT 'syslog' AS source, ingested_at AS arrived, doc_id, ts, hostname, severity_code IS NULL AS bare FROM ({SYSLOG_ROWS_SQL}) UNION ALL
SELECT 'metrics', ingested_at, doc_id, ts, hostname, coalesce(cpu_pct, mem_used_pct, fs_used_pct) IS NULL FROM ({METRIC_ROWS_SQL}) UNION ALL
SELECT 'feed', received_at, doc_id, ts, hostname, severity_code IS NULL FROM ({FEED_INGEST_SQL}) UNION ALL
SELECT 'feed', received_at, doc_id, NULL, NULL, NULL FROM ({FEED_QUARANTINE_SQL}))
SELECT source, CAST(arrived AS DATE) AS arrived_on, count(*) AS received, count(*) - count(DISTINCT doc_id) AS repeats, count_if(ts IS NULL) AS unusable,
       count_if(ts > arrived) AS early, count_if(ts < arrived - INTERVAL 24 HOUR) AS too_late,
       count_if(ts IS NOT NULL AND hostname IS NULL) AS no_hostname, count_if(ts IS NOT NULL AND bare) AS no_value
FROM a GROUP BY 1, 2"""

ERROR_SURGES_SQL = f"""{_BOTH}
, h AS (SELECT date_trunc('hour', ts) AS hour, hostname, count(DISTINCT doc_id) AS errors
        FROM s WHERE severity_code <= 3 AND hostname IS NOT NULL GROUP BY 1, 2)
, u AS (SELECT a.hour, a.hostname, a.errors, coalesce(sum(b.errors), 0) / 24.0 AS usual
        FROM h a LEFT JOIN h b ON b.hostname = a.hostname AND b.hour < a.hour AND b.hour >= a.hour - INTERVAL 24 HOUR
        WHERE a.hour >= {SQL_NOW} - INTERVAL 24 HOUR AND a.hour + INTERVAL 1 HOUR <= {SQL_NOW} GROUP BY ALL)
SELECT *, errors > usual + 3 * sqrt(greatest(usual, 1.0)) AS is_surge FROM u"""
