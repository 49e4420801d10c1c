"""Security page reports: failed and accepted SSH logins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import approx, logins, security
from fleetlens.operators.ranking import newest
from fleetlens.plans.common import (
    DEFAULT_RANGE,
    REPORT_NOW,
    SQL_NOW,
    parses,
    sql_window,
    syslog,
    syslog_unchecked,
    syslog_window,
    with_syslog,
)

TOP_K = 10
SYSLOG_CAP = 2000


def ssh_failure_count(spark: SparkSession, tables: str, now=REPORT_NOW, range_label=DEFAULT_RANGE) -> DataFrame:
    """Failed SSH password attempts in the trailing range: the page's headline."""
    return security.failure_count(syslog_window(spark, tables, now, range_label))


def ssh_recent_failures(spark: SparkSession, tables: str, now=REPORT_NOW, range_label=DEFAULT_RANGE) -> DataFrame:
    """Every failed attempt in the range, newest first, numbered."""
    return security.recent_failures(syslog_window(spark, tables, now, range_label))


def top_failed_hosts(
    spark: SparkSession, tables: str, now=REPORT_NOW, range_label=DEFAULT_RANGE, k: int = TOP_K
) -> DataFrame:
    """The ``k`` hosts logging the most failed SSH password attempts."""
    return security.top_failed_hosts(syslog_window(spark, tables, now, range_label), k)


def failures_by_host(spark: SparkSession, tables: str, now=REPORT_NOW, range_label=DEFAULT_RANGE) -> DataFrame:
    """Failed attempts per reporting host, for every host with one."""
    return security.failures_by_host(syslog_window(spark, tables, now, range_label))


def top_failed_hosts_capped(
    spark: SparkSession,
    tables: str,
    now=REPORT_NOW,
    range_label=DEFAULT_RANGE,
    cap: int = SYSLOG_CAP,
    k: int = TOP_K,
) -> DataFrame:
    """Top failing hosts among only the newest ``cap`` rows of the range.

    This is how the dashboard computes the chart: it fetches the newest rows
    of all severities first and matches messages afterwards.
    """
    capped = newest(syslog_window(spark, tables, now, range_label), cap).drop("rk")
    return security.top_failed_hosts(capped, k)


def failures_by_minute(spark: SparkSession, tables: str, now=REPORT_NOW, range_label=DEFAULT_RANGE) -> DataFrame:
    """Failed attempts per minute, to spot bursts of password guessing."""
    return security.failures_by_minute(syslog_window(spark, tables, now, range_label))


def failures_by_range(spark: SparkSession, tables: str, now=REPORT_NOW) -> DataFrame:
    """Failed attempts and failing hosts over each of the four trailing ranges."""
    return security.failures_by_range(syslog_unchecked(spark, tables, now, "24h"), now, parsed=parses(tables))


def ssh_accepted_logins(spark: SparkSession, tables: str, now=REPORT_NOW, range_label=DEFAULT_RANGE) -> DataFrame:
    """Accepted SSH logins (password or public key) per host."""
    return security.accepted_logins_by_host(syslog_window(spark, tables, now, range_label))


def ssh_attack_sources(spark: SparkSession, tables: str, now=REPORT_NOW, range_label=DEFAULT_RANGE) -> DataFrame:
    """Failed attempts per source address, with the hosts and users that each one tried."""
    return logins.attack_sources(syslog_window(spark, tables, now, range_label))


def ssh_logins_after_failures(spark: SparkSession, tables: str, now=REPORT_NOW) -> DataFrame:
    """Accepted password logins within an hour of failed attempts for the same user and host: guesses that may have succeeded."""
    return logins.logins_after_failures(syslog(spark, tables), now)


def approx_top_failed_hosts(spark: SparkSession, tables: str, k: int = TOP_K) -> DataFrame:
    """The top failing hosts over the whole stored span, in one pass."""
    return approx.top_failed_hosts_estimate(syslog(spark, tables), k)


# Reference SQL (DuckDB) over the stored tables, for the reports above.

_FAIL = "regexp_matches(message, 'failed password', 'i')"

SSH_FAILURE_COUNT_SQL = with_syslog(f"SELECT count(*) AS failures FROM s WHERE {sql_window()} AND {_FAIL}")

SSH_RECENT_FAILURES_SQL = with_syslog(f"""
SELECT row_number() OVER (ORDER BY ts DESC, doc_id DESC, index_name DESC) AS rk, ts, hostname, message, doc_id
FROM s WHERE {sql_window()} AND {_FAIL}""")

FAILURES_BY_HOST_SQL = with_syslog(f"""
SELECT hostname, count(*) AS failures FROM s
WHERE {sql_window()} AND {_FAIL} AND hostname IS NOT NULL GROUP BY hostname""")

TOP_FAILED_HOSTS_SQL = with_syslog(f"""
SELECT CAST(row_number() OVER (ORDER BY failures DESC, hostname) AS INTEGER) AS rk, hostname, failures
FROM (SELECT hostname, count(*) AS failures FROM s
      WHERE {sql_window()} AND {_FAIL} AND hostname IS NOT NULL GROUP BY hostname)
ORDER BY failures DESC, hostname LIMIT {TOP_K}""")

TOP_FAILED_HOSTS_CAPPED_SQL = with_syslog(f"""
, capped AS (SELECT * FROM s WHERE {sql_window()}
             ORDER BY ts DESC, doc_id DESC, index_name DESC LIMIT {SYSLOG_CAP})
SELECT CAST(row_number() OVER (ORDER BY failures DESC, hostname) AS INTEGER) AS rk, hostname, failures
FROM (SELECT hostname, count(*) AS failures FROM capped
      WHERE {_FAIL} AND hostname IS NOT NULL GROUP BY hostname)
ORDER BY failures DESC, hostname LIMIT {TOP_K}""")

FAILURES_BY_MINUTE_SQL = with_syslog(f"""
SELECT date_trunc('minute', ts) AS time_bucket, count(*) AS failures, count(DISTINCT hostname) AS hosts
FROM s WHERE {sql_window()} AND {_FAIL} GROUP BY 1""")

FAILURES_BY_RANGE_SQL = with_syslog(f"""
SELECT r.label AS range_label,
       count(s.ts) AS failures, count(DISTINCT s.hostname) AS hosts
FROM (VALUES ('15m', 0.25), ('1h', 1), ('6h', 6), ('24h', 24)) r(label, hours)
LEFT JOIN s ON s.ts BETWEEN TIMESTAMP '2026-03-08 00:00:00' - to_seconds(CAST(r.hours * 3600 AS BIGINT))
                        AND TIMESTAMP '2026-03-08 00:00:00' AND {_FAIL.replace('message', 's.message')}
GROUP BY r.label""")

SSH_ACCEPTED_LOGINS_SQL = with_syslog(f"""
SELECT hostname, count(*) AS accepted FROM s
WHERE {sql_window()} AND regexp_matches(message, 'accepted (password|publickey)', 'i') AND hostname IS NOT NULL
GROUP BY hostname""")

APPROX_TOP_FAILED_HOSTS_SQL = with_syslog("""
SELECT CAST(row_number() OVER (ORDER BY failures DESC, hostname) AS INTEGER) AS rk, hostname,
       CAST(failures AS DOUBLE) AS failures_estimate
FROM (SELECT hostname, count(*) AS failures FROM s
      WHERE regexp_matches(message, 'failed password', 'i') AND hostname IS NOT NULL GROUP BY hostname)
ORDER BY failures DESC, hostname LIMIT 10""")


def _login_sql(kind: str) -> str:
    """``logins``: the rows of one kind of password message with their user and source, read by position rather than by pattern."""
    words = f"{kind} password for "
    return f"""
, start AS (SELECT *, contains(lower(message), '{words}') AS complete,
                   substr(message, strpos(lower(message), '{words}') + {len(words)}) AS rest
            FROM s WHERE contains(lower(message), '{kind} password'))
, named AS (SELECT * REPLACE (CASE WHEN starts_with(lower(rest), 'invalid user ') THEN substr(rest, 14) ELSE rest END AS rest) FROM start)
, cut AS (SELECT *, strpos(reverse(lower(rest)), ' morf ') AS tail FROM named)
, parts AS (SELECT *, complete AND tail > 0 AS whole, regexp_extract(right(rest, tail - 1), '^[^ \\t\\r\\n]*') AS found FROM cut)
, logins AS (SELECT *, CASE WHEN whole AND found <> '' THEN found END AS source,
                    CASE WHEN whole AND found <> '' THEN left(rest, length(rest) - tail - 5) END AS user_name FROM parts)"""


SSH_ATTACK_SOURCES_SQL = with_syslog(f"""{_login_sql('failed')}
SELECT source, count(*) AS attempts, count(DISTINCT hostname) AS hosts, count(DISTINCT user_name) AS users,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM logins WHERE {sql_window()} GROUP BY source""")

SSH_LOGINS_AFTER_FAILURES_SQL = f"""
WITH failed AS ({with_syslog(_login_sql('failed') + " SELECT * FROM logins")}),
accepted AS ({with_syslog(_login_sql('accepted') + " SELECT * FROM logins")})
SELECT a.hostname, a.user_name, a.source, a.ts, count(DISTINCT f.doc_id) AS failures_before,
       count(DISTINCT f.doc_id) FILTER (WHERE f.source = a.source) AS same_source, max(f.ts) AS last_failure_ts
FROM (SELECT DISTINCT hostname, user_name, source, ts FROM accepted
      WHERE source IS NOT NULL AND hostname IS NOT NULL AND ts <= {SQL_NOW}) a
JOIN failed f ON f.hostname = a.hostname AND f.user_name = a.user_name AND f.ts < a.ts AND f.ts >= a.ts - INTERVAL 1 HOUR
GROUP BY ALL"""
