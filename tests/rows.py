"""Building small stored-document tables by hand for edge-case tests.

Every host, address and message here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from fleetlens import schemas

UTC = dt.timezone.utc
NOW = "2026-03-08T00:00:00Z"
NOW_DT = dt.datetime(2026, 3, 8, tzinfo=UTC)


def iso(delta: dt.timedelta, fraction: bool = False) -> str:
    """ISO text of ``NOW + delta`` in UTC with a trailing Z."""
    t = NOW_DT + delta
    return t.strftime("%Y-%m-%dT%H:%M:%S") + (t.strftime(".%f") if fraction else "") + "Z"


def syslog_doc(
    doc_id: int,
    at: str | None,
    host: str | None = "srv-1",
    ip: str | None = "10.0.0.1",
    code: int | None = 6,
    name: str | None = "Informational",
    message: str | None = "ok",
    index: str = "syslog-2026.03.07",
    ingested: dt.datetime | None = None,
    log_null: bool = False,
    host_null: bool = False,
):
    host_v = None if host_null else (host, ip)
    log_v = None if log_null else ((( code, name),),)
    return (doc_id, index, ingested or NOW_DT, at, message, host_v, log_v)


def syslog_docs(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, schemas.SYSLOG_DOCS)


def metric_doc(
    doc_id: int,
    at: str | None,
    host: str | None = "srv-1",
    ip: str | None = "10.0.0.1",
    cpu: float | None = None,
    mem: float | None = None,
    fs: float | None = None,
    mount: str | None = None,
    index: str = "metricbeat-2026.03.07",
):
    system = (
        None if cpu is None else (((cpu,),),),
        None if mem is None else (((mem,),),),
        None if fs is None and mount is None else ((fs,), mount),
    )
    return (doc_id, index, NOW_DT, at, (host, ip), system)


def metric_docs(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, schemas.METRIC_DOCS)
