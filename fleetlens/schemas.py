"""Explicit, all-nullable schemas for stored documents and the flat tables.

Documents are read with these schemas instead of inference, so a missing field
is a null column, nested schema pruning reads only the leaves a job touches,
and every run sees the same types.
"""

from pyspark.sql import types as T

_S = T.StringType()
_I = T.IntegerType()
_L = T.LongType()
_D = T.DoubleType()
_TS = T.TimestampType()


def _struct(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


HOST = _struct(("hostname", _S), ("ip", _S))

SEVERITY = _struct(("code", _I), ("name", _S))
LOG = _struct(("syslog", _struct(("severity", SEVERITY))))

SYSTEM = _struct(
    ("cpu", _struct(("total", _struct(("norm", _struct(("pct", _D))))))),
    ("memory", _struct(("actual", _struct(("used", _struct(("pct", _D))))))),
    ("filesystem", _struct(("used", _struct(("pct", _D))), ("mount_point", _S))),
)

# Stored syslog documents: one row per stored copy of a ``syslog-*`` document.
SYSLOG_DOCS = _struct(
    ("doc_id", _L),
    ("index_name", _S),
    ("ingested_at", _TS),
    ("at_timestamp", _S),
    ("message", _S),
    ("host", HOST),
    ("log", LOG),
)

# Stored metric samples: one row per stored ``metricbeat-*`` sample.
METRIC_DOCS = _struct(
    ("doc_id", _L),
    ("index_name", _S),
    ("ingested_at", _TS),
    ("at_timestamp", _S),
    ("host", HOST),
    ("system", SYSTEM),
)

# Raw feed of syslog lines as they arrive; ``body`` is the document as JSON text.
SYSLOG_FEED = _struct(
    ("line_id", _L),
    ("received_at", _TS),
    ("index_name", _S),
    ("doc_id", _L),
    ("body", _S),
)

# The JSON body of a syslog document, as sent to the store. ``host.ip`` is read
# as text: a list arrives as its JSON text and is normalised afterwards.
SYSLOG_BODY = _struct(
    ("@timestamp", _S),
    ("message", _S),
    ("host", HOST),
    ("log", LOG),
)

# JSON metric documents (the ``_source`` form, before storage).
METRIC_BODY = _struct(
    ("@timestamp", _S),
    ("host", HOST),
    ("system", SYSTEM),
)

# Flat tables produced by ingestion.
SYSLOG_ROWS = _struct(
    ("doc_id", _L),
    ("index_name", _S),
    ("ts", _TS),
    ("hostname", _S),
    ("host_ip", _S),
    ("severity_code", _I),
    ("severity_name", _S),
    ("message", _S),
)

METRIC_ROWS = _struct(
    ("doc_id", _L),
    ("index_name", _S),
    ("ts", _TS),
    ("hostname", _S),
    ("host_ip", _S),
    ("cpu_pct", _D),
    ("mem_used_pct", _D),
    ("fs_used_pct", _D),
    ("fs_mount", _S),
)
