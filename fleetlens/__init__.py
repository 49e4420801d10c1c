"""fleetlens: log and host-metric analytics for an infrastructure fleet, on Spark.

The library turns stored syslog documents, host metric samples and a raw feed
of arriving syslog lines into the figures an operations dashboard shows:
per-host health boards with threshold flags, per-minute resource and severity
series, failed SSH login rankings, severity breakdowns and searchable
network-device views. Every operator is a ``DataFrame -> DataFrame`` function
built from Spark's own expressions, so Catalyst prunes, pushes down and
aggregates map-side before any shuffle.

Layout:

* ``sources``    reading the stored document tables and the raw feed
* ``functions``  column expressions: time parsing, text matching, rounding
* ``operators``  composable transformations: ingest, filters, rankings,
                 security, syslog, device and health analyses
* ``plans``      end-to-end reports and batch jobs over a folder of tables
* ``streaming``  Structured Streaming jobs that keep tables current
"""

__version__ = "0.1.0"
