"""End-to-end reports and batch jobs over a folder of stored tables.

Each report takes a session and a folder holding ``syslog_docs``,
``metric_docs`` and ``syslog_feed`` and returns a DataFrame. Reports over a
stored snapshot are evaluated as of a fixed instant (``REPORT_NOW``) so a
rerun gives the same answer; every report takes ``now`` to evaluate at
another instant.
"""
