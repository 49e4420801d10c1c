"""Keeping one current version per syslog document.

Versions of a document come from the stored table (arrival = when the store
received the copy) and from the feed (arrival = when the line was received).
The current version is the one with the latest arrival; on equal arrival a
feed line beats a stored copy, then the larger line id, then the larger
index name. "Latest wins" is associative and idempotent, so merging a batch
twice, or in any order, gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UPSERT_COLUMNS = [
    "doc_id",
    "index_name",
    "ts",
    "hostname",
    "host_ip",
    "severity_code",
    "severity_name",
    "message",
    "arrival",
]

_VERSION_FIELDS = [c for c in UPSERT_COLUMNS if c != "doc_id"]

# Ranks of the two sources when arrivals are equal.
STORED, FEED = 0, 1


def stored_versions(stored_rows: DataFrame) -> DataFrame:
    """Stored flat rows (with ``ingested_at``) as candidate versions."""
    return stored_rows.select(
        *[c for c in UPSERT_COLUMNS if c != "arrival"],
        F.col("ingested_at").alias("arrival"),
        F.lit(STORED).alias("source_rank"),
        F.lit(None).cast("long").alias("line_id"),
    )


def feed_versions(feed_rows: DataFrame) -> DataFrame:
    """Usable feed lines as candidate versions."""
    return feed_rows.select(
        *[c for c in UPSERT_COLUMNS if c != "arrival"],
        F.col("received_at").alias("arrival"),
        F.lit(FEED).alias("source_rank"),
        F.col("line_id"),
    )


def latest_versions(candidates: DataFrame) -> DataFrame:
    """One row per document id: its winning version, keeping the tie-break keys.

    ``max_by`` reduces map-side, so many copies of one document collapse
    before the shuffle.
    """
    order = F.struct(
        "arrival", "source_rank", F.coalesce("line_id", F.lit(-1)).alias("line"), "index_name"
    )
    winner = F.max_by(F.struct(*_VERSION_FIELDS, "source_rank", "line_id"), order)
    return candidates.groupBy("doc_id").agg(winner.alias("v")).select("doc_id", "v.*")


def upsert(candidates: DataFrame) -> DataFrame:
    """The current table: one row per document id in the output columns."""
    return latest_versions(candidates).select(*UPSERT_COLUMNS)


def apply_changes(base: DataFrame, changes: DataFrame) -> DataFrame:
    """``base`` (one version per document) with newer ``changes`` merged in.

    Documents without a change are taken from ``base`` as they are; only the
    documents that changed are grouped, together with their base version.
    Both joins are on ``doc_id`` (null-safe), and Spark picks their kind from
    the size of the changed ids. Both inputs carry the tie-break columns of
    ``latest_versions``.
    """
    keys = changes.select(F.col("doc_id").alias("_changed")).distinct()
    same_doc = F.col("doc_id").eqNullSafe(F.col("_changed"))
    untouched = base.join(keys, same_doc, "left_anti")
    touched = base.join(keys, same_doc, "left_semi")
    return untouched.unionByName(latest_versions(touched.unionByName(changes)))
