"""Exact duplicates, found through a persistent index of text digests.

The index is a table of digests in buckets, each sorted by digest. The digests
of new documents are shuffled to the same buckets and merged with them: those
that the index does not have yet are appended, so the document that brought a
text first stays for it. The index itself is never moved or rewritten.
"""

from __future__ import annotations

import string
from hashlib import sha1

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.tables import joined_to_groups, written
from fleetlens.session import scratch_path

# Parts in which a table of documents is added to a new index, the largest ids first.
BATCHES = 4


def digests(docs: DataFrame) -> DataFrame:
    """doc_id, ``row`` (a number of its own) and ``digest`` (SHA-256 of the text with A-Z in lower case) of every row.

    A null text is an empty one.
    """
    normal = F.translate(F.coalesce("text", F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return docs.select("doc_id", F.monotonically_increasing_id().alias("row"), F.unhex(F.sha2(normal.cast("binary"), 256)).alias("digest"))


class DigestIndex:
    """The digests of all texts added so far, each with the document that stays for it.

    ``path`` is a folder in shared storage; an index that lies there already is
    opened. ``buckets`` belongs to the index and must be the same each time.
    By default it is the session's number of shuffle partitions: with fewer,
    Spark would shuffle the index too.
    """

    def __init__(self, spark: SparkSession, path: str, id_type: str = "bigint", buckets: int | None = None):
        self.spark = spark
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.table = f"digest_index_{sha1(path.encode()).hexdigest()[:20]}"
        self.path = path
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, keep_id {id_type}, keep_row BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{path}'"
        )

    def entries(self) -> DataFrame:
        """digest, keep_id and keep_row of every text."""
        return self.spark.table(self.table)

    def add(self, batch: DataFrame) -> None:
        """Appends the texts of ``batch`` (see ``digests``) that the index does not have.

        Of equal texts in one batch the row with the largest doc_id stays, one
        without an id only if all are. A batch added again changes nothing.
        """
        kept = batch.groupBy("digest").agg(F.max(F.struct("doc_id", "row")).alias("kept"))
        new = kept.join(self.entries().hint("merge"), "digest", "left_anti").select("digest", F.col("kept.doc_id").alias("keep_id"), F.col("kept.row").alias("keep_row"))
        new.write.format("parquet").option("path", self.path).mode("append").bucketBy(self.buckets, "digest").sortBy("digest").saveAsTable(self.table)


def by_falling_id(marked: DataFrame, parts: int) -> list[DataFrame]:
    """``marked`` in ``parts`` ranges of doc_id of about equal size, the largest ids first and null ids last."""
    shares = ", ".join(str(i / parts) for i in range(1, parts))
    cuts = marked.selectExpr(f"approx_percentile(doc_id, array({shares}))").first()[0] if parts > 1 else None
    cuts = sorted(set(cuts or []), reverse=True)
    uppers = [F.lit(True), *(F.col("doc_id") <= cut for cut in cuts)]
    lowers = [*(F.col("doc_id") > cut for cut in cuts), F.lit(True)]
    ranges = [marked.where(low & high) for low, high in zip(lowers, uppers)]
    return [*ranges, marked.where("doc_id IS NULL")] if cuts else ranges


def duplicates(docs: DataFrame, index: DigestIndex | None = None, batches: int = BATCHES) -> DataFrame:
    """For every row of ``docs`` the document that stays for its text.

    Returns doc_id, keep_id, group_size (rows of ``docs`` with the text), kept
    and ``digest``. Documents are added to ``index``, a new one if absent, in
    ``batches`` from the largest doc_id to the smallest, so of equal new texts
    the largest id stays; a text that the index had before stays where it was.
    Exactly one row per new text is kept, also among repeated rows. Null texts
    equal empty ones. An empty table gives no rows, and other columns are
    ignored. doc_id must be a number.
    """
    spark, id_type = docs.sparkSession, docs.schema["doc_id"].dataType.simpleString()
    index = index or DigestIndex(spark, scratch_path(spark, "digest-index"), id_type)
    marked = written(digests(docs), "digests")
    for batch in by_falling_id(marked, batches):
        index.add(batch)
    sizes = marked.groupBy("digest").agg(F.count("*").alias("group_size"))
    groups = written(sizes.join(index.entries().hint("merge"), "digest"), "digest-groups")
    named = joined_to_groups(marked, groups, "digest", "group_size")
    kept = F.col("row").eqNullSafe(F.col("keep_row")) & F.col("doc_id").eqNullSafe(F.col("keep_id"))
    return named.select("doc_id", "keep_id", "group_size", kept.alias("kept"), "digest")
