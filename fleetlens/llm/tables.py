"""Reading corpus tables and writing intermediate ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.session import scratch_path


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` (a file or a folder of files) in ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared scratch folder and read back.

    Later steps read the written rows, so a lost executor costs a re-read and
    not a re-computation, and every reader sees the same rows.
    """
    spark = df.sparkSession
    path = scratch_path(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def bucketed(df: DataFrame, key: str, purpose: str) -> DataFrame:
    """As ``written``, in buckets of ``key``: joins and groups by it do not move the rows again."""
    spark = df.sparkSession
    path = scratch_path(spark, purpose)
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    table = f"{purpose}_{path.rsplit('/', 1)[-1]}"
    df.repartition(buckets, key).write.format("parquet").option("compression", "zstd").option("path", path).bucketBy(buckets, key).sortBy(key).saveAsTable(table)
    return spark.table(table)


def joined_to_groups(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """``rows`` with the columns of their group, where one group may hold much of all rows.

    ``groups`` has one row per ``key`` and in ``size`` its number of rows.
    Groups of over a thousandth of all rows, fewer than a thousand, are
    broadcast; only the rows of the others are shuffled.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    large, others = groups.where(F.col(size) * 1000 > total), groups.where(F.col(size) * 1000 <= total)
    spread = rows.join(F.broadcast(large), key)
    rest = rows.join(F.broadcast(large.select(key)), key, "left_anti")
    return spread.unionByName(rest.join(others, key))
