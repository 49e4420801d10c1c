"""Writing job outputs: Parquet tables, optionally partitioned by UTC day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.functions.times import utc_day


def write_table(df: DataFrame, path: str, by_day: str | None = None) -> None:
    """Write ``df`` as Parquet at ``path``, replacing what the job wrote before.

    With ``by_day`` naming a timestamp column, the table is partitioned by
    that column's UTC day, so readers of a time range prune whole days.
    Rows with a null time go to the ``__HIVE_DEFAULT_PARTITION__`` folder.
    Rows of a day are brought together first, and large days stay split.
    """
    if by_day:
        df.withColumn("day", utc_day(by_day)).hint("rebalance", "day").write.mode("overwrite").partitionBy("day").parquet(path)
    else:
        df.write.mode("overwrite").parquet(path)


def replace_days(df: DataFrame, path: str, by_day: str) -> None:
    """Write ``df`` as Parquet partitioned by the UTC day of ``by_day``, replacing only the days that it has rows of."""
    dated = df.withColumn("day", utc_day(by_day)).hint("rebalance", "day")
    dated.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)


def read_table(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """A written table with exactly ``columns`` (a day partition column dropped)."""
    return spark.read.parquet(path).select(*columns)
