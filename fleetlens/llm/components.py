"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.tables import written


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "to"))).first())


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked to, for every linked node.

    ``links`` has two columns of one type. Each round ties the neighbours of a
    node to the smallest among them, first the larger ones, then the smaller
    ones, until every component is a star around its smallest node. That takes
    about as many rounds as the logarithm of the longest chain. Nodes without
    a link to another node are not returned.
    """
    a, b = links.columns
    edges = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to"))
    edges, before = written(edges.distinct(), "links"), None
    while (state := _state(edges)) != before:
        before = state
        both = edges.union(edges.select("to", "node"))
        least = both.groupBy("node").agg(F.min("to").alias("least")).select("node", F.least("node", "least").alias("least"))
        larger = both.join(least, "node").where("to > node").select(F.col("to").alias("node"), F.col("least").alias("to")).distinct()
        least = larger.groupBy("node").agg(F.min("to").alias("least"))
        smaller = larger.join(least, "node").where("to > least").select(F.col("to").alias("node"), F.col("least").alias("to"))
        edges = written(smaller.union(least.select("node", F.col("least").alias("to"))).distinct(), "links")
    stars = edges.withColumnRenamed("to", "component")
    return stars.union(stars.select("component", "component").distinct())
