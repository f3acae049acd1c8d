"""Connected groups of linked ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nodestar.llm.tables import staged


def connect(links: DataFrame) -> DataFrame:
    """``id`` and ``root``, the smallest id it is connected to, for every linked id but the roots.

    Each round links every id to the smallest id among its neighbours, first those
    above it and then those below, until nothing changes. Neighbours are only
    reduced to their minimum, so an id with very many links needs no group of rows,
    and long chains shrink by a factor each round.
    """
    edges = staged(links.select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("root")).where(
        "id != root").distinct(), "edges")
    state = fingerprint(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("root").alias("id"), F.col("id").alias("root")))
        lowest = both.groupBy("id").agg(F.min("root").alias("low")).select("id", F.least("id", "low").alias("low"))
        above = both.join(lowest, "id").where("root > id").select(F.col("root").alias("id"), F.col("low").alias("root"))
        lowest = above.groupBy("id").agg(F.min("root").alias("low"))
        below = above.join(lowest, "id").where("root != low").select(
            F.col("root").alias("id"), F.col("low").alias("root"))
        edges = staged(below.unionByName(lowest.withColumnRenamed("low", "root")).distinct(), "edges")
        before, state = state, fingerprint(edges)
        if state == before:
            return edges


def fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("id", "root"))).first())
