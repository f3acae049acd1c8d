"""Exact top-k search by inner product, with MaxScore.

Every dimension is a term, and its column of weights a list of postings. All candidates
are dealt out in blocks, and each block meets all queries, in parts. A query knows the
largest score each of its terms can add in the block. Terms that together add too little
to reach the query's k best are not essential: the essential ones are summed up for all
candidates first, and the others are looked up only where a candidate can still get
among the k best. The best of all blocks are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nodestar.llm.tables import read, staged
from nodestar.llm.whitening import matrix, scaled
from nodestar.session import ship_package

BLOCK_NUMBERS = 1 << 21       # weights of candidates in one task, and weights of queries
CANDIDATES, QUERIES = 4_096, 1_024   # that are scored at once
# The terms that aren't essential may add at most this share of the score to beat. A smaller
# share leaves fewer candidates to look up one by one, and more terms to sum up for all.
SHARE = 0.25


class Best:
    """The ``k`` best ids and scores of each query, falling; ties by smaller id."""

    def __init__(self, queries: int, k: int, kind: type):
        self.ids, self.scores = np.zeros((queries, k), np.int64), np.full((queries, k), -np.inf, kind)

    def least(self) -> np.ndarray:
        """The score that a further candidate has to beat."""
        return self.scores[:, -1]

    def add(self, query: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        asked = np.unique(query)
        row, rank = np.nonzero(self.scores[asked] > -np.inf)
        query = np.concatenate([asked[row], query])
        ids = np.concatenate([self.ids[asked[row], rank], ids])
        scores = np.concatenate([self.scores[asked[row], rank], scores])
        order = np.lexsort((ids, -scores, query))
        query, ids, scores = query[order], ids[order], scores[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        keep = rank < self.ids.shape[1]
        self.ids[query[keep], rank[keep]], self.scores[query[keep], rank[keep]] = ids[keep], scores[keep]


def search_block(ids: np.ndarray, x: np.ndarray, query_ids: np.ndarray, q: np.ndarray, k: int) -> Best:
    """The ``k`` rows of ``x`` with the largest product with each row of ``q``, but for those with the query's id.

    ``ids`` must rise: a later candidate then needs more than the k-th best score.
    """
    best, row = Best(len(q), k, x.dtype), np.arange(len(q))
    bounds = np.maximum(q * x.max(axis=0), q * x.min(axis=0))
    order = np.argsort(bounds, axis=1, kind="stable")
    rising = np.cumsum(np.take_along_axis(bounds, order, axis=1), axis=1)
    at, size = 0, 4 * k       # a short start gives a score to beat early
    while at < len(x):
        part, part_ids = x[at:at + size], ids[at:at + size]
        least = best.least()
        others = np.empty(bounds.shape, dtype=bool)
        np.put_along_axis(others, order, rising <= SHARE * least[:, None], axis=1)
        can_add = np.where(others, bounds, 0).sum(axis=1)
        score = np.where(others, 0, q) @ part.T
        i, j = np.nonzero((score + can_add[:, None] > least[:, None]) & (query_ids[:, None] != part_ids))
        score = score[i, j]
        for term in order.T[::-1]:           # those that can add most first
            look = others[row, term]
            if len(i) and look.any():
                can_add = can_add - np.where(look, bounds[row, term], 0)
                score = score + np.where(look[i], q[i, term[i]] * part[j, term[i]], 0)
                competes = score + can_add[i] > least[i]
                i, j, score = i[competes], j[competes], score[competes]
        best.add(i, part_ids[j], score)
        at, size = at + size, min(2 * size, CANDIDATES)
    return best


def top_products(vectors: DataFrame, query_every: int, k: int = 20, scale: int = 64) -> DataFrame:
    """The ``k`` other rows with the largest inner product for each ``vec_id`` divisible by ``query_every``.

    Components are taken times ``scale``, rounded down to whole numbers. Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the smaller id, and
    a query has fewer results only if there are fewer candidates. Rows without an id
    and rows whose vector is null, holds null or non-finite components or hasn't the table's
    most common length take no part. Ids are taken to be unique. Scores beyond 64 bits
    are held at its limits.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = staged(scaled(vectors.where(F.col("vec_id").isNotNull()), scale).select(
        F.col("vec_id").cast("long").alias("id"), "x"), "scaled-vectors")
    asks = F.col("id") % query_every == 0
    numbers, asked = rows.agg(F.sum(F.size("x")), F.sum(F.when(asks, F.size("x")))).first()
    blocks = max(-(-(numbers or 0) // BLOCK_NUMBERS), spark.sparkContext.defaultParallelism)
    parts = max(-(-(asked or 0) // BLOCK_NUMBERS), 1)
    dealt = lambda n: F.pmod(F.xxhash64("id"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    candidates = rows.select(dealt(blocks).alias("block"), every(parts).alias("part"), "id", "x", F.lit(False).alias("asks"))
    queries = rows.where(asks).select(every(blocks).alias("block"), dealt(parts).alias("part"), "id", "x",
                                      F.lit(True).alias("asks"))

    def search(table: pa.Table) -> pa.Table:
        ids, asking, x = table["id"].to_numpy(), table["asks"].to_numpy(), matrix(table["x"].combine_chunks())
        largest = max(abs(int(x.min())), abs(int(x.max())))
        x = x.astype(float if largest ** 2 * x.shape[1] < 2 ** 53 else np.longdouble)   # exact either way
        held = np.flatnonzero(~asking)
        held = held[np.argsort(ids[held], kind="stable")]
        found = {"query_id": [], "vec_id": [], "score": []}
        for at in range(0, asking.sum() if len(held) else 0, QUERIES):
            now = np.flatnonzero(asking)[at:at + QUERIES]
            best = search_block(ids[held], x[held], ids[now], x[now], k)
            row, rank = np.nonzero(best.scores > -np.inf)
            found["query_id"].append(ids[now][row])
            found["vec_id"].append(best.ids[row, rank])
            found["score"].append(np.clip(best.scores[row, rank], -2.0 ** 63, np.nextafter(2.0 ** 63, 0)).astype(np.int64))
        return pa.table({name: np.concatenate([np.empty(0, np.int64), *values]) for name, values in found.items()})

    found = candidates.unionByName(queries).groupBy("block", "part").applyInArrow(
        search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_top_products(spark: SparkSession, root: str) -> DataFrame:
    """The twenty largest inner products for every twentieth row of ``embeddings``."""
    return top_products(read(spark, root, "embeddings"), query_every=20)


# What embedding_top_products computes, as one statement over the table embeddings.
TOP_PRODUCTS_SQL = """
with scaled as (
    select vec_id, list_transform(embedding, lambda c: floor(64 * c::double)) as x
    from embeddings
    where embedding is not null and len(list_filter(embedding, lambda c: c is null or not isfinite(c))) = 0),
scored as (
    select q.vec_id as query_id, c.vec_id, list_inner_product(q.x, c.x)::bigint as score
    from scaled q join scaled c on q.vec_id != c.vec_id where q.vec_id % 20 = 0)
select query_id, row_number() over (partition by query_id order by score desc, vec_id)::int as rank, vec_id, score
from scored qualify rank <= 20
"""
