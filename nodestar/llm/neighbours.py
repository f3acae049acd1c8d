"""Nearest vectors by several shifted space-filling curves.

Each ordering projects the vectors to a few random directions, shifts them and puts
them in the order of a Hilbert curve, on which near vectors tend to lie near each
other. An ordering is cut into key ranges of equal size; a query is compared with all
vectors in its own range and the ranges beside it, by their exact cosine. Vectors are
dealt out in blocks that hold all orderings, so each is sent once and not once an ordering.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from nodestar.llm.tables import map_columns, read, staged
from nodestar.session import ship_package

ORDERINGS = 20          # more orderings or fewer ranges raise recall, and cost
RANGES = 32
AXES, AXIS_BITS = 8, 6
BLOCK = 2_048           # vectors that are compared in one task
QUERIES = 65_536        # with so many queries


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each row of grid coordinates below ``2 ** bits``."""
    x = [c.astype(np.int64) for c in cells.T]
    for level in reversed(range(1, bits)):  # undo the turns of each level, largest cells first
        low = (1 << level) - 1
        for i in range(len(x)):
            set_here = x[i] >> level & 1 == 1
            swap = np.where(set_here, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(set_here, low, swap)
            x[i] ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for level in reversed(range(1, bits)):
        flip ^= np.where(x[-1] >> level & 1 == 1, (1 << level) - 1, 0)
    key = np.zeros_like(x[0])
    for level in reversed(range(bits)):
        for axis in x:
            key = key << 1 | (axis ^ flip) >> level & 1
    return key


def curve_keys(vectors: np.ndarray, orderings: int) -> np.ndarray:
    """The key of each unit vector in each ordering."""
    keys = []
    for ordering in range(orderings):
        random = np.random.default_rng(ordering)
        directions = np.linalg.qr(random.normal(size=(vectors.shape[1], min(AXES, vectors.shape[1]))))[0]
        spread = vectors @ directions * np.sqrt(vectors.shape[1])   # about one unit of deviation an axis
        place = (np.clip(spread / 5 + 0.5, 0, 1) + random.random(directions.shape[1])) / 2
        keys.append(hilbert_keys(np.minimum(place * (1 << AXIS_BITS), (1 << AXIS_BITS) - 1), AXIS_BITS))
    return np.stack(keys, axis=1)


def cosines(x: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine of the rows ``a`` and ``b`` of ``x``, summed in the order of the components.

    So a pair has the same score wherever it is compared, and equal scores are ties.
    """
    dot, lengths = np.zeros(len(a)), np.zeros(len(x))
    for component in x.T:
        dot += component[a] * component[b]
        lengths += component * component
    lengths = np.sqrt(lengths)
    return dot / lengths[a] / lengths[b]


def nearest_in_block(x: np.ndarray, ids: np.ndarray, ranges: np.ndarray, asking: np.ndarray, near: np.ndarray,
                     n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``n`` rows of ``near`` with the largest cosine for each of ``asking``; ties go to the smaller id.

    Rows are compared if some ordering has them in the same range or in adjacent ones.
    """
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    margin = 8 * (x.shape[1] + 8) * np.finfo(float).eps   # more than rounding moves a product of unit vectors
    pairs = [np.empty(0, np.int64)]
    for place in ranges.T:
        for here in range(RANGES):
            a, b = asking[np.abs(place[asking] - here) <= 1], near[place[near] == here]
            if len(a) and len(b):
                about = unit[a] @ unit[b].T
                last = max(0, len(b) - n)
                i, j = np.nonzero(about >= np.partition(about, last, axis=1)[:, last:last + 1] - margin)
                pairs.append(a[i] * len(x) + b[j])
    a, b = np.divmod(np.unique(np.concatenate(pairs)), len(x))
    score = cosines(x, a, b)
    order = np.lexsort((ids[b], -score, a))
    a, b, score = a[order], b[order], score[order]
    best = np.arange(len(a)) - np.searchsorted(a, a) < n
    return ids[a[best]], ids[b[best]], score[best]


def usable(vectors: DataFrame) -> DataFrame:
    """``id`` and ``vector`` of rows that have a direction, in the table's most common dimension."""
    rows = vectors.select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").cast("array<double>").alias("vector"))
    size = rows.agg(F.mode(F.size("vector"))).first()[0] or 0
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.col("id").isNotNull() & (F.size("vector") == size) & finite
                      & F.exists("vector", lambda x: x != 0))


def nearest(vectors: DataFrame, query_every: int, k: int = 5, orderings: int = ORDERINGS) -> DataFrame:
    """The ``k`` nearest of all other vectors for each id divisible by ``query_every``.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the cosine in double
    precision; ties go to the smaller id. Vectors that are null, zero or have null or
    non-finite components take no part. Equal vectors are indexed once, and only
    their ``k + 1`` smallest ids can be results.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = usable(vectors)
    by_vector = Window.partitionBy("vector").orderBy("id").rowsBetween(Window.unboundedPreceding, 0)
    members = staged(rows.withColumn("place", F.row_number().over(by_vector)).withColumn(
        "first_id", F.first("id").over(by_vector)).where(F.col("place") <= k + 1), "members")
    distinct = members.where("place = 1").select("id", "vector")
    queries = staged(rows.where(F.col("id") % query_every == 0).join(
        distinct.withColumnRenamed("id", "first_id"), "vector").select("id", "first_id"), "queries")
    asked = queries.select(F.col("first_id").alias("id"), F.lit(True).alias("asks")).distinct()

    # Components are sent as precise as they are stored.
    kind = np.float32 if vectors.schema["embedding"].dataType.elementType == FloatType() else np.float64

    def index(columns: dict[str, list]) -> dict[str, list]:
        x = np.array(columns["vector"])
        packed = [v.tobytes() for v in x.astype(kind)]
        x /= np.abs(x).max(axis=1, keepdims=True)
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        return {"packed": packed, "keys": list(curve_keys(x, orderings))}

    indexed = staged(map_columns(distinct.join(asked, "id", "left"), index,
                                 "id long, asks boolean, packed binary, keys array<long>"), "indexed")
    cuts = [r.cuts for r in indexed.select(F.posexplode("keys").alias("ordering", "key")).groupBy("ordering").agg(
        F.percentile_approx("key", [i / RANGES for i in range(1, RANGES)], 10_000).alias("cuts")).orderBy(
        "ordering").collect()]
    if not cuts:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    size = indexed.agg(F.count("*").alias("rows"), F.count("asks").alias("asking")).first()
    blocks, parts = -(-size.rows // BLOCK), max(1, -(-size.asking // QUERIES))
    dealt = lambda n: F.pmod(F.xxhash64("id"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    stored = indexed.select(dealt(blocks).alias("block"), every(parts).alias("part"), "id", "packed", "keys",
                            F.lit(False).alias("asks"))
    asking = indexed.where("asks").select(every(blocks).alias("block"), dealt(parts).alias("part"), "id", "packed", "keys",
                                          "asks")

    def compare(table: pa.Table) -> pa.Table:
        ids, asks = table["id"].to_numpy(), table["asks"].to_numpy()
        x = np.frombuffer(b"".join(table["packed"].to_pylist()), kind).reshape(len(ids), -1).astype(float)
        x = np.ldexp(x, -np.frexp(np.abs(x).max(axis=1, keepdims=True))[1])   # changes no cosine, and no square overflows
        ranges = np.stack([np.searchsorted(*c) for c in zip(cuts, np.array(table["keys"].to_pylist()).T)], axis=1)
        near, queries = np.flatnonzero(~asks), np.flatnonzero(asks)
        found = [nearest_in_block(x, ids, ranges, queries[at:at + 1_024], near, k + 1)
                 for at in range(0, max(1, len(queries)), 1_024)]
        return pa.table(dict(zip(("asking_id", "near_id", "score"), map(np.concatenate, zip(*found)))))

    found = stored.unionByName(asking).groupBy("block", "part").applyInArrow(
        compare, "asking_id long, near_id long, score double")
    # One of the best k + 1 may be the query itself.
    scored = found.withColumn("place", F.row_number().over(Window.partitionBy("asking_id").orderBy(
        F.desc("score"), "near_id"))).where(F.col("place") <= k + 1).drop("place")
    results = scored.join(members.select(F.col("first_id").alias("near_id"), F.col("id").alias("vec_id")), "near_id").join(
        queries.select(F.col("id").alias("query_id"), F.col("first_id").alias("asking_id")), "asking_id").where(
        "query_id != vec_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return results.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors for every fiftieth row of ``embeddings``."""
    return nearest(read(spark, root, "embeddings"), query_every=50)
