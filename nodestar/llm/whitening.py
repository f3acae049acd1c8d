"""Whitening of embeddings by their principal components.

Spark sums up the covariance of the distinct vectors; only that matrix, whose size
depends on the number of dimensions alone, reaches the driver. There it is split by
spectral divide and conquer: the polar factor of the matrix less a shift, found by
QR-based dynamically weighted Halley (QDWH) steps, gives the projector to the
components above the shift, and each part is split again until one component is left.
The resulting directions are sent to all tasks, which whiten every row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nodestar.llm.tables import read, staged
from nodestar.session import ship_package

EPS = np.finfo(float).eps
ROWS_AT_ONCE = 4_096


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix, its sign function, by QDWH steps."""
    x = a / np.linalg.norm(a)
    low = EPS   # no larger than the smallest singular value that matters
    for _ in range(12):
        root = np.cbrt(4 * (1 - low ** 2) / low ** 4)
        u = np.sqrt(1 + root) + np.sqrt(8 - 4 * root + 8 * (2 - low ** 2) / (low ** 2 * np.sqrt(1 + root))) / 2
        v = (u - 1) ** 2 / 4
        w = u + v - 1
        q = np.linalg.qr(np.vstack([np.sqrt(w) * x, np.eye(len(x))]))[0]
        new = v / w * x + (u - v / w) / np.sqrt(w) * q[:len(x)] @ q[len(x):].T
        new = (new + new.T) / 2
        moved = np.linalg.norm(new - x)
        x, low = new, min(1 - EPS, low * (u + v * low ** 2) / (1 + w * low ** 2))
        if moved < np.cbrt(EPS) and 1 - low < 1e-8:
            break
    return x


def split_spectrum(a: np.ndarray, size: float) -> tuple[np.ndarray, int] | None:
    """An orthogonal basis whose first columns span the eigenvectors above some shift, and their number.

    None if ``a`` is a multiple of the identity within the rounding of a matrix of norm ``size``.
    """
    count, one = len(a), np.eye(len(a))
    mean = np.trace(a) / count
    spread = np.linalg.norm(a - mean * one)
    if spread <= 4 * count * EPS * size:
        return None
    random = np.random.default_rng(count)
    # The mean lies between the eigenvalues; where it hits one, a shift beside it doesn't.
    for step in range(8 * count):
        shift = mean + (step + 1) // 2 * (-1) ** step * spread / (4 * count)
        projector = (polar_factor(a - shift * one) + one) / 2
        above = round(np.trace(projector))
        if 0 < above < count:
            upper = projector @ (projector @ random.normal(size=(count, above)))
            basis = np.linalg.qr(np.hstack([np.linalg.qr(upper)[0], one]))[0]
            if np.linalg.norm(basis[:, above:].T @ a @ basis[:, :above]) <= 64 * count * EPS * size:
                return basis, above
    raise ArithmeticError("no shift splits the spectrum")


def leading_components(covariance: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit eigenvectors as columns."""
    size = np.linalg.norm(covariance)
    values, vectors = [], []
    parts = [np.eye(len(covariance))]      # invariant subspaces still to split, the largest eigenvalues last
    while parts and len(values) < count:
        basis = parts.pop()
        inner = basis.T @ covariance @ basis
        split = split_spectrum((inner + inner.T) / 2, size) if basis.shape[1] > 1 else None
        if split is None:                  # one component, or equal ones: any basis of them will do
            values += list(np.diag(inner))
            vectors += list(basis.T)
        else:
            parts += [basis @ split[0][:, split[1]:], basis @ split[0][:, :split[1]]]
    return np.array(values[:count]), np.array(vectors[:count]).reshape(-1, len(covariance)).T


@dataclass
class Whitening:
    """What whitening learned from the ``n`` distinct vectors."""

    n: int
    sums: list[int]              # by dimension
    directions: np.ndarray       # one column for each component, over the root of its eigenvalue
    explained: list[float]       # share of the whole variance, by component
    identity_error: float        # largest deviation of the whitened vectors' covariance from the identity

    def centred(self, x: np.ndarray) -> np.ndarray:
        return centred(x, self.n, self.sums)


def centred(x: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    """Rows of whole numbers less their mean; the mean's own rounding cancels where n * x is exact."""
    mean = np.array([s // n for s in sums], dtype=float)
    rest = np.array([s % n / n for s in sums])
    return (x - mean) - rest


def matrix(column: pa.Array) -> np.ndarray:
    """The rows of a column of equally long lists."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def per_task(df: DataFrame, summarise: Callable[[Iterator[np.ndarray]], pa.RecordBatch], schema: str) -> DataFrame:
    """Apply ``summarise`` to the vectors of each task, in small slices."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield summarise(matrix(part) for b in batches for at in range(0, b.num_rows, ROWS_AT_ONCE)
                        if len(part := b.column("x").slice(at, ROWS_AT_ONCE)))

    return df.select("x").mapInArrow(run, schema)


def vector_sums(fit: DataFrame) -> tuple[int, list[int]]:
    """Number of vectors and exact sum of each dimension."""
    def summarise(slices: Iterator[np.ndarray]) -> pa.RecordBatch:
        n, total = 0, 0
        for x in slices:
            # Halves of the numbers, so that no sum of a slice overflows.
            total = total + (x >> 32).sum(axis=0).astype(object) * 2 ** 32 + (x & 0xFFFFFFFF).sum(axis=0).astype(object)
            n += len(x)
        sums = [] if n == 0 else [Decimal(int(t)) for t in total]
        return pa.record_batch([pa.array(range(len(sums)), pa.int32()), pa.array([n] * len(sums), pa.int64()),
                                pa.array(sums, pa.decimal128(38, 0))], ["dimension", "n", "total"])

    rows = per_task(fit, summarise, "dimension int, n long, total decimal(38,0)").groupBy("dimension").agg(
        F.sum("n").alias("n"), F.sum("total").alias("total")).orderBy("dimension").collect()
    return (rows[0].n, [int(r.total) for r in rows]) if rows else (0, [])


def covariance(fit: DataFrame, project: Callable[[np.ndarray], np.ndarray], n: int) -> np.ndarray:
    """Mean of the products of all pairs of columns of ``project(x)``, whose columns have mean zero."""
    def summarise(slices: Iterator[np.ndarray]) -> pa.RecordBatch:
        total = np.zeros((0, 0))
        for x in slices:
            y = project(x)
            total = y.T @ y + (total if total.size else 0)
        return pa.record_batch([pa.array(range(len(total)), pa.int32()), pa.array(list(total), pa.list_(pa.float64()))],
                               ["row", "products"])

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.array(p) for p in table["products"].to_pylist())
        return pa.table({"row": table["row"][:1], "products": [total]})

    schema = "row int, products array<double>"
    rows = per_task(fit, summarise, schema).groupBy("row").applyInArrow(add, schema).orderBy("row").collect()
    return np.array([r.products for r in rows]) / n


def scaled(vectors: DataFrame, scale: int) -> DataFrame:
    """All columns of the usable rows, with ``x``, the vector times ``scale`` rounded down to whole numbers."""
    size = vectors.agg(F.mode(F.when(F.size("embedding") > 0, F.size("embedding")))).first()[0] or 0
    c = F.transform("embedding", lambda c: c.cast("double"))
    usable = F.forall(c, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return vectors.where((F.size("embedding") == size) & usable).withColumn(
        "x", F.transform(c, lambda c: F.floor(c * scale)))


def fit_whitening(rows: DataFrame, components: int) -> Whitening | None:
    """Learn from each distinct ``x`` once; None if there is none or all are equal.

    Fewer than ``components`` are found where the vectors don't vary in so many directions.
    """
    ship_package(rows.sparkSession)
    fit = staged(rows.select("x").distinct(), "distinct-vectors")
    n, sums = vector_sums(fit)
    if n < 2:
        return None
    v = covariance(fit, lambda x: centred(x, n, sums), n)
    values, vectors = leading_components(v, components)
    real = values > 16 * len(v) * EPS * np.trace(v)
    directions = vectors[:, real] / np.sqrt(values[real])
    found = covariance(fit, lambda x: centred(x, n, sums) @ directions, n)
    return Whitening(n, sums, directions, list(map(float, values[real] / np.trace(v))),
                     float(np.abs(found - np.eye(len(found))).max()))


def deviations(x: np.ndarray, n: int, sums: list[int]) -> list[Decimal]:
    """Exact sum over all dimensions of (n * x - sum) squared."""
    largest = max(abs(int(x.min())), abs(int(x.max())))
    if largest * max(largest, *map(abs, sums)) * len(sums) >= 2 ** 63:
        x = x.astype(object)               # whole numbers of any length
    squares, products = (x * x).sum(axis=1), (x * np.array(sums, dtype=x.dtype)).sum(axis=1)
    rest = sum(s * s for s in sums)
    return [Decimal(n * n * int(a) - 2 * n * int(b) + rest) for a, b in zip(squares, products)]


def whiten(vectors: DataFrame, components: int = 4, scale: int = 256) -> tuple[DataFrame, Whitening | None]:
    """Whiten ``embedding`` and return ``vec_id``, ``whitened`` and ``deviation``, and what was learned.

    ``whitened`` holds one number for each component, by falling variance; over the
    distinct vectors they have mean 0, variance 1 and no correlation. ``deviation`` is the
    exact squared distance from the mean, times the squared number of distinct vectors;
    null if it has more than 38 digits. Rows whose vector is null, holds null or non-finite
    entries or hasn't the table's most common length take no part. Repeated vectors count
    once. A table without two different vectors gives no rows.
    """
    rows = scaled(vectors, scale)
    model = fit_whitening(rows, components)
    if model is None:
        return vectors.sparkSession.createDataFrame(
            [], "vec_id long, whitened array<double>, deviation decimal(38,0)"), None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(at, ROWS_AT_ONCE) for at in range(0, batch.num_rows, ROWS_AT_ONCE)):
                x = matrix(part.column("x"))
                far = [d if d < Decimal(10) ** 38 else None for d in deviations(x, model.n, model.sums)]
                yield pa.record_batch([part.column("vec_id"), pa.array(list(model.centred(x) @ model.directions),
                                                                       pa.list_(pa.float64())),
                                       pa.array(far, pa.decimal128(38, 0))], ["vec_id", "whitened", "deviation"])

    return rows.select(F.col("vec_id").cast("long"), "x").mapInArrow(
        run, "vec_id long, whitened array<double>, deviation decimal(38,0)"), model


def embedding_whitening(spark: SparkSession, root: str) -> DataFrame:
    """The first four whitened components of every usable row of ``embeddings``, one row each.

    ``explained`` is the component's share of the variance. A ``deviation`` beyond 64 bits is null.
    """
    rows, model = whiten(read(spark, root, "embeddings"))
    n, explained, error = (model.n, model.explained, model.identity_error) if model else (0, [], 0.0)
    parts = rows.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return parts.select("vec_id", (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"),
                        F.col("deviation").try_cast("long").alias("deviation"), "whitened",
                        F.get(F.array(*map(F.lit, explained)).cast("array<double>"), F.col("place")).alias("explained"),
                        F.lit(error).alias("identity_error"))
