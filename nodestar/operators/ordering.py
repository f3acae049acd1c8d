"""Ordering, per-node limits, top-k and shares."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def limit_per_node(df: DataFrame, n: int, node_col: str, id_col: str,
                   max_n: int | None = None) -> DataFrame:
    """At most ``n`` rows per node: smallest id first, ties by the other columns.

    ``row_number() <= n`` over a node window is planned as a WindowGroupLimit,
    so each map task keeps only its own top ``n`` per node before the shuffle;
    a node holding most rows never ships more than ``n`` rows per task. That step sorts what
    it reads, so rows past the ``n``-th id's block are left out first; for this
    the ids are read once more.
    """
    if n is None or n < 0 or (max_n is not None and n > max_n):
        raise ValueError(f"limit must be between 0 and {max_n}, got {n}")
    df = _near_first(df, n, node_col, id_col)
    rest = [c for c in df.columns if c not in (node_col, id_col)]
    order = [F.col(id_col).asc_nulls_first()] + [F.col(c).asc_nulls_first() for c in rest]
    w = Window.partitionBy(node_col).orderBy(*order)
    return (df.withColumn("_rn", F.row_number().over(w))
              .where(F.col("_rn") <= F.lit(n)).drop("_rn"))


def _near_first(df: DataFrame, n: int, node_col: str, id_col: str) -> DataFrame:
    """The rows of each node up to the block of 1,024 ids that holds its ``n``-th row."""
    block = F.shiftright(F.col(id_col).cast("bigint"), 10)
    counts = df.groupBy(F.col(node_col).alias("_node"), block.alias("_block")).agg(F.count(F.lit(1)).alias("_rows"))
    by_block = Window.partitionBy("_node").orderBy(F.col("_block").asc_nulls_first())
    # Each block has a row at least, so the first n suffice.
    first = counts.withColumn("_rn", F.row_number().over(by_block)).where(F.col("_rn") <= F.lit(n))
    before = F.sum("_rows").over(by_block.rowsBetween(Window.unboundedPreceding, -1))
    last = first.withColumn("_before", F.coalesce(before, F.lit(0))).where(F.col("_before") < n).groupBy("_node").agg(
        F.max("_block").alias("_last"))
    return df.join(F.broadcast(last), F.col(node_col).eqNullSafe(F.col("_node")) & (
        F.col(id_col).isNull() | (block <= F.col("_last"))), "left_semi")


def ordered(df: DataFrame, *cols: Column) -> DataFrame:
    """A global sort; used once, at the end of a report."""
    return df.orderBy(*cols)


def with_position(df: DataFrame, *order: Column, name: str = "position") -> DataFrame:
    """1-based place of each row in ``order``.

    Meant for aggregated inputs (one row per group), whose size is bounded by
    the number of groups, not by the raw data.
    """
    w = Window.orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("bigint"))


def top_k(df: DataFrame, k: int, *order: Column) -> DataFrame:
    """The first ``k`` rows in ``order`` (planned as TakeOrderedAndProject)."""
    if k < 0:
        raise ValueError("k must be non-negative")
    return df.orderBy(*order).limit(k)


def share_of_total(df: DataFrame, value_col: str, name: str = "share_pct") -> DataFrame:
    """Percentage of each row's value in the sum over all rows shown.

    Null when the value is null or the sum is zero or null. The input is a
    short list of aggregated rows (a top-k), so the unpartitioned window is small.
    """
    total = F.sum(F.col(value_col)).over(Window.partitionBy())
    share = F.try_divide(F.col(value_col).cast("double") * F.lit(100.0), total.cast("double"))
    return df.withColumn(name, F.when(total != 0, share))
