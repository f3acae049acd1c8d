"""Grouped totals with per-node subtotals and a grand total."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def levelled_totals(df: DataFrame, node_col: str, detail_cols: list[str],
                    sums: dict[str, Column]) -> DataFrame:
    """Totals at three levels: ``detail`` (node and detail keys), ``chapter`` (node) and ``all``.

    One grouping-sets aggregate reads the input once. A grouping set over no
    keys yields nothing for empty input, so one literal zero row is merged
    into the (small) grouped result: the ``all`` row always exists. ``sums``
    maps output names to additive aggregates; results are re-summed, so every
    measure must be a sum or a count.
    """
    keys = [node_col] + detail_cols
    node_only = (1 << len(detail_cols)) - 1
    grouped = (df.groupingSets([keys, [node_col], []], *keys)
                 .agg(*[expr.alias(name) for name, expr in sums.items()],
                      F.grouping_id().alias("_gid")))
    level = (F.when(F.col("_gid") == 0, F.lit("detail"))
              .when(F.col("_gid") == node_only, F.lit("chapter"))
              .otherwise(F.lit("all")))
    levelled = grouped.select(level.alias("level"), *keys, *sums)
    zero = levelled.sparkSession.range(1).select(
        F.lit("all").alias("level"),
        *[F.lit(None).cast(levelled.schema[k].dataType).alias(k) for k in keys],
        *[F.lit(0).cast(levelled.schema[m].dataType).alias(m) for m in sums])
    return (levelled.unionByName(zero).groupBy("level", *keys)
                    .agg(*[F.sum(m).alias(m) for m in sums]))
