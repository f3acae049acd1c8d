"""Constraint checks of the node tables, reported as violation tables.

Spark's Parquet tables enforce no primary or foreign keys, so the node
schema's constraints are verified by queries and reported for review.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nodestar import schemas
from nodestar.operators.keys import row_hash


def repeated_keys(df: DataFrame, table: str) -> DataFrame:
    """Keys that are null or held by several stored rows, screened in one shuffle.

    Rows become their key and a hash, of which only the count, the smallest and the
    largest per key cross the shuffle. These tell whether one or two rows differ;
    ``distinct_rows`` is null where more than two rows aren't all equal, for
    ``count_variants`` to find out.
    """
    key = schemas.NODE_KEYS[table]
    rest = [c for c in df.columns if c not in ("source_node", key)]
    counts = df.select("source_node", key, row_hash(rest).alias("_hash")).groupBy("source_node", key).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"), (F.min("_hash") == F.max("_hash")).alias("_equal"))
    return (counts.where((F.col("rows") > 1) | F.col("source_node").isNull() | F.col(key).isNull())
                  .select(F.lit(table).alias("table_name"), "source_node", F.col(key).alias("local_id"), "rows",
                          F.when(F.col("_equal"), 1).when(F.col("rows") == 2, 2).cast("bigint").alias("distinct_rows")))


def count_variants(df: DataFrame, table: str, suspects: DataFrame) -> DataFrame:
    """``suspects(source_node, local_id, ...)`` of a table with the number of their ``distinct_rows``."""
    key = schemas.NODE_KEYS[table]
    rest = [c for c in df.columns if c not in ("source_node", key)]
    suspects = suspects.drop("distinct_rows").withColumnsRenamed({"source_node": "_node", "local_id": "_id"})
    same = F.col("source_node").eqNullSafe(F.col("_node")) & F.col(key).eqNullSafe(F.col("_id"))
    counts = df.join(suspects, same, "left_semi").groupBy("source_node", key).agg(
        F.count_distinct(row_hash(rest)).cast("bigint").alias("distinct_rows"))
    return suspects.join(counts, same).select("table_name", "source_node", F.col(key).alias("local_id"), "rows", "distinct_rows")


def not_null_violations(df: DataFrame, table: str) -> DataFrame:
    """Keys with stored rows whose required column is null (empty strings are not null)."""
    key, col = schemas.NODE_KEYS[table], schemas.REQUIRED_COLUMNS[table]
    return (df.where(F.col(col).isNull()).groupBy("source_node", key)
              .agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
              .select(F.lit(table).alias("table_name"), "source_node",
                      F.col(key).alias("local_id"), F.lit(col).alias("column_name"), "rows"))


def foreign_key_violations(child: DataFrame, child_table: str, child_column: str,
                           parent: DataFrame, parent_table: str) -> DataFrame:
    """Distinct non-null references with no parent row in the same node.

    The references are first reduced to distinct ``(source_node, id)`` pairs
    (combined map-side, so a heavily referenced id costs one row per task),
    anti-joined with the parent keys, and only the few missing pairs are
    joined back to the child rows to name them.
    """
    child_key, parent_key = schemas.NODE_KEYS[child_table], schemas.NODE_KEYS[parent_table]
    keys = ["source_node", child_column]
    parents = parent.select("source_node", F.col(parent_key).alias(child_column))
    refs = child.where(F.col(child_column).isNotNull())
    missing = (refs.select(*keys).dropDuplicates()
                   .join(parents.dropDuplicates(), keys, "left_anti"))
    return (refs.join(missing, keys, "left_semi")
                .select(F.lit(child_table).alias("child_table"),
                        F.lit(child_column).alias("child_column"), "source_node",
                        F.col(child_key).alias("child_id"),
                        F.col(child_column).alias("missing_id"))
                .dropDuplicates())


def star_violations(star: Mapping[str, DataFrame]) -> DataFrame:
    """Surrogate keys of star tables that are null or repeated, and references without a dimension row.

    One row per violating value with the number of stored rows that hold it.
    References are counted per value before they meet the dimension, so a hot
    value costs one row per task.
    """
    def counted(table: str, column: str) -> DataFrame:
        return star[table].groupBy(F.col(column).cast("bigint").alias("key_value")).agg(
            F.count(F.lit(1)).cast("bigint").alias("rows"))

    def found(rows: DataFrame, check: str, table: str, column: str) -> DataFrame:
        return rows.select(F.lit(check).alias("check"), F.lit(table).alias("table_name"),
                           F.lit(column).alias("column_name"), "key_value", "rows")

    parts = [found(counted(t, k).where("rows > 1 or key_value is null"), "primary_key", t, k)
             for t, k in schemas.STAR_KEYS.items()]
    for fact, column, dimension in schemas.STAR_REFERENCES:
        known = star[dimension].select(F.col(column).cast("bigint").alias("key_value"))
        orphans = counted(fact, column).where("key_value is not null").join(known, "key_value", "left_anti")
        parts.append(found(orphans, "foreign_key", fact, column))
    return reduce(DataFrame.unionByName, parts)
