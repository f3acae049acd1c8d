"""Validation jobs: key, required-name and reference checks over all node tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nodestar import schemas
from nodestar.operators.quality import (count_variants, foreign_key_violations, not_null_violations,
                                        repeated_keys, star_violations)
from nodestar.session import work_dir
from nodestar.sources import as_store
from nodestar.sources.snapshots import new_run_id


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_primary_key(spark: SparkSession, root) -> DataFrame:
    """Null keys and keys stored more than once, for all six node tables.

    Screening reads every table once and writes the keys it finds. Only the tables
    that hold more than two unequal rows of one key are read again, for those keys.
    """
    store = as_store(spark, root)
    screened = _union([repeated_keys(store.table(t), t) for t in schemas.NODE_TABLES])
    path = work_dir(spark, "validation", f"keys-{new_run_id()}")
    screened.write.parquet(path)
    found = spark.read.schema(screened.schema).parquet(path)
    open_tables = [r.table_name for r in found.where("distinct_rows is null").select("table_name").distinct().collect()]
    return _union([found.where("distinct_rows is not null"), *(
        count_variants(store.table(t), t, found.where((F.col("table_name") == t) & F.col("distinct_rows").isNull()))
        for t in sorted(open_tables))])


def check_not_null(spark: SparkSession, root) -> DataFrame:
    """Beneficiaries without full_name and projects without project_name."""
    store = as_store(spark, root)
    return _union([not_null_violations(store.table(t), t) for t in schemas.REQUIRED_COLUMNS])


def check_foreign_key(spark: SparkSession, root) -> DataFrame:
    """Orphan references of services and funds within their node."""
    store = as_store(spark, root)
    return _union([foreign_key_violations(store.table(c), c, col, store.table(p), p)
                   for c, col, p in schemas.FOREIGN_KEYS])


def violations(spark: SparkSession, root) -> DataFrame:
    """All violations in one table: check, table, node, local id and detail."""
    pk = check_primary_key(spark, root).select(
        F.lit("primary_key").alias("check"), "table_name", "source_node", "local_id",
        F.col("rows").cast("string").alias("detail"))
    nn = check_not_null(spark, root).select(
        F.lit("not_null").alias("check"), "table_name", "source_node", "local_id",
        F.col("column_name").alias("detail"))
    fk = check_foreign_key(spark, root).select(
        F.lit("foreign_key").alias("check"), F.col("child_table").alias("table_name"),
        "source_node", F.col("child_id").alias("local_id"),
        F.col("missing_id").cast("string").alias("detail"))
    return pk.unionByName(nn).unionByName(fk)


def violation_counts(violations_df: DataFrame) -> DataFrame:
    """Number of violations per check and table."""
    return violations_df.groupBy("check", "table_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("violations"))


def node_violation_counts(spark: SparkSession, root) -> DataFrame:
    """Violation counts per check and table over all node tables."""
    return violation_counts(violations(spark, root))


def node_validate(spark: SparkSession, root, out: str | None = None) -> DataFrame:
    """Validate every node table, write the violations table and return it read back."""
    out = out or work_dir(spark, "validation", new_run_id())
    found = violations(spark, root)
    found.write.mode("errorifexists").parquet(out)
    return spark.read.schema(found.schema).parquet(out)


def validate_star(spark: SparkSession, star: Mapping[str, DataFrame], out: str | None = None) -> DataFrame:
    """Write the key and reference violations of star tables, and return them read back."""
    out = out or work_dir(spark, "validation", new_run_id())
    found = star_violations(star)
    found.write.mode("errorifexists").parquet(out)
    return spark.read.schema(found.schema).parquet(out)


PRIMARY_KEY_SQL = " UNION ALL ".join(f"""
SELECT '{t}' AS table_name, source_node, {k} AS local_id, CAST(SUM(c) AS BIGINT) AS rows,
       CAST(COUNT(*) AS BIGINT) AS distinct_rows
FROM (SELECT *, COUNT(*) AS c FROM {t} GROUP BY ALL) g
GROUP BY source_node, {k}
HAVING SUM(c) > 1 OR source_node IS NULL OR {k} IS NULL""" for t, k in [
    ("chapters", "chapter_id"), ("beneficiaries", "beneficiary_id"), ("projects", "project_id"),
    ("services", "service_id"), ("funds", "fund_id"), ("staff", "staff_id")])

NOT_NULL_SQL = """
SELECT 'beneficiaries' AS table_name, source_node, beneficiary_id AS local_id,
       'full_name' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows
FROM beneficiaries WHERE full_name IS NULL GROUP BY source_node, beneficiary_id
UNION ALL
SELECT 'projects', source_node, project_id, 'project_name', CAST(COUNT(*) AS BIGINT)
FROM projects WHERE project_name IS NULL GROUP BY source_node, project_id"""

FOREIGN_KEY_SQL = """
SELECT DISTINCT 'services' AS child_table, 'beneficiary_id' AS child_column, s.source_node,
       s.service_id AS child_id, s.beneficiary_id AS missing_id
FROM services s WHERE s.beneficiary_id IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM beneficiaries b WHERE b.source_node = s.source_node
    AND b.beneficiary_id = s.beneficiary_id)
UNION ALL
SELECT DISTINCT 'services', 'project_id', s.source_node, s.service_id, s.project_id
FROM services s WHERE s.project_id IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM projects p WHERE p.source_node = s.source_node AND p.project_id = s.project_id)
UNION ALL
SELECT DISTINCT 'funds', 'project_id', f.source_node, f.fund_id, f.project_id
FROM funds f WHERE f.project_id IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM projects p WHERE p.source_node = f.source_node AND p.project_id = f.project_id)"""

NODE_VALIDATE_SQL = f"""
SELECT 'primary_key' AS "check", table_name, source_node, local_id,
       CAST(rows AS VARCHAR) AS detail FROM ({PRIMARY_KEY_SQL})
UNION ALL
SELECT 'not_null', table_name, source_node, local_id, column_name FROM ({NOT_NULL_SQL})
UNION ALL
SELECT 'foreign_key', child_table, source_node, child_id, CAST(missing_id AS VARCHAR)
FROM ({FOREIGN_KEY_SQL})"""

VIOLATION_COUNTS_SQL = f"""
SELECT "check", table_name, CAST(COUNT(*) AS BIGINT) AS violations
FROM ({NODE_VALIDATE_SQL}) GROUP BY 1, 2"""
