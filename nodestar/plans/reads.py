"""Node reads, filters and tagging as jobs over the node tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nodestar import schemas
from nodestar.operators import filters
from nodestar.sources import as_store

log = logging.getLogger(__name__)


def _stored(table: str) -> list[str]:
    return schemas.NODE_TABLES[table].fieldNames()


def node_extract(spark: SparkSession, root, node: str = "hq", table: str = "services") -> DataFrame:
    """One registered node's whole table, as declared, without ``source_node``."""
    return as_store(spark, root).extract(node, table)


def node_routed_scan(spark: SparkSession, root, chapter: str = "hq",
                     table: str = "services") -> DataFrame:
    """One named node's rows tagged with the node name; an unknown name raises."""
    return as_store(spark, root).routed(chapter, table)


def federated_scan_tolerant(spark: SparkSession, root, table: str = "beneficiaries") -> DataFrame:
    """Rows of every readable registered node, tagged; unreadable nodes are logged by name."""
    result = as_store(spark, root).scan_tolerant(table)
    if result.skipped:
        log.warning("skipped unreadable nodes: %s", ", ".join(result.skipped))
    return result.frame


def federated_scan_strict(spark: SparkSession, root, table: str = "beneficiaries") -> DataFrame:
    """Rows of every registered node with ``node_ord``; any unreadable node raises."""
    return as_store(spark, root).scan_strict(table)


def node_health(spark: SparkSession, root) -> DataFrame:
    """Per registered node and node table: row count, and whether the node has any data.

    The six tables are projected to the node name alone and counted in one
    aggregate; the registry grid supplies zero rows for absent or unreadable
    nodes, which are then ``unreachable``.
    """
    store = as_store(spark, root)
    tables = list(schemas.NODE_TABLES)
    counted = None
    for t in tables:
        # The tolerant scan skips a node whose files cannot be opened: it counts as 0 rows.
        part = store.scan_tolerant(t).frame.select(F.col("chapter").alias("source_node"),
                                                  F.lit(t).alias("table_name"))
        counted = part if counted is None else counted.unionByName(part)
    counts = counted.groupBy("source_node", "table_name").agg(
        F.count(F.lit(1)).alias("row_count"))
    grid = store.registry().select(
        "source_node", F.explode(F.array(*[F.lit(t) for t in tables])).alias("table_name"))
    per_node = Window.partitionBy("source_node")
    rows = (grid.join(counts, ["source_node", "table_name"], "left")
                .withColumn("row_count", F.coalesce("row_count", F.lit(0)).cast("bigint")))
    return rows.select(
        F.col("source_node").alias("chapter"), "table_name",
        F.when(F.sum("row_count").over(per_node) > 0, F.lit("healthy"))
         .otherwise(F.lit("unreachable")).alias("status"),
        "row_count")


def filter_active(spark: SparkSession, root) -> DataFrame:
    """Active beneficiaries as stored."""
    return filters.filter_active(as_store(spark, root).table("beneficiaries"))


def filter_equals(spark: SparkSession, root, status: str = "active") -> DataFrame:
    """Projects whose status equals ``status`` exactly."""
    return filters.filter_equals(as_store(spark, root).table("projects"), "status", status)


def filter_ilike(spark: SparkSession, root, donor: str = "trust") -> DataFrame:
    """Funds whose donor name contains ``donor``, ignoring case."""
    return filters.filter_ilike(as_store(spark, root).table("funds"), "donor_name", donor)


def filter_optional_and(spark: SparkSession, root, gender: str | None = "Female",
                        county: str | None = "ka") -> DataFrame:
    """Beneficiaries by exact gender and county text, each optional."""
    return filters.filter_optional_and(as_store(spark, root).table("beneficiaries"),
                                       {"gender": gender}, {"county": county})


def tag_source_node(spark: SparkSession, root) -> DataFrame:
    """Fund rows with the node name appended as ``chapter``."""
    rows = as_store(spark, root).table("funds")
    return rows.select(*schemas.node_columns("funds"), F.col("source_node").alias("chapter"))


def project_conform(spark: SparkSession, root) -> DataFrame:
    """Project rows in the dimension's column layout and types, without the key."""
    target = schemas.WAREHOUSE_TABLES["dim_project"]
    df = as_store(spark, root).table("projects")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                       for f in target.fields if f.name != "project_key"])


FILTER_ACTIVE_SQL = "SELECT * FROM beneficiaries WHERE is_active"
FILTER_EQUALS_SQL = "SELECT * FROM projects WHERE status = 'active'"
FILTER_ILIKE_SQL = "SELECT * FROM funds WHERE donor_name ILIKE '%trust%' ESCAPE '\\'"
FILTER_OPTIONAL_AND_SQL = ("SELECT * FROM beneficiaries WHERE gender = 'Female' "
                           "AND county ILIKE '%ka%' ESCAPE '\\'")
TAG_SOURCE_NODE_SQL = """
SELECT fund_id, project_id, donor_name, amount_ksh, currency, received_on, fund_type,
       source_node AS chapter
FROM funds WHERE source_node IN (SELECT source_node FROM node_registry)"""
PROJECT_CONFORM_SQL = """
SELECT project_id, project_name, thematic_area, status, start_date, end_date, budget_ksh,
       source_node FROM projects"""
NODE_EXTRACT_SQL = """
SELECT service_id, beneficiary_id, project_id, service_type, service_date, location,
       delivered_by, notes FROM services WHERE source_node = 'hq'"""
NODE_ROUTED_SCAN_SQL = """
SELECT service_id, beneficiary_id, project_id, service_type, service_date, location,
       delivered_by, notes, source_node AS chapter FROM services WHERE source_node = 'hq'"""
FEDERATED_SCAN_TOLERANT_SQL = """
SELECT beneficiary_id, full_name, gender, date_of_birth, county, sub_county, phone,
       registered_on, is_active, source_node AS chapter
FROM beneficiaries WHERE source_node IN (SELECT source_node FROM node_registry)"""
FEDERATED_SCAN_STRICT_SQL = """
SELECT b.beneficiary_id, b.full_name, b.gender, b.date_of_birth, b.county, b.sub_county,
       b.phone, b.registered_on, b.is_active, b.source_node, r.node_ord
FROM beneficiaries b JOIN node_registry r ON r.source_node = b.source_node"""
NODE_HEALTH_SQL = """
WITH t AS (SELECT * FROM (VALUES ('chapters'), ('beneficiaries'), ('projects'), ('services'),
                                 ('funds'), ('staff')) v(table_name)),
c AS (
  SELECT source_node, 'chapters' AS table_name, COUNT(*) AS n FROM chapters GROUP BY 1
  UNION ALL SELECT source_node, 'beneficiaries', COUNT(*) FROM beneficiaries GROUP BY 1
  UNION ALL SELECT source_node, 'projects', COUNT(*) FROM projects GROUP BY 1
  UNION ALL SELECT source_node, 'services', COUNT(*) FROM services GROUP BY 1
  UNION ALL SELECT source_node, 'funds', COUNT(*) FROM funds GROUP BY 1
  UNION ALL SELECT source_node, 'staff', COUNT(*) FROM staff GROUP BY 1),
g AS (
  SELECT r.source_node, t.table_name, CAST(COALESCE(c.n, 0) AS BIGINT) AS row_count
  FROM node_registry r CROSS JOIN t
  LEFT JOIN c ON c.source_node = r.source_node AND c.table_name = t.table_name)
SELECT source_node AS chapter, table_name,
       CASE WHEN SUM(row_count) OVER (PARTITION BY source_node) > 0 THEN 'healthy'
            ELSE 'unreachable' END AS status, row_count
FROM g"""
