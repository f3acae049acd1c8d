"""Aggregations and orderings over the node tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nodestar import schemas
from nodestar.operators.aggregates import levelled_totals
from nodestar.operators.ordering import limit_per_node as _limit_per_node
from nodestar.operators.ordering import top_k as _top_k
from nodestar.operators.ordering import with_position
from nodestar.sources import as_store

# Relative standard deviation of the distinct-count sketch (HyperLogLog++):
# 1% keeps estimates well inside a 5% error budget.
PEOPLE_REACHED_RSD = 0.01


def _money_sum(col: str) -> F.Column:
    return F.coalesce(F.sum(col), F.lit(0)).cast(schemas.MONEY_SUM)


def agg_count(spark: SparkSession, root) -> DataFrame:
    """Stored rows of each node table over all nodes."""
    store = as_store(spark, root)
    parts = [store.table(t).agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
                  .select(F.lit(t).alias("table_name"), "row_count") for t in schemas.NODE_TABLES]
    return reduce(lambda a, b: a.unionByName(b), parts)


def agg_sum_or_zero(spark: SparkSession, root, fund_type: str = "government") -> DataFrame:
    """Funding of one fund type (0 when nothing matches) and its row count."""
    f = as_store(spark, root).table("funds").where(F.col("fund_type") == F.lit(fund_type))
    return f.agg(_money_sum("amount_ksh").alias("total_ksh"),
                 F.count(F.lit(1)).cast("bigint").alias("rows"))


def agg_grouped(spark: SparkSession, root) -> DataFrame:
    """Service rows per node, service type and year; null keys form their own groups."""
    s = as_store(spark, root).table("services")
    return (s.groupBy("source_node", "service_type",
                      F.year("service_date").cast("int").alias("year"))
             .agg(F.count(F.lit(1)).cast("bigint").alias("count")))


def agg_per_node(spark: SparkSession, root) -> DataFrame:
    """Project count and budget by node, theme and status, kept separate per node."""
    p = as_store(spark, root).table("projects")
    return (p.groupBy(F.col("source_node").alias("chapter"), "thematic_area", "status")
             .agg(F.count(F.lit(1)).cast("bigint").alias("count"),
                  F.sum("budget_ksh").cast(schemas.MONEY_SUM).alias("total_budget_ksh")))


def agg_federated_merge(spark: SparkSession, root) -> DataFrame:
    """Transactions and funding per fund type across nodes; null types dropped.

    Spark plans this as partial aggregates in every scan task merged by one
    final aggregate after the shuffle: the per-node partials never need to be
    materialised separately.
    """
    f = as_store(spark, root).table("funds").where(F.col("fund_type").isNotNull())
    return f.groupBy("fund_type").agg(F.count(F.lit(1)).cast("bigint").alias("transactions"),
                                      _money_sum("amount_ksh").alias("total_ksh"))


def agg_subtotals(spark: SparkSession, root) -> DataFrame:
    """Funding by node and fund type, with node subtotals and a grand total row."""
    f = as_store(spark, root).table("funds").select(
        F.col("source_node").alias("chapter"), "fund_type", "amount_ksh")
    out = levelled_totals(f, "chapter", ["fund_type"],
                          {"total_ksh": F.sum("amount_ksh"), "rows": F.count(F.lit(1))})
    return out.select("level", "chapter", "fund_type",
                      F.coalesce("total_ksh", F.lit(0)).cast(schemas.MONEY_SUM).alias("total_ksh"),
                      F.col("rows").cast("bigint").alias("rows"))


def agg_group_count(spark: SparkSession, root) -> DataFrame:
    """Distinct (donor, fund type) pairs with both set, and distinct donors."""
    f = as_store(spark, root).table("funds")
    return f.agg(F.count_distinct("donor_name", "fund_type").cast("bigint").alias("donor_type_pairs"),
                 F.count_distinct("donor_name").cast("bigint").alias("donors"))


def sort_by_measure(spark: SparkSession, root) -> DataFrame:
    """Nodes by beneficiary rows, largest first, ties by name, with their position."""
    b = as_store(spark, root).table("beneficiaries")
    counts = b.groupBy(F.col("source_node").alias("chapter")).agg(
        F.count(F.lit(1)).cast("bigint").alias("count"))
    return with_position(counts, F.col("count").desc(), F.col("chapter").asc()).orderBy("position")


def sort_by_keys(spark: SparkSession, root) -> DataFrame:
    """Distinct (theme, status) pairs in ascending order, nulls last, with position."""
    p = as_store(spark, root).table("projects").select("thematic_area", "status").dropDuplicates()
    return with_position(p, F.col("thematic_area").asc_nulls_last(),
                         F.col("status").asc_nulls_last()).orderBy("position")


def top_k(spark: SparkSession, root, k: int = 8) -> DataFrame:
    """The ``k`` nodes with the largest funding, with their rank."""
    f = as_store(spark, root).table("funds")
    totals = f.groupBy(F.col("source_node").alias("chapter")).agg(
        F.sum("amount_ksh").cast(schemas.MONEY_SUM).alias("total_ksh"))
    order = [F.col("total_ksh").desc_nulls_last(), F.col("chapter").asc()]
    top = _top_k(totals, k, *order)
    return with_position(top, *order).orderBy("position")


def limit_per_node(spark: SparkSession, root, n: int = 100) -> DataFrame:
    """At most ``n`` service rows per node, smallest service_id first."""
    s = as_store(spark, root).table("services")
    return _limit_per_node(s, n, "source_node", "service_id", max_n=1000)


def approx_people_reached(spark: SparkSession, root, rsd: float = PEOPLE_REACHED_RSD) -> DataFrame:
    """Estimated distinct beneficiaries served per node and year (HyperLogLog++ sketch).

    Sketches merge in the partial aggregate, so a node with most of the rows
    costs one fixed-size sketch per task, not a set of ids.
    """
    s = as_store(spark, root).table("services").where(
        F.col("service_date").isNotNull() & F.col("beneficiary_id").isNotNull())
    return (s.groupBy("source_node", F.year("service_date").cast("int").alias("year"))
             .agg(F.approx_count_distinct("beneficiary_id", rsd).cast("double")
                  .alias("people_reached_est")))


AGG_COUNT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM {t}"
    for t in ["chapters", "beneficiaries", "projects", "services", "funds", "staff"])
AGG_SUM_OR_ZERO_SQL = """
SELECT CAST(COALESCE(SUM(amount_ksh), 0) AS DECIMAL(25,2)) AS total_ksh,
       CAST(COUNT(*) AS BIGINT) AS rows FROM funds WHERE fund_type = 'government'"""
AGG_GROUPED_SQL = """
SELECT source_node, service_type, CAST(YEAR(service_date) AS INTEGER) AS year,
       CAST(COUNT(*) AS BIGINT) AS count FROM services GROUP BY 1, 2, 3"""
AGG_PER_NODE_SQL = """
SELECT source_node AS chapter, thematic_area, status, CAST(COUNT(*) AS BIGINT) AS count,
       CAST(SUM(budget_ksh) AS DECIMAL(25,2)) AS total_budget_ksh FROM projects GROUP BY 1, 2, 3"""
AGG_FEDERATED_MERGE_SQL = """
SELECT fund_type, CAST(COUNT(*) AS BIGINT) AS transactions,
       CAST(COALESCE(SUM(amount_ksh), 0) AS DECIMAL(25,2)) AS total_ksh
FROM funds WHERE fund_type IS NOT NULL GROUP BY fund_type"""
AGG_SUBTOTALS_SQL = """
SELECT 'detail' AS level, source_node AS chapter, fund_type,
       CAST(COALESCE(SUM(amount_ksh), 0) AS DECIMAL(25,2)) AS total_ksh,
       CAST(COUNT(*) AS BIGINT) AS rows FROM funds GROUP BY source_node, fund_type
UNION ALL
SELECT 'chapter', source_node, NULL, CAST(COALESCE(SUM(amount_ksh), 0) AS DECIMAL(25,2)),
       CAST(COUNT(*) AS BIGINT) FROM funds GROUP BY source_node
UNION ALL
SELECT 'all', NULL, NULL, CAST(COALESCE(SUM(amount_ksh), 0) AS DECIMAL(25,2)),
       CAST(COUNT(*) AS BIGINT) FROM funds"""
AGG_GROUP_COUNT_SQL = """
SELECT CAST((SELECT COUNT(*) FROM (SELECT DISTINCT donor_name, fund_type FROM funds
             WHERE donor_name IS NOT NULL AND fund_type IS NOT NULL)) AS BIGINT) AS donor_type_pairs,
       CAST((SELECT COUNT(DISTINCT donor_name) FROM funds) AS BIGINT) AS donors"""
SORT_BY_MEASURE_SQL = """
SELECT source_node AS chapter, CAST(COUNT(*) AS BIGINT) AS count,
       CAST(ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, source_node) AS BIGINT) AS position
FROM beneficiaries GROUP BY source_node ORDER BY position"""
SORT_BY_KEYS_SQL = """
SELECT thematic_area, status,
       CAST(ROW_NUMBER() OVER (ORDER BY thematic_area ASC NULLS LAST,
                                        status ASC NULLS LAST) AS BIGINT) AS position
FROM (SELECT DISTINCT thematic_area, status FROM projects) ORDER BY position"""
TOP_K_SQL = """
SELECT chapter, total_ksh, CAST(ROW_NUMBER() OVER (ORDER BY total_ksh DESC NULLS LAST, chapter)
       AS BIGINT) AS position
FROM (SELECT source_node AS chapter, CAST(SUM(amount_ksh) AS DECIMAL(25,2)) AS total_ksh
      FROM funds GROUP BY source_node)
ORDER BY position LIMIT 8"""
LIMIT_PER_NODE_SQL = """
SELECT source_node, service_id, beneficiary_id, project_id, service_type, service_date, location,
       delivered_by, notes
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY source_node ORDER BY service_id,
        beneficiary_id NULLS FIRST, project_id NULLS FIRST, service_type NULLS FIRST,
        service_date NULLS FIRST, location NULLS FIRST, delivered_by NULLS FIRST,
        notes NULLS FIRST) AS rn FROM services) WHERE rn <= 100"""
