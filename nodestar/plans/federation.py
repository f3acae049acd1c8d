"""Federated reports: one query over every node (or one named node), merged.

Rows keep the node they came from as ``chapter``. Aggregating reports are one
Spark plan: the node scans feed a partial aggregate in every task, and only
those partial counts and sums cross the shuffle to the final aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nodestar import schemas
from nodestar.functions.money import currency_convert
from nodestar.operators.aggregates import levelled_totals
from nodestar.operators.filters import filter_active, optional_conditions
from nodestar.operators.ordering import limit_per_node
from nodestar.sources import as_store

BENEFICIARY_LIMIT_MAX = 1000
SERVICE_LIMIT_MAX = 500
DEFAULT_LIST_LIMIT = 100


def _listing(df: DataFrame, table: str) -> DataFrame:
    """Node columns as stored, then the node name as ``chapter``."""
    return df.select(*schemas.node_columns(table), F.col("source_node").alias("chapter"))


def _money_sum(col: str) -> F.Column:
    return F.coalesce(F.sum(col), F.lit(0)).cast(schemas.MONEY_SUM)


# --- lists ---------------------------------------------------------------

def fed_beneficiaries(spark: SparkSession, root, chapter: str | None = None,
                      gender: str | None = None, county: str | None = None,
                      limit: int = DEFAULT_LIST_LIMIT) -> DataFrame:
    """Active beneficiaries by exact gender and county text, at most ``limit`` per node."""
    store = as_store(spark, root)
    if limit is None or not 0 <= limit <= BENEFICIARY_LIMIT_MAX:
        raise ValueError(f"limit must be between 0 and {BENEFICIARY_LIMIT_MAX}")
    df = filter_active(store.scan("beneficiaries", chapter))
    for cond in optional_conditions({"gender": gender}, {"county": county}):
        df = df.where(cond)
    df = limit_per_node(df, limit, "source_node", "beneficiary_id", BENEFICIARY_LIMIT_MAX)
    return _listing(df, "beneficiaries")


def fed_projects(spark: SparkSession, root, chapter: str | None = None,
                 thematic_area: str | None = None, status: str | None = None) -> DataFrame:
    """Projects by theme text and exact status, uncapped."""
    store = as_store(spark, root)
    df = store.scan("projects", chapter)
    for cond in optional_conditions({"status": status}, {"thematic_area": thematic_area}):
        df = df.where(cond)
    return _listing(df, "projects")


def fed_funds(spark: SparkSession, root, chapter: str | None = None,
              fund_type: str | None = None, donor: str | None = None) -> DataFrame:
    """Fund records by exact fund type and donor text, uncapped."""
    store = as_store(spark, root)
    df = store.scan("funds", chapter)
    for cond in optional_conditions({"fund_type": fund_type}, {"donor_name": donor}):
        df = df.where(cond)
    return _listing(df, "funds")


def funds_totals(funds_listing: DataFrame) -> DataFrame:
    """Report totals of a fund listing: record count and summed amount (0 for none)."""
    return funds_listing.agg(F.count(F.lit(1)).cast("bigint").alias("total_records"),
                             _money_sum("amount_ksh").alias("total_amount_ksh"))


def fed_funds_totals(spark: SparkSession, root, chapter: str | None = None,
                     fund_type: str | None = None, donor: str | None = None) -> DataFrame:
    """Totals of the fund list report for the same filters."""
    return funds_totals(fed_funds(spark, root, chapter, fund_type, donor))


def fed_services(spark: SparkSession, root, chapter: str | None = None,
                 service_type: str | None = None, limit: int = DEFAULT_LIST_LIMIT) -> DataFrame:
    """Service records by type text, at most ``limit`` per node."""
    store = as_store(spark, root)
    if limit is None or not 0 <= limit <= SERVICE_LIMIT_MAX:
        raise ValueError(f"limit must be between 0 and {SERVICE_LIMIT_MAX}")
    df = store.scan("services", chapter)
    for cond in optional_conditions(None, {"service_type": service_type}):
        df = df.where(cond)
    df = limit_per_node(df, limit, "source_node", "service_id", SERVICE_LIMIT_MAX)
    return _listing(df, "services")


def list_total(listing: DataFrame) -> DataFrame:
    """The ``total`` of a list report: the number of rows returned."""
    return listing.agg(F.count(F.lit(1)).alias("total"))


def fed_list_totals(spark: SparkSession, root, chapter: str | None = None, gender: str | None = None,
                    county: str | None = None, thematic_area: str | None = None, status: str | None = None,
                    service_type: str | None = None, limit: int = DEFAULT_LIST_LIMIT) -> DataFrame:
    """The total that goes with each list of beneficiaries, projects and services: its number of rows."""
    lists = {"fed_beneficiaries": fed_beneficiaries(spark, root, chapter, gender, county, limit),
             "fed_projects": fed_projects(spark, root, chapter, thematic_area, status),
             "fed_services": fed_services(spark, root, chapter, service_type, limit)}
    totals = [list_total(rows).select(F.lit(name).alias("report"), "total") for name, rows in lists.items()]
    return totals[0].unionByName(totals[1]).unionByName(totals[2])


# --- aggregates ----------------------------------------------------------

def fed_beneficiary_counts(spark: SparkSession, root) -> DataFrame:
    """All beneficiaries counted per (node, gender, county), per node, and overall.

    The overall row exists (as 0) even when there are no rows at all.
    """
    store = as_store(spark, root)
    b = store.scan("beneficiaries").select(
        F.col("source_node").alias("chapter"), "gender", "county")
    out = levelled_totals(b, "chapter", ["gender", "county"], {"total": F.count(F.lit(1))})
    return out.select("level", "chapter", "gender", "county",
                      F.col("total").cast("bigint").alias("total"))


def fed_project_summary(spark: SparkSession, root) -> DataFrame:
    """Project count and budget by (thematic_area, status); null keys are dropped."""
    store = as_store(spark, root)
    p = store.scan("projects").where(
        F.col("thematic_area").isNotNull() & F.col("status").isNotNull())
    return (p.groupBy("thematic_area", "status")
             .agg(F.count(F.lit(1)).alias("count"), _money_sum("budget_ksh").alias("total_budget_ksh"))
             .orderBy("thematic_area", "status"))


def fed_funds_by_donor(spark: SparkSession, root) -> DataFrame:
    """Funding and transactions per (donor, fund type), largest first; null keys dropped."""
    store = as_store(spark, root)
    f = store.scan("funds").where(F.col("donor_name").isNotNull() & F.col("fund_type").isNotNull())
    return (f.groupBy("donor_name", "fund_type")
             .agg(_money_sum("amount_ksh").alias("total_ksh"),
                  F.count(F.lit(1)).alias("transactions"))
             .orderBy(F.col("total_ksh").desc(), "donor_name", "fund_type"))


def fed_service_summary(spark: SparkSession, root) -> DataFrame:
    """Service records per exact service type, largest first; null types dropped."""
    store = as_store(spark, root)
    s = store.scan("services").where(F.col("service_type").isNotNull())
    return (s.groupBy("service_type").agg(F.count(F.lit(1)).alias("count"))
             .orderBy(F.col("count").desc(), "service_type"))


def summary_total(summary: DataFrame, col: str = "count", name: str = "total") -> DataFrame:
    """Sum of a summary column (0 for an empty summary)."""
    return summary.agg(F.coalesce(F.sum(col), F.lit(0)).alias(name))


def fed_summary_totals(spark: SparkSession, root) -> DataFrame:
    """One row with the totals of the project, donor and service summary reports (0 for none)."""
    none = F.lit(0).cast("bigint")
    no_money = F.lit(0).cast(schemas.MONEY_SUM)
    rows = (fed_project_summary(spark, root)
            .select(F.col("count").alias("p"), F.col("total_budget_ksh").alias("budget"), none.alias("d"),
                    none.alias("s"))
            .unionByName(fed_funds_by_donor(spark, root).select(
                none.alias("p"), no_money.alias("budget"), F.lit(1).cast("bigint").alias("d"), none.alias("s")))
            .unionByName(fed_service_summary(spark, root).select(
                none.alias("p"), no_money.alias("budget"), none.alias("d"), F.col("count").alias("s"))))
    return rows.agg(F.coalesce(F.sum("p"), none).alias("total_projects"),
                    _money_sum("budget").alias("total_budget_ksh"),
                    F.coalesce(F.sum("d"), none).alias("total_donors"),
                    F.coalesce(F.sum("s"), none).alias("total_services"))


def fed_health_history(spark: SparkSession, root) -> DataFrame:
    """Per load, registered node and node table: rows sent, node status and last healthy load.

    A load is a day on which any node delivered files. A node is healthy in a
    load when it sent rows of any table.
    """
    store = as_store(spark, root)
    sent = store.deliveries()
    counts = sent.groupBy("loaded_on", F.col("source_node").alias("chapter"), "table_name").agg(
        F.sum("row_count").alias("row_count"))
    # The registry is configuration: a few names, given to each load as an array.
    names = F.array(*[F.lit(n) for n in store.registered_names()]).cast("array<string>")
    grid = (sent.select("loaded_on").distinct().select("loaded_on", F.explode(names).alias("chapter"))
            .select("*", F.explode(F.array(*[F.lit(t) for t in schemas.NODE_TABLES])).alias("table_name")))
    rows = grid.join(counts, ["loaded_on", "chapter", "table_name"], "left").withColumn(
        "row_count", F.coalesce("row_count", F.lit(0)).cast("bigint"))
    healthy = F.sum("row_count").over(Window.partitionBy("loaded_on", "chapter")) > 0
    so_far = Window.partitionBy("chapter", "table_name").orderBy("loaded_on")
    return rows.withColumn("_healthy", healthy).select(
        "loaded_on", "chapter", "table_name",
        F.when(F.col("_healthy"), "healthy").otherwise("unreachable").alias("status"), "row_count",
        F.max(F.when(F.col("_healthy"), F.col("loaded_on"))).over(so_far).alias("last_healthy"))


def fed_kpi(spark: SparkSession, root) -> DataFrame:
    """One row of cross-node KPIs.

    The four tables are projected to one narrow column set, unioned and
    reduced by a single global aggregate: one scan per table, partial
    aggregation in every task, and no join between the four results.
    """
    store = as_store(spark, root)

    def part(df: DataFrame, b=0, p=0, s=0, r=0, amount=None) -> DataFrame:
        flag = {"b": b, "p": p, "s": s, "r": r}
        cols = [(v if isinstance(v, F.Column) else F.lit(v)).cast("int").alias(k)
                for k, v in flag.items()]
        money = amount if amount is not None else F.lit(None)
        return df.select(*cols, money.cast(schemas.MONEY).alias("amount"))

    active = F.when(F.col("is_active") == F.lit(True), 1).otherwise(0)
    rows = (part(store.scan("beneficiaries"), b=active)
            .unionByName(part(store.scan("projects"), p=1))
            .unionByName(part(store.scan("services"), s=1))
            .unionByName(part(store.scan("funds"), amount=F.col("amount_ksh")))
            .unionByName(part(store.registry(), r=1)))

    def total(c: str) -> F.Column:
        return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")

    totals = rows.agg(total("b").alias("total_beneficiaries"), total("p").alias("total_projects"),
                      total("s").alias("total_services"),
                      _money_sum("amount").alias("total_funding_ksh"),
                      total("r").alias("chapters_online"))
    return totals.select(
        "total_beneficiaries", "total_projects", "total_services", "total_funding_ksh",
        currency_convert("total_funding_ksh", precision=25).alias("total_funding_usd"),
        "chapters_online")


# --- expected results as DuckDB SQL over views named after the node tables -----

FUNDS_BY_DONOR_SQL = """
SELECT donor_name, fund_type,
       CAST(COALESCE(SUM(amount_ksh), 0) AS DECIMAL(25,2)) AS total_ksh,
       CAST(COUNT(*) AS BIGINT) AS transactions
FROM funds WHERE donor_name IS NOT NULL AND fund_type IS NOT NULL
GROUP BY donor_name, fund_type
ORDER BY total_ksh DESC, donor_name, fund_type
"""

PROJECT_SUMMARY_SQL = """
SELECT thematic_area, status, CAST(COUNT(*) AS BIGINT) AS count,
       CAST(COALESCE(SUM(budget_ksh), 0) AS DECIMAL(25,2)) AS total_budget_ksh
FROM projects WHERE thematic_area IS NOT NULL AND status IS NOT NULL
GROUP BY thematic_area, status ORDER BY thematic_area, status
"""

SERVICE_SUMMARY_SQL = """
SELECT service_type, CAST(COUNT(*) AS BIGINT) AS count
FROM services WHERE service_type IS NOT NULL
GROUP BY service_type ORDER BY count DESC, service_type
"""

SUMMARY_TOTALS_SQL = """
SELECT (SELECT COUNT(*) FROM projects WHERE thematic_area IS NOT NULL AND status IS NOT NULL) AS total_projects,
       (SELECT CAST(COALESCE(SUM(budget_ksh), 0) AS DECIMAL(25,2)) FROM projects
        WHERE thematic_area IS NOT NULL AND status IS NOT NULL) AS total_budget_ksh,
       (SELECT COUNT(*) FROM (SELECT DISTINCT donor_name, fund_type FROM funds
                              WHERE donor_name IS NOT NULL AND fund_type IS NOT NULL)) AS total_donors,
       (SELECT COUNT(*) FROM services WHERE service_type IS NOT NULL) AS total_services
"""

HEALTH_HISTORY_SQL = """
WITH grid AS (
  SELECT l.loaded_on, r.source_node AS chapter, t.table_name
  FROM (SELECT DISTINCT loaded_on FROM deliveries) l, node_registry r,
       (VALUES ('chapters'), ('beneficiaries'), ('projects'), ('services'), ('funds'), ('staff')) t(table_name)),
counted AS (
  SELECT g.loaded_on, g.chapter, g.table_name, CAST(COALESCE(SUM(d.row_count), 0) AS BIGINT) AS row_count
  FROM grid g LEFT JOIN deliveries d ON d.loaded_on = g.loaded_on AND d.source_node = g.chapter
    AND d.table_name = g.table_name GROUP BY 1, 2, 3),
nodes AS (SELECT loaded_on, chapter, SUM(row_count) > 0 AS healthy FROM counted GROUP BY 1, 2)
SELECT c.loaded_on, c.chapter, c.table_name, CASE WHEN n.healthy THEN 'healthy' ELSE 'unreachable' END AS status,
       c.row_count, (SELECT MAX(m.loaded_on) FROM nodes m
                     WHERE m.chapter = c.chapter AND m.healthy AND m.loaded_on <= c.loaded_on) AS last_healthy
FROM counted c JOIN nodes n ON n.loaded_on = c.loaded_on AND n.chapter = c.chapter
"""

BENEFICIARY_COUNTS_SQL = """
SELECT 'detail' AS level, source_node AS chapter, gender, county, CAST(COUNT(*) AS BIGINT) AS total
FROM beneficiaries GROUP BY source_node, gender, county
UNION ALL
SELECT 'chapter', source_node, NULL, NULL, CAST(COUNT(*) AS BIGINT)
FROM beneficiaries GROUP BY source_node
UNION ALL
SELECT 'all', NULL, NULL, NULL, CAST(COUNT(*) AS BIGINT) FROM beneficiaries
"""

KPI_SQL = """
SELECT
  (SELECT CAST(COUNT(*) AS BIGINT) FROM beneficiaries WHERE is_active) AS total_beneficiaries,
  (SELECT CAST(COUNT(*) AS BIGINT) FROM projects) AS total_projects,
  (SELECT CAST(COUNT(*) AS BIGINT) FROM services) AS total_services,
  (SELECT CAST(COALESCE(SUM(amount_ksh), 0) AS DECIMAL(25,2)) FROM funds) AS total_funding_ksh,
  (SELECT CAST(SIGN(c) * ((ABS(c) * 2 + 130) // 260) / 100 AS DECIMAL(25,2))
     FROM (SELECT CAST(COALESCE(SUM(amount_ksh), 0) * 100 AS HUGEINT) AS c FROM funds))
    AS total_funding_usd,
  (SELECT CAST(COUNT(*) AS BIGINT) FROM node_registry) AS chapters_online
"""

BENEFICIARY_LIST_SQL = """
SELECT beneficiary_id, full_name, gender, date_of_birth, county, sub_county, phone,
       registered_on, is_active, chapter
FROM (
  SELECT *, source_node AS chapter,
         ROW_NUMBER() OVER (PARTITION BY source_node ORDER BY beneficiary_id, full_name NULLS FIRST,
           gender NULLS FIRST, date_of_birth NULLS FIRST, county NULLS FIRST,
           sub_county NULLS FIRST, phone NULLS FIRST, registered_on NULLS FIRST,
           is_active NULLS FIRST) AS rn
  FROM beneficiaries WHERE is_active
) WHERE rn <= 100
"""

SERVICE_LIST_SQL = """
SELECT service_id, beneficiary_id, project_id, service_type, service_date, location,
       delivered_by, notes, chapter
FROM (
  SELECT *, source_node AS chapter,
         ROW_NUMBER() OVER (PARTITION BY source_node ORDER BY service_id,
           beneficiary_id NULLS FIRST, project_id NULLS FIRST, service_type NULLS FIRST,
           service_date NULLS FIRST, location NULLS FIRST, delivered_by NULLS FIRST,
           notes NULLS FIRST) AS rn
  FROM services
) WHERE rn <= 100
"""

PROJECT_LIST_SQL = """
SELECT project_id, project_name, description, start_date, end_date, budget_ksh, status,
       thematic_area, source_node AS chapter
FROM projects
"""

FUNDS_TOTALS_SQL = """
SELECT CAST(COUNT(*) AS BIGINT) AS total_records,
       CAST(COALESCE(SUM(amount_ksh), 0) AS DECIMAL(25,2)) AS total_amount_ksh FROM funds
"""

FUND_LIST_SQL = """
SELECT fund_id, project_id, donor_name, amount_ksh, currency, received_on, fund_type,
       source_node AS chapter
FROM funds
"""

LIST_TOTALS_SQL = """
WITH kept AS (
  SELECT 'fed_beneficiaries' AS report, source_node, beneficiary_id AS id FROM beneficiaries WHERE is_active
  UNION ALL SELECT 'fed_services', source_node, service_id FROM services),
per_node AS (SELECT report, LEAST(COUNT(*), 100) AS n FROM kept GROUP BY report, source_node)
SELECT r.report, CAST(COALESCE(SUM(n), 0) AS BIGINT) AS total
FROM (VALUES ('fed_beneficiaries'), ('fed_services')) r(report) LEFT JOIN per_node p ON p.report = r.report GROUP BY 1
UNION ALL SELECT 'fed_projects', CAST(COUNT(*) AS BIGINT) FROM projects"""
