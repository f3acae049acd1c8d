"""Reports on what money and services reached: projects, donors and returning people.

All of them read the star tables of the newest published warehouse snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nodestar import schemas
from nodestar.plans import warehouse as wh
from nodestar.plans.dashboard import Star, published_star


def progress_of(star: Star) -> DataFrame:
    """Every project with its budget, money received, services, people reached and last service.

    Facts are reduced to one row per project before they meet the projects.
    """
    received = star["fact_funds"].groupBy("project_key").agg(F.sum("amount_ksh").alias("received"))
    served = star["fact_services"].groupBy("project_key").agg(
        F.count(F.lit(1)).alias("services"), F.count_distinct("beneficiary_key").alias("people_reached"),
        F.max("date_key").alias("last"))
    money = F.coalesce("received", F.lit(0)).cast(schemas.MONEY_SUM)
    return (star["dim_project"].join(received, "project_key", "left").join(served, "project_key", "left")
            .select("project_key", "source_node", "project_id", "project_name", "status", "budget_ksh",
                    money.alias("received_ksh"),
                    (F.col("budget_ksh") - money).cast(schemas.MONEY_SUM).alias("gap_ksh"),
                    *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("services", "people_reached")],
                    F.to_date(F.col("last").cast("string"), "yyyyMMdd").alias("last_service")))


def donor_impact_of(star: Star) -> DataFrame:
    """Per donor: money given, projects and chapters funded, services and people of those projects.

    A project with several donors counts in full for each of them. People of a project are
    kept as bits, 64 neighbouring keys a row, so that a large project with many donors
    doesn't repeat each of its people for each donor.
    """
    funds = star["fact_funds"]
    given = funds.groupBy("donor_name").agg(
        F.sum("amount_ksh").cast(schemas.MONEY_SUM).alias("total_ksh"),
        F.count_distinct("project_key").alias("projects"), F.count_distinct("source_node").alias("chapters"))
    served = star["fact_services"].groupBy("project_key", F.shiftright("beneficiary_key", 6).alias("block")).agg(
        F.count(F.lit(1)).alias("n"), F.bit_or(F.expr("shiftleft(1L, cast(beneficiary_key % 64 as int))")).alias("people"))
    reached = (funds.select(F.col("donor_name").alias("donor"), "project_key").distinct()
               .join(served, "project_key").groupBy("donor", "block")
               .agg(F.sum("n").alias("n"), F.bit_or("people").alias("people"))
               .groupBy("donor").agg(F.sum("n").alias("services"), F.sum(F.bit_count("people")).alias("people_reached")))
    return given.join(reached, F.col("donor_name").eqNullSafe(F.col("donor")), "left").select(
        "donor_name", "total_ksh", "projects", "chapters",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("services", "people_reached")])


def retention_of(star: Star) -> DataFrame:
    """Of the people first served in a year, how many each node served in that and later years.

    A person becomes one row with the set of years served, which the calendar
    bounds, however many services there were.
    """
    year = F.floor(F.col("date_key") / 10000).cast("int")
    people = star["fact_services"].groupBy("source_node", "beneficiary_key").agg(
        F.collect_set(year).alias("years"))
    served = (people.select(F.col("source_node").alias("chapter"), F.array_min("years").alias("first_year"),
                            F.explode("years").alias("year"))
              .groupBy("chapter", "first_year", "year").agg(F.count(F.lit(1)).alias("people")))
    cohort = F.max("people").over(Window.partitionBy("chapter", "first_year"))
    return served.withColumn("cohort", cohort).withColumn(
        "retained_pct", F.lit(100.0) * F.col("people") / F.col("cohort"))


def project_progress(spark: SparkSession, root, warehouse: str | None = None) -> DataFrame:
    """Progress of every project, so that unfunded and idle ones show."""
    return progress_of(published_star(spark, root, warehouse)[2])


def donor_impact(spark: SparkSession, root, warehouse: str | None = None) -> DataFrame:
    """What each donor's money reached across all nodes."""
    return donor_impact_of(published_star(spark, root, warehouse)[2])


def beneficiary_retention(spark: SparkSession, root, warehouse: str | None = None) -> DataFrame:
    """How many people keep being served, by node and year of first service."""
    return retention_of(published_star(spark, root, warehouse)[2])


# --- expected results as DuckDB SQL over views named after the node tables -----

PROJECT_PROGRESS_SQL = f"""WITH {wh._FACTS_CTE}
SELECT p.project_key, p.source_node, p.project_id, p.project_name, p.status, p.budget_ksh,
       CAST(COALESCE(f.r, 0) AS DECIMAL(25,2)) AS received_ksh,
       CAST(p.budget_ksh - COALESCE(f.r, 0) AS DECIMAL(25,2)) AS gap_ksh,
       CAST(COALESCE(s.n, 0) AS BIGINT) AS services, CAST(COALESCE(s.b, 0) AS BIGINT) AS people_reached,
       CAST(strptime(CAST(s.d AS VARCHAR), '%Y%m%d') AS DATE) AS last_service
FROM dim_project p
LEFT JOIN (SELECT project_key, SUM(amount_ksh) AS r FROM fact_funds GROUP BY 1) f USING (project_key)
LEFT JOIN (SELECT project_key, COUNT(*) AS n, COUNT(DISTINCT beneficiary_key) AS b, MAX(date_key) AS d
           FROM fact_services GROUP BY 1) s USING (project_key)"""

DONOR_IMPACT_SQL = f"""WITH {wh._FACTS_CTE},
given AS (SELECT donor_name, SUM(amount_ksh) AS total, COUNT(DISTINCT project_key) AS projects,
                 COUNT(DISTINCT source_node) AS chapters FROM fact_funds GROUP BY 1),
reached AS (SELECT d.donor_name, COUNT(*) AS services, COUNT(DISTINCT s.beneficiary_key) AS people
            FROM (SELECT DISTINCT donor_name, project_key FROM fact_funds) d
            JOIN fact_services s ON s.project_key = d.project_key GROUP BY 1)
SELECT g.donor_name, CAST(g.total AS DECIMAL(25,2)) AS total_ksh, g.projects, g.chapters,
       COALESCE(r.services, 0) AS services, COALESCE(r.people, 0) AS people_reached
FROM given g LEFT JOIN reached r ON r.donor_name IS NOT DISTINCT FROM g.donor_name"""

BENEFICIARY_RETENTION_SQL = f"""WITH {wh._FACTS_CTE},
served AS (SELECT DISTINCT source_node, beneficiary_key, date_key // 10000 AS year FROM fact_services),
firsts AS (SELECT beneficiary_key, MIN(year) AS first_year FROM served GROUP BY 1),
sizes AS (SELECT s.source_node, f.first_year, COUNT(DISTINCT s.beneficiary_key) AS cohort
          FROM served s JOIN firsts f USING (beneficiary_key) GROUP BY 1, 2)
SELECT s.source_node AS chapter, f.first_year, s.year, COUNT(*) AS people, z.cohort,
       100.0::DOUBLE * COUNT(*) / z.cohort AS retained_pct
FROM served s JOIN firsts f USING (beneficiary_key)
JOIN sizes z ON z.source_node = s.source_node AND z.first_year = f.first_year
GROUP BY 1, 2, 3, z.cohort"""
