"""Dashboard datasets over one published warehouse snapshot.

Each dataset is the data behind one chart or tile. The functions named
``*_of`` take the star tables as a mapping, so any snapshot (or the lazily
defined star) can be reported on; the jobs read the newest published run.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nodestar import schemas
from nodestar.functions.dates import period_label
from nodestar.functions.money import format_count, format_millions, format_whole
from nodestar.operators.ordering import share_of_total, with_position
from nodestar.plans import warehouse as wh
from nodestar.sources.snapshots import SnapshotStore, new_run_id

TOP_DONORS = 8

Star = Mapping[str, DataFrame]


def _count() -> F.Column:
    return F.count(F.lit(1)).cast("bigint").alias("count")


def kpi_of(star: Star) -> DataFrame:
    """One row: dimension and fact row counts and total funding (0 when none).

    The four inputs are narrowed to flag columns and reduced by one global
    aggregate, so each table is scanned once and nothing is joined.
    """
    zero, none = F.lit(0), F.lit(None).cast(schemas.MONEY)
    rows = (star["dim_beneficiary"].select(F.lit(1).alias("b"), zero.alias("p"), zero.alias("s"),
                                           none.alias("amount"))
            .unionByName(star["dim_project"].select(zero.alias("b"), F.lit(1).alias("p"),
                                                    zero.alias("s"), none.alias("amount")))
            .unionByName(star["fact_services"].select(zero.alias("b"), zero.alias("p"),
                                                      F.lit(1).alias("s"), none.alias("amount")))
            .unionByName(star["fact_funds"].select(zero.alias("b"), zero.alias("p"),
                                                   zero.alias("s"),
                                                   F.col("amount_ksh").alias("amount"))))

    def total(c: str) -> F.Column:
        return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")

    return rows.agg(total("b").alias("beneficiaries"), total("p").alias("projects"),
                    total("s").alias("services"),
                    F.coalesce(F.sum("amount"), F.lit(0)).cast(schemas.MONEY_SUM)
                     .alias("funding_ksh"))


def services_by_type_of(star: Star) -> DataFrame:
    return (star["fact_services"].groupBy("service_type").agg(_count())
            .orderBy(F.col("count").desc(), F.col("service_type").asc_nulls_last()))


def top_donors_of(star: Star, k: int = TOP_DONORS) -> DataFrame:
    """The ``k`` donors with the largest funding (a null donor is a group of its own)."""
    totals = star["fact_funds"].groupBy("donor_name").agg(
        F.sum("amount_ksh").cast(schemas.MONEY_SUM).alias("total"))
    return totals.orderBy(F.col("total").desc_nulls_last(),
                          F.col("donor_name").asc_nulls_last()).limit(k)


def beneficiaries_by_chapter_of(star: Star) -> DataFrame:
    return (star["dim_beneficiary"].groupBy(F.col("source_node").alias("chapter"), "gender")
            .agg(_count()))


def services_over_time_of(star: Star) -> DataFrame:
    """Monthly service counts with a 'Jan 2023' label, in date order.

    Facts are first reduced to one count per day key (at most one row per
    calendar day, whatever the fact volume); only those counts meet the
    calendar, whose size is fixed by its date range.
    """
    per_day = star["fact_services"].groupBy("date_key").agg(F.count(F.lit(1)).alias("n"))
    cal = F.broadcast(star["dim_date"].select("date_key", "year", "month", "month_name"))
    return (per_day.join(cal, "date_key", "inner")
            .groupBy("year", "month", "month_name")
            .agg(F.sum("n").cast("bigint").alias("count"))
            .select("year", "month", "month_name", "count",
                    period_label("month_name", "year").alias("period"))
            .orderBy("year", "month"))


def projects_by_theme_of(star: Star) -> DataFrame:
    return star["dim_project"].groupBy("thematic_area", "status").agg(_count())


def age_groups_of(star: Star) -> DataFrame:
    return (star["dim_beneficiary"].groupBy("age_group").agg(_count())
            .orderBy(F.col("count").desc(), F.col("age_group").asc_nulls_last()))


def donor_shares_of(star: Star, k: int = TOP_DONORS) -> DataFrame:
    """Each shown donor's percentage of the funding of the top ``k`` donors."""
    top = with_position(top_donors_of(star, k), F.col("total").desc_nulls_last(),
                        F.col("donor_name").asc_nulls_last(), name="_pos")
    return (share_of_total(top, "total").orderBy("_pos")
            .select("donor_name", "total", "share_pct"))


def formatted_kpi_of(star: Star) -> DataFrame:
    """The KPI row as display text."""
    k = kpi_of(star)
    return k.select(format_count("beneficiaries").alias("beneficiaries_text"),
                    format_count("projects").alias("projects_text"),
                    format_count("services").alias("services_text"),
                    format_millions("funding_ksh").alias("funding_millions_text"),
                    format_whole("funding_ksh").alias("funding_usd_text"))


def fact_dates_of(star: Star) -> DataFrame:
    """Each loaded service with the calendar attributes of its day.

    The calendar is broadcast: its size is fixed by the calendar range.
    """
    cal = F.broadcast(star["dim_date"].select("date_key", "year", "quarter", "month",
                                              "month_name", "week", "day_of_week"))
    return (star["fact_services"].select("service_key", "date_key")
            .join(cal, "date_key", "inner")
            .select("service_key", "date_key", "year", "quarter", "month", "month_name",
                    "week", "day_of_week"))


DATASETS = {
    "wh_kpi": kpi_of,
    "wh_services_by_type": services_by_type_of,
    "wh_top_donors": top_donors_of,
    "wh_beneficiaries_by_chapter": beneficiaries_by_chapter_of,
    "wh_services_over_time": services_over_time_of,
    "wh_projects_by_theme": projects_by_theme_of,
    "wh_age_groups": age_groups_of,
}


def published_star(spark: SparkSession, root, warehouse: str | None = None,
                   ) -> tuple[SnapshotStore, str, dict[str, DataFrame]]:
    """Star tables of the newest published run (loaded first if none exists)."""
    snaps, run_id = wh.snapshot(spark, root, warehouse)
    return snaps, run_id, {t: snaps.read(t, run_id) for t in schemas.STAR_TABLES}


def _job(fn):
    def job(spark: SparkSession, root, warehouse: str | None = None) -> DataFrame:
        return fn(published_star(spark, root, warehouse)[2])
    job.__name__ = fn.__name__.removesuffix("_of")
    job.__doc__ = (fn.__doc__ or "") + "\n\nReads the newest published warehouse snapshot."
    return job


wh_kpi = _job(kpi_of)
wh_services_by_type = _job(services_by_type_of)
wh_top_donors = _job(top_donors_of)
wh_beneficiaries_by_chapter = _job(beneficiaries_by_chapter_of)
wh_services_over_time = _job(services_over_time_of)
wh_projects_by_theme = _job(projects_by_theme_of)
wh_age_groups = _job(age_groups_of)
donor_shares = _job(donor_shares_of)
format_measures = _job(formatted_kpi_of)
join_fact_date = _job(fact_dates_of)


def dashboard_refresh(spark: SparkSession, root, warehouse: str | None = None,
                      parallel_jobs: int = 4) -> DataFrame:
    """Compute and store the seven datasets from one snapshot; returns their row counts.

    The datasets are independent, so they are written as concurrent Spark jobs.
    """
    snaps, run_id, star = published_star(spark, root, warehouse)
    refresh_id = new_run_id()

    def store(name: str) -> DataFrame:
        path = f"{snaps.root.rstrip('/')}/dashboards/{run_id}/{refresh_id}/{name}"
        dataset = DATASETS[name](star)
        dataset.write.mode("errorifexists").parquet(path)
        return (spark.read.schema(dataset.schema).parquet(path)
                .agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
                .select(F.lit(name).alias("dataset"), "row_count"))

    with ThreadPoolExecutor(max_workers=max(1, parallel_jobs)) as pool:
        parts = list(pool.map(store, DATASETS))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# --- expected results as DuckDB SQL --------------------------------------------

KPI_SQL = f"""WITH {wh._FACTS_CTE}
SELECT (SELECT CAST(COUNT(*) AS BIGINT) FROM dim_beneficiary) AS beneficiaries,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM dim_project) AS projects,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM fact_services) AS services,
       (SELECT CAST(COALESCE(SUM(amount_ksh), 0) AS DECIMAL(25,2)) FROM fact_funds) AS funding_ksh"""

SERVICES_BY_TYPE_SQL = f"""WITH {wh._FACTS_CTE}
SELECT service_type, CAST(COUNT(*) AS BIGINT) AS count FROM fact_services
GROUP BY service_type ORDER BY count DESC, service_type ASC NULLS LAST"""

_TOP_DONORS_SELECT = """
SELECT donor_name, CAST(SUM(amount_ksh) AS DECIMAL(25,2)) AS total FROM fact_funds
GROUP BY donor_name ORDER BY total DESC NULLS LAST, donor_name ASC NULLS LAST LIMIT 8"""

TOP_DONORS_SQL = f"WITH {wh._FACTS_CTE} {_TOP_DONORS_SELECT}"

BENEFICIARIES_BY_CHAPTER_SQL = f"""WITH {wh._FACTS_CTE}
SELECT source_node AS chapter, gender, CAST(COUNT(*) AS BIGINT) AS count
FROM dim_beneficiary GROUP BY source_node, gender"""

SERVICES_OVER_TIME_SQL = f"""WITH {wh._FACTS_CTE}
SELECT CAST(YEAR(d) AS INTEGER) AS year, CAST(MONTH(d) AS INTEGER) AS month,
       MONTHNAME(d) AS month_name, CAST(COUNT(*) AS BIGINT) AS count,
       LEFT(MONTHNAME(d), 3) || ' ' || CAST(YEAR(d) AS VARCHAR) AS period
FROM (SELECT MAKE_DATE(date_key // 10000, date_key // 100 % 100, date_key % 100) AS d
      FROM fact_services)
GROUP BY 1, 2, 3, 5 ORDER BY 1, 2"""

PROJECTS_BY_THEME_SQL = f"""WITH {wh._FACTS_CTE}
SELECT thematic_area, status, CAST(COUNT(*) AS BIGINT) AS count
FROM dim_project GROUP BY thematic_area, status"""

AGE_GROUPS_SQL = f"""WITH {wh._FACTS_CTE}
SELECT age_group, CAST(COUNT(*) AS BIGINT) AS count FROM dim_beneficiary
GROUP BY age_group ORDER BY count DESC, age_group"""

DONOR_SHARES_SQL = f"""WITH {wh._FACTS_CTE},
top AS ({_TOP_DONORS_SELECT})
SELECT donor_name, total,
       CASE WHEN SUM(total) OVER () <> 0
            THEN CAST(total AS DOUBLE) * 100.0 / CAST(SUM(total) OVER () AS DOUBLE) END AS share_pct
FROM top"""

FACT_DATES_SQL = f"""WITH {wh._FACTS_CTE}
SELECT service_key, date_key, CAST(YEAR(d) AS INTEGER) AS year, CAST(QUARTER(d) AS INTEGER) AS quarter,
       CAST(MONTH(d) AS INTEGER) AS month, MONTHNAME(d) AS month_name,
       CAST(strftime(d, '%W') AS INTEGER) AS week, DAYNAME(d) AS day_of_week
FROM (SELECT service_key, date_key,
             MAKE_DATE(date_key // 10000, date_key // 100 % 100, date_key % 100) AS d
      FROM fact_services)"""

DASHBOARD_REFRESH_SQL = f"""WITH {wh._FACTS_CTE}
SELECT 'wh_kpi' AS dataset, CAST(1 AS BIGINT) AS row_count
UNION ALL SELECT 'wh_services_by_type', CAST(COUNT(DISTINCT COALESCE(service_type, chr(0))) AS BIGINT)
  FROM fact_services
UNION ALL SELECT 'wh_top_donors', CAST(LEAST(8, COUNT(DISTINCT COALESCE(donor_name, chr(0)))) AS BIGINT)
  FROM fact_funds
UNION ALL SELECT 'wh_beneficiaries_by_chapter', CAST(COUNT(*) AS BIGINT)
  FROM (SELECT DISTINCT source_node, gender FROM dim_beneficiary)
UNION ALL SELECT 'wh_services_over_time', CAST(COUNT(DISTINCT date_key // 100) AS BIGINT)
  FROM fact_services
UNION ALL SELECT 'wh_projects_by_theme', CAST(COUNT(*) AS BIGINT)
  FROM (SELECT DISTINCT thematic_area, status FROM dim_project)
UNION ALL SELECT 'wh_age_groups', CAST(COUNT(DISTINCT age_group) AS BIGINT) FROM dim_beneficiary"""
