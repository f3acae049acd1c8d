"""Derived values per distinct input: age bands, date keys and parts, money, strings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nodestar.functions.dates import (DEFAULT_AS_OF, age_group as _age_group, age_years,
                                      date_key as _date_key, day_of_week_name, month_name,
                                      period_label as _period_label, quarter_of,
                                      week_monday_first as _week)
from nodestar.functions.money import currency_convert as _convert
from nodestar.functions.text import email_local
from nodestar.sources import as_store


def _service_dates(spark: SparkSession, root, keep_null: bool = False) -> DataFrame:
    d = as_store(spark, root).table("services").select("service_date")
    if not keep_null:
        d = d.where(F.col("service_date").isNotNull())
    return d.dropDuplicates()


def age_group(spark: SparkSession, root, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Calendar-year age and age band per distinct (node, beneficiary, birth date)."""
    b = as_store(spark, root).table("beneficiaries").select(
        "source_node", "beneficiary_id", "date_of_birth").dropDuplicates()
    return b.select("source_node", "beneficiary_id", "date_of_birth",
                    age_years("date_of_birth", as_of).alias("age"),
                    _age_group("date_of_birth", as_of).alias("age_group"))


def date_key(spark: SparkSession, root) -> DataFrame:
    """yyyymmdd key of every distinct service date (null stays null)."""
    return _service_dates(spark, root, keep_null=True).select(
        "service_date", _date_key("service_date").alias("date_key"))


def date_parts(spark: SparkSession, root) -> DataFrame:
    return _service_dates(spark, root).select(
        "service_date", F.year("service_date").cast("int").alias("year"),
        quarter_of("service_date").alias("quarter"),
        F.month("service_date").cast("int").alias("month"))


def date_names(spark: SparkSession, root) -> DataFrame:
    return _service_dates(spark, root).select(
        "service_date", month_name("service_date").alias("month_name"),
        day_of_week_name("service_date").alias("day_of_week"))


def week_monday_first(spark: SparkSession, root) -> DataFrame:
    return _service_dates(spark, root).select("service_date",
                                              _week("service_date").alias("week"))


def period_label(spark: SparkSession, root) -> DataFrame:
    months = _service_dates(spark, root).select(
        F.year("service_date").cast("int").alias("year"),
        F.month("service_date").cast("int").alias("month"),
        month_name("service_date").alias("_name")).dropDuplicates(["year", "month"])
    return months.select("year", "month", _period_label("_name", "year").alias("period"))


def currency_convert(spark: SparkSession, root) -> DataFrame:
    """USD value of each distinct (node, fund, amount), exact decimal, half away from zero."""
    f = as_store(spark, root).table("funds").select(
        "source_node", "fund_id", "amount_ksh").dropDuplicates()
    return f.select("source_node", "fund_id", "amount_ksh",
                    _convert("amount_ksh").alias("amount_usd"))


def derive_strings(spark: SparkSession, root) -> DataFrame:
    """Mailbox name of each distinct (node, staff, name) with a name."""
    s = (as_store(spark, root).table("staff").where(F.col("full_name").isNotNull())
         .select("source_node", "staff_id", "full_name").dropDuplicates())
    return s.select("source_node", "staff_id", "full_name",
                    email_local("full_name", "staff_id").alias("email_local"))


def date_arithmetic(spark: SparkSession, root, planned_days: int = 365) -> DataFrame:
    """Project duration in days and the planned end (start plus ``planned_days``)."""
    p = as_store(spark, root).table("projects").select(
        "source_node", "project_id", "start_date", "end_date").dropDuplicates()
    return p.select("source_node", "project_id", "start_date", "end_date",
                    F.datediff("end_date", "start_date").cast("int").alias("duration_days"),
                    F.date_add("start_date", planned_days).alias("planned_end"))


AGE_GROUP_SQL = """
SELECT source_node, beneficiary_id, date_of_birth,
       CAST(2025 - YEAR(date_of_birth) AS INTEGER) AS age,
       CASE WHEN date_of_birth IS NULL THEN 'Unknown'
            WHEN 2025 - YEAR(date_of_birth) < 18 THEN 'Child (0-17)'
            WHEN 2025 - YEAR(date_of_birth) < 36 THEN 'Youth (18-35)'
            WHEN 2025 - YEAR(date_of_birth) < 60 THEN 'Adult (36-59)'
            ELSE 'Elderly (60+)' END AS age_group
FROM (SELECT DISTINCT source_node, beneficiary_id, date_of_birth FROM beneficiaries)"""
DATE_KEY_SQL = """
SELECT service_date, CAST(YEAR(service_date) * 10000 + MONTH(service_date) * 100
       + DAY(service_date) AS INTEGER) AS date_key
FROM (SELECT DISTINCT service_date FROM services)"""
DATE_PARTS_SQL = """
SELECT service_date, CAST(YEAR(service_date) AS INTEGER) AS year,
       CAST(QUARTER(service_date) AS INTEGER) AS quarter, CAST(MONTH(service_date) AS INTEGER) AS month
FROM (SELECT DISTINCT service_date FROM services WHERE service_date IS NOT NULL)"""
DATE_NAMES_SQL = """
SELECT service_date, MONTHNAME(service_date) AS month_name, DAYNAME(service_date) AS day_of_week
FROM (SELECT DISTINCT service_date FROM services WHERE service_date IS NOT NULL)"""
WEEK_MONDAY_FIRST_SQL = """
SELECT service_date, CAST(strftime(service_date, '%W') AS INTEGER) AS week
FROM (SELECT DISTINCT service_date FROM services WHERE service_date IS NOT NULL)"""
PERIOD_LABEL_SQL = """
SELECT DISTINCT CAST(YEAR(service_date) AS INTEGER) AS year, CAST(MONTH(service_date) AS INTEGER) AS month,
       LEFT(MONTHNAME(service_date), 3) || ' ' || CAST(YEAR(service_date) AS VARCHAR) AS period
FROM services WHERE service_date IS NOT NULL"""
CURRENCY_CONVERT_SQL = """
SELECT source_node, fund_id, amount_ksh,
       CAST(SIGN(c) * ((ABS(c) * 2 + 130) // 260) / 100 AS DECIMAL(18,2)) AS amount_usd
FROM (SELECT DISTINCT source_node, fund_id, amount_ksh,
             CAST(amount_ksh * 100 AS BIGINT) AS c FROM funds)"""
DERIVE_STRINGS_SQL = """
SELECT source_node, staff_id, full_name,
       REPLACE(LOWER(full_name), ' ', '.') || CAST(staff_id AS VARCHAR) AS email_local
FROM (SELECT DISTINCT source_node, staff_id, full_name FROM staff WHERE full_name IS NOT NULL)"""
DATE_ARITHMETIC_SQL = """
SELECT source_node, project_id, start_date, end_date,
       CAST(end_date - start_date AS INTEGER) AS duration_days,
       CAST(start_date + 365 AS DATE) AS planned_end
FROM (SELECT DISTINCT source_node, project_id, start_date, end_date FROM projects)"""
