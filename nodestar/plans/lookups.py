"""Key lookups of a load and the dense-key operator as jobs.

Without a named warehouse each lookup is made of the node tables it needs. A published
load has staged every fact source with its resolved keys and reject reason, and the
lookups of a named warehouse read that instead of repeating the joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nodestar import schemas
from nodestar.operators.keys import dense_key as _dense_key
from nodestar.operators.keys import loadable_rows
from nodestar.plans import warehouse as wh
from nodestar.session import checkpoint_dir
from nodestar.sources import as_store


def _resolved(spark: SparkSession, root, warehouse: str, table: str) -> DataFrame:
    """Loadable rows of a fact source (conflicting keys left out) of the newest load, with their keys."""
    snaps, run_id = wh.snapshot(spark, root, warehouse)
    df = spark.read.parquet(snaps.run_path(run_id, f"_staging/{table}_resolved"))
    return df.where(F.col("reason").isNull() | (F.col("reason") != F.lit(wh.CONFLICTING_KEY)))


def lookup_beneficiary_key(spark: SparkSession, root, warehouse: str | None = None) -> DataFrame:
    """Each loadable service's beneficiary key within its node (null when unresolved)."""
    if warehouse:
        found = _resolved(spark, root, warehouse, "services")
    else:
        steps = wh.LoadSteps(spark, root)
        rows = steps.marked("services").where(~F.col("_conflict"))
        found = wh.with_reference(rows, steps.table("dim_beneficiary"), "beneficiary_id", "service_id",
                                  steps.common("services"))
    return found.select("source_node", "service_id", "beneficiary_id", "beneficiary_key")


def lookup_project_key(spark: SparkSession, root, warehouse: str | None = None) -> DataFrame:
    """Project keys of loadable services and fund rows within their node."""
    steps = wh.LoadSteps(spark, root)

    def found(table: str) -> DataFrame:
        if warehouse:
            rows = _resolved(spark, root, warehouse, table)
        else:
            rows = steps.marked(table).where(~F.col("_conflict"))
            rows = wh.with_reference(rows, steps.table("dim_project"), "project_id", schemas.NODE_KEYS[table],
                                     steps.common(table))
        return rows.select(F.lit(table).alias("table_name"), "source_node",
                           F.col(schemas.NODE_KEYS[table]).alias("local_id"), "project_id", "project_key")

    return found("services").unionByName(found("funds"))


def lookup_chapter_key(spark: SparkSession, root, warehouse: str | None = None) -> DataFrame:
    """The chapter key of every registered node (the largest; null without a chapter)."""
    return wh.chapter_lookup(wh.dim_chapter(spark, root, warehouse), as_store(spark, root).registry())


def filter_resolved_keys(spark: SparkSession, root, warehouse: str | None = None) -> DataFrame:
    """Whether each loadable service resolved every key (and so was loaded).

    Nothing reads the resolved services again, so they aren't written in between.
    """
    rows = _resolved(spark, root, warehouse, "services") if warehouse else wh.LoadSteps(spark, root).resolve(
        "services").where(F.col("reason").isNull() | (F.col("reason") != F.lit(wh.CONFLICTING_KEY)))
    return rows.select("source_node", "service_id", F.col("reason").isNull().alias("kept"))


def dense_surrogate_key(spark: SparkSession, root) -> DataFrame:
    """Loadable beneficiary keys numbered 1..N by registry order, then id."""
    store = as_store(spark, root)
    rows = loadable_rows(store.scan_strict("beneficiaries"),
                         ["source_node", "beneficiary_id"]).rows
    # Reliable checkpoint: the numbering reads its input twice.
    checkpoint_dir(spark)
    keys = rows.select("source_node", "beneficiary_id", "node_ord").checkpoint()
    return _dense_key(keys, "surrogate_key", ("node_ord", "beneficiary_id")).select(
        "source_node", "beneficiary_id", "surrogate_key")


LOOKUP_BENEFICIARY_KEY_SQL = f"""WITH {wh._FACTS_CTE}
SELECT DISTINCT source_node, service_id, beneficiary_id, beneficiary_key FROM svc_r
WHERE variants = 1"""
LOOKUP_PROJECT_KEY_SQL = f"""WITH {wh._FACTS_CTE}
SELECT 'services' AS table_name, source_node, service_id AS local_id, project_id, project_key
FROM svc_r WHERE variants = 1
UNION ALL
SELECT 'funds', source_node, fund_id, project_id, project_key FROM fnd_r WHERE variants = 1"""
LOOKUP_CHAPTER_KEY_SQL = f"WITH {wh._DIMS_CTE} SELECT source_node, chapter_key FROM chap_key"
FILTER_RESOLVED_KEYS_SQL = f"""WITH {wh._FACTS_CTE}
SELECT source_node, service_id, reason IS NULL AS kept FROM svc_r WHERE variants = 1"""
DENSE_SURROGATE_KEY_SQL = f"""WITH {wh._DIMS_CTE}
SELECT source_node, beneficiary_id, beneficiary_key AS surrogate_key FROM dim_beneficiary"""
