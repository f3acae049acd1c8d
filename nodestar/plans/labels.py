"""One spelling per category label across nodes.

Nodes type labels by hand, so one donor or theme comes in several spellings.
Values that differ only in case or in spaces around them are one label, and the
spelling that most rows hold replaces the others.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nodestar.session import work_dir
from nodestar.sources import as_store
from nodestar.sources.snapshots import new_run_id

LABEL_COLUMNS = {"beneficiaries": ["gender"], "projects": ["thematic_area", "status"],
                 "services": ["service_type"], "funds": ["donor_name", "fund_type"]}


def spellings(df: DataFrame, table: str) -> DataFrame:
    """Every stored value of the table's label columns with its preferred spelling and row count."""
    values = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
                       for c in LABEL_COLUMNS[table]])
    counts = (df.select(F.inline(values)).where("value is not null").groupBy("column_name", "value")
                .agg(F.count(F.lit(1)).cast("bigint").alias("rows")))
    label = Window.partitionBy("column_name", F.lower(F.trim("value"))).orderBy(F.col("rows").desc(), "value")
    return counts.select(F.lit(table).alias("table_name"), "column_name", "value",
                         F.first("value").over(label).alias("preferred"), "rows")


def harmonise(df: DataFrame, table: str, found: DataFrame) -> DataFrame:
    """``df`` with each label in its preferred spelling; all other columns and nulls unchanged."""
    out = df
    for c in LABEL_COLUMNS[table]:
        changed = found.where((F.col("table_name") == table) & (F.col("column_name") == c)
                              & (F.col("value") != F.col("preferred"))).select(
            F.col("value").alias(c), F.col("preferred").alias("_preferred"))
        out = out.join(changed, c, "left").withColumn(c, F.coalesce("_preferred", c)).drop("_preferred")
    return out.select(*df.columns)


def harmonise_labels(spark: SparkSession, root, out: str | None = None) -> DataFrame:
    """Write the four labelled tables harmonised to a new folder ``out``; returns all spellings."""
    store = as_store(spark, root)
    out = (out or work_dir(spark, "harmonised", new_run_id())).rstrip("/")
    listed = reduce(DataFrame.unionByName, [spellings(store.table(t), t) for t in LABEL_COLUMNS])
    listed.write.parquet(f"{out}/spellings.parquet")
    found = spark.read.schema(listed.schema).parquet(f"{out}/spellings.parquet")
    for table in LABEL_COLUMNS:
        harmonise(store.table(table), table, found).write.parquet(f"{out}/{table}.parquet")
    return found


_VALUES_SQL = " UNION ALL ".join(f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS value FROM {t}"
                                 for t, columns in LABEL_COLUMNS.items() for c in columns)

HARMONISE_LABELS_SQL = f"""
SELECT table_name, column_name, value,
       FIRST_VALUE(value) OVER (PARTITION BY table_name, column_name, LOWER(TRIM(value))
                                ORDER BY rows DESC, value) AS preferred, rows
FROM (SELECT table_name, column_name, value, COUNT(*) AS rows FROM ({_VALUES_SQL})
      WHERE value IS NOT NULL GROUP BY ALL)"""
