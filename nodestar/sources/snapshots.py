"""Warehouse snapshots: complete runs published atomically, read by reports.

Parquet has no multi-table transaction, so every load writes into its own run
folder and becomes visible only when a row naming it is appended to the
``published`` table, after all of its tables are complete. Readers take the
newest published run; a stopped or failed run is never read.

Layout under the warehouse folder::

    runs/<run_id>/<table>/     star tables, rejects and staging of one run
    audit/run_id=<run_id>/     audit rows of one run
    published/                 one row per completed run (run_id, published_at)
    increments/<run_id>/       rows added to a run's facts and rejects since, by version
    increments/arrived/        the records behind them, which later loads take over
    increments/log/            names the complete versions

The audit log is the audit rows of published runs only, so an aborted run
adds none, and earlier rows are never rewritten.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nodestar import schemas
from nodestar.session import is_missing_path

PUBLISHED = T.StructType([T.StructField("run_id", T.StringType()),
                          T.StructField("published_at", T.TimestampType())])

# One row per batch of rows added to a run: the stream and number of the batch, the version its
# rows carry, how many arrived and how many of them became facts, the facts of the run's own load,
# and the versions of earlier runs whose records it took over.
INCREMENT_LOG = T.StructType([T.StructField("run_id", T.StringType()),
                              T.StructField("source", T.StringType()),
                              T.StructField("stream", T.StringType()),
                              T.StructField("batch_id", T.LongType()),
                              T.StructField("version", T.StringType()),
                              T.StructField("arrived", T.LongType()),
                              T.StructField("facts", T.LongType()),
                              T.StructField("loaded", T.LongType()),
                              T.StructField("takes_over", T.ArrayType(T.StringType())),
                              T.StructField("published_at", T.TimestampType())])
GROWING = ("fact_services", "fact_funds", "rejects")

# The lowest level takes less time than the usual one, and these tables don't get larger by it.
COMPRESSED = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}


def new_run_id(now: dt.datetime | None = None) -> str:
    """Run ids sort by start time; a random suffix keeps concurrent runs apart."""
    now = now or dt.datetime.now(dt.timezone.utc)
    return f"{now:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


class NoSnapshot(LookupError):
    """The warehouse has no published run yet."""


@dataclass
class SnapshotStore:
    """Runs, audit rows and the publish log of one warehouse folder."""

    spark: SparkSession
    root: str

    def run_path(self, run_id: str, table: str) -> str:
        return f"{self.root.rstrip('/')}/runs/{run_id}/{table}"

    def audit_path(self, run_id: str | None = None) -> str:
        base = f"{self.root.rstrip('/')}/audit"
        return base if run_id is None else f"{base}/run_id={run_id}"

    @property
    def published_path(self) -> str:
        return f"{self.root.rstrip('/')}/published"

    # -- writing ---------------------------------------------------------
    def write_table(self, df: DataFrame, run_id: str, table: str) -> None:
        """Write one table of a run; a run folder is written once, never updated."""
        df.write.mode("errorifexists").options(**COMPRESSED).parquet(self.run_path(run_id, table))

    def write_audit(self, df: DataFrame, run_id: str) -> None:
        """Audit rows of a run; ``run_id`` lives in the partition folder name."""
        df.drop("run_id").write.mode("errorifexists").parquet(self.audit_path(run_id))

    def publish(self, run_id: str, when: dt.datetime | None = None) -> None:
        """Make a complete run the one readers see."""
        when = when or dt.datetime.now(dt.timezone.utc)
        row = self.spark.createDataFrame([(run_id, when)], PUBLISHED)
        row.coalesce(1).write.mode("append").parquet(self.published_path)

    def increment_path(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), "increments", *parts])

    def write_increment(self, df: DataFrame, run_id: str, table: str, version: str) -> None:
        """Rows to add to a table of a published run; read once their version is logged."""
        df.write.mode("errorifexists").parquet(self.increment_path(run_id, f"{table}/version={version}"))

    def publish_increment(self, run_id: str, source: str, stream: str, batch_id: int, version: str,
                          arrived: int, facts: int, loaded: int, takes_over: list[str]) -> None:
        now = dt.datetime.now(dt.timezone.utc)
        row = self.spark.createDataFrame([(run_id, source, stream, batch_id, version, arrived, facts, loaded,
                                           takes_over, now)], INCREMENT_LOG)
        row.coalesce(1).write.mode("append").parquet(self.increment_path("log"))

    # -- reading ---------------------------------------------------------
    def _read_if_present(self, path: str, schema: T.StructType) -> DataFrame | None:
        try:
            return self.spark.read.schema(schema).parquet(path)
        except AnalysisException as err:
            if not is_missing_path(err):
                raise
            return None

    def has_increments(self) -> bool:
        """Whether any row was ever added to a load."""
        return self._read_if_present(self.increment_path("log"), INCREMENT_LOG) is not None

    def increment_log(self, run_id: str | None = None) -> DataFrame:
        """Complete increments of one run, or of all runs."""
        log = self._read_if_present(self.increment_path("log"), INCREMENT_LOG)
        log = self.spark.createDataFrame([], INCREMENT_LOG) if log is None else log
        return log if run_id is None else log.where(F.col("run_id") == F.lit(run_id))

    def published(self) -> DataFrame:
        try:
            return self.spark.read.schema(PUBLISHED).parquet(self.published_path)
        except AnalysisException as err:
            if not is_missing_path(err):
                raise
            return self.spark.createDataFrame([], PUBLISHED)

    def latest_run(self) -> str:
        """Id of the newest published run (the publish log has one row per run)."""
        row = self.published().orderBy(F.col("published_at").desc(),
                                       F.col("run_id").desc()).limit(1).collect()
        if not row:
            raise NoSnapshot(self.root)
        return row[0].run_id

    def has_snapshot(self) -> bool:
        try:
            self.latest_run()
            return True
        except NoSnapshot:
            return False

    def read(self, table: str, run_id: str | None = None, with_increments: bool = True) -> DataFrame:
        """A table of the given run, or of the newest published run, as declared.

        Facts and rejects include the rows added to the run since its load. Their keys
        follow the load's and one another in the order in which they were added.
        """
        run_id = run_id or self.latest_run()
        schema = (schemas.WAREHOUSE_TABLES.get(table)
                  or {"rejects": schemas.REJECTS}.get(table))
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        rows = reader.parquet(self.run_path(run_id, table))
        if table not in GROWING or not with_increments:
            return rows
        versioned = T.StructType([*schema.fields, T.StructField("version", T.StringType())])
        added = self._read_if_present(self.increment_path(run_id, table), versioned)
        if added is None:
            return rows
        # The log has a row per batch since the load, so one task can number it.
        earlier = Window.partitionBy("source").orderBy("published_at", "version").rowsBetween(
            Window.unboundedPreceding, -1)
        complete = self.increment_log(run_id).select("version", (
            F.col("loaded") + F.coalesce(F.sum("facts").over(earlier), F.lit(0))).alias("_before"))
        added = added.join(complete, "version")
        key = schemas.STAR_KEYS.get(table)
        if key:
            added = added.withColumn(key, F.col(key) + F.col("_before"))
        return rows.unionByName(added.select(*schema.fieldNames()))

    def audit_log(self) -> DataFrame:
        """Audit rows of every published run."""
        cols = [f.name for f in schemas.AUDIT_LOG.fields]
        try:
            rows = self.spark.read.schema(schemas.AUDIT_LOG).parquet(self.audit_path())
        except AnalysisException as err:
            if not is_missing_path(err):
                raise
            return self.spark.createDataFrame([], schemas.AUDIT_LOG)
        done = self.published().select("run_id")
        return rows.join(done, "run_id", "left_semi").select(*cols)
