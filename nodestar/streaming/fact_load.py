"""Incremental load of arriving service (or fund) records into their fact table.

A full refresh rebuilds every table; this job instead appends, micro-batch by
micro-batch, the newly arrived services to the fact table of a published
warehouse snapshot:

1. the batch is de-duplicated per ``(source_node, service_id)``; keys with
   differing rows inside the batch are rejected as ``conflicting_key``;
2. keys already loaded or rejected earlier (the snapshot or earlier batches)
   are skipped: a re-sent record never loads twice;
3. the remaining rows are resolved against the snapshot's dimensions exactly
   like the full load (same reasons, same calendar);
4. kept rows are numbered by ``(node_ord, service_id)`` within the batch; readers count on
   from the keys before, so keys stay dense 1..N.

Each batch writes its facts and rejects as a new version and then appends a
row naming it (with the batch id) to the warehouse's increment log. From then on
every report over the snapshot counts its rows. A batch id already in the log is skipped,
so a replayed batch after a failure adds nothing; a batch that failed before publishing
is never read.

A full load may run at any time. It takes over every record that arrived since the
load before and that it didn't read from the node tables, resolved against its own
dimensions. A batch always goes to the newest published load, after the records that
load hasn't taken over. A record that arrives while a load is being published is
taken over right after its batch, or else by the next batch or load.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from nodestar import schemas
from nodestar.plans import warehouse as wh
from nodestar.sources import as_store
from nodestar.sources.snapshots import SnapshotStore
from nodestar.streaming.jobs import node_table_stream

# Per source table: fact table, surrogate key column.
FACTS = {"services": ("fact_services", "service_key"), "funds": ("fact_funds", "fund_key")}


class IncrementalFacts:
    """Facts of one source (services or funds): a load plus increments.

    Follows the newest published run, unless ``run_id`` names one.
    """

    def __init__(self, spark: SparkSession, warehouse: str, run_id: str | None = None,
                 source: str = "services"):
        if source not in FACTS:
            raise ValueError(f"no incremental fact load for {source!r}")
        self.spark, self.source = spark, source
        self.fact, self.key_col = FACTS[source]
        self.local_id = schemas.NODE_KEYS[source]
        self.snaps = SnapshotStore(spark, warehouse)
        self.follows, self.run_id = run_id is None, run_id or self.snaps.latest_run()

    def facts(self) -> DataFrame:
        """Current fact table: the load's rows and every published increment."""
        return self.snaps.read(self.fact, self.run_id)

    def rejects(self) -> DataFrame:
        return self.snaps.read("rejects", self.run_id).where(F.col("table_name") == F.lit(self.source))

    def _log(self, run_id: str | None = None) -> DataFrame:
        return self.snaps.increment_log(run_id).where(F.col("source") == F.lit(self.source))

    def max_key(self) -> int:
        return int(self.facts().agg(F.max(self.key_col)).first()[0] or 0)

    def _known_keys(self, batch: DataFrame) -> DataFrame:
        """Keys loaded or rejected earlier, within the batch's range of nodes and ids.

        The range reaches the scan, which skips the files and row groups outside it.
        """
        low_node, high_node, low_id, high_id = batch.agg(
            F.min("source_node"), F.max("source_node"), F.min(self.local_id), F.max(self.local_id)).first()

        def within(rows: DataFrame, local_id: str) -> DataFrame:
            return rows.where(F.col("source_node").between(low_node, high_node)
                              & F.col(local_id).between(low_id, high_id)).select(
                "source_node", F.col(local_id).alias(self.local_id))

        return within(self.facts(), self.local_id).unionByName(within(self.rejects(), "local_id"))

    def _resolve(self, marked: DataFrame, registry: DataFrame, params: wh.LoadParams) -> DataFrame:
        dims = {t: self.snaps.read(t, self.run_id)
                for t in ("dim_beneficiary", "dim_project", "dim_chapter")}
        chapters = wh.chapter_lookup(dims["dim_chapter"], registry)
        if self.source == "services":
            return wh.resolve_services(marked, dims["dim_beneficiary"], dims["dim_project"],
                                       chapters, params)
        return wh.resolve_funds(marked, dims["dim_project"], chapters, params)

    def load_batch(self, batch: DataFrame, batch_id: int, registry: DataFrame,
                   params: wh.LoadParams = wh.LoadParams(), stream: str = "") -> None:
        """Append one micro-batch of arrived rows (skipped when already published).

        ``stream`` names the stream: batch numbers start anew with each checkpoint.
        """
        self._catch_up(registry, params)
        known_runs = self.snaps.published().select("run_id")
        done = self._log().where((F.col("stream") == F.lit(stream)) & (F.col("batch_id") == F.lit(batch_id)))
        if not done.join(known_runs, "run_id", "left_semi").isEmpty():
            return
        keys = ["source_node", self.local_id]
        batch = batch.persist()
        try:
            arrived = batch.join(registry, "source_node", "inner").join(self._known_keys(batch), keys, "left_anti")
            self._append(wh.marked_source(arrived, self.source), registry, params, stream, batch_id)
        finally:
            batch.unpersist()
        if self.follows and self.snaps.latest_run() != self.run_id:   # published during this batch
            self._catch_up(registry, params)

    def _catch_up(self, registry: DataFrame, params: wh.LoadParams) -> None:
        if self.follows:
            self.run_id = self.snaps.latest_run()
        self.take_over(registry, params)

    def take_over(self, registry: DataFrame, params: wh.LoadParams = wh.LoadParams()) -> None:
        """Add the records that arrived for earlier loads and are neither loaded nor rejected here."""
        if not self.snaps.has_increments():
            return
        runs = self.snaps.published().select("run_id").union(
            self.spark.createDataFrame([(self.run_id,)], "run_id string")).distinct()
        log = self._log().join(runs, "run_id", "left_semi")
        taken = log.select(F.explode("takes_over").alias("version"))
        left = [r.version for r in log.where((F.col("run_id") != F.lit(self.run_id)) & (F.col("arrived") > 0)).join(
            taken, "version", "left_anti").select("version").collect()]
        if not left:
            return
        stored = self.spark.read.parquet(self.snaps.increment_path("arrived", self.source)).where(
            F.col("version").isin(left))
        marked = stored.withColumn("_conflict", F.col("reason").eqNullSafe(F.lit(wh.CONFLICTING_KEY))).drop(
            "version", "reason", "date_key", *[c for c in stored.columns if c.endswith("_key")])
        marked = marked.join(self._known_keys(marked), ["source_node", self.local_id], "left_anti")
        self._append(marked, registry, params, "", -1, left)

    def _append(self, marked: DataFrame, registry: DataFrame, params: wh.LoadParams, stream: str,
                batch_id: int, takes_over: list[str] | None = None) -> None:
        """Resolve new records, write them as one version and publish it."""
        resolved = self._resolve(marked, registry, params)
        version = f"{batch_id:012d}-{uuid.uuid4().hex[:8]}"
        stage = self.snaps.increment_path("arrived", self.source, f"version={version}")
        resolved.write.mode("errorifexists").parquet(stage)
        resolved = self.spark.read.schema(resolved.schema).parquet(stage)
        self.snaps.write_increment(wh.build_fact(resolved, self.source, params), self.run_id, self.fact, version)
        self.snaps.write_increment(wh.rejects_of(resolved, self.source), self.run_id, "rejects", version)
        arrived, facts = resolved.agg(F.count(F.lit(1)), F.count_if(F.col("reason").isNull())).first()
        before = self._log(self.run_id).select("loaded").first()
        loaded = before.loaded if before else self.snaps.read(self.fact, self.run_id, with_increments=False).count()
        self.snaps.publish_increment(self.run_id, self.source, stream, batch_id, version, arrived, facts, loaded,
                                     takes_over or [])


def take_over_arrivals(spark: SparkSession, warehouse: str, run_id: str, registry: DataFrame,
                       params: wh.LoadParams = wh.LoadParams()) -> None:
    """Give a load, before it is published, the streamed records that it didn't read itself."""
    for source in FACTS:
        IncrementalFacts(spark, warehouse, run_id, source).take_over(registry, params)


def start_incremental_load(spark: SparkSession, root, source_folder: str, warehouse: str,
                           checkpoint: str, file_glob: str | None = None,
                           max_files_per_trigger: int | None = None,
                           available_now: bool = True, source: str = "services"
                           ) -> StreamingQuery:
    """Start streaming ``source`` rows from ``source_folder`` into the warehouse's fact table."""
    store = as_store(spark, root)
    target = IncrementalFacts(spark, warehouse, source=source)
    registry = store.registry()
    stream = node_table_stream(spark, source_folder, source, file_glob, max_files_per_trigger)
    writer = (stream.writeStream
              .foreachBatch(lambda df, epoch: target.load_batch(df, epoch, registry, stream=checkpoint))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
