"""Warehouse load: node tables to an audited star schema.

The load reads every registered node once, keeps one copy of each key
(conflicting keys are rejected), numbers rows with dense surrogate keys in
registry order, resolves fact references within their own node, and writes
dimensions, facts, rejects and audit rows into a new run folder that is
published only when complete (see ``nodestar.sources.snapshots``).

Each transformation below is a plain DataFrame function, so the same
definitions serve the load job, the lookup reports and the tests.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nodestar import schemas
from nodestar.functions.dates import (DEFAULT_AS_OF, age_group, date_key, day_of_week_name,
                                      month_name, quarter_of, week_monday_first)
from nodestar.operators.common_keys import ROWS_PER_TASK, CommonKeys, common_keys
from nodestar.operators.dense_lookup import join_dense_keys
from nodestar.operators.keys import DEFAULT_BUCKET_WIDTH, dense_key, mark_repeats, mark_variants, row_hash, split_marked
from nodestar.session import work_dir
from nodestar.sources import NodeStore, as_store
from nodestar.sources.nodes import FILE_COLUMNS
from nodestar.sources.snapshots import COMPRESSED, NoSnapshot, SnapshotStore, new_run_id

CALENDAR_START = dt.date(2020, 1, 1)
CALENDAR_END = dt.date(2025, 12, 31)

# Reject reasons, in the order they are tested.
CONFLICTING_KEY = "conflicting_key"
UNMATCHED_BENEFICIARY = "unmatched_beneficiary"
UNMATCHED_PROJECT = "unmatched_project"
NO_CHAPTER = "no_chapter"
NULL_DATE = "null_date"
DATE_OUT_OF_RANGE = "date_out_of_range"

SOURCE_OF = {"dim_chapter": "chapters", "dim_beneficiary": "beneficiaries",
             "dim_project": "projects", "fact_services": "services", "fact_funds": "funds"}
SURROGATE_KEYS = ("chapter_key", "beneficiary_key", "project_key", "service_key", "fund_key")


@dataclass(frozen=True)
class LoadParams:
    """Parameters of a load; the defaults are the reporting conventions."""

    as_of: dt.date = DEFAULT_AS_OF
    calendar_start: dt.date = CALENDAR_START
    calendar_end: dt.date = CALENDAR_END
    bucket_width: int = DEFAULT_BUCKET_WIDTH
    rows_per_task: int = ROWS_PER_TASK    # rows of one reference from which its lookup is split


def _cols(table: str) -> list[str]:
    return schemas.WAREHOUSE_TABLES[table].fieldNames()


# --- calendar --------------------------------------------------------------

def build_dim_date(spark: SparkSession, start: dt.date = CALENDAR_START,
                   end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive."""
    days = (end - start).days + 1
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    return (spark.range(0, days, numPartitions=1).select(d.alias("full_date"))
                 .select(date_key("full_date").alias("date_key"), "full_date",
                         F.year("full_date").cast("int").alias("year"),
                         quarter_of("full_date").alias("quarter"),
                         F.month("full_date").cast("int").alias("month"),
                         month_name("full_date").alias("month_name"),
                         week_monday_first("full_date").alias("week"),
                         day_of_week_name("full_date").alias("day_of_week")))


# --- dimensions ------------------------------------------------------------

def marked_source(rows: DataFrame, table: str) -> DataFrame:
    """Registered node rows, de-duplicated, with ``node_ord`` and ``_conflict``."""
    key = schemas.NODE_KEYS[table]
    if table == "chapters":     # a row or two per node: nothing to save
        return mark_variants(rows, ["source_node", key])
    return mark_repeats(rows, "source_node", key)


def conflicts_of(marked: DataFrame, table: str) -> DataFrame:
    """Conflicting keys of a marked source as reject rows."""
    key = schemas.NODE_KEYS[table]
    return split_marked(marked, ["source_node", key]).conflicts.select(
        F.lit(table).alias("table_name"), "source_node", F.col(key).alias("local_id"),
        F.lit(CONFLICTING_KEY).alias("reason"))


def _keyed(marked: DataFrame, table: str, key_name: str, width: int) -> DataFrame:
    key = schemas.NODE_KEYS[table]
    rows = split_marked(marked, ["source_node", key]).rows
    return dense_key(rows, key_name, ("node_ord", key), width)


def build_dim_chapter(marked: DataFrame, params: LoadParams = LoadParams()) -> DataFrame:
    return _keyed(marked, "chapters", "chapter_key", params.bucket_width).select(
        *_cols("dim_chapter"))


def build_dim_beneficiary(marked: DataFrame, params: LoadParams = LoadParams()) -> DataFrame:
    keyed = _keyed(marked, "beneficiaries", "beneficiary_key", params.bucket_width)
    return keyed.withColumn("age_group", age_group("date_of_birth", params.as_of)).select(
        *_cols("dim_beneficiary"))


def build_dim_project(marked: DataFrame, params: LoadParams = LoadParams()) -> DataFrame:
    return _keyed(marked, "projects", "project_key", params.bucket_width).select(
        *_cols("dim_project"))


# --- lookups ---------------------------------------------------------------

def chapter_lookup(dim_chapter: DataFrame, registry: DataFrame) -> DataFrame:
    """One chapter key per registered node: the largest, null for a node without one."""
    best = dim_chapter.groupBy("source_node").agg(F.max("chapter_key").alias("chapter_key"))
    return registry.select("source_node").join(best, "source_node", "left")


def _date_checks(date_col: str, params: LoadParams):
    d = F.col(date_col)
    in_range = (d >= F.lit(params.calendar_start)) & (d <= F.lit(params.calendar_end))
    return in_range, F.when(in_range, date_key(d))


# --- facts -----------------------------------------------------------------

REFERENCES = {"services": ("beneficiary_id", "project_id"), "funds": ("project_id",)}


class CommonReferences:
    """The references of a fact source that too many of its rows share, looked for when first asked."""

    def __init__(self, rows: DataFrame, table: str, params: LoadParams = LoadParams()):
        self.rows, self.columns, self.params = rows, REFERENCES[table], params
        self._found: dict[str, CommonKeys] | None = None

    def of(self, column: str) -> CommonKeys:
        if self._found is None:
            self._found = dict(zip(self.columns, common_keys(
                self.rows, *(["source_node", c] for c in self.columns), rows_per_task=self.params.rows_per_task)))
        return self._found[column]


def with_reference(rows: DataFrame, dimension: DataFrame, column: str, row_id: str,
                   common: CommonReferences | None = None) -> DataFrame:
    """``rows`` with the surrogate key of the person or project that ``column`` names."""
    key = column.replace("_id", "_key")
    return join_dense_keys(rows, dimension.select("source_node", column, key), "source_node", column, key,
                           lambda: common.of(column) if common else None, row_id)


def resolve_services(services: DataFrame, dim_beneficiary: DataFrame, dim_project: DataFrame,
                     chapters: DataFrame, params: LoadParams = LoadParams(),
                     common: CommonReferences | None = None) -> DataFrame:
    """Marked services with their resolved keys and the first failing reason (or null).

    ``services`` holds de-duplicated rows with ``node_ord`` and ``_conflict``;
    columns the fact table does not keep (free-text notes, staff names) are
    dropped before the lookups, so they never cross a shuffle. Lookups go by
    ``(source_node, local id)``; dimension keys are unique, so a service gets at most one
    key. The services stay in their tasks unless ids lie far apart. Then services without a
    beneficiary and those of very common ones, found by ``common``, are spread over several
    tasks; adaptive skew-join handling splits what is left.
    """
    in_range, dkey = _date_checks("service_date", params)
    services = services.select("source_node", "node_ord", "service_id", "beneficiary_id",
                               "project_id", "service_type", "service_date", "location",
                               "_conflict")
    j = with_reference(services, dim_beneficiary, "beneficiary_id", "service_id", common)
    j = with_reference(j, dim_project, "project_id", "service_id", common).join(chapters, "source_node", "left")
    reason = (F.when(F.col("_conflict"), F.lit(CONFLICTING_KEY))
               .when(F.col("beneficiary_key").isNull(), F.lit(UNMATCHED_BENEFICIARY))
               .when(F.col("project_key").isNull(), F.lit(UNMATCHED_PROJECT))
               .when(F.col("chapter_key").isNull(), F.lit(NO_CHAPTER))
               .when(F.col("service_date").isNull(), F.lit(NULL_DATE))
               .when(~in_range, F.lit(DATE_OUT_OF_RANGE)))
    return j.withColumn("date_key", dkey).withColumn("reason", reason).drop("_conflict")


def resolve_funds(funds: DataFrame, dim_project: DataFrame, chapters: DataFrame,
                  params: LoadParams = LoadParams(), common: CommonReferences | None = None) -> DataFrame:
    """Marked fund rows with resolved keys and the first failing reason (or null)."""
    in_range, dkey = _date_checks("received_on", params)
    funds = funds.select("source_node", "node_ord", "fund_id", "project_id", "donor_name",
                         "amount_ksh", "received_on", "fund_type", "_conflict")
    j = with_reference(funds, dim_project, "project_id", "fund_id", common).join(chapters, "source_node", "left")
    reason = (F.when(F.col("_conflict"), F.lit(CONFLICTING_KEY))
               .when(F.col("project_key").isNull(), F.lit(UNMATCHED_PROJECT))
               .when(F.col("chapter_key").isNull(), F.lit(NO_CHAPTER))
               .when(F.col("received_on").isNull(), F.lit(NULL_DATE))
               .when(~in_range, F.lit(DATE_OUT_OF_RANGE)))
    return j.withColumn("date_key", dkey).withColumn("reason", reason).drop("_conflict")


def build_fact(resolved: DataFrame, table: str, params: LoadParams = LoadParams()) -> DataFrame:
    """Kept rows of a resolved source, numbered by ``(node_ord, local id)``."""
    fact = "fact_services" if table == "services" else "fact_funds"
    key_name = "service_key" if table == "services" else "fund_key"
    kept = resolved.where(F.col("reason").isNull())
    return dense_key(kept, key_name, ("node_ord", schemas.NODE_KEYS[table]),
                     params.bucket_width).select(*_cols(fact))


def rejects_of(resolved: DataFrame, table: str) -> DataFrame:
    """One reject row per left-out key."""
    return resolved.where(F.col("reason").isNotNull()).select(
        F.lit(table).alias("table_name"), "source_node",
        F.col(schemas.NODE_KEYS[table]).alias("local_id"), "reason")


# --- the steps of a load, one by one -----------------------------------------

class LoadSteps:
    """The tables of a load, each made from only those it depends on.

    A dimension needs its own node table, a fact table its node table and the
    dimensions it refers to. Nothing is published. What a later step reads more than once
    (de-duplicated people and projects, resolved facts) is written to the shared work folder first.
    """

    def __init__(self, spark: SparkSession, root, params: LoadParams = LoadParams()):
        self.spark, self.store, self.params = spark, as_store(spark, root), params
        self._made: dict[tuple[str, str], DataFrame] = {}

    def _once(self, step: str, table: str, make: Callable[[], DataFrame], write: bool = False) -> DataFrame:
        if (step, table) not in self._made:
            df = make()
            if write:
                path = work_dir(self.spark, "steps", f"{step}-{table}-{new_run_id()}")
                df.write.options(**COMPRESSED).parquet(path)
                df = self.spark.read.schema(df.schema).parquet(path)
            self._made[step, table] = df
        return self._made[step, table]

    def marked(self, table: str) -> DataFrame:
        """De-duplicated rows of a node table; those of facts are read by one step only."""
        return self._once("marked", table, lambda: marked_source(self.store.scan_strict(table), table),
                          write=table not in REFERENCES)

    def common(self, table: str) -> CommonReferences:
        """The very common references of services or funds."""
        return CommonReferences(self.store.scan_strict(table), table, self.params)

    def chapters(self) -> DataFrame:
        """The chapter key of every registered node."""
        return chapter_lookup(self.table("dim_chapter"), self.store.registry())

    def resolve(self, table: str) -> DataFrame:
        """Services or funds with their keys and the reason for which they aren't loaded, to be read once."""
        rows, common = self.marked(table), self.common(table)
        if table == "services":
            return resolve_services(rows, self.table("dim_beneficiary"), self.table("dim_project"),
                                    self.chapters(), self.params, common)
        return resolve_funds(rows, self.table("dim_project"), self.chapters(), self.params, common)

    def resolved(self, table: str) -> DataFrame:
        """``resolve``, written first, as numbering reads it twice."""
        return self._once("resolved", table, lambda: self.resolve(table), write=True)

    def table(self, name: str) -> DataFrame:
        """A dimension or fact table."""
        builders = {"dim_chapter": build_dim_chapter, "dim_beneficiary": build_dim_beneficiary,
                    "dim_project": build_dim_project}

        def make() -> DataFrame:
            if name == "dim_date":
                return build_dim_date(self.spark, self.params.calendar_start, self.params.calendar_end)
            source = SOURCE_OF[name]
            if name in builders:
                return builders[name](self.marked(source), self.params)
            return build_fact(self.resolved(source), source, self.params)
        return self._once("table", name, make)


# --- the load job ------------------------------------------------------------

def default_warehouse(spark: SparkSession, root) -> str:
    """Warehouse folder for a node root, inside the shared work folder."""
    ident = root.root if isinstance(root, NodeStore) else str(root)
    if "://" not in ident:
        ident = os.path.abspath(ident)
    return work_dir(spark, "warehouse", hashlib.sha1(ident.encode()).hexdigest()[:16])


def audit_rows(spark: SparkSession, snaps: SnapshotStore, run_id: str, registry: DataFrame,
               run_ts: dt.datetime) -> DataFrame:
    """One row per registered node and audited table, counting the written rows."""
    counts = None
    for table in schemas.AUDITED_TABLES:
        c = (snaps.read(table, run_id).groupBy("source_node")
                  .agg(F.count(F.lit(1)).alias("rows_loaded"))
                  .withColumn("table_name", F.lit(table)))
        counts = c if counts is None else counts.unionByName(c)
    grid = registry.select("source_node", F.explode(F.array(
        *[F.lit(t) for t in schemas.AUDITED_TABLES])).alias("table_name"))
    return (grid.join(counts, ["source_node", "table_name"], "left")
                .select(F.lit(run_id).alias("run_id"),
                        F.lit(run_ts).cast("timestamp").alias("run_timestamp"),
                        F.col("source_node").alias("chapter"), "table_name",
                        F.coalesce("rows_loaded", F.lit(0)).cast("bigint").alias("rows_loaded"),
                        F.lit("SUCCESS").alias("status")))


def files_of(tables: dict[str, DataFrame]) -> DataFrame:
    """The nodes and files behind the rows of ``tables``, which have ``FILE_COLUMNS``."""
    return reduce(DataFrame.unionByName, [df.select(F.lit(t).alias("table_name"), "source_node", *FILE_COLUMNS).distinct()
                                          for t, df in tables.items()])


def unchanged_nodes(files: DataFrame, before: DataFrame) -> dict[str, list[str]]:
    """Per table the nodes whose files are exactly the same in two lists of ``files_of``."""
    in_both = files.unionByName(before).groupBy(*files.columns).agg(F.count(F.lit(1)).alias("lists"))
    same = in_both.groupBy("table_name", "source_node").agg(F.min("lists").alias("lists")).where("lists = 2")
    return {r.table_name: r.nodes for r in same.groupBy("table_name").agg(
        F.collect_list("source_node").alias("nodes")).collect()}


def marked_since(snaps: SnapshotStore, run_id: str, table: str, rows: DataFrame, same: list[str],
                 registry: DataFrame) -> DataFrame:
    """De-duplicated ``rows``, those of the nodes ``same`` taken from an earlier load.

    A key never spans nodes, so its copies are either all new or all de-duplicated there.
    """
    marked = marked_source(rows.where(~F.col("source_node").isin(same)), table)
    facts = table in ("services", "funds")
    earlier = snaps.spark.read.parquet(snaps.run_path(run_id, f"_staging/{table}_{'resolved' if facts else 'marked'}"))
    if facts:
        earlier = earlier.withColumn("_conflict", F.col("reason").eqNullSafe(F.lit(CONFLICTING_KEY)))
    earlier = earlier.where(F.col("source_node").isin(same)).drop("node_ord").join(registry, "source_node")
    columns = [c for c in marked.columns if c in earlier.columns]
    return marked.select(columns).unionByName(earlier.select(columns))


def run_load(spark: SparkSession, root, warehouse: str | None = None,
             params: LoadParams = LoadParams(), stop_after: str | None = None,
             parallel_jobs: int = 3, since: str | None = None) -> str:
    """Run a full load into a new run folder and publish it; returns the run id.

    Dimensions are written first and read back for the fact lookups, so no
    lookup table is rebuilt. Every source is de-duplicated once and staged in
    the run folder (dimension sources as marked rows, fact sources after key
    resolution): key numbering reads its input twice (bucket counts, then
    numbering) and the rejects read it again, so staging keeps the
    de-duplication shuffle to one per source table.

    Independent writes of a step run as concurrent Spark jobs (at most
    ``parallel_jobs``), so small tables do not leave the cluster idle while
    large ones run. ``stop_after`` names a table after whose step the run
    stops unpublished (used to exercise interrupted loads).

    ``since`` names an earlier load of the same warehouse. Nodes whose files haven't changed
    since aren't read again: their de-duplicated rows come from that load. The result is
    that of a full load, as keys are numbered and resolved anew. It pays where a node's rows
    lie in files of their own.
    """
    store = as_store(spark, root)
    snaps = SnapshotStore(spark, warehouse or default_warehouse(spark, store))
    run_ts = dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    run_id = new_run_id()
    registry = store.registry()
    # Opening a table lists its files: files that arrive during the load are left to the next one.
    opened = {t: store.scan_strict(t, with_files=True) for t in SOURCE_OF.values()}
    same: dict[str, list[str]] = {}

    def write_manifest() -> None:
        snaps.write_table(files_of(opened), run_id, "manifest")

    if since:
        write_manifest()
        same = unchanged_nodes(snaps.read("manifest", run_id), snaps.read("manifest", since))
        same.pop("chapters", None)     # a row or two per node: nothing to save
    pool = ThreadPoolExecutor(max_workers=max(1, parallel_jobs))

    def together(**steps):
        """Run named steps concurrently; results by name, first failure re-raised."""
        futures = {name: pool.submit(fn) for name, fn in steps.items()}
        results = {name: f.result() for name, f in futures.items()}
        if stop_after in steps:
            raise LoadStopped(run_id, stop_after)
        return results

    def source(table: str) -> DataFrame:
        rows = opened[table].drop(*FILE_COLUMNS)
        return marked_since(snaps, since, table, rows, same[table], registry) if table in same else marked_source(rows, table)

    def stage(make: Callable[[], DataFrame], name: str):
        def run() -> DataFrame:
            df = make()
            snaps.write_table(df, run_id, f"_staging/{name}")
            return spark.read.schema(df.schema).parquet(snaps.run_path(run_id, f"_staging/{name}"))
        return run

    def write(table: str, make: Callable[[], DataFrame]):
        def run() -> DataFrame:
            snaps.write_table(make().select(*_cols(table)), run_id, table)
            return snaps.read(table, run_id)
        return run

    try:
        # Any unreadable node raises in a read or write below, before anything is published.
        # Chapters hold a row or two per node, so recomputing them costs nothing.
        marked = together(
            beneficiaries=stage(lambda: source("beneficiaries"), "beneficiaries_marked"),
            projects=stage(lambda: source("projects"), "projects_marked"))
        common = {t: CommonReferences(opened[t], t, params) for t in REFERENCES}
        marked["chapters"] = source("chapters")
        dims = together(
            dim_date=write("dim_date", lambda: build_dim_date(spark, params.calendar_start, params.calendar_end)),
            dim_chapter=write("dim_chapter", lambda: build_dim_chapter(marked["chapters"], params)),
            dim_beneficiary=write("dim_beneficiary", lambda: build_dim_beneficiary(marked["beneficiaries"], params)),
            dim_project=write("dim_project", lambda: build_dim_project(marked["projects"], params)))
        chapters = chapter_lookup(dims["dim_chapter"], registry)
        resolved = together(
            services=stage(lambda: resolve_services(source("services"), dims["dim_beneficiary"], dims["dim_project"],
                                                    chapters, params, common["services"]), "services_resolved"),
            funds=stage(lambda: resolve_funds(source("funds"), dims["dim_project"], chapters, params,
                                              common["funds"]), "funds_resolved"))
        rejects = (conflicts_of(marked["chapters"], "chapters")
                   .unionByName(conflicts_of(marked["beneficiaries"], "beneficiaries"))
                   .unionByName(conflicts_of(marked["projects"], "projects"))
                   .unionByName(rejects_of(resolved["services"], "services"))
                   .unionByName(rejects_of(resolved["funds"], "funds")))
        together(
            fact_services=write("fact_services", lambda: build_fact(resolved["services"], "services", params)),
            fact_funds=write("fact_funds", lambda: build_fact(resolved["funds"], "funds", params)),
            rejects=lambda: snaps.write_table(rejects, run_id, "rejects"),
            **({} if since else {"manifest": write_manifest}))
    finally:
        pool.shutdown(wait=True)
    from nodestar.streaming.fact_load import take_over_arrivals   # which imports this module
    take_over_arrivals(spark, snaps.root, run_id, registry, params)
    snaps.write_audit(audit_rows(spark, snaps, run_id, registry, run_ts), run_id)
    snaps.publish(run_id)
    return run_id


class LoadStopped(RuntimeError):
    """A load stopped on request before publishing."""

    def __init__(self, run_id: str, table: str):
        super().__init__(f"load {run_id} stopped after {table}")
        self.run_id, self.table = run_id, table


def snapshot(spark: SparkSession, root, warehouse: str | None = None) -> tuple[SnapshotStore, str]:
    """The warehouse of ``root`` and its newest published run, loading one if none exists."""
    snaps = SnapshotStore(spark, warehouse or default_warehouse(spark, as_store(spark, root)))
    try:
        return snaps, snaps.latest_run()
    except NoSnapshot:
        return snaps, run_load(spark, root, snaps.root)


def published_table(spark: SparkSession, root, table: str, warehouse: str | None = None) -> DataFrame:
    snaps, run_id = snapshot(spark, root, warehouse)
    return snaps.read(table, run_id)


# --- jobs ------------------------------------------------------------------------

def warehouse_refresh(spark: SparkSession, root, warehouse: str | None = None,
                      params: LoadParams = LoadParams()) -> DataFrame:
    """Full load and publish; returns this run's audit rows."""
    snaps = SnapshotStore(spark, warehouse or default_warehouse(spark, as_store(spark, root)))
    run_id = run_load(spark, root, snaps.root, params)
    return (snaps.audit_log().where(F.col("run_id") == F.lit(run_id))
                 .select("chapter", "table_name", "rows_loaded", "status"))


def compare_loads(snaps: SnapshotStore, before: str | None, after: str, registry: DataFrame) -> DataFrame:
    """What each node's star tables gained, lost and changed from one load to another.

    Rows are matched by node and local id; surrogate keys don't count as changes, as every
    load gives them anew. Rows become a hash of their columns, and each key's hashes of both
    loads meet in one shuffle, without a join. Without an earlier load all rows are added.
    """
    parts = []
    for table in schemas.AUDITED_TABLES:
        keys = ["source_node", schemas.NODE_KEYS[SOURCE_OF[table]]]
        content = [c for c in _cols(table) if c not in (*keys, *SURROGATE_KEYS)]
        sides = [snaps.read(table, run).select(*keys, row_hash(content).alias("hash"), F.lit(side).alias("side"))
                 for side, run in enumerate([before, after]) if run is not None]
        per_key = reduce(DataFrame.unionByName, sides).groupBy(*keys).agg(
            F.min("side").alias("first"), F.max("side").alias("last"), (F.min("hash") != F.max("hash")).alias("differs"))
        in_both = F.col("first") != F.col("last")
        parts.append(per_key.groupBy("source_node").agg(
            F.count_if(F.col("first") == 1).alias("added"), F.count_if(F.col("last") == 0).alias("removed"),
            F.count_if(in_both & F.col("differs")).alias("changed"),
            F.count_if(in_both & ~F.col("differs")).alias("unchanged")).withColumn("table_name", F.lit(table)))
    grid = registry.select("source_node", F.explode(F.array(*map(F.lit, schemas.AUDITED_TABLES))).alias("table_name"))
    counts = grid.join(reduce(DataFrame.unionByName, parts), ["source_node", "table_name"], "left")
    return counts.select(F.col("source_node").alias("chapter"), "table_name",
                         *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                           for c in ("added", "removed", "changed", "unchanged")])


def warehouse_update(spark: SparkSession, root, warehouse: str | None = None,
                     params: LoadParams = LoadParams()) -> DataFrame:
    """Load the node tables as they are now and report the changes since the last load.

    Only nodes with new or changed files are read. The earlier load stays readable until
    the new one is complete.
    """
    store = as_store(spark, root)
    snaps = SnapshotStore(spark, warehouse or default_warehouse(spark, store))
    before = snaps.latest_run() if snaps.has_snapshot() else None
    return compare_loads(snaps, before, run_load(spark, store, snaps.root, params, since=before), store.registry())


def fresh_warehouse(spark: SparkSession, root, purpose: str) -> str:
    """A new, empty warehouse folder next to the default one."""
    return f"{default_warehouse(spark, as_store(spark, root))}-{purpose}-{new_run_id()}"


def audit_append(spark: SparkSession, root) -> DataFrame:
    """One load into an empty audit log; returns the log read back."""
    wh = fresh_warehouse(spark, root, "audit")
    run_load(spark, root, wh)
    return SnapshotStore(spark, wh).audit_log()


def warehouse_row_counts(spark: SparkSession, root, warehouse: str | None = None) -> DataFrame:
    """Rows of each star table in the published snapshot (the audit log excluded)."""
    snaps, run_id = snapshot(spark, root, warehouse)
    return _row_counts(spark, snaps, run_id)


def _row_counts(spark: SparkSession, snaps: SnapshotStore, run_id: str) -> DataFrame:
    parts = [snaps.read(t, run_id).agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
                  .select(F.lit(t).alias("table_name"), "row_count")
             for t in schemas.STAR_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def warehouse_refresh_rerun(spark: SparkSession, root, stop_first_after: str | None = "dim_project"
                            ) -> DataFrame:
    """A stopped load, then two complete loads, into one fresh warehouse.

    Returns the row count of every star table in the published snapshot and
    of the audit log, which holds the rows of the two completed runs only.
    """
    wh = fresh_warehouse(spark, root, "rerun")
    if stop_first_after:
        try:
            run_load(spark, root, wh, stop_after=stop_first_after)
        except LoadStopped:
            pass
    run_load(spark, root, wh)
    run_load(spark, root, wh)
    snaps = SnapshotStore(spark, wh)
    audit = snaps.audit_log().agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
        F.lit("etl_audit_log").alias("table_name"), "row_count")
    return _row_counts(spark, snaps, snaps.latest_run()).unionByName(audit)


def _table_job(table: str):
    def job(spark: SparkSession, root, warehouse: str | None = None) -> DataFrame:
        if warehouse:
            return published_table(spark, root, table, warehouse)
        return LoadSteps(spark, root).table(table)
    job.__name__ = table
    job.__doc__ = f"``{table}`` made of the node tables it needs, or read from a named warehouse."
    return job


dim_date = _table_job("dim_date")
dim_chapter = _table_job("dim_chapter")
dim_beneficiary = _table_job("dim_beneficiary")
dim_project = _table_job("dim_project")
fact_services = _table_job("fact_services")
fact_funds = _table_job("fact_funds")


def warehouse_scan(spark: SparkSession, root, warehouse: str | None = None) -> DataFrame:
    """``dim_project`` of the newest published snapshot (loaded first if none exists)."""
    return published_table(spark, root, "dim_project", warehouse)


def load_rejects(spark: SparkSession, root, warehouse: str | None = None) -> DataFrame:
    """Every node key a load left out, with the first reason that applies."""
    return published_table(spark, root, "rejects", warehouse)


def load_rejects_by_reason(spark: SparkSession, root, warehouse: str | None = None) -> DataFrame:
    """Rejected keys of the newest load per node, source table and reason."""
    return (load_rejects(spark, root, warehouse)
            .groupBy("source_node", "table_name", "reason")
            .agg(F.count(F.lit(1)).cast("bigint").alias("rejected")))


def load_reconciliation(spark: SparkSession, root, warehouse: str | None = None) -> DataFrame:
    """Per node and source table: stored rows, distinct keys, loaded and rejected keys.

    Stored rows and keys are counted in the files that the load read, so a key that it
    lost shows as a difference between ``distinct_keys`` and ``loaded`` plus ``rejected``, and
    one that arrived later doesn't count, neither in the node tables nor, if it was streamed,
    in the warehouse. A file that was replaced since the load counts as a later one.
    """
    store = as_store(spark, root)
    snaps, run_id = snapshot(spark, root, warehouse)
    rejects = snaps.read("rejects", run_id, with_increments=False)
    registry = store.registry().select("source_node")
    read_files = snaps.read("manifest", run_id)
    parts = []
    for wh_table, src in SOURCE_OF.items():
        key = schemas.NODE_KEYS[src]
        rows = store.table(src, with_files=True)
        # Few files arrive between a load and its check: their list is small, that of all files may not be.
        later = files_of({src: rows}).drop("source_node").distinct().join(
            read_files, ["table_name", *FILE_COLUMNS], "left_anti")
        stored = rows.join(later, [*FILE_COLUMNS], "left_anti").groupBy("source_node").agg(
            F.count(F.lit(1)).alias("stored_rows"), F.count_distinct(key).alias("distinct_keys"))
        loaded = snaps.read(wh_table, run_id, with_increments=False).groupBy("source_node").agg(
            F.count(F.lit(1)).alias("loaded"))
        rejected = (rejects.where(F.col("table_name") == F.lit(src)).groupBy("source_node")
                           .agg(F.count(F.lit(1)).alias("rejected")))
        part = (registry.join(stored, "source_node", "left")
                        .join(loaded, "source_node", "left")
                        .join(rejected, "source_node", "left")
                        .select("source_node", F.lit(src).alias("table_name"),
                                *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                  for c in ["stored_rows", "distinct_keys", "loaded", "rejected"]]))
        parts.append(part)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- expected results as DuckDB SQL over views named after the node tables -----

def _marked_cte(table: str, key: str, name: str) -> str:
    """DuckDB CTEs: distinct rows of a node table with node_ord and variant count."""
    return f"""
{name}_d AS (SELECT DISTINCT * FROM {table}),
{name} AS (
  SELECT d.*, reg.node_ord,
         COUNT(*) OVER (PARTITION BY d.source_node, d.{key}) AS variants
  FROM {name}_d d JOIN node_registry reg ON reg.source_node = d.source_node)"""


_AGE_SQL = """CASE WHEN date_of_birth IS NULL THEN 'Unknown'
       WHEN 2025 - YEAR(date_of_birth) < 18 THEN 'Child (0-17)'
       WHEN 2025 - YEAR(date_of_birth) < 36 THEN 'Youth (18-35)'
       WHEN 2025 - YEAR(date_of_birth) < 60 THEN 'Adult (36-59)'
       ELSE 'Elderly (60+)' END"""

_DIMS_CTE = f"""
{_marked_cte("chapters", "chapter_id", "chap")},
{_marked_cte("beneficiaries", "beneficiary_id", "ben")},
{_marked_cte("projects", "project_id", "proj")},
dim_chapter AS (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY node_ord, chapter_id) AS BIGINT) AS chapter_key,
         chapter_id, chapter_name, region, county, is_hq, source_node
  FROM chap WHERE variants = 1),
dim_beneficiary AS (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY node_ord, beneficiary_id) AS BIGINT) AS beneficiary_key,
         beneficiary_id, full_name, gender, date_of_birth, {_AGE_SQL} AS age_group,
         county, sub_county, source_node
  FROM ben WHERE variants = 1),
dim_project AS (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY node_ord, project_id) AS BIGINT) AS project_key,
         project_id, project_name, thematic_area, status, start_date, end_date, budget_ksh,
         source_node
  FROM proj WHERE variants = 1),
chap_key AS (
  SELECT r.source_node, MAX(c.chapter_key) AS chapter_key
  FROM node_registry r LEFT JOIN dim_chapter c ON c.source_node = r.source_node
  GROUP BY r.source_node)"""

_FACTS_CTE = f"""{_DIMS_CTE},
{_marked_cte("services", "service_id", "svc")},
{_marked_cte("funds", "fund_id", "fnd")},
svc_r AS (
  SELECT s.*, b.beneficiary_key, p.project_key, c.chapter_key,
         CASE WHEN s.service_date BETWEEN DATE '2020-01-01' AND DATE '2025-12-31'
              THEN CAST(YEAR(s.service_date) * 10000 + MONTH(s.service_date) * 100
                        + DAY(s.service_date) AS INTEGER) END AS date_key,
         CASE WHEN s.variants > 1 THEN 'conflicting_key'
              WHEN b.beneficiary_key IS NULL THEN 'unmatched_beneficiary'
              WHEN p.project_key IS NULL THEN 'unmatched_project'
              WHEN c.chapter_key IS NULL THEN 'no_chapter'
              WHEN s.service_date IS NULL THEN 'null_date'
              WHEN s.service_date NOT BETWEEN DATE '2020-01-01' AND DATE '2025-12-31'
                THEN 'date_out_of_range' END AS reason
  FROM svc s
  LEFT JOIN dim_beneficiary b ON b.source_node = s.source_node AND b.beneficiary_id = s.beneficiary_id
  LEFT JOIN dim_project p ON p.source_node = s.source_node AND p.project_id = s.project_id
  LEFT JOIN chap_key c ON c.source_node = s.source_node),
fnd_r AS (
  SELECT f.*, p.project_key, c.chapter_key,
         CASE WHEN f.received_on BETWEEN DATE '2020-01-01' AND DATE '2025-12-31'
              THEN CAST(YEAR(f.received_on) * 10000 + MONTH(f.received_on) * 100
                        + DAY(f.received_on) AS INTEGER) END AS date_key,
         CASE WHEN f.variants > 1 THEN 'conflicting_key'
              WHEN p.project_key IS NULL THEN 'unmatched_project'
              WHEN c.chapter_key IS NULL THEN 'no_chapter'
              WHEN f.received_on IS NULL THEN 'null_date'
              WHEN f.received_on NOT BETWEEN DATE '2020-01-01' AND DATE '2025-12-31'
                THEN 'date_out_of_range' END AS reason
  FROM fnd f
  LEFT JOIN dim_project p ON p.source_node = f.source_node AND p.project_id = f.project_id
  LEFT JOIN chap_key c ON c.source_node = f.source_node),
fact_services AS (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY node_ord, service_id) AS BIGINT) AS service_key,
         service_id, beneficiary_key, project_key, chapter_key, date_key, service_type,
         location, source_node
  FROM svc_r WHERE reason IS NULL),
fact_funds AS (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY node_ord, fund_id) AS BIGINT) AS fund_key,
         fund_id, project_key, chapter_key, date_key, donor_name, fund_type, amount_ksh,
         source_node
  FROM fnd_r WHERE reason IS NULL),
load_rejects AS (
  SELECT DISTINCT 'chapters' AS table_name, source_node, chapter_id AS local_id,
         'conflicting_key' AS reason FROM chap WHERE variants > 1
  UNION ALL
  SELECT DISTINCT 'beneficiaries', source_node, beneficiary_id, 'conflicting_key'
  FROM ben WHERE variants > 1
  UNION ALL
  SELECT DISTINCT 'projects', source_node, project_id, 'conflicting_key' FROM proj WHERE variants > 1
  UNION ALL
  SELECT DISTINCT 'services', source_node, service_id, reason FROM svc_r WHERE reason IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'funds', source_node, fund_id, reason FROM fnd_r WHERE reason IS NOT NULL)"""

DIM_CHAPTER_SQL = f"WITH {_DIMS_CTE} SELECT * FROM dim_chapter"
DIM_BENEFICIARY_SQL = f"WITH {_DIMS_CTE} SELECT * FROM dim_beneficiary"
DIM_PROJECT_SQL = f"WITH {_DIMS_CTE} SELECT * FROM dim_project"
FACT_SERVICES_SQL = f"WITH {_FACTS_CTE} SELECT * FROM fact_services"
FACT_FUNDS_SQL = f"WITH {_FACTS_CTE} SELECT * FROM fact_funds"
LOAD_REJECTS_SQL = f"WITH {_FACTS_CTE} SELECT * FROM load_rejects"

DIM_DATE_SQL = """
SELECT CAST(YEAR(d) * 10000 + MONTH(d) * 100 + DAY(d) AS INTEGER) AS date_key,
       CAST(d AS DATE) AS full_date, CAST(YEAR(d) AS INTEGER) AS year,
       CAST(QUARTER(d) AS INTEGER) AS quarter, CAST(MONTH(d) AS INTEGER) AS month,
       MONTHNAME(d) AS month_name, CAST(strftime(d, '%W') AS INTEGER) AS week,
       DAYNAME(d) AS day_of_week
FROM (SELECT UNNEST(generate_series(DATE '2020-01-01', DATE '2025-12-31', INTERVAL 1 DAY)) AS d)
"""

WAREHOUSE_ROW_COUNTS_SQL = f"""WITH {_FACTS_CTE}
SELECT 'dim_date' AS table_name, CAST(2192 AS BIGINT) AS row_count
UNION ALL SELECT 'dim_chapter', CAST(COUNT(*) AS BIGINT) FROM dim_chapter
UNION ALL SELECT 'dim_beneficiary', CAST(COUNT(*) AS BIGINT) FROM dim_beneficiary
UNION ALL SELECT 'dim_project', CAST(COUNT(*) AS BIGINT) FROM dim_project
UNION ALL SELECT 'fact_services', CAST(COUNT(*) AS BIGINT) FROM fact_services
UNION ALL SELECT 'fact_funds', CAST(COUNT(*) AS BIGINT) FROM fact_funds"""

WAREHOUSE_REFRESH_SQL = f"""WITH {_FACTS_CTE},
loaded AS (
  SELECT source_node, 'dim_chapter' AS table_name, COUNT(*) AS n FROM dim_chapter GROUP BY 1
  UNION ALL SELECT source_node, 'dim_beneficiary', COUNT(*) FROM dim_beneficiary GROUP BY 1
  UNION ALL SELECT source_node, 'dim_project', COUNT(*) FROM dim_project GROUP BY 1
  UNION ALL SELECT source_node, 'fact_services', COUNT(*) FROM fact_services GROUP BY 1
  UNION ALL SELECT source_node, 'fact_funds', COUNT(*) FROM fact_funds GROUP BY 1),
grid AS (
  SELECT r.source_node, t.table_name FROM node_registry r,
  (VALUES ('dim_chapter'), ('dim_beneficiary'), ('dim_project'), ('fact_services'),
          ('fact_funds')) t(table_name))
SELECT g.source_node AS chapter, g.table_name, CAST(COALESCE(l.n, 0) AS BIGINT) AS rows_loaded,
       'SUCCESS' AS status
FROM grid g LEFT JOIN loaded l ON l.source_node = g.source_node AND l.table_name = g.table_name"""

LOAD_RECONCILIATION_SQL = f"""WITH {_FACTS_CTE},
src AS (
  SELECT 'chapters' AS table_name, source_node, chapter_id AS id FROM chapters
  UNION ALL SELECT 'beneficiaries', source_node, beneficiary_id FROM beneficiaries
  UNION ALL SELECT 'projects', source_node, project_id FROM projects
  UNION ALL SELECT 'services', source_node, service_id FROM services
  UNION ALL SELECT 'funds', source_node, fund_id FROM funds),
stored AS (SELECT table_name, source_node, COUNT(*) AS stored_rows,
                  COUNT(DISTINCT id) AS distinct_keys FROM src GROUP BY 1, 2),
loaded AS (
  SELECT 'chapters' AS table_name, source_node, COUNT(*) AS n FROM dim_chapter GROUP BY 2
  UNION ALL SELECT 'beneficiaries', source_node, COUNT(*) FROM dim_beneficiary GROUP BY 2
  UNION ALL SELECT 'projects', source_node, COUNT(*) FROM dim_project GROUP BY 2
  UNION ALL SELECT 'services', source_node, COUNT(*) FROM fact_services GROUP BY 2
  UNION ALL SELECT 'funds', source_node, COUNT(*) FROM fact_funds GROUP BY 2),
rej AS (SELECT table_name, source_node, COUNT(*) AS n FROM load_rejects GROUP BY 1, 2),
grid AS (
  SELECT r.source_node, t.table_name FROM node_registry r,
  (VALUES ('chapters'), ('beneficiaries'), ('projects'), ('services'), ('funds')) t(table_name))
SELECT g.source_node, g.table_name,
       CAST(COALESCE(s.stored_rows, 0) AS BIGINT) AS stored_rows,
       CAST(COALESCE(s.distinct_keys, 0) AS BIGINT) AS distinct_keys,
       CAST(COALESCE(l.n, 0) AS BIGINT) AS loaded,
       CAST(COALESCE(j.n, 0) AS BIGINT) AS rejected
FROM grid g
LEFT JOIN stored s ON s.source_node = g.source_node AND s.table_name = g.table_name
LEFT JOIN loaded l ON l.source_node = g.source_node AND l.table_name = g.table_name
LEFT JOIN rej j ON j.source_node = g.source_node AND j.table_name = g.table_name"""

WAREHOUSE_REFRESH_RERUN_SQL = f"""{WAREHOUSE_ROW_COUNTS_SQL}
UNION ALL SELECT 'etl_audit_log', CAST(2 * 5 * COUNT(*) AS BIGINT) FROM node_registry"""

LOAD_REJECTS_BY_REASON_SQL = f"""WITH {_FACTS_CTE}
SELECT source_node, table_name, reason, CAST(COUNT(*) AS BIGINT) AS rejected
FROM load_rejects GROUP BY 1, 2, 3"""
