"""Streaming jobs: monthly service counts, month closes, donor totals and de-duplicated services.

Sources are folders where node exports land as Parquet files, read with the
declared schema (``maxFilesPerTrigger`` bounds a micro-batch). Progress lives
in the checkpoint folder, so a restarted query neither loses nor repeats
input files:

* aggregations keep their groups in the state store; every micro-batch's
  changed groups (update mode) are merged into the previous result and
  published as a new snapshot; replaying a micro-batch after a failure
  merges the same values again;
* de-duplication appends each new distinct row through the file sink, whose
  commit log makes the output exactly-once.

No watermark is set: late rows still count in their own month.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from nodestar import schemas
from nodestar.operators.keys import row_hash
from nodestar.session import RECOMMENDED_CONF, work_dir
from nodestar.sources import as_store
from nodestar.sources.snapshots import NoSnapshot, SnapshotStore, new_run_id

RESULT = "result"


def node_table_stream(spark: SparkSession, folder: str, table: str,
                      file_glob: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows of ``table`` as files land in ``folder`` (optionally only names matching a glob).

    ``folder`` may also be a table: one ``.parquet`` file, or a folder of that name.
    """
    reader = spark.readStream.schema(schemas.STREAMED_TABLES[table])
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    base, _, name = folder.rstrip("/").rpartition("/")
    if name.endswith(".parquet"):
        # A stream takes one file only by a pattern, which finds a folder of that name as well.
        return reader.option("basePath", base).parquet(f"{base}/{name[:-1]}[{name[-1]}]")
    return reader.parquet(folder)


# --- streaming transformations ----------------------------------------------------

def monthly_service_counts(services: DataFrame) -> DataFrame:
    """Running service counts per (node, year, month) of non-null service dates."""
    dated = services.where(F.col("service_date").isNotNull())
    return (dated.groupBy("source_node", F.year("service_date").cast("int").alias("year"),
                          F.month("service_date").cast("int").alias("month"))
                 .agg(F.count(F.lit(1)).cast("bigint").alias("count")))


def donor_totals(funds: DataFrame) -> DataFrame:
    """Running funding (0 when all amounts are null) and row count per non-null donor."""
    named = funds.where(F.col("donor_name").isNotNull())
    return named.groupBy("donor_name").agg(
        F.coalesce(F.sum("amount_ksh"), F.lit(0)).cast(schemas.MONEY_SUM).alias("total_ksh"),
        F.count(F.lit(1)).cast("bigint").alias("transactions"))


def first_dates(services: DataFrame) -> DataFrame:
    """Earliest date stored for each service record; records without any date are left out."""
    return (services.where(F.col("service_date").isNotNull()).groupBy("source_node", "service_id")
                    .agg(F.min("service_date").alias("day")))


def month_close_counts(arrivals: DataFrame, dates: DataFrame) -> DataFrame:
    """Records per node and month that arrived before the month closed, and after it.

    A month closes at the end of the following month, UTC. Both sides are compared
    as microseconds since 1970, so the session's time zone doesn't matter.
    """
    closed = F.unix_date(F.add_months(F.trunc("day", "month"), 2)).cast("bigint") * 86_400_000_000
    on_time = F.unix_micros("arrived_at") < closed
    return (arrivals.join(dates, ["source_node", "service_id"])
                    .groupBy("source_node", F.year("day").cast("int").alias("year"),
                             F.month("day").cast("int").alias("month"))
                    .agg(F.count_if(on_time).alias("published"), F.count_if(~on_time).alias("added_late")))


def distinct_rows(rows: DataFrame, id_col: str = "service_id") -> DataFrame:
    """Each distinct row once (all columns equal, nulls equal), across micro-batches.

    The state keeps the local id and a hash of all columns for each row, not the row itself.
    Only rows with the same local id could be mistaken for one another.
    """
    return rows.withColumn("_hash", row_hash(rows.columns)).dropDuplicates([id_col, "_hash"]).drop("_hash")


def state_on_disk(spark: SparkSession) -> SparkSession:
    """A session like ``spark`` for a stream whose state grows with its input: kept on disk, in bounded memory."""
    own = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if not key.startswith("spark.") or own.conf.isModifiable(key):
            own.conf.set(key, value)
    store = "spark.sql.streaming.stateStore"
    own.conf.set(f"{store}.providerClass", RECOMMENDED_CONF[f"{store}.providerClass"])
    own.conf.set(f"{store}.rocksdb.boundedMemoryUsage", "true")
    own.conf.set(f"{store}.rocksdb.trackTotalNumberOfRows", "false")    # it costs a lookup per row
    return own


# --- sinks --------------------------------------------------------------------------

def publish_updates(result: DataFrame, keys: list[str], out: str, checkpoint: str,
                    available_now: bool = True, name: str | None = None) -> StreamingQuery:
    """Run an update-mode aggregate; each micro-batch's changed groups are merged
    into the previous result, which is published as a new snapshot.

    Update rows carry the groups' full current values, so replaying a batch
    after a failure merges the same values again and changes nothing.
    """
    spark = result.sparkSession

    def write(batch: DataFrame, epoch_id: int) -> None:
        snaps = SnapshotStore(spark, out)
        run_id = f"{epoch_id:012d}-{new_run_id()}"
        batch = batch.persist()    # used twice; unpersisted, the state would be updated twice
        try:
            try:
                previous = snaps.read(RESULT).join(batch.select(*keys), keys, "left_anti")
                merged = previous.unionByName(batch)
            except NoSnapshot:
                merged = batch
            snaps.write_table(merged, run_id, RESULT)
        finally:
            batch.unpersist()
        snaps.publish(run_id)

    writer = (result.writeStream.outputMode("update").foreachBatch(write)
                    .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def append_files(rows: DataFrame, out: str, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """Append rows through the exactly-once Parquet file sink."""
    writer = (rows.writeStream.outputMode("append").format("parquet")
                  .option("path", out).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def latest_result(spark: SparkSession, out: str, schema=None) -> DataFrame:
    """The newest published result of an aggregating job (empty before any input)."""
    try:
        return SnapshotStore(spark, out).read(RESULT)
    except NoSnapshot:
        if schema is None:
            raise
        return spark.createDataFrame([], schema)


# --- jobs over a folder of node tables ----------------------------------------------
# They stream the table of ``root``, be it one file or a folder of files, or the files
# that land in ``folder``.

def table_path(spark: SparkSession, root, table: str) -> str:
    store = as_store(spark, root)
    return f"{store.root.rstrip('/')}/{table}.{store.fmt}"


def _locations(spark: SparkSession, name: str, out: str | None, checkpoint: str | None):
    run = uuid.uuid4().hex[:12]
    return (out or work_dir(spark, "streams", name, run, "out"),
            checkpoint or work_dir(spark, "streams", name, run, "checkpoint"))


def services_stream_monthly_counts(spark: SparkSession, root: str, out: str | None = None,
                                   checkpoint: str | None = None,
                                   max_files_per_trigger: int | None = None,
                                   folder: str | None = None) -> DataFrame:
    """Stream the services files of ``root`` into monthly counts; return the final result."""
    out, checkpoint = _locations(spark, "monthly_counts", out, checkpoint)
    src = node_table_stream(spark, folder or table_path(spark, root, "services"), "services",
                            max_files_per_trigger=max_files_per_trigger)
    counts = monthly_service_counts(src)
    publish_updates(counts, ["source_node", "year", "month"], out, checkpoint).awaitTermination()
    return latest_result(spark, out, counts.schema)


def services_stream_month_close(spark: SparkSession, root: str, out: str | None = None,
                                checkpoint: str | None = None,
                                max_files_per_trigger: int | None = None,
                                folder: str | None = None) -> DataFrame:
    """Stream arrivals of service records into the counts published at month close.

    ``published`` counts the records of a node and month that were there when the
    month closed, ``added_late`` those that restate it since. Given the same ``out``
    and ``checkpoint``, a later call goes on with the arrivals it hasn't seen.
    """
    out, checkpoint = _locations(spark, "month_close", out, checkpoint)
    # Written once: every micro-batch looks its records up there.
    dates = first_dates(as_store(spark, root).table("services"))
    path = work_dir(spark, "streams", "month_close", uuid.uuid4().hex[:12], "dates")
    dates.write.parquet(path)
    src = node_table_stream(spark, folder or table_path(spark, root, "service_arrivals"), "service_arrivals",
                            max_files_per_trigger=max_files_per_trigger)
    counts = month_close_counts(src, spark.read.schema(dates.schema).parquet(path))
    publish_updates(counts, ["source_node", "year", "month"], out, checkpoint).awaitTermination()
    return latest_result(spark, out, counts.schema)


def funds_stream_donor_totals(spark: SparkSession, root: str, out: str | None = None,
                              checkpoint: str | None = None,
                              max_files_per_trigger: int | None = None,
                              folder: str | None = None) -> DataFrame:
    """Stream the funds files of ``root`` into donor totals; return the final result."""
    out, checkpoint = _locations(spark, "donor_totals", out, checkpoint)
    src = node_table_stream(spark, folder or table_path(spark, root, "funds"), "funds",
                            max_files_per_trigger=max_files_per_trigger)
    totals = donor_totals(src)
    publish_updates(totals, ["donor_name"], out, checkpoint).awaitTermination()
    return latest_result(spark, out, totals.schema)


def services_stream_dedup(spark: SparkSession, root: str, out: str | None = None,
                          checkpoint: str | None = None,
                          max_files_per_trigger: int | None = None,
                          folder: str | None = None) -> DataFrame:
    """Stream services, pass each distinct row on once; return everything emitted."""
    out, checkpoint = _locations(spark, "dedup", out, checkpoint)
    src = node_table_stream(state_on_disk(spark), folder or table_path(spark, root, "services"), "services",
                            max_files_per_trigger=max_files_per_trigger)
    append_files(distinct_rows(src), out, checkpoint).awaitTermination()
    return spark.read.schema(schemas.NODE_TABLES["services"]).parquet(out)


MONTHLY_COUNTS_SQL = """
SELECT source_node, CAST(YEAR(service_date) AS INTEGER) AS year,
       CAST(MONTH(service_date) AS INTEGER) AS month, CAST(COUNT(*) AS BIGINT) AS count
FROM services WHERE service_date IS NOT NULL GROUP BY 1, 2, 3"""

MONTH_CLOSE_SQL = """
WITH dated AS (
  SELECT source_node, service_id, MIN(service_date) AS day FROM services
  WHERE service_date IS NOT NULL GROUP BY source_node, service_id),
arrived AS (
  SELECT d.source_node, d.day,
         epoch_us(a.arrived_at) < epoch_us(CAST(date_trunc('month', d.day) + INTERVAL 2 MONTH AS TIMESTAMP)) AS on_time
  FROM service_arrivals a JOIN dated d ON d.source_node = a.source_node AND d.service_id = a.service_id)
SELECT source_node, CAST(YEAR(day) AS INTEGER) AS year, CAST(MONTH(day) AS INTEGER) AS month,
       COUNT(*) FILTER (WHERE on_time) AS published, COUNT(*) FILTER (WHERE NOT on_time) AS added_late
FROM arrived GROUP BY 1, 2, 3"""

DONOR_TOTALS_SQL = """
SELECT donor_name, CAST(COALESCE(SUM(amount_ksh), 0) AS DECIMAL(25,2)) AS total_ksh,
       CAST(COUNT(*) AS BIGINT) AS transactions
FROM funds WHERE donor_name IS NOT NULL GROUP BY donor_name"""

DEDUP_SQL = "SELECT DISTINCT * FROM services"
