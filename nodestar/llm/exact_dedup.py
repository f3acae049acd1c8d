"""Exact duplicates by a stream whose keyed state never expires.

Fingerprints of the texts stream through one keyed state: for every digest it
holds how many copies came, the stable id of the copy that stays and where its
content lies. The state is kept on disk (RocksDB) and in the shared checkpoint
folder, so it may exceed memory and outlives lost executors. Texts whose digest
was hit more than once are then compared byte for byte.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nodestar.llm.tables import read, staged
from nodestar.session import work_dir

PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def disk_backed_state(spark: SparkSession):
    """Settings of the stream: state in RocksDB, each part of it closed when its task is done."""
    wanted = {PROVIDER: ON_DISK, "spark.sql.streaming.stateStore.unloadOnCommit": "true"}
    before = {key: spark.conf.get(key, None) for key in wanted}
    try:
        for key, value in wanted.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def with_digest(docs: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit("")).cast("binary")
    return docs.select("doc_id", text.alias("content"), F.sha2(text, 256).alias("text_sha256"))


def remember(arrivals: DataFrame, state_dir: str) -> DataFrame:
    """Stream ``arrivals(doc_id, text_sha256, location)`` into the state kept in ``state_dir``.

    Returns the digests of this run with ``copies``, ``last_id`` and
    ``location``. A later run with the same folder and source goes on where this
    one ended, with everything seen before still in the state.
    """
    spark = arrivals.sparkSession
    out = f"{state_dir}/digests"
    state = arrivals.groupBy("text_sha256").agg(
        F.count("*").alias("copies"), F.max(F.struct("doc_id", "location")).alias("stays"))
    with disk_backed_state(spark):
        query = (state.writeStream.outputMode("update")
                 .option("checkpointLocation", f"{state_dir}/checkpoint")
                 .foreachBatch(lambda batch, n: batch.write.mode("overwrite").parquet(f"{out}/batch={n}"))
                 .trigger(availableNow=True).start())
        query.awaitTermination()
    schema = spark.createDataFrame([], "text_sha256 string, copies long, "
                                       "stays struct<doc_id: long, location: string>, batch long").schema
    if query.lastProgress is None:  # nothing arrived
        return spark.createDataFrame([], schema).select("text_sha256", "copies", F.col("stays.doc_id").alias("last_id"),
                                                        "stays.location")
    newest = spark.read.schema(schema).parquet(out).groupBy("text_sha256").agg(
        F.max_by(F.struct("copies", "stays"), "batch").alias("last"))
    return newest.select("text_sha256", "last.copies", F.col("last.stays.doc_id").alias("last_id"), "last.stays.location")


def find_exact_copies(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: which copy of its text stays.

    Texts are equal when identical without any change; null counts as empty. Of
    equal texts the row with the largest ``doc_id`` stays (``kept``). A row
    without a ``doc_id`` stays only if no copy has one. Repeated rows of one
    ``doc_id`` and text count as copies in ``group_size`` and share their fate.
    """
    spark = docs.sparkSession
    prints = staged(with_digest(docs).select(
        F.col("doc_id").cast("long").alias("doc_id"), "text_sha256",
        F.xxhash64("content").alias("check"), F.input_file_name().alias("location")), "fingerprints")
    source = prints.inputFiles()
    if source:
        stream = spark.readStream.schema(prints.schema).parquet(source[0].rpartition("/")[0])
        digests = remember(stream, work_dir(spark, "llm", f"digests-{uuid.uuid4().hex}"))
        hits = digests.where("copies > 1").select("text_sha256", "copies", "last_id")
    else:
        hits = prints.select("text_sha256", F.lit(0).alias("copies"), F.col("doc_id").alias("last_id")).limit(0)
    # Written first, so that joins on very common texts are split.
    hits = staged(hits, "hits")
    hit_rows = prints.join(hits, "text_sha256", "left_semi").select(F.col("doc_id").alias("hit_id")).distinct()
    contents = with_digest(docs).join(hit_rows, F.col("doc_id").eqNullSafe(F.col("hit_id")), "left_semi")
    # The full bytes of a hit's copies are all equal if the smallest and the largest are.
    unequal = staged(contents.groupBy("text_sha256").agg(F.min("content").alias("low"), F.max("content").alias("high")).where(
        "low != high").select("text_sha256"), "unequal")
    found = prints.join(hits, "text_sha256", "left").select(
        "doc_id", F.when(F.col("copies").isNull(), F.col("doc_id")).otherwise(F.col("last_id")).alias("keep_id"),
        F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"), "text_sha256")
    if not unequal.isEmpty():   # unequal texts share a digest: those are told apart by their content
        groups = contents.join(unequal, "text_sha256", "left_semi").groupBy("text_sha256", "content").agg(
            F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")).select(
            "text_sha256", F.xxhash64("content").alias("check"), "keep_id", "group_size")
        apart = prints.join(staged(groups, "groups"), ["text_sha256", "check"]).select(found.columns)
        found = found.join(unequal, "text_sha256", "left_anti").select(apart.columns).unionByName(apart)
    return found.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                        "text_sha256")


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each text, all columns unchanged."""
    kept = find_exact_copies(docs).where("kept").select(F.col("doc_id").alias("__kept_id")).distinct()
    rows = docs.join(kept, F.col("doc_id").eqNullSafe(F.col("__kept_id")), "left_semi")
    return rows.dropDuplicates(["doc_id", "text"])


def document_exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Group and fate of every row of ``documents``."""
    return find_exact_copies(read(spark, root, "documents"))


# What document_exact_copies computes, as one statement over the table documents.
EXACT_COPIES_SQL = """
select doc_id, max(doc_id) over same as keep_id, count(*) over same as group_size,
       doc_id = max(doc_id) over same as kept, sha256(coalesce(text, '')) as text_sha256
from documents window same as (partition by coalesce(text, ''))
"""
