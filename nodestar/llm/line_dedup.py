"""Drop lines that several documents share, keeping each in one document."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nodestar.llm.tables import read, staged

MIN_KEY_CHARS = 10   # shorter lines (headings, separators) are never dropped
MIN_DOCUMENTS = 2    # a line is shared from this many documents on
WHITE_SPACE = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line):
    """A line without surrounding white space, with A-Z lower-cased."""
    return F.translate(F.btrim(line, F.lit(WHITE_SPACE)), UPPER, LOWER)


def shared_lines(lines: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Keys of ``lines(h1, h2, doc_id)`` in at least ``min_documents`` documents, with the smallest.

    Two documents are told apart by the smallest and largest id alone, which
    combine before the shuffle however common a line is. Higher thresholds count
    distinct documents, in two steps so that no key gathers in one task.
    """
    if min_documents <= 2:
        found = lines.groupBy("h1", "h2").agg(F.min("doc_id").alias("first_id"),
                                              F.max("doc_id").alias("last_id"))
        return found.where((F.lit(min_documents) < 2) | (F.col("first_id") < F.col("last_id"))).drop("last_id")
    found = lines.distinct().groupBy("h1", "h2").agg(F.min("doc_id").alias("first_id"),
                                                     F.count("*").alias("n"))
    return found.where(F.col("n") >= min_documents).drop("n")


def drop_shared_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS,
                      min_chars: int = MIN_KEY_CHARS) -> DataFrame:
    """``doc_id``, ``n_lines``, ``n_dropped`` and the remaining ``text`` of every row.

    Lines are compared by ``line_key``; a shared key of at least ``min_chars``
    characters stays only in the document with the smallest id that holds it, with
    all its repeats there. A null or empty text is one empty line. Rows without a
    ``doc_id`` keep all their lines and count for no other document.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    keys = texts.where(F.col("doc_id").isNotNull()).select(
        "doc_id", F.posexplode(F.split("text", "\n", -1)).alias("position", "line"))
    keys = keys.select("doc_id", "position", line_key("line").alias("key")).where(
        F.length("key") >= min_chars)
    # Two hashes with different seeds make 128 bits: no chance equality at any corpus size.
    lines = staged(keys.select("doc_id", "position", F.xxhash64("key").alias("h1"),
                               F.xxhash64(F.lit(1), "key").alias("h2")), "lines")
    # Written first: the join then has shuffles of its own, which Spark splits where a line is very common.
    shared = staged(shared_lines(lines.select("h1", "h2", "doc_id"), min_documents), "shared")
    dropped = lines.join(shared, ["h1", "h2"]).where(F.col("doc_id") > F.col("first_id")).groupBy(
        "doc_id").agg(F.collect_set("position").alias("dropped"))
    joined = texts.join(dropped, "doc_id", "left").select(
        "doc_id", "text", F.split("text", "\n", -1).alias("pieces"),
        F.coalesce("dropped", F.array().cast("array<int>")).alias("dropped"))
    kept = F.array_except(F.sequence(F.lit(0), F.size("pieces") - 1), "dropped")
    return joined.select(
        "doc_id", F.size("pieces").cast("long").alias("n_lines"),
        F.size("dropped").cast("long").alias("n_dropped"),
        F.when(F.size("dropped") == 0, F.col("text")).otherwise(F.array_join(
            F.transform(kept, lambda i: F.get("pieces", i)), "\n")).alias("text"))


def document_line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Line counts of every row of ``documents`` and the hash of the text that remains."""
    kept = drop_shared_lines(read(spark, root, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped",
                       F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


# What document_line_dedup computes, as one statement over the table documents.
LINE_DEDUP_SQL = """
with lines as (
    select doc_id, unnest(string_split(coalesce(text, ''), chr(10))) as line,
           generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) as position
    from documents),
keyed as (
    select *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as key
    from lines),
shared as (
    select key, min(doc_id) as first_id from keyed where length(key) >= 10
    group by key having count(distinct doc_id) >= 2)
select doc_id, count(*) as n_lines, count(first_id) filter (doc_id > first_id) as n_dropped,
       sha256(coalesce(string_agg(line, chr(10) order by position)
                       filter (first_id is null or doc_id <= first_id), '')) as kept_sha256
from keyed left join shared using (key) group by doc_id
"""
