"""Loadable rows and dense surrogate keys.

A node row's identity is ``(source_node, local id)``. Before loading, every
key must hold one distinct row: exact repeats collapse to one copy, and a key
whose stored rows differ is *conflicting* and is left out (and reported).

Dense keys number the kept rows 1..N across all nodes, ordered by the node's
registry position and then the local id. A single global ``row_number`` would
funnel every row through one task, so the numbering is split into buckets of
at most ``width`` consecutive ids per node:

1. ``bucket = floor(id / width)``: a bucket holds at most ``width`` distinct
   ids, so no window partition can grow with the data or with a hot node;
2. count rows per ``(node_ord, bucket)``; the counts table has one row per
   non-empty bucket, far fewer than the rows;
3. a running sum over the ordered counts gives each bucket's offset, in two levels, so that
   ids far apart, with a bucket almost each, don't meet in one task either: within spans
   of ``BUCKETS_A_SPAN`` buckets, and over the spans;
4. key = offset + the id's place within the bucket.

Buckets of 256 ids also keep the ids in use as bits. An id's place is then the number of
bits up to its own, so the rows stay where they are and only the buckets are sent to every
executor. Where ids lie so far apart that this takes too many buckets, wide ones are used and
their rows meet in a window. Repeated keys are found by bits as well: only their rows
cross a shuffle.

The result does not depend on how the input is split or ordered.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nodestar.session import checkpoint_dir

DEFAULT_BUCKET_WIDTH = 1 << 20
BUCKETS_A_SPAN = 1 << 20
MOST_BLOCKS = 2_000_000    # up to about 350 MB on every executor
WORDS = 4                  # of 64 ids each in a block of ``dense_key``


@dataclass
class Loadable:
    """Rows whose key holds exactly one distinct row, and the conflicting keys."""

    rows: DataFrame
    conflicts: DataFrame


def mark_variants(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key, flagged ``_conflict`` when the key's stored rows differ.

    Every row is reduced to a hash of all its columns before the shuffle; a
    key's smallest and largest hash are equal when its stored rows are
    identical, and then any of them is the key's one copy. All aggregates
    combine map-side, so one partial row per key and task crosses the single
    shuffle, however many copies a hot key holds, and columns that the caller
    does not select stay out of it. For a conflicting key the other columns
    are arbitrary; callers use only its key.
    """
    rest = [c for c in df.columns if c not in keys]
    per_key = df.withColumn("_hash", row_hash(rest)).groupBy(*keys).agg(
        *[F.first(c).alias(c) for c in rest],
        (F.min("_hash") != F.max("_hash")).alias("_conflict"))
    return per_key.select(*df.columns, "_conflict")


def _computed(blocks: DataFrame, most_blocks: int) -> DataFrame | None:
    """``blocks``, computed once, or None if they are too many for every executor or broadcasts are off."""
    spark = blocks.sparkSession
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return None
    checkpoint_dir(spark)
    blocks = blocks.checkpoint()
    return blocks if blocks.count() <= most_blocks else None


def mark_repeats(df: DataFrame, node_col: str, id_col: str, most_blocks: int = MOST_BLOCKS) -> DataFrame:
    """``mark_variants`` by node and id, where only rows of repeated ids cross a shuffle.

    For eight neighbouring ids, one set of bits holds the ids in use and one those with an odd
    number of rows. An id in the first alone is repeated; if that doesn't explain the number of rows,
    some id has three or more, and all eight count as repeated. Exports list their rows
    about in the order of ids, so these bits are mostly complete before their shuffle. The
    input is read three times, once only its keys: pass tables, not joins by shuffle.
    """
    bit = f"shiftleft(1L, cast({id_col} & 63 as int))"
    spans = df.groupBy(node_col, F.shiftright(F.col(id_col).cast("bigint"), 3).alias("_span")).agg(
        F.count(F.lit(1)).alias("_rows"), F.expr(f"bit_or({bit})").alias("_ids"), F.expr(f"bit_xor({bit})").alias("_odd"))
    twice = "_ids & ~_odd"
    repeated = F.expr(f"if(_rows = bit_count(_odd) + 2 * bit_count({twice}), {twice}, _ids)")
    names = [f"_repeated{i}" for i in range(8)]
    blocks = _computed(spans.where("_rows > bit_count(_ids)").withColumn("_repeated", repeated).groupBy(
        node_col, F.shiftright("_span", 6).alias("_block")).agg(*(
            F.expr(f"coalesce(bit_or(case when shiftright(_span, 3) & 7 = {i} then _repeated end), 0L)").alias(name)
            for i, name in enumerate(names))), most_blocks)
    if blocks is None:
        return mark_variants(df, [node_col, id_col])
    found = df.withColumn("_block", F.shiftright(F.col(id_col).cast("bigint"), 9)).join(
        F.broadcast(blocks), [node_col, "_block"], "left")
    word = f"case cast(shiftright({id_col}, 6) & 7 as int) " + " ".join(
        f"when {i} then {name}" for i, name in enumerate(names)) + " end"
    again = F.expr(f"{id_col} is null or {node_col} is null or coalesce(({word}) & {bit}, 0L) != 0")
    once = found.where(~again).select(*df.columns, F.lit(False).alias("_conflict"))
    return once.unionByName(mark_variants(found.where(again).select(*df.columns), [node_col, id_col]))


def row_hash(columns: list[str]) -> F.Column:
    """64-bit hash of the columns that also tells which of them are null."""
    nulls = F.concat(F.lit("n"), *[F.col(c).isNull().cast("int").cast("string") for c in columns])
    return F.xxhash64(nulls, *columns)


def split_marked(marked: DataFrame, keys: list[str]) -> Loadable:
    """Loadable rows (no conflict) and conflicting keys of a marked frame."""
    rows = marked.where(~F.col("_conflict")).drop("_conflict")
    conflicts = marked.where(F.col("_conflict")).select(*keys)
    return Loadable(rows, conflicts)


def loadable_rows(df: DataFrame, keys: list[str]) -> Loadable:
    """Split rows into loadable ones (one copy per key) and conflicting keys."""
    return split_marked(mark_variants(df, keys), keys)


def _offsets(counts: DataFrame, ord_col: str) -> DataFrame:
    """``counts`` (rows ``_n`` of each ``_bucket``) with ``_offset``, the number of rows in earlier buckets."""
    counts = counts.withColumn("_span", F.expr(f"(_bucket - pmod(_bucket, {BUCKETS_A_SPAN})) div {BUCKETS_A_SPAN}"))
    before = lambda window: F.coalesce(F.sum("_n").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    spans = counts.groupBy(ord_col, "_span").agg(F.sum("_n").alias("_n")).select(
        ord_col, "_span", before(Window.orderBy(ord_col, "_span")).alias("_before"))
    inside = counts.withColumn("_inside", before(Window.partitionBy(ord_col, "_span").orderBy("_bucket")))
    return inside.join(spans, [ord_col, "_span"]).withColumn(
        "_offset", (F.col("_before") + F.col("_inside")).cast("bigint")).drop("_span", "_before", "_inside", "_n")


def _by_bits(df: DataFrame, key_name: str, ord_col: str, id_col: str, most_blocks: int) -> DataFrame | None:
    """``dense_key`` without a shuffle of the rows; None if that takes too many blocks."""
    words = [f"_ids{i}" for i in range(WORDS)]
    blocked = df.withColumn("_bucket", F.expr(f"({id_col} - pmod({id_col}, {64 * WORDS})) div {64 * WORDS}"))
    word, bit = f"shiftright(cast(pmod({id_col}, {64 * WORDS}) as int), 6)", f"cast(pmod({id_col}, 64) as int)"
    counts = blocked.where(F.col(id_col).isNotNull()).groupBy(ord_col, "_bucket").agg(*(
        F.expr(f"coalesce(bit_or(case when {word} = {i} then shiftleft(1L, {bit}) end), 0L)").alias(w) for i, w in enumerate(words)))
    counts = _computed(counts, most_blocks)
    if counts is None:
        return None
    rows = F.expr(" + ".join(f"bit_count({w})" for w in words)).cast("bigint")
    blocks = F.broadcast(_offsets(counts.withColumn("_n", rows), ord_col))
    place = " + ".join(f"case when {word} > {i} then bit_count({w}) when {word} = {i} then "
                       f"bit_count({w} & ~shiftleft(-2L, {bit})) else 0 end" for i, w in enumerate(words))
    return blocked.join(blocks, [ord_col, "_bucket"]).withColumn(
        key_name, F.expr(f"_offset + {place}").cast("bigint")).drop("_bucket", "_offset", *words)


def dense_key(df: DataFrame, key_name: str, order_cols: tuple[str, str] = ("node_ord", "id"),
              width: int = DEFAULT_BUCKET_WIDTH, most_blocks: int = MOST_BLOCKS) -> DataFrame:
    """Add ``key_name`` numbering rows 1..N by ``(node_ord, id)`` without gaps.

    ``(node_ord, id)`` must be unique (run ``loadable_rows`` first). The input
    is read twice (bucket counts, then numbering), so pass a materialised
    frame (a written table or a ``checkpoint()``), not one whose plan holds a
    shuffle. With more than ``most_blocks`` blocks of ids, rows are numbered in buckets of
    ``width`` ids by a window. Their offsets carry no broadcast hint: adaptive execution
    measures them after the counting stage and broadcasts them only when they are
    below the broadcast threshold, otherwise they are joined by a shuffle.
    """
    ord_col, id_col = order_cols
    keyed = _by_bits(df, key_name, ord_col, id_col, most_blocks)
    if keyed is not None:
        return keyed
    # Exact integer floor division (a double division would lose precision above 2^53).
    bucketed = df.withColumn("_bucket", F.expr(f"({id_col} - pmod({id_col}, {int(width)})) div {int(width)}"))
    offsets = _offsets(bucketed.groupBy(ord_col, "_bucket").agg(F.count(F.lit(1)).alias("_n")), ord_col)
    within = Window.partitionBy(ord_col, "_bucket").orderBy(id_col)
    return (bucketed.join(offsets, [ord_col, "_bucket"], "inner")
                    .withColumn(key_name, (F.col("_offset") + F.row_number().over(within))
                                .cast("bigint"))
                    .drop("_bucket", "_offset"))
