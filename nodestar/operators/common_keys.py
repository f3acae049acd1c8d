"""Lookup joins in which null and very common keys have a way of their own.

A join sends all rows of a key to one task. One pass over the key columns finds the keys
with more rows than a task should get, by a sketch of frequent items that is merged across
tasks. Each of them gets as many parts as its rows need, and its lookup row is repeated
once a part; rows without a key are spread over all tasks, as they match nothing. All
other keys join as usual.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_PER_TASK = 4_000_000
MOST_KEYS = 1_000        # common keys at most, so their list may be sent to every executor
SKETCH_ITEMS = 65_536    # keys that a task's sketch tracks


@dataclass(frozen=True)
class CommonKeys:
    """Parts of each common key, by the key's hash, and whether rows without a key need spreading."""

    parts: tuple[tuple[int, int], ...] = ()
    spread_nulls: bool = False

    def __bool__(self) -> bool:
        return bool(self.parts) or self.spread_nulls


def _hash(df: DataFrame, keys: list[str], like: DataFrame | None = None) -> Column:
    """Hash of a key; equal values hash alike only in the same type, that of ``like``."""
    return F.xxhash64(*(F.col(k).cast((like or df).schema[k].dataType) for k in keys))


def _is_null(keys: list[str]) -> Column:
    return reduce(or_, (F.col(k).isNull() for k in keys))


def common_keys(df: DataFrame, *key_lists: list[str], rows_per_task: int = ROWS_PER_TASK) -> list[CommonKeys]:
    """For each list of key columns the keys of ``df`` with more than ``rows_per_task`` rows, in one pass.

    The sketch counts too low by a small share of all rows at most, so a key near the limit may be
    missed; it then joins as usual.
    """
    hashes = df.select(*(F.when(~_is_null(keys), _hash(df, keys)).alias(f"key{i}") for i, keys in enumerate(key_lists)))
    found = hashes.agg(*(
        F.struct(F.count_if(F.col(key).isNull()).alias("nulls"),
                 F.expr(f"approx_top_k({key}, {MOST_KEYS}, {SKETCH_ITEMS})").alias("top")) for key in hashes.columns)).first()
    return [CommonKeys(tuple((r["item"], -(-r["count"] // rows_per_task)) for r in top
                             if r["item"] is not None and r["count"] > rows_per_task), nulls > rows_per_task)
            for nulls, top in found]


def join_lookup(rows: DataFrame, lookup: DataFrame, keys: list[str], common: CommonKeys | None, row_id: str) -> DataFrame:
    """``rows`` left-joined with ``lookup``, which has one row per key; common keys go to several tasks.

    ``row_id`` tells the rows of a key apart. It decides their part, so a repeated task
    sends every row the same way. Without common keys this is a plain join.
    """
    if not common:
        return rows.join(lookup, keys, "left")
    parts = F.broadcast(rows.sparkSession.createDataFrame(list(common.parts), "_key long, _parts long"))
    spread = F.xxhash64(row_id)
    dealt = rows.withColumn("_key", F.when(~_is_null(keys), _hash(rows, keys))).join(parts, "_key", "left").withColumn(
        "_part", F.when(F.col("_key").isNull(), spread).otherwise(F.coalesce(F.pmod(spread, "_parts"), F.lit(0))))
    copies = lookup.withColumn("_key", _hash(lookup, keys, like=rows)).join(parts, "_key", "left").withColumn(
        "_part", F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("_parts", F.lit(1)) - 1)))
    return dealt.drop("_key", "_parts").join(copies.drop("_key", "_parts"), [*keys, "_part"], "left").drop("_part")
