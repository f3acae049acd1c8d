"""Lookups of dense keys that leave the rows where they are.

The rows of a dimension are numbered without gaps in the order of node and local id. So 64
neighbouring ids need only the first of their keys and one bit for each id in use: an id's
key is the first key plus the number of smaller ids in use. That makes the lookup small enough
to send to every executor, and neither the rows nor a very common key cross a shuffle. Where
ids lie so far apart that this saves too little, rows and lookup are joined as usual.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nodestar.operators.common_keys import CommonKeys, join_lookup
from nodestar.session import checkpoint_dir

MOST_BLOCKS = 2_000_000    # about 100 MB on every executor


def _block(id_col: str) -> F.Column:
    return F.shiftright(F.col(id_col).cast("bigint"), 6)


def _bit(id_col: str) -> F.Column:
    return F.expr(f"cast(pmod({id_col}, 64) as int)")


def key_blocks(lookup: DataFrame, node_col: str, id_col: str, key: str) -> DataFrame:
    """One row per 64 neighbouring ids of a node: the first key and the ids in use as bits."""
    bits = F.expr("shiftleft(1L, _bit)")
    return lookup.withColumn("_bit", _bit(id_col)).groupBy(node_col, _block(id_col).alias("_block")).agg(
        F.min(key).alias("_first"), F.max(key).alias("_last"), F.bit_or(bits).alias("_ids"))


def join_dense_keys(rows: DataFrame, lookup: DataFrame, node_col: str, id_col: str, key: str,
                    common: Callable[[], CommonKeys | None], row_id: str, most_blocks: int = MOST_BLOCKS) -> DataFrame:
    """``rows`` with the ``key`` of their node and id, null where ``lookup`` has none.

    ``lookup`` numbers the ids of a node without gaps in their order (see ``dense_key``).
    ``common`` finds the very common ids and is called only for a join by shuffle (see
    ``join_lookup``), which is also taken where the session has broadcasts turned off.
    """
    spark = rows.sparkSession
    if not spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        checkpoint_dir(spark)
        blocks = key_blocks(lookup, node_col, id_col, key).checkpoint()    # counted, then sent
        n, dense = blocks.agg(F.count(F.lit(1)), F.bool_and(F.expr("_last - _first + 1 = bit_count(_ids)"))).first()
        if n <= most_blocks and dense is not False:
            found = rows.withColumn("_block", _block(id_col)).withColumn("_bit", _bit(id_col)).join(
                F.broadcast(blocks.drop("_last")), [node_col, "_block"], "left")
            in_use = F.expr("(_ids & shiftleft(1L, _bit)) != 0")
            return found.withColumn(key, F.when(in_use, F.expr("_first + bit_count(_ids & ~shiftleft(-1L, _bit))"))).drop(
                "_block", "_bit", "_first", "_ids")
    return join_lookup(rows, lookup.select(node_col, id_col, key), [node_col, id_col], common(), row_id)
