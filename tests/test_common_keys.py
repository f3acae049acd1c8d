"""Lookup joins with null and very common keys, and the key check's second look at suspects."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from helpers import ben, chap, make_root, proj, svc
from nodestar.operators.common_keys import common_keys, join_lookup
from nodestar.operators.dense_lookup import join_dense_keys
from nodestar.plans import quality, warehouse

KEYS = ["node", "ref"]


@pytest.fixture
def shuffled_joins(spark):
    """Joins without broadcasts or splits made by adaptive execution."""
    names = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")
    before = {k: spark.conf.get(k, None) for k in names}
    for key, value in zip(names, ("-1", "false")):
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def references(spark):
    """A third of the rows has one key, a third has none, and the others have few each."""
    ref = F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 3 == 1, F.col("id") % 500 + 100).cast("int")
    return spark.range(12_000).select(F.lit("hq").alias("node"), ref.alias("ref"), F.col("id").alias("row"))


def test_null_and_common_keys_never_meet_in_one_task(spark, shuffled_joins):
    rows = references(spark)
    lookup = spark.range(0, 400).selectExpr("'hq' as node", "id as ref", "id * 10 as found")   # ids of another integer type
    common, = common_keys(rows, KEYS, rows_per_task=100)
    assert [n for _, n in common.parts] == [40] and common.spread_nulls
    joined = join_lookup(rows, lookup, KEYS, common, "row").withColumn("task", F.spark_partition_id())
    assert "SortMergeJoin" in joined._jdf.queryExecution().executedPlan().toString()
    got = joined.collect()
    assert Counter(r.row for r in got) == Counter(range(12_000))
    assert all(r.found == (r.ref * 10 if r.ref is not None and r.ref < 400 else None) for r in got)
    tasks = Counter((r.task, r.ref) for r in got if r.ref in (None, 7))
    assert len({t for t, _ in tasks}) == 8 and max(tasks.values()) < 2_000
    plain = join_lookup(rows, lookup, KEYS, None, "row").withColumn("task", F.spark_partition_id())
    assert len({r.task for r in plain.where("ref = 7").collect()}) == 1


def test_rare_keys_join_as_usual(spark):
    assert not common_keys(references(spark), KEYS)[0]
    assert [bool(c) for c in common_keys(references(spark).limit(0), KEYS, ["ref"], rows_per_task=0)] == [False, False]


def test_a_load_with_common_references_equals_one_without(spark):
    services = [svc("hq", i, bid=[1, None, i][i % 3], pid=1 if i % 4 else None) for i in range(1, 301)]
    root = make_root(spark, {"chapters": [chap("hq")], "beneficiaries": [ben("hq", i) for i in range(1, 200)],
                             "projects": [proj("hq", 1)], "services": services})
    plain, split = (Counter(map(tuple, warehouse.LoadSteps(spark, root, params).resolved("services").collect()))
                    for params in (warehouse.LoadParams(), warehouse.LoadParams(rows_per_task=20)))
    assert split == plain and len(split) == 300


def test_key_check_counts_variants_of_suspects(spark):
    rows = [proj("hq", 1), proj("hq", 2), proj("hq", 2), proj("hq", 3), proj("hq", 3, name="Q"),
            *[proj("hq", 4, name=n) for n in "PPQRQ"], *[proj("hq", 5)] * 4, proj("hq", None), *[proj(None, 6, name=n) for n in "PQR"]]
    found = quality.check_primary_key(spark, make_root(spark, {"projects": rows})).collect()
    assert Counter((r.source_node, r.local_id, r.rows, r.distinct_rows) for r in found) == Counter([
        ("hq", 2, 2, 1), ("hq", 3, 2, 2), ("hq", 4, 5, 3), ("hq", 5, 4, 1), ("hq", None, 1, 1), (None, 6, 3, 3)])


@pytest.mark.parametrize("step", [1, 3, 1 << 40])
def test_dense_keys_are_looked_up_without_moving_the_rows(spark, step):
    ids = [i * step for i in range(-70, 200) if i % 5]
    lookup = spark.createDataFrame([("hq", i, n) for n, i in enumerate(ids, 1)], "node string, ref long, key long")
    rows = spark.createDataFrame([("hq", i * step, i) for i in range(-80, 210)] + [("hq", None, 500), ("west", step, 501)],
                                 "node string, ref long, row long")
    found = join_dense_keys(rows, lookup, "node", "ref", "key", lambda: None, "row")
    assert "Exchange hashpartitioning" not in found._jdf.queryExecution().executedPlan().toString()
    keys = dict(zip(ids, range(1, 300)))
    expected = {(r.row, keys.get(r.ref) if r.node == "hq" else None) for r in rows.collect()}
    assert {(r.row, r.key) for r in found.collect()} == expected and found.count() == 292
    shuffled = join_dense_keys(rows, lookup, "node", "ref", "key", lambda: None, "row", most_blocks=1)
    assert {(r.row, r.key) for r in shuffled.collect()} == expected
