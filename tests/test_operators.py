"""Operators against brute-force Python versions on small built rows."""

from __future__ import annotations

import random

from nodestar.operators.keys import dense_key, loadable_rows
from nodestar.operators.ordering import limit_per_node


def _nulls_first(row):
    return tuple((0, "") if v is None else (1, v) for v in row)


def _brute_loadable(rows):
    by_key = {}
    for r in rows:
        by_key.setdefault((r[0], r[1]), set()).add(r)
    keep = sorted((next(iter(v)) for v in by_key.values() if len(v) == 1), key=_nulls_first)
    conflicts = sorted(k for k, v in by_key.items() if len(v) > 1)
    return keep, conflicts


def test_loadable_rows_matches_brute_force_with_hot_copies_and_nulls(spark):
    rng = random.Random(7)
    rows = [("hq", 1, "a", None)] * 500           # one row copied many times
    rows += [("hq", 2, "b", 1), ("hq", 2, "b", None)]  # differ only by a null
    rows += [("west", 1, None, None), ("west", 1, None, None)]
    rows += [("west", 2, "x", 3), ("west", 2, "y", 3), ("west", 2, "x", 3)]
    rows += [(rng.choice(["hq", "west", "coast"]), rng.randint(3, 60), rng.choice("pq"),
              rng.choice([None, 1, 2])) for _ in range(400)]
    df = spark.createDataFrame(rows, "node string, id bigint, a string, b int").repartition(5)
    got = loadable_rows(df, ["node", "id"])
    keep, conflicts = _brute_loadable(rows)
    assert sorted((tuple(r) for r in got.rows.collect()), key=_nulls_first) == keep
    assert sorted(tuple(r) for r in got.conflicts.collect()) == conflicts


def test_dense_key_matches_sorted_positions(spark):
    rng = random.Random(3)
    ids = {(rng.randint(0, 4), rng.randint(-50, 10_000)) for _ in range(2000)}
    df = spark.createDataFrame(sorted(ids, key=lambda _: rng.random()), "node_ord bigint, id bigint")
    got = {(r.node_ord, r.id): r.k for r in dense_key(df, "k", ("node_ord", "id"), 97).collect()}
    assert got == {k: n + 1 for n, k in enumerate(sorted(ids))}


def test_limit_per_node_matches_brute_force(spark):
    rng = random.Random(5)
    rows = [(rng.choice(["a", "b"]), rng.randint(1, 20), rng.choice([None, "x", "y"]))
            for _ in range(300)]
    df = spark.createDataFrame(rows, "node string, id bigint, v string")
    got = sorted((tuple(r) for r in limit_per_node(df, 7, "node", "id").collect()),
                 key=_nulls_first)
    want = []
    for node in ("a", "b"):
        want += sorted((r for r in rows if r[0] == node), key=_nulls_first)[:7]
    assert got == sorted(want, key=_nulls_first)


def test_people_reached_estimates_within_five_percent(spark):
    import os

    from pyspark.sql import functions as F

    from nodestar.plans import summaries
    from nodestar.sources import NodeStore

    for scale in ("odd", "sf0.1"):
        root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
        est = summaries.approx_people_reached(spark, root)
        exact = (NodeStore(spark, root).table("services")
                 .where(F.col("service_date").isNotNull() & F.col("beneficiary_id").isNotNull())
                 .groupBy("source_node", F.year("service_date").cast("int").alias("year"))
                 .agg(F.count_distinct("beneficiary_id").alias("exact")))
        rows = est.join(exact, ["source_node", "year"], "full").collect()
        assert rows and all(abs(r.people_reached_est - r.exact) <= 0.05 * r.exact for r in rows)


def test_dense_keys_of_ids_far_apart(spark):
    ids = [-(1 << 62), -5, 0, 7, 1 << 41, (1 << 41) + 1, 1 << 62]
    rows = spark.createDataFrame([(n, i) for n in (0, 1) for i in ids], "node_ord int, id long").repartition(5)
    got = [(r.node_ord, r.id) for r in dense_key(rows, "k", width=4).orderBy("k").collect()]
    assert got == [(n, i) for n in (0, 1) for i in ids]
    assert {r.k for r in dense_key(rows, "k").collect()} == set(range(1, 15))


def test_only_rows_beside_repeated_ids_are_shuffled_to_find_repeats(spark):
    from nodestar.operators.keys import mark_repeats, mark_variants

    rows = [("a", i, "x") for i in range(-40, 2000)] + [("b", i * 10 ** 12, None) for i in range(-5, 50)]
    rows += [("a", 7, "x")] * 30 + [("a", 900, "y"), ("b", 0, None), ("b", 10 ** 12, "z"), ("a", None, "n"), ("a", None, "n")]
    df = spark.createDataFrame(rows, "node string, id long, v string").repartition(5)
    expected = sorted(map(str, mark_variants(df, ["node", "id"]).where("not _conflict").collect()))
    conflicts = {("a", 900), ("b", 10 ** 12)}
    for most_blocks in (1, 1000):
        marked = mark_repeats(df, "node", "id", most_blocks)
        assert sorted(map(str, marked.where("not _conflict").collect())) == expected
        assert {(r.node, r.id) for r in marked.where("_conflict").collect()} == conflicts
    kept = marked.where("not _conflict")
    assert "Union" in kept._jdf.queryExecution().executedPlan().toString()


def test_neighbours_of_repeated_ids_are_not_shuffled(spark, capsys):
    import re

    from nodestar.operators.keys import mark_repeats

    twice = list(range(-500, 9000, 100))
    df = spark.createDataFrame([("a", i) for i in [*range(-1000, 10_000), *twice]], "node string, id long").repartition(3)
    marked = mark_repeats(df.localCheckpoint(), "node", "id")
    assert sorted(r.id for r in marked.collect()) == list(range(-1000, 10_000))
    marked.explain("formatted")
    shuffled = re.findall(r"ShuffleQueryStage.*rowCount=(\d+)", capsys.readouterr().out.split("Initial Plan")[0])
    assert shuffled and sum(map(int, shuffled)) <= 2 * len(twice)


def test_dense_keys_are_given_without_moving_the_rows(spark):
    rows = spark.range(-700, 3000).selectExpr("id % 3 + 2 as node_ord", "id * 7 as id").unionByName(
        spark.createDataFrame([(9, 2 ** 62), (9, -2 ** 62)], "node_ord long, id long"))
    expected = {tuple(r): k for k, r in enumerate(sorted(rows.collect()), 1)}
    for most_blocks in (1, 10_000):
        keyed = dense_key(rows, "k", most_blocks=most_blocks)
        assert {(r.node_ord, r.id): r.k for r in keyed.collect()} == expected
    assert "row_number" not in keyed._jdf.queryExecution().executedPlan().toString()


def test_limit_per_node_leaves_far_rows_out_before_it_sorts(spark):
    rows = spark.range(0, 20_000).selectExpr("if(id % 2 = 0, 'a', null) as node", "if(id < 4, null, id) as id", "id as v")
    limited = limit_per_node(rows, 3, "node", "id")
    assert sorted(((r.node or "", r.v) for r in limited.collect())) == [("", 1), ("", 3), ("", 5), ("a", 0), ("a", 2), ("a", 4)]
    assert limit_per_node(rows, 0, "node", "id").count() == 0
    assert "LeftSemi" in limited._jdf.queryExecution().executedPlan().toString()
