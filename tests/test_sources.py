"""Node layouts, tolerant and strict scans, node writes and database files."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from helpers import M, ben, fund, make_root, svc
from nodestar import schemas
from nodestar.plans import federation, reads
from nodestar.sources import NodeNotFound, NodeStore, NodeUnreadable, dbfile, writers


def _node_layout(spark, rows_by_node: dict[str, list[tuple]], registry) -> str:
    """A folder per node (without source_node), as each branch exports it."""
    root = tempfile.mkdtemp(prefix="nodestar-layout-")
    spark.createDataFrame(registry, schemas.NODE_REGISTRY).write.parquet(
        f"{root}/node_registry.parquet")
    for node, rows in rows_by_node.items():
        df = spark.createDataFrame(rows, schemas.NODE_TABLES["beneficiaries"]).drop("source_node")
        df.write.parquet(f"{root}/{node}/beneficiaries.parquet")
    return root


def test_tolerant_scan_skips_and_names_missing_node(spark):
    registry = [(0, "hq"), (1, "west"), (2, "coast")]
    root = _node_layout(spark, {"hq": [ben("x", 1), ben("x", 2)], "coast": [ben("x", 1)]}, registry)
    store = NodeStore(spark, root, layout="node", registry_path=f"{root}/node_registry.parquet")
    result = store.scan_tolerant("beneficiaries")
    assert result.skipped == ["west"]
    assert sorted((r.chapter, r.beneficiary_id) for r in result.frame.collect()) == [
        ("coast", 1), ("hq", 1), ("hq", 2)]
    assert result.frame.columns[-1] == "chapter"
    with pytest.raises(NodeUnreadable):
        store.scan_strict("beneficiaries")
    with pytest.raises(NodeUnreadable):
        store.routed("west", "beneficiaries").count()
    with pytest.raises(NodeNotFound):
        store.routed("nowhere", "beneficiaries")


def test_health_marks_a_node_without_files_unreachable(spark):
    registry = [(0, "hq"), (1, "west")]
    root = _node_layout(spark, {"hq": [ben("x", 1)]}, registry)
    store = NodeStore(spark, root, layout="node", registry_path=f"{root}/node_registry.parquet")
    rows = {(r.chapter, r.table_name): (r.status, r.row_count)
            for r in reads.node_health(spark, store).collect()}
    assert rows[("hq", "beneficiaries")] == ("healthy", 1)
    assert rows[("hq", "funds")] == ("healthy", 0)
    assert rows[("west", "beneficiaries")] == ("unreachable", 0)


def test_every_node_missing_gives_typed_empty_result(spark):
    root = tempfile.mkdtemp(prefix="nodestar-empty-")
    spark.createDataFrame([(0, "hq")], schemas.NODE_REGISTRY).write.parquet(
        f"{root}/node_registry.parquet")
    result = NodeStore(spark, root).scan_tolerant("funds")
    assert result.skipped == ["hq"] and result.frame.count() == 0
    assert result.frame.columns == schemas.node_columns("funds") + ["chapter"]


def test_routed_scan_reads_one_node_only(spark):
    root = make_root(spark, {"services": [svc("hq", 1), svc("west", 1), svc("west", 2)]})
    df = reads.node_routed_scan(spark, root, chapter="west")
    assert sorted(r.service_id for r in df.collect()) == [1, 2]
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(source_node,west)" in plan


def test_defaults_fill_omitted_columns_only(spark):
    cols = schemas.NODE_TABLES["funds"].fieldNames()
    a = spark.createDataFrame([fund("hq", 1)], schemas.NODE_TABLES["funds"]).drop("currency")
    b = spark.createDataFrame([fund("west", 1, cur=None)], schemas.NODE_TABLES["funds"])
    out = writers.append_batches(spark, [a, b], "funds", tempfile.mkdtemp() + "/funds")
    assert out.columns == cols
    assert sorted((r.source_node, r.currency) for r in out.collect()) == [
        ("hq", "KES"), ("west", None)]


def test_insert_ignore_keeps_existing_keys(spark):
    target = spark.createDataFrame([ben("hq", 1, name="old")], schemas.NODE_TABLES["beneficiaries"])
    batch = spark.createDataFrame([ben("hq", 1, name="new"), ben("hq", 2), ben("hq", 2),
                                   ben("hq", 2, name="B C")],
                                  schemas.NODE_TABLES["beneficiaries"])
    path = tempfile.mkdtemp() + "/beneficiaries"
    target.write.parquet(path)
    for _ in range(2):  # a repeated call adds nothing
        out = writers.insert_ignore(spark, path, batch, "beneficiaries")
        assert sorted((r.beneficiary_id, r.full_name) for r in out.collect()) == [(1, "old"), (2, "A B")]


def test_tolerant_scan_skips_and_names_a_damaged_node(spark):
    registry = [(0, "hq"), (1, "west")]
    root = _node_layout(spark, {"hq": [ben("x", 1)], "west": [ben("x", 1)]}, registry)
    for part in glob.glob(f"{root}/west/beneficiaries.parquet/*"):
        with open(part, "wb") as f:
            f.write(b"damaged for the test")
    for checksum in glob.glob(f"{root}/west/beneficiaries.parquet/.*.crc"):
        os.remove(checksum)
    result = NodeStore(spark, root, layout="node").scan_tolerant("beneficiaries")
    assert result.skipped == ["west"]
    assert [r.chapter for r in result.frame.collect()] == ["hq"]


def damage(folder):
    for part in glob.glob(f"{folder}/*.parquet"):
        with open(part, "wb") as f:
            f.write(b"damaged for the test")
    for checksum in glob.glob(f"{folder}/.*.crc"):
        os.remove(checksum)


def test_a_damaged_partition_is_skipped_and_named(spark):
    root = make_root(spark, {})
    rows = [fund("hq", 1), fund("hq", 2), fund("west", 1), fund("coast", 1)]
    spark.createDataFrame(rows, schemas.NODE_TABLES["funds"]).write.mode("overwrite").partitionBy(
        "source_node").parquet(f"{root}/funds.parquet")
    spark.createDataFrame([], schemas.node_schema_without_node("funds")).write.parquet(
        f"{root}/funds.parquet/source_node=hq/without-rows")
    store = NodeStore(spark, root)
    assert store.scan_tolerant("funds").skipped == []
    damage(f"{root}/funds.parquet/source_node=west")
    result = store.scan_tolerant("funds")
    assert result.skipped == ["west"]
    assert sorted((r.chapter, r.fund_id) for r in result.frame.collect()) == [("coast", 1), ("hq", 1), ("hq", 2)]
    tolerant = NodeStore(spark, root, tolerant=True)
    assert federation.fed_funds_by_donor(spark, tolerant).first().transactions == 3
    assert federation.fed_funds(spark, tolerant).count() == 3
    with pytest.raises(Exception, match="west"):
        store.scan_strict("funds").collect()


def test_a_damaged_file_of_all_nodes_leaves_none(spark):
    root = make_root(spark, {"funds": [fund("hq", 1)]})
    damage(f"{root}/funds.parquet")
    result = NodeStore(spark, root).scan_tolerant("funds")
    assert result.skipped == ["hq", "west", "coast"] and result.frame.count() == 0


def test_replace_node_leaves_other_nodes(spark):
    path = tempfile.mkdtemp() + "/services"
    table = writers.NodeTableVersions(spark, path, "services")
    table.write_all(spark.createDataFrame([svc("hq", 1), svc("hq", 1), svc("west", 1),
                                           svc("west", 1)], schemas.NODE_TABLES["services"]))
    new = spark.createDataFrame([svc("hq", 7)], schemas.NODE_TABLES["services"])
    out = writers.replace_node(spark, path, "hq", new, "services")
    assert sorted((r.source_node, r.service_id) for r in out.collect()) == [
        ("hq", 7), ("west", 1), ("west", 1)]


def test_replace_table_shows_only_new_rows(spark):
    schema = schemas.NODE_TABLES["staff"]
    path = tempfile.mkdtemp() + "/staff"
    old = spark.createDataFrame([("hq", 1, "A", "r", None, None, None, True)], schema)
    new = spark.createDataFrame([("hq", 2, "B", "r", None, None, None, True)], schema)
    writers.replace_table(spark, old, path, schema)
    assert [r.staff_id for r in writers.replace_table(spark, new, path, schema).collect()] == [2]


def test_database_files_round_trip(spark):
    rows = [svc("hq", i, notes=None if i % 2 else "n") for i in range(1, 40)] + [svc("west", 1)]
    df = spark.createDataFrame(rows, schemas.NODE_TABLES["services"]).repartition(3)
    folder = tempfile.mkdtemp(prefix="nodestar-db-")
    manifest = dbfile.export_node_databases(df, folder, "services").collect()
    assert sum(r.rows for r in manifest) == len(rows)
    back = dbfile.read_node_databases(spark, folder, "services")
    assert back.columns == schemas.NODE_TABLES["services"].fieldNames()
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)


def test_funds_totals(spark):
    root = make_root(spark, {"funds": [fund("hq", 1, amount=M(2)), fund("hq", 2, amount=None),
                                       fund("west", 1, amount=M(-1), ftype="donation")]})
    t = federation.fed_funds_totals(spark, root, fund_type="grant").first()
    assert (t.total_records, t.total_amount_ksh) == (2, M(2))
    empty = federation.fed_funds_totals(spark, root, donor="nobody").first()
    assert (empty.total_records, empty.total_amount_ksh) == (0, M(0))


def test_bootstrap_creates_missing_tables_and_keeps_existing(spark):
    root = tempfile.mkdtemp(prefix="nodestar-boot-")
    spark.createDataFrame([svc("hq", 1)], schemas.NODE_TABLES["services"]).write.parquet(
        f"{root}/services")
    tables = writers.bootstrap_tables(spark, root)
    assert set(tables) == set(schemas.NODE_TABLES)
    assert tables["services"].count() == 1 and tables["funds"].count() == 0
    assert tables["funds"].schema == schemas.NODE_TABLES["funds"]


def test_node_folders_load_the_same_warehouse_as_one_table_per_kind(spark):
    from nodestar.plans import warehouse as wh

    src = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    table_store = NodeStore(spark, src)
    root = tempfile.mkdtemp(prefix="nodestar-per-node-")
    table_store.registry().write.parquet(f"{root}/node_registry.parquet")
    for node in table_store.registered_names():
        for table in schemas.NODE_TABLES:
            (table_store.table(table).where(F.col("source_node") == node).drop("source_node")
             .coalesce(1).write.parquet(f"{root}/{node}/{table}.parquet"))
    node_store = NodeStore(spark, root, layout="node",
                           registry_path=f"{root}/node_registry.parquet")
    wa, wb = wh.fresh_warehouse(spark, src, "a"), wh.fresh_warehouse(spark, root, "b")
    wh.run_load(spark, table_store, wa)
    wh.run_load(spark, node_store, wb)
    for table in ("dim_beneficiary", "fact_services", "fact_funds"):
        a = wh.published_table(spark, table_store, table, wa)
        b = wh.published_table(spark, node_store, table, wb)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_reports_agree_across_layouts(spark):
    src = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    table_store = NodeStore(spark, src)
    root = tempfile.mkdtemp(prefix="nodestar-per-node-")
    table_store.registry().write.parquet(f"{root}/node_registry.parquet")
    for node in table_store.registered_names():
        for table in ("funds", "beneficiaries"):
            (table_store.table(table).where(F.col("source_node") == node).drop("source_node")
             .coalesce(1).write.parquet(f"{root}/{node}/{table}.parquet"))
    node_store = NodeStore(spark, root, layout="node")
    for job in (federation.fed_funds_by_donor, federation.fed_beneficiary_counts):
        a, b = job(spark, table_store), job(spark, node_store)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    rows = federation.fed_beneficiaries(spark, node_store, limit=5)
    assert rows.count() == federation.fed_beneficiaries(spark, table_store, limit=5).count()


def test_a_node_table_version_is_written_without_sorting_its_rows_by_node(spark):
    path = tempfile.mkdtemp(prefix="nodestar-versions-")
    rows = spark.createDataFrame([svc(n, i) for i in range(1, 5) for n in ("hq", "west")], schemas.NODE_TABLES["services"])
    versions = writers.NodeTableVersions(spark, path, "services")
    versions.write_all(rows.coalesce(1))
    assert len(versions.read().inputFiles()) == 1
    replaced = writers.replace_node(spark, path, "hq", rows.where("service_id = 1"), "services")
    assert sorted((r.source_node, r.service_id) for r in replaced.collect()) == [("hq", 1)] + [("west", i) for i in range(1, 5)]
