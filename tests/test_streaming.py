"""Streaming jobs: restart from a checkpoint neither loses nor repeats rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq

from helpers import D, M, ben, chap, fund, make_root, proj, svc
from nodestar import schemas
from nodestar.plans import dashboard
from nodestar.plans import warehouse as wh
from nodestar.sources import as_store
from nodestar.streaming import jobs
from nodestar.streaming.fact_load import IncrementalFacts, start_incremental_load


def _drop(spark, folder, table, rows, name):
    """Land one export file in the stream's folder."""
    os.makedirs(folder, exist_ok=True)
    arrow = spark.createDataFrame(rows, schemas.NODE_TABLES[table]).toArrow()
    pq.write_table(arrow, f"{folder}/{name}.parquet")


def _tmp():
    return tempfile.mkdtemp(prefix="nodestar-stream-")


def test_monthly_counts_survive_restart_and_count_late_rows(spark):
    folder, out, ck = _tmp() + "/in", _tmp(), _tmp()
    _drop(spark, folder, "services", [svc("hq", 1, sdate=D(2021, 5, 1)),
                                      svc("hq", 2, sdate=D(2021, 6, 1))], "a")
    _drop(spark, folder, "services", [svc("hq", 3, sdate=D(2021, 6, 2)),
                                      svc("hq", 3, sdate=D(2021, 6, 2))], "b")
    jobs.services_stream_monthly_counts(spark, folder, out, ck, max_files_per_trigger=1,
                                        folder=folder)
    # a late row for May and a row without a date arrive after a restart
    _drop(spark, folder, "services", [svc("hq", 4, sdate=D(2021, 5, 20)),
                                      svc("west", 1, sdate=None)], "c")
    got = jobs.services_stream_monthly_counts(spark, folder, out, ck, folder=folder)
    assert sorted(tuple(r) for r in got.collect()) == [("hq", 2021, 5, 2), ("hq", 2021, 6, 3)]


def test_donor_totals_survive_restart(spark):
    folder, out, ck = _tmp() + "/in", _tmp(), _tmp()
    _drop(spark, folder, "funds", [fund("hq", 1, donor="A", amount=M(5)),
                                   fund("hq", 2, donor=None)], "a")
    jobs.funds_stream_donor_totals(spark, folder, out, ck, folder=folder)
    _drop(spark, folder, "funds", [fund("hq", 3, donor="A", amount=M(-2)),
                                   fund("hq", 4, donor="B", amount=None)], "b")
    got = jobs.funds_stream_donor_totals(spark, folder, out, ck, folder=folder)
    assert sorted(tuple(r) for r in got.collect()) == [("A", M(3), 2), ("B", M(0), 1)]


def test_dedup_emits_each_distinct_row_once_across_batches_and_restarts(spark):
    folder, out, ck = _tmp() + "/in", _tmp(), _tmp()
    first = [svc("hq", 1), svc("hq", 1), svc("hq", 2, notes=None)]
    _drop(spark, folder, "services", first, "a")
    jobs.services_stream_dedup(spark, folder, out, ck, folder=folder)
    _drop(spark, folder, "services", [svc("hq", 1), svc("hq", 2, stype="other")], "b")
    got = jobs.services_stream_dedup(spark, folder, out, ck, folder=folder)
    assert sorted((r.service_id, r.service_type) for r in got.collect()) == [
        (1, "Food"), (2, "Food"), (2, "other")]


def test_incremental_fact_load_appends_dense_keys_once(spark):
    root = make_root(spark, {
        "chapters": [chap("hq")], "beneficiaries": [ben("hq", 1)], "projects": [proj("hq", 1)],
        "services": [svc("hq", 1)]})
    warehouse = wh.fresh_warehouse(spark, root, "t")
    wh.run_load(spark, root, warehouse)
    folder, ck = _tmp() + "/in", _tmp()
    _drop(spark, folder, "services", [svc("hq", 5), svc("hq", 3), svc("hq", 1)], "a")
    start_incremental_load(spark, root, folder, warehouse, ck).awaitTermination()
    _drop(spark, folder, "services", [svc("hq", 3), svc("hq", 4, bid=99),
                                      svc("hq", 2, sdate=None)], "b")
    start_incremental_load(spark, root, folder, warehouse, ck).awaitTermination()
    target = IncrementalFacts(spark, warehouse)
    facts = sorted((r.service_key, r.service_id) for r in target.facts().collect())
    assert facts == [(1, 1), (2, 3), (3, 5)]
    rejects = {r.local_id: r.reason for r in target.rejects().collect()}
    assert rejects == {4: "unmatched_beneficiary", 2: "null_date"}


def test_aggregates_of_an_empty_stream_are_empty(spark):
    folder = _tmp() + "/in"
    _drop(spark, folder, "funds", [], "a")
    got = jobs.funds_stream_donor_totals(spark, folder, _tmp(), _tmp(), folder=folder)
    assert got.count() == 0 and got.columns == ["donor_name", "total_ksh", "transactions"]


def test_incremental_fund_load_skips_resent_rows(spark):
    root = make_root(spark, {"chapters": [chap("hq")], "projects": [proj("hq", 1)],
                             "funds": [fund("hq", 1)]})
    warehouse = wh.fresh_warehouse(spark, root, "t")
    wh.run_load(spark, root, warehouse)
    folder, ck = _tmp() + "/in", _tmp()
    _drop(spark, folder, "funds", [fund("hq", 1), fund("hq", 2, amount=None),
                                   fund("hq", 3, pid=9)], "a")
    start_incremental_load(spark, root, folder, warehouse, ck, source="funds").awaitTermination()
    target = IncrementalFacts(spark, warehouse, source="funds")
    assert sorted((r.fund_key, r.fund_id, r.amount_ksh) for r in target.facts().collect()) == [
        (1, 1, M(10)), (2, 2, None)]
    assert {r.local_id: r.reason for r in target.rejects().collect()} == {3: "unmatched_project"}


def test_streams_read_tables_of_one_file_and_of_many(spark):
    rows = [svc("hq", 1, sdate=D(2021, 5, 1)), svc("west", 1, sdate=D(2021, 5, 2)), svc("west", 1, sdate=D(2021, 5, 2))]
    one, many, by_node = _tmp(), _tmp(), _tmp()
    _drop(spark, one, "services", rows, "services")
    table = spark.createDataFrame(rows, schemas.NODE_TABLES["services"])
    table.repartition(3).write.parquet(f"{many}/services.parquet")
    table.write.partitionBy("source_node").parquet(f"{by_node}/services.parquet")
    for root in (one, many, by_node):
        assert sorted(map(tuple, jobs.services_stream_monthly_counts(spark, root).collect())) == [
            ("hq", 2021, 5, 1), ("west", 2021, 5, 2)]
        assert jobs.services_stream_dedup(spark, root).count() == 2


def test_two_streams_with_own_checkpoints_both_load_fully(spark):
    root = make_root(spark, {"chapters": [chap("hq")], "beneficiaries": [ben("hq", 1)], "projects": [proj("hq", 1)]})
    warehouse = _tmp()
    wh.run_load(spark, root, warehouse)
    for i in (1, 2):
        folder = _tmp() + "/in"
        _drop(spark, folder, "services", [svc("hq", i)], "a")
        start_incremental_load(spark, root, folder, warehouse, _tmp()).awaitTermination()
    assert IncrementalFacts(spark, warehouse).facts().count() == 2
    # Reports over the warehouse count the rows added since its load.
    assert wh.fact_services(spark, root, warehouse).count() == 2
    assert dashboard.wh_kpi(spark, root, warehouse).first().services == 2


def test_a_replayed_batch_adds_nothing(spark):
    root = make_root(spark, {"chapters": [chap("hq")], "beneficiaries": [ben("hq", 1)], "projects": [proj("hq", 1)]})
    warehouse = _tmp()
    wh.run_load(spark, root, warehouse)
    target = IncrementalFacts(spark, warehouse)
    registry = as_store(spark, root).registry()
    batch = spark.createDataFrame([svc("hq", 1), svc("hq", 2, bid=9)], schemas.NODE_TABLES["services"])
    for _ in range(2):
        target.load_batch(batch, 0, registry, stream="a")
    target.load_batch(batch.limit(0), 1, registry, stream="a")
    assert (target.facts().count(), target.rejects().count(), target.max_key()) == (1, 1, 1)


def test_a_full_load_in_the_middle_of_a_stream_loses_and_repeats_nothing(spark):
    root = make_root(spark, {"chapters": [chap("hq")], "beneficiaries": [ben("hq", 1)], "projects": [proj("hq", 1)],
                             "services": [svc("hq", 1)]})
    warehouse, folder, ck = _tmp(), _tmp() + "/in", _tmp()
    wh.run_load(spark, root, warehouse)

    def arrive(rows, name):
        _drop(spark, folder, "services", rows, name)
        start_incremental_load(spark, root, folder, warehouse, ck).awaitTermination()

    def loaded():
        rows = wh.fact_services(spark, root, warehouse).collect()
        assert sorted(r.service_key for r in rows) == list(range(1, len(rows) + 1))
        return sorted(r.service_id for r in rows)

    arrive([svc("hq", 2), svc("hq", 3), svc("hq", 4, bid=2)], "a")    # nobody has the id 2 yet
    assert loaded() == [1, 2, 3]
    # The node tables have one of the new services by now, and the missing person.
    for table, row in (("services", svc("hq", 2)), ("beneficiaries", ben("hq", 2))):
        spark.createDataFrame([row], schemas.NODE_TABLES[table]).write.mode("append").parquet(f"{root}/{table}.parquet")
    wh.run_load(spark, root, warehouse)
    assert loaded() == [1, 2, 3, 4] and wh.load_rejects(spark, root, warehouse).count() == 0
    arrive([svc("hq", 3), svc("hq", 5)], "b")
    assert loaded() == [1, 2, 3, 4, 5]
    for _ in range(2):
        wh.run_load(spark, root, warehouse)
        assert loaded() == [1, 2, 3, 4, 5]


def test_a_load_published_during_a_batch_gets_its_rows(spark, monkeypatch):
    root = make_root(spark, {"chapters": [chap("hq")], "beneficiaries": [ben("hq", 1)], "projects": [proj("hq", 1)]})
    warehouse = _tmp()
    wh.run_load(spark, root, warehouse)
    target, registry = IncrementalFacts(spark, warehouse), as_store(spark, root).registry()
    append = IncrementalFacts._append

    def load_first(self, *args):
        monkeypatch.setattr(IncrementalFacts, "_append", append)
        wh.run_load(spark, root, warehouse)
        append(self, *args)

    monkeypatch.setattr(IncrementalFacts, "_append", load_first)
    batch = spark.createDataFrame([svc("hq", 1)], schemas.NODE_TABLES["services"])
    target.load_batch(batch, 0, registry, stream="a")
    assert wh.fact_services(spark, root, warehouse).count() == 1
    target.load_batch(batch, 0, registry, stream="a")
    assert wh.fact_services(spark, root, warehouse).count() == 1


def test_month_close_splits_late_arrivals_and_survives_restart(spark):
    root = make_root(spark, {"services": [
        svc("hq", 1, sdate=D(2024, 1, 31)), svc("hq", 1, sdate=D(2024, 1, 31)), svc("hq", 2, sdate=D(2024, 1, 1)),
        svc("hq", 2, sdate=D(2024, 5, 1)), svc("hq", 3, sdate=None), svc("hq", 4, sdate=D(2024, 1, 9)),
        svc("west", 1, sdate=D(2023, 12, 5))]})
    folder, out, ck = _tmp() + "/in", _tmp(), _tmp()

    def arrive(rows, name):
        utc = [(node, i, when.replace(tzinfo=dt.timezone.utc)) for node, i, when in rows]
        os.makedirs(folder, exist_ok=True)
        pq.write_table(spark.createDataFrame(utc, schemas.SERVICE_ARRIVALS).toArrow(), f"{folder}/{name}.parquet")

    close = dt.datetime(2024, 3, 1)
    arrive([("hq", 1, close - dt.timedelta(microseconds=1)), ("hq", 3, close)], "a")
    jobs.services_stream_month_close(spark, root, out, ck, folder=folder)
    arrive([("hq", 2, close), ("west", 1, dt.datetime(2024, 1, 31, 23)), ("west", 7, close)], "b")
    got = jobs.services_stream_month_close(spark, root, out, ck, folder=folder)
    assert sorted(map(tuple, got.collect())) == [("hq", 2024, 1, 1, 1), ("west", 2023, 12, 1, 0)]


def test_dimension_follows_its_node_table(spark):
    tables = {"chapters": [chap("hq")], "beneficiaries": [ben("hq", 1)], "projects": [proj("hq", 1)]}
    root = make_root(spark, tables)
    assert wh.dim_beneficiary(spark, root).count() == 1
    spark.createDataFrame([ben("hq", 2), ben("hq", 3)], schemas.NODE_TABLES["beneficiaries"]).write.mode(
        "append").parquet(f"{root}/beneficiaries.parquet")
    assert wh.dim_beneficiary(spark, root).count() == 3


def test_deduplication_keeps_ids_and_hashes_on_disk_not_rows(spark):
    store = "spark.sql.streaming.stateStore"
    before = spark.conf.get(f"{store}.rocksdb.trackTotalNumberOfRows", None)
    own = jobs.state_on_disk(spark)
    assert own.conf.get(f"{store}.providerClass").endswith("RocksDBStateStoreProvider")
    assert own.conf.get(f"{store}.rocksdb.boundedMemoryUsage") == "true"
    assert own.conf.get("spark.sql.shuffle.partitions") == spark.conf.get("spark.sql.shuffle.partitions")
    assert spark.conf.get(f"{store}.rocksdb.trackTotalNumberOfRows", None) == before
    rows = spark.createDataFrame([(1, "a", None), (1, "a", None), (1, None, "a"), (2, "a", None)],
                                 "service_id long, v string, w string")
    distinct = jobs.distinct_rows(rows)
    assert distinct.count() == 3
    analyzed = distinct._jdf.queryExecution().analyzed().toString()
    assert "Deduplicate" in analyzed and "_hash" in analyzed.split("Deduplicate")[1].splitlines()[0]
