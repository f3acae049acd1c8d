"""Physical plans: pushdown, pruning, no Python in the report paths, bounded windows."""

from __future__ import annotations

import os
import re

from nodestar.operators.keys import dense_key
from nodestar.plans import federation, lookups, summaries, warehouse


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_reports_stay_in_the_jvm(spark):
    for job in (federation.fed_funds_by_donor, federation.fed_kpi, federation.fed_beneficiaries,
                federation.fed_beneficiary_counts, summaries.approx_people_reached):
        plan = _plan(job(spark, _root()))
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan, job.__name__


def test_filters_and_columns_reach_the_scan(spark):
    df = federation.fed_projects(spark, _root(), status="active")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,active)]" in plan
    summary = _plan(federation.fed_service_summary(spark, _root()))
    assert "ReadSchema: struct<service_type:string>" in summary


def test_per_node_limit_is_applied_before_the_shuffle(spark):
    plan = _plan(federation.fed_services(spark, _root(), limit=10))
    assert "WindowGroupLimit" in plan


def test_partial_aggregation_before_shuffle(spark):
    plan = _plan(federation.fed_funds_by_donor(spark, _root()))
    assert plan.count("HashAggregate") >= 2


def test_dense_key_has_no_unpartitioned_window_over_rows(spark):
    df = spark.range(0, 1000).selectExpr("id % 3 as node_ord", "id")
    lines = _plan(dense_key(df, "k", ("node_ord", "id"), width=64)).splitlines()
    singles = [i for i, line in enumerate(lines) if "Exchange SinglePartition" in line]
    # the only single-partition step runs over the aggregated bucket counts
    assert singles and all("HashAggregate" in lines[i + 1] for i in singles)


def test_hot_beneficiary_is_split_by_skew_join_and_facts_stay_exact(spark):
    from helpers import ben, chap, make_root, proj, svc

    # one beneficiary receives a third of all services
    services = [svc("hq", i, bid=1 if i % 3 == 0 else 2 + i % 40) for i in range(1, 6001)]
    root = make_root(spark, {
        "chapters": [chap("hq")], "beneficiaries": [ben("hq", i) for i in range(1, 45)],
        "projects": [proj("hq", 1)], "services": services})
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
                "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    saved = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        steps = warehouse.LoadSteps(spark, root)
        picked = warehouse.resolve_services(steps.marked("services"), steps.table("dim_beneficiary"), steps.table(
            "dim_project"), steps.chapters()).select("service_id", "beneficiary_key")
        rows = picked.collect()
        plan = picked._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert "skew=true" in plan
    assert len(rows) == 6000
    assert all(r.beneficiary_key == (1 if r.service_id % 3 == 0 else 2 + r.service_id % 40)
               for r in rows)


def test_a_dimension_reads_only_its_own_table_and_publishes_nothing(spark):
    from helpers import chap, make_root

    root = make_root(spark, {"chapters": [chap("hq"), chap("west")]})
    for table in ("beneficiaries", "projects", "services", "funds", "staff"):
        os.rename(f"{root}/{table}.parquet", f"{root}/{table}.away")
    chapters = warehouse.dim_chapter(spark, root)
    assert [(r.chapter_key, r.source_node) for r in chapters.orderBy("chapter_key").collect()] == [(1, "hq"), (2, "west")]
    assert {r.source_node: r.chapter_key for r in lookups.lookup_chapter_key(spark, root).collect()} == {
        "hq": 1, "west": 2, "coast": None}
    published = warehouse.SnapshotStore(spark, warehouse.default_warehouse(spark, root)).published()
    assert published.count() == 0


def test_donors_of_a_large_project_do_not_repeat_its_people(spark):
    from nodestar.plans import impact

    funds = spark.createDataFrame([("A", 5, 1, "hq"), ("A", 5, 2, "hq"), ("B", 7, 2, "hq"), (None, 1, 1, "hq"), ("C", 2, 3, "hq")],
                                  "donor_name string, amount_ksh int, project_key long, source_node string")
    services = spark.createDataFrame([(1, i) for i in range(1, 201)] + [(2, i) for i in range(101, 301)] * 2,
                                     "project_key long, beneficiary_key long")
    report = impact.donor_impact_of({"fact_funds": funds, "fact_services": services})
    assert {(r.donor_name, r.services, r.people_reached) for r in report.collect()} == {
        ("A", 600, 300), ("B", 400, 200), (None, 200, 200), ("C", 0, 0)}
    assert not re.search(r"keys=\[donor#\d+, beneficiary_key", _plan(report))


def test_resolved_flags_come_straight_from_the_services(spark):
    from helpers import ben, chap, make_root, proj, svc

    root = make_root(spark, {
        "chapters": [chap("hq")], "beneficiaries": [ben("hq", 1)], "projects": [proj("hq", 1)],
        "services": [svc("hq", 1), svc("hq", 1), svc("hq", 2, bid=9), svc("hq", 3), svc("hq", 3, loc="Hill")]})
    flags = lookups.filter_resolved_keys(spark, root)
    assert sorted(map(tuple, flags.collect())) == [("hq", 1, True), ("hq", 2, False)]
    assert any(f"{root}/services.parquet/" in file for file in flags.inputFiles())
    assert not any("/resolved-services" in file for file in flags.inputFiles())


def test_tables_between_the_steps_are_written_with_zstd(spark):
    from helpers import ben, chap, make_root, proj, svc

    root = make_root(spark, {"chapters": [chap("hq")], "beneficiaries": [ben("hq", 1)], "projects": [proj("hq", 1)],
                             "services": [svc("hq", 1)]})
    files = warehouse.LoadSteps(spark, root).resolved("services").inputFiles()
    assert files and all(file.endswith(".zstd.parquet") for file in files)
