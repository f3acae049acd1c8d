"""Edge cases of the reports and the load on small hand-built node tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from helpers import D, M, ben, chap, fund, make_root, proj, svc
from nodestar import schemas
from nodestar.functions.dates import age_group, week_monday_first
from nodestar.functions.money import currency_convert, format_count, format_millions, format_whole
from nodestar.plans import dashboard, federation, summaries
from nodestar.plans import warehouse as wh
from nodestar.sources import NodeNotFound


def test_limit_applies_per_node(spark):
    rows = ([ben("hq", i) for i in (1, 2, 3)] + [ben("west", i) for i in (1, 2, 3)]
            + [ben("coast", 1)] + [ben("coast", 2, active=False)])
    root = make_root(spark, {"beneficiaries": rows})
    out = federation.fed_beneficiaries(spark, root, limit=2)
    got = sorted((r.chapter, r.beneficiary_id) for r in out.collect())
    assert got == [("coast", 1), ("hq", 1), ("hq", 2), ("west", 1), ("west", 2)]
    assert federation.list_total(out).first().total == 5
    with pytest.raises(ValueError):
        federation.fed_beneficiaries(spark, root, limit=1001)
    with pytest.raises(ValueError):
        federation.fed_services(spark, root, limit=501)


def test_null_groups_dropped_in_federated_merge_kept_in_dashboard(spark):
    root = make_root(spark, {
        "chapters": [chap("hq")], "beneficiaries": [ben("hq", 1)], "projects": [proj("hq", 1)],
        "services": [svc("hq", 1, stype="A"), svc("hq", 2, stype="A"), svc("hq", 3, stype=None)]})
    fed = {r.service_type: r["count"] for r in federation.fed_service_summary(spark, root).collect()}
    assert fed == {"A": 2}
    dash = {r.service_type: r["count"] for r in dashboard.wh_services_by_type(spark, root).collect()}
    assert dash == {"A": 2, None: 1}


def test_active_flag_counts(spark):
    rows = [ben("hq", 1, active=True), ben("hq", 2, active=False), ben("hq", 3, active=None)]
    root = make_root(spark, {"beneficiaries": rows, "chapters": [chap("hq")]})
    assert federation.fed_beneficiaries(spark, root).count() == 1
    assert federation.fed_kpi(spark, root).first().total_beneficiaries == 1
    counts = federation.fed_beneficiary_counts(spark, root)
    assert counts.where("level = 'all'").first().total == 3
    assert dashboard.wh_kpi(spark, root).first().beneficiaries == 3


def test_donor_with_two_fund_types(spark):
    root = make_root(spark, {
        "chapters": [chap("hq")], "projects": [proj("hq", 1)],
        "funds": [fund("hq", 1, ftype="grant"), fund("hq", 2, ftype="donation")]})
    assert federation.fed_funds_by_donor(spark, root).count() == 2
    assert dashboard.wh_top_donors(spark, root).count() == 1
    pairs = summaries.agg_group_count(spark, root).first()
    assert (pairs.donor_type_pairs, pairs.donors) == (2, 1)


def test_text_filters_treat_quotes_and_backslashes_as_text(spark):
    rows = [ben("hq", 1, county="Lake Bay"), ben("hq", 2, county="O'Hara"),
            ben("hq", 3, county="a\\b"), ben("hq", 4, county=None)]
    root = make_root(spark, {"beneficiaries": rows})

    def ids(county):
        return sorted(r.beneficiary_id for r in
                      federation.fed_beneficiaries(spark, root, county=county).collect())

    assert ids("KE_b") == [1]
    assert ids("o'h") == [2]
    assert ids("A\\B") == [3]
    assert ids("") == [1, 2, 3, 4]
    assert ids(None) == [1, 2, 3, 4]


def test_unknown_node_is_an_error(spark):
    root = make_root(spark, {"beneficiaries": [ben("hq", 1)]})
    with pytest.raises(NodeNotFound):
        federation.fed_projects(spark, root, chapter="nowhere")
    assert federation.fed_beneficiaries(spark, root, chapter="west").count() == 0


def test_age_bands_by_calendar_year(spark):
    as_of = dt.date(2025, 6, 30)
    births = [D(2008, 12, 31), D(2007, 12, 31), D(1990, 12, 31), D(1989, 12, 31),
              D(1966, 12, 31), D(1965, 12, 31), None, D(2030, 1, 1)]
    df = spark.createDataFrame([(b,) for b in births], "dob date")
    got = [r.g for r in df.select(age_group("dob", as_of).alias("g")).collect()]
    assert got == ["Child (0-17)", "Youth (18-35)", "Youth (18-35)", "Adult (36-59)",
                   "Adult (36-59)", "Elderly (60+)", "Unknown", "Child (0-17)"]


def test_monday_first_weeks(spark):
    days = [D(2020, 1, 1), D(2020, 1, 6), D(2021, 1, 1), D(2024, 12, 30), D(2025, 12, 31)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    assert [r.w for r in df.select(week_monday_first("d").alias("w")).collect()] == [0, 1, 0, 53, 52]


def test_currency_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(M(1.95),), (M(-1.95),), (None,)], "a decimal(15,2)")
    got = [r.usd for r in df.select(currency_convert("a").alias("usd")).collect()]
    assert got == [Decimal("0.02"), Decimal("-0.02"), None]


def test_display_formats(spark):
    df = spark.createDataFrame([(1234567, M(16_949_999.99)), (12, M(-1_234_450_000))],
                               "n bigint, a decimal(25,2)")
    got = df.select(format_count("n").alias("c"), format_millions("a").alias("m"),
                    format_whole("a").alias("u")).collect()
    assert [tuple(r) for r in got] == [("1,234,567", "16.9", "130,385"),
                                       ("12", "-1234.4", "-9,495,769")]


def test_dense_keys_follow_registry_then_id(spark):
    root = make_root(spark, {
        "chapters": [chap("hq"), chap("west"), chap("coast")],
        "beneficiaries": [ben("hq", 5), ben("coast", 1), ben("hq", 1), ben("west", 1)],
        "projects": [proj("hq", 1), proj("west", 1), proj("coast", 1)],
        "services": [svc("west", 1), svc("hq", 1, bid=5), svc("coast", 1)]})
    dims = {(r.source_node, r.beneficiary_id): r.beneficiary_key
            for r in wh.dim_beneficiary(spark, root).collect()}
    assert dims == {("hq", 1): 1, ("hq", 5): 2, ("west", 1): 3, ("coast", 1): 4}
    facts = {r.source_node: (r.service_key, r.beneficiary_key)
             for r in wh.fact_services(spark, root).collect()}
    assert facts == {"hq": (1, 2), "west": (2, 3), "coast": (3, 4)}


def test_dense_keys_do_not_depend_on_bucket_width_or_partitions(spark):
    from nodestar.operators.keys import dense_key
    rows = [(o, i) for o in range(3) for i in range(0, 300, 7)]
    df = spark.createDataFrame(rows, "node_ord bigint, id bigint")
    want = {(o, i): n + 1 for n, (o, i) in enumerate(sorted(rows))}
    for width, parts in [(1, 1), (4, 3), (1 << 20, 7)]:
        got = dense_key(df.repartition(parts), "k", ("node_ord", "id"), width)
        assert {(r.node_ord, r.id): r.k for r in got.collect()} == want


def test_unresolved_services_are_rejected_with_first_reason(spark):
    root = make_root(spark, {
        "chapters": [chap("hq")], "beneficiaries": [ben("hq", 1)], "projects": [proj("hq", 1)],
        "services": [svc("hq", 1), svc("hq", 2, bid=9), svc("hq", 3, sdate=None),
                     svc("hq", 4, sdate=D(2026, 1, 1)), svc("hq", 5),
                     svc("hq", 6, bid=None, pid=7),
                     svc("hq", 7, stype="x"), svc("hq", 7, stype="y"),
                     svc("hq", 8), svc("hq", 8)]})
    wh_dir = wh.fresh_warehouse(spark, root, "t")
    audit = wh.warehouse_refresh(spark, root, wh_dir)
    facts = sorted((r.service_key, r.service_id) for r in wh.fact_services(spark, root, wh_dir).collect())
    assert facts == [(1, 1), (2, 5), (3, 8)]
    rejects = {(r.table_name, r.local_id): r.reason for r in wh.load_rejects(spark, root, wh_dir).collect()}
    assert rejects == {("services", 2): "unmatched_beneficiary", ("services", 3): "null_date",
                       ("services", 4): "date_out_of_range", ("services", 6): "unmatched_beneficiary",
                       ("services", 7): "conflicting_key"}
    loaded = {(r.chapter, r.table_name): r.rows_loaded for r in audit.collect()}
    assert loaded[("hq", "fact_services")] == 3
    assert loaded[("west", "fact_services")] == 0
    recon = {r.table_name: r for r in wh.load_reconciliation(spark, root, wh_dir).collect()
             if r.source_node == "hq"}
    assert recon["services"].distinct_keys == recon["services"].loaded + recon["services"].rejected


def test_largest_chapter_key_wins_and_missing_chapter_rejects(spark):
    root = make_root(spark, {
        "chapters": [chap("hq", 1), chap("hq", 2)],
        "beneficiaries": [ben("hq", 1), ben("west", 1)],
        "projects": [proj("hq", 1), proj("west", 1)],
        "services": [svc("hq", 1), svc("west", 1)]})
    facts = wh.fact_services(spark, root).collect()
    assert [(r.source_node, r.chapter_key) for r in facts] == [("hq", 2)]
    reasons = {r.source_node: r.reason for r in wh.load_rejects(spark, root).collect()}
    assert reasons == {"west": "no_chapter"}


def test_reload_keeps_tables_and_appends_audit(spark):
    root = make_root(spark, {
        "chapters": [chap("hq"), chap("west"), chap("coast")],
        "beneficiaries": [ben(n, 1) for n in ("hq", "west", "coast")],
        "projects": [proj(n, 1) for n in ("hq", "west", "coast")],
        "services": [svc(n, 1) for n in ("hq", "west", "coast")],
        "funds": [fund("hq", 1), fund("west", 1)]})
    counts = {r.table_name: r.row_count for r in wh.warehouse_refresh_rerun(spark, root).collect()}
    assert counts["etl_audit_log"] == 30
    assert counts["fact_services"] == 3 and counts["fact_funds"] == 2 and counts["dim_date"] == 2192
    log = wh.audit_append(spark, root).collect()
    assert len(log) == 15 and len({r.run_id for r in log}) == 1
    assert [r.rows_loaded for r in log if r.chapter == "coast" and r.table_name == "fact_funds"] == [0]


def test_stopped_load_is_never_read(spark):
    root = make_root(spark, {"chapters": [chap("hq")], "beneficiaries": [ben("hq", 1)]})
    wh_dir = wh.fresh_warehouse(spark, root, "t")
    wh.run_load(spark, root, wh_dir)
    first = wh.dim_beneficiary(spark, root, wh_dir).collect()
    with pytest.raises(wh.LoadStopped):
        wh.run_load(spark, root, wh_dir, stop_after="dim_beneficiary")
    assert wh.dim_beneficiary(spark, root, wh_dir).collect() == first
    assert wh.SnapshotStore(spark, wh_dir).audit_log().count() == 15


def test_equal_top_donors_by_name_with_equal_shares(spark):
    funds = [fund("hq", i, donor=f"Donor {chr(ord('a') + i)}", amount=M(5)) for i in range(9)]
    root = make_root(spark, {"chapters": [chap("hq")], "projects": [proj("hq", 1)], "funds": funds})
    shares = dashboard.donor_shares(spark, root).collect()
    assert [r.donor_name for r in shares] == [f"Donor {c}" for c in "abcdefgh"]
    assert all(abs(r.share_pct - 12.5) < 1e-9 for r in shares)


def test_empty_tables_give_zero_totals(spark):
    root = make_root(spark, {})
    counts = federation.fed_beneficiary_counts(spark, root).collect()
    assert [(r.level, r.total) for r in counts] == [("all", 0)]
    kpi = federation.fed_kpi(spark, root).first()
    assert (kpi.total_services, kpi.total_funding_ksh, kpi.chapters_online) == (0, Decimal("0.00"), 3)
    assert [(r.level, r.rows) for r in summaries.agg_subtotals(spark, root).collect()] == [("all", 0)]
    assert dashboard.wh_kpi(spark, root).first().funding_ksh == Decimal("0.00")
    assert summaries.agg_sum_or_zero(spark, root).first().total_ksh == Decimal("0.00")


def test_dim_date_calendar(spark):
    cal = wh.build_dim_date(spark)
    assert cal.count() == 2192
    first = cal.where(F.col("date_key") == 20200101).first()
    assert (first.month_name, first.day_of_week, first.week, first.quarter) == (
        "January", "Wednesday", 0, 1)


def test_federated_and_warehouse_paths_agree_on_clean_data(spark):
    nodes = ["hq", "west", "coast"]
    types = ["Food", "Health", "Food", "Shelter"]
    root = make_root(spark, {
        "chapters": [chap(n) for n in nodes],
        "beneficiaries": [ben(n, i, active=(i % 3 != 0)) for n in nodes for i in range(1, 7)],
        "projects": [proj(n, i, status=("active", "planned")[i % 2], theme=("Health", "Water")[i % 2])
                     for n in nodes for i in range(1, 4)],
        "services": [svc(n, i, bid=1 + i % 6, pid=1 + i % 3, stype=types[i % 4])
                     for n in nodes for i in range(1, 30)],
        "funds": [fund(n, i, pid=1 + i % 3, amount=M(10 * i)) for n in nodes for i in range(1, 5)]})
    fed = {r.service_type: r["count"] for r in federation.fed_service_summary(spark, root).collect()}
    dash = {r.service_type: r["count"] for r in dashboard.wh_services_by_type(spark, root).collect()}
    assert fed == dash
    fed_p = {(r.thematic_area, r.status): r["count"]
             for r in federation.fed_project_summary(spark, root).collect()}
    dash_p = {(r.thematic_area, r.status): r["count"]
              for r in dashboard.wh_projects_by_theme(spark, root).collect()}
    assert fed_p == dash_p
    k_fed, k_wh = federation.fed_kpi(spark, root).first(), dashboard.wh_kpi(spark, root).first()
    assert (k_fed.total_projects, k_fed.total_services, k_fed.total_funding_ksh) == (
        k_wh.projects, k_wh.services, k_wh.funding_ksh)
    assert k_wh.beneficiaries == 18 and k_fed.total_beneficiaries == 12


def test_reconciliation_tells_lost_keys_from_later_ones(spark, monkeypatch):
    root = make_root(spark, {"chapters": [chap("hq")], "projects": [proj("hq", i) for i in (1, 2, 3)]})

    def checked(warehouse):
        rows = wh.load_reconciliation(spark, root, warehouse).where("table_name = 'projects' and source_node = 'hq'")
        return tuple(rows.first())[2:]

    whole, damaged = wh.fresh_warehouse(spark, root, "whole"), wh.fresh_warehouse(spark, root, "damaged")
    wh.run_load(spark, root, whole)
    build = wh.build_dim_project
    monkeypatch.setattr(wh, "build_dim_project", lambda *args: build(*args).where("project_id != 2"))
    wh.run_load(spark, root, damaged)
    later = spark.createDataFrame([proj("hq", 4), proj("hq", 4)], schemas.NODE_TABLES["projects"])
    later.write.mode("append").parquet(f"{root}/projects.parquet")
    assert checked(whole) == (3, 3, 3, 0)
    assert checked(damaged) == (3, 3, 2, 0)


def test_update_reports_what_changed_since_the_last_load(spark):
    people = [ben("hq", 1), ben("hq", 2, county=None), ben("west", 1)]
    first = make_root(spark, {"chapters": [chap("hq")], "beneficiaries": people, "projects": [proj("hq", 1)],
                              "services": [svc("hq", 1), svc("hq", 2, bid=3)]})
    then = make_root(spark, {"chapters": [chap("hq")], "beneficiaries": [ben("hq", 0), *people[:2], ben("hq", 3)],
                             "projects": [proj("hq", 1, status=None)], "services": [svc("hq", 1), svc("hq", 2, bid=3)]})
    warehouse = wh.fresh_warehouse(spark, first, "update")

    def update(root):
        return {(r.chapter, r.table_name): tuple(r)[2:] for r in wh.warehouse_update(spark, root, warehouse).collect()}

    assert update(first)["hq", "dim_beneficiary"] == (2, 0, 0, 0)
    changes = update(then)
    assert changes["hq", "dim_beneficiary"] == (2, 0, 0, 2) and changes["west", "dim_beneficiary"] == (0, 1, 0, 0)
    assert changes["hq", "dim_project"] == (0, 0, 1, 0) and changes["hq", "dim_chapter"] == (0, 0, 0, 1)
    # A service rejected before is loaded once its beneficiary is there.
    assert changes["hq", "fact_services"] == (1, 0, 0, 1) and changes["coast", "fact_funds"] == (0, 0, 0, 0)
    assert len(changes) == 15


def test_an_update_reads_only_changed_nodes_and_equals_a_full_load(spark):
    rows = {"chapters": [chap("hq"), chap("west")], "beneficiaries": [ben("hq", 1), ben("west", 1), ben("west", 1)],
            "projects": [proj("hq", 1), proj("west", 1), proj("west", 2), proj("west", 2, status="x")],
            "services": [svc("hq", 1), svc("west", 1), svc("west", 2, bid=2), svc("west", 3), svc("west", 3, stype="x")],
            "funds": [fund("hq", 1), fund("west", 1)]}
    root = make_root(spark, {}, [(0, "hq"), (1, "west")])
    for table, of_table in rows.items():
        spark.createDataFrame(of_table, schemas.NODE_TABLES[table]).write.mode("overwrite").partitionBy(
            "source_node").parquet(f"{root}/{table}.parquet")
    warehouse = wh.fresh_warehouse(spark, root, "since")
    first = wh.run_load(spark, root, warehouse)
    for table, row in (("services", svc("hq", 0)), ("beneficiaries", ben("hq", 0)), ("funds", fund("hq", 1))):
        spark.createDataFrame([row], schemas.NODE_TABLES[table]).write.mode("append").partitionBy(
            "source_node").parquet(f"{root}/{table}.parquet")
    snaps = wh.SnapshotStore(spark, warehouse)
    update, full = wh.run_load(spark, root, warehouse, since=first), wh.run_load(spark, root, warehouse)
    same = wh.unchanged_nodes(snaps.read("manifest", update), snaps.read("manifest", first))
    assert {t: sorted(nodes) for t, nodes in same.items()} == {
        "chapters": ["hq", "west"], "projects": ["hq", "west"], "beneficiaries": ["west"], "services": ["west"],
        "funds": ["west"]}
    for table in (*schemas.STAR_TABLES, "rejects"):
        a, b = snaps.read(table, update), snaps.read(table, full)
        assert a.count() == b.count() and a.exceptAll(b).count() == 0, table
