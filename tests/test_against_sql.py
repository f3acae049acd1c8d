"""Each job returns the rows its expected-result SQL states, on the shared tables.

The odd tables carry nulls, repeated rows and repeated keys; sf0.001 is a
clean small scale.
"""

from __future__ import annotations

import os

import pytest

from sqlcheck import assert_matches_sql
from nodestar.plans import (calendar, dashboard, federation, impact, labels, lookups, quality, reads,
                            summaries)
from nodestar.plans import warehouse as wh
from nodestar.streaming import jobs as streaming

CASES = [
    (federation.fed_funds_by_donor, federation.FUNDS_BY_DONOR_SQL, True),
    (federation.fed_project_summary, federation.PROJECT_SUMMARY_SQL, True),
    (federation.fed_service_summary, federation.SERVICE_SUMMARY_SQL, True),
    (federation.fed_beneficiary_counts, federation.BENEFICIARY_COUNTS_SQL, False),
    (federation.fed_kpi, federation.KPI_SQL, False),
    (federation.fed_beneficiaries, federation.BENEFICIARY_LIST_SQL, False),
    (federation.fed_services, federation.SERVICE_LIST_SQL, False),
    (federation.fed_projects, federation.PROJECT_LIST_SQL, False),
    (federation.fed_funds, federation.FUND_LIST_SQL, False),
    (federation.fed_funds_totals, federation.FUNDS_TOTALS_SQL, False),
    (federation.fed_summary_totals, federation.SUMMARY_TOTALS_SQL, False),
    (federation.fed_health_history, federation.HEALTH_HISTORY_SQL, False),
    (federation.fed_list_totals, federation.LIST_TOTALS_SQL, False),
    (impact.project_progress, impact.PROJECT_PROGRESS_SQL, False),
    (impact.donor_impact, impact.DONOR_IMPACT_SQL, False),
    (impact.beneficiary_retention, impact.BENEFICIARY_RETENTION_SQL, False),
    (labels.harmonise_labels, labels.HARMONISE_LABELS_SQL, False),
    (quality.node_violation_counts, quality.VIOLATION_COUNTS_SQL, False),
    (wh.dim_chapter, wh.DIM_CHAPTER_SQL, False),
    (wh.dim_beneficiary, wh.DIM_BENEFICIARY_SQL, False),
    (wh.dim_project, wh.DIM_PROJECT_SQL, False),
    (wh.dim_date, wh.DIM_DATE_SQL, False),
    (wh.fact_services, wh.FACT_SERVICES_SQL, False),
    (wh.fact_funds, wh.FACT_FUNDS_SQL, False),
    (wh.load_rejects, wh.LOAD_REJECTS_SQL, False),
    (wh.warehouse_row_counts, wh.WAREHOUSE_ROW_COUNTS_SQL, False),
    (wh.warehouse_refresh_rerun, wh.WAREHOUSE_REFRESH_RERUN_SQL, False),
    (wh.load_reconciliation, wh.LOAD_RECONCILIATION_SQL, False),
    (wh.load_rejects_by_reason, wh.LOAD_REJECTS_BY_REASON_SQL, False),
    (dashboard.wh_kpi, dashboard.KPI_SQL, False),
    (dashboard.wh_services_by_type, dashboard.SERVICES_BY_TYPE_SQL, True),
    (dashboard.wh_top_donors, dashboard.TOP_DONORS_SQL, True),
    (dashboard.wh_beneficiaries_by_chapter, dashboard.BENEFICIARIES_BY_CHAPTER_SQL, False),
    (dashboard.wh_services_over_time, dashboard.SERVICES_OVER_TIME_SQL, True),
    (dashboard.wh_projects_by_theme, dashboard.PROJECTS_BY_THEME_SQL, False),
    (dashboard.wh_age_groups, dashboard.AGE_GROUPS_SQL, True),
    (dashboard.donor_shares, dashboard.DONOR_SHARES_SQL, True),
    (dashboard.join_fact_date, dashboard.FACT_DATES_SQL, False),
    (dashboard.dashboard_refresh, dashboard.DASHBOARD_REFRESH_SQL, False),
    (reads.filter_active, reads.FILTER_ACTIVE_SQL, False),
    (reads.filter_equals, reads.FILTER_EQUALS_SQL, False),
    (reads.filter_ilike, reads.FILTER_ILIKE_SQL, False),
    (reads.filter_optional_and, reads.FILTER_OPTIONAL_AND_SQL, False),
    (reads.tag_source_node, reads.TAG_SOURCE_NODE_SQL, False),
    (reads.project_conform, reads.PROJECT_CONFORM_SQL, False),
    (reads.node_extract, reads.NODE_EXTRACT_SQL, False),
    (reads.node_routed_scan, reads.NODE_ROUTED_SCAN_SQL, False),
    (reads.federated_scan_tolerant, reads.FEDERATED_SCAN_TOLERANT_SQL, False),
    (reads.federated_scan_strict, reads.FEDERATED_SCAN_STRICT_SQL, False),
    (reads.node_health, reads.NODE_HEALTH_SQL, False),
    (quality.check_primary_key, quality.PRIMARY_KEY_SQL, False),
    (quality.check_not_null, quality.NOT_NULL_SQL, False),
    (quality.check_foreign_key, quality.FOREIGN_KEY_SQL, False),
    (quality.node_validate, quality.NODE_VALIDATE_SQL, False),
    (lookups.lookup_beneficiary_key, lookups.LOOKUP_BENEFICIARY_KEY_SQL, False),
    (lookups.lookup_project_key, lookups.LOOKUP_PROJECT_KEY_SQL, False),
    (lookups.lookup_chapter_key, lookups.LOOKUP_CHAPTER_KEY_SQL, False),
    (lookups.filter_resolved_keys, lookups.FILTER_RESOLVED_KEYS_SQL, False),
    (lookups.dense_surrogate_key, lookups.DENSE_SURROGATE_KEY_SQL, False),
    (summaries.agg_count, summaries.AGG_COUNT_SQL, False),
    (summaries.agg_sum_or_zero, summaries.AGG_SUM_OR_ZERO_SQL, False),
    (summaries.agg_grouped, summaries.AGG_GROUPED_SQL, False),
    (summaries.agg_per_node, summaries.AGG_PER_NODE_SQL, False),
    (summaries.agg_federated_merge, summaries.AGG_FEDERATED_MERGE_SQL, False),
    (summaries.agg_subtotals, summaries.AGG_SUBTOTALS_SQL, False),
    (summaries.agg_group_count, summaries.AGG_GROUP_COUNT_SQL, False),
    (summaries.sort_by_measure, summaries.SORT_BY_MEASURE_SQL, True),
    (summaries.sort_by_keys, summaries.SORT_BY_KEYS_SQL, True),
    (summaries.top_k, summaries.TOP_K_SQL, True),
    (summaries.limit_per_node, summaries.LIMIT_PER_NODE_SQL, False),
    (calendar.age_group, calendar.AGE_GROUP_SQL, False),
    (calendar.date_key, calendar.DATE_KEY_SQL, False),
    (calendar.date_parts, calendar.DATE_PARTS_SQL, False),
    (calendar.date_names, calendar.DATE_NAMES_SQL, False),
    (calendar.week_monday_first, calendar.WEEK_MONDAY_FIRST_SQL, False),
    (calendar.period_label, calendar.PERIOD_LABEL_SQL, False),
    (calendar.currency_convert, calendar.CURRENCY_CONVERT_SQL, False),
    (calendar.derive_strings, calendar.DERIVE_STRINGS_SQL, False),
    (calendar.date_arithmetic, calendar.DATE_ARITHMETIC_SQL, False),
    (streaming.services_stream_monthly_counts, streaming.MONTHLY_COUNTS_SQL, False),
    (streaming.services_stream_month_close, streaming.MONTH_CLOSE_SQL, False),
    (streaming.funds_stream_donor_totals, streaming.DONOR_TOTALS_SQL, False),
    (streaming.services_stream_dedup, streaming.DEDUP_SQL, False),
]


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, scale, job, sql, ordered):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_matches_sql(job(spark, root), root, sql, ordered)


def test_warehouse_refresh_audit_matches_sql(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_matches_sql(wh.warehouse_refresh(spark, root, wh.fresh_warehouse(spark, root, "t")),
                       root, wh.WAREHOUSE_REFRESH_SQL)
