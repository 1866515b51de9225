"""Each job against an independent plain-SQL statement of its result.

The SQL runs in an embedded engine over the same Parquet tables; rows are
compared as bags: keys, counts and amounts exactly, doubles but for their last digits.
"""

from __future__ import annotations

import pytest

from paysight import jobs
from paysight.operators import sql_equivalents as op_sql
from paysight.plans import sql_equivalents as plan_sql

from conftest import assert_same_rows

PAIRS = {
    "volume_by_region": plan_sql.VOLUME_BY_REGION,
    "volume_by_segment": plan_sql.VOLUME_BY_SEGMENT,
    "category_by_region": plan_sql.CATEGORY_BY_REGION,
    "top_categories_per_region": plan_sql.TOP_CATEGORIES_PER_REGION,
    "region_category_pivot": plan_sql.REGION_CATEGORY_PIVOT,
    "merchant_peer_counts": plan_sql.MERCHANT_PEER_COUNTS,
    "fee_breakdown": plan_sql.FEE_BREAKDOWN,
    "product_mix": plan_sql.PRODUCT_MIX,
    "chargeback_rate_by_segment_month": plan_sql.CHARGEBACK_RATE_BY_SEGMENT_MONTH,
    "worst_approval_month": plan_sql.WORST_APPROVAL_MONTH,
    "decline_mix_shift": plan_sql.DECLINE_MIX_SHIFT,
    "weekly_drift": plan_sql.WEEKLY_DRIFT,
    "segment_concentration": plan_sql.SEGMENT_CONCENTRATION,
    "merchant_mix": plan_sql.MERCHANT_MIX,
    "stg_authorisations": plan_sql.STG_AUTHORISATIONS,
    "stg_fee_lines": plan_sql.STG_FEE_LINES,
    "stg_merchants": plan_sql.STG_MERCHANTS,
    "enriched_authorisations": plan_sql.ENRICHED_AUTHORISATIONS,
    "enriched_fee_lines": plan_sql.ENRICHED_FEE_LINES,
    "fact_transactions": plan_sql.FACT_TRANSACTIONS,
    "auth_lookup": plan_sql.AUTH_LOOKUP,
    "fee_economics": plan_sql.FEE_ECONOMICS,
    "volume_by_region_for_role": plan_sql.VOLUME_BY_REGION_FOR_ROLE,
    "net_revenue_by_month": plan_sql.NET_REVENUE_BY_MONTH,
    "approval_rate_by_month": plan_sql.APPROVAL_RATE_BY_MONTH,
    "decline_reasons_by_month": plan_sql.DECLINE_REASONS_BY_MONTH,
    "volume_approval_grid": plan_sql.VOLUME_APPROVAL_GRID,
    "volume_and_fees_by_month": plan_sql.VOLUME_AND_FEES_BY_MONTH,
    "metric_query": plan_sql.METRIC_QUERY,
    "table_inventory": op_sql.TABLE_INVENTORY,
    "null_profile": op_sql.NULL_PROFILE,
    "monitor_coverage_gaps": op_sql.MONITOR_COVERAGE_GAPS,
    "null_monitor": op_sql.NULL_MONITOR,
    "column_profile": op_sql.COLUMN_PROFILE,
    "fanout_audit": op_sql.FANOUT_AUDIT,
    "trace_null_groups": op_sql.TRACE_NULL_GROUPS,
    "repair_null_amounts": op_sql.REPAIR_NULL_AMOUNTS,
    "regional_row_filter": op_sql.REGIONAL_ROW_FILTER,
    "masked_feedback": op_sql.MASKED_FEEDBACK,
    "visibility_report": op_sql.VISIBILITY_REPORT,
    "load_terminal_reports": op_sql.LOAD_TERMINAL_REPORTS,
    "flatten_terminal_events": op_sql.FLATTEN_TERMINAL_EVENTS,
    "terminal_event_summary": op_sql.TERMINAL_EVENT_SUMMARY,
    "firmware_error_rate": op_sql.FIRMWARE_ERROR_RATE,
    "latest_terminal_reports": op_sql.LATEST_TERMINAL_REPORTS,
    "report_file_inventory": op_sql.REPORT_FILE_INVENTORY,
    "feedback_csv_round_trip": op_sql.FEEDBACK_CSV_ROUND_TRIP,
    "stratified_feedback_sample": op_sql.STRATIFIED_FEEDBACK_SAMPLE,
    "feedback_quota_trim": op_sql.FEEDBACK_QUOTA_TRIM,
    "renumber_cases": op_sql.RENUMBER_CASES,
    "sample_feedback": op_sql.SAMPLE_FEEDBACK,
    "inject_nulls": op_sql.INJECT_NULLS,
    "ground_truth_records": op_sql.GROUND_TRUTH_RECORDS,
    "tool_selection_accuracy": op_sql.TOOL_SELECTION_ACCURACY,
    "trace_summary": op_sql.TRACE_SUMMARY,
    "latency_summary": op_sql.LATENCY_SUMMARY,
    "rating_by_theme": op_sql.RATING_BY_THEME,
    "normalise_text": op_sql.NORMALISE_TEXT,
    "text_yield_report": op_sql.TEXT_YIELD_REPORT,
    "ingest_authorisations": op_sql.INGEST_AUTHORISATIONS,
    "ingest_fee_lines": op_sql.INGEST_FEE_LINES,
    "delete_and_restore_region": op_sql.DELETE_AND_RESTORE_REGION,
    "incremental_enrich": plan_sql.ENRICHED_AUTHORISATIONS,
    "incremental_fee_join": plan_sql.FACT_TRANSACTIONS,
    "incremental_event_summary": op_sql.TERMINAL_EVENT_SUMMARY,
    "fee_line_audit": plan_sql.FEE_LINE_AUDIT,
    "daily_approval_anomalies": plan_sql.DAILY_APPROVAL_ANOMALIES,
    "merchant_approval_drop": plan_sql.MERCHANT_APPROVAL_DROP,
}


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_matches_sql(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    assert_same_rows(df, PAIRS[name], sf001)


@pytest.mark.parametrize("name", ["volume_by_region", "load_terminal_reports",
                                  "tool_selection_accuracy", "fee_breakdown", "weekly_drift", "merchant_peer_counts",
                                  "fee_line_audit", "daily_approval_anomalies", "merchant_approval_drop"])
def test_job_matches_sql_on_odd_rows(spark, odd, name):
    df = getattr(jobs, name)(spark, odd)
    assert_same_rows(df, PAIRS[name], odd)
