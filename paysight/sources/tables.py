"""Declared schemas and readers for the payments tables.

Every table is read with its declared schema, so no inference job runs and the
Parquet scan prunes columns and pushes filters. A tables folder holds one
``<name>.parquet`` per table.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "merchants": (
        "merchant_id BIGINT, dba_name STRING, mcc STRING, mcc_description STRING, "
        "merchant_segment STRING, risk_tier STRING, country_code STRING, acquiring_region STRING, "
        "onboarded_date DATE, terminal_count INT, contact_email STRING"
    ),
    "payment_products": (
        "product_id INT, product_name STRING, channel STRING, product_family STRING, launched_year INT"
    ),
    "authorisations": (
        "auth_id STRING, merchant_id BIGINT, auth_timestamp TIMESTAMP_NTZ, auth_amount DECIMAL(18,2), "
        "currency_code STRING, entry_mode STRING, auth_result STRING, decline_reason STRING, "
        "card_bin STRING, card_scheme STRING, payment_product_id INT, chargeback_flag BOOLEAN, "
        "chargeback_reason STRING, loaded_at TIMESTAMP_NTZ"
    ),
    "fee_lines": (
        "fee_line_id STRING, auth_id STRING, merchant_id BIGINT, fee_type STRING, fee_category STRING, "
        "fee_amount_eur DECIMAL(18,4), fee_basis_points INT, calculated_on_amount DECIMAL(18,2), "
        "loaded_at TIMESTAMP_NTZ"
    ),
    "merchant_changes": (
        "change_id BIGINT, merchant_id BIGINT, change_type STRING, commit_version BIGINT, "
        "changed_at TIMESTAMP_NTZ, dba_name STRING, merchant_segment STRING, risk_tier STRING, "
        "country_code STRING, acquiring_region STRING, terminal_count INT"
    ),
    "terminal_reports": (
        "report_id BIGINT, file_name STRING, received_at TIMESTAMP_NTZ, payload STRING"
    ),
    "merchant_feedback": (
        "feedback_id STRING, merchant_id BIGINT, feedback_date DATE, rating INT, feedback_theme STRING, "
        "feedback_text STRING, contact_email STRING"
    ),
    "support_cases": (
        "case_id STRING, merchant_id BIGINT, opened_date DATE, case_category STRING, priority STRING, "
        "case_theme STRING, case_text STRING"
    ),
    "evaluation_questions": (
        "question_id STRING, question STRING, expected_answer STRING, expected_tools STRING, "
        "answer_type STRING, trap STRING"
    ),
    "agent_spans": (
        "span_id STRING, run_id STRING, question_id STRING, thread_id STRING, turn INT, span_kind STRING, "
        "tool_name STRING, started_at TIMESTAMP_NTZ, duration_ms BIGINT, input_tokens INT, "
        "output_tokens INT, content STRING"
    ),
    "query_log": (
        "query_id STRING, test_run STRING, warehouse_variant STRING, submitted_at TIMESTAMP_NTZ, "
        "execution_time BIGINT, queued_overload_time BIGINT, total_elapsed_time BIGINT, query_text STRING"
    ),
}

def schema_columns(name: str) -> list[str]:
    """Column names of a table's declared schema, in order."""
    return [part.strip().split(" ")[0] for part in re.split(r",(?![^()]*\))", SCHEMAS[name])]


# The source tables in the order the inventory and profile jobs list them.
SOURCE_TABLES: tuple[str, ...] = (
    "merchants",
    "payment_products",
    "authorisations",
    "fee_lines",
    "merchant_changes",
    "terminal_reports",
    "merchant_feedback",
    "support_cases",
    "evaluation_questions",
    "agent_spans",
    "query_log",
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    columns: Iterable[str] | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Scan one table with its declared schema, optionally projected and previewed."""
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))
    if columns is not None:
        df = df.select(*columns)
    if limit is not None:
        df = df.limit(limit)
    return df
