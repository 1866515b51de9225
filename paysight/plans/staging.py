"""Staging models: typed, lightly derived views of the raw tables.

They are lazy DataFrames; Catalyst folds them into whatever reads them, so the
column pruning and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysight.functions import exprs as X

DEFAULT_AS_OF = dt.date(2025, 9, 30)


def stg_authorisations(auths: DataFrame, keep_copies: bool = False) -> DataFrame:
    """One row per auth_id with date, month number, approval flag and approved amount.

    ``keep_copies`` keeps re-delivered rows, as the mart tests expect to see them.
    """
    a = auths if keep_copies else auths.dropDuplicates(["auth_id"])
    is_app = F.when(X.is_approved("auth_result"), F.lit(1)).otherwise(F.lit(0))
    return a.select(
        "auth_id",
        "merchant_id",
        "payment_product_id",
        "auth_timestamp",
        F.to_date("auth_timestamp").alias("auth_date"),
        F.month("auth_timestamp").cast("int").alias("auth_month"),
        "auth_amount",
        "auth_result",
        "decline_reason",
        "entry_mode",
        "card_scheme",
        "chargeback_flag",
        "chargeback_reason",
        is_app.alias("is_approved"),
        F.when(X.is_approved("auth_result"), F.col("auth_amount"))
        .otherwise(F.lit(0).cast("decimal(18,2)"))
        .alias("approved_amount"),
    )


def stg_fee_lines(fees: DataFrame, keep_copies: bool = False) -> DataFrame:
    """One row per fee_line_id with the acquirer's retained revenue.

    Revenue is 0 for exactly 'Pass-through', otherwise the fee amount, so a
    NULL or unknown category counts as revenue here. ``keep_copies`` keeps re-delivered rows.
    """
    f = fees if keep_copies else fees.dropDuplicates(["fee_line_id"])
    return f.select(
        "fee_line_id",
        "auth_id",
        "merchant_id",
        "fee_type",
        "fee_category",
        "fee_amount_eur",
        "fee_basis_points",
        "calculated_on_amount",
        F.when(F.col("fee_category") == F.lit(X.PASS_THROUGH), F.lit(0).cast("decimal(18,4)"))
        .otherwise(F.col("fee_amount_eur"))
        .alias("acquirer_revenue_amount"),
    )


def stg_merchants(merchants: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Merchants with ``merchant_name`` and tenure in calendar months at ``as_of``."""
    as_of_col = F.lit(str(as_of)).cast("date")
    return merchants.select(
        "merchant_id",
        F.col("dba_name").alias("merchant_name"),
        "mcc",
        "mcc_description",
        "merchant_segment",
        "risk_tier",
        "country_code",
        "acquiring_region",
        "onboarded_date",
        "terminal_count",
        X.tenure_months("onboarded_date", as_of_col).alias("tenure_months"),
    )


def stg_payment_products(products: DataFrame) -> DataFrame:
    return products.select("product_id", "product_name", "channel", "product_family", "launched_year")
