"""The tested marts: merchant by day, merchant by month, fee economics and the
merchant dimension with lifetime behaviour.

The daily mart is built from attempts only (never joined to fee lines) and is
written once, then read by the monthly and lifetime marts, so the expensive
attempt aggregation runs a single time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysight.functions import exprs as X

DAILY_ATTRS = ["merchant_name", "merchant_segment", "acquiring_region", "mcc_description"]


def merchant_daily(sa: DataFrame, sm: DataFrame) -> DataFrame:
    """Merchant by day: counts, volume and unrounded ``div0`` rates."""
    m = sm.select("merchant_id", *DAILY_ATTRS)
    a = sa.select("merchant_id", "auth_date", "auth_id", "is_approved", "approved_amount", "auth_result", "chargeback_flag")
    g = a.join(m, "merchant_id").groupBy("merchant_id", "auth_date").agg(
        *[F.any_value(c).alias(c) for c in DAILY_ATTRS],
        F.count("auth_id").alias("auth_attempts"),
        F.sum("is_approved").cast("bigint").alias("approved_count"),
        F.sum("approved_amount").cast("decimal(28,2)").alias("processed_volume_eur"),
        X.count_where(X.result_is(X.DECLINED)).alias("declined_count"),
        X.count_where(F.col("chargeback_flag")).alias("chargeback_count"),
    )
    return g.select(
        "merchant_id",
        *DAILY_ATTRS,
        "auth_date",
        "auth_attempts",
        "approved_count",
        "processed_volume_eur",
        "declined_count",
        "chargeback_count",
        X.div0_pct("approved_count", "auth_attempts").alias("approval_rate_pct"),
        X.div0("processed_volume_eur", "approved_count").alias("avg_ticket_eur"),
    )


def merchant_monthly(daily: DataFrame) -> DataFrame:
    """Merchant by month from the daily mart; ratios recomputed from sums."""
    g = daily.groupBy("merchant_id", F.trunc("auth_date", "month").alias("auth_month")).agg(
        *[F.any_value(c).alias(c) for c in DAILY_ATTRS],
        F.sum("auth_attempts").cast("bigint").alias("auth_attempts"),
        F.sum("approved_count").cast("bigint").alias("approved_count"),
        F.sum("declined_count").cast("bigint").alias("declined_count"),
        F.sum("chargeback_count").cast("bigint").alias("chargeback_count"),
        F.sum("processed_volume_eur").cast("decimal(28,2)").alias("processed_volume_eur"),
        F.count_distinct("auth_date").alias("active_days"),
    )
    return g.select(
        "merchant_id",
        *DAILY_ATTRS,
        "auth_month",
        "auth_attempts",
        "approved_count",
        "declined_count",
        "chargeback_count",
        "processed_volume_eur",
        X.div0_pct("approved_count", "auth_attempts").alias("approval_rate_pct"),
        X.div0_pct("chargeback_count", "approved_count").alias("chargeback_rate_pct"),
        X.div0("processed_volume_eur", "approved_count").alias("avg_ticket_eur"),
        F.col("active_days").cast("bigint").alias("active_days"),
    )


def fee_economics(sf: DataFrame, sa: DataFrame) -> DataFrame:
    """Fees per merchant, attempt month, fee type (NULL as 'Unclassified') and category."""
    a = sa.select("auth_id", F.trunc("auth_date", "month").alias("auth_month"))
    f = sf.select(
        "auth_id", "merchant_id", F.coalesce(F.col("fee_type"), F.lit("Unclassified")).alias("fee_type"),
        "fee_category", "fee_amount_eur", "acquirer_revenue_amount", "calculated_on_amount",
    )
    g = f.join(a, "auth_id").groupBy("merchant_id", "auth_month", "fee_type", "fee_category").agg(
        F.count(F.lit(1)).alias("fee_line_count"),
        F.sum("fee_amount_eur").cast("decimal(28,4)").alias("total_fees_eur"),
        F.sum("acquirer_revenue_amount").cast("decimal(28,4)").alias("net_fee_revenue_eur"),
        F.sum("calculated_on_amount").cast("decimal(28,2)").alias("fee_basis_volume_eur"),
    )
    return g.withColumn(
        "effective_rate_bps", X.div0(F.col("total_fees_eur").cast("double") * 10000.0, "fee_basis_volume_eur")
    )


LIFETIME_ATTRS = [
    "merchant_name", "mcc", "mcc_description", "merchant_segment", "risk_tier", "country_code",
    "acquiring_region", "onboarded_date", "tenure_months", "terminal_count",
]


def merchant_lifetime(sm: DataFrame, daily: DataFrame) -> DataFrame:
    """Every merchant, including those with no attempts, with zero-filled lifetime totals."""
    act = daily.groupBy("merchant_id").agg(
        F.sum("auth_attempts").alias("_att"),
        F.sum("approved_count").alias("_app"),
        F.sum("processed_volume_eur").alias("_vol"),
        F.sum("chargeback_count").alias("_cb"),
        F.min("auth_date").alias("first_transaction_date"),
        F.max("auth_date").alias("last_transaction_date"),
        F.lit(True).alias("_seen"),
    )
    j = sm.join(act, "merchant_id", "left")
    return j.select(
        "merchant_id",
        *LIFETIME_ATTRS,
        X.nvl0("_att", "bigint").alias("lifetime_auth_attempts"),
        X.nvl0("_app", "bigint").alias("lifetime_approved_count"),
        X.nvl0("_vol", "decimal(28,2)").cast("decimal(28,2)").alias("lifetime_volume_eur"),
        X.nvl0("_cb", "bigint").alias("lifetime_chargeback_count"),
        "first_transaction_date",
        "last_transaction_date",
        X.div0_pct("_app", "_att").alias("lifetime_approval_rate_pct"),
        F.coalesce(F.col("_seen"), F.lit(False)).alias("has_transacted"),
    )
