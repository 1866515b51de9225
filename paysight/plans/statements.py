"""What each merchant is paid per month, and whether terminal faults explain declines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysight.functions import exprs as X
from paysight.plans.analyses import attempts_once

FEE_COLUMNS = {
    "Interchange": "interchange_eur", "Scheme Fee": "scheme_fees_eur", "Acquirer Margin": "acquirer_margin_eur",
    "Gateway Fee": "gateway_fees_eur",
}


def merchant_statements(auths: DataFrame, fees: DataFrame, merchants: DataFrame) -> DataFrame:
    """One row per merchant and month: volume, every kind of fee and the net payout.

    Fee lines are summed per attempt before they meet it, so both sides are
    grouped by ``auth_id`` once and no attempt is repeated. Unknown amounts add
    nothing and are counted in ``missing_amounts`` and ``unpriced_lines``.
    """
    a = attempts_once(auths, ["merchant_id", "auth_timestamp", "auth_result", "auth_amount"])
    kind = F.col("fee_type")
    other = ~F.coalesce(kind.isin(*FEE_COLUMNS), F.lit(False))
    per_attempt = fees.groupBy("auth_id").agg(
        *[X.sum_where(kind == name, "fee_amount_eur").alias(c) for name, c in FEE_COLUMNS.items()],
        X.sum_where(other, "fee_amount_eur").alias("other_fees_eur"),
        F.count_if(F.col("fee_amount_eur").isNull()).alias("unpriced_lines"),
    )
    approved = X.is_approved()
    fee_columns = [*FEE_COLUMNS.values(), "other_fees_eur"]
    monthly = a.join(per_attempt, "auth_id", "left").groupBy("merchant_id", X.month_start("auth_timestamp").alias("month")).agg(
        F.count_if(approved).alias("approved_count"),
        X.nvl0(X.sum_where(approved, "auth_amount"), "decimal(28,2)").cast("decimal(28,2)").alias("processed_volume_eur"),
        F.count_if(approved & F.col("auth_amount").isNull()).alias("missing_amounts"),
        *[X.nvl0(F.sum(c), "decimal(28,4)").cast("decimal(28,4)").alias(c) for c in fee_columns],
        X.nvl0(F.sum("unpriced_lines"), "bigint").alias("unpriced_lines"),
    )
    taken = sum((F.col(c) for c in fee_columns[1:]), F.col(fee_columns[0]))
    names = merchants.select("merchant_id", F.col("dba_name").alias("merchant_name"))
    return monthly.join(names, "merchant_id", "left").select(
        "merchant_id", "month", "merchant_name", "approved_count", "processed_volume_eur", "missing_amounts", *fee_columns,
        "unpriced_lines", (F.col("processed_volume_eur") - taken).cast("decimal(28,4)").alias("net_payout_eur"),
    )


def approval_by_terminal_health(auths: DataFrame, reports: DataFrame) -> DataFrame:
    """Monthly approval rate of merchants whose terminals reported errors against all others.

    ``reports`` are parsed terminal reports. They are reduced to one row per
    merchant and month before the join, so they never multiply attempts.
    """
    faulty = reports.filter(
        F.exists("events", lambda e: e["severity"] == "error") & F.col("reported_at").isNotNull()
    ).select("merchant_id", X.month_start("reported_at").alias("month"), F.lit(True).alias("_errors")).distinct()
    per_merchant = attempts_once(auths, ["merchant_id", "auth_timestamp", "auth_result"]).groupBy(
        "merchant_id", X.month_start("auth_timestamp").alias("month")
    ).agg(F.count(F.lit(1)).alias("attempts"), F.count_if(X.is_approved()).alias("approved_count"))
    return (
        per_merchant.join(faulty, ["merchant_id", "month"], "left")
        .groupBy("month", F.coalesce("_errors", F.lit(False)).alias("terminal_errors"))
        .agg(F.count("merchant_id").alias("merchants"), F.sum("attempts").alias("attempts"),
             F.sum("approved_count").alias("approved_count"))
        .withColumn("approval_rate_pct", X.round_ratio("approved_count", "attempts", 2, 10, 100))
        .orderBy("month", "terminal_errors")
    )


def merchant_overview(
    merchants: DataFrame, auths: DataFrame, fees: DataFrame, events: DataFrame, feedback: DataFrame, cases: DataFrame
) -> DataFrame:
    """One row per merchant with what each source says of it; ``events`` are flattened terminal events.

    Every source is reduced to one row per merchant before the joins, so none
    repeats the rows of another.
    """
    approved = F.col("auth_result") == F.lit(X.APPROVED)
    trade = attempts_once(auths, ["merchant_id", "auth_result", "auth_amount", "chargeback_flag"]).groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if(approved).alias("approved_count"),
        X.sum_where(approved, "auth_amount").alias("processed_volume_eur"), F.count_if("chargeback_flag").alias("chargeback_count"))
    revenue = fees.filter(F.col("fee_category") == F.lit(X.ACQUIRER_REVENUE)).groupBy("merchant_id").agg(
        F.sum("fee_amount_eur").alias("net_fee_revenue_eur"))
    errors = events.filter(F.col("severity") == "error").groupBy("merchant_id").agg(F.count(F.lit(1)).alias("terminal_errors"))
    comments = feedback.select("feedback_id", "merchant_id", "rating").dropDuplicates(["feedback_id"]).groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("feedback_count"), F.avg("rating").alias("mean_rating"))
    support = cases.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("case_count"), F.count_if(F.upper("priority").rlike("^P[12]")).alias("urgent_cases"))
    out = merchants.select("merchant_id", "dba_name")
    for part in (trade, revenue, errors, comments, support):
        out = out.join(part, "merchant_id", "left")
    types = {"processed_volume_eur": "decimal(28,2)", "net_fee_revenue_eur": "decimal(28,4)"}
    return out.select("merchant_id", "dba_name", *[
        F.col(c) if c == "mean_rating" else X.nvl0(c, types.get(c, "bigint")).cast(types.get(c, "bigint")).alias(c)
        for c in out.columns[2:]
    ])
