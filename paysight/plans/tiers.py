"""The three-tier payments pipeline and its serving tables.

Tier 1 enriches attempts and fee lines with merchant and product attributes.
Tier 2 joins them into a fee-grain fact. Tier 3 aggregates tier 1 by day and
by product; it deliberately reads tier 1, not tier 2, so attempt counts and
volume are never inflated by the three-to-four fee lines per attempt.

Aggregates are split into a *state* (sums, non-NULL counts, min and max) and a
*finish* step that derives ratios, so full rebuilds and incremental merges
share one definition.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysight.functions import exprs as X

ENRICHED_AUTH_COLUMNS = [
    "auth_id", "auth_timestamp", "auth_date", "auth_month", "merchant_id", "merchant_name",
    "merchant_segment", "acquiring_region", "country_code", "mcc", "mcc_description", "risk_tier",
    "payment_product_id", "payment_product_name", "payment_channel", "auth_amount", "auth_result",
    "decline_reason", "entry_mode", "card_scheme", "chargeback_flag", "chargeback_reason",
]

ENRICHED_FEE_COLUMNS = [
    "fee_line_id", "auth_id", "merchant_id", "fee_type", "fee_category", "fee_amount_eur",
    "fee_basis_points", "calculated_on_amount", "auth_date", "auth_month", "entry_mode",
    "card_scheme", "payment_product_id", "merchant_segment", "acquiring_region", "mcc",
]

# What the tiers take from a fee line itself.
FEE_COLUMNS = ENRICHED_FEE_COLUMNS[:8]

FACT_COLUMNS = [
    "fee_line_id", "auth_id", "auth_date", "merchant_id", "merchant_segment", "acquiring_region",
    "payment_product_name", "payment_channel", "auth_result", "auth_amount", "fee_type",
    "fee_category", "fee_amount_eur",
]

LOOKUP_COLUMNS = [
    "auth_id", "auth_timestamp", "auth_date", "merchant_id", "merchant_name", "merchant_segment",
    "acquiring_region", "mcc_description", "payment_product_name", "payment_channel", "auth_amount",
    "auth_result", "decline_reason", "entry_mode", "card_scheme", "chargeback_flag",
]


def merchant_dim(merchants: DataFrame) -> DataFrame:
    """The merchant attributes tier 1 needs, projected before the join."""
    return merchants.select(
        "merchant_id",
        F.col("dba_name").alias("merchant_name"),
        "merchant_segment",
        "acquiring_region",
        "country_code",
        "mcc",
        "mcc_description",
        "risk_tier",
    )


def product_dim(products: DataFrame) -> DataFrame:
    """Payment products keyed for the attempt join.

    The catalogue is a handful of rows, so Spark's size-based broadcast
    threshold turns the join into a broadcast join from the scan's estimated
    size; should it ever grow past the threshold the join shuffles instead.
    """
    return products.select(
        F.col("product_id").alias("payment_product_id"),
        F.col("product_name").alias("payment_product_name"),
        F.col("channel").alias("payment_channel"),
    )


def enrich_attempts(auths: DataFrame, merchants: DataFrame, products: DataFrame, keep_unknown: bool = False) -> DataFrame:
    """Tier 1 over attempts that are already one row per auth_id.

    Attempts of unknown merchants or products drop out. With ``keep_unknown`` they
    stay, and a last column ``known`` tells them from the others. The merchant side is left to the planner (broadcast under the size threshold,
    else a shuffle join whose hot keys AQE splits).
    """
    a = auths.select(
        "auth_id", "merchant_id", "auth_timestamp", "auth_amount", "auth_result", "decline_reason",
        "entry_mode", "card_scheme", "payment_product_id", "chargeback_flag", "chargeback_reason",
    )
    m, p, known = merchant_dim(merchants), product_dim(products), []
    if keep_unknown:
        m, p = m.withColumn("_merchant", F.lit(True)), p.withColumn("_product", F.lit(True))
        known = [(F.col("_merchant").isNotNull() & F.col("_product").isNotNull()).alias("known")]
    how = "left" if keep_unknown else "inner"
    return a.join(m, "merchant_id", how).join(p, "payment_product_id", how).select(
        "auth_id",
        "auth_timestamp",
        F.to_date("auth_timestamp").alias("auth_date"),
        X.month_start("auth_timestamp").alias("auth_month"),
        *ENRICHED_AUTH_COLUMNS[4:],
        *known,
    )


def enriched_authorisations(auths: DataFrame, merchants: DataFrame, products: DataFrame) -> DataFrame:
    """Tier 1: each attempt (auth_id once) with date, month, merchant and product attributes."""
    return enrich_attempts(auths.dropDuplicates(["auth_id"]), merchants, products)


def enrich_fee_lines(fees: DataFrame, auths: DataFrame, merchants: DataFrame) -> DataFrame:
    """Tier 1 over fee lines and attempts that are already one row per key."""
    a = auths.select(
        "auth_id",
        F.to_date("auth_timestamp").alias("auth_date"),
        X.month_start("auth_timestamp").alias("auth_month"),
        "entry_mode",
        "card_scheme",
        "payment_product_id",
    )
    m = merchants.select("merchant_id", "merchant_segment", "acquiring_region", "mcc")
    return fees.select(*FEE_COLUMNS).join(a, "auth_id").join(m, "merchant_id").select(*ENRICHED_FEE_COLUMNS)


def enriched_fee_lines(fees: DataFrame, auths: DataFrame, merchants: DataFrame) -> DataFrame:
    """Tier 1: each fee line with its attempt's date and context and its merchant's attributes."""
    return enrich_fee_lines(fees.dropDuplicates(["fee_line_id"]), auths.dropDuplicates(["auth_id"]), merchants)


def fact_transactions(ef: DataFrame, ea: DataFrame) -> DataFrame:
    """Tier 2: fee-grain fact. ``auth_amount`` repeats per fee line and must not be summed."""
    a = ea.select(
        "auth_id", "merchant_segment", "acquiring_region", "payment_product_name", "payment_channel",
        "auth_result", "auth_amount",
    )
    f = ef.select("fee_line_id", "auth_id", "auth_date", "merchant_id", "fee_type", "fee_category", "fee_amount_eur")
    return f.join(a, "auth_id").select(*FACT_COLUMNS)


def fees_with_attempts(fees: DataFrame, attempts: DataFrame) -> DataFrame:
    """Every fee line with what both fee tables take from its attempt, so that they need one join.

    ``attempts`` are enriched ones with those of unknown merchants or products
    kept. ``known`` is NULL for fee lines whose attempt is missing.
    """
    a = attempts.select(
        "auth_id", "auth_date", "auth_month", "entry_mode", "card_scheme", "payment_product_id",
        F.col("merchant_id").alias("attempt_merchant_id"), "merchant_segment", "acquiring_region", "mcc",
        "payment_product_name", "payment_channel", "auth_result", "auth_amount", "known",
    )
    return fees.select(*FEE_COLUMNS).join(a, "auth_id", "left")


def split_fees(joined: DataFrame, merchants: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Enriched fee lines and fee facts from :func:`fees_with_attempts`.

    A fee line nearly always names the merchant of its attempt, whose attributes
    are there already. Only the others are looked up among the merchants.
    """
    own = F.coalesce(F.col("known") & (F.col("merchant_id") == F.col("attempt_merchant_id")), F.lit(False))
    ready, others = joined.filter(own), joined.filter(~own & F.col("known").isNotNull())
    m = merchants.select("merchant_id", "merchant_segment", "acquiring_region", "mcc")
    looked_up = others.drop("merchant_segment", "acquiring_region", "mcc").join(m, "merchant_id")
    facts = ready.unionByName(others.filter("known").join(m, "merchant_id", "left_semi"))
    return (
        ready.select(*ENRICHED_FEE_COLUMNS).unionByName(looked_up.select(*ENRICHED_FEE_COLUMNS)),
        facts.select(*FACT_COLUMNS),
    )


# ---------------------------------------------------------------------------
# Tier 3: state and finish
# ---------------------------------------------------------------------------

def attempt_state_aggs() -> list:
    """Mergeable per-group sums and counts over enriched attempts."""
    approved = X.is_approved("auth_result")
    return [
        F.count(F.lit(1)).alias("auth_attempts"),
        X.count_where(approved).alias("approved_count"),
        X.count_where(X.result_is(X.DECLINED)).alias("declined_count"),
        X.count_where(X.result_is(X.REFERRED)).alias("referred_count"),
        F.sum(F.when(approved, F.col("auth_amount"))).alias("volume_sum"),
        F.count(F.when(approved, F.col("auth_amount"))).alias("volume_n"),
        X.count_where(F.col("chargeback_flag")).alias("chargeback_count"),
    ]


def fee_state_aggs() -> list:
    revenue = F.col("fee_category") == F.lit(X.ACQUIRER_REVENUE)
    return [
        F.sum("fee_amount_eur").alias("fees_sum"),
        F.count("fee_amount_eur").alias("fees_n"),
        F.sum(F.when(revenue, F.col("fee_amount_eur"))).alias("revenue_sum"),
        F.count(F.when(revenue, F.col("fee_amount_eur"))).alias("revenue_n"),
    ]


def attempt_day_state(ea: DataFrame) -> DataFrame:
    return ea.groupBy("auth_date").agg(*attempt_state_aggs())


def fee_day_state(ef: DataFrame) -> DataFrame:
    return ef.groupBy("auth_date").agg(*fee_state_aggs())


def active_merchants_by_day(ea: DataFrame) -> DataFrame:
    return ea.groupBy("auth_date").agg(F.count_distinct("merchant_id").alias("active_merchants"))


def _nullable_sum(sum_col: str, n_col: str, dtype: str) -> F.Column:
    """A stored sum that is NULL when it summed no non-NULL value."""
    return F.when(F.col(n_col) > 0, F.col(sum_col)).cast(dtype)


def finish_daily(attempts: DataFrame, active: DataFrame, fees: DataFrame) -> DataFrame:
    """Daily metrics from per-day attempt state, distinct merchants and fee state."""
    volume = _nullable_sum("volume_sum", "volume_n", "decimal(28,2)")
    joined = attempts.join(active, "auth_date", "left").join(fees, "auth_date", "left")
    return joined.select(
        "auth_date",
        F.col("auth_attempts").cast("bigint").alias("auth_attempts"),
        F.col("approved_count").cast("bigint").alias("approved_count"),
        F.col("declined_count").cast("bigint").alias("declined_count"),
        F.col("referred_count").cast("bigint").alias("referred_count"),
        X.round_ratio("approved_count", "auth_attempts", 2, 10, 100).alias("approval_rate_pct"),
        volume.alias("processed_volume_eur"),
        X.round_decimal_ratio(volume, "approved_count", 2, 20).alias("average_ticket_eur"),
        F.col("chargeback_count").cast("bigint").alias("chargeback_count"),
        X.round_ratio("chargeback_count", "approved_count", 4, 10, 100).alias("chargeback_rate_pct"),
        F.coalesce(F.col("active_merchants"), F.lit(0)).cast("bigint").alias("active_merchants"),
        _nullable_sum("fees_sum", "fees_n", "decimal(28,4)").alias("total_fees_eur"),
        _nullable_sum("revenue_sum", "revenue_n", "decimal(28,4)").alias("net_fee_revenue_eur"),
    )


def daily_metrics(ea: DataFrame, ef: DataFrame) -> DataFrame:
    """Tier 3: one row per attempt day, each fact aggregated alone before the date join."""
    return finish_daily(attempt_day_state(ea), active_merchants_by_day(ea), fee_day_state(ef))


def product_performance(ea: DataFrame) -> DataFrame:
    """Tier 3: per product and channel over the whole period."""
    state = ea.groupBy("payment_product_name", "payment_channel").agg(
        *attempt_state_aggs(), F.count_distinct("merchant_id").alias("active_merchants")
    )
    return product_performance_from_state(state)


def product_performance_from_state(state: DataFrame) -> DataFrame:
    volume = _nullable_sum("volume_sum", "volume_n", "decimal(28,2)")
    return state.select(
        "payment_product_name",
        "payment_channel",
        F.col("auth_attempts").cast("bigint").alias("auth_attempts"),
        F.col("approved_count").cast("bigint").alias("approved_count"),
        X.round_ratio("approved_count", "auth_attempts", 2, 10, 100).alias("approval_rate_pct"),
        volume.alias("processed_volume_eur"),
        X.round_decimal_ratio(volume, "approved_count", 2, 20).alias("average_ticket_eur"),
        F.col("chargeback_count").cast("bigint").alias("chargeback_count"),
        X.round_ratio("chargeback_count", "approved_count", 4, 10, 100).alias("chargeback_rate_pct"),
        F.coalesce(F.col("active_merchants"), F.lit(0)).cast("bigint").alias("active_merchants"),
    )


MERCHANT_ATTRS = ["merchant_name", "merchant_segment", "acquiring_region", "risk_tier", "country_code", "mcc_description"]


def merchant_state(ea: DataFrame) -> DataFrame:
    """Per-merchant mergeable state; attributes ride along as any_value (they depend on the key)."""
    return ea.groupBy("merchant_id").agg(
        *[F.any_value(c).alias(c) for c in MERCHANT_ATTRS],
        *attempt_state_aggs(),
        F.min("auth_date").alias("first_auth_date"),
        F.max("auth_date").alias("last_auth_date"),
    )


def finish_merchant_summary(state: DataFrame) -> DataFrame:
    volume = _nullable_sum("volume_sum", "volume_n", "decimal(28,2)")
    return state.select(
        "merchant_id",
        *MERCHANT_ATTRS,
        F.col("auth_attempts").cast("bigint").alias("auth_attempts"),
        F.col("approved_count").cast("bigint").alias("approved_count"),
        X.round_ratio("approved_count", "auth_attempts", 2, 10, 100).alias("approval_rate_pct"),
        volume.alias("processed_volume_eur"),
        X.round_decimal_ratio(volume, "approved_count", 2, 20).alias("average_ticket_eur"),
        F.col("chargeback_count").cast("bigint").alias("chargeback_count"),
        "first_auth_date",
        "last_auth_date",
    )


def merchant_summary(ea: DataFrame) -> DataFrame:
    """Serving table: one row per transacting merchant."""
    return finish_merchant_summary(merchant_state(ea))


def auth_lookup(ea: DataFrame, keys: Iterable[str] | None = None, spark: SparkSession | None = None) -> DataFrame:
    """Sixteen-column serving projection, optionally answering a batch of key lookups.

    The range of the keys reaches the Parquet scan and its statistics on a
    table sorted by auth_id; a semi join then keeps the keys asked for.
    """
    proj = ea.select(*LOOKUP_COLUMNS)
    if keys is None:
        return proj
    wanted = sorted(set(keys))
    if not wanted:
        return proj.filter(F.lit(False))
    session = spark or proj.sparkSession
    key_df = session.createDataFrame([(k,) for k in wanted], "auth_id STRING")
    return proj.filter(F.col("auth_id").between(wanted[0], wanted[-1])).join(key_df, "auth_id", "left_semi")
