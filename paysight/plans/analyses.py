"""Payments analyses over attempts, merchants, products and fee lines.

Every analysis filters and projects before it de-duplicates re-delivered
attempts (rows sharing an auth_id are identical copies, so filtering first is
exact and shrinks the shuffle), aggregates each fact at its own grain, and only
then joins or windows the small aggregated result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysight.functions import exprs as X

MCC_CODES = ["5812", "5814", "5411", "7230", "8999", "5999", "5813", "5541", "5912", "7997"]


def attempts_once(auths: DataFrame, columns: list[str], approved_only: bool = False) -> DataFrame:
    """Project, optionally keep exact approvals, then keep one row per auth_id."""
    df = auths
    if approved_only:
        df = df.filter(F.col("auth_result") == F.lit(X.APPROVED))
    cols = ["auth_id"] + [c for c in columns if c != "auth_id"]
    return df.select(*cols).dropDuplicates(["auth_id"])


def volume_by_region(auths: DataFrame, merchants: DataFrame) -> DataFrame:
    """Processed volume and approved count per acquiring region, highest volume first."""
    a = attempts_once(auths, ["merchant_id", "auth_amount"], approved_only=True)
    m = merchants.select("merchant_id", "acquiring_region")
    return (
        a.join(m, "merchant_id")
        .groupBy("acquiring_region")
        .agg(
            F.count(F.lit(1)).alias("transaction_count"),
            F.sum("auth_amount").cast("decimal(28,2)").alias("processed_volume_eur"),
        )
        .orderBy(F.col("processed_volume_eur").desc_nulls_last(), F.col("acquiring_region").asc_nulls_last())
    )


def category_by_region(auths: DataFrame, merchants: DataFrame) -> DataFrame:
    """Approved count, active merchants, volume and plain mean ticket per region and category."""
    a = attempts_once(auths, ["merchant_id", "auth_amount"], approved_only=True)
    m = merchants.select("merchant_id", "acquiring_region", "mcc_description")
    return (
        a.join(m, "merchant_id")
        .groupBy("acquiring_region", "mcc_description")
        .agg(
            F.count(F.lit(1)).alias("approved_transactions"),
            F.count_distinct("merchant_id").alias("active_merchants"),
            F.sum("auth_amount").alias("_vol"),
            F.count("auth_amount").alias("_n"),
        )
        .select(
            "acquiring_region",
            "mcc_description",
            "approved_transactions",
            "active_merchants",
            X.round_half_up("_vol", 2, 28).alias("approved_volume_eur"),
            X.round_decimal_ratio("_vol", "_n", 2, 20).alias("average_ticket_eur"),
        )
    )


def top_k_per_group(df: DataFrame, by: list[str], order: list, k: int, rank_col: str = "rank") -> DataFrame:
    """The first k rows of each group under ``order``; Spark plans it as a per-group limit."""
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).filter(F.col(rank_col) <= k)


def top_categories_per_region(auths: DataFrame, merchants: DataFrame, k: int = 3) -> DataFrame:
    cats = category_by_region(auths, merchants)
    ranked = top_k_per_group(
        cats,
        ["acquiring_region"],
        [F.col("approved_volume_eur").desc_nulls_last(), F.col("mcc_description").asc_nulls_last()],
        k,
    )
    return ranked.select("acquiring_region", "rank", "mcc_description", "approved_volume_eur", "average_ticket_eur")


def region_category_pivot(auths: DataFrame, merchants: DataFrame, codes: list[str] = MCC_CODES) -> DataFrame:
    """Approved volume with one row per region and one column per listed category code.

    A fixed column list makes this a single aggregation with one conditional
    sum per code (what a pivot with given values compiles to), so regions whose
    merchants carry only unlisted codes still get their row.
    """
    a = attempts_once(auths, ["merchant_id", "auth_amount"], approved_only=True)
    m = merchants.select("merchant_id", "acquiring_region", "mcc")
    return (
        a.join(m, "merchant_id")
        .groupBy("acquiring_region")
        .agg(*[
            F.sum(F.when(F.col("mcc") == F.lit(c), F.col("auth_amount"))).cast("decimal(28,2)").alias(f"v_{c}")
            for c in codes
        ])
    )


def merchant_peer_counts(auths: DataFrame, merchants: DataFrame) -> DataFrame:
    """Size of the attempt-to-peer-merchant self-join and distinct attempts it reaches.

    The join is never materialised: each merchant row's peer count is the size
    of its (region, category) group, so the join size is a sum of counts.
    Repeated attempt rows and repeated merchant rows multiply as they would in
    the join itself.
    """
    m = merchants.select("merchant_id", "acquiring_region", "mcc_description")
    groups = (
        m.filter(F.col("acquiring_region").isNotNull() & F.col("mcc_description").isNotNull())
        .groupBy("acquiring_region", "mcc_description")
        .agg(F.count(F.lit(1)).alias("peers"))
    )
    per_merchant = (
        m.join(groups, ["acquiring_region", "mcc_description"], "left")
        .groupBy("merchant_id")
        .agg(F.sum(F.coalesce(F.col("peers"), F.lit(0))).alias("weight"))
    )
    a = auths.select("auth_id", "merchant_id")
    joined = a.join(per_merchant, "merchant_id").filter(F.col("weight") > 0)
    return joined.agg(
        F.coalesce(F.sum("weight"), F.lit(0)).cast("bigint").alias("joined_rows"),
        F.count_distinct("auth_id").cast("bigint").alias("distinct_attempts"),
    )


def fee_breakdown(fees: DataFrame) -> DataFrame:
    """Lines, NULL amounts, total fees and retained revenue per fee type and category."""
    f = fees.select("fee_line_id", "fee_type", "fee_category", "fee_amount_eur").dropDuplicates(["fee_line_id"])
    revenue = F.col("fee_category") == F.lit(X.ACQUIRER_REVENUE)
    return (
        f.groupBy("fee_type", "fee_category")
        .agg(
            F.count(F.lit(1)).alias("fee_lines"),
            F.count_if(F.col("fee_amount_eur").isNull()).alias("null_amounts"),
            F.sum("fee_amount_eur").cast("decimal(28,4)").alias("total_fees_eur"),
            X.sum_where(revenue, "fee_amount_eur").cast("decimal(28,4)").alias("revenue_eur"),
        )
        .orderBy(F.col("fee_lines").desc(), F.col("fee_type").asc_nulls_last(), F.col("fee_category").asc_nulls_last())
    )


def share_of_total(df: DataFrame, count_col: str, out: str, scale: int = 2, by: list[str] | None = None) -> DataFrame:
    """``round(100 * count / total, scale)`` over an already aggregated (small) frame."""
    w = Window.partitionBy(*(by or []))
    return df.withColumn(out, X.round_ratio(F.col(count_col), F.sum(count_col).over(w), scale, 10, 100))


def product_mix(auths: DataFrame, products: DataFrame) -> DataFrame:
    """Attempts and share of all joined attempts per product and channel."""
    a = attempts_once(auths, ["payment_product_id"])
    p = products.select(F.col("product_id").alias("payment_product_id"), "product_name", "channel")
    counts = a.join(p, "payment_product_id").groupBy("product_name", "channel").agg(F.count(F.lit(1)).alias("attempts"))
    return share_of_total(counts, "attempts", "share_pct").orderBy(
        F.col("attempts").desc(), "product_name", "channel"
    )


def chargeback_rate_by_segment_month(auths: DataFrame, merchants: DataFrame) -> DataFrame:
    a = attempts_once(auths, ["merchant_id", "auth_timestamp", "auth_result", "chargeback_flag"])
    m = merchants.select("merchant_id", "merchant_segment")
    return (
        a.join(m, "merchant_id")
        .groupBy("merchant_segment", X.month_start("auth_timestamp").alias("auth_month"))
        .agg(
            X.count_where(X.is_approved()).alias("approved_count"),
            X.count_where(F.col("chargeback_flag")).alias("chargeback_count"),
        )
        .withColumn("chargeback_rate_pct", X.pct("chargeback_count", "approved_count"))
    )


def monthly_approval(auths: DataFrame) -> DataFrame:
    a = attempts_once(auths, ["auth_timestamp", "auth_result"])
    return a.groupBy(X.month_start("auth_timestamp").alias("auth_month")).agg(
        F.count(F.lit(1)).alias("attempts"), X.count_where(X.is_approved()).alias("approved")
    )


def worst_approval_month(auths: DataFrame) -> DataFrame:
    """The lowest-rate month and its gap to the pooled rate of all other months."""
    months = monthly_approval(auths)
    everything = Window.partitionBy()
    scored = (
        months.withColumn("approval_rate_pct", X.pct("approved", "attempts"))
        .withColumn("other_rate_pct", X.pct(
            F.sum("approved").over(everything) - F.col("approved"),
            F.sum("attempts").over(everything) - F.col("attempts"),
        ))
        .withColumn("_pos", F.row_number().over(
            Window.partitionBy().orderBy(F.col("approval_rate_pct").asc_nulls_last(), F.col("auth_month").asc_nulls_last())
        ))
    )
    return scored.filter(F.col("_pos") == 1).select(
        "auth_month",
        "approval_rate_pct",
        "other_rate_pct",
        (F.col("approval_rate_pct") - F.col("other_rate_pct")).alias("gap_points"),
    )


def decline_mix_shift(auths: DataFrame, month: str = "2025-08") -> DataFrame:
    """Each decline reason's share in one month against all other months."""
    period = F.lit(f"{month}-01").cast("date")
    a = attempts_once(auths.filter(F.col("decline_reason").isNotNull()), ["auth_timestamp", "decline_reason"])
    in_period = X.month_start("auth_timestamp") == period
    counts = a.groupBy("decline_reason").agg(
        F.count_if(in_period).alias("_in"), F.count_if(~in_period).alias("_out")
    )
    everything = Window.partitionBy()
    return (
        counts.select(
            "decline_reason",
            F.coalesce(X.pct("_in", F.sum("_in").over(everything)), F.lit(0.0)).alias("period_share_pct"),
            F.coalesce(X.pct("_out", F.sum("_out").over(everything)), F.lit(0.0)).alias("other_share_pct"),
        )
        .withColumn("change_points", F.col("period_share_pct") - F.col("other_share_pct"))
        .orderBy(F.col("change_points").desc(), "decline_reason")
    )


def weekly_drift(auths: DataFrame, fees: DataFrame, weeks: int = 4, points: float = 5.0) -> DataFrame:
    """Weekly volume, approval and net revenue with decline-reason drift flags.

    The dense week-by-reason grid is built on the aggregated weekly table: the
    set of reasons rides along as an array and is exploded per week, so no
    raw rows are ever paired.
    """
    a = attempts_once(auths, ["auth_timestamp", "auth_result", "auth_amount", "decline_reason"]).withColumn(
        "week_start", X.week_start("auth_timestamp")
    )
    week_totals = a.groupBy("week_start").agg(
        F.sum(F.when(X.is_approved(), F.col("auth_amount"))).cast("decimal(28,2)").alias("processed_volume_eur"),
        X.pct(X.count_where(X.is_approved()), F.count(F.lit(1))).alias("approval_rate_pct"),
        F.count("decline_reason").alias("_reasoned"),
    )
    reason_counts = (
        a.filter(F.col("decline_reason").isNotNull())
        .groupBy("week_start", "decline_reason")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    f = fees.filter(F.col("fee_category") == F.lit(X.ACQUIRER_REVENUE)).select(
        "fee_line_id", "auth_id", "fee_amount_eur"
    ).dropDuplicates(["fee_line_id"])
    revenue = (
        f.join(a.select("auth_id", "week_start"), "auth_id")
        .groupBy("week_start")
        .agg(F.sum("fee_amount_eur").cast("decimal(28,4)").alias("net_revenue_eur"))
    )
    week_reasons = reason_counts.groupBy("week_start").agg(F.collect_list("decline_reason").alias("_seen"))
    per_week = week_totals.join(revenue, "week_start", "left").join(week_reasons, "week_start", "left")
    # The per-week table has one row per calendar week, so gathering every
    # reason seen in any week over it is a window over a few dozen rows.
    every_week = Window.partitionBy()
    grid = (
        per_week.withColumn(
            "_reasons",
            F.array_sort(F.array_distinct(F.flatten(F.collect_list(
                F.coalesce(F.col("_seen"), F.array().cast("array<string>"))
            ).over(every_week)))),
        )
        .select("*", F.explode("_reasons").alias("decline_reason"))
        .drop("_reasons", "_seen")
        .join(reason_counts, ["week_start", "decline_reason"], "left")
    )
    w = Window.partitionBy("decline_reason").orderBy("week_start")
    prev = w.rowsBetween(-weeks, -1)
    shared = grid.withColumn(
        "share_pct",
        F.coalesce(X.pct(F.coalesce(F.col("_n"), F.lit(0)), "_reasoned"), F.lit(0.0)),
    )
    with_base = shared.withColumn(
        "baseline_pct",
        F.when(F.count(F.lit(1)).over(prev) >= weeks, F.avg("share_pct").over(prev)),
    )
    return with_base.select(
        "week_start",
        "decline_reason",
        "processed_volume_eur",
        "approval_rate_pct",
        "net_revenue_eur",
        "share_pct",
        "baseline_pct",
        F.coalesce(F.abs(F.col("share_pct") - F.col("baseline_pct")) > F.lit(points), F.lit(False)).alias("flagged"),
    )


def segment_concentration(auths: DataFrame, merchants: DataFrame) -> DataFrame:
    """Share of merchants against share of processed volume per segment."""
    m = merchants.select("merchant_id", "merchant_segment")
    base = m.groupBy("merchant_segment").agg(F.count(F.lit(1)).alias("merchants"))
    a = attempts_once(auths, ["merchant_id", "auth_amount"], approved_only=True)
    vol = a.join(m, "merchant_id").groupBy("merchant_segment").agg(F.sum("auth_amount").alias("_vol"))
    everything = Window.partitionBy()
    joined = base.join(vol, base["merchant_segment"].eqNullSafe(vol["merchant_segment"]), "left").select(
        base["merchant_segment"], "merchants", F.coalesce(F.col("_vol"), F.lit(0).cast("decimal(28,2)")).alias("_vol")
    )
    return joined.select(
        "merchant_segment",
        F.col("merchants").cast("bigint").alias("merchants"),
        X.pct("merchants", F.sum("merchants").over(everything)).alias("merchant_share_pct"),
        F.col("_vol").cast("decimal(28,2)").alias("processed_volume_eur"),
        X.pct("_vol", F.sum("_vol").over(everything)).alias("volume_share_pct"),
        X.ratio("_vol", "merchants").alias("volume_per_merchant"),
    )


def merchant_mix(merchants: DataFrame, dimensions: tuple[str, ...] = ("merchant_segment", "country_code", "mcc", "risk_tier")) -> DataFrame:
    """Share of merchants per stored value of each dimension, in one scan."""
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value")) for d in dimensions])
    counts = (
        merchants.select(F.inline(pairs))
        .groupBy("dimension", "value")
        .agg(F.count(F.lit(1)).alias("merchants"))
    )
    return share_of_total(counts, "merchants", "share_pct", by=["dimension"])


def fee_line_audit(fees: DataFrame) -> DataFrame:
    """Fee lines per type and category re-checked against their basis points.

    A line priced in basis points should carry ``round(amount * bps / 10000, 4)``
    (half up). The check is done in exact decimal arithmetic; flat-priced lines
    and lines missing an input are counted but not rated.
    """
    rated = (F.col("fee_basis_points").isNotNull() & F.col("calculated_on_amount").isNotNull()
             & F.col("fee_amount_eur").isNotNull())
    expected = F.round(F.col("calculated_on_amount").cast("decimal(20,2)") * F.col("fee_basis_points").cast("decimal(10,0)")
                       / F.lit(10000).cast("decimal(10,0)"), 4)
    diff = F.abs(F.col("fee_amount_eur") - expected)
    mismatch = rated & (diff != 0)
    return (
        fees.groupBy("fee_type", "fee_category")
        .agg(
            F.count(F.lit(1)).alias("fee_lines"),
            X.count_where(rated).alias("rated_lines"),
            X.count_where(mismatch).alias("mismatched_lines"),
            X.count_where(F.col("fee_amount_eur").isNull()).alias("null_fee_amounts"),
            F.coalesce(F.sum(F.when(mismatch, diff)), F.lit(0)).cast("decimal(28,4)").alias("abs_difference_eur"),
        )
        .orderBy(F.col("mismatched_lines").desc(), F.col("fee_type").asc_nulls_last(), F.col("fee_category").asc_nulls_last())
    )


def daily_approval_anomalies(auths: DataFrame, window_days: int = 28, threshold: float = 3.0) -> DataFrame:
    """Each day's approval rate against the mean and spread of the preceding days.

    A day is an anomaly when its rate lies more than ``threshold`` standard
    deviations below the mean of the daily rates in the ``window_days`` calendar
    days before it. The window runs over the per-day aggregate, one row per
    day, so its single ordered partition stays small however large the
    attempts table grows.
    """
    a = attempts_once(auths, ["auth_timestamp", "auth_result"])
    days = a.groupBy(F.to_date("auth_timestamp").alias("auth_date")).agg(
        F.count(F.lit(1)).alias("auth_attempts"),
        X.count_where(X.is_approved()).alias("approved_count"),
    ).withColumn("approval_rate_pct", X.pct("approved_count", "auth_attempts")).withColumn(
        "_day", F.datediff(F.col("auth_date"), F.lit("1970-01-01").cast("date")))
    before = Window.orderBy("_day").rangeBetween(-window_days, -1)
    scored = (
        days.withColumn("trailing_mean_pct", F.avg("approval_rate_pct").over(before))
        .withColumn("trailing_stddev_pct", F.stddev_samp("approval_rate_pct").over(before))
        .withColumn("z_score", F.try_divide(F.col("approval_rate_pct") - F.col("trailing_mean_pct"),
                                            F.when(F.col("trailing_stddev_pct") > 0, F.col("trailing_stddev_pct"))))
    )
    return scored.select(
        "auth_date", "auth_attempts", "approved_count", "approval_rate_pct", "trailing_mean_pct",
        "trailing_stddev_pct", "z_score",
        F.coalesce(F.col("z_score") < F.lit(-threshold), F.lit(False)).alias("is_anomaly"),
    ).orderBy("auth_date")


def merchant_approval_drop(auths: DataFrame, merchants: DataFrame, month: str = "2025-08",
                           min_attempts: int = 20, k: int = 20) -> DataFrame:
    """The k merchants whose approval rate fell most in one month against their other months.

    Only merchants with at least ``min_attempts`` attempts both in the month
    and outside it are ranked, so a handful of declines cannot top the list.
    One grouped pass over the attempts gives both rates per merchant; the
    final ordering keeps only k rows per task before merging.
    """
    period = F.lit(f"{month}-01").cast("date")
    a = attempts_once(auths, ["merchant_id", "auth_timestamp", "auth_result"])
    inside = X.month_start("auth_timestamp") == period
    approved = X.is_approved()
    per = a.groupBy("merchant_id").agg(
        X.count_where(inside).alias("month_attempts"),
        X.count_where(inside & approved).alias("month_approved"),
        X.count_where(~inside).alias("other_attempts"),
        X.count_where(~inside & approved).alias("other_approved"),
    ).filter((F.col("month_attempts") >= min_attempts) & (F.col("other_attempts") >= min_attempts))
    scored = per.select(
        "merchant_id", "month_attempts", "other_attempts",
        X.pct("month_approved", "month_attempts").alias("month_rate_pct"),
        X.pct("other_approved", "other_attempts").alias("other_rate_pct"),
    ).withColumn("drop_points", F.col("other_rate_pct") - F.col("month_rate_pct"))
    m = merchants.select("merchant_id", "dba_name", "merchant_segment", "acquiring_region", "mcc_description")
    return (
        scored.join(m, "merchant_id", "left")
        .orderBy(F.col("drop_points").desc(), F.col("merchant_id").asc())
        .limit(k)
        .select("merchant_id", "dba_name", "merchant_segment", "acquiring_region", "mcc_description",
                "month_attempts", "month_rate_pct", "other_attempts", "other_rate_pct", "drop_points")
    )


DIP_MERCHANT_ATTRIBUTES = ("merchant_segment", "acquiring_region", "country_code", "mcc", "risk_tier")
DIP_ATTEMPT_ATTRIBUTES = ("entry_mode", "card_scheme", "payment_product_id")


def approval_dip_drivers(auths: DataFrame, merchants: DataFrame, month: str = "2025-08") -> DataFrame:
    """How much each attribute value adds to one month's change in the approval rate, in points.

    The rate effect is what the value's own rate changed; the mix effect comes
    from its share of attempts, at the rate it has in other months. Over the
    values of an attribute both add up to the whole change.
    """
    attempts = attempts_once(auths, ["merchant_id", "auth_timestamp", "auth_result", *DIP_ATTEMPT_ATTRIBUTES])
    inside = X.month_start("auth_timestamp") == F.lit(f"{month}-01").cast("date")
    approved = F.col("auth_result") == F.lit(X.APPROVED)
    # Counted per merchant first, so the join and the split by attribute handle few rows.
    counts = attempts.groupBy("merchant_id", *DIP_ATTEMPT_ATTRIBUTES).agg(
        X.count_where(inside).alias("m"), X.count_where(inside & approved).alias("m_ok"),
        X.count_where(~inside).alias("o"), X.count_where(~inside & approved).alias("o_ok"))
    described = counts.join(merchants.select("merchant_id", *DIP_MERCHANT_ATTRIBUTES), "merchant_id", "left")
    sums = ("m", "m_ok", "o", "o_ok")
    values = described.select(*sums, F.inline(F.array(*[
        F.struct(F.lit(a).alias("dimension"), F.col(a).cast("string").alias("value"))
        for a in DIP_MERCHANT_ATTRIBUTES + DIP_ATTEMPT_ATTRIBUTES
    ]))).groupBy("dimension", "value").agg(*[F.sum(c).alias(c) for c in sums])
    everything = Window.partitionBy("dimension")
    month_all, other_all, other_ok = (F.sum(c).over(everything) for c in ("m", "o", "o_ok"))
    month_rate, other_rate, usual = X.ratio("m_ok", "m") * 100, X.ratio("o_ok", "o") * 100, X.ratio(other_ok, other_all) * 100
    own = F.coalesce(other_rate, usual)
    month_share, other_share = X.ratio("m", month_all), X.ratio("o", other_all)
    return values.select(
        "dimension", "value", F.col("m").alias("month_attempts"), F.col("o").alias("other_attempts"),
        month_rate.alias("month_rate_pct"), other_rate.alias("other_rate_pct"),
        F.when((month_all > 0) & (other_all > 0), F.coalesce(month_share * (month_rate - own), F.lit(0.0))).alias("rate_effect_points"),
        ((month_share - other_share) * (own - usual)).alias("mix_effect_points"),
    )


def restated_days(auths: DataFrame, fees: DataFrame, hours: int = 6) -> DataFrame:
    """Each day's figures as published ``hours`` after its end, and as they are with all rows that landed since.

    A fee line has landed once its attempt has too. Attempts and fee lines are
    summed per day apart, so that no attempt counts once per fee line.
    """
    a = attempts_once(auths, ["auth_timestamp", "auth_result", "auth_amount", "loaded_at"]).withColumns({
        "auth_date": F.to_date("auth_timestamp"),
        "published_at": F.to_date("auth_timestamp").cast("timestamp_ntz") + F.make_dt_interval(F.lit(1), F.lit(hours)),
    })
    lines = fees.select("auth_id", "fee_category", "fee_amount_eur", F.col("loaded_at").alias("line_loaded_at")).join(
        a.select("auth_id", "auth_date", "published_at", "loaded_at"), "auth_id")

    def total(amount: Column, kind: str) -> Column:
        return X.nvl0(F.sum(amount), kind).cast(kind)

    in_time = F.col("loaded_at") <= F.col("published_at")
    volume = F.when(X.is_approved(), F.col("auth_amount"))
    net_fee = F.when(F.col("fee_category") == F.lit(X.ACQUIRER_REVENUE), F.col("fee_amount_eur"))
    days = a.groupBy("auth_date").agg(
        F.count_if(in_time).alias("published_attempts"), F.count(F.lit(1)).alias("final_attempts"),
        total(F.when(in_time, volume), "decimal(28,2)").alias("published_volume_eur"),
        total(volume, "decimal(28,2)").alias("final_volume_eur"), F.max("loaded_at").alias("attempts_settled"))
    earned = lines.groupBy("auth_date").agg(
        F.sum(F.when(in_time & (F.col("line_loaded_at") <= F.col("published_at")), net_fee)).alias("published_fees"),
        F.sum(net_fee).alias("final_fees"), F.max("line_loaded_at").alias("lines_settled"))
    return days.join(earned, "auth_date", "left").select(
        "auth_date", "published_attempts", "final_attempts", "published_volume_eur", "final_volume_eur",
        X.nvl0("published_fees", "decimal(28,4)").alias("published_net_fees_eur"),
        X.nvl0("final_fees", "decimal(28,4)").alias("final_net_fees_eur"),
        F.greatest("attempts_settled", "lines_settled").alias("settled_at"))
