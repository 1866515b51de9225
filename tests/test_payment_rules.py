"""Grain, NULL and denominator rules of the payments model on a hand-checked fixture."""

from __future__ import annotations

from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from paysight.operators import quality
from paysight.plans import analyses, marts, metrics, staging, tiers

from fixtures import frames


@pytest.fixture(scope="module")
def fx(spark):
    return frames(spark)


def test_volume_counts_only_exact_approvals(fx):
    a, m, _, _ = fx
    rows = {r["acquiring_region"]: r for r in analyses.volume_by_region(a, m).collect()}
    assert rows["A"]["processed_volume_eur"] == D("300.00")
    assert rows["A"]["transaction_count"] == 3
    assert "B" not in rows


def test_ticket_divides_by_approvals_including_null_amounts(fx):
    a, m, p, f = fx
    model = metrics.PaymentsModel(a, m, p, f)
    row = metrics.metrics(model, ["processed_volume", "approval_rate", "average_ticket"]).collect()[0]
    assert row["processed_volume"] == D("300.00")
    assert row["approval_rate"] == pytest.approx(60.0)
    assert row["average_ticket"] == pytest.approx(100.0)


def test_plain_mean_ticket_where_asked(fx):
    a, m, _, _ = fx
    row = analyses.category_by_region(a, m).filter(F.col("mcc_description") == "Restaurants").collect()[0]
    assert row["average_ticket_eur"] == D("150.00")


def test_fee_join_inflates_volume(fx):
    a, _, _, f = fx
    approved = analyses.attempts_once(a, ["auth_amount"], approved_only=True)
    row = quality.fanout_audit(approved, f.select("fee_line_id", "auth_id"), "auth_id", "auth_amount").collect()[0]
    assert row["true_volume_eur"] == D("300.00")
    assert row["joined_volume_eur"] == D("1100.00")
    assert row["inflation_factor"] == pytest.approx(1100 / 300)


def test_total_fees_net_revenue_and_unclassified(fx):
    a, m, p, f = fx
    model = metrics.PaymentsModel(a, m, p, f)
    row = metrics.metrics(model, ["total_fees", "net_fee_revenue"]).collect()[0]
    assert row["total_fees"] == D("1.2900")
    assert row["net_fee_revenue"] == D("0.4200")
    econ = marts.fee_economics(staging.stg_fee_lines(f), staging.stg_authorisations(a))
    unclassified = econ.filter(F.col("fee_type") == "Unclassified").agg(F.sum("total_fees_eur")).collect()[0][0]
    assert unclassified == D("0.0300")


def test_volume_by_fee_type_is_refused(fx):
    a, m, p, f = fx
    with pytest.raises(ValueError, match="finer"):
        metrics.metrics(metrics.PaymentsModel(a, m, p, f), ["processed_volume"], ["fee_type"])


def test_two_fact_metrics_do_not_inflate(fx):
    a, m, p, f = fx
    row = metrics.metrics(metrics.PaymentsModel(a, m, p, f), ["processed_volume", "total_fees"], ["acquiring_region"]).filter(
        F.col("acquiring_region") == "A").collect()[0]
    assert row["processed_volume"] == D("300.00")
    assert row["total_fees"] == D("1.2900")


def test_all_null_month_stays_null_and_fails_not_null(fx):
    a, m, _, _ = fx
    daily = marts.merchant_daily(staging.stg_authorisations(a), staging.stg_merchants(m))
    monthly = marts.merchant_monthly(daily)
    two = monthly.filter(F.col("merchant_id") == 2).collect()[0]
    assert two["processed_volume_eur"] is None
    assert quality.not_null(monthly, "processed_volume_eur").count() == 1


def test_no_approvals_is_zero_in_marts_and_null_in_serving(fx):
    a, m, p, _ = fx
    daily = marts.merchant_daily(staging.stg_authorisations(a), staging.stg_merchants(m))
    three = marts.merchant_monthly(daily).filter(F.col("merchant_id") == 3).collect()[0]
    assert three["processed_volume_eur"] == D("0.00")
    summary = tiers.merchant_summary(tiers.enriched_authorisations(a, m, p)).filter(F.col("merchant_id") == 3).collect()[0]
    assert summary["processed_volume_eur"] is None
    assert summary["average_ticket_eur"] is None


def test_merchant_without_attempts_only_in_lifetime(fx):
    a, m, _, _ = fx
    daily = marts.merchant_daily(staging.stg_authorisations(a), staging.stg_merchants(m))
    life = {r["merchant_id"]: r for r in marts.merchant_lifetime(staging.stg_merchants(m), daily).collect()}
    assert life[4]["has_transacted"] is False
    assert life[4]["lifetime_volume_eur"] == D("0.00")
    assert life[4]["lifetime_approval_rate_pct"] is None
    assert life[1]["has_transacted"] is True
    assert daily.filter(F.col("merchant_id") == 4).count() == 0


def test_referred_attempts_carry_reasons(fx):
    a, m, p, f = fx
    rows = metrics.decline_reasons_by_month(metrics.PaymentsModel(a, m, p, f)).collect()
    assert {r["decline_reason"] for r in rows} == {"Do Not Honour", "Issuer Unavailable"}


def test_tenure_counts_month_boundaries(spark):
    from paysight.functions.exprs import tenure_months

    df = spark.createDataFrame([("2025-01-31", "2025-02-01"), ("2024-12-15", "2025-01-01"), (None, "2025-01-01")], "s STRING, e STRING")
    got = [r[0] for r in df.select(tenure_months(F.col("s").cast("date"), F.col("e").cast("date"))).collect()]
    assert got == [1, 1, None]


def test_daily_metrics_from_fixture(fx):
    a, m, p, f = fx
    ea = tiers.enriched_authorisations(a, m, p)
    ef = tiers.enriched_fee_lines(f, a, m)
    rows = {r["auth_date"].day: r for r in tiers.daily_metrics(ea, ef).collect()}
    assert rows[1]["auth_attempts"] == 2 and rows[1]["approved_count"] == 1
    assert rows[1]["approval_rate_pct"] == D("50.00")
    assert rows[2]["processed_volume_eur"] == D("200.00")
    assert rows[2]["average_ticket_eur"] == D("100.00")
    assert rows[3]["processed_volume_eur"] is None and rows[3]["total_fees_eur"] is None
    assert rows[1]["total_fees_eur"] == D("0.6300") and rows[2]["net_fee_revenue_eur"] == D("0.0200")
