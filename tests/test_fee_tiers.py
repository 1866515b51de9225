"""Both fee tables from one join of fee lines and attempts."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from paysight.plans import tiers


def test_one_join_gives_both_fee_tables(spark):
    at = dt.datetime(2025, 6, 1, 12)
    auths = spark.createDataFrame(
        [(a, m, at, Decimal("5.00"), "Approved", None, "Chip", "Visa", p, False, None)
         for a, m, p in [("a1", 1, 1), ("a2", 1, 1), ("a3", 9, 1), ("a4", 2, 7)]],
        "auth_id string, merchant_id bigint, auth_timestamp timestamp_ntz, auth_amount decimal(18,2), auth_result string, "
        "decline_reason string, entry_mode string, card_scheme string, payment_product_id int, chargeback_flag boolean, "
        "chargeback_reason string")
    merchants = spark.createDataFrame(
        [(m, f"Shop {m}", f"segment {m}", f"region {m}", "DE", f"{m}", "Food", "Low") for m in (1, 2)],
        "merchant_id bigint, dba_name string, merchant_segment string, acquiring_region string, country_code string, "
        "mcc string, mcc_description string, risk_tier string")
    products = spark.createDataFrame([(1, "Card", "Online")], "product_id int, product_name string, channel string")
    # Own merchant, another one, an unknown one; attempts of an unknown merchant and product; no attempt.
    lines = [("a1", 1), ("a2", 2), ("a2", 9), ("a3", 9), ("a3", 2), ("a4", 2), ("none", 1)]
    fees = spark.createDataFrame(
        [(f"f{i}", a, m, "Margin", "Revenue", Decimal("0.1000"), 20, Decimal("5.00")) for i, (a, m) in enumerate(lines)],
        "fee_line_id string, auth_id string, merchant_id bigint, fee_type string, fee_category string, "
        "fee_amount_eur decimal(18,4), fee_basis_points int, calculated_on_amount decimal(18,2)")

    joined = tiers.fees_with_attempts(fees, tiers.enrich_attempts(auths, merchants, products, keep_unknown=True))
    enriched, facts = tiers.split_fees(joined, merchants)
    expected = tiers.enrich_fee_lines(fees, auths, merchants)
    assert sorted(enriched.collect()) == sorted(expected.collect())
    assert [r.fee_line_id for r in enriched.orderBy("fee_line_id").collect()] == ["f0", "f1", "f4", "f5"]
    attempts = tiers.enrich_attempts(auths, merchants, products)
    assert sorted(facts.collect()) == sorted(tiers.fact_transactions(expected, attempts).collect())
    assert [r.fee_line_id for r in joined.filter("known IS NULL").collect()] == ["f6"]
