"""Reports on merchants against SQL, and the shares of generated ones."""

from __future__ import annotations

from pyspark.sql import functions as F

from paysight import reports
from paysight.operators import sql_equivalents as op_sql
from paysight.plans import merchants
from paysight.plans import sql_equivalents as plan_sql
from paysight.sources.tables import read_table

from conftest import assert_same_rows


def test_overview_matches_each_source(spark, sf001, tmp_path):
    assert_same_rows(reports.merchant_overview(spark, sf001, str(tmp_path / "overview")), op_sql.MERCHANT_OVERVIEW, sf001)


def test_drivers_match_sql_and_add_up(spark, sf001):
    drivers = reports.approval_dip_drivers(spark, sf001)
    assert_same_rows(drivers, plan_sql.APPROVAL_DIP_DRIVERS, sf001)
    sums = drivers.groupBy("dimension").agg(F.sum(F.expr("rate_effect_points + mix_effect_points")).alias("s")).collect()
    assert len(sums) == 8 and max(r["s"] for r in sums) - min(r["s"] for r in sums) < 1e-9 and sums[0]["s"] < -3


def test_a_month_without_attempts_has_no_effects(spark, tiny):
    rows = reports.approval_dip_drivers(spark, tiny, "2020-01").collect()
    assert rows and all(r["rate_effect_points"] is None and r["mix_effect_points"] is None for r in rows)


def test_generated_merchants_have_the_stated_mix(spark, tiny):
    known = read_table(spark, tiny, "merchants")
    assert reports.generate_merchants(spark, tiny, 0).count() == 0
    made = reports.generate_merchants(spark, tiny, 1000 / known.count()).cache()
    assert made.count() == made.select("merchant_id").distinct().count() == 1000
    assert made.columns == known.columns and made.join(known, "merchant_id").count() == 0
    shares = {"merchant_segment": merchants.SEGMENTS, "risk_tier": merchants.RISK_TIERS, "country_code": merchants.COUNTRIES,
              "mcc": {code: c[0] for code, c in merchants.CATEGORIES.items()}}
    for column, wanted in shares.items():
        found = {r[0]: r[1] / 10 for r in made.groupBy(column).count().collect()}
        assert all(abs(found.get(value, 0) - percent) < 1 for value, percent in wanted.items())
    limits = {r[0]: r[1:] for r in made.groupBy("merchant_segment").agg(F.min("terminal_count"), F.max("terminal_count")).collect()}
    assert all(merchants.TERMINALS[s][0] <= lo <= hi <= merchants.TERMINALS[s][1] for s, (lo, hi) in limits.items())
    days = made.agg(F.min("onboarded_date"), F.max("onboarded_date")).first()
    assert merchants.FIRST_DAY <= days[0] and days[1] <= merchants.LAST_DAY
    assert made.dropna(subset=[c for c in made.columns if c != "contact_email"]).count() == 1000
