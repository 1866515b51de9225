"""Restated days, extracts for each region and the risk of chargebacks."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from paysight import reports
from paysight.plans import analyses, chargebacks, extracts, sql_equivalents
from paysight.sources.tables import read_table

import fixtures
from conftest import assert_same_rows


@pytest.mark.parametrize("name, sql", [("restated_days", sql_equivalents.RESTATED_DAYS),
                                       ("regional_extracts", sql_equivalents.REGIONAL_EXTRACTS)])
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_report_matches_sql(spark, data_root, tables, name, sql):
    folder = f"{data_root}/{tables}"
    assert_same_rows(getattr(reports, name)(spark, folder), sql, folder)


def test_a_late_attempt_restates_its_day(spark):
    auths, _, _, fees = fixtures.frames(spark)
    late = F.when(F.col("auth_id") == "a1", F.lit(dt.datetime(2025, 8, 9)).cast("timestamp_ntz")).otherwise(F.col("loaded_at"))
    rows = {r["auth_date"].day: r for r in analyses.restated_days(auths.withColumn("loaded_at", late), fees).collect()}
    first, second = rows[1], rows[2]
    assert (first["published_attempts"], first["final_attempts"]) == (1, 2)
    assert (first["published_volume_eur"], first["final_volume_eur"]) == (0, 100)
    # The fee lines landed in time, but their attempt did not.
    assert (first["published_net_fees_eur"], float(first["final_net_fees_eur"])) == (0, 0.4)
    assert first["settled_at"] == dt.datetime(2025, 8, 9)
    assert second["published_volume_eur"] == second["final_volume_eur"] == 200


def test_extracts_hold_one_region_each_and_are_replaced(spark, tmp_path):
    auths, merchants, _, fees = fixtures.frames(spark)
    # Names that a folder could lose or misread.
    merchants = merchants.withColumn("acquiring_region", F.when(F.col("merchant_id") == 4, "").otherwise("007"))
    tables = {"merchants": merchants, "authorisations": auths, "fee_lines": fees}
    for _ in range(2):
        rows = {(r["acquiring_region"], r["table_name"]): (r["row_count"], r["masked_emails"])
                for r in extracts.write_extracts(tables, str(tmp_path)).collect()}
        assert rows == {("007", "merchants"): (3, 2), ("", "merchants"): (1, 1), (None, "merchants"): (0, None),
                        ("007", "authorisations"): (5, None), ("", "authorisations"): (0, None), (None, "authorisations"): (0, None),
                        ("007", "fee_lines"): (7, None), ("", "fee_lines"): (0, None), (None, "fee_lines"): (0, None)}
    one = spark.read.parquet(f"{tmp_path}/merchants/extract=for 007")
    assert {r["contact_email"] for r in one.collect()} == {"****@x.example", None}


def test_risk_finds_later_chargebacks_without_seeing_them(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.1"
    risks = reports.chargeback_risk(spark, folder, model_path=str(tmp_path / "model")).cache()
    auths = read_table(spark, folder, "authorisations").dropDuplicates(["auth_id"])
    rows = risks.join(auths, "auth_id").select("risk", "chargeback_flag").toPandas()
    assert rows["risk"].between(0, 1).all() and len(rows) == risks.count() == risks.select("auth_id").distinct().count()
    ranks, bad = rows["risk"].rank(), rows["chargeback_flag"]
    # The share of pairs in which the chargeback has the higher risk.
    above = (ranks[bad].sum() - bad.sum() * (bad.sum() + 1) / 2) / (bad.sum() * (~bad).sum())
    assert above >= 0.65, above


def test_risk_without_a_chargeback_to_learn_from(spark, tmp_path):
    auths, merchants, products, _ = fixtures.frames(spark)
    payments = chargebacks.approved_payments(auths, merchants, products)
    model = chargebacks.learn_risk(payments, str(tmp_path / "model"))
    assert {tuple(r) for r in chargebacks.score_risk(model, payments).collect()} == {("a1", 0.0), ("a3", 0.0), ("a4", 0.0)}
    # One chargeback is enough to learn; unknown merchants and amounts get a risk too.
    marked = payments.withColumn("chargeback_flag", F.col("auth_id") == "a1")
    model = chargebacks.learn_risk(marked, str(tmp_path / "model"))
    unknown = chargebacks.approved_payments(auths, merchants.limit(0), products.limit(0))
    assert all(0 <= r["risk"] <= 1 for r in chargebacks.score_risk(model, unknown).collect())
