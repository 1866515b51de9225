"""Stand-in table and corpus generation: planted signals, exact defect counts,
fee rules checked row by row, repeatability, and corpus invariants."""

from __future__ import annotations

import tempfile
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from paysight import jobs
from paysight.plans import corpus, generate
from paysight.sources.tables import read_table

SMALL_DEFECTS = generate.Defects(null_fee_types=7, null_fee_amounts=11, null_amount_per_million=2000,
                                 truncated_report_per_million=20000)


@pytest.fixture(scope="module")
def generated(spark, sf001):
    out = tempfile.mkdtemp(prefix="paysight-gen-")
    summary = {(r["table_name"], r["measure"]): r["value"]
               for r in jobs.generate_payments_tables(spark, sf001, out=out, defects=SMALL_DEFECTS).collect()}
    return out, summary


def test_generated_counts_and_planted_defects(spark, sf001, generated):
    out, summary = generated
    delivered = read_table(spark, sf001, "authorisations").count()
    assert summary[("authorisations", "distinct_auth_ids")] == delivered
    copies = summary[("authorisations", "rows")] - delivered
    assert 0 < copies < 0.02 * delivered
    assert summary[("fee_lines", "null_fee_types")] == 7
    assert summary[("fee_lines", "null_fee_amounts")] == 11
    assert summary[("authorisations", "null_amounts")] > 0
    a = read_table(spark, out, "authorisations")
    # Copies are whole-row copies: distinct rows equal distinct keys.
    assert a.distinct().count() == delivered
    # Every attempt belongs to a known merchant.
    assert a.join(read_table(spark, out, "merchants"), "merchant_id", "left_anti").count() == 0


def test_planted_dip_is_found_by_the_analyses(spark, generated):
    out, summary = generated
    assert summary[("authorisations", "dip_month_approval_pct")] < summary[("authorisations", "other_months_approval_pct")] - 3
    worst = jobs.worst_approval_month(spark, out).collect()[0]
    assert str(worst["auth_month"]) == "2025-08-01"
    shift = {r["decline_reason"]: r for r in jobs.decline_mix_shift(spark, out).collect()}
    assert shift["Issuer Unavailable"]["change_points"] > 10


def test_fee_lines_follow_the_schedule_row_by_row(spark, generated):
    out, _ = generated
    attempts = {r["auth_id"]: r for r in read_table(spark, out, "authorisations").dropDuplicates(["auth_id"]).collect()}
    lines = read_table(spark, out, "fee_lines").collect()
    per_auth: dict[str, list] = {}
    for line in lines:
        per_auth.setdefault(line["auth_id"], []).append(line)
    priced = {k for k, r in attempts.items() if r["auth_result"] == "Approved" and r["auth_amount"] is not None}
    assert set(per_auth) == priced
    for auth_id, group in per_auth.items():
        a = attempts[auth_id]
        online = a["payment_product_id"] in generate.GATEWAY_PRODUCTS
        assert len(group) == (4 if online else 3)
        for line in group:
            assert line["merchant_id"] == a["merchant_id"]
            assert line["calculated_on_amount"] == a["auth_amount"]
            assert line["loaded_at"] > a["loaded_at"]
            if line["fee_amount_eur"] is None or line["fee_basis_points"] is None:
                continue
            expected = (a["auth_amount"] * line["fee_basis_points"] / Decimal(10000)).quantize(
                Decimal("0.0001"), rounding=ROUND_HALF_UP)
            assert line["fee_amount_eur"] == expected


def test_generated_telemetry_parses_and_quarantines(spark, generated):
    out, summary = generated
    bad = summary[("terminal_reports", "unparseable_payloads")]
    assert bad > 0
    reports = jobs.load_terminal_reports(spark, out)
    total = read_table(spark, out, "terminal_reports").count()
    assert reports.count() == total - bad
    counts = {r["n"] for r in jobs.flatten_terminal_events(spark, out).groupBy("report_id").count()
              .select(F.col("count").alias("n")).collect()}
    assert counts <= {1, 2, 3, 4}


def test_attempt_draws_are_repeatable_and_partition_independent(spark, sf001):
    ranked = generate.ranked_merchants(read_table(spark, sf001, "merchants"))
    n = ranked.count()
    one = generate.attempts(spark, ranked, n, 3000, partitions=2)
    two = generate.attempts(spark, ranked, n, 3000, partitions=7)
    assert one.exceptAll(two).count() == 0 and two.exceptAll(one).count() == 0


@pytest.fixture(scope="module")
def corpora_folder(spark, tiny):
    out = tempfile.mkdtemp(prefix="paysight-corpus-")
    report = jobs.generate_text_corpus(spark, tiny, scale=0.5, out=out).collect()
    return out, report


def test_corpus_meets_quotas(corpora_folder):
    _, report = corpora_folder
    assert len(report) == len(corpus.FEEDBACK_STATEMENTS) + len(corpus.CASE_STATEMENTS)
    for r in report:
        assert r["status"] == "OK" and r["items"] == r["target_count"] == r["distinct_texts"]


def test_corpus_rows_are_well_formed(spark, tiny, corpora_folder):
    out, _ = corpora_folder
    fb = read_table(spark, out, "merchant_feedback")
    cs = read_table(spark, out, "support_cases")
    n = fb.count()
    ids = sorted(int(r["feedback_id"].split("-")[-1]) for r in fb.select("feedback_id").collect())
    assert ids == list(range(1, n + 1))
    assert fb.filter(F.length("feedback_text") < corpus.MIN_ITEM_LENGTH).count() == 0
    assert fb.filter(F.col("feedback_text").rlike(r"^\d+[.)]")).count() == 0
    assert fb.filter(~F.col("rating").between(1, 5)).count() == 0
    merchants = read_table(spark, tiny, "merchants")
    assert fb.join(merchants, "merchant_id", "left_anti").count() == 0
    assert cs.join(merchants, "merchant_id", "left_anti").count() == 0
    positive = fb.filter(F.col("feedback_theme") == "general_positive").agg(F.min("rating")).collect()[0][0]
    assert positive >= 3
    assert cs.filter(F.col("case_category").isNull() | F.col("priority").isNull()).count() == 0


def test_dip_themes_concentrate_in_the_dip_month(spark, corpora_folder):
    out, _ = corpora_folder
    cs = read_table(spark, out, "support_cases").withColumn("dip", F.month("opened_date") == generate.DIP_MONTH)
    share = {r["case_theme"]: r["s"] for r in cs.groupBy("case_theme").agg(F.avg(F.col("dip").cast("double")).alias("s")).collect()}
    for theme in corpus.DIP_THEMES:
        assert share[theme] > 0.5
    assert share["account_admin"] < 0.4


def _backend(token):
    def write(prompts):
        # Made-up responses for the test: 30 numbered items per prompt, tagged with the run's token.
        return prompts.map(lambda p: "\n".join(f"{i}. {token} item {i} in answer to: {p[:70]}" for i in range(1, 31)))
    return write


def test_completion_backend_is_asked_once_per_prompt(spark, tiny):
    out = tempfile.mkdtemp(prefix="paysight-backend-")
    first = jobs.generate_text_corpus(spark, tiny, scale=0.1, out=out, backend=_backend("alpha")).collect()
    assert all(r["status"] == "OK" for r in first)
    stored = spark.read.parquet(f"{out}/_work/responses")
    n = stored.count()
    assert n == stored.select("corpus", "theme", "batch_no").distinct().count() > 0
    again = jobs.generate_text_corpus(spark, tiny, scale=0.1, out=out, backend=_backend("beta")).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, first))
    stored = spark.read.parquet(f"{out}/_work/responses")
    assert stored.count() == n
    assert stored.filter(F.col("response").contains("beta")).count() == 0
    fb = read_table(spark, out, "merchant_feedback")
    assert fb.count() > 0 and fb.filter(~F.col("feedback_text").startswith("alpha")).count() == 0


def test_no_two_numbers_give_the_same_item(spark):
    # Two statements and one opener leave 6,048 combinations; numbers beyond them begin again.
    statements, openers = (F.array(*map(F.lit, s)) for s in (["the first", "the second"], ["So "]))
    items = spark.range(20_000).select(corpus.written(F.col("id"), statements, openers).alias("text"))
    assert items.distinct().count() == 20_000


def test_large_corpora_meet_their_quotas(spark, tiny):
    report = jobs.generate_text_corpus(spark, tiny, scale=20).collect()
    assert len(report) == 13 and all(r["status"] == "OK" and r["distinct_texts"] == r["target_count"] for r in report)
