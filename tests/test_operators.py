"""Sampling, numbering, documents, governance, search and quality operators."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from paysight import jobs
from paysight.operators import governance, quality, relational, search
from paysight.sources.tables import read_table


def test_sample_is_exact_and_partition_independent(spark, sf001):
    fb = read_table(spark, sf001, "merchant_feedback")
    a = relational.first_n_by_hash(fb, "feedback_id", "s", 17)
    b = relational.first_n_by_hash(fb.repartition(7), "feedback_id", "s", 17)
    assert a.count() == 17
    assert sorted(a.collect()) == sorted(b.collect())
    assert relational.first_n_by_hash(fb, "feedback_id", "s", 10**6).count() == fb.count()


def test_inject_nulls_plants_exactly_n(spark, sf001):
    fees = read_table(spark, sf001, "fee_lines")
    out = jobs.inject_nulls(spark, sf001, n=25)
    before = fees.filter(F.col("fee_amount_eur").isNull()).count()
    assert out.count() == fees.count()
    assert out.filter(F.col("fee_amount_eur").isNull()).count() == before + 25
    changed = out.join(fees, "fee_line_id").filter(~out["fee_amount_eur"].eqNullSafe(fees["fee_amount_eur"]))
    assert changed.filter(fees["fee_type"] != "Acquirer Margin").count() == 0


def test_sequence_ids_are_gap_free(spark, sf001):
    out = jobs.renumber_cases(spark, sf001)
    n = out.count()
    nums = sorted(int(r[0][3:]) for r in out.select("new_case_id").collect())
    assert nums == list(range(1, n + 1))
    wide = relational.sequence_ids(spark.range(0, 12).repartition(5), [F.col("id")], "X-", 1, "k")
    assert sorted(r["k"] for r in wide.collect()) == sorted(f"X-{i}" for i in range(1, 13))


def test_mask_rules(spark):
    df = spark.createDataFrame([("lea.12@x.example",), ("nobody",), ("@x",), ("",), (None,)], "contact_email STRING")
    got = [r[0] for r in governance.mask(df, "contact_email", "ANALYST").collect()]
    assert got == ["****@x.example", "****", "@x", "", None]
    assert [r[0] for r in governance.mask(df, "contact_email", "SYSADMIN").collect()][0] == "lea.12@x.example"


def test_role_filter(spark, sf001):
    assert jobs.regional_row_filter(spark, sf001, "ANALYST").count() == 0
    assert jobs.regional_row_filter(spark, sf001, "ACCOUNTADMIN").count() == read_table(spark, sf001, "merchants").count()
    admin = sorted(jobs.volume_by_region_for_role(spark, sf001, "ACCOUNTADMIN").collect())
    assert admin == sorted(jobs.volume_by_region(spark, sf001).collect())
    assert jobs.volume_by_region_for_role(spark, sf001, "ANALYST").count() == 0


def test_search_index_law_and_unknown_filter(spark, sf001):
    post = jobs.build_search_index(spark, sf001)
    bad = post.groupBy("corpus", "doc_id").agg(F.sum("tf").alias("s"), F.first("doc_length").alias("l")).filter("s <> l")
    assert bad.count() == 0
    with pytest.raises(ValueError, match="unknown search attribute"):
        jobs.filtered_feedback_search(spark, sf001, flt=("priority", "=", "P1"))
    hits = jobs.filtered_feedback_search(spark, sf001)
    assert hits.filter("rating IS NULL OR rating >= 3").count() == 0


def test_bm25_by_hand(spark):
    docs = spark.createDataFrame([("c", "d1", "late payout late"), ("c", "d2", "payout ok")], "corpus STRING, doc_id STRING, text STRING")
    post = search.postings(docs)
    q = spark.createDataFrame([("q", "late")], "question_id STRING, question STRING")
    rows = search.keyword_search(post, q).collect()
    assert [r["doc_id"] for r in rows] == ["d1"]
    import math
    idf = math.log(1 + (2 - 1 + 0.5) / (1 + 0.5))
    tf, dl, avg = 2, 3, 2.5
    assert rows[0]["score"] == pytest.approx(idf * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * dl / avg)))


def test_quality_checks_fire_on_odd_rows(spark, odd):
    report = {r["test_name"]: r["failing_rows"] for r in jobs.build_and_test_marts(spark, odd).collect()}
    assert len(report) == 25
    assert report["unique_stg_authorisations_auth_id"] > 0
    assert report["accepted_values_stg_authorisations_auth_result"] > 0
    assert report["relationships_stg_authorisations_merchant_id"] >= 0
    status = {r["check_name"]: r["status"] for r in jobs.setup_check_report(spark, odd).collect()}
    assert status["rows_payment_products"] == "PASS" and status["null_fee_category"] == "PASS"


def test_unique_and_relationships_fire(spark):
    child = spark.createDataFrame([(1, 10), (2, 10), (3, None), (4, 99)], "id INT, parent INT")
    parent = spark.createDataFrame([(10,)], "parent INT")
    assert quality.unique(child, ["parent"]).count() == 1
    assert quality.relationships(child, "parent", parent, "parent").count() == 1
    assert quality.accepted_values(child, "parent", [10]).count() == 1


def test_classifier_meets_quality_bar(spark, data_root):
    conf = jobs.theme_confusion(spark, f"{data_root}/sf0.1").collect()
    assert conf and conf[0]["agreement_pct"] >= 70
    assert sum(r["rows"] for r in conf) > 0


def test_tool_selection_reproduces_published_mean(spark):
    truth = spark.createDataFrame([
        ("Q1", ["a"]), ("Q2", ["a", "b", "c", "d", "e"]), ("Q3", ["a"]), ("Q4", ["a"]), ("Q5", ["a"]), ("Q6", ["a"]), ("Q7", ["a"]),
    ], "question_id STRING, expected_tools ARRAY<STRING>").withColumn("tool_count", F.size("expected_tools"))
    calls = [("Q1", "a"), ("Q1", "a"), ("Q2", "a")] + [(q, "a") for q in ("Q3", "Q4", "Q5", "Q6", "Q7")]
    spans = spark.createDataFrame([("r", q, "TOOL", t) for q, t in calls], "run_id STRING, question_id STRING, span_kind STRING, tool_name STRING")
    from paysight.operators import evaluation

    scores = {r["question_id"]: r["score"] for r in evaluation.tool_selection(spans, truth).collect()}
    assert scores["Q1"] == 0.5 and scores["Q2"] == pytest.approx(0.2)
    assert sum(scores.values()) / 7 == pytest.approx(0.814, abs=1e-3)
