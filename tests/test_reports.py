"""Reports, searches and scores on small hand-worked tables (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

import fixtures
from conftest import normalised_rows
from paysight import jobs, reports
from paysight.operators import changes, evaluation, quality, search, text
from paysight.plans import statements
from paysight.sources.tables import SCHEMAS, read_table
from test_changes import frames as change_frames


def test_statement_adds_up(spark):
    a, m, _, f = fixtures.frames(spark)
    rows = {r["merchant_id"]: r for r in statements.merchant_statements(a.unionAll(a), f, m.filter("merchant_id <> 3")).collect()}
    one = rows[1]
    assert (one["approved_count"], one["processed_volume_eur"], one["unpriced_lines"]) == (2, D("300.00"), 1)
    assert [one[c] for c in ("interchange_eur", "scheme_fees_eur", "acquirer_margin_eur", "gateway_fees_eur", "other_fees_eur")] == [
        D("0.8000"), D("0.0400"), D("0.4000"), D("0.0200"), D("0.0300")]
    assert one["net_payout_eur"] == D("298.7100")
    assert (rows[2]["missing_amounts"], rows[2]["net_payout_eur"]) == (1, 0)
    assert rows[3]["merchant_name"] is None and rows[3]["approved_count"] == 0


def test_terminal_errors_never_multiply_attempts(spark):
    a, *_ = fixtures.frames(spark)
    event = "array<struct<type:string,severity:string,latency_ms:int>>"
    at = dt.datetime(2025, 8, 5)
    seen = spark.createDataFrame(
        [(1, at, [("jam", "error", 5)]), (1, at, [("jam", "error", 5)]), (2, at, [("heartbeat", "info", 1)]), (3, None, [("jam", "error", 1)])],
        f"merchant_id BIGINT, reported_at TIMESTAMP_NTZ, events {event}")
    got = [tuple(r)[1:] for r in statements.approval_by_terminal_health(a, seen).collect()]
    assert got == [(False, 2, 2, 1, D("50.00")), (True, 1, 3, 2, D("66.67"))]


def test_merchants_at_attempt_time_equal_a_replay(spark):
    merchants, feed = change_frames(spark)
    start = dt.datetime(2025, 6, 1)
    moments = [start + dt.timedelta(minutes=30 * i) for i in range(20)] + [start - dt.timedelta(days=1), start + dt.timedelta(days=70)]
    attempts = spark.createDataFrame([(f"{m}-{t}", m, t) for m in range(1, 8) for t in moments],
                                     "auth_id STRING, merchant_id BIGINT, auth_timestamp TIMESTAMP_NTZ")
    got = changes.enrich_at(attempts, changes.merchant_history(merchants, feed)).collect()
    assert len(got) == attempts.count()
    for t in moments:
        then = changes.apply_changes(merchants, feed.filter(F.col("changed_at") <= F.lit(t)))
        want = {r["merchant_id"]: tuple(r[c] for c in changes.FEED_FIELDS) for r in then.collect()}
        here = {r["merchant_id"]: tuple(r[c] for c in changes.FEED_FIELDS) for r in got
                if r["auth_timestamp"] == t and r["merchant_present"]}
        assert here == want, t


def test_null_history_fills_days_and_repeats_nothing(spark, tiny, tmp_path):
    rows = spark.createDataFrame(
        [(None, dt.datetime(2025, 6, 1, 5)), (1, dt.datetime(2025, 6, 1, 6)), (None, dt.datetime(2025, 6, 3, 1))],
        "v INT, loaded_at TIMESTAMP_NTZ")
    got = [tuple(r)[2:] for r in quality.null_history(rows, "t", ["v"]).orderBy("measured_on").collect()]
    assert got == [(dt.date(2025, 6, 1), 2, 1, 1), (dt.date(2025, 6, 2), 2, 1, 0), (dt.date(2025, 6, 3), 3, 2, 1)]
    path = str(tmp_path / "history")
    first = reports.null_count_history(spark, tiny, path).count()
    assert first > 0 and reports.null_count_history(spark, tiny, path).count() == first


def test_same_stamp_is_measured_once(spark, tiny, tmp_path):
    path = str(tmp_path / "monitor")
    for stamp, stored in (("2025-10-01 00:00:00", 3), ("2025-10-01 00:00:00", 3), ("2025-10-02 00:00:00", 6)):
        assert jobs.null_monitor(spark, tiny, stamp, path).count() == 3
        assert spark.read.parquet(path).count() == stored


def test_empty_mart_does_not_reconcile(spark):
    full, empty = spark.sql("SELECT 5.00 AS v"), spark.sql("SELECT CAST(NULL AS DECIMAL(18,2)) AS v")
    assert quality.reconcile(empty, full).count() == 1
    assert quality.reconcile(full, full).count() == quality.reconcile(empty, empty).count() == 0


def test_rebuild_reconciles_and_replaces(spark, tiny, tmp_path):
    out = str(tmp_path / "tables")
    first = normalised_rows(reports.rebuild_all_tables(spark, tiny, out).collect())
    assert len(first) == 14 and normalised_rows(reports.rebuild_all_tables(spark, tiny, out).collect()) == first
    volumes = {(r[0], r[2]) for r in reports.rebuild_all_tables(spark, tiny, out).select(
        "layer", "table_name", "processed_volume_eur").collect() if r[0] in ("tier", "serving") and r[2] is not None}
    assert len({v for _, v in volumes}) == 1


def test_staleness_counts_what_is_waiting(spark, tmp_path):
    tables = fixtures.write_tables(spark, str(tmp_path))
    # Attempts land on 1 to 3 August at 13:00, all fee lines on 1 August at 14:00.
    rows = {r["table_name"]: tuple(r)[1:] for r in reports.refresh_staleness(
        spark, tables, "2025-08-01 13:30:00", "2025-08-02 13:00:10").collect()}
    assert rows["enriched_authorisations"] == (60, 2, 10, "OK")
    assert rows["enriched_fee_lines"] == (60, 9, 23 * 3600 + 10, "LATE")
    assert rows["daily_metrics"] == (None, 9, 23 * 3600 + 10, None)


def _span(i, run, question, kind, tool=None, content=None):
    return (f"s{i}", run, question, "t", 1, kind, tool, dt.datetime(2025, 9, 1, 0, i), 5, 1, 1, content)


def test_answers_runs_and_score_sheet(spark):
    questions = spark.createDataFrame([
        ("Q1", "How many?", "In all 1,200 payments.", "search", "figure", "Saying 99."),
        ("Q2", "Hello?", "A greeting", "", "text", "A tool"),
    ], SCHEMAS["evaluation_questions"])
    spans = spark.createDataFrame([
        _span(1, "a", "Q1", "TOOL", "search"), _span(2, "a", "Q1", "ANSWER", content="99"),
        _span(3, "a", "Q1", "ANSWER", content="It was 1200."), _span(4, "a", "Q2", "ANSWER", content="greeting"),
        _span(5, "b", "Q1", "ANSWER", content="99"),
    ], SCHEMAS["agent_spans"])
    truth = evaluation.ground_truth(questions)
    assert tuple(evaluation.questions_with_tools(truth).first()) == (1, 2)
    scores = {(r["run_id"], r["question_id"]): (r["answer_correctness"], r["logical_consistency"], r["passed"])
              for r in evaluation.score_answers(spans, truth).collect()}
    assert scores == {("a", "Q1"): (1.0, 1.0, True), ("a", "Q2"): (1.0, 1.0, True), ("b", "Q1"): (0.0, 0.0, False)}
    compared = evaluation.compare_runs(evaluation.tool_selection(spans, truth), "a", "b").collect()
    assert [(r["question_id"], r["score_a"], r["score_b"], r["change"]) for r in compared] == [
        ("Q1", 1.0, 0.0, -1.0), ("Q2", 0.0, None, None)]
    sheet = {(r["run_id"], r["metric"]): tuple(r)[2:] for r in evaluation.score_sheet(spans, truth).collect()}
    assert sheet["a", "tool_selection_accuracy"] == (1, 1.0, 0, [])
    assert sheet["b", "answer_correctness"] == (1, 0.0, 1, ["Q1"])
    assert sheet["a", "answer_correctness"] == (2, 1.0, 0, [])


def _texts(spark):
    return spark.createDataFrame([
        ("feedback", "F1", "payout late again", 1), ("feedback", "F2", "great terminal, thanks", 2),
        ("feedback", "F3", None, 2), ("cases", "C1", "the payout never arrived", 9),
    ], "corpus STRING, doc_id STRING, text STRING, merchant_id BIGINT")


def test_searches_and_facets(spark):
    docs, (_, merchants, _, _) = _texts(spark), fixtures.frames(spark)
    asked = spark.createDataFrame([("Q", "late payout")], "question_id STRING, question STRING")
    for found in (search.keyword_search(search.postings(docs), asked), search.vector_search(docs, asked),
                  search.hybrid_search(search.postings(docs), docs, asked)):
        first = {r["corpus"]: r["doc_id"] for r in found.filter("rank = 1").collect()}
        assert first == {"feedback": "F1", "cases": "C1"}
    hits = search.keyword_search(search.postings(docs), asked)
    facets = search.facets(hits, search.attributes(docs, merchants)).collect()
    assert {(r["corpus"], r["acquiring_region"], r["hits"]) for r in facets} == {("feedback", "A", 1), ("cases", None, 1)}


def test_meaning_finds_texts_without_the_word(spark):
    """Texts that share only their company with the theme's name count as found by meaning alone."""
    said = [("D1", "payout transfer", "payout"), ("D2", "transfer bank", "payout"), ("D3", "bank transfer", "payout"),
            ("D4", "screen printer", "device"), ("D5", "printer screen", "device"), ("D6", "device printer", "device"),
            ("D7", "printer", None), ("D8", "...", "device"), ("D9", None, "lost"), ("D1", "payout transfer", "payout")]
    docs = spark.createDataFrame([("cases", *r) for r in said], "corpus STRING, doc_id STRING, text STRING, theme STRING")
    rows = {r["theme"]: tuple(r)[2:] for r in search.search_quality(docs).collect()}
    # D7 has no theme; it may take a place among the first three for "device".
    assert rows["payout"] == (3, 1, 3)
    assert rows["device"][:2] == (3, 1) and rows["device"][2] >= 2
    assert set(rows) == {"payout", "device"}
    assert search.search_quality(docs.limit(0)).collect() == []


def test_only_the_best_leave_each_batch(spark):
    docs = spark.createDataFrame([("cases", f"D{i:02}", "late payout" if i % 3 else "late payout of funds") for i in range(30)],
                                 "corpus STRING, doc_id STRING, text STRING")
    asked = spark.createDataFrame([("Q", "late payout"), ("Q", "late payout"), ("R", "?"), ("S", None)], "question_id STRING, question STRING")
    every = search.vector_search(docs, asked, None).filter("rank <= 4").orderBy("rank").collect()
    assert search.vector_search(docs, asked, 4).orderBy("rank").collect() == every and len(every) == 4


def test_index_refresh_adds_only_new_documents(spark, tiny, tmp_path):
    root = str(tmp_path / "index")
    first = normalised_rows(jobs.build_search_index(spark, tiny, root).collect())
    # A refresh that stopped after its postings is written again.
    spark.read.parquet(f"{root}/postings/refresh=0").write.parquet(f"{root}/postings/refresh=1")
    for _ in range(2):
        assert normalised_rows(jobs.build_search_index(spark, tiny, root).collect()) == first


def test_sentiment_and_summary(spark):
    said = spark.createDataFrame([
        ("1", "x", "Great and fast payout, thanks", 5), ("2", "x", "payout delayed, payout broken", 1), ("3", "y", "the box is grey", None),
        ("4", "y", "good but late", 3),
    ], "id STRING, theme STRING, text STRING, rating INT")
    labels = text.sentiment(said, "id", "text")
    assert {r["id"]: r["sentiment_label"] for r in labels.collect()} == {"1": "positive", "2": "negative", "3": "neutral", "4": "mixed"}
    compared = text.label_vs_rating(labels.join(said, "id"), "sentiment_label").collect()
    assert [tuple(r) for r in compared] == [
        ("negative", 1, 1, D("1.00")), ("mixed", 1, 1, D("3.00")), ("positive", 1, 1, D("5.00")), ("neutral", 1, 0, None)]
    summary = {r["theme"]: r for r in text.summarise_by_group(said, "theme", "id", "text").collect()}
    assert summary["x"]["top_terms"][0] == "payout" and summary["x"]["example_id"] == "1"


def test_anomaly_is_set_against_other_months(spark, tiny):
    rows = jobs.corroborate_anomaly(spark, tiny).collect()
    assert {r["anomaly_month"] for r in rows} <= {dt.date(2025, 8, 1)}
    docs = search.corpus_documents(read_table(spark, tiny, "merchant_feedback"), read_table(spark, tiny, "support_cases"))
    assert 0 < sum(r["period_hits"] + r["other_hits"] for r in rows) <= docs.count()
