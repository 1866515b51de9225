"""Fused rankings against a full ranking, and vectors kept between searches."""

from __future__ import annotations

import random

import pytest

from paysight.operators import search

SCORED = "query_id STRING, corpus STRING, doc_id STRING, score DOUBLE"


def _ranked(rows):
    """Rank by group, best first, ties by document."""
    groups, ranks = {}, {}
    for q, c, d, s in rows:
        groups.setdefault((q, c), []).append((-s, d))
    for (q, c), found in groups.items():
        ranks.update({(q, c, d): n for n, (_, d) in enumerate(sorted(found), 1)})
    return ranks


@pytest.mark.parametrize("k", [1, 15])
def test_fusion_equals_a_full_ranking(spark, k):
    draw = random.Random(k)
    # Few different scores give many ties; group b has a list that is shorter than k.
    lists = [[(q, c, f"D{i:04}", draw.randint(1, 40) / 40) for q in ("Q1", "Q2") for c, n in (("a", 900), ("b", 7))
              for i in range(n) if draw.random() < 0.7] for _ in range(2)]
    shares = {}
    for rows in lists:
        for at, rank in _ranked(rows).items():
            shares[at] = shares.get(at, 0) + 1 / (search.RRF_K + rank)
    best = _ranked([(*at, round(s, 12)) for at, s in shares.items()])
    want = {at: rank for at, rank in best.items() if rank <= k}
    found = search.fuse([spark.createDataFrame(rows, SCORED) for rows in lists], k).collect()
    assert {(r["query_id"], r["corpus"], r["doc_id"]): r["rank"] for r in found} == want


def test_fusion_of_nothing(spark):
    empty = spark.createDataFrame([], SCORED)
    one = spark.createDataFrame([("Q", "a", "D1", 0.5), ("Q", "a", "D2", 0.0)], SCORED)
    assert search.fuse([empty, empty], 3).collect() == []
    assert [(r["doc_id"], r["rank"]) for r in search.fuse([empty, one], 3).collect()] == [("D1", 1)]


def test_later_searches_use_the_stored_vectors(spark, tmp_path, monkeypatch):
    root = str(tmp_path / "meaning")
    docs = spark.createDataFrame([("cases", "C1", "late payout"), ("cases", "C2", "payout of funds"), ("cases", "C3", "broken printer"),
                                  ("cases", "C4", None)], "corpus STRING, doc_id STRING, text STRING")
    asked = spark.createDataFrame([("Q", "late payout")], "question_id STRING, question STRING")
    first = search.vector_search(docs, asked, root=root).orderBy("rank").collect()
    assert first[0]["doc_id"] == "C1"

    def learn(*_):
        raise AssertionError("learned anew")

    monkeypatch.setattr(search, "learn_meaning", learn)
    assert search.vector_search(docs, asked, root=root).orderBy("rank").collect() == first
    more = docs.unionByName(spark.createDataFrame([("cases", "C0", "late payout")], docs.schema))
    again = search.vector_search(more, asked, root=root).orderBy("rank").collect()
    assert [r["doc_id"] for r in again[:2]] == ["C0", "C1"] and len(again) == len(first) + 1
    assert spark.read.parquet(f"{root}/documents").count() == 4


def test_stored_vectors_of_empty_tables(spark, tmp_path):
    docs = spark.createDataFrame([], "corpus STRING, doc_id STRING, text STRING")
    asked = spark.createDataFrame([("Q", "late payout")], "question_id STRING, question STRING")
    for _ in range(2):
        assert search.vector_search(docs, asked, root=str(tmp_path / "meaning")).collect() == []
