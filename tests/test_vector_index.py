"""The vector index against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from paysight import jobs

SCHEMA = "vec_id long, embedding array<float>, label int"


def compare_all(rows, k):
    """For each id the similarities of its neighbours, best first."""
    ids, vectors = [r[0] for r in rows], np.array([r[1] for r in rows], dtype=np.float64)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    similar = vectors @ vectors.T
    np.fill_diagonal(similar, -2)
    return {i: np.sort(s)[::-1][:k] for i, s in zip(ids, similar)}


def share_found(found, true):
    """The share of neighbours that are as similar as the last true one."""
    return np.mean([r["similarity"] >= true[r["vec_id"]][-1] - 1e-5 for r in found])


def test_similar_vectors_of_a_table(spark, sf001, tmp_path):
    table = spark.read.parquet(f"{sf001}/embeddings.parquet")
    rows = [(r["vec_id"], r["embedding"]) for r in table.collect()]
    found = jobs.similar_vectors(spark, sf001, root=str(tmp_path)).collect()
    assert len(found) == 15 * len(rows) and share_found(found, compare_all(rows, 15)) >= 0.9
    again = jobs.similar_vectors(spark, sf001, table.filter(F.col("vec_id") < 3), k=2, root=str(tmp_path))
    assert sorted((r["vec_id"], r["rank"]) for r in again.collect()) == [(i, n) for i in range(3) for n in (1, 2)]
