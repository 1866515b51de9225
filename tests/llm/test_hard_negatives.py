"""Hard negatives against a comparison of all pairs."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from paysight.llm import hard_negatives

VECTORS = "vec_id long, label int, embedding array<float>, score long, cell string"


def by_all_pairs(rows):
    whole = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v, *_ in rows]
    out = set()
    for i, label, v in whole:
        if i % 5:
            continue
        found = sorted((-sum(a * b for a, b in zip(v, w)), j, m) for j, m, w in whole if j != i)
        for positive, p, _ in [f for f in found if f[2] == label][:5]:
            near = [f for f in found if f[2] != label and 50 * -positive <= 100 * -f[0] <= 95 * -positive]
            out |= {(i, p, k + 1, j, -positive, -score) for k, (score, j, _) in enumerate(near[:3])}
    return out


@pytest.mark.parametrize("size", [1, 300, 100_000])
def test_matches_all_pairs_in_small_and_large_numbers(spark, monkeypatch, size):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 50)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 20)
    rng = random.Random(size)
    centres = [[rng.gauss(0, size) for _ in range(6)] for _ in range(3)]
    rows = [(i, i % 3, [float(np.float32(c + rng.gauss(0, size))) for c in centres[i % 3]], 1, "x") for i in range(200)]
    rows += [(200 + i, i % 3, rows[0][2], 1, "x") for i in range(40)]
    found = hard_negatives.mine(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 5 == 0)
    assert {tuple(r) for r in found.collect()} == by_all_pairs(rows)


def test_packed_products_are_exact():
    rng = np.random.default_rng(4)
    for low, high in [(-3, 4), (-300, 300), (0, 1), (-2**20, 2**20), (-2**30, 2**30)]:
        a, b = rng.integers(low, high, (70, 9)), rng.integers(low, high, (33, 9))
        got = np.concatenate(list(hard_negatives.scores(a, b)))
        assert (got == a.astype(object) @ b.astype(object).T).all()


def test_odd_vectors_take_no_part(spark):
    good = [0.5, 0.25]
    rows = [
        (0, 1, good, 1, "x"), (0, 1, good, 1, "x"), (1, 1, good, 1, "x"), (2, 2, [0.4, 0.2, 0.0], 1, "x"),
        (3, 2, None, 1, "x"), (4, 2, [], 1, "x"), (6, 2, [float("nan"), 1.0], 1, "x"), (7, 2, [None, 1.0], 1, "x"),
        (8, None, good, 1, "x"), (None, 2, good, 1, "x"), (9, 2, [float("inf"), 1.0], 1, "x"),
    ]
    vectors = spark.createDataFrame(rows, VECTORS)
    found = hard_negatives.mine(vectors, F.col("vec_id") % 5 == 0).collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 2, 128 * 128 + 64 * 64, 128 * 102 + 64 * 51)]
    assert hard_negatives.mine(vectors.limit(0), F.col("vec_id") % 5 == 0).count() == 0
