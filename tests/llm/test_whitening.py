"""Whitening against plain integer and floating-point arithmetic."""

import math
import random

import numpy as np
import pytest

from marketlake.llm.whitening import fit_whitening, product_sums, whiten, whitened_embeddings

SCHEMA = "vec_id long, embedding array<float>, n int, whitened int"


@pytest.fixture(scope="module")
def vectors():
    rng = random.Random(2)
    rows = [[rng.gauss(0, 1), rng.gauss(2, 0.1), rng.gauss(0, 0.5), 0.25, rng.gauss(-1, 3)] for _ in range(300)]
    rows = [[float(np.float32(c)) for c in row] for row in rows]
    return dict(enumerate([*rows, rows[0], rows[0]]))


ODD = {900: None, 901: [], 902: [1.0, None, 2.0, 3.0, 4.0], 903: [math.nan, 1.0, 1.0, 1.0, 1.0], 904: [math.inf, 1.0, 1.0, 1.0, 1.0], 905: [1.0, 2.0]}


def store(spark, folder, vectors):
    # The extra columns clash with names used inside the operator.
    rows = [(i, v, 1, 2) for i, v in vectors.items()]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/embeddings.parquet")


@pytest.mark.parametrize("top", [1, 5, 3000, 1 << 40])
def test_product_sums_are_exact(top):
    numbers = np.random.default_rng(top).integers(-top, top, (130, 6))
    exact = numbers.astype(object).T @ numbers.astype(object)
    assert np.array_equal(np.triu(product_sums(numbers)), np.triu(exact))


def test_whitened_embeddings_match_plain_arithmetic(spark, scratch_dir, vectors):
    store(spark, scratch_dir, vectors | ODD)
    found = whitened_embeddings(spark, scratch_dir).collect()
    x = np.array([[math.floor(1024 * c) + 100000 for c in v] for v in vectors.values()])
    n, sums = len(x), x.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    expected = (x - sums / n) @ axes[:, :4] / np.sqrt(values[:4])
    assert len(found) == n * 4  # the fourth dimension never varies
    signs = {r.component: np.sign(r.whitened * expected[0, r.component - 1]) for r in found if r.vec_id == 0}
    for r in found:
        assert r.n == n
        assert r.deviation == sum((n * int(c) - int(s)) ** 2 for c, s in zip(x[r.vec_id], sums, strict=True))
        assert r.whitened * signs[r.component] == pytest.approx(expected[r.vec_id, r.component - 1], abs=1e-8)
        assert r.explained == pytest.approx(values[r.component - 1] / values.sum(), rel=1e-9)
        assert r.identity_error < 1e-9


def test_nothing_to_whiten(spark, scratch_dir):
    store(spark, scratch_dir, {i: v for i, v in ODD.items() if i != 905})
    assert whitened_embeddings(spark, scratch_dir).count() == 0
    same = spark.createDataFrame([(i, [1.0, 2.0], 1, 2) for i in range(5)], SCHEMA)
    assert len(fit_whitening(same, "embedding").variances) == 0
    assert fit_whitening(same.where("vec_id < 0"), "embedding") is None


def test_far_entries_do_not_overflow(spark):
    rows = spark.createDataFrame([(1, [1e30, 0.0], 1, 2), (2, [-1e30, 1.0], 1, 2), (3, [0.0, 2.0], 1, 2)], SCHEMA)
    fitted = fit_whitening(rows, "embedding")
    out = {r.vec_id: r for r in whiten(rows, fitted, "vec_id", "embedding").collect()}
    assert out[1].deviation > 2**63 and out[3].whitened[0] == pytest.approx(0, abs=1e-6)
