"""Whitening against numpy on all rows at once."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfscope.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, whitening string"


def vectors(spark, arrays):
    return spark.createDataFrame([(i, a, "old") for i, a in enumerate(arrays)], SCHEMA)


def sample(n=40, size=6):
    rows = np.random.default_rng(1).normal(size=(n, size)).astype(np.float32)
    # A third of all rows is one vector.
    return [*rows.tolist(), *[rows[0].tolist()] * (n // 2)]


@pytest.mark.parametrize("weigh_copies", [True, False])
def test_equals_numpy(spark, weigh_copies):
    odd = [None, [], [1.0] * 5 + [None], [1.0] * 5 + [float("nan")], [1.0] * 5 + [float("inf")], [1.0]]
    found = whitening.whiten(vectors(spark, sample() + odd), "embedding", 4, weigh_copies).orderBy("vec_id").collect()
    x = np.floor(np.array(sample(), np.float64) * 64).astype(int) + 1_000_000
    assert [r.vec_id for r in found] == list(range(len(x)))
    fitted = x if weigh_copies else np.unique(x, axis=0)
    n, sums = len(fitted), fitted.sum(0)
    matrix = np.cov(fitted.T - (sums / n)[:, None], bias=True)
    values, directions = np.linalg.eigh(matrix)
    values, directions = values[::-1][:4], directions[:, ::-1][:, :4]
    expected = (x - sums / n) @ directions / np.sqrt(values)
    got = np.array([r.whitening["values"] for r in found])
    signs = np.sign((got * expected).sum(0))
    assert np.allclose(got, expected * signs, atol=1e-9)
    assert [int(r.whitening.deviation) for r in found] == ((n * x - sums) ** 2).sum(1).tolist()
    assert np.allclose(found[0].whitening.explained, values / np.trace(matrix))
    assert all(r.whitening.n == n and r.whitening.identity_error < 1e-9 for r in found)


@pytest.mark.parametrize("arrays", [[], [None, []], [[1.0, 2.0]], [[1.0, 2.0]] * 3])
def test_without_variance_there_are_no_components(spark, arrays):
    found = whitening.whiten(vectors(spark, arrays), "embedding").collect()
    assert len(found) == sum(bool(a) for a in arrays)
    assert all(r.whitening["values"] == [] for r in found)


def test_query_gives_a_row_for_each_vector_and_component(spark, odd_dir):
    found = whitening.whitening_job(spark, odd_dir)
    usable = spark.read.parquet(f"{odd_dir}/embeddings.parquet").where(whitening.is_usable(F.col("embedding"))).count()
    assert found.count() == 32 * usable == found.where("n = %d and identity_error < 0.0001" % usable).count()
    assert {r.component for r in found.select("component").distinct().collect()} == set(range(1, 33))
