import numpy as np
import pytest
from pyspark.sql import functions as F

from monthwise.llm.whitening import whiten


def table(spark, vectors):
    return spark.createDataFrame([(i, None if v is None else [int(x) for x in v]) for i, v in enumerate(vectors)], "id long, x array<long>")


def whitened(spark, vectors, **options):
    """Rows of components by id, and the facts that all rows share."""
    rows = whiten(table(spark, vectors), "id", F.col("x"), **options).orderBy("id", "component").collect()
    found = {}
    for row in rows:
        found.setdefault(row.id, []).append(row.whitened)
    return found, rows


def numpy_whitened(x, weight, k):
    mean = (x * weight[:, None]).sum(0) / weight.sum()
    covariance = ((x - mean) * weight[:, None]).T @ (x - mean) / weight.sum()
    values, vectors = np.linalg.eigh(covariance)
    return ((x - mean) @ vectors / np.sqrt(values))[:, ::-1][:, :k], values[::-1][:k] / values.sum()


@pytest.mark.parametrize("by_count", [True, False])
def test_equals_numpy_with_many_copies_of_one_vector(spark, by_count):
    dice = np.random.default_rng(3)
    distinct = (dice.normal(size=(200, 6)) * [9, 7, 5, 3, 2, 1] * 1000).astype(int)
    x = np.concatenate([distinct, np.repeat(distinct[:1], 150, axis=0)])
    found, rows = whitened(spark, x, components=4, by_count=by_count)
    weight = np.where(np.arange(200) == 0, 151, 1) if by_count else np.ones(200, int)
    expected, shares = numpy_whitened(distinct.astype(float), weight, 4)
    own = np.array([found[i] for i in range(200)])
    assert np.allclose(np.abs(own), np.abs(expected), atol=1e-9)
    assert np.allclose(np.sign(own * expected).std(axis=0), 0)
    assert all(found[i] == found[0] for i in range(200, 350))
    assert np.allclose([r.explained for r in rows[:4]], shares)
    assert rows[0].identity_error < 1e-9 and rows[0].n == weight.sum()
    sums = (distinct * weight[:, None]).sum(0)
    assert rows[4].deviation == sum(int(v) ** 2 for v in weight.sum() * distinct[1] - sums)


def test_lengths_are_fitted_apart_and_missing_vectors_take_no_part(spark):
    found, rows = whitened(spark, [[1, 5], [2, 4], [9, 9], None, [], [1, 2, 3], [3, 2, 2], [7, 7, 1], [0, 0, 5]])
    assert sorted(found) == [0, 1, 2, 5, 6, 7, 8]
    assert {(r.id < 3, r.n) for r in rows} == {(True, 3), (False, 4)}
    assert all(r.identity_error < 1e-6 for r in rows)


def test_no_variance_and_no_rows(spark):
    found, rows = whitened(spark, [[4, 4, 4]] * 3)
    assert found == {i: [0.0] * 3 for i in range(3)} and {r.identity_error for r in rows} == {0.0}
    assert whitened(spark, [None])[1] == []


def test_numbers_beyond_a_long_do_not_wrap(spark):
    found, rows = whitened(spark, [[2**62, 1], [-(2**62), 2], [0, 7]])
    assert rows[0].deviation == 2**63 - 1
    assert np.allclose(np.abs([found[i][0] for i in range(3)]), [1.5**0.5, 1.5**0.5, 0], atol=1e-9)
