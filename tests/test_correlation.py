import numpy as np
import pytest

from monthwise.operators.profile import corr_matrix


def test_pairwise_complete_rows_over_many_tasks(spark):
    dice = np.random.default_rng(8)
    x = dice.normal(size=(900, 4)) * [1, 1e-3, 1e6, 1] + [0, 5, 1e9, 0]
    x[:, 1] += x[:, 0] * 1e-3
    x[dice.random(x.shape) < 0.3] = np.nan
    rows = [[None if np.isnan(v) else float(v) for v in row] + [7.1, None if i else 1.0] for i, row in enumerate(x)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double, same double, once double").repartition(7)
    found = {(r.col_a, r.col_b): (r["corr"], r["n"]) for r in corr_matrix(df, df.columns).collect()}
    assert len(found) == 15
    for i in range(4):
        for j in range(i + 1, 4):
            both = ~np.isnan(x[:, i]) & ~np.isnan(x[:, j])
            corr, n = found["abcd"[i], "abcd"[j]]
            assert n == both.sum() and corr == pytest.approx(np.corrcoef(x[both, i], x[both, j])[0, 1], abs=1e-9)
    assert found["a", "same"][0] is None and found["a", "same"][1] > 500
    assert found["same", "once"] == (None, 1)


def test_no_rows(spark):
    df = spark.createDataFrame([], "a double, b double, c double")
    assert sorted(map(tuple, corr_matrix(df, df.columns).collect())) == [("a", "b", None, 0), ("a", "c", None, 0), ("b", "c", None, 0)]
