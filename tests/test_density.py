import math

import numpy as np
import pytest

from monthwise.jobs import density as DJ
from monthwise.operators import density as DN
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("job,sql", [(DJ.kernel_density, DJ.KERNEL_DENSITY_SQL), (DJ.pair_density, DJ.PAIR_DENSITY_SQL)],
                         ids=["kernel_density", "pair_density"])
def test_jobs_match_duckdb(spark, sf001, job, sql):
    assert_same(job(spark, sf001), duck(sf001, sql))


def _brute_loess(xs, ys, g, span=0.75):
    d = np.abs(xs - g)
    k = math.ceil(span * len(xs))
    dmax = np.sort(d)[k - 1]
    use = d <= dmax
    w = (1 - (d[use] / dmax) ** 3) ** 3 if dmax > 0 else np.ones(use.sum())
    t = xs[use] - g
    a = np.vstack([np.ones_like(t), t, t * t]).T
    beta = np.linalg.solve(a.T @ (w[:, None] * a), a.T @ (w * ys[use]))
    return beta[0]


def test_loess_matches_brute_force(spark):
    rng = np.random.default_rng(5)
    xs = np.round(rng.uniform(0, 1, 400), 2)
    ys = (rng.uniform(0, 1, 400) < xs ** 2).astype(float)
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(xs, ys)], "score double, label double")
    got = DN.loess(df, "score", "label", 10, 0.75).orderBy("grid_index").collect()
    grid = np.linspace(xs.min(), xs.max(), 10)
    for r, g in zip(got, grid):
        assert r.score == pytest.approx(g)
        assert r.fitted == pytest.approx(_brute_loess(xs, ys, g), rel=1e-6, abs=1e-9)


def test_local_regression_job_runs(spark, sf0001):
    out = DJ.local_regression(spark, sf0001).collect()
    assert len(out) == 50


def test_loess_on_heavy_ties_nulls_and_few_rows(spark):
    rng = np.random.default_rng(6)
    # a third of all rows share one score, the rest are heavy-tailed
    xs = np.concatenate([np.full(400, 0.5), rng.lognormal(0, 1.5, 800)])
    ys = np.sin(xs) + rng.normal(0, 0.1, len(xs))
    rows = [(float(a), float(b)) for a, b in zip(xs, ys)] + [(None, 1.0), (2.0, None)]
    df = spark.createDataFrame(rows, "score double, label double")
    got = DN.loess(df, "score", "label", 25, 0.6).orderBy("grid_index").collect()
    assert len(got) == 25
    for r in got:
        assert r.fitted == pytest.approx(_brute_loess(xs, ys, r.score, 0.6), rel=1e-8, abs=1e-9)
    same = spark.createDataFrame([(1.0, 0.0)] * 5, "score double, label double")
    assert [r.fitted for r in DN.loess(same, "score", "label", 3).collect()] == [None] * 3
    assert DN.loess(same.limit(0), "score", "label", 3).count() == 0


def test_density_matches_direct_sum(spark):
    rng = np.random.default_rng(7)
    values = {0: np.concatenate([rng.normal(0, 1, 500), np.full(250, 3.0)]), 1: rng.exponential(5, 60)}
    df = spark.createDataFrame([(k, float(x)) for k, xs in values.items() for x in xs] + [(1, None), (2, 4.0)],
                               "kind int, value double")
    got = DN.gaussian_kde(df, "value", "kind", 40).collect()
    assert {r.kind for r in got} == {0, 1} and len(got) == 80
    for r in got:
        xs = values[r.kind]
        h = xs.std(ddof=1) * len(xs) ** -0.2
        direct = np.exp(-0.5 * ((r.x - xs) / h) ** 2).sum() / (len(xs) * h * math.sqrt(2 * math.pi))
        assert r.density == pytest.approx(direct, rel=1e-9, abs=1e-12)
