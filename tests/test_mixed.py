import numpy as np
import pytest

from monthwise.jobs import mixed as MJ
from monthwise.ml import mixed as MX


def test_intraclass_known_answer():
    a, b = MX.intraclass(0.5, 1.0)
    assert a == pytest.approx(0.104387, abs=1e-6)
    assert b == pytest.approx(0.208774, abs=1e-6)


def test_planted_effects_recovered(spark):
    # made-up data with known coefficients and client and month intercepts
    rng = np.random.default_rng(2)
    clients, months = 300, 12
    u = rng.normal(0, 1.2, clients)
    v = rng.normal(0, 0.4, months)
    rows = []
    for c in range(clients):
        for m in range(months):
            x1, x2 = rng.normal(), rng.normal()
            eta = -2.0 + 1.0 * x1 - 0.8 * x2 + u[c] + v[m]
            rows.append((c, m, float(x1), float(x2), int(rng.uniform() < 1 / (1 + np.exp(-eta)))))
    df = spark.createDataFrame(rows, "client long, month int, x1 double, x2 double, y int")
    fit = MX.fit_mixed_logit(df, "y", ["x1", "x2"], "client", "month")
    coef = dict(zip(fit.terms, fit.coefficients))
    assert coef["x1"] > 0.5 and coef["x2"] < -0.4
    assert fit.var_a > fit.var_b >= 0


def test_mixed_logit_job_laws(spark, sf001):
    est = {r.term: r.estimate for r in MJ.mixed_logit(spark, sf001).collect()}
    assert est["var_client"] >= 0 and est["var_month"] >= 0
    assert est["volume_debit_trx_scaled"] > 0 and est["volume_credit_trx_scaled"] < 0
    assert est["var_client"] > est["var_month"]


def test_estimates_have_settled(spark, sf001):
    rows = MJ.model_rows(spark, sf001).cache()
    fits = [MX.fit_mixed_logit(rows, "credit_application", MJ.TERMS, "client_nr", "yearmonth", tol=tol) for tol in (1e-5, 1e-8)]
    for name in ("coefficients", "var_a", "var_b"):
        assert getattr(fits[0], name) == pytest.approx(getattr(fits[1], name), rel=1e-3, abs=1e-3)
