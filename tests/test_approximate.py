import numpy as np

from monthwise.jobs import profiling as P
from monthwise.jobs.inputs import clean_credit_panel


def test_approx_quantiles_within_rank_error(spark, sf001):
    got = P.approx_quantiles(spark, sf001).collect()
    panel = clean_credit_panel(spark, sf001).toPandas()
    for r in got:
        vals = np.sort(panel[r.column_name].dropna().to_numpy(dtype=float))
        n = len(vals)
        assert r.n == n
        if n == 0:
            assert r.value is None
            continue
        assert r.value in vals
        lo, hi = np.searchsorted(vals, r.value, "left"), np.searchsorted(vals, r.value, "right")
        target = r.p * n
        gap = 0 if lo <= target <= hi else min(abs(lo - target), abs(hi - target))
        assert gap <= 0.01 * n
