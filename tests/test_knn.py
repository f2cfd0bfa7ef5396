import math

import numpy as np
import pytest

from monthwise.jobs import preparation as PJ
from monthwise.jobs.inputs import clean_credit_panel


def brute_force(rows, k=3):
    """Every pair compared: the expected answer for small inputs."""
    out = {}
    m = len(rows[0][1])
    for key, vals in rows:
        filled = list(vals)
        for c in range(m):
            if vals[c] is not None:
                continue
            cands = []
            for key2, v2 in rows:
                if key2 == key or v2[c] is None:
                    continue
                shared = [j for j in range(m) if vals[j] is not None and v2[j] is not None]
                if shared:
                    d = math.sqrt(m / len(shared) * sum((vals[j] - v2[j]) ** 2 for j in shared))
                    cands.append((d, key2, v2[c]))
            cands.sort()
            top = cands[:k]
            filled[c] = sum(t[2] for t in top) / len(top) if top else None
        out[key] = filled
    return out


def _compare(got_rows, expected, cols):
    for r in got_rows:
        exp = expected[(r[0], r[1])]
        for i, c in enumerate(cols):
            if exp[i] is None:
                assert r[c] is None
            else:
                assert r[c] == pytest.approx(exp[i], rel=1e-9, abs=1e-9)


def test_job_matches_brute_force(spark, sf0001):
    panel = clean_credit_panel(spark, sf0001).select("client_nr", "yearmonth", *PJ.MEASURES).toPandas()
    rows = [((int(r.client_nr), int(r.yearmonth)), [None if v != v else float(v) for v in r[2:]])
            for r in panel.itertuples(index=False)]
    got = PJ.knn_impute(spark, sf0001).collect()
    assert len(got) == len(rows)
    _compare(got, brute_force(rows), PJ.MEASURES)
