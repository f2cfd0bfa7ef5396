import numpy as np
import pytest

from monthwise.jobs import mixed as XJ


def test_client_and_month_shares_of_variance(spark, sf001):
    found = {r.grouping: r for r in XJ.intraclass_corr(spark, sf001).collect()}
    client, month = found["client_nr"], found["yearmonth"]
    assert 1 > client.icc > month.icc >= 0 and client.icc + month.icc < 1
    assert client.icc == pytest.approx(client.variance / (client.variance + month.variance + np.pi ** 2 / 3))
