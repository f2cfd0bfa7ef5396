import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from monthwise.jobs import preparation as PJ
from monthwise.jobs import splits as SJ
from monthwise.jobs.inputs import clean_credit_panel
from monthwise.operators import prepare as PR
from monthwise.operators import ranking
from monthwise.operators import sampling as SA
from tests.oracle import assert_same, duck

CASES = [
    (PJ.cap_upper_quantile, PJ.CAP_UPPER_QUANTILE_SQL),
    (PJ.fill_median, PJ.FILL_MEDIAN_SQL),
    (PJ.median_imputer, PJ.MEDIAN_IMPUTER_SQL),
    (PJ.fill_constant, PJ.FILL_CONSTANT_SQL),
    (PJ.quantile_bin, PJ.QUANTILE_BIN_SQL),
    (PJ.one_hot, PJ.ONE_HOT_SQL),
    (PJ.standardize, PJ.STANDARDIZE_SQL),
    (PJ.series_znorm, PJ.SERIES_ZNORM_SQL),
    (PJ.nearest_entity_join, PJ.NEAREST_ENTITY_JOIN_SQL),
    (PJ.impute_nearest_entity, PJ.IMPUTE_NEAREST_ENTITY_SQL),
    (SJ.class_weights, SJ.CLASS_WEIGHTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_jobs_match_duckdb(spark, sf001, job, sql):
    assert_same(job(spark, sf001), duck(sf001, sql))


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_jobs_match_duckdb_odd(spark, job, sql):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_same(job(spark, odd), duck(odd, sql))


def test_quantile_bin_examples(spark):
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate([1, 1, 1, 2, 2, 3, 3, 5, 5, 7])],
                               "client_nr long, CRG double")
    got = [r.b for r in PR.quantile_bin(df, "CRG", 5, "b").orderBy("client_nr").collect()]
    assert got == [0, 0, 0, 0, 0, 1, 1, 2, 2, 3]
    df2 = spark.createDataFrame([(i, float(i + 1)) for i in range(10)], "client_nr long, CRG double")
    got2 = [r.b for r in PR.quantile_bin(df2, "CRG", 5, "b").orderBy("client_nr").collect()]
    assert got2 == [0, 0, 1, 1, 2, 2, 3, 3, 4, 4]


def test_split_sizes_and_determinism(spark, sf001):
    a = SJ.split_train_test(spark, sf001)
    n = a.count()
    assert a.where("split = 'test'").count() == math.ceil(0.2 * n)
    b = SJ.split_train_test(spark, sf001)
    assert a.exceptAll(b).count() == 0
    other = SJ.split_train_test(spark, sf001, seed=7)
    assert a.exceptAll(other).count() > 0


def test_entity_split_keeps_clients_whole(spark, sf001):
    s = SJ.entity_split(spark, sf001)
    per = s.groupBy("client_nr").agg(F.countDistinct("split").alias("k"), F.first("split").alias("split"))
    assert per.where("k > 1").count() == 0
    c = per.count()
    assert per.where("split = 'test'").count() == math.ceil(0.2 * c)


def test_stratified_entity_split(spark, sf001):
    s = SJ.stratified_entity_split(spark, sf001).toPandas()
    for _, g in s.groupby("stratum"):
        assert (g.split == "test").sum() == math.ceil(0.2 * len(g))


def test_folds(spark, sf001):
    g = SJ.group_kfold(spark, sf001).toPandas()
    assert g.groupby("client_nr").fold.nunique().max() == 1
    assert set(g.fold) == {0, 1, 2}
    s = SJ.stratified_kfold(spark, sf001).toPandas()
    for _, grp in s.groupby("credit_application"):
        sizes = grp.fold.value_counts()
        assert sizes.max() - sizes.min() <= 1


def test_undersample_balances(spark, sf001):
    u = SJ.undersample(spark, sf001).groupBy("credit_application").count().collect()
    counts = [r["count"] for r in u]
    assert len(counts) == 2 and counts[0] == counts[1]


def test_approx_median_within_rank_error(spark, sf001):
    out = PJ.approx_median_imputer(spark, sf001)
    panel = clean_credit_panel(spark, sf001)
    checked = 0
    for c in ["volume_debit_trx", "min_balance", "CRG"]:
        vals = np.sort(np.array([r[0] for r in panel.select(c).where(F.col(c).isNotNull()).collect()], float))
        null_keys = panel.where(F.col(c).isNull()).select("client_nr", "yearmonth").limit(1)
        row = out.join(null_keys, ["client_nr", "yearmonth"]).select(c).first()
        if row is None:
            continue
        checked += 1
        filled = row[0]
        lo, hi = np.searchsorted(vals, filled, "left"), np.searchsorted(vals, filled, "right")
        n = len(vals)
        assert filled in vals
        assert min(abs(lo - n / 2), abs(hi - n / 2), 0 if lo <= n / 2 <= hi else n) <= 0.01 * n
    assert checked >= 1


def test_undersample_takes_the_lowest_hashes_of_each_class(spark):
    rows = spark.range(20_000).select(F.col("id").alias("k"), (F.col("id") % 100 == 0).cast("int").alias("label"))
    kept = SA.undersample(rows, "label", ["k"], seed=3)
    ranked = ranking.ranked_by_hash(rows, ["label"], ["k"], 3).where("_rank < 200").drop("_rank")
    assert kept.count() == 400 and kept.columns == ranked.columns
    assert kept.exceptAll(ranked).count() == 0
