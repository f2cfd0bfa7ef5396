import numpy as np
import pytest
from pyspark.sql import functions as F

from monthwise.functions import scalars as S
from monthwise.jobs import profiling as P
from monthwise.jobs import scalar_features as SF
from monthwise.operators import ranking
from monthwise.operators.ranking import exact_quantiles
from tests.oracle import assert_same, duck

CASES = [
    (P.value_counts, P.VALUE_COUNTS_SQL),
    (P.distinct_entities, P.DISTINCT_ENTITIES_SQL),
    (P.null_profile, P.NULL_PROFILE_SQL),
    (P.label_crosstab, P.LABEL_CROSSTAB_SQL),
    (P.event_rate_by_period, P.EVENT_RATE_BY_PERIOD_SQL),
    (P.entity_means, P.ENTITY_MEANS_SQL),
    (P.entity_medians, P.ENTITY_MEDIANS_SQL),
    (P.entity_all_null, P.ENTITY_ALL_NULL_SQL),
    (P.entity_ever_positive, P.ENTITY_EVER_POSITIVE_SQL),
    (P.short_history_entities, P.SHORT_HISTORY_ENTITIES_SQL),
    (P.class_balance, P.CLASS_BALANCE_SQL),
    (P.column_quantiles, P.COLUMN_QUANTILES_SQL),
    (P.pearson_corr, P.PEARSON_CORR_SQL),
    (P.corr_matrix, P.CORR_MATRIX_SQL),
    (P.entity_corr_matrix, P.ENTITY_CORR_MATRIX_SQL),
    (P.class_means, P.CLASS_MEANS_SQL),
    (P.box_stats, P.BOX_STATS_SQL),
    (P.zscore_outliers, P.ZSCORE_OUTLIERS_SQL),
    (P.outlier_entities, P.OUTLIER_ENTITIES_SQL),
    (SF.log_transform, SF.LOG_TRANSFORM_SQL),
    (SF.ratio_features, SF.RATIO_FEATURES_SQL),
    (SF.negative_flag, SF.NEGATIVE_FLAG_SQL),
    (SF.abs_log, SF.ABS_LOG_SQL),
    (SF.interaction_features, SF.INTERACTION_FEATURES_SQL),
    (SF.parse_yearmonth, SF.PARSE_YEARMONTH_SQL),
    (SF.apply_threshold, SF.APPLY_THRESHOLD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_jobs_match_duckdb(spark, sf001, job, sql):
    assert_same(job(spark, sf001), duck(sf001, sql))


@pytest.mark.parametrize("job,sql", CASES[:12], ids=[c[0].__name__ for c in CASES[:12]])
def test_jobs_match_duckdb_on_odd_rows(spark, job, sql):
    import os
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_same(job(spark, odd), duck(odd, sql))


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(7)
    vals = np.concatenate([rng.integers(0, 50, 3000), rng.normal(0, 1000, 2000).round(), [7] * 1500])
    df = spark.createDataFrame([(int(i % 3), float(v)) for i, v in enumerate(vals)], "g int, v double")
    probs = [0.0, 0.01, 0.25, 0.5, 0.75, 0.99, 1.0]
    got = {(r.g, r.p): r.value for r in exact_quantiles(df, ["g"], "v", probs).collect()}
    for g in range(3):
        sub = vals[np.arange(len(vals)) % 3 == g]
        for p in probs:
            assert got[(g, p)] == pytest.approx(np.quantile(sub, p), rel=1e-12, abs=1e-9)


def test_more_rows_get_more_buckets_with_the_same_totals(spark, monkeypatch):
    df = spark.range(30_000).select((F.col("id") % 3).alias("g"), F.xxhash64("id").alias("h"), F.lit(1).alias("n"))
    df = df.where("g < 2 or h % 10 = 0").withColumn("g", F.least("g", F.lit(2)))
    assert ranking.with_range_bucket(df, ["g"], "h", "b").select("g", "b").distinct().count() == 3
    few = ranking.running_totals(df, ["g"], "h", ["n"])
    few = {tuple(r) for r in few.collect()}
    monkeypatch.setattr(ranking, "BUCKET_ROWS", 500)
    sizes = ranking.with_range_bucket(df, ["g"], "h", "b").groupBy("g", "b").count().collect()
    assert sum(r["g"] == 0 for r in sizes) >= 20 and sum(r["g"] == 2 for r in sizes) <= 3
    assert max(r["count"] for r in sizes) < 600
    assert {tuple(r) for r in ranking.running_totals(df, ["g"], "h", ["n"]).collect()} == few


def test_quantile_small_example(spark):
    df = spark.createDataFrame([(10.0,), (20.0,), (40.0,), (70.0,), (None,)], "v double")
    got = {r.p: r.value for r in exact_quantiles(df, [], "v", [0.5, 0.99]).collect()}
    assert got[0.5] == pytest.approx(30.0)
    assert got[0.99] == pytest.approx(69.1)


def test_scalar_edge_cases(spark):
    df = spark.createDataFrame([(-1.0, 0.0), (-2.0, 5.0), (None, 2.0), (3.0, None)], "x double, d double")
    got = df.select(S.log1p_or_null("x").alias("l"), S.safe_ratio("x", "d").alias("r"),
                    S.negative_flag("x").alias("f"), S.cap_above("x", F.lit(0.5)).alias("c")).collect()
    assert [r.l for r in got] == [None, None, None, pytest.approx(np.log(4.0))]
    assert [r.r for r in got] == [None, -0.4, None, None]
    assert [r.f for r in got] == [1, 1, 0, 0]
    assert [r.c for r in got] == [-1.0, -2.0, None, 0.5]


def test_equal_width_bin_edges(spark):
    df = spark.createDataFrame([(0.0,), (0.05,), (0.050001,), (0.3,), (1.0,), (None,)], "s double")
    got = [r.b for r in df.select(S.equal_width_bin("s", 0.0, 1.0, 20).alias("b")).collect()]
    assert got == [0, 0, 1, 5, 19, None]


def test_corr_matrix_constant_and_sparse_columns(spark):
    from monthwise.operators.profile import corr_matrix
    df = spark.createDataFrame([(1.0, 2.0, None), (1.0, 3.0, 5.0), (1.0, 4.0, None), (1.0, 6.0, 1.0)],
                               "a double, b double, c double")
    got = {(r.col_a, r.col_b): (r.corr, r.n) for r in corr_matrix(df, ["a", "b", "c"]).collect()}
    assert got[("a", "b")] == (None, 4)
    assert got[("b", "c")][1] == 2 and got[("b", "c")][0] == pytest.approx(-1.0)
    assert got[("a", "c")] == (None, 2)
