import pytest
from pyspark.sql import functions as F

from monthwise.functions.scalars import apply_threshold
from monthwise.jobs import evaluation as E
from monthwise.operators import metrics as M
from tests.oracle import assert_same, duck

CASES = [
    (E.confusion_matrix, E.CONFUSION_MATRIX_SQL),
    (E.classification_score, E.CLASSIFICATION_SCORE_SQL),
    (E.classification_report, E.CLASSIFICATION_REPORT_SQL),
    (E.f1_scores, E.F1_SCORES_SQL),
    (E.roc_auc, E.ROC_AUC_SQL),
    (E.calibration_curve, E.CALIBRATION_CURVE_SQL),
    (E.probability_loss, E.PROBABILITY_LOSS_SQL),
    (E.pearson_residuals, E.PEARSON_RESIDUALS_SQL),
    (E.score_histogram, E.SCORE_HISTOGRAM_SQL),
    (E.threshold_sweep, E.THRESHOLD_SWEEP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_jobs_match_duckdb(spark, sf001, job, sql):
    assert_same(job(spark, sf001), duck(sf001, sql))


@pytest.fixture()
def tiny(spark):
    rows = [(0, 0.1), (0, 0.4), (0, 0.6), (1, 0.5), (1, 0.9)]
    return spark.createDataFrame(rows, "label int, score double")


def test_small_known_answers(tiny):
    pred = tiny.withColumn("prediction", apply_threshold("score", 0.5))
    counts = M.confusion_counts(pred).first()
    assert (counts.tn, counts.fp, counts.fn, counts.tp) == (2, 1, 1, 1)
    score = M.classification_score(M.confusion_counts(pred)).first()
    assert score.accuracy == pytest.approx(0.6)
    assert score.f1 == pytest.approx(0.6)
    f1 = M.f1_scores(M.confusion_counts(pred)).first()
    assert f1.macro_f1 == pytest.approx(0.583333, abs=1e-6)
    best = M.threshold_sweep(tiny, E.SWEEP_THRESHOLDS).where("is_best").first()
    assert best.threshold == pytest.approx(0.4)
    assert best.macro_f1 == pytest.approx(0.8)
    assert M.roc_auc(tiny).first().auc == pytest.approx(0.833333, abs=1e-6)


def test_auc_single_class_is_null(spark):
    df = spark.createDataFrame([(1, 0.2), (1, 0.3)], "label int, score double")
    row = M.roc_auc(df).first()
    assert row.auc is None and row.n_pos == 2 and row.n_neg == 0


def test_auc_independent_of_partitioning(spark, sf001):
    scores = E._scores(spark, sf001)
    a = M.roc_auc(scores).first().auc
    b = M.roc_auc(scores.repartition(13, F.rand(3))).first().auc
    assert a == pytest.approx(b, abs=1e-12)
