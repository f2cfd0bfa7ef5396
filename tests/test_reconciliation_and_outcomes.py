import numpy as np
import pytest
from pyspark.sql import functions as F

from monthwise.jobs import ingest, mixed, reshape
from monthwise.jobs.inputs import clean_credit_panel
from monthwise.operators import metrics
from monthwise.operators.isotonic import isotonic
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("job,sql", [
    (ingest.reconcile_panel_sources, ingest.RECONCILE_PANEL_SOURCES_SQL),
    (reshape.stored_training_matrix, reshape.STORED_TRAINING_MATRIX_SQL),
])
def test_jobs_match_duckdb(spark, sf001, job, sql):
    assert_same(job(spark, sf001), duck(sf001, sql))


def test_isotonic_small_known_answer(spark):
    rows = spark.createDataFrame([(0, 0.1), (0, 0.4), (0, 0.6), (1, 0.5), (1, 0.9)], "label int, score double")
    got = {r.score: r.calibrated for r in isotonic(rows).collect()}
    assert got == {0.1: 0.0, 0.4: 0.0, 0.5: 0.5, 0.6: 0.5, 0.9: 1.0}
    assert isotonic(rows.limit(0)).count() == 0


def _least_squares(n, positive):
    """Isotonic fit by its definition: the largest lower bound over all ranges that hold a score."""
    n, positive = np.r_[0, np.cumsum(n)], np.r_[0, np.cumsum(positive)]
    k = len(n) - 1
    share = [[(positive[j + 1] - positive[i]) / (n[j + 1] - n[i]) if j >= i else np.inf for j in range(k)] for i in range(k)]
    share = np.array(share)
    return [max(share[i, at:].min() for i in range(at + 1)) for at in range(k)]


def test_isotonic_over_many_ranges_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr("monthwise.operators.ranking.BUCKET_ROWS", 8)
    rng = np.random.default_rng(3)
    scores = np.round(rng.random(600), 2)
    labels = (rng.random(600) < scores * 0.6).astype(int)
    rows = spark.createDataFrame([*zip(labels.tolist(), scores.tolist(), strict=True)], "label int, score double")
    got = isotonic(rows).orderBy("score").toPandas()
    assert np.allclose(got["calibrated"], _least_squares(got["n"], got["n_positive"]))


def test_mixed_model_predictions(spark, sf001, scratch):
    got = mixed.mixed_logit_predictions(spark, sf001, output_root=scratch)
    assert got.count() == mixed.model_rows(spark, sf001).count()
    mean, label, lowest, highest = got.agg(F.avg("predicted_prob"), F.avg("credit_application"), F.min("predicted_prob"), F.max("predicted_prob")).first()
    assert 0 <= lowest <= highest <= 1 and abs(mean - label) < 0.1 * label
    assert metrics.roc_auc(got, "credit_application", "predicted_prob").first().auc > 0.7
    assert spark.read.parquet(f"{scratch}/*/confusion").agg(F.sum("n")).first()[0] == got.count()
