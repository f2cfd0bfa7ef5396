"""Evaluation jobs over stand-in scores of the clean panel.

They exercise the metric operators on whole panels with a fixed, model-free
probability; the same operators evaluate fitted models in :mod:`monthwise.plans.training`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.functions.scalars import apply_threshold
from monthwise.jobs.inputs import SCORES_SQL, clean_credit_panel, stand_in_scores
from monthwise.operators import metrics as M

SWEEP_THRESHOLDS = [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return stand_in_scores(clean_credit_panel(spark, data_dir))


def _predicted(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    return _scores(spark, data_dir).withColumn("prediction", apply_threshold("score", threshold))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.confusion_matrix(_predicted(spark, data_dir))


def classification_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.classification_score(M.confusion_counts(_predicted(spark, data_dir)))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.classification_report(M.confusion_counts(_predicted(spark, data_dir)))


def f1_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.f1_scores(M.confusion_counts(_predicted(spark, data_dir)))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.roc_auc(_scores(spark, data_dir))


def calibration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.calibration_curve(_scores(spark, data_dir), 50)


def probability_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.probability_loss(_scores(spark, data_dir), eps=1e-7, gamma=2.0)


def pearson_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _scores(spark, data_dir)
    return s.select("client_nr", "yearmonth", F.col("score").alias("fitted"),
                    M.pearson_residuals(s).alias("residual"))


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.score_histogram(_scores(spark, data_dir), 20)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.threshold_sweep(_scores(spark, data_dir), SWEEP_THRESHOLDS)


# ---------------------------------------------------------------- DuckDB checks

_S = "WITH " + SCORES_SQL
_COUNTS = _S + """,
pred AS (SELECT *, CASE WHEN score > 0.5 THEN 1 ELSE 0 END AS prediction FROM scores),
c AS (SELECT count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
             count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
             count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
             count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn FROM pred),
pc AS (SELECT *,
         CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0 END AS p0,
         CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0 END AS r0,
         CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS p1,
         CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS r1,
         tn + fp AS s0, tp + fn AS s1, tp + fp + tn + fn AS n FROM c),
pf AS (SELECT *, CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0 END AS f0,
                 CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE 0 END AS f1 FROM pc)"""

CONFUSION_MATRIX_SQL = _COUNTS + """
SELECT 0 AS predicted, 0 AS actual, tn AS n FROM c UNION ALL
SELECT 0, 1, fn FROM c UNION ALL SELECT 1, 0, fp FROM c UNION ALL SELECT 1, 1, tp FROM c"""

CLASSIFICATION_SCORE_SQL = _COUNTS + """
SELECT CASE WHEN n > 0 THEN (tp + tn) / n ELSE 0 END AS accuracy,
       CASE WHEN n > 0 THEN (p0 * s0 + p1 * s1) / n ELSE 0 END AS precision,
       CASE WHEN n > 0 THEN (r0 * s0 + r1 * s1) / n ELSE 0 END AS recall,
       CASE WHEN n > 0 THEN (f0 * s0 + f1 * s1) / n ELSE 0 END AS f1
FROM pf"""

CLASSIFICATION_REPORT_SQL = _COUNTS + """
SELECT '0' AS label, p0 AS precision, r0 AS recall, f0 AS f1, s0 AS support FROM pf UNION ALL
SELECT '1', p1, r1, f1, s1 FROM pf UNION ALL
SELECT 'accuracy', NULL, NULL, CASE WHEN n > 0 THEN (tp + tn) / n ELSE 0 END, n FROM pf UNION ALL
SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n FROM pf UNION ALL
SELECT 'weighted avg', CASE WHEN n > 0 THEN (p0 * s0 + p1 * s1) / n ELSE 0 END,
       CASE WHEN n > 0 THEN (r0 * s0 + r1 * s1) / n ELSE 0 END,
       CASE WHEN n > 0 THEN (f0 * s0 + f1 * s1) / n ELSE 0 END, n FROM pf"""

F1_SCORES_SQL = _COUNTS + """
SELECT (f0 + f1) / 2 AS macro_f1, f1 AS positive_f1,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 1 END AS positive_precision FROM pf"""

ROC_AUC_SQL = _S + """,
pairs AS (SELECT
   (SELECT count(*) FROM scores WHERE label = 1) AS n_pos,
   (SELECT count(*) FROM scores WHERE label = 0) AS n_neg),
r AS (SELECT label, rank() OVER (ORDER BY score) AS lo, count(*) OVER (PARTITION BY score) AS ties FROM scores
      WHERE label IN (0, 1))
SELECT CASE WHEN n_pos > 0 AND n_neg > 0 THEN
         (sum(lo + (ties - 1) / 2.0) FILTER (WHERE label = 1) - n_pos * (n_pos + 1) / 2.0) / (n_pos * n_neg)
       END AS auc, any_value(n_pos) AS n_pos, any_value(n_neg) AS n_neg
FROM r, pairs GROUP BY n_pos, n_neg"""

CALIBRATION_CURVE_SQL = _S + """
SELECT len(list_filter(range(1, 50), lambda k: k / 50 < score))::INT AS bin, avg(score) AS mean_score,
       avg(label::DOUBLE) AS frac_positive, count(*) AS n
FROM scores GROUP BY 1"""

PROBABILITY_LOSS_SQL = _S + """,
p AS (SELECT label, least(greatest(score, 1e-7), 1 - 1e-7) AS p FROM scores),
t AS (SELECT CASE WHEN label = 1 THEN p ELSE 1 - p END AS pt FROM p)
SELECT avg(-ln(pt)) AS log_loss, avg(-pow(1 - pt, 2) * ln(pt)) AS focal_loss, count(*) AS n FROM t"""

PEARSON_RESIDUALS_SQL = _S + """
SELECT client_nr, yearmonth, score AS fitted, (label - score) / sqrt(score * (1 - score)) AS residual FROM scores"""

SCORE_HISTOGRAM_SQL = _S + """,
b AS (SELECT len(list_filter(range(1, 20), lambda k: k / 20 < score))::INT AS bin FROM scores),
g AS (SELECT range::INT AS bin FROM range(20))
SELECT g.bin, g.bin / 20.0 AS lower, (g.bin + 1) / 20.0 AS upper, count(b.bin) AS n
FROM g LEFT JOIN b ON g.bin = b.bin GROUP BY g.bin"""

THRESHOLD_SWEEP_SQL = _S + """,
t AS (SELECT unnest([0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]::DOUBLE[]) AS threshold),
c AS (SELECT threshold,
        count(*) FILTER (WHERE label = 1 AND score > threshold) AS tp,
        count(*) FILTER (WHERE label = 0 AND score > threshold) AS fp,
        count(*) FILTER (WHERE label = 0 AND NOT score > threshold) AS tn,
        count(*) FILTER (WHERE label = 1 AND NOT score > threshold) AS fn
      FROM t, scores GROUP BY threshold),
pc AS (SELECT threshold,
         CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0 END AS p0,
         CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0 END AS r0,
         CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS p1,
         CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS r1 FROM c),
m AS (SELECT threshold, ((CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0 END)
                       + (CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE 0 END)) / 2 AS macro_f1 FROM pc)
SELECT threshold, macro_f1, row_number() OVER (ORDER BY macro_f1 DESC, threshold) = 1 AS is_best FROM m"""
