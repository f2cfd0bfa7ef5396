"""Jobs over the training-run metrics log: normalisation, acceptance and best model per run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.runtime import read_table, shared_folder
from monthwise.sources import tracker as TR


def _normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.normalize_metrics(read_table(spark, data_dir, "tracked_metrics"))


def normalize_run_metrics(spark: SparkSession, data_dir: str, metrics_table: str | None = None) -> DataFrame:
    """One value per run, model, dataset and metric with the run's tags.

    The rows are appended to the run metrics table under a new load id and returned; earlier
    loads stay in the table and out of the result.
    """
    return TR.append_metrics(_normalized(spark, data_dir), metrics_table or shared_folder(spark, "run_metrics"))


def acceptance_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.acceptance(_normalized(spark, data_dir), 0.6, 0.05)


def select_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.best_model_per_run(_normalized(spark, data_dir))


# ---------------------------------------------------------------- DuckDB checks

_NORM = """WITH c AS (
  SELECT run_id, model_name, dataset, lower(trim(metric)) AS metric, value, logged_at, tags
  FROM tracked_metrics
  WHERE value IS NOT NULL AND lower(value::VARCHAR) NOT LIKE '%nan%' AND model_name IS NOT NULL AND dataset IS NOT NULL),
n AS (
  SELECT run_id, model_name, dataset, metric,
         arg_max(value, (logged_at, value)) AS value,
         arg_max(tags, (logged_at, value)) AS tags
  FROM c GROUP BY run_id, model_name, dataset, metric),
norm AS (
  SELECT run_id, model_name, dataset, metric, value,
         try_cast(json_extract_string(tags, '$.threshold') AS DOUBLE) AS threshold,
         json_extract_string(tags, '$.commit') AS commit
  FROM n)"""

NORMALIZE_RUN_METRICS_SQL = _NORM + "\nSELECT * FROM norm"

ACCEPTANCE_GATE_SQL = _NORM + """,
m AS (SELECT DISTINCT run_id, model_name FROM norm),
f AS (SELECT run_id, model_name,
             max(value) FILTER (WHERE dataset = 'train') AS train_f1,
             max(value) FILTER (WHERE dataset = 'test') AS test_f1
      FROM norm WHERE metric = 'f1_score' GROUP BY run_id, model_name)
SELECT m.run_id, m.model_name, f.train_f1, f.test_f1, f.train_f1 - f.test_f1 AS gap,
       coalesce(f.test_f1 >= 0.6 AND abs(f.train_f1 - f.test_f1) <= 0.05, false) AS passed
FROM m LEFT JOIN f USING (run_id, model_name)"""

SELECT_BEST_MODEL_SQL = _NORM + """,
t AS (SELECT * FROM norm WHERE metric = 'f1_score' AND dataset = 'test'),
b AS (SELECT run_id, arg_min(model_name, (-value, model_name)) AS model_name, max(value) AS test_f1
      FROM t GROUP BY run_id),
th AS (SELECT run_id, max(threshold) AS threshold FROM norm GROUP BY run_id)
SELECT b.run_id, b.model_name, b.test_f1, th.threshold FROM b LEFT JOIN th USING (run_id)"""
