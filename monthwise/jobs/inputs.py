"""Inputs shared by the jobs: the clean panel and the stand-in scores.

The stand-in score ``(nr_debit_trx + 1) / (total_nr_trx + 2)`` is a fixed, model-free
probability used to exercise evaluation jobs (metrics, calibration, thresholds) on
whole panels without fitting anything first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.runtime import read_table, table_path
from monthwise.sources.panel import clean_panel, conform_schema
from monthwise.spec import CREDIT_PANEL


def delivered_panel(spark: SparkSession, data_dir: str, keep_nan: bool = False) -> DataFrame:
    """``credit_loan`` as delivered, names and types conformed, every row kept."""
    return conform_schema(read_table(spark, data_dir, "credit_loan"), CREDIT_PANEL, keep_nan)


def clean_credit_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """``credit_loan`` cleaned to one row per client and month."""
    return clean_panel(spark.read.parquet(table_path(data_dir, "credit_loan")), CREDIT_PANEL)


def stand_in_scores(panel: DataFrame) -> DataFrame:
    """Rows with a label and both counts, with ``label`` and the stand-in ``score``."""
    return panel.where(
        F.col("credit_application").isNotNull() & F.col("nr_debit_trx").isNotNull() & F.col("total_nr_trx").isNotNull()
    ).select(
        "client_nr",
        "yearmonth",
        F.col("credit_application").alias("label"),
        ((F.col("nr_debit_trx") + 1).cast("double") / (F.col("total_nr_trx") + 2).cast("double")).alias("score"),
    )


def stand_in_split(panel: DataFrame) -> DataFrame:
    """Fixed entity split used by model jobs: 'test' when client_nr mod 5 = 0."""
    return panel.withColumn("split", F.when(F.pmod(F.col("client_nr"), F.lit(5)) == 0, "test").otherwise("train"))


# DuckDB: the clean panel (null keys dropped, NaN grade as null, greatest row per key).
CLEAN_PANEL_SQL = """
clean AS (
  SELECT DISTINCT ON (client_nr, yearmonth)
         client_nr, yearmonth, credit_application, nr_credit_applications, total_nr_trx, nr_debit_trx,
         volume_debit_trx, nr_credit_trx, volume_credit_trx, min_balance, max_balance,
         CASE WHEN lower(CRG::VARCHAR) LIKE '%nan%' THEN NULL ELSE CRG END AS CRG
  FROM credit_loan
  WHERE client_nr IS NOT NULL AND yearmonth IS NOT NULL
  ORDER BY client_nr, yearmonth,
           credit_application DESC NULLS LAST, nr_credit_applications DESC NULLS LAST,
           total_nr_trx DESC NULLS LAST, nr_debit_trx DESC NULLS LAST, volume_debit_trx DESC NULLS LAST,
           nr_credit_trx DESC NULLS LAST, volume_credit_trx DESC NULLS LAST, min_balance DESC NULLS LAST,
           max_balance DESC NULLS LAST, (CASE WHEN lower(CRG::VARCHAR) LIKE '%nan%' THEN NULL ELSE CRG END) DESC NULLS LAST
)"""

# DuckDB: stand-in scores over the clean panel.
SCORES_SQL = CLEAN_PANEL_SQL + """,
scores AS (
  SELECT client_nr, yearmonth, credit_application AS label,
         (nr_debit_trx + 1)::DOUBLE / (total_nr_trx + 2)::DOUBLE AS score
  FROM clean
  WHERE credit_application IS NOT NULL AND nr_debit_trx IS NOT NULL AND total_nr_trx IS NOT NULL
)"""
