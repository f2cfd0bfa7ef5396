"""Row-wise feature jobs over the clean panel (no shuffle beyond the cleaning step)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.functions import scalars as S
from monthwise.jobs.inputs import CLEAN_PANEL_SQL, SCORES_SQL, clean_credit_panel, stand_in_scores
from monthwise.runtime import read_table

KEY = ["client_nr", "yearmonth"]
LOG_COLUMNS = ["total_nr_trx", "nr_debit_trx", "volume_debit_trx", "nr_credit_trx"]
INTERACTION_COLUMNS = ["total_nr_trx", "nr_debit_trx", "nr_credit_trx", "volume_debit_trx", "volume_credit_trx"]


def log_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """ln(1 + x) of four count and volume columns."""
    panel = clean_credit_panel(spark, data_dir)
    return panel.select(*KEY, *[S.log1p_or_null(c).alias(c) for c in LOG_COLUMNS])


def ratio_features(spark: SparkSession, data_dir: str) -> DataFrame:
    panel = clean_credit_panel(spark, data_dir)
    return panel.select(
        *KEY,
        S.safe_ratio("total_nr_trx", "max_balance").alias("transaction_balance_ratio"),
        S.safe_ratio("nr_debit_trx", "nr_credit_trx").alias("debit_credit_ratio"),
    )


def negative_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    panel = clean_credit_panel(spark, data_dir)
    return panel.select(
        *KEY,
        S.negative_flag("min_balance").alias("min_balance_negative_flag"),
        S.negative_flag("max_balance").alias("max_balance_negative_flag"),
    )


def abs_log(spark: SparkSession, data_dir: str) -> DataFrame:
    panel = clean_credit_panel(spark, data_dir)
    return panel.select(*KEY, S.abs_log("min_balance").alias("min_balance_abs"),
                        S.abs_log("max_balance").alias("max_balance_abs"))


def interaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    panel = clean_credit_panel(spark, data_dir)
    return panel.select(*KEY, *[S.product("CRG", c).alias(f"CRG_{c}") for c in INTERACTION_COLUMNS])


def parse_yearmonth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year, month and month start of each distinct month key in the delivered panel."""
    months = read_table(spark, data_dir, "credit_loan").select(F.col("yearmonth").cast("int")).where(
        F.col("yearmonth").isNotNull()).distinct()
    y, m, d = S.month_parts("yearmonth")
    return months.select("yearmonth", y.alias("year"), m.alias("month"), d.alias("month_start"))


def apply_threshold(spark: SparkSession, data_dir: str, threshold: float = 0.5, inclusive: bool = False) -> DataFrame:
    scores = stand_in_scores(clean_credit_panel(spark, data_dir))
    return scores.select(*KEY, "score", S.apply_threshold("score", threshold, inclusive).alias("prediction"))


# ---------------------------------------------------------------- DuckDB checks

_W = "WITH " + CLEAN_PANEL_SQL

LOG_TRANSFORM_SQL = _W + "\nSELECT client_nr, yearmonth, " + ", ".join(
    f"CASE WHEN {c} > -1 THEN ln(1 + {c}::DOUBLE) END AS {c}" for c in LOG_COLUMNS) + " FROM clean"

RATIO_FEATURES_SQL = _W + """
SELECT client_nr, yearmonth,
       total_nr_trx::DOUBLE / NULLIF(max_balance, 0)::DOUBLE AS transaction_balance_ratio,
       nr_debit_trx::DOUBLE / NULLIF(nr_credit_trx, 0)::DOUBLE AS debit_credit_ratio
FROM clean"""

NEGATIVE_FLAG_SQL = _W + """
SELECT client_nr, yearmonth,
       (CASE WHEN min_balance < 0 THEN 1 ELSE 0 END)::INT AS min_balance_negative_flag,
       (CASE WHEN max_balance < 0 THEN 1 ELSE 0 END)::INT AS max_balance_negative_flag
FROM clean"""

ABS_LOG_SQL = _W + """
SELECT client_nr, yearmonth, ln(1 + abs(min_balance)::DOUBLE) AS min_balance_abs,
       ln(1 + abs(max_balance)::DOUBLE) AS max_balance_abs
FROM clean"""

INTERACTION_FEATURES_SQL = _W + "\nSELECT client_nr, yearmonth, " + ", ".join(
    f"CRG * {c}::DOUBLE AS CRG_{c}" for c in INTERACTION_COLUMNS) + " FROM clean"

PARSE_YEARMONTH_SQL = """
SELECT yearmonth, (yearmonth // 100)::INT AS year, (yearmonth % 100)::INT AS month,
       CASE WHEN yearmonth % 100 BETWEEN 1 AND 12 THEN make_date(yearmonth // 100, yearmonth % 100, 1) END
         AS month_start
FROM (SELECT DISTINCT yearmonth FROM credit_loan WHERE yearmonth IS NOT NULL)"""

APPLY_THRESHOLD_SQL = "WITH " + SCORES_SQL + """
SELECT client_nr, yearmonth, score, (CASE WHEN score > 0.5 THEN 1 ELSE 0 END)::INT AS prediction FROM scores"""
