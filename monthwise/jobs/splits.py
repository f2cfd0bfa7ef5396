"""Seeded splits, folds and rebalancing of the clean panel.

Which rows land where is a function of the seed and the row or client key only, so
reruns and different cluster layouts give the same sets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.jobs.inputs import CLEAN_PANEL_SQL, clean_credit_panel
from monthwise.operators import sampling as SA
from monthwise.operators.profile import ever_positive_expr
from monthwise.runtime import fresh_path
from monthwise.sources.warehouse import require_schema
from monthwise.spec import CREDIT_PANEL

KEY = ["client_nr", "yearmonth"]
SEED = 42


def split_train_test(spark: SparkSession, data_dir: str, seed: int = SEED, output_root: str | None = None) -> DataFrame:
    """Exactly ceil(0.2 n) clean-panel rows are test.

    Both sets are stored with all panel columns, and stored again as validated once what was
    written passes the schema check.
    """
    root = fresh_path(spark, output_root, "train_test")
    SA.exact_fraction_split(clean_credit_panel(spark, data_dir), KEY, 0.2, seed).select(
        *CREDIT_PANEL.column_names, "split").write.partitionBy("split").parquet(f"{root}/ingested")
    stored = spark.read.parquet(f"{root}/ingested")
    require_schema(stored.drop("split"))
    stored.write.partitionBy("split").parquet(f"{root}/validated")
    return spark.read.parquet(f"{root}/validated").select(*KEY, "split")


def entity_split(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Exactly ceil(0.2 c) clients are test; every row follows its client."""
    panel = clean_credit_panel(spark, data_dir).select(*KEY)
    return SA.entity_split(panel, "client_nr", 0.2, seed).select(*KEY, "split")


def stratified_entity_split(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Entity split within the ever-positive and never-positive clients."""
    clients = clean_credit_panel(spark, data_dir).groupBy("client_nr").agg(
        F.coalesce(ever_positive_expr("credit_application"), F.lit(0)).alias("stratum"))
    return SA.exact_fraction_split(clients, ["client_nr"], 0.2, seed, group_cols=["stratum"]).select(
        "client_nr", "stratum", "split")


def group_kfold(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    panel = clean_credit_panel(spark, data_dir).select(*KEY)
    return SA.group_kfold(panel, "client_nr", 3, seed).select(*KEY, "fold")


def stratified_kfold(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    panel = clean_credit_panel(spark, data_dir).select(*KEY, "credit_application").where(
        F.col("credit_application").isNotNull())
    return SA.hash_folds(panel, KEY, 3, seed, group_cols=["credit_application"]).select(
        *KEY, "credit_application", "fold")


def undersample(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    panel = clean_credit_panel(spark, data_dir)
    return SA.undersample(panel, "credit_application", KEY, seed).select(*panel.columns)


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    panel = clean_credit_panel(spark, data_dir).select(*KEY, "credit_application")
    return SA.balanced_weights(panel, "credit_application").select(*KEY, "credit_application", "weight")


# ---------------------------------------------------------------- DuckDB checks

CLASS_WEIGHTS_SQL = "WITH " + CLEAN_PANEL_SQL + """,
l AS (SELECT client_nr, yearmonth, credit_application FROM clean WHERE credit_application IS NOT NULL),
s AS (SELECT credit_application, count(*) AS nk FROM l GROUP BY credit_application),
t AS (SELECT sum(nk) AS n FROM s)
SELECT l.client_nr, l.yearmonth, l.credit_application, t.n / (2 * s.nk) AS weight
FROM l JOIN s USING (credit_application), t"""
