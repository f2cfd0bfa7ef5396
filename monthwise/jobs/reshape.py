"""Reshaping jobs: per-client calendar arrays, the wide training table, sequences and model input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.jobs.inputs import CLEAN_PANEL_SQL, clean_credit_panel, stand_in_split
from monthwise.jobs.preparation import calendar_months
from monthwise.operators import reshape as RS
from monthwise.operators.prepare import attach_row, column_quantile_row
from monthwise.runtime import fresh_path
from monthwise.spec import CREDIT_PANEL

WIDE_MEASURES = ["nr_debit_trx", "volume_debit_trx", "nr_credit_trx", "volume_credit_trx", "min_balance",
                 "max_balance", "credit_application"]
SEQUENCE_FEATURES = list(CREDIT_PANEL.measures)
TARGET_MONTH = 201608


def pivot_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per client, each measure's value in every calendar month 201401..201608 (0 when absent)."""
    return RS.calendar_arrays(clean_credit_panel(spark, data_dir), WIDE_MEASURES, calendar_months())


def wide_training_table(spark: SparkSession, data_dir: str, target_month: int = TARGET_MONTH,
                        output_path: str | None = None) -> DataFrame:
    """Clients active in the target month: their monthly values before it and the target month's label.

    Only calendar months before the target are used; later rows are ignored.  The table is
    written for the wide-table model search.
    """
    panel = clean_credit_panel(spark, data_dir)
    months = calendar_months(201401, _month_before(target_month))
    target = panel.where(F.col("yearmonth") == target_month).select(
        "client_nr", F.coalesce(F.col("credit_application"), F.lit(0)).alias("credit_application_target"))
    history = RS.calendar_arrays(panel.where(F.col("yearmonth") < target_month), WIDE_MEASURES, months)
    wide = target.join(history, "client_nr", "left")
    zeros = {m: F.array_repeat(F.lit(0).cast(panel.schema[m].dataType), len(months)) for m in WIDE_MEASURES}
    out = wide.select("client_nr", *[F.coalesce(F.col(m), zeros[m]).alias(m) for m in WIDE_MEASURES],
                      "credit_application_target")
    path = fresh_path(spark, output_path, "wide_table")
    out.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def _month_before(ym: int) -> int:
    return ym - 89 if ym % 100 == 1 else ym - 1


def entity_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per client, total transactions in every calendar month (0 when absent) and months present."""
    panel = clean_credit_panel(spark, data_dir)
    months = calendar_months()
    series = RS.calendar_arrays(panel, ["total_nr_trx"], months).withColumnRenamed("total_nr_trx", "series")
    present = panel.where(F.col("yearmonth").isin(*months)).groupBy("client_nr").agg(
        F.count(F.lit(1)).cast("int").alias("n_present"))
    return panel.select("client_nr").distinct().join(series, "client_nr", "left").join(
        present, "client_nr", "left").select(
        "client_nr",
        F.coalesce("series", F.array_repeat(F.lit(0).cast("long"), len(months))).alias("series"),
        F.coalesce("n_present", F.lit(0)).alias("n_present"))


def sequence_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per client, the last 32 rows as left-padded feature vectors, labels and a mask."""
    seqs = RS.padded_sequences(clean_credit_panel(spark, data_dir), SEQUENCE_FEATURES, "credit_application", 32)
    return seqs.select("client_nr", "features", "labels", "mask", "n_steps")


def flatten_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The padded sequences back to one row per client and real step."""
    seqs = RS.padded_sequences(clean_credit_panel(spark, data_dir), SEQUENCE_FEATURES, "credit_application", 32)
    return RS.flatten_sequences(seqs)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model input: the eight measures as a double array (null as NaN) and the label as double."""
    panel = clean_credit_panel(spark, data_dir).where(F.col("credit_application").isNotNull())
    return panel.select("client_nr", "yearmonth", RS.feature_array(SEQUENCE_FEATURES).alias("features"),
                        F.col("credit_application").cast("double").alias("label"))


def stored_training_matrix(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """The imputed model input of all labelled rows, stored apart for training and test clients.

    Nulls take the column's median over the training rows; a column without any value there stays
    null.  The medians are stored beside the matrices, to fill rows that are scored later.
    """
    root = fresh_path(spark, output_root, "training_matrix")
    rows = stand_in_split(clean_credit_panel(spark, data_dir)).where(F.col("credit_application").isNotNull())
    column_quantile_row(rows.where("split = 'train'"), SEQUENCE_FEATURES, 0.5, "median_").write.parquet(f"{root}/medians")
    filled = attach_row(rows, spark.read.parquet(f"{root}/medians")).select(
        "client_nr", "yearmonth", "split",
        F.array(*[F.coalesce(F.col(c).cast("double"), f"median_{c}") for c in SEQUENCE_FEATURES]).alias("features"),
        F.col("credit_application").cast("double").alias("label"))
    filled.write.partitionBy("split").parquet(f"{root}/matrix")
    return spark.read.parquet(f"{root}/matrix").select(*filled.columns)


# ---------------------------------------------------------------- DuckDB checks

_W = "WITH " + CLEAN_PANEL_SQL


def _grid_sql(months: list[int], source: str, clients: str) -> str:
    return f""",
months AS (SELECT unnest([{', '.join(map(str, months))}]) AS yearmonth),
grid AS (SELECT c.client_nr, m.yearmonth, """ + ", ".join(
        f"coalesce(p.{c}, 0) AS {c}" for c in WIDE_MEASURES) + f"""
         FROM ({clients}) c CROSS JOIN months m
         LEFT JOIN {source} p ON p.client_nr = c.client_nr AND p.yearmonth = m.yearmonth)"""


PIVOT_WIDE_SQL = _W + _grid_sql(calendar_months(), "clean", "SELECT DISTINCT client_nr FROM clean") + \
    "\nSELECT client_nr, " + ", ".join(f"list({c} ORDER BY yearmonth) AS {c}" for c in WIDE_MEASURES) + \
    " FROM grid GROUP BY client_nr"

WIDE_TRAINING_TABLE_SQL = _W + _grid_sql(
    calendar_months(201401, 201607), "clean",
    f"SELECT client_nr FROM clean WHERE yearmonth = {TARGET_MONTH}") + \
    "\nSELECT g.client_nr, " + ", ".join(f"list(g.{c} ORDER BY g.yearmonth) AS {c}" for c in WIDE_MEASURES) + \
    f", any_value(coalesce(t.credit_application, 0)) AS credit_application_target FROM grid g " \
    f"JOIN clean t ON t.client_nr = g.client_nr AND t.yearmonth = {TARGET_MONTH} GROUP BY g.client_nr"

ENTITY_SERIES_SQL = _W + f""",
months AS (SELECT unnest([{', '.join(map(str, calendar_months()))}]) AS yearmonth),
clients AS (SELECT DISTINCT client_nr FROM clean)
SELECT c.client_nr, list(coalesce(p.total_nr_trx, 0) ORDER BY m.yearmonth) AS series,
       count(p.client_nr)::INT AS n_present
FROM clients c CROSS JOIN months m LEFT JOIN clean p ON p.client_nr = c.client_nr AND p.yearmonth = m.yearmonth
GROUP BY c.client_nr"""

FLATTEN_SEQUENCES_SQL = _W + """
SELECT client_nr, (32 - k + rn - 1)::INT AS step, yearmonth,
       coalesce(credit_application, 0)::FLOAT AS label
FROM (SELECT *, row_number() OVER (PARTITION BY client_nr ORDER BY yearmonth) AS rn,
             count(*) OVER (PARTITION BY client_nr) AS k,
             row_number() OVER (PARTITION BY client_nr ORDER BY yearmonth DESC) AS rd FROM clean)
WHERE rd <= 32"""

ASSEMBLE_FEATURES_SQL = _W + "\nSELECT client_nr, yearmonth, [" + ", ".join(
    f"coalesce({c}::DOUBLE, 'NaN'::DOUBLE)" for c in SEQUENCE_FEATURES) + \
    "] AS features, credit_application::DOUBLE AS label FROM clean WHERE credit_application IS NOT NULL"

STORED_TRAINING_MATRIX_SQL = _W + """,
r AS (SELECT *, CASE WHEN client_nr % 5 = 0 THEN 'test' ELSE 'train' END AS split
      FROM clean WHERE credit_application IS NOT NULL),
m AS (SELECT """ + ", ".join(f"quantile_cont({c}::DOUBLE, 0.5) AS {c}" for c in SEQUENCE_FEATURES) + """
      FROM r WHERE split = 'train')
SELECT r.client_nr, r.yearmonth, r.split, [""" + ", ".join(
    f"coalesce(r.{c}::DOUBLE, m.{c})" for c in SEQUENCE_FEATURES) + \
    "] AS features, r.credit_application::DOUBLE AS label FROM r, m"
