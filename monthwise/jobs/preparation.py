"""Jobs that prepare panel values for models: caps, fills, imputation, bins and scaling."""

from __future__ import annotations

from pyspark.ml.feature import Imputer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.jobs.inputs import CLEAN_PANEL_SQL, clean_credit_panel, stand_in_split
from monthwise.ml.kshape import fit_kshape
from monthwise.operators.knn import knn_impute as exact_knn_impute
from monthwise.operators import prepare as PR
from monthwise.operators.joins import nearest_join
from monthwise.runtime import fresh_path
from monthwise.spec import CREDIT_PANEL, FIRST_MONTH, LAST_MONTH

KEY = ["client_nr", "yearmonth"]
MEASURES = list(CREDIT_PANEL.measures)
VALUE_COLUMNS = CREDIT_PANEL.value_columns
CAP_COLUMNS = ["volume_debit_trx", "volume_credit_trx", "max_balance"]
SCALE_COLUMNS = ["nr_credit_trx", "min_balance", "volume_credit_trx", "volume_debit_trx"]


def calendar_months(first: int = FIRST_MONTH, last: int = LAST_MONTH) -> list[int]:
    """Every ``yyyyMM`` month from first to last inclusive, in order."""
    out, y, m = [], first // 100, first % 100
    while y * 100 + m <= last:
        out.append(y * 100 + m)
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def cap_upper_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    panel = clean_credit_panel(spark, data_dir).select(*KEY, *CAP_COLUMNS)
    return PR.cap_upper_quantile(panel, CAP_COLUMNS, 0.99)


def fill_median(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.fill_median(clean_credit_panel(spark, data_dir), VALUE_COLUMNS)


def median_imputer(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Medians learned on train rows (fixed entity split) fill nulls on both sides; the fitted model is saved."""
    panel = stand_in_split(clean_credit_panel(spark, data_dir)).select(*KEY, "split", *MEASURES)
    model = PR.ExactMedianImputer(inputCols=MEASURES).fit(panel.where(F.col("split") == "train"))
    model.write().save(fresh_path(spark, output_root, "median_imputer"))
    return model.transform(panel).select(*KEY, "split", *MEASURES)


def approx_median_imputer(spark: SparkSession, data_dir: str, relative_error: float = 0.001) -> DataFrame:
    """Nulls filled with Spark ML's approximate medians (rank error ``relative_error`` of n)."""
    panel = clean_credit_panel(spark, data_dir).select(*KEY, *[F.col(c).cast("double").alias(c) for c in MEASURES])
    imputer = Imputer(strategy="median", inputCols=MEASURES, outputCols=MEASURES, relativeError=relative_error)
    return imputer.fit(panel).transform(panel).select(*KEY, *MEASURES)


def fill_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.fill_constant(clean_credit_panel(spark, data_dir), VALUE_COLUMNS, 0)


def quantile_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    panel = clean_credit_panel(spark, data_dir).select(*KEY, "CRG")
    return PR.quantile_bin(panel, "CRG", 5, "crg_bin")


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    binned = quantile_bin(spark, data_dir)
    return PR.one_hot(binned, "crg_bin", 5, "CRG_bin_").drop("CRG", "crg_bin")


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    panel = clean_credit_panel(spark, data_dir).select(*KEY, *SCALE_COLUMNS)
    return PR.standardize(panel, SCALE_COLUMNS, sample=True).drop(*SCALE_COLUMNS)


def monthly_array(panel: DataFrame, value: str, months: list[int], entity: str = "client_nr",
                  time: str = "yearmonth", cast: str | None = None, name: str | None = None) -> DataFrame:
    """One row per entity with the value of each calendar month in order (absent or null as 0)."""
    by_month = panel.groupBy(entity).agg(F.map_from_entries(F.collect_list(F.struct(time, value))).alias("_m"))
    zero = F.lit(0).cast(cast or panel.schema[value].dataType.simpleString())
    arr = F.transform(F.array(*[F.lit(m) for m in months]), lambda m: F.coalesce(F.col("_m")[m], zero))
    return by_month.select(entity, arr.alias(name or value))


def series_znorm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-client label series over the calendar, z-normalised (population deviation)."""
    panel = clean_credit_panel(spark, data_dir)
    series = monthly_array(panel, "credit_application", calendar_months(), cast="double", name="series")
    return series.select("client_nr", PR.znorm_array("series").alias("series"))


def kshape_cluster(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Clients in k clusters by the shape of their z-normalised monthly application series."""
    return fit_kshape(series_znorm(spark, data_dir), "client_nr", "series", k=k)


def knn_impute(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Each missing measure filled with the mean of that column over the k nearest rows that have it."""
    panel = clean_credit_panel(spark, data_dir).select(*KEY, *MEASURES)
    return exact_knn_impute(panel, KEY, MEASURES, k=k)


def _per_client_volumes(panel: DataFrame):
    per = panel.groupBy("client_nr").agg(
        F.count("CRG").alias("_known"),
        F.median("volume_debit_trx").alias("_vol_all"),
        F.median(F.when(F.col("CRG").isNotNull(), F.col("volume_debit_trx"))).alias("_vol_graded"),
    )
    donors = per.where(F.col("_known") > 0).select(
        F.col("client_nr").alias("donor_client_nr"), F.col("_vol_graded").cast("double").alias("donor_volume"))
    recipients = per.where(F.col("_known") == 0).select("client_nr", F.col("_vol_all").cast("double").alias("volume"))
    return donors, recipients


def nearest_entity_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each ungraded client, the graded client with the closest median debit volume."""
    donors, recipients = _per_client_volumes(clean_credit_panel(spark, data_dir))
    return nearest_join(recipients, donors, "client_nr", "volume", "donor_client_nr", "donor_volume")


def impute_nearest_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    out = PR.impute_from_nearest_entity(clean_credit_panel(spark, data_dir))
    return out.select(*KEY, "CRG", "CRG_imputed")


# ---------------------------------------------------------------- DuckDB checks

_W = "WITH " + CLEAN_PANEL_SQL

CAP_UPPER_QUANTILE_SQL = _W + ", caps AS (SELECT " + ", ".join(
    f"quantile_cont({c}, 0.99) AS cap_{c}" for c in CAP_COLUMNS) + " FROM clean)\nSELECT client_nr, yearmonth, " + \
    ", ".join(f"CASE WHEN {c} > cap_{c} THEN cap_{c} ELSE {c}::DOUBLE END AS {c}" for c in CAP_COLUMNS) + \
    " FROM clean, caps"

FILL_MEDIAN_SQL = _W + ", med AS (SELECT " + ", ".join(
    f"quantile_cont({c}, 0.5) AS m_{c}" for c in VALUE_COLUMNS) + " FROM clean)\nSELECT client_nr, yearmonth, " + \
    ", ".join(f"coalesce({c}::DOUBLE, m_{c}) AS {c}" for c in VALUE_COLUMNS) + " FROM clean, med"

MEDIAN_IMPUTER_SQL = _W + """,
s AS (SELECT *, CASE WHEN client_nr % 5 = 0 THEN 'test' ELSE 'train' END AS split FROM clean),
med AS (SELECT """ + ", ".join(f"quantile_cont({c}, 0.5) AS m_{c}" for c in MEASURES) + \
    " FROM s WHERE split = 'train')\nSELECT client_nr, yearmonth, split, " + \
    ", ".join(f"coalesce({c}::DOUBLE, m_{c}) AS {c}" for c in MEASURES) + " FROM s, med"

FILL_CONSTANT_SQL = _W + "\nSELECT client_nr, yearmonth, " + ", ".join(
    f"coalesce({c}, 0) AS {c}" for c in VALUE_COLUMNS) + " FROM clean"

_EDGES = """,
q AS (SELECT unnest(quantile_cont(CRG, [0, 0.2, 0.4, 0.6, 0.8, 1]::DOUBLE[])) AS e FROM clean),
edges AS (SELECT list_sort(list_distinct(list(e))) AS edges FROM q),
binned AS (SELECT client_nr, yearmonth, CRG,
       CASE WHEN CRG IS NOT NULL THEN
         len(list_filter(edges[2:len(edges) - 1], lambda x: x < CRG)) END::INT AS crg_bin
FROM clean, edges)"""

QUANTILE_BIN_SQL = _W + _EDGES + "\nSELECT * FROM binned"

ONE_HOT_SQL = _W + _EDGES + "\nSELECT client_nr, yearmonth, " + ", ".join(
    f"(CASE WHEN crg_bin = {k} THEN 1 ELSE 0 END)::INT AS CRG_bin_{k}" for k in range(5)) + " FROM binned"

STANDARDIZE_SQL = _W + ", st AS (SELECT " + ", ".join(
    f"avg({c}) AS m_{c}, stddev_samp({c}) AS s_{c}" for c in SCALE_COLUMNS) + \
    " FROM clean)\nSELECT client_nr, yearmonth, " + ", ".join(
    f"CASE WHEN s_{c} > 0 THEN ({c} - m_{c}) / s_{c} END AS {c}_scaled" for c in SCALE_COLUMNS) + " FROM clean, st"

_MONTHS = ", ".join(str(m) for m in calendar_months())

SERIES_ZNORM_SQL = _W + f""",
months AS (SELECT unnest([{_MONTHS}]) AS yearmonth),
clients AS (SELECT DISTINCT client_nr FROM clean),
grid AS (SELECT c.client_nr, m.yearmonth, coalesce(p.credit_application, 0)::DOUBLE AS v
         FROM clients c CROSS JOIN months m
         LEFT JOIN clean p ON p.client_nr = c.client_nr AND p.yearmonth = m.yearmonth),
st AS (SELECT client_nr, avg(v) AS mu, stddev_pop(v) AS sd FROM grid GROUP BY client_nr)
SELECT g.client_nr,
       list(CASE WHEN st.sd > 0 THEN (g.v - st.mu) / st.sd ELSE 0.0 END ORDER BY g.yearmonth) AS series
FROM grid g JOIN st USING (client_nr) GROUP BY g.client_nr"""

_DONORS = """,
per AS (SELECT client_nr, count(CRG) AS known, median(volume_debit_trx)::DOUBLE AS vol_all,
               median(volume_debit_trx) FILTER (WHERE CRG IS NOT NULL)::DOUBLE AS vol_graded,
               median(CRG) AS grade_median
        FROM clean GROUP BY client_nr),
donors AS (SELECT client_nr AS donor_client_nr, vol_graded AS donor_volume, grade_median FROM per
           WHERE known > 0 AND vol_graded IS NOT NULL),
recips AS (SELECT client_nr, vol_all AS volume FROM per WHERE known = 0 AND vol_all IS NOT NULL),
nearest AS (SELECT r.client_nr, r.volume,
                   arg_min(d.donor_client_nr, (abs(d.donor_volume - r.volume), d.donor_client_nr)) AS donor_client_nr
            FROM recips r, donors d GROUP BY r.client_nr, r.volume)"""

NEAREST_ENTITY_JOIN_SQL = _W + _DONORS + """
SELECT n.client_nr, n.volume, n.donor_client_nr, d.donor_volume, abs(d.donor_volume - n.volume) AS distance
FROM nearest n JOIN donors d USING (donor_client_nr)"""

IMPUTE_NEAREST_ENTITY_SQL = _W + _DONORS + """
SELECT c.client_nr, c.yearmonth, c.CRG, coalesce(c.CRG, d.grade_median) AS CRG_imputed
FROM clean c LEFT JOIN nearest n USING (client_nr) LEFT JOIN donors d USING (donor_client_nr)"""
