"""Profiling jobs: counts, missing values, per-client summaries, quantiles and correlations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from monthwise.jobs.inputs import CLEAN_PANEL_SQL, clean_credit_panel, delivered_panel, stand_in_split
from monthwise.operators import profile as P
from monthwise.operators.ranking import exact_quantiles
from monthwise.spec import CREDIT_PANEL

VALUE_COLUMNS = CREDIT_PANEL.value_columns
MEASURES = list(CREDIT_PANEL.measures)
QUANTILE_PROBS = [0.01, 0.25, 0.5, 0.75, 0.99]


def attach_scalars(df: DataFrame, scalars: DataFrame) -> DataFrame:
    """Put the columns of a one-row (or per-group) statistics table on every row via a broadcast join."""
    return df.withColumn("_one", F.lit(1)).join(F.broadcast(scalars.withColumn("_one", F.lit(1))), "_one").drop("_one")


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per known risk grade, most frequent first."""
    return P.value_counts(clean_credit_panel(spark, data_dir), "CRG")


def distinct_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct clients, distinct client-months and repeated rows of the delivered panel."""
    return P.distinct_profile(delivered_panel(spark, data_dir, keep_nan=True))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing cells per declared column of the delivered panel (NaN grade counts as missing)."""
    raw = spark.read.parquet(f"{data_dir}/credit_loan.parquet")
    return P.null_profile(raw, CREDIT_PANEL.column_names, nan_columns=["CRG"])


def label_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.crosstab(clean_credit_panel(spark, data_dir), ["credit_application", "CRG"])


def event_rate_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    out = P.rate_by(clean_credit_panel(spark, data_dir), ["yearmonth"], "credit_application")
    return out.withColumnRenamed("rate", "event_rate")


def entity_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.entity_means(clean_credit_panel(spark, data_dir), VALUE_COLUMNS)


def entity_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.entity_medians(clean_credit_panel(spark, data_dir))


def entity_all_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.entity_all_null(clean_credit_panel(spark, data_dir), "CRG")


def entity_ever_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.entity_ever_positive(clean_credit_panel(spark, data_dir))


def short_history_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.short_history_entities(clean_credit_panel(spark, data_dir), 32)


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive share on each side of the fixed entity split."""
    split = stand_in_split(clean_credit_panel(spark, data_dir))
    out = P.rate_by(split, ["split"], "credit_application")
    return out.select("split", "n_rows", "n_positive", F.col("rate").alias("positive_rate"))


def _column_stats(panel: DataFrame, columns) -> DataFrame:
    long = P.unpivot(panel, [], columns)
    return long, long.groupBy("column_name").agg(F.count("value").alias("n"))


def column_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact interpolated quantiles of each value column, computed with distributed running counts."""
    long, counts = _column_stats(clean_credit_panel(spark, data_dir), VALUE_COLUMNS)
    q = exact_quantiles(long, ["column_name"], "value", QUANTILE_PROBS).select("column_name", "p", "value")
    grid = counts.select("column_name", "n", F.explode(F.array(*[F.lit(p) for p in QUANTILE_PROBS])).alias("p"))
    return grid.join(q, ["column_name", "p"], "left").select("column_name", "p", "value", "n")


def approx_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles (rank error 1/accuracy of n) for panels too large for exact ones."""
    long, _ = _column_stats(clean_credit_panel(spark, data_dir), VALUE_COLUMNS)
    agg = long.groupBy("column_name").agg(
        F.percentile_approx("value", QUANTILE_PROBS, accuracy).alias("_q"), F.count("value").alias("n")
    )
    return agg.select(
        "column_name",
        F.posexplode(F.array(*[F.lit(p) for p in QUANTILE_PROBS])).alias("_i", "p"),
        "_q",
        "n",
    ).select("column_name", "p", F.when(F.col("n") > 0, F.col("_q")[F.col("_i")]).alias("value"), "n")


def pearson_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of a client's history length with the monthly label."""
    rows = P.with_entity_row_count(clean_credit_panel(spark, data_dir)).where(F.col("credit_application").isNotNull())
    return rows.agg(
        P.guarded_corr(F.col("number_rows"), F.col("credit_application")).alias("corr"),
        F.count(F.lit(1)).alias("n"),
    )


def corr_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.corr_matrix(clean_credit_panel(spark, data_dir), VALUE_COLUMNS)


def entity_corr_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlations between clients' mean values of each column pair."""
    means = P.entity_means(clean_credit_panel(spark, data_dir), VALUE_COLUMNS)
    renamed = means.select(*[F.col(f"{c}_mean").alias(c) for c in VALUE_COLUMNS])
    return P.corr_matrix(renamed, VALUE_COLUMNS)


def class_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.class_means(clean_credit_panel(spark, data_dir), MEASURES, "credit_application")


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, 1.5 x IQR whiskers and outlier counts of each measure by label."""
    panel = clean_credit_panel(spark, data_dir).where(F.col("credit_application").isNotNull())
    long = P.unpivot(panel, ["credit_application"], MEASURES, "measure", "value").where(F.col("value").isNotNull())
    groups = ["measure", "credit_application"]
    q = exact_quantiles(long, groups, "value", [0.25, 0.5, 0.75])
    wide = q.groupBy(*groups).agg(
        F.max(F.when(F.col("p") == 0.25, F.col("value"))).alias("q1"),
        F.max(F.when(F.col("p") == 0.5, F.col("value"))).alias("median"),
        F.max(F.when(F.col("p") == 0.75, F.col("value"))).alias("q3"),
    ).withColumn("iqr", F.col("q3") - F.col("q1"))
    lo = F.col("q1") - 1.5 * F.col("iqr")
    hi = F.col("q3") + 1.5 * F.col("iqr")
    joined = long.join(F.broadcast(wide), groups)
    return joined.groupBy(*groups).agg(
        F.first("q1").alias("q1"),
        F.first("median").alias("median"),
        F.first("q3").alias("q3"),
        F.min(F.when(F.col("value") >= lo, F.col("value"))).alias("lower_whisker"),
        F.max(F.when(F.col("value") <= hi, F.col("value"))).alias("upper_whisker"),
        F.sum(F.when((F.col("value") < lo) | (F.col("value") > hi), 1).otherwise(0)).cast("long").alias("n_outliers"),
        F.count(F.lit(1)).alias("n"),
    )


def _upper_outlier_stats(long: DataFrame) -> DataFrame:
    return long.groupBy("measure").agg(
        F.avg("value").alias("mean"), F.stddev_pop("value").alias("sd"), F.count("value").alias("n")
    )


def zscore_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values more than three population deviations above the mean, per measure."""
    long = P.unpivot(clean_credit_panel(spark, data_dir), [], MEASURES, "measure", "value").where(
        F.col("value").isNotNull())
    stats = _upper_outlier_stats(long)
    flagged = long.join(F.broadcast(stats), "measure").where(
        (F.col("sd") > 0) & ((F.col("value") - F.col("mean")) / F.col("sd") > 3))
    counts = flagged.groupBy("measure").agg(F.count(F.lit(1)).alias("n_outliers"))
    return stats.join(counts, "measure", "left").select(
        "measure", "mean", "sd", F.coalesce("n_outliers", F.lit(0)).cast("long").alias("n_outliers"), "n")


def outlier_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows of clients with at least one debit volume more than 3 population deviations above the mean."""
    panel = clean_credit_panel(spark, data_dir)
    stats = panel.agg(F.avg("volume_debit_trx").alias("_mean"), F.stddev_pop("volume_debit_trx").alias("_sd"))
    flagged = attach_scalars(panel, stats).withColumn(
        "is_outlier",
        F.coalesce((F.col("_sd") > 0) & ((F.col("volume_debit_trx") - F.col("_mean")) / F.col("_sd") > 3),
                   F.lit(False)),
    )
    with_any = flagged.withColumn("_any", F.max(F.col("is_outlier").cast("int")).over(
        Window.partitionBy("client_nr")))
    return with_any.where(F.col("_any") == 1).select("client_nr", "yearmonth", "credit_application", "is_outlier")


# ---------------------------------------------------------------- DuckDB checks

_W = "WITH " + CLEAN_PANEL_SQL

VALUE_COUNTS_SQL = _W + """
SELECT CRG, count(*) AS n FROM clean WHERE CRG IS NOT NULL GROUP BY CRG ORDER BY n DESC, CRG ASC"""

DISTINCT_ENTITIES_SQL = """
SELECT count(*) AS n_rows,
       (SELECT count(DISTINCT client_nr) FROM credit_loan) AS n_clients,
       (SELECT count(*) FROM (SELECT DISTINCT client_nr, yearmonth FROM credit_loan
                              WHERE client_nr IS NOT NULL AND yearmonth IS NOT NULL)) AS n_client_months,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM credit_loan)) AS n_repeated_rows
FROM credit_loan"""

NULL_PROFILE_SQL = "SELECT column_name, n_missing, n_rows, " \
    "CASE WHEN n_rows > 0 THEN n_missing / n_rows END AS share_missing FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, "
    + (f"count(*) FILTER (WHERE {c} IS NULL OR lower({c}::VARCHAR) LIKE '%nan%')" if c == "CRG" else f"count(*) FILTER (WHERE {c} IS NULL)")
    + " AS n_missing, count(*) AS n_rows FROM credit_loan"
    for c in CREDIT_PANEL.column_names) + "\n)"

LABEL_CROSSTAB_SQL = _W + """
SELECT credit_application, CRG, count(*) AS n FROM clean GROUP BY credit_application, CRG"""

EVENT_RATE_BY_PERIOD_SQL = _W + """
SELECT yearmonth, count(*) AS n_rows, count(credit_application) AS n_labelled,
       count(*) FILTER (WHERE credit_application = 1) AS n_positive,
       CASE WHEN count(credit_application) > 0
            THEN (count(*) FILTER (WHERE credit_application = 1))::DOUBLE / count(credit_application) END AS event_rate
FROM clean GROUP BY yearmonth"""

ENTITY_MEANS_SQL = _W + "\nSELECT client_nr, count(*) AS n_rows, " + ", ".join(
    f"avg({c})::DOUBLE AS {c}_mean" for c in VALUE_COLUMNS) + " FROM clean GROUP BY client_nr"

ENTITY_MEDIANS_SQL = _W + """
SELECT client_nr, count(*) AS n_graded, median(CRG)::DOUBLE AS crg_median,
       median(volume_debit_trx)::DOUBLE AS volume_debit_median
FROM clean WHERE CRG IS NOT NULL GROUP BY client_nr"""

ENTITY_ALL_NULL_SQL = _W + """
SELECT client_nr, count(*) AS n_rows FROM clean GROUP BY client_nr HAVING count(CRG) = 0"""

ENTITY_EVER_POSITIVE_SQL = _W + """
SELECT client_nr,
       (CASE WHEN count(*) FILTER (WHERE credit_application = 1) > 0 THEN 1
             WHEN count(credit_application) > 0 THEN 0 END)::INT AS ever_positive,
       count(*) FILTER (WHERE credit_application = 1) AS n_positive
FROM clean GROUP BY client_nr"""

SHORT_HISTORY_ENTITIES_SQL = _W + """
SELECT client_nr, count(*) AS n_rows, min(yearmonth) AS first_month, max(yearmonth) AS last_month
FROM clean GROUP BY client_nr HAVING count(*) < 32"""

CLASS_BALANCE_SQL = _W + """
SELECT split, count(*) AS n_rows, count(*) FILTER (WHERE credit_application = 1) AS n_positive,
       CASE WHEN count(credit_application) > 0
            THEN (count(*) FILTER (WHERE credit_application = 1))::DOUBLE / count(credit_application) END
         AS positive_rate
FROM (SELECT *, CASE WHEN client_nr % 5 = 0 THEN 'test' ELSE 'train' END AS split FROM clean)
GROUP BY split"""

_LONG = "long AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c}::DOUBLE AS value FROM clean" for c in VALUE_COLUMNS) + ")"

COLUMN_QUANTILES_SQL = _W + ", " + _LONG + """
SELECT column_name, unnest([0.01, 0.25, 0.5, 0.75, 0.99]::DOUBLE[]) AS p,
       unnest(quantile_cont(value, [0.01, 0.25, 0.5, 0.75, 0.99]::DOUBLE[])) AS value, count(value) AS n
FROM long GROUP BY column_name"""

PEARSON_CORR_SQL = _W + """,
r AS (SELECT count(*) OVER (PARTITION BY client_nr) AS number_rows, credit_application FROM clean)
SELECT CASE WHEN count(*) >= 2 AND var_samp(number_rows) > 0 AND var_samp(credit_application) > 0
            THEN corr(number_rows, credit_application) END AS corr,
       count(*) AS n
FROM r WHERE credit_application IS NOT NULL"""


def _corr_sql(source: str) -> str:
    parts = []
    cols = VALUE_COLUMNS
    for i, a in enumerate(cols):
        for b in cols[i + 1:]:
            f = f"FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL)"
            parts.append(
                f"SELECT '{a}' AS col_a, '{b}' AS col_b, "
                f"CASE WHEN count(*) {f} >= 2 AND var_samp({a}) {f} > 0 AND var_samp({b}) {f} > 0 "
                f"THEN corr({a}, {b}) {f} END AS corr, count(*) {f} AS n FROM {source}")
    return "\nUNION ALL\n".join(parts)


CORR_MATRIX_SQL = _W + "\n" + _corr_sql("clean")

ENTITY_CORR_MATRIX_SQL = _W + ", m AS (SELECT " + ", ".join(
    f"avg({c})::DOUBLE AS {c}" for c in VALUE_COLUMNS) + " FROM clean GROUP BY client_nr)\n" + _corr_sql("m")

_MLONG = "mlong AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS measure, credit_application, {c}::DOUBLE AS value FROM clean" for c in MEASURES) + ")"

CLASS_MEANS_SQL = _W + ", " + _MLONG + """
SELECT measure, credit_application, avg(value) AS mean, count(value) AS n
FROM mlong WHERE credit_application IS NOT NULL GROUP BY measure, credit_application"""

BOX_STATS_SQL = _W + ", " + _MLONG + """,
v AS (SELECT * FROM mlong WHERE credit_application IS NOT NULL AND value IS NOT NULL),
q AS (SELECT measure, credit_application, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
             quantile_cont(value, 0.75) AS q3 FROM v GROUP BY measure, credit_application)
SELECT v.measure, v.credit_application, any_value(q1) AS q1, any_value(median) AS median, any_value(q3) AS q3,
       min(value) FILTER (WHERE value >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       max(value) FILTER (WHERE value <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       count(*) FILTER (WHERE value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1)) AS n_outliers,
       count(*) AS n
FROM v JOIN q USING (measure, credit_application) GROUP BY v.measure, v.credit_application"""

ZSCORE_OUTLIERS_SQL = _W + ", " + _MLONG + """,
s AS (SELECT measure, avg(value) AS mean, stddev_pop(value) AS sd, count(value) AS n FROM mlong GROUP BY measure)
SELECT s.measure, any_value(s.mean) AS mean, any_value(s.sd) AS sd,
       count(*) FILTER (WHERE s.sd > 0 AND (m.value - s.mean) / s.sd > 3) AS n_outliers, any_value(s.n) AS n
FROM s JOIN mlong m USING (measure) GROUP BY s.measure"""

OUTLIER_ENTITIES_SQL = _W + """,
s AS (SELECT avg(volume_debit_trx) AS mean, stddev_pop(volume_debit_trx) AS sd FROM clean),
f AS (SELECT client_nr, yearmonth, credit_application,
             coalesce(s.sd > 0 AND (volume_debit_trx - s.mean) / s.sd > 3, false) AS is_outlier
      FROM clean, s)
SELECT * FROM f WHERE client_nr IN (SELECT client_nr FROM f WHERE is_outlier)"""
