"""Distribution jobs: density of log debit volume, joint log-volume bins, and a smooth of the label."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.functions.scalars import log1p_or_null
from monthwise.jobs.inputs import CLEAN_PANEL_SQL, clean_credit_panel, stand_in_scores
from monthwise.operators import density as DN


def kernel_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian density of ln(1 + debit volume) per label on 100 grid points."""
    panel = clean_credit_panel(spark, data_dir).where(F.col("credit_application").isNotNull())
    rows = panel.select("credit_application", log1p_or_null("volume_debit_trx").alias("x"))
    out = DN.gaussian_kde(rows, "x", "credit_application", 100)
    return out.select("credit_application", F.col("grid_index").cast("int"), "x", "density")


def pair_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of (ln(1 + debit volume), ln(1 + credit volume)) in a 20 x 20 grid, per label."""
    panel = clean_credit_panel(spark, data_dir).where(
        F.col("credit_application").isNotNull() & F.col("volume_debit_trx").isNotNull()
        & F.col("volume_credit_trx").isNotNull())
    rows = panel.select("credit_application", log1p_or_null("volume_debit_trx").alias("u"),
                        log1p_or_null("volume_credit_trx").alias("v"))
    return DN.joint_bins(rows, "u", "v", "credit_application", 20)


def local_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locally weighted quadratic smooth (span 0.75) of the label against the stand-in score."""
    return DN.loess(stand_in_scores(clean_credit_panel(spark, data_dir)), "score", "label", 50, 0.75)


# ---------------------------------------------------------------- DuckDB checks

KERNEL_DENSITY_SQL = "WITH " + CLEAN_PANEL_SQL + """,
r AS (SELECT credit_application AS k, CASE WHEN volume_debit_trx > -1 THEN ln(1 + volume_debit_trx) END AS x
      FROM clean WHERE credit_application IS NOT NULL),
v AS (SELECT * FROM r WHERE x IS NOT NULL),
span AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
bw AS (SELECT k, count(*) AS n, stddev_samp(x) * pow(count(*), -0.2) AS h FROM v GROUP BY k),
g AS (SELECT range::INT AS grid_index, lo + range * (hi - lo) / 99 AS gx FROM span, range(100))
SELECT bw.k::INT AS credit_application, g.grid_index, any_value(g.gx) AS x,
       sum(exp(-0.5 * pow((g.gx - v.x) / bw.h, 2)) / (bw.n * bw.h * sqrt(2 * pi()))) AS density
FROM v JOIN bw USING (k) CROSS JOIN g WHERE bw.h > 0 GROUP BY bw.k, g.grid_index"""

PAIR_DENSITY_SQL = "WITH " + CLEAN_PANEL_SQL + """,
r AS (SELECT credit_application, ln(1 + volume_debit_trx) AS u, ln(1 + volume_credit_trx) AS v FROM clean
      WHERE credit_application IS NOT NULL AND volume_debit_trx IS NOT NULL AND volume_credit_trx IS NOT NULL),
s AS (SELECT min(u) AS ulo, max(u) AS uhi, min(v) AS vlo, max(v) AS vhi FROM r)
SELECT credit_application,
       (CASE WHEN uhi = ulo THEN 0 ELSE least(floor(20 * (u - ulo) / (uhi - ulo)), 19) END)::INT AS bin_u,
       (CASE WHEN vhi = vlo THEN 0 ELSE least(floor(20 * (v - vlo) / (vhi - vlo)), 19) END)::INT AS bin_v,
       count(*) AS n
FROM r, s GROUP BY 1, 2, 3"""

