"""Mixed-effects logistic model of the monthly label and its intraclass correlations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from monthwise.ml import mixed as MX
from monthwise.operators.prepare import standardize
from monthwise.runtime import cut_lineage, fresh_path, read_table
from monthwise.sources import exports as X

SCALED = ["nr_credit_trx", "min_balance", "volume_credit_trx", "volume_debit_trx"]
TERMS = [f"{c}_scaled" for c in SCALED] + ["lag_nr_credit_applications"]


def model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged exports with complete used values, z-scored measures and the previous row's application count."""
    apps = X.typed_export(read_table(spark, data_dir, "credit_applications"), X.APPLICATIONS_SCHEMA)
    acts = X.typed_export(read_table(spark, data_dir, "customer_months"), X.ACTIVITY_SCHEMA)
    merged = X.merge_exports(apps, acts)
    used = ["client_nr", "yearmonth", "credit_application", "nr_credit_applications", *SCALED]
    rows = merged.dropna(subset=used)
    w = Window.partitionBy("client_nr").orderBy("yearmonth", *SCALED, "nr_credit_applications")
    rows = rows.withColumn("lag_nr_credit_applications",
                           F.coalesce(F.lag("nr_credit_applications").over(w), F.lit(0)).cast("double"))
    return standardize(rows, SCALED, sample=True)


def _fit(spark: SparkSession, data_dir: str) -> MX.MixedLogitFit:
    return MX.fit_mixed_logit(model_rows(spark, data_dir), "credit_application", TERMS, "client_nr", "yearmonth")


def _store_intercepts(fit: MX.MixedLogitFit, root: str) -> None:
    fit.intercepts_a.withColumnRenamed("_ua", "intercept").write.mode("errorifexists").parquet(f"{root}/client_intercepts")
    fit.intercepts_b.withColumnRenamed("_vb", "intercept").write.mode("errorifexists").parquet(f"{root}/month_intercepts")


def mixed_logit(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Fixed effects and the two intercept variances; the fitted intercept tables are written for scoring."""
    fit = _fit(spark, data_dir)
    _store_intercepts(fit, fresh_path(spark, output_root, "mixed_logit"))
    rows = list(zip(fit.terms, fit.coefficients)) + [("var_client", fit.var_a), ("var_month", fit.var_b)]
    return spark.createDataFrame(rows, "term string, estimate double")


def mixed_logit_predictions(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Application probability and class of every complete client-month by the mixed model.

    The stored intercepts of the row's client and month are added to the fixed effects.  How often
    each class was predicted for each label is written beside them.
    """
    rows = cut_lineage(model_rows(spark, data_dir))
    fit = MX.fit_mixed_logit(rows, "credit_application", TERMS, "client_nr", "yearmonth")
    root = fresh_path(spark, output_root, "mixed_logit")
    _store_intercepts(fit, root)
    clients = spark.read.parquet(f"{root}/client_intercepts").withColumnRenamed("intercept", "of_client")
    months = spark.read.parquet(f"{root}/month_intercepts").withColumnRenamed("intercept", "of_month")
    effects = sum((F.col(x) * b for x, b in zip(fit.terms[1:], fit.coefficients[1:], strict=True)), F.lit(fit.coefficients[0]))
    chance = 1 / (1 + F.exp(-(effects + F.col("of_client") + F.col("of_month"))))
    # one row per month is broadcast
    scored = rows.join(clients, "client_nr").join(F.broadcast(months), "yearmonth").select(
        "client_nr", "yearmonth", "credit_application", chance.alias("predicted_prob"), (chance > 0.5).cast("int").alias("predicted_class"))
    scored.write.parquet(f"{root}/predictions")
    scored = spark.read.parquet(f"{root}/predictions")
    scored.groupBy("credit_application", "predicted_class").agg(F.count(F.lit(1)).alias("n")).write.parquet(f"{root}/confusion")
    return scored


def intraclass_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of latent label variance due to client and to month."""
    fit = _fit(spark, data_dir)
    icc_a, icc_b = MX.intraclass(fit.var_a, fit.var_b)
    return spark.createDataFrame([("client_nr", fit.var_a, icc_a), ("yearmonth", fit.var_b, icc_b)],
                                 "grouping string, variance double, icc double")
