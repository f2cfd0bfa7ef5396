"""Jobs computing per-client history features over the clean panel.

All of them partition the clean panel by client once and evaluate every window
expression of the job in a single projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.jobs.inputs import CLEAN_PANEL_SQL, clean_credit_panel
from monthwise.operators import windows as W
from monthwise.runtime import fresh_path
from monthwise.spec import CREDIT_PANEL

MEASURES = list(CREDIT_PANEL.measures)
KEY = ["client_nr", "yearmonth"]
CUMSUM_MEASURES = ["nr_debit_trx", "nr_credit_trx", "volume_debit_trx", "volume_credit_trx", "total_nr_trx"]
TARGET_MONTH = 201608


def _key_select(panel: DataFrame, cols) -> DataFrame:
    return panel.select(*KEY, *cols)


def rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of each measure over the current and two preceding rows of the client's history."""
    return _key_select(clean_credit_panel(spark, data_dir), W.rolling_columns(MEASURES, 3, stats=("mean",)))


def rolling_std(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample standard deviation over the current and two preceding rows."""
    return _key_select(clean_credit_panel(spark, data_dir), W.rolling_columns(MEASURES, 3, stats=("std",)))


def rolling_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum over the current and two preceding rows."""
    return _key_select(clean_credit_panel(spark, data_dir), W.rolling_columns(MEASURES, 3, stats=("sum",)))


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each measure one to six rows earlier."""
    return _key_select(clean_credit_panel(spark, data_dir), W.lag_columns(MEASURES, range(1, 7)))


def prior_min(spark: SparkSession, data_dir: str) -> DataFrame:
    return _key_select(clean_credit_panel(spark, data_dir), W.prior_columns(MEASURES, "min"))


def prior_max(spark: SparkSession, data_dir: str) -> DataFrame:
    return _key_select(clean_credit_panel(spark, data_dir), W.prior_columns(MEASURES, "max"))


def prior_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return _key_select(clean_credit_panel(spark, data_dir), W.prior_columns(MEASURES, "mean"))


def prior_std(spark: SparkSession, data_dir: str) -> DataFrame:
    return _key_select(clean_credit_panel(spark, data_dir), W.prior_columns(MEASURES, "std"))


def recency_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the client applied in any of its six preceding rows."""
    return _key_select(clean_credit_panel(spark, data_dir), [W.recency_flag()])


def prior_event_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applications counted over the six preceding rows."""
    return _key_select(clean_credit_panel(spark, data_dir), [W.prior_event_count()])


def backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls filled from the client's nearest later row with a value."""
    return W.backfill(clean_credit_panel(spark, data_dir))


def lag_with_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Previous row's application count within the client, 0 when absent."""
    col = W.lag_with_default("nr_credit_applications", default=0, name="lag_nr_credit_applications")
    return _key_select(clean_credit_panel(spark, data_dir), [col.cast("long").alias("lag_nr_credit_applications")])


def cumulative_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running totals of five activity measures."""
    return _key_select(clean_credit_panel(spark, data_dir), W.cumulative_sums(CUMSUM_MEASURES))


def entity_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """History length of the client on each of its rows."""
    return _key_select(clean_credit_panel(spark, data_dir), [W.entity_row_count()])


def last_n_per_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each client's latest 32 rows with their rank, 1 = latest."""
    out = W.last_n_per_entity(clean_credit_panel(spark, data_dir), 32)
    return out.withColumn("rank_desc", F.col("rank_desc").cast("int"))


def sort_panel(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """The clean panel ordered by client and month, and stored that way: each client's rows are contiguous."""
    path = fresh_path(spark, output_root, "sorted_panel")
    clean_credit_panel(spark, data_dir).orderBy("client_nr", "yearmonth").write.parquet(path)
    return spark.read.parquet(path).orderBy("client_nr", "yearmonth")


def target_month_features(spark: SparkSession, data_dir: str, target_month: int = TARGET_MONTH) -> DataFrame:
    """Recent-history features for clients active in the target month.

    Rows after the target month are pruned before the window so they cannot leak in.
    """
    panel = clean_credit_panel(spark, data_dir).where(F.col("yearmonth") <= target_month)
    w = W.history()
    feats = panel.select(
        *KEY,
        F.lag("volume_debit_trx", 1).over(w).alias("volume_debit_trx_lag_1"),
        F.lag("max_balance", 1).over(w).alias("max_balance_lag_1"),
        F.avg("volume_debit_trx").over(w.rowsBetween(-2, 0)).alias("volume_debit_trx_rolling_mean_3"),
        W.recency_flag(),
        F.count(F.lit(1)).over(w.rowsBetween(W.Window.unboundedPreceding, 0)).alias("number_rows"),
    )
    return feats.where(F.col("yearmonth") == target_month)


# ---------------------------------------------------------------- DuckDB checks

def _window_sql(select_list: str) -> str:
    return "WITH " + CLEAN_PANEL_SQL + f"\nSELECT client_nr, yearmonth, {select_list}\nFROM clean"


_HIST = "PARTITION BY client_nr ORDER BY yearmonth"

ROLLING_MEAN_SQL = _window_sql(", ".join(
    f"avg({c}) OVER ({_HIST} ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)::DOUBLE AS {c}_rolling_mean_3" for c in MEASURES))
ROLLING_STD_SQL = _window_sql(", ".join(
    f"stddev_samp({c}) OVER ({_HIST} ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)::DOUBLE AS {c}_rolling_std_3"
    for c in MEASURES))
ROLLING_SUM_SQL = _window_sql(", ".join(
    f"sum({c}) OVER ({_HIST} ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)::DOUBLE AS {c}_rolling_sum_3" for c in MEASURES))
LAG_FEATURES_SQL = _window_sql(", ".join(
    f"lag({c}, {k}) OVER ({_HIST})::DOUBLE AS {c}_lag_{k}" for c in MEASURES for k in range(1, 7)))


def _prior_sql(fn: str, stat: str) -> str:
    return _window_sql(", ".join(
        f"{fn}({c}) OVER ({_HIST} ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING)::DOUBLE AS {c}_{stat}_last_{n}"
        for c in MEASURES for n in range(2, 7)))


PRIOR_MIN_SQL = _prior_sql("min", "min")
PRIOR_MAX_SQL = _prior_sql("max", "max")
PRIOR_MEAN_SQL = _prior_sql("avg", "mean")
PRIOR_STD_SQL = _prior_sql("stddev_samp", "std")
RECENCY_FLAG_SQL = _window_sql(
    f"max(credit_application) OVER ({_HIST} ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING)::INT AS recency_6_months")
PRIOR_EVENT_COUNT_SQL = _window_sql(
    f"sum(nr_credit_applications) OVER ({_HIST} ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING)::BIGINT"
    " AS nr_applications_6_months")
BACKFILL_SQL = _window_sql(", ".join(
    f"coalesce({c}, first({c} IGNORE NULLS) OVER ({_HIST} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS {c}"
    for c in CREDIT_PANEL.value_columns))
LAG_WITH_DEFAULT_SQL = _window_sql(
    f"coalesce(lag(nr_credit_applications) OVER ({_HIST}), 0)::BIGINT AS lag_nr_credit_applications")
CUMULATIVE_SUM_SQL = _window_sql(", ".join(
    f"sum({c}) OVER ({_HIST} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS {c}_cumsum"
    for c in CUMSUM_MEASURES))
ENTITY_ROW_COUNT_SQL = _window_sql("count(*) OVER (PARTITION BY client_nr) AS number_rows")
LAST_N_PER_ENTITY_SQL = "WITH " + CLEAN_PANEL_SQL + """
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY client_nr ORDER BY yearmonth DESC)::INT AS rank_desc FROM clean
) WHERE rank_desc <= 32"""
SORT_PANEL_SQL = "WITH " + CLEAN_PANEL_SQL + "\nSELECT * FROM clean ORDER BY client_nr, yearmonth"
TARGET_MONTH_FEATURES_SQL = "WITH " + CLEAN_PANEL_SQL + f"""
SELECT * FROM (
  SELECT client_nr, yearmonth,
         lag(volume_debit_trx) OVER ({_HIST}) AS volume_debit_trx_lag_1,
         lag(max_balance) OVER ({_HIST}) AS max_balance_lag_1,
         avg(volume_debit_trx) OVER ({_HIST} ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)::DOUBLE
           AS volume_debit_trx_rolling_mean_3,
         max(credit_application) OVER ({_HIST} ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING)::INT AS recency_6_months,
         count(*) OVER ({_HIST} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS number_rows
  FROM clean WHERE yearmonth <= {TARGET_MONTH}
) WHERE yearmonth = {TARGET_MONTH}"""
