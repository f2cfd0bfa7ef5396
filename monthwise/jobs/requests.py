"""Jobs over scoring requests: parsing, monitoring reports and history lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from monthwise.jobs.inputs import CLEAN_PANEL_SQL, clean_credit_panel
from monthwise.runtime import fresh_path, read_table
from monthwise.sources import requests as R

PARSED_COLUMNS = ["request_id", "upload_id", "received_at", "client_nr", "yearmonth", *R.MEASURES, "CRG"]


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_requests")


def parse_score_requests(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Typed, deduplicated valid requests; invalid ones written apart with raw text and failing column."""
    root = fresh_path(spark, output_root, "requests")
    raw = _raw(spark, data_dir)
    R.invalid_requests(raw).write.mode("errorifexists").parquet(f"{root}/invalid")
    R.valid_requests(raw).write.mode("errorifexists").parquet(f"{root}/parsed")
    return spark.read.parquet(f"{root}/parsed").select(*PARSED_COLUMNS)


def request_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per uploaded file: rows stored, distinct requests, valid and invalid requests, receipt span."""
    marked = R.with_validity(_raw(spark, data_dir))
    valid = F.col("invalid_column").isNull()
    return marked.groupBy("upload_id").agg(
        F.max("file_name").alias("file_name"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("request_id").alias("n_requests"),
        F.count_distinct(F.when(valid, F.col("request_id"))).alias("n_valid"),
        F.count_distinct(F.when(~valid, F.col("request_id"))).alias("n_invalid"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )


def late_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per receipt month: valid requests, those re-scoring a month older than the previous one, the oldest."""
    reqs = R.valid_requests(_raw(spark, data_dir)).withColumn("receipt_month", R.receipt_month("received_at"))
    late = F.col("yearmonth") < R.month_before(F.col("receipt_month"))
    return reqs.groupBy("receipt_month").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.sum(F.when(late, 1).otherwise(0)).cast("long").alias("n_late"),
        F.min(F.when(late, F.col("yearmonth"))).alias("oldest_month"),
    )


def top_requesting_clients(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k clients with the most distinct requests (ties by smaller key text), with their share."""
    raw = _raw(spark, data_dir).select("request_id", F.trim("client_nr").alias("client_key")).where(
        F.col("client_key").isNotNull() & (F.col("client_key") != ""))
    per = raw.groupBy("client_key").agg(F.count_distinct("request_id").alias("n_requests"))
    total = raw.agg(F.count_distinct("request_id").alias("_total"))
    top = per.orderBy(F.col("n_requests").desc(), F.col("client_key").asc()).limit(k)
    # the rank window spans the k rows kept by the top-k above
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("n_requests").desc(), F.col("client_key").asc())).cast("int"))
    joined = ranked.withColumn("_o", F.lit(1)).join(F.broadcast(total.withColumn("_o", F.lit(1))), "_o")
    return joined.select("rank", F.col("client_key").alias("client_nr"), "n_requests",
                         (F.col("n_requests") / F.col("_total")).alias("share"))


def approx_distinct_clients(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per scored month: approximate distinct clients (HyperLogLog++) and exact distinct requests."""
    reqs = R.keyed_requests(_raw(spark, data_dir))
    return reqs.groupBy("yearmonth").agg(
        F.approx_count_distinct("client_nr", rsd).alias("n_clients"),
        F.count(F.lit(1)).alias("n_requests"),
    )


def history_states(panel: DataFrame) -> DataFrame:
    """For each panel row, the client's history summary as of that row (row included).

    ``_state`` holds the row's month and debit volume, the mean debit volume over it and
    the two rows before, the maximum label over it and the five rows before, and the number
    of rows so far.  A request for month M uses the state of the last row before M.
    """
    w = Window.partitionBy("client_nr").orderBy("yearmonth")
    return panel.select(
        "client_nr", "yearmonth",
        F.struct(
            F.col("yearmonth").alias("month"),
            F.col("volume_debit_trx").alias("volume"),
            F.avg("volume_debit_trx").over(w.rowsBetween(-2, 0)).alias("mean3"),
            F.max("credit_application").over(w.rowsBetween(-5, 0)).cast("int").alias("recency"),
            F.count(F.lit(1)).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("n"),
        ).alias("_state"),
    )


def history_as_of(pairs: DataFrame, states: DataFrame) -> DataFrame:
    """For each distinct (client_nr, yearmonth) pair, the state of the client's last panel row before it.

    Pairs and panel states are merged into one per-client timeline; at an equal month the pair
    sorts first, so only strictly earlier panel rows count.  Pairs are distinct, so a client
    sending many requests adds only one row per scored month here.
    """
    timeline = pairs.select("client_nr", "yearmonth", F.lit(0).alias("_kind"),
                            F.lit(None).cast(states.schema["_state"].dataType).alias("_state")).unionByName(
        states.select("client_nr", "yearmonth", F.lit(1).alias("_kind"), "_state"))
    w = Window.partitionBy("client_nr").orderBy("yearmonth", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    return timeline.select("client_nr", "yearmonth", "_kind",
                           F.last("_state", ignorenulls=True).over(w).alias("_state")).where(F.col("_kind") == 0).drop(
        "_kind")


def request_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each keyed request joined to its client's panel history before the scored month."""
    reqs = R.keyed_requests(_raw(spark, data_dir))
    states = history_states(clean_credit_panel(spark, data_dir))
    asof = history_as_of(reqs.select("client_nr", "yearmonth").distinct(), states)
    joined = reqs.join(asof, ["client_nr", "yearmonth"], "left")
    return joined.select(
        "request_id", "client_nr", "yearmonth",
        F.coalesce(F.col("_state.n"), F.lit(0)).cast("long").alias("n_history"),
        F.col("_state.month").alias("last_month"),
        F.col("_state.volume").alias("volume_debit_trx_lag_1"),
        F.col("_state.mean3").alias("volume_debit_trx_mean_3"),
        F.col("_state.recency").alias("recency_6_months"),
    )


# ---------------------------------------------------------------- DuckDB checks

_INT = "'^[+-]?[0-9]+$'"
_DEC = "'^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$'"


def _int_ok(c: str, typ: str = "BIGINT", required: bool = False) -> str:
    parsed = f"(regexp_full_match(trim({c}, ' '), {_INT}) AND try_cast(trim({c}, ' ') AS {typ}) IS NOT NULL)"
    if required:
        return parsed
    return f"({c} IS NULL OR trim({c}, ' ') = '' OR {parsed})"


def _dec_ok(c: str) -> str:
    return (f"({c} IS NULL OR trim({c}, ' ') IN ('', 'NaN') OR (regexp_full_match(trim({c}, ' '), {_DEC}) "
            f"AND try_cast(trim({c}, ' ') AS DOUBLE) IS NOT NULL))")


_VALID = " AND ".join([_int_ok("client_nr", required=True), _int_ok("yearmonth", "INTEGER", required=True),
                       *[_int_ok(c) for c in R.MEASURES], _dec_ok("CRG")])


def _int_val(c: str, typ: str = "BIGINT") -> str:
    return f"CASE WHEN regexp_full_match(trim({c}, ' '), {_INT}) THEN try_cast(trim({c}, ' ') AS {typ}) END"


_DISTINCT = "d AS (SELECT DISTINCT ON (request_id) * FROM score_requests ORDER BY request_id)"
_PARSED = "WITH " + _DISTINCT + f""",
p AS (SELECT request_id, upload_id, received_at, {_int_val('client_nr')} AS client_nr,
             {_int_val('yearmonth', 'INTEGER')} AS yearmonth,
             {', '.join(f"{_int_val(c)} AS {c}" for c in R.MEASURES)},
             CASE WHEN regexp_full_match(trim(CRG, ' '), {_DEC}) THEN try_cast(trim(CRG, ' ') AS DOUBLE) END AS CRG,
             {_VALID} AS valid
      FROM d)"""

PARSE_SCORE_REQUESTS_SQL = _PARSED + "\nSELECT " + ", ".join(PARSED_COLUMNS) + " FROM p WHERE valid"

REQUEST_VALIDATION_REPORT_SQL = "WITH " + f"""m AS (SELECT *, {_VALID} AS valid FROM score_requests)
SELECT upload_id, max(file_name) AS file_name, count(*) AS n_rows, count(DISTINCT request_id) AS n_requests,
       count(DISTINCT request_id) FILTER (WHERE valid) AS n_valid,
       count(DISTINCT request_id) FILTER (WHERE NOT valid) AS n_invalid,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM m GROUP BY upload_id"""

LATE_REQUESTS_SQL = _PARSED + """,
r AS (SELECT yearmonth, (year(received_at) * 100 + month(received_at))::INT AS rm FROM p WHERE valid),
l AS (SELECT rm, yearmonth, yearmonth < CASE WHEN rm % 100 = 1 THEN rm - 89 ELSE rm - 1 END AS late FROM r)
SELECT rm AS receipt_month, count(*) AS n_requests, count(*) FILTER (WHERE late) AS n_late,
       min(yearmonth) FILTER (WHERE late) AS oldest_month
FROM l GROUP BY rm"""

TOP_REQUESTING_CLIENTS_SQL = """
WITH k AS (SELECT request_id, trim(client_nr, ' ') AS ck FROM score_requests
           WHERE client_nr IS NOT NULL AND trim(client_nr, ' ') <> ''),
c AS (SELECT ck, count(DISTINCT request_id) AS n FROM k GROUP BY ck),
t AS (SELECT count(DISTINCT request_id) AS total FROM k)
SELECT (row_number() OVER (ORDER BY n DESC, ck))::INT AS rank, ck AS client_nr, n AS n_requests,
       n / total AS share
FROM c, t ORDER BY n DESC, ck LIMIT 10"""

REQUEST_HISTORY_FEATURES_SQL = "WITH " + CLEAN_PANEL_SQL + ", " + _DISTINCT + f""",
q AS (SELECT request_id, {_int_val('client_nr')} AS client_nr, {_int_val('yearmonth', 'INTEGER')} AS yearmonth
      FROM d),
k AS (SELECT * FROM q WHERE client_nr IS NOT NULL AND yearmonth IS NOT NULL),
h AS (SELECT k.request_id, c.yearmonth AS hm, c.volume_debit_trx AS v, c.credit_application AS lab,
             row_number() OVER (PARTITION BY k.request_id ORDER BY c.yearmonth DESC) AS back
      FROM k JOIN clean c ON c.client_nr = k.client_nr AND c.yearmonth < k.yearmonth),
agg AS (SELECT request_id, count(*) AS n_history, max(hm) AS last_month,
               max(v) FILTER (WHERE back = 1) AS lag1, avg(v) FILTER (WHERE back <= 3) AS mean3,
               max(lab) FILTER (WHERE back <= 6) AS rec
        FROM h GROUP BY request_id)
SELECT k.request_id, k.client_nr, k.yearmonth, coalesce(agg.n_history, 0) AS n_history, agg.last_month,
       agg.lag1 AS volume_debit_trx_lag_1, agg.mean3::DOUBLE AS volume_debit_trx_mean_3,
       agg.rec::INT AS recency_6_months
FROM k LEFT JOIN agg USING (request_id)"""
