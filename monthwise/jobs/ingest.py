"""Ingestion jobs: snapshot, typed table, validation, quarantine, exports and entity-level joins.

Jobs that persist something write under ``output_root`` (by default a fresh folder
under the session's checkpoint directory) and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from monthwise.jobs.inputs import CLEAN_PANEL_SQL, clean_credit_panel
from monthwise.runtime import fresh_path, read_table, shared_folder
from monthwise.sources import exports as X
from monthwise.sources import warehouse as WH
from monthwise.sources.panel import conform_schema
from monthwise.spec import CREDIT_PANEL

PANEL_COLUMNS = CREDIT_PANEL.column_names


def _root(spark: SparkSession, output_root: str | None, name: str) -> str:
    return fresh_path(spark, output_root, name)


def ingest_panel_snapshot(spark: SparkSession, data_dir: str, run_id: str = "manual",
                          output_root: str | None = None) -> DataFrame:
    """Conform the delivered panel by position and type, check it, and snapshot it under run_id.

    Snapshots share one folder; a rerun with the same run_id takes the place of its earlier one.
    """
    root = output_root or shared_folder(spark, "feature_store")
    conformed = conform_schema(read_table(spark, data_dir, "credit_loan"), CREDIT_PANEL)
    WH.write_snapshot(conformed, root, run_id)
    return WH.read_snapshots(spark, root).where(F.col("run_id") == run_id).select(*PANEL_COLUMNS, "run_id")


def create_panel_table(spark: SparkSession, data_dir: str, table: str = "credit_panel",
                       output_root: str | None = None) -> DataFrame:
    """Replace the typed panel table with the clean panel as a whole.

    Files are laid out by client and sorted by client and month, so later per-client
    windows read each client's rows contiguously.
    """
    root = _root(spark, output_root, "tables")
    clean = clean_credit_panel(spark, data_dir)
    return WH.replace_table(spark, clean, table, root, sort_cols=["client_nr", "yearmonth"],
                            bucket_col="client_nr").select(*PANEL_COLUMNS)


def validate_panel_schema(spark: SparkSession, data_dir: str, run_id: str = "manual",
                          output_root: str | None = None) -> DataFrame:
    """Missing, extra and mistyped columns of the delivered panel against the declared twelve.

    The outcome is recorded for the run; training makes the same check and stops if it fails.
    """
    problems = WH.validate_schema(spark, read_table(spark, data_dir, "credit_loan"))
    WH.record_validation(problems, output_root or shared_folder(spark, "validation_status"), run_id)
    return problems


def quarantine_invalid_panel(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Rows failing the validity rules with the first failing reason; valid rows are written apart."""
    root = _root(spark, output_root, "validated")
    raw = conform_schema(read_table(spark, data_dir, "credit_loan"), CREDIT_PANEL, keep_nan=True)
    marked = WH.split_valid(raw)
    WH.write_validated(marked, f"{root}/valid", f"{root}/invalid")
    return spark.read.parquet(f"{root}/invalid").select(*PANEL_COLUMNS, "reason")


def _exports(spark: SparkSession, data_dir: str):
    apps = X.typed_export(read_table(spark, data_dir, "credit_applications"), X.APPLICATIONS_SCHEMA)
    acts = X.typed_export(read_table(spark, data_dir, "customer_months"), X.ACTIVITY_SCHEMA)
    return apps, acts


def csv_panel_ingest(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Typed reads of both exports; accepted rows written as typed tables, rejected rows kept apart."""
    root = _root(spark, output_root, "exports")
    apps, acts = _exports(spark, data_dir)
    for name, df in (("applications", apps), ("activity", acts)):
        marked = df.withColumn("accepted", X.export_accepted())
        marked.where("accepted").drop("accepted").write.mode("errorifexists").parquet(f"{root}/{name}/accepted")
        marked.where(~F.col("accepted")).drop("accepted").withColumn("source", F.lit(name)).write.mode(
            "errorifexists").parquet(f"{root}/{name}/rejected")
    return X.screen_exports(apps, acts)


def merge_panel_sources(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Full outer join of the two exports into the merged panel, written for the mixed-model job."""
    root = _root(spark, output_root, "merged_panel")
    apps, acts = _exports(spark, data_dir)
    X.merge_exports(apps, acts).write.mode("errorifexists").parquet(root)
    return spark.read.parquet(root).select(*PANEL_COLUMNS)


def reconcile_panel_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client-months on which the warehouse panel and the two exports disagree.

    A row says which tables hold the client-month and names the panel columns whose value differs
    from that of the export with the same column.  Where an export repeats a key, the greatest
    value of each column counts; a null differs from a value.
    """
    key, columns = ["client_nr", "yearmonth"], CREDIT_PANEL.value_columns
    tables = {
        "in_panel": clean_credit_panel(spark, data_dir),
        "in_applications": X.typed_export(read_table(spark, data_dir, "credit_applications"), X.APPLICATIONS_SCHEMA),
        "in_activity": X.typed_export(read_table(spark, data_dir, "customer_months"), X.ACTIVITY_SCHEMA),
    }
    exported = {c: name for name, table in tables.items() if name != "in_panel" for c in columns if c in table.columns}
    rows = None
    for name, table in tables.items():
        side = "panel" if name == "in_panel" else "export"
        part = table.dropna(subset=key).select(
            *key, F.lit(True).alias(name), *[F.col(c).alias(f"{side}_{c}") for c in columns if c in table.columns])
        rows = part if rows is None else rows.unionByName(part, allowMissingColumns=True)
    merged = rows.groupBy(*key).agg(*[F.max(c).alias(c) for c in rows.columns if c not in key])
    merged = merged.fillna(False, subset=list(tables))
    differing = F.array_compact(F.array(*[
        F.when(F.col("in_panel") & F.col(exported[c]) & ~F.col(f"panel_{c}").eqNullSafe(F.col(f"export_{c}")), F.lit(c))
        for c in columns]))
    everywhere = F.col("in_panel") & F.col("in_applications") & F.col("in_activity")
    return merged.select(*key, *tables, differing.alias("differing_columns")).where(
        ~everywhere | (F.size("differing_columns") > 0))


def entity_semi_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """All clean-panel rows of clients with an application in the application export."""
    appliers = read_table(spark, data_dir, "credit_applications").where(F.col("credit_application") == 1).select(
        "client_nr").distinct()
    return clean_credit_panel(spark, data_dir).join(appliers, "client_nr", "left_semi")


def attach_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each client's ever-positive flag and history length on every one of its rows."""
    w = Window.partitionBy("client_nr")
    pos = F.sum(F.when(F.col("credit_application") == 1, 1).otherwise(0)).over(w)
    known = F.count("credit_application").over(w)
    return clean_credit_panel(spark, data_dir).select(
        "client_nr", "yearmonth", "credit_application",
        F.when(pos > 0, 1).when(known > 0, 0).cast("int").alias("ever_positive"),
        F.count(F.lit(1)).over(w).alias("number_rows"),
    )


def entities_without_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clients that never applied, and the looser set of clients with any month without an application."""
    return clean_credit_panel(spark, data_dir).groupBy("client_nr").agg(
        (F.sum(F.when(F.col("credit_application") == 1, 1).otherwise(0)) == 0).alias("never_applied"),
        (F.sum(F.when(F.col("credit_application") == 0, 1).otherwise(0)) > 0).alias("has_zero_month"),
    )


# ---------------------------------------------------------------- DuckDB checks

_W = "WITH " + CLEAN_PANEL_SQL
_COLS = ", ".join(PANEL_COLUMNS[:-1])

INGEST_PANEL_SNAPSHOT_SQL = f"""
SELECT {_COLS}, CASE WHEN lower(CRG::VARCHAR) LIKE '%nan%' THEN NULL ELSE CRG END AS CRG, 'manual' AS run_id FROM credit_loan"""

CREATE_PANEL_TABLE_SQL = _W + "\nSELECT * FROM clean"

QUARANTINE_INVALID_PANEL_SQL = f"""
SELECT * FROM (
  SELECT {_COLS}, CRG,
         CASE WHEN client_nr IS NULL THEN 'null_client'
              WHEN yearmonth IS NULL THEN 'null_month'
              WHEN yearmonth % 100 NOT BETWEEN 1 AND 12 OR yearmonth NOT BETWEEN 190001 AND 210012 THEN 'bad_month'
              WHEN credit_application IS NULL OR credit_application NOT IN (0, 1) THEN 'bad_label' END AS reason
  FROM credit_loan) WHERE reason IS NOT NULL"""

CSV_PANEL_INGEST_SQL = """
SELECT 'applications' AS source, row_index, client_nr, yearmonth,
       client_nr IS NOT NULL AND yearmonth IS NOT NULL AND yearmonth % 100 BETWEEN 1 AND 12 AS accepted
FROM credit_applications
UNION ALL
SELECT 'activity', row_index, client_nr, yearmonth,
       client_nr IS NOT NULL AND yearmonth IS NOT NULL AND yearmonth % 100 BETWEEN 1 AND 12
FROM customer_months"""

MERGE_PANEL_SOURCES_SQL = """
SELECT coalesce(a.client_nr, c.client_nr) AS client_nr, coalesce(a.yearmonth, c.yearmonth) AS yearmonth,
       a.credit_application, a.nr_credit_applications, c.total_nr_trx, c.nr_debit_trx, c.volume_debit_trx,
       c.nr_credit_trx, c.volume_credit_trx, c.min_balance, c.max_balance,
       CASE WHEN lower(c.CRG::VARCHAR) LIKE '%nan%' THEN NULL ELSE c.CRG END AS CRG
FROM credit_applications a FULL OUTER JOIN customer_months c
  ON a.client_nr IS NOT DISTINCT FROM c.client_nr AND a.yearmonth IS NOT DISTINCT FROM c.yearmonth"""

ENTITY_SEMI_JOIN_SQL = _W + """
SELECT * FROM clean WHERE client_nr IN (SELECT client_nr FROM credit_applications WHERE credit_application = 1)"""

ATTACH_BY_KEY_SQL = _W + """
SELECT client_nr, yearmonth, credit_application,
       (CASE WHEN count(*) FILTER (WHERE credit_application = 1) OVER (PARTITION BY client_nr) > 0 THEN 1
             WHEN count(credit_application) OVER (PARTITION BY client_nr) > 0 THEN 0 END)::INT AS ever_positive,
       count(*) OVER (PARTITION BY client_nr) AS number_rows
FROM clean"""

ENTITIES_WITHOUT_EVENT_SQL = _W + """
SELECT client_nr, count(*) FILTER (WHERE credit_application = 1) = 0 AS never_applied,
       count(*) FILTER (WHERE credit_application = 0) > 0 AS has_zero_month
FROM clean GROUP BY client_nr"""

VALIDATE_PANEL_SCHEMA_SQL = "WITH declared(column_name, expected_type) AS (VALUES " + ", ".join(
    f"('{c}', '{t.simpleString()}')" for c, t in CREDIT_PANEL.columns) + """),
actual AS (
  SELECT column_name,
         CASE column_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double'
              WHEN 'SMALLINT' THEN 'smallint' WHEN 'TINYINT' THEN 'tinyint' WHEN 'FLOAT' THEN 'float'
              WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'DATE' THEN 'date'
              ELSE lower(column_type) END AS actual_type
  FROM (DESCRIBE credit_loan))
SELECT coalesce(d.column_name, a.column_name) AS column_name,
       CASE WHEN a.column_name IS NULL THEN 'missing' WHEN d.column_name IS NULL THEN 'extra'
            ELSE 'mistyped' END AS problem,
       d.expected_type, a.actual_type
FROM declared d FULL OUTER JOIN actual a ON lower(trim(d.column_name)) = lower(trim(a.column_name))
WHERE d.column_name IS NULL OR a.column_name IS NULL OR d.expected_type <> a.actual_type"""

_APPLICATION_COLUMNS = ["credit_application", "nr_credit_applications"]
_ACTIVITY_COLUMNS = list(CREDIT_PANEL.measures)

RECONCILE_PANEL_SOURCES_SQL = "WITH " + CLEAN_PANEL_SQL + f""",
a AS (SELECT client_nr, yearmonth, {', '.join(f'max({c}) AS {c}' for c in _APPLICATION_COLUMNS)}
      FROM credit_applications WHERE client_nr IS NOT NULL AND yearmonth IS NOT NULL GROUP BY ALL),
b AS (SELECT client_nr, yearmonth,
             {', '.join(f"max({c}) FILTER (WHERE NOT isnan({c}::DOUBLE)) AS {c}" for c in _ACTIVITY_COLUMNS)}
      FROM customer_months WHERE client_nr IS NOT NULL AND yearmonth IS NOT NULL GROUP BY ALL),
k AS (SELECT client_nr, yearmonth FROM clean UNION SELECT client_nr, yearmonth FROM a
      UNION SELECT client_nr, yearmonth FROM b),
j AS (SELECT k.client_nr, k.yearmonth, clean.client_nr IS NOT NULL AS in_panel, a.client_nr IS NOT NULL AS in_applications,
             b.client_nr IS NOT NULL AS in_activity,
             list_filter([""" + ", ".join(
    f"CASE WHEN clean.client_nr IS NOT NULL AND {t}.client_nr IS NOT NULL AND clean.{c} IS DISTINCT FROM {t}.{c} THEN '{c}' END"
    for t, names in (("a", _APPLICATION_COLUMNS), ("b", _ACTIVITY_COLUMNS)) for c in names) + """],
                         lambda x: x IS NOT NULL) AS differing_columns
      FROM k LEFT JOIN clean USING (client_nr, yearmonth) LEFT JOIN a USING (client_nr, yearmonth)
           LEFT JOIN b USING (client_nr, yearmonth))
SELECT * FROM j WHERE NOT (in_panel AND in_applications AND in_activity) OR len(differing_columns) > 0"""
