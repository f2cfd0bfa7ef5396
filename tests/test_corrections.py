"""Cases on small invented panels: missing labels, NaN grades, months outside the calendar, reruns."""

import math
from pathlib import Path

import pytest
from pyspark.sql import types as T
from monthwise.jobs import history as HJ
from monthwise.jobs import ingest as IJ
from monthwise.jobs import preparation as PJ
from monthwise.jobs import profiling as QJ
from monthwise.jobs import reshape as SJ
from monthwise.jobs import splits as LJ
from monthwise.jobs import tracking as TJ
from monthwise.jobs.inputs import clean_credit_panel
from monthwise.operators.prepare import MedianImputerModel
from monthwise.spec import CREDIT_PANEL


@pytest.fixture()
def panel_folder(spark, scratch):
    schema = T.StructType([T.StructField(c, t) for c, t in CREDIT_PANEL.columns])
    row = [1, 201401, 0, 0, 5, 3, 100, 2, 50, -5, 70]
    rows = [(*row, math.nan), (*row, None), (*row, None), (2, 201312, None, *row[3:], 2.0), (None, 201401, *row[2:], math.nan)]
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/credit_loan.parquet")
    return scratch


def test_nan_and_null_grades_are_kept_apart_as_delivered(spark, panel_folder):
    assert QJ.distinct_entities(spark, panel_folder).first()["n_repeated_rows"] == 1
    bad = {r["reason"]: r["CRG"] for r in IJ.quarantine_invalid_panel(spark, panel_folder).collect()}
    assert set(bad) == {"null_client", "bad_label"} and math.isnan(bad["null_client"])


def test_clients_outside_the_calendar_keep_their_row(spark, panel_folder):
    wide = {r["client_nr"]: r["nr_debit_trx"] for r in SJ.pivot_wide(spark, panel_folder).collect()}
    assert wide == {1: [3] + [0] * 31, 2: [0] * 32}


def test_reruns_replace_or_add_only_their_own(spark, sf0001, scratch):
    n = spark.read.parquet(f"{sf0001}/credit_loan.parquet").count()
    for run in ("a", "a", "b"):
        assert IJ.ingest_panel_snapshot(spark, sf0001, run, f"{scratch}/snapshots").count() == n
    logs = [TJ.normalize_run_metrics(spark, sf0001, f"{scratch}/metrics").count() for _ in range(2)]
    assert logs[0] == logs[1] and spark.read.parquet(f"{scratch}/metrics").count() == 2 * logs[0]


def test_jobs_store_what_they_make(spark, sf0001, scratch):
    panel = clean_credit_panel(spark, sf0001)
    split = LJ.split_train_test(spark, sf0001, output_root=f"{scratch}/split")
    stored = spark.read.parquet(f"{split.inputFiles()[0].split('/validated')[0]}/ingested")
    assert set(stored.columns) == {*CREDIT_PANEL.column_names, "split"} and stored.count() == split.count() == panel.count()
    HJ.sort_panel(spark, sf0001, f"{scratch}/sorted")
    PJ.median_imputer(spark, sf0001, f"{scratch}/imputer")
    saved, = Path(f"{scratch}/imputer").iterdir()
    assert len(MedianImputerModel.load(str(saved)).getInputCols()) == 8
    IJ.validate_panel_schema(spark, sf0001, "r1", f"{scratch}/status")
    assert spark.read.parquet(f"{scratch}/status").select("run_id", "passed").collect() == [("r1", True)]
