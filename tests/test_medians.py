import numpy as np
import pytest
from pyspark.sql import functions as F

from monthwise.operators import medians as MD
from monthwise.operators.prepare import ExactMedianImputer


@pytest.mark.parametrize("margin", [MD.MARGIN, 1.0])
def test_medians_of_more_rows_than_the_sample_are_exact(spark, monkeypatch, margin):
    """Also where ranges are so narrow that some medians lie outside and have to be sampled anew."""
    monkeypatch.setattr(MD, "MARGIN", margin)
    monkeypatch.setattr(MD, "SAMPLE_ROWS", 5_000)
    n = 40_000
    rows = spark.range(n).select(
        F.pmod(F.col("id") * 7919, F.lit(n)).alias("whole"), (F.col("id") / 4).alias("part"), (F.col("id") % 3).alias("tied"),
        F.when(F.col("id") % 1000 == 0, F.col("id")).alias("rare"), F.lit(None).cast("double").alias("empty"),
        F.when(F.col("id") < 30_000, float("nan")).otherwise(F.col("id")).alias("mostly_nan"))
    lower = MD.column_medians(rows, rows.columns)
    assert np.isnan(lower.pop("mostly_nan"))
    assert lower == {"whole": 19_999, "part": 19_999 / 4, "tied": 1, "rare": 19_000, "empty": None}
    assert isinstance(lower["whole"], int)
    columns = ["whole", "part", "rare", "empty"]
    assert MD.column_medians(rows, columns, halfway=True) == {"whole": 19_999.5, "part": 19_999.5 / 4, "rare": 19_500, "empty": None}


def test_the_imputer_reads_its_rows_equally_often_for_few_and_many_columns(spark):
    rows = spark.range(1_000).select(*[(F.col("id") * i).alias(f"c{i}") for i in range(1, 13)]).cache()
    rows.count()
    tracker, jobs = spark.sparkContext.statusTracker(), []
    for columns in (rows.columns[:2], rows.columns):
        group = f"medians of {len(columns)} columns"
        spark.sparkContext.setJobGroup(group, group)
        model = ExactMedianImputer(inputCols=columns).fit(rows)
        assert model.getOrDefault(model.medians) == [499.5 * i for i in range(1, len(columns) + 1)]
        jobs.append(len(tracker.getJobIdsForGroup(group)))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs[0] == jobs[1] > 0
