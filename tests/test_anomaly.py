import numpy as np
from pyspark.sql import functions as F

from monthwise.jobs import anomaly as AJ
from monthwise.ml import isolation as IF


def test_isolation_forest_finds_planted_outliers(spark):
    # made-up points: one dense cloud and 1% distant points
    rng = np.random.default_rng(11)
    dense = rng.normal(0, 1, (2000, 3))
    far = rng.normal(0, 1, (20, 3)) + 12
    pts = np.vstack([dense, far])
    rows = [(int(i), float(a), float(b), float(c)) for i, (a, b, c) in enumerate(pts)]
    df = spark.createDataFrame(rows, "id long, a double, b double, c double")
    nodes = IF.fit(df, ["a", "b", "c"], ["id"], trees=60, sample_size=128, seed=3)
    assert nodes.groupby("tree").size().max() <= 2 * 128 - 1
    scored = IF.score(df, nodes, ["a", "b", "c"], 128).orderBy(F.col("score").desc()).limit(20).collect()
    assert sum(r.id >= 2000 for r in scored) >= 18


def test_anomaly_scores_laws(spark, sf001):
    out = AJ.anomaly_scores(spark, sf001).cache()
    n = out.count()
    assert n == AJ.clean_credit_panel(spark, sf001).count()
    assert out.where((F.col("score") <= 0) | (F.col("score") >= 1)).count() == 0
    share = out.where("anomaly = -1").count() / n
    assert abs(share - 0.1) < 0.01
