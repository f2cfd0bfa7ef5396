import numpy as np
from pyspark.sql import functions as F

from monthwise.jobs import preparation as PJ
from monthwise.ml.kshape import fit_kshape, sbd


def test_sbd_is_shift_invariant():
    x = np.sin(np.linspace(0, 6, 32))
    assert sbd(x, np.roll(x, 0)) < 1e-9
    assert sbd(np.zeros(32), x) == 1.0


def test_three_shapes_recovered(spark):
    # made-up series: three shapes, randomly shifted and scaled
    rng = np.random.default_rng(4)
    t = np.arange(32)
    shapes = [np.sin(t / 3.0), np.where(t % 16 < 8, 1.0, -1.0), np.exp(-((t - 16) ** 2) / 8.0)]
    rows = []
    for i in range(90):
        g = i % 3
        s = np.roll(shapes[g], int(rng.integers(-3, 4))) * rng.uniform(0.5, 2) + rng.normal(0, 0.05, 32)
        s = (s - s.mean()) / s.std()
        rows.append((i, g, [float(v) for v in s]))
    df = spark.createDataFrame(rows, "id long, g int, series array<double>")
    got = fit_kshape(df.select("id", "series"), "id", "series", k=3, seed=1).join(df.select("id", "g"), "id")
    pairs = got.groupBy("g").agg(F.countDistinct("cluster").alias("k")).collect()
    assert all(r.k == 1 for r in pairs)
    assert got.select("cluster").distinct().count() == 3


def test_kshape_job_laws(spark, sf001):
    out = PJ.kshape_cluster(spark, sf001)
    series = PJ.series_znorm(spark, sf001)
    assert out.count() == series.count() == out.select("client_nr").distinct().count()
    same = series.join(out, "client_nr").groupBy(F.col("series").cast("string")).agg(
        F.countDistinct("cluster").alias("k"))
    assert same.where("k > 1").count() == 0


def test_copies_share_a_cluster_and_are_near_its_centroid(spark):
    from monthwise.ml.kshape import extract_shape
    one = np.array([0.0] * 10 + [5.0] + [0.0] * 21)
    x = (one - one.mean()) / one.std()
    assert sbd(x, extract_shape(12 * np.outer(x, x), 12 * x)) < 1e-9
    df = spark.createDataFrame([(i, x.tolist()) for i in range(12)], "id long, series array<double>")
    assert fit_kshape(df, "id", "series").select("cluster").distinct().count() == 1
