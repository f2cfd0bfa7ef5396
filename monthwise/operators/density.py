"""Distribution summaries on fixed grids: kernel density, joint bin counts, local regression.

Rows are never copied for each grid point.  Density and regression first reduce them to power
sums per range of values, a table whose size does not follow the number of rows; what a grid
point needs is then worked out from those sums.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthwise.operators.ranking import running_totals
from monthwise.runtime import cut_lineage

#: Terms of the density's series.  Values lie within an eighth of a bandwidth of their range's centre,
#: so what is left out stays below 1e-15 of the kernel's peak.
SERIES_TERMS = 16
#: Ranges of values in which the farthest row that a grid point uses is looked for.
SEARCH_RANGES = 1000
#: Highest power in a tricube weight times the fourth power that the normal equations need.
TRICUBE_POWER = 13


def _attach(df: DataFrame, stats: DataFrame, keys=()) -> DataFrame:
    if keys:
        return df.join(F.broadcast(stats), list(keys))
    return df.withColumn("_o", F.lit(1)).join(F.broadcast(stats.withColumn("_o", F.lit(1))), "_o").drop("_o")


def gaussian_kde(df: DataFrame, value: str, group: str, points: int = 100) -> DataFrame:
    """Gaussian density per group on ``points`` evenly spaced values from the overall min to max.

    Bandwidth per group is Scott's rule ``s n^(-1/5)`` with the sample deviation; groups with
    a zero or undefined bandwidth are left out.

    With s a value's and t a grid point's offset from a centre, in bandwidths, the kernel
    ``exp(-(t - s)^2 / 2)`` is ``exp(-t^2 / 2) exp(-s^2 / 2) exp(t s)``.  The last factor's series
    separates s from t, so ranges a quarter of a bandwidth wide keep one sum for each power of s.
    """
    rows = df.where(F.col(value).isNotNull() & F.col(group).isNotNull())
    span = rows.agg(F.min(value).alias("_lo"), F.max(value).alias("_hi"))
    bandwidth = rows.groupBy(group).agg(F.count(F.lit(1)).alias("_n"), F.stddev_samp(value).alias("_s")).select(
        group, "_n", (F.col("_s") * F.pow(F.col("_n").cast("double"), F.lit(-0.2))).alias("_h")).where(F.col("_h") > 0)
    width = F.col("_h") / 4
    placed = _attach(_attach(rows.select(group, value), bandwidth, [group]), span).withColumn(
        "_range", F.floor((F.col(value) - F.col("_lo")) / width))
    centre = F.col("_lo") + (F.col("_range") + 0.5) * width
    offsets = placed.select(group, "_range", ((F.col(value) - centre) / F.col("_h")).alias("_off"))
    kernel = F.exp(-0.5 * F.col("_off") * F.col("_off"))
    sums = offsets.groupBy(group, "_range").agg(*[
        F.sum(kernel * F.pow("_off", F.lit(p)) / F.lit(float(math.factorial(p)))).alias(f"_s{p}") for p in range(SERIES_TERMS)])

    x = F.col("_lo") + F.col("grid_index") * ((F.col("_hi") - F.col("_lo")) / F.lit(points - 1))
    grid = _attach(_attach(sums, bandwidth, [group]), span).withColumn(
        "grid_index", F.explode(F.sequence(F.lit(0), F.lit(points - 1)))).withColumn("x", x).withColumn(
        "_t", (F.col("x") - centre) / F.col("_h"))
    series = F.lit(0.0)
    for p in reversed(range(SERIES_TERMS)):
        series = series * F.col("_t") + F.col(f"_s{p}")
    # beyond 38 bandwidths the kernel is below the smallest double
    share = F.when(F.abs("_t") < 38, F.exp(-0.5 * F.col("_t") * F.col("_t")) * series).otherwise(F.lit(0.0))
    return grid.groupBy(group, "grid_index").agg(
        F.first("x").alias("x"),
        F.sum(share / (F.col("_n") * F.col("_h") * math.sqrt(2 * math.pi))).alias("density"))


def joint_bins(df: DataFrame, u: str, v: str, group: str, bins: int = 20) -> DataFrame:
    """Counts per group and (u, v) equal-width bin pair; each axis spans its overall min to max."""
    rows = df.where(F.col(u).isNotNull() & F.col(v).isNotNull() & F.col(group).isNotNull())
    span = rows.agg(F.min(u).alias("_ulo"), F.max(u).alias("_uhi"), F.min(v).alias("_vlo"), F.max(v).alias("_vhi"))

    def b(col, lo, hi):
        raw = F.floor(F.lit(bins) * (F.col(col) - F.col(lo)) / (F.col(hi) - F.col(lo)))
        return F.when(F.col(hi) == F.col(lo), 0).otherwise(F.least(raw, F.lit(bins - 1))).cast("int")

    binned = _attach(rows, span).select(group, b(u, "_ulo", "_uhi").alias("bin_u"), b(v, "_vlo", "_vhi").alias("bin_v"))
    return binned.groupBy(group, "bin_u", "bin_v").agg(F.count(F.lit(1)).alias("n"))


def _with_range(df: DataFrame, x: str, edges: list[float]) -> DataFrame:
    """``df`` with ``_range``, the number of ``edges`` at or below x (edges ascending, all different)."""
    if not edges:
        return df.withColumn("_range", F.lit(0))
    cut = Bucketizer(splits=[-math.inf, *edges, math.inf], inputCol=x, outputCol="_range")
    return cut.transform(df).withColumn("_range", F.col("_range").cast("int"))


def _farthest_used(hist: DataFrame, x: str, low: float, high: float, grid: np.ndarray, k: int) -> dict[int, float]:
    """Distance of the k-th nearest row for each grid point; ``hist`` holds distinct x with counts ``_c``.

    Counts per range of x bracket each distance.  Only the values in the few ranges that a
    bracket's ends cross are then ranked.
    """
    probs = ", ".join(f"{i / SEARCH_RANGES}D" for i in range(1, SEARCH_RANGES))
    edges = sorted(set(hist.agg(F.expr(f"percentile_approx(`{x}`, array({probs}))")).first()[0]))
    ranged = _with_range(hist, x, edges)
    counts = np.zeros(len(edges) + 1, dtype=np.int64)
    for r in ranged.groupBy("_range").agg(F.sum("_c").alias("n")).collect():
        counts[r["_range"]] = r["n"]
    left, right = np.array([low, *edges]), np.array([*edges, high])
    crossed = []
    for i, g in enumerate(grid):
        ends = np.abs(left - g), np.abs(right - g)
        nearest = np.where((left <= g) & (g <= right), 0.0, np.minimum(*ends))
        farthest = np.maximum(*ends)

        def reached(distance: np.ndarray) -> float:
            order = np.argsort(distance)
            return distance[order][np.searchsorted(np.cumsum(counts[order]), k)]

        inside = farthest < reached(nearest)
        for cell in np.flatnonzero(~inside & (nearest <= reached(farthest)) & (counts > 0)):
            crossed.append((int(cell), i, float(g), int(k - counts[inside].sum())))
    cells = hist.sparkSession.createDataFrame(crossed, "_range int, grid_index int, _g double, _rank long")
    near = ranged.join(F.broadcast(cells), "_range").groupBy(
        "grid_index", "_rank", F.abs(F.col(x) - F.col("_g")).alias("_d")).agg(F.sum("_c").alias("_cd"))
    found = running_totals(near, ["grid_index"], "_d", ["_cd"]).where(F.col("_cd_cum") >= F.col("_rank"))
    return {r["grid_index"]: r["d"] for r in found.groupBy("grid_index").agg(F.min("_d").alias("d")).collect()}


def _shifted(sums: np.ndarray, shift: float, scale: float) -> np.ndarray:
    """Power sums of ``shift + scale v`` from the power sums of v."""
    return np.array([sum(math.comb(p, q) * shift ** (p - q) * scale ** q * sums[q] for q in range(p + 1))
                     for p in range(len(sums))])


def loess(df: DataFrame, x: str, y: str, points: int = 50, span: float = 0.75) -> DataFrame:
    """Locally weighted quadratic regression of y on x at ``points`` grid values.

    At each grid value g the ``ceil(span n)`` rows nearest in x are used (all rows tied at
    the last distance included), with tricube weights on distance / largest distance used.
    Rows with a null x or y take no part.  ``fitted`` is null where the used rows hold fewer
    than three different x of positive weight; without rows the result is empty.

    On one side of g a tricube weight is a polynomial in x.  The range of x is therefore cut at
    every g and at both ends of its neighbourhood, and each piece keeps the power sums of x, plain
    and times y.  They are centred on the piece and scaled to [-1, 1], which keeps them exact
    enough to be moved to any g.
    """
    spark = df.sparkSession
    schema = "grid_index int, score double, fitted double"
    rows = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    hist = cut_lineage(rows.groupBy(F.col(x).cast("double").alias(x)).agg(
        F.count(F.lit(1)).alias("_c"), F.sum(F.col(y).cast("double")).alias("_sy")))
    low, high, n = hist.agg(F.min(x), F.max(x), F.sum("_c")).first()
    if n is None:
        return spark.createDataFrame([], schema)
    grid = low + np.arange(points) * ((high - low) / max(points - 1, 1))
    radius = _farthest_used(hist, x, low, high, grid, math.ceil(span * n))

    ends = {float(e) for i, g in enumerate(grid) for e in (g, g - radius[i], g + radius[i])}
    edges = sorted(e for e in ends if low < e < high)
    bounds = np.array([low, *edges, high])
    centres, halves = (bounds[1:] + bounds[:-1]) / 2, (bounds[1:] - bounds[:-1]) / 2
    pieces = spark.createDataFrame([(i, float(c), float(h)) for i, (c, h) in enumerate(zip(centres, halves))],
                                   "_range int, _centre double, _half double")
    v = F.when(F.col("_half") > 0, (F.col(x) - F.col("_centre")) / F.col("_half")).otherwise(F.lit(0.0))
    powers = range(TRICUBE_POWER + 1)

    def power_sums(weight: str) -> Column:
        return F.array(*[F.sum(F.col(weight) * F.pow("_v", F.lit(p))) for p in powers])

    sums = _with_range(hist, x, edges).join(F.broadcast(pieces), "_range").withColumn("_v", v).groupBy("_range").agg(
        power_sums("_c").alias("plain"), power_sums("_sy").alias("times_y")).collect()

    out = []
    for i, g in enumerate(grid):
        d = radius[i]
        plain, times_y = np.zeros(5), np.zeros(5)
        for r in sums:
            centre, half = centres[r["_range"]], halves[r["_range"]]
            if abs(centre - g) >= d:
                continue
            side = math.copysign(1.0, centre - g)
            for total, part in ((plain, r["plain"]), (times_y, r["times_y"])):
                u = _shifted(np.array(part), (centre - g) / d, half / d)
                total += u[0:5] - 3 * side * u[3:8] + 3 * u[6:11] - side * u[9:14]
        fitted = None
        if plain[0] > 0:
            normal = np.array([plain[0:3], plain[1:4], plain[2:5]]) / plain[0]
            if np.linalg.matrix_rank(normal, tol=1e-12) == 3:
                fitted = float(np.linalg.solve(normal, times_y[:3] / plain[0])[0])
        out.append((i, float(g), fitted))
    return spark.createDataFrame(out, schema)
