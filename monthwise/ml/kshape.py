"""k-Shape clustering of equal-length series (Paparrizos and Gravano, 2015).

Distance is the shape-based distance ``1 - max_w NCC_w(x, c)`` over all shifts w; a
series or centroid with zero norm is at distance 1 from everything.  Series are first
reduced to distinct ones with a count, so equal series always share a cluster.  One pass
of executors (``mapInPandas``, centroids shipped along: k x m numbers) assigns every
series to its nearest centroid, ties to the lower cluster, aligns it, and emits partial
sums of ``x x^T`` per cluster.  The driver takes the top eigenvector of ``Q S Q`` (``Q``
the centring matrix), signed to agree with the members, as the new centroid.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthwise.runtime import cut_lineage


def correlate(x: np.ndarray, c: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Highest normalised cross-correlation of each row of ``x`` with each row of ``c``, and its shift."""
    m = x.shape[1]
    size = 1 << int(np.ceil(np.log2(2 * m)))
    norms = np.linalg.norm(x, axis=1)[:, None] * np.linalg.norm(c, axis=1)[None, :]
    spectra = np.fft.rfft(x, size)
    best, at = np.zeros(norms.shape), np.zeros(norms.shape, int)
    for j, other in enumerate(np.conj(np.fft.rfft(c, size))):
        products = np.fft.irfft(spectra * other, size)
        products = np.concatenate([products[:, size - m + 1:], products[:, :m]], axis=1)
        # rounding keeps equal correlations equal, so that the first shift wins
        at[:, j] = np.argmax(products.round(9), axis=1)
        best[:, j] = products[np.arange(len(x)), at[:, j]]
    return np.where(norms > 0, best / np.where(norms > 0, norms, 1), 0.0), np.where(norms > 0, at - (m - 1), 0)


def shifted(x: np.ndarray, by: np.ndarray) -> np.ndarray:
    """Each row moved left by its own number of places, with zero fill."""
    at = np.arange(x.shape[1])[None, :] + by[:, None]
    inside = (at >= 0) & (at < x.shape[1])
    return np.where(inside, np.take_along_axis(x, np.clip(at, 0, x.shape[1] - 1), axis=1), 0.0)


def sbd(x: np.ndarray, c: np.ndarray) -> float:
    return 1.0 - float(correlate(x[None, :], c[None, :])[0][0, 0])


def extract_shape(scatter: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Top eigenvector of the centred scatter matrix, on the side of the members' sum, z-normalised."""
    m = len(total)
    q = np.eye(m) - np.ones((m, m)) / m
    c = np.linalg.eigh(q @ scatter @ q)[1][:, -1]
    c = c - c.mean()
    sd = c.std()
    return np.zeros(m) if sd < 1e-12 or not scatter.any() else (c if c @ total >= 0 else -c) / sd


def fit_kshape(df: DataFrame, entity: str, series: str, k: int = 3, seed: int = 42) -> DataFrame:
    """Cluster id (0..k-1) for every entity.

    Repeats until no assignment changes, or until an earlier assignment returns, after which
    the rounds would only repeat.  A cluster that becomes empty starts again from a series
    that differs from all centroids, if there is one.
    """
    shapes = cut_lineage(df.groupBy(F.col(series).alias("x")).agg(F.count("*").cast("double").alias("n"))
                         .withColumn("start", F.pmod(F.xxhash64(F.lit(seed), "x"), F.lit(k)).cast("int")))
    first = shapes.select(F.size("x")).first()
    if first is None:
        return df.select(entity, F.lit(0).alias("cluster"))
    m = first[0]

    def assigned(batch: pd.DataFrame, centroids: np.ndarray | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        x = np.stack(batch["x"]).astype(float)
        if centroids is None:
            return x, batch["start"].to_numpy(), np.zeros(len(x), int)
        score, at = correlate(x, centroids)
        cluster = np.argmax(score.round(9), axis=1)
        return x, cluster, at[np.arange(len(x)), cluster]

    def one_round(centroids: np.ndarray | None) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
        def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total, digest = np.zeros((k, m + 1, m + 1)), 0
            for batch in batches:
                x, cluster, at = assigned(batch, centroids)
                x = np.column_stack([shifted(x, at), np.ones(len(x))])
                weight = batch["n"].to_numpy()[:, None]
                for j in range(k):
                    own = cluster == j
                    total[j] += x[own].T @ (x[own] * weight[own])
                digest += int((batch["h"].to_numpy() % 2**31 * (cluster + 1)).sum())
            yield pd.DataFrame({"i": np.arange(total.size + 1), "v": [*total.ravel(), 0.0], "d": [0] * total.size + [digest]})

        rows = (shapes.withColumn("h", F.xxhash64("x")).mapInPandas(sums, "i int, v double, d long")
                .groupBy("i").agg(F.sum("v"), F.sum("d")).collect())
        flat = np.zeros(k * (m + 1) ** 2)
        for i, v, _ in rows:
            if i < len(flat):
                flat[i] = v
        total = flat.reshape(k, m + 1, m + 1)
        return total[:, :m, :m], total[:, :m, m], total[:, m, m], sum(d for _, _, d in rows)

    centroids, seen = None, set()
    while True:
        scatter, total, sizes, digest = one_round(centroids)
        if digest in seen:
            break
        seen.add(digest)
        centroids = np.array([extract_shape(s, t) for s, t in zip(scatter, total, strict=True)])
        empty = np.flatnonzero(sizes == 0)
        if len(empty):
            others = shapes.where(F.exists("x", lambda v: v != 0)).orderBy(F.xxhash64("x")).limit(10 * k).collect()
            for row in others:
                x = np.array(row["x"], dtype=float)
                if len(empty) and correlate(x[None, :], centroids)[0].max() < 1 - 1e-6:
                    centroids[empty[0]], empty = x, empty[1:]

    def label(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"x": batch["x"], "cluster": assigned(batch, centroids)[1]})

    labelled = cut_lineage(shapes.mapInPandas(label, "x array<double>, cluster int"))
    return df.select(entity, F.col(series).cast("array<double>").alias("x")).join(labelled, "x").select(entity, "cluster")
