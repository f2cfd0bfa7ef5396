"""Whitening of embeddings: every distinct vector is fitted and transformed once, weighted by how often it occurs."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.llm.storage import stored
from monthwise.llm.vectors import usable
from monthwise.runtime import read_table

#: Embedding components become whole numbers: floor(SCALE * x) + SHIFT.
SCALE = 1024
SHIFT = 100_000
COMPONENTS = 8
#: Whole numbers stay within this, so that the shift cannot take them out of the range of a long.
LARGEST = 2.0**62
LONGS = np.iinfo(np.int64)
#: A component with a smaller share of the variance of the first one has none but rounding errors.
NOTHING = 1e-13


class Fit(NamedTuple):
    """What was learned from the vectors of one length."""

    n: int
    sums: list[int]
    axes: np.ndarray  # one column for each component, of unit variance
    explained: list[float]


def whole_numbers(vector: Column) -> Column:
    """Components as longs, in steps of 1/1024 and shifted to be positive as a rule."""
    return F.transform(vector.cast("array<double>"),
                       lambda x: F.floor(F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), x * SCALE))) + SHIFT)


def same_vector(x: Column) -> list[Column]:
    """Two 64-bit hashes under which equal vectors find each other without being shuffled again."""
    return [F.xxhash64(F.lit(seed), x).alias(f"hash{seed}") for seed in (1, 2)]


def matrix(batch: pa.RecordBatch, column: str) -> np.ndarray:
    """The vectors of a batch, all of one length, as rows."""
    return batch.column(column).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def numerators(x: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    """``n x - sums`` exactly: in longs, or in Python's whole numbers where longs are too short."""
    if n * max(abs(int(x.min())), abs(int(x.max()))) + max(map(abs, sums)) <= LONGS.max:
        return n * x - np.array(sums, np.int64)
    return n * x.astype(object) - np.array(sums, object)


def squared_length(rows: np.ndarray) -> np.ndarray:
    """Exact sum of squares of each row of whole numbers; above the largest long, that."""
    if rows.dtype == object or np.abs(rows).max().astype(float) ** 2 * rows.shape[1] >= LONGS.max:
        rows = rows.astype(object)
    return np.minimum((rows * rows).sum(axis=1), LONGS.max).astype(np.int64)


def by_length(batches: Iterator[pa.RecordBatch], use: Callable[[int, pa.RecordBatch], None]) -> None:
    """Hands each batch's rows to ``use``, apart for each vector length ``dim``."""
    for batch in batches:
        dims = batch.column("dim").to_numpy()
        for dim in np.unique(dims):
            use(int(dim), batch.filter(pa.array(dims == dim)))


def totals(distinct: DataFrame) -> dict[int, tuple[int, list[int]]]:
    """For each vector length, the sum of weights and the exact weighted sum of every component."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, list] = {}

        def add(dim: int, batch: pa.RecordBatch) -> None:
            x, weight = matrix(batch, "x"), batch.column("weight").to_numpy()
            wide = float(np.abs(x).max()) * float(weight.sum()) >= LONGS.max
            sums = (x.astype(object) * weight[:, None] if wide else x * weight[:, None]).sum(axis=0)
            have = found.setdefault(dim, [0, np.zeros(dim, object)])
            have[0], have[1] = have[0] + int(weight.sum()), have[1] + sums

        by_length(batches, add)
        for dim, (n, sums) in found.items():
            yield pa.RecordBatch.from_arrays([pa.array([dim] * (dim + 1)), pa.array(range(-1, dim)), pa.array([str(n), *map(str, sums)])], ["dim", "i", "total"])

    parts = distinct.mapInArrow(partial, "dim long, i long, total string")
    rows = parts.groupBy("dim", "i").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).orderBy("dim", "i").collect()
    out: dict[int, tuple[int, list[int]]] = {}
    for dim, i, total in rows:
        if i < 0:
            out[dim] = (int(total), [])
        else:
            out[dim][1].append(int(total))
    return out


def covariances(distinct: DataFrame, means: dict[int, tuple[int, list[int]]]) -> dict[int, np.ndarray]:
    """For each vector length, the weighted covariance: a matrix product of centred vectors per task, summed row by row."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, np.ndarray] = {}

        def add(dim: int, batch: pa.RecordBatch) -> None:
            n, sums = means[dim]
            centred = numerators(matrix(batch, "x"), n, sums).astype(np.float64) / n
            found[dim] = found.get(dim, 0) + (centred * batch.column("weight").to_numpy()[:, None]).T @ centred

        by_length(batches, add)
        for dim, product in found.items():
            yield pa.RecordBatch.from_arrays([pa.array([dim] * dim), pa.array(range(dim)), pa.array(list(product))], ["dim", "i", "row"])

    def added(group: pd.DataFrame) -> pd.DataFrame:
        return group.iloc[:1].assign(row=[np.sum(np.stack(group["row"]), axis=0)])

    schema = "dim long, i long, row array<double>"
    out: dict[int, np.ndarray] = {}
    for dim, i, row in distinct.mapInArrow(partial, schema).groupBy("dim", "i").applyInPandas(added, schema).collect():
        out.setdefault(dim, np.zeros((dim, dim)))[i] = row
    return {dim: total / means[dim][0] for dim, total in out.items()}


def fitted(distinct: DataFrame, components: int) -> dict[int, Fit]:
    """The fit for each vector length; the driver holds one matrix of that size."""
    means, out = totals(distinct), {}
    for dim, covariance in covariances(distinct, means).items():
        values, vectors = np.linalg.eigh((covariance + covariance.T) / 2)
        values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
        vectors = vectors * np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(values))])
        real = values > NOTHING * max(values[0], 0)
        axes = np.where(real, vectors / np.sqrt(np.where(real, values, 1)), 0)
        trace = np.trace(covariance)
        out[dim] = Fit(*means[dim], axes, [float(v / trace) if ok else 0.0 for v, ok in zip(values, real, strict=True)])
    return out


def identity_errors(whitened: DataFrame, fits: dict[int, Fit]) -> dict[int, float]:
    """For each vector length, how far the covariance of the whitened vectors is from the identity.

    That is its largest absolute deviation, among components with variance.
    """
    out = {}
    for dim, fit in fits.items():
        rows, live = whitened.where(F.col("dim") == dim), [i for i in range(fit.axes.shape[1]) if fit.axes[:, i].any()]
        if not live:
            out[dim] = 0.0
            continue
        weight = F.col("weight").cast("double")
        mean = rows.agg(*[F.sum(weight * F.get("whitened", F.lit(i))) / fit.n for i in live]).first()
        apart = {i: F.get("whitened", F.lit(i)) - F.lit(m) for i, m in zip(live, mean, strict=True)}
        pairs = [(i, j) for i in live for j in live if i <= j]
        found = rows.agg(*[F.sum(weight * apart[i] * apart[j]) / fit.n for i, j in pairs]).first()
        out[dim] = max(abs(v - (i == j)) for (i, j), v in zip(pairs, found, strict=True))
    return out


def whiten(table: DataFrame, id_col: str, x: Column, components: int = COMPONENTS, by_count: bool = True) -> DataFrame:
    """The leading whitened components of the vectors ``x`` of whole numbers, one row for each component and row of ``table``.

    Equal vectors are grouped, and weigh as much as they occur or, without ``by_count``, one.
    The fit centres vectors before it multiplies them.  Rows with a null ``x`` take no part, and
    vectors of differing lengths are fitted apart.  A component without variance is 0 for all.

    Columns: the id; component (from 1, by falling variance); n (sum of weights); deviation (sum
    of (n x - sum of x)^2, exact up to the largest long); whitened; explained (share of the whole
    variance); identity_error (largest deviation of the whitened covariance from the identity).
    """
    rows = table.select(F.col(id_col).alias("id"), x.alias("x")).where(F.size("x") > 0)
    weight = F.count("*") if by_count else F.lit(1).cast("long")
    distinct = stored(rows.groupBy("x").agg(weight.alias("weight")).select(F.size("x").cast("long").alias("dim"), "x", "weight"), "distinct_vectors")
    fits = fitted(distinct, components)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[pa.RecordBatch] = []

            def add(dim: int, part: pa.RecordBatch, found: list = found) -> None:
                n, sums, axes, _ = fits[dim]
                apart = numerators(matrix(part, "x"), n, sums)
                whitened = apart.astype(np.float64) / n @ axes
                found.append(pa.RecordBatch.from_arrays(
                    [*[part.column(c) for c in ("hash1", "hash2", "dim", "weight")], pa.array(squared_length(apart)), pa.array(list(whitened))],
                    ["hash1", "hash2", "dim", "weight", "deviation", "whitened"]))

            by_length(iter([batch]), add)
            yield from found

    whitened = stored(distinct.select("dim", "weight", "x", *same_vector(F.col("x"))).mapInArrow(
        project, "hash1 long, hash2 long, dim long, weight long, deviation long, whitened array<double>"), "whitened_vectors")
    errors = identity_errors(whitened, fits)
    facts = table.sparkSession.createDataFrame(
        [(dim, fit.n, fit.explained, errors[dim]) for dim, fit in fits.items()], "dim long, n long, shares array<double>, identity_error double")
    # few rows: one for each vector length
    known = whitened.join(F.broadcast(facts), "dim").withColumn("parts", F.arrays_zip("whitened", "shares"))
    back = rows.select("id", *same_vector(F.col("x"))).join(known.select("hash1", "hash2", "n", "deviation", "identity_error", "parts"), ["hash1", "hash2"])
    return back.select("id", "n", "deviation", "identity_error", F.posexplode("parts").alias("at", "part")).select(
        F.col("id").alias(id_col), (F.col("at") + 1).alias("component"), "n", "deviation", F.col("part.whitened").alias("whitened"),
        F.col("part.shares").alias("explained"), "identity_error")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first eight whitened components of every embedding; vectors that are null or hold a null or non-finite entry take no part."""
    table = read_table(spark, data_dir, "embeddings")
    vector = F.col("embedding")
    return whiten(table.where(usable(vector)), "vec_id", whole_numbers(vector))
