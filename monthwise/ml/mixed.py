"""Logistic regression with crossed random intercepts, fitted by penalised quasi-likelihood.

Model: ``logit P(y = 1) = x'b + u[group_a] + v[group_b]`` with ``u ~ N(0, s_a)`` and
``v ~ N(0, s_b)`` (Breslow and Clayton, 1993).  ``group_a`` may have any number of values,
``group_b`` few (months).  Each iteration is one pass over the rows:

* executors hold one entity's rows together, solve its intercept ``u`` for the present
  ``b`` and ``v`` exactly, and eliminate it from the Newton equations, so nothing about an
  entity is kept between passes;
* Spark sums the remaining equations (one row and column per fixed effect and month), and
  the driver takes a joint Newton step for ``b`` and ``v``;
* each variance becomes the mean of its intercepts' squares plus their uncertainty.

The fit ends when neither the step nor the variances change, and fails if they never settle.
PQL shrinks variances of rare binary outcomes compared with a Laplace fit.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthwise.runtime import cut_lineage

MIN_VARIANCE = 1e-10
MOST_ITERATIONS = 2000


@dataclass
class MixedLogitFit:
    terms: list[str]
    coefficients: list[float]
    var_a: float
    var_b: float
    intercepts_a: DataFrame
    intercepts_b: DataFrame


def _solve(batch: pd.DataFrame, xs: list[str], theta: np.ndarray, var_a: float):
    """The design of a batch of entities, their intercepts, and each row's residual and weight."""
    sizes = batch["y"].map(len).to_numpy()
    entity = np.repeat(np.arange(len(batch)), sizes)
    y = np.concatenate(batch["y"])
    z = np.zeros((len(y), len(theta)))
    z[:, 0] = 1
    for i, x in enumerate(xs, 1):
        z[:, i] = np.concatenate(batch[x])
    z[np.arange(len(y)), len(xs) + 1 + np.concatenate(batch["b"])] = 1
    fixed, u = z @ theta, np.zeros(len(batch))
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(fixed + u[entity], -500, 500)))
        w = p * (1 - p)
        h = np.bincount(entity, w, len(batch)) + 1 / var_a
        step = np.clip((np.bincount(entity, y - p, len(batch)) - u / var_a) / h, -2, 2)
        if np.abs(step).max() < 1e-10:
            break
        u += step
    return z, entity, u, h, y - p, w


def fit_mixed_logit(rows: DataFrame, y: str, xs: Sequence[str], group_a: str, group_b: str, tol: float = 1e-5) -> MixedLogitFit:
    """Fits until no estimate moves by more than ``tol``, relative to its size where that is above 1."""
    spark, xs = rows.sparkSession, list(xs)
    months = [r[0] for r in rows.select(group_b).distinct().orderBy(group_b).collect()]
    place = F.array_position(F.array(*[F.lit(m) for m in months]), F.col(group_b)) - 1
    row = F.struct(F.col(y).cast("double").alias("y"), place.alias("b"), *[F.col(x).cast("double").alias(x) for x in xs])
    data = rows.groupBy(group_a).agg(F.collect_list(row).alias("r"))
    data = cut_lineage(data.select(group_a, *[F.col(f"r.{c}").alias(c) for c in ("y", "b", *xs)]))
    k, d = len(xs) + 1, len(xs) + 1 + len(months)

    def equations(theta: np.ndarray, var_a: float) -> np.ndarray:
        def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = np.zeros((d + 1, d + 1))
            for batch in batches:
                z, entity, u, h, residual, w = _solve(batch, xs, theta, var_a)
                cross = np.zeros((len(batch), d))
                np.add.at(cross, entity, z * w[:, None])
                total[:d, :d] += z.T @ (z * w[:, None]) - cross.T @ (cross / h[:, None])
                total[:d, d] += z.T @ residual
                total[d, 0] += (u**2 + 1 / h).sum()
                total[d, 1] += len(batch)
            yield pd.DataFrame({"i": np.arange(total.size), "v": total.ravel()})

        out = np.zeros((d + 1) ** 2)
        for i, v in data.mapInPandas(sums, "i int, v double").groupBy("i").agg(F.sum("v")).collect():
            out[i] = v
        return out.reshape(d + 1, d + 1)

    theta, var_a, var_b = np.zeros(d), 1.0, 1.0
    for _ in range(MOST_ITERATIONS):
        total = equations(theta, var_a)
        penalty = np.r_[np.zeros(k), np.full(d - k, 1 / var_b)]
        inverse = np.linalg.pinv(total[:d, :d] + np.diag(penalty), hermitian=True)
        step = inverse @ (total[:d, d] - penalty * theta)
        # a long step means the quadratic model does not hold that far
        step *= min(1.0, 5 / max(np.abs(step).max(), 1e-300))
        theta = theta + step
        new_a = max(total[d, 0] / max(total[d, 1], 1), MIN_VARIANCE)
        new_b = max(float(np.mean(theta[k:] ** 2 + np.diag(inverse)[k:])) if months else 0.0, MIN_VARIANCE)
        moved = [*(np.abs(step) / np.maximum(1, np.abs(theta))), abs(new_a - var_a) / max(1, var_a), abs(new_b - var_b) / max(1, var_b)]
        var_a, var_b = new_a, new_b
        if max(moved) < tol:
            break
    else:
        raise ArithmeticError(f"mixed model has not settled after {MOST_ITERATIONS} iterations")

    def intercepts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({group_a: batch[group_a], "_ua": _solve(batch, xs, theta, var_a)[2]})

    kinds = dict(rows.dtypes)
    u = data.mapInPandas(intercepts, f"{group_a} {kinds[group_a]}, _ua double")
    v = spark.createDataFrame(list(zip(months, theta[k:].tolist(), strict=True)), f"{group_b} {kinds[group_b]}, _vb double")
    return MixedLogitFit(["intercept", *xs], theta[:k].tolist(), float(var_a), float(var_b), u, v)


def intraclass(var_a: float, var_b: float) -> tuple[float, float]:
    """Share of latent variance (logistic residual pi^2 / 3 included) due to each grouping."""
    total = var_a + var_b + math.pi ** 2 / 3
    return var_a / total, var_b / total
