"""Isolation forest (Liu, Ting and Zhou, 2008) on Spark.

* Sampling: each tree gets up to ``sample_size`` rows drawn without replacement.  A
  seeded hash first keeps a uniform pool of about ``trees * sample_size * oversample``
  rows (its size does not grow with the table); each pool row then joins each tree with
  an independent seeded probability, and a tree keeps its ``sample_size`` lowest-hash rows.
* Growing: ``groupBy(tree).applyInPandas`` grows one tree per group from its sample
  (at most ``sample_size`` rows), returning the tree as a node table.
* Scoring: the node tables (at most trees x (2 * sample_size - 1) rows) are collected and
  broadcast; ``mapInPandas`` walks every row down all trees with vectorised numpy.  The
  score is ``2 ** (-E[h(x)] / c(sample_size))``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

EULER = 0.5772156649015329

NODE_SCHEMA = T.StructType([
    T.StructField("tree", T.IntegerType()),
    T.StructField("node", T.IntegerType()),
    T.StructField("feature", T.IntegerType()),
    T.StructField("threshold", T.DoubleType()),
    T.StructField("left", T.IntegerType()),
    T.StructField("right", T.IntegerType()),
    T.StructField("size", T.IntegerType()),
])


def average_path(n: float) -> float:
    """c(n): average path length of an unsuccessful search in a binary search tree of n points."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1) + EULER) - 2.0 * (n - 1) / n


def _grow(features: list[str], max_depth: int, seed: int):
    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        tree = int(pdf["tree"].iloc[0])
        rng = np.random.default_rng(seed * 100003 + tree)
        x = pdf[features].to_numpy(dtype=float)
        rows = []

        def build(idx: np.ndarray, depth: int) -> int:
            node = len(rows)
            rows.append(None)
            sub = x[idx]
            if depth >= max_depth or len(idx) <= 1:
                rows[node] = (tree, node, -1, 0.0, -1, -1, len(idx))
                return node
            lo, hi = sub.min(axis=0), sub.max(axis=0)
            candidates = np.flatnonzero(hi > lo)
            if candidates.size == 0:
                rows[node] = (tree, node, -1, 0.0, -1, -1, len(idx))
                return node
            f = int(rng.choice(candidates))
            t = float(rng.uniform(lo[f], hi[f]))
            left_idx, right_idx = idx[sub[:, f] < t], idx[sub[:, f] >= t]
            left = build(left_idx, depth + 1)
            right = build(right_idx, depth + 1)
            rows[node] = (tree, node, f, t, left, right, len(idx))
            return node

        build(np.arange(len(x)), 0)
        return pd.DataFrame(rows, columns=[f.name for f in NODE_SCHEMA.fields])
    return grow


def _unit(h):
    """A 64-bit hash mapped to a uniform number in [0, 1)."""
    return (F.abs(h) % F.lit(1_000_000_007)) / F.lit(1_000_000_007.0)


def sample_for_trees(df: DataFrame, key_cols: Sequence[str], trees: int, sample_size: int, seed: int,
                     oversample: float = 4.0) -> DataFrame:
    """Rows of each tree's sample (with a ``tree`` column), at most ``sample_size`` per tree."""
    n = df.count()
    per_tree = min(1.0, oversample * sample_size / max(n, 1))
    pool_p = min(1.0, per_tree * trees)
    cond_p = per_tree / pool_p
    key = [F.col(c) for c in key_cols]
    pool = df.where(_unit(F.xxhash64(F.lit(seed), F.lit("pool"), *key)) < F.lit(pool_p))
    trees_arr = F.sequence(F.lit(0), F.lit(trees - 1))
    member = F.filter(trees_arr, lambda t: _unit(F.xxhash64(F.lit(seed), t, *key)) < F.lit(cond_p))
    exploded = pool.select("*", F.explode(member).alias("tree"))
    order = Window.partitionBy("tree").orderBy(F.xxhash64(F.lit(seed + 1), F.col("tree"), *key), *key_cols)
    return exploded.withColumn("_r", F.row_number().over(order)).where(F.col("_r") <= sample_size).drop("_r")


def fit(df: DataFrame, features: Sequence[str], key_cols: Sequence[str], trees: int = 150,
        sample_size: int = 256, seed: int = 42) -> pd.DataFrame:
    """Grow the forest; returns the node table (small, bounded by trees and sample size)."""
    sample = sample_for_trees(df, key_cols, trees, sample_size, seed).select("tree", *features)
    depth = int(math.ceil(math.log2(max(sample_size, 2))))
    nodes = sample.groupBy("tree").applyInPandas(_grow(list(features), depth, seed), NODE_SCHEMA)
    return nodes.toPandas()


def _path_lengths(x: np.ndarray, tree: pd.DataFrame) -> np.ndarray:
    feature = tree["feature"].to_numpy()
    threshold = tree["threshold"].to_numpy()
    left, right = tree["left"].to_numpy(), tree["right"].to_numpy()
    size = tree["size"].to_numpy()
    node = np.zeros(len(x), dtype=np.int64)
    depth = np.zeros(len(x), dtype=float)
    active = feature[node] >= 0
    while active.any():
        f = feature[node[active]]
        go_left = x[np.flatnonzero(active), f] < threshold[node[active]]
        node[active] = np.where(go_left, left[node[active]], right[node[active]])
        depth[active] += 1
        active = feature[node] >= 0
    adjust = np.array([average_path(s) for s in size])
    return depth + adjust[node]


def score(df: DataFrame, nodes: pd.DataFrame, features: Sequence[str], sample_size: int = 256,
          output: str = "score") -> DataFrame:
    """Anomaly score of every row, in (0, 1); higher is more anomalous."""
    spark = df.sparkSession
    trees = [g.sort_values("node").reset_index(drop=True) for _, g in nodes.groupby("tree")]
    shared = spark.sparkContext.broadcast(trees)
    norm = average_path(sample_size)
    feats = list(features)
    schema = T.StructType(df.schema.fields + [T.StructField(output, T.DoubleType())])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        forest = shared.value
        for pdf in batches:
            x = pdf[feats].to_numpy(dtype=float)
            mean_depth = np.mean([_path_lengths(x, t) for t in forest], axis=0) if len(x) else np.zeros(0)
            pdf[output] = np.power(2.0, -mean_depth / norm)
            yield pdf

    return df.mapInPandas(run, schema)
