"""Profiling aggregates over a panel.

Each function is one aggregation (with map-side partial aggregation) or a small
composition of them.  Wide results are produced in one ``agg`` and reshaped with
``stack``, so the table is read once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthwise.spec import CREDIT_PANEL, PanelSpec


def unpivot(df: DataFrame, ids: Sequence[str], columns: Sequence[str], name_col: str = "column_name",
            value_col: str = "value", cast: str = "double") -> DataFrame:
    """Long form: one row per input row and column (nulls kept)."""
    return df.select(*ids, *[F.col(c).cast(cast).alias(c) for c in columns]).unpivot(
        list(ids), list(columns), name_col, value_col
    )


def value_counts(df: DataFrame, col: str, count_name: str = "n") -> DataFrame:
    """Frequency of each non-null value, most frequent first, then by value."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias(count_name))
        .orderBy(F.col(count_name).desc(), F.col(col).asc())
    )


def distinct_profile(df: DataFrame, spec: PanelSpec = CREDIT_PANEL) -> DataFrame:
    """Rows, distinct entities, distinct non-null keys and repeated whole rows, in one pass over groups."""
    whole = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return whole.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("long").alias("n_rows"),
        F.count_distinct(spec.entity).alias("n_clients"),
        F.count_distinct(spec.entity, spec.time).alias("n_client_months"),
        (F.coalesce(F.sum("_copies"), F.lit(0)) - F.count(F.lit(1))).cast("long").alias("n_repeated_rows"),
    )


def null_profile(df: DataFrame, columns: Sequence[str], nan_columns: Sequence[str] = ()) -> DataFrame:
    """Missing cells per column (NaN counts as missing where listed) with the row count."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in columns:
        miss = F.col(c).isNull()
        if c in nan_columns:
            miss = miss | F.isnan(F.col(c))
        aggs.append(F.sum(F.when(miss, 1).otherwise(0)).cast("long").alias(c))
    wide = df.agg(*aggs)
    long = wide.unpivot(["_rows"], list(columns), "column_name", "n_missing")
    return long.select(
        "column_name",
        F.coalesce(F.col("n_missing"), F.lit(0)).cast("long").alias("n_missing"),
        F.col("_rows").cast("long").alias("n_rows"),
        F.when(F.col("_rows") > 0, F.col("n_missing") / F.col("_rows")).alias("share_missing"),
    )


def entity_means(df: DataFrame, columns: Sequence[str], spec: PanelSpec = CREDIT_PANEL) -> DataFrame:
    return df.groupBy(spec.entity).agg(
        F.count(F.lit(1)).alias("n_rows"), *[F.avg(F.col(c)).cast("double").alias(f"{c}_mean") for c in columns]
    )


def entity_medians(df: DataFrame, spec: PanelSpec = CREDIT_PANEL, volume: str = "volume_debit_trx") -> DataFrame:
    """Exact per-entity medians of grade and volume over graded rows.

    A group holds one entity's rows, at most one per period, so its size is bounded.
    """
    graded = df.where(F.col(spec.grade).isNotNull())
    return graded.groupBy(spec.entity).agg(
        F.count(F.lit(1)).alias("n_graded"),
        F.median(F.col(spec.grade)).cast("double").alias("crg_median"),
        F.median(F.col(volume)).cast("double").alias("volume_debit_median"),
    )


def entity_all_null(df: DataFrame, col: str, spec: PanelSpec = CREDIT_PANEL) -> DataFrame:
    """Entities whose column is missing on every row, with their row count."""
    return (
        df.groupBy(spec.entity)
        .agg(F.count(F.col(col)).alias("_known"), F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("_known") == 0)
        .select(spec.entity, "n_rows")
    )


def ever_positive_expr(label: str) -> Column:
    """1 if any row has label 1, 0 if every non-null label is 0, else null."""
    pos = F.sum(F.when(F.col(label) == 1, 1).otherwise(0))
    return F.when(pos > 0, F.lit(1)).when(F.count(F.col(label)) > 0, F.lit(0)).cast("int")


def entity_ever_positive(df: DataFrame, spec: PanelSpec = CREDIT_PANEL) -> DataFrame:
    return df.groupBy(spec.entity).agg(
        ever_positive_expr(spec.label).alias("ever_positive"),
        F.sum(F.when(F.col(spec.label) == 1, 1).otherwise(0)).cast("long").alias("n_positive"),
    )


def short_history_entities(df: DataFrame, min_rows: int = 32, spec: PanelSpec = CREDIT_PANEL) -> DataFrame:
    return (
        df.groupBy(spec.entity)
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.min(spec.time).alias("first_month"),
            F.max(spec.time).alias("last_month"),
        )
        .where(F.col("n_rows") < min_rows)
    )


def rate_by(df: DataFrame, group: Sequence[str], label: str) -> DataFrame:
    """Row count, labelled rows, positives and positive rate per group."""
    return df.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.col(label)).alias("n_labelled"),
        F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).cast("long").alias("n_positive"),
    ).withColumn(
        "rate", F.when(F.col("n_labelled") > 0, F.col("n_positive") / F.col("n_labelled"))
    )


def guarded_corr(a: Column, b: Column) -> Column:
    """Pearson correlation over rows where both are non-null; null for n < 2 or zero variance."""
    both = a.isNotNull() & b.isNotNull()
    aa, bb = F.when(both, a.cast("double")), F.when(both, b.cast("double"))
    va, vb = F.var_samp(aa), F.var_samp(bb)
    ok = (F.count(aa) >= 2) & (va > 0) & (vb > 0)
    # covariance over the product of deviations (the n - 1 factors cancel); try_divide because
    # Spark evaluates aggregate results even behind a guard and ANSI division by zero raises
    return F.when(ok, F.try_divide(F.covar_samp(aa, bb), F.sqrt(va * vb)))


class PairMoments(NamedTuple):
    """Moments of column i over the rows where column j is known too, at [i, j]."""

    n: np.ndarray
    mean: np.ndarray
    square: np.ndarray  # sum of squared deviations of i
    product: np.ndarray  # sum of products of the deviations of i and j
    low: np.ndarray
    high: np.ndarray


def pair_moments(x: np.ndarray) -> PairMoments:
    """Moments of all pairs of columns from matrix products over masked values; NaN is missing."""
    known = ~np.isnan(x)
    shift = np.where(known, x, 0).sum(0) / np.maximum(known.sum(0), 1)
    apart, seen = np.where(known, x - shift, 0), known.astype(float)
    n = seen.T @ seen
    total, size = apart.T @ seen, np.maximum(n, 1)
    low, high = (np.stack([at(np.where(known & known[:, [j]], x, far), axis=0, initial=far) for j in range(x.shape[1])], axis=1)
                 for at, far in ((np.min, np.inf), (np.max, -np.inf)))
    return PairMoments(n, shift[:, None] + total / size, (apart**2).T @ seen - total**2 / size, apart.T @ apart - total * total.T / size, low, high)


def merged_moments(parts: Sequence[PairMoments]) -> PairMoments:
    """Moments of all rows from those of their parts, centred on the common mean."""
    n, mean, square, product, low, high = (np.stack(x) for x in zip(*parts, strict=True))
    size = np.maximum(n.sum(0), 1)
    common = (n * mean).sum(0) / size
    off = mean - common
    return PairMoments(n.sum(0), common, (square + n * off**2).sum(0), (product + n * off * np.swapaxes(off, 1, 2)).sum(0), low.min(0), high.max(0))


def corr_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlation of every unordered column pair over pairwise-complete rows.

    Each task reduces its rows to the moments of all pairs in one pass; what the tasks found is
    merged pair by pair.  A NaN counts as missing.  ``corr`` is null for fewer than two rows or
    a column that is constant on them.
    """
    k = len(columns)
    pairs = [(i, j) for i in range(k) for j in range(i + 1, k)]
    fields = [f"{name}_{side}" for name in PairMoments._fields for side in ("ij", "ji")]
    schema = "i int, j int, " + ", ".join(f"{f} double" for f in fields)

    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = None
        for batch in batches:
            x = np.column_stack([c.to_numpy(zero_copy_only=False).astype(float) for c in batch.columns])
            found = merged_moments([found, pair_moments(x)] if found else [pair_moments(x)])
        if found:
            rows = [(i, j, *[float(m[at]) for m in found for at in ((i, j), (j, i))]) for i, j in pairs]
            yield pa.RecordBatch.from_pandas(pd.DataFrame(rows, columns=["i", "j", *fields]).astype({"i": "int32", "j": "int32"}), preserve_index=False)

    def of_pair(rows: pd.DataFrame) -> pd.DataFrame:
        i, j = (int(rows[c].iloc[0]) for c in ("i", "j"))
        parts = [PairMoments(*[np.array([[0, a], [b, 0]]) for a, b in zip(r[::2], r[1::2], strict=True)]) for r in rows[fields].to_numpy()]
        all_rows = merged_moments(parts)
        varied = all_rows.n[0, 1] >= 2 and (all_rows.low < all_rows.high)[[0, 1], [1, 0]].all()
        corr = all_rows.product[0, 1] / np.sqrt(all_rows.square[0, 1] * all_rows.square[1, 0]) if varied else None
        return pd.DataFrame({"col_a": [columns[i]], "col_b": [columns[j]], "corr": [corr], "n": [int(all_rows.n[0, 1])]})

    found = df.select(*[F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate(columns)]).mapInArrow(of_task, schema)
    # pairs without any rows are listed too
    none = df.sparkSession.createDataFrame([(i, j, *[0.0] * 8, math.inf, math.inf, -math.inf, -math.inf) for i, j in pairs], schema)
    return found.union(none).groupBy("i", "j").applyInPandas(of_pair, "col_a string, col_b string, corr double, n long")


def class_means(df: DataFrame, measures: Sequence[str], label: str) -> DataFrame:
    long = unpivot(df.where(F.col(label).isNotNull()), [label], measures, "measure", "value")
    return long.groupBy("measure", label).agg(
        F.avg("value").alias("mean"), F.count("value").alias("n")
    ).select("measure", label, "mean", "n")


def crosstab(df: DataFrame, cols: Sequence[str], count_name: str = "n") -> DataFrame:
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(count_name))


def with_entity_row_count(df: DataFrame, spec: PanelSpec = CREDIT_PANEL, name: str = "number_rows") -> DataFrame:
    return df.withColumn(name, F.count(F.lit(1)).over(Window.partitionBy(spec.entity)))

