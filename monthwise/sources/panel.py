"""The client-month panel: conforming a delivered table and cleaning it to one row per key.

A delivered panel has no declared key.  Reloads repeat whole rows, missing grades
arrive as NULL or NaN and a few keys are null.  ``clean_panel`` turns it into the
table every analytic job assumes: one row per ``(entity, time)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from monthwise.spec import CREDIT_PANEL, PanelSpec


def nan_to_null(col: Column | str) -> Column:
    """NaN means missing in the source systems; Spark orders NaN above every number."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.isnan(c), F.lit(None).cast(T.DoubleType())).otherwise(c)


def conform_schema(df: DataFrame, spec: PanelSpec = CREDIT_PANEL, keep_nan: bool = False) -> DataFrame:
    """Rename the first columns by position to the declared names and cast to the declared types.

    Columns beyond the declared ones are dropped; a NaN in a double column becomes null
    unless ``keep_nan`` is set.
    """
    names = spec.column_names
    if len(df.columns) < len(names):
        raise ValueError(f"panel has {len(df.columns)} columns, {len(names)} are declared")
    cols = []
    for src, (name, dtype) in zip(df.columns[: len(names)], spec.columns):
        c = F.col(f"`{src}`").cast(dtype)
        if isinstance(dtype, T.DoubleType) and not keep_nan:
            c = nan_to_null(c)
        cols.append(c.alias(name))
    return df.select(*cols)


def clean_panel(df: DataFrame, spec: PanelSpec = CREDIT_PANEL) -> DataFrame:
    """One row per (entity, time): drop null keys, NaN grade as null, keep the greatest row per key.

    Exact repeats collapse; a key that still repeats keeps its greatest row comparing the
    columns in declared order with nulls lowest (Spark's struct ordering).  Rows
    are dealt by entity first, so the aggregate and any window per entity that follows share
    one shuffle and one sort.
    """
    key = [spec.entity, spec.time]
    rest = [c for c in spec.column_names if c not in key]
    typed = df.select(
        *[
            (nan_to_null(F.col(c).cast(t)) if isinstance(t, T.DoubleType) else F.col(c).cast(t)).alias(c)
            for c, t in spec.columns
        ]
    ).where(F.col(spec.entity).isNotNull() & F.col(spec.time).isNotNull())
    best = typed.repartition(spec.entity).groupBy(*key).agg(F.max(F.struct(*[F.col(c) for c in rest])).alias("_row"))
    return best.select(*key, *[F.col(f"_row.{c}").alias(c) for c in rest])


def read_panel(spark, path: str, spec: PanelSpec = CREDIT_PANEL) -> DataFrame:
    """Read a delivered panel and conform its names and types."""
    return conform_schema(spark.read.parquet(path), spec)


def read_clean_panel(spark, path: str, spec: PanelSpec = CREDIT_PANEL) -> DataFrame:
    return clean_panel(read_panel(spark, path, spec), spec)
