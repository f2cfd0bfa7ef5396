"""Reshaping a panel into per-entity arrays and back.

Per-entity layouts (dense calendar series, padded sequences) gather one entity's rows,
which number at most one per period, with ``collect_list`` inside a single aggregation;
array functions then order, pad and slice them without leaving the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def calendar_arrays(panel: DataFrame, measures: Sequence[str], months: Sequence[int], entity: str = "client_nr",
                    time: str = "yearmonth") -> DataFrame:
    """One row per entity; each measure becomes an array over ``months`` (absent month or null as 0)."""
    entry = F.struct(F.col(time), F.struct(*[F.col(m) for m in measures]))
    # filtered inside the aggregate: an entity with no row in these months still has its row of zeros
    rows = panel.groupBy(entity).agg(
        F.map_from_entries(F.collect_list(F.when(F.col(time).isin(*months), entry))).alias("_m"))
    month_arr = F.array(*[F.lit(m) for m in months])

    def dense(measure: str) -> Column:
        zero = F.lit(0).cast(panel.schema[measure].dataType)
        return F.transform(month_arr, lambda ym: F.coalesce(F.col("_m")[ym][measure], zero)).alias(measure)

    return rows.select(entity, *[dense(m) for m in measures])


def padded_sequences(panel: DataFrame, features: Sequence[str], label: str, max_len: int = 32,
                     entity: str = "client_nr", time: str = "yearmonth") -> DataFrame:
    """Each entity's last ``max_len`` rows as left-zero-padded arrays.

    Returns ``features`` (array of float arrays), ``labels`` (floats), ``mask`` (false on padding),
    ``months`` (null on padding) and ``n_steps``.
    """
    step = F.struct(
        F.col(time).alias("t"),
        F.array(*[F.coalesce(F.col(f).cast("float"), F.lit(0.0).cast("float")) for f in features]).alias("x"),
        F.coalesce(F.col(label).cast("float"), F.lit(0.0).cast("float")).alias("y"),
    )
    hist = panel.groupBy(entity).agg(F.array_sort(F.collect_list(step)).alias("_h"))
    n = F.size("_h")
    k = F.least(n, F.lit(max_len))
    last = F.slice(F.col("_h"), F.greatest(n - max_len + 1, F.lit(1)), max_len)
    pad = F.lit(max_len) - k
    zero_vec = F.array_repeat(F.lit(0.0).cast("float"), len(features))
    return hist.select(
        entity,
        F.concat(F.array_repeat(zero_vec, pad), F.transform(last, lambda s: s["x"])).alias("features"),
        F.concat(F.array_repeat(F.lit(0.0).cast("float"), pad), F.transform(last, lambda s: s["y"])).alias("labels"),
        F.concat(F.array_repeat(F.lit(False), pad), F.transform(last, lambda s: F.lit(True))).alias("mask"),
        F.concat(F.array_repeat(F.lit(None).cast("int"), pad), F.transform(last, lambda s: s["t"])).alias("months"),
        k.cast("int").alias("n_steps"),
    )


def flatten_sequences(seqs: DataFrame, entity: str = "client_nr") -> DataFrame:
    """One row per entity and real (unpadded) step with its position in the padded sequence."""
    zipped = seqs.select(entity, F.posexplode(F.arrays_zip("months", "labels", "mask")).alias("step", "_s"))
    return zipped.where(F.col("_s.mask")).select(
        entity, F.col("step").cast("int").alias("step"), F.col("_s.months").alias("yearmonth"),
        F.col("_s.labels").alias("label"))


def feature_array(columns: Sequence[str]) -> Column:
    """The columns as one double array, nulls kept as NaN (the convention of Spark ML vectors)."""
    return F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(float("nan"))) for c in columns])
