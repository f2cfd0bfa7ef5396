"""Imputation, capping, binning and scaling.

Statistics that are learned (medians, caps, bin edges, means) are computed by one
distributed aggregation into a one-row table and applied with a broadcast join, so the
driver never holds more than a handful of numbers.  ``ExactMedianImputer`` is a Spark ML
estimator whose fitted medians are saved with the model and reused on test and scoring
data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param.shared import HasInputCols, HasOutputCols, Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monthwise.functions.scalars import cap_above
from monthwise.operators.joins import nearest_join
from monthwise.operators.medians import column_medians
from monthwise.operators.profile import unpivot
from monthwise.operators.ranking import exact_quantiles
from monthwise.spec import CREDIT_PANEL, PanelSpec


def attach_row(df: DataFrame, stats: DataFrame) -> DataFrame:
    """Broadcast a one-row statistics table onto every row."""
    return df.withColumn("_one", F.lit(1)).join(F.broadcast(stats.withColumn("_one", F.lit(1))), "_one").drop("_one")


def column_quantile_row(df: DataFrame, columns: Sequence[str], p: float, prefix: str) -> DataFrame:
    """One row with the exact p-quantile of each column as ``{prefix}{column}`` (null if no values)."""
    long = unpivot(df, [], columns)
    q = exact_quantiles(long, ["column_name"], "value", [p])
    return q.agg(*[F.max(F.when(F.col("column_name") == c, F.col("value"))).alias(f"{prefix}{c}") for c in columns])


def cap_upper_quantile(df: DataFrame, columns: Sequence[str], q: float = 0.99) -> DataFrame:
    """Replace each value by min(value, its column's q-quantile), as double; nulls stay null."""
    caps = column_quantile_row(df, columns, q, "_cap_")
    joined = attach_row(df, caps)
    return joined.select(
        *[cap_above(c, F.col(f"_cap_{c}")).alias(c) if c in columns else F.col(c) for c in df.columns]
    )


def fill_median(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill nulls with the column's own exact median; the filled columns become double."""
    med = column_quantile_row(df, columns, 0.5, "_med_")
    joined = attach_row(df, med)
    return joined.select(
        *[F.coalesce(F.col(c).cast("double"), F.col(f"_med_{c}")).alias(c) if c in columns else F.col(c)
          for c in df.columns]
    )


def fill_constant(df: DataFrame, columns: Sequence[str], value=0) -> DataFrame:
    """Fill nulls with a constant, keeping column types."""
    return df.na.fill(value, subset=list(columns))


class _MedianParams(HasInputCols, HasOutputCols):
    medians = Param(Params._dummy(), "medians", "fitted median of each input column",
                    typeConverter=TypeConverters.toListFloat)


class ExactMedianImputer(Estimator, _MedianParams, DefaultParamsReadable, DefaultParamsWritable):
    """Learns exact interpolated medians of the input columns (nulls skipped) and fills nulls with them."""

    @keyword_only
    def __init__(self, *, inputCols=None, outputCols=None):
        super().__init__()
        kwargs = self._input_kwargs
        self._set(**kwargs)

    def _fit(self, dataset: DataFrame) -> "MedianImputerModel":
        cols = self.getInputCols()
        found = column_medians(dataset, cols, halfway=True)
        meds = [float("nan") if found[c] is None else float(found[c]) for c in cols]
        model = MedianImputerModel(inputCols=cols, outputCols=self.getOutputCols() if self.isSet("outputCols") else cols)
        model._set(medians=meds)
        return model


class MedianImputerModel(Model, _MedianParams, DefaultParamsReadable, DefaultParamsWritable):
    @keyword_only
    def __init__(self, *, inputCols=None, outputCols=None):
        super().__init__()
        kwargs = self._input_kwargs
        self._set(**kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        meds = dict(zip(self.getInputCols(), self.getOrDefault(self.medians)))
        outs = dict(zip(self.getInputCols(), self.getOutputCols()))
        replaced = {}
        for c, m in meds.items():
            fill = F.lit(None).cast("double") if m != m else F.lit(m)
            replaced[outs[c]] = F.coalesce(F.col(c).cast("double"), fill)
        keep = [F.col(c) for c in dataset.columns if c not in replaced]
        return dataset.select(*keep, *[v.alias(k) for k, v in replaced.items()])


def quantile_edges(df: DataFrame, col: str, probs: Sequence[float]) -> DataFrame:
    """One row holding ``_edges``: the distinct quantile edges of ``col``, ascending."""
    q = exact_quantiles(df.select(col), [], col, probs)
    return q.agg(F.array_sort(F.collect_set("value")).alias("_edges"))


def quantile_bin(df: DataFrame, col: str, bins: int = 5, name: str = "bin") -> DataFrame:
    """Right-closed quantile bins with repeated edges merged.

    The bin is the number of distinct inner edges strictly below the value, so any number
    of repeated edges works; a null value gives a null bin.
    """
    probs = [i / bins for i in range(bins + 1)]
    edges = quantile_edges(df, col, probs)
    joined = attach_row(df, edges)
    inner = F.slice(F.col("_edges"), 2, F.greatest(F.size("_edges") - 2, F.lit(0)))
    b = F.when(F.col(col).isNotNull(), F.size(F.filter(inner, lambda e: e < F.col(col))))
    return joined.withColumn(name, b.cast("int")).drop("_edges")


def one_hot(df: DataFrame, col: str, levels: int, prefix: str) -> DataFrame:
    """``{prefix}{k}`` = 1 where ``col`` equals k, else 0 (a null gives all zeros)."""
    return df.select(
        *df.columns,
        *[F.when(F.col(col) == k, 1).otherwise(0).alias(f"{prefix}{k}") for k in range(levels)],
    )


def standardize(df: DataFrame, columns: Sequence[str], sample: bool = True, suffix: str = "_scaled") -> DataFrame:
    """Z-scores with the sample (or population) deviation; null when the deviation is 0 or undefined."""
    sd = F.stddev_samp if sample else F.stddev_pop
    stats = df.agg(*[F.avg(c).alias(f"_m_{c}") for c in columns], *[sd(c).alias(f"_s_{c}") for c in columns])
    joined = attach_row(df, stats)
    return joined.select(
        *df.columns,
        *[F.when(F.col(f"_s_{c}") > 0, (F.col(c) - F.col(f"_m_{c}")) / F.col(f"_s_{c}")).alias(f"{c}{suffix}")
          for c in columns],
    )


def znorm_array(arr_col: str):
    """Z-normalise an array column with the population deviation; a constant array becomes zeros."""
    a = F.col(arr_col)
    n = F.size(a).cast("double")
    mean = F.aggregate(a, F.lit(0.0), lambda acc, x: acc + x) / n
    var = F.aggregate(a, F.lit(0.0), lambda acc, x: acc + (x - mean) * (x - mean)) / n
    sd = F.sqrt(var)
    return F.when(sd > 0, F.transform(a, lambda x: (x - mean) / sd)).otherwise(F.transform(a, lambda x: x * 0.0))


def impute_from_nearest_entity(panel: DataFrame, spec: PanelSpec = CREDIT_PANEL, volume: str = "volume_debit_trx",
                               name: str = "CRG_imputed") -> DataFrame:
    """Entities with no grade at all take the median grade of the entity with the nearest median volume.

    Donors are entities with a known grade; their medians use graded rows only.  A recipient's
    volume is its median over all rows.  Partly graded entities keep their own values.
    """
    grade = spec.grade
    per_entity = panel.groupBy(spec.entity).agg(
        F.count(F.col(grade)).alias("_known"),
        F.median(F.col(volume)).alias("_vol_all"),
        F.median(F.when(F.col(grade).isNotNull(), F.col(volume))).alias("_vol_graded"),
        F.median(F.col(grade)).alias("_grade_median"),
    )
    donors = per_entity.where(F.col("_known") > 0).select(
        F.col(spec.entity).alias("donor"), F.col("_vol_graded").alias("donor_volume"), "_grade_median")
    recipients = per_entity.where(F.col("_known") == 0).select(spec.entity, F.col("_vol_all").alias("volume"))
    matched = nearest_join(recipients, donors, spec.entity, "volume", "donor", "donor_volume",
                           payload=["_grade_median"])
    fills = matched.select(spec.entity, F.col("_grade_median").alias("_fill"))
    out = panel.join(fills, spec.entity, "left")
    return out.withColumn(name, F.coalesce(F.col(grade), F.col("_fill"))).drop("_fill")


def grade_donors(panel: DataFrame, spec: PanelSpec = CREDIT_PANEL, volume: str = "volume_debit_trx") -> DataFrame:
    """``(donor, donor_volume, donor_grade)``: the medians of every entity with a grade, over its graded rows."""
    return panel.where(F.col(spec.grade).isNotNull()).groupBy(F.col(spec.entity).alias("donor")).agg(
        F.median(volume).alias("donor_volume"), F.median(spec.grade).alias("donor_grade"))


def impute_rows_from_donors(panel: DataFrame, donors: DataFrame, spec: PanelSpec = CREDIT_PANEL,
                            volume: str = "volume_debit_trx") -> DataFrame:
    """Rows of entities that had no grade so far take that of the donor nearest to the row's own volume.

    Unlike ``impute_from_nearest_entity`` this reads no later row of the entity.
    """
    so_far = Window.partitionBy(spec.entity).orderBy(spec.time).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = panel.withColumn("_asked", F.when(F.count(spec.grade).over(so_far) == 0, F.col(volume).cast("double")))
    asked = rows.where(F.col("_asked").isNotNull()).select("_asked", F.col("_asked").alias("_volume")).distinct()
    found = nearest_join(asked, donors, "_asked", "_volume", "donor", "donor_volume", payload=["donor_grade"]).select("_asked", "donor_grade")
    return rows.join(found, "_asked", "left").select(
        *[F.coalesce(F.col(c), F.col("donor_grade")).alias(c) if c == spec.grade else F.col(c) for c in panel.columns])
