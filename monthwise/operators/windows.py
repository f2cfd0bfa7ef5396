"""Per-entity history features.

Every frame counts rows of the entity's history, not calendar months, so a gap month
reaches further back.  Each function returns column expressions over one window
specification so that callers can put many of them into a single ``select``: Catalyst
then plans one exchange by entity and one sort for all of them.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from monthwise.spec import CREDIT_PANEL, PanelSpec


def history(spec: PanelSpec = CREDIT_PANEL) -> WindowSpec:
    """The entity's rows in time order."""
    return Window.partitionBy(spec.entity).orderBy(spec.time)


def history_desc(spec: PanelSpec = CREDIT_PANEL) -> WindowSpec:
    return Window.partitionBy(spec.entity).orderBy(F.col(spec.time).desc())


def rolling_columns(measures: Sequence[str], width: int = 3, spec: PanelSpec = CREDIT_PANEL,
                    stats: Iterable[str] = ("mean", "std", "sum")) -> list[Column]:
    """``{c}_rolling_{stat}_{width}`` over the current row and ``width - 1`` rows before it."""
    frame = history(spec).rowsBetween(-(width - 1), Window.currentRow)
    fns = {"mean": F.avg, "std": F.stddev_samp, "sum": F.sum}
    out = []
    for stat in stats:
        for c in measures:
            out.append(fns[stat](F.col(c)).over(frame).cast("double").alias(f"{c}_rolling_{stat}_{width}"))
    return out


def lag_columns(measures: Sequence[str], lags: Iterable[int] = range(1, 7), spec: PanelSpec = CREDIT_PANEL,
                cast: str | None = "double") -> list[Column]:
    """``{c}_lag_{k}``: the value k rows earlier; null when there is no such row."""
    w = history(spec)
    out = []
    for c in measures:
        for k in lags:
            col = F.lag(F.col(c), k).over(w)
            out.append((col.cast(cast) if cast else col).alias(f"{c}_lag_{k}"))
    return out


_PRIOR_FNS = {"min": F.min, "max": F.max, "mean": F.avg, "std": F.stddev_samp}


def prior_columns(measures: Sequence[str], stat: str, widths: Iterable[int] = range(2, 7),
                  spec: PanelSpec = CREDIT_PANEL) -> list[Column]:
    """``{c}_{stat}_last_{n}`` over the n rows before the current one, current row excluded."""
    fn = _PRIOR_FNS[stat]
    out = []
    for c in measures:
        for n in widths:
            frame = history(spec).rowsBetween(-n, -1)
            out.append(fn(F.col(c)).over(frame).cast("double").alias(f"{c}_{stat}_last_{n}"))
    return out


def recency_flag(spec: PanelSpec = CREDIT_PANEL, rows: int = 6, name: str = "recency_6_months") -> Column:
    """Whether the entity had the event in any of its ``rows`` earlier rows (current row excluded)."""
    return F.max(F.col(spec.label)).over(history(spec).rowsBetween(-rows, -1)).cast("int").alias(name)


def prior_event_count(spec: PanelSpec = CREDIT_PANEL, rows: int = 6,
                      name: str = "nr_applications_6_months") -> Column:
    """Events counted over the entity's ``rows`` earlier rows (current row excluded)."""
    return F.sum(F.col(spec.event_count)).over(history(spec).rowsBetween(-rows, -1)).cast("long").alias(name)


def lag_with_default(col: str, spec: PanelSpec = CREDIT_PANEL, default=0, name: str | None = None) -> Column:
    """Previous row's value within the entity, or a default when there is none or it is null."""
    return F.coalesce(F.lag(F.col(col), 1).over(history(spec)), F.lit(default)).alias(name or f"lag_{col}")


def cumulative_sums(measures: Sequence[str], spec: PanelSpec = CREDIT_PANEL) -> list[Column]:
    """Running totals from the entity's first row to the current one."""
    frame = history(spec).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return [F.sum(F.col(c)).over(frame).alias(f"{c}_cumsum") for c in measures]


def entity_row_count(spec: PanelSpec = CREDIT_PANEL, name: str = "number_rows") -> Column:
    """History length of the entity, on every one of its rows."""
    return F.count(F.lit(1)).over(Window.partitionBy(spec.entity)).alias(name)


def backfill_columns(columns: Sequence[str], spec: PanelSpec = CREDIT_PANEL) -> list[Column]:
    """Fill a null from the entity's nearest later row with a value.

    Written as a running ``last(ignorenulls)`` over the history in descending time order,
    which is linear per entity; a frame running to unbounded-following would be quadratic.
    """
    frame = history_desc(spec).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return [F.last(F.col(c), ignorenulls=True).over(frame).alias(c) for c in columns]


def backfill(df: DataFrame, columns: Sequence[str] | None = None, spec: PanelSpec = CREDIT_PANEL) -> DataFrame:
    cols = list(columns) if columns is not None else [c for c in df.columns if c not in (spec.entity, spec.time)]
    filled = backfill_columns(cols, spec)
    keep = [F.col(c) for c in df.columns if c not in cols]
    out = df.select(*keep, *filled)
    return out.select(*df.columns)


def last_n_per_entity(df: DataFrame, n: int = 32, spec: PanelSpec = CREDIT_PANEL,
                      rank_name: str = "rank_desc") -> DataFrame:
    """The entity's latest ``n`` rows with their rank (1 = latest)."""
    ranked = df.withColumn(rank_name, F.row_number().over(history_desc(spec)))
    return ranked.where(F.col(rank_name) <= n)

