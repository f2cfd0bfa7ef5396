"""Exact medians of many columns at once.

Sorting every column of a wide table would shuffle all of its values.  Here a sample of rows says
between which two values each median must lie, and one pass over all rows counts the values below
that range and shuffles only those within it.  The sample decides how much is shuffled, never the
result: a column whose median turns out to lie outside its range is sampled anew.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Rows in the sample, on average.
SAMPLE_ROWS = 50_000
#: Half the width of a range in standard errors of the sample's median.
MARGIN = 5.0
EVERYTHING = (-np.inf, np.inf)


def column_medians(df: DataFrame, columns: Sequence[str], halfway: bool = False) -> dict[str, float | int | None]:
    """The median of each numeric column over its non-null values, None if it has none.

    Of an even number of values it is the lower of the middle two, so a column of whole numbers has
    a whole median, or with ``halfway`` the mean of both.  Values are compared as doubles, NaN as the
    greatest.
    """
    rows, medians, seed = df.count(), {}, 0
    while todo := [c for c in columns if c not in medians]:
        ranges = [EVERYTHING] * len(todo)
        if rows > SAMPLE_ROWS:
            ranges = [r or EVERYTHING for r in _around_median(df.sample(SAMPLE_ROWS / rows, seed), todo, ranges, MARGIN)]
        for c, found in zip(todo, _around_median(df, todo, ranges, 0.0), strict=True):
            if found is None:
                medians[c] = None
            elif found != EVERYTHING:
                low, high = found
                whole = isinstance(df.schema[c].dataType, T.IntegralType)
                medians[c] = low + 0.5 * (high - low) if halfway else int(low) if whole else low
        seed += 1
    return medians


def _around_median(df: DataFrame, columns: Sequence[str], ranges: Sequence[tuple[float, float]],
                   margin: float) -> list[tuple[float, float] | None]:
    """The values ``margin`` standard errors below and above the middle of each column; None for a column without values.

    Without a margin these are the middle two values.  Both ends are infinite if those lie outside
    the column's range, and an end of which the margin reaches past the values is.
    """
    parts = df.select(*[F.col(c).cast("double") for c in columns]).mapInArrow(
        _within(ranges), "place int, n long, below long, within binary")
    found = parts.groupBy("place").applyInPandas(lambda group: _middle(group, margin), "place int, low double, high double").collect()
    # pandas marks both null and NaN as missing, and no value here is null
    by_place = {r.place: tuple(np.nan if x is None else x for x in (r.low, r.high)) for r in found}
    return [by_place.get(i) for i in range(len(columns))]


def _within(ranges: Sequence[tuple[float, float]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, below, kept = [0] * len(ranges), [0] * len(ranges), [[] for _ in ranges]
        for batch in batches:
            for i, (low, high) in enumerate(ranges):
                values = batch.column(i).drop_null().to_numpy(zero_copy_only=False)
                under = values < low
                n[i] += len(values)
                below[i] += int(np.count_nonzero(under))
                # NaN is above any finite end of a range
                kept[i].append(values[~under & (values <= high)] if high < np.inf else values[~under])
        places = [i for i in range(len(ranges)) if n[i]]
        yield pa.RecordBatch.from_arrays([
            pa.array(places, pa.int32()), pa.array([n[i] for i in places], pa.int64()), pa.array([below[i] for i in places], pa.int64()),
            pa.array([np.concatenate(kept[i]).tobytes() for i in places], pa.binary())], ["place", "n", "below", "within"])
    return scan


def _middle(parts: pd.DataFrame, margin: float) -> pd.DataFrame:
    values = np.sort(np.concatenate([np.frombuffer(x) for x in parts["within"]]))
    n = int(parts["n"].sum())
    below, reach = int(parts["below"].sum()), int(np.ceil(margin * np.sqrt(n) / 2))
    low, high = (n - 1) // 2 - below - reach, n // 2 - below + reach
    if margin == 0 and (low < 0 or high >= len(values)):
        ends = EVERYTHING
    else:
        ends = values[low] if low >= 0 else -np.inf, values[high] if high < len(values) else np.inf
    return pd.DataFrame({"place": parts["place"][:1], "low": ends[0], "high": ends[1]})
