"""Row-wise feature expressions.

All are built-in Spark expressions, so they stay inside whole-stage code generation.
Where the arithmetic is undefined (log of x <= -1, division by zero) the result is
NULL rather than an error or an infinity.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def log1p_or_null(col: Column | str) -> Column:
    """ln(1 + x) as double; null when x is null or x <= -1."""
    x = _c(col).cast("double")
    return F.when(x > -1, F.log1p(x))


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """num / den as double; null when either is null or the divisor is 0."""
    d = _c(den).cast("double")
    return F.when(d != 0, _c(num).cast("double") / d)


def negative_flag(col: Column | str) -> Column:
    """1 when x < 0, else 0 (a null gives 0)."""
    return F.when(_c(col) < 0, F.lit(1)).otherwise(F.lit(0))


def abs_log(col: Column | str) -> Column:
    """ln(1 + |x|), the log magnitude of a signed amount."""
    return F.log1p(F.abs(_c(col).cast("double")))


def product(a: Column | str, b: Column | str) -> Column:
    return _c(a).cast("double") * _c(b).cast("double")


def month_parts(ym: Column | str) -> tuple[Column, Column, Column]:
    """Year, month and first day of month of a ``yyyyMM`` integer (date null for an invalid month)."""
    y = F.floor(_c(ym) / 100).cast("int")
    m = F.pmod(_c(ym), F.lit(100)).cast("int")
    valid = m.between(1, 12) & y.between(1, 9999)
    return y, m, F.when(valid, F.make_date(y, m, F.lit(1)))


def apply_threshold(prob: Column | str, threshold: float, inclusive: bool = False) -> Column:
    """Class from a probability: 1 when p > t (p >= t if inclusive)."""
    p = _c(prob)
    hit = p >= F.lit(threshold) if inclusive else p > F.lit(threshold)
    return F.when(hit, F.lit(1)).otherwise(F.lit(0))


def cap_above(col: Column | str, cap: Column) -> Column:
    """min(x, cap) as double; a null stays null (``least`` would return the cap)."""
    x = _c(col).cast("double")
    return F.when(x > cap, cap).otherwise(x)


def equal_width_bin(x: Column | str, lo: float, hi: float, bins: int) -> Column:
    """Right-closed equal-width bin in [lo, hi]: the number of inner edges strictly below x."""
    xc = _c(x).cast("double")
    inner = F.sequence(F.lit(1), F.lit(bins - 1))
    if lo == 0.0 and hi == 1.0:
        below = F.filter(inner, lambda k: k.cast("double") / F.lit(float(bins)) < xc)
    else:
        below = F.filter(inner, lambda k: F.lit(lo) + k.cast("double") * F.lit((hi - lo) / bins) < xc)
    return F.when(xc.isNotNull(), F.size(below)).cast("int")
