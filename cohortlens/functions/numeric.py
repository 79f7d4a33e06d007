"""Numeric expressions: percent changes, rounding, integer division, row means."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def round_half_up(col: str | Column, scale: int = 0) -> Column:
    """Round half away from zero (SQL ``ROUND`` on numerics)."""
    return F.round(_c(col), scale)


def round_half_even(col: str | Column, scale: int = 0) -> Column:
    """Round half to even (banker's rounding)."""
    return F.bround(_c(col), scale)


def int_div(a: str | Column, b: str | Column) -> Column:
    """Integer division truncating toward zero (SQL integer ``/``); NULL for a zero divisor.

    ``a - a % b`` is an exact multiple of ``b`` (``%`` keeps the dividend's
    sign), so the quotient is exact.
    """
    x, y = _c(a).cast("long"), _c(b).cast("long")
    return F.when(y == 0, F.lit(None).cast("long")).otherwise(((x - x % y) / y).cast("long"))


def row_mean(*cols: str | Column) -> Column:
    """Mean of the non-NULL values among ``cols`` (NULL when all are NULL)."""
    cs = [_c(c) for c in cols]
    total = sum((F.coalesce(c.cast("double"), F.lit(0.0)) for c in cs), F.lit(0.0))
    present = sum((F.when(c.isNotNull(), 1).otherwise(0) for c in cs), F.lit(0))
    return F.try_divide(total, F.nullif(present, F.lit(0)))


def bucket_by_thresholds(col: str | Column, bounds: Sequence[float]) -> Column:
    """How many of the ascending ``bounds`` are at or below the value (NULL stays NULL)."""
    c = _c(col)
    return sum(((c >= F.lit(b)).cast("int") for b in bounds), F.lit(0))


def safe_correlation(x: str | Column, y: str | Column) -> Column:
    """Sample Pearson correlation aggregate, NULL for a constant variable or fewer than two pairs.

    Only complete pairs count: each side is masked when the other is NULL.
    """
    xc, yc = _c(x).cast("double"), _c(y).cast("double")
    both = xc.isNotNull() & yc.isNotNull()
    xm, ym = F.when(both, xc), F.when(both, yc)
    return F.try_divide(F.covar_samp(xm, ym), F.nullif(F.stddev_samp(xm) * F.stddev_samp(ym), F.lit(0.0)))


def exact(col: str | Column) -> Column:
    """A measurement as an exact decimal with twelve decimals, more than any instrument gives."""
    return _c(col).cast("decimal(28,12)")


def div_round(num: str | Column, den: str | Column, scale: int) -> Column:
    """``num / den`` rounded half away from zero to ``scale`` decimals, exactly.

    Both sides are read as exact decimals and the quotient is rounded with
    integer arithmetic (``(2a*10^s + b) div 2b``), so ratios that land on a
    rounding midpoint (2.5, 7.785 ...) round the same way every time instead
    of depending on binary floating point.  NULL for a zero denominator.
    """
    n, d = _c(num).cast("decimal(38,12)"), _c(den).cast("decimal(38,12)")
    a = (F.abs(n) * F.lit(10 ** 12)).cast("decimal(38,0)")
    b = (F.abs(d) * F.lit(10 ** 12)).cast("decimal(38,0)")
    x = a * F.lit(2 * 10 ** scale) + b
    y = b * F.lit(2)
    q = ((x - x % y) / y).cast("decimal(38,0)")
    sign = F.when((n < 0) != (d < 0), F.lit(-1)).otherwise(F.lit(1))
    unit = F.lit(Decimal(1).scaleb(-scale)) if scale > 0 else F.lit(Decimal(1))
    return F.when(d == 0, F.lit(None)).otherwise((sign * q).cast("decimal(38,0)") * unit).cast(f"decimal(38,{scale})")
