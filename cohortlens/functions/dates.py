"""Date expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def date_parts(col: str | Column) -> tuple[Column, Column]:
    """Year and month of a date, as ints."""
    return F.year(_c(col)).cast("int"), F.month(_c(col)).cast("int")


def weekday_sunday0(col: str | Column) -> Column:
    """Day of week with Sunday = 0 .. Saturday = 6."""
    return F.dayofweek(_c(col)) - 1


def is_weekend(col: str | Column) -> Column:
    """True on Saturday or Sunday; NULL for a NULL date."""
    return weekday_sunday0(col).isin(0, 6)


def calendar_name(col: str | Column, unit: str = "month") -> Column:
    """Full English month or day name, unpadded (``January``, ``Sunday``)."""
    pattern = {"month": "MMMM", "day": "EEEE"}[unit]
    return F.date_format(_c(col), pattern)


def shift_date(col: str | Column, days: int) -> Column:
    """Date moved by ``days`` (negative for earlier)."""
    return F.date_add(_c(col), days)


def days_between(a: str | Column, b: str | Column) -> Column:
    """Signed whole days ``a - b``."""
    return F.datediff(_c(a), _c(b))
