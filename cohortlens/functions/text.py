"""Text clean-up expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def normalize_text(col: str | Column) -> Column:
    """Trimmed, lower-case text (``TRIM(LOWER(x))``)."""
    return F.lower(F.trim(_c(col)))


def group_label(col: str | Column) -> Column:
    """Grouping label for dirty category text.

    Values are trimmed and compared ignoring case, then shown with the first
    letter upper-case and the rest lower-case (`` white `` and ``WHITE``
    both become ``White``).  NULL and empty text both give NULL.
    """
    t = F.lower(F.trim(_c(col)))
    return F.when(t.isNull() | (t == ""), F.lit(None).cast("string")).otherwise(
        F.concat(F.upper(F.substring(t, 1, 1)), F.substring(t, 2, 1 << 30)))


def weeks_days_to_days(col: str | Column) -> Column:
    """Days from ``weeks+days`` text: ``12+3`` is 87, ``12`` and ``12+`` are 84.

    The part before the first ``+`` is weeks, the part after it days.  Each
    part is trimmed; a missing, empty, unreadable or NULL part counts 0.
    """
    text = F.coalesce(_c(col), F.lit(""))

    def part(i: int) -> Column:
        return F.nullif(F.trim(F.split_part(text, F.lit("+"), F.lit(i))), F.lit("")).try_cast("int")

    return (F.lit(7) * F.coalesce(part(1), F.lit(0)) + F.coalesce(part(2), F.lit(0))).cast("int")


def position_of(col: str | Column, needle: str) -> Column:
    """1-based position of the first case-insensitive ``needle``; 0 when absent."""
    return F.instr(F.lower(_c(col)), needle.lower())


def fill_blank(col: str | Column, value: str) -> Column:
    """Replace NULL or empty text with ``value``."""
    return F.coalesce(F.nullif(_c(col), F.lit("")), F.lit(value))


def drug_key(col: str | Column) -> Column:
    """Comparable drug text: trimmed, lower-case, with the stored misspelling
    ``metformnin`` read as ``metformin``."""
    return F.replace(normalize_text(col), F.lit("metformnin"), F.lit("metformin"))
