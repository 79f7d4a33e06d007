"""Aggregates: counts, shares, summaries, cross-tabs, modes and bands.

Everything here is a single ``groupBy().agg()``, which Spark splits into a
partial aggregate before the shuffle and a final one after it.  Several
shares are computed in one pass with conditional counts instead of one
scan per share.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.numeric import bucket_by_thresholds, safe_correlation


def count_by(df: DataFrame, *keys: str | Column, name: str = "count") -> DataFrame:
    """Row count per key combination (a global count with no keys)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def percent(part: Column, whole: Column, scale: int = 2, decimal: str | None = "decimal(10,2)") -> Column:
    """``100 * part / whole`` rounded half away from zero; NULL for an empty whole."""
    value = F.round(F.try_divide(F.lit(100.0) * part, whole.cast("double")), scale)
    return value.cast(decimal) if decimal else value


def spread(df: DataFrame, col: str, by: Sequence[str] = ()) -> DataFrame:
    """Sample standard deviation (divisor n - 1); NULL below two values."""
    return df.groupBy(*by).agg(F.stddev_samp(col).alias("stddev"))


def correlation(df: DataFrame, x: str, y: str, by: Sequence[str] = ()) -> DataFrame:
    """Sample Pearson correlation over complete pairs, NULL for a constant side."""
    return df.groupBy(*by).agg(safe_correlation(x, y).alias("correlation"))


def crosstab(df: DataFrame, row: str | Column, col: str | Column, values: Mapping[str, object]) -> DataFrame:
    """Rows of ``row`` by chosen values of ``col``: one conditional count per value; empty cells are 0."""
    c = F.col(col) if isinstance(col, str) else col
    return df.groupBy(row).agg(*[F.count_if(c == F.lit(v)).alias(name) for name, v in values.items()])


def most_common(df: DataFrame, col: str, exclude: Column | None = None, name: str | None = None) -> DataFrame:
    """The most frequent non-NULL value; ties go to the smallest value.

    Counting is a partial aggregate; picking the winner is a top-1
    (``TakeOrderedAndProject``), not a sort of all groups.
    """
    rows = df.where(F.col(col).isNotNull())
    if exclude is not None:
        rows = rows.where(~exclude)
    counts = rows.groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    return counts.orderBy(F.col("_n").desc(), F.col(col).asc()).limit(1).select(F.col(col).alias(name or col))


def band_counts(df: DataFrame, col: str, bounds: Sequence[float], labels: Sequence[str],
                name: str = "count", band: str = "band") -> DataFrame:
    """Histogram on uneven thresholds: label ``i`` holds values with ``i`` thresholds at or below them."""
    idx = bucket_by_thresholds(col, bounds)
    label = F.element_at(F.array(*[F.lit(x) for x in labels]), idx + 1)
    return (df.where(F.col(col).isNotNull()).groupBy(label.alias(band))
            .agg(F.count(F.lit(1)).alias(name)))


def composite_score(flags: Sequence[Column]) -> Column:
    """Sum of 0/1 risk indicators, each NULL read as 0."""
    return sum((F.coalesce(f.cast("int"), F.lit(0)) for f in flags), F.lit(0))
