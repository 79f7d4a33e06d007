"""Duplicate detection and removal.

All three operators are hash aggregates, which Spark runs as a partial
(map-side) aggregate followed by a final one: a key repeated millions of
times is collapsed before the shuffle instead of landing in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def find_duplicates(df: DataFrame, keys: Sequence[str], name: str = "duplicate_count") -> DataFrame:
    """Keys occurring in more than one row, with their row count."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name)).where(F.col(name) > 1)


def distinct_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """One row per distinct combination of ``cols`` (all columns by default); NULLs are equal."""
    return (df if cols is None else df.select(*cols)).distinct()
