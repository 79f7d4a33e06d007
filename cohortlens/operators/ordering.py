"""Sorts, top-k, paging and repeatable sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.random import uniform_hash


def top_k(df: DataFrame, order: Sequence[str | Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``: each task keeps its own top ``k`` and only those meet."""
    return df.orderBy(*order).limit(k)


def sample_k(df: DataFrame, key: str, k: int, seed: int) -> DataFrame:
    """Exactly ``k`` distinct rows (all when fewer), each ``k``-subset equally likely.

    Rows are ordered by a seeded hash of the key, with the key as a
    tie-break, and the first ``k`` kept: the same seed gives the same sample
    whatever the partitioning.
    """
    return df.orderBy(uniform_hash(F.col(key), seed=seed), F.col(key)).limit(k)
