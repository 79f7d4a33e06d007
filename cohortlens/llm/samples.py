"""Bounded samples of labelled rows for fitting models on one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(rows: DataFrame, labels: DataFrame, key: str, most: int) -> DataFrame:
    """Rows joined with about ``most`` of their labels, drawn by a hash of the key; all of them if there are fewer.

    Labels with a null in any column don't take part.
    """
    labels = labels.dropna()
    total = labels.count()
    draw = F.pmod(F.xxhash64(key), F.lit(1 << 30)) / (1 << 30)
    return rows.join(labels.where(draw < most / max(total, 1)), key)
