"""Conditional expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def classify(rules: Sequence[tuple[Column, object]], default: object = None) -> Column:
    """Searched CASE: the value of the first rule whose condition is true, else ``default``.

    A NULL condition counts as false, as in SQL.
    """
    expr = None
    for cond, value in rules:
        v = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(cond, v) if expr is None else expr.when(cond, v)
    d = default if isinstance(default, Column) else F.lit(default)
    return d if expr is None else expr.otherwise(d)
