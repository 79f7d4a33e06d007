"""Logistic regression on binary factors, from counts.

Rows with the same factors say the same thing, so Spark counts each
combination and the fit works on those few counts, whatever the table's size.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_combinations(df: DataFrame, factors: Sequence[str], outcome: Column) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(combinations, rows, rows with the outcome)`` of 0/1 factors: at most 2 to the number of factors."""
    rows = df.groupBy(*factors).agg(F.count(F.lit(1)).alias("n"), F.count_if(outcome).alias("hits")).collect()
    return (np.array([[r[f] for f in factors] for r in rows], float).reshape(-1, len(factors)),
            np.array([r["n"] for r in rows], float), np.array([r["hits"] for r in rows], float))


def has_finite_maximum(x: np.ndarray, n: np.ndarray, hits: np.ndarray) -> bool:
    """Whether the likelihood has one finite maximum: full rank, and no plane separates the outcomes.

    If any plane separates them, so does one through ``rank - 1`` of the
    points, so it is enough to try those.
    """
    width = x.shape[1]
    if len(x) < width or np.linalg.matrix_rank(x) < width:
        return False
    only_hits, only_misses = hits == n, hits == 0
    for chosen in combinations(range(len(x)), width - 1):
        points = x[list(chosen)]
        # The normal of the plane, in whole numbers: signed minors of the chosen points.
        normal = np.array([(-1) ** i * np.rint(np.linalg.det(np.delete(points, i, axis=1))) for i in range(width)])
        if not normal.any():
            continue
        side = x @ normal
        for s in (side, -side):
            if np.all(np.where(only_hits, s >= 0, np.where(only_misses, s <= 0, s == 0))):
                return False
    return True


def fit_logistic(x: np.ndarray, n: np.ndarray, hits: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Coefficients and standard errors (intercept first) at maximum likelihood; None without a finite maximum."""
    x = np.hstack([np.ones((len(x), 1)), x])
    if not has_finite_maximum(x, n, hits):
        return None

    def likelihood(b: np.ndarray) -> float:
        return float(hits @ (x @ b) - n @ np.logaddexp(0, x @ b))

    b = np.zeros(x.shape[1])
    for _ in range(200):
        p = 1 / (1 + np.exp(-(x @ b)))
        information = x.T @ (x * (n * p * (1 - p))[:, None])
        step = np.linalg.solve(information, x.T @ (hits - n * p))
        if np.abs(step).max() < 1e-10:
            break
        while likelihood(b + step) < likelihood(b) and np.abs(step).max() > 1e-10:
            step = step / 2
        b = b + step
    return b, np.sqrt(np.diag(np.linalg.inv(information)))
