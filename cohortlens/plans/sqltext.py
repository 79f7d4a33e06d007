"""Building blocks for the DuckDB statements that restate the analyses.

They mirror the Spark expressions of :mod:`cohortlens.functions`, most
importantly the exact decimal rounding of ratios.
"""

from __future__ import annotations


def div_round(num: str, den: str, scale: int) -> str:
    """``num / den`` rounded half away from zero, exactly (see ``functions.numeric.div_round``)."""
    n, d = f"CAST(({num}) AS DECIMAL(38,6))", f"CAST(({den}) AS DECIMAL(38,6))"
    a, b = f"CAST(abs({n}) * 1000000 AS HUGEINT)", f"CAST(abs({d}) * 1000000 AS HUGEINT)"
    unit = "1" if scale == 0 else "0." + "0" * (scale - 1) + "1"
    return (f"(CASE WHEN {d} = 0 THEN NULL ELSE CAST((CASE WHEN ({n} < 0) <> ({d} < 0) THEN -1 ELSE 1 END) "
            f"* ((2 * {a} * {10 ** scale} + {b}) // (2 * {b})) AS DECIMAL(38,0)) * CAST({unit} AS DECIMAL(38,{scale})) END)")


def group_label(col: str) -> str:
    """Trimmed, case-folded label with an initial capital; NULL for NULL or empty text."""
    t = f"lower(trim({col}))"
    return f"(CASE WHEN {t} IS NULL OR {t} = '' THEN NULL ELSE upper(substr({t}, 1, 1)) || substr({t}, 2) END)"


def drug_key(col: str) -> str:
    """Trimmed, lower-case drug text with the misspelling ``metformnin`` read as ``metformin``."""
    return f"replace(lower(trim({col})), 'metformnin', 'metformin')"
