"""Clinical definitions shared by the analyses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortlens.functions import normalize_text


def gdm() -> Column:
    """Gestational diabetes: ``diagnosed_gdm = 1`` (NULL is not GDM)."""
    return F.col("diagnosed_gdm") == 1


def high_risk_pregnancy() -> Column:
    """High-risk pregnancy: over 30, a current or ex smoker (any case, trimmed), or flagged high risk; never NULL."""
    smoking = normalize_text("smoking")
    return F.coalesce((F.col("age_above_30") == 1) | smoking.isin("current", "ex") | (F.col("highrisk") == 1),
                      F.lit(False))
