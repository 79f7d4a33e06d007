"""Set-based forms of per-row routines: unit conversion with a status, cohort outcome
lookups, code generation, banded imputation and mean-based screening.

Each replaces a loop over rows (or a function called once per row) with a
single projection or join over the whole table.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.logic import classify
from cohortlens.functions.numeric import div_round, exact
from cohortlens.functions.random import random_digits, random_int
from cohortlens.operators.joins import join_cohort


def convert_and_flag(df: DataFrame, col: str, slope: str, intercept: str, limit: str, key: str = "participant_id",
                     names: Sequence[str] = ("value", "converted", "status"),
                     labels: Sequence[str] = ("Requires Attention", "No data", "Normal")) -> DataFrame:
    """Linear unit conversion in exact decimals, labelled against ``limit``.

    ``labels`` are: at or above the limit, missing input, otherwise.
    """
    converted = (F.col(col).cast("decimal(18,4)") * F.lit(Decimal(slope)) + F.lit(Decimal(intercept))).cast("decimal(12,4)")
    status = classify([(converted >= F.lit(Decimal(limit)), labels[0]), (F.col(col).isNull(), labels[1])], labels[2])
    return df.select(key, F.col(col).alias(names[0]), converted.alias(names[1]), status.alias(names[2]))


def cohort_outcomes(cohort: DataFrame, tables: Sequence[DataFrame], key: str = "participant_id") -> DataFrame:
    """Outcome columns of every cohort member found in all ``tables`` (one join, not a call per member)."""
    return join_cohort([cohort, *tables], key)


def generate_codes(df: DataFrame, key: str, width: int, valid: Column, seed: int,
                   names: Sequence[str] = ("generated_code", "characters_added")) -> DataFrame:
    """Pad each valid key's decimal text with seeded random digits to ``width`` characters.

    Invalid keys get a NULL code and 0 added digits; keys already ``width``
    digits long get none.
    """
    text = F.col(key).cast("string")
    pad = F.greatest(F.lit(width) - F.length(text), F.lit(0))
    ok = F.coalesce(valid, F.lit(False))
    code = F.when(ok, F.concat(text, random_digits(F.col(key), pad, seed)))
    return df.select(key, code.alias(names[0]), F.when(ok, pad).otherwise(F.lit(0)).cast("int").alias(names[1]))


def impute_in_band(df: DataFrame, key: str, band: str, ranges: dict, seed: int, as_of_year: int,
                   names: Sequence[str] = ("age", "birth_year")) -> DataFrame:
    """A uniformly drawn whole value inside each row's band (``ranges``: band value -> (lo, hi)),
    and the year ``as_of_year`` less that value.  Other band values give NULL."""
    value = classify([(F.col(band) == b, random_int(F.col(key), lo, hi, seed)) for b, (lo, hi) in ranges.items()],
                     F.lit(None).cast("int")).cast("int")
    return df.withColumn(names[0], value).withColumn(names[1], (F.lit(as_of_year) - F.col(names[0])).cast("int"))


def screen_by_mean(df: DataFrame, cols: Sequence[str], threshold: str, key: str = "participant_id",
                   names: Sequence[str] = ("mean", "status"), labels: Sequence[str] = ("suspected", "not suspected")) -> DataFrame:
    """Rows with all ``cols`` present, labelled by their 2-dp mean (exact) against ``threshold``."""
    complete = F.lit(True)
    total = None
    for c in cols:
        complete = complete & F.col(c).isNotNull()
        total = exact(c) if total is None else total + exact(c)
    mean = div_round(total, F.lit(len(cols)), 2)
    status = F.when(mean > F.lit(Decimal(threshold)), labels[0]).otherwise(labels[1])
    return df.where(complete).select(key, mean.cast("double").alias(names[0]), status.alias(names[1]))
