"""Nearest-neighbour matching of cases with controls."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.operators.joins import broadcast_if_few
from cohortlens.operators.windows import running_total


def nearest_controls(cases: DataFrame, controls: DataFrame, by: Sequence[str], value: str, key: str, k: int,
                     decimals: int = 6) -> DataFrame:
    """For each case the ``k`` controls closest in ``value`` among those that agree in all ``by`` columns.

    Returns ``key``, ``match_rank`` (1 is the closest), ``control_id`` and
    ``difference``, rounded to ``decimals`` before it is compared (values should
    lie further apart than that); equally close controls are taken by ascending
    key.  Rows with a NULL in ``by`` or ``value`` match nothing.

    No case meets more than ``2 k`` values: the distinct values of a group are
    numbered in order by a running count, each case finds its place among
    them, and the ``k`` values on either side are fetched by their numbers.  Of
    the controls that share a value only the ``k`` with the lowest keys can
    ever be chosen, so a value shared by millions costs no more than a rare one.
    """
    group = [*by, value]
    lowest = F.row_number().over(Window.partitionBy(*group).orderBy(key))
    candidates = (controls.select(*group, key).dropna().withColumn("_n", lowest).where(F.col("_n") <= k)
                  .groupBy(*group).agg(F.collect_list(key).alias("_keys")))
    wanted = cases.select(*group).dropna().distinct()
    points = (candidates.select(*group, F.lit(0).alias("_case"), F.lit(1).alias("_one"), "_keys")
              .unionByName(wanted.withColumns({"_case": F.lit(1), "_one": F.lit(0)}), allowMissingColumns=True))
    placed = running_total(points, "_one", [value, "_case"], by, "_place")

    around = F.sequence(F.col("_place") - (k - 1), F.col("_place") + k)
    near = placed.where("_case = 0").select(*by, "_place", F.col(value).alias("_value"), "_keys")
    pairs = (placed.where("_case = 1").select(*group, F.explode(around).alias("_place")).join(near, [*by, "_place"])
             .select(*group, F.round(F.abs(F.col(value) - F.col("_value")), decimals).alias("difference"),
                     F.explode("_keys").alias("control_id")))
    matches = pairs.groupBy(*group).agg(
        F.slice(F.array_sort(F.collect_list(F.struct("difference", "control_id"))), 1, k).alias("_matches"))
    return (cases.select(key, *group).join(broadcast_if_few(matches), group)
            .select(key, F.posexplode("_matches").alias("_at", "_match"))
            .select(key, (F.col("_at") + 1).alias("match_rank"), "_match.control_id", "_match.difference"))
