"""Joins and subqueries.

Spark picks the join algorithm, except where rows meet a table of groups
whose size was checked (:func:`broadcast_if_few`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.sources.workspace import workspace


def join_inner(a: DataFrame, b: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Inner equi-join on shared key columns (the key appears once)."""
    return a.join(b, key, "inner")


def join_cohort(tables: Sequence[DataFrame], key: str = "participant_id", how: str = "inner") -> DataFrame:
    """Join several tables on one key; with ``how='left'`` the first table drives the row set."""
    out = tables[0]
    for t in tables[1:]:
        out = out.join(t, key, how)
    return out


def date_offset_pairs(df: DataFrame, key: str, col: str, days: int, names: Sequence[str], block: int = 128) -> DataFrame:
    """Ordered pairs of rows whose dates are exactly ``days`` apart (first = second + days).

    An equi-join on the shifted date: the work is the size of the output,
    with no all-pairs candidate set.  Pairs grow with the square of the rows
    per date, so their order matters for what they take when stored.  Large
    blocks of first keys meet small blocks of about ``block`` second keys, and
    each first key is followed by the whole small block.  The columns so repeat
    within short distances, which columnar files store in a fraction of a byte
    a pair.
    """
    k1, d1, k2, d2 = names
    dated = df.where(F.col(col).isNotNull()).select(F.col(key).alias("_key"), F.col(col).alias("_date"))
    rows, dates = dated.agg(F.count(F.lit(1)), F.approx_count_distinct("_date")).first()

    def blocks(size: int, keys: str) -> DataFrame:
        per_date = max(1, round(rows / max(1, dates) / size))
        # Structs, as lists leave out bare NULLs.
        return (dated.groupBy("_date", F.pmod(F.xxhash64("_key"), F.lit(per_date)).alias("_block"))
                .agg(F.collect_list(F.struct("_key")).alias(keys)).drop("_block"))

    # The blocks are small but their pairs aren't: a fixed number of partitions keeps Spark from merging them by size.
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left = blocks(16 * block, "_first").withColumnRenamed("_date", d1).repartition(n, d1)
    right = (blocks(block, "_second").withColumn("_shifted", F.date_add("_date", days)).withColumnRenamed("_date", d2)
             .repartition(n, "_shifted"))
    pairs = left.join(right, left[d1] == right["_shifted"])
    return (pairs.select(d1, d2, "_second", F.explode("_first").alias("_one")).select(d1, d2, "_one", F.explode("_second").alias("_two"))
            .select(F.col("_one._key").alias(k1), d1, F.col("_two._key").alias(k2), d2))


def join_semi(a: DataFrame, b: DataFrame, key: str) -> DataFrame:
    """Rows of ``a`` whose key occurs in ``b`` (``IN (subquery)``); each ``a`` row at most once."""
    return a.join(b.select(key), key, "left_semi")


def join_not_in(a: DataFrame, b: DataFrame, key: str) -> DataFrame:
    """Rows of ``a`` whose key is not in ``b``, by SQL's rule for ``NOT IN (subquery)``.

    A NULL in ``b`` could be any key, so then no row is certainly absent and
    none is returned.  A NULL key in ``a`` is never returned either, unless
    ``b`` is empty, when every row is.  One pass over ``b`` finds out which case
    holds; what is left is a plain anti-join, of which neither side has to fit
    into one task.
    """
    keys = b.select(key)
    rows, known = keys.agg(F.count(F.lit(1)), F.count(key)).first()
    if not rows:
        return a
    if known < rows:
        return a.limit(0)
    return a.where(F.col(key).isNotNull()).join(keys, key, "left_anti")


def broadcast_if_few(groups: DataFrame, limit: int = 100_000) -> DataFrame:
    """Computes a table of groups first and marks it for broadcast if it has at most ``limit`` rows.

    Rows joined to a few groups then stay where they are, instead of meeting
    in as few tasks as there are groups; more groups are joined as usual.
    """
    workspace(groups.sparkSession)
    groups = groups.checkpoint(eager=True)
    return F.broadcast(groups) if groups.limit(limit + 1).count() <= limit else groups
