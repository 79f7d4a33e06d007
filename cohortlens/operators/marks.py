"""Facts about a whole group, marked on each of its rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.joins import broadcast_if_few

#: Ids that share one bitmap: the size that ``bitmap_construct_agg`` builds.
_IDS = 1 << 15


def bit_at(bits: Column, place: Column) -> Column:
    """Whether the bit at ``place`` (from 0, lowest bit of a byte first) is set in binary ``bits``."""
    byte = F.conv(F.hex(F.substring(bits, F.shiftright(place, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.getbit(byte, place.bitwiseAND(F.lit(7)).cast("int")) == 1


def mark_groups(df: DataFrame, key: str, facts: Mapping[str, Column]) -> DataFrame:
    """Adds a column per fact: whether it holds for all rows with the same integer ``key`` taken together.

    A fact is a boolean aggregate, like ``min(x) < max(x)``; NULL counts as
    false, and rows with a NULL key get false.  The groups for which a fact
    holds travel as bitmaps, one bit per id, so that even those of many
    millions of ids can be sent to all tasks.  The rows then stay where they
    are, and a key with a large share of them is marked by many tasks.
    """
    bucket, place = F.shiftright(F.col(key), 15), F.col(key).bitwiseAND(F.lit(_IDS - 1))
    names = list(facts)
    holds = df.groupBy(key).agg(*[fact.alias(name) for name, fact in facts.items()])
    maps = (holds.where(F.greatest(*[F.coalesce(F.col(n), F.lit(False)) for n in [*names, names[0]]]))
            .groupBy(bucket.alias("_bucket"))
            .agg(*[F.bitmap_construct_agg(F.when(F.col(n), place)).alias(f"_{n}") for n in names]))
    marked = df.withColumn("_bucket", bucket).join(broadcast_if_few(maps, 4_000 // len(names)), "_bucket", "left")
    return marked.withColumns({n: F.coalesce(bit_at(F.col(f"_{n}"), place), F.lit(False)) for n in names}).select(*df.columns, *names)
