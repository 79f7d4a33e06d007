"""Repeatable randomness from hashing.

``rand(seed)`` depends on how rows are partitioned, so a rerun on a
different cluster gives different draws.  These expressions hash the row
key with a seed instead: the same seed gives the same values whatever the
partitioning, and different seeds give independent draws.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def uniform_hash(*keys: Column, seed: int) -> Column:
    """A 64-bit hash of the keys and seed, used as a sort key for random order."""
    return F.xxhash64(*keys, F.lit(int(seed)))


def random_int(key: Column, lo: int, hi: int, seed: int, salt: int = 0) -> Column:
    """Uniform whole number in ``[lo, hi]`` drawn from the key and seed."""
    span = int(hi) - int(lo) + 1
    return (F.lit(int(lo)) + F.pmod(F.xxhash64(key, F.lit(int(seed)), F.lit(int(salt))), F.lit(span))).cast("int")


def random_digits(key: Column, count: Column, seed: int) -> Column:
    """``count`` random decimal digits as text, one hash per position."""
    positions = F.sequence(F.lit(1), F.greatest(count, F.lit(0)))
    digits = F.transform(positions, lambda i: F.pmod(F.xxhash64(key, F.lit(int(seed)), i), F.lit(10)).cast("string"))
    return F.when(count > 0, F.array_join(digits, "")).otherwise(F.lit(""))
