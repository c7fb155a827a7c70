"""Stable hash buckets for spreading bid rows over output partitions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 200


def hash_bucket(c: Column | str, n: int = DEFAULT_BUCKETS) -> Column:
    """``|h| mod n`` where ``h`` is Spark's 32-bit Murmur3 row hash (seed 42).

    The hash is widened to 64 bits before ``abs`` so the smallest int does not
    overflow; a NULL value hashes to the seed, 42.
    """
    c = F.col(c) if isinstance(c, str) else c
    return (F.abs(F.hash(c).cast("long")) % F.lit(n)).cast("int")
