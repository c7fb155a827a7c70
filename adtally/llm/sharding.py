"""Assigns records to weighted shards by rendezvous hashing, with built-in functions only."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard (0, 1, ...) that wins ``key`` among shards of the given positive weights.

    Every shard draws a number in (0, 1) from a hash of the key and its own
    id, and the smallest -ln(draw) / weight wins; a shard then gets keys in
    proportion to its weight. A draw does not depend on the other shards, so
    adding a shard moves keys only into it, and removing one only out of it. A
    null key is a key like any other.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("shards need positive weights")

    def score(shard: int, weight: float) -> Column:
        # The upper 52 bits of the hash, moved off 0, as a fraction.
        draw = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 12) + F.lit(0.5)) / F.lit(2.0 ** 52)
        return F.struct((-F.ln(draw) / F.lit(float(weight))).alias("score"), F.lit(shard).alias("shard"))

    scores = [score(shard, weight) for shard, weight in enumerate(weights)]
    return F.array_min(F.array(*scores))["shard"]


def assign_shards(df: DataFrame, key: Column, weights: Sequence[float], name: str = "shard") -> DataFrame:
    """Adds the shard of each record as column ``name``; no row moves."""
    return df.withColumn(name, rendezvous_shard(key, weights))
