"""Gapless row numbers within groups of any size, with built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A group is sorted in so many parts, so one group's rows never meet in a single task.
PARTS = 1024


def number_rows(df: DataFrame, group: str, key: Column, name: str = "index") -> DataFrame:
    """Adds ``name``: 0, 1, 2, ... within each value of ``group``, in an order drawn from ``key``.

    The order is that of a hash of ``key``, so it looks random but is the same
    in every run; rows with equal keys follow each other in no defined order.
    A null group is a group. Each group is cut into ``PARTS`` ranges of the
    hash; rows are numbered within a part and shifted by the sizes of the parts
    before it. These sizes, ``PARTS`` numbers per group, are broadcast, so there
    should be thousands of groups at most.
    """
    hashed, part, before = (f"__{x}_{name}" for x in ("hash", "part", "before"))
    # 2^64 / PARTS hash values per part; the shift keeps the order of the signed hash.
    marked = (df.withColumn(hashed, F.xxhash64(key))
              .withColumn(part, F.shiftright(hashed, 64 - PARTS.bit_length() + 1)))
    offsets = (marked.groupBy(group, part).count()
               .select(F.col(group).alias("__group"), F.col(part).alias("__part"),
                       (F.sum("count").over(Window.partitionBy(group).orderBy(part)) - F.col("count"))
                       .alias(before)))
    within = F.row_number().over(Window.partitionBy(group, part).orderBy(hashed, key)) - 1
    numbered = marked.withColumn(name, within.cast("long"))
    return (numbered.join(F.broadcast(offsets), F.col(group).eqNullSafe(F.col("__group"))
                          & (F.col(part) == F.col("__part")))
            .withColumn(name, F.col(name) + F.col(before))
            .drop(hashed, part, before, "__group", "__part"))
