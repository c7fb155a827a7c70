"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """``node, component`` for every node on an edge; ``component`` is its smallest reachable node.

    ``edges`` has two columns of node ids; direction, repeats and loops do not
    matter. Each round links the neighbours of a node to their smallest one
    (alternating large and small stars), so chains shorten geometrically and
    no task gathers a node's neighbours. Rounds are written under ``folder``,
    which all executors share, so lost executors only repeat one round.
    """
    spark = edges.sparkSession
    a, b = (F.col(c) for c in edges.columns[:2])
    stars = (edges.where(a != b)
             .select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct())
    before = None
    while True:
        path = f"{folder}/components-{uuid.uuid4().hex}"
        stars.write.parquet(path)
        stars = spark.read.parquet(path)
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return (stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
                    .union(stars.select("b", "b").distinct()))
        before = state
        ends = stars.union(stars.select("b", "a"))
        least = ends.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = (ends.where("b > a").join(least, "a")
                 .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        stars = (large.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(least).distinct())
