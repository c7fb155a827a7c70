"""Drops lines that many documents share: licences, menus, signatures and other boilerplate."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.storage import run_dir

WHITE_SPACE = " \t\n\x0b\x0c\r"
#: A line in more than this share of all (document, line) pairs is frequent; there are fewer than 1024 such lines.
FREQUENT = 1 / 1024


def drop_repeated_lines(docs: DataFrame, least_chars: int = 10, least_documents: int = 2) -> DataFrame:
    """``doc_id, text, n_lines, n_dropped``: each document without the lines that others hold too.

    Lines are compared without white space at their ends and without regard to
    the case of A to Z. A line of at least ``least_chars`` characters that
    ``least_documents`` or more documents hold stays, as often as it occurs
    there, in the document with the smallest id and goes from all others.

    Only hashes of lines are shuffled to be counted, and the texts once to be
    put together again. A null text is an empty one, with one empty line. Rows
    without ``doc_id`` keep all lines and count for none; rows that repeat a
    ``doc_id`` count as one document. Other columns are left out.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "repeated-lines")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    docs = docs.select("doc_id", F.xxhash64(text).alias("version"), F.split(text, "\n", -1).alias("lines"))

    line = F.btrim("line", F.lit(WHITE_SPACE))
    key = F.translate(line, ascii_uppercase, ascii_lowercase)
    (docs.where("doc_id is not null").select("doc_id", "version", F.posexplode("lines").alias("at", "line"))
     .where(F.char_length(line) >= least_chars)
     # Two hashes with different seeds, as 64 bits collide among hundreds of billions of lines.
     .select("doc_id", "version", "at", F.xxhash64(key).alias("h1"), F.xxhash64(F.lit(1), key).alias("h2"))
     .write.parquet(f"{folder}/lines"))
    lines = spark.read.parquet(f"{folder}/lines")

    (lines.groupBy("h1", "h2").agg(F.count_distinct("doc_id").alias("documents"), F.min("doc_id").alias("keeper"))
     .where(F.col("documents") >= least_documents).write.parquet(f"{folder}/repeated"))
    repeated = spark.read.parquet(f"{folder}/repeated")
    dropped = (_with_keepers(lines, repeated, F.col("documents") > lines.count() * FREQUENT)
               .where("doc_id <> keeper")
               .groupBy("doc_id", "version").agg(F.collect_set("at").alias("dropped")))

    every = F.sequence(F.lit(0), F.size("lines") - 1)
    kept = F.array_except(every, F.coalesce("dropped", F.array().cast("array<int>")))
    return (docs.join(dropped, ["doc_id", "version"], "left")
            .select("doc_id", F.array_join(F.transform(kept, lambda i: F.get("lines", i)), "\n").alias("text"),
                    F.size("lines").cast("long").alias("n_lines"),
                    F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped")))


def _with_keepers(lines: DataFrame, repeated: DataFrame, frequent: Column) -> DataFrame:
    """Joins each line with its row of ``repeated``; frequent lines, which would crowd one task, by broadcast."""
    few = F.broadcast(repeated.where(frequent).select("h1", "h2", "keeper"))
    others = lines.join(few, ["h1", "h2"], "left_anti")
    return lines.join(few, ["h1", "h2"]).unionByName(
        others.join(repeated.where(~frequent).select("h1", "h2", "keeper"), ["h1", "h2"]))
