"""Writes tokenized documents as compressed shard files and reads them back.

A shard is one row of a Parquet folder: its place in the order, the ids of its
documents with their lengths, and all their tokens as a wavelet matrix. Spark
writes and reads the files, so they can lie in any store that Spark reaches.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtally.llm.arrow_text import slices
from adtally.llm.wavelet import WaveletMatrix
from adtally.llm.word_tokens import WordEncoder

#: A shard is closed once it holds so many tokens; a document is never split.
SHARD_TOKENS = 1 << 21

_SCHEMA = "part int, shard int, tokens long, doc_ids binary, lengths binary, matrix binary"
_encoders: dict[str, WordEncoder] = {}


def _encoder(path: str) -> WordEncoder:
    """The tokenizer of this process, read once for all its tasks."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int,
                      order: list[Column] | None = None) -> None:
    """Encodes each whole text, appends ``end_id`` and writes the shards to ``folder``.

    ``docs`` needs ``doc_id`` (long) and ``text``; a null text counts as empty
    and leaves only the end id. Documents are stored by ascending ``order``
    (``doc_id`` unless given); a null ``doc_id`` is stored as the smallest
    long. ``tokenizer`` is a file that every executor can read, of a tokenizer
    that splits at white space and has at most 65,536 ids.
    """
    keys = order or [F.col("doc_id")]
    named = [key.alias(f"__k{i}") for i, key in enumerate(keys)]
    names = [f"__k{i}" for i in range(len(keys))]
    lowest = -(1 << 63)

    def encode(batches):
        ids, lengths, tokens, shard = [], [], [], 0
        part = TaskContext.get().partitionId()

        def close():
            every = np.concatenate(tokens)
            row = [part, shard, len(every), np.concatenate(ids).astype("<i8").tobytes(),
                   np.concatenate(lengths).astype("<i8").tobytes(), WaveletMatrix.build(every).to_bytes()]
            return pa.RecordBatch.from_arrays(
                [pa.array([x], t) for x, t in zip(row, (pa.int32(), pa.int32(), pa.int64(), *[pa.binary()] * 3))],
                ["part", "shard", "tokens", "doc_ids", "lengths", "matrix"])

        for batch in slices(batches, "text"):
            offsets, found = _encoder(tokenizer).encode(batch.column("text"))
            tokens.append(np.insert(found, offsets[1:], end_id))
            lengths.append(np.diff(offsets) + 1)
            ids.append(np.asarray(batch.column("doc_id").fill_null(lowest)))
            if sum(map(len, tokens)) >= SHARD_TOKENS:
                yield close()
                ids, lengths, tokens, shard = [], [], [], shard + 1
        if ids:
            yield close()
        _encoder(tokenizer).forget()

    (docs.select(*named, F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
     .repartitionByRange(*names).sortWithinPartitions(*names).select("doc_id", "text")
     .mapInArrow(encode, _SCHEMA).write.parquet(folder))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per stored document, from the shard files alone.

    ``doc_id``; ``start``: tokens of all documents before it; ``n_tokens``,
    with its end id; ``ids_crc32``: checksum of its ids as little-endian
    unsigned 32-bit integers.
    """
    def decode(batches):
        for batch in batches:
            for part, shard, doc_ids, lengths, matrix in zip(*(batch.column(c).to_pylist() for c in (
                    "part", "shard", "doc_ids", "lengths", "matrix"))):
                tokens = memoryview(WaveletMatrix.from_bytes(matrix).tokens().astype("<u4")).cast("B")
                lengths = np.frombuffer(lengths, "<i8")
                ends = np.cumsum(lengths)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(ends), part, np.int32)), pa.array(np.full(len(ends), shard, np.int32)),
                    pa.array(np.frombuffer(doc_ids, "<i8")), pa.array(ends - lengths), pa.array(lengths),
                    pa.array([zlib.crc32(tokens[4 * (end - n):4 * end]) for end, n in zip(ends, lengths)],
                             pa.int64())], ["part", "shard", "doc_id", "offset", "n_tokens", "ids_crc32"])

    stored = spark.read.schema(_SCHEMA).parquet(folder)
    sizes = stored.select("part", "shard", "tokens")
    parts = sizes.groupBy("part").agg(F.sum("tokens").alias("tokens"))
    parts = parts.select("part", (F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens")).alias("first"))
    starts = (sizes.withColumn("earlier", F.sum("tokens").over(Window.partitionBy("part").orderBy("shard"))
                               - F.col("tokens"))
              .join(parts, "part").select("part", "shard", (F.col("first") + F.col("earlier")).alias("first")))
    return (stored.mapInArrow(decode, "part int, shard int, doc_id long, offset long, n_tokens long, ids_crc32 long")
            .join(starts, ["part", "shard"])
            .select("doc_id", (F.col("first") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32"))
