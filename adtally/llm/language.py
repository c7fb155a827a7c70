"""Tells the language of texts with hyperdimensional profiles of letter trigrams.

Every letter has a random vector of +1 and -1. A trigram's vector binds its
letters: the first rotated twice, the second once, all three multiplied. A
text's profile bundles (adds up) the vectors of its trigrams; a language's
prototype bundles the profiles of its texts. The closest prototype by cosine
is the answer.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.llm.array_sums import GROUPS
from adtally.llm.arrow_text import packed, slices

#: Components of a vector, and letter codes: 0 for anything but letters, 1 to 26 for a to z, then shared ones.
SIZE, LETTERS = 512, 48
_CHUNK = 4096


@lru_cache(1)
def _codes() -> np.ndarray:
    """The letter code of every character, in lower case."""
    codes = np.zeros(0x110000, np.uint8)
    letters = [c for c in range(0x110000) if not 0xD800 <= c < 0xE000 and chr(c).isalpha()]
    lower = np.array([ord(chr(c).lower()[0]) for c in letters], np.int64)
    plain = (lower >= 97) & (lower <= 122)
    codes[letters] = np.where(plain, lower - 96, 27 + lower * 2654435761 // 65536 % (LETTERS - 27))
    return codes


@lru_cache(1)
def trigram_vectors() -> np.ndarray:
    """The bound vector of every possible trigram."""
    letters = np.random.default_rng(11).choice(np.array([-1, 1], np.int8), (LETTERS, SIZE))
    first, second = np.roll(letters, 2, axis=1), np.roll(letters, 1, axis=1)
    return (first[:, None, None] * second[None, :, None] * letters[None, None, :]).reshape(-1, SIZE)


def trigrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct trigrams of a text, word edges included, and the square roots of their counts."""
    codes = _codes()[np.frombuffer((text or "").encode("utf-32-le", "replace"), np.uint32)]
    codes = np.concatenate(([0], codes, [0])).astype(np.int64)
    codes = codes[np.append(True, (codes[1:] != 0) | (codes[:-1] != 0))]
    if len(codes) < 3:
        return np.empty(0, np.int64), np.empty(0, np.float32)
    found, counts = np.unique((codes[:-2] * LETTERS + codes[1:-1]) * LETTERS + codes[2:], return_counts=True)
    return found, np.sqrt(counts, dtype=np.float32)


def learn_languages(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """The languages of ``docs`` (``text``, ``lang``) and their prototypes, of length 1.

    Every row with a language and a letter counts, with equal weight. Bundling
    is linear, so tasks add up trigram counts and the vectors are bound once.
    """
    def count(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in slices(batches, "text"):
            for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()):
                found, counts = trigrams(text)
                if len(found):
                    totals.setdefault(lang, np.zeros(LETTERS ** 3))[found] += counts / np.linalg.norm(counts)
        starts = range(0, LETTERS ** 3, _CHUNK)
        for lang, total in totals.items():
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(starts)), pa.array(list(starts), pa.int32()),
                                              packed([total[a:a + _CHUNK] for a in starts])], ["lang", "first", "part"])

    def add(table):
        parts = [np.frombuffer(p, np.float64) for p in table["part"].to_pylist()]
        return pa.table({"lang": table["lang"][:1], "first": table["first"][:1], "part": packed([np.sum(parts, axis=0)])})

    schema = "lang string, first int, part binary"
    rows = (docs.where("lang is not null and text is not null").select("text", F.col("lang").cast("string"))
            .mapInArrow(count, schema).withColumn("some", F.spark_partition_id() % GROUPS)
            .groupBy("lang", "first", "some").applyInArrow(add, schema)
            .groupBy("lang", "first").applyInArrow(add, schema)
            .orderBy("lang", "first").toArrow().to_pydict())
    names = sorted(set(rows["lang"]))
    counts = np.frombuffer(b"".join(rows["part"]), np.float64).reshape(len(names), LETTERS ** 3)
    prototypes = np.zeros((len(names), SIZE))
    for start in range(0, LETTERS ** 3, 1 << 14):
        part = slice(start, start + (1 << 14))
        prototypes += counts[:, part] @ trigram_vectors()[part].astype(np.float64)
    prototypes /= np.maximum(np.linalg.norm(prototypes, axis=1, keepdims=True), 1e-12)
    return names, prototypes.astype(np.float32)


def detect_languages(docs: DataFrame, languages: tuple[list[str], np.ndarray],
                     held_out: Column | None = None) -> DataFrame:
    """``doc_id, held_out, lang_pred, score`` for every row, from its whole text alone.

    ``score`` is the cosine with the prototype, 0 to 1. A text that is null or
    has no letter, and any text if no language was learned, is ``und`` with
    score 0. ``held_out`` is passed through, to tell apart rows that were not
    learned from.
    """
    learned = docs.sparkSession.sparkContext.broadcast(languages)

    def detect(batches):
        names, prototypes = learned.value
        vectors = trigram_vectors()
        for batch in slices(batches, "text"):
            best, scores = [], []
            for text in batch.column("text").to_pylist():
                found, counts = trigrams(text)
                if not len(found) or not names:
                    best.append("und")
                    scores.append(0.0)
                    continue
                profile = counts @ vectors[found].astype(np.float32)
                cosines = prototypes @ profile / max(float(np.linalg.norm(profile)), 1e-12)
                best.append(names[int(cosines.argmax())])
                scores.append(min(1.0, max(0.0, float(cosines.max()))))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("held_out"), pa.array(best),
                                              pa.array(scores, pa.float64())], ["doc_id", "held_out", "lang_pred", "score"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                        (F.lit(False) if held_out is None else held_out).alias("held_out"))
            .mapInArrow(detect, "doc_id long, held_out boolean, lang_pred string, score double"))
