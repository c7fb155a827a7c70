"""Grades documents with an ordinal cumulative-link regression on hashed text features.

One weight per feature gives a document a score; ordered thresholds cut the
score into grades: P(grade <= k) = sigmoid(threshold_k - score). Sharing the
weights between grades means that a word that marks bad documents counts
against every better grade at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.llm.arrow_text import bare_words, packed, slices

#: Graded documents used for training at most, chosen by a hash of their id.
TRAINING_DOCS = 20_000
#: Hash buckets of features, and how many training documents must have one.
BUCKETS, LEAST_DOCS = 1 << 20, 5
#: A feature is used when its documents pass some threshold more or less often than all do, by so many standard errors.
LEAST_EVIDENCE = 5.0
#: Shares of odd words from which on a text has one more feature.
LEVELS = (0.05, 0.1, 0.2, 0.35, 0.6)


def features(texts: pa.Array) -> list[np.ndarray]:
    """Distinct feature buckets of each text: its words, and how much of it is marks or repetition."""
    offsets, words, hashes = bare_words(texts)
    marked = np.asarray(pc.match_substring_regex(words.dictionary, r"[^\p{L}\p{N}]{2}|^[^\p{L}\p{N}]+$"), dtype=bool)
    codes = np.asarray(words.indices)
    sums = [np.concatenate(([0], np.cumsum(x))) for x in (
        marked[codes], np.append(False, codes[1:] == codes[:-1])[:len(codes)])]
    found = []
    for start, end in zip(offsets[:-1], offsets[1:]):
        # The levels passed by the shares of words with marks, and of words equal to the one before.
        shape = [100 * (k + 1) + level for k, s in enumerate(sums) for level, share in enumerate(LEVELS)
                 if s[end] - s[start] > share * (end - start)]
        found.append(np.unique(np.append(hashes[start:end] % np.uint64(BUCKETS - 1000) + np.uint64(1000),
                                         np.array(shape, np.uint64))).astype(np.int32))
    return found


@dataclass(frozen=True)
class GradeModel:
    """``weights`` of the feature buckets and the rising ``thresholds`` between the grades 0, 1, ..."""

    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, scores: np.ndarray) -> np.ndarray:
        """P(grade > k) for every score (rows) and threshold k (columns)."""
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - scores[:, None], -500, 500)))


def fit_grades(found: list[np.ndarray], grades: np.ndarray, top: int, steps: int = 400) -> GradeModel:
    """Fits the regression by gradient descent with momentum; grades run from 0 to ``top``."""
    n = len(found)
    weights = np.zeros(BUCKETS, np.float32)
    shares = np.array([(grades > k).sum() + 0.5 for k in range(top)]) / (n + 1)
    start = np.log((1 - shares) / shares)
    if not n:
        return GradeModel(weights, np.arange(top) - 1e3)  # nothing is known against any document
    # Documents of each grade that have a feature, counted in parts to save memory.
    held = np.zeros((top + 1, BUCKETS), np.int64)
    for grade in range(top + 1):
        chosen = np.flatnonzero(grades == grade)
        for part in np.split(chosen, range(500, len(chosen), 500)):
            if len(part):
                held[grade] += np.bincount(np.concatenate([found[i] for i in part]), minlength=BUCKETS)
    count = held.sum(axis=0)
    used = np.zeros(BUCKETS, bool)
    for k in range(top):
        share = np.mean(grades > k)
        error = np.sqrt(np.maximum(count, 1) * max(share * (1 - share), 1e-12))
        used |= np.abs(held[k + 1:].sum(axis=0) - share * count) >= LEAST_EVIDENCE * error
    used &= count >= LEAST_DOCS
    names = np.flatnonzero(used)
    kept = [f[used[f]] for f in found]
    rows = np.repeat(np.arange(n), [len(f) for f in kept])
    cols = np.searchsorted(names, np.concatenate(kept))
    w = np.zeros(len(names))
    gaps = np.append(start[:1], np.log(np.maximum(np.diff(start), 1e-3)))
    moments = [np.zeros_like(w), np.zeros_like(w), np.zeros_like(gaps), np.zeros_like(gaps)]
    for step in range(1, steps + 1):
        thresholds = np.cumsum(np.append(gaps[:1], np.exp(gaps[1:])))
        scores = np.bincount(rows, w[cols], n)
        # Likelihood of the grade as the difference of two neighbouring tail probabilities.
        tail = np.hstack((np.ones((n, 1)), GradeModel(w, thresholds).above(scores), np.zeros((n, 1))))
        at = np.arange(n)
        high, low = tail[at, grades], tail[at, grades + 1]
        likelihood = np.maximum(high - low, 1e-12)
        slope = (high * (1 - high) - low * (1 - low)) / likelihood
        by_threshold = np.zeros((n, top + 2))
        by_threshold[at, grades] += high * (1 - high) / likelihood
        by_threshold[at, grades + 1] -= low * (1 - low) / likelihood
        down = by_threshold[:, 1:top + 1].sum(axis=0)  # of each threshold
        grad_gaps = np.array([down[k:].sum() * (np.exp(gaps[k]) if k else 1) for k in range(top)])
        grads = (w / 10 - np.bincount(cols, slope[rows], len(w)), grad_gaps)
        for k, (value, grad) in enumerate(((w, grads[0]), (gaps, grads[1]))):
            m, v = moments[2 * k:2 * k + 2]
            m += 0.1 * (grad - m)
            v += 0.01 * (grad * grad - v)
            value -= 0.05 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    weights[names] = w
    return GradeModel(weights, np.cumsum(np.append(gaps[:1], np.exp(gaps[1:]))))


def train_grades(docs: DataFrame, graded: DataFrame, top: int) -> GradeModel:
    """Trains on at most ``TRAINING_DOCS`` rows of ``graded`` (``doc_id``, ``grade`` from 0 to ``top``).

    Null grades are left out. The chosen rows are few by that bound, so they
    are broadcast to the scan of ``docs``.
    """
    chosen = (graded.where(F.col("grade").between(0, top) & F.col("doc_id").isNotNull())
              .select("doc_id", F.col("grade").cast("int").alias("grade"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "grade").limit(TRAINING_DOCS))

    def extract(batches):
        for batch in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("grade"),
                                              packed(features(batch.column("text")))], ["doc_id", "grade", "found"])

    rows = (docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id")
            .select("doc_id", "grade", "text").mapInArrow(extract, "doc_id long, grade int, found binary").toArrow())
    order = np.argsort(rows["doc_id"].to_numpy(), kind="stable")  # sums then do not depend on the tasks' order
    found = [np.frombuffer(f, np.int32) for f in rows["found"].to_pylist()]
    grades = rows["grade"].to_numpy()[order].astype(np.int64)
    del rows
    model = fit_grades([found[i] for i in order], grades, top)
    del found
    pa.default_memory_pool().release_unused()
    return model


def grade_documents(docs: DataFrame, model: GradeModel) -> DataFrame:
    """``doc_id``, ``expected_grade`` and ``top_probability`` (of the best grade) for every row.

    Whole texts are read. A null or empty text has no words and gets the score
    of its shape alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def grade(batches):
        fitted = shared.value
        for batch in slices(batches, "text"):
            scores = np.array([fitted.weights[f].sum(dtype=np.float64) for f in features(batch.column("text"))])
            above = fitted.above(scores)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(above.sum(axis=1)),
                                              pa.array(above[:, -1])], ["doc_id", "expected_grade", "top_probability"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(grade, "doc_id long, expected_grade double, top_probability double"))


def keep_grade(docs: DataFrame, model: GradeModel, least: float) -> DataFrame:
    """The rows of ``docs``, unchanged, whose probability of the best grade is at least ``least``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    # Plain names, as Spark takes a dot in a column's name for a field of it here.
    plain = docs.toDF(*[f"c{i}" for i in range(len(docs.columns))])
    text = plain.columns[docs.columns.index("text")]

    def choose(batches):
        fitted = shared.value
        for batch in slices(batches, text):
            scores = np.array([fitted.weights[f].sum(dtype=np.float64) for f in features(batch.column(text))])
            yield batch.filter(pa.array(fitted.above(scores)[:, -1] >= least))

    return plain.mapInArrow(choose, plain.schema).toDF(*docs.columns)
