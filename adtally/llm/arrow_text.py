"""Arrow helpers shared by the text operators: byte-bounded slices, words and packed arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

#: Text handled at once by a task, so that its temporary arrays stay small.
SLICE_BYTES = 2 << 20


def slices(batches: Iterable[pa.RecordBatch], column: str,
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts batches so that ``column`` holds about ``limit`` bytes; a longer single text stays whole.

    After the last one, memory that Arrow has set aside goes back to the system,
    as Spark keeps a task's process for later ones.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        ends = np.cumsum(np.asarray(sizes, dtype=np.int64))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop
    pa.default_memory_pool().release_unused()


def ascii_words(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Lower-cased (A-Z) words split at ASCII white space.

    Returns the words' offsets per text (one more than texts) and the words as
    a dictionary array. Null, empty and blank texts have no words.
    """
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    lists = pc.ascii_split_whitespace(trimmed)
    counts = np.asarray(pc.list_value_length(lists), dtype=np.int64)
    words = lists.flatten()
    blank = np.asarray(pc.equal(pc.binary_length(trimmed), 0))
    if blank.any():
        words = words.filter(pc.greater(pc.binary_length(words), 0))
        counts[blank] = 0
    return np.concatenate(([0], np.cumsum(counts))), words.dictionary_encode()


def word_hashes(words: pa.DictionaryArray) -> np.ndarray:
    """A 64-bit hash per word; the same word hashes alike in every process."""
    if not len(words):
        return np.empty(0, np.uint64)
    distinct = pd.util.hash_array(words.dictionary.to_numpy(zero_copy_only=False), categorize=False)
    return distinct[np.asarray(words.indices)]


def packed(parts: list[np.ndarray]) -> pa.Array:
    """One binary cell per NumPy array."""
    return pa.array([part.tobytes() for part in parts], pa.binary())


def bare_words(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray, np.ndarray]:
    """Lower-case words (all letters), their offsets per text, and a hash of each without edge punctuation.

    A word of punctuation alone has the hash 0.
    """
    offsets, words = ascii_words(pc.utf8_lower(texts))
    bare = pc.replace_substring_regex(words.dictionary, r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$", "")
    hashes = pd.util.hash_array(bare.to_numpy(zero_copy_only=False), categorize=False)
    hashes[np.asarray(pc.equal(pc.binary_length(bare), 0), dtype=bool)] = 0
    return offsets, words, hashes[np.asarray(words.indices)]
