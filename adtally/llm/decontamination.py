"""Finds documents that hold passages of an evaluation benchmark, also reworded ones.

Retrieval is latent semantic: passages are TF-IDF vectors over the benchmark's
vocabulary, a randomised singular value decomposition, computed over all
passages of the corpus and the benchmark, gives their main directions, and
passages close to a benchmark item by cosine there are its candidates. Short
items are sought in short passages too, where other words do not outweigh them,
and the directions grow in number with the benchmark. A candidate counts when the item's words follow each other in it in the item's
order (longest common subsequence) and the item's answer, its last sentence, is
there too.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.llm.array_sums import PARTS, add_up, pieces
from adtally.llm.arrow_text import bare_words, packed, slices
from adtally.storage import run_dir

#: Longest passage of a benchmark item, in words; longer items are cut into several.
PASSAGE_WORDS = 64
#: Words in the smallest blocks; items are also sought in windows of two of these, or of two twice as long.
BLOCK_WORDS = 16
#: Directions kept of the decomposition for up to so many benchmark passages, and directions tried beyond them.
RANK, RANK_PASSAGES, OVERSAMPLE = 224, 256, 32
#: Words in more than this share of corpus passages do not tell by themselves that an item is there.
COMMON = 0.1
#: So many of the most frequent words are multiplied as dense columns, all others one by one.
DENSE = 1024
#: Bytes of located words that a task handles at once.
PIECE_BYTES = 1 << 19
#: Cosine from which a passage is compared word by word.
LEAST_COSINE = 0.25
#: Shares of an item's words, and of its answer's words, that must follow in order.
LEAST_OVERLAP, LEAST_ANSWER = 0.7, 0.5


@dataclass(frozen=True)
class _Benchmark:
    """Vocabulary (sorted word hashes) and, per passage, its item, words and the answer's words."""

    vocabulary: np.ndarray
    items: np.ndarray
    passages: list[np.ndarray]
    answers: list[np.ndarray]


def _read_benchmark(benchmark: DataFrame) -> _Benchmark:
    rows = benchmark.where("item_id is not null and text is not null").select("item_id", "text").toArrow()
    texts = rows["text"].to_pylist()
    offsets, _, words = bare_words(pa.array(texts, pa.string()))
    last = [re.split(r"(?<=[.?!])\s+|\n+", text.strip())[-1] for text in texts]
    tails = np.diff(bare_words(pa.array(last, pa.string()))[0])
    items, passages, answers = [], [], []
    for item, start, end, tail in zip(rows["item_id"].to_pylist(), offsets[:-1], offsets[1:], tails):
        size = -(-(end - start) // max(1, -(-(end - start) // PASSAGE_WORDS)))
        for a in range(start, end, max(1, size)):
            part = words[a:min(a + size, end)]
            answer = words[max(a, end - tail):min(a + size, end)]
            if part.any():
                items.append(item)
                passages.append(part[part != 0])
                answers.append(answer[answer != 0])
    vocabulary = np.unique(np.concatenate(passages)) if passages else np.empty(0, np.uint64)
    number = lambda found: [np.searchsorted(vocabulary, x).astype(np.int32) for x in found]
    return _Benchmark(vocabulary, np.array(items, np.int64), number(passages), number(answers))


def common_subsequence(item: np.ndarray, passage: np.ndarray) -> int:
    """Length of the longest common subsequence, with one bit of an integer per word of ``item``."""
    places: dict[int, int] = {}
    for i, word in enumerate(item.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    everything = (1 << len(item)) - 1
    free = everything
    for word in passage.tolist():
        if match := free & places.get(word, 0):
            free = (free + match | free - match) & everything
    return len(item) - free.bit_count()


def _projected(words: np.ndarray, blocks: np.ndarray, count: int, basis: np.ndarray,
               out: np.ndarray | None = None) -> np.ndarray:
    """Sums the rows of ``basis`` for the words of each block, or adds them to ``out``; ``blocks`` ascend."""
    out = np.zeros((count, basis.shape[1]), np.float32) if out is None else out
    step = 1 << 15
    for a in range(0, len(words), step):
        part = blocks[a:a + step]
        starts = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
        out[part[starts]] += np.add.reduceat(basis[words[a:a + step]], starts, axis=0)
    return out


def _windows(blocks: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Adds to each block its successor in the same text: passages that overlap by half."""
    windows = blocks.copy()
    windows[:-1] += blocks[1:]
    windows[last] = blocks[last]
    return windows


def _layout(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All words of a batch of located texts, their smallest blocks, and the text of each passage's worth of blocks."""
    sizes = [np.frombuffer(s, np.uint8) for s in batch.column("sizes").to_pylist()]
    words = np.concatenate([np.frombuffer(w, np.int32) for w in batch.column("words").to_pylist()])
    texts = np.repeat(np.arange(len(sizes)), [len(s) for s in sizes])
    return words, np.repeat(np.arange(len(texts)), np.concatenate(sizes)), texts[::PASSAGE_WORDS // BLOCK_WORDS]


def _near_passages(blocks: np.ndarray, texts: np.ndarray, items: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sorted numbers ``passage * len(items) + item`` of the candidates.

    ``blocks`` are the vectors of the smallest blocks. A passage is two
    neighbours of the ``len(texts)`` long blocks; an item close to a shorter
    window has every passage around that window as a candidate.
    """
    found = [np.empty(0, np.int64)]
    words, joined = BLOCK_WORDS, PASSAGE_WORDS // BLOCK_WORDS
    ends = np.append(texts[1:] != texts[:-1], True)[:len(texts)]
    while joined:
        chosen = np.flatnonzero(lengths <= words)
        last = np.zeros(len(blocks), bool)
        last[joined - 1::joined] = ends
        for first in range(0, len(blocks) if len(chosen) else 0, 4096):
            # One block more, as a window needs its successor.
            windows = _windows(blocks[first:first + 4097], last[first:first + 4097])[:4096]
            least = LEAST_COSINE * np.maximum(np.sqrt(np.einsum("ij,ij->i", windows, windows)), 1e-9)
            window, item = np.nonzero(windows @ items[chosen].T >= least[:, None])
            window, item = window + first, chosen[item]
            passage = window // joined
            found.append(passage * len(items) + item)
            if joined > 1:
                # A window within one long block also lies in the passage that begins a block earlier.
                inner = ((window % joined < joined - 1) | last[window]) & (passage > 0)
                inner[inner] = ~ends[passage[inner] - 1]
                found.append((passage[inner] - 1) * len(items) + item[inner])
        blocks = blocks[::2] + blocks[1::2] if joined > 1 else blocks
        words, joined = 2 * words, joined // 2
    return np.unique(np.concatenate(found))


@dataclass(frozen=True)
class _Holders:
    """The items that hold each word (``items[starts[word]:starts[word + 1]]``) and how many words each item needs."""

    starts: np.ndarray
    items: np.ndarray
    needed: np.ndarray


def _holders(telling: list[np.ndarray], size: int) -> _Holders:
    words = np.concatenate([np.unique(t) for t in telling])
    items = np.repeat(np.arange(len(telling)), [len(np.unique(t)) for t in telling])
    return _Holders(np.concatenate(([0], np.cumsum(np.bincount(words, minlength=size)))),
                    items[np.argsort(words, kind="stable")], LEAST_OVERLAP * np.array([len(t) for t in telling]))


def _possible(words: np.ndarray, blocks: np.ndarray, texts: np.ndarray,
              holders: _Holders) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Leaves out the long blocks whose passages have too few words of every item to hold it.

    Returns words, blocks and texts as ``_layout`` does, with a text for each
    run of neighbours left, and the real text of each long block.
    """
    joined, count = PASSAGE_WORDS // BLOCK_WORDS, len(holders.needed)
    long = blocks // joined
    same = np.append(texts[1:] == texts[:-1], False)[:len(texts)]
    possible = np.zeros(len(texts), bool)
    step = max(1, (1 << 22) // count)
    for first in range(0, len(texts), step):
        # One block more, as a passage needs its successor.
        start, end = np.searchsorted(long, (first, first + step + 1))
        part = words[start:end]
        sizes = holders.starts[part + 1] - holders.starts[part]
        at = np.arange(sizes.sum()) + np.repeat(holders.starts[part] - np.cumsum(sizes) + sizes, sizes)
        cells = np.repeat(long[start:end] - first, sizes) * count + holders.items[at]
        held = np.bincount(cells, minlength=(step + 1) * count).reshape(step + 1, count)
        size = min(step, len(texts) - first)
        held = held[:size] + held[1:size + 1] * same[first:first + size, None]
        possible[first:first + size] = (held >= holders.needed).any(axis=1)
    kept = possible.copy()
    kept[1:] |= possible[:-1] & same[:-1]
    chosen = np.flatnonzero(kept)
    runs = np.cumsum(np.append(True, (np.diff(chosen) > 1) | ~same[chosen[:-1]])[:len(chosen)])
    inside = kept[long]
    return (words[inside], ((np.cumsum(kept) - 1)[long] * joined + blocks % joined)[inside], runs, texts[chosen])


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_ids, overlap`` of the documents that hold benchmark items.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and
    ``text``. ``item_ids`` is the sorted list of items found, ``overlap`` the
    largest share of an item's words found in order. Null and empty texts hold
    and match nothing; case and punctuation at word edges do not matter. The
    benchmark is a fixed suite, read whole by every task; the corpus is read in
    blocks of words, all of it.
    """
    spark = docs.sparkSession
    suite = _read_benchmark(benchmark)
    if not len(suite.items):
        return spark.createDataFrame([], "doc_id long, item_ids array<long>, overlap double")
    folder = run_dir(spark, "decontamination")
    shared = spark.sparkContext.broadcast(suite)
    size = len(suite.vocabulary)

    def locate(batches):
        """Keeps of each text the benchmark's words, and how many of them each block of words has."""
        vocabulary = shared.value.vocabulary
        for batch in slices(batches, "text"):
            offsets, _, words = bare_words(batch.column("text"))
            at = np.minimum(np.searchsorted(vocabulary, words), size - 1).astype(np.int32)
            known = vocabulary[at] == words
            before = np.concatenate(([0], np.cumsum(known)))
            found, sizes = [], []
            for start, end in zip(offsets[:-1], offsets[1:]):
                found.append(at[start:end][known[start:end]])
                blocks = -(-(end - start) // PASSAGE_WORDS) * (PASSAGE_WORDS // BLOCK_WORDS)
                cuts = np.minimum(start + BLOCK_WORDS * np.arange(blocks + 1), end)
                sizes.append(np.diff(before[cuts]).astype(np.uint8))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), packed(found), packed(sizes)],
                                             ["doc_id", "words", "sizes"])

    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
     .where("text is not null and doc_id is not null")
     .mapInArrow(locate, "doc_id long, words binary, sizes binary").write.parquet(f"{folder}/words"))
    located = spark.read.parquet(f"{folder}/words")

    def count(batches):
        """How many passages hold each word, and after that how many passages there are."""
        total = np.zeros(size + 1, np.int64)
        for batch in slices(batches, "words", PIECE_BYTES):
            words, blocks, texts = _layout(batch)
            blocks //= PASSAGE_WORDS // BLOCK_WORDS
            total[:size] += np.bincount(np.unique(blocks * size + words) % size, minlength=size)
            total[size] += len(texts)
        yield from pieces(total)

    *frequency, passages = add_up(located.select("words", "sizes").mapInArrow(count, PARTS), size + 1, np.int64)
    frequency, passages = np.array(frequency, np.int64), 1 + int(passages)
    # Frequent words weigh little but never nothing: they may be those of an item that many documents hold.
    weight = (np.log(np.maximum(1, passages / (1 + frequency))) + 1).astype(np.float32)
    common = frequency > COMMON * passages + 1

    rng = np.random.default_rng(7)
    rank = int(RANK * max(1, len(suite.items) / RANK_PASSAGES) ** 0.5)
    trial = rng.standard_normal((size, min(size, rank + OVERSAMPLE))).astype(np.float32) * weight[:, None]
    top = np.sort(np.argsort(-frequency, kind="stable")[:DENSE])
    random = spark.sparkContext.broadcast((trial, top))

    def sketch(batches):
        """Adds up (passage) x (passage . random directions) over the passages of a task."""
        trial, top = random.value
        column = np.full(size, -1)
        column[top] = np.arange(len(top))
        out = np.zeros_like(trial)
        for batch in slices(batches, "words", PIECE_BYTES):
            words, blocks, texts = _layout(batch)
            blocks //= PASSAGE_WORDS // BLOCK_WORDS
            rare = column[words] < 0
            cells = blocks[~rare] * len(top) + column[words[~rare]]
            dense = np.bincount(cells, minlength=len(texts) * len(top)).reshape(len(texts), -1).astype(np.float32)
            words, blocks = words[rare], blocks[rare]
            near = dense @ trial[top]
            _projected(words, blocks, len(texts), trial, near)
            out[top] += dense.T @ near
            order = np.argsort(words, kind="stable")
            _projected(blocks[order], words[order], size, near, out)
        yield from pieces(out.astype(np.float64))

    corpus = (add_up(located.select("words", "sizes").mapInArrow(sketch, PARTS), trial.size, np.float64)
              .reshape(trial.shape) * weight[:, None])
    own = np.zeros(trial.shape)
    for passage in suite.passages:
        np.add.at(own, passage, trial[passage].sum(axis=0))
    own *= weight[:, None]
    # The benchmark weighs as much as the whole corpus, so its topics are among the main directions.
    both = own / (np.linalg.norm(own) or 1) + corpus / (np.linalg.norm(corpus) or 1)
    directions = np.linalg.svd(both, full_matrices=False)[0][:, :rank]
    basis = (directions * weight[:, None]).astype(np.float32)
    items = np.array([basis[p].sum(axis=0) for p in suite.passages])
    items /= np.maximum(np.linalg.norm(items, axis=1, keepdims=True), 1e-9)
    del corpus, own, both, directions
    pa.default_memory_pool().release_unused()
    telling = [words if common[words].all() else words[~common[words]] for words in suite.passages]
    latent = spark.sparkContext.broadcast((basis, items, _holders(telling, size)))

    def search(batches):
        suite, (basis, items, holders) = shared.value, latent.value
        lengths = np.array([len(passage) for passage in suite.passages])
        # Items as rows of equal length, filled up with a word that no passage has.
        padded = np.full((len(items), PASSAGE_WORDS), size)
        padded[np.arange(PASSAGE_WORDS) < lengths[:, None]] = np.concatenate(suite.passages)
        present = np.zeros(size + 1, bool)
        for batch in slices(batches, "sizes", 1 << 15):
            words, blocks, texts = _layout(batch)
            joined = PASSAGE_WORDS // BLOCK_WORDS
            words, blocks, texts, owners = _possible(words, blocks, texts, holders)
            near = _near_passages(_projected(words, blocks, len(texts) * joined, basis), texts, items, lengths)
            ends = np.searchsorted(blocks, np.arange(len(texts) + 1) * joined)
            passages, starts = np.unique(near // len(items), return_index=True)
            found: dict[int, dict[int, float]] = {}
            for first, candidates in zip(passages, np.split(near % len(items), starts[1:])):
                alone = first + 1 == len(texts) or texts[first + 1] != texts[first]
                passage = words[ends[first]:ends[first + (1 if alone else 2)]]
                # A common subsequence has no more words than the item has of the passage's.
                present[passage] = True
                held_words = present[padded[candidates]].sum(axis=1)
                present[passage] = False
                for item in candidates[held_words >= LEAST_OVERLAP * lengths[candidates]]:
                    wanted, answer = suite.passages[item], suite.answers[item]
                    telling = wanted[~common[wanted]]  # common words follow each other in any text
                    share = common_subsequence(wanted, passage) / len(wanted)
                    if (share >= LEAST_OVERLAP
                            and common_subsequence(telling, passage) >= LEAST_OVERLAP * len(telling)
                            and common_subsequence(answer, passage) >= LEAST_ANSWER * len(answer)):
                        held = found.setdefault(int(owners[first]), {})
                        held[int(suite.items[item])] = max(share, held.get(int(suite.items[item]), 0))
            rows = sorted(found)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").take(pa.array(rows, pa.int64())),
                pa.array([sorted(found[r]) for r in rows], pa.list_(pa.int64())),
                pa.array([max(found[r].values()) for r in rows], pa.float64())], ["doc_id", "item_ids", "overlap"])

    return located.mapInArrow(search, "doc_id long, item_ids array<long>, overlap double")
