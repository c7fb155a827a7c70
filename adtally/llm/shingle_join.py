"""Links documents whose word shingles overlap: an exact Jaccard self-join.

The join is a product of the sparse document-by-shingle matrix with its
transpose, cut into blocks of documents:

1. Every document becomes a set of 64-bit shingle hashes. Equal sets are one
   matrix row from here on, however many copies there are.
2. Shingles are put in one global order: first those of one document only, the
   most frequent ones last. Two sets with Jaccard similarity t share one of
   their first n - ceil(t * n) + 1 shingles in any such order, so only these
   columns decide which rows can meet.
3. Rows that share such a column, and whose sizes allow the similarity, are laid
   out in blocks of similar documents; the overlap counts of each pair of
   blocks are accumulated by matrix products, which settles every pair exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.llm.arrow_text import ascii_words, packed, slices, word_hashes
from adtally.llm.components import connected_components
from adtally.storage import run_dir

#: Shingles in more documents than this are put last in the global order, rarest first ...
FREQUENT = 32
#: ... for the so many most frequent of them; this bounds what each task is sent. Order affects speed only.
RANKED = 1 << 20
#: Least and most bits, as powers of two, of the map of shingles that more than one document has.
MAP_BITS = 27, 30
#: Bytes of text for each bit of that map. A map with more than 80 percent of its bits set no longer
#: tells documents that share nothing, and all their first shingles are shuffled.
TEXT_BYTES_PER_BIT = 20
#: Up to so many documents that may be linked are sent to all tasks, so that the other texts are not shuffled.
SENT_DOCS = 1 << 20
#: Documents, and shingles, that a block holds on average at most.
BLOCK_DOCS, BLOCK_SHINGLES = 256, 256 * 600

_MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * _MIX
    return h ^ (h >> np.uint64(29))


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """Sorted distinct hashes of the ``words``-word shingles of each text.

    A text with fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    offsets, tokens = ascii_words(texts)
    hashes = word_hashes(tokens)
    rolled = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
    for k in range(words):
        rolled = _mixed(rolled) + hashes[k:k + len(rolled)]
    rolled = _mixed(rolled)
    sets = []
    for start, end in zip(offsets[:-1], offsets[1:]):
        if end - start >= words:
            sets.append(np.unique(rolled[start:end - words + 1]))
        else:
            h = np.zeros(min(1, end - start), np.uint64)
            for k in range(start, end):
                h = _mixed(h) + hashes[k]
            sets.append(_mixed(h + np.uint64(end - start)))
    return sets


def _gaps(keys: np.ndarray) -> np.ndarray:
    """Bytes of the steps between sorted 32-bit keys, the lowest bytes of all steps first.

    Steps are small, so the higher bytes are runs of zeros, which the shuffle's compression removes.
    """
    return np.diff(keys, prepend=np.uint32(0)).view(np.uint8).reshape(-1, 4).T.ravel()


def _from_gaps(data: bytes) -> np.ndarray:
    """The keys that ``_gaps`` encoded."""
    steps = np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view(np.uint32).ravel()
    return np.cumsum(steps, dtype=np.uint32)


def _map_bits(docs: DataFrame) -> int:
    """Size of the map of shared shingles for these texts, as a power of two."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return min(max(MAP_BITS[0], (size // TEXT_BYTES_PER_BIT).bit_length()), MAP_BITS[1])


def _by_range(keys: np.ndarray, ranges: int) -> Iterator[tuple[int, int, int]]:
    """Cuts sorted 32-bit keys into ``ranges`` (a power of two) equal ranges of values: range, start, stop."""
    edges = np.arange(1, ranges, dtype=np.uint64) << np.uint64(33 - ranges.bit_length())
    cuts = [0, *np.searchsorted(keys, edges), len(keys)]
    for r, (start, stop) in enumerate(zip(cuts[:-1], cuts[1:])):
        if stop > start:
            yield r, int(start), int(stop)


@dataclass(frozen=True)
class _Order:
    """The global order of shingles, known by the upper halves of their hashes.

    ``shared`` has a bit for every few keys, set if several documents have one
    of them, 2 ** ``bits`` in all; ``keys`` are the most frequent ones, sorted, with
    their ``ranks``.
    """

    shared: np.ndarray
    bits: int
    keys: np.ndarray
    ranks: np.ndarray

    def place(self, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A number per shingle that rises in the global order, and whether another document may have it."""
        upper = (shingles >> np.uint64(32)).astype(np.uint32)
        bit = upper >> np.uint32(32 - self.bits)
        shared = (self.shared[bit >> np.uint32(3)] >> (bit & np.uint32(7)).astype(np.uint8) & 1).astype(bool)
        order = shingles >> np.uint64(2)
        order[shared] |= np.uint64(1 << 62)
        if len(self.keys) and len(shingles):
            at = np.minimum(np.searchsorted(self.keys, upper), len(self.keys) - 1)
            late = self.keys[at] == upper
            order[late] = (np.uint64(1 << 63) | (self.ranks[at[late]] << np.uint64(40))
                           | (shingles[late] & np.uint64((1 << 40) - 1)))
        return order, shared


def _global_order(docs: DataFrame, words: int, ranges: int, folder: str) -> _Order:
    """Counts the documents of every shingle, range by range of the hash."""
    map_bits = _map_bits(docs)

    def count(batches):
        held: list[np.ndarray] = []

        def flush():
            keys, counts = np.unique(np.concatenate(held), return_counts=True)
            held.clear()
            cuts = list(_by_range(keys, ranges))
            return pa.RecordBatch.from_arrays([
                pa.array([r for r, _, _ in cuts], pa.int32()),
                packed([_gaps(keys[a:b]) for _, a, b in cuts]),
                packed([np.minimum(counts[a:b], 255).astype(np.uint8) if counts[a:b].max() < 256
                        else counts[a:b].astype(np.uint32) for _, a, b in cuts])], ["r", "keys", "counts"])

        for batch in slices(batches, "text"):
            held.append((np.concatenate(shingle_sets(batch.column("text"), words))
                         >> np.uint64(32)).astype(np.uint32))
            if sum(map(len, held)) > 8 << 20:
                yield flush()
        if sum(map(len, held)):
            yield flush()

    def total(table):
        keys, counts = [], []
        for k, c in zip(table["keys"].to_pylist(), table["counts"].to_pylist()):
            keys.append(_from_gaps(k))
            counts.append(np.frombuffer(c, np.uint8 if len(c) * 4 == len(k) else np.uint32).astype(np.int64))
        key, at = np.unique(np.concatenate(keys), return_inverse=True)
        n = np.bincount(at, np.concatenate(counts)).astype(np.int64)
        width = (1 << map_bits) // ranges
        bits = np.zeros(width, bool)
        bits[(key[n > 1] >> np.uint32(32 - map_bits)) % width] = True
        often = n > FREQUENT
        return pa.table({"r": table["r"][:1], "bits": packed([np.packbits(bits, bitorder="little")]),
                         "keys": packed([key[often]]), "counts": packed([n[often]])})

    def listed(batches):
        for batch in batches:
            for k, c in zip(batch.column("keys").to_pylist(), batch.column("counts").to_pylist()):
                yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(k, np.uint32).astype(np.int64)),
                                                  pa.array(np.frombuffer(c, np.int64))], ["key", "n"])

    (docs.select("text").mapInArrow(count, "r int, keys binary, counts binary")
     .groupBy("r").applyInArrow(total, "r int, bits binary, keys binary, counts binary")
     .write.parquet(f"{folder}/frequencies"))
    ranked = docs.sparkSession.read.parquet(f"{folder}/frequencies")
    shared = np.zeros((ranges, (1 << map_bits) // ranges // 8), np.uint8)
    for r, bits in zip(*ranked.select("r", "bits").toArrow().to_pydict().values()):
        shared[r] = np.frombuffer(bits, np.uint8)
    found = ranked.mapInArrow(listed, "key long, n long").orderBy(F.desc("n"), "key").limit(RANKED).toArrow()
    keys = found["key"].to_numpy().astype(np.uint32)
    order = np.argsort(keys)
    return _Order(shared.ravel(), map_bits, keys[order], (len(keys) - 1 - order).astype(np.uint64))


def _signatures(docs: DataFrame, words: int, percent: int, order) -> DataFrame:
    """Per document its set size, two hashes of the set and those of its first shingles that others may have."""

    def sign(batches):
        for batch in slices(batches, "text"):
            sets = shingle_sets(batch.column("text"), words)
            prefixes = []
            for s in sets:
                places, shared = order.value.place(s)
                keep = len(s) - (percent * len(s) + 99) // 100 + 1
                if len(s) > keep:
                    shared &= places <= np.partition(places, keep - 1)[keep - 1]
                prefixes.append(places[shared])
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([int(s.sum(dtype=np.uint64).view(np.int64)) for s in sets], pa.int64()),
                pa.array([int(_mixed(s).sum(dtype=np.uint64).view(np.int64)) for s in sets], pa.int64()),
                packed(prefixes)], ["doc_id", "n", "f1", "f2", "prefix"])

    return docs.mapInArrow(sign, "doc_id long, n long, f1 long, f2 long, prefix binary")


def _shared_columns(rows: DataFrame, percent: int, ranges: int) -> DataFrame:
    """``col, row, n`` for prefix shingles that rows of compatible sizes share."""

    def scatter(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            prefixes = [np.frombuffer(p, np.uint64) for p in batch.column("prefix").to_pylist()]
            counts = [len(p) for p in prefixes]
            keys = np.concatenate(prefixes)
            if not len(keys):
                continue
            spread = (_mixed(keys) >> np.uint64(32)).astype(np.uint32)
            order = np.argsort(spread, kind="stable")
            keys, spread = keys[order], spread[order]
            ids, sizes = (np.repeat(np.asarray(batch.column(c)), counts)[order] for c in ("row", "n"))
            cuts = list(_by_range(spread, ranges))
            yield pa.RecordBatch.from_arrays(
                [pa.array([r for r, _, _ in cuts], pa.int32()),
                 *(packed([x[a:b] for _, a, b in cuts]) for x in (keys, ids, sizes.astype(np.uint32)))],
                ["r", "keys", "ids", "sizes"])

    def meet(table):
        keys, ids, sizes = (np.concatenate([np.frombuffer(x, kind) for x in table[c].to_pylist()])
                            for c, kind in (("keys", np.uint64), ("ids", np.int64), ("sizes", np.uint32)))
        order = np.lexsort((sizes, keys))
        keys, ids, sizes = keys[order], ids[order], sizes[order].astype(np.int64)
        near = (keys[1:] == keys[:-1]) & (100 * sizes[:-1] >= percent * sizes[1:])
        keep = np.append(near, False) | np.insert(near, 0, False) if len(keys) else near
        return pa.table({"col": keys[keep].view(np.int64), "row": ids[keep], "n": sizes[keep]})

    return (rows.select("row", "n", "prefix")
            .mapInArrow(scatter, "r int, keys binary, ids binary, sizes binary")
            .groupBy("r").applyInArrow(meet, "col long, row long, n long"))


def _meetings(shared: DataFrame) -> DataFrame:
    """``x, y, row``: the pairs of blocks in which each row has to be compared.

    Rows that share columns get the same label where two rounds of minima find
    it; a label's rows are dealt over as many blocks as their sizes call for.
    """
    label = shared.groupBy("row").agg(F.min("col").alias("l"), F.first("n").alias("n"))
    by_col = (shared.join(label.select("row", "l"), "row").groupBy("col").agg(F.min("l").alias("l")))
    label = (shared.join(by_col, "col").groupBy("row").agg(F.min("l").alias("l"), F.first("n").alias("n")))
    sizes = label.groupBy("l").agg(F.greatest(F.ceil(F.count("*") / BLOCK_DOCS),
                                              F.ceil(F.sum("n") / BLOCK_SHINGLES)).alias("blocks"))
    blocks = label.join(sizes, "l").select(
        "row", F.xxhash64("l", F.pmod(F.xxhash64("row"), "blocks")).alias("block"))
    placed = shared.select("col", "row").join(blocks, "row")
    met = placed.groupBy("col").agg(F.collect_set("block").alias("others"))
    return (placed.join(met, "col").select("row", "block", F.explode("others").alias("other"))
            .select(F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y"),
                    "row", "block").distinct())


def _products(percent: int):
    """Compares the rows of two blocks: linked rows, their copies, and a forest that joins them."""

    def multiply(table):
        rows, blocks, copies = (table[c].to_numpy() for c in ("row", "block", "copies"))
        sets = [np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()]
        sizes = np.array([len(s) for s in sets])
        at = np.repeat(np.arange(len(sets)), sizes)
        _, column, df = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        shared = df[column] > 1
        at, column = at[shared], column[shared]
        order = np.argsort(column, kind="stable")
        at, column = at[order], column[order]
        column = np.cumsum(np.insert(column[1:] != column[:-1], 0, False)) if len(column) else column
        overlap = np.zeros((len(sets), len(sets)), np.float32)
        width = 4096
        for first in range(0, int(column[-1]) + 1 if len(column) else 0, width):
            a, b = np.searchsorted(column, (first, first + width))
            part = np.zeros((len(sets), width), np.float32)
            part[at[a:b], column[a:b] - first] = 1
            overlap += part @ part.T
        union = sizes[:, None] + sizes[None, :] - overlap
        linked = 100 * overlap.astype(np.float64) >= percent * union.astype(np.float64)
        np.fill_diagonal(linked, False)
        if table["x"][0].as_py() != table["y"][0].as_py():
            linked &= blocks[:, None] != blocks[None, :]
        links = linked @ copies
        root = np.arange(len(sets))
        for i in np.flatnonzero(linked.any(axis=1)):
            reached = np.unique(root[np.append(np.flatnonzero(linked[i]), i)])
            root[np.isin(root, reached)] = reached[0]
        keep = links > 0
        return pa.table({"row": rows[keep], "to": rows[root[keep]], "links": links[keep].astype(np.int64)})

    return multiply


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups documents linked by similar word shingles.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.
    Two documents are linked when 100 * |A and B| >= percent * |A or B| for
    their sets of ``words``-word shingles (A-Z lower-cased, words split at
    ASCII white space; fewer words form one shingle). Returns, per row,

    - ``doc_id``, ``n_shingles`` (set size),
    - ``component_id``: smallest doc_id reachable over links, itself included,
    - ``n_links``: other documents linked directly.

    Null, empty and blank texts have no shingles and link with nothing. A null
    ``doc_id`` never links. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "shingle-join")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ranges = 1 << min(15, max(3, (docs.rdd.getNumPartitions() - 1).bit_length()))

    order = spark.sparkContext.broadcast(_global_order(docs, words, ranges, folder))
    _signatures(docs, words, percent, order).write.parquet(f"{folder}/signatures")
    signed = spark.read.parquet(f"{folder}/signatures")

    same = ["n", "f1", "f2"]
    rows = (signed.where("n > 0 and doc_id is not null").groupBy(*same)
            .agg(F.min("doc_id").alias("row"), F.count("*").alias("copies")))
    rows.write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")

    first = signed.join(rows.select(F.col("row").alias("doc_id"), F.col("row")), "doc_id")
    _shared_columns(first, percent, ranges).write.parquet(f"{folder}/shared")
    shared = spark.read.parquet(f"{folder}/shared")

    def resolve(batches):
        for batch in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), packed(shingle_sets(batch.column("text"), words))],
                ["row", "shingles"])

    shared.select(F.col("row").alias("doc_id")).distinct().write.parquet(f"{folder}/wanted")
    wanted = spark.read.parquet(f"{folder}/wanted")
    if wanted.count() <= SENT_DOCS:
        wanted = F.broadcast(wanted)
    sets = (docs.join(wanted, "doc_id", "left_semi").mapInArrow(resolve, "row long, shingles binary")
            .join(rows.select("row", "copies"), "row"))
    (_meetings(shared).join(sets, "row").groupBy("x", "y")
     .applyInArrow(_products(percent), "row long, to long, links long")
     .write.parquet(f"{folder}/links"))
    links = spark.read.parquet(f"{folder}/links")

    found = (rows.join(connected_components(links.select("row", "to"), folder)
                       .withColumnRenamed("node", "row"), "row", "left")
             .join(links.groupBy("row").agg(F.sum("links").alias("links")), "row", "left")
             .select(*same, F.coalesce("component", "row").alias("component"),
                     (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")))
    matched = F.col("component").isNotNull() & F.col("doc_id").isNotNull()
    return (signed.select("doc_id", *same).join(found, same, "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.when(matched, F.col("component")).otherwise(F.col("doc_id")).alias("component_id"),
                    F.when(matched, F.col("links")).otherwise(F.lit(0).cast("long")).alias("n_links")))
