"""Shingle join against a brute-force comparison of all pairs."""

from __future__ import annotations

import random
import re
import zlib

import numpy as np
from pyspark.sql import functions as F

from adtally.llm import shingle_join
from adtally.llm.components import connected_components
from adtally.llm.shingle_join import similar_documents


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+",
                       "".join(c.lower() if c.isascii() else c for c in text or ""))
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def brute_force(docs):
    sets = {d: _shingles(t) for d, t in docs}
    parent = {d: d for d in sets}
    links = dict.fromkeys(sets, 0)

    def root(d):
        while parent[d] != d:
            d = parent[d]
        return d

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                links[a] += 1
                links[b] += 1
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {(d, len(sets[d]), root(d), links[d]) for d in sets}


def _family(rng, vocabulary, size, length, edits):
    base = [rng.choice(vocabulary) for _ in range(length)]
    out = []
    for _ in range(size):
        words = list(base)
        for _ in range(rng.randint(0, edits)):
            words[rng.randrange(length)] = rng.choice(vocabulary)
        out.append(" ".join(words))
    return out


def _documents(seed):
    """Made-up texts: copies, families around the threshold, a passage that many share, odd rows."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    passage = " ".join(rng.choice(vocabulary) for _ in range(60))
    texts = [None, "", " \t\n", "one two", "One  TWO", "one two three four", " ", "Ä b c d e", "ä b c d e"]
    texts += ["the same text in many copies of one long row"] * 40
    for length in (12, 40, 120, 300):
        texts += _family(rng, vocabulary, 25, length, max(2, length // 25))
    texts += [passage + " " + " ".join(rng.choice(vocabulary) for _ in range(rng.randint(5, 80)))
              for _ in range(80)]
    texts += [" ".join(rng.choice(vocabulary) for _ in range(5000))]
    rng.shuffle(texts)
    return list(enumerate(texts, 100))


def _result(df):
    return {tuple(r) for r in df.select("doc_id", "n_shingles", "component_id", "n_links").collect()}


def test_links_equal_brute_force(spark):
    docs = _documents(1)
    df = spark.createDataFrame(docs, "doc_id long, text string").withColumn("n", F.lit("clash"))
    assert _result(similar_documents(df.repartition(5))) == brute_force(docs)


def test_many_small_blocks_give_the_same_links(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "BLOCK_DOCS", 4)
    monkeypatch.setattr(shingle_join, "FREQUENT", 3)
    docs = _documents(2)
    df = spark.createDataFrame(docs, "doc_id long, text string")
    assert _result(similar_documents(df)) == brute_force(docs)


def test_empty_table_and_repeated_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert similar_documents(empty).count() == 0
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (2, "a b c d e f"), (None, "a b c d e f")]
    got = similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.component_id) for r in got if r.doc_id) == [(1, 1), (1, 1), (2, 1)]
    assert [r.component_id for r in got if r.doc_id is None] == [None]


def test_components_of_a_long_chain_and_a_star(spark, tmp_path):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(3, 3)]
    found = connected_components(spark.createDataFrame(edges, "x long, y long"), str(tmp_path))
    got = {r.node: r.component for r in found.collect()}
    assert got == {**{i: 100 for i in range(100, 161)}, 7: 7, **{i: 7 for i in range(200, 260)}}


def test_the_map_of_shared_shingles_grows_with_the_texts(spark):
    """A map that fills up lets the first shingles of all documents into the shuffle."""
    def bits(megabytes):
        return shingle_join._map_bits(spark.range(megabytes).select(F.repeat(F.lit("x"), 1 << 20).alias("text")))

    assert bits(0) == bits(1000) == 27
    assert bits(10_000) == 29
    assert bits(1_000_000) == 30


def test_shingle_keys_are_shuffled_as_small_steps():
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 32, 1 << 20).astype(np.uint32))
    sent = shingle_join._gaps(keys).tobytes()
    assert (shingle_join._from_gaps(sent) == keys).all()
    assert len(zlib.compress(sent, 1)) < 0.6 * len(zlib.compress(keys.tobytes(), 1))
