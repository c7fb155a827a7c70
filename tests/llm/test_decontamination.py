"""Benchmark passages planted in made-up documents, whole and reworded."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from adtally.llm.decontamination import LEAST_OVERLAP, _holders, _near_passages, _possible, common_subsequence, find_leaks


def test_common_subsequence_equals_the_table_method():
    rng = np.random.default_rng(3)
    for _ in range(200):
        a, b = (rng.integers(0, 6, rng.integers(0, 30)) for _ in range(2))
        table = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1, j + 1] = table[i, j] + 1 if x == y else max(table[i, j + 1], table[i + 1, j])
        assert common_subsequence(a, b) == table[-1, -1]


def test_planted_passages_are_found_and_clean_documents_are_not(spark):
    rng = random.Random(5)
    def prose(n):
        return [rng.choice(["the", "of", "and"]) if rng.random() < 0.3 else f"w{int(rng.random() ** 3 * 8000)}"
                for _ in range(n)]
    items = [(i, " ".join(prose(rng.randint(12, 60))).capitalize() + ".") for i in range(60)]
    items += [(60, " ".join(prose(300))), (61, None), (62, "?!")]
    docs, want = [(0, None), (1, ""), (2, "... !")], {}
    for i in range(3, 1200):
        words = prose(rng.randint(1, 600))
        if i % 10 == 0:
            item = items[i // 10 % 61]
            planted = item[1].split()
            if i % 20 == 0:  # reworded: one word in ten is another
                for _ in range(len(planted) // 10):
                    planted[rng.randrange(len(planted))] = "other"
            at = rng.randint(0, len(words))
            words[at:at] = [w.upper() for w in planted] if i % 30 == 0 else planted
            want[i] = item[0]
        docs.append((i, " ".join(words)))
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(4)
    suite = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: r for r in find_leaks(df, suite).collect()}
    assert set(got) == set(want)
    assert all(want[d] in r.item_ids and r.overlap >= 0.7 for d, r in got.items())
    assert find_leaks(df.limit(0), suite).count() == find_leaks(df, suite.limit(0)).count() == 0


def test_a_passage_in_a_third_of_all_short_documents_is_found(spark):
    rng = random.Random(8)
    def prose(n):
        return [rng.choice(["the", "of", "and"]) if rng.random() < 0.3 else f"w{int(rng.random() ** 3 * 8000)}"
                for _ in range(n)]
    items = [(i, " ".join(prose(rng.randint(15, 60)))) for i in range(200)]
    docs = []
    for i in range(1500):
        words = prose(rng.randint(20, 90))
        if i % 3 == 0:
            at = rng.randint(0, len(words))
            words[at:at] = items[7][1].split()
        docs.append((i, " ".join(words)))
    got = find_leaks(spark.createDataFrame(docs, "doc_id long, text string").repartition(4),
                     spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {r.doc_id for r in got if 7 in r.item_ids} == set(range(0, 1500, 3))


def test_short_items_of_a_large_benchmark_are_found(spark):
    rng = random.Random(9)
    def prose(n):
        return [rng.choice(["the", "of", "and"]) if rng.random() < 0.5 else f"w{int(rng.random() ** 2 * 3000)}"
                for _ in range(n)]
    items = [(i, " ".join(prose(rng.randint(15, 20) if i % 2 else rng.randint(21, 60)))) for i in range(3000)]
    docs = []
    for i, item in items:
        words = prose(300)
        at = rng.randint(0, len(words))
        words[at:at] = item.split()
        docs.append((i, " ".join(words)))
    got = find_leaks(spark.createDataFrame(docs, "doc_id long, text string").repartition(4),
                     spark.createDataFrame(items, "item_id long, text string")).collect()
    missing = {i for i, _ in items} - {r.doc_id for r in got if r.doc_id in r.item_ids}
    assert not missing, f"{len(missing)} of {len(items)} planted items are missing"


def test_a_short_item_that_a_whole_passage_outweighs_is_a_candidate():
    blocks = 3 * np.eye(12, dtype=np.float32)
    blocks[5, 5] = 1  # the cosine with the item is 0.13 in the passage of eight blocks, 0.32 in two of them
    item, texts = np.eye(12, dtype=np.float32)[5:6], np.array([0, 0, 1])
    assert _near_passages(blocks, texts, item, np.array([16])).tolist() == [0, 1]
    assert _near_passages(blocks, texts, item, np.array([64])).tolist() == []


def test_only_passages_without_enough_words_of_any_item_are_left_out():
    rng = np.random.default_rng(4)
    items = [rng.integers(0, 300, rng.integers(5, 30)) for _ in range(12)]
    for _ in range(30):
        texts = np.sort(rng.integers(0, 9, 40))
        blocks = np.sort(rng.integers(0, 160, 900))
        words = rng.integers(0, 300, 900)
        left, numbers, runs, owners = _possible(words, blocks, texts, _holders(items, 300))
        long, kept = blocks // 4, set()
        for i, text in enumerate(texts):
            passage = [i, i + 1] if i + 1 < 40 and texts[i + 1] == text else [i]
            inside = words[np.isin(long, passage)]
            if any(np.isin(inside, item).sum() >= LEAST_OVERLAP * len(item) for item in items):
                kept |= set(passage)
        chosen = sorted(kept)
        assert owners.tolist() == texts[chosen].tolist()
        assert left.tolist() == words[np.isin(long, chosen)].tolist()
        assert [chosen[n // 4] * 4 + n % 4 for n in numbers.tolist()] == blocks[np.isin(long, chosen)].tolist()
        for a, b, same in zip(chosen, chosen[1:], runs[1:] == runs[:-1]):
            assert same == (b == a + 1 and texts[a] == texts[b])


def test_every_item_is_compared_with_every_passage(spark):
    rng = random.Random(12)
    def prose(n):
        return [f"w{rng.randrange(900)}" for _ in range(n)]  # none of them in a tenth of all passages
    items = [(i, " ".join(prose(rng.randint(15, 60)))) for i in range(40)]
    docs = []
    for i in range(400):
        words = prose(rng.randint(5, 300))
        if i % 4 == 0:  # between none and all of an item's words are others
            planted = items[i % 40][1].split()
            for place in rng.sample(range(len(planted)), len(planted) * (i % 7) // 7):
                planted[place] = "other"
            at = rng.randint(0, len(words))
            words[at:at] = planted
        docs.append((i, " ".join(words)))
    want = set()
    for doc, text in docs:
        words = text.split()
        for item, passage in items:
            item_words = passage.split()
            numbers = {w: n for n, w in enumerate(dict.fromkeys(item_words + words))}
            wanted = np.array([numbers[w] for w in item_words])
            for start in range(0, len(words), 64):
                part = np.array([numbers[w] for w in words[start:start + 128]])
                if common_subsequence(wanted, part) >= LEAST_OVERLAP * len(wanted):
                    want.add((doc, item))
    got = find_leaks(spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
                     spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, i) for r in got for i in r.item_ids} == want and len(want) > 40


def test_ten_thousand_long_documents_in_one_batch(spark):
    """Texts as they come from the stage before: one task reads them all."""
    words = " ".join(f"w{i * i % 5000}" for i in range(2000))
    docs = spark.range(10_000).select(F.col("id").alias("doc_id"), F.lit(words).alias("text")).coalesce(1)
    suite = spark.createDataFrame([(1, " ".join(f"w{i}" for i in range(2000, 2040))), (2, words[500:800])],
                                  "item_id long, text string")
    assert {tuple(r.item_ids) for r in find_leaks(docs, suite).collect()} == {(2,)}
