"""Spelling variants against a comparison of all words with all others. All words are made up."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from adtally.llm.spelling import pivotal_grams, spelling_variants


def near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(a == b[:i] + b[i + 1:] for i in range(len(b)))


def plain(counts: dict[str, int]) -> dict[str, tuple]:
    forms, links = {}, {}
    for word, n in counts.items():
        others = [w for w in counts if near(word, w)]
        links[word] = len(others)
        best = min(others, key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best and counts[best] >= 2 * n else None
    def root(word):
        return root(forms[word]) if forms[word] else word
    return {w: (forms[w], root(w), n, links[w], counts.get(forms[w])) for w, n in counts.items()}


def result(docs) -> dict[str, tuple]:
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling_variants(docs).collect()}


def test_all_near_words_are_found(spark):
    rng = random.Random(5)
    words = {"".join(rng.choices("abcñé", k=rng.randrange(5, 8))) for _ in range(1500)}
    counts = {w: rng.choice([3, 4, 7, 15, 40, 90]) for w in words}
    texts = [" ".join([w] * n) for w, n in counts.items()]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").repartition(5)
    assert result(docs) == plain(counts)


def test_odd_texts(spark):
    texts = [None, "", "1234 !?", "colour " * 50 + "COLOUR Colour", "color color; color", "colur-colur_colur",
             "tiny tiny tiny tiny", "aaaaaa aaaaaa aaaaaa", "aaaaa " * 9, "Été été ÉTÉS ÉTÉS ÉTÉS étés", "word" * 50_000]
    rows = [(t, 1, "x") for t in [*texts, texts[4]]]
    docs = spark.createDataFrame(rows, "text string, n int, word string")
    assert result(docs) == plain({"colour": 52, "color": 6, "colur": 3, "aaaaaa": 3, "aaaaa": 9})
    assert result(docs.limit(0)) == {}
    with pytest.raises(ValueError):
        spelling_variants(docs, least_chars=3)


def test_pivots_are_the_rarest_pair_without_a_common_letter():
    rng = random.Random(7)
    for _ in range(500):
        word = "".join(rng.choices("abcd", k=rng.randrange(4, 10)))
        grams = sorted({word[i:i + 2] for i in range(len(word) - 1)})
        rank = dict(zip(rng.sample(grams, len(grams)), range(len(grams))))
        prefix, (a, b), last = pivotal_grams(word, rank)
        ranks = [rank[word[i:i + 2]] for i in range(len(word) - 1)]
        assert last == sorted(ranks)[2] and prefix == [i for i, r in enumerate(ranks) if r <= last]
        assert b - a >= 2 and {a, b} <= set(prefix)
        assert ranks[a] + ranks[b] == min(ranks[i] + ranks[j] for i in prefix for j in prefix if j - i >= 2)


def test_words_of_repeated_letters_count_once_each(spark):
    counts = Counter({"abababab": 30, "ababababa": 3, "babababa": 8, "bababab": 4})
    docs = spark.createDataFrame([(" ".join(counts.elements()),)], "text string")
    assert result(docs) == plain(counts)
