"""Groups spelling variants: words that differ by one letter from a more frequent word.

Words one edit apart are found through pivotal grams. The bigrams of a word are
ordered from rare to frequent; its first three are its prefix, and the two of
them that share no letter and are rarest together are its pivots. One edit
spoils at most one pivot, so the other one stands in the prefix of each near
word whose prefix reaches at least as far in that order. The edit lies in one
half of the letters before or after that bigram, and all other letters are the
same and equally far from the word's start or end. Words meet only if these
agree, so few pairs are left to verify.
"""

from __future__ import annotations

import re
from collections import Counter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.llm.arrow_text import slices
from adtally.storage import run_dir

#: Latin letters with the accents of western European languages: at most 90 lower-case ones, so 8,100 bigrams.
WORD = re.compile("[A-Za-zÀ-ÿ]+")
#: Distinct words that a task counts before it hands them on.
WORDS_AT_ONCE = 1 << 19


def word_counts(docs: DataFrame) -> DataFrame:
    """``word, n``: how often each word occurs in the column ``text``, with A to Z in lower case."""
    def count(batches):
        seen: Counter[str] = Counter()
        for batch in slices(batches, "text"):
            for text in pc.ascii_lower(batch.column("text")).to_pylist():
                seen.update(WORD.findall(text or ""))
            if len(seen) > WORDS_AT_ONCE:
                yield _counted(seen)
                seen.clear()
        yield _counted(seen)

    return (docs.select(F.col("text").cast("string").alias("text")).mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def _counted(seen: Counter[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())],
                                      ["word", "n"])


def pivotal_grams(word: str, rank: dict[str, int]) -> tuple[list[int], tuple[int, int], int]:
    """Places of the prefix's bigrams and of the two pivots, and the highest rank in the prefix.

    ``rank`` orders all bigrams from rare to frequent. Bigrams that repeat the
    last one of the prefix belong to it. The word has four letters at least.
    """
    ranks = [rank[word[p:p + 2]] for p in range(len(word) - 1)]
    last = sorted(ranks)[2]
    prefix = [p for p, r in enumerate(ranks) if r <= last]
    # Dynamic programming from left to right: the rarest bigram that ends before each one, then the best pair.
    pair, before, waiting = None, None, iter(prefix)
    following = next(waiting)
    for place in prefix:
        while following <= place - 2:
            before = min(before or (ranks[following], following), (ranks[following], following))
            following = next(waiting)
        if before:
            found = (before[0] + ranks[place], before[1], place)
            pair = min(pair or found, found)
    return prefix, pair[1:], last


def unchanged_parts(word: str, place: int, longer: int = 0) -> set[str]:
    """What one edit may leave of a word besides its bigram at ``place``, with a bar for the letters left out.

    The edit lies in either half of the letters before or after the bigram.
    Halves are cut as in a word with so many letters more.
    """
    end, size = place + 2, len(word)
    before, after = max(0, place + longer), max(0, size - end + longer)
    return {word[:end + after // 2] + "|", word[:end] + "|" + word[size - (after - after // 2):],
            word[:before // 2] + "|" + word[place:], "|" + word[max(0, place - (before - before // 2)):]}


def _near_words(words: DataFrame, folder: str) -> DataFrame:
    """``word, near, near_n`` for all pairs of words exactly one edit apart, in both directions."""
    grams = F.transform(F.sequence(F.lit(1), F.char_length("word") - 1), lambda i: F.substring("word", i, 2))
    counts = words.select(F.explode(grams).alias("gram")).groupBy("gram").count().collect()
    rank = {row.gram: i for i, row in enumerate(sorted(counts, key=lambda row: (row["count"], row.gram)))}

    def parts(batches):
        """One row per unchanged part, for a word's pivots and for its prefix."""
        for batch in batches:
            rows, found, pivots, lasts = [], [], [], []
            for row, word in enumerate(batch.column("word").to_pylist()):
                prefix, pair, last = pivotal_grams(word, rank)
                own = set().union(*(unchanged_parts(word, place) for place in pair))
                other = set().union(*(unchanged_parts(word, place, n) for place in prefix for n in (-1, 0, 1)))
                size = len(own) + len(other)
                found += [*own, *other]
                pivots += [True] * len(own) + [False] * len(other)
                rows += [row] * size
                lasts += [last] * size
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).take(pa.array(rows, pa.int64())) for c in ("word", "n")),
                 pa.array(found, pa.string()), pa.array(pivots, pa.bool_()), pa.array(lasts, pa.int32())],
                ["word", "n", "part", "pivot", "last"])

    # Written, so that Spark knows their size: it is many times that of the words.
    (words.mapInArrow(parts, "word string, n long, part string, pivot boolean, last int")
     .write.parquet(f"{folder}/parts"))
    found = words.sparkSession.read.parquet(f"{folder}/parts")
    own = found.where("pivot").drop("pivot")
    other = found.where("not pivot").select(
        "part", F.col("word").alias("near"), F.col("n").alias("near_n"), F.col("last").alias("near_last"))
    lengths = F.char_length("word") - F.char_length("near")
    # The verifying distance comes last, as it costs most.
    pairs = own.join(other, (own.part == other.part) & (own["last"] <= other.near_last)
                     & lengths.between(-1, 1) & (F.levenshtein("word", "near", 1) == 1))
    there, back = F.struct("word", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("word").alias("near"),
                                                               F.col("n").alias("near_n"))
    return pairs.select(F.explode(F.array(there, back)).alias("pair")).select("pair.*").distinct()


def _ends(steps: DataFrame, folder: str) -> DataFrame:
    """Follows the steps ``word, form`` to their ends: ``word, root``. Each round doubles the distance covered."""
    spark, number = steps.sparkSession, 0
    reached = steps.select("word", F.col("form").alias("root"), F.lit(True).alias("moved"))
    while True:
        reached.write.parquet(f"{folder}/roots-{number}")
        reached = spark.read.parquet(f"{folder}/roots-{number}")
        if reached.where("moved").isEmpty():
            return reached.drop("moved")
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        reached = (reached.join(further, "root", "left")
                   .select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        number += 1


def spelling_variants(docs: DataFrame, least_chars: int = 5, least_count: int = 3, times: float = 2) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for the words of the column ``text``.

    Words are runs of Latin letters, compared with A to Z in lower case; those
    with fewer than ``least_chars`` letters (4 or more) or ``least_count``
    occurrences are left out. ``n_near`` counts the words that differ by one
    letter inserted, deleted or replaced. The most frequent of them (of equally
    frequent ones the first in code-point order) is the word's ``form`` if it
    occurs ``times`` as often or more, else null. ``root`` is where the forms
    lead to, the word itself if it has none.

    Null and empty texts have no words, repeated rows count each time, and
    other columns are ignored. No table of texts or words passes through the driver.
    """
    if least_chars < 4 or times <= 1:
        raise ValueError("words need 4 letters at least, and forms must be more frequent than their variants")
    spark = docs.sparkSession
    folder = run_dir(spark, "spelling")
    (word_counts(docs).where((F.char_length("word") >= least_chars) & (F.col("n") >= least_count))
     .write.parquet(f"{folder}/words"))
    words = spark.read.parquet(f"{folder}/words")
    near = (_near_words(words, folder).groupBy("word")
            .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best")))
    frequent = -F.col("best.n") >= F.col("n") * times
    (words.join(near, "word", "left")
     .select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
             F.when(frequent, F.col("best.near")).alias("form"), F.when(frequent, -F.col("best.n")).alias("form_n"))
     .write.parquet(f"{folder}/forms"))
    forms = spark.read.parquet(f"{folder}/forms")
    roots = _ends(forms.where("form is not null").select("word", "form"), folder)
    return (forms.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
