"""Extracts the main text of web pages with a linear-chain conditional random field.

A page is a chain of leaf blocks, each main text or not. Weights on features
of a block (its ancestor tags and their names, length, links, punctuation) and
on pairs of neighbouring labels give every labelling of the chain a
probability; training raises that of the labelled pages, and the Viterbi
algorithm finds the most probable labelling of a new one.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.llm.arrow_text import slices
from adtally.llm.html_blocks import Block, blocks
from adtally.llm.labelled_pages import labelled_page

BUCKETS = 1 << 16
TRAINING_PAGES = 600


@lru_cache(1 << 16)
def _bucket(name: str) -> int:
    return zlib.crc32(name.encode()) % BUCKETS


def _features(chain: list[Block]) -> list[list[int]]:
    """Buckets of each block's features."""
    found = []
    for block in chain:
        size = len(block.text)
        own = block.tags[-1] if block.tags else ""
        names = [f"in {t}" for t in set(block.tags)] + [f"named {n}" for n in block.names]
        names += [f"tag {own}", f"size {min(8, size.bit_length())}", f"links {round(4 * block.link_chars / size)}",
                  f"end {block.text[-1] in '.!?:;'}", f"mark {block.text[0] in '©|»'}", f"{own} {size > 80}", "any"]
        found.append([_bucket(n) for n in names])
    return found


@dataclass(frozen=True)
class ChainModel:
    """``weights`` by feature and label (1: main text); ``moves`` by label and next label."""

    weights: np.ndarray
    moves: np.ndarray

    def scores(self, found: list[list[int]]) -> np.ndarray:
        return np.array([self.weights[f].sum(axis=0) for f in found])

    def decode(self, found: list[list[int]]) -> list[int]:
        """The most probable labels of a chain."""
        if not found:
            return []
        (a, b), *rest = self.scores(found).tolist()
        (stay0, up), (down, stay1) = self.moves.tolist()
        back = []
        for x, y in rest:
            back.append((int(b + down > a + stay0), int(b + stay1 > a + up)))
            a, b = x + max(a + stay0, b + down), y + max(a + up, b + stay1)
        labels = [int(b > a)]
        for step in reversed(back):
            labels.append(step[labels[-1]])
        return labels[::-1]


def train_chain(pages: list[tuple[list[list[int]], list[int]]], rounds: int = 6) -> ChainModel:
    """Fits the field by stochastic gradient ascent on the probability of the given labels."""
    model = ChainModel(np.zeros((BUCKETS, 2)), np.zeros((2, 2)))
    seen = np.full((BUCKETS, 1), 1e-2)
    for _ in range(rounds):
        for found, labels in pages:
            if not found:
                continue
            scores, n = model.scores(found), len(found)
            forward, backward = scores.copy(), np.zeros((n, 2))
            for i in range(1, n):
                forward[i] += np.logaddexp(*(forward[i - 1][:, None] + model.moves))
            for i in range(n - 2, -1, -1):
                backward[i] = np.logaddexp(*(model.moves + scores[i + 1] + backward[i + 1]).T)
            total = np.logaddexp(*forward[-1])
            error = np.eye(2)[labels] - np.exp(forward + backward - total)
            pairs = np.exp(forward[:-1, :, None] + model.moves + (scores + backward)[1:, None, :] - total).sum(axis=0)
            wanted = np.zeros((2, 2))
            np.add.at(wanted, (labels[:-1], labels[1:]), 1)
            rows = np.concatenate([np.array(f) for f in found])
            steps = np.repeat(error, [len(f) for f in found], axis=0)
            np.add.at(seen, rows, (steps ** 2).sum(axis=1, keepdims=True))
            np.add.at(model.weights, rows, 0.3 * steps / np.sqrt(seen[rows]))
            model.moves[:] += 0.02 * (wanted - pairs)
    return model


@lru_cache(1)
def trained_model(pages: int = TRAINING_PAGES) -> ChainModel:
    """The field trained on labelled pages; the same in every run."""
    chains = []
    for seed in range(pages):
        html, text = labelled_page(seed)
        chain, wanted = blocks(html), set(text)
        chains.append((_features(chain), [int(b.text in wanted) for b in chain]))
    return train_chain(chains)


def main_text(html: str | None, model: ChainModel) -> str:
    """The main text of one page, a line per block."""
    chain = blocks(html)
    return "\n".join(b.text for b, keep in zip(chain, model.decode(_features(chain))) if keep)


def extract_text(pages: DataFrame, model: ChainModel | None = None) -> DataFrame:
    """``page_id, url, text, n_chars`` for every page, from its whole ``html``.

    ``text`` is the article without menus, headers, footers, sidebars, notices,
    adverts, forms and reader comments; it is empty when there is none, as for
    a null or empty page. ``n_chars`` counts its characters.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model or trained_model())

    def extract(batches):
        for batch in slices(batches, "html"):
            texts = [main_text(html, shared.value) for html in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                                              pa.array(list(map(len, texts)), pa.int64())],
                                             ["page_id", "url", "text", "n_chars"])

    return (pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                         F.col("html").cast("string").alias("html"))
            .mapInArrow(extract, "page_id long, url string, text string, n_chars long"))
