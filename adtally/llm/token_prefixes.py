"""Exact token counts of every prefix of a text, by dynamic programming over byte-pair tokens.

Within a word the last token of each prefix follows from the last tokens of
shorter prefixes: it is the one token ending there that the tokenizer would not
merge differently with the token before it. One pass over the words of many
texts, all prefixes of one length at a time, so gives the counts of all their
prefixes. The counts of a text answer how many tokens a truncation has, and how
much text fits a budget, without encoding again.
"""

from __future__ import annotations

import json
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.llm.arrow_text import packed, slices

#: Pieces with more bytes are counted one by one; there are too few of them to share the steps.
LONG_PIECE = 200

_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: How the vocabulary's own splitter cuts a text.
_PIECES = regex.compile(rf" ?(?:\p{{L}}++|\p{{N}}++)|'(?:[stmd]|re|ve|ll)| ?[^{_SPACE}\p{{L}}\p{{N}}]++"
                        rf"|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
#: The same white space for Arrow's patterns.
_BLANK = r"^[\t-\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
#: A text's last word with the white space before it, or its last white space.
_TAIL = regex.compile(rf"[{_SPACE}]*[^{_SPACE}]+\Z|[{_SPACE}]+\Z")


class PrefixCounter:
    """Counts tokens of a byte-level BPE tokenizer file for every prefix of a text.

    Tokens are numbered by age: the 256 bytes first, then one per merge.
    """

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
        hidden = [b for b in range(256) if b not in shown]
        byte = {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(hidden)}
        special = [t["content"] for t in stored["added_tokens"]]
        self._splits = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None

        tokens = {bytes((b,)): b for b in range(256)}
        halves = [(b, b) for b in range(256)]
        for merge in stored["model"]["merges"]:
            left, right = (bytes(byte[c] for c in half)
                           for half in (merge.split(" ") if isinstance(merge, str) else merge))
            halves.append((tokens[left], tokens[right]))
            tokens[left + right] = len(tokens)
        self._left, self._right = np.array(halves, np.int64).T
        pairs = self._left[256:] * len(tokens) + self._right[256:]
        self._merged = np.argsort(pairs) + 256
        self._pairs = pairs[self._merged - 256]
        # A token counts only if its own bytes merge to it.
        whole = self._stay(self._left, self._right, np.arange(len(tokens))).tolist()
        for token in range(256, len(tokens)):
            whole[token] = whole[token] and whole[halves[token][0]] and whole[halves[token][1]]
        self._tokens = {data: token for data, token in tokens.items() if token < 256 or whole[token]}
        self._longest = max(map(len, self._tokens))
        self._next, self._ends = self._tree()
        self._stays = lru_cache(1 << 16)(lambda *pair: bool(self._stay(*(np.array([t]) for t in pair))[0]))

    def _tree(self) -> tuple[np.ndarray, np.ndarray]:
        """The tokens' bytes as a tree: each node's next node per byte (0: none), and the token ending there (or -1)."""
        nodes = {b"": 0}
        for token in self._tokens:
            for end in range(1, len(token) + 1):
                nodes.setdefault(token[:end], len(nodes))
        follow, ends = np.zeros((len(nodes), 256), np.int32), np.full(len(nodes), -1, np.int32)
        for data, node in nodes.items():
            if data:
                follow[nodes[data[:-1]], data[-1]] = node
                ends[node] = self._tokens.get(data, -1)
        return follow, ends

    def _stay(self, left: np.ndarray, right: np.ndarray, until: np.ndarray | None = None) -> np.ndarray:
        """Whether the tokenizer leaves each two tokens as they are when they follow each other.

        Goes back through the merges that made both tokens: no two parts that
        met at the border may have had a merge of their own that came earlier
        than the next merge of either part (for the first one, ``until``).
        """
        size = len(self._left)
        good = np.ones(len(left), bool)
        rows = np.arange(len(left))
        left_until = right_until = np.full(len(left), size) if until is None else until
        while len(rows):
            pairs = left * size + right
            at = np.minimum(np.searchsorted(self._pairs, pairs), len(self._pairs) - 1)
            merged = np.where(self._pairs[at] == pairs, self._merged[at], size)
            # Of equal merges the leftmost comes first.
            clash = (merged < left_until) & (merged <= right_until) & (merged < size)
            good[rows[clash]] = False
            go = ~clash & ((left >= 256) | (right >= 256))
            rows, left, right, left_until, right_until = (
                x[go] for x in (rows, left, right, left_until, right_until))
            later = left > right
            left_until, right_until = np.where(later, left, left_until), np.where(later, right_until, right)
            left, right = np.where(later, self._right[left], left), np.where(later, right, self._left[right])
        return good

    def _count_long(self, data: bytes) -> list[int]:
        """Token counts after each byte of one piece."""
        last, counts = [-1], [0]
        for end in range(1, len(data) + 1):
            for start in range(max(0, end - self._longest), end):
                token = self._tokens.get(data[start:end])
                if token is not None and (not start or self._stays(last[start], token)):
                    last.append(token)
                    counts.append(counts[start] + 1)
                    break
        return counts[1:]

    def _count(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Where each piece starts (and the end), and the token counts after each of all their characters."""
        data = np.frombuffer("".join(pieces.to_pylist()).encode(), np.uint8)
        sizes = np.asarray(pc.binary_length(pieces), dtype=np.int64)
        starts = np.cumsum(sizes) - sizes
        last, counts = np.zeros(len(data), np.int64), np.zeros(len(data), np.int64)
        for i in np.flatnonzero(sizes > LONG_PIECE):
            counts[starts[i]:starts[i] + sizes[i]] = self._count_long(pieces[int(i)].as_py().encode())
        order = np.argsort(-sizes, kind="stable")
        order = order[np.count_nonzero(sizes > LONG_PIECE):]
        longer = np.cumsum(np.bincount(sizes[order], minlength=1)[::-1])[::-1]
        # Every token under way: its piece, the byte where it starts and its node in the tree.
        piece, first, node = (np.empty(0, np.int64) for _ in range(3))
        for end in range(1, len(longer)):
            new = order[:longer[end]]
            going = sizes[piece] >= end
            piece = np.concatenate((piece[going], new))
            first = np.concatenate((first[going], starts[new] + end - 1))
            node = self._next[np.concatenate((node[going], np.zeros(len(new), np.int64))),
                              data[starts[piece] + end - 1]]
            alive = node > 0
            piece, first, node = piece[alive], first[alive], node[alive]
            done = np.flatnonzero(self._ends[node] >= 0)
            token, before, at = self._ends[node[done]].astype(np.int64), first[done] - 1, starts[piece[done]] + end - 1
            opens = first[done] == starts[piece[done]]
            last[at[opens]], counts[at[opens]] = token[opens], 1
            # A piece that is one token needs no other last token.
            left = np.ones(len(pieces), bool)
            left[piece[done[opens]]] = False
            rest = np.flatnonzero(left[piece[done]])
            rest = rest[self._stay(last[before[rest]], token[rest])]
            last[at[rest]], counts[at[rest]] = token[rest], counts[before[rest]] + 1
        # Keep the counts at the last byte of each character.
        closes = np.append(data[1:] & 0xC0 != 0x80, True)[:len(data)]
        lengths = np.asarray(pc.utf8_length(pieces), dtype=np.int64)
        return np.concatenate(([0], np.cumsum(lengths))), counts[closes]

    def _plain(self, texts: list[str]) -> list[np.ndarray]:
        """The changes for texts without special tokens."""
        lists = [_PIECES.findall(text) for text in texts]
        pieces = pa.array(chain.from_iterable(lists), pa.string()).dictionary_encode()
        if not len(pieces):
            return [np.empty(0, np.int8) for _ in texts]
        codes, distinct = np.asarray(pieces.indices, dtype=np.int64), pieces.dictionary
        bounds, counts = self._count(distinct)
        steps = np.diff(counts, prepend=0)
        steps[bounds[:-1]] = counts[bounds[:-1]]
        lengths = np.diff(bounds)[codes]
        ends = np.concatenate(([0], np.cumsum(lengths)))
        places = ends[:-1]
        changes = steps[np.repeat(bounds[codes] - ends[:-1], lengths) + np.arange(ends[-1])].astype(np.int8)

        # Two kinds of prefixes are cut otherwise than the whole text. Contractions, until they are complete:
        cut = np.asarray(pc.is_in(distinct, pa.array(["'re", "'ve", "'ll"])))[codes]
        at = places[cut] + 1
        off = 2 - counts[bounds[codes[cut]] + 1]
        # White space that reaches up to the space of the next word:
        first = np.zeros(len(codes), bool)
        sizes = np.fromiter(map(len, lists), np.int64, len(lists))
        first[(np.cumsum(sizes) - sizes)[sizes > 0]] = True
        blank = np.asarray(pc.match_substring_regex(distinct, _BLANK + "+$"))[codes]
        opens = np.asarray(pc.match_substring_regex(distinct, _BLANK))[codes]
        meet = np.flatnonzero(blank[:-1] & opens[1:] & ~first[1:])
        if len(meet):
            one, two = codes[meet], codes[meet + 1]
            joined, longer = self._count(pc.binary_join_element_wise(
                distinct.take(pa.array(one)), pc.utf8_slice_codeunits(distinct.take(pa.array(two)), 0, 1), ""))
            at = np.concatenate((at, places[meet + 1]))
            off = np.concatenate((off, longer[joined[1:] - 1] - counts[bounds[one + 1] - 1] - counts[bounds[two]]))
        np.add.at(changes, at, off.astype(np.int8))
        np.subtract.at(changes, at + 1, off.astype(np.int8))
        return np.split(changes, np.cumsum([len(text) for text in texts])[:-1])

    def _with_special(self, text: str) -> np.ndarray:
        """The changes for one text with special tokens inside, which count as one each."""
        parts = self._splits.split(text)
        # Until it is complete, a special token is text that continues the word before it.
        tails = [found[0] if (found := _TAIL.findall(part)) else "" for part in parts[:-1:2]]
        begun = self._plain([tail + special[:-1] for tail, special in zip(tails, parts[1::2])])
        found = self._plain(parts[::2])
        for i, (tail, steps) in enumerate(zip(tails, begun)):
            inside = steps[len(tail):]
            found[i] = np.concatenate((found[i], inside, [1 - inside.sum(dtype=np.int64)])).astype(np.int8)
        return np.concatenate(found)

    def changes(self, texts: pa.Array) -> list[np.ndarray]:
        """Per text, by how much each character changes the token count; their running sum is the count."""
        texts = pc.fill_null(texts, "").to_pylist()
        special = {i for i, text in enumerate(texts) if self._splits and self._splits.search(text)}
        found = self._plain(["" if i in special else text for i, text in enumerate(texts)])
        for i in special:
            found[i] = self._with_special(texts[i])
        return found


_counters: dict[str, PrefixCounter] = {}


def _counter(path: str) -> PrefixCounter:
    if path not in _counters:
        _counters[path] = PrefixCounter(path)
    return _counters[path]


def tokens_up_to(changes: bytes, characters: int) -> int:
    """Tokens of a text cut after so many characters."""
    return int(np.frombuffer(changes, np.int8)[:characters].sum(dtype=np.int64))


def characters_within(changes: bytes, budget: int) -> int:
    """The longest prefix, in characters, with at most ``budget`` tokens."""
    counts = np.cumsum(np.frombuffer(changes, np.int8), dtype=np.int64)
    fitting = np.flatnonzero(counts <= budget)
    return int(fitting[-1]) + 1 if len(fitting) else 0


def prefix_counts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id, changes`` for every row: the compact table of token counts at every prefix.

    ``changes`` holds a signed byte per character of the text, by which the
    token count of the prefix grows or shrinks there; see ``tokens_up_to`` and
    ``characters_within``. A null text counts as empty.
    """
    def count(batches):
        for batch in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), packed(_counter(tokenizer).changes(batch.column("text")))],
                ["doc_id", "changes"])

    return _plain(docs).mapInArrow(count, "doc_id long, changes binary")


def token_counts(docs: DataFrame, tokenizer: str, limit: int) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row: the counts at the texts' ends."""
    def count(batches):
        for batch in slices(batches, "text"):
            tokens = np.array([c.sum(dtype=np.int64) for c in _counter(tokenizer).changes(batch.column("text"))])
            size = pc.fill_null(pc.binary_length(batch.column("text")), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), size, pa.array(tokens), pa.array(tokens > limit)],
                                             ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return _plain(docs).mapInArrow(count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def _plain(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
