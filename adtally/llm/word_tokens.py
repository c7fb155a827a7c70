"""Token ids of whole texts under a tokenizer that drops white space, word by word.

No token of such a vocabulary spans white space, so a text's ids are its
words' ids in a row. Most words repeat: each distinct word is encoded once.
"""

from __future__ import annotations

from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Words remembered by a task's process; beyond that it starts anew with the words at hand.
REMEMBERED_WORDS = 500_000

#: Texts that may hold special tokens, and control characters on whose kind libraries disagree.
_WHOLE = r"<\||[\x1c-\x1f]"
#: White space beyond ASCII.
_WIDE_SPACE = r"[\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
#: Marks that the tokenizer keeps together behind a word.
_MARKS = "!#$%&()*+,-./:;=?@|"


def _byte_letters() -> dict[str, str]:
    """How the vocabulary spells each letter up to U+00FF, in lower case.

    It stands for bytes by printable characters: a byte's own where it shows,
    else the next free one from U+0100.
    """
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in shown]
    spelt = {b: chr(b) if b in shown else chr(256 + hidden.index(b)) for b in range(256)}
    return {c: "".join(spelt[b] for b in c.lower().encode()) for c in map(chr, range(256)) if c.isalpha()}


def _packed(ids: list[int]) -> bytes:
    return array("H", ids).tobytes()


class WordEncoder:
    """Encodes texts with the tokenizer in ``path``, which must split at white space and ignore case."""

    def __init__(self, path: str) -> None:
        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        self._spell = _byte_letters().__getitem__
        self.forget()

    def forget(self) -> None:
        """Frees the memory that the words seen so far take: up to a few hundred MB."""
        self._known: dict[str, int] = {}
        self._cores: dict[str, bytes] = {}
        self._ids = np.empty(1 << 16, np.uint16)
        self._ends = np.zeros(1 << 14, np.int64)

    def _encode(self, word: str) -> bytes:
        """Ids of one word as 16-bit numbers; letters, and marks behind them, go straight to the BPE model."""
        core = word.rstrip(_MARKS)
        if core.isalpha():
            ids = self._cores.get(core)
            if ids is None:
                try:
                    letters = "".join(map(self._spell, core))
                except KeyError:
                    return _packed(self._tokenizer.encode(word, add_special_tokens=False).ids)
                ids = self._cores[core] = _packed([token.id for token in self._model.tokenize(letters)])
            if len(core) == len(word):
                return ids
            mark = word[len(core):]
            if mark not in self._cores:
                self._cores[mark] = _packed([token.id for token in self._model.tokenize(mark)])
            return ids + self._cores[mark]
        return _packed(self._tokenizer.encode(word, add_special_tokens=False).ids)

    def _learn(self, words: list[str]) -> None:
        n = len(self._known)
        ids = [self._encode(word) for word in words]
        lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // 2
        flat = np.frombuffer(b"".join(ids), np.uint16)
        used = self._ends[n]
        while len(self._ends) < n + len(words) + 1:
            self._ends = np.concatenate((self._ends, np.zeros_like(self._ends)))
        while len(self._ids) < used + len(flat):
            self._ids = np.concatenate((self._ids, np.zeros_like(self._ids)))
        self._ids[used:used + len(flat)] = flat
        self._ends[n + 1:n + 1 + len(words)] = used + np.cumsum(lengths)
        self._known.update(zip(words, range(n, n + len(words))))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Offsets of each text (one more than texts) and all ids as 16-bit numbers; null counts as empty."""
        texts = pc.fill_null(texts, "")
        whole = np.flatnonzero(pc.match_substring_regex(texts, _WHOLE))
        if len(whole):
            plain = pc.if_else(pc.match_substring_regex(texts, _WHOLE), "", texts)
        else:
            plain = texts
        if pc.any(pc.match_substring_regex(plain, _WIDE_SPACE)).as_py():
            plain = pc.replace_substring_regex(plain, _WIDE_SPACE, " ")
        lists = pc.ascii_split_whitespace(pc.ascii_lower(plain))
        words = lists.flatten().dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self._known) > REMEMBERED_WORDS:
            self.forget()
        new = [word for word in distinct if word not in self._known]
        self._learn(new)
        rows = np.fromiter(map(self._known.__getitem__, distinct), np.int64, len(distinct))[np.asarray(words.indices)]
        starts = self._ends[rows]
        lengths = self._ends[rows + 1] - starts
        ends = np.concatenate(([0], np.cumsum(lengths)))
        ids = self._ids[np.repeat(starts - ends[:-1], lengths) + np.arange(ends[-1])]
        offsets = ends[np.concatenate(([0], np.cumsum(np.asarray(pc.list_value_length(lists)))))]
        if not len(whole):
            return offsets, ids
        parts = np.split(ids, offsets[1:-1])
        for i, encoded in zip(whole, self._tokenizer.encode_batch_fast(
                texts.take(pa.array(whole)).to_pylist(), add_special_tokens=False)):
            parts[i] = np.array(encoded.ids, np.uint16)
        return np.concatenate(([0], np.cumsum([len(part) for part in parts]))), np.concatenate(parts)
