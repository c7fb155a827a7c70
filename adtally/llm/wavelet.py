"""A wavelet matrix: a token sequence as bit planes that answer access, rank and select."""

from __future__ import annotations

import struct

import numpy as np

_MAGIC = b"WVM1"
#: Bits between two stored counts of ones.
_STRIDE = 512


class WaveletMatrix:
    """Tokens (0 to 65,535) in one packed bit plane per bit, highest bit first.

    Each plane is stored in the order left by the planes above it: elements
    with a 0 there come first, then those with a 1, both in their old order. A
    token is followed from plane to plane by counting ones before a position,
    for which a running count is kept every 512 bits.
    """

    def __init__(self, size: int, planes: list[np.ndarray]) -> None:
        self.size = size
        self._planes = planes
        ones = [np.bitwise_count(p.view(np.uint64)).reshape(-1, _STRIDE // 64).sum(axis=1, dtype=np.int64)
                for p in planes]
        self._ones = [np.concatenate(([0], np.cumsum(x))) for x in ones]
        self._zeros = [size - int(x[-1]) for x in self._ones]

    @classmethod
    def build(cls, tokens: np.ndarray) -> WaveletMatrix:
        tokens = np.asarray(tokens, np.uint16)
        width = -(-len(tokens) // _STRIDE) * _STRIDE // 8
        planes = []
        for bit in reversed(range(int(tokens.max(initial=0)).bit_length())):
            one = (tokens & np.uint16(1 << bit)).astype(bool)
            plane = np.zeros(width, np.uint8)
            plane[:-(-len(tokens) // 8)] = np.packbits(one, bitorder="little")
            planes.append(plane)
            tokens = np.concatenate((tokens[~one], tokens[one]))
        return cls(len(tokens), planes)

    def to_bytes(self) -> bytes:
        return b"".join((_MAGIC, struct.pack("<QI", self.size, len(self._planes)),
                         *(plane.tobytes() for plane in self._planes)))

    @classmethod
    def from_bytes(cls, data: bytes) -> WaveletMatrix:
        if data[:4] != _MAGIC:
            raise ValueError("not a wavelet matrix")
        size, planes = struct.unpack_from("<QI", data, 4)
        width = -(-size // _STRIDE) * _STRIDE // 8
        if len(data) != 16 + planes * width:
            raise ValueError("the wavelet matrix is cut short")
        body = np.frombuffer(data, np.uint8, planes * width, 16).copy()
        return cls(size, list(body.reshape(planes, width)))

    def tokens(self) -> np.ndarray:
        """The whole sequence."""
        found = np.zeros(self.size, np.uint16)
        for bit, (plane, zeros) in enumerate(zip(reversed(self._planes), reversed(self._zeros))):
            one = np.unpackbits(plane, count=self.size, bitorder="little").astype(bool)
            above = np.empty_like(found)
            above[~one] = found[:zeros]
            above[one] = found[zeros:] | np.uint16(1 << bit)
            found = above
        return found

    def _ones_before(self, level: int, i: int) -> int:
        block = i // _STRIDE
        bits = np.unpackbits(self._planes[level][block * _STRIDE // 8:-(-i // 8)], bitorder="little")
        return int(self._ones[level][block]) + int(bits[:i - block * _STRIDE].sum())

    def __getitem__(self, i: int) -> int:
        """The token at position ``i``."""
        if not 0 <= i < self.size:
            raise IndexError(i)
        token = 0
        for level, (plane, zeros) in enumerate(zip(self._planes, self._zeros)):
            one = int(plane[i // 8]) >> (i % 8) & 1
            ones = self._ones_before(level, i)
            i = zeros + ones if one else i - ones
            token = token << 1 | one
        return token

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where the token's occurrences before ``end`` lie below the last plane."""
        start = 0
        if token >> len(self._planes):
            return 0, 0
        for level, zeros in enumerate(self._zeros):
            ones = self._ones_before(level, start), self._ones_before(level, end)
            if token >> (len(self._planes) - 1 - level) & 1:
                start, end = zeros + ones[0], zeros + ones[1]
            else:
                start, end = start - ones[0], end - ones[1]
        return start, end

    def rank(self, token: int, end: int | None = None) -> int:
        """How often ``token`` occurs before position ``end`` (in all, if None)."""
        start, stop = self._range(token, self.size if end is None else end)
        return stop - start

    def select(self, token: int, k: int) -> int:
        """The position of occurrence ``k`` (from 0) of ``token``."""
        if not 0 <= k < self.rank(token):
            raise IndexError(k)
        low, high = 0, self.size  # the smallest prefix with k + 1 occurrences
        while low < high:
            middle = (low + high) // 2
            if self.rank(token, middle) > k:
                high = middle
            else:
                low = middle + 1
        return low - 1
