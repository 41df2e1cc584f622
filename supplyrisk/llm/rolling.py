"""Hashes of any substring of a byte array, from one running sum.

``sums[i]`` adds a random value per byte times a power of an odd base, modulo
2^64; a difference of two sums, shifted back by the inverse power, identifies
the bytes between them wherever they stand.
"""

from __future__ import annotations

import numpy as np

BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


class Hasher:
    """Substring hashes with one of two independent bases and byte tables."""

    def __init__(self, which: int = 0) -> None:
        self.base = np.uint64(BASES[which])
        self.inverse = np.uint64(pow(BASES[which], -1, 1 << 64))
        self.table = np.random.default_rng(which + 1).integers(1, 1 << 64, 256, dtype=np.uint64)
        self.powers = self.inverses = np.ones(1, dtype=np.uint64)

    def _reach(self, n: int) -> None:
        if len(self.powers) < n:
            n = max(n, 2 * len(self.powers))
            one = np.ones(1, dtype=np.uint64)
            self.powers = np.concatenate([one, np.cumprod(np.full(n, self.base))])
            self.inverses = np.concatenate([one, np.cumprod(np.full(n, self.inverse))])

    def sums(self, data: np.ndarray) -> np.ndarray:
        """Running sums over ``data`` (bytes); one more than it has bytes."""
        self._reach(len(data) + 1)
        out = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(self.table[data] * self.powers[: len(data)], out=out[1:])
        return out

    def between(self, sums: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Hashes of the bytes from ``first`` to ``last`` (exclusive), well mixed."""
        return mixed((sums[last] - sums[first]) * self.inverses[first])


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection that spreads every input bit over the 64-bit result."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: Lower-cases A-Z and turns every white space into a space.
FOLD = np.arange(256, dtype=np.uint8)
FOLD[9:14] = 32
FOLD[65:91] += 32
#: A byte that no UTF-8 text contains.
BREAK = 255


class WordHasher:
    """Hashes of all lower-cased words of many texts at once."""

    def __init__(self) -> None:
        self.hasher = Hasher()

    def words(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """One hash per word, text after text, and the number of words of each text."""
        data = FOLD[np.frombuffer(bytes([BREAK]).join([*texts, b""]), dtype=np.uint8)]
        inside = (data != 32) & (data != BREAK)
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        if len(inside) and inside[0]:
            edges = np.concatenate([[0], edges])
        first, last = edges[::2], edges[1::2]
        breaks = np.flatnonzero(data == BREAK)
        counts = np.diff(np.concatenate([[0], np.searchsorted(first, breaks)]))
        return self.hasher.between(self.hasher.sums(data), first, last), counts
