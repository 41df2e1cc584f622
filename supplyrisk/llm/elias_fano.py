"""Elias-Fano coding of non-decreasing integers: about two bits plus log2(range / count) per value.

The low bits of every value are packed side by side; the high bits are counted
in unary, one set bit per value. Sampled positions of set bits let ``select``
find a single value without decoding the rest.
"""

from __future__ import annotations

import struct

import numpy as np

HEADER = struct.Struct("<QQB")
SAMPLE = 512


def encode(values: np.ndarray) -> bytes:
    """Non-decreasing, non-negative 64-bit integers as bytes."""
    values = np.asarray(values, dtype=np.uint64)
    n = len(values)
    top = int(values[-1]) if n else 0
    width = max(0, (top // max(n, 1)).bit_length() - 1)
    low = values & np.uint64((1 << width) - 1)
    bits = ((low[:, None] >> np.arange(width, dtype=np.uint64)) & np.uint64(1)).astype(np.uint8)
    at = (values >> np.uint64(width)).astype(np.int64) + np.arange(n)
    high = np.zeros(int(at[-1]) + 1 if n else 0, dtype=np.uint8)
    high[at] = 1
    samples = at[::SAMPLE].astype("<u8")
    return HEADER.pack(n, len(high), width) + samples.tobytes() + np.packbits(bits.ravel()).tobytes() + np.packbits(high).tobytes()


class Sequence:
    """Read access to an encoded sequence; ``data`` may be a memory map."""

    def __init__(self, data) -> None:
        self.n, self.high_bits, self.width = HEADER.unpack_from(data)
        data = np.frombuffer(data, dtype=np.uint8)
        low_at = HEADER.size + 8 * -(-self.n // SAMPLE)
        high_at = low_at + -(-self.n * self.width // 8)
        self.samples = data[HEADER.size : low_at].view("<u8") if HEADER.size % 8 == 0 else np.frombuffer(data[HEADER.size : low_at].tobytes(), "<u8")
        self.low, self.high = data[low_at:high_at], data[high_at:]

    def __len__(self) -> int:
        return self.n

    def _low(self, first: int, last: int) -> np.ndarray:
        """Low bits of the values ``first`` to ``last`` (exclusive)."""
        if not self.width:
            return np.zeros(last - first, dtype=np.int64)
        start = first * self.width
        bits = np.unpackbits(self.low[start // 8 : -(-last * self.width // 8)])[start % 8 :][: (last - first) * self.width]
        return bits.reshape(-1, self.width).astype(np.int64) @ (1 << np.arange(self.width, dtype=np.int64))

    def select(self, i: int) -> int:
        """The value at position ``i``."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        start = int(self.samples[i // SAMPLE])
        left, byte = i % SAMPLE, start // 8
        skip = start % 8
        while True:
            ones = np.flatnonzero(np.unpackbits(self.high[byte : byte + SAMPLE])[skip:])
            if len(ones) > left:
                at = byte * 8 + skip + int(ones[left])
                return ((at - i) << self.width) + int(self._low(i, i + 1)[0])
            left, byte, skip = left - len(ones), byte + SAMPLE, 0

    def all(self) -> np.ndarray:
        """Every value."""
        ones = np.flatnonzero(np.unpackbits(self.high, count=self.high_bits)) if self.n else np.zeros(0, dtype=np.int64)
        return ((ones - np.arange(self.n)) << self.width) + self._low(0, self.n)
