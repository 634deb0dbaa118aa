"""Elias-Fano coding of non-decreasing sequences in near-minimal space."""

from __future__ import annotations

import struct

import numpy as np

_HEAD = struct.Struct("<QQB")
# A position is kept for one value in SAMPLE, so select() reads a short stretch of bits.
SAMPLE = 256


class EliasFano:
    """n non-decreasing numbers below 2**63 in about n * (2 + log2(max / n)) bits.

    The low bits of every value are stored plainly; the high parts are unary gaps
    in a bit vector, where value i ends at set bit i. ``select(i)`` finds that bit
    from the nearest kept position and reads no more than the stretch after it.
    """

    def __init__(self, n: int, top: int, width: int, low: np.ndarray, high: np.ndarray, marks: np.ndarray):
        self.n, self.top, self.width, self.low, self.high, self.marks = n, top, width, low, high, marks

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.uint64)
        n, top = len(values), int(values[-1]) if len(values) else 0
        width = max(0, (top // n).bit_length() - 1) if n else 0
        bits = (values[:, None] >> np.arange(width, dtype=np.uint64)) & np.uint64(1)
        set_bits = (values >> np.uint64(width)).astype(np.int64) + np.arange(n)
        high = np.zeros(int(set_bits[-1]) + 1 if n else 0, np.uint8)
        high[set_bits] = 1
        return cls(n, top, width, np.packbits(bits.astype(np.uint8).ravel(), bitorder="little"),
                   np.packbits(high, bitorder="little"), set_bits[::SAMPLE].astype("<u8"))

    def _low(self, first: int, last: int) -> np.ndarray:
        start, end = first * self.width, last * self.width
        bits = np.unpackbits(self.low[start // 8:-(-end // 8)], bitorder="little")[start % 8:][:end - start]
        weights = np.left_shift(np.uint64(1), np.arange(self.width, dtype=np.uint64))
        return bits.reshape(last - first, self.width).astype(np.uint64) @ weights

    def select(self, i: int) -> int:
        """Value i."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        byte, skip = divmod(int(self.marks[i // SAMPLE]), 8)
        left = i % SAMPLE
        step = SAMPLE // 4
        while True:
            ones = np.flatnonzero(np.unpackbits(self.high[byte:byte + step], bitorder="little")[skip:])
            if left < len(ones):
                position = byte * 8 + skip + int(ones[left])
                return ((position - i) << self.width) | int(self._low(i, i + 1)[0])
            left, byte, skip = left - len(ones), byte + step, 0

    def values(self) -> np.ndarray:
        """All values in order."""
        set_bits = np.flatnonzero(np.unpackbits(self.high, bitorder="little")).astype(np.uint64)
        return ((set_bits - np.arange(self.n, dtype=np.uint64)) << np.uint64(self.width)) | self._low(0, self.n)

    def to_bytes(self) -> bytes:
        return b"".join([_HEAD.pack(self.n, self.top, self.width), struct.pack("<QQ", len(self.low), len(self.high)),
                         self.low.tobytes(), self.high.tobytes(), self.marks.tobytes()])

    @classmethod
    def from_bytes(cls, data: bytes) -> EliasFano:
        n, top, width = _HEAD.unpack_from(data)
        low, high = struct.unpack_from("<QQ", data, _HEAD.size)
        at = _HEAD.size + 16
        return cls(n, top, width, np.frombuffer(data, np.uint8, low, at), np.frombuffer(data, np.uint8, high, at + low),
                   np.frombuffer(data, "<u8", -(-n // SAMPLE), at + low + high))
