"""Elias-Fano coding of ascending numbers with random access.

Each number is split: its low bits are stored as they are, its high part as the distance to the
number before it in a bitmap (one set bit per number). That takes about 2 bits a number more than
the low bits, log2(greatest / count). A list of the places of every 256th set bit lets a reader
decode any stretch without the numbers before it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SAMPLED = 256


@dataclass
class AscendingNumbers:
    """``count`` ascending numbers from 0 to 2^64 - 1 in compressed form."""

    count: int
    low_bits: int
    low: np.ndarray  # packed low bits
    high: np.ndarray  # bitmap: number i sets bit i + (number i >> low_bits)
    sampled: np.ndarray  # place of every 256th set bit

    @classmethod
    def of(cls, numbers: np.ndarray) -> AscendingNumbers:
        numbers = np.asarray(numbers, dtype=np.uint64)
        count = len(numbers)
        per_number = int(numbers[-1]) // count if count else 0
        low_bits = max(0, per_number.bit_length() - 1)
        bits = np.empty((count, low_bits), dtype=np.uint8)
        for bit in range(low_bits):
            bits[:, bit] = (numbers >> np.uint64(bit)) & np.uint64(1)
        places = (numbers >> np.uint64(low_bits)).astype(np.int64) + np.arange(count)
        bitmap = np.zeros(int(places[-1]) + 1 if count else 0, dtype=np.uint8)
        bitmap[places] = 1
        return cls(count, low_bits, np.packbits(bits, bitorder="little"),
                   np.packbits(bitmap, bitorder="little"), places[::SAMPLED].astype(np.uint32))

    def between(self, first: int, end: int) -> np.ndarray:
        """Numbers ``first`` to ``end`` - 1."""
        end = min(end, self.count)
        if first >= end:
            return np.zeros(0, dtype=np.uint64)
        sample, last = first // SAMPLED, (end - 1) // SAMPLED + 1
        from_byte = int(self.sampled[sample]) // 8
        to_byte = int(self.sampled[last]) // 8 + 1 if last < len(self.sampled) else len(self.high)
        places = np.flatnonzero(np.unpackbits(self.high[from_byte:to_byte], bitorder="little")) + from_byte * 8
        skipped = np.searchsorted(places, self.sampled[sample]) + first - sample * SAMPLED
        high = places[skipped:skipped + end - first] - np.arange(first, end)
        from_bit, to_bit = first * self.low_bits, end * self.low_bits
        bits = np.unpackbits(self.low[from_bit // 8:(to_bit + 7) // 8], bitorder="little")[from_bit % 8:][:to_bit - from_bit]
        low = (bits.reshape(end - first, self.low_bits).astype(np.uint64) << np.arange(self.low_bits, dtype=np.uint64)).sum(
            axis=1, dtype=np.uint64)
        return (high.astype(np.uint64) << np.uint64(self.low_bits)) | low

    def arrays(self, name: str) -> dict[str, np.ndarray]:
        """The parts as named arrays, for storing."""
        return {f"{name}_shape": np.array([self.count, self.low_bits], dtype=np.uint64), f"{name}_low": self.low,
                f"{name}_high": self.high, f"{name}_sampled": self.sampled}

    @classmethod
    def from_arrays(cls, arrays, name: str) -> AscendingNumbers:
        count, low_bits = (int(value) for value in arrays[f"{name}_shape"])
        return cls(count, low_bits, arrays[f"{name}_low"], arrays[f"{name}_high"], arrays[f"{name}_sampled"])
