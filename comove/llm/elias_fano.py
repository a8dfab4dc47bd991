"""Elias-Fano encoding of sorted integer sequences (Elias, 1974; Vigna, 2013).

Encoding n values over a range of size u takes about 2 + log2(u / n) bits per value. The low bits are bit-packed.
The high part of the i-th value is stored by setting bit ``high + i`` of a bit vector and decoded by a *select* query.
"""

from __future__ import annotations

import struct

import numpy as np

# The position of every Nth set bit is stored, so select can scan forward from the preceding sample.
SAMPLE_INTERVAL = 256

_HEADER_FORMAT = "<qIIB"
_ONE = np.uint64(1)


def encode(values: np.ndarray) -> bytes:
    """Encode a non-decreasing sequence of 64-bit integers."""
    count = len(values)
    min_value = int(values[0]) if len(values) else 0
    relative_values = (values - min_value).view(np.uint64)
    width = max(
        0, (int(relative_values.max(initial=0)) // max(count, 1)).bit_length() - 1
    )
    low_bits = np.unpackbits(
        relative_values.astype("<u8").view(np.uint8).reshape(-1, 8),
        1,
        width,
        bitorder="little",
    )
    set_positions = (relative_values >> width).astype(np.int64) + np.arange(count)
    high_bits = np.zeros(set_positions.max(initial=0) + 1, bool)
    high_bits[set_positions] = True
    high = _words(high_bits)
    samples = set_positions[::SAMPLE_INTERVAL].astype("<u4").tobytes()
    return (
        struct.pack(_HEADER_FORMAT, min_value, count, len(high) // 8, width)
        + samples
        + high
        + _words(low_bits.ravel())
    )


class EliasFano:
    """Random-access reader that decodes individual values without decompressing the whole sequence."""

    def __init__(self, encoded: bytes):
        self._least, self._count, n_words, self._width = struct.unpack_from(
            _HEADER_FORMAT, encoded
        )
        self._samples = np.frombuffer(
            encoded,
            "<u4",
            -(-self._count // SAMPLE_INTERVAL),
            struct.calcsize(_HEADER_FORMAT),
        )
        words = np.frombuffer(
            encoded[struct.calcsize(_HEADER_FORMAT) + self._samples.nbytes :], "<u8"
        )
        self._high = words[:n_words]
        self._low = words[n_words:]

    def __len__(self) -> int:
        return self._count

    def take(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at the given indices."""
        word, shift = np.divmod(indices * self._width, 64)
        shift = shift.astype(np.uint64)
        low = self._low[word] >> shift | self._low.take(
            word + 1, mode="clip"
        ) << _ONE << (63 - shift)
        high = (self._select(indices) - indices).astype(np.uint64)
        return (high << self._width | low & (1 << self._width) - 1).view(
            np.int64
        ) + self._least

    def _select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the set bit with each zero-based rank."""
        word, bit_offset = np.divmod(
            self._samples[ranks // SAMPLE_INTERVAL].astype(np.uint64), 64
        )
        bits = self._high[word] >> bit_offset << bit_offset
        remaining = ranks % SAMPLE_INTERVAL
        active = np.flatnonzero(np.bitwise_count(bits) <= remaining)
        while len(active):
            remaining[active] -= np.bitwise_count(bits[active])
            word[active] += 1
            bits[active] = self._high[word[active]]
            active = active[np.bitwise_count(bits[active]) <= remaining[active]]

        position = 64 * word.astype(np.int64)
        for half in (32, 16, 8, 4, 2, 1):
            lower_count = np.bitwise_count(bits & (1 << half) - 1)
            in_upper_half = lower_count <= remaining
            bits = np.where(in_upper_half, bits >> half, bits)
            remaining -= in_upper_half * lower_count
            position += in_upper_half * half
        return position


def _words(bits: np.ndarray) -> bytes:
    return np.packbits(
        np.pad(bits, (0, 64 - len(bits) % 64)), bitorder="little"
    ).tobytes()
