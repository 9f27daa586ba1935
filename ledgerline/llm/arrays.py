"""Hash the words and word n-grams of many texts at once with numpy.

Texts reach Python as Arrow batches of UTF-8 bytes. The functions below work
on the concatenated bytes of many texts, so their cost depends on the bytes
read and not on the number of words. All hashes are 64 bits wide.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; memory in a task is about forty times this.
SLICE_BYTES = 1 << 20

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    x = np.asarray(values, dtype=np.uint64).copy()
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_FOLD = np.arange(256, dtype=np.uint64)
_FOLD[65:91] += np.uint64(32)
#: A 64-bit value for each byte; A-Z share the values of a-z.
_BYTE_VALUES = mix((_FOLD + np.uint64(1)) * _MULTIPLIER)

#: Words are runs of anything but ASCII white space.
SPACED = np.ones(256, dtype=bool)
SPACED[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False

#: Words are runs of ASCII letters, digits and all characters beyond ASCII.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[0x30:0x3A] = ALPHANUMERIC[0x41:0x5B] = ALPHANUMERIC[0x61:0x7B] = True
ALPHANUMERIC[0x80:] = True


class Words(NamedTuple):
    """Words of several texts: byte ranges, hashes, and each text's first word."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    firsts: np.ndarray  # one more than there are texts


class _Powers:
    """Powers of an odd number and of its inverse, modulo 2**64, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            base = int(_MULTIPLIER)
            steps = np.ones(n, dtype=np.uint64)
            steps[1:] = base
            self.up = np.cumprod(steps)
            steps[1:] = pow(base, -1, 1 << 64)
            self.down = np.cumprod(steps)
        return self.up[:n], self.down[:n]


_POWERS = _Powers()


def binary_column(batch: pa.RecordBatch, name: str) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a binary or string column; a null is an empty value."""
    column = batch.column(name)
    if column.null_count:
        column = column.fill_null(pa.scalar(b"", pa.binary()).cast(column.type))
    wide = pa.types.is_large_binary(column.type) or pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)
    bounds = bounds[column.offset:column.offset + len(column) + 1].astype(np.int64)
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def slices(batches, name: str, size: int = SLICE_BYTES) -> Iterator[tuple]:
    """Cut Arrow batches into (batch, bytes, offsets) of about ``size`` bytes.

    A longer text comes alone and whole.
    """
    for batch in batches:
        data, offsets = binary_column(batch, name)
        row = 0
        while row < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1
            end = min(max(end, row + 1), batch.num_rows)
            yield (batch.slice(row, end - row), data[offsets[row]:offsets[end]],
                   offsets[row:end + 1] - offsets[row])
            row = end


def unspaced(data: np.ndarray) -> np.ndarray:
    """Where characters of scripts without spaces between words start and end.

    These are Chinese, Japanese, Thai, Lao, Burmese and Khmer.
    """
    second = np.append(data[1:], np.uint8(0))
    three = ((data >= 0xE3) & (data <= 0xE9) | (data == 0xE0) & (second >= 0xB8) & (second <= 0xBB)
             | (data == 0xE1) & np.isin(second, [0x80, 0x81, 0x9E, 0x9F]))
    three, four = np.flatnonzero(three), np.flatnonzero((data == 0xF0) & (second >= 0xA0))
    return np.minimum(np.concatenate([three, three + 3, four, four + 4]), len(data))


def find_words(data: np.ndarray, offsets: np.ndarray, kind: np.ndarray = SPACED, cuts: np.ndarray | None = None) -> Words:
    """Words of the texts, with hashes that ignore the case of A-Z; ``cuts`` are places that also part words."""
    edges = offsets if cuts is None else np.concatenate([offsets, cuts])
    inside = kind[data]
    before = np.zeros(len(data) + 1, dtype=bool)
    before[1:] = inside
    before[edges] = False  # a text ends what came before it
    starts = np.flatnonzero(inside & ~before[:-1])
    after = np.zeros(len(data) + 1, dtype=bool)
    after[:-1] = inside
    after[edges] = False
    ends = np.flatnonzero(inside & ~after[1:]) + 1
    hashes = np.empty(len(starts), dtype=np.uint64)
    word = 0
    while word < len(starts):  # long texts in parts, so that memory stays bounded
        low = starts[word]
        last = max(int(np.searchsorted(ends, low + SLICE_BYTES, side="right")), word + 1)
        high = ends[last - 1]
        up, down = _POWERS.get(int(high - low))
        sums = np.zeros(high - low + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[data[low:high]] * up, out=sums[1:])
        at = starts[word:last] - low
        hashes[word:last] = (sums[ends[word:last] - low] - sums[at]) * down[at]
        word = last
    return Words(starts, ends, mix(hashes), np.searchsorted(starts, offsets))


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash for each run of ``n`` words, by its first word; the order counts."""
    size = len(hashes) - n + 1
    if size <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = np.full(size, n, dtype=np.uint64)
    for i in range(n):
        total *= _MULTIPLIER
        total += hashes[i:i + size]
    return mix(total)


def whole_or_ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of the n-word runs of one text; a shorter text is one run."""
    return ngrams(hashes, min(n, len(hashes))) if len(hashes) else hashes


def as_binary(parts: list[np.ndarray]) -> pa.Array:
    """Numpy arrays as values of a binary column."""
    return pa.array([part.tobytes() for part in parts], pa.binary())
