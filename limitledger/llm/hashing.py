"""Vectorised hashing of the words and windows in Arrow batches of text.

Functions here run inside Spark tasks on one slice of a batch at a time, so memory depends on
the slice and never on the table.  Hashes are the same in every task and on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Bytes of text handled at once; a longer document is a slice of its own.
SLICE_BYTES = 2 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.Generator(np.random.PCG64(20240517)).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_WINDOW_FACTORS = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)

# Space, tab, line feed, vertical tab, form feed and carriage return part words.
WHITESPACE = np.zeros(256, dtype=bool)
WHITESPACE[[0x20, *range(0x09, 0x0E)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def _powers_of(base: int, count: int) -> np.ndarray:
    """base ** 0 ... base ** (count - 1) modulo 2 ** 64, kept between calls."""
    known = _powers[base]
    if len(known) < count:
        factors = np.full(1 << (count - 1).bit_length(), base, np.uint64)
        factors[0] = 1
        known = _powers[base] = np.cumprod(factors, dtype=np.uint64)
    return known[:count]


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@dataclass
class Texts:
    """Consecutive texts as one byte array: text i is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def text(self, i: int) -> bytes:
        return self.data[self.offsets[i] : self.offsets[i + 1]].tobytes()


def text_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int, Texts]]:
    """Cut a string column into (first row, end row, texts) of about ``slice_bytes``; null is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        end = int(np.searchsorted(offsets, offsets[first] + slice_bytes, "right")) - 1
        end = min(max(end, first + 1), len(column))
        yield first, end, Texts(data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first])
        first = end


def sequence_hashes(codes: np.ndarray) -> np.ndarray:
    """Polynomial hashes of every prefix of 64-bit codes: entry i covers ``codes[:i]``."""
    out = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * _powers_of(_BASE, len(codes) + 1)[:-1], out=out[1:])
    return out


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Polynomial hashes of every prefix: entry i covers ``data[:i]``."""
    return sequence_hashes(_BYTE_CODES[data])


def range_hashes(prefixes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of ``data[start:end]`` for many ranges; equal bytes have equal hashes anywhere."""
    return mix((prefixes[ends] - prefixes[starts]) * _powers_of(_INVERSE, len(prefixes))[starts])


def fixed_hashes(prefixes: np.ndarray, length: int) -> np.ndarray:
    """``range_hashes`` of every range of one length, from the first position on."""
    return mix((prefixes[length:] - prefixes[:-length]) * _powers_of(_INVERSE, len(prefixes))[:-length])


@dataclass
class Words:
    """The words of a slice: byte ranges, and ``bounds`` so that text i has words bounds[i]:bounds[i + 1]."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def split_words(texts: Texts) -> Words:
    """Maximal runs of bytes that are not white space; a word never crosses texts."""
    inside = ~WHITESPACE[texts.data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = texts.offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(inside))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return Words(starts, ends, np.searchsorted(starts, texts.offsets))


def window_hashes(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within a text, and the index of each run's first word."""
    count = len(words) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = words[:count] * _WINDOW_FACTORS[0]
    for k in range(1, size):
        total += words[k : k + count] * _WINDOW_FACTORS[k]
    last = np.repeat(bounds[1:] - size, np.diff(bounds))[:count]
    index = np.flatnonzero(np.arange(count) <= last)
    return mix(total[index]), index
