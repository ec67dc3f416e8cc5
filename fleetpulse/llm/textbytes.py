"""Words and hashes of whole Arrow text batches, computed with numpy on UTF-8 bytes.

A batch of texts is laid out as one byte array in which every text ends with a line break,
so that no word or n-gram runs from one text into the next. Work proceeds in slices of a
few megabytes: memory per task stays the same for any number of rows, and only a single
text longer than a slice needs more.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_WORD_BASE = np.uint64(0xD6E8FEB86659FD93)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a bijection)."""
    x = values ^ (values >> np.uint64(31))
    x = x * np.uint64(0x7FB5D329728EA185)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


@lru_cache(maxsize=4)
def _powers(size: int, base: int) -> np.ndarray:
    out = np.full(size, np.uint64(base), dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _symbols(lower_ascii: bool) -> np.ndarray:
    table = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    if lower_ascii:
        table[65:91] = table[97:123]
    return table


SYMBOLS = {False: _symbols(False), True: _symbols(True)}


class Hasher:
    """Hashes of any byte ranges of one array in constant time each."""

    def __init__(self, data: np.ndarray, lower_ascii: bool = False):
        size = 1 << max(21, int(len(data) + 1).bit_length())
        self.inverse = _powers(size, pow(_BASE, -1, 1 << 64))
        self.prefix = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(SYMBOLS[lower_ascii][data] * _powers(size, _BASE)[: len(data)], out=self.prefix[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        raw = (self.prefix[ends] - self.prefix[starts]) * self.inverse[starts]
        return mix(raw + (ends - starts).astype(np.uint64))


@dataclass
class Texts:
    """Some consecutive rows of a batch: their bytes and where each text starts and ends."""

    rows: pa.RecordBatch
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray  # before the closing line break

    def __len__(self) -> int:
        return len(self.starts)


def slices(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES, lower: bool = False
) -> Iterator[Texts]:
    """Cut batches into runs of whole rows of about ``limit`` bytes; a null text counts as empty."""
    for batch in batches:
        if not batch.num_rows:
            continue
        text = pc.fill_null(batch.column(column).cast(pa.large_string()), "")
        sizes = np.cumsum(pc.binary_length(text).to_numpy(zero_copy_only=False))
        first = 0
        while first < len(text):
            done = sizes[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(sizes, done + limit, side="right")))
            part = text.slice(first, last - first)
            if lower:
                part = pc.utf8_lower(part)
            part = pc.binary_join_element_wise(part, pa.scalar("\n", pa.large_string()), pa.scalar("", pa.large_string()))
            offsets = np.frombuffer(part.buffers()[1], dtype=np.int64)[part.offset : part.offset + len(part) + 1]
            data = np.frombuffer(part.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]]
            offsets = offsets - offsets[0]
            yield Texts(batch.slice(first, last - first), data, offsets[:-1], offsets[1:] - 1)
            first = last


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A lookup table that is true for the bytes within the inclusive ranges."""
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


#: ASCII letters and digits, and every byte of a character beyond ASCII.
ALPHANUMERIC = byte_class((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
#: Everything but ASCII white space.
VISIBLE = ~byte_class((0x09, 0x0D), (0x20, 0x20))


@dataclass
class Words:
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray  # words of text i: bounds[i] to bounds[i + 1]

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def words(texts: Texts, kind: np.ndarray, hasher: Hasher | None = None) -> Words:
    """Maximal runs of the bytes in ``kind``, hashed with ASCII letters in lower case."""
    inside = kind[texts.data]
    inside[texts.ends] = False  # the closing line breaks
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    if inside[0]:
        edges = np.concatenate(([0], edges))
    starts, ends = edges[::2], edges[1::2]
    hasher = hasher or Hasher(texts.data, lower_ascii=True)
    bounds = np.searchsorted(starts, np.append(texts.starts, len(texts.data)))
    return Words(starts, ends, hasher.of(starts, ends), bounds)


def run_hashes(hashes: np.ndarray, first: np.ndarray, width: int) -> np.ndarray:
    """Hashes of ``width`` consecutive words from each position in ``first``, in constant time each."""
    size = 1 << max(18, len(hashes).bit_length())
    prefix = np.zeros(len(hashes) + 1, dtype=np.uint64)
    np.cumsum(hashes * _powers(size, _BASE)[: len(hashes)], out=prefix[1:])
    return mix((prefix[first + width] - prefix[first]) * _powers(size, pow(_BASE, -1, 1 << 64))[first])


def shingles(found: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``width`` consecutive words and the bounds of each text's share.

    A text of fewer words, but not none, has its whole word sequence as one shingle.
    """
    hashes, counts = found.hashes, found.counts
    made = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    bounds = np.concatenate(([0], np.cumsum(made)))
    padded = np.concatenate((hashes, np.zeros(width, dtype=np.uint64)))
    total = np.zeros(len(hashes), dtype=np.uint64)
    for step in range(width):
        total = total * _WORD_BASE + padded[step : step + len(hashes)]
    first = np.repeat(found.bounds[:-1] - bounds[:-1], made) + np.arange(bounds[-1])
    out = mix(total[first])
    for i in np.flatnonzero((counts > 0) & (counts < width)):
        value = np.uint64(counts[i])
        with np.errstate(over="ignore"):
            for h in hashes[found.bounds[i] : found.bounds[i + 1]]:
                value = value * _WORD_BASE + h
        out[bounds[i]] = mix(np.array([value]))[0]
    return out, bounds


def owners(bounds: np.ndarray) -> np.ndarray:
    """For each item of consecutive groups, the number of its group."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def ordered(high: np.ndarray, low: np.ndarray | None = None, high_bits: int = 64, low_bits: int = 0) -> np.ndarray:
    """Stable order by one or two small non-negative keys.

    Keys and row number are packed into one integer where they fit, since numpy sorts
    plain integers several times faster than it sorts positions.
    """
    n = len(high)
    row_bits = max(1, int(n).bit_length())
    if high_bits + low_bits + row_bits > 64:
        return np.argsort(high, kind="stable") if low is None else np.lexsort((low, high))
    packed = high.astype(np.uint64) << np.uint64(low_bits + row_bits)
    if low is not None:
        packed |= low.astype(np.uint64) << np.uint64(row_bits)
    packed |= np.arange(n, dtype=np.uint64)
    packed.sort()
    return (packed & np.uint64((1 << row_bits) - 1)).astype(np.int64)


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of many ranges, one after another."""
    total = np.cumsum(lengths)
    return np.repeat(starts - (total - lengths), lengths) + np.arange(total[-1] if len(total) else 0)
