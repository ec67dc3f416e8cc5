"""Find passages that repeat one phrase over and over, and cut them to a single copy.

A *run* is a longest possible stretch of words that repeats with some smallest period at least four
times. Runs are found by internal pattern matching. At every dyadic length m, blocks of m words are
taken every m / 2 words, and each is looked up in the m words that follow it. Its occurrences are
a range of the text's suffix array; a wavelet tree over that array gives the next one after the
block. In a run, occurrences of a block as long as the period form a progression whose step is the
period, so the distance of the first two is the candidate, which is then extended as far as it holds.

Four repeats are needed for that: a block of m words with period q <= m < 2q, begun on the grid, and
its next occurrence then always fit within the run.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.mapping import add_text_columns
from fleetpulse.llm.textbytes import VISIBLE, Hasher, Texts, Words, mix, ordered, owners, spans, words

LEAST_REPEATS = 4
LEAST_WORDS = 6
_STEP = np.uint64(0xA24BAED4963EE407)


def block_ranges(codes: np.ndarray, longest: int) -> tuple[np.ndarray, list[tuple[int, np.ndarray, np.ndarray, np.ndarray]]]:
    """The suffix array, and for each dyadic length the blocks that occur more than once.

    These are given as (length, starts, first and last place in the suffix array plus one). Suffixes
    are sorted by prefix doubling up to ``longest`` symbols. Those still equal then share all ranges.
    """
    n, found, length = len(codes), [], 1
    order = ordered(codes, high_bits=int(n).bit_length())
    heads = np.flatnonzero(np.concatenate(([True], codes[order][1:] != codes[order][:-1])))
    rank, bits = np.empty(n, dtype=np.int64), int(n).bit_length()
    rank[order] = np.repeat(heads, np.diff(np.append(heads, n)))
    open_places = np.flatnonzero(np.repeat(np.diff(np.append(heads, n)) > 1, np.diff(np.append(heads, n))))
    while length < longest and len(open_places):
        suffix = order[open_places]
        follows = suffix + length
        then = np.where(follows < n, rank[np.minimum(follows, n - 1)] + 1, 0)
        group = rank[suffix]
        again = ordered(group, then, bits, bits)
        suffix, group, then = suffix[again], group[again], then[again]
        order[open_places] = suffix
        heads = np.flatnonzero(np.concatenate(([True], (group[1:] != group[:-1]) | (then[1:] != then[:-1]))))
        sizes = np.diff(np.append(heads, len(suffix)))
        rank[suffix] = np.repeat(open_places[heads], sizes)
        length *= 2
        several = np.repeat(sizes > 1, sizes)
        open_places, suffix, sizes = open_places[several], suffix[several], np.repeat(sizes, sizes)[several]
        on_grid = suffix % (length // 2) == 0
        first = rank[suffix[on_grid]]
        found.append((length, suffix[on_grid], first, first + sizes[on_grid]))
    return order, found


class WaveletTree:
    """Answers for many ranges of an array at once which value follows a given one."""

    def __init__(self, values: np.ndarray):
        self.levels = []
        for bit in range(int(values.max(initial=0)).bit_length() - 1, -1, -1):
            ones = (values >> bit & 1).astype(bool)
            zeros = np.concatenate(([0], np.cumsum(~ones)))
            self.levels.append((bit, zeros.astype(np.int32)))
            values = np.concatenate((values[~ones], values[ones]))

    def _down(self, zeros: np.ndarray, first: np.ndarray, last: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ranges one level further down, to the right where the next bit is one."""
        a, b = zeros[first], zeros[last]
        return np.where(right, zeros[-1] + first - a, a), np.where(right, zeros[-1] + last - b, b)

    def successors(self, first: np.ndarray, last: np.ndarray, values: np.ndarray) -> np.ndarray:
        """The smallest value above ``values`` in each range, which must hold that value; -1 if there is none."""
        low, high, upto = first, last, np.ones(len(first), dtype=np.int64)  # counts the value itself
        for bit, zeros in self.levels:
            right = (values >> bit & 1).astype(bool)
            upto += np.where(right, zeros[high] - zeros[low], 0)
            low, high = self._down(zeros, low, high, right)
        there = upto < last - first
        low, high, number = first[there], last[there], upto[there]
        value = np.zeros(len(low), dtype=np.int64)
        for bit, zeros in self.levels:
            smaller = zeros[high] - zeros[low]
            right = number >= smaller
            number = number - np.where(right, smaller, 0)
            value |= right.astype(np.int64) << bit
            low, high = self._down(zeros, low, high, right)
        out = np.full(len(first), -1, dtype=np.int64)
        out[there] = value
        return out


def _candidates(codes: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of blocks that occur again within their length, and the distances; one for each stretch of blocks."""
    order, blocks = block_ranges(codes, longest)
    asked = np.zeros(len(codes) + 1, dtype=np.int64)  # the tree only needs the part of the array that is asked for
    for _, _, first, last in blocks[:1]:
        np.add.at(asked, first, 1)
        np.add.at(asked, last, -1)
    held = np.cumsum(asked[:-1]) > 0
    place = np.concatenate(([0], np.cumsum(held)))
    tree, starts, periods = WaveletTree(order[held]), [], []
    for length, block, first, last in blocks:
        following = tree.successors(place[first], place[last], block)
        near = (following >= 0) & (following - block <= length)
        block, period = block[near], following[near] - block[near]
        again = np.lexsort((block, period))
        block, period = block[again], period[again]
        new = np.ones(len(block), dtype=bool)
        new[1:] = (period[1:] != period[:-1]) | (block[1:] - block[:-1] > length // 2)
        starts.append(block[new])
        periods.append(period[new])
    return np.concatenate([np.zeros(0, np.int64), *starts]), np.concatenate([np.zeros(0, np.int64), *periods])


def _reach(hashes: np.ndarray, start: np.ndarray, period: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How far around ``start`` the words repeat with ``period``, within the text from ``low`` to ``high``."""
    powers = np.full(len(hashes) + 1, _STEP, dtype=np.uint64)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(hashes) * powers[:-1])))

    def same(a: np.ndarray, b: np.ndarray) -> np.ndarray:  # of words a to b and those one period later
        return (total[b] - total[a]) * powers[period] == total[b + period] - total[a + period]

    ends = []
    for forward in (False, True):
        least, most = np.zeros(len(start), dtype=np.int64), high - period - start if forward else start - low
        while (least < most).any():
            half = (least + most + 1) // 2
            fits = same(start, start + half) if forward else same(start - half, start)
            least, most = np.where(fits, half, least), np.where(fits, most, half - 1)
        ends.append(start + least + period if forward else start - least)
    return ends[0], ends[1]


def runs_of(found: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All runs, as text number, first word (counted over all texts), length and period, in order."""
    none = np.zeros(0, np.int64)
    if not len(found.hashes):
        return none, none, none, none
    text = owners(found.bounds)
    # words of different texts have different codes, so no block occurs in two texts
    codes = np.unique(mix(found.hashes + mix(text.astype(np.uint64))), return_inverse=True)[1]
    start, period = _candidates(codes, max(2, int(found.counts.max()) // 2))
    low, high = found.bounds[text[start]], found.bounds[text[start] + 1]
    first, end = _reach(found.hashes, start, period, low, high)
    runs = np.unique(np.stack((first, period, end - first), axis=1), axis=0)
    runs = runs[runs[:, 2] >= np.maximum(LEAST_WORDS, LEAST_REPEATS * runs[:, 1])]
    return text[runs[:, 0]], runs[:, 0], runs[:, 2], runs[:, 1]


def _describe(_: None, texts: Texts) -> list[pa.Array]:
    found = words(texts, VISIBLE, Hasher(texts.data))
    text, first, length, period = runs_of(found)
    listed = pa.StructArray.from_arrays(
        [pa.array(first - found.bounds[text]), pa.array(length), pa.array(period)], names=["start", "length", "period"]
    )
    bounds = pa.array(np.searchsorted(text, np.arange(len(texts) + 1)), pa.int32())

    kept = np.ones(len(found.hashes), dtype=bool)
    kept[spans(first + period, length - period)] = False
    starts, ends = found.starts[kept], found.ends[kept]
    upto = np.concatenate(([0], np.cumsum(kept)))[found.bounds]  # kept words before each text
    data = texts.data.copy()
    data[ends] = 0x20  # every word is followed by white space or the closing line break
    data = data[spans(starts, ends - starts + 1)].tobytes()
    place = np.concatenate(([0], np.cumsum(ends - starts + 1)))[upto].tolist()
    collapsed = [data[a : max(a, b - 1)].decode() for a, b in zip(place, place[1:])]
    return [pa.array(found.counts), pa.ListArray.from_arrays(bounds, listed), pa.array(collapsed, pa.string())]


def collapse_runs(documents: DataFrame, keep: list[Column | str], text: str = "text") -> DataFrame:
    """The columns ``keep`` with ``n_words``, ``runs`` and ``collapsed``; one row for each document.

    ``runs`` lists the start (word number), length and smallest period of every stretch of words that
    repeats at least ``LEAST_REPEATS`` times and has ``LEAST_WORDS`` words, by start and period.
    Neighbouring words don't continue it. ``collapsed`` has the words that remain when each run is cut
    to its first period, with single spaces. Words are runs without ASCII white space and are compared
    exactly. Null and blank texts have no words and no runs; repeated rows are treated alike.
    """
    added = "n_words bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"
    return add_text_columns(documents, text, keep, added, _describe)


def longest_run(runs: Column) -> Column:
    """The longest of ``runs``, the first of equals; null if there is none."""
    by_length = F.transform(runs, lambda r: F.struct((-r["length"]).alias("less"), r["start"].alias("start"), r["period"].alias("period"), r["length"].alias("length")))
    return F.array_min(by_length)
