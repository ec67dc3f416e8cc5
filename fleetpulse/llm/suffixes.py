"""Suffix arrays in numpy: sorting by prefix doubling, and searching."""

from __future__ import annotations

import numpy as np

from fleetpulse.llm.textbytes import ordered

STRETCH = 512


def suffix_order(codes: np.ndarray, code_bits: int, depth: int, start_depth: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Order all suffixes by their first ``depth`` symbols (Larsson and Sadakane).

    ``codes`` stands for the first ``start_depth`` symbols of each suffix, in their order. A
    suffix's rank is the place of the first suffix that starts alike; each pass doubles the
    compared length with the ranks of the suffixes further on, and only touches suffixes whose
    place isn't settled. Returns the order and the ranks: two suffixes have equal ranks exactly
    if their first ``depth`` symbols are equal. Beyond the end stands a symbol below all others.
    """
    n = len(codes)
    order = ordered(codes, high_bits=code_bits)
    rank = np.empty(n, dtype=np.int64)
    if not n:
        return order, rank
    sorted_codes = codes[order]
    new = np.concatenate(([True], sorted_codes[1:] != sorted_codes[:-1]))
    heads = np.flatnonzero(new)
    rank[order] = np.repeat(heads, np.diff(np.append(heads, n)))
    places = np.flatnonzero(~(new & np.append(new[1:], True)))
    bits, reached = max(1, int(n).bit_length()), start_depth
    while reached < depth and len(places):
        step = min(reached, depth - reached)
        suffix = order[places]
        group, beyond = rank[suffix], suffix + step
        following = np.where(beyond < n, rank[np.minimum(beyond, n - 1)] + 1, 0)
        again = ordered(group, following, bits, bits)
        suffix, group, following = suffix[again], group[again], following[again]
        order[places] = suffix
        new = np.concatenate(([True], (group[1:] != group[:-1]) | (following[1:] != following[:-1])))
        heads = np.flatnonzero(new)
        rank[suffix] = np.repeat(places[heads], np.diff(np.append(heads, len(places))))
        places = places[~(new & np.append(new[1:], True))]
        reached += step
    return order, rank


def common_prefixes(data: np.ndarray, order: np.ndarray, starts: np.ndarray, sizes: np.ndarray, most: int) -> np.ndarray:
    """For each place of a suffix array how many symbols its suffix shares with the one before, up to ``most``.

    Kasai's rule: going from one suffix to the next in the text, the shared length drops by one at most.
    All texts (at ``starts``, of ``sizes``) are followed at once, long ones in stretches; in each step a
    text compares one more symbol or moves on to its next suffix. ``order`` need only be sorted to ``most``
    symbols: where suffixes are equal that far, the rule may fail for the next one, which then starts from
    nothing.
    """
    place = np.empty(len(order), dtype=np.int64)
    place[order] = np.arange(len(order))
    shared = np.zeros(len(order), dtype=np.int64)
    pieces = -(-sizes // STRETCH)
    offset = (np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * STRETCH
    at = np.repeat(starts, pieces) + offset
    end = np.minimum(at + STRETCH, np.repeat(starts + sizes, pieces))
    length, before = np.zeros(len(at), dtype=np.int64), order[place[at] - 1]
    padded = np.concatenate((data, np.zeros(most + 1, dtype=data.dtype)))
    while len(at):
        first = place[at] == 0
        further = np.maximum(at, before) + length
        same = (padded[at + length] == padded[before + length]) & (length < most) & (further < len(data)) & ~first
        length += same
        done = np.flatnonzero(~same)
        if not len(done):
            continue
        here, found = at[done], length[done]
        shared[place[here]] = found
        last = before[done]
        here = here + 1
        at[done] = here
        inside = here < end[done]
        done, here, found, last = done[inside], here[inside], found[inside], last[inside]
        rank = place[here]
        # the suffix after the former neighbour comes first, unless the two were only equal as far as sorted
        ahead = (last + 1 < len(order)) & (place[np.minimum(last + 1, len(order) - 1)] < rank)
        length[done] = np.where(ahead, np.maximum(found - 1, 0), 0)
        before[done] = order[rank - 1]
        if len(inside) != inside.sum():
            left = at < end
            at, end, length, before = at[left], end[left], length[left], before[left]
    return shared


def prefix_range(codes: np.ndarray, order: np.ndarray, wanted: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``wanted`` the range of ``order`` whose suffixes start with it.

    All rows are searched at once by bisection. Row i has ``lengths[i]`` symbols; ``order``
    must be sorted at least that deep.
    """
    width = wanted.shape[1]
    padded = np.concatenate((codes, np.zeros(width, dtype=codes.dtype)))
    out = []
    for after_equal in (False, True):
        low, high = np.zeros(len(wanted), dtype=np.int64), np.full(len(wanted), len(order), dtype=np.int64)
        while (busy := np.flatnonzero(low < high)).size:
            middle = (low[busy] + high[busy]) // 2
            at = order[middle]
            sign = np.zeros(len(busy), dtype=np.int8)  # of the suffix against the wanted symbols
            for step in range(width):
                tied = np.flatnonzero((sign == 0) & (step < lengths[busy]))
                if not tied.size:
                    break
                have, want = padded[at[tied] + step], wanted[busy[tied], step]
                sign[tied] = (have > want).astype(np.int8) - (have < want).astype(np.int8)
            right = (sign < 0) | (sign == 0 if after_equal else False)
            low[busy[right]] = middle[right] + 1
            high[busy[~right]] = middle[~right]
        out.append(low)
    return out[0], out[1]
