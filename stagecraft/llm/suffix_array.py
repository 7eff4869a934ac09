"""Suffix arrays by induced sorting, and longest common prefixes in text order.

Only the leftmost-smaller suffixes are sorted, as a string of the names of
their first characters; all others follow from them, with one vector step for
each character and run.
"""

from __future__ import annotations

import numpy as np


def suffix_types(s: np.ndarray) -> np.ndarray:
    """True where a suffix is smaller than the next one; the last character must be the single smallest."""
    n = len(s)
    smaller = np.empty(n, bool)
    smaller[-1] = True
    differs = s[:-1] != s[1:]
    nearest = np.where(differs, np.arange(n - 1), n - 1)
    nearest = np.minimum.accumulate(nearest[::-1])[::-1]  # an equal run has the type of its end
    rising = np.append(s[:-1] < s[1:], True)
    smaller[:-1] = rising[nearest]
    return smaller


def _induce(s: np.ndarray, smaller: np.ndarray, order: np.ndarray, sigma: int) -> np.ndarray:
    """The suffix array, from the sorted leftmost-smaller suffixes in ``order``."""
    large_counts = np.bincount(s[~smaller], minlength=sigma)
    small_counts = np.bincount(s[smaller], minlength=sigma)
    large = np.empty(int(large_counts.sum()), np.int32)
    small = np.empty(int(small_counts.sum()), np.int32)
    at = np.searchsorted(s[order], np.arange(sigma + 1))
    first = np.cumsum(large_counts) - large_counts
    head = first.copy()
    # Of the suffix before each: its first character if it is of the kind wanted, else -1.
    before_large, before_small = np.full((2, len(s)), -1, s.dtype)
    before_large[1:] = np.where(smaller, -1, s)[:-1]
    before_small[1:] = np.where(smaller, s, -1)[:-1]

    def before(suffixes: np.ndarray, characters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        c = characters[suffixes]
        wanted = np.flatnonzero(c >= 0)
        c = c[wanted]
        by = np.argsort(c, kind="stable")
        return suffixes[wanted[by]] - 1, c[by], np.bincount(c, minlength=sigma)

    for c in range(sigma):
        low = int(first[c])
        while low < head[c]:
            run, low = large[low:head[c]], int(head[c])
            p, chars, counts = before(run, before_large)
            if len(p):
                large[np.arange(len(p)) + (head - np.cumsum(counts) + counts)[chars]] = p
                head += counts
        if at[c] < at[c + 1]:
            p, chars, counts = before(order[at[c]:at[c + 1]], before_large)
            if len(p):
                large[np.arange(len(p)) + (head - np.cumsum(counts) + counts)[chars]] = p
                head += counts
    tail = np.cumsum(small_counts)
    last = tail.copy()
    small[0], tail[0] = len(s) - 1, 0  # nothing follows the last character that could place it
    for c in range(sigma - 1, -1, -1):
        high = int(last[c])
        runs = [large[first[c]:first[c] + large_counts[c]]]
        while high > tail[c] or runs:
            if high > tail[c]:
                run, high = small[tail[c]:high], int(tail[c])
            else:
                run = runs.pop()
            p, chars, counts = before(run[::-1], before_small)
            if len(p):
                small[(tail + np.cumsum(counts) - counts)[chars] - 1 - np.arange(len(p))] = p
                tail -= counts
    return np.concatenate([part for c in range(sigma) for part in (large[first[c]:first[c] + large_counts[c]],
                                                                   small[last[c] - small_counts[c]:last[c]])])


def _sorted_substrings(s: np.ndarray, smaller: np.ndarray, starts: np.ndarray, lengths: np.ndarray,
                       sigma: int) -> tuple[np.ndarray, np.ndarray]:
    """Order and names of leftmost-smaller substrings, several characters to a sort key.

    With its type attached to every character no substring begins another, so
    substrings equal so far end together, and only the others are read on.
    """
    bits = (2 * sigma + 1).bit_length()
    width = 63 // bits
    codes = 2 * s + smaller
    rank = np.zeros(len(starts), np.int64)  # number of substrings known to be smaller
    tied, at = np.arange(len(starts)), 0
    while len(tied):
        key = np.zeros(len(tied), np.int64)
        for j in range(at, at + width):
            key = (key << bits) | np.where(j < lengths[tied], codes[np.minimum(starts[tied] + j, len(s) - 1)], 0)
        by = np.lexsort((key, rank[tied])) if at else np.argsort(key)
        tied, key = tied[by], key[by]
        old = rank[tied]
        place = np.arange(len(tied))
        group = np.append(True, old[1:] != old[:-1])
        own = group | np.append(True, key[1:] != key[:-1])
        first = np.maximum.accumulate(np.where(own, place, 0))
        rank[tied] = old + first - np.maximum.accumulate(np.where(group, place, 0))
        at += width
        alone = own & np.append(own[1:], True)
        tied = tied[~alone & (lengths[tied] > at)]
    order = np.argsort(rank, kind="stable")
    return order, np.concatenate([[0], np.cumsum(np.diff(rank[order]) > 0)])


def _sorted_suffixes(s: np.ndarray) -> np.ndarray:
    """Sorted suffixes of a string of names from 0 on, whose last and smallest name occurs once.

    Suffixes that are equal so far are sorted by the ranks of the ones that
    begin where the known part ends, so each step knows at least twice as much.
    """
    n = len(s)
    counts = np.bincount(s)
    rank = (np.cumsum(counts) - counts)[s]  # number of suffixes known to be smaller
    tied, known = np.flatnonzero(counts[s] > 1), 1
    bits = n.bit_length()
    parts = 63 // bits
    while len(tied):
        old = key = rank[tied]
        for j in range(1, parts):  # past the end only where an earlier rank has told two suffixes apart
            key = (key << bits) | rank[np.minimum(tied + j * known, n - 1)]
        by = np.argsort(key)
        tied, key, old = tied[by], key[by], old[by]
        place = np.arange(len(tied))
        own = np.append(True, key[1:] != key[:-1])
        group = np.append(True, old[1:] != old[:-1])
        rank[tied] = old + np.maximum.accumulate(np.where(own, place, 0)) - np.maximum.accumulate(np.where(group, place, 0))
        tied = tied[~(own & np.append(own[1:], True))]
        known *= parts
    order = np.empty(n, np.int64)
    order[rank] = np.arange(n)
    return order


def suffix_array(s: np.ndarray, sigma: int) -> np.ndarray:
    """Sorted suffixes of ``s`` (signed integers below ``sigma``), which ends in its single smallest character."""
    n = len(s)
    if n <= 2:
        return np.arange(n, dtype=np.int32)[::-1]
    smaller = suffix_types(s)
    starts = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    order, names = _sorted_substrings(s, smaller, starts, np.append(np.diff(starts) + 1, 1), sigma)
    if names[-1] + 1 < len(starts):
        reduced = np.empty(len(starts), np.int64)
        reduced[order] = names
        order = _sorted_suffixes(reduced)
    return _induce(s, smaller, starts[order], sigma)


def common_prefixes(text: np.ndarray, array: np.ndarray, end: int = 0xFF) -> tuple[np.ndarray, np.ndarray]:
    """For each suffix in text order: its predecessor in the array, and how many bytes both begin with.

    A common prefix stops before the byte ``end`` that separates texts; eight of
    them must follow the last suffix.  Where the preceding bytes agree too, the
    prefix is one byte shorter than that of the suffix before, so only the
    other suffixes are compared.
    """
    n = len(array)
    previous = np.empty(n, np.int64)
    previous[array[1:]] = array[:-1]
    previous[array[0]] = n - 1
    position = np.arange(n)
    before = text[position - 1]
    compared = (position == 0) | (previous == 0) | (before == end) | (before != text[previous - 1])
    a = np.flatnonzero(compared)
    b = previous[a]
    length = np.zeros(n, np.int64)
    words = np.ndarray((len(text) - 7,), "<u8", text, strides=(1,))
    ones, highs, separator = (np.uint64(0x0101010101010101 * k) for k in (1, 0x80, end))
    at = 0
    while len(a):
        own = words[a + at]
        rest = own ^ separator
        stops = (own ^ words[b + at]) | ((rest - ones) & ~rest & highs)
        done = stops != 0
        lowest = stops[done]
        lowest &= ~lowest + np.uint64(1)
        length[a[done]] = at + np.bitwise_count(lowest - np.uint64(1)).astype(np.int64) // 8
        a, b, at = a[~done], b[~done], at + 8
    last = np.maximum.accumulate(np.where(compared, position, 0))
    return previous, length[last] - (position - last)
