"""Suffix arrays by induced sorting, and their common prefixes, in numpy.

A suffix is either smaller or larger than the one that starts a symbol later.  Once
the leftmost smaller suffixes are in order, one walk up the array puts every larger
suffix in its place and one walk down every smaller one.  Each walk handles a run of
places at once: a run ends before the first place that the run itself fills.  The
leftmost smaller suffixes are ordered by the same method over the names of their
substrings, until few are left; those are sorted by prefixes of tripling length.
"""

from __future__ import annotations

import numpy as np

LEAST_RUN, LONGEST_RUN = 512, 1 << 17
SHORT = 1 << 18  # texts up to this length aren't reduced any further; three ranks have to fit into 63 bits


def _induce(array: np.ndarray, text: np.ndarray, wanted: np.ndarray, free: np.ndarray) -> None:
    """Walk up ``array`` and put the suffix before each one, if ``wanted``, at the next free place of its first symbol."""
    at, run = 0, LEAST_RUN
    while at < len(array):
        block = array[at:at + run]
        source = np.flatnonzero(block > 0)  # neither empty places nor the suffix that has none before it
        before = block[source] - 1
        chosen = wanted[before]
        source, before = source[chosen], before[chosen]
        end = at + len(block)
        if len(source):
            symbols = text[before]
            order = np.argsort(symbols, kind="stable")
            ranked = symbols[order]
            first = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1]))
            place = np.arange(len(ranked)) - np.repeat(first, np.diff(np.append(first, len(ranked))))
            target = np.empty(len(ranked), np.int64)
            target[order] = free[ranked] + place
            end = min(end, int(target.min()))
            taken = np.searchsorted(source, end - at)
            array[target[:taken]] = before[:taken]
            free[symbols[:taken]] = target[:taken] + 1  # of equal symbols the last one counts
        run = min(LONGEST_RUN, max(LEAST_RUN, 2 * (end - at)))
        at = end


def _sort_by(leftmost: np.ndarray, text: np.ndarray, smaller: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All suffixes, induced from the ``leftmost`` smaller ones in the order given."""
    n = len(text)
    array = np.full(n, -1, np.int32)
    symbols = text[leftmost]
    order = np.argsort(symbols, kind="stable")
    ranked = symbols[order]
    last = np.searchsorted(ranked, ranked, "right")
    array[ends[ranked] - last + np.arange(len(ranked))] = leftmost[order]
    _induce(array, text, ~smaller, np.append(0, ends[:-1]))
    array[(array >= 0) & smaller[array]] = -1
    array[0] = n - 1
    _induce(array[::-1], text, smaller, n - ends)
    return array


def _names(ordered: np.ndarray, text: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Equal numbers for equal substrings; ``ordered`` holds their sorted starts and ``size`` their last offsets."""
    equal = np.zeros(len(ordered), bool)  # to the one before
    open_ = np.flatnonzero(size[1:] == size[:-1]) + 1
    offset = 0
    while len(open_):
        open_ = open_[text[ordered[open_] + offset] == text[ordered[open_ - 1] + offset]]
        done = size[open_] == offset
        equal[open_[done]] = True
        open_ = open_[~done]
        offset += 1
    return np.cumsum(~equal) - 1


def _sort_short(text: np.ndarray) -> np.ndarray:
    """All suffixes by prefixes of tripling length; a position's rank stands for what follows it."""
    rank, span = text.astype(np.int64), 1
    while True:
        after = np.zeros(len(text) + 2 * span, np.int64)
        after[:len(text)] = rank + 1
        key = (rank * (len(text) + 1) + after[span:-span]) * (len(text) + 1) + after[2 * span:]
        array = np.argsort(key)
        key = key[array]
        rank[array] = np.cumsum(np.append(False, key[1:] != key[:-1]))
        if rank[array[-1]] == len(text) - 1:
            return array.astype(np.int32)
        span *= 3


def suffix_array(text: np.ndarray) -> np.ndarray:
    """The starts of all suffixes of ``text`` in order.

    ``text`` holds small non-negative integers and ends with a 0 that occurs nowhere else.
    """
    n = len(text)
    if n == 1:
        return np.zeros(1, np.int32)
    change = np.flatnonzero(text[1:] != text[:-1])
    rises = text[change] < text[change + 1]
    smaller = np.append(np.repeat(rises, np.diff(np.append(-1, change))), True)
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    ends = np.cumsum(np.bincount(text))

    number = np.full(n, -1, np.int32)
    number[leftmost] = np.arange(len(leftmost))
    array = _sort_by(leftmost, text, smaller, ends)
    ordered = array[number[array] >= 0]  # by their substrings up to the next one
    size = np.append(np.diff(leftmost), 0)[number[ordered]]
    names = _names(ordered, text, size)
    if names[-1] + 1 < len(names):
        reduced = np.empty(len(names), np.int32)
        reduced[number[ordered]] = names
        ordered = leftmost[_sort_short(reduced) if len(reduced) <= SHORT else suffix_array(reduced)]
    return _sort_by(ordered, text, smaller, ends)


def common_prefixes(text: np.ndarray, array: np.ndarray) -> np.ndarray:
    """For each place of the suffix array, how many symbols its suffix shares with the one before.

    In text order a length is at least the one before less one, and it's exactly that
    where both suffixes follow the same symbol; only the others are compared.
    """
    n = len(text)
    previous = np.empty(n, np.int32)
    previous[array[1:]] = array[:-1]
    previous[array[0]] = 0  # the last symbol alone; its length is set below
    follows = np.zeros(n, bool)
    follows[1:] = (previous[1:] > 0) & (text[:-1] == text[previous[1:] - 1])
    follows[n - 1] = False
    first = np.flatnonzero(~follows)
    length = np.zeros(len(first), np.int32)
    open_ = np.arange(len(first) - 1)
    offset = 0
    while len(open_):
        open_ = open_[text[first[open_] + offset] == text[previous[first[open_]] + offset]]
        offset += 1
        length[open_] = offset
    permuted = np.repeat(first + length, np.diff(np.append(first, n))) - np.arange(n)
    return permuted[array]
